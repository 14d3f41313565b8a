"""Numeric cleaning and transforms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional point, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN means missing: map it to NULL so aggregates skip it."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def valid_number_text(c) -> Column:
    """True when text holds a decimal number (``"12.5"``, ``"1250"``, ``"-3e2"``)."""
    return _col(c).rlike(NUMBER_TEXT)


def signed_log1p(c) -> Column:
    """sign(x) * ln(1 + |x|): odd, increasing, 0 at 0, defined for negative amounts."""
    x = _col(c)
    return F.signum(x) * F.log1p(F.abs(x))
