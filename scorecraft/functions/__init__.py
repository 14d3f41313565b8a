"""Column expressions: event-time parsing, day arithmetic, numeric cleaning, decision rules.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from scorecraft.functions.time import (
    calendar_days,
    elapsed_days,
    parse_event_time,
    time_text_ok,
)
from scorecraft.functions.numeric import nan_to_null, signed_log1p, valid_number_text

__all__ = [
    "calendar_days", "elapsed_days", "parse_event_time", "time_text_ok",
    "nan_to_null", "signed_log1p", "valid_number_text",
    
]
