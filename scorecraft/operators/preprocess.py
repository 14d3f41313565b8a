"""Model-input preprocessing, fitted once on a customer table and applied to any table.

``conform_features`` brings a feature table to the fixed input columns. The
``CustomerEncoder`` estimator then fits, in two aggregate passes over the customer table:

1. per numeric column the exact median (interpolated) of its non-null values, and per
   categorical column its most frequent value (tie: smallest) and its sorted distinct
   values;
2. per numeric column the mean and population standard deviation after imputation.

Only these statistics reach the driver (a few numbers per column). The fitted model is a
pure projection -- ``coalesce``, arithmetic and equality tests -- ending in a dense
vector, so scoring stays inside whole-stage codegen. It persists with
``DefaultParamsWritable`` and can be the first stage of a ``PipelineModel``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.columns import CATEGORICAL_INPUTS, KEY, NUMERIC_INPUTS
from scorecraft.operators.quantiles import exact_medians

MISSING_TEXT = "missing"


def conform_features(table: DataFrame, numeric: Sequence[str] = NUMERIC_INPUTS,
                     categorical: Sequence[str] = CATEGORICAL_INPUTS,
                     keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Key, then the model inputs in fixed order; absent inputs become 0.0 or 'missing'."""
    have = set(table.columns)
    cols = [F.col(k) for k in keep if k in have]
    cols += [(F.col(c).cast("double") if c in have else F.lit(0.0)).alias(c) for c in numeric]
    cols += [(F.col(c).cast("string") if c in have else F.lit(MISSING_TEXT)).alias(c) for c in categorical]
    return table.select(*cols)


def fit_medians(table: DataFrame, columns: Sequence[str]) -> list[float]:
    """Exact interpolated median per column; 0.0 for a column with no value."""
    return [0.0 if m is None else float(m) for m in exact_medians(table, list(columns))]


def fit_modes(table: DataFrame, columns: Sequence[str]) -> list[str]:
    row = table.agg(*[F.mode(c, True).alias(c) for c in columns]).first()
    return [MISSING_TEXT if row[c] is None else row[c] for c in columns]


def impute_numeric(columns: Sequence[str], medians: Sequence[float]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(float(m))).alias(c) for c, m in zip(columns, medians)]


def scale_numeric(columns: Sequence[str], means: Sequence[float], stds: Sequence[float]) -> list[Column]:
    out = []
    for c, m, s in zip(columns, means, stds):
        centred = F.col(c) - F.lit(float(m))
        out.append((centred / F.lit(float(s)) if s != 0 else centred).alias(c))
    return out


def fit_scaling(imputed: DataFrame, columns: Sequence[str]) -> tuple[list[float], list[float]]:
    if not columns:
        return [], []
    row = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    means = [float(row[f"m_{c}"] or 0.0) for c in columns]
    stds = [float(row[f"s_{c}"] or 0.0) for c in columns]
    return means, stds


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs in slot order",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical inputs in slot order",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)


class CustomerEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits median imputation, population scaling, mode imputation and one-hot encoding."""

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(numericCols=list(NUMERIC_INPUTS), categoricalCols=list(CATEGORICAL_INPUTS),
                         outputCol="features")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "CustomerEncoderModel":
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        # two aggregate passes read the table: keep it cached while fitting
        table = conform_features(dataset, num, cat, keep=()).persist()
        try:
            first = table.agg(
                F.count("*"), *[F.mode(c, True).alias(f"mode_{c}") for c in cat],
                *[F.array_sort(F.collect_set(c)).alias(f"lv_{c}") for c in cat]).first()
            medians = fit_medians(table, num) if num else []
            modes = [MISSING_TEXT if first[f"mode_{c}"] is None else first[f"mode_{c}"] for c in cat]
            levels = [list(first[f"lv_{c}"] or []) or [m] for c, m in zip(cat, modes)]
            means, stds = fit_scaling(table.select(*impute_numeric(num, medians)), num)
        finally:
            table.unpersist()
        model = CustomerEncoderModel(
            numericCols=num, categoricalCols=cat, outputCol=self.getOrDefault(self.outputCol),
            medians=medians, means=means, stds=stds, modes=modes,
            levels=[_join_levels(lv) for lv in levels])
        return self._copyValues(model)


_SEP = "\u0000"


def _join_levels(levels: Sequence[str]) -> str:
    return _SEP.join(levels)


def _split_levels(text: str) -> list[str]:
    return text.split(_SEP) if text else []


class CustomerEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fitted medians", typeConverter=TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "fitted means after imputation", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population std", typeConverter=TypeConverters.toListFloat)
    modes = Param(Params._dummy(), "modes", "fitted most frequent values", typeConverter=TypeConverters.toListString)
    levels = Param(Params._dummy(), "levels", "fitted sorted values per categorical column",
                   typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features", medians=None,
                 means=None, stds=None, modes=None, levels=None):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    # -- fitted state ------------------------------------------------------------------
    @property
    def numeric(self) -> list[str]:
        return self.getOrDefault(self.numericCols)

    @property
    def categorical(self) -> list[str]:
        return self.getOrDefault(self.categoricalCols)

    def category_levels(self) -> list[list[str]]:
        return [_split_levels(t) for t in self.getOrDefault(self.levels)]

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c, lv in zip(self.categorical, self.category_levels()):
            names += [f"{c}={v}" for v in lv]
        return names

    # -- column expressions ------------------------------------------------------------
    def imputed_numeric(self) -> list[Column]:
        return impute_numeric(self.numeric, self.getOrDefault(self.medians))

    def scaled_numeric(self, imputed_cols: bool = False) -> list[Column]:
        num, med = self.numeric, self.getOrDefault(self.medians)
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        out = []
        for c, md, m, s in zip(num, med, means, stds):
            x = F.col(c) if imputed_cols else F.coalesce(F.col(c), F.lit(float(md)))
            centred = x - F.lit(float(m))
            out.append((centred / F.lit(float(s)) if s != 0 else centred).alias(c))
        return out

    def imputed_categorical(self) -> list[Column]:
        return [F.coalesce(F.col(c), F.lit(m)).alias(c)
                for c, m in zip(self.categorical, self.getOrDefault(self.modes))]

    def indicators(self) -> list[Column]:
        out = []
        for c, m, lv in zip(self.categorical, self.getOrDefault(self.modes), self.category_levels()):
            x = F.coalesce(F.col(c), F.lit(m))
            out += [(x == F.lit(v)).cast("int").alias(f"{c}={v}") for v in lv]
        return out

    def slot_values(self) -> list[Column]:
        return ([c.cast("double") for c in self.scaled_numeric()]
                + [c.cast("double") for c in self.indicators()])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        conformed = conform_features(dataset, self.numeric, self.categorical, keep=())
        missing = [c for c in conformed.columns if c not in dataset.columns]
        base = dataset
        for c in missing:
            base = base.withColumn(c, conformed_col(c, self.numeric))
        vec = array_to_vector(F.array(*self.slot_values()))
        return base.withColumn(self.getOrDefault(self.outputCol), vec)

    def design_matrix(self, table: DataFrame, key: str = KEY) -> DataFrame:
        """Long form: one row per (key, slot) with the slot's feature name and value."""
        conformed = conform_features(table, self.numeric, self.categorical, keep=(key,))
        names = self.feature_names()
        slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(n).alias("feature"), v.alias("value"))
                          for i, (n, v) in enumerate(zip(names, self.slot_values()))])
        return conformed.select(key, F.inline(slots))


def conformed_col(name: str, numeric: Sequence[str]) -> Column:
    return F.lit(0.0) if name in numeric else F.lit(MISSING_TEXT)
