"""Profiling tables of the raw payment log: shape, missing values, shares, distributions.

All of them are aggregates over the raw rows (repeats included). Where a result needs a
table-wide scalar (total rows, min/max, quartiles) that scalar is a one-row aggregate
joined back as a broadcast, so nothing is collected to the driver.
"""

from __future__ import annotations

import math

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.columns import EVENT_TIME
from scorecraft.functions import nan_to_null, parse_event_time
from scorecraft.operators.quantiles import exact_quantiles

DOUBLE_TYPES = ("double", "float")

# Full English weekday names, Monday first (ISO day numbers 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if df.schema[name].dataType.simpleString() in DOUBLE_TYPES:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark type, row and column counts."""
    spark = df.sparkSession
    fields = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(fields, "column string, position int, data_type string")
    total = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return meta.crossJoin(total).select(
        "column", "position", "data_type", "n_rows",
        F.lit(len(fields)).cast("int").alias("n_columns"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Count and percentage of NULL (or NaN, for doubles) values per column; one pass."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(_is_missing(df, n)).alias(f"__m{i}") for i, n in enumerate(names)],
    )
    rows = F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"__m{i}").alias("n_missing"))
        for i, n in enumerate(names)
    ])
    return counts.select("__total", F.inline(rows)).select(
        "column", "n_missing",
        (F.lit(100.0) * F.col("n_missing") / F.col("__total")).alias("pct_missing"))


def value_share(df: DataFrame, column: str) -> DataFrame:
    """Counts per distinct non-null value, percent of all rows, rank by count then value.

    The ranking window runs over the grouped table, whose size is the column's number of
    distinct values (a category list), not the number of rows.
    """
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.crossJoin(F.broadcast(total)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc(column))))
    return ranked.select(
        column, "n", (F.lit(100.0) * F.col("n") / F.col("__total")).alias("pct"),
        F.col("rank").cast("int").alias("rank"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def _amounts(df: DataFrame, column: str) -> DataFrame:
    return df.select(nan_to_null(column).alias("x")).where(F.col("x").isNotNull())


def amount_histogram(df: DataFrame, column: str = "Amount", bins: int = 100) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin also holds the maximum.

    Bin edges are ``lo + (b - 1) * w``; the bin index from the division is corrected
    against those edges so every value lands in the bin its edges define.
    """
    spark = df.sparkSession
    x = _amounts(df, column)
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean_amount"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    guess = F.floor((F.col("x") - F.col("lo")) / w).cast("int") + 1
    def edge(b):
        return F.col("lo") + (b - 1) * w

    fixed = (F.when(F.col("x") < edge(guess), guess - 1)
             .when(F.col("x") >= edge(guess + 1), guess + 1).otherwise(guess))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = x.crossJoin(F.broadcast(stats)).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(stats))
    grid = grid.where((F.col("hi") != F.col("lo")) | (F.col("bin") == 1))
    out = grid.join(counts, "bin", "left")
    single = F.col("hi") == F.col("lo")
    return out.select(
        "bin",
        F.when(single, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(single, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean_amount",
    )


#: Terms of the series that stands for the amounts of one cell. The rest is below 1e-16 of a row.
DENSITY_TERMS = 16


def amount_density(df: DataFrame, column: str = "Amount", points: int = 200,
                   bins: int = 100) -> DataFrame:
    """Gaussian kernel density on a fixed grid, scaled to histogram counts.

    Bandwidth ``s * n^(-1/5)``. Amounts are added up in cells half a bandwidth wide. With t
    and u the distances of an amount and a grid point from the middle of a cell, in
    bandwidths, the kernel is ``exp(-u^2 / 2) * sum_k He_k(u) t^k / k!`` (Hermite polynomials).
    So the sums of the powers of t serve all grid points, and the cost does not depend on how
    many distinct amounts there are.
    """
    spark = df.sparkSession
    x = _amounts(df, column)
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                  F.stddev_samp("x").alias("s"), F.count(F.lit(1)).alias("n"))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    place = F.try_divide(2 * (F.col("x") - F.col("lo")), h)
    placed = x.crossJoin(F.broadcast(stats)).select(F.floor(place).alias("cell"), ((place - F.floor(place) - 0.5) / 2).alias("t"))
    powers = [F.sum(F.pow("t", F.lit(k))) for k in range(DENSITY_TERMS)]
    # The series of a cell as a polynomial in u.
    hermite = [herme2poly([0] * k + [1]) for k in range(DENSITY_TERMS)]
    coefficients = [sum((powers[k] * (float(hermite[k][j]) / math.factorial(k)) for k in range(j, DENSITY_TERMS, 2)), F.lit(0.0)) for j in range(DENSITY_TERMS)]
    cells = placed.where("cell is not null").groupBy("cell").agg(F.array(*coefficients).alias("series"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("k")).crossJoin(
        F.broadcast(stats)).withColumn(
        "xk", F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1)))
    u = F.try_divide(F.col("xk") - F.col("lo"), h) - (F.col("cell") + 0.5) / 2
    met = cells.crossJoin(F.broadcast(grid)).select("k", "series", u.alias("u"))
    value = F.lit(0.0)
    for j in reversed(range(DENSITY_TERMS)):
        value = value * F.col("u") + F.col("series")[j]
    kernel = value * F.exp(-0.5 * F.col("u") * F.col("u")) / F.lit(math.sqrt(2 * math.pi))
    sums = met.groupBy("k").agg(F.sum(kernel).alias("ksum"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    usable = (F.col("n") >= 2) & (F.col("s") > 0)
    out = grid.join(sums, "k", "left")
    return out.select(
        "k", F.col("xk").alias("x"),
        F.when(usable, F.try_divide(w, h) * F.coalesce("ksum", F.lit(0.0))).alias("density"))


def hourly_volume(df: DataFrame, text_col: str = EVENT_TIME) -> DataFrame:
    """Rows per hour of the written wall clock, all 24 hours; unparsable times skipped."""
    spark = df.sparkSession
    hours = df.select(F.hour(parse_event_time(text_col)).alias("hour")).where(F.col("hour").isNotNull())
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return grid.join(F.broadcast(counts), "hour", "left").select(
        "hour", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def weekday_volume(df: DataFrame, text_col: str = EVENT_TIME) -> DataFrame:
    """Rows per ISO weekday (1 = Monday), all seven days, with the English name."""
    spark = df.sparkSession
    days = df.select((F.weekday(parse_event_time(text_col)) + 1).alias("day_number")).where(
        F.col("day_number").isNotNull())
    counts = days.groupBy("day_number").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(list(zip(range(1, 8), WEEKDAY_NAMES)), "day_number int, weekday string")
    return grid.join(F.broadcast(counts), "day_number", "left").select(
        "day_number", "weekday", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def correlation_matrix(df: DataFrame, columns=("Amount", "Value")) -> DataFrame:
    """Pearson correlation of every ordered pair over complete (non-null, non-NaN) pairs.

    NULL when either side is constant or fewer than 2 pairs; the diagonal is exactly 1.
    """
    cols = list(columns)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = nan_to_null(a).isNotNull() & nan_to_null(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [
                F.count_if(both).alias(f"n_{i}_{j}"),
                F.covar_samp(xa, xb).alias(f"c_{i}_{j}"),
                F.stddev_samp(xa).alias(f"sa_{i}_{j}"),
                F.stddev_samp(xb).alias(f"sb_{i}_{j}"),
            ]
    stats = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            p, q = min(i, j), max(i, j)
            n, c = F.col(f"n_{p}_{q}"), F.col(f"c_{p}_{q}")
            sa, sb = F.col(f"sa_{p}_{q}"), F.col(f"sb_{p}_{q}")
            ok = (n >= 2) & (sa > 0) & (sb > 0)
            corr = F.when(ok, F.lit(1.0) if i == j else c / (sa * sb))
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                  n.alias("n_pairs"), corr.alias("corr")))
    return stats.select(F.inline(F.array(*pairs)))


def amount_outliers(df: DataFrame, column: str = "Amount") -> DataFrame:
    """Box-plot summary: exact interpolated quartiles, 1.5 IQR fences, whiskers, outliers.

    The quartiles are found by narrowing brackets (see ``quantiles``); fences,
    whiskers and outlier counts are then one aggregate with the quartiles as literals.
    """
    x = _amounts(df, column)
    n, (q1, med, q3) = exact_quantiles(x, "x", [0.25, 0.5, 0.75])
    q = df.sparkSession.createDataFrame([(n, q1, med, q3)], "n long, q1 double, median double, q3 double")
    q = q.withColumn("lower_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "upper_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    side = x.crossJoin(F.broadcast(q.select("lower_fence", "upper_fence"))).agg(
        F.min(F.when(F.col("x") >= F.col("lower_fence"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("upper_fence"), F.col("x"))).alias("upper_whisker"),
        F.count_if(F.col("x") < F.col("lower_fence")).alias("n_low"),
        F.count_if(F.col("x") > F.col("upper_fence")).alias("n_high"),
    )
    return q.crossJoin(side).select(
        "n", "q1", "median", "q3", "lower_fence", "upper_fence",
        "lower_whisker", "upper_whisker", "n_low", "n_high")
