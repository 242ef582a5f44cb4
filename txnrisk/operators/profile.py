"""Exploratory profile of a table: each chart of the analysis as the table behind it.

Every operator takes column lists as parameters and returns a long-form
DataFrame. Wide statistics are computed in one aggregate per table rather than
one pass per column, and order statistics use the distributed exact quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import times
from txnrisk.operators.ordering import exact_auc, top_k_per_group
from txnrisk.operators.quantiles import long_form, quantile_columns, value_counts


def _text_long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot text ``columns`` into (column, value) rows, dropping nulls."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return df.select(cells.alias("_c")).select("_c.column", "_c.value").where(F.col("value").isNotNull())


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the numeric (``kind='numeric'``) or text (``kind='text'``) columns, in schema order."""
    from pyspark.sql import types as T

    wanted = T.NumericType if kind == "numeric" else T.StringType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]


def _column_list(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)], "column string, position int")


def preview(df: DataFrame, key: str = "TransactionId", n: int = 5) -> DataFrame:
    """The ``n`` distinct rows with the smallest key (text order), all columns as stored.

    No shuffle of the table: a per-partition top-m of the keys (m grows only
    when repeated deliveries hide distinct keys) finds the n-th smallest
    distinct key, and the rows up to it are read back with that filter pushed
    to the scan. Repeats are exact copies, so DISTINCT over those few rows is exact.
    """
    wanted = max(n, 1)
    while True:
        keys = [r[0] for r in df.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(wanted).collect()]
        distinct_keys = sorted(set(keys))
        if len(distinct_keys) >= n or len(keys) < wanted:
            break
        wanted *= 4
    if not distinct_keys:
        return df.where(F.lit(False))
    last = distinct_keys[min(n, len(distinct_keys)) - 1]
    return df.where(F.col(key) <= F.lit(last)).distinct().orderBy(key).limit(n)


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, non-null count, and the table's row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
                F.col("_rows").alias("total_rows"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counts.select(F.inline(cells))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    cells = long_form(df, columns)
    moments = cells.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_columns(df, columns, [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    listed = _column_list(df.sparkSession, columns).join(moments, "column", "left")
    return listed.join(quarts, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, commonest value (smallest on ties) and its count per text column."""
    counts = _text_long_form(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    summary = counts.groupBy("column").agg(
        F.sum("_n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").alias("freq"),
    )
    return (
        _column_list(df.sparkSession, columns)
        .join(F.broadcast(summary), "column", "left")
        .select(
            "column",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
            "top",
            F.col("freq").cast("long"),
        )
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Null count and share per column, keeping only columns with a null."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m_{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"_m_{i}").alias("missing"), F.col("_rows").alias("_rows"))
          for i, c in enumerate(df.columns)]
    )
    return (
        agg.select(F.inline(cells))
        .where(F.col("missing") > 0)
        .select("column", F.col("missing").cast("long"), (F.col("missing") / F.col("_rows")).alias("missing_share"))
    )


def missing_map(df: DataFrame, day: str = "day") -> DataFrame:
    """Null share per column for each ``day`` group (a null day forms its own group)."""
    columns = [c for c in df.columns if c != day]
    agg = df.groupBy(day).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m_{i}") for i, c in enumerate(columns)],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m_{i}").alias("missing")) for i, c in enumerate(columns)])
    return agg.select(day, "_rows", F.inline(cells)).select(
        day,
        "column",
        F.col("_rows").cast("long").alias("rows"),
        F.col("missing").cast("long"),
        (F.col("missing") / F.col("_rows")).alias("missing_share"),
    )


def histogram_layout(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Automatic equal-width bin layout per column: n, min, max, width, bins.

    width = min(max(fd, sq / 2), st) with fd = 2 IQR / n^(1/3), sq = range / sqrt(n)
    and st = range / (log2(n) + 1); bins = ceil(range / width), at least 1. A
    constant column gets one bin of width 1 centred on its value.
    """
    cells = long_form(df, columns)
    stats = cells.groupBy("column").agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    quarts = quantile_columns(df, columns, [0.25, 0.75], ["q25", "q75"]).drop("n")
    s = stats.join(quarts, "column", "left").where(F.col("n") > 0)
    rng = F.col("hi") - F.col("lo")
    fd = 2.0 * (F.col("q75") - F.col("q25")) / F.pow(F.col("n"), 1.0 / 3.0)
    sq = rng / F.sqrt(F.col("n"))
    st = rng / (F.log2(F.col("n")) + 1.0)
    width = F.least(F.greatest(fd, sq / 2.0), st)
    bins = F.greatest(F.lit(1), F.ceil(rng / width)).cast("int")
    constant = rng == 0
    return s.select(
        "column",
        "n",
        F.when(constant, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(constant, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        F.when(constant, F.lit(1)).otherwise(bins).alias("bins"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))


def histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Equal-width bin counts per column; empty bins appear with count 0."""
    layout = histogram_layout(df, columns)
    cells = long_form(df, columns).where(F.col("value").isNotNull())

    def edge(i):
        return F.col("lo") + (F.col("hi") - F.col("lo")) * i / F.col("bins")

    guess = F.least(
        F.greatest(F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.col("bins")) + 1, F.lit(1)),
        F.col("bins"),
    ).cast("int")
    placed = cells.join(F.broadcast(layout), "column").withColumn("_b", guess)
    # Repair floating-point rounding at the edges so that lower <= x < upper holds exactly.
    placed = placed.withColumn(
        "_b",
        F.when((F.col("_b") > 1) & (F.col("value") < edge(F.col("_b") - 1)), F.col("_b") - 1)
        .when((F.col("_b") < F.col("bins")) & (F.col("value") >= edge(F.col("_b"))), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counts = placed.groupBy("column", F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = layout.select("column", "lo", "hi", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column",
        F.col("bin").cast("int"),
        edge(F.col("bin") - 1).alias("lower"),
        F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(edge(F.col("bin"))).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


# Kernel sums work on cells of this share of the bandwidth and on sums of powers up to TERMS of the places in a cell.
# Left-out terms are less than a hundred-millionth of the kernel wherever it is above zero in double precision.
CELL_SHARE, TERMS = 1 / 8, 16
# Bandwidths from a value at which its kernel is zero in double precision.
KERNEL_REACH = 39


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid with Scott's bandwidth, also scaled to histogram counts.

    With a value at ``c + v`` and a grid point at ``c + u``, in bandwidths, the kernel is
    ``exp(-u^2 / 2) * exp(-v^2 / 2) * sum((u * v)^m / m!)``. So values are summed once per cell, as powers of ``v``, and
    only these sums meet the grid: the work grows with the values, not with values times points.
    """
    cells = long_form(df, columns)
    stats = cells.groupBy("column").agg(
        F.count("value").alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    layout = histogram_layout(df, columns).select("column", F.col("width").alias("w"))
    params = stats.join(layout, "column").withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    params = params.withColumn("step", (F.col("hi") - F.col("lo")) / (points - 1))
    # One row per column.
    params = F.broadcast(df.sparkSession.createDataFrame(params.collect(), params.schema))

    width = F.col("h") * CELL_SHARE
    centre = F.col("lo") + (F.col("cell") + 0.5) * width
    term = F.exp(-0.5 * F.col("v") * F.col("v"))
    powers = []
    for m in range(TERMS + 1):
        powers.append(F.sum(term).alias(f"m{m}"))
        term = term * F.col("v") / (m + 1)
    summed = (
        cells.where(F.col("value").isNotNull()).join(params, "column")
        .withColumn("cell", F.floor((F.col("value") - F.col("lo")) / width))
        .select("column", "cell", ((F.col("value") - centre) / F.col("h")).alias("v"))
        .groupBy("column", "cell").agg(*powers)
    )
    place = lambda reach: (centre + reach * F.col("h") - F.col("lo")) / F.col("step")
    first, last = F.greatest(F.ceil(place(-KERNEL_REACH)), F.lit(0)), F.least(F.floor(place(KERNEL_REACH)), F.lit(points - 1))
    reached = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    polynomial = F.col(f"m{TERMS}")
    for m in reversed(range(TERMS)):
        polynomial = polynomial * F.col("u") + F.col(f"m{m}")
    terms = (
        summed.join(params, "column").withColumn("k", F.explode(reached))
        .withColumn("u", (F.col("lo") + F.col("k") * F.col("step") - centre) / F.col("h"))
        .groupBy("column", "k").agg(F.sum(F.exp(-0.5 * F.col("u") * F.col("u")) * polynomial).alias("_kernel_sum"))
    )
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    grid = params.withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))))
    total = F.coalesce("_kernel_sum", F.lit(0.0)) * norm / F.col("h")
    return grid.join(terms, ["column", "k"], "left").select(
        "column",
        F.col("k").cast("int"),
        (F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)).alias("grid"),
        (total / F.col("n")).alias("density"),
        (total * F.col("w")).alias("scaled"),
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` commonest non-null values per text column, ties by value."""
    counts = _text_long_form(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["column"], [F.desc("count"), F.asc("value")], k, "value")
    return top.select("column", F.col("rank").cast("int"), "value", F.col("count").cast("long"))


def _pairs(columns: Sequence[str], ordered: bool):
    if ordered:
        return [(a, b) for a in columns for b in columns]
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def correlations(df: DataFrame, columns: Sequence[str], ordered: bool = True) -> DataFrame:
    """Pearson correlation per column pair over rows where both are present.

    NULL, never an error, when fewer than two such rows exist or either side is
    constant on them. Each row is expanded into one (pair, x, y) cell per
    unordered pair and aggregated by pair, so the aggregate stays small however
    many columns are compared.
    """
    columns = list(columns)
    unique = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                for i, (a, b) in enumerate(unique)
            ]
        )
    )
    present = df.select(cells.alias("_c")).select("_c.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = present.groupBy("pair").agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_sxy("y", "x").alias("_sxy"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
        (F.min("x") < F.max("x")).alias("_vx"),
        (F.min("y") < F.max("y")).alias("_vy"),
    )
    defined = (F.col("_n") >= 2) & F.col("_vx") & F.col("_vy")
    r = F.when(defined, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    values = stats.select("pair", r.alias("r"))
    index = {p: i for i, p in enumerate(unique)}
    wanted = _pairs(columns, ordered)
    layout = df.sparkSession.createDataFrame(
        [(k, a, b, index[(a, b)] if (a, b) in index else index[(b, a)]) for k, (a, b) in enumerate(wanted)],
        "_order int, col_a string, col_b string, pair int",
    )
    return layout.join(F.broadcast(values), "pair", "left").orderBy("_order").select("col_a", "col_b", "r")


def collinear_pairs(df: DataFrame, columns: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Unordered column pairs ranked by absolute correlation, flagged redundant at ``threshold``."""
    r = correlations(df, columns, ordered=False)
    order = {c: i for i, c in enumerate(columns)}
    pos_a = F.element_at(F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("col_a"))
    pos_b = F.element_at(F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("col_b"))
    ranked = r.select(
        "col_a", "col_b", "r", F.abs("r").alias("abs_r"),
        F.coalesce(F.abs("r") >= threshold, F.lit(False)).alias("redundant"),
        pos_a.alias("_pa"), pos_b.alias("_pb"),
    )
    # At most (columns choose 2) rows: a window without partition is cheap here.
    w = Window.orderBy(F.desc_nulls_last("abs_r"), "_pa", "_pb")
    return ranked.select("col_a", "col_b", "r", "abs_r", "redundant", F.row_number().over(w).cast("int").alias("rank"))


def box_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences at ``k`` IQR, whiskers at the furthest values inside the fences, outlier count."""
    cells = long_form(df, columns).where(F.col("value").isNotNull())
    q = quantile_columns(df, columns, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = q.select(
        "column", "q1", "median", "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    inside = (F.col("value") >= F.col("lower_fence")) & (F.col("value") <= F.col("upper_fence"))
    agg = cells.join(F.broadcast(fences), "column").groupBy("column").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return fences.join(agg, "column").select(
        "column", "q1", "median", "q3", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker",
        F.col("outliers").cast("long"),
    )


def outlier_counts(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """IQR fences per column with counts strictly below and above and the outlier share.

    A column without values has counts of 0 and nothing else.
    """
    cells = long_form(df, columns).where(F.col("value").isNotNull())
    q = quantile_columns(df, columns, [0.25, 0.75], ["q1", "q3"])
    fences = q.select(
        "column", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
        "n",
    )
    agg = cells.join(F.broadcast(fences), "column").groupBy("column").agg(
        F.count_if(F.col("value") < F.col("lower_fence")).alias("below"),
        F.count_if(F.col("value") > F.col("upper_fence")).alias("above"),
    )
    listed = _column_list(df.sparkSession, columns).join(fences.join(agg, "column"), "column", "left")
    return listed.select(
        "column", "q1", "q3", "iqr", "lower_fence", "upper_fence",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("below", "above")),
        ((F.col("below") + F.col("above")) / F.col("n")).alias("outlier_share"),
    )


def hourly_counts(df: DataFrame, hour: str = "event_hour") -> DataFrame:
    """Rows per hour of day 0-23, all hours present."""
    counts = df.where(F.col(hour).isNotNull()).groupBy(F.col(hour).alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions")
    )


def daypart_shares(df: DataFrame, hour: str = "event_hour") -> DataFrame:
    """Rows and share per daypart ('00-05', '06-09', '10-17', '18-20', '21-23'), all present."""
    by_hour = df.where(F.col(hour).isNotNull()).groupBy(F.col(hour).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    parts = [f"{lo:02d}-{hi:02d}" for _, lo, hi in times.HOUR_BANDS]
    label = times.daypart_label(F.col("_hour"))
    sums = by_hour.agg(
        F.sum("_n").alias("_total"),
        *[F.coalesce(F.sum(F.when(label == part, F.col("_n"))), F.lit(0)).alias(part) for part in parts],
    )
    rows = [
        F.struct(F.lit(p).alias("daypart"), F.col(p).alias("transactions"),
                 F.try_divide(F.col(p), F.col("_total")).cast("double").alias("share"))
        for p in parts
    ]
    return sums.select(F.inline(F.array(*rows)))


def off_hour_share(df: DataFrame, hour: str = "event_hour", start: int = 6, end: int = 20) -> DataFrame:
    """Rows and share inside normal hours [start, end) and outside."""
    timed = df.where(F.col(hour).isNotNull())
    agg = timed.agg(
        F.count_if(~times.is_off_hour(F.col(hour), start, end)).alias("normal"),
        F.count_if(times.is_off_hour(F.col(hour), start, end)).alias("off_hours"),
    )
    total = F.col("normal") + F.col("off_hours")
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("normal").alias("period"), F.col("normal").cast("long").alias("transactions"),
                         F.try_divide(F.col("normal"), total).cast("double").alias("share")),
                F.struct(F.lit("off_hours").alias("period"), F.col("off_hours").cast("long").alias("transactions"),
                         F.try_divide(F.col("off_hours"), total).cast("double").alias("share")),
            )
        )
    )


def class_imbalance(df: DataFrame, flag: str = "FraudResult") -> DataFrame:
    """Positive and negative counts, positive rate and negatives per positive."""
    agg = df.agg(F.count_if(F.col(flag) == 1).alias("positives"), F.count_if(F.col(flag) == 0).alias("negatives"))
    return agg.select(
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.try_divide(F.col("positives"), F.col("positives") + F.col("negatives")).cast("double").alias("positive_rate"),
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("negatives_per_positive"),
    )


def rate_by_quantile(df: DataFrame, value: str = "Amount", flag: str = "FraudResult", q: int = 4) -> DataFrame:
    """Flag count and rate per quantile band of ``value``; upper edges included, ties kept together.

    Band 1 holds values <= the 1/q quantile, band k values above the (k-1)/q and
    at most the k/q quantile, band q values above the (q-1)/q quantile. Every band
    is listed, with NULL edges at the open ends and a NULL rate when empty.
    """
    present = df.where(F.col(value).isNotNull())
    probs = [k / q for k in range(1, q)]
    names = [f"_e{k}" for k in range(1, q)]
    edges = quantile_columns(present, [value], probs, names).select(*names)
    edge_cols = [F.col(n) for n in names]
    band = F.lit(1)
    for e in edge_cols:
        band = band + F.when(F.col(value) > e, 1).otherwise(0)
    counts = present.crossJoin(F.broadcast(edges)).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col(flag) == 1).alias("frauds")
    )
    null = F.lit(None).cast("double")
    bounds = edges.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("band"),
                        (edge_cols[k - 2] if k > 1 else null).alias("lower"),
                        (edge_cols[k - 1] if k < q else null).alias("upper"),
                    )
                    for k in range(1, q + 1)
                ]
            )
        )
    )
    bands = df.sparkSession.range(1, q + 1).select(F.col("id").cast("int").alias("band"))
    return (
        bands.join(bounds, "band", "left")
        .join(counts, "band", "left")
        .select(
            "band", "lower", "upper",
            F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
            F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"),
            F.try_divide(F.col("frauds"), F.col("transactions")).cast("double").alias("fraud_rate"),
        )
    )


def rate_by_quartile(df: DataFrame, value: str = "Amount", flag: str = "FraudResult") -> DataFrame:
    """Flag count and rate per quartile band of ``value``."""
    return rate_by_quantile(df, value, flag, 4)


def category_shares(df: DataFrame, columns: Sequence[str], top: int = 5) -> DataFrame:
    """Count and share per value, the values beyond the ``top`` commonest folded into 'Other'."""
    counts = _text_long_form(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("transactions"))
    totals = counts.groupBy("column").agg(
        F.sum("transactions").alias("_total"), F.count(F.lit(1)).alias("_values")
    )
    head = top_k_per_group(counts, ["column"], [F.desc("transactions"), F.asc("value")], top, "value")
    head_sum = head.groupBy("column").agg(F.sum("transactions").alias("_head"))
    other = (
        totals.join(head_sum, "column")
        .where(F.col("_values") > top)
        .select("column", F.lit("Other").alias("value"), F.lit(top + 1).alias("rank"),
                (F.col("_total") - F.col("_head")).alias("transactions"))
    )
    rows = head.select("column", "value", F.col("rank").cast("int"), "transactions").unionByName(other)
    return rows.join(totals.select("column", "_total"), "column").select(
        "column", "value", F.col("rank").cast("int"), F.col("transactions").cast("long"),
        (F.col("transactions") / F.col("_total")).alias("share"),
    )


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_k: int = 16) -> DataFrame:
    """HyperLogLog distinct counts per column (exact for small counts, about 0.4% error beyond)."""
    # The sketch ignores empty strings, so every value gets a character in front.
    marked = [F.concat(F.lit("="), F.col(c).cast("string")) for c in columns]
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(m, lg_k)).alias(f"_d{i}") for i, m in enumerate(marked)])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("long").alias("approx_distinct"))
                           for i, c in enumerate(columns)]))
    )


def feature_gini(df: DataFrame, columns: Sequence[str], flag: str = "FraudResult") -> DataFrame:
    """Exact AUC and Gini (2 AUC - 1) of each column used as a score for ``flag``."""
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"),
                                     F.col(flag).alias("_y")) for c in columns])).alias("_c")
    ).select("_c.*").where(F.col("value").isNotNull() & F.col("_y").isNotNull())
    auc = exact_auc(cells, ["column"], "value", "_y")
    return _column_list(df.sparkSession, columns).join(auc, "column", "left").select(
        "column",
        F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).cast("long").alias("rows"),
        "auc",
        (2 * F.col("auc") - 1).alias("gini"),
    )


def feature_screen(
    df: DataFrame,
    columns: Sequence[str],
    numeric: Sequence[str],
    customer: str = "CustomerId",
    cardinality_share: float = 0.1,
    collinear_at: float = 0.9,
) -> DataFrame:
    """Flag columns unfit as features: unique, high-cardinality, constant, customer-redundant, collinear.

    Distinct counts are exact and two-stage: (column, value, customer) groups are
    formed with partial aggregation, then folded per (column, value), then per column.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = df.select(cells.alias("_c"), F.col(customer).alias("_cust")).select("_c.column", "_c.value", "_cust").where(
        F.col("value").isNotNull()
    )
    per_value_customer = long.groupBy("column", "value", "_cust").agg(F.count(F.lit(1)).alias("_n"))
    per_value = per_value_customer.groupBy("column", "value").agg(
        F.sum("_n").alias("_txns"), F.count("_cust").alias("_custs")
    )
    per_column = per_value.groupBy("column").agg(
        F.sum("_txns").alias("non_null"),
        F.count(F.lit(1)).alias("distinct"),
        (F.max("_txns") >= 2).alias("_repeats"),
        (F.max("_custs") <= 1).alias("_one_customer"),
    )
    corr = correlations(df, list(numeric), ordered=False).where(F.abs("r") >= collinear_at)
    collinear = corr.select(F.explode(F.array("col_a", "col_b")).alias("column")).distinct().withColumn("_col", F.lit(True))
    base = _column_list(df.sparkSession, columns).join(per_column, "column", "left").join(collinear, "column", "left")
    nn = F.coalesce("non_null", F.lit(0)).cast("long")
    dc = F.coalesce("distinct", F.lit(0)).cast("long")
    out = base.select(
        "column", "position", nn.alias("non_null"), dc.alias("distinct"),
        ((dc == nn) & (nn > 0)).alias("unique"),
        (dc > cardinality_share * nn).alias("high_cardinality"),
        (dc <= 1).alias("constant"),
        F.coalesce(F.col("_repeats") & F.col("_one_customer"), F.lit(False)).alias("customer_redundant"),
        F.coalesce("_col", F.lit(False)).alias("collinear"),
    )
    flags = ["unique", "high_cardinality", "constant", "customer_redundant", "collinear"]
    exclude = F.lit(False)
    for f in flags:
        exclude = exclude | F.col(f)
    return out.select("column", "non_null", "distinct", *flags, exclude.alias("exclude"))
