"""Exact and approximate quantiles over long-form (group, value) data.

Exact quantiles interpolate linearly at 0-based position ``p * (n - 1)`` of the
sorted values (so the median of 1, 2, 3, 10 is 2.5). They are computed without
ordering the values: a quantile sketch gives each wanted rank a bracket of values that holds it, a second
pass counts all values outside the brackets, and only those inside are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_form(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows as doubles, keeping nulls."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                    for c in columns
                ]
            )
        ).alias("_cell")
    )
    return stacked.select(f"_cell.{name}", f"_cell.{value}")


def _present(df: DataFrame, value_col: str) -> Column:
    present = F.col(value_col).isNotNull()
    if df.schema[value_col].dataType.typeName() in ("double", "float"):
        present = present & ~F.isnan(F.col(value_col))
    return present


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Distinct non-null values per group with their multiplicity ``_n``."""
    return df.where(_present(df, value_col)).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))


# Cells between the quantiles that brackets are made of; a bracket takes about four of them. The sketch's error is a
# tenth of a cell, so a cell on each side covers it.
CELLS, SKETCH_ACCURACY = 1_000, 10_000


def _brackets(present: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Per group its size ``n`` and, for the i-th probability, values ``_low{i}`` and ``_high{i}`` around its ranks.

    Null means no limit. The ranks are ``_lo{i}`` and ``_hi{i}``, the values between which the quantile lies.
    """
    cells = [i / CELLS for i in range(1, CELLS)]
    sketch = present.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value_col, cells, SKETCH_ACCURACY).alias("_cells")
    )
    ranks = {}
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("n") - 1)
        ranks |= {f"_lo{i}": F.floor(position), f"_hi{i}": F.ceil(position), f"_frac{i}": position - F.floor(position)}
    edge = lambda at: F.get("_cells", at.cast("int"))
    limits = {}
    for i in range(len(probs)):
        limits[f"_low{i}"] = edge(F.floor(F.col(f"_lo{i}") * CELLS / F.col("n")) - 2)
        limits[f"_high{i}"] = edge(F.ceil((F.col(f"_hi{i}") + 1) * CELLS / F.col("n")))
    found = sketch.withColumns(ranks).withColumns(limits).drop("_cells")
    # A sketch merged anew after a failure could give other brackets.
    return F.broadcast(present.sparkSession.createDataFrame(found.collect(), found.schema))


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]
) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group.

    Returns one row per group and probability: group columns, ``p``, ``value``
    and ``n`` (the non-null count). Groups with no values get no rows.
    """
    group_cols, value, places = list(group_cols), F.col(value_col), range(len(probs))
    present = df.where(_present(df, value_col)).select(*group_cols, value_col)
    brackets = _brackets(present, group_cols, value_col, probs)
    tagged = present.join(brackets, group_cols) if group_cols else present.crossJoin(brackets)
    # Limits passed so far: the number grows with the value, and more lower than upper ones mean a place in a bracket.
    lows = sum((F.coalesce(F.col(f"_low{i}") <= value, F.lit(True)).cast("int") for i in places), F.lit(0))
    highs = sum((F.coalesce(F.col(f"_high{i}") < value, F.lit(False)).cast("int") for i in places), F.lit(0))
    counts = (
        tagged.select(*group_cols, (lows + highs).alias("_part"), F.when(lows > highs, value).alias("_value"))
        .groupBy(*group_cols, "_part", "_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    earlier = lambda by: by.rowsBetween(Window.unboundedPreceding, -1)
    within = earlier(Window.partitionBy(*group_cols, "_part").orderBy("_value"))
    # At most two parts per probability and one more.
    parts = counts.groupBy(*group_cols, "_part").agg(F.sum("_n").alias("_size"))
    offsets = parts.select(*group_cols, "_part", F.coalesce(F.sum("_size").over(earlier(Window.partitionBy(*group_cols).orderBy("_part"))), F.lit(0)).alias("_offset"))
    ranked = (
        counts.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(offsets, [*group_cols, "_part"])
        .withColumn("_first", F.col("_offset") + F.col("_within"))
        .where(F.col("_value").isNotNull())
    )
    ranked = ranked.join(brackets, group_cols) if group_cols else ranked.crossJoin(brackets)
    at = lambda rank: F.max(F.when((F.col("_first") <= F.col(rank)) & (F.col(rank) < F.col("_first") + F.col("_n")), F.col("_value")))
    picked = ranked.groupBy(*group_cols, "n", *(f"_frac{i}" for i in places)).agg(
        *(at(f"{side}{i}").alias(f"_at{side}{i}") for i in places for side in ("_lo", "_hi"))
    )
    result = lambda i: F.col(f"_at_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_at_hi{i}") - F.col(f"_at_lo{i}"))
    rows = F.array(*(F.struct(F.lit(float(p)).alias("p"), result(i).alias("value")) for i, p in enumerate(probs)))
    return picked.select(*group_cols, "n", F.explode(rows).alias("_q")).select(*group_cols, "_q.p", "_q.value", "n")


def quantile_columns(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact quantiles of several columns at once, one row per column with one field per name."""
    q = exact_quantiles(long_form(df, columns), ["column"], "value", probs)
    return q.groupBy("column").agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(nm) for p, nm in zip(probs, names)],
    )


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quantiles: one pass, bounded memory per task, rank error about n / accuracy."""
    stacked = long_form(df, columns).where(F.col("value").isNotNull())
    agg = stacked.groupBy("column").agg(
        F.percentile_approx("value", [float(p) for p in probs], accuracy).alias("_q")
    )
    return agg.select(
        "column",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))).alias("_z"),
    ).select("column", F.col("_z.p").alias("p"), F.col("_z.value").alias("value"))
