"""Order-dependent aggregates that stay distributed.

A window ordered over a whole group runs in one task, which does not survive a
group of billions of rows. The operators here split each group into range
buckets whose edges come from a mergeable quantile sketch, run the ordered
window inside each bucket, and add each bucket's offset from a small per-bucket
table. Results are exact; only the bucket edges are approximate, and they only
decide how the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _bucketed(df: DataFrame, group_cols: Sequence[str], lead: str, buckets: int) -> DataFrame:
    probs = [i / buckets for i in range(1, buckets)]
    sketch = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(lead), probs, 10_000).alias("_edges")
    )
    # Fixed values (``buckets`` of them per group): a sketch merged anew in another order could cut
    # elsewhere, and rows would then be offset by another bucket's total.
    edges = F.broadcast(df.sparkSession.createDataFrame(sketch.collect(), sketch.schema))
    tagged = df.join(edges, list(group_cols)) if group_cols else df.crossJoin(edges)
    bucket = F.size(F.filter(F.col("_edges"), lambda e: e < F.col(lead)))
    return tagged.withColumn("_bucket", F.when(F.col(lead).isNull(), F.lit(-1)).otherwise(bucket)).drop(
        "_edges"
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``<w>_before``: the sum of ``w`` over rows of the same group sorting strictly earlier.

    Rows must be unique on ``group_cols + order_cols``; the first order column must be
    numeric. Output keeps every input column.
    """
    group_cols = list(group_cols)
    tagged = _bucketed(df, group_cols, order_cols[0], buckets)
    inner = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = tagged.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(w).alias(f"_total_{w}") for w in weight_cols]
    )
    outer = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_total_{w}").over(outer), F.lit(0)).alias(f"_offset_{w}") for w in weight_cols],
    )
    within = tagged.select(
        "*", *[F.coalesce(F.sum(w).over(inner), F.lit(0)).alias(f"_within_{w}") for w in weight_cols]
    )
    out = within.join(offsets, [*group_cols, "_bucket"])
    return out.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_within_{w}") + F.col(f"_offset_{w}")).alias(f"{w}_before") for w in weight_cols],
    )


def row_ranks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str = "rank0",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add a 0-based row position within each group in ``order_cols`` order (ties must not exist)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(ones, group_cols, order_cols, ["_one"], buckets)
    return ranked.withColumnRenamed("_one_before", name).drop("_one")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str,
    rank_name: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (a total order), with a 1-based rank.

    Exact two-level top-k: rows are first ranked inside (group, hash of
    ``spread_col``) buckets, keeping ``k`` per bucket, so a group with millions of
    candidates is cut down in parallel before the final per-group ranking.
    """
    group_cols = list(group_cols)
    salted = df.withColumn("_spread", F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread)))
    first = Window.partitionBy(*group_cols, "_spread").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(first)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
    return ranked.drop("_spread", "_local")


def exact_auc(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ordered correctly, ties half.

    Rows with a null score or label are ignored. Returns group columns, positives,
    negatives and ``auc`` (NULL when a class is absent).
    """
    group_cols = list(group_cols)
    scored = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    per_score = scored.groupBy(*group_cols, score_col).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"),
        F.count_if(F.col(label_col) != 1).alias("_neg"),
    )
    ranked = running_totals(per_score, group_cols, [score_col], ["_neg"], buckets)
    pairs = ranked.groupBy(*group_cols).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_wins"),
    )
    return pairs.select(
        *group_cols,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )
