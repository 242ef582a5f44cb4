"""A credit scorecard: every model input in bands, each band with its weight of evidence and its points.

A transaction's points add up to its credit score, ``600 + 20 * log2(odds / 50)`` with odds good to bad, so a lender can
read off what each input contributed.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.models import classifiers
from txnrisk.models.classifiers import Setting
from txnrisk.operators.evidence import woe_expr
from txnrisk.operators.quantiles import quantile_columns
from txnrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SCORING_FIELD_ORDER

# Scale of credit scores: 600 points at 50:1 good:bad odds, 20 points to double the odds.
BASE_SCORE = 600.0
BASE_ODDS = 50.0
POINTS_TO_DOUBLE_ODDS = 20.0


def banded(df: DataFrame, label: str) -> DataFrame:
    """``label`` and the band of every model input, under the input's name.

    A category is its own band. Numbers fall into bands '1' to '4' between their quartiles, an edge belonging to
    the lower band. Nulls stay null.
    """
    edges = {r.column: r[2:] for r in quantile_columns(df, NUMERIC_FEATURES, [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}

    def quarter(column: str) -> Column:
        above = [(F.col(column) > edge).cast("int") for edge in edges.get(column, ()) if edge is not None]
        return sum(above, F.lit(1)).cast("string")

    bands = {c: F.col(c).cast("string") for c in CATEGORICAL_FEATURES}
    bands |= {c: F.when(F.col(c).isNotNull(), quarter(c)) for c in NUMERIC_FEATURES}
    return df.select(label, *[bands[c].alias(c) for c in SCORING_FIELD_ORDER])


def band_evidence(bands: DataFrame, label: str) -> DataFrame:
    """feature, band, rows and woe of every band that occurs, null bands included."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("band")) for c in SCORING_FIELD_ORDER]))
    counts = bands.select(label, cells.alias("_c")).groupBy("_c.feature", "_c.band").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 0).alias("_good"), F.count_if(F.col(label) == 1).alias("_bad")
    )
    totals = counts.groupBy("feature").agg(F.sum("_good").alias("_all_good"), F.sum("_bad").alias("_all_bad"))
    good = F.coalesce(F.try_divide("_good", "_all_good"), F.lit(0.0))
    bad = F.coalesce(F.try_divide("_bad", "_all_bad"), F.lit(0.0))
    return counts.join(totals, "feature").select("feature", "band", "rows", woe_expr(good, bad).alias("woe"))


def band_points(bands: DataFrame, evidence: DataFrame, label: str, partitions: int) -> DataFrame:
    """``evidence`` with the points of each band, from a logistic regression on the weights of evidence."""
    weighed = bands
    for c in SCORING_FIELD_ORDER:
        weights = evidence.where(F.col("feature") == c).select(F.col("band").alias("_band"), F.col("woe").alias(f"woe_{c}"))
        weighed = weighed.join(weights, F.col(c).eqNullSafe(F.col("_band")), "left").drop("_band")
    assembler = VectorAssembler(inputCols=[f"woe_{c}" for c in SCORING_FIELD_ORDER], outputCol="features")
    frame = assembler.transform(weighed).select(F.col(label).cast("double").alias("label"), "features")
    frame = frame.repartition(partitions).persist()
    try:
        model = classifiers.fit(Setting("logistic_regression", (("C", 1.0),)), frame)
    finally:
        frame.unpersist()
    factor = POINTS_TO_DOUBLE_ODDS / math.log(2)
    base = (BASE_SCORE - factor * (math.log(BASE_ODDS) + model.intercept)) / len(SCORING_FIELD_ORDER)
    slopes = [(c, -factor * float(w)) for c, w in zip(SCORING_FIELD_ORDER, model.coefficients)]
    slope = evidence.sparkSession.createDataFrame(slopes, "feature string, _slope double")
    return evidence.join(slope, "feature").select("feature", "band", "rows", "woe", (F.lit(base) + F.col("_slope") * F.col("woe")).alias("points"))
