"""Evaluation and monitoring of scored models over the held-out risk scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import times
from txnrisk.models.scorecard import BASE_ODDS, BASE_SCORE, POINTS_TO_DOUBLE_ODDS
from txnrisk.operators import metrics
from txnrisk.operators.customers import with_event_time
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.plans import reference_sql
from txnrisk.plans.features import PERIOD_CUTOFF
from txnrisk.session import run_dir
from txnrisk.sources import tables
from txnrisk.sources.sinks import write_table

LABEL = "is_high_risk"
SCORE = "risk_probability"
MODEL = "model_name"



def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.risk_scores(spark, data_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_metrics(_scores(spark, data_dir), [MODEL], LABEL, SCORE, 0.5)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scores(spark, data_dir), [MODEL], LABEL, SCORE)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the scored models; the chosen model's name is recorded for the scoring jobs."""
    board = metrics.leaderboard(_scores(spark, data_dir), LABEL, SCORE, MODEL, "logistic_regression")
    path = run_dir(spark, data_dir, "leaderboard")
    write_table(board, path)
    saved = spark.read.parquet(path)
    write_table(saved.where("chosen").select(MODEL), run_dir(spark, data_dir, "leaderboard_choice"))
    return saved


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scores(spark, data_dir).withColumn(
        "month", F.trunc(times.timestamp_utc_date("scored_at"), "month")
    )
    base = scored.groupBy(MODEL, "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.avg(SCORE).alias("mean_probability"),
    )
    auc = metrics.roc_auc(scored, [MODEL, "month"], LABEL, SCORE).select(MODEL, "month", "roc_auc")
    thr = metrics.threshold_metrics(scored, [MODEL, "month"], LABEL, SCORE).select(MODEL, "month", "precision", "recall")
    return base.join(auc, [MODEL, "month"], "left").join(thr, [MODEL, "month"], "left").select(
        MODEL, "month", F.col("rows").cast("long"), F.col("positives").cast("long"),
        (F.col("positives") / F.col("rows")).alias("positive_rate"), "mean_probability", "roc_auc",
        "precision", "recall",
    )


def _fixed_bin(p):
    """Bin 1-10 of a probability: bin k holds (k - 1) / 10 <= p < k / 10, and bin 10 also holds 1."""
    expr = F.lit(1)
    for k in range(1, 10):
        expr = expr + F.when(p >= F.lit(k / 10), 1).otherwise(0)
    return expr


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    cutoff = times.utc_instant(PERIOD_CUTOFF)
    scored = _scores(spark, data_dir).select(
        MODEL,
        F.when(F.col("scored_at") < cutoff, "baseline").otherwise("current").alias("_period"),
        _fixed_bin(F.col(SCORE)).alias("_bin"),
    )
    return metrics.binned_psi(scored, [MODEL], "_period", "_bin", 10)


def population_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of Amount and Value between the earlier and the later period, on baseline decile bins.

    The deduplicated (measure, period, value) cells are cached for the two passes
    over them (baseline deciles, then bin counts) and released; the PSI itself is
    computed from the per-bin counts, a table of measures x periods x 10 rows.
    """
    timed = with_event_time(
        tables.distinct_transactions(tables.transactions(spark, data_dir), ["Amount", "Value", "TransactionStartTime"])
    )
    cutoff = times.utc_instant(PERIOD_CUTOFF)
    tagged = timed.where(F.col("event_time").isNotNull()).withColumn(
        "_period", F.when(F.col("event_time") < cutoff, "baseline").otherwise("current")
    )
    cells = tagged.select(
        "_period",
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("x"))
                            for c in ["Amount", "Value"]])).alias("_c"),
    ).select("_period", "_c.measure", "_c.x").where(F.col("x").isNotNull()).persist()
    try:
        probs = [k / 10 for k in range(1, 10)]
        edges: dict[str, list[tuple[float, float]]] = {}
        for r in exact_quantiles(cells.where(F.col("_period") == "baseline"), ["measure"], "x", probs).collect():
            edges.setdefault(r.measure, []).append((r.p, r.value))
        bin_of = F.lit(None).cast("int")
        for measure, pairs in edges.items():
            values = [v for _, v in sorted(pairs)]
            above = sum((F.when(F.col("x") > F.lit(v), 1).otherwise(0) for v in values), F.lit(1))
            bin_of = F.when(F.col("measure") == measure, above).otherwise(bin_of)
        counts = (
            cells.select("measure", "_period", bin_of.alias("_bin"))
            .groupBy("measure", "_period", "_bin")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .collect()
        )
    finally:
        cells.unpersist()
    binned = spark.createDataFrame(
        [(r.measure, r._period, r._bin, r._rows) for r in counts],
        "measure string, _period string, _bin int, _rows long",
    )
    return metrics.binned_psi(binned, ["measure"], "_period", "_bin", 10, weight="_rows")


def credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard points from each risk probability: higher is safer.

    points = base + factor * ln(good:bad odds), factor = 20 / ln 2, anchored at
    600 points for 50:1 odds. Probabilities are clipped to [1e-6, 1 - 1e-6].
    """
    factor = POINTS_TO_DOUBLE_ODDS / math.log(2.0)
    offset = BASE_SCORE - factor * math.log(BASE_ODDS)
    p = F.least(F.greatest(F.col(SCORE), F.lit(1e-6)), F.lit(1 - 1e-6))
    points = F.lit(offset) + F.lit(factor) * F.log((1 - p) / p)
    scored = _scores(spark, data_dir).select("score_id", MODEL, "TransactionId", SCORE, F.round(points).cast("int").alias("credit_score"))
    return scored.withColumn(
        "risk_band",
        F.when(F.col("credit_score") >= 650, "A").when(F.col("credit_score") >= 600, "B")
        .when(F.col("credit_score") >= 550, "C").when(F.col("credit_score") >= 500, "D").otherwise("E"),
    )


def credit_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit scores on the scorecard's scale and lending bands from A (600 points and more) to E (below 480).

    Probabilities are kept within 0.001 and 0.999, so that the odds stay finite.
    """
    p = F.least(F.greatest(F.col(SCORE), F.lit(0.001)), F.lit(0.999))
    points = F.lit(BASE_SCORE) + F.lit(POINTS_TO_DOUBLE_ODDS) * F.log2((1 - p) / p / F.lit(BASE_ODDS))
    score = F.col("credit_score")
    return _scores(spark, data_dir).select(
        "score_id", MODEL, "TransactionId", F.when(F.col(SCORE).isNotNull(), F.round(points).cast("int")).alias("credit_score")
    ).withColumn(
        "band",
        F.when(score >= 600, "A").when(score >= 560, "B").when(score >= 520, "C").when(score >= 480, "D").when(score < 480, "E"),
    )


def approval_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cut-off of each model, how many applications are approved and how many of them are bad."""
    return metrics.approval_tradeoff(_scores(spark, data_dir), MODEL, LABEL, SCORE)


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the jobs above (tables registered as views).

_Q = reference_sql

_THRESHOLD_AGG = """
  CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN count(*) > 0 THEN count_if((risk_probability > 0.5) = (is_high_risk = 1)) / count(*) ELSE 0 END AS accuracy,
  coalesce(count_if(risk_probability > 0.5 AND is_high_risk = 1) / nullif(count_if(risk_probability > 0.5), 0), 0) AS precision,
  coalesce(count_if(risk_probability > 0.5 AND is_high_risk = 1) / nullif(count_if(is_high_risk = 1), 0), 0) AS recall"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT model_name, rows, accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score
FROM (SELECT model_name, {_THRESHOLD_AGG} FROM risk_scores GROUP BY model_name)"""

_PAIRWISE_AUC = """
  (SELECT (count_if(pos.risk_probability > neg.risk_probability) + 0.5 * count_if(pos.risk_probability = neg.risk_probability))
          / nullif(count(*), 0)
   FROM scored pos JOIN scored neg ON pos.g = neg.g AND pos.is_high_risk = 1 AND neg.is_high_risk = 0
   WHERE pos.g = groups.g)"""

ROC_AUC_SQL = f"""
WITH scored AS (SELECT model_name AS g, * FROM risk_scores),
groups AS (SELECT g, CAST(count_if(is_high_risk = 1) AS BIGINT) AS positives, CAST(count_if(is_high_risk = 0) AS BIGINT) AS negatives
           FROM scored GROUP BY g)
SELECT g AS model_name, positives, negatives, {_PAIRWISE_AUC} AS roc_auc FROM groups"""

MODEL_LEADERBOARD_SQL = f"""
WITH scored AS (SELECT model_name AS g, * FROM risk_scores),
groups AS (SELECT g FROM scored GROUP BY g),
auc AS (SELECT g AS model_name, {_PAIRWISE_AUC} AS roc_auc FROM groups),
thr AS ({CLASSIFICATION_METRICS_SQL}),
ranked AS (SELECT auc.model_name, roc_auc, accuracy, precision, recall, f1_score,
                  CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST,
                       CASE WHEN auc.model_name = 'logistic_regression' THEN 0 ELSE 1 END, auc.model_name) AS INTEGER) AS rank
           FROM auc JOIN thr USING (model_name))
SELECT *, rank = 1 AND roc_auc IS NOT NULL AS chosen FROM ranked"""

MONTHLY_BACKTEST_SQL = f"""
WITH scored AS (SELECT model_name || '|' || CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS g,
                       CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month, * FROM risk_scores),
groups AS (SELECT g, model_name, month, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(is_high_risk = 1) AS BIGINT) AS positives,
                  avg(risk_probability) AS mean_probability,
                  coalesce(count_if(risk_probability > 0.5 AND is_high_risk = 1) / nullif(count_if(risk_probability > 0.5), 0), 0) AS precision,
                  coalesce(count_if(risk_probability > 0.5 AND is_high_risk = 1) / nullif(count_if(is_high_risk = 1), 0), 0) AS recall
           FROM scored GROUP BY g, model_name, month)
SELECT model_name, month, rows, positives, positives / rows AS positive_rate, mean_probability,
       {_PAIRWISE_AUC} AS roc_auc, precision, recall
FROM groups"""

_PSI_STATUS = "CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.10 THEN 'stable' WHEN psi <= 0.20 THEN 'moderate' ELSE 'drift' END"

SCORE_STABILITY_SQL = f"""
WITH s AS (SELECT model_name, CASE WHEN scored_at < TIMESTAMPTZ '2026-01-15 00:00:00+00' THEN 'b' ELSE 'c' END AS period,
                  least(CAST(floor(risk_probability * 10) AS INTEGER) + 1, 10) AS raw_bin, risk_probability FROM risk_scores),
s2 AS (SELECT model_name, period, (SELECT max(k) FROM range(1, 11) r(k) WHERE (k - 1) / 10 <= risk_probability) AS bin FROM s),
tot AS (SELECT model_name, count_if(period = 'b') AS nb, count_if(period = 'c') AS nc FROM s2 GROUP BY model_name),
grid AS (SELECT model_name, nb, nc, k AS bin FROM tot, range(1, 11) r(k)),
terms AS (SELECT g.model_name, g.nb, g.nc,
                 (SELECT count(*) FROM s2 WHERE s2.model_name = g.model_name AND s2.period = 'b' AND s2.bin = g.bin) / nullif(g.nb, 0) + 0.0001 AS b,
                 (SELECT count(*) FROM s2 WHERE s2.model_name = g.model_name AND s2.period = 'c' AND s2.bin = g.bin) / nullif(g.nc, 0) + 0.0001 AS c
          FROM grid g),
agg AS (SELECT model_name, CAST(any_value(nb) AS BIGINT) AS baseline_rows, CAST(any_value(nc) AS BIGINT) AS current_rows,
               CASE WHEN any_value(nb) > 0 AND any_value(nc) > 0 THEN sum((c - b) * ln(c / b)) END AS psi
        FROM terms GROUP BY model_name)
SELECT model_name, baseline_rows, current_rows, psi, {_PSI_STATUS} AS status FROM agg"""

POPULATION_STABILITY_INDEX_SQL = f"""
WITH t AS (SELECT * FROM {_Q.TIMED_TRANSACTIONS_SQL} WHERE event_time IS NOT NULL),
cells AS (SELECT 'Amount' AS measure, Amount AS x, event_time FROM t WHERE Amount IS NOT NULL
          UNION ALL SELECT 'Value', Value, event_time FROM t WHERE Value IS NOT NULL),
tagged AS (SELECT measure, x, CASE WHEN event_time < TIMESTAMP '2026-01-15 00:00:00' THEN 'b' ELSE 'c' END AS period FROM cells),
edges AS (SELECT measure, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e FROM tagged WHERE period = 'b' GROUP BY measure),
binned AS (SELECT t.measure, t.period, 1 + len(list_filter(e.e, lambda v: t.x > v)) AS bin FROM tagged t JOIN edges e USING (measure)),
tot AS (SELECT measure, count_if(period = 'b') AS nb, count_if(period = 'c') AS nc FROM binned GROUP BY measure),
terms AS (SELECT tot.measure, nb, nc,
                 count_if(binned.period = 'b' AND binned.bin = k) / nb + 0.0001 AS b,
                 count_if(binned.period = 'c' AND binned.bin = k) / nc + 0.0001 AS c
          FROM tot, range(1, 11) r(k), binned WHERE binned.measure = tot.measure GROUP BY tot.measure, nb, nc, k),
agg AS (SELECT measure, CAST(any_value(nb) AS BIGINT) AS baseline_rows, CAST(any_value(nc) AS BIGINT) AS current_rows,
               sum((c - b) * ln(c / b)) AS psi FROM terms GROUP BY measure)
SELECT measure, baseline_rows, current_rows, psi, {_PSI_STATUS} AS status FROM agg"""

CREDIT_SCORE_BANDS_SQL = """
WITH p AS (SELECT *, greatest(0.001, least(0.999, risk_probability)) AS p FROM risk_scores),
s AS (SELECT *, CAST(round(600 + 20 * log2((1 - p) / p / 50)) AS INTEGER) AS credit_score FROM p)
SELECT score_id, model_name, TransactionId, credit_score,
       CASE WHEN credit_score >= 600 THEN 'A' WHEN credit_score >= 560 THEN 'B' WHEN credit_score >= 520 THEN 'C'
            WHEN credit_score >= 480 THEN 'D' ELSE 'E' END AS band
FROM s"""

APPROVAL_TRADEOFF_SQL = """
WITH c AS (SELECT DISTINCT model_name, risk_probability AS cutoff FROM risk_scores),
a AS (SELECT c.model_name, c.cutoff, count(*) AS approved, count_if(is_high_risk = 1) AS bad
      FROM c JOIN risk_scores r ON r.model_name = c.model_name AND r.risk_probability <= c.cutoff GROUP BY ALL),
t AS (SELECT model_name, count(*) AS n, count_if(is_high_risk = 1) AS b FROM risk_scores GROUP BY model_name)
SELECT model_name, cutoff, CAST(approved AS BIGINT) AS approved, approved / n AS approval_rate, CAST(bad AS BIGINT) AS bad_approved,
       bad / approved AS bad_rate, (approved - bad) / nullif(n - b, 0) - bad / nullif(b, 0) AS separation
FROM a JOIN t USING (model_name)"""
