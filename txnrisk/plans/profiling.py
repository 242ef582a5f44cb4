"""Exploratory profile of the transaction export.

Each function takes a session and a folder of Parquet tables and returns one
report as a DataFrame. Reports that describe the table "as delivered" keep
repeated deliveries; reports about transactions count each TransactionId once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions import times
from txnrisk.operators import customers, profile
from txnrisk.operators.quantiles import approx_quantiles as sketch_quantiles
from txnrisk.plans import reference_sql
from txnrisk.schemas import NUMERIC_COLUMNS, TEXT_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from txnrisk.sources import tables

MEASURES = ["CountryCode", "Amount", "Value", "PricingStrategy"]
AMOUNTS = ["Amount", "Value"]


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transactions(spark, data_dir)


def _distinct(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return tables.distinct_transactions(_stored(spark, data_dir), columns)


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("event_hour", times.utc_hour("TransactionStartTime"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(_stored(spark, data_dir), "TransactionId", 5)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_overview(_stored(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(_stored(spark, data_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_categorical(_stored(spark, data_dir), TEXT_COLUMNS)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(_stored(spark, data_dir))


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _stored(spark, data_dir).withColumn("day", times.utc_date("TransactionStartTime"))
    return profile.missing_map(df, "day")


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(_stored(spark, data_dir), AMOUNTS)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.kernel_density(_stored(spark, data_dir), AMOUNTS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(_stored(spark, data_dir), TEXT_COLUMNS, 10)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlations(_stored(spark, data_dir), NUMERIC_COLUMNS, ordered=True)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(_stored(spark, data_dir), NUMERIC_COLUMNS)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.hourly_counts(_with_hour(_stored(spark, data_dir)))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_imbalance(_distinct(spark, data_dir, ["FraudResult"]), "FraudResult")


def fraud_rate_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_by_quartile(_distinct(spark, data_dir, ["Amount", "FraudResult"]), "Amount", "FraudResult")


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.collinear_pairs(_distinct(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS, 0.9)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outlier_counts(_distinct(spark, data_dir, MEASURES), MEASURES)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_shares(_distinct(spark, data_dir, ["ProductCategory", "ChannelId"]), ["ProductCategory", "ChannelId"], 5)


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.concentration(_distinct(spark, data_dir, ["CustomerId"]), "CustomerId", heavy=100)


def daypart_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daypart_shares(_with_hour(_distinct(spark, data_dir, ["TransactionStartTime"])))


def off_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.off_hour_share(_with_hour(_distinct(spark, data_dir, ["TransactionStartTime"])))


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [c for c in TRANSACTION_COLUMNS if c != "CustomerId"]
    return profile.feature_screen(_distinct(spark, data_dir), columns, NUMERIC_COLUMNS)


def feature_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_gini(_distinct(spark, data_dir, MEASURES + ["FraudResult"]), MEASURES, "FraudResult")


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    return sketch_quantiles(_distinct(spark, data_dir, AMOUNTS), AMOUNTS, probs)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct(_stored(spark, data_dir), TEXT_COLUMNS)


PROFILE_SECTIONS = {
    "overview": table_overview,
    "numeric": describe_numeric,
    "categorical": describe_categorical,
    "missing": missing_counts,
    "missing_by_day": missing_map,
    "histogram": amount_histogram,
    "density": kernel_density,
    "top_values": top_values,
    "correlation": correlation_matrix,
    "box": box_stats,
    "outliers": outlier_counts,
    "hourly": hourly_counts,
    "dayparts": daypart_shares,
    "off_hours": off_hour_share,
    "imbalance": class_imbalance,
    "fraud_by_quartile": fraud_rate_by_quartile,
    "category_shares": category_shares,
    "concentration": customer_concentration,
}


def profile_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole exploratory profile: writes every section and returns an index of them.

    Each section is written as its own Parquet table under ``out_dir`` (by default
    the job folder in the shared working folder). The returned table lists the
    sections with their row counts and locations.
    """
    from txnrisk.session import run_dir
    from txnrisk.sources.sinks import write_table

    out_dir = out_dir or run_dir(spark, data_dir, "profile")
    rows = []
    for name, job in PROFILE_SECTIONS.items():
        path = f"{out_dir}/{name}"
        write_table(job(spark, data_dir), path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows long, path string")


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the reports above (tables registered as views).

_Q = reference_sql

PREVIEW_SQL = "SELECT DISTINCT * FROM transactions ORDER BY TransactionId LIMIT 5"

TABLE_OVERVIEW_SQL = _Q.union_all(
    f"SELECT '{f.name}' AS \"column\", {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) AS total_rows FROM transactions"
    for i, f in enumerate(TRANSACTION_SCHEMA.fields)
)

DESCRIBE_NUMERIC_SQL = _Q.union_all(
    f"SELECT '{c}' AS \"column\", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS x FROM transactions)"
    for c in NUMERIC_COLUMNS
)

_TEXT_CELLS = _Q.union_all(
    f"SELECT '{c}' AS col, {c} AS v FROM transactions WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS
)
_TEXT_NAMES = ", ".join(f"('{c}')" for c in TEXT_COLUMNS)

DESCRIBE_CATEGORICAL_SQL = f"""
WITH counts AS (SELECT col, v, count(*) AS n FROM ({_TEXT_CELLS}) GROUP BY col, v),
summary AS (
  SELECT col, sum(n) AS cnt, count(*) AS uniq, first(v ORDER BY n DESC, v) AS top, max(n) AS freq
  FROM counts GROUP BY col)
SELECT names.col AS "column", CAST(coalesce(cnt, 0) AS BIGINT) AS count, CAST(coalesce(uniq, 0) AS BIGINT) AS "unique",
       top, CAST(freq AS BIGINT) AS freq
FROM (VALUES {_TEXT_NAMES}) AS names(col) LEFT JOIN summary USING (col)"""

MISSING_COUNTS_SQL = f"""
SELECT * FROM ({_Q.union_all(
    f"SELECT '{c}' AS \"column\", CAST(count_if({c} IS NULL) AS BIGINT) AS missing, "
    f"count_if({c} IS NULL) / count(*) AS missing_share FROM transactions"
    for c in TRANSACTION_COLUMNS
)}) WHERE missing > 0"""

MISSING_MAP_SQL = f"""
WITH t AS (SELECT *, CAST({_Q.EVENT_TIME_SQL} AS DATE) AS day FROM transactions)
{_Q.union_all(
    f"SELECT day, '{c}' AS \"column\", count(*) AS rows, CAST(count_if({c} IS NULL) AS BIGINT) AS missing, "
    f"count_if({c} IS NULL) / count(*) AS missing_share FROM t GROUP BY day"
    for c in TRANSACTION_COLUMNS
)}"""

_AMOUNT_CELLS = _Q.union_all(
    f"SELECT '{c}' AS col, {c} AS x FROM transactions WHERE {c} IS NOT NULL" for c in AMOUNTS
)

_HISTOGRAM_LAYOUT = f"""
cells AS ({_AMOUNT_CELLS}),
stats AS (
  SELECT col, count(*) AS n, min(x) AS lo, max(x) AS hi,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
  FROM cells GROUP BY col),
widths AS (
  SELECT *, least(greatest(2 * iqr / pow(n, 1.0 / 3), (hi - lo) / sqrt(n) / 2), (hi - lo) / (log2(n) + 1)) AS w0
  FROM stats),
layout AS (
  SELECT col, n,
         CASE WHEN hi = lo THEN lo - 0.5 ELSE lo END AS lo,
         CASE WHEN hi = lo THEN hi + 0.5 ELSE hi END AS hi,
         CASE WHEN hi = lo THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) / w0) AS BIGINT)) END AS bins
  FROM widths),
edges AS (
  SELECT col, n, bins, b AS bin, lo + (hi - lo) * (b - 1) / bins AS lower,
         CASE WHEN b = bins THEN hi ELSE lo + (hi - lo) * b / bins END AS upper, (hi - lo) / bins AS width
  FROM layout, range(1, bins + 1) AS r(b))"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH {_HISTOGRAM_LAYOUT}
SELECT e.col AS "column", CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       CAST(count(c.x) AS BIGINT) AS count
FROM edges e LEFT JOIN cells c
  ON c.col = e.col AND c.x >= e.lower AND (c.x < e.upper OR (e.bin = e.bins AND c.x <= e.upper))
GROUP BY e.col, e.bin, e.lower, e.upper"""

KERNEL_DENSITY_SQL = f"""
WITH {_HISTOGRAM_LAYOUT},
kstats AS (
  SELECT col, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
  FROM cells GROUP BY col HAVING count(*) >= 2 AND max(x) > min(x)),
grid AS (
  SELECT k.col, k.n, k.h, g AS k, k.lo + g * (k.hi - k.lo) / 199 AS grid,
         (SELECT max(width) FROM edges e WHERE e.col = k.col) AS w
  FROM kstats k, range(0, 200) AS r(g))
SELECT g.col AS "column", CAST(g.k AS INTEGER) AS k, g.grid,
       sum(exp(-0.5 * pow((g.grid - c.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density,
       sum(exp(-0.5 * pow((g.grid - c.x) / g.h, 2))) / sqrt(2 * pi()) / g.h * g.w AS scaled
FROM grid g JOIN cells c ON c.col = g.col
GROUP BY g.col, g.k, g.grid, g.n, g.h, g.w"""

TOP_VALUES_SQL = f"""
SELECT col AS "column", CAST(rnk AS INTEGER) AS rank, v AS value, CAST(n AS BIGINT) AS count FROM (
  SELECT col, v, n, row_number() OVER (PARTITION BY col ORDER BY n DESC, v) AS rnk
  FROM (SELECT col, v, count(*) AS n FROM ({_TEXT_CELLS}) GROUP BY col, v))
WHERE rnk <= 10"""


def _pair_sql(a: str, b: str, source: str) -> str:
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) >= 2 AND min(xa) < max(xa) AND min(xb) < max(xb) "
        f"THEN greatest(-1.0, least(1.0, corr(xa, xb))) END AS r "
        f"FROM (SELECT CAST({a} AS DOUBLE) AS xa, CAST({b} AS DOUBLE) AS xb FROM {source} "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    )


CORRELATION_MATRIX_SQL = _Q.union_all(
    _pair_sql(a, b, "transactions") for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS
)

_UNORDERED = [(a, b) for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i + 1:]]

COLLINEAR_PAIRS_SQL = f"""
WITH pairs AS ({_Q.union_all(
    f"SELECT {i} AS pos, * FROM ({_pair_sql(a, b, _Q.DISTINCT_TRANSACTIONS_SQL)})" for i, (a, b) in enumerate(_UNORDERED)
)})
SELECT col_a, col_b, r, abs(r) AS abs_r, coalesce(abs(r) >= 0.9, false) AS redundant,
       CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, pos) AS INTEGER) AS rank
FROM pairs"""

BOX_STATS_SQL = _Q.union_all(
    f"""SELECT '{c}' AS "column", q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT min(CAST({c} AS DOUBLE)) FROM transactions WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(CAST({c} AS DOUBLE)) FROM transactions WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM transactions
         WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3 FROM transactions WHERE {c} IS NOT NULL)"""
    for c in NUMERIC_COLUMNS
)

OUTLIER_COUNTS_SQL = _Q.union_all(
    f"""SELECT '{c}' AS "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence, below, above, (below + above) / n AS outlier_share
FROM (SELECT q1, q3, n,
        (SELECT CAST(count(*) AS BIGINT) FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE {c} < q1 - 1.5 * (q3 - q1)) AS below,
        (SELECT CAST(count(*) AS BIGINT) FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE {c} > q3 + 1.5 * (q3 - q1)) AS above
      FROM (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3,
                   count(*) AS n FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE {c} IS NOT NULL))"""
    for c in MEASURES
)

_HOUR_SQL = "hour(event_time)"

HOURLY_COUNTS_SQL = f"""
SELECT CAST(h AS INTEGER) AS hour, CAST(count(t.event_time) AS BIGINT) AS transactions
FROM range(0, 24) AS r(h) LEFT JOIN {_Q.STORED_TIMED_SQL} t ON hour(t.event_time) = h
GROUP BY h"""

CLASS_IMBALANCE_SQL = f"""
SELECT CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
       CASE WHEN p + n > 0 THEN p / (p + n) END AS positive_rate, CASE WHEN p > 0 THEN n / p END AS negatives_per_positive
FROM (SELECT count_if(FraudResult = 1) AS p, count_if(FraudResult = 0) AS n FROM {_Q.DISTINCT_TRANSACTIONS_SQL})"""

FRAUD_RATE_BY_QUARTILE_SQL = f"""
WITH t AS (SELECT Amount, FraudResult FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE Amount IS NOT NULL),
q AS (SELECT quantile_cont(Amount, 0.25) AS q25, quantile_cont(Amount, 0.5) AS q50, quantile_cont(Amount, 0.75) AS q75 FROM t),
b AS (SELECT CASE WHEN Amount <= q25 THEN 1 WHEN Amount <= q50 THEN 2 WHEN Amount <= q75 THEN 3 ELSE 4 END AS band,
             FraudResult FROM t, q),
edges AS (SELECT 1 AS band, NULL::DOUBLE AS lower, q25 AS upper FROM q UNION ALL SELECT 2, q25, q50 FROM q
          UNION ALL SELECT 3, q50, q75 FROM q UNION ALL SELECT 4, q75, NULL::DOUBLE FROM q)
SELECT CAST(bands.band AS INTEGER) AS band, lower, upper, CAST(count(b.band) AS BIGINT) AS transactions,
       CAST(count_if(b.FraudResult = 1) AS BIGINT) AS frauds,
       CASE WHEN count(b.band) > 0 THEN count_if(b.FraudResult = 1) / count(b.band) END AS fraud_rate
FROM (VALUES (1), (2), (3), (4)) AS bands(band) LEFT JOIN edges USING (band) LEFT JOIN b ON b.band = bands.band
GROUP BY bands.band, lower, upper"""

CATEGORY_SHARES_SQL = f"""
WITH cells AS ({_Q.union_all(
    f"SELECT '{c}' AS col, {c} AS v FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE {c} IS NOT NULL"
    for c in ["ProductCategory", "ChannelId"]
)}),
counts AS (SELECT col, v, count(*) AS n, row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, v) AS rnk
           FROM cells GROUP BY col, v),
folded AS (SELECT col, CASE WHEN rnk <= 5 THEN v ELSE 'Other' END AS value, least(rnk, 6) AS rank, n FROM counts)
SELECT col AS "column", value, CAST(rank AS INTEGER) AS rank, CAST(sum(n) AS BIGINT) AS transactions,
       sum(n) / (SELECT count(*) FROM cells c2 WHERE c2.col = folded.col) AS share
FROM folded GROUP BY col, value, rank"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH c AS (SELECT CustomerId, count(*) AS n FROM {_Q.DISTINCT_TRANSACTIONS_SQL} WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(max(n) AS BIGINT) AS max_transactions,
       first(CustomerId ORDER BY n DESC, CustomerId) AS top_customer, max(n) / sum(n) AS top_share,
       CAST(count_if(n > 100) AS BIGINT) AS heavy_customers, CAST(count_if(n = 1) AS BIGINT) AS single_customers
FROM c"""

DAYPART_SHARES_SQL = f"""
WITH t AS (SELECT hour(event_time) AS h FROM {_Q.TIMED_TRANSACTIONS_SQL} WHERE event_time IS NOT NULL),
p AS (SELECT * FROM (VALUES ('00-05', 0, 5), ('06-09', 6, 9), ('10-17', 10, 17), ('18-20', 18, 20), ('21-23', 21, 23))
      AS p(daypart, lo, hi))
SELECT daypart, CAST(count(t.h) AS BIGINT) AS transactions, count(t.h) / (SELECT count(*) FROM t) AS share
FROM p LEFT JOIN t ON t.h BETWEEN p.lo AND p.hi GROUP BY daypart"""

OFF_HOUR_SHARE_SQL = f"""
WITH t AS (SELECT hour(event_time) AS h FROM {_Q.TIMED_TRANSACTIONS_SQL} WHERE event_time IS NOT NULL)
SELECT 'normal' AS period, CAST(count_if(h >= 6 AND h < 20) AS BIGINT) AS transactions,
       count_if(h >= 6 AND h < 20) / count(*) AS share FROM t
UNION ALL
SELECT 'off_hours', CAST(count_if(h < 6 OR h >= 20) AS BIGINT), count_if(h < 6 OR h >= 20) / count(*) FROM t"""

_SCREEN_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != "CustomerId"]
_COLLINEAR_UNION = _Q.union_all(
    f"SELECT * FROM ({_pair_sql(a, b, _Q.DISTINCT_TRANSACTIONS_SQL)})" for a, b in _UNORDERED
)

FEATURE_SCREEN_SQL = f"""
WITH t AS {_Q.DISTINCT_TRANSACTIONS_SQL},
cells AS ({_Q.union_all(
    f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS v, CustomerId AS cust FROM t WHERE {c} IS NOT NULL"
    for c in _SCREEN_COLUMNS
)}),
per_value AS (SELECT col, v, count(*) AS txns, count(DISTINCT cust) AS custs FROM cells GROUP BY col, v),
per_col AS (SELECT col, sum(txns) AS non_null, count(*) AS dist, max(txns) >= 2 AS repeats, max(custs) <= 1 AS one_cust
            FROM per_value GROUP BY col),
corr AS ({_COLLINEAR_UNION}),
collinear AS (SELECT DISTINCT c AS col FROM (SELECT col_a AS c FROM corr WHERE abs(r) >= 0.9
                                             UNION ALL SELECT col_b FROM corr WHERE abs(r) >= 0.9)),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _SCREEN_COLUMNS)}) AS n(col)),
flags AS (
  SELECT names.col, CAST(coalesce(non_null, 0) AS BIGINT) AS non_null, CAST(coalesce(dist, 0) AS BIGINT) AS dist,
         coalesce(repeats AND one_cust, false) AS customer_redundant, collinear.col IS NOT NULL AS collinear
  FROM names LEFT JOIN per_col USING (col) LEFT JOIN collinear USING (col))
SELECT col AS "column", non_null, dist AS "distinct", dist = non_null AND non_null > 0 AS "unique",
       dist > 0.1 * non_null AS high_cardinality, dist <= 1 AS constant, customer_redundant, collinear,
       (dist = non_null AND non_null > 0) OR dist > 0.1 * non_null OR dist <= 1 OR customer_redundant OR collinear AS exclude
FROM flags"""

FEATURE_GINI_SQL = f"""
WITH cells AS ({_Q.union_all(
    f"SELECT '{c}' AS col, CAST({c} AS DOUBLE) AS x, FraudResult AS y FROM {_Q.DISTINCT_TRANSACTIONS_SQL} "
    f"WHERE {c} IS NOT NULL AND FraudResult IS NOT NULL"
    for c in MEASURES
)}),
per_value AS (SELECT col, x, count_if(y = 1) AS pos, count_if(y <> 1) AS neg FROM cells GROUP BY col, x),
ranked AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY col ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                     AS neg_before FROM per_value),
agg AS (SELECT col, sum(pos) AS p, sum(neg) AS n, sum(pos * (neg_before + neg / 2.0)) AS wins FROM ranked GROUP BY col)
SELECT col AS "column", CAST(p + n AS BIGINT) AS rows, CASE WHEN p > 0 AND n > 0 THEN wins / (p * n) END AS auc,
       CASE WHEN p > 0 AND n > 0 THEN 2 * wins / (p * n) - 1 END AS gini
FROM agg"""
