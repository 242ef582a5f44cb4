"""Each report equals its DuckDB reference SQL on the small tables and on the odd-row tables."""

import os

import pytest

from tests.oracle import assert_same
from txnrisk.plans import customers as C
from txnrisk.plans import profiling as P

CASES = [
    ("preview", P.preview, P.PREVIEW_SQL, None, True),
    ("table_overview", P.table_overview, P.TABLE_OVERVIEW_SQL, ["column"], False),
    ("describe_numeric", P.describe_numeric, P.DESCRIBE_NUMERIC_SQL, ["column"], False),
    ("describe_categorical", P.describe_categorical, P.DESCRIBE_CATEGORICAL_SQL, ["column"], False),
    ("missing_counts", P.missing_counts, P.MISSING_COUNTS_SQL, ["column"], False),
    ("missing_map", P.missing_map, P.MISSING_MAP_SQL, ["day", "column"], False),
    ("amount_histogram", P.amount_histogram, P.AMOUNT_HISTOGRAM_SQL, ["column", "bin"], False),
    ("kernel_density", P.kernel_density, P.KERNEL_DENSITY_SQL, ["column", "k"], False),
    ("top_values", P.top_values, P.TOP_VALUES_SQL, ["column", "rank"], False),
    ("correlation_matrix", P.correlation_matrix, P.CORRELATION_MATRIX_SQL, ["col_a", "col_b"], False),
    ("collinear_pairs", P.collinear_pairs, P.COLLINEAR_PAIRS_SQL, ["col_a", "col_b"], False),
    ("box_stats", P.box_stats, P.BOX_STATS_SQL, ["column"], False),
    ("outlier_counts", P.outlier_counts, P.OUTLIER_COUNTS_SQL, ["column"], False),
    ("hourly_counts", P.hourly_counts, P.HOURLY_COUNTS_SQL, ["hour"], False),
    ("class_imbalance", P.class_imbalance, P.CLASS_IMBALANCE_SQL, None, False),
    ("fraud_rate_by_quartile", P.fraud_rate_by_quartile, P.FRAUD_RATE_BY_QUARTILE_SQL, ["band"], False),
    ("category_shares", P.category_shares, P.CATEGORY_SHARES_SQL, ["column", "rank"], False),
    ("customer_concentration", P.customer_concentration, P.CUSTOMER_CONCENTRATION_SQL, None, False),
    ("daypart_shares", P.daypart_shares, P.DAYPART_SHARES_SQL, ["daypart"], False),
    ("off_hour_share", P.off_hour_share, P.OFF_HOUR_SHARE_SQL, ["period"], False),
    ("feature_screen", P.feature_screen, P.FEATURE_SCREEN_SQL, ["column"], False),
    ("feature_gini", P.feature_gini, P.FEATURE_GINI_SQL, ["column"], False),
    ("parse_transaction_times", C.parse_transaction_times, C.PARSE_TRANSACTION_TIMES_SQL, ["TransactionId"], False),
    ("snapshot_date", C.snapshot_date, C.SNAPSHOT_DATE_SQL, None, False),
    ("rfm", C.rfm, C.RFM_SQL, ["CustomerId"], False),
    ("customer_aggregates", C.customer_aggregates, C.CUSTOMER_AGGREGATES_SQL, ["CustomerId"], False),
    ("customer_risk_profile", C.customer_risk_profile, C.CUSTOMER_RISK_PROFILE_SQL, ["CustomerId"], False),
    ("customer_time_habits", C.customer_time_habits, C.CUSTOMER_TIME_HABITS_SQL, ["CustomerId"], False),
    ("time_features", C.time_features, C.TIME_FEATURES_SQL, ["TransactionId"], False),
    ("calendar_features", C.calendar_features, C.CALENDAR_FEATURES_SQL, ["TransactionId"], False),
    ("amount_transforms", C.amount_transforms, C.AMOUNT_TRANSFORMS_SQL, ["TransactionId"], False),
    ("history_features", C.history_features, C.HISTORY_FEATURES_SQL, ["TransactionId"], False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, name, job, sql, key, ordered):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, key=key, ordered=ordered, rel=1e-7, abs_tol=1e-9)


from txnrisk.plans import evaluation as EV
from txnrisk.plans import features as FE

MODEL_CASES = [
    ("impute_median", FE.impute_median, FE.IMPUTE_MEDIAN_SQL, ["TransactionId"], False),
    ("impute_mode", FE.impute_mode, FE.IMPUTE_MODE_SQL, ["TransactionId"], False),
    ("standard_scale", FE.standard_scale, FE.STANDARD_SCALE_SQL, ["TransactionId"], False),
    ("one_hot_vocabulary", FE.one_hot_vocabulary, FE.ONE_HOT_VOCABULARY_SQL, ["feature", "value"], False),
    ("export_feature_matrix", FE.export_feature_matrix, FE.EXPORT_FEATURE_MATRIX_SQL, ["TransactionId", "feature"], False),
    ("woe_table", FE.woe_table, FE.WOE_TABLE_SQL, ["feature", "value"], False),
    ("iv_report", FE.iv_report, FE.IV_REPORT_SQL, ["Feature"], False),
    ("fraud_iv_report", FE.fraud_iv_report, FE.FRAUD_IV_REPORT_SQL, None, True),
    ("provider_fraud_profile", FE.provider_fraud_profile, FE.PROVIDER_FRAUD_PROFILE_SQL, ["ProviderId"], False),
    ("woe_encode", FE.woe_encode, FE.WOE_ENCODE_SQL, ["TransactionId"], False),
    ("label_distribution", FE.label_distribution, FE.LABEL_DISTRIBUTION_SQL, None, True),
    ("processed_table", FE.processed_table, FE.PROCESSED_TABLE_SQL, None, False),
    ("reload_customer_features", FE.reload_customer_features, FE.RELOAD_CUSTOMER_FEATURES_SQL, ["TransactionId"], False),
    ("classification_metrics", EV.classification_metrics, EV.CLASSIFICATION_METRICS_SQL, ["model_name"], False),
    ("roc_auc", EV.roc_auc, EV.ROC_AUC_SQL, ["model_name"], False),
    ("model_leaderboard", EV.model_leaderboard, EV.MODEL_LEADERBOARD_SQL, ["model_name"], False),
    ("monthly_backtest", EV.monthly_backtest, EV.MONTHLY_BACKTEST_SQL, ["model_name", "month"], False),
    ("score_stability", EV.score_stability, EV.SCORE_STABILITY_SQL, ["model_name"], False),
    ("credit_score_bands", EV.credit_score_bands, EV.CREDIT_SCORE_BANDS_SQL, ["score_id"], False),
    ("approval_tradeoff", EV.approval_tradeoff, EV.APPROVAL_TRADEOFF_SQL, ["model_name", "cutoff"], False),
    ("population_stability_index", EV.population_stability_index, EV.POPULATION_STABILITY_INDEX_SQL, ["measure"], False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,key,ordered", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
def test_model_job_matches_reference_sql(spark, data_root, folder, name, job, sql, key, ordered):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, key=key, ordered=ordered, rel=1e-7, abs_tol=1e-9)
