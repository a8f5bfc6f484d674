"""Declared schemas of the tables churnlens reads and writes."""

from pyspark.sql import types as T

PLAYER_MONTHS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("activity_month", T.DateType()),
    T.StructField("reg_date", T.DateType()),
    T.StructField("ftd_date", T.DateType()),
    T.StructField("qp_date", T.DateType()),
    T.StructField("brand_id", T.StringType()),
    T.StructField("ben_login_id", T.StringType()),
    T.StructField("player_reg_product", T.StringType()),
    T.StructField("total_deposit", T.DoubleType()),
    T.StructField("total_handle", T.DoubleType()),
    T.StructField("total_ngr", T.DoubleType()),
    T.StructField("partner_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CHURN_SCORES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("partner_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("score_ts", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("feature_total_deposit_log", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
])

LABEL_FEED = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

REFERENCE_VALUES = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SEGMENT_CONFIGS = T.StructType([
    T.StructField("partner_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("train_query", T.StringType()),
    T.StructField("target_col", T.StringType()),
    T.StructField("ref_bucket", T.StringType()),
])

TABLES = {
    "player_months": PLAYER_MONTHS,
    "churn_scores": CHURN_SCORES,
    "label_feed": LABEL_FEED,
    "reference_values": REFERENCE_VALUES,
    "segment_configs": SEGMENT_CONFIGS,
}

# Key columns that must never be null in each input table.
REQUIRED = {
    "player_months": ["account_id", "activity_month", "loaded_at"],
    "churn_scores": ["account_id", "feature_total_deposit_log", "model_version", "score", "score_ts"],
    "label_feed": ["account_id", "decided_at", "reason"],
    "reference_values": ["feature", "value"],
    "segment_configs": ["partner_id", "state", "target_col", "train_query"],
}

PREDICTION_COLUMNS = [
    "account_id", "partner_id", "state", "score_ts", "score", "label",
    "feature_total_deposit_log",
]
