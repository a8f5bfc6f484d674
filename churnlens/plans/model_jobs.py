"""Training, scoring and segment jobs of the early-churn model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.models.churn_model import fit_churn, input_names, with_churn_score
from churnlens.models.segment_clusters import cluster_segments, segment_profiles
from churnlens.models.segment_models import WEIGHTS, fit_segments, with_segment_score
from churnlens.operators import lifetimes as lt
from churnlens.operators import metrics as mt
from churnlens.operators.inputs import model_input_check as check_inputs
from churnlens.plans import common
from churnlens.plans.monitoring_jobs import health_flags
from churnlens.session import job, materialize, output_path, run_id, work_path
from churnlens.sources import write_json_row, write_lines, write_partitioned, write_table
from churnlens.sources.reference_samples import read_reference_samples, write_reference_samples

MONITORED = ["total_deposit_log", "total_handle_log", "abs_ngr_log"]
PREDICTION_SCHEMA = ("account_id bigint, partner_id string, state string, score_ts timestamp, score double, "
                     "label int, feature_total_deposit_log double")
REGISTRY = f"partner_id string, state string, target_col string, n_train bigint, status string, auc_roc double, weights {WEIGHTS}, run_id string"
SEGMENT = lt.SEGMENT
_TRAINED: dict = {}
_FLEET: dict = {}


def feature_name_table(features: DataFrame, categorical=None, numeric=None) -> DataFrame:
    """(position, feature_name): one indicator per stored category level, then the numeric features.

    Levels are ordered by code point with the null level, named 'nan', last; the
    level table is small (distinct levels), so positions come from a window over it.
    """
    categorical = list(categorical or lt.CATEGORICAL_FEATURES)
    numeric = list(numeric or lt.NUMERIC_FEATURES)
    spark = features.sparkSession
    levels = features.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_ci"), F.lit(c).alias("_col"), F.col(c).cast("string").alias("_v"))
        for i, c in enumerate(categorical)])).alias("_x")).select("_x.*").distinct()
    levels = levels.select("_ci", F.col("_v").isNull().cast("int").alias("_null"), "_v",
                           F.concat(F.lit("cat__"), F.col("_col"), F.lit("_"),
                                    F.coalesce(F.col("_v"), F.lit("nan"))).alias("feature_name"))
    nums = spark.createDataFrame(
        [(len(categorical) + j, 0, None, f"remainder__{c}") for j, c in enumerate(numeric)],
        "_ci int, _null int, _v string, feature_name string")
    w = Window.orderBy("_ci", "_null", "_v")
    return levels.unionByName(nums).select(
        (F.row_number().over(w) - 1).cast("int").alias("position"), "feature_name")


@job
def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's expanded input names in vector order, also written as text lines."""
    names = feature_name_table(common.first_month_features(spark, data_dir))
    out = work_path(spark, "feature_names", run_id())
    write_table(names.coalesce(1), out)
    written = spark.read.parquet(out)
    write_lines(written, "feature_name", out + "_txt", order_by="position")
    return written


@job
def model_input_check(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Missing, infinite and unseen model inputs of accounts that started at ``cutoff`` or later."""
    months = common.account_lifetimes(spark, data_dir).select("account_id", "first_month")
    return check_inputs(common.first_month_features(spark, data_dir).drop("first_month").join(months, "account_id"), cutoff)


def early_churn_training_job(spark: SparkSession, features: DataFrame, output: str, params: dict | None = None,
                             seed: int = 42, test: float = 0.2) -> DataFrame:
    """Train on a stratified 80% of accounts, report holdout quality, save model and side tables.

    Writes below ``output``: the model (pipeline, column lists, parameters),
    feature names as text, the classification report and the ROC curve.
    """
    folds = lt.stratified_split(features, "quick_churn", test, seed).persist()
    train = folds.where(F.col("fold") == "train")
    holdout = folds.where(F.col("fold") == "test")
    model = fit_churn(train, **(params or {}))
    model.write().overwrite().save(f"{output}/model")
    names = spark.createDataFrame(list(enumerate(input_names(model))), "position int, feature_name string")
    write_lines(names, "feature_name", f"{output}/feature_names", order_by="position")
    scored = with_churn_score(holdout, model).withColumn("label", F.col("quick_churn"))
    write_table(scored.select("account_id", "score", "label"), f"{output}/holdout_scores")
    scored = spark.read.parquet(f"{output}/holdout_scores")
    cm = mt.confusion_matrix(scored, 0.5)
    write_table(mt.classification_report(cm).coalesce(1), f"{output}/classification_report")
    write_table(mt.roc_curve(scored), f"{output}/roc_curve")
    rk = mt.ranking_metrics(scored).withColumn("_k", F.lit(1))
    br = mt.brier_score(scored).withColumn("_k", F.lit(1))
    counts = folds.groupBy().agg(F.count_if(F.col("fold") == "train").alias("n_train"),
                                 F.count_if(F.col("fold") == "test").alias("n_test")).withColumn("_k", F.lit(1))
    row = (counts.join(rk, "_k").join(br, "_k").join(cm.withColumn("_k", F.lit(1)), "_k")
           .select(F.col("n_train").cast("long"), F.col("n_test").cast("long"), "auc_roc", "auc_pr", "brier",
                   "tn", "fp", "fn", "tp"))
    write_table(row.coalesce(1), f"{output}/holdout_metrics")
    folds.unpersist()
    return spark.read.parquet(f"{output}/holdout_metrics")


@job
def early_churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout quality of the early quick-churn classifier (400 boosting rounds)."""
    out = work_path(spark, "early_churn_training", run_id())
    return early_churn_training_job(spark, common.first_month_features(spark, data_dir), out)


def rolling_churn_training_job(panel: DataFrame, cutoff: dt.date, output: str, params: dict | None = None) -> DataFrame:
    """Train on the months whose outcome was known before ``cutoff``, and test on the months from then on.

    ``panel`` is that of :func:`churnlens.operators.lifetimes.monthly_churn_panel`.  A month's outcome is known three
    months later, so the months right before the cutoff are in neither part.  Writes the model and its metrics below ``output``.
    """
    spark = panel.sparkSession
    known = panel.where("churn_next_3 is not null")
    train = known.where(F.add_months("activity_month", 3) < F.lit(cutoff))
    test = known.where(F.col("activity_month") >= F.lit(cutoff))
    inputs = [c for c in panel.columns if c not in ("account_id", "activity_month", "churn_next_3")]
    model = fit_churn(train, "churn_next_3", numeric=inputs, categorical=(), **(params or {}))
    model.write().overwrite().save(f"{output}/model")
    scored = materialize(with_churn_score(test, model).select("score", F.col("churn_next_3").alias("label")))
    counts = scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("churn_rate")).first()
    ranks, brier = mt.ranking_metrics(scored).first(), mt.brier_score(scored).first()
    row = (train.count(), counts.n_test, counts.churn_rate, ranks and ranks.auc_roc, ranks and ranks.auc_pr, brier and brier.brier)
    metrics = spark.createDataFrame([row], "n_train long, n_test long, churn_rate double, auc_roc double, auc_pr double, brier double")
    write_table(metrics.coalesce(1), f"{output}/metrics")
    return spark.read.parquet(f"{output}/metrics")


@job
def rolling_churn_training(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Quality of a model of churn in the next three months on months after those it was trained on."""
    panel = materialize(lt.monthly_churn_panel(common.clean_activity(spark, data_dir)))
    return rolling_churn_training_job(panel, cutoff, work_path(spark, "rolling_churn_training", run_id()))


def train_segment_model_job(spark: SparkSession, features: DataFrame, output: str, partner_id=None, state=None,
                            target: str = "quick_churn", numeric=None, categorical=None,
                            params: dict | None = None) -> DataFrame:
    """Fit on all rows of one segment (or all accounts), save the model and in-sample metrics beside it."""
    rows = features
    if partner_id is not None:
        rows = rows.where(F.col("partner_id") == F.lit(partner_id))
    if state is not None:
        rows = rows.where(F.col("state") == F.lit(state))
    columns = {k: v for k, v in (("numeric", numeric), ("categorical", categorical)) if v}
    model = fit_churn(rows, target, **columns, **(params or {}))
    model.write().overwrite().save(f"{output}/model")
    scored = with_churn_score(rows, model).withColumn("label", F.col(target))
    rk = mt.ranking_metrics(scored).withColumn("_k", F.lit(1))
    br = mt.brier_score(scored).withColumn("_k", F.lit(1))
    metrics = rk.join(br, "_k").select(F.col("n").cast("long").alias("n_train"), "auc_roc", "auc_pr", "brier")
    write_table(metrics.coalesce(1), f"{output}/metrics_table")
    row = spark.read.parquet(f"{output}/metrics_table")
    write_json_row(spark, row.first().asDict(), f"{output}/metrics")
    return row


@job
def train_segment_model(spark: SparkSession, data_dir: str, partner_id=None, state=None) -> DataFrame:
    """In-sample metrics of the early-churn model fitted on all accounts (or one segment)."""
    out = work_path(spark, "segment_model", run_id())
    row = train_segment_model_job(spark, common.first_month_features(spark, data_dir), out, partner_id, state)
    _TRAINED[(spark.sparkContext.applicationId, data_dir.rstrip("/"))] = f"{out}/model"
    return row


def default_score_ts(clean: DataFrame) -> dt.datetime:
    """02:00 UTC on the first day after the latest clean activity month (a nightly run time)."""
    last = clean.agg(F.max("activity_month")).first()[0]
    nxt = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, 2, 0, tzinfo=dt.timezone.utc)


def in_utc(moment: dt.datetime) -> dt.datetime:
    """A moment in UTC; one without a time zone is meant in UTC."""
    return moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment.astimezone(dt.timezone.utc)


def batch_scoring_job(spark: SparkSession, features: DataFrame, model_path: str, score_ts: dt.datetime,
                      output: str) -> DataFrame:
    """Score every account with a saved model; append-safe write partitioned by score date then partner."""
    score_ts = in_utc(score_ts)
    scored = with_churn_score(features.select("account_id", *lt.NUMERIC_FEATURES, *lt.CATEGORICAL_FEATURES,
                                              "partner_id", "state"), PipelineModel.load(model_path))
    rows = scored.select("account_id", "partner_id", "state", F.lit(score_ts).alias("score_ts"), "score",
                         F.lit(None).cast("int").alias("label"),
                         F.col("total_deposit_log").alias("feature_total_deposit_log"))
    write_partitioned(rows.withColumn("score_date", F.to_date("score_ts")), output, ["score_date", "partner_id"])
    day = score_ts.date()
    return (spark.read.schema(f"{PREDICTION_SCHEMA}, score_date date").parquet(output).where(F.col("score_date") == F.lit(day))
                 .select("account_id", "partner_id", "state", "score_ts", "score", "label",
                         "feature_total_deposit_log"))


@job
def batch_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None, score_ts=None) -> DataFrame:
    """Nightly scores of every clean account from the model of :func:`train_segment_model`."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if model_path is None:
        if key not in _TRAINED:
            train_segment_model(spark, data_dir)
        model_path = _TRAINED[key]
    clean = common.clean_activity(spark, data_dir)
    ts = score_ts or default_score_ts(clean)
    out = output_path(spark, "score_store", common.data_tag(data_dir))
    return batch_scoring_job(spark, common.first_month_features(spark, data_dir), model_path, ts, out)


def reference_sample(features: DataFrame, columns=None) -> DataFrame:
    """(feature, value) rows of the monitored training features, nulls left out."""
    columns = list(columns or MONITORED)
    return features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_x")).select("_x.*").where(F.col("value").isNotNull())


@job
def reference_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training values of monitored features, written as a table partitioned by feature."""
    out = work_path(spark, "reference_sample", run_id())
    write_table(reference_sample(common.first_month_features(spark, data_dir)), out, ["feature"])
    return spark.read.parquet(out).select("feature", "value")


def config_check(configs: DataFrame, raw: DataFrame) -> DataFrame:
    """Validate segment configs: repeats, conflicts, targets, reference locations, data coverage."""
    per = configs.groupBy("partner_id", "state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("train_query", "target_col", "ref_bucket")).alias("_variants"),
        F.bool_and(F.col("target_col").isin("quick_churn", "churned")).alias("target_valid"),
        F.bool_or(F.col("ref_bucket").isNotNull() & (F.trim(F.col("ref_bucket")) != "")).alias("has_reference"))
    # count_distinct skips a struct only when it is null itself, so null fields still count as variants.
    accounts = (raw.where(F.col("partner_id").isNotNull() & F.col("state").isNotNull())
                   .groupBy("partner_id", "state").agg(F.countDistinct("account_id").alias("n_accounts")))
    return (per.join(accounts, ["partner_id", "state"], "left")
               .select("partner_id", "state", F.col("n_rows").cast("long"),
                       (F.col("_variants") > 1).alias("conflicting"),
                       F.coalesce("target_valid", F.lit(False)).alias("target_valid"),
                       F.coalesce("has_reference", F.lit(False)).alias("has_reference"),
                       F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts")))


@job
def segment_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-flight validation of the segment config table."""
    return config_check(common.segment_configs(spark, data_dir), common.raw_activity(spark, data_dir))


def segment_retraining_job(spark: SparkSession, features: DataFrame, lifetimes: DataFrame, configs: DataFrame,
                           registry: str, flags: DataFrame | None = None, max_iter: int = 100) -> DataFrame:
    """Train one versioned model per configured segment; append the run to the model registry.

    Training rows are selected by segment key (not by config query text); the
    target is the config's target column.  With ``flags`` only segments flagged
    for retraining are trained and the others are recorded as 'not_flagged'.
    """
    rid = run_id()
    cfg = configs.dropDuplicates(SEGMENT).select(*SEGMENT, "target_col")
    wanted = cfg if flags is None else cfg.join(flags.where("retrain_segment").select(*SEGMENT).distinct(), SEGMENT, "left_semi")
    labels = lifetimes.select("account_id", F.col("quick_churn").alias("_qc"), F.col("churned").alias("_ch"))
    target = F.when(F.col("target_col") == "churned", F.col("_ch")).when(F.col("target_col") == "quick_churn", F.col("_qc"))
    rows = materialize(features.drop("quick_churn", "churned").join(labels, "account_id").join(wanted, SEGMENT)
                               .select("account_id", *SEGMENT, *lt.NUMERIC_FEATURES, *lt.CATEGORICAL_FEATURES, target.alias("label")))
    sizes = rows.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("n_train"), (F.min("label") < F.max("label")).alias("both"))
    trained = rows.join(sizes.where("both"), SEGMENT, "left_semi")
    models = materialize(fit_segments(trained, "label", max_iter))
    quality = mt.ranking_metrics(with_segment_score(trained, models), by=SEGMENT).select(*SEGMENT, "auc_roc")
    status = F.when(F.col("skipped"), "not_flagged").when(F.col("n_train").isNull(), "no_rows").when(F.col("both"), "trained").otherwise("single_class")
    out = (cfg.join(wanted.select(*SEGMENT, F.lit(False).alias("skipped")), SEGMENT, "left").withColumn("skipped", F.coalesce("skipped", F.lit(True)))
              .join(sizes, SEGMENT, "left").join(quality, SEGMENT, "left").join(models, SEGMENT, "left")
              .select(*SEGMENT, "target_col", F.lit(rid).alias("run_id"), F.when(~F.col("skipped"), F.coalesce("n_train", F.lit(0))).alias("n_train"),
                      status.alias("status"), "auc_roc", "weights"))
    # Earlier runs stay: each run is its own partition of the registry.
    out.write.mode("append").partitionBy("run_id").parquet(registry)
    return spark.read.schema(REGISTRY).parquet(registry).where(F.col("run_id") == F.lit(rid))


def _registry_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "segment_weights", common.data_tag(data_dir))


@job
def segment_retraining(spark: SparkSession, data_dir: str, only_flagged: bool = False) -> DataFrame:
    """One versioned model per configured segment; status and in-sample AUC per segment."""
    clean = common.clean_activity(spark, data_dir)
    flags = None
    if only_flagged:
        flags = health_flags(spark, data_dir)
    res = segment_retraining_job(spark, common.first_month_features(spark, data_dir), lt.account_lifetimes(clean),
                                 common.segment_configs(spark, data_dir), _registry_path(spark, data_dir), flags)
    _FLEET[(spark.sparkContext.applicationId, data_dir.rstrip("/"))] = True
    return res.select("partner_id", "state", "target_col", "n_train", "status", "auc_roc")


def latest_models(registry: DataFrame) -> DataFrame:
    """The newest trained model of each segment across runs (run ids are time-ordered)."""
    w = Window.partitionBy("partner_id", "state").orderBy(F.col("run_id").desc())
    return (registry.where(F.col("status") == "trained")
                    .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r"))


def segment_batch_scoring_job(spark: SparkSession, features: DataFrame, registry_path: str, score_ts: dt.datetime,
                              output: str) -> DataFrame:
    """Score each account with its own segment's latest model and write by score date and partner."""
    models = latest_models(spark.read.schema(REGISTRY).parquet(registry_path))
    score_ts = in_utc(score_ts)
    rows = with_segment_score(features, models).select(
        "account_id", *SEGMENT, F.lit(score_ts).alias("score_ts"), "score", F.lit(None).cast("int").alias("label"), F.col("total_deposit_log").alias("feature_total_deposit_log"))
    write_partitioned(rows.withColumn("score_date", F.to_date("score_ts")), output, ["score_date", "partner_id"])
    return (spark.read.schema(f"{PREDICTION_SCHEMA}, score_date date").parquet(output).where(F.col("score_date") == F.lit(score_ts.date()))
                 .select("account_id", "partner_id", "state", "score_ts", "score", "label",
                         "feature_total_deposit_log"))


@job
def segment_batch_scoring(spark: SparkSession, data_dir: str, score_ts=None) -> DataFrame:
    """Nightly scores of each account by its segment's latest model (segments without a model left out)."""
    if (spark.sparkContext.applicationId, data_dir.rstrip("/")) not in _FLEET:
        segment_retraining(spark, data_dir)
    clean = common.clean_activity(spark, data_dir)
    ts = score_ts or default_score_ts(clean)
    out = output_path(spark, "segment_score_store", common.data_tag(data_dir))
    return segment_batch_scoring_job(spark, common.first_month_features(spark, data_dir),
                                     _registry_path(spark, data_dir), ts, out)


@job
def segment_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Configured segments in at most ``k`` groups of like players, so that small ones can be trained together."""
    profiles = segment_profiles(common.first_month_features(spark, data_dir), common.account_lifetimes(spark, data_dir), common.segment_configs(spark, data_dir))
    return cluster_segments(profiles, k)


@job
def segment_reference_samples(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each segment's training values, stored as JSON at its reference location and read back."""
    root, configs = root or output_path(spark, "segment_references", common.data_tag(data_dir)), common.segment_configs(spark, data_dir)
    write_reference_samples(common.first_month_features(spark, data_dir), configs, root)
    return read_reference_samples(spark, configs, root)


# DuckDB statement of the segment config validation.
SEGMENT_CONFIG_CHECK_SQL = """
WITH c AS (
  SELECT partner_id, state, count(*)::BIGINT AS n_rows,
         count(DISTINCT {'q': train_query, 't': target_col, 'r': ref_bucket}) > 1 AS conflicting,
         bool_and(coalesce(target_col IN ('quick_churn', 'churned'), false)) AS target_valid,
         bool_or(ref_bucket IS NOT NULL AND trim(ref_bucket) <> '') AS has_reference
  FROM segment_configs GROUP BY partner_id, state
), a AS (
  SELECT partner_id, state, count(DISTINCT account_id)::BIGINT AS n_accounts
  FROM player_months WHERE partner_id IS NOT NULL AND state IS NOT NULL GROUP BY partner_id, state
)
SELECT c.partner_id, c.state, c.n_rows, c.conflicting, c.target_valid, c.has_reference,
       coalesce(a.n_accounts, 0)::BIGINT AS n_accounts
FROM c LEFT JOIN a ON c.partner_id = a.partner_id AND c.state = a.state
"""
