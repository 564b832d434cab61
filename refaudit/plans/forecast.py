"""Learned scores: which open leads will close, which pending referrals will succeed.

Both models are logistic regressions trained with Spark ML on features built
by ordinary aggregations and joins, so training and scoring run on the
executors (gradient aggregation is a tree reduce over the partitions).
Labelled and unlabelled rows come from the same tables: a lead is labelled
once it reached 'Deal' or 'Lost', a referral once its latest version is
success or failure.  Features only describe what was known before the
outcome: a converted lead's rows after its first deal are not used.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from refaudit.config import STATUS_FAILED, STATUS_PENDING, STATUS_SUCCESS
from refaudit.functions.zones import is_valid_zone
from refaudit.operators.versions import version_key
from refaudit.session import workspace

LEAD_STATUSES = ("Fresh", "Warm", "Appointment", "Maybe")


def _holdout(df: DataFrame, key: str, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic train / test split by a hash of the key."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(1000)) < int(share * 1000)
    return df.where(~bucket), df.where(bucket)


def _fit(train: DataFrame, features: list[str]) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="__raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="__features", labelCol="label", maxIter=50, regParam=0.01)
    # A fitted model holds a training summary, and through it the session, which cannot be sent to
    # executors once the session has observed a table.  A stored model has no summary.
    path = f"{workspace(train.sparkSession)}/model-{uuid.uuid4().hex}"
    Pipeline(stages=[assembler, scaler, model]).fit(train).save(path)
    return PipelineModel.load(path)


def _trainable(train: DataFrame) -> bool:
    """A model needs both outcomes among its training rows."""
    return {r.label for r in train.select("label").distinct().collect()} == {0.0, 1.0}


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


def holdout_auc(model: PipelineModel, test: DataFrame) -> float | None:
    """Area under the ROC curve on held-out rows (None when a class is missing)."""
    labels = {r.label for r in test.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))


# --- leads -------------------------------------------------------------------

def lead_features(leads: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per lead: history before its outcome, its category and how often the log names it.

    label: 1.0 for a lead that reached 'Deal', 0.0 for one marked 'Lost' (and
    never a deal), null for an open lead.  Only rows before the lead's first
    'Deal' or 'Lost' row describe it, so the outcome row itself is never a
    feature.
    """
    known = leads.where(F.col("lead_id").isNotNull())
    lead = Window.partitionBy("lead_id")
    first_deal = F.min(F.when(F.col("current_status") == "Deal", F.col("id"))).over(lead)
    first_end = F.min(F.when(F.col("current_status").isin("Deal", "Lost"), F.col("id"))).over(lead)
    marked = known.withColumn("__deal_id", first_deal).withColumn("__end_id", first_end)
    ended = marked.groupBy("lead_id").agg(
        F.max("__deal_id").alias("__deal_id"), F.max(F.col("__end_id").isNotNull()).alias("__ended")
    )
    history = marked.where(F.col("__end_id").isNull() | (F.col("id") < F.col("__end_id")))
    pointed = logs.where(F.col("source_transaction_id").isNotNull()).groupBy(
        F.col("source_transaction_id").alias("lead_id")
    ).agg(F.count(F.lit(1)).alias("log_mentions"))
    per = history.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("rows_seen"),
        *[F.count_if(F.col("current_status") == s).cast("double").alias(f"n_{s.lower()}") for s in LEAD_STATUSES],
        F.max_by("current_status", "id").alias("last_status"),
        F.min_by("source_category", "id").alias("source_category"),
        ((F.unix_seconds(F.max("created_at")) - F.unix_seconds(F.min("created_at"))) / 3600.0).alias("span_hours"),
        F.max(F.when(is_valid_zone("timezone_location"), 1.0).otherwise(0.0)).alias("zone_known"),
    )
    # A lead whose first row already ends it has no history; it keeps zero features.
    out = ended.join(per, "lead_id", "left").join(pointed, "lead_id", "left").fillna(
        {"log_mentions": 0, "span_hours": 0.0, "rows_seen": 0, "zone_known": 0.0,
         **{f"n_{s.lower()}": 0.0 for s in LEAD_STATUSES}}
    )
    label = F.when(F.col("__deal_id").isNotNull(), 1.0).when(F.col("__ended"), 0.0)
    return out.select(
        "lead_id", "source_category", "last_status", F.col("rows_seen").cast("double").alias("rows_seen"),
        *[f"n_{s.lower()}" for s in LEAD_STATUSES], "span_hours", "zone_known",
        F.col("log_mentions").cast("double").alias("log_mentions"),
        (F.col("source_category") == "Online").cast("double").alias("online"),
        label.alias("label"),
    ).fillna({"online": 0.0})


LEAD_FEATURES = ["rows_seen", *[f"n_{s.lower()}" for s in LEAD_STATUSES], "span_hours", "zone_known",
                 "log_mentions", "online"]


def score_open_leads(leads: DataFrame, logs: DataFrame) -> tuple[DataFrame, float | None]:
    """(open leads with their deal probability, held-out AUC of the model)."""
    feats = lead_features(leads, logs).checkpoint()
    labelled = feats.where(F.col("label").isNotNull())
    train, test = _holdout(labelled, "lead_id")
    open_leads = feats.where(F.col("label").isNull())
    columns = ["lead_id", "source_category", "last_status", F.col("rows_seen").cast("long").alias("rows_seen"),
               F.col("log_mentions").cast("long").alias("log_mentions")]
    if not _trainable(train):
        # Without both outcomes there is nothing to learn; open leads stay unscored.
        return open_leads.select(*columns, F.lit(None).cast("double").alias("deal_probability")), None
    model = _fit(train, LEAD_FEATURES)
    auc = holdout_auc(model, test)
    scored = model.transform(open_leads)
    return scored.select(*columns, _probability(scored).alias("deal_probability")), auc


# --- referrals ---------------------------------------------------------------

def referral_features(enriched: DataFrame) -> DataFrame:
    """Pending referral versions with their features and, when known, the referral's final outcome.

    label: 1.0 when the referral's latest version is a success, 0.0 when it
    failed, null while it is still pending.
    """
    # A window finds the outcome beside each version, so the looked-up rows are made once.
    final = F.max_by("referral_status", version_key()).over(Window.partitionBy("referral_id"))
    known = enriched.where(F.col("referral_id").isNotNull()).withColumn("__final", final)
    pending = known.where(F.col("referral_status") == STATUS_PENDING)
    hours = (F.unix_seconds("transaction_at") - F.unix_seconds("referral_at")) / 3600.0
    feats = pending.select(
        "referral_id", "referral_source", "updated_at",
        (F.col("referral_source") == "User Sign Up").cast("double").alias("src_sign_up"),
        (F.col("referral_source") == "Draft Transaction").cast("double").alias("src_draft"),
        (F.col("referral_source") == "Lead").cast("double").alias("src_lead"),
        F.col("transaction_matched").cast("double").alias("tx_matched"),
        F.coalesce((F.col("transaction_status") == "PAID").cast("double"), F.lit(0.0)).alias("tx_paid"),
        F.coalesce((F.col("transaction_type") == "NEW").cast("double"), F.lit(0.0)).alias("tx_new"),
        F.coalesce(hours, F.lit(0.0)).alias("hours_to_payment"),
        F.col("referral_reward_id").isNotNull().cast("double").alias("has_reward"),
        F.col("referrer_found").cast("double").alias("referrer_found"),
        F.col("referrer_is_deleted").cast("double").alias("referrer_deleted"),
        F.col("log_rows").cast("double").alias("log_rows"),
        F.col("lead_found").cast("double").alias("lead_found"),
        F.when(F.col("__final") == STATUS_SUCCESS, 1.0).when(F.col("__final") == STATUS_FAILED, 0.0).alias("label"),
    )
    return feats


REFERRAL_FEATURES = ["src_sign_up", "src_draft", "src_lead", "tx_matched", "tx_paid", "tx_new", "hours_to_payment",
                     "has_reward", "referrer_found", "referrer_deleted", "log_rows", "lead_found"]


def forecast_pending(enriched: DataFrame) -> tuple[DataFrame, float | None]:
    """(still-pending referrals with their success probability, held-out AUC of the model)."""
    feats = referral_features(enriched).checkpoint()
    labelled = feats.where(F.col("label").isNotNull())
    train, test = _holdout(labelled, "referral_id")
    open_rows = feats.where(F.col("label").isNull())
    latest = open_rows.groupBy("referral_id").agg(F.max("updated_at").alias("latest_at")).withColumnRenamed("referral_id", "latest_id")
    # A referral whose only versions have no update time is pending too.
    same = (F.col("referral_id") == F.col("latest_id")) & F.col("updated_at").eqNullSafe(F.col("latest_at"))
    pending = open_rows.join(latest, same, "left_semi")
    if not _trainable(train):
        # Without both outcomes there is nothing to learn; pending referrals stay unscored.
        return pending.select(
            "referral_id", "referral_source", "updated_at", F.lit(None).cast("double").alias("success_probability"),
            F.lit(None).cast("boolean").alias("predicted_success"),
        ), None
    model = _fit(train, REFERRAL_FEATURES)
    auc = holdout_auc(model, test)
    scored = model.transform(pending)
    prob = _probability(scored)
    return scored.select(
        "referral_id", "referral_source", "updated_at", prob.alias("success_probability"),
        (prob >= 0.5).alias("predicted_success"),
    ), auc
