"""Call response propensity: the chance that a called client answers and shows interest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.rules import ANSWERED
from lendlake.operators.calls import CALL_VOCABULARIES, with_call_ts
from lendlake.session import run_dir

# Values of each category; all others share one more.
CATEGORIES = {
    "campaign_type": CALL_VOCABULARIES["campaign_type"],
    "region_code": CALL_VOCABULARIES["region_code"],
    "hour_of_day": [str(hour) for hour in range(24)],
}
HISTORY = ["earlier_calls", "answered_share", "interested_share"]


def call_features(keyed_calls: DataFrame) -> DataFrame:
    """One row per call with its label and features.

    The label is 1 when the call was answered and the client interested.
    Contact history is what was known before the day of the call: the number of
    the client's calls on earlier days (as a logarithm), and the shares of them
    that were answered and that met interest. Calls are first summed up per
    client and day, so the running sums of a client have a row per day, however
    many calls there are. Calls without a client or a readable time have no history.
    """
    calls = with_call_ts(keyed_calls).select(
        "call_id",
        "client_id",
        F.to_date("call_ts").alias("day"),
        F.coalesce("campaign_type", F.lit("<null>")).alias("campaign_type"),
        F.coalesce("region_code", F.lit("<null>")).alias("region_code"),
        F.coalesce(F.hour("call_ts").cast("string"), F.lit("<null>")).alias("hour_of_day"),
        (F.col("call_status") == ANSWERED).cast("int").alias("answered"),
        ((F.col("call_status") == ANSWERED) & (F.col("client_response") == "interested")).cast("double").alias("label"),
    ).fillna({"answered": 0, "label": 0.0})
    days = calls.where("client_id IS NOT NULL AND day IS NOT NULL").groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("answered").alias("answers"), F.sum("label").alias("interests")
    )
    earlier = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("client_id", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("calls", "answers", "interests")))

    def share(part: str) -> Column:
        return F.when(F.col("calls") > 0, F.col(part) / F.col("calls")).otherwise(0.0)

    return calls.join(known, ["client_id", "day"], "left").select(
        *calls.columns,
        F.log1p(F.coalesce("calls", F.lit(0))).alias("earlier_calls"),
        share("answers").alias("answered_share"),
        share("interests").alias("interested_share"),
    )


def propensity_pipeline(max_iter: int = 40) -> Pipeline:
    indexed = [f"{c}_index" for c in CATEGORIES]
    encoded = [f"{c}_vector" for c in CATEGORIES]
    return Pipeline(
        stages=[
            *(StringIndexerModel.from_labels(labels, c, f"{c}_index", handleInvalid="keep") for c, labels in CATEGORIES.items()),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + HISTORY, outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=0.001, standardization=True),
        ]
    )


def holdout_flag(key: str, test_percent: int = 20):
    return F.abs(F.xxhash64(F.col(key)) % 100) < test_percent


def train_propensity(keyed_calls: DataFrame, test_percent: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Fit on the calls outside the hold-out; return the model and the features of all calls.

    The model is stored and read back. A freshly fitted one keeps a summary of its
    training that holds the session, and tasks cannot receive that once the session
    has observed a query.
    """
    features = call_features(keyed_calls).withColumn("is_holdout", holdout_flag("call_id", test_percent))
    train = features.where(~F.col("is_holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = propensity_pipeline().fit(train)
    finally:
        train.unpersist()
    path = f"{run_dir(keyed_calls.sparkSession, 'call_response_propensity')}/model"
    model.write().save(path)
    return PipelineModel.load(path), features


def score_calls(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each call with its label and predicted probability of an interested answer."""
    return model.transform(features).select(
        "call_id", "client_id", "campaign_type", "label", vector_to_array("probability")[1].alias("probability"),
        "is_holdout",
    )


def rank_clients(scored_calls: DataFrame) -> DataFrame:
    """Per client: calls, interested answers so far and the mean predicted propensity (higher = call first)."""
    return (
        scored_calls.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("calls_count"),
            F.sum("label").cast("bigint").alias("interested_count"),
            F.avg("probability").alias("propensity"),
            F.max_by("campaign_type", "probability").alias("best_campaign"),
        )
    )


def call_response_propensity(keyed_calls: DataFrame) -> DataFrame:
    model, features = train_propensity(keyed_calls)
    return rank_clients(score_calls(model, features))
