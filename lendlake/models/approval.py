"""Approval model: predicts an application's decision from amount, term, score, product, channel and region."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.rules import APPROVED, MANUAL_REVIEW, REJECTED
from lendlake.operators.applications import APPLICATION_VOCABULARIES

DECISIONS = [APPROVED, REJECTED, MANUAL_REVIEW]
NUMERIC_FEATURES = ["requested_amount", "term_months", "credit_score"]
CATEGORICAL_FEATURES = ["product_type", "channel", "region_code"]


def decision_label():
    """Class index of a decision (exact match), NULL for any other status."""
    status = F.col("decision_status")
    label = None
    for i, d in enumerate(DECISIONS):
        label = F.when(status == d, F.lit(float(i))) if label is None else label.when(status == d, F.lit(float(i)))
    return label


def holdout_flag(key: str, test_percent: int = 20):
    """Deterministic train/test split on a hash of ``key`` (the same rows every run)."""
    return F.abs(F.xxhash64(F.col(key)) % 100) < test_percent


def _prepared(typed: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    cats = [F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in CATEGORICAL_FEATURES]
    return typed.select("application_id", "decision_status", *cols, *cats, decision_label().alias("label"))


def approval_pipeline(max_iter: int = 40) -> Pipeline:
    """Codes outside their vocabulary share one category, so the model's size does not depend on the data."""
    indexers = [
        StringIndexerModel.from_labels(APPLICATION_VOCABULARIES[c], c, f"{c}_index", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    imputed = [f"{c}_imputed" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vector" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
            *indexers,
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=max_iter, regParam=0.001, standardization=True),
        ]
    )


def train_approval_model(typed: DataFrame, test_percent: int = 20, max_iter: int = 40) -> tuple[PipelineModel, DataFrame]:
    """Fit on the labelled rows outside the hold-out; return the model and the prepared rows.

    The training rows are kept on executors (memory, spilling to disk) for
    the optimizer's passes and released after the fit.
    """
    prepared = _prepared(typed).withColumn("is_holdout", holdout_flag("application_id", test_percent))
    train = prepared.where(F.col("label").isNotNull() & ~F.col("is_holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = approval_pipeline(max_iter).fit(train)
    finally:
        train.unpersist()
    return model, prepared


def score_applications(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Every application scored: predicted decision and the probability of each decision."""
    scored = model.transform(prepared)
    probs = vector_to_array("probability")
    predicted = F.element_at(F.array(*[F.lit(d) for d in DECISIONS]), F.col("prediction").cast("int") + 1)
    return scored.select(
        "application_id",
        "decision_status",
        predicted.alias("predicted_decision"),
        probs[0].alias("approved_probability"),
        probs[1].alias("rejected_probability"),
        probs[2].alias("manual_review_probability"),
        "is_holdout",
    )


def approval_model(typed: DataFrame) -> DataFrame:
    """Train the approval model and score all applications."""
    model, prepared = train_approval_model(typed)
    return score_applications(model, prepared)
