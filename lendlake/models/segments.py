"""Applicant segments: k-means on requested amount, term, credit score and processing time."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_FEATURES = ["requested_amount", "term_months", "credit_score", "processing_time_sec"]


def segment_pipeline(k: int = 4, seed: int = 7, max_iter: int = 100, tol: float = 1e-4) -> Pipeline:
    """Standardize the features, then refine ``k`` centres until they move less than ``tol``."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="segment"),
        ]
    )


def fit_segments(typed: DataFrame, k: int = 4, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit the segmentation on every application with all four features present."""
    rows = typed.select(
        "application_id", "customer_id", *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES]
    )
    complete = rows.dropna(subset=SEGMENT_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = segment_pipeline(k, seed).fit(complete)
    finally:
        complete.unpersist()
    return model, rows


def assign_segments(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Every application with its segment; rows missing a feature keep a NULL segment."""
    complete = rows.dropna(subset=SEGMENT_FEATURES)
    missing = rows.where(" OR ".join(f"{c} IS NULL" for c in SEGMENT_FEATURES))
    assigned = model.transform(complete).select(*rows.columns, F.col("segment").cast("int"))
    return assigned.unionByName(missing.withColumn("segment", F.lit(None).cast("int")))


def applicant_segments(typed: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    model, rows = fit_segments(typed, k, seed)
    return assign_segments(model, rows)
