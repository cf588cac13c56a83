"""Click propensity: the chance that an impression is clicked.

An impression is a log row with ``requestmode = 2``; it counts as clicked
when some row with ``requestmode = 3`` shares its ``sessionid`` (a request,
its impression and its click share the session). Clicked sessions are found
with a distinct projection and a left-semi join, not by collecting them.

Features are the app id, ad-space type, device (client and device type),
network, carrier and region. They are hashed (``FeatureHasher``) instead of
indexed, so fitting needs no driver-side vocabulary whatever the number of
apps or cities; a logistic regression is then fitted with Spark ML, which
aggregates gradients across partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlytics.session import workspace
from adlytics.sources.tables import read_log

FEATURE_COLUMNS = [
    "appid",
    "adspacetype",
    "client",
    "devicetype",
    "networkmannername",
    "ispname",
    "provincename",
    "cityname",
]

HASHED_FEATURES = 1 << 18


def labelled_impressions(log: DataFrame) -> DataFrame:
    """Impressions with ``label`` 1.0 when their session has a click."""
    clicked = log.where(F.col("requestmode") == 3).select("sessionid").distinct()
    impressions = log.where(F.col("requestmode") == 2).select("sessionid", *FEATURE_COLUMNS)
    marked = impressions.join(
        clicked.withColumn("clicked", F.lit(1.0)), "sessionid", "left"
    )
    features = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in FEATURE_COLUMNS}
    return marked.withColumns(features).withColumn("label", F.coalesce(F.col("clicked"), F.lit(0.0))).drop(
        "clicked"
    )


def click_pipeline(reg_param: float = 0.01, max_iter: int = 30) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        categoricalCols=FEATURE_COLUMNS,
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, lr])


def fit_click_model(impressions: DataFrame, reg_param: float = 0.01, max_iter: int = 30) -> PipelineModel:
    return click_pipeline(reg_param, max_iter).fit(impressions)


def score(model: PipelineModel, impressions: DataFrame) -> DataFrame:
    """``(sessionid, label, click_probability)`` for each impression."""
    scored = model.transform(impressions)
    return scored.select(
        "sessionid",
        "label",
        vector_to_array("probability")[1].alias("click_probability"),
    )


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all impressions of the log and score every impression."""
    workspace(spark)
    impressions = labelled_impressions(read_log(spark, data_dir)).checkpoint(eager=True)
    model = fit_click_model(impressions)
    return score(model, impressions)
