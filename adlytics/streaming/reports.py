"""Streaming reports: region counts, location report and hourly funnel.

The hourly funnel keeps no watermark on purpose: late rows, even days late,
must count in their own hour, and the state is one row per hour (24 a day),
so keeping every hour costs little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from adlytics.operators.metrics import METRIC_COLUMNS, METRIC_INPUTS, metric_aggregates
from adlytics.plans.reports import request_hour
from adlytics.session import run_folder
from adlytics.sinks import keyed_upsert, read_versioned
from adlytics.sources.tables import table_path
from adlytics.streaming import log_stream

REGION_KEYS = ["provincename", "cityname"]


def _metric_fields() -> list[T.StructField]:
    return [
        T.StructField(c, T.DoubleType() if c in ("ad_spend", "ad_cost") else T.LongType())
        for c in METRIC_COLUMNS
    ]


def run_keyed_aggregate(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str],
    aggregates: list[Column],
    schema: T.StructType,
    result_path: str,
    checkpoint: str,
    query_name: str | None = None,
) -> DataFrame:
    """Run ``stream.groupBy(keys).agg(aggregates)`` until the available input is consumed.

    Every micro-batch upserts its updated groups into ``result_path``; progress
    and state live in ``checkpoint``. Calling it again with the same folders
    resumes where the last run stopped. Returns the result table.
    """
    columns = [f.name for f in schema.fields]
    aggregated = stream.groupBy(*keys).agg(*aggregates)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the batch twice; persisting it keeps the stateful plan from running twice.
        changed = batch.select(*columns).persist()
        try:
            keyed_upsert(spark, changed, result_path, keys, schema)
        finally:
            changed.unpersist()

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
    stored = read_versioned(spark, result_path, schema)
    return stored if stored is not None else spark.createDataFrame([], schema)


def region_counts_stream(spark: SparkSession, stream: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("ct", T.LongType())] + [T.StructField(k, T.StringType()) for k in REGION_KEYS]
    )
    return run_keyed_aggregate(
        spark,
        stream.select(*REGION_KEYS),
        REGION_KEYS,
        [F.count(F.lit(1)).alias("ct")],
        schema,
        result_path,
        checkpoint,
    )


def location_report_stream(spark: SparkSession, stream: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    schema = T.StructType([T.StructField(k, T.StringType()) for k in REGION_KEYS] + _metric_fields())
    return run_keyed_aggregate(
        spark,
        stream.select(*REGION_KEYS, *METRIC_INPUTS),
        REGION_KEYS,
        metric_aggregates(),
        schema,
        result_path,
        checkpoint,
    )


def hourly_funnel_stream(spark: SparkSession, stream: DataFrame, result_path: str, checkpoint: str) -> DataFrame:
    schema = T.StructType([T.StructField("hour", T.StringType())] + _metric_fields())
    return run_keyed_aggregate(
        spark,
        stream.select(request_hour().alias("hour"), *METRIC_INPUTS),
        ["hour"],
        metric_aggregates(),
        schema,
        result_path,
        checkpoint,
    )


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_folder(spark, name)
    return f"{base}/result", f"{base}/checkpoint"


def stream_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "stream_region_counts")
    return region_counts_stream(spark, log_stream(spark, table_path(data_dir, "adlog")), result, checkpoint)


def stream_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "stream_location_report")
    return location_report_stream(spark, log_stream(spark, table_path(data_dir, "adlog")), result, checkpoint)


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "stream_hourly_funnel")
    return hourly_funnel_stream(spark, log_stream(spark, table_path(data_dir, "adlog")), result, checkpoint)
