"""Structured Streaming versions of the reports and the profile job.

Each query reads the typed log as a file stream, keeps its aggregate in
Spark's checkpointed state store, and in every micro-batch upserts the keys
that changed (update mode) into a result table. Updated rows carry cumulative
values, so replaying a batch after a failure rewrites the same values: a
restart from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlytics.layout import log_schema


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed log as a stream of Parquet files.

    ``path`` is a folder that receives log files, or one Parquet file (then
    its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(log_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
