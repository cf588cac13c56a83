"""Physical plan properties: pruned scans, pushed filters, few shuffles, no Python in the hot path."""

from adlytics.plans import identity, profiles, reports, tags
from tablerows import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_report_reads_only_metric_columns_and_shuffles_once(spark, data_root):
    df = reports.location_report(spark, data_dir(data_root, "sf0.001"))
    text = _formatted(df)
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "imei" not in schema_line and "keywords" not in schema_line
    assert "provincename" in schema_line and "winprice" in schema_line
    assert _plan(df).count("Exchange hashpartitioning") == 1


def test_id_filter_reaches_the_scan(spark, data_root):
    text = _formatted(identity.primary_id_counts(spark, data_dir(data_root, "sf0.001")))
    assert "PushedFilters: [Or(" in text


def test_no_python_evaluation_in_profiles_or_tags(spark, data_root):
    d = data_dir(data_root, "sf0.001")
    prof = profiles.profiles_of(
        spark.read.parquet(f"{d}/adlog.parquet"),
        spark.read.parquet(f"{d}/app_names.parquet"),
        spark.read.parquet(f"{d}/stopwords.parquet"),
        None,
    )
    for df in (prof, tags.keyword_tags(spark, d), reports.app_report_of(
            spark.read.parquet(f"{d}/adlog.parquet"), spark.read.parquet(f"{d}/app_names.parquet"))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tag_projection_is_code_generated(spark, data_root):
    # Adaptive plans show codegen stages only once they run; inspect the static plan.
    d = data_dir(data_root, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        prof = profiles.counted_records(spark.read.parquet(f"{d}/adlog.parquet"), with_geo=True)
        text = _formatted(prof)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    nodes = [line for line in text.splitlines() if line.startswith("(")]
    for name in ("Generate", "Filter", "HashAggregate"):
        found = [line for line in nodes if name in line]
        assert found and all("[codegen id" in line for line in found), (name, nodes)
