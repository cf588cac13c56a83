"""Small hand-made log tables for rule tests (values are invented for the tests)."""

from adlytics.layout import LOG_FIELDS, log_schema

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def make_log(spark, rows):
    """A typed log with the given column values; unnamed columns are '' or 0."""
    full = []
    for i, r in enumerate(rows):
        rec = {n: _DEFAULTS[t] for n, t in LOG_FIELDS}
        rec["sessionid"] = f"s{i}"
        rec.update(r)
        full.append(tuple(rec[n] for n, _ in LOG_FIELDS))
    return spark.createDataFrame(full, log_schema())
