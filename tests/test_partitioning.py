"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from adlytics.plans import identity, profiles, reports
from adlytics.sources.tables import read_log, read_table
from tablerows import assert_same_rows, data_dir


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_reports_profiles_and_components_ignore_partitioning(spark, data_root, parts):
    d = data_dir(data_root, "odd")
    log = read_log(spark, d)
    shuffled = log.repartition(parts, F.rand(seed=parts))
    assert_same_rows(reports.location_report_of(shuffled).collect(), reports.location_report_of(log).collect())
    names, stop = read_table(spark, d, "app_names"), read_table(spark, d, "stopwords")
    a = profiles.profiles_of(shuffled, names, stop, None).collect()
    b = profiles.profiles_of(log, names, stop, None).collect()
    assert set(map(tuple, a)) == set(map(tuple, b))
    ca = identity.identity_components_of(spark, shuffled).collect()
    cb = identity.identity_components_of(spark, log).collect()
    assert set(map(tuple, ca)) == set(map(tuple, cb))
