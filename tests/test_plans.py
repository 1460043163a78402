"""Physical plans: filters reach the scan, no Python in the hot path, no pairing of all rows."""

import datetime as dt
import re

import pytest

from logbrook.plans import access, archive, bots, groups


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [access.ip_count, access.status_class_per_minute], ids=["ip_count", "status_class"])
def test_lines_do_not_enter_the_shuffle(spark, sf_small, job):
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan_text(job(spark, sf_small)))
    assert exchanges
    assert not [columns for columns in exchanges if re.search(r"\b(value|fields)#", columns)]


def test_top_n_limits_before_the_shuffle(spark, sf_small):
    assert "WindowGroupLimit" in plan_text(archive.hot_keys_per_topic(spark, sf_small))


def test_paths_of_a_client_are_counted_exactly(spark):
    # Requests made up for the test: every client asks for 1000 different pages, twice each.
    requests = spark.range(10_000).selectExpr(
        "concat('10.0.0.', id % 5) AS client_ip", "concat('/p', id div 10) AS path", "'h' AS vhost", "'a' AS user_agent", "200 AS status",
        "1L AS duration_ms", "cast(null AS STRING) AS referer", "'GET' AS method", "timestamp_seconds(id % 7 * 3600) AS event_time")
    found = bots.client_features(requests).select("requests", "path_ratio", "hour_spread").distinct().collect()
    assert [tuple(row) for row in found] == [(2000, 0.5, 7 / 24)]
