"""Calendar dates are taken in UTC whatever the session time zone is."""

import pytest

from faresettle import jobs


@pytest.mark.parametrize("name", ["summary_totals", "settlement_replay", "late_downloads", "feed_quality", "run_admission"])
def test_same_result_in_another_session_zone(spark, small_dir, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = sorted(tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        elsewhere = sorted(tuple(r) for r in getattr(jobs, name)(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere
