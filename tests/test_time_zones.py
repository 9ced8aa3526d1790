"""Results are instants and UTC dates whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.plans import reports


def _snap(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_reports_do_not_depend_on_session_time_zone(spark, small_dir):
    key = "spark.sql.session.timeZone"
    previous = spark.conf.get(key)
    results = []
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set(key, tz)
            results.append([_snap(reports.daily_order_volume_by_country(spark, small_dir)),
                            _snap(reports.weekly_hour_heatmap(spark, small_dir)),
                            _snap(reports.order_time_parse(spark, small_dir))])
    finally:
        spark.conf.set(key, previous)
    assert results[0] == results[1] == results[2]
