"""Local-time text and dates do not depend on the session time zone (including daylight-saving gaps)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.times import format_local, local_date, local_day_number, parse_local

UTC = dt.timezone.utc
LOCAL = dt.timezone(dt.timedelta(hours=8))


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_local_text_ignores_session_zone(spark, zone):
    instants = [dt.datetime(2026, 3, 7, 18, 30, 5, tzinfo=UTC), dt.datetime(2026, 3, 8, 10, 15, tzinfo=UTC),
                dt.datetime(1969, 12, 31, 15, 59, 59, tzinfo=UTC), dt.datetime(2026, 11, 1, 9, 0, tzinfo=UTC), None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        micros = [None if t is None else int(t.timestamp() * 1_000_000) for t in instants]
        df = spark.createDataFrame([(m,) for m in micros], "m bigint").select(F.timestamp_micros("m").alias("t"))
        got = df.select(format_local("t").alias("text"), local_date("t").alias("day"),
                        local_day_number("t").alias("num"), parse_local(format_local("t")).alias("back"),
                        F.unix_micros(parse_local(format_local("t"))).alias("back_us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for t, m, row in zip(instants, micros, got):
        if t is None:
            assert tuple(row) == (None, None, None, None, None)
            continue
        local = t.astimezone(LOCAL)
        assert row["text"] == local.strftime("%Y-%m-%d %H:%M:%S")
        assert row["day"] == local.date() and row["num"] == int(local.strftime("%Y%m%d"))
        assert row["back_us"] == m
