import datetime as dt

from pyspark.sql import functions as F

from txnrisk.functions import times


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    parts = times.event_parts("s")
    return df.select("s", F.unix_micros(parts["ts"]).alias("us"), parts["hour"].alias("h"),
                     times.utc_date("s").alias("d")).collect()


def test_accepted_layouts_read_as_utc(spark):
    rows = {r.s: r for r in _parse(spark, ["2025-11-15T13:04:05Z", "2025-11-15 13:04:05", "2025-11-15"])}
    base = int(dt.datetime(2025, 11, 15, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert rows["2025-11-15T13:04:05Z"].us == base + (13 * 3600 + 4 * 60 + 5) * 1_000_000
    assert rows["2025-11-15 13:04:05"].us == base + (13 * 3600 + 4 * 60 + 5) * 1_000_000
    assert rows["2025-11-15"].us == base and rows["2025-11-15"].h == 0
    assert rows["2025-11-15"].d == dt.date(2025, 11, 15)


def test_other_text_gives_null(spark):
    bad = ["", "N/A", "unknown", "15/11/2025", "2025-13-01", "2025-02-30", "2025-11-15T13:04:05",
           "2025-11-15 13:04:05Z", "2025-11-15 24:00:00", " 2025-11-15", None]
    for r in _parse(spark, bad):
        assert r.us is None and r.h is None and r.d is None, r.s


def test_parts_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = _parse(spark, ["2025-11-15T23:30:00Z"])[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.h == 23 and r.d == dt.date(2025, 11, 15)
    assert r.us == int(dt.datetime(2025, 11, 15, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_whole_days_round_down(spark):
    df = spark.createDataFrame([("2025-01-05 23:00:00", "2025-01-07 01:00:00")], "a string, b string")
    out = df.select(times.whole_days_between(times.event_time("a"), times.event_time("b")).alias("d")).first()
    assert out.d == 1
