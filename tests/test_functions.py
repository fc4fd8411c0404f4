import math
from datetime import date, datetime

from pyspark.sql import functions as F

from lakeledger.functions import mask_email, mask_phone, strict_date, to_double, utc_hour, utc_timestamp
from lakeledger.functions import parse
from lakeledger.functions.text import apply_style


def one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_date_rejects_loose_text(spark):
    got = one(spark, ["2024-01-05", " 2024-01-05", "2024-1-5", "2024-02-30", "n/a", "05/01/2024", "2025-13-01", None], strict_date)
    assert got == [date(2024, 1, 5), None, None, None, None, None, None, None]


def test_to_double_accepts_exponents_and_nonfinite(spark):
    got = one(spark, ["1e3", " 12.50 ", "NaN", "Infinity", "-5", "1,000.00", "abc", None], to_double)
    assert got[0] == 1000.0 and got[1] == 12.5 and math.isnan(got[2]) and got[3] == math.inf
    assert got[4] == -5.0 and got[5:] == [None, None, None]


def test_utc_timestamp_plain_and_iso_offset(spark):
    got = one(spark, ["2024-01-05 10:11:12", "2024-01-05T10:11:12+05:30", "2024-01-05", " 2024-01-05 10:11:12", None], utc_timestamp)
    assert got[0] == datetime(2024, 1, 5, 10, 11, 12)
    assert got[1] == datetime(2024, 1, 5, 4, 41, 12)
    assert got[2:] == [None, None, None]
    got = one(spark, ["2024-01-05T10:11:12.5+05:30", "2024-01-05T10:11:12.123456Z", "2024-01-05T10:11:12.+05:30"], utc_timestamp)
    assert got == [datetime(2024, 1, 5, 4, 41, 12, 500_000), datetime(2024, 1, 5, 10, 11, 12, 123_456), None]


def test_title_case_splits_on_spaces_only(spark):
    got = one(spark, [" o'NEIL ", "semi-URBAN", "INTEREST credit", "", None], lambda c: apply_style("title", c))
    assert got == ["O'neil", "Semi-urban", "Interest Credit", "", None]


def test_masks(spark):
    emails = one(spark, ["a@b.co", "john.doe@example.com", "no-at-sign", "x@y@z.com", None], mask_email)
    assert emails == ["a@***@b.co", "jo***@example.com", "no***@", "x@***@y@z.com", None]
    phones = one(spark, ["+919812345678", "123", "", None], mask_phone)
    assert phones == ["******5678", "******123", "******", None]


def test_utc_hour_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2024-01-05T23:30:00+00:00",)], "s string")
        assert df.select(utc_hour(utc_timestamp(F.col("s")))).first()[0] == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_wallclock_of_instant_ignores_session_zone(spark):
    from lakeledger.functions.parse import utc_wallclock

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-05T01:30:00+00:00",)], "s string").select(utc_timestamp(F.col("s")).alias("t"))
        got = df.select(F.to_date(utc_wallclock(F.col("t"), df.schema["t"].dataType))).first()[0]
        assert got == date(2024, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_configure_sets_adaptive_settings(spark):
    import lakeledger

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        lakeledger.configure(spark, shuffle_partitions=12)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "12"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_utc_conversion_in_the_hour_that_clocks_repeat(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = ["2024-11-03 05:30:00.25", "2024-11-03 06:30:00", "2024-03-10 07:30:00", "1969-12-31 23:59:59"]
        df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        instant = parse.utc_instant(F.col("t"), df.schema["t"].dataType)
        rows = df.select("t", F.unix_micros(instant).alias("micros"), parse.utc_wallclock(instant).alias("back")).collect()
        assert [r.micros for r in rows] == [1730611800250000, 1730615400000000, 1710055800000000, -1000000]
        assert all(r.t == r.back for r in rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
