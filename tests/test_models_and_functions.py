"""Models on the sf0.01 tables (held-out checks) and column functions on made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from retailstar.functions import iso_weekday, recode_gender, utc_date, utc_hour, utc_hour_start
from retailstar.functions.text import casefold, match_name


def test_recode_presets(spark):
    codes = ["F", "M", "f", "m", " F", "M ", "", "X", "Feminino", None]
    df = spark.createDataFrame([(c,) for c in codes], "g string")
    got = df.select("g", recode_gender("g", "as_written").alias("a"), recode_gender("g", "corrected").alias("c")).collect()
    table = {r.g: (r.a, r.c) for r in got}
    assert table["F"] == ("Masculino", "Feminino") and table["M"] == ("Feminino", "Masculino")
    assert all(table[c] == ("Feminino", None) for c in codes if c not in ("F", "M"))


def test_calendar_parts_are_utc_in_any_session_zone(spark):
    ts = dt.datetime(2025, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        r = df.select(utc_date("t").alias("d"), utc_hour("t").alias("h"), iso_weekday(utc_date("t")).alias("w"),
                      F.unix_micros(utc_hour_start("t")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.d, r.h, r.w) == (dt.date(2025, 3, 2), 23, 7)
    assert r.s == int(dt.datetime(2025, 3, 2, 23, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_match_name(spark):
    # Made-up names: full-width letters, German sharp s, odd spacing.
    df = spark.createDataFrame([("  Ｊｏão   da  Silva ",), ("STRASSE",), ("Straße",), (None,)], "n string")
    got = [r.m for r in df.select(match_name("n").alias("m")).collect()]
    assert got == ["joão da silva", "strasse", "strasse", None]
    assert df.select(casefold("n").alias("c")).collect()[2].c == "strasse"
