import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meldkamer.functions import (
    parse_dayfirst_timestamp,
    parse_run_date,
    search_matches,
    strip_text,
    trend_label,
)
from meldkamer.session import configure


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  A1 Dorpsstraat \n", "A1 Dorpsstraat"),
        ("\xa0", ""),
        ("\t\xa0x  y\r\n", "x  y"),
        ("\x1cz\x1f", "z"),
        ("", ""),
        ("​word", "​word"),
    ],
)
def test_strip_matches_python_strip(spark, raw, expected):
    assert expected == raw.strip()
    assert _one(spark, strip_text(F.col("v")), raw) == expected
    assert _one(spark, strip_text(strip_text(F.col("v"))), raw) == expected


def test_strip_knows_every_white_space_character(spark):
    texts = [f"{chr(i)}x{chr(i)}" for i in range(1, 0x3100)]
    found = spark.createDataFrame([(t,) for t in texts], "v string").select("v", strip_text(F.col("v")).alias("out"))
    assert {r.v: r.out for r in found.collect()} == {t: t.strip() for t in texts}


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("15-01-2024 08:05:09", dt.datetime(2024, 1, 15, 8, 5, 9)),
        ("  15-01-2024 08:05:09 ", dt.datetime(2024, 1, 15, 8, 5, 9)),
        ("15-01-2024  08:05:09", dt.datetime(2024, 1, 15, 8, 5, 9)),
        ("\n      18-05-2025 10:13:16 ", dt.datetime(2025, 5, 18, 10, 13, 16)),
        ("5-1-2024 8:5:9", dt.datetime(2024, 1, 5, 8, 5, 9)),
        ("31-03-2024 02:30:00", dt.datetime(2024, 3, 31, 2, 30, 0)),
        ("30-03-2025 02:30:00", dt.datetime(2025, 3, 30, 2, 30, 0)),
        (None, None),
        ("", None),
        ("--", None),
        ("31-02-2024 00:00:00", None),
        ("31-04-2025 10:00:00", None),
        ("15-01-24 08:05:09", None),
        ("15-01-2024 24:00:00", None),
        ("15-01-2024 08:05:60", None),
        ("00-00-0000 00:00:00", None),
        ("2024-01-15 08:05:09", None),
        ("15-01-20245 08:05:09", None),
        ("15-01-2024 08:05:09x", None),
    ],
)
def test_parse_dayfirst_timestamp(spark, raw, expected):
    assert _one(spark, parse_dayfirst_timestamp(F.col("v")), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("2024-01-02", dt.date(2024, 1, 2)),
        ("02-01-2024", dt.date(2024, 1, 2)),
        ("2024/1/2", dt.date(2024, 1, 2)),
        ("2/1/2024", dt.date(2024, 1, 2)),
        ("16-05-2025", dt.date(2025, 5, 16)),
        ("01/13/2025", None),
        ("16-05-25", None),
        ("02-01-24", None),
        (" 2024-01-02", None),
        ("2024-02-30", None),
        ("gisteren", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_run_date(spark, raw, expected):
    assert _one(spark, parse_run_date(F.col("v")), raw) == expected


@pytest.mark.parametrize(
    "current, previous, label",
    [
        (0, 0, "-100%"),
        (1, 0, "Stable"),
        (3, 0, "+200%"),
        (1, 1, "+600%"),
        (2, 14, "Stable"),
        (9, 56, "+12%"),
        (7, 56, "-12%"),
        (11, 56, "+38%"),
        (300, 2099, "+0%"),
        (300, 2101, "-0%"),
    ],
)
def test_trend_label(spark, current, previous, label):
    df = spark.createDataFrame([(current, previous)], "c bigint, p bigint")
    assert df.select(trend_label(F.col("c"), F.col("p"))).first()[0] == label


@pytest.mark.parametrize(
    "message, details, term, match",
    [
        ("BRAND woning", None, "brand", True),
        ("rit", "CAFÉ", "café", False),
        ("rit", "CAFÉ", "cafÉ", True),
        ("A1 rit", "", "a_ r", True),
        ("rit", "x\ny", "x%y", True),
        ("a\\b", "", "a\\b", True),
        ("ab", None, "a\\b", False),
        ("korting 50%", "", "50%", True),
        ("code_rood", None, "CODE_ROOD", True),
        ("kade 3\\4 west", None, "kade 3\\4", True),
        ("kade 34", None, "kade 3\\4", False),
    ],
)
def test_search_matches(spark, message, details, term, match):
    df = spark.createDataFrame([(message, details)], "message string, details string")
    assert df.where(search_matches(term, "message", "details")).count() == (1 if match else 0)


def test_empty_search_term_is_no_filter():
    assert search_matches("", "message") is None
    assert search_matches(None, "message") is None


def test_list_columns_round_trip(spark):
    from meldkamer.functions import join_lines, join_names, list_from_json, list_to_json

    df = spark.createDataFrame([(["Fryslân", "a, b", 'q"uote'],), ([],), (None,)], "items array<string>")
    back = df.select(list_from_json(list_to_json(F.col("items"))).alias("b")).collect()
    assert [r["b"] for r in back] == [["Fryslân", "a, b", 'q"uote'], [], None]
    escaped = spark.createDataFrame([('["Frysl\\u00e2n"]',)], "t string")
    assert escaped.select(list_from_json(F.col("t"))).first()[0] == ["Fryslân"]
    joined = df.select(join_lines("items").alias("l"), join_names("items").alias("n")).first()
    assert joined["l"] == "Fryslân\na, b\nq\"uote" and joined["n"] == 'Fryslân, a, b, q"uote'


def test_samples_json_round_trip(spark, data_root):
    from meldkamer.functions import unpack_samples
    from meldkamer.operators.profiles import _samples_by_service, samples_json
    from meldkamer.plans.reports import _incidents

    incidents = _incidents(spark, f"{data_root}/sf0.01")
    packed = samples_json(incidents).select("day", "service_type", unpack_samples(F.col("samples")).alias("s"))
    direct = _samples_by_service(incidents).select("day", "service_type", F.col("samples").alias("s"))
    assert packed.exceptAll(direct).count() == 0 and direct.exceptAll(packed).count() == 0
    assert samples_json(incidents).where(F.col("samples").contains('"details":null')).count() > 0


def test_python_workers_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    configure(spark)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    assert max(r.n for r in texts.mapInArrow(sizes, "n long").collect()) < 5_000_000
