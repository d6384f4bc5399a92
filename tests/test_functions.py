"""Edge cases of the cleaning expressions, on small rows built here (account names are made up)."""

import pytest
from pyspark.sql import functions as F

from usagelens.functions.accounts import account_domain, account_name, is_system_account, normalize_account
from usagelens.functions.files import file_format, header_names, lab_from_filename
from usagelens.functions.months import is_valid_month, month_label, normalize_month
from usagelens.functions.numbers import parse_decimal, parse_failed, parse_integer, rounded_max, rounded_mean

MONTHS = [
    ("March 2026", "2026-03"),
    ("MAR 2026", "2026-03"),
    ("Mar-26", "2026-03"),
    ("march-26", "2026-03"),
    ("2026-04-01", "2026-04"),
    ("2026-04", "2026-04"),
    ("Dec-99", "2099-12"),
    ("2026-13-45", "2026-13"),
    ("Sept 2026", "Sept 2026"),
    ("Mar-2026", "Mar-2026"),
    ("03/2026", "03/2026"),
    (None, None),
    ("2026-03-01 00:00:00", "2026-03"),
    ("15 March 2026", "15 March 2026"),
    ("  Mar-26 ", "2026-03"),
    ("May   2026", "2026-05"),
    ("sep-25", "2025-09"),
]


def test_normalize_month(spark):
    df = spark.createDataFrame(MONTHS, "raw string, expected string")
    out = df.select("expected", normalize_month("raw").alias("got"), normalize_month(normalize_month("raw")).alias("again"))
    for row in out.collect():
        assert row["got"] == row["expected"]
        assert row["again"] == row["got"], "cleaning twice changes nothing"


def test_valid_month_and_label(spark):
    df = spark.createDataFrame([("2026-03",), ("2026-13",), ("March 2026",), (None,)], "m string")
    assert [r[0] for r in df.select(is_valid_month("m")).collect()] == [True, False, False, False]
    ts = spark.createDataFrame([("2025-06-01 00:00:00",)], "t string").select(F.to_timestamp("t").alias("t"))
    assert ts.select(month_label("t")).first()[0] == "June 2025"


# Made-up account names covering domains, service accounts and odd shapes.
ACCOUNTS = [
    ("North\\A.User", "north\\a.user", "NORTH", "a.user", False),
    ("  North\\A.User ", "north\\a.user", "NORTH", "a.user", False),
    ("NORTH\\007001", "north\\007001", "NORTH", "007001", False),
    ("NT Service\\Sched", "nt service\\sched", "NT SERVICE", "sched", True),
    ("NT AUTHORITY\\SYSTEM", "nt authority\\system", "NT AUTHORITY", "system", False),
    ("nt services", "nt services", "UNKNOWN", "nt services", True),
    ("solo", "solo", "UNKNOWN", "solo", False),
    ("a\\b\\c", "a\\b\\c", "A", "b", False),
    ("north\\", "north\\", "NORTH", "", False),
    ("\\solo", "\\solo", "", "solo", False),
    (None, None, "UNKNOWN", None, False),
]


def test_accounts(spark):
    df = spark.createDataFrame(ACCOUNTS, "u string, raw string, dom string, name string, sys boolean")
    raw = normalize_account("u")
    out = df.select(
        "raw", "dom", "name", "sys",
        raw.alias("g_raw"), account_domain(raw).alias("g_dom"), account_name(raw).alias("g_name"),
        is_system_account(raw).alias("g_sys"),
    )
    for r in out.collect():
        assert (r["g_raw"], r["g_dom"], r["g_name"], r["g_sys"]) == (r["raw"], r["dom"], r["name"], r["sys"])


@pytest.mark.parametrize(
    "name, lab",
    [
        ("Stats-Alpha.csv", "ALPHA"),
        ("Stats -BETA.csv", "BETA"),
        ("Stats-GAMMA_fixed.csv", "GAMMA_FIXED"),
        ("DELTA.csv", "DELTA"),
        ("Stats-North-East.csv", "EAST"),
        ("Book-Lab9.xlsx", "LAB9"),
        ("Jun25 copy UsageStats-North-Lab.csv", "LAB"),
    ],
)
def test_lab_from_filename(spark, name, lab):
    assert spark.createDataFrame([(name,)], "n string").select(lab_from_filename("n")).first()[0] == lab


def test_numbers(spark):
    rows = [(" 12 ", 12, 12.0, False), ("1,204", None, None, True), ("N/A", None, None, True), ("", None, None, True),
            ("-", None, None, True), ("#VALUE!", None, None, True), ("0.043", None, 0.043, False), (None, None, None, False),
            ("99999999999999999999", None, 1e20, False)]
    df = spark.createDataFrame(rows, "t string, i bigint, d double, dfail boolean")
    out = df.select("i", "d", "dfail", parse_integer("t").alias("gi"), parse_decimal("t").alias("gd"),
                    parse_failed("t", integer=False).alias("gf"), parse_failed("t", integer=True).alias("gif"))
    for r in out.collect():
        assert r["gi"] == r["i"]
        assert r["gd"] == r["d"]
        assert r["gf"] == r["dfail"]
    # An integer too large for BIGINT fails as a count but parses as a decimal.
    assert out.collect()[-1]["gif"] is True


def test_rounding_is_exact_and_half_away(spark):
    groups = [
        (1, 1.005), (2, 9.015), (3, 1.0), (3, 3.0), (4, None), (5, 0.125), (5, 0.13), (6, -1.005), (7, 2.675),
    ]
    df = spark.createDataFrame(groups, "g int, x double")
    got = {r["g"]: (r["m"], r["mx"]) for r in df.groupBy("g").agg(rounded_mean("x", 2).alias("m"), rounded_max("x", 2).alias("mx")).collect()}
    assert got[1] == (1.01, 1.01)
    assert got[2] == (9.02, 9.02)
    assert got[3][0] == 2.0, "unweighted mean"
    assert got[4] == (None, None), "all-null group gives null"
    assert got[5][0] == 0.13  # (0.125 + 0.13) / 2 = 0.1275
    assert got[6][0] == -1.01, "half away from zero"
    assert got[7][0] == 2.68


def test_whole_number_mean(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (2, 5)], "g int, v bigint")
    got = dict(df.groupBy("g").agg(rounded_mean("v", 0, scale=0)).collect())
    assert got == {1: 3.0, 2: 5.0}


def test_file_format_and_header_names(spark):
    rows = [
        ("\ufeffMonth, Entity ,Notes", bytearray(b"\xef\xbb\xbfM"), "csv", ["Month", "Entity", "Notes"]),
        ('"Entity\tMonth"', bytearray(b'"Ent'), "wrapped_tsv", ["Entity", "Month"]),
        ("Entity,Month", bytearray(b"PK\x03\x04"), "workbook", ["Entity", "Month"]),
        (None, bytearray(b"\x00\x00\x00\x00"), "unreadable", None),
    ]
    df = spark.createDataFrame(rows, "h string, m binary, fmt string, names array<string>")
    for r in df.select("fmt", "names", file_format("h", "m").alias("g"), header_names("h").alias("gn")).collect():
        assert r["g"] == r["fmt"]
        assert r["gn"] == r["names"]
