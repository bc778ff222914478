"""Value rules on single values: canonical text, bool_to_int, strip_prefix,
header cleaning and fingerprints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.functions.text import (bool_to_int, canonical, clean_name, fingerprint, fold_name, html_escape,
                                   strip_prefix, ws_trim)

STRIP_CASES = [
    ("Wave3_Laundry", "LAUNDRY"),
    ("Trial_run_2_North Dock", "NORTH DOCK"),
    ("Wave3_OLD_Stock", "OLD_STOCK"),
    ("No Prefix Name", "NO PREFIX NAME"),
    ("Wave2.5_Hill & Sons, Ltd.", "HILL & SONS, LTD."),
    ("PHASE_1 LCS", "1 LCS"),
    ("STEP_4_Harbour Works", "HARBOUR WORKS"),
    ("Batch3_Testing_Globex Ltd.", "TESTING_GLOBEX LTD."),
    ("Batch1_", "BATCH1_"),
    ("_x", "_X"),
    ("My Site_A", "MY SITE_A"),
    ("john_doe", "DOE"),
    ("B__x", "_X"),
    ("a_b_c", "C"),
    ("B_abc_", "ABC_"),
    ("B_ p_ Name", "NAME"),
    ("A_x\ny", "A_X\nY"),
    ("A_\nB", "A_\nB"),
    ("  Batch2_Heron Court  ", "HERON COURT"),
    ("straße_Maß", "MASS"),
    ("", ""),
    (None, None),
]


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_prefix_examples(spark):
    df = one_col(spark, [c[0] for c in STRIP_CASES])
    got = [r[0] for r in df.select(strip_prefix(F.col("v"))).collect()]
    assert got == [c[1] for c in STRIP_CASES]


def test_strip_prefix_ignores_case_of_input(spark):
    df = one_col(spark, ["Batch1_Heron Court", "batch1_heron court"])
    a, b = [r[0] for r in df.select(strip_prefix(F.col("v"))).collect()]
    assert a == b == "HERON COURT"


@pytest.mark.parametrize("value,expected", [
    ("TRUE", 1), ("true", 1), (" True ", 1), ("1", 1), (" TRUE\t", 1),
    ("FALSE", 0), ("0", 0), ("Y", 0), ("yes", 0), ("2", 0), ("", 0), (None, 0),
])
def test_bool_to_int(spark, value, expected):
    assert one_col(spark, [value]).select(bool_to_int(F.col("v"))).first()[0] == expected


def test_canonical_text_by_type(spark):
    schema = ("i bigint, n int, b boolean, d double, dec decimal(10,3), dt date, "
              "ts timestamp_ntz, s string")
    df = spark.createDataFrame([
        (1, -5, True, 12345678.9, None, None, None, " a "),
        (None, None, False, 1.0, None, None, None, None),
    ], schema)
    df = df.withColumn("dec", F.lit("1.500").cast("decimal(10,3)")).withColumn(
        "dt", F.lit("2024-01-02").cast("date")).withColumn(
        "ts", F.lit("2024-01-01 10:00:00.120").cast("timestamp_ntz"))
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select([canonical(F.col(c), types[c]).alias(c) for c in df.columns]).collect()
    assert tuple(rows[0]) == ("1", "-5", "True", "12345678.9", "1.5", "2024-01-02",
                              "2024-01-01 10:00:00.12", " a ")
    assert tuple(rows[1]) == (None, None, "False", "1", "1.5", "2024-01-02", "2024-01-01 10:00:00.12", None)


def test_integer_and_text_render_alike(spark):
    a = spark.createDataFrame([(1,)], "v bigint").select(canonical(F.col("v"), T.LongType())).first()[0]
    b = spark.createDataFrame([(1.0,)], "v double").select(canonical(F.col("v"), T.DoubleType())).first()[0]
    assert a == b == "1"


def test_ws_trim_unicode(spark):
    got = one_col(spark, ["  x y\u3000\n", "\u200bz"]).select(ws_trim(F.col("v"))).collect()
    assert [r[0] for r in got] == ["x y", "\u200bz"]


def test_header_cleaning(spark):
    df = one_col(spark, [" CustomerID ", "Name\u200b", "\ufeffEmail"])
    got = df.select(clean_name(F.col("v")), fold_name(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("CustomerID", "customerid"), ("Name", "name"), ("Email", "email")]


def test_fingerprint_does_not_collide_on_delimiters(spark):
    df = spark.createDataFrame([("a||b", "c"), ("a", "b||c"), (None, "c"), ("", "c")], "x string, y string")
    fps = [r[0] for r in df.select(fingerprint([F.col("x"), F.col("y")])).collect()]
    assert len(set(fps)) == 4


def test_html_escape(spark):
    got = one_col(spark, ["<a href=\"x\">Tom & 'Jerry'</a>"]).select(html_escape(F.col("v"))).first()[0]
    assert got == "&lt;a href=&quot;x&quot;&gt;Tom &amp; &#39;Jerry&#39;&lt;/a&gt;"
