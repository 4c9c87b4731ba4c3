import json

from pyspark.sql import functions as F

from landfall.functions.keys import join_on_hot_key
from landfall.functions.metrics import double_text, json_string_array, pct
from landfall.functions.parse import parse_double, parse_long, parse_timestamp
from landfall.functions.text import WHITESPACE, clean_text, strip_ws


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_whitespace_set_matches_python(spark):
    assert len(WHITESPACE) == 29
    text = "　  a  b\t\r\n "
    assert one(spark, strip_ws("v"), text) == text.strip()


def test_clean_text_tokens_and_blanks(spark):
    assert one(spark, clean_text("v"), "   ") is None
    assert one(spark, clean_text("v"), " NA ") is None
    assert one(spark, clean_text("v"), "-NaN") == "-NaN"
    assert one(spark, clean_text("v"), "  São  Paulo ") == "São  Paulo"


def test_parse_timestamp_iso_forms_only(spark):
    good = ["2017-10-02 10:56:33", "2017-10-02T10:56:33", "2017-10-02", "2017-10-02 10:56:33.000"]
    bad = ["2018-02-30 00:00:00", "0000-01-01", "2018", "31/12/2022 14:05", "2021-13-01 00:00:00",
           "not-a-date", "2017-10-02 10:56:33+03:00", "2017-10-02\n"]
    for v in good:
        assert one(spark, parse_timestamp("v"), v) is not None, v
    for v in bad:
        assert one(spark, parse_timestamp("v"), v) is None, v


def test_parse_numbers(spark):
    assert one(spark, parse_double("v"), "1e3") == 1000.0
    assert one(spark, parse_double("v"), "-1.50") == -1.5
    for v in ["abc", "1d", "1f", "NaN", "1_000", ""]:
        assert one(spark, parse_double("v"), v) is None, v
    assert one(spark, parse_long("v"), "40.0") == 40
    assert one(spark, parse_long("v"), "40.5") is None
    assert one(spark, parse_long("v"), "007") == 7


def test_percentage_rounds_like_python(spark):
    rows = spark.range(0, 2001).select(F.col("id").alias("k"), pct(F.col("id"), F.lit(2000)).alias("p")).collect()
    for r in rows:
        assert r["p"] == round(r["k"] / 2000 * 100, 2), r
    assert one(spark, pct(F.lit(1), F.lit(32)), 0, "v int") == 3.12
    assert one(spark, pct(F.lit(5), F.lit(0)), 0, "v int") == 0.0


def test_double_text_has_no_exponent(spark):
    cases = {10000000.0: "10000000.0", 40.0: "40.0", 0.0001: "0.0001", -23.5: "-23.5", 1e20: "100000000000000000000.0"}
    for value, text in cases.items():
        assert one(spark, double_text("v"), value, "v double") == text


def test_json_array_matches_python(spark):
    values = ["São Paulo", 'say "hi"', "two\nlines", "é😀"]
    got = one(spark, json_string_array("v"), values, "v array<string>")
    assert got == json.dumps(values, ensure_ascii=False)
    assert one(spark, json_string_array("v"), [], "v array<string>") == "[]"


def test_shape_checks_match_the_patterns(spark):
    """The regex-free guards used in bulk accept exactly what the patterns accept."""
    import random

    from landfall.functions import sqltext as S
    from landfall.functions.parse import INTEGER, ISO_TIMESTAMP, NUMBER

    random.seed(11)
    alphabet = "0123456789-: T.eE+xdfn"
    cases = {"2021-01-01", "2021-01-01 10:00:00", "2021-01-01T10:00:00.5", "2021-01-01 10:00:00.", "2021-1-01",
             "1e5", "1.", ".5", "-.5e-3", "1d", "inf", "-Infinity", "NaN", "1_000", "+5", "5-", "1e", "0x10", " 5"}
    for _ in range(3000):
        cases.add("".join(random.choice(alphabet) for _ in range(random.randint(1, 22))))
        cases.add(f"{random.randint(0, 9999):04d}-{random.randint(0, 19):02d}-{random.randint(0, 39):02d}"
                  + random.choice(["", " 10:20:30", "T23:59:60", " 24:00:00.123"]))
    df = spark.createDataFrame([(c,) for c in cases], "v string")

    def full(p):
        return f"(v RLIKE {S.lit(p)} AND NOT contains(v, {S.lit(chr(10))}))"

    pairs = [(f"{full(ISO_TIMESTAMP)}", S.iso_shape("v")),
             (f"CASE WHEN {full(NUMBER)} THEN try_cast(v AS DOUBLE) END",
              f"CASE WHEN {S.number_shape('v')} THEN try_cast(v AS DOUBLE) END"),
             (f"CASE WHEN {full(NUMBER)} THEN try_cast(v AS DOUBLE) END", S.parse_double_text("v")),
             (f"CASE WHEN {full(INTEGER)} THEN try_cast(v AS BIGINT) END",
              f"CASE WHEN {S.integer_shape('v')} THEN try_cast(v AS BIGINT) END")]
    for a, b in pairs:
        assert df.where(f"NOT (({a}) <=> ({b}))").count() == 0, b


def test_hot_key_join_never_collects_the_repeated_side(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, r int")
    sides = spark.createDataFrame([("a", "x"), ("c", "y")], "k string, v string")
    joined = join_on_hot_key(rows, sides, "k", "r", "left")
    assert sorted((r["r"], r["v"]) for r in joined.collect()) == [(1, "x"), (2, "x"), (3, None), (4, None)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
