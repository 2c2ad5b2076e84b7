from pyspark.sql import functions as F
from cornerman.functions.numbers import clock_seconds, control_seconds, r2, r4, round_scaled_even, to_double
from cornerman.functions.text import clean_text, last16, strip


def one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("y")).first()["y"]


def test_rounding_matches_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (9.375,), (13.125,), (0.115,), (-1.005,), (None,)], "x double")
    got = [r["y"] for r in df.select(r2(F.col("x")).alias("y")).collect()]
    assert got == [round(2.675, 2), round(9.375, 2), round(13.125, 2), round(0.115, 2), round(-1.005, 2), None]
    assert one(spark, r4(F.col("x")), 0.08333333, "x double") == 0.0833
    assert one(spark, round_scaled_even(F.col("x")), 2.945, "x double") == round(2.945 * 100) / 100


def test_clocks_and_cells(spark):
    assert one(spark, clock_seconds(F.col("x")), "4:35") == 275
    assert one(spark, clock_seconds(F.col("x")), "") is None
    assert one(spark, control_seconds(F.col("x")), "--") == 0
    assert one(spark, control_seconds(F.col("x")), "1:05") == 65
    assert one(spark, to_double(F.col("x")), "40%") == 40.0
    assert one(spark, to_double(F.col("x")), "---") is None


def test_text_helpers(spark):
    assert one(spark, strip(F.col("x")), "\n  a b \n") == "a b"
    assert one(spark, clean_text(F.col("x")), "<b>Tom &amp; Jerry</b>\n") == "Tom & Jerry"
    assert one(spark, last16(F.col("x")), "http://example.com/fighter-details/0123456789012345") == "0123456789012345"


def test_strip_takes_all_white_space_without_a_pattern(spark):
    from cornerman.functions.text import strip

    df = spark.createDataFrame([("\u3000\n\u00a0a b\u2003\t",), ("\n ",), (None,)], "t string").select(strip(F.col("t")).alias("t"))
    assert [r.t for r in df.collect()] == ["a b", "", None]
    assert "regexp" not in df._jdf.queryExecution().analyzed().toString()
