"""Text rules: trimming, title-casing, digits, full-match patterns.

Names, phone numbers and e-mail addresses below are made up for the test.
"""

import unicodedata

from pyspark.sql import functions as F

from plantflow.functions.text import base_name, clean_email, clean_title, digits_only, full_match


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    assert _one(spark, clean_title, "  press-line 4 MACHINE ") == "Press-Line 4 Machine"
    assert _one(spark, clean_title, "retífica d'água") == "Retífica D'Água"
    assert _one(spark, clean_title, " joão d'ávila-silva ") == "João D'Ávila-Silva"
    assert _one(spark, clean_title, "a--b  c") == "A--B  C"


def test_trim_keeps_tabs_and_inner_spaces(spark):
    assert _one(spark, clean_title, "plant c\t") == "Plant C\t"
    assert _one(spark, clean_title, " plant  a ") == "Plant  A"


def test_combining_marks_end_a_word_and_are_not_normalised(spark):
    nfd = unicodedata.normalize("NFD", "ávila")
    out = _one(spark, clean_title, nfd)
    assert out == "ÁVila"
    assert out != "Ávila"


def test_nulls_and_empty(spark):
    assert _one(spark, clean_title, None) is None
    assert _one(spark, clean_title, "   ") == ""
    assert _one(spark, digits_only, "n/a") == ""
    assert _one(spark, digits_only, None) is None


def test_digits_and_email(spark):
    assert _one(spark, digits_only, "+55 (11) 0000-0001") == "551100000001"
    assert _one(spark, clean_email, " ANA@Example.COM ") == "ana@example.com"


def test_full_match_rejects_trailing_newline(spark):
    pattern = r"^[a-z]+@[a-z]+\.[a-z]{2,}$"
    df = spark.createDataFrame([("ana@x.com",), ("ana@x.com\n",), ("x ana@x.com",)], "s string")
    got = [r["m"] for r in df.select(full_match(F.col("s"), pattern).alias("m")).collect()]
    assert got == [True, False, False]


def test_base_name(spark):
    assert _one(spark, base_name, "kafka/05032025/processed_x.parquet") == "processed_x.parquet"


def test_pattern_check_null_option(spark):
    from plantflow.operators.checks import check_pattern

    df = spark.createDataFrame([("ab",), (None,), ("a1",)], "s string")
    assert check_pattern(df, "s", "^[a-z]+$").count() == 1
    assert check_pattern(df, "s", "^[a-z]+$", nulls_fail=True).count() == 2
