"""Edge cases of the column functions and operators on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martline.functions import (
    expand_place_prefix, national_phone, parse_long,
    percent, suffix_with_id, to_long, tokens)
from martline.operators import (
    dense_rank_within, exact_sum, exact_sum_squares, kth_largest, top_k)
from martline.sources import number_tokens


def one_col(spark, values, type_="string", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_}")


def column(df, name):
    return [r[name] for r in df.collect()]


def test_kth_largest_counts_duplicates_and_needs_k_values(spark):
    df = one_col(spark, [2, 5, 7, 8, 10, 1, 1, 3, 4, 6, 9], "bigint", "value")
    got = {k: column(kth_largest(df, "value", k), "value") for k in (1, 10, 11, 12)}
    assert got == {1: [10], 10: [1], 11: [1], 12: []}


def test_top_k_positions_and_duplicates(spark):
    df = one_col(spark, [5, 9, 9, None, 1], "bigint", "value")
    rows = sorted(tuple(r) for r in top_k(df, "value", 3).collect())
    assert rows == [(1, 9), (2, 9), (3, 5)]


def test_sum_of_squares_is_exact_beyond_38_digits(spark):
    values = [1, 2, 3]
    df = one_col(spark, values, "bigint", "v")
    assert column(exact_sum_squares(df, "v"), "sum_squares") == ["14"]
    big = [9223372036854775807, -9223372036854775808, 123456789012, 0, -1]
    df = one_col(spark, big * 3, "bigint", "v")
    assert column(exact_sum_squares(df, "v"), "sum_squares") == [str(sum(x * x for x in big * 3))]
    assert column(exact_sum(df, "v"), "total") == [Decimal(sum(big * 3))]
    empty = one_col(spark, [], "bigint", "v")
    assert column(exact_sum_squares(empty, "v"), "sum_squares") == [None]


def test_number_tokens_accept_only_signed_ascii_integers(spark):
    # Made-up number-file lines, including bad tokens.
    lines = one_col(spark, [" 12 ", "1;2; ;3", "12a", "1e5", "٣", "9223372036854775808",
                            "-9223372036854775808", "+7", "", "\t4 "], "string", "line")
    toks = number_tokens(lines)
    good = sorted(column(toks.where(F.col("value").isNotNull()), "value"))
    bad = sorted(column(toks.where(F.col("value").isNull()), "token"))
    assert good == sorted([12, 1, 2, 3, -9223372036854775808, 7, 4])
    assert bad == sorted(["12a", "1e5", "٣", "9223372036854775808"])


def test_tokens_split_on_unicode_space(spark):
    df = one_col(spark, ["a  b c\td,", "   ", ""], "string", "s")
    got = column(df.select(tokens("s").alias("t")), "t")
    assert got == [["a", "b", "c", "d,"], [], []]


# Made-up phone numbers.
@pytest.mark.parametrize("phone,expected", [
    ("+79161234567", "8-(916)-123-45-67"), ("9161234567", "8-(916)-123-45-67"),
    ("89161234567", "8-(916)-123-45-67"), ("+7 (916) 123-45-67", "8-(916)-123-45-67"),
    ("69161234567", None), ("12345", None), ("", None), (None, None)])
def test_national_phone(spark, phone, expected):
    df = one_col(spark, [phone])
    assert column(df.select(national_phone("x").alias("p")), "p") == [expected]


@pytest.mark.parametrize("city,expected", [
    ("г. Тула", "город Тула"), ("П. Южный", "поселок Южный"), ("КЛХ Заря", "колхоз Заря"),
    ("Самара", "Самара"), ("ст. Луга", "ст. Луга"), ("пгт X", "пгт X"), (None, None)])
def test_place_prefix(spark, city, expected):
    df = one_col(spark, [city])
    assert column(df.select(expand_place_prefix("x").alias("c")), "c") == [expected]


def test_suffix_with_id_keeps_dash_for_null_name(spark):
    df = spark.createDataFrame([("1", "Ann"), ("6", None)], "id string, name string")  # made-up names
    assert column(df.select(suffix_with_id("name", "id").alias("l")), "l") == ["Ann-1", "-6"]


def test_dense_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([("g", 90), ("g", 90), ("g", 80), ("g", None), (None, 5)],
                               "grp string, score int")
    got = sorted(((r["grp"] or ""), r["score"] or -1, r["rank"])
                 for r in dense_rank_within(df, ["grp"], "score").collect())
    assert got == [("", 5, 1), ("g", -1, 3), ("g", 80, 2), ("g", 90, 1), ("g", 90, 1)]


def test_followers_threshold_and_truncation(spark):
    df = one_col(spark, ["50000000", "50000001", "n/a", "12345.9", "-3.5", " 7 ", "", None])
    assert column(df.select(to_long("x").alias("n")), "n") == [
        50000000, 50000001, None, 12345, -3, 7, None, None]
    assert column(df.select(parse_long("x").alias("n")), "n")[:3] == [50000000, 50000001, None]


def test_percent_half_up_and_full_share(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (5, 5), (1, 0), (1, 200)], "a long, b long")
    got = column(df.select(percent("a", "b").alias("p")), "p")
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("100.00"), None,
                   Decimal("0.50")]
    assert df.select(percent("a", "b").alias("p")).schema["p"].dataType.simpleString() == "decimal(5,2)"


def test_kth_largest_of_a_large_k_equals_sorting(spark):
    import random
    rng = random.Random(5)
    # Made-up values: wide range, many duplicates, both signs.
    values = [rng.choice([rng.randint(-2**62, 2**62), rng.randint(0, 50), 7]) for _ in range(3000)]
    df = one_col(spark, values + [None], "bigint", "value")
    ordered = sorted(values, reverse=True)
    for k in (1, 2, 150, 1499, 2999, 3000, 3001):
        got = column(kth_largest(df, "value", k, take_limit=40), "value")
        assert got == ([ordered[k - 1]] if k <= len(values) else []), k


def test_top_k_large_path_equals_sorting(spark):
    import random
    rng = random.Random(9)
    # Made-up values with heavy ties.
    values = [rng.choice([rng.randint(-10**12, 10**12), rng.randint(0, 30)]) for _ in range(2500)]
    df = one_col(spark, values, "bigint", "value").repartition(6)
    ordered = sorted(values, reverse=True)
    for k in (200, 1700, 2500, 4000):
        got = sorted(tuple(r) for r in top_k(df, "value", k, take_limit=50).collect())
        assert got == [(i + 1, v) for i, v in enumerate(ordered[:k])], k


@pytest.mark.parametrize("type_, make", [("double", lambda n: n / 10), ("decimal(10,3)", lambda n: Decimal(n) / 1000)])
def test_large_k_keeps_fractions(spark, type_, make):
    values = [make(n) for n in range(100)]
    df = one_col(spark, [*values, values[70], None], type_, "value").repartition(4)
    ordered = sorted([*values, values[70]], reverse=True)
    for k in (30, 31, 101):
        assert column(kth_largest(df, "value", k, take_limit=10), "value") == [ordered[k - 1]]
        assert sorted(map(tuple, top_k(df, "value", k, take_limit=10).collect())) == [*enumerate(ordered[:k], 1)]


def test_dense_rank_sorted_path_equals_window_path(spark, root):
    from martline.session import load
    people = load(spark, root, "people").repartition(5)
    window = dense_rank_within(people, ["hobby"], "age", True, "r")
    spread = dense_rank_within(people, ["hobby"], "age", True, "r", window_values=1)
    assert sorted(map(repr, window.collect())) == sorted(map(repr, spread.collect()))
    df = spark.createDataFrame([("g", 90), ("g", 90), ("g", 80), ("g", None), (None, 5), (None, 7)],
                               "grp string, score int")
    got = sorted((r["grp"] or "", r["score"] or -1, r["rank"])
                 for r in dense_rank_within(df, ["grp"], "score", window_values=1).collect())
    assert got == [("", 5, 2), ("", 7, 1), ("g", -1, 3), ("g", 80, 2), ("g", 90, 1), ("g", 90, 1)]
