import datetime
import uuid
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratemill.functions.credit import credit_rating, debt_income_ratio, term_months
from ratemill.functions.dates import month_start, utc_date
from ratemill.functions.ids import stable_uuid
from ratemill.functions.numbers import mean_from_split_sums, split_sums, to_number
from ratemill.functions.text import is_missing, strip_to_null
from tests.helpers import at, exact_ratio


def apply_to_values(spark, column_fn, inputs, dtype="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {dtype}")
    return dict(
        zip(inputs, (row[0] for row in df.select(column_fn(F.col("value"))).collect()))
    )


def test_to_number_parses_exact_decimals(spark):
    cases = {
        " 3": "3",
        "\x01+5.\t": "5",
        "-.5": "-0.5",
        "1e4": "10000",
        "7.5E-1": "0.75",
        "0.0000000005": "0.000000001",
        "-5e-10": "-0.000000001",
        "0.00000000049999999999999999999999999999999999": "0",
        "0e50": "0",
        "1e-999999999": "0",
        "1e-99999999999999": "0",
        "0" * 60 + "7": "7",
        "9" * 29: "9" * 29,
    }
    assert apply_to_values(spark, to_number, cases) == {
        k: Decimal(v) for k, v in cases.items()
    }


def test_to_number_returns_null_for_invalid_or_out_of_range_input(spark):
    inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "Infinity",
        "52,000",
        "$5",
        "11.4%",
        "1d",
    ]
    inputs += ["1 2", "1.2.3", "١٢", "\xa05", "0x10", "1e29", "1e999999999"]
    inputs += ["9" * 29 + ".9999999995"]
    assert apply_to_values(spark, to_number, inputs) == dict.fromkeys(inputs)


def test_term_months_parses_first_two_characters(spark):
    terms = {
        "36 months": 36,
        "6 months": 6,
        "120 months": 12,
        " 36 months": 3,
        "": None,
        "x": None,
    }
    assert apply_to_values(spark, term_months, terms) == terms


def test_credit_rating(spark):
    ratings = {"A1": 710, "A5": 750, "B1": 610, "F2": 220, "C10": 510, "D0": 400}
    ratings |= dict.fromkeys(["A", "E?", "B ", "C٣"]) | dict.fromkeys(
        ["G3", "b2", "", None], 100
    )
    assert apply_to_values(spark, credit_rating, ratings) == ratings


def assert_exact_ratios(spark, loans):
    df = spark.createDataFrame(
        loans, "a decimal(38,9), m decimal(38,9), i decimal(38,9)"
    )
    ratios = df.select(debt_income_ratio(df.a, df.m, df.i)).collect()
    assert [row[0] for row in ratios] == [exact_ratio(*loan) for loan in loans]


def test_debt_ratio_near_rounding_ties_and_zero_divisors(spark):
    loans = [
        (9000, 36, 24000),
        (112500, 36, 300000),
        (12000, 36, 0),
        (1, 0, 1),
        (1, 36, "-0.001"),
    ]
    loans = [tuple(map(Decimal, loan)) for loan in loans]
    assert [str(exact_ratio(*loan)) for loan in loans[:3]] == [
        "0.12",
        "0.13",
        "4000000.00",
    ]
    assert_exact_ratios(spark, loans)


MONEY = st.decimals(-(10**7), 10**7, places=2) | st.decimals(1, 10**6, places=9)


@given(st.lists(st.tuples(MONEY, st.integers(-9, 99).map(Decimal), MONEY), min_size=50))
def test_debt_ratio_matches_exact_arithmetic(spark, loans):
    assert_exact_ratios(spark, loans)


def test_unicode_whitespace_counts_as_missing_but_is_not_trimmed(spark):
    stripped = {"\x00 a b\t\n": "a b", "\xa0a": "\xa0a", " \t": None, "": None}
    assert apply_to_values(spark, strip_to_null, stripped) == stripped
    missing = dict.fromkeys([None, "", "\t\xa0\x85\u3000"], True) | {
        "\u200b": False,
        "\x1f": False,
    }
    assert apply_to_values(spark, is_missing, missing) == missing


def test_month_start_requires_exact_format(spark):
    months = dict.fromkeys(
        ["mar-2021", "Mar-21", "Mar-2021\n", "Mar-2100", "2021-03", None]
    )
    months["Mar-2021"] = datetime.date(2021, 3, 1)
    assert apply_to_values(spark, month_start, months) == months


def test_utc_date_ignores_session_time_zone(spark):
    inputs = [
        at(-1e-6),
        at(0),
        datetime.datetime(1969, 12, 31, 23, tzinfo=datetime.UTC),
    ]
    assert apply_to_values(spark, utc_date, inputs, "timestamp") == {
        ts: ts.date() for ts in inputs
    }


def test_stable_ids_are_distinct_uuids(spark):
    ids = apply_to_values(spark, stable_uuid, ["1", "01", "é"])
    assert ids["1"] == "6b86b273-ff34-8ce1-8d6b-804eff5a3f57"
    assert {uuid.UUID(text).version for text in ids.values()} == {8}
    assert len(set(ids.values())) == 3


BILLIONTHS = st.integers(1 - 10**38, 10**38 - 1) | st.sampled_from(
    [10**38 - 1, 10**24, -1, 1, 0]
)


@given(st.lists(st.lists(BILLIONTHS, min_size=1, max_size=4), min_size=50))
def test_mean_is_exact_when_sum_exceeds_decimal_range(spark, groups):
    groups += [[10**38 - 1] * 3, [4 * 10**24, -1], [-4 * 10**24, 1]]
    rows = [
        (group, f"{value}e-9")
        for group, values in enumerate(groups)
        for value in values
    ]
    number_col = to_number(F.col("text"))
    means = (
        spark.createDataFrame(rows, ["group", "text"])
        .groupBy("group")
        .agg(mean_from_split_sums(*split_sums(number_col), F.count(number_col)))
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [
            (Decimal(sum(values)) / len(values)).to_integral() / 10**9
            for values in groups
        ]
    assert [mean for _, mean in sorted(means.collect())] == expected
