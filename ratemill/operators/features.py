"""Feature engineering: derive the rate model's 16 numeric features from raw loan strings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.credit import credit_rating, debt_income_ratio, term_months
from ratemill.functions.numbers import to_number
from ratemill.schemas import HOME_PATTERNS, NUMERIC, PURPOSE_PATTERNS


def parse_numbers(loans: DataFrame) -> DataFrame:
    """Return each loan's id with its amount, term and income parsed as exact decimals."""
    return loans.select(
        "member_id",
        to_number(F.col("loan_amnt")).alias("loan_amnt"),
        term_months(F.col("term")).alias("term"),
        to_number(F.col("annual_inc")).alias("annual_inc"),
    )


def build_features(
    loans: DataFrame,
    home_patterns: Mapping[str, str] = HOME_PATTERNS,
    purpose_patterns: Mapping[str, str] = PURPOSE_PATTERNS,
) -> DataFrame:
    """Build the feature table, with one row per `uuid` and distinct set of numeric features.

    The pattern mappings map output column names to LIKE patterns. Each column counts the matching
    rows, so a loan loaded twice has counts of two. The label `int_rate` is deliberately excluded.
    """
    matches = _category_matches(home_patterns, purpose_patterns)
    grouped = loans.groupBy(F.col("member_id").alias("uuid"), *_parsed_inputs()).agg(
        *[F.count_if(match).alias(name) for name, match in matches.items()]
    )
    return grouped.select("uuid", *_numeric_features(), *matches)


def compute_row_features(loans: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute features for each row without a shuffle, retaining `passthrough_cols`."""
    matches = _category_matches(HOME_PATTERNS, PURPOSE_PATTERNS)
    flags = [
        match.eqNullSafe(True).cast("bigint").alias(name)
        for name, match in matches.items()
    ]
    parsed = loans.select(*passthrough_cols, *_parsed_inputs(), *flags)
    return parsed.select(*passthrough_cols, *_numeric_features(), *matches)


def _parsed_inputs() -> list[Column]:
    """Parse the inputs of all numeric features into the narrowest lossless types."""
    return [
        to_number(F.col("loan_amnt")).alias("loan_amnt"),
        term_months(F.col("term")).cast("decimal(3,1)").alias("term"),
        to_number(F.col("annual_inc")).alias("annual_inc"),
        credit_rating(F.col("sub_grade")).alias("cc_rating"),
    ]


def _numeric_features() -> list[Column]:
    amount = F.col("loan_amnt")
    months = F.col("term")
    income = F.col("annual_inc")
    return [
        amount,
        months.cast(NUMERIC),
        income,
        debt_income_ratio(amount, months, income).alias("debt_inc_ratio"),
        F.col("cc_rating").cast(NUMERIC),
    ]


def _category_matches(
    home: Mapping[str, str], purpose: Mapping[str, str]
) -> dict[str, Column]:
    return {
        name: column.like(pattern)
        for column, patterns in (
            (F.col("home_ownership"), home),
            (F.col("purpose"), purpose),
        )
        for name, pattern in patterns.items()
    }
