"""Column expressions for the numeric credit features."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemill.functions.numbers import to_number
from ratemill.schemas import NUMERIC

# Rating points: a base per grade letter, an increment per sub-grade, and a default for the rest.
GRADE_POINTS = {"A": 700, "B": 600, "C": 500, "D": 400, "E": 300, "F": 200}
POINTS_PER_STEP = 10
UNGRADED_POINTS = 100

# Added to every income to avoid division by zero when the income is zero.
INCOME_EPSILON = Decimal("0.001")

# Spark returns a quotient with scale 9 when the dividend has this type and the divisor has
# scale 9. Wider operands reduce the scale to 6, which changes ratios near a rounding tie.
_OPERAND_TYPE = "decimal(29,9)"


def term_months(term: Column) -> Column:
    """Parse the first two characters as a number: 36 for `36 months`, but 12 for `120 months`."""
    return to_number(F.substring(term, 1, 2))


def debt_income_ratio(amount: Column, months: Column, income: Column) -> Column:
    """Return annual repayment divided by annual income, rounded to two decimal places.

    Intermediate quotients are rounded to nine decimal places. The result is null if an operand is
    null or a divisor is zero, so a single invalid loan never fails a run.
    """
    annual_repayment = _safe_divide(amount, _safe_divide(months, F.lit(12)))
    ratio = _safe_divide(
        annual_repayment, income.try_cast(_OPERAND_TYPE) + F.lit(INCOME_EPSILON)
    )
    return F.round(ratio, 2).try_cast(NUMERIC)


def credit_rating(sub_grade: Column) -> Column:
    """Map a sub-grade such as `B3` to an integer rating; null if a known grade has no digit."""
    base_points = F.coalesce(
        *[
            F.when(sub_grade.startswith(grade), points)
            for grade, points in GRADE_POINTS.items()
        ]
    )
    digit = F.ascii(F.substring(sub_grade, 2, 1)) - ord("0")
    rating = F.when(digit.between(0, 9), base_points + digit * POINTS_PER_STEP)
    return F.when(base_points.isNull(), UNGRADED_POINTS).otherwise(rating)


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    return F.try_divide(
        dividend.try_cast(_OPERAND_TYPE), divisor.try_cast(_OPERAND_TYPE)
    ).cast(NUMERIC)
