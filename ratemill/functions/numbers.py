"""Exact decimal parsing and numeric aggregation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemill.schemas import NUMERIC

_PADDING = r"[\x00-\x20]*+"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A{_PADDING}{_MANTISSA}{_PADDING}\z"
_SCIENTIFIC_PATTERN = rf"\A{_PADDING}{_MANTISSA}[eE][+-]?[0-9]++{_PADDING}\z"
_BILLION, _QUADRILLION = 10**9, 10**15


def to_number(text: Column) -> Column:
    """Parse `text` as a decimal rounded to scale 9; return null on invalid input or overflow.

    The text is validated first because a plain cast accepts non-ASCII digits and is very slow on
    extreme exponents such as `1e-999999999`.
    """
    parsed = text.try_cast(NUMERIC)
    is_negligible = F.abs(text.try_cast("double")) < 1e-10
    return F.when(text.rlike(_DECIMAL_PATTERN), parsed).when(
        text.rlike(_SCIENTIFIC_PATTERN),
        F.when(is_negligible, F.lit(0).cast(NUMERIC)).otherwise(parsed),
    )


def split_sums(value: Column) -> tuple[Column, Column]:
    """Sum the quotients and remainders of division by 10^15 separately to avoid overflow."""
    is_small = (value < _QUADRILLION) & (value > -_QUADRILLION)
    high = F.when(is_small, 0).otherwise(
        F.call_function("div", value, F.lit(_QUADRILLION))
    )
    low = F.when(is_small, value).otherwise(value % _QUADRILLION)
    return F.sum(high.cast("decimal(28,0)")), F.sum(low)


def mean_from_split_sums(high: Column, low: Column, count: Column) -> Column:
    """Compute the mean from `split_sums`, rounded once to scale 9; null if there are no values."""
    quotient = F.call_function("div", high, F.greatest(count, F.lit(1)))
    # Move 10^15 into the remainder so that it has the mean's sign and rounds the same way.
    quotient = (quotient - F.signum(quotient).cast("long")).cast("decimal(15,0)")
    remainder = _from_scaled_integer(
        (high - quotient * count) * _QUADRILLION * _BILLION + _to_scaled_integer(low)
    )
    remainder_mean = F.try_divide(remainder, count).cast(NUMERIC)
    return _from_scaled_integer(
        quotient * _QUADRILLION * _BILLION + _to_scaled_integer(remainder_mean)
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return an aggregate for the mean of `value`, with `weight` as the frequency weight."""
    return F.try_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide two counts and round up, using only integer arithmetic."""
    return F.call_function("div", numerator + denominator - 1, F.lit(denominator))


def psi_term(
    baseline_share: Column, current_share: Column, min_share: float = 1e-4
) -> Column:
    """Return one bin's population stability index term; `min_share` keeps empty bins finite."""
    baseline = F.greatest(baseline_share, F.lit(min_share))
    current = F.greatest(current_share, F.lit(min_share))
    return (current - baseline) * F.log(current / baseline)


def _to_scaled_integer(value: Column) -> Column:
    """Scale by 10^9, since Spark loses scale adding 38-digit decimals but adds integers exactly."""
    digits = F.to_char(value, F.lit("S" + "0" * 29 + "." + "0" * 9))
    return F.replace(digits, F.lit(".")).cast("decimal(38,0)")


def _from_scaled_integer(value: Column) -> Column:
    return F.concat(value.cast("string"), F.lit("e-9")).cast(NUMERIC)
