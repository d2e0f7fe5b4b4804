"""String expressions for trimming, detecting blanks and concatenating names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed by CSV writers: the space and all control characters below it.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def strip(text: Column) -> Column:
    """Remove leading and trailing `TRIM_CHARS`. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(TRIM_CHARS))


def strip_to_null(text: Column) -> Column:
    """Trim `text`, returning null if the result is empty."""
    # Most values have no padding, and two comparisons are cheaper than trimming.
    needs_trim = (text < "!") | (F.substring(text, -1, 1) < "!")
    return F.when(needs_trim, F.nullif(strip(text), F.lit(""))).otherwise(text)


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or only Unicode whitespace; null input returns null."""
    return text.rlike(r"\A\p{IsWhite_Space}*+\z")


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or blank."""
    return text.isNull() | is_blank(text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
