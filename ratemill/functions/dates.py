"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def time_bucket(moment: Column, width: int) -> Column:
    """Return a timestamp's bucket index, using `width`-microsecond buckets from the Unix epoch."""
    micros = F.unix_micros(moment)
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def month_start(text: Column) -> Column:
    """Parse a string formatted exactly like `Mar-2021` to the first of the month, else null."""
    is_valid = text.rlike(rf"\A(?:{'|'.join(_MONTHS)})-(?:19|20)[0-9]{{2}}\z")
    month = F.array_position(F.lit(_MONTHS), F.substring(text, 1, 3)).cast("int")
    return F.when(
        is_valid, F.make_date(F.substring(text, 5, 4).try_cast("int"), month, F.lit(1))
    )


def month_index(date: Column) -> Column:
    """Return a sequential month index, for window frames that cross year boundaries."""
    return F.year(date) * 12 + F.month(date)
