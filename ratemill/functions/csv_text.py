"""Column expressions for parsing and validating raw CSV records."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemill.functions.numbers import to_number
from ratemill.functions.text import strip_to_null

# Quoted fields may contain commas, line breaks and doubled quotes; backslash is not an escape.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a CSV record into an array of all its fields. Empty fields become empty strings.

    Avoids `from_csv`, which does not expose the field count and truncates records at U+FFFF.
    """
    sep_regex = rf"\x{{{ord(separator):x}}}"
    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), record),
        F.lit(
            rf"{sep_regex}({_QUOTED_FIELD_PATTERN}(?={sep_regex}|\z)|[^{sep_regex}]*+)"
        ),
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unquoted).otherwise(field)

    simple_split = F.split(record, re.escape(separator))
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        simple_split
    )


def is_invalid_number(field: Column) -> Column:
    """Check whether a field is non-empty and non-numeric, which would fail a typed load."""
    return strip_to_null(field).isNotNull() & to_number(field).isNull()
