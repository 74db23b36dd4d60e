"""Split report lines into fields and parse their values.

Spark's CSV reader silently repairs malformed quoting and drops extra fields. Both errors need to
be reported, so lines are split with linear-time regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.amounts import DECIMAL_NUMBER

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field is unclosed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def unquote(field: Column) -> Column:
    """Remove any enclosing quotes from a `split_fields` field and unescape the quotes inside."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def quote(text: Column) -> Column:
    """Quote a string as a CSV field, escaping embedded quotes."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def text_or_null(text: Column) -> Column:
    """Replace null markers with null and leave other values unchanged."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer id, or return null. Numbers like `1.5` and `1e3` are not valid ids."""
    return F.when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("bigint"))


def is_number(text: Column) -> Column:
    """Return whether a field is numeric, to distinguish data lines from titles and footers."""
    return F.coalesce(text.rlike(rf"\A *+{DECIMAL_NUMBER} *+\z"), F.lit(False))
