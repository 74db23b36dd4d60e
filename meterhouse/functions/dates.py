"""Parse bill dates and derive calendar attributes and period labels.

Bill dates are limited to the years 1678 to 2261. This bounds the cardinality of anything keyed
only by date to 213,301 days or 7,008 months, regardless of the number of bills.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.text import strip

FIRST_YEAR, LAST_YEAR = 1678, 2261
GRAINS = ("all", "year", "quarter", "month", "day")

_ISO_PATTERN = r"\d{4}-\d\d-\d\d"
_DAY_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(\d{4})"

# Less common formats as (name, pattern, year-month-day replacement). The patterns do not overlap.
LENIENT_FORMATS = (
    ("dashed", r"(\d\d)-(\d\d)-(\d{4})", "$3-$2-$1"),
    ("slashed", r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3"),
    ("compact", r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    ("with_time", rf"({_ISO_PATTERN}) (?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?", "$1"),
    ("month_first", r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2"),
    ("swapped_iso", r"(\d{4})-(\d\d)-(\d\d)", "$1-$3-$2"),
)


def _to_valid_date(year_month_day: Column) -> Column:
    date = year_month_day.try_cast("date")
    return F.when(F.year(date).between(FIRST_YEAR, LAST_YEAR), date)


def parse_bill_date(text: Column) -> Column:
    """Parse `2024-06-05` or `5/6/2024` as a date, else null. Day and month are never swapped."""
    matched = F.regexp_extract(
        strip(text), rf"\A(?:{_ISO_PATTERN}|{_DAY_FIRST_PATTERN})\z", 0
    )
    reordered = F.regexp_replace(matched, rf"\A{_DAY_FIRST_PATTERN}", "$3-$2-$1")
    return _to_valid_date(
        F.when(text.rlike(rf"\A{_ISO_PATTERN}\z"), text).otherwise(reordered)
    )


def date_style(text: Column, parsed_date: Column) -> Column:
    """Classify a date string as `iso`, `day_first`, `missing` or `unreadable`."""
    return (
        F.when(
            parsed_date.isNotNull(),
            F.when(text.contains("/"), "day_first").otherwise("iso"),
        )
        .when(strip(text) != "", "unreadable")
        .otherwise("missing")
    )


def detect_lenient_format(stripped: Column) -> Column:
    """Return the name of the lenient format that a whitespace-stripped string matches, or null."""
    return F.coalesce(
        *[F.when(stripped.rlike(rf"\A{p}\z"), name) for name, p, _ in LENIENT_FORMATS]
    )


def recover_date(stripped: Column, format_name: Column) -> Column:
    """Parse a string using the format from `detect_lenient_format`; invalid dates become null."""
    candidates = [
        F.when(format_name == name, F.regexp_replace(stripped, pattern, replacement))
        for name, pattern, replacement in LENIENT_FORMATS
    ]
    return _to_valid_date(F.coalesce(*candidates))


def bill_month(date: Column | str = "tanggal_tagihan") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month").alias("bill_month")


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def quarter_number(date: Column | str) -> Column:
    """Return the number of quarters since year 0, so consecutive quarters differ by one."""
    return F.year(date) * 4 + F.quarter(date) - 1


def quarter_label(date: Column | str) -> Column:
    """Format a date as year and quarter, such as `2024-Q2`."""
    return F.concat(
        F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string")
    )


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return the time dimension's attributes, keyed by column name."""
    return {
        "bulan": F.date_format(date, "MMMM"),
        "bulan_angka": F.month(date),
        "kuartal": F.concat(F.lit("Q"), F.quarter(date).cast("string")),
        "tahun_kuartal": quarter_label(date),
        "hari": F.date_format(date, "EEEE"),
        "tahun": F.year(date),
    }


def explode_periods(date: Column | str, grains: Sequence[str] = GRAINS) -> Column:
    """Explode a date into one (`grain`, `period_start`) row for each period that contains it."""
    starts = {"all": F.lit(None).cast("date"), "day": F.to_date(date)}
    starts |= {grain: F.trunc(date, grain) for grain in ("year", "quarter", "month")}
    rows = [
        F.struct(F.lit(g).alias("grain"), starts[g].alias("period_start"))
        for g in grains
    ]
    return F.inline(F.array(*rows))


def period_label() -> Column:
    """Label a row from `explode_periods`: `all`, `2024`, `2024-Q2`, `2024-06` or `2024-06-21`."""
    grain = F.col("grain")
    start = F.col("period_start")
    return (
        F.when(grain == "year", F.date_format(start, "yyyy"))
        .when(grain == "quarter", quarter_label(start))
        .when(grain == "month", F.date_format(start, "yyyy-MM"))
        .when(grain == "day", F.date_format(start, "yyyy-MM-dd"))
        .otherwise("all")
        .alias("period_label")
    )


def explode_months(start: Column, end: Column) -> Column:
    """Generate one `bill_month` row per month from `start` to `end`, inclusive.

    `start` must be the first day of a month. An empty range produces no rows.
    """
    months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    return F.explode(F.when(start <= end, months)).alias("bill_month")
