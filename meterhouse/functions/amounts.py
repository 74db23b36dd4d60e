"""Parse, format and sum amounts in Indonesian notation (`Rp. 12.500,50`)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.text import strip

# Keywords that identify a meter reader's note entered in place of a reading.
METER_NOTE_KEYWORDS = ("RUSAK", "MATI", "N/A", "CATATAN")
# Variants of the rupiah symbol, in removal order.
CURRENCY_SYMBOLS = ("Rp.", "Rp", "RP")

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
MONEY = "decimal(38,2)"

_LOCAL_AMOUNT_PATTERN = r"\A(?:Rp\. )?+-?+[0-9.]{1,30}+,[0-9]++\z"
_PLAIN_AMOUNT_PATTERN = r"\A-?+[0-9]{1,30}+(?:\.[0-9]{1,2}+)?+\z"
# In a string without a comma, the last dot is a decimal point if one or two characters follow it,
# or if it is the only dot and is not followed by exactly three characters.
_DECIMAL_POINT = (
    r"(?s)\A(?=[^,]*+\z)(.*(?=\.[^.]{1,2}\z)|[^.]*+(?=\.(?!.{3}\z)[^.]*+\z))\."
)

_EXACT_DECIMAL_TYPE = "decimal(30,15)"
_EXACT_DECIMAL_LIMIT = 9e14


def is_meter_note(text: Column) -> Column:
    """Return whether the text is a meter reader's note, such as `meter rusak`."""
    return text.rlike(f"(?i){'|'.join(METER_NOTE_KEYWORDS)}")


def _normalize_separators(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit("."))


def _normalize_amount_text(text: Column) -> Column:
    """Normalize an amount to a plain numeric string.

    Invalid input becomes `NaN`, because casting it is much faster than a failed cast.
    """
    for symbol in CURRENCY_SYMBOLS:
        text = F.replace(text, F.lit(symbol))
    text = _normalize_separators(F.regexp_replace(strip(text), _DECIMAL_POINT, "$1,"))
    return F.regexp_replace(strip(text), rf"(?s)\A(?!{DECIMAL_NUMBER}\z).*", "NaN")


def parse_amount(text: Column) -> Column:
    """Parse an amount as a finite double, or return null. Never raises on invalid input.

    The two formats that cover nearly all exports take a fast path, which halves the cost; the
    general path returns the same values for them.
    """
    local_amount = _normalize_separators(F.replace(text, F.lit("Rp. ")))
    normalized = (
        F.when(text.contains(",") & text.rlike(_LOCAL_AMOUNT_PATTERN), local_amount)
        .when(text.rlike(_PLAIN_AMOUNT_PATTERN), text)
        .when(~is_meter_note(text), _normalize_amount_text(text))
    )
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return F.nanvl(normalized.try_cast("double") % math.inf, F.lit(None))


def format_amount(amount: Column | str, currency: bool = False) -> Column:
    """Format an amount with dot thousands separators, a decimal comma and two decimal places."""
    text = F.translate(F.format_number(amount, 2), ",.", ".,")
    return F.concat(F.lit("Rp. "), text) if currency else text


def to_exact_decimal(amount: Column) -> Column:
    """Cast a parsed amount back to its original decimal value to avoid floating-point error.

    Amounts far outside the range of every storage type are clamped, so they keep their sign and
    fail range checks.
    """
    clamped = F.when(
        F.abs(amount) > _EXACT_DECIMAL_LIMIT, F.signum(amount) * _EXACT_DECIMAL_LIMIT
    )
    return clamped.otherwise(amount).try_cast(_EXACT_DECIMAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate stored amounts to an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null where `denominator` is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
