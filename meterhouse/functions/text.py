"""Text cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of code points with the Unicode White_Space property.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for first, last in _WHITE_SPACE_RANGES for c in range(first, last + 1)
)


def strip(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; `trim` leaves tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def shape(text: Column | str) -> Column:
    """The spelling of a value without its figures: `Rp. 12.500,00` becomes `Rp. 9.9,9`."""
    return F.regexp_replace(text, "[0-9]+", "9")


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and digits, for name matching."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")
