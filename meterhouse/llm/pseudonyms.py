"""Format-preserving pseudonymisation of personal data (PII) in text.

A keyed permutation maps each value that passes validation to a valid value of the same format: a
card number stays a card number with a correct check digit, and a date stays a date. The mapping is
deterministic across documents and needs no lookup table, so there is no shuffle, and anyone with
the key can reverse it.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import date
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.feistel import Feistel
from meterhouse.llm.texts import text_chunks

_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)

# Supported date formats, in the order they are tried.
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_DATE_PATTERNS = (
    r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
    r"(?P<day>\d\d?)[-/.](?P<month>\d\d?)[-/.](?P<year>\d{4})",
    r"(?P<month>\d\d?)[-/.](?P<day>\d\d?)[-/.](?P<year>\d{4})",
    rf"(?P<day>\d\d?) {_MONTH_NAME} (?P<year>\d{{4}})",
    rf"{_MONTH_NAME} (?P<day>\d\d?), (?P<year>\d{{4}})",
)

# Valid values for an IPv4 octet by digit count, and for each part of a social security number.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_SPANS_TYPE = "array<struct<kind: string, start: int, length: int>>"


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in digits]


def _replace_digits(template: str, new_digits: Iterable[int]) -> str:
    digit_iter = iter(new_digits)
    return "".join(
        str(next(digit_iter)) if char in digits else char for char in template
    )


def _permute_characters(
    value: str, cipher: Feistel, tweak: str, letters: str = ascii_lowercase
) -> str:
    """Map digits to digits and letters to letters, preserving case and all other characters."""
    chars = list(value.lower())
    indices = [i for i, char in enumerate(chars) if char in digits or char in letters]
    old = [chars[i] for i in indices]
    new = cipher.symbols(
        old, [digits if char in digits else letters for char in old], tweak
    )
    for i, char in zip(indices, new, strict=True):
        chars[i] = char
    return "".join(
        n.upper() if o.isupper() else n for o, n in zip(value, chars, strict=True)
    )


def _luhn_check_digit(body: list[int]) -> int:
    return (
        -(sum(sum(divmod(2 * digit, 10)) for digit in body[::-2]) + sum(body[-2::-2]))
        % 10
    )


def _rewrite_card(value: str, cipher: Feistel) -> str | None:
    network, *account, check_digit = _extract_digits(value)
    if _luhn_check_digit([network, *account]) != check_digit:
        return None
    body = [
        network,
        *cipher.symbols(account, [range(10)] * len(account), f"card {network}"),
    ]
    return _replace_digits(value, [*body, _luhn_check_digit(body)])


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02}"


def _rewrite_iban(value: str, cipher: Feistel) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _rewrite_ssn(value: str, cipher: Feistel) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(
        part in allowed for part, allowed in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.symbols(parts, _SSN_PARTS, "ssn"))


def _rewrite_phone(value: str, cipher: Feistel) -> str | None:
    if not 8 <= len(_extract_digits(value)) <= 15:
        return None
    country_code = re.match(r"\+[17]|\+\d{1,3}(?=\D)|\+\d\d|", value)[0]
    return country_code + _permute_characters(
        value[len(country_code) :], cipher, "phone"
    )


def _rewrite_ip_address(value: str, cipher: Feistel) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    alphabets = [_OCTETS[len(octet)] for octet in value.split(".")]
    if not all(
        octet in allowed for octet, allowed in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ip")))


def _permute_date(day: date, cipher: Feistel) -> date:
    """Permute a date. Days 1-12 map only to days 1-12, so month-first dates stay recognisable."""
    min_ordinal = _FIRST_DAY.toordinal()

    def in_same_day_range(offset: int) -> bool:
        return (date.fromordinal(min_ordinal + offset).day > 12) == (day.day > 12)

    n_days = _LAST_DAY.toordinal() - min_ordinal + 1
    offset = cipher.number(
        day.toordinal() - min_ordinal, n_days, "date", in_same_day_range
    )
    return date.fromordinal(min_ordinal + offset)


def _format_date_like(match: re.Match, day: date) -> str:
    has_month_name = match["month"] in _MONTHS
    is_padded = (
        match["day"][0] == "0"
        if has_month_name
        else len(match["day"] + match["month"]) == 4
    )
    width = 2 if is_padded else 1
    month = _MONTHS[day.month - 1] if has_month_name else f"{day.month:0{width}}"
    fields = {"year": str(day.year), "month": month, "day": f"{day.day:0{width}}"}
    formatted = match.string
    for name in sorted(fields, key=match.start, reverse=True):
        formatted = (
            formatted[: match.start(name)] + fields[name] + formatted[match.end(name) :]
        )
    return formatted


def _rewrite_date(value: str, cipher: Feistel) -> str | None:
    for match in filter(
        None, (re.fullmatch(pattern, value) for pattern in _DATE_PATTERNS)
    ):
        month = match["month"]
        month = _MONTHS.index(month) + 1 if month in _MONTHS else int(month)
        try:
            day = date(int(match["year"]), month, int(match["day"]))
        except ValueError:
            continue
        if _FIRST_DAY <= day <= _LAST_DAY:
            return _format_date_like(match, _permute_date(day, cipher))
    return None


def _rewrite_email(value: str, cipher: Feistel) -> str:
    local_part, domain = value.split("@")
    return (
        f"{_permute_characters(local_part, cipher, f'email {domain.lower()}')}@{domain}"
    )


def _rewrite_secret(value: str, cipher: Feistel) -> str | None:
    if value.isdigit() or value.isalpha():
        return None
    return _permute_characters(value, cipher, "secret", letters="abcdef")


# The regex and rewrite function for each PII kind. The function returns None for invalid values.
_PII_HANDLERS = {
    "email": (
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    "secret": (r"[0-9a-fA-F]{32,128}+", _rewrite_secret),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,6} \d{1,4})",
        _rewrite_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _rewrite_card,
    ),
    "ip_address": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _rewrite_ip_address),
    "date": (re.sub(r"\?P<\w+>", "?:", "|".join(_DATE_PATTERNS)), _rewrite_date),
    "ssn": (r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}[ .-](?:\(\d{1,4}\) ?)?\d{1,8}(?:[ .-]\d{2,8}){0,4}",
        _rewrite_phone,
    ),
}
PII_KINDS = tuple(_PII_HANDLERS)

_BEFORE = r"(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T\d\d:))"


class _PiiRewriter:
    """Finds PII of the selected kinds in a text and replaces the values that pass validation."""

    def __init__(self, cipher: Feistel, kinds: Iterable[str]):
        selected = set(kinds)
        if not selected or not selected <= _PII_HANDLERS.keys():
            raise ValueError(f"Choose one or more kinds among {', '.join(PII_KINDS)}.")
        patterns = {
            kind: f"(?:{_PII_HANDLERS[kind][0]}){_AFTER}"
            for kind in PII_KINDS
            if kind in selected
        }
        self._cipher = cipher
        self._shapes = {
            kind: re.compile(pattern, re.ASCII) for kind, pattern in patterns.items()
        }
        self._any = re.compile(f"{_BEFORE}(?:{'|'.join(patterns.values())})", re.ASCII)

    def _replacements(self, text: str) -> Iterator[tuple[str, re.Match, str]]:
        position = 0
        while candidate := self._any.search(text, position):
            position = candidate.start() + 1
            for kind, pattern in self._shapes.items():
                match = pattern.match(text, candidate.start())
                if match and (
                    pseudonym := _PII_HANDLERS[kind][1](match[0], self._cipher)
                ):
                    position = match.end()
                    yield kind, match, pseudonym
                    break

    def __call__(self, text: str) -> dict:
        parts, spans, last_end, shift = [], [], 0, 0
        for kind, match, pseudonym in self._replacements(text):
            parts += [text[last_end : match.start()], pseudonym]
            spans.append((kind, match.start() + shift, len(pseudonym)))
            last_end = match.end()
            shift = shift + len(pseudonym) - len(match[0])
        return {
            "text": "".join(parts) + text[last_end:] if spans else None,
            "spans": spans,
        }


def _rewrite_documents(docs: DataFrame, rewriter: _PiiRewriter) -> DataFrame:
    span_type = pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "length": pa.int32()}
    )
    result_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})

    @F.arrow_udf(f"struct<text: string, spans: {_SPANS_TYPE}>")
    def rewrite_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches):
            yield pa.array(
                [rewriter(text.decode(errors="replace")) for text in texts], result_type
            )

    # Every PII kind contains a digit or "@", so texts with neither never need to leave the JVM.
    rewritten = rewrite_texts(F.when(F.col("text").rlike("[0-9@]"), F.col("text")))
    return docs.withColumns(
        {
            "text": F.coalesce(rewritten["text"], "text"),
            "pseudonyms": rewritten["spans"],
        }
    )


def pseudonymise(
    docs: DataFrame, key: str, kinds: Iterable[str] = PII_KINDS
) -> DataFrame:
    """Replace PII in `text` and list the replacements in a `pseudonyms` column.

    Each entry has a `kind`, a zero-based `start` and a `length`, in code points of the new text.
    Separators, letter case, a card's first digit, country codes and email domains are preserved.
    Values that fail validation are unchanged: wrong check digits, octets over 255, and dates that
    don't exist or fall outside 1900 to 2099. Ambiguous numeric dates are parsed day first.

    Rows are processed independently, so duplicates get identical results. Texts are never
    truncated; null and empty ones are unchanged, with no pseudonyms. Other columns are preserved.
    """
    return _rewrite_documents(docs, _PiiRewriter(Feistel(key), kinds))


def restore(docs: DataFrame, key: str, kinds: Iterable[str] = PII_KINDS) -> DataFrame:
    """Reverse `pseudonymise`. Dates are restored to the same day, but zero-padding may differ."""
    return _rewrite_documents(docs, _PiiRewriter(Feistel(key, inverse=True), kinds))
