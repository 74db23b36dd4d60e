"""All numbers, addresses and keys here are made up for the tests."""

import re
from datetime import date

import pytest

from meterhouse.llm.feistel import Feistel
from meterhouse.llm.pseudonyms import pseudonymise, restore
from meterhouse.llm.queries import KEY_SETTING, pseudonymised_documents
from meterhouse.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from tests.settings import changed_settings

KEY = "made up for the test"
VALID = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (136) 555-0179"),
    ("phone", "136-555-0179"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "192.0.2.17"),
    ("date", "2024-06-21"),
    ("date", "21/06/2024"),
    ("date", "06/21/2024"),
    ("date", "June 5, 1987"),
    ("date", "29 February 2000"),
    ("email", "Some.One7@mail.example.com"),
    ("secret", "0123456789abcdef0123456789ABCDEF01234567"),
]
INVALID = (
    "4111111111111112, GB83 WEST 1234 5698 7654 32, 000-12-3456, 192.0.2.256, 1.2.3.4.5, "
    "2023-02-29, 31/04/2024, 1850-01-01, version 4.0, x4111111111111111, 12345"
)


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, str]:
    """Map each valid value to its pseudonym, extracted from a sentence using the reported span."""
    rows = [
        (n, f"Voilà \U0001f600 {value}, or {value}.")
        for n, (_, value) in enumerate(VALID)
    ]
    pseudonyms = {}
    for row in pseudonymise(documents(spark, rows), KEY).collect():
        kind, value = VALID[row.doc_id]
        first, second = (row.text[s.start : s.start + s.length] for s in row.pseudonyms)
        assert [span.kind for span in row.pseudonyms] == [kind, kind]
        assert (
            row.text == f"Voilà \U0001f600 {first}, or {first}."
            and first == second != value
        )
        pseudonyms[value] = first
    return pseudonyms


@pytest.mark.parametrize("bound", [1, 2, 3, 10, 97, 1000])
def test_cipher_is_invertible_permutation(bound):
    encrypted = [Feistel(KEY).number(value, bound, "t") for value in range(bound)]
    assert sorted(encrypted) == list(range(bound))
    assert [
        Feistel(KEY, inverse=True).number(v, bound, "t") for v in encrypted
    ] == list(range(bound))


def test_cipher_output_depends_on_key_and_tweak():
    key_tweak_pairs = [(KEY, "t"), (KEY, "u"), ("another", "t")]
    assert (
        len({Feistel(key).number(5, 10**12, tweak) for key, tweak in key_tweak_pairs})
        == 3
    )


def test_formats_and_check_digits_are_preserved(replaced):
    def to_format_mask(value):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))

    for value, pseudonym in replaced.items():
        assert (
            to_format_mask(pseudonym) == to_format_mask(value)
            or "June" in value
            or "February" in value
        )
    card = [int(digit) for digit in replaced["4111111111111111"]]
    assert (
        card[0] == 4
        and (sum(card[1::2]) + sum(2 * d % 9 or d for d in card[::2])) % 10 == 0
    )
    iban = replaced["DE89370400440532013000"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(int(octet) < 256 for octet in replaced["192.0.2.17"].split("."))


def test_pseudonyms_are_consistent_across_documents_and_formats(replaced):
    assert (
        replaced["4111 1111 1111 1111"].replace(" ", "") == replaced["4111111111111111"]
    )
    assert replaced["+1 (136) 555-0179"][-8:] == replaced["136-555-0179"][-8:]
    day = date.fromisoformat(replaced["2024-06-21"])
    assert replaced["21/06/2024"] == f"{day:%d/%m/%Y}"
    assert replaced["06/21/2024"] == f"{day:%m/%d/%Y}"


def test_restore_recovers_all_pii_types(spark):
    rows = [
        (1, "; ".join(value for _, value in VALID)),
        (2, "ka " * 100_000 + VALID[0][1]),
    ]
    pseudonymised_df = pseudonymise(documents(spark, rows), KEY)
    assert not pseudonymised_df.filter(f"text LIKE '%{VALID[0][1]}%'").count()
    assert_same_rows(
        restore(pseudonymised_df, KEY).select("doc_id", "text").collect(), rows
    )


def test_invalid_values_and_edge_cases_are_unchanged(spark):
    rows = [(1, INVALID), *edge_case_documents()]
    result = pseudonymise(with_conflicting_columns(documents(spark, rows)), KEY)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = result.select("doc_id", "text", "pseudonyms", "score").collect()
    assert_same_rows(actual, [(*row, [], "mine") for row in rows])
    assert pseudonymise(documents(spark, []), KEY).collect() == []


def test_replaces_only_selected_pii_types(spark):
    docs = documents(spark, [(1, "2024-06-21 192.0.2.17")])
    (row,) = pseudonymise(docs, KEY, ["ip_address"]).collect()
    assert row.text.startswith("2024-06-21 ") and len(row.pseudonyms) == 1
    with pytest.raises(ValueError):
        pseudonymise(docs, KEY, ["shoe_size"])
    with pytest.raises(ValueError):
        pseudonymise(docs, "")


def test_corpus_round_trip_with_configured_key(spark, medium_dir):
    with changed_settings(spark, {KEY_SETTING: KEY}):
        pseudonymised_df = pseudonymised_documents(spark, medium_dir)
    assert pseudonymised_df.filter("n_pseudonyms > 0").count() > 20
    original_df = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    assert_same_rows(
        restore(pseudonymised_df, KEY).select("doc_id", "text").collect(),
        original_df.collect(),
    )
