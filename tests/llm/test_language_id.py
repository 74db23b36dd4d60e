import math
import re
from collections import Counter

import numpy as np
import pytest

from meterhouse.llm.language_id import KneserNey, LanguageIdentifier
from meterhouse.llm.queries import document_languages
from meterhouse.llm.tables import read_table
from meterhouse.operators.staging import create_local_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ("aa", "bb", "cc")


def trigrams(text: str) -> list[str]:
    return [text[n : n + 3] for n in range(len(text) - 2)]


def to_code_points(ngrams) -> np.ndarray:
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


def reference_kneser_ney(counts: Counter, ngram: str, alphabet_size: int) -> float:
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = reference_kneser_ney(
        Counter(seen[1:] for seen in counts), ngram[1:], alphabet_size
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_text(n, 10 + n, lang)) for lang in LANGUAGES for n in range(100)
    ]
    rows += [
        (None, generate_text(0, 50, "zz")),
        ("aa", None),
        ("dd", "123"),
        *[rows[0]] * 50,
    ]
    training_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "lang string, text string")
    )
    return LanguageIdentifier.fit(training_df, sample_bytes=80_000)


def test_probabilities_match_reference_and_sum_to_one():
    counts = Counter(trigrams(generate_text(1, 150)))
    alphabet = [*sorted({ngram[-1] for ngram in counts}), "?"]
    model = KneserNey(
        to_code_points(counts), np.array(list(counts.values())), len(alphabet)
    )
    query_ngrams = trigrams(generate_text(2, 20) + " k?a")
    expected = [
        reference_kneser_ney(counts, ngram, len(alphabet)) for ngram in query_ngrams
    ]
    assert model.probabilities(to_code_points(query_ngrams)) == pytest.approx(expected)
    for context in ("ka", " m", "?k", "??"):
        assert model.probabilities(
            to_code_points(context + c for c in alphabet)
        ).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    langs = [*LANGUAGES, "zz"] * 25
    rows = [
        (n, generate_text(f"new {n}", 3 + n, lang).title() + " 42!")
        for n, lang in enumerate(langs)
    ]
    for row in identifier.identify(documents(spark, rows)).collect():
        assert (
            row.rejected == (langs[row.doc_id] == "zz") and row.lang_pred in LANGUAGES
        )
        assert row.rejected or (
            row.lang_pred == langs[row.doc_id] and 0.6 < row.score <= 1
        )
    assert identifier.drop_rejected(documents(spark, rows)).count() == 75


def test_cross_entropy_uses_full_text_and_excludes_adjacent_documents(
    spark, identifier
):
    text = generate_text(1, 300, "aa") + ", 7 " + generate_text(2, 3_000, "cc").upper()
    docs_df = documents(spark, [(0, "before"), (1, text), (2, "after")]).coalesce(1)
    (row,) = [row for row in identifier.identify(docs_df).collect() if row.doc_id == 1]
    normalized = "   " + re.sub(r"[\W\d]+", " ", text.lower()) + " "
    ngrams = to_code_points(normalized[n : n + 4] for n in range(len(normalized) - 3))
    expected_entropy = -np.log2(identifier.models["cc"].probabilities(ngrams)).mean()
    assert row.lang_pred == "cc" and math.isclose(row.cross_entropy, expected_entropy)


def test_handles_edge_case_documents(spark, identifier):
    predictions_df = identifier.identify(
        with_conflicting_columns(documents(spark, edge_case_documents()))
    )
    assert predictions_df.columns[: 2 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ]
    rows = predictions_df.collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
    assert identifier.identify(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [([], ("und", 0.0, True)), ([("bb", "kaki"), ("aa", "kaki")], ("aa", 0.5, False))],
)
def test_handles_empty_training_set_and_tied_scores(spark, labelled, verdict):
    model = LanguageIdentifier.fit(
        create_local_dataframe(spark, labelled, "lang string, text string")
    )
    (row,) = model.identify(documents(spark, [(1, "kiku")])).collect()
    assert (row.lang_pred, row.score, row.rejected) == verdict


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        document_languages(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.02
