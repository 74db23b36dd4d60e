import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.quality import (
    rate_documents,
    url_host,
    url_section,
    with_site_posteriors,
)
from meterhouse.llm.tables import read_table
from meterhouse.operators.staging import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
SCORED_SCHEMA = "doc_id long, host string, path string, evidence array<double>"


def compute_posteriors(spark, sites: list[tuple]) -> dict:
    """Return rated rows by ID for sites given as (host, path, size, fraction of good documents).

    Each site also gets one document with zero evidence, whose ID is the site's index.
    """
    rows = []
    for site_index, (host, path, size, good_fraction) in enumerate(sites):
        rows += [
            (None, host, path, [9.0 if n < good_fraction * size else -9.0])
            for n in range(size)
        ]
        rows.append((site_index, host, path, [0.0]))
    scored_df = create_local_dataframe(spark, rows, SCORED_SCHEMA)
    return {
        row.doc_id: row
        for row in with_site_posteriors(scored_df, {"good": 0.5}).collect()
    }


def test_sparse_sites_shrink_towards_their_parents(spark):
    sites = [
        ("large", "a", 200, 0.0),
        ("small", "a", 1, 0.0),
        ("unknown", "a", 0, 0.0),
        ("fine0", "new", 0, 0.0),
        ("poor0", "new", 0, 0.0),
        ("fine0", "spam", 200, 0.0),
    ]
    for n in range(8):
        for path, shift in zip("abcd", (-0.1, 0.0, 0.05, 0.1), strict=True):
            sites += [
                (f"fine{n}", path, 40, 0.85 + shift),
                (f"poor{n}", path, 40, 0.3 + shift),
            ]
    posteriors = compute_posteriors(spark, sites)
    large, small, unknown, on_good_host, on_poor_host, spam = (
        posteriors[n].good for n in range(6)
    )
    assert large < 0.05 < small < unknown == pytest.approx(0.5, abs=0.03)
    assert on_poor_host < unknown < on_good_host and spam < 0.1
    evidence_row = posteriors[None]
    odds = (
        evidence_row.good_prior
        / (1 - evidence_row.good_prior)
        * math.exp(evidence_row.good_evidence)
    )
    assert evidence_row.good == pytest.approx(odds / (1 + odds))


def test_sites_that_differ_only_by_chance_get_the_global_prior(spark):
    rng = random.Random(0)
    sites = [
        (f"host{n}", "a", 30, rng.binomialvariate(30, 0.7) / 30) for n in range(60)
    ]
    posteriors = compute_posteriors(spark, sites)
    assert all(abs(posteriors[n].good - 0.7) < 0.06 for n in range(60))


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rated_df = rate_documents(
        docs, labels.filter("doc_id % 4 > 0"), F.col("source"), F.col("lang")
    )
    ground_truth = {
        row.doc_id: row for row in labels.filter("doc_id % 4 = 0").collect()
    }
    rows = [row for row in rated_df.collect() if row.doc_id in ground_truth]
    for name, min_accuracy in (("quality", 0.97), ("toxic", 0.92)):
        correct = [(row[name] > 0.5) == ground_truth[row.doc_id][name] for row in rows]
        assert sum(correct) / len(correct) >= min_accuracy


def test_toxic_recall_in_languages_with_few_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    toxic_labels = dict(labels.select("doc_id", "toxic").collect())
    true_positives = Counter()
    positives = Counter()
    false_positives = 0
    for fold in range(4):
        train_labels = labels.filter(F.col("doc_id") % 4 != fold)
        for row in rate_documents(
            docs, train_labels, F.col("source"), F.col("lang")
        ).collect():
            if row.doc_id % 4 == fold and row.doc_id in toxic_labels:
                positives[row.path] += toxic_labels[row.doc_id]
                true_positives[row.path] += row.toxic > 0.5 and toxic_labels[row.doc_id]
                false_positives += row.toxic > 0.5 and not toxic_labels[row.doc_id]
    assert all(true_positives[language] for language in ("de", "en", "es", "fr"))
    assert all(
        true_positives[language] >= 0.75 * positives[language]
        for language in ("de", "en", "es")
    )
    assert false_positives <= 0.01 * (len(toxic_labels) - positives.total())


@pytest.mark.parametrize(
    "labelled",
    [[], [(9008, 1, None), (9008, 0, None), (None, 1, 1), (9001, 0, 0), (4, 1, 0)]],
)
def test_edge_case_documents_get_valid_probabilities(spark, as_if_large, labelled):
    rows = edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    labels = create_local_dataframe(spark, labelled, LABELS_SCHEMA)
    host = F.when(F.col("doc_id") > 9005, "host")
    rated = rate_documents(
        docs, with_conflicting_columns(labels), host, F.lit(None).cast("string")
    ).collect()
    assert_same_rows([(row.doc_id,) for row in rated], [row[:1] for row in rows])
    assert all(0 < row.quality < 1 and 0 < row.toxic < 1 for row in rated)
    assert labelled or {(row.quality, row.toxic) for row in rated} == {(0.5, 0.5)}


def test_empty_input_returns_no_rows(spark):
    labels = create_local_dataframe(spark, [(1, 1, 0)], LABELS_SCHEMA)
    assert (
        rate_documents(documents(spark, []), labels, F.lit("h"), F.lit("p")).collect()
        == []
    )


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.com/blog/1?x=/y/",
        "http://m.example.org/top",
        "not a url",
        None,
    ]
    urls_df = create_local_dataframe(spark, zip(urls), "url string")
    url = F.col("url")
    expected = [
        ("example.com", "blog"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]
    assert_same_rows(
        urls_df.select(url_host(url), url_section(url)).collect(), expected
    )
