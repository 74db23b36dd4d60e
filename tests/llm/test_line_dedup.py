from collections import Counter

import numpy as np
import pytest

from meterhouse.llm.cuckoo import CuckooFilter
from meterhouse.llm.line_dedup import LineIndex, drop_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)


def brute_force(indexed_rows, rows, min_docs: int) -> list[tuple]:
    def normalize_lines(text):
        return [line.encode().strip().lower() for line in (text or "").split("\n")]

    doc_counts = Counter(
        key
        for _, text in set(indexed_rows)
        for key in set(normalize_lines(text))
        if key
    )
    cleaned = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            lines[n]
            for n, key in enumerate(normalize_lines(text))
            if doc_counts[key] < min_docs
        ]
        cleaned.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return cleaned


def random_keys(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=(count, 2), dtype=np.uint64)


def test_cuckoo_filter_lookup_and_removal():
    keys = random_keys(0, 45_000)
    shard = CuckooFilter(CuckooFilter.holding(keys).to_bytes())
    assert shard.contains(keys).all()
    assert shard.contains(random_keys(1, 200_000)).mean() < 3e-4
    shard.remove(keys[:30_000])
    assert (
        shard.contains(keys[30_000:]).all()
        and shard.contains(keys[:30_000]).mean() < 3e-4
    )
    shard.remove(keys[30_000:])
    assert not any(shard.to_bytes())
    with pytest.raises(KeyError):
        shard.remove(keys[:1])


def test_cuckoo_filter_insert_fails_when_full():
    assert not CuckooFilter.holding(random_keys(0, 10)).insert(random_keys(1, 100))


def test_incremental_updates_match_full_recount(spark, tmp_path):
    first_batch = [(n, f"own {n}\n Shared BY all\t\n\npair {n // 2}") for n in range(4)]
    footers = "\n".join(f"footer {n}" for n in range(200))
    second_batch = [(n, f"pair 0\n{footers}\nown {n}") for n in range(10, 13)]
    all_docs = documents(spark, first_batch + second_batch)

    def assert_matches_brute_force(index, indexed_rows):
        assert_same_rows(
            index.clean(all_docs).collect(),
            brute_force(indexed_rows, first_batch + second_batch, 3),
        )

    initial_index = LineIndex.empty(spark, min_docs=3, shards=2).insert(
        documents(spark, first_batch)
    )
    # The footers overflow a filter, and the first batch is inserted a second time.
    after_insert = initial_index.insert(all_docs).save(f"{tmp_path}/lines")
    assert_matches_brute_force(
        LineIndex.load(spark, f"{tmp_path}/lines"), first_batch + second_batch
    )
    after_delete = after_insert.delete(
        documents(spark, [*second_batch, *first_batch[:2], (99, "shared by all")])
    )
    assert_matches_brute_force(after_delete, first_batch[2:])
    assert not any(any(row.slots) for row in after_delete.filters.collect())
    assert_matches_brute_force(initial_index, first_batch)


def test_handles_edge_cases_and_high_frequency_line(spark, as_if_large):
    rows = [(n, f"MENU\r\nÉ {n % 40}\nmenu \n\né {n}\n") for n in range(600)]
    rows += [(n, "menu") for n in (700, 700, None)] + [(701, "again\n" * 50)] * 12
    rows += edge_case_documents()
    cleaned_df = drop_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    assert cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_dropped"]
    actual = cleaned_df.select(
        "doc_id", "text", "n_lines", "n_dropped", "doc_key"
    ).collect()
    assert_same_rows(actual, [(*row, "mine") for row in brute_force(rows, rows, 10)])


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
