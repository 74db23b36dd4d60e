import random
import re
import tracemalloc

import pytest

from meterhouse.llm.decontamination import contamination_report, drop_contaminated
from meterhouse.llm.positional_index import PositionalIndex
from meterhouse.operators.staging import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def items(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def brute_force(rows, benchmark, window: int, slop: int = 0) -> list[tuple]:
    report = []
    for doc_id, text in rows:
        doc_words, hit_positions, matched_ids = words(text), set(), set()
        for item_id, item_words in (
            (item_id, words(item_text)) for item_id, item_text in benchmark
        ):
            size = min(window, len(item_words))
            for phrase in {
                tuple(item_words[n : n + size])
                for n in range(len(item_words) - size + 1)
            } - {()}:
                for start in (
                    n for n, word in enumerate(doc_words) if word == phrase[0]
                ):
                    remaining, end = list(phrase), start
                    while remaining and end < min(len(doc_words), start + size + slop):
                        remaining = remaining[doc_words[end] == remaining[0] :]
                        end = end + 1
                    if not remaining:
                        hit_positions.update(range(start, end))
                        matched_ids.add(item_id)
        report.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return report


def collect_contamination_report(index, benchmark_df, *args) -> list:
    report_df = contamination_report(index, benchmark_df, *args)
    return report_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()


@pytest.mark.parametrize(("window", "slop"), [(5, 0), (6, 2)])
def test_report_matches_brute_force_on_small_vocabulary(spark, window, slop):
    rng = random.Random(window)

    def generate_rows(count, min_words, max_words):
        sizes = [rng.randint(min_words, max_words) for _ in range(count)]
        return list(
            enumerate(", ".join(rng.choices("aBcdé", k=size)) for size in sizes)
        )

    rows = generate_rows(150, 0, 40)
    benchmark = generate_rows(14, 3, 12)
    index = PositionalIndex.build(documents(spark, rows), segment_bytes=900)
    expected = brute_force(rows, benchmark, window, slop)
    assert 20 < sum(row[-1] for row in expected) < 145
    assert_same_rows(
        collect_contamination_report(index, items(spark, benchmark), window, slop),
        expected,
    )


def test_persisted_index_supports_batched_phrase_and_proximity_search(spark, tmp_path):
    rows = [(1, "The red fox; the RED, old fox. The red"), (2, "fox red the")]
    PositionalIndex.build(documents(spark, rows).coalesce(1), f"{tmp_path}/index")
    index = PositionalIndex(spark, f"{tmp_path}/index")
    queries_df = items(spark, [(7, "the red fox"), (8, "old"), (9, "red wolf")])
    exact_matches = [(1, "7", 0, 3, 1), (1, "8", 5, 6, 1)]
    assert_same_rows(
        index.search(queries_df, block_bytes=9).drop("doc_key").collect(), exact_matches
    )
    proximity_matches = index.search(queries_df, slop=1).drop("doc_key").collect()
    assert_same_rows(proximity_matches, [*exact_matches, (1, "7", 3, 7, 1)])


def test_large_benchmark_is_not_expanded_or_retained_on_driver(spark):
    benchmark = [(n, generate_text(n, 1_000)) for n in range(60)]
    rows = [(n, " ".join(text.split()[-50:])) for n, text in benchmark]
    index = PositionalIndex.build(documents(spark, rows))
    benchmark_df = items(spark, benchmark)
    tracemalloc.start()
    try:
        matches_df = index.search(benchmark_df, window=50, block_bytes=150_000)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert_same_rows(
        matches_df.drop("doc_key").collect(), [(n, str(n), 0, 50, 1) for n in range(60)]
    )
    assert peak_bytes < 5_000_000
    assert "InArrow" not in matches_df._jdf.queryExecution().toString()


def test_handles_edge_cases_in_documents_and_benchmark(spark, as_if_large):
    rows = edge_case_documents()
    suffix = " ".join(generate_text("long", 30_000).split()[-12:])
    benchmark = [
        (1, suffix),
        (2, generate_text("twice")),
        (2, generate_text("twice")),
        (None, generate_text("one")),
    ]
    benchmark += [
        (3, None),
        (4, ""),
        (5, "?!"),
        (10, generate_text("twice", 11)),
        (6, "k" * 70_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(items(spark, benchmark))
    expected = brute_force(rows, benchmark, 10)
    assert_same_rows(
        collect_contamination_report(PositionalIndex.build(docs_df), benchmark_df),
        expected,
    )

    clean_rows = [
        row
        for row, report_row in zip(rows, expected, strict=True)
        if not report_row[-1]
    ]
    passthrough_values = ("mine",) * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df).collect(),
        [row + passthrough_values for row in clean_rows],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert collect_contamination_report(
        PositionalIndex.build(docs_df), items(spark, [])
    ) == [(1, 2, 0, [], False)]
    assert (
        collect_contamination_report(
            PositionalIndex.build(empty_df), items(spark, [(1, "a")])
        )
        == []
    )
