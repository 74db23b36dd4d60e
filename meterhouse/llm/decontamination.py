"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.positional_index import PositionalIndex
from meterhouse.llm.texts import document_key
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage, stage_result

WINDOW_WORDS = 10


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. Spans must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(word_count.alias("words"), max_end.alias("reach"))

    return F.aggregate(spans, F.expr("struct(0L AS words, 0L AS reach)"), merge_span)[
        "words"
    ]


def contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report each indexed row's spans that match `window` consecutive words of a benchmark item.

    `benchmark` has `item_id` and `text`; items shorter than `window` must match in full. The result
    has `doc_id`, `doc_key`, `n_words`, the matching `spans`, the covered word count `n_hit`, the
    sorted `item_ids` as strings, and `contaminated`. Null and empty texts have no words, on either
    side. An item with a null id still matches but is omitted from `item_ids`. Duplicate documents
    produce identical rows.
    """
    matches = index.search(benchmark, window=window, slop=slop)
    spans = F.array_sort(F.collect_set(F.struct("start", "end", "item_id"))).alias(
        "spans"
    )
    spans_lookup = Lookup(stage(matches.groupBy("doc_key").agg(spans)), "doc_key")
    report = spans_lookup.join(stage(index.documents()), "left", spread_by="doc_id")
    spans = F.coalesce("spans", F.array())
    return report.select(
        "doc_id",
        "doc_key",
        "n_words",
        spans.alias("spans"),
        _count_covered_words(spans).alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact(spans["item_id"]))).alias(
            "item_ids"
        ),
        (F.size(spans) > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows that `contamination_report` would flag, preserving all columns."""

    def find_contaminated_keys() -> DataFrame:
        matches = PositionalIndex.build(docs).search(
            benchmark, window=window, slop=slop
        )
        return matches.select("doc_key").distinct()

    contaminated_lookup = Lookup(
        stage_result(docs.sparkSession, find_contaminated_keys), "doc_key"
    )
    keyed_docs = docs.select(
        document_key(docs).alias("doc_key"), F.struct("*").alias("row")
    )
    return contaminated_lookup.join(keyed_docs, "anti", spread_by="doc_key").select(
        "row.*"
    )
