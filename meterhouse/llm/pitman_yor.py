"""Perplexity scoring with a hierarchical Pitman-Yor bigram model trained on a full corpus.

Each context word has a Chinese restaurant process whose customers are the words that follow it.
Every table adds a customer to a shared root restaurant, whose base distribution is uniform over
the vocabulary plus one unknown word. Independent Gibbs chains sample the seating arrangements,
and their predictions are averaged per word to compute a text's probability.

Counts are never pruned, collected or broadcast. Bigrams are partitioned into the cells of a square
grid, with the row determined by the context and the column by the word, so a frequent word is
spread across a whole row or column. Per-word totals are stored in word shards. A Gibbs sweep is
one exchange between cells and shards, and skips bigrams seen only once, since a single customer
always occupies exactly one table. Words are identified by their `WordCodes`.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.arrays import sizes_to_offsets
from meterhouse.llm.packets import FAN_OUT, PACKET_SCHEMA, Route
from meterhouse.llm.pitman_yor_learning import (
    CELL_SCHEMA,
    SHARD_SCHEMA,
    TABLE_COUNT_PACKET_SCHEMA,
    Prior,
    Root,
    Sampler,
)
from meterhouse.llm.pitman_yor_scoring import Scorer, add_up
from meterhouse.llm.texts import text_bytes, limit_arrow_batch_size
from meterhouse.llm.word_codes import WordCodes, learn_codes
from meterhouse.operators.staging import create_local_dataframe, stage, stage_result
from meterhouse.sources.folders import Folder

BYTES_PER_CELL = 12 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TABLES = ("cells", "seatings", "shards")
_SETTINGS_FILE = "settings.json"


@contextmanager
def _shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, as the files are never reused."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _cogroup_by_address(
    left_df: DataFrame, right_df: DataFrame, func, schema: str, n_partitions: int
) -> DataFrame:
    """Cogroup two DataFrames by address and apply `func` to each pair of groups."""
    left, right = (
        df.repartition(n_partitions, "address").groupBy("address")
        for df in (left_df, right_df)
    )
    return left.cogroup(right).applyInArrow(lambda lhs, rhs: func(lhs, rhs), schema)


def _build_count_tables(
    docs: DataFrame, word_codes: WordCodes, sampler: Sampler
) -> tuple[DataFrame, DataFrame]:
    """Build the bigram count cells and the word shards."""

    def group_by_address(packets: DataFrame) -> GroupedData:
        return packets.repartition(sampler.side**2, "address").groupBy("address")

    # Wrap the method, or Spark would count `self` as the grouping key parameter.
    def build_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sampler.build_cell(batches)

    bigrams = docs.select("text").mapInArrow(
        partial(sampler.count_chunks, word_codes), PACKET_SCHEMA
    )
    cells = stage(
        group_by_address(sampler.route.deliver(bigrams)).applyInArrow(
            build_cell, CELL_SCHEMA
        )
    )
    words = cells.select("address", "words", "pairs").mapInArrow(
        sampler.report_words, PACKET_SCHEMA
    )
    return cells, stage(
        group_by_address(words).applyInArrow(
            lambda p: sampler.build_shard(p), SHARD_SCHEMA
        )
    )


def _total_tables(seatings: DataFrame, chains: int) -> np.ndarray:
    totals = seatings.agg(
        *(F.sum(F.col("tables")[chain]) for chain in range(chains))
    ).first()
    return np.array([[total or 0] for total in totals])


def _run_gibbs_sweeps(
    cells: DataFrame, shards: DataFrame, sampler: Sampler, root: Root, sweeps: int
) -> DataFrame:
    """Run Gibbs sampling and return the final cell and shard seatings, with shards `at_root`.

    `root` holds initial totals that assume one table per dish. Sweep 0 only initializes seatings.
    """

    def run_step(
        state: DataFrame, packets: DataFrame, func
    ) -> tuple[DataFrame, DataFrame]:
        result = stage(
            _cogroup_by_address(
                state,
                packets,
                func,
                TABLE_COUNT_PACKET_SCHEMA,
                math.ceil(sampler.side**2 / 3),
            )
        )
        return result.filter("tables IS NULL").drop("tables"), result.filter(
            "tables IS NOT NULL"
        )

    repeated_bigrams = cells.select("address", "repeated_words", "repeated_pairs")
    n_bigram_types = root.customers
    rates = create_local_dataframe(cells.sparkSession, [], PACKET_SCHEMA)
    for sweep in range(sweeps + 1):
        is_last = sweep == sweeps
        table_counts, cell_seatings = run_step(
            repeated_bigrams, rates, partial(sampler.reseat_cell, sweep, is_last)
        )
        root = root._replace(
            customers=n_bigram_types + _total_tables(cell_seatings, sampler.chains)
        )
        rates, root_seatings = run_step(
            shards, table_counts, partial(sampler.reseat_root, sweep, is_last, root)
        )
        root = root._replace(tables=_total_tables(root_seatings, sampler.chains))
    return cell_seatings.withColumn("at_root", F.lit(False)).union(
        root_seatings.withColumn("at_root", F.lit(True))
    )


@dataclass(frozen=True)
class PitmanYorModel:
    """A trained model's seatings. `fit` writes them to the checkpoint folder; `save` persists them."""

    train_tokens: int
    _coding: WordCodes
    _sampler: Sampler
    _root: Root
    _cells: DataFrame
    _seatings: DataFrame
    _shards: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        prior: Prior = Prior(),
        *,
        chains: int = 3,
        sweeps: int = 4,
        seed: int = 0,
        bytes_per_cell: int = BYTES_PER_CELL,
        fan_out: int = FAN_OUT,
    ) -> "PitmanYorModel":
        """Train on every row, tokenized on whitespace with an end-of-text token appended.

        ASCII letters are lower-cased. Duplicate rows count each time they occur. With empty input,
        the model contains only the unknown word, with probability 1.
        """
        if min(chains, sweeps, fan_out - 1) < 1:
            raise ValueError(
                "At least one chain, one sweep and a fan-out of two are needed."
            )
        spark = docs.sparkSession
        corpus_bytes = text_bytes(docs)
        grid_side = math.ceil(math.sqrt(corpus_bytes / bytes_per_cell)) or 1
        sampler = Sampler(prior, chains, grid_side, seed, Route(grid_side**2, fan_out))
        limit_arrow_batch_size(spark)
        with _shuffle_cleanup_scope(spark):
            word_codes = learn_codes(docs, corpus_bytes)
            cells, shards = _build_count_tables(docs, word_codes, sampler)
            n_tokens, n_bigram_types = (
                n or 0 for n in cells.agg(F.sum("tokens"), F.sum("dishes")).first()
            )
            vocab_size = shards.agg(F.sum("vocabulary")).first()[0] or 0
            root = Root(
                prior,
                vocab_size,
                np.full((chains, 1), n_bigram_types),
                np.full((chains, 1), vocab_size),
            )
            seatings = stage_result(
                spark, partial(_run_gibbs_sweeps, cells, shards, sampler, root, sweeps)
            )
        cell_seatings = seatings.filter("NOT at_root")
        root_seatings = seatings.filter("at_root")
        totals = n_bigram_types + _total_tables(cell_seatings, chains), _total_tables(
            root_seatings, chains
        )
        return cls(
            n_tokens,
            word_codes,
            sampler,
            Root(prior, vocab_size, *totals),
            cells,
            cell_seatings,
            root_seatings,
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        spark = self._cells.sparkSession
        sampler = self._sampler
        root = self._root
        for name, table in zip(
            _TABLES, (self._cells, self._seatings, self._shards), strict=True
        ):
            table.write.parquet(f"{path}/{name}")
        settings = asdict(sampler) | {
            "train_tokens": self.train_tokens,
            "frequent": self._coding.frequent().tolist(),
            "root": [root.vocabulary, root.customers.tolist(), root.tables.tolist()],
        }
        Folder(spark, path).create_json(_SETTINGS_FILE, settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PitmanYorModel":
        """Load a model written by `save`."""
        settings = Folder(spark, path).read_json(_SETTINGS_FILE)
        prior, (vocab_size, *totals) = Prior(**settings["prior"]), settings["root"]
        sampler_args = (settings[name] for name in ("chains", "side", "seed"))
        return cls(
            settings["train_tokens"],
            WordCodes(np.array(settings["frequent"], np.uint64)),
            Sampler(prior, *sampler_args, Route(**settings["route"])),
            Root(prior, vocab_size, *map(np.array, totals)),
            *(spark.read.parquet(f"{path}/{name}") for name in _TABLES),
        )

    def _copies(self, target_cells: float) -> np.ndarray:
        """Return each cell's replication factor, so a frequent bigram doesn't overload one task."""
        fractions = np.zeros(self._sampler.side**2) if self.train_tokens else np.ones(1)
        counts = self._cells.select("address", "tokens").toArrow()
        fractions[counts["address"].to_numpy()] = counts["tokens"].to_numpy() / max(
            self.train_tokens, 1
        )
        return np.maximum(1, np.round(fractions * target_cells)).astype(np.int64)

    def score(self, docs: DataFrame, bytes_per_cell: int = BYTES_PER_CELL) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and likelihood scores for each input row.

        `score` is the log10 probability of the full text, and `perplexity` is derived from it.
        `base_score` is the log10 probability under an add-one smoothed unigram baseline. Null and
        empty texts contain only the end-of-text token. Training texts score better than unseen
        texts would. Other input columns are ignored.
        """
        limit_arrow_batch_size(docs.sparkSession)
        replica_offsets = sizes_to_offsets(
            self._copies(text_bytes(docs) / bytes_per_cell)
        )
        n_partitions = int(replica_offsets[-1])
        route = Route(n_partitions, self._sampler.route.fan_out)
        scorer = Scorer(
            self._sampler, self._root, self.train_tokens, replica_offsets, route
        )
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        bigrams = texts.mapInArrow(
            partial(scorer.deal_pairs, self._coding), PACKET_SCHEMA
        )
        bigrams = route.deliver(bigrams).repartition(n_partitions, "address")
        requests = bigrams.groupBy("address").applyInArrow(
            lambda p: scorer.ask_words(p), PACKET_SCHEMA
        )
        replies = _cogroup_by_address(
            self._shards, requests, scorer.answer_words, PACKET_SCHEMA, n_partitions
        )

        replica_ranges = {
            "address": np.arange(len(replica_offsets) - 1),
            "first": replica_offsets[:-1],
            "end": replica_offsets[1:],
        }
        replica_ranges = docs.sparkSession.createDataFrame(pa.table(replica_ranges))
        replica_address = F.explode(
            F.sequence("first", F.col("end") - 1).cast("array<int>")
        ).alias("address")
        cells = self._cells.join(self._seatings, "address").join(
            replica_ranges, "address"
        )
        cells = cells.select(replica_address, "words", "pairs", "payload")
        model_state = replies.unionByName(cells, allowMissingColumns=True)

        totals_schema = (
            "doc_id long, copies long, n_tokens long, n_known long, base_score double"
        )
        totals = route.deliver(
            _cogroup_by_address(
                bigrams, model_state, scorer.score_cell, PACKET_SCHEMA, n_partitions
            )
        )
        totals = totals.groupBy("address").applyInArrow(
            add_up, f"{totals_schema}, score double"
        )
        return totals.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        ).selectExpr(
            "doc_id",
            "n_tokens DIV copies AS n_tokens",
            "n_known DIV copies AS n_known",
            "base_score / copies AS base_score",
            "score / copies AS score",
            "power(10, -score / n_tokens) AS perplexity",
        )
