"""Executor-side steps for training a Pitman-Yor word model: bigram counting and Gibbs sampling.

Counts use Chinese restaurant process terms: each context is a restaurant, each occurrence of a
bigram is a customer, and each distinct word in a restaurant is a dish served at one or more tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from meterhouse.llm.arrays import find_sorted_indices
from meterhouse.llm.packets import (
    PACKET_SCHEMA,
    Route,
    matrices_to_columns,
    columns_to_matrix,
    pack,
    packet_table,
    receive,
    receive_replies,
    send,
    unpack,
)
from meterhouse.llm.seating import draw_opening_rates, draw_tables
from meterhouse.llm.texts import document_chunks, split_words
from meterhouse.llm.word_codes import BOUNDARY, WordCodes

CHUNK_BYTES = 4 << 20

# Output schemas of `build_cell`, `build_shard` and the two resampling steps.
CELL_SCHEMA = (
    "address int, tokens long, dishes long, words binary, pairs binary, "
    "repeated_words binary, repeated_pairs binary"
)
SHARD_SCHEMA = "address int, vocabulary long, payload binary"
TABLE_COUNT_PACKET_SCHEMA = f"{PACKET_SCHEMA}, tables array<long>"


@dataclass(frozen=True)
class Prior:
    """Context-level and root-level hyperparameters: discounts in (0, 1) and positive strengths."""

    discount: float = 0.85
    strength: float = 10.0
    root_discount: float = 0.7
    root_strength: float = 10.0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("Discounts must lie between 0 and 1.")
        if min(self.strength, self.root_strength) <= 0:
            raise ValueError("Strengths must be positive.")


class Pairs(NamedTuple):
    """Sorted bigram counts for one cell. `context` and `word` index into the sorted `codes`."""

    codes: np.ndarray
    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray

    @staticmethod
    def unpacked(words: pa.Scalar, pairs: pa.Scalar) -> "Pairs":
        return Pairs(
            *(c.to_numpy() for c in unpack(words).columns + unpack(pairs).columns)
        )

    def packed(self) -> tuple[bytes, bytes]:
        pairs = {
            "context": self.context,
            "word": self.word,
            "customers": self.customers,
        }
        return pack({"code": self.codes}), pack(pairs)

    def plus(self, other: pa.Table) -> "Pairs":
        ids = (
            self.codes[self.context],
            other["context"],
            self.codes[self.word],
            other["word"],
        )
        ids, codes = pd.factorize(np.concatenate(ids), sort=True)
        context, word = ids.reshape(2, -1)
        keys, pair_idx = np.unique(context * len(codes) + word, return_inverse=True)
        (customers,) = _sum_by_group(
            pair_idx, [np.append(self.customers, other["customers"])], len(keys)
        )
        return Pairs(codes, *np.array(np.divmod(keys, len(codes)), np.int32), customers)

    def repeated(self) -> "Pairs":
        mask = self.customers > 1
        ids, used_idx = pd.factorize(
            np.append(self.context[mask], self.word[mask]), sort=True
        )
        return Pairs(self.codes[used_idx], *ids.reshape(2, -1), self.customers[mask])


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum each row of `values` by group."""
    return np.stack([np.bincount(groups, row, n_groups) for row in values]).astype(
        np.int64
    )


def _append_table_count_packet(
    packets: pa.Table, table_counts: np.ndarray, self_packet: pa.Table
) -> pa.Table:
    """Append a self-addressed packet tagged with the sender's total table count per chain."""
    totals = pa.array(
        [None] * len(packets) + [table_counts.tolist()], pa.list_(pa.int64())
    )
    return pa.concat_tables([packets, self_packet]).append_column("tables", totals)


class Root(NamedTuple):
    """Customer and table totals of the shared root restaurant, with one row per chain."""

    prior: Prior
    vocabulary: int
    customers: np.ndarray
    tables: np.ndarray

    def weights(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return predictive word probabilities before normalisation by `total_weight`."""
        backoff_mass = self.prior.root_strength + self.prior.root_discount * self.tables
        return (
            customers
            - self.prior.root_discount * tables
            + backoff_mass / (self.vocabulary + 1)
        )

    def total_weight(self) -> np.ndarray:
        return self.prior.root_strength + self.customers


@dataclass(frozen=True)
class Sampler:
    """Training steps that each process one text chunk, grid cell or word shard."""

    prior: Prior
    chains: int
    side: int
    seed: int
    route: Route

    def shard_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the shard of each word code.

        A shard's words share one grid row or column, so each cell communicates with few shards.
        """
        return (codes % self.side**2).astype(np.int32)

    def read_pairs(
        self, encoder: WordCodes, texts: list[bytes]
    ) -> tuple[np.ndarray, ...]:
        """Return the bigram count of each text, and the context, word and cell of each bigram.

        `BOUNDARY` separates texts: it is the last word of one and the first context of the next.
        """
        words, offsets = split_words(texts)
        word = np.insert(encoder.of(words), offsets[1:], BOUNDARY)
        bucket = (word % self.side).astype(np.int64)
        return (
            np.diff(offsets) + 1,
            np.roll(word, 1),
            word,
            np.roll(bucket, 1) * self.side + bucket,
        )

    def count_chunks(
        self, encoder: WordCodes, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in document_chunks(batches, CHUNK_BYTES):
            *_, word, cell = self.read_pairs(encoder, texts)
            word, codes = pd.factorize(word, sort=True)
            shape = self.side**2, len(codes), len(codes)
            keys = np.ravel_multi_index((cell, np.roll(word, 1), word), shape)
            keys, customers = np.unique(keys, return_counts=True)
            cell, context, word = np.unravel_index(keys, shape)
            pairs = {
                "context": codes[context],
                "word": codes[word],
                "customers": customers,
            }
            yield from self.route.post(cell, pairs).to_batches()

    def build_cell(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a cell's packets incrementally, as cells with frequent words receive many."""
        pairs = Pairs(np.empty(0, np.uint64), *np.empty((3, 0), np.int64))
        for packets in batches:
            pairs = pairs.plus(receive(pa.table(packets)))
        cell = {"address": packets["address"][0], "tokens": pairs.customers.sum()}
        cell["dishes"] = len(pairs.customers)
        cell["words"], cell["pairs"] = pairs.packed()
        cell["repeated_words"], cell["repeated_pairs"] = pairs.repeated().packed()
        yield pa.RecordBatch.from_pylist([cell])

    def report_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send each cell's per-word counts of customers, distinct successors and predecessors."""
        for batch in batches:
            for address, *packed in zip(*batch.columns, strict=True):
                codes, context, word, customers = Pairs.unpacked(*packed)
                n_words = len(codes)
                successors, predecessors = (
                    np.bincount(ids, None, n_words) for ids in (context, word)
                )
                counts = np.vstack(
                    [
                        _sum_by_group(context, [customers], n_words),
                        successors,
                        predecessors,
                    ]
                )
                columns = {"code": codes} | matrices_to_columns(counts=counts)
                yield from send(
                    address.as_py(), self.shard_of(codes), columns
                ).to_batches()

    def build_shard(self, packets: pa.Table) -> pa.Table:
        reports = receive(packets)
        word_idx, codes = pd.factorize(reports["code"].to_numpy(), sort=True)
        counts = _sum_by_group(
            word_idx, columns_to_matrix(reports, "counts"), len(codes)
        )
        payload = pack({"code": codes} | matrices_to_columns(counts=counts))
        address = packets["address"][:1]
        return pa.table(
            {"address": address, "vocabulary": [len(codes)], "payload": [payload]}
        )

    def reseat_cell(
        self, sweep: int, is_last: bool, cell: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Resample table counts of repeated bigrams and send the excess over one to the shards."""
        address = cell["address"][0].as_py()
        discount = self.prior.discount
        pairs = Pairs.unpacked(cell["repeated_words"][0], cell["repeated_pairs"][0])
        shards = self.shard_of(pairs.codes)
        n_words = len(pairs.codes)
        if len(replies):
            sampled_rates = receive_replies(replies, shards)
            rates = columns_to_matrix(sampled_rates, "opening")[
                :, pairs.context
            ].astype(float)
            rates *= columns_to_matrix(sampled_rates, "parent")[:, pairs.word]
            rng = np.random.default_rng([self.seed, sweep, address, 0])
            extra = draw_tables(pairs.customers, rates, discount, rng) - 1
        else:
            # Initialise chains at the prior expectation: tables grow as a power of the customers.
            extra = np.tile(
                (pairs.customers**discount).astype(np.int64) - 1, (self.chains, 1)
            )
        report = {"code": pairs.codes} | matrices_to_columns(
            opened=_sum_by_group(pairs.context, extra, n_words),
            served=_sum_by_group(pairs.word, extra, n_words),
        )
        self_packet = packet_table(
            address,
            [address],
            [pack(matrices_to_columns(extra=extra)) if is_last else b""],
        )
        return _append_table_count_packet(
            send(address, shards, report), extra.sum(axis=1), self_packet
        )

    def reseat_root(
        self, sweep: int, is_last: bool, root: Root, shard: pa.Table, packets: pa.Table
    ) -> pa.Table:
        """Resample root table counts for a shard's words, then the cells' next-sweep rates."""
        address = shard["address"][0].as_py()
        prior = self.prior
        words = unpack(shard["payload"][0])
        codes = words["code"].to_numpy()
        customers, *distinct_counts = columns_to_matrix(words, "counts")
        opened, served = (
            np.tile(min_tables, (self.chains, 1)) for min_tables in distinct_counts
        )
        word_idx = senders = np.empty(0, np.int32)
        if len(packets):
            reports = receive(packets)
            word_idx = find_sorted_indices(codes, reports["code"].to_numpy())
            senders = reports["sender"].to_numpy()
            opened += _sum_by_group(
                word_idx, columns_to_matrix(reports, "opened"), len(codes)
            )
            served += _sum_by_group(
                word_idx, columns_to_matrix(reports, "served"), len(codes)
            )

        # Use the same seed on every shard so they all sample the same root opening rate.
        shared_rng = np.random.default_rng([self.seed, sweep, 0, 1])
        rng = np.random.default_rng([self.seed, sweep, address, 2])
        rates = draw_opening_rates(
            root.tables, prior.root_discount, prior.root_strength, shared_rng
        )
        rates = np.repeat(rates / (root.vocabulary + 1), len(codes))
        tables = draw_tables(served.ravel(), rates[None], prior.root_discount, rng)
        tables = tables.reshape(served.shape)

        state = b""
        if is_last:
            count_columns = matrices_to_columns(
                opened=opened, served=served, tables=tables
            )
            state = pack({"code": codes, "customers": customers} | count_columns)
            word_idx, senders = word_idx[:0], senders[:0]
        opening = draw_opening_rates(opened, prior.discount, prior.strength, rng)
        parent = rng.standard_gamma(root.weights(served, tables)) / root.total_weight()
        rates = matrices_to_columns(
            opening=opening[:, word_idx].astype(np.float32),
            parent=parent[:, word_idx].astype(np.float32),
        )
        self_packet = packet_table(address, [address], [state])
        return _append_table_count_packet(
            send(address, senders, rates), tables.sum(axis=1), self_packet
        )
