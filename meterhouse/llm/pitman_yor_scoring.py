"""Executor-side steps for scoring texts with a Pitman-Yor word model.

A document's bigrams are routed to the cells that store their counts. Each cell looks up its words
in the word shards and emits partial sums per document, which are shuffled by document and totalled.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.arrays import (
    find_sorted_indices,
    stable_argsort,
    splitmix64,
    sizes_to_offsets,
    take_or_default,
    run_offsets,
)
from meterhouse.llm.packets import (
    Route,
    matrices_to_columns,
    columns_to_matrix,
    packet_table,
    receive,
    receive_in_batches,
    receive_replies,
    send,
    unpack,
)
from meterhouse.llm.pitman_yor_learning import CHUNK_BYTES, Pairs, Root, Sampler
from meterhouse.llm.texts import document_chunks
from meterhouse.llm.word_codes import BOUNDARY, WordCodes


def _to_fixed_point(log_probs: np.ndarray) -> np.ndarray:
    """Round to 32 fractional bits so sums compress better and are independent of order."""
    return np.ldexp(np.rint(np.ldexp(log_probs, 32)), -32)


def _flatten_pair_words(doc_pairs: pa.Table) -> np.ndarray:
    return np.append(
        pc.list_flatten(doc_pairs["contexts"]), pc.list_flatten(doc_pairs["words"])
    )


def _visited_words(packets: pa.Table) -> np.ndarray:
    codes = np.sort(
        np.concatenate(
            [
                pd.unique(_flatten_pair_words(batch))
                for batch in receive_in_batches(packets)
            ]
        )
    )
    return codes[run_offsets(codes)[:-1]]


class _CellModel:
    """One cell's bigram counts, combined with the shards' statistics for the words being scored."""

    def __init__(
        self, cell: pa.Table, codes: np.ndarray, replies: pa.Table, root: Root
    ):
        prior = root.prior
        self.customers = replies["customers"].to_numpy()
        self._totals = prior.strength + self.customers
        self._backoffs = prior.strength + prior.discount * columns_to_matrix(
            replies, "opened"
        )
        self._parents = root.weights(
            columns_to_matrix(replies, "served"), columns_to_matrix(replies, "tables")
        )
        self._parents /= root.total_weight()
        self._keys = np.empty(0, np.int64)
        self._discounted = np.zeros(1)
        if len(cell):
            pairs = Pairs.unpacked(cell["words"][0], cell["pairs"][0])
            extra = columns_to_matrix(unpack(cell["payload"][0]), "extra").mean(axis=0)
            discounted = pairs.customers - prior.discount
            discounted[pairs.customers > 1] -= prior.discount * extra
            word_idx = find_sorted_indices(codes, pairs.codes)
            keys = word_idx[pairs.context] << 32 | word_idx[pairs.word]
            self._keys = keys[keys >= 0]
            self._discounted = np.append(discounted[keys >= 0], 0)

    def chances(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return bigram probabilities averaged over chains. Both arguments index into `codes`."""
        keys, pair_idx = np.unique(context << 32 | word, return_inverse=True)
        context, word = keys >> 32, keys & 0xFFFFFFFF
        backoff = (self._backoffs.take(context, 1) * self._parents.take(word, 1)).mean(
            axis=0
        )
        discounted = self._discounted[find_sorted_indices(self._keys, keys)]
        return ((discounted + backoff) / self._totals[context])[pair_idx]


@dataclass(frozen=True)
class Scorer:
    """Scoring steps run by tasks. Addresses of the replicas of cell i start at `firsts[i]`."""

    sampler: Sampler
    root: Root
    train_tokens: int
    firsts: np.ndarray
    route: Route

    @staticmethod
    def _spread(doc_ids, digests: np.ndarray) -> np.ndarray:
        ids = doc_ids.fill_null(0).to_numpy().astype(np.uint64)
        return (splitmix64(splitmix64(ids) + digests) >> 1).astype(np.int64)

    def deal_pairs(
        self, encoder: WordCodes, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_replicas = np.diff(self.firsts)
        for rows, texts in document_chunks(batches, CHUNK_BYTES):
            sizes, context, word, cell = self.sampler.read_pairs(encoder, texts)
            digests = np.fromiter(map(zlib.crc32, texts), np.uint32)
            doc_idx = np.repeat(np.arange(len(texts)), sizes)
            address = (
                self.firsts[cell]
                + self._spread(rows["doc_id"], digests)[doc_idx] % n_replicas[cell]
            )
            order = stable_argsort(address)
            offsets = run_offsets(address[order], doc_idx[order]).astype(np.int32)
            group_starts = order[offsets[:-1]]
            doc_pairs = {
                "doc_id": rows["doc_id"].take(doc_idx[group_starts]),
                "digest": digests[doc_idx[group_starts]],
                "contexts": pa.ListArray.from_arrays(offsets, context[order]),
                "words": pa.ListArray.from_arrays(offsets, word[order]),
            }
            yield from self.route.post(address[group_starts], doc_pairs).to_batches()

    def ask_words(self, packets: pa.Table) -> pa.Table:
        codes = _visited_words(packets)
        return send(
            packets["address"][0].as_py(), self.sampler.shard_of(codes), {"code": codes}
        )

    def answer_words(self, shard: pa.Table, packets: pa.Table) -> pa.Table:
        if not len(packets):
            return packet_table(0, [], [])
        requests = receive(packets)
        customers = np.zeros(len(requests), np.int64)
        opened = served = tables = np.tile(customers, (self.sampler.chains, 1))
        if len(shard):
            words = unpack(shard["payload"][0])
            word_idx = find_sorted_indices(
                words["code"].to_numpy(), requests["code"].to_numpy()
            )
            customers = take_or_default(words["customers"].to_numpy(), word_idx)
            opened, served, tables = (
                take_or_default(columns_to_matrix(words, name), word_idx)
                for name in ("opened", "served", "tables")
            )

        # A cell uses this shard's words as contexts or as predicted words. Zero the counts for
        # the unused role, since zeros cost almost nothing to send.
        address = packets["address"][0].as_py()
        senders = requests["sender"].to_numpy()
        coords = np.divmod(
            np.searchsorted(self.firsts, senders, "right") - 1, self.sampler.side
        )
        is_context, is_word = np.equal(coords, address % self.sampler.side)
        count_columns = matrices_to_columns(
            opened=opened * is_context, served=served * is_word, tables=tables * is_word
        )
        return send(address, senders, {"customers": customers} | count_columns)

    def score_cell(self, packets: pa.Table, model: pa.Table) -> pa.Table:
        """Sum the log probabilities of this cell's bigrams by document."""
        if not len(packets):
            return packet_table(0, [], [])
        codes = _visited_words(packets)
        is_cell = pc.is_valid(model["pairs"])
        cell_model = _CellModel(
            model.filter(is_cell),
            codes,
            receive_replies(
                model.filter(pc.invert(is_cell)), self.sampler.shard_of(codes)
            ),
            self.root,
        )
        unigram_log_probs = np.log10(
            (cell_model.customers + 1) / (self.train_tokens + self.root.vocabulary + 1)
        )
        code_index = pd.Index(codes)

        def score_batch(doc_pairs: pa.Table) -> pa.Table:
            context, word = code_index.get_indexer(
                _flatten_pair_words(doc_pairs)
            ).reshape(2, -1)
            sizes = pc.list_value_length(doc_pairs["words"]).to_numpy()
            sum_by_row = partial(np.add.reduceat, indices=sizes_to_offsets(sizes)[:-1])
            sums = {
                "doc_id": doc_pairs["doc_id"],
                "digest": doc_pairs["digest"],
                "copies": sum_by_row(codes[word] == BOUNDARY, dtype=np.int64),
                "n_tokens": sizes,
                "n_known": sum_by_row(cell_model.customers[word] > 0, dtype=np.int64),
                "base_score": _to_fixed_point(sum_by_row(unigram_log_probs[word])),
                "score": _to_fixed_point(
                    sum_by_row(np.log10(cell_model.chances(context, word)))
                ),
            }
            return _sum_by_document(pa.table(sums))

        sums = pa.concat_tables(map(score_batch, receive_in_batches(packets)))
        destinations = (
            self._spread(sums["doc_id"], sums["digest"].to_numpy()) % self.firsts[-1]
        )
        return self.route.post(destinations, sums)


def _sum_by_document(sums: pa.Table) -> pa.Table:
    keys = ["doc_id", "digest"]
    metrics = ["copies", "n_tokens", "n_known", "base_score", "score"]
    totals = sums.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in metrics]
    )
    return totals.select(keys + [f"{name}_sum" for name in metrics]).rename_columns(
        keys + metrics
    )


def add_up(packets: pa.Table) -> pa.Table:
    return _sum_by_document(receive(packets)).drop_columns("digest")
