"""A small document classifier: logistic regression on surface features and a learned lexicon.

Lexicon terms are words and their prefixes, counted once per distinct word in a text. This lets
word forms with the same stem share statistics, even when each form is rare. Every term in the
labelled sample has a weight, which shrinks smoothly towards zero as its support decreases.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    find_sorted_indices,
    stable_argsort,
    splitmix64,
    sizes_to_offsets,
    take_or_default,
    concat_ranges,
    run_offsets,
)
from meterhouse.llm.texts import (
    NOT_ALPHANUMERIC,
    document_chunks,
    hash_words,
    split_words,
    text_chunks,
)
from meterhouse.operators.staging import scratch_scope, stage

SAMPLE_ROWS = 20_000

_PROSE_PUNCTUATION = ".,'\"-?:;()"
_BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    "".join(char for char in punctuation if char not in _PROSE_PUNCTUATION).encode(),
)
_PREFIX_BYTES = range(4, 9)
# The G statistic and the log ratio of class rates each halve a term's weight at these values.
_SIGNIFICANCE_THRESHOLD = 14.0
_LOG_RATIO_THRESHOLD = 2.5
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25


def _count_pairs(pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the upper 32 bits, lower 32 bits and count of each distinct packed pair."""
    pairs = np.sort(pairs)
    offsets = run_offsets(pairs)
    pairs = pairs[offsets[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF, np.diff(offsets)


def _hash_prefixes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each prefix length, yield the indices of longer words and their prefix hashes."""
    sizes = pc.binary_length(words).to_numpy()
    padded = b"".join([*words.to_pylist(), bytes(8)])
    prefixes = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))[
        sizes_to_offsets(sizes)[:-1]
    ]
    for length in _PREFIX_BYTES:
        word_idx = np.flatnonzero(sizes > length)
        yield word_idx, splitmix64((prefixes[word_idx] << 64 - 8 * length) ^ length)


class _Chunk:
    """A batch of texts with their term hashes and distinct (text, term) pairs.

    For each pair, `forms` counts the distinct words in the text that contain the term.
    """

    def __init__(self, texts: list[bytes]):
        self._texts = texts
        self._words = split_words(texts, NOT_ALPHANUMERIC)
        encoded = self._words.words.dictionary_encode()
        self._uses = self._words.owners() << 32 | encoded.indices.to_numpy()
        self._users, word_ids, _ = _count_pairs(self._uses)

        full_words = np.arange(len(encoded.dictionary)), hash_words(encoded.dictionary)
        term_word_ids, hashes = map(
            np.concatenate,
            zip(full_words, *_hash_prefixes(encoded.dictionary), strict=True),
        )
        terms, self.hashes = pd.factorize(
            hashes[stable_argsort(term_word_ids)], sort=True
        )
        sizes = np.bincount(term_word_ids)
        term_ids = terms[
            concat_ranges(sizes_to_offsets(sizes)[word_ids], sizes[word_ids])
        ]
        text_ids = np.repeat(self._users, sizes[word_ids])
        self.text, self.term, self.forms = _count_pairs(text_ids << 32 | term_ids)

    def per_text(
        self, text_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, values, len(self._texts))

    def shape(self) -> list[np.ndarray]:
        """Return surface features: character-class and repetition ratios, word and text lengths.

        Ratios are smoothed so that a single unusual token cannot dominate a short text.
        """
        n_bytes = np.array([len(text) for text in self._texts])
        n_words = np.diff(self._words.offsets)
        n_distinct = self.per_text(self._users)
        adjacent_repeats = self.per_text(
            self._uses[1:][self._uses[1:] == self._uses[:-1]] >> 32
        )
        word_bytes = self.per_text(
            self._uses >> 32, pc.binary_length(self._words.words).to_numpy()
        )
        n_other = [
            [len(t.translate(None, chars)) for t in self._texts]
            for chars in _BYTE_CLASSES
        ]
        ratios = [
            *(n_bytes - n_other) / (n_bytes + 40),
            adjacent_repeats / (n_words + 8),
        ]
        return [
            *ratios,
            *np.sqrt(ratios),
            (n_words - n_distinct) / (n_words + 8),
            np.log((word_bytes + 40) / (n_words + 8)),
            np.log1p(n_words),
        ]


def _class_weights(target: np.ndarray) -> np.ndarray:
    """Return each text's positive and negative class weights, both zero for a null label."""
    return np.nan_to_num([target, 1 - target])


class _Lexicon(NamedTuple):
    """Sorted term hashes, their positive and negative `counts` for a label, and class `totals`."""

    hashes: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def _weights(self, counts: np.ndarray) -> np.ndarray:
        # One pseudocount, split by the class priors, keeps the log rates of rare terms finite.
        lifts = np.log(
            (counts * self.totals.sum() / self.totals + 1) / (counts.sum(axis=0) + 1)
        )
        g_stat = 2 * (counts * lifts).sum(axis=0).clip(0)
        log_ratio = lifts[0] - lifts[1]
        # Steep shrinkage stops the many noisy terms in a long text from outweighing the signal.
        odds = (
            np.square(
                [g_stat / _SIGNIFICANCE_THRESHOLD, log_ratio / _LOG_RATIO_THRESHOLD]
            )
            ** 2
        )
        return log_ratio * (odds / (1 + odds)).prod(axis=0)

    def evidence(self, chunk: _Chunk, target: np.ndarray | None) -> list[np.ndarray]:
        """Return lexicon features. Pass `target` for training texts to score them leave-one-out."""
        counts = take_or_default(
            self.counts, find_sorted_indices(self.hashes, chunk.hashes)
        ).astype(float)
        if target is None:
            weights = self._weights(counts)[chunk.term] * chunk.forms
        else:
            own_counts = _class_weights(target).take(chunk.text, 1) * chunk.forms
            weights = (
                self._weights((counts.take(chunk.term, 1) - own_counts).clip(0))
                * chunk.forms
            )
        by_sign = np.maximum(weights, 0), np.maximum(-weights, 0)
        return [
            np.log1p(chunk.per_text(chunk.text, w) / _LOG_RATIO_THRESHOLD)
            for w in by_sign
        ]


def _extract_features(
    texts: list[bytes], lexicons: list[_Lexicon], targets: np.ndarray | None = None
) -> np.ndarray:
    """Return a feature array of shape (texts, labels, features)."""
    chunk = _Chunk(texts)
    surface_features = chunk.shape()
    labels = zip(
        lexicons, [None] * len(lexicons) if targets is None else targets.T, strict=True
    )
    features = [
        surface_features + lexicon.evidence(chunk, target) for lexicon, target in labels
    ]
    return np.transpose(features, (2, 0, 1))


def _to_ndarray(column, *shape: int) -> np.ndarray:
    return (
        pc.list_flatten(column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), *shape)
    )


def _learn_lexicons(sample: DataFrame, num_labels: int) -> list[_Lexicon]:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in document_chunks(batches):
            chunk = _Chunk(texts)
            counts = {"term": chunk.hashes.view(np.int64)}
            for label, target in enumerate(_to_ndarray(batch["truth"], num_labels).T):
                for name, class_weight in zip(
                    ("yes", "no"), _class_weights(target), strict=True
                ):
                    weights = class_weight[chunk.text] * chunk.forms
                    counts[f"{name}{label}"] = np.bincount(chunk.term, weights).astype(
                        float
                    )
            yield pa.record_batch(counts)

    count_cols = [
        f"{name}{label}" for label in range(num_labels) for name in ("yes", "no")
    ]
    counts = sample.mapInArrow(
        count_terms, f"term long, {' double, '.join(count_cols)} double"
    )
    sums = (F.sum(name).cast("float").alias(name) for name in count_cols)
    counts = counts.groupBy("term").agg(*sums).toArrow()
    hashes, order = np.unique(
        counts["term"].to_numpy().view(np.uint64), return_index=True
    )

    def build_lexicon(label: int) -> _Lexicon:
        target = F.col("truth")[label]
        totals = [
            (n or 0) + 1 for n in sample.agg(F.sum(target), F.sum(1 - target)).first()
        ]
        class_counts = [
            counts[f"{name}{label}"].to_numpy()[order] for name in ("yes", "no")
        ]
        return _Lexicon(hashes, np.stack(class_counts), np.array(totals)[:, None])

    return [build_lexicon(label) for label in range(num_labels)]


def _logistic_regression(
    features: np.ndarray, target: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return coefficients followed by an intercept, predicting log odds relative to `base_rate`."""
    if not len(target):
        return np.zeros(features.shape[1] + 1)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    design = np.column_stack([(features - mean) / scale, np.ones(len(target))])
    weights = np.zeros(design.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (
            1 + np.tanh((design @ weights + np.log(base_rate / (1 - base_rate))) / 2)
        ) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (target - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    coefs = weights[:-1] / scale
    return np.append(coefs, weights[-1] - coefs @ mean)


@dataclass(frozen=True)
class TextClassifier:
    """One binary classifier and base rate per label. Create instances with `fit`."""

    rates: dict[str, float]
    _lexicons: list[_Lexicon]
    _weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_cols: Sequence[str],
        sample_rows: int = SAMPLE_ROWS,
    ) -> "TextClassifier":
        """Train on the 0/1 `label_cols` of `labels`, using at most `sample_rows` documents.

        Null labels are ignored, and multiple labels for a `doc_id` are averaged. A label with no
        training data gets a base rate of 0.5 and a log likelihood ratio of zero for every text.
        """
        target = F.array(
            *(F.avg(F.col(name).cast("double")) for name in label_cols)
        ).alias("truth")
        doc_labels = labels.dropna(subset="doc_id").groupBy("doc_id").agg(target)
        doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        train_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
        sample = (
            docs.select("doc_id", "text")
            .join(F.broadcast(train_labels), "doc_id")
            .distinct()
        )

        with scratch_scope():
            sample = stage(sample.drop("doc_id"))
            lexicons = _learn_lexicons(sample, len(label_cols))

            def featurise(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch, texts in document_chunks(batches):
                    vectors = _extract_features(
                        texts, lexicons, _to_ndarray(batch["truth"], len(label_cols))
                    )
                    vectors = vectors.reshape(len(texts), -1).tolist()
                    yield pa.record_batch(
                        {"truth": batch["truth"], "features": vectors}
                    )

            train_df = sample.mapInArrow(
                featurise, "truth array<double>, features array<double>"
            )
            rows = (
                train_df.orderBy(F.xxhash64("features", "truth"))
                .limit(sample_rows)
                .toArrow()
            )

        features = _to_ndarray(
            rows["features"], *_extract_features([b""], lexicons).shape[1:]
        )
        rates, weights = {}, []
        for label, target in enumerate(_to_ndarray(rows["truth"], len(label_cols)).T):
            valid = ~np.isnan(target)
            rate = rates[label_cols[label]] = float(
                (target[valid].sum() + 1) / (valid.sum() + 2)
            )
            weights.append(
                _logistic_regression(features[valid, label], target[valid], rate)
            )
        return cls(rates, lexicons, np.array(weights))

    def evidence(self, text: Column) -> Column:
        """Return the full text's log likelihood ratio for each label. Null is treated as empty."""
        lexicons = self._lexicons
        coefs = self._weights[:, :-1]
        intercepts = self._weights[:, -1]

        @F.arrow_udf("array<double>")
        def score_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_chunks(columns):
                contributions = _extract_features(texts, lexicons) * coefs
                yield pa.array((contributions.sum(axis=2) + intercepts).tolist())

        return score_texts(text)
