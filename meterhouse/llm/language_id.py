"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language with the lowest per-character cross-entropy. Part of the
labelled sample is held out to calibrate the confidence score and the cross-entropy threshold
above which a text is rejected as matching none of the trained languages.

Text is normalized to lower-cased letters and marks; any run of other characters becomes one space.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    find_sorted_indices,
    splitmix64,
    sizes_to_offsets,
    take_or_default,
    concat_ranges,
)
from meterhouse.llm.texts import (
    binary_array,
    document_chunks,
    hash_fraction,
    text_chunks,
    limit_arrow_batch_size,
)
from meterhouse.operators.staging import create_local_dataframe, scratch_scope, stage

UNDETERMINED = "und"
SAMPLE_BYTES = 16 << 20
MAX_LANGUAGES = 1_000

_SPACE_CODE_POINT = ord(" ")
_CHUNK_BYTES = 1 << 20
_HOLDOUT_FRACTION = 0.25
_MAX_CALIBRATION_TEXTS = 20_000
# Beyond roughly this many characters, topic variation outweighs sampling noise.
_NOISE_FLOOR_LENGTH = 200


def _to_code_points(
    texts: list[bytes], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized code points (left-padded per text), text offsets and a has-letter mask."""
    padded = [" " * padding + text.decode(errors="replace") + " " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    offsets = sizes_to_offsets([len(text) for text in padded])
    normalization_map = np.full(code_points.max() + 1, _SPACE_CODE_POINT, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            normalization_map[code_point] = ord(chr(code_point).lower()[0])
    code_points = normalization_map.take(code_points)
    keep_mask = code_points != _SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), padding))] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    has_letter = np.array([any(map(str.isalpha, text)) for text in padded])
    return code_points[keep_mask], sizes_to_offsets(sizes), has_letter


class _Grams(NamedTuple):
    """Dictionary-encoded n-grams: `codes` maps each text position to a row of `distinct`."""

    distinct: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: list[bytes], order: int) -> "_Grams":
        code_points, offsets, has_letter = _to_code_points(texts, order - 1)
        code_points = np.append(
            code_points, np.full(order, _SPACE_CODE_POINT, np.uint32)
        )
        windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
        hashes = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            hashes += column
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        codes, unique_hashes = pd.factorize(hashes, size_hint=1 << 16)
        window_indices = np.empty(len(unique_hashes), np.int64)
        window_indices[codes] = np.arange(len(codes))
        sizes = np.where(has_letter, np.diff(offsets) - (order - 1), 0)
        return _Grams(windows[window_indices], codes, offsets[:-1], sizes)


def _ngram_hashes_by_order(
    ngrams: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes of the n-gram suffixes and their contexts for each order, lowest first."""
    context_hashes = np.ones(len(ngrams), np.uint64)
    for length in range(1, ngrams.shape[1] + 1):
        if length > 1:
            context_hashes = splitmix64(context_hashes + ngrams[:, -length])
        yield splitmix64(
            context_hashes ^ ngrams[:, -1].astype(np.uint64) << 32
        ), context_hashes


class _NgramTable(NamedTuple):
    """Discounted probabilities by sorted n-gram hash, and backoff weights by context hash."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class KneserNey:
    """A character model built from distinct n-grams (rows of code points) and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int):
        self._alphabet, self._levels = alphabet_size, []
        rows = np.arange(len(ngrams))
        for suffixes, contexts in reversed(list(_ngram_hashes_by_order(ngrams))):
            keys, first_idx, ngram_idx = np.unique(
                suffixes[rows], return_index=True, return_inverse=True
            )
            counts = np.bincount(ngram_idx, counts)
            rows = rows[first_idx]
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            context_keys, context_idx = np.unique(contexts[rows], return_inverse=True)
            context_totals = np.bincount(context_idx, counts)
            discounted_probs = (counts - discount) / context_totals[context_idx]
            backoffs = discount * np.bincount(context_idx) / context_totals
            self._levels.insert(
                0, _NgramTable(keys, discounted_probs, context_keys, backoffs)
            )
            # Lower orders use continuation counts (distinct preceding characters), not frequencies.
            counts = np.ones(len(rows))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        return self.interpolate(self.questions(ngrams))

    @staticmethod
    def questions(ngrams: np.ndarray) -> list:
        """Return the deduplicated lookup hashes for each order, reusable across languages."""
        return [
            [np.unique(hashes, return_inverse=True) for hashes in level]
            for level in _ngram_hashes_by_order(ngrams)
        ]

    def interpolate(self, lookups: list) -> np.ndarray:
        probs = 1 / self._alphabet
        for level, ((suffixes, suffix_idx), (contexts, context_idx)) in zip(
            self._levels, lookups, strict=True
        ):
            discounted_probs = take_or_default(
                level.shares, find_sorted_indices(level.grams, suffixes)
            )
            backoffs = take_or_default(
                level.backoffs, find_sorted_indices(level.contexts, contexts), 1.0
            )
            probs = discounted_probs[suffix_idx] + backoffs[context_idx] * probs
        return probs


def _cross_entropies(
    texts: list[bytes], models: list[KneserNey], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's length (0 if it has no letter) and bits per character under each model."""
    ngrams = _Grams.of(texts, order)
    lookups = KneserNey.questions(ngrams.distinct)
    boundaries = np.ravel([ngrams.starts, ngrams.starts + ngrams.sizes], "F")
    total_bits = [
        np.add.reduceat(
            (-np.log2(model.interpolate(lookups))).take(ngrams.codes), boundaries
        )[::2]
        for model in models
    ]
    return ngrams.sizes, np.transpose(total_bits) / np.maximum(ngrams.sizes, 1)[:, None]


def _entropy_noise_scale(sizes: np.ndarray) -> np.ndarray:
    """Return the noise scale of a cross-entropy estimate, which decreases with text length."""
    return np.sqrt(1 / np.maximum(sizes, 1) + 1 / _NOISE_FLOOR_LENGTH)


def _posteriors(
    sizes: np.ndarray, entropies: np.ndarray, temperature: float
) -> np.ndarray:
    logits = entropies.min(axis=1, keepdims=True) - entropies
    weights = np.exp(logits / (temperature * _entropy_noise_scale(sizes))[:, None])
    return weights / weights.sum(axis=1, keepdims=True)


class _Calibration(NamedTuple):
    """Each model's median cross-entropy on its own language and on other languages."""

    native: np.ndarray
    foreign: np.ndarray
    tolerance: float
    temperature: float

    @staticmethod
    def fit(labels, sizes, entropies, false_rejection_rate: float) -> "_Calibration":
        one_hot = labels[:, None] == np.arange(entropies.shape[1])

        def masked_medians(mask: np.ndarray, default: float) -> np.ndarray:
            columns = zip(entropies.T, mask.T, strict=True)
            return np.array(
                [np.median(e[rows]) if rows.any() else default for e, rows in columns]
            )

        native = masked_medians(one_hot, np.inf)
        foreign = masked_medians(~one_hot, 0.0)
        if not len(labels):
            return _Calibration(native, foreign, np.inf, 1.0)
        residuals = (entropies[one_hot] - native[labels]) / _entropy_noise_scale(sizes)
        tolerance = np.quantile(residuals, 1 - false_rejection_rate, method="higher")

        # Label smoothing prevents overconfidence when the sample has no misclassifications.
        targets = (one_hot * len(labels) + 1 / one_hot.shape[1]) / (len(labels) + 1)

        def loss(temperature: float) -> float:
            return -np.sum(
                targets * np.log(_posteriors(sizes, entropies, temperature) + 1e-300)
            )

        return _Calibration(
            native, foreign, tolerance, min(np.geomspace(0.1, 100, 40), key=loss)
        )

    def rejects(
        self, language_idx: np.ndarray, sizes: np.ndarray, entropy: np.ndarray
    ) -> np.ndarray:
        """Flag cross-entropies above both the outlier threshold and the native/foreign midpoint."""
        is_outlier = entropy > self.native[
            language_idx
        ] + self.tolerance * _entropy_noise_scale(sizes)
        return is_outlier & (entropy > (self.native + self.foreign)[language_idx] / 2)


def _predict_languages(
    texts: list[bytes],
    models: dict[str, KneserNey],
    order: int,
    calibration: _Calibration,
) -> pa.StructArray:
    sizes, entropies = _cross_entropies(texts, list(models.values()), order)
    best_idx = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    is_blank = sizes == 0
    score = _posteriors(sizes, entropies, calibration.temperature).max(axis=1)
    predictions = {
        "lang_pred": pa.array([*models, UNDETERMINED]).take(
            np.where(is_blank, len(models), best_idx)
        ),
        "score": np.where(is_blank, 0.0, score),
        "cross_entropy": pa.array(min_entropy, mask=is_blank),
        "rejected": is_blank | calibration.rejects(best_idx, sizes, min_entropy),
    }
    return pa.record_batch(predictions).to_struct_array()


def _balanced_sample(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct labelled texts, with a roughly equal byte budget per language.

    The text with the lowest hash in each language is always included and never `held_back`.
    """
    labelled = docs.select("lang", "text").dropna().where(F.col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("lot", hash_fraction("text"))
    stats = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")), F.min("lot"))
    stats = stats.limit(MAX_LANGUAGES + 1).collect()
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} values.")
    fractions = [
        (lang, min(1.0, sample_bytes / len(stats) / size), min_hash)
        for lang, size, min_hash in stats
    ]
    fractions = create_local_dataframe(
        docs.sparkSession, fractions, "lang string, share double, lowest double"
    )
    sample = labelled.join(F.broadcast(fractions), "lang").where(
        "lot < share OR lot = lowest"
    )
    is_holdout = F.expr(
        f"lot > share * {1 - _HOLDOUT_FRACTION} AND lot > lowest"
    ).alias("held_back")
    return sample.select("lang", "text", "lot", is_holdout).distinct()


def _train(sample: DataFrame, order: int) -> dict[str, KneserNey]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_chunks(batches, _CHUNK_BYTES):
            ngrams = _Grams.of(texts, order)
            labels = rows["lang"].dictionary_encode()
            label_ids = np.repeat(
                labels.indices.to_numpy().astype(np.int64), ngrams.sizes
            )
            keys = (
                label_ids << 32
                | ngrams.codes[concat_ranges(ngrams.starts, ngrams.sizes)]
            )
            keys, counts = np.unique(keys, return_counts=True)
            code_points = ngrams.distinct[keys & 0xFFFFFFFF].ravel()
            encoded = binary_array(4 * order * np.arange(len(keys) + 1), code_points)
            languages = labels.dictionary.take(keys >> 32)
            yield pa.record_batch({"lang": languages, "gram": encoded, "uses": counts})

    count_table = sample.mapInArrow(count_ngrams, "lang string, gram binary, uses long")
    count_table = (
        count_table.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")).toArrow()
    )
    encoded = b"".join(count_table["gram"].to_pylist())
    ngrams = np.frombuffer(encoded, np.uint32).reshape(-1, order)
    counts = count_table["uses"].to_numpy()
    label_ids, languages = pd.factorize(count_table["lang"].to_numpy(), sort=True)
    alphabet_size = len(np.unique(ngrams[:, -1])) + 1
    return {
        language: KneserNey(
            ngrams[label_ids == idx], counts[label_ids == idx], alphabet_size
        )
        for idx, language in enumerate(languages)
    }


def _calibrate(
    sample: DataFrame,
    models: dict[str, KneserNey],
    order: int,
    false_rejection_rate: float,
) -> _Calibration:
    def compute_entropies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in document_chunks(batches, _CHUNK_BYTES):
            sizes, entropies = _cross_entropies(texts, list(models.values()), order)
            metrics = {"size": sizes, "entropies": entropies.tolist()}
            yield pa.record_batch({"lang": rows["lang"], "lot": rows["lot"]} | metrics)

    schema = "lang string, lot double, size long, entropies array<double>"
    scored = sample.where(F.col("lang").isin(*models)).mapInArrow(
        compute_entropies, schema
    )
    rows = scored.orderBy("lot", "lang").limit(_MAX_CALIBRATION_TEXTS).collect()
    language_to_idx = {language: idx for idx, language in enumerate(models)}
    labels = np.array([language_to_idx[row["lang"]] for row in rows], np.int64)
    entropies = np.reshape([row["entropies"] for row in rows], (len(rows), len(models)))
    sizes = np.array([row["size"] for row in rows])
    return _Calibration.fit(labels, sizes, entropies, false_rejection_rate)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated per-language character models. Use `fit` to create an instance."""

    order: int
    models: dict[str, KneserNey]
    _calibration: _Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        order: int = 4,
        sample_bytes: int = SAMPLE_BYTES,
        false_rejection_rate: float = 0.001,
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns, sampling about `sample_bytes` of whole texts.

        Sampling bounds model size, as there is at most one n-gram per sampled character. Rows
        with no language or no letters are skipped, and duplicate texts count once.
        `false_rejection_rate` caps the fraction of holdout texts that would be rejected. A
        language with too few texts for a holdout set never rejects a text.
        """
        if order < 2:
            raise ValueError("The order must be at least 2.")
        limit_arrow_batch_size(docs.sparkSession)
        with scratch_scope():
            sample = stage(_balanced_sample(docs, sample_bytes))
            models = _train(sample.where("NOT held_back"), order)
            calibration = _calibrate(
                sample.where("held_back"), models, order, false_rejection_rate
            )
        return cls(order, models, calibration)

    def verdict(self, text: Column) -> Column:
        """Classify the full text into a struct of `lang_pred`, `score`, `cross_entropy`, `rejected`.

        `lang_pred` is the best-matching trained language even if the text is rejected, with ties
        broken alphabetically. `score` is its posterior probability among the trained languages.
        Texts that are null or have no letters are labelled `und` with score 0 and rejected, as is
        every text if no models were trained.
        """
        schema = "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
        if not self.models:
            return F.struct(*map(F.lit, (UNDETERMINED, 0.0, None, True))).cast(schema)
        model_args = self.models, self.order, self._calibration

        @F.arrow_udf(schema)
        def predict_language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_chunks(columns, _CHUNK_BYTES):
                yield _predict_languages(texts, *model_args)

        return predict_language(text)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the prediction fields from `verdict` as columns, without a shuffle."""
        prediction = self.verdict(docs["text"])
        fields = "lang_pred", "score", "cross_entropy", "rejected"
        return docs.withColumns({field: prediction[field] for field in fields})

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter to rows in one of the trained languages, leaving their columns unchanged."""
        return docs.where(~self.verdict(docs["text"])["rejected"])
