"""Fuzzy text matching by edit distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.staging import stage

_WORDS_PER_PAGE = 1000


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return the `id` pairs `a` < `b` whose distinct, non-empty `text`s have edit distance 1.

    Each text is keyed by its single-character deletions. For an insertion, such a key equals the
    other full text; for a substitution, the keys at the same position are equal. Only true matches
    share a key, so rows per key are bounded by the alphabet size. Keys are shuffled as hashes, and
    candidate pairs are verified against the texts. Reads `texts` more than once.
    """
    text, position = F.col("text"), F.col("at")
    positions = texts.withColumn("at", F.explode(F.sequence(F.lit(1), F.length(text))))
    deletion_variant = F.overlay(text, F.lit(""), position, 1)
    deletion_keys = positions.select(
        "id", position, F.xxhash64(deletion_variant).alias("key")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    deletion_keys = deletion_keys.hint("merge")
    full_text_keys = texts.select(
        F.col("id").alias("other"), F.xxhash64(text).alias("key")
    )

    insertions = deletion_keys.join(full_text_keys, "key")
    substitutions = deletion_keys.join(
        deletion_keys.withColumnRenamed("id", "other"), ["key", "at"]
    )
    ordered_ids = F.least("id", "other").alias("a"), F.greatest("id", "other").alias(
        "b"
    )
    candidates = insertions.select(*ordered_ids).union(
        substitutions.filter("id < other").select(*ordered_ids)
    )
    return (
        candidates.distinct()
        .join(texts.selectExpr("id AS a", "text AS text_a"), "a")
        .join(texts.selectExpr("id AS b", "text AS text_b"), "b")
        .filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select("a", "b")
    )


def with_nearest_word(df: DataFrame, column: str, vocabulary: DataFrame) -> DataFrame:
    """Add the `word` nearest to `column` from a single-column vocabulary, and its edit `distance`.

    Matching is case-insensitive, and ties go to the word that sorts first. The vocabulary is sent
    to tasks in batches of bounded size; a list of approved spellings fits in a single batch.
    """
    words = vocabulary.toDF("word")
    num_batches = max(1, math.ceil(words.count() / _WORDS_PER_PAGE))

    def score_word(word):
        distance = F.levenshtein(F.lower(column), F.lower(word))
        return F.struct(distance.alias("distance"), word.alias("word"))

    best_matches = df.withColumn(
        "_best", F.lit(None).cast("struct<distance: int, word: string>")
    )
    for batch_id in range(num_batches):
        batch_words = words.filter(
            F.pmod(F.xxhash64("word"), F.lit(num_batches)) == batch_id
        )
        word_array = F.lit([row.word for row in batch_words.collect()]).cast(
            "array<string>"
        )
        best_matches = stage(best_matches) if batch_id else best_matches
        best_matches = best_matches.withColumn(
            "_best", F.least("_best", F.array_min(F.transform(word_array, score_word)))
        )
    return best_matches.select(*df.columns, "_best.*")
