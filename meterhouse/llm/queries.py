"""Run each operator on a corpus directory, with outputs compact enough to compare across runs."""

import hashlib
import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.chat import (
    TURNS_PER_PART,
    format_conversations,
    masked_text,
    read_turns,
)
from meterhouse.llm.decontamination import contamination_report
from meterhouse.llm.embedding_dedup import embedding_groups
from meterhouse.llm.language_id import LanguageIdentifier
from meterhouse.llm.line_dedup import drop_repeated_lines
from meterhouse.llm.pitman_yor import PitmanYorModel
from meterhouse.llm.positional_index import PositionalIndex
from meterhouse.llm.pseudonyms import pseudonymise
from meterhouse.llm.quality import rate_documents
from meterhouse.llm.simhash import simhash_groups
from meterhouse.llm.tables import read_table, read_tokenizer
from meterhouse.llm.texts import limit_arrow_batch_size
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage, stage_result

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.meterhouse.pseudonyms.secret"
PUBLIC_KEY = "public key for trial runs"


def _is_held_out(num_folds: int) -> Column:
    """Deterministically flag one of `num_folds` folds as held out. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _id_digests(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each token id list, encoded as little-endian uint32."""
    id_arrays = (ids.values.to_numpy().astype("<u4") for ids in texts)
    return pa.array(
        [hashlib.sha256(id_array).hexdigest() for id_array in id_arrays], pa.string()
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace personal data in the documents with pseudonyms.

    Uses `key` if given, otherwise the Spark config `KEY_SETTING`. If neither is set, logs a warning
    and falls back to a public key for trial runs, so anyone can reverse the pseudonyms.
    """
    key = key or spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so anyone can undo these pseudonyms.", KEY_SETTING)
    pseudonymised = pseudonymise(
        read_table(spark, data_dir, "documents"), key or PUBLIC_KEY
    )
    pseudonym_count = F.size("pseudonyms").cast("long").alias("n_pseudonyms")
    return pseudonymised.select("doc_id", "text", pseudonym_count, "pseudonyms")


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a word-level language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7)

    def fit_and_score() -> DataFrame:
        model = PitmanYorModel.fit(docs.filter(~held_out))
        n_train = F.lit(model.train_tokens).cast("long").alias("train_tokens")
        return model.score(docs).select(
            "doc_id",
            held_out,
            "n_tokens",
            "n_known",
            n_train,
            "base_score",
            "score",
            "perplexity",
        )

    return stage_result(spark, fit_and_score)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )

    def compute_overlap() -> DataFrame:
        return contamination_report(PositionalIndex.build(docs), benchmark).select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            "contaminated",
        )

    return stage_result(spark, compute_overlap)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's similarity links, near-duplicate group and keep flag."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document, and hash the remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = read_tokenizer(tokenizer_dir)
    token_ids = F.col("token_ids")
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.arrow_udf(_id_digests, "string")(token_ids).alias("ids_sha256"),
        F.sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and a keep flag.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = rate_documents(docs, labels, F.col("source"), F.col("lang"))
    good = F.col("quality") >= 0.5
    toxic = F.col("toxic") > 0.5
    return scored.withColumns(
        {"is_good": good, "is_toxic": toxic, "keep": good & ~toxic}
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _parse_transcripts(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning each part's `turns`, `loss` text and sizes."""
    parts = format_conversations(turns).withColumn("turns", read_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(lines, "").alias("turns"),
        masked_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("text").cast("long").alias("formatted_chars"),
    ).withColumn("loss_chars", F.length("loss").cast("long"))


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash one conversation's sorted parts, holding one batch in memory at a time."""
    hashers = {name: hashlib.sha256() for name in ("turns", "loss")}
    for batch in batches:
        for name, hasher in hashers.items():
            for text in batch[name]:
                hasher.update(text.as_buffer())
    columns = {
        f"{name}_sha256": [hasher.hexdigest()] for name, hasher in hashers.items()
    }
    yield pa.record_batch({"conv_id": batch["conv_id"][:1]} | columns)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return sizes and digests of the re-parsed transcripts.

    Spark's SHA-256 hashes a single value, so it is only used for single-part conversations. Longer
    ones have their parts formatted in parallel and then hashed incrementally in Python.
    """
    turns = turns.select(
        "conv_id", "turn", "role", "text", F.xxhash64("conv_id").alias("key")
    )
    oversized = stage(
        turns.groupBy("key").count().filter(F.col("count") > TURNS_PER_PART)
    )

    def digest_single_part(df: DataFrame) -> DataFrame:
        turns_sha, loss_sha = (
            F.sha2(c, 256).alias(f"{c}_sha256") for c in ("turns", "loss")
        )
        columns = (
            "conv_id",
            "n_turns",
            turns_sha,
            "loss_chars",
            loss_sha,
            "formatted_chars",
        )
        return _parse_transcripts(df).select(*columns)

    if oversized.isEmpty():
        return digest_single_part(turns)
    limit_arrow_batch_size(turns.sparkSession)
    lookup = Lookup(oversized.select("key"), "key")
    single_part = digest_single_part(lookup.join(turns, "anti", spread_by="text"))
    parts = stage(_parse_transcripts(lookup.join(turns, "semi", spread_by="text")))

    texts = parts.select("conv_id", "part", "turns", "loss").repartition("conv_id")
    grouped = texts.sortWithinPartitions("conv_id", "part").groupBy("conv_id")
    schema = parts.selectExpr(
        "conv_id", "turns AS turns_sha256", "loss AS loss_sha256"
    ).schema
    digests = grouped.applyInArrow(_digest_in_order, schema).withColumnRenamed(
        "conv_id", "id"
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "loss_chars", "formatted_chars")
    )
    multi_part = (
        parts.groupBy("conv_id").agg(*sums).join(digests, F.expr("conv_id <=> id"))
    )
    return single_part.unionByName(multi_part.drop("id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )
