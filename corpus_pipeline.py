"""Convert raw documents to training tokens in five stages.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but
the last preserve their input columns. The first stage drops null and empty texts; if passed
directly to a later stage, they are handled as documented by that stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.language_id import LanguageIdentifier
from meterhouse.llm.line_dedup import drop_repeated_lines
from meterhouse.llm.simhash import drop_near_duplicates
from meterhouse.llm.tables import read_table, read_tokenizer
from meterhouse.operators.staging import stage, stage_result
from meterhouse.session import start_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop the texts it rejects.

    For example, texts with no letters are rejected. Documents with a null `lang` are classified
    like any other; if every `lang` is null, all documents are rejected.
    """
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in ten or more documents, keeping every row and updating `n_chars`."""
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group.

    Covers near duplicates, duplicate rows and texts left empty by line deduplication.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; flag whether the stored ids round-trip."""
    tokenizer = read_tokenizer()
    ids = F.col("row.token_ids")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    row = F.struct("*").dropFields("text").alias("row")
    staged = stage(tokenizer.encode(docs).select(digest, row))
    row = F.col("row").withField("n_tokens", F.size(ids).cast("long"))
    row = row.withField(
        "round_trips", F.sha2(tokenizer.decode(ids), 256) == F.col("digest")
    )
    return staged.select(row.alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, staging outputs as Parquet in the checkpoint directory.

    Each stage's output is deleted as soon as the next stage's output is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage_fn) = stages
        return stage_result(
            spark, lambda: stage_fn(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    args = parser.parse_args(argv)
    run(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
