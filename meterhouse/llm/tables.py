"""Readers for a corpus directory of Parquet tables and its tokenizer file."""

import os

from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm.byte_bpe import ByteBpe

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return ByteBpe.from_rank_file(
        os.path.join(folder or os.environ[TOKENIZER_ENV_VAR], RANK_FILE)
    )
