import hashlib
import random
import re
import struct

import pytest
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterhouse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from meterhouse.llm.queries import token_digests
from meterhouse.llm.tables import read_table, read_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    tokenizer = read_tokenizer()
    rng = random.Random(0)
    fragments = [*"aaet's  \n\t\r1.é漢  　\x85\x1c\x00́٣Ⅷ\U0001f600", "'ll", "'S"]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(200)]
    rows += [
        (300, "<|endoftext|>"),
        (301, generate_text(1, 400).replace(" ", "")),
        (302, " " * 900 + "x"),
    ]
    rows += edge_case_documents()
    encoded_df = tokenizer.encode(
        with_conflicting_columns(documents(spark, rows)), dictionary_words=300
    )
    assert encoded_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = encoded_df.select(
        "doc_id", "token_ids", tokenizer.decode(F.col("token_ids"))
    ).collect()
    encode = make_tiktoken_encoding(tokenizer.ranks).encode_ordinary
    assert_same_rows(
        actual, [(n, encode(text or ""), (text or "").encode()) for n, text in rows]
    )


@pytest.mark.parametrize("dictionary_words", [0, 1000])
def test_encoding_matches_tiktoken_with_ties_and_shuffled_ranks(
    spark, dictionary_words
):
    rng = random.Random(1)
    tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(90)}
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    lengths = [*range(1, 30)] * 6 + [63, 64, 65, 256, 257, 900]
    words = ["".join(rng.choices("aabc", k=length)) for length in lengths]
    rows = list(enumerate([*words, *map(bytes.decode, tokens), "a" * 9, "a" * 9]))
    actual = ByteBpe(ranks).encode(documents(spark, rows), dictionary_words).collect()
    assert_same_rows(
        actual,
        [(*row, make_tiktoken_encoding(ranks).encode_ordinary(row[1])) for row in rows],
    )


def test_handles_invalid_ids_empty_input_and_incomplete_vocabulary(spark):
    tokenizer = ByteBpe(BYTE_RANKS)
    token_id_cols = [
        F.expr("array(104, 999, -1, null, 195)"),
        F.lit(None).cast("array<int>"),
    ]
    (row,) = spark.range(1).select(*map(tokenizer.decode, token_id_cols)).collect()
    assert tuple(row) == (b"h" + "�".encode() * 3 + b"\xc3", None)
    assert tokenizer.encode(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        ByteBpe({b"a": 0})


def test_rank_map_does_not_bloat_plan_or_leak_into_session(spark, capsys):
    encoded_df = read_tokenizer().encode(documents(spark, [(1, generate_text(1, 20))]))
    encoded_df.explain("formatted")
    assert len(capsys.readouterr().out) < 20_000
    encoded_df.explain("extended")
    variable_name = re.search(r"literal_[0-9a-f]{32}", capsys.readouterr().out)[0]
    with pytest.raises(AnalysisException):
        spark.sql(f"SELECT {variable_name}")


def test_token_digests_match_tiktoken(spark, small_dir):
    encode = make_tiktoken_encoding(read_tokenizer().ranks).encode_ordinary
    expected = []
    for row in read_table(spark, small_dir, "documents").collect():
        token_ids = encode(row.text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                *(hashlib.sha256(p).hexdigest() for p in payloads),
            )
        )
    assert_same_rows(token_digests(spark, small_dir).collect(), expected)
