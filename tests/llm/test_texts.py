import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.groups import min_id_per_component
from meterhouse.llm.packets import receive, receive_replies, send
from meterhouse.llm.texts import NOT_ALPHANUMERIC, hash_words, split_words, text_chunks
from meterhouse.operators.staging import create_local_dataframe


@given(st.lists(st.binary(max_size=30), max_size=6))
def test_split_words_matches_regex_tokenizer(texts):
    words, offsets = split_words(texts, NOT_ALPHANUMERIC)
    for index, text in enumerate(texts):
        expected = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        assert words[offsets[index] : offsets[index + 1]].to_pylist() == expected


def test_word_hashes_use_all_bytes_and_ignore_array_position():
    words = [
        b"a" * size + suffix for size in range(50) for suffix in (b"", b"\0", b"b")
    ]
    hashes = hash_words(pa.array(words))
    assert len(set(hashes)) == len(words)
    assert list(hash_words(pa.array(words[::-1])[5:])) == list(hashes[::-1][5:])


def test_chunking_does_not_split_or_drop_texts():
    texts = ["a" * 10, None, "b" * 50, "", "c"]
    chunks = list(text_chunks([pa.array(texts)], bound=12))
    assert len(chunks) > 1
    assert sum(chunks, []) == [(text or "").encode() for text in texts]


def test_replies_preserve_request_order():
    addresses = np.array([2, 0, 2, 1, 0])
    numbers = np.arange(5)
    packets = send(7, addresses, {"number": numbers})
    replies = []
    for row in reversed(range(len(packets))):
        requests = receive(packets.slice(row, 1))
        squares = {"square": requests["number"].to_numpy() ** 2}
        replies.append(
            send(
                packets["address"][row].as_py(), requests["sender"].to_numpy(), squares
            )
        )
    ordered_replies = receive_replies(pa.concat_tables(replies), addresses)
    assert ordered_replies["square"].to_pylist() == [0, 1, 4, 9, 16]


def test_connected_components_are_merged_across_tasks(spark):
    nodes_df = create_local_dataframe(
        spark, [(n, 100 - n) for n in range(-20, 30)], "node long, id long"
    )
    edges_df = create_local_dataframe(
        spark, [(n + 1, n) for n in range(-20, 25) if n != 3], "a long, b long"
    )
    actual = {
        row.node: row.component_id
        for row in min_id_per_component(nodes_df, edges_df, 10).collect()
    }
    assert actual == {n: 97 if n <= 3 else 75 for n in range(-20, 26)}
