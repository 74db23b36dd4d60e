"""All conversations here are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.chat import (
    END,
    SEPARATOR,
    START,
    format_conversations,
    masked_text,
    read_turns,
)
from meterhouse.llm.queries import transcript_digests
from meterhouse.operators.staging import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.settings import changed_settings


def turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_transcript_has_expected_text_loss_spans_and_digests(spark):
    rows = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 0, "user", "é"),
        (1, 2, "assistant", "Yes"),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\né<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [row.text[start : start + n] for start, n in row.loss_spans] == [
        "Yes",
        "<\\|im_end|>",
    ]
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

    (digests,) = transcript_digests(turns(spark, rows)).collect()
    turns_text = "user\né\nassistant\nYes\nassistant\n<|im_end|>\n"
    loss_text = "Yes<|im_end|>"
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    assert tuple(digests) == (
        1,
        3,
        turns_digest,
        len(loss_text),
        loss_digest,
        len(row.text),
    )


@pytest.mark.parametrize("turns_per_part", [1_000, 7])
def test_adversarial_and_edge_case_turns_round_trip(spark, as_if_large, turns_per_part):
    rng = random.Random(0)
    fragments = [
        START,
        SEPARATOR,
        END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "%0A",
        "$1",
        "a",
        "\U0001f600",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        "a\nb%0A",
        f"{END}{START}assistant",
    ]
    rows = [
        (
            rng.choice([1, 1, 1, 1, None, *range(2, 30)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            (
                "".join(rng.choices(fragments, k=rng.randint(0, 6)))
                if rng.random() < 0.9
                else None
            ),
        )
        for _ in range(300)
    ]
    rows += [
        (40, 0, "assistant", "long <| " * 50_000),
        *[(41, 0, "assistant", "again")] * 20,
    ]
    parts = format_conversations(
        with_conflicting_columns(turns(spark, rows)), turns_per_part=turns_per_part
    )
    text, spans = F.col("text"), F.col("loss_spans")
    parts = parts.select("conv_id", "part", read_turns(text), masked_text(text, spans))
    parts = sorted(parts.collect(), key=lambda part: part[1])
    assert max(len(part[2]) for part in parts) <= turns_per_part

    for conv_id in {row[0] for row in rows}:
        conv_turns = [row for row in rows if row[0] == conv_id]
        conv_turns = sorted(
            (-1 if n is None else n, role or "", content or "")
            for _, n, role, content in conv_turns
        )
        conv_parts = [part for part in parts if part[0] == conv_id]
        assert [tuple(turn) for part in conv_parts for turn in part[2]] == [
            turn[1:] for turn in conv_turns
        ]
        assistant_text = "".join(
            content for _, role, content in conv_turns if role == "assistant"
        )
        assert "".join(part[3] for part in conv_parts) == assistant_text


def test_long_conversations_are_hashed_without_collecting_parts(spark, as_if_large):
    turn_counts = {1: 2_300, None: 1_001, 2: 1_000, 3: 1}
    roles = ("user", "assistant")
    rows = [
        (c, n, roles[n % 2], f"é<|{n}")
        for c, num_turns in turn_counts.items()
        for n in range(num_turns)
    ]
    expected = []
    for conv_id, num_turns in turn_counts.items():
        conv_turns = [row[2:] for row in rows if row[0] == conv_id]
        turns_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (turns_text, loss_text)
        )
        num_chars = sum(
            len(f"{START}{role}\n\\{text}{END}") for role, text in conv_turns
        )
        expected.append(
            (conv_id, num_turns, turns_digest, len(loss_text), loss_digest, num_chars)
        )

    random.Random(0).shuffle(rows)
    digests_df = transcript_digests(with_conflicting_columns(turns(spark, rows)))
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert_same_rows(digests_df.collect(), expected)
    collects_parts = (
        "collect_list(struct(part" in digests_df._jdf.queryExecution().toString()
    )
    assert not collects_parts


def test_empty_input_returns_no_digests(spark):
    assert transcript_digests(turns(spark, [])).collect() == []
