r"""Format and parse chat transcripts for supervised training using only native Spark expressions.

    <|im_start|>user
    first turn<|im_sep|>second turn of the same speaker<|im_end|>
    <|im_start|>assistant
    the answer<|im_end|>

All special tokens begin with `<|`. In texts and roles, a `<` and a `|` separated by zero or more
backslashes are escaped with one more, which prevents token injection and keeps parsing lossless.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import Lookup
from meterhouse.operators.running import running_totals
from meterhouse.operators.staging import stage

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 1_000

_TURN_COLUMNS = ["turn", "role", "text"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """Escape a role, encoding newlines as `%0A` because a newline terminates the role."""
    encoded = F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    return escape(encoded)


def _unescape_role(role: Column) -> Column:
    with_newlines = F.replace(unescape(role), F.lit("%0A"), F.lit("\n"))
    return F.replace(with_newlines, F.lit("%25"), F.lit("%"))


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part`. Only the turns of oversized conversations need to be ranked."""
    turns = turns.withColumn("key", F.xxhash64("conv_id"))
    turn_counts = turns.groupBy("key").count()
    oversized_keys = stage(
        turn_counts.filter(F.col("count") > turns_per_part).select("key")
    )
    unsplit_turns = turns.withColumn("part", F.lit(0).cast("long"))
    if oversized_keys.isEmpty():
        return unsplit_turns
    lookup = Lookup(oversized_keys, "key")
    oversized_turns = lookup.join(turns, "semi", spread_by="text")
    ranked = running_totals(
        oversized_turns, ["conv_id"], _TURN_COLUMNS, {"rank": F.lit(1)}
    )
    split_turns = ranked.withColumn(
        "part", F.expr(f"(rank - 1) DIV {turns_per_part:d}")
    ).drop("rank")
    return lookup.join(unsplit_turns, "anti", spread_by="text").unionByName(split_turns)


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into one message with an array of texts."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        same_role = last["role"].eqNullSafe(turn["role"])
        texts = F.concat(
            F.when(same_role, last["texts"]).otherwise(F.array()), F.array(turn["text"])
        )
        message = F.struct(turn["role"].alias("role"), texts.alias("texts"))
        return F.concat(
            F.slice(messages, 1, F.size(messages) - same_role.cast("int")),
            F.array(message),
        )

    empty_messages = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_messages, merge_turn)


def _render_turn_segments(message: Column, trained_role: str) -> Column:
    """Render each turn of a message as an escaped `body` with delimiters `before` and `after`."""
    header = F.concat(F.lit(START), _escape_role(message["role"]), F.lit("\n"))

    def render_segment(text: Column, index: Column) -> Column:
        return F.struct(
            F.when(index == 0, header).otherwise(SEPARATOR).alias("before"),
            escape(text).alias("body"),
            F.when(index == F.size(message["texts"]) - 1, END)
            .otherwise("")
            .alias("after"),
            (message["role"] == trained_role).alias("trained"),
        )

    return F.transform(message["texts"], render_segment)


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["at"] + F.length(segment["before"])
        length = F.length(segment["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(segment["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        end = start + length + F.length(segment["after"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial_state, accumulate_spans)["spans"]


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `text`, `loss_spans`.

    The spans define the loss mask: the zero-based `start` and `length`, in code points, of each
    `trained_role` text. A conversation produces one row with part 0, unless it has more than
    `turns_per_part` turns; it is then split into parts, each a standalone transcript, so that no
    task has to hold the whole conversation in memory.

    Turns are ordered by `turn`, nulls first, then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept as repeated turns, rows with a null id form one
    conversation, texts are never split or truncated, and other columns are ignored.
    """
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    parts = _assign_parts(
        turns.select("conv_id", "turn", *content_cols), turns_per_part
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS)))
    messages = parts.groupBy("conv_id", "part").agg(
        _merge_consecutive_turns(sorted_turns).alias("messages")
    )
    segments = F.flatten(
        F.transform(
            "messages", lambda message: _render_turn_segments(message, trained_role)
        )
    )
    segment_texts = F.transform(
        "pieces", lambda s: F.concat(s["before"], s["body"], s["after"])
    )
    return messages.withColumn("pieces", segments).select(
        "conv_id",
        "part",
        F.array_join(segment_texts, "").alias("text"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def read_turns(transcript: Column) -> Column:
    """Parse a transcript back into its original turns, as an array of `role` and `text` structs."""

    def parse_message(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        texts = F.split(F.substr(message, F.length(role) + 2), rf"\Q{SEPARATOR}\E")
        role = _unescape_role(role).alias("role")
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    messages = F.regexp_extract_all(
        transcript, F.lit(rf"(?s)\Q{START}\E(.*?)\Q{END}\E")
    )
    return F.flatten(F.transform(messages, parse_message))


def masked_text(transcript: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substr(transcript, span["start"] + 1, span["length"]))

    return F.array_join(F.transform(loss_spans, extract_span), "")
