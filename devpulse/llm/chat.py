"""Format conversations for training with a loss mask, and parse them back into turns.

The chat template for a turn is `<s>role<|text|>text</s>`. Roles and texts are escaped to prevent
template injection: backslashes are doubled, and a backslash is inserted after the first character
of each control string.
"""

import re
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from devpulse.errors import DataError
from devpulse.llm import tasks
from devpulse.llm.reply_trees import select_top_branches

TURN_START = "<s>"
TEXT_START = "<|text|>"
TURN_END = "</s>"
# The template delimiters, plus the instruction tokens that many models are trained to follow.
CONTROL_STRINGS = TURN_START, TEXT_START, TURN_END, "[INST]", "[/INST]"

_PART_COLUMNS = ["conv_id", "branch_rank", "leaf_id", "branch_score", "part", "n_parts"]
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (TURN_START, TEXT_START, TURN_END))), re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_PARSED_CHAT_SCHEMA = (
    "turns array<struct<role: string, text: string>>, loss_text string"
)


def format_chats(
    messages: DataFrame,
    per_tree: int = 1,
    loss_role: str = "assistant",
    part_turns: int = 1024,
) -> DataFrame:
    """Format each reply tree branch from `select_top_branches` as one conversation.

    Returns conv_id, branch_rank, leaf_id, branch_score, the `formatted` text, and `loss_spans`:
    the zero-based code point offsets of each `loss_role` text within it. Null roles and texts are
    treated as empty strings.

    A conversation longer than `part_turns` turns is split into `n_parts` rows, so no task has to
    hold all of it in memory. Concatenating their texts in `part` order (zero-based) gives the full
    conversation. Each row's spans are relative to its own text.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn")
    turns = select_top_branches(messages, per_tree).withColumns(
        {
            "text": _escape("text"),
            "part": floor(col("position") / part_turns),
            "n_parts": ceil(col("n_turns") / part_turns),
        }
    )
    turn = concat(
        lit(TURN_START), _escape("role"), lit(TEXT_START), "text", lit(TURN_END)
    )
    part_window = Window.partitionBy("conv_id", "leaf_id", "part", "n_parts").orderBy(
        "position"
    )
    stop = (F.sum(length("turn")).over(part_window) - len(TURN_END)).cast("int")
    turns_with_offsets = turns.withColumn("turn", turn).withColumn("stop", stop)
    span = struct((col("stop") - length("text")).alias("start"), "stop")
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return turns_with_offsets.groupBy(_PART_COLUMNS).agg(
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list(when(col("role") == loss_role, span))).alias(
            "loss_spans"
        ),
    )


def order_chat_parts(chats: DataFrame) -> DataFrame:
    """Co-locate and sort each conversation's parts. Single-part conversations skip the shuffle."""
    is_single = col("n_parts") == 1
    multipart = chats.filter(~is_single).repartition("conv_id", "leaf_id")
    return chats.filter(is_single).union(
        multipart.sortWithinPartitions("conv_id", "leaf_id", "part")
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Parse `formatted` and `loss_spans`, adding `turns` and the `loss_text` the spans cover.

    Both are unescaped. A null text has no turns; a text that does not match the template fails
    the job.
    """

    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        chat_type = pa.struct({"turns": pa.list_(turn_type), "loss_text": pa.string()})
        return pa.array(
            map(_parse, texts.fill_null("").to_pylist(), spans.to_pylist()), chat_type
        )

    parse_udf = tasks.make_text_udf(
        chats.sparkSession, parse_batch, _PARSED_CHAT_SCHEMA
    )
    return tasks.expand_struct(chats, parse_udf("formatted", "loss_spans"))


def _escape(column: str) -> Column:
    patterns = (
        f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in CONTROL_STRINGS
    )
    return regexp_replace(
        coalesce(column, lit("")), "|".join([r"\\", *patterns]), r"$0\\"
    )


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _parse(formatted: str, spans: list[dict[str, int]] | None) -> dict[str, Any]:
    turns, offset = [], 0
    while offset < len(formatted):
        turn = _TURN_PATTERN.match(formatted, offset)
        if not turn:
            raise DataError(
                f"No turn starts at character {offset} of a formatted conversation"
            )
        turns.append({"role": _unescape(turn[1]), "text": _unescape(turn[2])})
        offset = turn.end()
    loss_texts = (
        _unescape(formatted[span["start"] : span["stop"]]) for span in spans or []
    )
    return {"turns": turns, "loss_text": "".join(loss_texts)}
