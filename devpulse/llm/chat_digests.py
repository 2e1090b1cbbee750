"""Content digests for validating formatted conversations against their source."""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, starmap
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, size, transform

from devpulse.llm.chat import order_chat_parts, parse_chats

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, "
    "loss_chars long, loss_sha256 string, formatted_chars long"
)
_ROWS_PER_BATCH = 4096


def digest_chats(chats: DataFrame) -> DataFrame:
    """Parse each conversation from `format_chats`, and hash its turns and its loss text.

    A turn is hashed as its role and text, each followed by a newline. SHA-256 is sequential, so
    the parts of a long conversation are streamed through a single task, one batch at a time.
    """
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parts = parse_chats(order_chat_parts(chats)).select(
        col("conv_id").cast("long"),
        "leaf_id",
        array_join(lines, "").alias("lines"),
        "loss_text",
        size("turns").alias("n_turns"),
        length("formatted").alias("n_chars"),
    )
    return parts.mapInArrow(_digest_batches, _DIGEST_SCHEMA)


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = starmap(_digest, groupby(parts, itemgetter("conv_id", "leaf_id")))
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _digest(branch: tuple, parts: Iterable[dict[str, Any]]) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    sizes = Counter()
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss_text"].encode())
        sizes.update(
            turns=part["n_turns"],
            loss=len(part["loss_text"]),
            formatted=part["n_chars"],
        )
    return {
        "conv_id": branch[0],
        "n_turns": sizes["turns"],
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": sizes["loss"],
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": sizes["formatted"],
    }
