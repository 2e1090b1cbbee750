"""Byte-pair encoding and decoding of documents with a tokenization automaton.

The merges are compiled once and broadcast; their size depends only on the vocabulary. Each row is
encoded in full and independently, without a shuffle, so document ids may be null or duplicated.
Null text yields no tokens, null token ids decode to an empty string, and empty input gives no rows.
"""

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from devpulse.llm import arrays, tasks
from devpulse.llm.bpe_automaton import TokenAutomaton
from devpulse.llm.encoders import LibraryEncoder, read_tokenizer


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, decoded: bool = False
) -> DataFrame:
    """Return doc_id and token `ids` for each text, plus the round-tripped text if `decoded` is set.

    `tokenizer_path` is a BPE tokenizer file in the `tokenizers` library's format, and the ids match
    that library's. No special tokens are added, but any that appear in the text map to their ids.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, ids = codec.value.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": tasks.build_list_column(offsets, ids),
        }
        if decoded:
            columns["decoded"] = codec.value.decode(offsets, ids)
        return pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return tasks.map_slices(
        docs.select(docs["doc_id"].cast("long"), "text"), encode_batch, schema
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return doc_id and the `decoded` text of each row's `ids`, skipping null and unknown ids."""
    codec = _broadcast_codec(encoded, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets = arrays.sizes_to_offsets(tasks.list_sizes(batch["ids"]))
        texts = codec.value.decode(
            offsets, batch["ids"].flatten().fill_null(-1).to_numpy()
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    df = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return tasks.map_slices(
        df, decode_batch, "doc_id long, decoded string", sized_by="ids"
    )


class AutomatonCodec(LibraryEncoder):
    """Automaton-based BPE codec. The library tokenizer gets no merges and only splits words."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _validate_plain_bpe(config)
        model = config["model"]
        super().__init__(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.automaton = TokenAutomaton(model["vocab"], merges)
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        labels_by_id = {
            token: label for label, token in (model["vocab"] | self._special).items()
        }
        self._labels = pa.array(
            map(labels_by_id.get, range(max(labels_by_id) + 1)), pa.string()
        )

    def encode_strings(self, strings: list[str]) -> list[list[int]]:
        """Return the token ids of each string."""
        return [self._encode_string(text) for text in strings]

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode ids to text, joining tokens with spaces if the tokenizer defines no decoder."""
        labels = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        if labels.null_count:
            offsets = arrays.sizes_to_offsets(
                labels.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            labels = labels.drop_null()
        token_lists = tasks.build_list_column(offsets, labels)
        decoder = self.tokenizer.decoder
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())

    @cached_property
    def _splitting(self) -> tuple:
        return self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

    def _encode_string(self, text: str) -> list[int]:
        normalizer, pre_tokenizer = self._splitting
        ids: list[int] = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                ids.append(self._special[part])
                continue
            normalized = normalizer.normalize_str(part) if normalizer else part
            for word, _ in pre_tokenizer.pre_tokenize_str(normalized):
                ids += self.automaton.encode([*word[:-1], word[-1] + self._word_end])
        return ids


def _broadcast_codec(df: DataFrame, tokenizer_path: str | None) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        _compile(read_tokenizer(tokenizer_path))
    )


@lru_cache(maxsize=1)
def _compile(definition: str) -> AutomatonCodec:
    return AutomatonCodec(definition)


def _validate_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    if model["type"] != "BPE" or not definition["pre_tokenizer"]:
        raise ValueError("The automaton needs a BPE model and a splitter into words")
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    flags = ["single_word", "lstrip", "rstrip"]
    if definition["normalizer"]:
        flags.append("normalized")
    unsupported += [
        flag
        for flag in flags
        if any(token[flag] for token in definition["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"The automaton does not support {', '.join(unsupported)}")
