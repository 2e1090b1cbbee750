"""Tokenize a text column into token ids, encoding each distinct word only once."""

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from devpulse.llm import arrays
from devpulse.llm.texts import Texts, Words

WORD_BPE = "word_bpe_49k.json"

# Normalizer and pre-tokenizer steps of word-level tokenizers, as serialized in their JSON files.
# They drop whitespace and end words at punctuation, so splitting there does not change the tokens.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_CACHE_SLOT_BITS = 21
_CACHE_IDS = 1 << 23


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as text. Defaults to the word-level tokenizer in $TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], WORD_BPE)).read_text(
        encoding="utf-8"
    )


class LibraryEncoder:
    """Encoder backed by the tokenizers library, without special tokens, truncation or padding.

    Broadcast the encoder so that each Python worker reuses its cache across tasks.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._word_ends = _word_ends(json.loads(definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded because Spark gives each task one core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_strings(self, strings: list[str]) -> list[list[int]]:
        """Return the token ids for each string."""
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row offsets and the flattened token ids. Nulls are treated as empty strings."""
        texts = Texts.of(column)
        if self._word_ends is None:
            sizes, ids = self._encode_spans(
                texts, texts.offsets[:-1], texts.offsets[1:]
            )
            return arrays.sizes_to_offsets(sizes), ids
        words = self._split(texts)
        keys = words.hashes()
        starts, sizes, miss_idx = self._cache.look_up(keys)
        new_keys, first_idx, inverse = np.unique(
            keys[miss_idx], return_index=True, return_inverse=True
        )
        new_idx = miss_idx[first_idx]
        new_sizes, new_ids = self._encode_spans(
            texts, words.starts[new_idx], words.stops[new_idx]
        )
        new_starts = self._cache.add(new_keys, new_sizes, new_ids)
        starts[miss_idx], sizes[miss_idx] = new_starts[inverse], new_sizes[inverse]
        ids = self._cache.ids[arrays.concat_ranges(starts, sizes)]
        return arrays.sizes_to_offsets(sizes)[words.offsets], ids

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    def _split(self, texts: Texts) -> Words:
        is_letter = (texts.data | 0x20) - np.uint8(ord("a")) < 26
        is_other = ~is_letter & (texts.data != 0x20)
        after_letter = np.flatnonzero(is_letter[:-1] & is_other[1:]) + 1
        return texts.words(cuts=after_letter[self._word_ends[texts.data[after_letter]]])

    def _encode_spans(
        self, texts: Texts, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        strings = [
            span.decode(errors="replace") for span in texts.cut_out(starts, stops)
        ]
        encoded = self.encode_strings(strings)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return sizes, np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())


class _WordCache:
    """Token id cache keyed by 64-bit word hash. Uses about 70 MB and is cleared when full."""

    def __init__(self) -> None:
        self._slots = np.zeros(
            1 << _CACHE_SLOT_BITS,
            [("key", np.uint64), ("start", np.int32), ("size", np.int32)],
        )
        self._used = 0
        self.ids = np.empty(_CACHE_IDS + _CACHE_IDS // 4, np.int32)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start offsets and token counts (valid for hits only), and indices of misses."""
        if self._used > _CACHE_IDS:
            self._slots[:], self._used = 0, 0
        entries = self._slots.take(self._slot(keys))
        starts = entries["start"].astype(np.int64)
        sizes = entries["size"].astype(np.int64)
        return starts, sizes, np.flatnonzero(entries["key"] != keys)

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Cache words, evicting colliding entries, and return the start offsets of their ids."""
        starts = self._used + arrays.sizes_to_offsets(sizes)[:-1]
        end = self._used + len(ids)
        if end > len(self.ids):
            self.ids = np.pad(self.ids, (0, end + _CACHE_IDS // 8 - len(self.ids)))
        self.ids[self._used : end], self._used = ids, end
        self._slots[self._slot(keys)] = np.rec.fromarrays(
            [keys, starts, sizes], self._slots.dtype
        )
        return starts

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys >> 64 - _CACHE_SLOT_BITS).view(np.int64)


def _word_ends(definition: dict) -> np.ndarray | None:
    """Return a mask of bytes that end an alphabetic word, or None if splitting is unsafe."""
    steps = [
        *(definition["normalizer"] or {}).get("normalizers", []),
        *(definition["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    added_tokens = definition["added_tokens"]
    reserved_chars = {char for token in added_tokens for char in token["content"]}
    is_context_sensitive = any(
        token["single_word"] or token["normalized"] for token in added_tokens
    )
    if (
        steps != _WORD_LEVEL_STEPS
        or is_context_sensitive
        or reserved_chars & set(string.whitespace)
    ):
        return None
    return np.isin(
        np.arange(256), [ord(char) for char in set(string.punctuation) - reserved_chars]
    )
