"""Test byte-pair encoding and the token store against the tokenizers library."""

import os
import zlib
from hashlib import sha256
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from devpulse.errors import DataError
from devpulse.llm import bpe, encoders, queries
from devpulse.llm.bpe_automaton import TokenAutomaton
from devpulse.llm.elias_fano import EliasFano
from devpulse.llm.token_files import TokenShard, read_token_store, write_token_store
from tests.builders import make_df
from tests.comparing import collect_sorted_rows, run_sql
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents_df, generate_text, rows

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "It's ISN'T we'll 'tis...'s o'clock!'d",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> </w> x</w>",
    "Café ́a ΟΔΟΣ İstanbul ﬁn ǅ a≠ 1234 ½ x y\x1cz\x85w",
    "ab" * 20_000,
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(encoders.read_tokenizer())


@pytest.fixture(scope="module")
def codec() -> bpe.AutomatonCodec:
    return bpe.AutomatonCodec(encoders.read_tokenizer())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    parts = list(word)
    for pair in merges:
        for i in range(len(parts) - 1):
            if tuple(parts[i : i + 2]) == pair:
                parts[i : i + 2] = ["".join(pair)]
    return parts


@pytest.mark.parametrize("seed", range(8))
def test_automaton_accepts_exactly_the_canonical_encodings(seed):
    rng = Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 10:
        pair = rng.choice(vocabulary[:6]), rng.choice(vocabulary)
        if "".join(pair) not in vocabulary:
            merges.append(pair)
            vocabulary.append("".join(pair))
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(vocabulary)}, merges
    )
    for token_ids in product(range(len(vocabulary)), repeat=3):
        word = "".join(vocabulary[token_id] for token_id in token_ids)
        expected = [vocabulary.index(part) for part in apply_bpe_merges(word, merges)]
        assert automaton.encode(word) == expected
        assert automaton.accepts(token_ids) == (list(token_ids) == expected)


def test_automaton_rejects_out_of_order_merges_and_unknown_symbols():
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    with pytest.raises(ValueError, match="later merge"):
        TokenAutomaton(vocabulary, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="no symbol"):
        TokenAutomaton(vocabulary, [("a", "a"), ("aa", "a")]).encode("ab")


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("as'.|<>= \ń̸É1"), max_size=4))
def test_codec_matches_library_on_arbitrary_text(library, codec, texts):
    offsets, ids = codec.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [encode_text(library, text) for text in texts]


def test_cache_collisions_and_evictions_do_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(encoders, "_CACHE_SLOT_BITS", 3)
    monkeypatch.setattr(encoders, "_CACHE_IDS", 500)
    encoder = encoders.LibraryEncoder(encoders.read_tokenizer())
    for seed in 0, 1, 0, 0, 2:
        text = generate_text(Random(seed), 100)
        assert encoder.encode(pa.array([text]))[1].tolist() == encode_text(
            library, text
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_encoding_and_decoding_match_library(spark, name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode(make_documents_df(spark, TOKENIZER_EDGE_CASES), path)
    expected = [encode_text(tokenizer, text) for text in TOKENIZER_EDGE_CASES]
    assert collect_sorted_rows(encoded_df) == list(enumerate(expected))
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert collect_sorted_rows(bpe.decode(encoded_df, path)) == list(enumerate(decoded))


def test_bpe_handles_invalid_token_ids_nulls_duplicates_and_empty_input(spark, library):
    encoded_df = make_df(
        spark, [(1, None), (2, [0, None, -5, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(bpe.decode(encoded_df)) == [
        (1, ""),
        (2, library.decode([0, 1])),
    ]
    ids = encode_text(library, "a")
    duplicates_df = rows(spark, [(1, "a"), (1, "a"), (None, "a")])
    assert collect_sorted_rows(bpe.encode(duplicates_df)) == [
        (1, ids),
        (1, ids),
        (None, ids),
    ]
    assert bpe.encode(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)),
    st.integers(1, 60),
    st.data(),
)
def test_elias_fano_round_trips_any_range(base_values, n_copies, data):
    values = sorted(base_values * n_copies)
    encoded = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_offsets_use_near_optimal_space():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets) < np.log2(1000) + 2.2
    )


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_store_contains_all_documents_sorted_by_id(
    spark, library, tmp_path, end_id
):
    documents = [
        (-(2**63), "first"),
        (-1, "a"),
        (-1, "b"),
        *enumerate(TOKENIZER_EDGE_CASES),
        (2**62, "last"),
    ]
    path = str(tmp_path / "a store")
    docs_df = rows(spark, [*reversed(documents), (None, "left out")])
    manifest = write_token_store(docs_df, path, end_id).orderBy("shard").collect()
    # Simulate a failed task leaving an orphaned shard that is not in the manifest.
    Path(path, "shard-0000000-lost.tokens").write_bytes(b"cut off")

    ids = [[*encode_text(library, text), end_id] for _, text in documents]
    starts = accumulate(map(len, ids), initial=0)
    assert collect_sorted_rows(read_token_store(spark, path)) == [
        (doc_id, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for (doc_id, _), start, tokens in zip(documents, starts, ids)
    ]
    first_file = f"{path}/{manifest[0].file}"
    assert (
        np.fromfile(first_file, "<u2" if end_id == 1 else "<u4", len(ids[0])).tolist()
        == ids[0]
    )
    with TokenShard(f"{path}/{manifest[-1].file}") as shard:
        assert shard.find(2**62).tolist() == shard[len(shard) - 1].tolist() == ids[-1]
        with pytest.raises(KeyError):
            shard.find(2**61)
    with pytest.raises(DataError):
        TokenShard(f"{path}/shard-0000000-lost.tokens")


def test_empty_token_store_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "store")
    assert write_token_store(make_documents_df(spark, []), path, 1).isEmpty()
    assert read_token_store(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(make_documents_df(spark, ["a"]), path, 1)


def test_round_trip_queries_match_library(spark, library, sample_dir):
    texts = collect_sorted_rows(
        run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    )
    encoded = {doc_id: encode_text(library, text) for doc_id, text in texts}

    def compute_digests(ids: list[int]) -> list[str]:
        representations = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return [sha256(value.encode()).hexdigest() for value in representations]

    expected = [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in encoded.items()
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected
    starts = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert collect_sorted_rows(queries.token_store_round_trip(spark, sample_dir)) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
