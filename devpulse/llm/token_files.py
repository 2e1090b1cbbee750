"""Token ids in flat binary files, with Elias-Fano encoded document boundaries.

A store is a directory of shards plus a `manifest` table. Each shard contains, in order:

- the concatenated token ids of its documents, as 2- or 4-byte little-endian unsigned integers,
  starting at byte 0 so that a trainer can memory-map them;
- the document start offsets and the total token count, as an Elias-Fano sequence;
- each doc_id relative to the first, as a second Elias-Fano sequence;
- a footer with the sizes of those sections.

Each task attempt writes to a unique file name, and Spark commits the manifest. Shards from failed
or lost tasks never appear in the manifest, so they are never read.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from devpulse.errors import DataError
from devpulse.llm import arrays, tasks
from devpulse.llm.corpus import select_texts_with_id
from devpulse.llm.elias_fano import EliasFano
from devpulse.llm.encoders import LibraryEncoder, read_tokenizer
from devpulse.sources import storage

_MAGIC = b"DPTOKEN1"
# First doc_id, byte sizes of the two sequences, token id width in bytes, and magic bytes.
_FOOTER = struct.Struct("<qIII8s")
_MANIFEST_SCHEMA = "shard int, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_DOCUMENTS_PER_READ = 4096
_IDS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    shard_text_bytes: int = 64 << 20,
) -> DataFrame:
    """Encode whole texts with the tokenizers library and write them in ascending doc_id order.

    `path` must not exist and must be accessible to both Hadoop and Arrow. Each document ends with
    `eos_token_id`, and each shard covers about `shard_text_bytes` of text. Returns the manifest,
    whose `start` column is the total number of tokens in all preceding shards.

    Null or empty texts are stored as just the EOS token. Rows that share a doc_id are all stored,
    ordered by text. Rows with a null doc_id are dropped. Empty input produces a store with no
    shards.
    """
    spark = docs.sparkSession
    if not 0 <= eos_token_id < 1 << 32:
        raise ValueError(
            f"The end id must be an unsigned 32-bit integer, got {eos_token_id}"
        )
    if storage.exists(spark, path):
        raise FileExistsError(f"{path} is already there")
    store_uri = storage.qualify_path(spark, path)
    tokenizer_definition = read_tokenizer(tokenizer_path)
    max_token_id = max(
        eos_token_id,
        *LibraryEncoder(tokenizer_definition).tokenizer.get_vocab().values(),
    )
    token_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_definition))

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets, token_ids = encoder.value.encode(batch["text"])
        ids_with_eos = np.insert(
            token_ids.astype(token_dtype), offsets[1:], eos_token_id
        )
        return np.array(batch["doc_id"], copy=True), np.diff(offsets) + 1, ids_with_eos

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(encode_batch, tasks.slice_batches(batches, "text"))
        if first_batch := next(encoded_batches, None):
            yield _write_shard(
                store_uri, chain([first_batch], encoded_batches), token_dtype.itemsize
            )

    texts = select_texts_with_id(docs)
    n_shards = max(
        -(-tasks.total_bytes(texts) // shard_text_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    tasks.prepare_session(spark)
    shards = tasks.checkpoint_step(
        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.rows.withColumn("start", start).write.parquet(f"{path}/manifest")
    shards.discard()
    return spark.read.parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of 4-byte little-endian token ids, regardless of the shard's id width.
    """
    store_uri = storage.qualify_path(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{store_uri}/{entry['file']}") as shard:
                yield from shard.batches(entry["start"])

    manifest = spark.read.parquet(f"{path}/manifest").select("file", "start")
    tasks.prepare_session(spark)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


class TokenShard:
    """Random-access reader for a shard at a URI or absolute path. Only its index is kept in memory."""

    def __init__(self, location: str) -> None:
        file_system, path = _resolve_filesystem(location)
        self._file = file_system.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER.size
        footer = self._file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            self._file.close()
            raise DataError(f"{location} is not a whole token shard")
        self._first_doc_id, offsets_size, doc_ids_size, self._width, _ = _FOOTER.unpack(
            footer
        )
        index = self._file.read_at(
            offsets_size + doc_ids_size, footer_offset - offsets_size - doc_ids_size
        )
        self.offsets = EliasFano.from_bytes(index[:offsets_size])
        self._doc_ids = EliasFano.from_bytes(index[offsets_size:])

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._doc_ids)

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at this zero-based index in the shard."""
        return self._read_ids(*self.offsets.select(number, number + 2).tolist())

    def find(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this doc_id."""
        relative_id = doc_id - self._first_doc_id
        doc_index = bisect_left(self._doc_ids, relative_id)
        if doc_index == len(self) or self._doc_ids[doc_index] != relative_id:
            raise KeyError(doc_id)
        return self[doc_index]

    def batches(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in the `read_token_store` schema, with offsets shifted by `start`."""
        for doc_start in range(0, len(self), _DOCUMENTS_PER_READ):
            doc_stop = min(doc_start + _DOCUMENTS_PER_READ, len(self))
            offsets = self.offsets.select(doc_start, doc_stop + 1).view(np.int64)
            doc_ids = (
                self._doc_ids.select(doc_start, doc_stop).view(np.int64)
                + self._first_doc_id
            )
            for doc_slice in arrays.batch_slices(np.diff(offsets), _IDS_PER_READ):
                token_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = self._read_ids(token_offsets[0], token_offsets[-1]).astype(
                    "<u4"
                )
                byte_offsets = (4 * (token_offsets - token_offsets[0])).astype(np.int32)
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": start + token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(token_offsets) - 1, buffers
                        ),
                    }
                )

    def _read_ids(self, start: int, stop: int) -> np.ndarray:
        data = self._file.read_at((stop - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}")


def _write_shard(
    store_uri: str,
    encoded_batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    bytes_per_token: int,
) -> pa.RecordBatch:
    """Stream (doc_ids, sizes, token_ids) batches into a new shard and return its manifest row."""
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:07d}-{uuid4().hex}.tokens"
    file_system, path = _resolve_filesystem(store_uri)
    file_system.create_dir(path)
    index_entries = []
    with file_system.open_output_stream(f"{path}/{file_name}") as stream:
        for doc_ids, sizes, token_ids in encoded_batches:
            stream.write(token_ids)
            index_entries.append((doc_ids, sizes))
        doc_ids, sizes = map(np.concatenate, zip(*index_entries))
        encoded_offsets = EliasFano.of(arrays.sizes_to_offsets(sizes)).to_bytes()
        encoded_doc_ids = EliasFano.of(
            (doc_ids - doc_ids[0]).view(np.uint64)
        ).to_bytes()
        footer = _FOOTER.pack(
            doc_ids[0],
            len(encoded_offsets),
            len(encoded_doc_ids),
            bytes_per_token,
            _MAGIC,
        )
        stream.write(encoded_offsets + encoded_doc_ids + footer)
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [file_name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_docs": [len(sizes)],
            "n_tokens": [sizes.sum()],
        }
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path, adding the percent-encoding that Hadoop URIs omit."""
    is_plain_path = location.startswith("/")
    return FileSystem.from_uri(
        location if is_plain_path else quote(location, safe="/:@")
    )
