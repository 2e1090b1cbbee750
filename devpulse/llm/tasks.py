"""Helpers for running NumPy code in Spark tasks on batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline, octet_length

from devpulse.llm import arrays
from devpulse.session import using_settings
from devpulse.sources import storage
from devpulse.sources.workspace import MaterializedResult, Workspace

SPANS_TYPE = "array<struct<start: int, stop: int>>"

# Bytes of text per slice. The intermediate arrays use about 20 times as much memory.
_SLICE_BYTES = 2 << 20
_ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size and ship this package to the executors.

    Several copies of each batch are held outside the executor heap. Plans are evaluated lazily, so
    the limit must stay set on the session. A limit already set by the user is preserved.
    """
    if spark.conf.get(_ARROW_BATCH_LIMIT, None) is None:
        spark.conf.set(_ARROW_BATCH_LIMIT, str(_SLICE_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files("devpulse"), "devpulse"):
            zip_file.writestr(name, source)
    workspace = Workspace(spark, "code")
    workspace.remove_at_exit()
    file_system, path = storage.resolve_hadoop_path(
        spark, workspace / f"{workspace.name}.zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())
    _prepared_contexts.add(spark.sparkContext)


def checkpoint_step(
    df: DataFrame, counting: Column | None = None
) -> MaterializedResult:
    """Materialize a DataFrame in the shared workspace and clean up its shuffle files immediately."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with using_settings(df.sparkSession, cleanup_conf):
        return MaterializedResult(df, counting)


def total_bytes(df: DataFrame, column: str = "text") -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to limit the size of the text or list column `sized_by`."""
    _release_memory()
    for batch in batches:
        for row_slice in arrays.batch_slices(
            _value_sizes(batch[sized_by]), _SLICE_BYTES
        ):
            yield batch[row_slice]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` to each slice of rows. Each call may return any number of rows."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, slice_batches(batches, sized_by)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is text. Columns not passed in stay in the JVM."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        _release_memory()
        slices = arrays.batch_slices(_value_sizes(columns[0]), _SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    prepare_session(spark)
    return arrow_udf(apply_in_slices, return_type)


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    Using a generator expression stops Spark from re-evaluating the struct when filtering on a field.
    """
    fields = inline(array(struct_column))
    field_names = {name.lower() for name in df.select(fields).columns}
    replaced_columns = [df[name] for name in df.columns if name.lower() in field_names]
    return df.select("*", fields).drop(*replaced_columns)


def build_list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list column whose row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_sizes(column: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


def build_span_column(
    offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Build a column of type `SPANS_TYPE`."""
    bounds = [starts.astype(np.int32), stops.astype(np.int32)]
    return build_list_column(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "stop"])
    )


def flatten_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every span in a `SPANS_TYPE` column."""
    spans = column.flatten()
    starts, stops = (
        spans.field(name).to_numpy().astype(np.int64) for name in ("start", "stop")
    )
    return arrays.segment_ids(list_sizes(column)), starts, stops


def to_absolute_spans(column: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like `flatten_spans`, but shift each span by its row's offset and clip it to that row."""
    row, *bounds = flatten_spans(column)
    return row, *(
        np.minimum(offsets[row] + bound, offsets[row + 1]) for bound in bounds
    )


def compute_span_coverage(
    offsets: np.ndarray, row: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Compute span coverage over concatenated rows delimited by `offsets`.

    Returns each row's merged spans, each row's covered item count, and a mask over all items.
    """
    stops = np.minimum(stops, np.diff(offsets)[row])
    row, starts, stops = arrays.union_by_segment(
        *(v[starts < stops] for v in (row, starts, stops))
    )
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    return (
        build_span_column(span_offsets, starts, stops),
        np.diff(arrays.sizes_to_offsets(stops - starts)[span_offsets]),
        arrays.coverage_mask(offsets[row] + starts, offsets[row] + stops, offsets[-1]),
    )


def _release_memory() -> None:
    """Release unused memory, which allocators otherwise retain when Spark reuses Python workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _value_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * list_sizes(column)
    return pc.binary_length(column).fill_null(0).to_numpy()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
