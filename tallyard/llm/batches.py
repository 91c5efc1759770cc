"""Run vectorised code over a text column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.operators.columns import named

# Computes output columns, as arrays or lists, from a slice of non-null texts.
Kernel = Callable[[pa.StringArray], Sequence]
# Maps all slices of a partition to result batches.
Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Maximum bytes of text that a task processes at once. A larger document gets its own slice.
_SLICE_BYTES = 4 << 20
# Spark closes a batch after the row that exceeds this size, so most batches fit in one slice.
_BATCH_BYTES = 3 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Size limit of a task's fragment cache.
_MEMO_BYTES = 32 << 20
_FRAGMENTS_PER_CALL = 512


def text_or_empty(name: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def alias_passthrough_columns(
    keep: Sequence[str], result_names: Sequence[str]
) -> dict[str, str]:
    """Map each passthrough column to an internal alias.

    Columns whose names collide with ``result_names`` (ignoring case) are omitted.
    """
    reserved = {name.lower() for name in result_names}
    names = [name for name in dict.fromkeys(keep) if name.lower() not in reserved]
    return {name: f"_kept{index}" for index, name in enumerate(names)}


def select_text_input(docs: DataFrame, text: str, aliases: dict[str, str]) -> DataFrame:
    """Select the passthrough columns under their ``aliases``, plus a non-null ``text`` column."""
    columns = (named(name).alias(alias) for name, alias in aliases.items())
    return docs.select(*columns, text_or_empty(text).alias("text"))


def map_texts(
    docs: DataFrame,
    text: str,
    keep: Sequence[str],
    make_kernel: Callable[[], Kernel],
    ddl: str,
) -> DataFrame:
    """Return one row per document: the ``keep`` columns, then the kernel's ``ddl`` columns.

    ``make_kernel`` is called once per task to create the kernel. No shuffle is performed.
    """
    result_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(result_schema).types
    aliases = alias_passthrough_columns(keep, result_schema.names)
    source = select_text_input(docs, text, aliases)
    schema = StructType([*source.drop("text").schema, *result_schema])
    passthrough_cols = list(aliases.values())
    names = schema.names

    def apply_kernel(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = make_kernel()
        for batch in slices:
            results = map(pa.array, kernel(texts_of(batch)), arrow_types)
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results], names
            )

    return map_slices(source, apply_kernel, schema).toDF(*aliases, *result_schema.names)


def map_slices(source: DataFrame, task: Task, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow``, transferring and processing a few megabytes of text at a time.

    By default Spark sends up to 10,000 documents or 64 MB per batch. The JVM and the Python worker
    hold several off-heap copies of each batch, and slicing it frees none of that memory.
    Spark reads the batch size limit only at execution time, so it stays set for the session.
    A limit that is already configured is not overridden.
    """
    conf = source.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return source.mapInArrow(lambda batches: task(slice_text_batches(batches)), schema)


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a bounded number of bytes in the ``text`` column."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = offset = 0
        while start < len(end_offsets):
            stop = max(
                start + 1,
                int(np.searchsorted(end_offsets, offset + _SLICE_BYTES, "right")),
            )
            yield batch.slice(start, stop - start)
            start, offset = stop, end_offsets[stop - 1]
            # Otherwise Arrow's pool retains the slice's memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def texts_of(batch: pa.RecordBatch) -> pa.StringArray:
    """Return the ``text`` column with 32-bit offsets, even if the session sends large strings."""
    return batch["text"].cast(pa.string())


def to_utf8_bytes(texts: pa.StringArray) -> np.ndarray:
    """Convert texts to ``bytes`` objects, whose case and whitespace methods are ASCII-only."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def split_fragments(
    texts: pa.StringArray, can_split: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts between adjacent bytes ``a, b`` wherever ``can_split[a, b]``, without copying.

    Returns the fragments and their bounds: text ``i`` consists of the fragments from
    ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = can_split.ravel()[
        content[:-1].astype(np.uint16) << 8 | content[1:]
    ]
    is_boundary[starts] = True
    splits = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
    )
    return fragments, np.searchsorted(splits, starts)


class FragmentCache:
    """Memoizes an expensive function per distinct fragment. The cache is cleared when full."""

    def __init__(self, value_type: pa.DataType):
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def values(
        self, fragments: pa.StringArray, compute: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return each fragment's value, calling ``compute`` on cache misses in small batches."""
        if self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            self._keys, self._values = self._keys[:0], self._values[:0]
        num_cached = len(self._keys)
        encoded = pa.concat_arrays([self._keys, fragments]).dictionary_encode()
        # Dictionary entries are ordered by first appearance, so cached fragments keep their index.
        self._keys, values = encoded.dictionary, [self._values]
        for start in range(num_cached, len(self._keys), _FRAGMENTS_PER_CALL):
            misses = self._keys.slice(start, _FRAGMENTS_PER_CALL)
            values.append(compute(misses.to_numpy(zero_copy_only=False).tolist()))
        self._values = pa.concat_arrays(values)
        return self._values.take(encoded.indices[num_cached:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
