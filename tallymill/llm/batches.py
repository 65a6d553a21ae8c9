"""Executor-side text helpers: Arrow batching by byte size, and nested lists stored as flat arrays with offsets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are tens of times larger than their input text, so the batch size bounds worker memory.
BATCH_BYTES = 2 * 1024 * 1024

BatchFunction = Callable[[pa.Array], dict[str, np.ndarray | pa.Array]]


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def apply_text_udf(make_batch_fn: Callable[[], BatchFunction], fields: str) -> Column:
    """Compute a struct of `fields` from `text`. Each task calls `make_batch_fn` once and applies its result per batch.

    Only the text is serialized to Python; all other columns stay in the JVM.
    """

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in arrays:
            for batch in split_texts_by_bytes(texts):
                result = batch_fn(batch)
                yield pa.StructArray.from_arrays(list(result.values()), list(result))

    # Mark the UDF nondeterministic so that a filter on one field is not pushed down, which would evaluate it twice.
    return arrow_udf(process_batches, f"struct<{fields}>").asNondeterministic()(
        sanitized_text()
    )


def split_texts_by_bytes(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split texts into consecutive batches of about `limit` bytes. A batch exceeds that by at most its last text."""
    return (texts[batch_slice] for batch_slice in _slices_by_bytes(texts, limit))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of one column, as in `split_texts_by_bytes`."""
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in _slices_by_bytes(batch[column], BATCH_BYTES)
    )


def _slices_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    batch_ids = lengths_to_offsets(byte_lengths(texts) + 1)[:-1] // limit
    offsets = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, offsets, offsets[1:])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an array of non-null strings, and their offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64,
        count=len(binary_array) + 1,
        offset=8 * binary_array.offset,
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per segment of a flat array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a flat array, returning 0 for empty segments."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums
