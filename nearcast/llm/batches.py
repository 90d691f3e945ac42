"""Vectorized Arrow and NumPy helpers for processing batches of text within a Spark task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Intermediate arrays are tens of times larger than the input text, so the slice size bounds task memory.
SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.bounds, self.bounds[1:])
        ]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_ragged_array(list_array: pa.ListArray) -> Ragged:
    """Convert an Arrow list array to a ragged array. The input must not contain nulls."""
    return Ragged(
        list_array.flatten().to_numpy(),
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `SLICE_BYTES`, unless the session already sets a byte limit.

    Spark's default of 10,000 rows means tens of megabytes of text, with several copies held off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(SLICE_BYTES))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about `target_bytes` each, without splitting any text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.unique(byte_offsets // target_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    release_memory()


def release_memory() -> None:
    """Release unused Arrow pool memory. Python workers outlive their tasks and would hold it while idle."""
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split on ASCII whitespace. Return each text's words as vocabulary indices, along with the vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(tokens.value_lengths().to_numpy()),
    )
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return (
        word_ids if empty_id < 0 else word_ids.where(word_ids.values != empty_id)
    ), encoded.dictionary


def to_code_points(texts: pa.Array) -> Ragged:
    utf32_bytes = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return splitmix64(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
        )
        + np.uint64(seed)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
