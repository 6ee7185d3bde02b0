"""Arrow and NumPy helpers for operators that run vectorized computations on batches of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text processed at a time, to bound task memory. A single longer text is never split.
SLICE_BYTES = 4 << 20


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    byte_offsets = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // slice_bytes, prepend=-1)
    ).tolist()
    return [slice(*pair) for pair in pairwise([*slice_starts, len(texts)])]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column, replacing nulls with empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _slice_by_bytes(texts, slice_bytes):
                yield func(texts[row_slice].fill_null(""))

    return arrow_udf(process_batches, return_type)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to slices of a DataFrame with a `text` column. Each slice may produce any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch["text"], SLICE_BYTES):
                yield func(batch[row_slice])

    return df.mapInArrow(process_batches, schema)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a space after each text, and the text offsets."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_bounds([len(text) + 1 for text in texts])


def all_unicode_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    hashes = hashes ^ (hashes >> 30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def reduce_sliding_windows(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce the window of `size` values starting at each position in O(log size) steps, wrapping around at the end."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values, np.roll(values, -step))
        width += step
    return values


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash of the window of `size` hashes starting at each position."""
    return reduce_sliding_windows(
        hashes, size, lambda left, right: mix_hashes(left) + right
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Text i consists of `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def starts_window(self, size: int) -> np.ndarray:
        """Return a mask of the positions where a window of `size` tokens fits within the same text."""
        return np.arange(len(self.ids)) + size <= np.repeat(
            self.bounds[1:], np.diff(self.bounds)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        encoded = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.ids]


def dictionary_encode_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode the tokens of each text, dropping empty tokens."""
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    token_counts = segment_sums(
        non_empty, sizes_to_bounds(token_lists.value_lengths().to_numpy())
    )
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        sizes_to_bounds(token_counts),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts.fill_null("")))
