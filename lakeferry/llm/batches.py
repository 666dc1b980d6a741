"""NumPy and Arrow helpers for tasks that process text in batches of about 1 MB."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of chunks whose weight, excluding the last item, is below ``limit``."""
    cumulative_weights = weights.cumsum()
    split_points = (
        np.searchsorted(cumulative_weights, np.arange(limit, weights.sum(), limit)) + 1
    )
    return pairwise(sorted({0, *split_points.tolist(), len(weights)}))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes of a non-null column, without splitting values."""
    for batch in batches:
        for start, stop in chunk_by_weight(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def slide(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the final halves may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += right
    return mixed


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` symbols."""
    return slide(symbols.astype(np.uint64), width, _combine_hashes)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def fold(
    texts: pa.Array, is_word_char: Callable[[str], bool] = str.isalnum
) -> tuple[np.ndarray, ...]:
    """Normalize texts by lowercasing words and collapsing each run of separators to one space.

    Returns the concatenated code points, their original positions, and the offsets of each text.
    """
    code_points = decode_code_points(to_byte_buffer(texts)[0])
    offsets = np.append(0, pc.utf8_length(texts).to_numpy().cumsum())
    lookup = np.zeros(code_points.max(initial=127) + 1, np.uint32)
    alphabet = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup[alphabet] = [
        ord(c.lower()[0] if is_word_char(c) else " ") for c in map(chr, alphabet)
    ]
    normalized = lookup.take(code_points)
    keep_mask = normalized != ord(" ")
    keep_mask[1:] |= normalized[:-1] != ord(" ")
    keep_mask[offsets[offsets < len(code_points)]] = True
    source_positions = np.flatnonzero(keep_mask)
    return (
        normalized[source_positions],
        source_positions,
        np.searchsorted(source_positions, offsets),
    )


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each UTF-8 byte, classifying each distinct character once."""
    ascii_classes = bytes(
        classify_char(chr(code_point)) for code_point in range(128)
    ).ljust(256)
    classes = np.frombuffer(bytearray(data.data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = decode_code_points(data[non_ascii])
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[distinct] = [classify_char(chr(code_point)) for code_point in distinct]
    classes[non_ascii] = lookup[code_points].repeat(
        2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 bytes into a string array at the given offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map sorted buffer positions to the indices of the rows that contain them."""
    return np.arange(len(offsets) - 1).repeat(
        np.diff(np.searchsorted(positions, offsets))
    )


def tokenize_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and lowercase text of each alphanumeric token."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = classify_bytes(data, str.isalnum).view(bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    return positions_to_rows(boundaries[:-1][is_word], offsets), split_at_offsets(
        data, boundaries
    ).filter(is_word)


@dataclass(frozen=True)
class Frequencies:
    """A sparse term-frequency matrix, sorted by row.

    ``terms[term[i]]`` occurs ``count[i]`` times in ``row[i]``.
    """

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, row_indices: np.ndarray, tokens: pa.DictionaryArray) -> "Frequencies":
        """Count term frequencies from tokens and their row indices."""
        keys = np.sort(row_indices << 32 | tokens.indices.to_numpy())
        starts, counts = find_runs(keys)
        return cls(
            tokens.dictionary, keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, counts
        )
