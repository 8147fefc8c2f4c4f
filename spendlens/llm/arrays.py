"""NumPy helpers for processing batches of texts inside Spark tasks.

A batch is stored as one flat array plus ``offsets``: text ``i`` spans the slice ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in sub-batches of about this many bytes to limit the size of temporary arrays.
SUB_BATCH_BYTES = 2**20

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive groups of the given sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from a flat array. uint64 is viewed as int64 because Spark has no unsigned types."""
    return pa.ListArray.from_arrays(
        offsets, values.view(np.int64) if values.dtype == np.uint64 else values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def iter_sub_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``SUB_BATCH_BYTES`` of text each. A longer text gets its own slice."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SUB_BATCH_BYTES)) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word and the per-text offsets. A word is a lowercased run of letters and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    data, offsets = to_utf8_buffer(pc.binary_replace_slice(normalised, 0, 0, " "))
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), append=False)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    group_idx, chunk_idx = group_indices((lengths[long_words] - 1) // 8)
    word_idx = long_words[group_idx]
    byte_offset = 8 * (chunk_idx + 1)
    tails = (
        windows[starts[word_idx] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offset, 8)]
    )
    np.add.at(
        hashes, word_idx, mix64(tails + byte_offset.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return hashes, np.searchsorted(starts, offsets)


def pad_sequences(
    values: np.ndarray, offsets: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``pad_width`` zeros before, between and after the texts. Return the padded values and start offsets."""
    shifts = pad_width * np.arange(1, len(offsets))
    padded = np.zeros(len(values) + pad_width * len(offsets), values.dtype)
    padded[np.arange(len(values)) + np.repeat(shifts, np.diff(offsets))] = values
    return padded, offsets[:-1] + shifts


def hash_ngrams(hashes: np.ndarray, ngram_offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per position, combining the elements at ``ngram_offsets`` (in ascending order) from it."""
    count = max(len(hashes) - ngram_offsets[-1], 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in ngram_offsets:
        ngram_hashes += hashes[offset : offset + count] * (
            mix64(np.array([offset + 1], np.uint64)) | 1
        )
    return mix64(ngram_hashes)
