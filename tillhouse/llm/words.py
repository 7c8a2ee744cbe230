"""Hash the words and shingles of an Arrow batch of texts into 64-bit NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 20
# The odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
NOT_ASCII_PUNCTUATION = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def chained(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next value in its sequence."""
    return (hashes ^ (hashes >> 29)) * _GOLDEN + following


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, about 1 MB each, to keep a task's working arrays small."""
    _, offsets = get_bytes_and_offsets(texts)
    splits = [
        *np.unique(offsets[:-1] // _SLICE_BYTES, return_index=True)[1],
        len(texts),
    ]
    for start, end in zip(splits, splits[1:]):
        yield texts[start:end]


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and each text's offsets into that array."""
    data, offsets = get_bytes_and_offsets(texts)
    # Insert a space before each text and pad the end so that 8-byte reads stay in bounds.
    padded = np.insert(
        _ASCII_LOWER.take(data), np.append(offsets, [offsets[-1]] * 7), ord(" ")
    )
    word_mask = is_word_byte.take(padded)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    block_counts = (lengths + 7) // 8
    block_offsets = concat_ranges(block_counts) * 8
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).astype(np.uint64)
    blocks = uint64_view[np.repeat(starts, block_counts) + block_offsets] << excess_bits
    block_hashes = mix64(mix64(blocks) + remaining_bytes.astype(np.uint64))
    hashes = np.diff(
        np.cumsum(block_hashes)[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words has one shingle,
    and a text with no words has none.
    """
    for text_slice in iter_slices(texts):
        word_hashes, offsets = hash_words(text_slice, NOT_WHITE_SPACE)
        # Zero-pad each text so that short texts still form a full shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
        shingles = padded
        for shift in range(1, width):
            shingles = chained(shingles[:-1], padded[shift:])
        shingles = shingles.view(np.int64)
        for row, (start, count) in enumerate(
            zip(offsets.tolist(), np.diff(offsets).tolist())
        ):
            padded_start = start + row * width
            hashes = np.sort(
                shingles[
                    padded_start : padded_start + max(count - width + 1, min(count, 1))
                ]
            )
            yield np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
