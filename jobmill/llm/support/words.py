"""Vectorized word tokenization that avoids creating a Python object per word.

A word is a lowercased run of letters and digits. Chinese and Japanese are written without spaces, so each of their
characters counts as one word.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Code point range covering kana and the CJK unified ideographs.
_UNSPACED_FIRST = "\u3040"
_UNSPACED_LAST = "\u9fff"
WORD_PATTERN = re.compile(rf"[^\W_{_UNSPACED_FIRST}-{_UNSPACED_LAST}]+|[^\W_]")

_IS_ASCII_WORD_BYTE = bytes(bytes([value]).isalnum() for value in range(256))


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of `data`. The words of text i are at indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts into the lowercase words that `WORD_PATTERN` would match."""
        lowered = pc.utf8_lower(texts).cast(pa.large_binary())
        offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset :][
            : len(lowered) + 1
        ]
        raw = lowered.buffers()[2].to_pybytes()[: offsets[-1]] + bytes(8)
        data = np.frombuffer(raw, np.uint8)
        word_mask = np.frombuffer(raw.translate(_IS_ASCII_WORD_BYTE), bool).copy()
        breaks = _mark_non_ascii_characters(data, word_mask)

        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
        continues_word[offsets] = continues_word[breaks] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (8 * np.maximum(starts + 8 - ends, 0)).astype(
                np.uint64
            )

        hashes = _splitmix64(read_chunks(self.starts, self.ends))
        extra_chunk_counts = (self.ends - self.starts - 1) // 8
        long_word_idx = np.flatnonzero(extra_chunk_counts)
        chunk_offsets = (
            np.cumsum(extra_chunk_counts[long_word_idx])
            - extra_chunk_counts[long_word_idx]
        )
        word_idx = np.repeat(long_word_idx, extra_chunk_counts[long_word_idx])
        chunk_idx = np.arange(1, len(word_idx) + 1) - np.repeat(
            chunk_offsets, extra_chunk_counts[long_word_idx]
        )
        chunks = read_chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        ) + _splitmix64(chunk_idx.astype(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(_splitmix64(chunks), chunk_offsets)
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def _mark_non_ascii_characters(data: np.ndarray, word_mask: np.ndarray) -> np.ndarray:
    """Mark non-ASCII alphanumeric bytes in `word_mask` in place, and return the byte boundaries of CJK characters."""
    char_starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    encoded = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))[char_starts] & (
        (1 << 8 * widths) - 1
    )
    distinct, inverse = np.unique(encoded, return_inverse=True)
    characters = [
        value.to_bytes(4, "little").decode(errors="replace")[0]
        for value in distinct.tolist()
    ]
    is_alnum = np.array([character.isalnum() for character in characters], bool)[
        inverse
    ]
    is_cjk = np.array(
        [_UNSPACED_FIRST <= character <= _UNSPACED_LAST for character in characters],
        bool,
    )[inverse]
    for byte_offset in range(4):
        word_mask[char_starts[is_alnum & (widths > byte_offset)] + byte_offset] = True
    return np.concatenate([char_starts[is_cjk], (char_starts + widths)[is_cjk]])


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
