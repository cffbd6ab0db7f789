"""Vectorized word tokenization and hashing of UTF-8 texts, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from monthwise.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    ranges,
    list_sizes,
)


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Lookup tables of word bytes: anything but ASCII whitespace, or digits, a-z and non-ASCII bytes.
NON_WHITESPACE = _byte_class(rb"[^\x20\x09-\x0D]")
LOWER_ALPHANUMERIC = _byte_class(rb"[0-9a-z\x80-\xFF]")

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 32


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `origins[t]` and has `counts[t]`
    words, starting at word index `offsets[t]`.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        alphabet: bytes = NON_WHITESPACE,
        lower: bool = False,
    ):
        # Pad so that an 8-byte load from anywhere in a word stays in bounds.
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        self._inside = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.origins = sizes_to_offsets(list_sizes(texts) + 1) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        hashes = mix64(prefixes + sizes.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
            remaining = sizes[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for i in pending.tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning collision-free indices and the dictionary."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        encoded = byte_strings(
            word_bytes, sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        offsets = self.offsets.tolist()
        return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def byte_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word, ignoring text boundaries."""
    rolling_hashes = hashes.copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[: max(len(hashes) - shift, 0)] += hashes[shift:]
    return mix64(rolling_hashes)
