"""An FM-index over sequences of word ids, with matching statistics up to a fixed depth.

The index stores neither the text nor its suffix array. It holds the Burrows-Wheeler transform as a
wavelet tree, plus the longest common prefix (LCP) array and each suffix's sequence id, both in the
smallest dtype that fits. Matching statistics follow Ohlebusch, Gog and Kügel (2010): run a
backward search, and widen to the enclosing LCP interval on a mismatch.
"""

from __future__ import annotations

import numpy as np

from monthwise.llm.arrays import sizes_to_offsets, parent_indices, ranges

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
# Queries are split into lanes of this many positions, and the search is vectorized across lanes.
_LANE = 96


class WaveletTree:
    """A sequence in wavelet matrix layout, with one rank-indexed bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            padded = np.pad(is_set, (0, 64 - len(is_set) % 64))
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            block_ranks = sizes_to_offsets(np.bitwise_count(blocks))
            self._levels.append(
                (blocks, block_ranks.astype(np.int32), len(is_set) - block_ranks[-1])
            )
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    @property
    def nbytes(self) -> int:
        return sum(
            blocks.nbytes + block_ranks.nbytes
            for blocks, block_ranks, _ in self._levels
        )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus equal symbols before its position.

        Levels sort by the least significant bit first, so tracing a position down gives this count.
        """
        for bit, (blocks, block_ranks, n_zeros) in enumerate(self._levels):
            block_indices = positions >> 6
            masked_blocks = blocks.take(block_indices) & _LOW_BITS.take(positions & 63)
            rank1 = block_ranks.take(block_indices) + np.bitwise_count(masked_blocks)
            positions = positions - rank1
            positions += (symbols >> bit & 1) * (n_zeros + rank1 - positions)
        return positions


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by the first `depth` symbols and then by position."""
    ranks, prefix_len = text, 1
    while prefix_len < depth:
        bits = max(1, int(ranks.max()).bit_length())
        next_prefix_len = min(depth, prefix_len * (63 // bits))
        keys = ranks.copy()
        for start in range(prefix_len, next_prefix_len, prefix_len):
            shifted_ranks = ranks[min(start, next_prefix_len - prefix_len) :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        ranks = np.unique(keys, return_inverse=True)[1]
        prefix_len = next_prefix_len
    return np.sort(ranks << 32 | np.arange(len(text))) & 0xFFFFFFFF


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `depth`."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(text))
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    for length in range(1, depth + 1):
        symbols = text.take(current)
        matches = np.flatnonzero((symbols == text.take(previous)) & (symbols > 0))
        rows = rows.take(matches)
        current = current.take(matches) + 1
        previous = previous.take(matches) + 1
        lcp[rows] = length
    return lcp


class FMIndex:
    """An FM-index over concatenated sequences of symbols from 0 to `alphabet_size` - 1."""

    def __init__(
        self, symbols: np.ndarray, sizes: np.ndarray, alphabet_size: int, depth: int
    ):
        # Shift symbols up by one to reserve zero as a sequence terminator that never matches.
        text = np.append(
            np.insert(symbols.astype(np.int64) + 1, np.cumsum(sizes), 0), 0
        )
        suffix_array = _build_suffix_array(text, depth)
        self._depth = depth
        self._transform = WaveletTree(
            text[suffix_array - 1].astype(np.int32), alphabet_size + 1
        )
        self._shared = _build_lcp_array(text, suffix_array, depth)
        seq_ids = parent_indices(np.append(sizes + 1, 1)).astype(
            np.min_scalar_type(len(sizes))
        )
        self._sequences = seq_ids[suffix_array]

    @property
    def nbytes(self) -> int:
        return self._transform.nbytes + self._shared.nbytes + self._sequences.nbytes

    def _enclosing(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the previous and next smaller values for each LCP entry."""
        prev_smaller = np.zeros(len(self._shared), np.int32)
        next_smaller = np.full(len(self._shared), len(self._sequences), np.int32)
        for length in range(1, self._depth):
            indices = np.flatnonzero(self._shared == length)
            smaller = np.flatnonzero(self._shared < length)
            next_idx = np.searchsorted(smaller, indices)
            prev_smaller[indices], next_smaller[indices] = (
                smaller[next_idx - 1],
                smaller[next_idx],
            )
        return prev_smaller, next_smaller

    def matching_statistics(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length and a matching sequence id for each query position.

        Lengths are capped at the index depth. Full-depth matches report the first such sequence.
        """
        lengths, seq_ids = np.zeros((2, len(symbols)), np.int32)
        offsets = sizes_to_offsets(sizes)
        lane_counts = -(-sizes // _LANE)
        start = np.repeat(offsets[:-1], lane_counts) + ranges(0, lane_counts) * _LANE
        # Begin far enough past the end of each lane for its last position to match at full depth.
        pos = (
            np.minimum(
                start + _LANE + self._depth - 1, np.repeat(offsets[1:], lane_counts)
            )
            - 1
        )
        length, low = np.zeros((2, len(pos)), np.int64)
        high = np.full(len(pos), len(self._sequences))
        prev_smaller, next_smaller = self._enclosing()

        while len(pos):
            bounds = self._transform.sorted_rank(
                symbols[pos] + 1, np.stack((low, high))
            )
            found = bounds[0] < bounds[1]
            low, high = np.where(found, bounds, (low, high))
            length += found
            done = found | (length == 0)
            emit = np.flatnonzero(done & (pos < start + _LANE))
            lengths[pos[emit]], seq_ids[pos[emit]] = (
                length[emit],
                self._sequences[low[emit]],
            )
            pos -= done

            # Truncate a match from the right if it cannot be extended or has reached full depth.
            lcp_low = self._shared[low]
            lcp_high = self._shared[high]
            enclosing_lcp = np.maximum(lcp_low, lcp_high)
            length = np.where(done, np.minimum(length, self._depth - 1), enclosing_lcp)
            low = np.where(lcp_low >= length, prev_smaller[low], low)
            high = np.where(lcp_high >= length, next_smaller[high], high)
            active = np.flatnonzero(pos >= start)
            start, pos, length, low, high = (
                arr[active] for arr in (start, pos, length, low, high)
            )
        return lengths, seq_ids
