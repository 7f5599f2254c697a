"""Directly addressable codes (DACs): compressed integer arrays with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Level 0 holds the lowest bits of every value, level 1 the next bits of those that need more, and so on.
A value's position in the next level is its rank: the number of continuation bits set before it.

An array is serialised as little-endian 64-bit words, least significant bit first:

* the magic number ``DACS0001``, the number of levels, and each level's chunk width and chunk count;
* the chunks of each level, padded to a multiple of 64 chunks;
* after the chunks of each level but the last, its continuation bitmap, padded to a multiple of
  512 bits, and its rank directory: the number of set bits before each 512-bit block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

_WORD = np.dtype("<u8")
_MAGIC = int.from_bytes(b"DACS0001", "little")
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ``values`` using the chunk widths that minimise the output size."""
    values = values.astype(np.uint32, copy=False)
    widths = optimal_widths(values)
    header, body = [_MAGIC, len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        body.append(_pack_bits(values & np.uint32((1 << width) - 1), width))
        if level < len(widths):
            values = values >> np.uint32(width)
            continuation_mask = values != 0
            bitmap = np.packbits(
                _pad_to_multiple(continuation_mask, _BLOCK_BITS), bitorder="little"
            ).view(_WORD)
            ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_BLOCK_WORDS]
            body += [bitmap, ranks.astype(_WORD)]
            values = values.compress(continuation_mask)
    return np.concatenate([np.array(header, _WORD), *body]).tobytes()


def optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size, including bitmaps and rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_bit: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best_by_bit[low] = min(
            (
                num_chunks * (high - low + (high < max_bits) * (1 + 1 / _BLOCK_WORDS))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_bit.items()
        )
    return best_by_bit[0][1]


class _Level(NamedTuple):
    width: int
    length: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(positions * self.width, 64)
        next_word = self.chunks[word_idx + (shift + self.width > 64)]
        return (self.chunks[word_idx] >> shift | next_word << (63 - shift) << 1) & (
            (1 << self.width) - 1
        )

    def continues(self, positions: np.ndarray) -> np.ndarray:
        return (self.bitmap[positions // 64] >> positions % 64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions // 64
        block_idx = positions // _BLOCK_BITS
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block_idx])
        full_word_bits = (
            popcounts * (np.arange(_BLOCK_WORDS) < (word_idx % _BLOCK_WORDS)[:, None])
        ).sum(axis=1)
        partial_word_bits = np.bitwise_count(
            self.bitmap[word_idx] & ((np.uint64(1) << positions % 64) - 1)
        )
        return self.ranks[block_idx] + full_word_bits + partial_word_bits


class DacArray:
    """A view over a DAC-encoded buffer. For a memory-mapped file, only the accessed pages are read."""

    def __init__(self, buffer):
        words = np.frombuffer(buffer, _WORD)
        if len(words) < 2 or words[0] != _MAGIC:
            raise ValueError("These bytes are not directly addressable codes.")
        offset = 2 + 2 * int(words[1])
        level_shapes = words[2:offset].reshape(-1, 2).tolist()
        self._levels = []
        for level, (width, length) in enumerate(level_shapes, start=1):
            num_blocks = -(-length // _BLOCK_BITS) if level < len(level_shapes) else 0
            section_ends = np.cumsum(
                [-(-length // 64) * width, num_blocks * _BLOCK_WORDS, num_blocks]
            )
            self._levels.append(
                _Level(width, length, *np.split(words[offset:], section_ends)[:3])
            )
            offset += int(section_ends[-1])
        if offset != len(words):
            raise ValueError(
                f"Expected {offset} words of directly addressable codes, but found {len(words)}."
            )

    def __len__(self) -> int:
        return self._levels[0].length

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each costs one chunk read and one rank query per level it spans."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must lie in 0..{len(self) - 1}.")
        values = np.zeros(len(positions), np.uint64)
        output_idx = np.arange(len(positions))
        chunk_idx = positions.astype(np.uint64)
        shift = 0
        for level in self._levels:
            values[output_idx] |= level.chunks_at(chunk_idx) << shift
            if len(level.bitmap):
                has_next = level.continues(chunk_idx)
                output_idx = output_idx[has_next]
                chunk_idx = level.rank(chunk_idx[has_next])
                shift = shift + level.width
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values in order, without rank queries."""
        high_bits = None
        for level in reversed(self._levels):
            values = _unpack_bits(level.chunks, level.width)[: level.length]
            if high_bits is not None:
                continuation_mask = np.unpackbits(
                    level.bitmap.view(np.uint8), bitorder="little"
                ).view(bool)
                values[np.flatnonzero(continuation_mask)] |= high_bits << np.uint32(
                    level.width
                )
            high_bits = values
        return high_bits


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 64 chunks into ``width`` words. Groups share a layout, so packing is vectorised."""
    lanes = _pad_to_multiple(chunks, 64).reshape(-1, 64).T.copy()
    words = np.zeros((width, lanes.shape[1]), _WORD)
    for lane, values in enumerate(lanes):
        word_idx, shift = divmod(lane * width, 64)
        words[word_idx] |= values << np.uint64(shift)
        if shift + width > 64:
            words[word_idx + 1] |= values >> np.uint64(64 - shift)
    return words.T.ravel()


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = packed.reshape(-1, width).T.copy()
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for lane in range(64):
        word_idx, shift = divmod(lane * width, 64)
        values = words[word_idx] >> shift
        if shift + width > 64:
            values |= words[word_idx + 1] << (64 - shift)
        lanes[lane] = values & ((1 << width) - 1)
    return lanes.T.ravel()
