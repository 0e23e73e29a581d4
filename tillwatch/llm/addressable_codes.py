"""Directly addressable codes (DACs): variable-length integer encoding with random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
Level 0 holds the lowest bits of every value. A continuation bitmap flags the values with more
chunks, and the number of set bits before a value (its rank) is its index in the next level. A rank
directory answers rank queries from one counter and at most 64 bytes of the bitmap.

Layout, little-endian: the number of levels, then each level's chunk width and count, as 64-bit
integers; then for each level its packed chunks and, unless it is the last, its bitmap and its
rank directory of one 32-bit counter per 512 bits.
"""

import functools
import struct
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_RANK_BITS = 512
# At each of these widths, a group of four chunks is byte-aligned and fits in a 64-bit word.
_WIDTHS = range(2, 17, 2)
_SLICE_VALUES = 1 << 16


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> bytes:
    """Encode unsigned 32-bit values, by default with the chunk widths that minimize size."""
    widths = widths or optimal_chunk_widths(values)
    if set(widths) - set(_WIDTHS) or int(values.max(initial=0)) >> sum(widths):
        raise ValueError(
            f"widths {widths} must be even, at most 16, and cover the largest value"
        )
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_bits(values, width))
        if level < len(widths):
            continuation_mask = values >= 1 << width
            bitmap = np.packbits(continuation_mask, bitorder="little")
            sections += [bitmap.tobytes(), _build_rank_directory(bitmap).tobytes()]
            values = values.compress(continuation_mask) >> width
    return b"".join([struct.pack(f"<{len(header)}Q", *header), *sections])


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize total size, including bitmaps and rank directories."""
    max_bits = int(values.max(initial=0)).bit_length()

    @functools.cache
    def minimize_cost(start_bit: int) -> tuple[float, tuple[int, ...]]:
        count = np.count_nonzero(values >= 1 << start_bit) if start_bit else len(values)
        candidates = []
        for width in _WIDTHS:
            if start_bit + width >= max_bits:
                candidates.append((count * width, (width,)))
            else:
                cost, remaining_widths = minimize_cost(start_bit + width)
                candidates.append(
                    (
                        count * (width + 1 + 32 / _RANK_BITS) + cost,
                        (width, *remaining_widths),
                    )
                )
        return min(candidates)

    return minimize_cost(0)[1]


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class AddressableCodes:
    """A read-only sequence over encoded values, fetched through ``read(offset, size)``."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        num_levels = self._integer(0, 8)
        self._levels, offset = [], 8 + 16 * num_levels
        for width, count in struct.iter_unpack("<QQ", read(8, 16 * num_levels)):
            bitmap_offset = offset + _ceil_div(count, 4) * width // 2
            ranks_offset = bitmap_offset + _ceil_div(count, 8)
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + 4 * _ceil_div(count, _RANK_BITS)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Decode the value at ``index``, reading a few bytes from each level it spans."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte_offset, bit_offset = divmod(index * level.width, 8)
            chunk = (
                self._integer(
                    level.chunks_at + byte_offset,
                    _ceil_div(bit_offset + level.width, 8),
                )
                >> bit_offset
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            if level is self._levels[-1] or not self._continues(level, index):
                break
            index = self._rank(level, index)
            shift = shift + level.width
        return value

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the index range ``[start, stop)``. Its chunks are contiguous in every level."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError((start, stop))
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        group_bytes = level.width // 2
        first_group = start // 4
        packed = self._read(
            level.chunks_at + first_group * group_bytes,
            (_ceil_div(stop, 4) - first_group) * group_bytes,
        )
        values = _unpack_bits(packed, level.width)[start % 4 :][: stop - start]
        if level is not self._levels[-1]:
            bitmap = self._read(
                level.bitmap_at + start // 8, _ceil_div(stop, 8) - start // 8
            )
            flags = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), bitorder="little"
            ).view(bool)
            continued_indices = np.flatnonzero(flags[start % 8 :][: stop - start])
            next_start = self._rank(level, start)
            high_bits = self._from_level(
                depth + 1, next_start, next_start + len(continued_indices)
            )
            values[continued_indices] |= high_bits << level.width
        return values

    def _continues(self, level: _Level, index: int) -> bool:
        return bool(self._integer(level.bitmap_at + index // 8, 1) >> index % 8 & 1)

    def _rank(self, level: _Level, index: int) -> int:
        """Count the values before ``index`` that continue in the next level."""
        block, bit_offset = divmod(index, _RANK_BITS)
        block_bits = self._integer(
            level.bitmap_at + block * _RANK_BITS // 8, _ceil_div(bit_offset, 8)
        )
        block_rank = self._integer(level.ranks_at + 4 * block, 4)
        return block_rank + (block_bits & ((1 << bit_offset) - 1)).bit_count()

    def _integer(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the lowest ``width`` bits of each value into a contiguous buffer."""
    packed = []
    for start in range(0, len(values), _SLICE_VALUES):
        chunks = values[start : start + _SLICE_VALUES] & ((1 << width) - 1)
        chunks = np.pad(chunks, (0, -len(chunks) % 4)).astype("<u8")
        words = functools.reduce(
            np.bitwise_or, (chunks[n::4] << n * width for n in range(4))
        )
        packed.append(words.view(np.uint8).reshape(-1, 8)[:, : width // 2].tobytes())
    return b"".join(packed)


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    group_bytes = width // 2
    words = np.ndarray(
        len(packed) // group_bytes, "<u8", packed + bytes(8), strides=group_bytes
    ).copy()
    chunks = np.empty((len(words), 4), np.uint32)
    for n in range(4):
        chunks[:, n] = words >> n * width & ((1 << width) - 1)
    return chunks.ravel()


def _build_rank_directory(bitmap: np.ndarray) -> np.ndarray:
    words = np.pad(bitmap, (0, -len(bitmap) % (_RANK_BITS // 8))).view(np.uint64)
    popcounts = np.bitwise_count(words).reshape(-1, _RANK_BITS // 64).sum(axis=1)
    return (popcounts.cumsum() - popcounts).astype("<u4")
