"""Vectorised byte work for Arrow batches: word hashes and rolling hashes.

Everything here takes the UTF-8 bytes of whole texts.  Work is cut into pieces
of a few megabytes, so memory follows the piece size and not the text length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; temporary arrays take about forty times as much.
PIECE_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` positions at least."""
    size = max(PIECE_BYTES + 1, 1 << int(n).bit_length())
    if size not in _powers:
        tables = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers.clear()
        _powers[size] = tuple(tables)
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Rolling:
    """Hashes of any byte range of one text, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        self.n = len(data)
        powers, self.inverse = _power_table(self.n + 1)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: self.n], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` up to ``end``; equal bytes hash alike wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def windows(self, width: int, first: int, last: int) -> np.ndarray:
        """Hash of every window of ``width`` bytes that begins from ``first`` up to ``last``.

        The high bits are as good as random, which is all that picking a smallest one needs.
        """
        found = self.sums[first + width : last + width] - self.sums[first:last]
        found *= self.inverse[first:last]
        return found


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches, column: str = "text", size: int = PIECE_BYTES):
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text; a longer text stands alone.

    Workers live on between tasks, so Arrow's spare memory goes back after every batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + size, "right"))
            end = max(end, begin + 1)
            yield batch.slice(begin, end - begin)
            begin = end
        del batch
        pa.default_memory_pool().release_unused()


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts, with A-Z in lower case.

    A word is a run of bytes other than the space and the control characters 9 to
    13; it never crosses a text's end.  Returns the hashes, the position of each
    word's first byte, and how many words each text has.
    """
    hashes, starts = [], []
    begin, total = 0, len(data)
    edges = np.zeros(total + 1, bool)
    edges[offsets] = True
    while begin < total:
        end = min(begin + PIECE_BYTES, total)
        while end < total and not (edges[end] or _is_space(data[end - 1 : end])[0]):
            ahead = data[end : end + 4096]
            stop = np.flatnonzero(_is_space(ahead) | edges[end : end + len(ahead)])
            end = end + int(stop[0]) + (not edges[end + stop[0]]) if len(stop) else end + len(ahead)
        piece = data[begin:end]
        lower = piece + np.where((piece >= 65) & (piece <= 90), np.uint8(32), np.uint8(0))
        inside = ~_is_space(piece)
        cut = edges[begin:end]
        before = np.concatenate(([False], inside[:-1])) & ~cut
        first = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:] & ~cut[1:], [False]))
        last = np.flatnonzero(inside & ~after) + 1
        hashes.append(Rolling(lower).between(first, last))
        starts.append(first + begin)
        begin = end
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    first = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    counts = np.diff(np.searchsorted(first, offsets))
    return hashed, first, counts


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Minimum or maximum (``pick``) of every full window of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values
