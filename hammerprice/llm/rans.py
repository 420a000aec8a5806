"""Static range asymmetric numeral coding of token ids, on many interleaved lanes at once.

Token i of a block belongs to lane ``i mod LANES``. All lanes take one step at a
time as numpy arrays and share one stream of 32-bit words. A block starts from the lane
states stored with it, so blocks decode independently of each other.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 2048
SCALE = 20  # a table's frequencies add up to 2**SCALE
_LOW = 1 << 31  # states stay in [2**31, 2**63)


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Frequencies by id, at least 1 for every id that occurs, that add up to ``2**SCALE``."""
    counts = np.bincount(ids)
    if not counts.sum():
        return np.zeros(0, np.uint32)
    if np.count_nonzero(counts) > 1 << SCALE:
        raise ValueError(f"a table holds at most {1 << SCALE} different ids")
    table = np.where(counts > 0, np.maximum(1, counts * (1 << SCALE) // counts.sum()), 0)
    left = (1 << SCALE) - int(table.sum())
    while left < 0:  # rounding up rare ids took too much: take it back where it matters least
        at = int(table.argmax())
        given = min(-left, int(table[at]) // 2)
        table[at] -= given
        left += given
    table[int(table.argmax())] += left
    return table.astype(np.uint32)


def encode_block(ids: np.ndarray, table: np.ndarray) -> tuple[bytes, bytes]:
    """Lane states and word stream of one block."""
    frequency = table.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    state = np.full(LANES, _LOW, np.uint64)
    words = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        row = ids[at : at + LANES]
        f, x = frequency[row], state[: len(row)]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(row)] = (whole << np.uint64(SCALE)) + (x - whole * f) + start[row]
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


class Decoder:
    """Decodes the blocks that share one frequency table."""

    def __init__(self, table: np.ndarray):
        self.frequency = table.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)

    def decode_block(self, n: int, states: bytes, stream: bytes) -> np.ndarray:
        """The ``n`` ids of a block."""
        state, words = np.frombuffer(states, "<u8").copy(), np.frombuffer(stream, "<u4")
        out, read = np.empty(n, np.uint32), 0
        for at in range(0, n, LANES):
            x = state[: min(LANES, n - at)]
            slot = x & np.uint64((1 << SCALE) - 1)
            ids = self.symbol[slot]
            x = self.frequency[ids] * (x >> np.uint64(SCALE)) + slot - self.start[ids]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << np.uint64(32)) | words[read : read + len(short)]
            read += len(short)
            state[: len(x)] = x
            out[at : at + len(x)] = ids
        return out


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
