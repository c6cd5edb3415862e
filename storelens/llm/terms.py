"""Terms of many texts at once, each packed into one or two 64-bit words when it is short enough."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from storelens.llm.tables import flat_texts, word_bounds

# Bytes of terms: letters (all of those beyond ASCII count), and letters or digits.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
LETTERS_AND_DIGITS = LETTERS.copy()
LETTERS_AND_DIGITS[48:58] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The first k bytes of a word, for k from 0 to 8.
_FIRST = np.array([0, *((1 << 64) - (1 << 8 * (8 - k)) for k in range(1, 9))], np.uint64)


class Terms:
    """The terms of a column of texts, A-Z lower-cased: runs of the bytes marked in ``letters``. Null counts as empty.

    ``row`` is the text that each stands in; ``head`` and ``tail`` are its first 16 bytes as big-endian numbers. No term
    holds a zero byte, so these two tell all terms of up to 16 bytes apart.
    """

    def __init__(self, column: pa.Array, letters: np.ndarray):
        data, offsets = flat_texts(column)
        self.text = np.concatenate([_LOWER[data], np.zeros(16, np.uint8)])
        self.starts, ends = word_bounds(letters[data])
        self.sizes = ends - self.starts
        self.per_row = np.diff(np.searchsorted(self.starts, offsets))
        self.row = np.repeat(np.arange(len(self.per_row)), self.per_row)
        words = np.ndarray(len(self.text) - 7, ">u8", self.text, strides=(1,))
        self.head = words[self.starts].astype(np.uint64) & _FIRST[np.minimum(self.sizes, 8)]
        self.tail = np.zeros_like(self.head)
        more = np.flatnonzero(self.sizes > 8)
        self.tail[more] = words[self.starts[more] + 8].astype(np.uint64) & _FIRST[np.minimum(self.sizes[more] - 8, 8)]

    def term(self, at: int) -> bytes:
        return self.text[self.starts[at]:self.starts[at] + self.sizes[at]].tobytes()

    def strings(self, at: np.ndarray) -> pa.Array:
        """The terms at these places as an Arrow column."""
        ends = np.cumsum(self.sizes[at])
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        size = int(offsets[-1])
        flat = self.text[np.repeat(self.starts[at] - offsets[:-1], self.sizes[at]) + np.arange(size)]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat)))


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order by 64-bit words, the first the most significant: one counting pass for every 16 bits that differ."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order
