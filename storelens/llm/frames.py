"""Patched frame-of-reference blocks: a compact binary form of token ids.

A block holds 128 ids. Its smallest id is subtracted and the differences are packed at the width that a given percentile
of them needs; the few that need more keep their low bits there and their high bits in an exception list. An index gives
each block's start, so a reader can decode any block alone.

Layout, little-endian: ids and blocks as u32; per block its start (u32, in 8-byte words after the index), smallest id
(u32), width (u8) and number of exceptions (u8); then the blocks. A block is 2 x width words of packed bits followed by one
word per exception: high bits x 256 + position.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
HEAD = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("patches", "u1")])
_AT = np.arange(BLOCK)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode(ids: np.ndarray, percentile: float = 97) -> bytes:
    """``ids`` (unsigned, below 2**32) as blocks."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.zeros(2, "<u4").tobytes()
    rows = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).reshape(blocks, BLOCK).astype(np.uint64)
    head = np.zeros(blocks, HEAD)
    head["least"] = rows.min(1)
    rows -= head["least"].astype(np.uint64)[:, None]
    kth = min(BLOCK - 1, int(np.ceil(percentile / 100 * BLOCK)) - 1)
    head["width"] = _widths(np.partition(rows, kth, axis=1)[:, kth])
    high = rows >> head["width"].astype(np.uint64)[:, None]
    head["patches"] = np.count_nonzero(high, axis=1)
    sizes = 2 * head["width"].astype(np.int64) + head["patches"]
    starts = np.cumsum(sizes) - sizes
    head["start"] = starts
    out = np.zeros(sizes.sum(), "<u8")
    for width in np.unique(head["width"]).tolist():
        mine = np.flatnonzero(head["width"] == width)
        if width:
            low = np.ascontiguousarray((rows[mine] & np.uint64((1 << width) - 1)).T)
            words = np.zeros((2 * width, len(mine)), np.uint64)
            for i in range(BLOCK):
                word, shift = divmod(i * width, 64)
                words[word] |= low[i] << np.uint64(shift)
                if shift + width > 64:
                    words[word + 1] |= low[i] >> np.uint64(64 - shift)
            out[starts[mine] + np.arange(2 * width)[:, None]] = words
    block, position = np.nonzero(high)
    nth = np.arange(len(block)) - np.searchsorted(block, block)
    out[starts[block] + 2 * head["width"][block].astype(np.int64) + nth] = (
        high[block, position] << np.uint64(8)) | position.astype(np.uint64)
    return np.array([len(ids), blocks], "<u4").tobytes() + head.tobytes() + out.tobytes()


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` up to but not including ``last`` (all by default)."""
    count, blocks = np.frombuffer(data, "<u4", 2).tolist()
    last = blocks if last is None else min(last, blocks)
    head = np.frombuffer(data, HEAD, blocks, 8)[first:last]
    words = np.frombuffer(data, "<u8", offset=8 + blocks * HEAD.itemsize)
    out = np.empty((BLOCK, len(head)), np.uint64)
    for width in np.unique(head["width"]).tolist():
        mine = np.flatnonzero(head["width"] == width)
        packed = words[head["start"][mine].astype(np.int64) + np.arange(2 * width)[:, None]]
        for i in range(BLOCK if width else 0):
            word, shift = divmod(i * width, 64)
            value = packed[word] >> np.uint64(shift)
            if shift + width > 64:
                value |= packed[word + 1] << np.uint64(64 - shift)
            out[i, mine] = value & np.uint64((1 << width) - 1)
        if not width:
            out[:, mine] = 0
    patches = head["patches"].astype(np.int64)
    block = np.repeat(np.arange(len(head)), patches)
    nth = np.arange(len(block)) - (np.cumsum(patches) - patches)[block]
    patch = words[head["start"][block].astype(np.int64) + 2 * head["width"][block].astype(np.int64) + nth]
    out[(patch & np.uint64(255)).astype(np.int64), block] |= (patch >> np.uint64(8)) << head["width"][block].astype(np.uint64)
    out += head["least"].astype(np.uint64)
    return out.T.ravel()[:count - first * BLOCK].astype(np.uint32)
