"""Intermediate tables and Arrow text columns, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: the rows survive lost executors and are computed once, however often they are read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text, so that work arrays stay small."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(group, prepend=-1)) if len(group) else np.zeros(0, int)
    for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a newline after each, and the offsets of the texts (one more than texts).

    A null counts as an empty text.
    """
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    ended = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
    _, offsets, data = ended.buffers()
    ends = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + len(ended) + 1]
    if not len(ended):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_bounds(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in a mask whose last item is False."""
    change = np.flatnonzero(np.diff(is_word.view(np.int8), prepend=np.int8(0)))
    return change[::2], change[1::2]


def sample(rows: DataFrame, by: str, size: int) -> DataFrame:
    """About ``size`` of ``rows`` for each value of ``by``, chosen by a hash of the whole row: reruns choose the same.

    Values of ``by`` are few, such as labels. Made for fitting on a bounded number of rows.
    """
    counts = {r[by]: r["count"] for r in rows.groupBy(by).count().collect()}
    if not counts:
        return rows
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(by) == value, min(1.0, size / count)).otherwise(share)
    chance = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)) / (1 << 40)
    return rows.where(chance < share).limit(2 * size * len(counts))
