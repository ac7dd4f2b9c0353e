"""Text columns of Arrow batches as NumPy byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Word separators: space and the control characters 0x09 to 0x0D. No byte of a multi-byte
#: character has these values.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that begin a UTF-8 character.
CHARACTER_START = (np.arange(256) & 0xC0) != 0x80


class Block(NamedTuple):
    """Consecutive pieces of texts: their bytes, where each begins, and the row it is from."""

    data: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def text_blocks(texts: pa.Array, cut_before: np.ndarray, size: int = 1 << 19) -> Iterator[Block]:
    """All bytes of ``texts`` (null as empty), in blocks of about ``size`` bytes.

    A text longer than ``size`` is cut into pieces at bytes for which the table
    ``cut_before`` holds, so that memory does not grow with the longest text. Every row has
    at least one piece, in row order.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first, starts, rows = int(ends[0]), [], []
    for row in range(len(texts)):
        start, end = int(ends[row]), int(ends[row + 1])
        while True:
            if starts and start - first >= size:
                yield Block(data[first:start], np.array(starts) - first, np.array(rows))
                first, starts, rows = start, [], []
            starts.append(start)
            rows.append(row)
            if end - start <= size:
                break
            start = _next_cut(data, start + size, end, cut_before)
            if start == end:
                break
    yield Block(data[first : int(ends[-1])], np.array(starts) - first, np.array(rows))


def _next_cut(data: np.ndarray, start: int, end: int, cut_before: np.ndarray) -> int:
    while start < end:
        found = np.flatnonzero(cut_before[data[start : min(end, start + 65536)]])
        if len(found):
            return start + int(found[0])
        start += 65536
    return end


def text_slices(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose column ``text`` has about ``size`` bytes, for bounded memory."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, stop - start)


def _even_slices(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in equal runs of rows of about ``size`` bytes on average."""
    rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for start in range(0, max(batch.num_rows, 1), rows):
        yield batch.slice(start, rows)


def with_columns(df: DataFrame, new: dict[str, str], found, keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns ``new`` (name to type), which ``found`` makes from each Arrow batch.

    ``found`` returns the new columns by name, each row's from that row alone. Columns of ``df`` with the same names are
    replaced. ``keep`` names the columns of ``df`` to return (default: all).
    """
    read = df.drop(*new)
    kept = [c for c in read.columns if keep is None or c in keep]

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _even_slices(whole)):
            made = found(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(made[name]) for name in new)], [*kept, *new]
            )

    fields = [read.schema[c] for c in kept]
    return read.mapInArrow(extended, T.StructType(fields + T.StructType.fromDDL(_ddl(new)).fields))


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())
