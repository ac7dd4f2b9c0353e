"""Token sequences of fixed length, packed from whole documents.

Lengths repeat in a large corpus, so packing is planned on the histogram of lengths: a plan
says which lengths share a sequence and how often. Its size depends on the sequence length,
not on the corpus.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.ranking import running_totals
from wxarchive.llm.storage import saved
from wxarchive.llm.text_arrays import text_slices

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer, given the content of its JSON file.

    Such a file writes each byte as a printable character; ids are in order of merging.
    Texts may hold special tokens, which keep their own ids.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    content = json.loads(tokenizer)
    special = {token["content"]: token["id"] for token in content.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoded_pieces(
    batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding, room: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """The pieces of the texts in ``batches``. Ids take more memory than text, so a batch is encoded in parts."""
    for batch in (part for whole in batches for part in text_slices(whole)):
        found: list[tuple] = []
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
            first = len(ids) % room or room
            for piece, stop in enumerate(range(first, len(ids) + 1, room)):
                own = ids[max(0, stop - room if piece else 0) : stop]
                found.append((doc, piece, stop - len(own), len(own), zlib.crc32(own), own)[: 5 + with_ids])
        columns = zip(*found, strict=True) if found else [[]] * (5 + with_ids)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        names = ["id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=False)], names)


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, room: int, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's token ids and a final 0, in pieces of at most ``room`` ids.

    Only documents longer than ``room`` are cut; the first piece takes what doesn't fill a
    whole one. Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers) and, if asked for, ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_pieces(batches, byte_level_encoding(shared.value), room, with_ids)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)


def length_patterns(room: int, counts: np.ndarray) -> list[tuple[int, ...]]:
    """Sets of two to four lengths that fill a sequence exactly, all of which occur.

    For each length the rest of the sequence is split in a few proportions, so every length is
    in many patterns and their number stays a small multiple of ``room``.
    """
    splits = [(1,), (1, 1), (1, 3), (1, 7), (2, 3), (1, 1, 1), (1, 1, 4), (1, 2, 5)]
    found = set()
    for length in range(1, room):
        for split in splits:
            rest = room - length
            parts = [rest * share // sum(split) for share in split[1:]]
            pattern = tuple(sorted([length, *parts, rest - sum(parts)], reverse=True))
            if min(pattern) > 0 and all(counts[p] for p in pattern):
                found.add(pattern)
    return sorted(found)


def fitted_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 2_000) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern so that together they use
    the lengths as often as they occur. Solved by accelerated projected gradient steps."""
    widest = max(map(len, patterns))
    slots = np.array([p + (0,) * (widest - len(p)) for p in patterns])
    wanted = counts.astype(float)
    wanted[0] = 0
    used = slots > 0

    def lengths_used(x: np.ndarray) -> np.ndarray:
        return np.bincount(slots.ravel(), (x[:, None] * used).ravel(), len(counts))

    probe = np.ones(len(patterns))
    for _ in range(30):
        probe = (lengths_used(probe)[slots] * used).sum(1)
        steepest = np.linalg.norm(probe)
        probe /= steepest
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        gradient = ((lengths_used(ahead) - wanted)[slots] * used).sum(1)
        new = np.maximum(ahead - gradient / (1.05 * steepest), 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def pack_lengths(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """A plan for pieces of which ``counts[n]`` have length n, in sequences of
    ``len(counts) - 1``: (lengths in one sequence, number of such sequences).

    Pattern repeats are fitted to the histogram and rounded down; what they leave is packed
    best-fit, longest first. Every piece is in the plan exactly once.
    """
    room = len(counts) - 1
    left, plan = counts.astype(np.int64).copy(), []
    if left[room]:
        plan.append(((room,), int(left[room])))
        left[room] = 0
    patterns = length_patterns(room, left)
    repeats = np.floor(fitted_repeats(patterns, left) + 1e-6).astype(np.int64) if patterns else []
    for k in np.argsort(-np.asarray(repeats), kind="stable"):
        lengths, times = np.unique(patterns[k], return_counts=True)
        n = min(int(repeats[k]), int((left[lengths] // times).min()))
        if n > 0:
            plan.append((patterns[k], n))
            left[lengths] -= times * n
    return plan + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on the histogram; sequences with equal content are handled at once."""
    room = len(left) - 1
    open_: list[dict[tuple[int, ...], int]] = [{} for _ in range(room + 1)]  # by free space

    def put(space: int, content: tuple[int, ...], n: int) -> None:
        if n:
            open_[space][content] = open_[space].get(content, 0) + n

    for length in range(room, 0, -1):
        n = int(left[length])
        for space in range(length, room):
            fits = space // length
            while n and open_[space]:
                content, some = open_[space].popitem()
                full = min(some, n // fits)
                put(space - fits * length, content + (length,) * fits, full)
                n -= full * fits
                rest = n if full < some else 0
                put(space - rest * length, content + (length,) * rest, int(rest > 0))
                put(space, content, some - full - int(rest > 0))
                n -= rest
            if not n:
                break
        fits = room // length
        put(room - fits * length, (length,) * fits, n // fits)
        put(room - n % fits * length, (length,) * (n % fits), int(n % fits > 0))
    return [item for spaces in open_ for item in spaces.items()]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    room: int = 2048,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All documents packed into few sequences of at most ``room`` tokens.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file. The pieces (see
    ``tokenized_pieces``) are ranked by length; the plan gives the k-th piece of a length its
    sequence and its offset there. Offsets in a sequence have no gaps.

    Null and empty texts are a single 0. Repeated rows are packed each time. Returns the pieces
    with ``sequence_id`` and ``offset``.
    """
    pieces = tokenized_pieces(docs, tokenizer, room, with_ids, id_col, text_col)
    pieces = saved(pieces.withColumn("_number", F.monotonically_increasing_id()), "token-pieces")
    counts = np.zeros(room + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``room`` rows
        counts[length] = n
    # Each slot of a pattern serves a run of pieces of its length, one for every repeat.
    slots, sequence = [], 0
    for lengths, n in pack_lengths(counts):
        for k, length in enumerate(lengths):
            slots.append((length, n, sequence, sum(lengths[:k])))
        sequence += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    firsts = np.cumsum(table[:, 1]) - table[:, 1]
    shared = docs.sparkSession.sparkContext.broadcast((table, firsts))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, firsts = shared.value
        for batch in batches:
            position = batch.column("position").to_numpy()
            slot = np.searchsorted(firsts, position, side="right") - 1
            own = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(table[slot, 2] + position - firsts[slot]), pa.array(table[slot, 3])],
                [*names, "sequence_id", "offset"],
            )

    small = pieces.drop("ids")  # the ids are moved once, when all pieces have their places
    names = small.columns
    ranked = running_totals(small.withColumn("_key", F.xxhash64(id_col, "piece")), ["length", "_key", id_col, "piece"])
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in small.schema.fields)
    found = ranked.mapInArrow(placed, f"{kinds}, sequence_id long, offset long")
    return (found.join(pieces.select("_number", "ids"), "_number") if with_ids else found).drop("_number")
