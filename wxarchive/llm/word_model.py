"""Scores of texts under a hierarchical Pitman-Yor model of words.

Each word is drawn from the restaurant of the word before it. Its tables are customers of a parent
restaurant, which many contexts share, and the parent's tables draw from the smoothed frequencies
of single words. Gibbs sampling seats all words of the corpus again and again; a text's score adds
up the logarithms of the probabilities averaged over the sampled seatings.

Words and their counts never meet in one place. Blocks of documents send the contexts and words
they hold to the tasks that own them, packed, and get back one value for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.near_duplicates import word_hashes
from wxarchive.llm.storage import saved, saved_in_buckets

#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens in a block, and tokens whose pairs one task seats.
BLOCK, SEATED = 1_000_000, 3_000_000
_WORD_BITS = np.uint64(40)


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed byte by byte, so that small numbers take little room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _record(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def document_blocks(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` (``id``, ``text``, ``learns``) as places in each block's own list of words."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        names = ["block", "ids", "learns", "sizes", "vocabulary", "words"]
        kinds = [pa.int64(), *[pa.binary()] * 5]
        for batch in batches:
            lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(lengths.astype(np.int64)) // (6 * BLOCK)
            for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                if not len(rows):
                    continue
                own = batch.slice(int(rows[0]), len(rows))
                hashes, row = word_hashes(own.column("text"))
                sizes = np.bincount(row, minlength=len(rows)) + 1
                tokens, last = np.zeros(sizes.sum(), np.uint64), np.zeros(sizes.sum(), bool)
                last[np.cumsum(sizes) - 1] = True
                tokens[last], tokens[~last] = END, hashes
                vocabulary, words = np.unique(tokens, return_inverse=True)
                ids, learns = own.column("id").to_numpy(), own.column("learns").to_numpy(zero_copy_only=False)
                arrays = ids, learns.astype(np.uint8), sizes.astype(np.int64), vocabulary, words.astype(np.int32)
                yield _record([(number, *map(packed, arrays))], names, kinds)
                number += 1

    columns = "block long, ids binary, learns binary, sizes binary, vocabulary binary, words binary"
    return docs.mapInArrow(encoded, columns)


class Block:
    """A block's documents, and with ``counts`` of its words in the corpus the pairs of neighbours in it."""

    def __init__(self, row: dict, parts: int):
        self.ids, self.learns = unpacked(row["ids"], np.int64), unpacked(row["learns"], np.uint8) > 0
        self.sizes, self.words = unpacked(row["sizes"], np.int64), unpacked(row["words"], np.int32)
        self.vocabulary, self.parts = unpacked(row["vocabulary"], np.uint64), parts
        self.learned = np.repeat(self.learns, self.sizes)
        owner = (self.vocabulary % np.uint64(parts)).astype(np.int64)
        self.word_order = np.argsort(owner, kind="stable")
        self.word_owner = owner[self.word_order]

    def pair_up(self, counts: np.ndarray) -> None:
        """Sets the distinct pairs, sorted by the part that owns them, and each token's pair.

        The words after a very frequent one are dealt to several restaurants of that context.
        """
        before = np.roll(self.words, 1)
        begins = np.cumsum(self.sizes) - self.sizes
        before[begins] = np.searchsorted(self.vocabulary, END)
        code, place = np.unique(before.astype(np.int64) * len(self.vocabulary) + self.words, return_inverse=True)
        context, self.word = np.divmod(code, len(self.vocabulary))
        self.shares = 1 + counts[context] // SEATED
        share = (self.vocabulary[self.word] >> np.uint64(20)) % self.shares.astype(np.uint64)
        self.context = self.vocabulary[context] + share * np.uint64(0x9E3779B97F4A7C15)
        self.total = counts[context]
        owner = ((self.context >> np.uint64(8)) % np.uint64(self.parts)).astype(np.int64)
        order = np.lexsort([self.context, owner])
        for name in ("context", "word", "total", "shares"):
            setattr(self, name, getattr(self, name)[order])
        self.pair_owner = owner[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.pair = rank[place]
        self.learned_pairs = np.bincount(self.pair[self.learned], minlength=len(order))


def _by_owner(owner: np.ndarray) -> Iterator[tuple[int, slice]]:
    cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(owner)]
    for start, stop in zip(cuts, cuts[1:], strict=False):
        if start < stop:
            yield int(owner[start]), slice(start, stop)


def answered(asked: DataFrame, answer: Callable[[pa.Table], pa.Table], columns: str, name: str) -> DataFrame:
    """What ``answer`` returns for all rows of a part together, saved."""
    return saved(asked.groupBy("part").applyInArrow(answer, columns), name)


def _joined(blocks: DataFrame, **answers: DataFrame) -> DataFrame:
    """``blocks`` with the answers to each, in the order of the parts. The blocks stay where they are."""
    for name, found in answers.items():
        listed = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "answer"))).alias(name))
        blocks = blocks.join(listed, "block")
    return blocks


def _all(answers: list[dict], kind: type) -> np.ndarray:
    return np.concatenate([unpacked(a["answer"], kind) for a in answers])


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """(``block``, ``part``, ``answer``, ``tokens``, ``kinds``): how often each word of a block is learned from in
    the corpus. The sums of ``tokens`` and ``kinds`` are the numbers of learned tokens and distinct words."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, parts)
            n = np.bincount(block.words[block.learned], minlength=len(block.vocabulary))[block.word_order]
            words = block.vocabulary[block.word_order]
            rows = [(row["block"], part, packed(words[own]), packed(n[own])) for part, own in _by_owner(block.word_owner)]
            yield _record(rows, ["block", "part", "words", "n"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()])

    def counted(table: pa.Table) -> pa.Table:
        words = [unpacked(w, np.uint64) for w in table["words"].to_pylist()]
        n = np.concatenate([unpacked(x, np.int64) for x in table["n"].to_pylist()])
        _, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(place, n).astype(np.int64)
        answers = np.split(counts[place], np.cumsum(list(map(len, words)))[:-1])
        once = np.arange(len(table)) == 0
        return pa.table(
            {
                "block": table["block"],
                "part": table["part"],
                "answer": pa.array([packed(a) for a in answers], pa.binary()),
                "tokens": once * n.sum(),
                "kinds": once * np.count_nonzero(counts),
            }
        )

    rows = blocks.mapInArrow(asked, "block long, part long, words binary, n binary")
    return answered(rows, counted, "block long, part long, answer binary, tokens long, kinds long", "word-counts")


def seated_tables(customers: np.ndarray, weight: Callable[[np.ndarray], np.ndarray], discount: float, rng: np.random.Generator):
    """How many tables the ``customers`` of each dish take when they come in one after another, and
    the logarithm of what this order's probability lacks of the seating's.

    ``customers`` falls. ``weight(t)`` is the weight of a new table for the first ``len(t)`` dishes
    with ``t`` tables each. Once many sit, a hundredth of their number comes in at once.
    """
    tables, lacking, seated = np.minimum(customers, 1).astype(float), np.zeros(len(customers)), 1
    while len(customers) and seated < customers[0]:
        coming = np.minimum(max(1, seated // 100), customers[: np.searchsorted(-customers, -seated)] - seated)
        own = tables[: len(coming)]
        new = weight(own)
        every = new + seated - discount * own
        lacking[: len(coming)] += coming * np.log(every / (seated + 1))
        own += rng.binomial(coming, new / every)
        seated += max(1, seated // 100)
    return tables, lacking


class Restaurants:
    """The seating of dishes in restaurants of one level. ``place`` has each dish's restaurant; ``shares``
    is how many restaurants like it a context has been dealt to."""

    def __init__(self, place: np.ndarray, shares: np.ndarray, strength: float):
        self.place, self.shares, self.strength = place, shares, strength
        self.discount, self.tables, self.lacking = 0.75, np.zeros(len(place)), np.zeros(len(place))
        self.customers = np.zeros(len(place), np.int64)

    def seat(self, customers: np.ndarray, base: np.ndarray, rng: np.random.Generator) -> None:
        """Seats the customers of each dish again, given the other dishes' tables and the parent's
        distribution ``base``. A draw is kept or dropped by what its order of arrival lacks. A dish with
        other customers than before is always seated anew, and one customer always has a table."""
        once, twice = np.count_nonzero(customers == 1), np.count_nonzero(customers == 2)
        self.discount = min(max(once / (once + 2 * twice), 0.05), 0.95) if once and twice else 0.75
        anew = customers != self.customers
        self.tables[anew], self.customers = np.minimum(customers, 1)[anew], customers
        order = np.flatnonzero(customers > 1)
        order = order[np.argsort(-customers[order], kind="stable")]
        old, chance = self.tables[order], base[order]
        others = (np.bincount(self.place, self.tables)[self.place[order]] - old) * self.shares[order]

        def weight(tables: np.ndarray) -> np.ndarray:
            n = len(tables)
            return (self.strength + self.discount * (others[:n] + tables)) * chance[:n]

        drawn, lacking = seated_tables(customers[order], weight, self.discount, rng)
        kept = order[anew[order] | (np.log(rng.random(len(order))) < lacking - self.lacking[order])]
        place = np.zeros(len(customers), bool)
        place[kept] = True
        self.tables[kept], self.lacking[kept] = drawn[place[order]], lacking[place[order]]

    def all_tables(self) -> np.ndarray:
        """The number of tables in each dish's restaurant."""
        return np.bincount(self.place, self.tables)[self.place] * self.shares

    def probability(self, base: np.ndarray, total: np.ndarray | int) -> np.ndarray:
        own = self.customers - self.discount * self.tables
        return (own + (self.strength + self.discount * self.all_tables()) * base) / (self.strength + total)


def pair_probabilities(context, word, n, total, shares, base, seed: int, sweeps: int, burn_in: int) -> np.ndarray:
    """The probability of each ``word`` after its ``context``, averaged over sampled seatings.

    ``n`` is how often the pair is learned, ``total`` how often its context is, ``base`` the word's
    probability by itself. All contexts given share one parent restaurant.
    """
    rng = np.random.default_rng(seed)
    words, dish = np.unique(word, return_inverse=True)
    chance = np.zeros(len(words))
    chance[dish] = base
    lower, parent = Restaurants(context, shares, 1.0), Restaurants(np.zeros(len(words), np.int64), np.ones(len(words)), 10.0)
    shared, found = chance, np.zeros(len(word))
    for sweep in range(burn_in + sweeps):
        lower.seat(n, shared[dish], rng)
        parent.seat(np.bincount(dish, lower.tables, len(words)).astype(np.int64), chance, rng)
        shared = parent.probability(chance, parent.customers.sum())
        if sweep >= burn_in:
            found += lower.probability(shared[dish], total) / sweeps
    return found


def seat_pairs(blocks: DataFrame, counts: DataFrame, parts: int, tokens: int, kinds: int, sweeps: int, burn_in: int) -> DataFrame:
    """(``block``, ``part``, ``answer``): the logarithm of the probability of each pair of a block."""
    names = ["block", "part", "contexts", "successors", "totals", "shares", "words", "counts", "n"]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, parts)
            known = np.zeros(len(block.vocabulary), np.int64)
            known[block.word_order] = _all(row["counts"], np.int64)
            block.pair_up(known)
            rows = []
            for part, own in _by_owner(block.pair_owner):
                context, begins = np.unique(block.context[own], return_index=True)
                word = block.word[own]
                arrays = [
                    context,
                    np.diff(np.append(begins, len(word))),
                    block.total[own][begins],
                    block.shares[own][begins],
                    (block.vocabulary[word] >> (np.uint64(64) - _WORD_BITS)),
                    known[word],
                    block.learned_pairs[own],
                ]
                rows.append((row["block"], part, *map(packed, arrays)))
            yield _record(rows, names, [pa.int64(), pa.int64(), *[pa.binary()] * 7])

    def seated(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")  # so that a repeated task draws the same
        get = {c: [unpacked(x, np.uint64 if c in ("contexts", "words") else np.int64) for x in table[c].to_pylist()] for c in names[2:]}
        each = {c: np.concatenate(v) for c, v in get.items()}
        _, context = np.unique(each["contexts"], return_inverse=True)
        context, total, shares = (np.repeat(x, each["successors"]) for x in (context, each["totals"], each["shares"]))
        key = (context.astype(np.uint64) << _WORD_BITS) | each["words"]
        _, first, pair = np.unique(key, return_index=True, return_inverse=True)
        n = np.bincount(pair, each["n"]).astype(np.int64)
        base = (each["counts"][first] + 0.5) / (tokens + 0.5 * (kinds + 1))
        found = pair_probabilities(
            context[first], each["words"][first], n, total[first], shares[first], base, table["part"][0].as_py(), sweeps, burn_in
        )
        answers = np.split(np.log10(found).astype(np.float32)[pair], np.cumsum(list(map(len, get["words"])))[:-1])
        return pa.table({"block": table["block"], "part": table["part"], "answer": pa.array(map(packed, answers), pa.binary())})

    schema = "block long, part long, " + ", ".join(f"{c} binary" for c in names[2:])
    rows = _joined(blocks, counts=counts).mapInArrow(asked, schema)
    return answered(rows, seated, "block long, part long, answer binary", "pair-probabilities")


def score_texts(
    docs: DataFrame, learn: Column, sweeps: int = 4, burn_in: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The log10 probability of every text under a model learned from the rows for which ``learn`` holds.

    Words are what white space separates, with A to Z as lower case; each text ends in one more
    token. Returns for each row ``id_col``; ``n_tokens``; ``n_known``, how many of them are learned
    ones; ``train_tokens``, how many tokens were learned from; ``base_score``, the text's log10
    probability by the smoothed frequencies of single words; and ``score``. Null and empty texts
    are the end token alone. Without a learned row all words are equally unknown.
    """
    own = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learns")
    )
    blocks = saved_in_buckets(document_blocks(own), "block", "document-blocks")
    size = blocks.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts = 1 + size // SEATED  # a token takes one to three bytes
    counts = count_words(blocks, parts)
    tokens, kinds = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("kinds")).first())
    pairs = seat_pairs(blocks, counts, parts, tokens, kinds, sweeps, burn_in)
    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, parts)
            known = np.zeros(len(block.vocabulary), np.int64)
            known[block.word_order] = _all(row["counts"], np.int64)
            block.pair_up(known)
            begins = np.cumsum(block.sizes) - block.sizes
            base = np.log10((known + 0.5) / (tokens + 0.5 * (kinds + 1)))
            sums = [np.add.reduceat(x, begins) for x in (
                (known > 0).astype(np.int64)[block.words], base[block.words], _all(row["pairs"], np.float32).astype(float)[block.pair]
            )]
            columns = [block.ids, block.sizes, sums[0], np.full(len(begins), tokens), sums[1], sums[2]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    kinds_of = ["long"] * 4 + ["double"] * 2
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds_of, strict=True))
    return _joined(blocks, counts=counts, pairs=pairs).mapInArrow(scored, schema)
