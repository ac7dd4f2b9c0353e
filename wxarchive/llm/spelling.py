"""Spelling variants: words that differ by one letter from a far more frequent word.

Near words are found in compressed suffix indexes. One error leaves either half of a word
intact, so a search matches one half exactly and extends it across the other half, letter by
letter, allowing one error. Intervals of suffix ranks stand for all words that still match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.storage import saved

#: Maximal runs of Latin letters, accented ones included.
LETTERS = "A-Za-zÀ-ÿ"
_RUN, _OTHER = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
_PIECE = 1 << 20


def _words(text: str) -> Iterator[list[str]]:
    """The runs of letters in ``text``, A to Z as lower case, in lists of bounded size."""
    start = 0
    while start < len(text):
        cut = _OTHER.search(text, start + _PIECE)
        end = cut.start() if cut else len(text)
        yield _RUN.findall(text[start:end].encode().lower().decode())
        start = end


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """(``word``, ``n``): the words of at least ``min_chars`` letters that occur at least ``min_count``
    times in all texts together. Null texts have none, and repeated rows count each time."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            long = {word: n for word, n in found.items() if len(word) >= min_chars}
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in _words(text.as_py() or ""):
                    found.update(words)
                    if len(found) > 500_000:
                        yield told()
        yield told()

    parts = docs.select(text_col).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class WordIndex:
    """An index of different words in which a matched beginning is extended letter by letter.

    The words stand reversed behind delimiters (code 0) in one cyclic text, whose suffixes are
    ranked. The words that begin with some letters are then an interval of ranks, and one more
    letter narrows it by two binary searches.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` holds the codes (from 1) of all words on end, ``lengths`` each word's number."""
        self.symbols = int(letters.max()) + 1
        ends = np.cumsum(lengths + 1)
        self.delimiters = ends - lengths - 1
        text = np.zeros(ends[-1], np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(letters)) - (np.cumsum(lengths) - lengths)[word]
        text[ends[word] - 1 - place] = letters
        self.suffixes = self._ranked(text)
        self.before = text[self.suffixes - 1]
        order = np.argsort(self.before, kind="stable")
        self.size = len(text)
        self.keys = self.before[order] * (self.size + 1) + order

    @staticmethod
    def _ranked(text: np.ndarray) -> np.ndarray:
        """Where each suffix begins, in their order; the sorted length doubles until all differ."""
        rank, step = text, 1
        while True:
            _, rank = np.unique(rank * (len(text) + 256) + np.roll(rank, -step), return_inverse=True)
            if rank.max() == len(text) - 1:
                return np.argsort(rank)
            step *= 2

    def extended(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = letter * (self.size + 1)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters follow in each interval: the interval's number and the letter."""
        wide = high - low > self.symbols
        few = np.flatnonzero(~wide)
        sizes = (high - low)[few]
        rank = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low[few], sizes)
        seen = np.unique(np.repeat(few, sizes) * self.symbols + self.before[rank])
        every = np.flatnonzero(wide)[:, None] * self.symbols + np.arange(self.symbols)
        return np.divmod(np.concatenate([seen, every.ravel()]), self.symbols)

    def one_error(self, words: np.ndarray, lengths: np.ndarray, intact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (row of ``words``, indexed word) that share the row's first ``intact`` letters and
        differ by one inserted, deleted or replaced letter after them.

        ``words`` has a row of letter codes for each word, filled up with 0, with at least one 0 at its end.
        """
        row = np.arange(len(words))
        low, high = self.extended(np.zeros(len(words), np.int64), np.full(len(words), self.size), np.zeros(len(words), np.int64))
        states = []
        for at in range(words.shape[1]):
            spread = np.flatnonzero((at >= intact[row]) & (at <= lengths[row]))
            which, letter = self.next_letters(low[spread], high[spread])
            from_ = spread[which]
            odd = (letter != 0) & (letter != words[row[from_], at])
            from_, letter = from_[odd], letter[odd]
            a, b = self.extended(low[from_], high[from_], letter)
            found = b > a
            from_, a, b = row[from_[found]], a[found], b[found]
            inside = at < lengths[from_]
            left_out = spread[at < lengths[row[spread]]]
            states += [
                (from_, np.full(len(from_), at), a, b),  # inserted
                (from_[inside], np.full(inside.sum(), at + 1), a[inside], b[inside]),  # replaced
                (row[left_out], np.full(len(left_out), at + 1), low[left_out], high[left_out]),  # deleted
            ]
            low, high = self.extended(low, high, words[row, at])
            on = (high > low) & (at < lengths[row])
            row, low, high = row[on], low[on], high[on]
        row, at, low, high = (np.concatenate(x) for x in zip(*states, strict=True))
        done = []
        while len(row):
            last = at == lengths[row]
            low, high = self.extended(low, high, words[row, at])
            on = high > low
            done.append((row[on & last], low[on & last]))
            on &= ~last
            row, at, low, high = row[on], at[on] + 1, low[on], high[on]
        row, low = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (row, low)
        near = np.searchsorted(self.delimiters, self.suffixes[low])
        return np.divmod(np.unique(row * len(self.delimiters) + near), len(self.delimiters))


def _coded(words: pa.ChunkedArray, backwards: bool) -> list[np.ndarray]:
    return [np.frombuffer((w[::-1] if backwards else w).encode("utf-32-le"), np.uint32).astype(np.int64) for w in words.to_pylist()]


def _near_in_group(group: pa.Table) -> pa.Table:
    """Pairs of near words between a group's words and its indexed ones."""
    backwards = group["side"][0].as_py() == 1
    coded = _coded(group["word"], backwards)
    lengths = np.array(list(map(len, coded)))
    points, letters = np.unique(np.concatenate(coded), return_inverse=True)
    letters = letters + 1
    held = group["indexed"].to_numpy()
    index = WordIndex(letters[np.repeat(held, lengths)], lengths[held])
    intact = lengths - lengths // 2 if backwards else lengths // 2
    begins = np.cumsum(lengths) - lengths
    asked, near = [], []
    for start in range(0, len(coded), 20_000):
        own = lengths[start : start + 20_000]
        rows = np.zeros((len(own), own.max() + 1), np.int64)
        row = np.repeat(np.arange(len(own)), own)
        place = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        rows[row, place] = letters[begins[start] + np.arange(own.sum())]
        a, b = index.one_error(rows, own, intact[start : start + 20_000])
        asked.append(a + start)
        near.append(np.flatnonzero(held)[b])
    a, b = np.concatenate(asked), np.concatenate(near)
    return pa.table(
        {"side": group["side"].take(a), "word": group["word"].take(a), "near": group["word"].take(b), "near_n": group["n"].take(b)}
    )


def near_words(words: DataFrame, min_chars: int = 6, words_per_index: int = 50_000) -> DataFrame:
    """(``word``, ``near``, ``near_n``): all ordered pairs of ``words`` that differ by exactly one inserted,
    deleted or replaced letter, with the second one's ``n``.

    ``words`` has different words of at least ``min_chars`` letters. Those that share their first
    letters, and once more those that share their last ones, are indexed together; with one error,
    the half that is intact leads to the other word. A beginning that very many words share is dealt
    over several indexes, and its words are looked up in each.
    """
    half = min_chars // 2
    groups = max(1, -(-words.count() // words_per_index))
    ends = F.array(F.left("word", F.lit(half)), F.right("word", F.lit(half)))
    dealt = words.select("word", "n", F.posexplode(ends).alias("side", "end")).withColumn("part", F.pmod(F.xxhash64("end"), F.lit(groups)))
    sizes = dealt.groupBy("side", "part").count()
    blocks = F.ceil(F.col("count") / (4 * words_per_index)).cast("int")
    dealt = dealt.join(F.broadcast(sizes.select("side", "part", blocks.alias("blocks"))), ["side", "part"])
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("indexed", F.pmod(F.xxhash64("word"), "blocks") == F.col("block"))
    with_index = dealt.select("side", "part", "block", "word", "n", "indexed")
    found = with_index.groupBy("side", "part", "block").applyInArrow(_near_in_group, "side int, word string, near string, near_n long")
    # What shares the first half was found from there already.
    first = F.expr("int(char_length(word) div 2)")
    return found.where((F.col("side") == 0) | (F.left("word", first) != F.left("near", first))).drop("side")


def _followed(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): where each word of ``forms`` (``word``, ``form``) leads from form to form.

    Each pass doubles the length of the ways followed. A form is several times as frequent as its
    word, so no way leads back, and few passes do.
    """
    ways = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.join(ways.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = saved(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if further.where("moved").isEmpty():
            return ways
        ways = further.drop("moved")


def spelling_variants(words: DataFrame, min_chars: int = 6, ratio: int = 5) -> DataFrame:
    """``words`` (``word``, ``n``) with the form that each is likely a variant of.

    Returns ``word``; ``form``, its most frequent near word (ties: the smallest), if that occurs at
    least ``ratio`` times as often, else null; ``root``, where the forms lead from word to word, the
    word itself if it has none; ``n``; ``n_near``, how many near words it has; and ``form_n``. Words
    are different, none is null and each has at least ``min_chars`` letters.
    """
    words = saved(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= F.col("n") * ratio
    found = words.join(near, "word", "left").select(
        "word",
        F.when(often, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n"),
    )
    found = saved(found, "variants")
    roots = _followed(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
