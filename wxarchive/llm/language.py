"""Language identification by character language models.

For every language an interpolated Kneser-Ney model of characters is counted from the whole
labelled corpus. A text belongs to the language whose model encodes it in the fewest bits per
character, unless even that is more than texts of the language take.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.storage import saved
from wxarchive.llm.text_arrays import CHARACTER_START, text_blocks, with_columns

#: Characters in the longest counted sequence, and bits that one character takes in its key.
LONGEST, BITS = 5, 12
UNDETERMINED = "und"
_ALPHABET = 1 << BITS
_LAST_LETTER = 0x323B0


def _mask(length: int) -> int:
    return (1 << (BITS * length)) - 1


@cache
def _letters() -> np.ndarray:
    """The symbol of each code point: letters in lower case, folded into 12 bits; 0 for others."""
    symbols = np.zeros(_LAST_LETTER + 1, np.int64)
    for point in range(_LAST_LETTER):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            symbols[point] = low if low < _ALPHABET // 2 else _ALPHABET // 2 + low % (_ALPHABET // 2)
    return symbols


def character_sequences(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: keys of the sequence that ends at every character, where each piece of
    text begins among them, and the pieces' rows.

    All that isn't a letter counts as one gap. The latest character is in a key's lowest bits.
    """
    for data, starts, rows in text_blocks(texts, CHARACTER_START):
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        begins = np.concatenate([[0], np.cumsum(CHARACTER_START[data])])[starts]
        symbols = _letters()[np.minimum(points, _LAST_LETTER)]
        piece = np.repeat(np.arange(len(starts)), np.diff(np.append(begins, len(points))))
        first = np.zeros(len(points), bool)
        first[begins[begins < len(points)]] = True
        gap = symbols == 0
        keep = ~gap | ~(np.concatenate([[True], gap[:-1]]) | first)
        symbols, piece = symbols[keep], piece[keep]
        begins = np.searchsorted(piece, np.arange(len(starts)))
        place = np.arange(len(symbols)) - begins[piece] if len(symbols) else symbols
        keys = symbols.copy()
        for back in range(1, LONGEST):
            keys[back:] |= np.where(place[back:] >= back, symbols[:-back], 0) << (BITS * back)
        yield keys, begins, rows


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list] = {}
    held = 0

    def told():
        for lang, parts in found.items():
            keys, n = _merged(parts)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys)), "seq": keys, "n": n})

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for keys, begins, rows in character_sequences(batch.column("text")):
            owner = np.repeat(rows, np.diff(np.append(begins, len(keys))))
            for lang in set(langs[rows]):
                own = keys[(langs == lang)[owner]]
                parts = found.setdefault(lang, [])
                parts.append(np.unique(own, return_counts=True))
                if len(parts) > 8:
                    held -= sum(len(k) for k, _ in parts[:-1])
                    parts[:] = [_merged(parts)]
                    held += len(parts[0][0])
                else:
                    held += len(parts[-1][0])
            if held > 4_000_000:
                yield from told()
                found.clear()
                held = 0
    yield from told()


def sequence_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``seq``, ``n``): how often each character sequence occurs in the texts of a
    language. ``docs`` has ``lang`` and ``text``."""
    parts = docs.where("lang is not null and text is not null").select("lang", "text")
    return (
        parts.mapInArrow(_count_sequences, "lang string, seq long, n long").groupBy("lang", "seq").agg(F.sum("n").alias("n"))
    )


class KneserNey:
    """Interpolated Kneser-Ney probabilities of one language, in sorted arrays of keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, once: int | None = None, twice: int | None = None):
        """``once`` and ``twice`` are how many of the longest sequences occur so often, where ``keys``
        lacks some of them."""
        self.levels = {}
        for length in range(LONGEST, 0, -1):
            if once is None or length < LONGEST:
                once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, begins = np.unique(keys >> BITS, return_index=True)
            totals = np.add.reduceat(counts, begins)
            kinds = np.diff(np.append(begins, len(keys)))
            own = np.maximum(counts - discount, 0) / np.repeat(totals, kinds)
            self.levels[length] = keys, own, contexts, discount * kinds / totals
            # A shorter sequence counts once for each character seen before it.
            keys, counts = np.unique(keys & _mask(length - 1), return_counts=True)

    def probability(self, seqs: np.ndarray, length: int = LONGEST) -> np.ndarray:
        if not length:
            return np.full(len(seqs), 1 / _ALPHABET)
        keys, own, contexts, shared = self.levels[length]
        seqs = seqs & _mask(length)
        shorter = self.probability(seqs, length - 1)
        return _looked_up(keys, own, seqs, 0.0) + _looked_up(contexts, shared, seqs >> BITS, 1.0) * shorter


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class LanguageModels:
    """Models of all languages, their joint table of bits per character, and the calibration."""

    langs: list[str]
    models: list[KneserNey]
    seqs: np.ndarray
    bits: np.ndarray
    sharpness: float = 4.0
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    #: Characters of a usual text that are added before a text's rate is held to the limit, so
    #: that a few odd characters don't condemn a short text.
    PRIOR = 50

    def cost(self, seqs: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probability(seqs)) for m in self.models], 1).astype(np.float32)

    def rates(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and the characters counted."""
        bits, n = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        for keys, begins, rows in character_sequences(texts):
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(self.seqs, keys), len(self.seqs) - 1)
            cost = self.bits[at]
            unseen = np.flatnonzero(self.seqs[at] != keys)
            if len(unseen):
                new, place = np.unique(keys[unseen], return_inverse=True)
                cost[unseen] = self.cost(new)[place]
            sizes = np.diff(np.append(begins, len(keys)))
            full = np.flatnonzero(sizes)
            np.add.at(bits, rows[full], np.add.reduceat(cost, begins[full], axis=0, dtype=np.float64))
            np.add.at(n, rows, sizes)
        return bits / np.maximum(n, 1)[:, None], n

    def judged(self, texts: pa.Array) -> dict[str, list | np.ndarray]:
        if not self.langs:
            nothing = np.zeros(len(texts))
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": nothing, "bits_per_char": nothing, "accepted": nothing > 0}
        rates, n = self.rates(texts)
        best = rates.argmin(1)
        odds = np.exp2(-self.sharpness * (rates - rates.min(1, keepdims=True)))
        rate = rates[np.arange(len(rates)), best]
        weighed = (rate * n + self.usual[best] * self.PRIOR) / (n + self.PRIOR)
        return {
            "lang_pred": [self.langs[b] if k else UNDETERMINED for b, k in zip(best, n, strict=True)],
            "score": np.where(n > 0, 1 / odds.sum(1), 0.0),
            "bits_per_char": rate,
            "accepted": (n > 0) & (weighed <= self.limit[best]),
        }


def fit_languages(
    docs: DataFrame,
    learn: Column,
    max_sequences: int = 150_000,
    calibration_docs: int = 1_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Models of the languages in ``lang_col``, from all rows for which ``learn`` holds.

    Counts cover every such text, and repeated rows count each time. Each language's model keeps its
    most frequent sequences, at most ``max_sequences``, whatever the other languages have; that bounds
    what is broadcast. A hash-drawn sample of the same rows, about ``calibration_docs`` of each
    language, sets how sharply a lead in bits becomes a score, and from what rate a text is rejected.
    Without a labelled text no language is known, and every text is undetermined.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    counts = saved(sequence_counts(known), "sequence-counts")
    steps = [2**k for k in range(48)]
    often = (F.count_if(F.col("n") >= s).alias(f"n{s}") for s in steps)
    kept = counts.groupBy("lang").agg(*often, F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    kept = {row["lang"]: row for row in kept.collect()}
    langs = sorted(kept)
    if not langs:
        return LanguageModels([], [], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    least = [(lang, next(s for s in steps if kept[lang][f"n{s}"] <= max_sequences)) for lang in langs]
    least = docs.sparkSession.createDataFrame(least, "lang string, least long")
    table = counts.join(F.broadcast(least), "lang").where("n >= least").select("lang", "seq", "n").toArrow()
    parts = [table.filter(pa.compute.equal(table["lang"], lang)).sort_by("seq") for lang in langs]
    models = [
        KneserNey(p["seq"].to_numpy(), p["n"].to_numpy(), kept[lang]["once"], kept[lang]["twice"])
        for lang, p in zip(langs, parts, strict=True)
    ]
    seqs = np.unique(table["seq"].to_numpy())
    del table, parts
    fitted = LanguageModels(langs, models, seqs, np.zeros((0, len(langs)), np.float32))
    fitted.bits = fitted.cost(seqs)

    sizes = known.where(F.col("text").isNotNull() & F.col("lang").isin(langs)).groupBy("lang").count()
    sample = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id"), F.col("count")) < calibration_docs)
    sample = sample.select("id", "text", "lang")
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates, n = shared.value.rates(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "rates": pa.array(list(rates)), "n": n})

    seen = sample.mapInArrow(rated, "lang string, rates array<double>, n long").where("n > 0").toPandas()
    _calibrate(fitted, seen["lang"].to_numpy(), np.stack(seen["rates"]) if len(seen) else None, seen["n"].to_numpy())
    return fitted


def _calibrate(fitted: LanguageModels, langs: np.ndarray, rates: np.ndarray | None, n: np.ndarray) -> None:
    """Sets the limits from sampled texts that their own language's model encodes best. The
    highest hundredth of them, at least one text, is left out: it may be junk or mislabelled."""
    spare = 0.5  # bits per character beyond the highest rate of those texts
    fitted.usual, fitted.limit = np.zeros(len(fitted.langs)), np.full(len(fitted.langs), float(BITS))
    if rates is None:
        return
    place = np.searchsorted(fitted.langs, langs)
    own = rates[np.arange(len(rates)), place]
    typical = own <= rates.min(1)
    for k in range(len(fitted.langs)):
        mine = place == k
        if (mine & typical).any():
            mine &= typical
        if mine.any():
            fitted.usual[k] = np.median(own[mine])
            weighed = (own * n + fitted.usual[k] * fitted.PRIOR)[mine] / (n[mine] + fitted.PRIOR)
            fitted.limit[k] = np.quantile(weighed, 0.99, method="lower") + spare
    lead = np.log(2) * (rates - own[:, None])
    fitted.sharpness = min((1, 2, 4, 8, 16, 32), key=lambda s: np.log(np.exp(-s * lead).sum(1)).mean())


def identify_languages(
    docs: DataFrame, fitted: LanguageModels, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``bits_per_char`` and ``accepted``.

    ``lang_pred`` is the language whose model encodes the whole text best, ``score`` its share
    of the odds (0 to 1). A text that takes more bits than texts of that language do isn't
    ``accepted``. A null text or one without a letter is ``und`` with score 0, and rejected.
    Columns of ``docs`` that have these names are replaced; ``keep`` names those to return.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted)
    new = {"lang_pred": "string", "score": "double", "bits_per_char": "double", "accepted": "boolean"}
    return with_columns(docs, new, lambda batch: shared.value.judged(batch.column(text_col)), keep)
