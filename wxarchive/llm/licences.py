"""Licence notices and texts in documents, found by comparison with templates."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.licence_texts import TEMPLATES


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))


def template_words(text: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", text.lower()) if w]


def template_bigrams(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def telling_bigrams(pairs: list[str], min_dice: float) -> list[str]:
    """The longest bigrams of a template, so many that no passage can reach ``min_dice``
    without one of them."""
    most_missing = len(pairs) - min_dice / (2 - min_dice) * len(pairs)
    return sorted(pairs, key=lambda p: (-len(p), p))[: int(most_missing + 1e-9) + 1]


def scan_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document, the licences that a passage of it states or quotes.

    A passage matches a template if the Dice coefficient of their distinct word bigrams is at least
    ``min_dice``. No passage gets there without one of the template's telling bigrams. So wherever a
    text holds one, the passage of the template's length around it, in which the bigram has the same
    place, is compared with all bigrams. Notices are found inside longer lines, over line breaks and
    behind comment signs. Two sets that alike can't differ much in size, so passages cut short by an
    end of the text are only compared within those bounds.

    Returns one row per document: ``id_col``, ``licence`` (the match that shares most bigrams, so the
    longest text decides between licences that share a clause; ties go to the higher coefficient, then to the
    first identifier in alphabetical order), ``dice`` (both null if nothing matches) and ``matches``,
    an array of (shared, dice, licence, passage), best first. Null and empty texts match nothing.
    Repeated rows are reported each time.
    """
    low = min_dice / (2 - min_dice)
    known, places = [], {}
    for licence, text in templates:
        words = template_words(text)
        pairs = template_bigrams(words)
        for pair in telling_bigrams(sorted(set(pairs)), min_dice):
            places.setdefault(pair, []).append((len(known), pairs.index(pair)))
        known.append((licence, len(words), sorted(set(pairs))))
    template = F.array(
        *(
            F.struct(F.lit(name).alias("licence"), F.lit(n).alias("words"), F.array(*map(F.lit, pairs)).alias("pairs"))
            for name, n, pairs in known
        )
    )
    offsets = F.array(
        *(
            F.struct(F.lit(pair).alias("pair"), F.lit(number).alias("template"), F.lit(at).alias("at"))
            for pair, found in sorted(places.items())
            for number, at in found
        )
    )

    def starts(place: Column) -> Column:
        """The templates that hold the bigram at ``place``, and where each would begin in the text."""
        own = F.filter(offsets, lambda o: o["pair"] == place["pair"])
        return F.transform(own, lambda o: F.struct((place["at"] - o["at"]).alias("start"), o["template"].alias("template")))

    def compared(begin: Column) -> Column:
        other = F.get(template, begin["template"])
        first = F.greatest(begin["start"], F.lit(0))
        words = F.slice("_words", first + 1, other["words"] - (first - begin["start"]))
        pairs = F.array_distinct(bigrams(words))
        return F.struct(F.size(F.array_intersect(pairs, other["pairs"])).alias("shared"), F.size(pairs).alias("n"), other.alias("other"), words.alias("words"))

    def match(found: Column) -> Column:
        return F.struct(
            found["shared"].alias("shared"),
            (found["shared"] * 2.0 / (found["n"] + F.size(found["other"]["pairs"]))).alias("dice"),
            found["other"]["licence"].alias("licence"),
            F.array_join(found["words"], " ").alias("passage"),
        )

    telling = F.transform(bigrams(F.col("_words")), lambda pair, at: F.when(pair.isin(list(places)), F.struct(pair.alias("pair"), at.alias("at"))))
    near = F.filter("_compared", lambda c: c["n"].between(F.size(c["other"]["pairs"]) * low, F.size(c["other"]["pairs"]) / low))
    matches = F.array_distinct(F.filter(F.transform(near, match), lambda m: m["dice"] >= min_dice))
    order = F.transform(
        matches, lambda m: F.struct((-m["shared"]).alias("a"), (-m["dice"]).alias("b"), m["licence"].alias("c"), m.alias("match"))
    )
    found = (
        docs.select(F.col(id_col), normalised_words(F.coalesce(F.col(text_col), F.lit(""))).alias("_words"))
        .withColumn("_places", F.array_compact(telling))
        .withColumn("_begins", F.array_distinct(F.flatten(F.transform("_places", starts))))
        .withColumn("_compared", F.transform("_begins", compared))
        .withColumn("matches", F.transform(F.array_sort(order), lambda m: m["match"]))
    )
    top = F.get("matches", F.lit(0))
    return found.select(id_col, top["licence"].alias("licence"), top["dice"].alias("dice"), "matches")
