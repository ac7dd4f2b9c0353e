"""Mixes of sources in which each source supplies a set number of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.ranking import running_totals
from wxarchive.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of ``text`` between spaces and the control characters 0x09 to 0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word, with its spacing."""
    pieces = F.regexp_extract_all(text, F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, the words each supplies.

    The sources in code point order, null last, take ``weights`` in turn. Together they supply
    ``share`` times all words, in proportion to weight. No source supplies more than
    ``max_epochs`` times its own words; what it can't supply is shared among the others by
    weight until none is above its limit.
    """
    placed = running_totals(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"])
    turn = F.expr(f"int(position % {len(weights)}) + 1")
    weighted = saved(
        placed.select(
            "source",
            "source_size",
            F.element_at(F.array(*map(F.lit, map(float, weights))), turn).alias("weight"),
            (F.col("source_size") * float(max_epochs)).alias("most"),
        ),
        "source-weights",
    )
    budget = float(weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]) * share
    per_weight, full = 0.0, -1
    while True:
        at_most = F.col("weight") * per_weight >= F.col("most")
        x = weighted.agg(
            F.count_if(at_most).alias("full"),
            F.coalesce(F.sum(F.when(at_most, F.col("most"))), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~at_most, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if x["full"] == full or not x["weight"]:
            break
        full, per_weight = x["full"], (budget - x["given"]) / x["weight"]
    return weighted.select("source", "source_size", F.least("most", F.col("weight") * per_weight).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """How many words of every document a mix of weighted sources takes.

    Each document gets a hash-random key. The rows are sorted by source and key, running
    totals of words give each document its stretch of its source's words, and the mix takes
    the words up to the source's target (see ``source_targets``). A target above the
    source's own size starts another epoch over the same order. The document at the cut is
    taken in part, so every source supplies its target to the word.

    Empty and null texts have size 0 and none is taken. Repeated rows count each time. A null
    source is a source of its own. Reruns take the same words.

    Returns ``id_col``, ``size``, ``source_size``, ``target`` and ``taken``.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
    )
    ranked = running_totals(rows, ["source", "key", "id", "size"], total="size")
    sources = saved(
        ranked.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("first")), "sources"
    )
    cuts = source_targets(sources.drop("first"), weights, share, max_epochs).alias("cut")
    cuts = cuts.join(sources.alias("s"), F.col("cut.source").eqNullSafe(F.col("s.source"))).select(
        F.col("cut.source").alias("of"), "cut.source_size", "target", "first"
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - epochs * F.col("source_size") - (F.col("before") - F.col("first"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last))
    return ranked.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a mix, with the columns of ``docs``: one row for every time that a
    document is taken, its text cut after the last word where it is taken in part.

    ``mix`` is the result of ``mix_sources``. Rows that share an id are taken alike.
    """
    plan = mix.where("taken > 0").select(
        F.col(id_col).alias("_id"), F.expr("taken div size").alias("_whole"), F.expr("taken % size").alias("_part")
    )
    plan = plan.dropDuplicates(["_id"])
    text = F.col(text_col)
    part = F.when(F.col("_part") > 0, F.array(first_words(text, F.col("_part")))).otherwise(F.array().cast("array<string>"))
    texts = F.concat(F.array_repeat(text, F.col("_whole").cast("int")), part)
    return (
        docs.join(plan, F.col(id_col) == F.col("_id"))
        .withColumn("_text", F.explode(texts))
        .select(*(F.col("_text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns))
    )
