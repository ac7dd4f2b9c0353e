"""Threshold-scaled sketches of documents: mergeable, and fit for texts of unequal length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.operators.joins import bounded_broadcast

#: Characters between words, as a class of a regular expression and as a plain string.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"


def with_sketch(df: DataFrame, text_col: str, out: str, words: int = 5, one_in: int = 8) -> DataFrame:
    """``df`` with array ``out``: the sorted hashes of a text's word shingles that lie below a
    fixed fraction (1 / ``one_in``) of the hash range.

    The threshold is the same for every text, so the union of two sketches is the sketch of
    the two texts together, and the share of one sketch found in another estimates
    containment however unequal the lengths are. A text of fewer than ``words`` words is one
    shingle. If no hash lies below the threshold, the smallest one stands for the text. A null
    text or one without words has an empty sketch.
    """
    limit = -(1 << 63) + (1 << 64) // one_in
    trimmed = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPACE_CHARACTERS))
    hashed = F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, SPACES), lambda word: F.xxhash64(word))
    )
    places = F.sequence(F.lit(1), F.greatest(F.size("_words") - (words - 1), F.lit(1)))
    shingles = F.when(F.size("_words") > 0, F.transform(places, lambda i: F.xxhash64(F.slice("_words", i, words))))
    low = F.filter("_shingles", lambda h: h < limit)
    return (
        df.withColumn("_words", hashed)
        .withColumn("_shingles", F.coalesce(shingles, F.array().cast("array<bigint>")))
        .withColumn("_low", F.array_sort(F.array_distinct(low)))
        .withColumn(
            out,
            F.when((F.size("_low") > 0) | (F.size("_shingles") == 0), F.col("_low")).otherwise(
                F.array(F.array_min("_shingles"))
            ),
        )
        .drop("_words", "_shingles", "_low")
    )


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(sketch, F.hex), " ")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have (Jaccard); 1 for two
    empty sketches."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def with_next(df: DataFrame, id_col: str, columns: list[str], rows_per_bucket: int = 2_000) -> DataFrame:
    """``df`` with ``next``, a struct of ``columns`` of the row with the next smaller id; the
    smallest id is followed by the largest.

    Rows are dealt into buckets of equal id width and ordered within each. The first row of
    every bucket is also sent to the bucket before it, so no row needs more than its bucket.
    Rows that repeat an id follow each other in the order of ``columns``. Rows with a null id
    are left out.
    """
    known = df.where(F.col(id_col).isNotNull())
    low, high, n = known.agg(F.min(id_col), F.max(id_col), F.count(F.lit(1))).first()
    n_buckets = max(1, (n or 0) // rows_per_bucket)
    width = float(max(1, (high or 0) - (low or 0) + 1)) / n_buckets
    bucket = F.floor((F.col(id_col).cast("double") - float(low or 0)) / width)
    dealt = known.withColumn("_bucket", bucket).withColumn("_guest", F.lit(0))
    tops = known.groupBy(bucket.alias("_of")).agg(F.max(id_col).alias("_top"))
    order = Window.orderBy("_of")
    host = F.coalesce(F.lead("_of").over(order), F.first("_of").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    guests = (
        known.join(bounded_broadcast(tops.select("_top", host.alias("_bucket"))), F.col(id_col) == F.col("_top"))
        .drop("_top")
        .withColumn("_guest", F.lit(1))
    )
    following = Window.partitionBy("_bucket").orderBy("_guest", F.desc(id_col), *columns)
    return (
        dealt.unionByName(guests)
        .withColumn("next", F.lead(F.struct(*columns)).over(following))
        .where("_guest = 0")
        .drop("_bucket", "_guest")
    )
