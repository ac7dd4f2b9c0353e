"""Season classifier: features, a repeatable sample and split, exact k-nearest-neighbour
prediction on wind speed, and its evaluation.

The classifier works on the single feature ``value``. Training rows are reduced to one
row per distinct value with per-season counts, and test rows to their distinct values,
so the neighbour search joins summaries whose size depends on the number of distinct
values, not on the number of rows. It gives the same answer as comparing every test row
with every training row.
"""

from __future__ import annotations

import math
import sys

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.functions import observation_month, season
from wxarchive.operators.joins import bounded_broadcast
from wxarchive.schema import SEASONS, WIND_SPEED


def season_features(wind: DataFrame) -> DataFrame:
    """Wind speed rows with a valid date, labelled with month and season."""
    rows = wind.where((F.col("element") == WIND_SPEED) & F.col("obs_date").isNotNull())
    month = observation_month("obs_date")
    return rows.select("station_id", "obs_date", "value", month.alias("month"), season(month).alias("season"))


def hemisphere_season(season_col: F.Column | str, latitude: F.Column | str) -> F.Column:
    """The season in the station's own hemisphere: south of the equator spring and autumn
    swap, and so do summer and winter (1<->3, 2<->4). Unknown latitudes keep the label."""
    s = F.col(season_col) if isinstance(season_col, str) else season_col
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    return F.when(lat < 0, (s + 1) % 4 + 1).otherwise(s).cast("int")


def sample_hash(seed: str = "1") -> F.Column:
    """Lower-case hex MD5 of ``seed|station_id|yyyy-MM-dd``: a per-row key that depends on
    the row alone, so a sample drawn by it does not depend on partitioning."""
    text = F.concat(F.lit(f"{seed}|"), F.col("station_id"), F.lit("|"), F.date_format("obs_date", "yyyy-MM-dd"))
    return F.md5(text)


def sample_rows(df: DataFrame, n: int = 500, seed: str = "1") -> DataFrame:
    """Exactly ``n`` rows (all if fewer), the lowest by the row hash then value (nulls
    first), with their rank. A distributed top-n: each partition keeps its best n."""
    keyed = df.withColumn("_h", sample_hash(seed))
    order = [F.col("_h").asc(), F.col("value").asc_nulls_first()]
    top = keyed.orderBy(*order).limit(int(n))
    return top.withColumn("sample_rank", F.row_number().over(Window.orderBy(*order)).cast("int")).drop("_h")


def season_sample_split(features: DataFrame, n: int = 500, n_train: int = 300, seed: str = "1") -> DataFrame:
    """A repeatable sample of ``n`` labelled rows: ranks 1..n_train train, the rest test."""
    sample = sample_rows(features, n, seed)
    split = F.when(F.col("sample_rank") <= int(n_train), F.lit("train")).otherwise(F.lit("test"))
    return sample.select("station_id", "obs_date", "value", "season", split.alias("split"), "sample_rank")


def hash_split(features: DataFrame, test_fraction: float = 0.4, seed: str = "1") -> DataFrame:
    """Every row marked 'test' when the first 8 hex digits of its hash, as an integer, are
    below ``test_fraction * 16^8``, else 'train'."""
    prefix = F.conv(F.substring(sample_hash(seed), 1, 8), 16, 10).cast("long")
    split = F.when(prefix < F.lit(test_fraction * 16**8), F.lit("test")).otherwise(F.lit("train"))
    return features.withColumn("split", split)


def _vote(labels) -> F.Column:
    """The label with the most votes; a tie goes to the lowest label."""
    best = F.greatest(*[F.struct(F.col(f"v{s}").alias("votes"), F.lit(-s).alias("neg")) for s in labels])
    return (-best["neg"]).cast("int")


def knn_predict_values(train: DataFrame, test_values: DataFrame, ks=(1,), labels=SEASONS) -> DataFrame:
    """Predicted label for each distinct test value ``q`` and each ``k`` in ``ks``.

    The neighbours of ``q`` are all training rows whose |value - q| is at most the k-th
    smallest such difference (rows tied there are all admitted); the most frequent label
    among them wins, a tie going to the lowest label.

    Training values are cut into buckets of similar numbers of distinct values, each with at
    least the largest ``k`` training rows. Every value beyond the bucket next to a test value's own is
    farther away than that whole bucket, so these three buckets hold all neighbours.
    """
    ref = train.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("season") == s).alias(f"c{s}") for s in labels]
    )
    ref = ref.checkpoint()
    queries = test_values.where(F.col("value").isNotNull()).select(F.col("value").cast("double").alias("q")).distinct()
    buckets = value_buckets(ref, max(ks))
    place = F.col("bucket").cast("int")
    probes = buckets.setInputCol("q").transform(queries).select("q", F.explode(F.array(place - 1, place, place + 1)).alias("b"))
    refs = buckets.setInputCol("value").transform(ref.withColumn("value", F.col("value").cast("double"))).withColumn("b", place)
    near = probes.join(refs, "b").withColumn("dist", F.abs(F.col("value") - F.col("q")))
    per_distance = near.groupBy("q", "dist").agg(F.sum("n").alias("n"), *[F.sum(f"c{s}").alias(f"c{s}") for s in labels])
    closer = Window.partitionBy("q").orderBy("dist").rowsBetween(Window.unboundedPreceding, -1)
    per_distance = per_distance.withColumn("closer", F.coalesce(F.sum("n").over(closer), F.lit(0)))
    return (
        per_distance.select("*", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
        .where(F.col("closer") < F.col("k"))
        .groupBy("q", "k")
        .agg(*[F.sum(f"c{s}").alias(f"v{s}") for s in labels])
        .select("q", "k", _vote(labels).alias("predicted"))
    )


def value_buckets(ref: DataFrame, min_rows: int, distinct: int = 64, most: int = 4096) -> Bucketizer:
    """Buckets of about ``distinct`` rows of ``ref`` (``value``, and ``n``, how often it occurs), at most
    ``most`` of them, joined until each holds at least ``min_rows`` occurrences."""
    parts = min(most, ref.count() // distinct + 1)
    cuts = sorted(set(ref.approxQuantile("value", [i / parts for i in range(1, parts)], 0.25 / parts))) if parts > 1 else []
    fine = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="value", outputCol="bucket") if cuts else None
    splits = [-math.inf]
    if fine:
        rows = dict(fine.transform(ref).groupBy(F.col("bucket").cast("int")).agg(F.sum("n")).collect())
        held, left = 0, sum(rows.values())
        for i, cut in enumerate(cuts):
            held += rows.get(i, 0)
            left -= rows.get(i, 0)
            if held >= min_rows and left >= min_rows:
                splits.append(cut)
                held = 0
    # a bucketizer needs two buckets; values never reach the last one here
    return Bucketizer(splits=[*splits, *([] if len(splits) > 1 else [sys.float_info.max]), math.inf], outputCol="bucket")


def knn_classify(train: DataFrame, test: DataFrame, k: int = 1, labels=SEASONS, ks=None) -> DataFrame:
    """Test rows (with non-null value) with ``k`` and their ``predicted`` label; one row
    per test row and k when several ``ks`` are given."""
    ks = tuple(ks) if ks is not None else (int(k),)
    rows = test.where(F.col("value").isNotNull())
    by_value = knn_predict_values(train, rows.select("value"), ks, labels).withColumnRenamed("q", "value")
    return rows.join(bounded_broadcast(by_value), "value", "inner")


def season_predictions(split: DataFrame, ks=(1, 3)) -> DataFrame:
    """Predictions for the test rows of a sample split, for each ``k``."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    pred = knn_classify(train, test, ks=ks)
    return pred.select("sample_rank", F.col("k").cast("int").alias("k"), "value", F.col("season").alias("actual"), "predicted")


def confusion_matrix(predictions: DataFrame, ks=(1, 3), labels=SEASONS) -> DataFrame:
    """Test rows by k, predicted and actual label; every cell of the label grid, zeros included."""
    spark = predictions.sparkSession
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"),
    ).select(
        "k",
        F.explode(F.array(*[F.lit(s) for s in labels])).alias("predicted"),
    ).select("k", "predicted", F.explode(F.array(*[F.lit(s) for s in labels])).alias("actual"))
    counts = predictions.groupBy("k", "predicted", "actual").agg(F.count(F.lit(1)).alias("row_count"))
    return grid.join(counts, ["k", "predicted", "actual"], "left").select(
        F.col("k").cast("int"),
        F.col("predicted").cast("int"),
        F.col("actual").cast("int"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Per k: test rows, correct predictions and their share."""
    return predictions.groupBy(F.col("k").cast("int").alias("k")).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("predicted") == F.col("actual")).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def prediction_counts(predictions: DataFrame) -> DataFrame:
    """Test rows per k and predicted label."""
    return predictions.groupBy(F.col("k").cast("int").alias("k"), F.col("predicted").cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def speed_summary_by_season(rows: DataFrame, exact: bool = True, sketch_accuracy: int = 10000) -> DataFrame:
    """Minimum, quartiles and maximum of value per season.

    ``exact`` quartiles interpolate linearly between order statistics at p*(n-1); they
    hold each season's values in one task, which suits a sample. For a whole table pass
    ``exact=False``: the quartiles then come from mergeable sketches (values of the data
    within ``n / sketch_accuracy`` ranks) and nothing is gathered.
    """
    probs = [0.25, 0.5, 0.75]
    quartiles = F.percentile("value", probs) if exact else F.percentile_approx("value", probs, sketch_accuracy)
    q = rows.where(F.col("value").isNotNull()).groupBy("season").agg(
        F.min("value").alias("min_speed"),
        quartiles.alias("q"),
        F.max("value").alias("max_speed"),
    )
    return q.select(
        F.col("season").cast("int"),
        "min_speed",
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"),
        "max_speed",
    )
