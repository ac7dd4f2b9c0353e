"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from wxarchive.session import new_output_folder

#: Where ``saved`` wrote each table that is still in use.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later stages that lose an executor reread the files instead of repeating the work.
    """
    path = new_output_folder(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Deletes the files of a table that ``saved`` returned. Nothing may read it afterwards."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def saved_in_buckets(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` written once to the shared folder, dealt into buckets by ``key``.

    Joins on ``key`` bring the other side to these rows, which needn't be shuffled again.
    """
    spark = df.sparkSession
    path = new_output_folder(spark, name)
    table = path.rpartition("/")[2].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    return spark.table(table)
