"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns they got.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wxarchive.llm.jobs import fold, tokenizer_content
from wxarchive.llm.language import fit_languages, identify_languages
from wxarchive.llm.mixing import mix_sources, mixed_documents
from wxarchive.llm.near_duplicates import near_duplicates
from wxarchive.llm.packing import pack_documents
from wxarchive.llm.quality import fit_quality, score_quality
from wxarchive.llm.storage import saved
from wxarchive.sources.tables import read_table


def _where(docs: DataFrame, judged: Callable[[DataFrame, str], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on what ``judged`` adds to them; columns
    of ``docs`` that are named like an added one stay as they are."""
    own = [f"doc_{name}" for name in docs.columns]
    return judged(docs.toDF(*own), "doc_text").where(condition).select(*own).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts without letters and texts that no known language's model accepts."""
    fitted = fit_languages(docs, learn=fold(4) != 2)
    return _where(docs, lambda rows, text: identify_languages(rows, fitted, text), "accepted")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are likely bad by the labels learned from; doubtful ones stay."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"), learn=fold(3) != 1)
    return _where(docs, lambda rows, text: score_quality(rows, model, text), "score >= 0.3")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-equal texts."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source's share of words, repeating documents or leaving them out."""
    return mixed_documents(docs, mix_sources(docs, weights=(3, 1, 2), share=1.5, max_epochs=2))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the token pieces of all documents into sequences of at most 2048 tokens, with their ids."""
    return pack_documents(docs, tokenizer_content(), room=2048, with_ids=True)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixture", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
