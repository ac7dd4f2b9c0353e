"""The corpus operators applied to the tables of one folder: ``job(spark, tables_dir)``.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm.fingerprints import fingerprint, likeness, with_next, with_sketch
from wxarchive.llm.language import fit_languages, identify_languages
from wxarchive.llm.licences import scan_licences
from wxarchive.llm.mixing import mix_sources
from wxarchive.llm.near_duplicates import near_duplicates
from wxarchive.llm.neighbours import nearest_neighbours
from wxarchive.llm.packing import pack_documents
from wxarchive.llm.quality import fit_quality, score_quality
from wxarchive.llm.sharding import interleave_shards
from wxarchive.llm.storage import saved
from wxarchive.llm.text_arrays import with_columns
from wxarchive.llm.warc import read_archives, write_archives
from wxarchive.llm.whitening import fit_whitening, identity_error, whiten
from wxarchive.llm.word_model import score_texts
from wxarchive.session import new_output_folder
from wxarchive.sources.tables import read_table


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_content(path: str | None = None) -> str:
    """A tokenizer's JSON file; by default the byte-level one of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four parts of them."""
    docs = read_table(spark, tables_dir, "documents")
    fitted = fit_languages(docs, learn=fold(4) != 2)
    found = identify_languages(docs.select("doc_id", "text"), fitted, keep=["doc_id"])
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_char", "accepted")


def page_of(record: str) -> Column:
    """The page id in a record's name; null where there is no record."""
    return F.regexp_extract(record, r"urn:page:(-?[0-9]+)", 1).try_cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder and read back from there."""
    pages = read_table(spark, tables_dir, "pages")
    folder = new_output_folder(spark, "warc")
    archives = write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), folder)
    records = read_archives(archives, with_payload=False)
    return records.select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
        "url",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two of three parts."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"), learn=fold(3) != 1)
    scored = score_quality(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of the same mixture, with equal row counts."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select(
        F.col("doc_id").alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    shards = interleave_shards(docs, 8)
    return shards.join(sizes, F.col("doc_id") == F.col("id")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy ends in the beginning of the next document instead of its own last third.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    third = F.expr("char_length(text) div 3").cast("int")
    edited = F.concat(F.left("text", n - third), F.left("next.text", third))
    rows = with_next(with_sketch(docs, "text", "sketch"), "doc_id", ["text", "sketch"]).select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", F.col("next.sketch").alias("next_sketch")
    )
    return with_sketch(rows, "edited", "edited_sketch").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3, 1 and 2 in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), is_query=F.col("vec_id") % 100 == 0)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences stated or quoted in each document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_content(), room=2048)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector on the 32 directions in which the vectors, rounded down to 64ths, vary most.

    Vectors that are null or hold a null or non-finite entry are left out, and so are those of
    another length than most. ``deviation`` is null where it doesn't fit a long.
    """
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps = F.transform("vector", lambda c: F.floor(c * 64) + 1_000_000)
    rows = saved(rows.where(finite & (F.size("vector") > 0)).select("vec_id", steps.alias("vector")), "vectors-in-steps")
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (usual["length"] if usual else 0))
    fitted = fit_whitening(rows)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    found = fitted.moments
    rows = with_columns(rows, {"deviation": "long"}, lambda batch: {"deviation": found.deviations(batch.column("vector"))})
    whitened = whiten(rows, fitted)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(fitted.explained.tolist()), F.col("place") + 1).alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document's text, learned from four of five parts of them."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), learn=fold(5) != 1)
    return scored.withColumn("held_out", fold(5) == 1)
