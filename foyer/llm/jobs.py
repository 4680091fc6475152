"""Jobs over the stored text, page and vector tables: one function of (spark, root) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foyer.llm import (exact_dedup, hilbert_neighbours, importance_resampling, line_dedup, packing, page_text,
                       quality_attention, repeated_passages, sentencepiece_bpe, shingle_join, warc)
from foyer.session import run_dir
from foyer.sources.tables import read_table


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article's text of every page."""
    return page_text.extract_text(read_table(spark, root, "pages"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more on runs of four words."""
    return shingle_join.similar_documents(read_table(spark, root, "documents"), words=4, share=(85, 100))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the lines that resemble an earlier line of any document."""
    return line_dedup.line_duplicates_by_document(read_table(spark, root, "documents"))


def held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept for testing: a fourth of all, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality_attention.AttentionModel:
    """A quality model trained on the labels that aren't held out."""
    return quality_attention.fit(docs, read_table(spark, root, "labels").filter(~held_out()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    docs = read_table(spark, root, "documents")
    scores = quality_attention.score_documents(docs, quality_model(spark, docs, root))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= quality_attention.GOOD).cast("int").alias("predicted"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return warc.archive_pages(read_table(spark, root, "pages"), run_dir(spark, "archives")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_ids(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded with the vocabulary in ``model_file``
    (by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names)."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_bpe.encode_documents(read_table(spark, root, "documents"), model_file, with_ids=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, root, "embeddings")
    return hilbert_neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A fourth of the documents, drawn so that they resemble the benchmark's texts."""
    return importance_resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
