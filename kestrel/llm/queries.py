"""The operators applied to whole tables with their production settings.

Each query takes the session and the folder that holds the Parquet tables.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import filter_audit, hnsw, language, licenses, line_dedup, line_quality, mtree, near_duplicates, packing, piece_codec, token_counts, toxicity
from kestrel.session import table_path

TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048
SEQUENCE_END = 1
TOXIC_FROM = 0.3
GOOD_FROM = 0.3
REPEATED_IN = 10


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tokenizer(name: str) -> bytes:
    """A tokenizer file from the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _fold(count: int):
    """A document's fold, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    documents = _table(spark, data_dir, "documents")
    model = language.learn_languages(documents.where(_fold(5) != 0))
    found = language.identify_language(documents.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits the model's context."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), read_tokenizer("piece_bpe_32k.model"), TOKEN_LIMIT, keep=["doc_id"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into training sequences without padding."""
    return packing.pack_documents(
        _table(spark, data_dir, "documents"), read_tokenizer("word_bpe_49k.json").decode(), SEQUENCE_END, SEQUENCE_TOKENS, keep=["doc_id"]
    )


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return piece_codec.round_trip_digests(_table(spark, data_dir, "documents"), read_tokenizer("piece_bpe_32k.model"), keep=["doc_id"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three of four folds of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(_fold(4) != 2)
    model = toxicity.learn_toxicity(documents, labels)
    scored = toxicity.score_toxicity(documents, model, TOXIC_FROM, keep=["doc_id"])
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of every document once lines found in many documents are gone."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    left = line_dedup.drop_repeated_lines(documents, REPEATED_IN)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices inside documents: a row for each document and licence."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), keep=["doc_id"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return hnsw.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, 10)


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    return mtree.largest_products(_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, 5)


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five document filters removes in every order, for each language."""
    counts = filter_audit.failure_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.audit_orders(counts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four of five folds of the labelled ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    model = line_quality.learn_quality(documents, labels)
    scored = line_quality.score_quality(documents, model, GOOD_FROM, keep=["doc_id"])
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")
