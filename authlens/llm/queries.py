"""The operators with production parameters, each over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm import bpe, codes, language, line_dedup, neighbours, packing, personal_data, secret_scan, simhash, warc
from authlens.plans.workspace import new_table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """Path of the byte-level BPE vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, for keeping one of each group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, most=2)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_documents(_table(spark, folder, "documents"), vocabulary_file())


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: size, digest and record type."""
    out = new_table_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), out, date="2026-07-01T00:00:00Z")
    return warc.archived_pages(spark, out)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by largest inner product."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest binary codes, exactly, for every fiftieth vector's sign code."""
    signs = codes.sign_codes(_table(spark, folder, "embeddings"))
    return codes.nearest_codes(signs, F.col("vec_id") % 50 == 0, k=10)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return line_dedup.remove_repeated_chunks(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, sources mixed evenly."""
    return packing.pack(_table(spark, folder, "documents"), vocabulary_file(), with_ids=False)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the patterns' spans, all spans."""
    docs = _table(spark, folder, "documents")
    return secret_scan.span_digests(docs, secret_scan.train(docs))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds; the other third is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify(docs, language.train(docs, ~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.lang_pred", "found.score")


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the patterns' spans, all spans."""
    return personal_data.span_digests(_table(spark, folder, "documents"))
