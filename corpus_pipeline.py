"""From raw documents to packed training sequences, in stages that keep all clean text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm import language, line_dedup, packing, secret_scan, simhash
from authlens.llm.queries import vocabulary_file
from authlens.llm.tables import stored
from authlens.plans.workspace import new_table_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that labelled documents have; fill
    in missing languages."""
    found = language.identify(docs, language.train(docs, F.lit(True)))
    kept = docs.select(F.struct("*").alias("doc"), found.alias("found")).where(~F.col("found.fits_none"))
    lang = F.coalesce("doc.lang", "found.lang_pred").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


# Documents of which less than this share is left were copies, apart from small changes.
LEAST_LEFT = 0.2


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents that are hardly more than
    such passages: what an edited copy would leave is no text of its own."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    cut = line_dedup.remove_repeated_chunks(whole)
    left = cut.where((F.col("removed_chunks") == 0) | (F.length("text") > LEAST_LEFT * F.length("doc.text")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return left.select(*[new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows with one id, or all without, one stays; a row with an id goes before one without.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered_documents")
    place = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row").alias("doc_id")
    groups = simhash.near_duplicates(rows.select(place, "doc.text"), shingle=3, most=2)
    gone = groups.where("doc_id != component_id").select("doc_id.row")
    return rows.join(gone, "row", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    clean = docs.withColumn("text", secret_scan.redact(docs["text"], secret_scan.train(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens with an even mixture of sources."""
    return packing.pack(docs, vocabulary_file())


STAGES = [
    ("language", known_languages),
    ("line_dedup", without_repeated_passages),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        place, out = new_table_path(spark, name), stage(spark, docs, folder)
        out.write.parquet(place)
        docs = spark.read.schema(out.schema).parquet(place)
    return docs
