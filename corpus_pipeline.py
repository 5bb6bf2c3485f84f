"""Turn raw documents into packed training sequences.

Each stage works on all that the one before it kept, and is stored before the
next one reads it: poor documents go, one document of each near-duplicate group
stays, credentials are blanked, sources are mixed to their target weights, and
what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podiumcast.llm.mixing import document_units, mix_sources, ticket, with_copies
from podiumcast.llm.packing import pack_pieces, token_pieces
from podiumcast.llm.quality import keep_good_documents
from podiumcast.llm.secret_scan import redacted
from podiumcast.llm.simhash import fingerprint, near_duplicate_groups
from podiumcast.llm.tables import text_key, working_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects; null and empty texts are too short."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates."""
    groups = near_duplicate_groups(docs.withColumn("fingerprint", fingerprint(F.col("text"))))
    return groups.where("keeper").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return docs.withColumn("text", redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents up to its target, repeated where the mix repeats them."""
    draw = ticket(F.col("doc_id"), text_key(F.col("text")))
    taken = with_copies(docs, mix_sources(document_units(docs)), draw).where("copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("col")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, with the sequence and the place in it where each piece goes."""
    return pack_pieces(working_table(token_pieces(docs), "token-pieces"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secret scan", blank_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = working_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
