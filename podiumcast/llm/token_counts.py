"""Count the tokens of every document in flat token files without an index.

Such a file is nothing but token ids, an end-of-document id after each
document.  Blocks of a file are searched for that id in parallel and in one
vectorised pass; a prefix scan over the blocks' short summaries then tells each
block where the document begins that reaches into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import working_table


def token_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """Flat token files as ``file, block, content``, in blocks of ``block_bytes``,
    a multiple of the id width.  Spark reads a file as one value, so files must
    stay below 2 GB and should fit an executor several times."""
    files = spark.read.format("binaryFile").load(path)
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))
    return files.where("length > 0").select(F.col("path").alias("file"), "content", F.explode(blocks).alias("block")).select(
        "file", "block", F.substring("content", (F.col("block") * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("content"))


def count_document_tokens(blocks: DataFrame, end_id: int, id_bytes: int = 4) -> DataFrame:
    """``file, doc_index, start, n_tokens, complete`` of every document.

    ``blocks`` holds ``file``, ``block`` (its order in the file) and ``content``
    (whole little-endian ids of ``id_bytes`` bytes); other columns are ignored.
    ``doc_index`` counts a file's documents from 0, ``start`` is the first
    token's place in the file and ``n_tokens`` leaves the end id out.  Tokens
    after the last end id form a document that is not ``complete``.  Null and
    empty blocks hold no tokens.  The blocks are read once, and what was found in
    them is stored.  Two blocks with one number in a file are an
    error of the input and are read one after the other.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(content or b"", f"<u{id_bytes}") for content in batch["content"]]
            yield batch[["file", "block"]].assign(
                size=[len(x) for x in ids], ends=[np.flatnonzero(x == end_id) for x in ids])

    kind = blocks.schema["file"].dataType.simpleString()
    found = working_table(blocks.select("file", F.col("block").cast("long"), "content").mapInPandas(
        search, f"file {kind}, block long, size long, ends array<long>"), "token-ends")

    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumns({
        "ends": F.transform("ends", lambda end: end + F.col("at")),
        "doc_index": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        "last": F.lead("block").over(order).isNull(),
    }).withColumn("start", F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(before) + 1,
                                      F.lit(0)))
    # The file's end closes a last document that has no end id.
    tail = F.when(F.col("last"), F.col("at") + F.col("size"))
    starts = F.concat(F.array("start"), F.transform("ends", lambda end: end + 1))
    documents = placed.select("file", "doc_index", tail.alias("tail"), F.posexplode(F.arrays_zip(
        starts.alias("start"), F.concat("ends", F.array(F.lit(None).cast("long"))).alias("end"))))
    end = F.coalesce("col.end", "tail")
    return documents.where(F.col("col.end").isNotNull() | (F.col("tail") > F.col("col.start"))).select(
        "file", (F.col("doc_index") + F.col("pos")).alias("doc_index"), F.col("col.start").alias("start"),
        (end - F.col("col.start")).alias("n_tokens"), F.col("col.end").isNotNull().alias("complete"))
