"""Feature encoding: a frozen vocabulary, indicator rows and feature vectors.

The feature list is eight numeric columns followed by one indicator per level
of each category column (driver, team, circuit, country), levels in their own
sort order with each column's first level dropped.  It is a table that Spark
numbers in place (:func:`vocabulary_table`), and encodings join it.  Only the
logistic model's encoder holds it as a list (:class:`Vocabulary`), beside the
one coefficient per feature that such a model has anyway.

For that model, entries are encoded as sparse vectors by a frozen
``CountVectorizerModel`` over indicator tokens, so a level outside the
vocabulary (unseen, null or the dropped first level) encodes as zeros without
any special case, and scoring data is aligned to the training features by
construction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .history import history_positions

CATEGORY_COLUMNS = ("driverRef", "constructor_name", "circuitId", "country")
NUMERIC_SOURCES = {"qpos": "qpos_filled"}
NUMERIC_COLUMNS = ("year", "round", "grid", "qpos", "driver_points_lN", "team_points_lN",
                   "driver_podiumrate_lN", "team_podiumrate_lN")
NUMERIC_CATEGORIES = ("circuitId",)
TOKENS = "_tokens"

VOCABULARY_SCHEMA = "position int, feature string, source string, level string"


@dataclass(frozen=True)
class Vocabulary:
    """The ordered feature list of a model."""

    numeric: tuple[str, ...]
    indicators: tuple[tuple[str, str], ...]  # (source column, level text)

    @property
    def indicator_names(self) -> list[str]:
        return [f"{src}_{level}" for src, level in self.indicators]

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + self.indicator_names

    def positions(self, source: str) -> range:
        """Where the indicators of one category column stand in the feature list."""
        own = [i for i, (column, _) in enumerate(self.indicators, len(self.numeric)) if column == source]
        return range(own[0], own[-1] + 1) if own else range(0)

    def largest_category(self) -> str:
        return max(CATEGORY_COLUMNS, key=lambda column: len(self.positions(column)))

    def rows(self) -> list[tuple]:
        out = [(i, name, "numeric", None) for i, name in enumerate(self.numeric)]
        base = len(self.numeric)
        for j, (src, level) in enumerate(self.indicators):
            out.append((base + j, f"{src}_{level}", src, level))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), VOCABULARY_SCHEMA)

    @staticmethod
    def from_frame(df: DataFrame) -> Vocabulary:
        rows = sorted(df.collect(), key=lambda r: r["position"])
        numeric = tuple(r["feature"] for r in rows if r["source"] == "numeric")
        indicators = tuple((r["source"], r["level"]) for r in rows if r["source"] != "numeric")
        return Vocabulary(numeric, indicators)


def numeric_column(feature: str) -> str:
    """The table column holding a numeric feature."""
    return NUMERIC_SOURCES.get(feature, feature)


def _stacked_levels(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    parts = [
        F.struct(
            F.lit(i).alias("_src_order"),
            F.lit(c).alias("source"),
            F.col(c).cast("string").alias("level"),
            (F.col(c).cast("bigint") if c in NUMERIC_CATEGORIES else F.lit(None).cast("bigint")).alias("_num"),
        )
        for i, c in enumerate(categories)
    ]
    return df.select(F.inline(F.array(*parts))).where(F.col("level").isNotNull())


def vocabulary_table(df: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS,
                     categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """The feature list of ``df`` as a (position, feature, source, level) table.

    Levels sort in their own type (text by code point, ids as numbers) and each
    column's first is dropped.  They are numbered where they lie, by ranges, so
    no task and no list holds all levels of a column.
    """
    levels = history_positions(_stacked_levels(df, categories).distinct(), "source", ("_num", "level"), "_place")
    sizes = levels.groupBy("source", "_src_order").agg((F.count(F.lit(1)) - 1).alias("_size"))
    before = Window.orderBy("_src_order").rowsBetween(Window.unboundedPreceding, -1)  # one row for each column
    starts = sizes.select("source", (F.coalesce(F.sum("_size").over(before), F.lit(0)) + len(numeric)).alias("_start"))
    indicators = levels.where(F.col("_place") > 1).join(F.broadcast(starts), "source").select(
        (F.col("_start") + F.col("_place") - 2).cast("int").alias("position"),
        F.concat_ws("_", "source", "level").alias("feature"), "source", "level")
    numbers = df.sparkSession.createDataFrame(
        [(i, name, "numeric", None) for i, name in enumerate(numeric)], VOCABULARY_SCHEMA)
    return numbers.unionByName(indicators)


def build_vocabulary(df: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS,
                     categories: Sequence[str] = CATEGORY_COLUMNS) -> Vocabulary:
    """:func:`vocabulary_table` as the list that an encoder needs."""
    return Vocabulary.from_frame(vocabulary_table(df, numeric, categories))


def indicator_rows(df: DataFrame, vocab: DataFrame, key: Sequence[str],
                   categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row (key..., feature, value=1.0) per entry and vocabulary indicator
    equal to the entry's level.  ``vocab`` is the vocabulary table."""
    parts = [F.struct(F.lit(c).alias("source"), F.col(c).cast("string").alias("level")) for c in categories]
    stacked = df.select(*key, F.inline(F.array(*parts))).where(F.col("level").isNotNull())
    ind = vocab.where(F.col("source") != "numeric").select("source", "level", "feature")
    return stacked.join(ind, ["source", "level"], "inner").select(*key, "feature", F.lit(1.0).alias("value"))


def feature_scales(train: DataFrame, vocab: DataFrame, key: Sequence[str],
                   numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Population standard deviation of every feature over ``train`` rows, and
    the scale used for it (the deviation, or 1.0 when it is 0, as for a level
    never seen in training).  An indicator's deviation is sqrt(p * (1 - p))
    for its share p of training rows, from one count per level."""
    spark = train.sparkSession
    moments = train.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.stddev_pop(F.col(numeric_column(f)).cast("double")).alias(f) for f in numeric],
    ).first()
    n_train = max(int(moments["_n"]), 1)
    numeric = spark.createDataFrame(
        [(f, float(moments[f] or 0.0)) for f in numeric], "feature string, std double")
    counts = indicator_rows(train, vocab, key).groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    share = F.coalesce(F.col("_k"), F.lit(0)).cast("double") / F.lit(float(n_train))
    indicators = (
        vocab.where(F.col("source") != "numeric").select("feature")
        .join(counts, "feature", "left")
        .select("feature", F.sqrt(share * (F.lit(1.0) - share)).alias("std"))
    )
    both = numeric.unionByName(indicators)
    return both.withColumn("scale", F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0)))


def numeric_rows(df: DataFrame, key: Sequence[str], numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Non-zero numeric features as (key..., feature, value) rows."""
    parts = [F.struct(F.lit(f).alias("feature"), F.col(numeric_column(f)).cast("double").alias("value"))
             for f in numeric]
    return df.select(*key, F.inline(F.array(*parts))).where(
        F.col("value").isNotNull() & (F.col("value") != 0))


def token_sql(categories: Sequence[str] = CATEGORY_COLUMNS) -> str:
    tokens = ", ".join(f"concat('{c}_', CAST({c} AS STRING))" for c in categories)
    return f"SELECT *, array_compact(array({tokens})) AS {TOKENS} FROM __THIS__"


def encoder_stages(vocabulary: Vocabulary, output: str = "features") -> list:
    """Stages that turn feature-table rows into a sparse feature vector in
    vocabulary order."""
    tokens = SQLTransformer(statement=token_sql())
    onehot = CountVectorizerModel.from_vocabulary(vocabulary.indicator_names or ["_none_"],
                                                 inputCol=TOKENS, outputCol="_onehot", binary=True)
    numeric_cols = [numeric_column(f) for f in vocabulary.numeric]
    assemble = VectorAssembler(inputCols=numeric_cols + ["_onehot"], outputCol=output, handleInvalid="error")
    return [tokens, onehot, assemble]


def scaling_stage(vocabulary: Vocabulary, scales: dict[str, float], input_col: str = "features",
                  output: str = "scaled") -> ElementwiseProduct:
    """Divide each feature by its scale, without centring."""
    factors = np.array([1.0 / scales.get(name, 1.0) for name in vocabulary.names], dtype=float)
    return ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol=input_col, outputCol=output)
