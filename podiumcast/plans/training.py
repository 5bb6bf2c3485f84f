"""The training run: features, split, logistic and boosted models, isotonic
calibration and threshold tuning, stored together as one run.

Each model is stored by itself, under a name made of every setting that changes
what it learns: the vocabulary (the frozen feature order), the fitted
``PipelineModel``, its calibrator and tuned thresholds, and its raw and
calibrated validation and test scores.  Model reports read those scores, so a
model is fitted once and reported on many times.

A stored model is published with a fingerprint of its input files (paths, sizes
and modification times); when the inputs change, it is fitted again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boosting, calibration, metrics
from ..operators import models as fitting
from ..operators.boosting import BoostedTrees
from ..operators.encoding import Vocabulary, feature_scales, vocabulary_table
from ..session import ensure_checkpoint_dir, output_path
from ..sources import sinks
from ..sources.readers import input_fingerprint
from .config import DEFAULT_CONFIG, RunConfig
from .features import stored_features

KEY = ("year", "round", "driverId")
LEARNED = ("logistic", "boosted")
MODEL_NAMES = ("logistic", "logistic_calibrated", "boosted", "boosted_calibrated")
SCORE_COLUMNS = ("model", "split", "year", "round", "driverId", "raceId", "circuitId", "label", "score")


@dataclass(frozen=True)
class StoredModel:
    """One fitted model with its vocabulary, calibrator, thresholds and held-out scores."""

    folder: str
    thresholds: dict[str, float]

    def part(self, name: str) -> str:
        return posixpath.join(self.folder, name)


@dataclass
class TrainedRun:
    """The fitted and stored models of one configuration."""

    spark: SparkSession
    features: DataFrame
    models: dict[str, StoredModel]
    config: RunConfig

    @property
    def thresholds(self) -> dict[str, float]:
        return {variant: t for stored in self.models.values() for variant, t in stored.thresholds.items()}

    @property
    def scores(self) -> DataFrame:
        """Raw and calibrated validation and test scores of every model."""
        return self.spark.read.parquet(*[stored.part("scores") for stored in self.models.values()])

    def vocabulary(self, model: str, spark: SparkSession | None = None) -> DataFrame:
        return (spark or self.spark).read.parquet(self.models[model].part("vocabulary"))

    def with_scores(self, model: str, rows: DataFrame, output: str = "score") -> DataFrame:
        """Add the stored model's raw probability to feature rows."""
        return scored_by(rows, self.models[model].folder, model, output)

    def load_calibrator(self, model: str) -> IsotonicRegressionModel:
        return IsotonicRegressionModel.load(self.models[model].part("calibrator"))

    def test_scores(self) -> DataFrame:
        return self.scores.where(F.col("split") == "test")


def training_run(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG,
                 models: Sequence[str] | None = None) -> TrainedRun:
    """The stored models for these inputs and settings; those missing are fitted.

    ``models`` restricts the run to the models a job needs, so that one which
    reads the logistic model never waits for the boosted fit.
    """
    wanted = models or config.models
    fingerprint = input_fingerprint(spark, data_dir)
    feats = stored_features(spark, data_dir, config)
    # The fits are independent: submitted from threads of their own, their
    # Spark jobs share the cluster instead of waiting on each other.
    with ThreadPoolExecutor(max_workers=len(wanted), thread_name_prefix="fit") as pool:
        jobs = {m: pool.submit(stored_model, spark, data_dir, feats, config, m, fingerprint) for m in wanted}
        return TrainedRun(spark, feats, {m: job.result() for m, job in jobs.items()}, config)


def stored_model(spark: SparkSession, data_dir: str, feats: DataFrame, config: RunConfig, model: str,
                 fingerprint: str) -> StoredModel:
    path = output_path(spark, data_dir, "models", f"{model}-{config.model_tag(model)}")
    found = sinks.published(spark, path, fingerprint)
    if found is None:
        folder = sinks.new_version(path)
        thresholds = fit_and_store(spark, feats, config, model, folder)
        sinks.publish(spark, path, folder, fingerprint, thresholds)
        return StoredModel(folder, thresholds)
    return StoredModel(found["folder"], found["info"])


def fit_logistic(train: DataFrame, vocab: DataFrame, counts: fitting.ClassCounts, config: RunConfig) -> PipelineModel:
    vocabulary = Vocabulary.from_frame(vocab)
    scales = {r["feature"]: float(r["scale"]) for r in feature_scales(train, vocab, KEY, vocabulary.numeric).collect()}
    return fitting.fit_logistic(train, vocabulary, scales, counts, config.logistic_c, config.logistic_max_iter, config.logistic_tol)


def fit_boosted(train: DataFrame, vocab: DataFrame, counts: fitting.ClassCounts, config: RunConfig) -> BoostedTrees:
    fit = boosting.Fit("boosted", config.numeric_features(), config.boosted_depth, config.boosted_step)
    return boosting.fit_boosted(train, vocab, KEY, counts.boosted_weights()[1], counts.total, [fit], config.boosting(),
                                config.boosting_partitions(counts.total))["boosted"]


def scored_by(rows: DataFrame, folder: str, model: str, output: str) -> DataFrame:
    """Add the probability given by the model stored in ``folder``."""
    spark = rows.sparkSession
    if model == "boosted":
        vocab = spark.read.parquet(posixpath.join(folder, "vocabulary"))
        return boosting.boosted_probability(rows, vocab, {output: BoostedTrees.load(spark, folder)})
    return fitting.positive_probability(PipelineModel.load(posixpath.join(folder, "pipeline")), rows, output)


def fit_and_store(spark: SparkSession, feats: DataFrame, config: RunConfig, model: str, folder: str) -> dict[str, float]:
    """Fit one model, store it with all that scoring needs, and return its thresholds."""
    ensure_checkpoint_dir(spark)
    path = posixpath.join(folder, "vocabulary")
    vocabulary_table(feats, config.numeric_features()).write.parquet(path)
    vocab = spark.read.parquet(path)
    train = feats.where(F.col("split") == "train")
    counts = fitting.class_counts(train)
    if model == "boosted":
        fit_boosted(train, vocab, counts, config).save(spark, folder)
    else:
        fit_logistic(train, vocab, counts, config).save(posixpath.join(folder, "pipeline"))
    return store_scores(spark, feats, config, model, folder)


def store_scores(spark: SparkSession, feats: DataFrame, config: RunConfig, model: str, folder: str) -> dict[str, float]:
    """Score the held-out rows with the model in ``folder``; fit and store its
    calibrator and return its thresholds."""
    held_out = feats.where(F.col("split").isin("validation", "test"))
    raw = sinks.write_and_read(spark, scored_by(held_out, folder, model, "score"), posixpath.join(folder, "raw_scores"))
    variants = {model: raw}
    if config.calibrate:
        calibrator = calibration.fit_isotonic(raw.where(F.col("split") == "validation"), "score", "label")
        calibrator.save(posixpath.join(folder, "calibrator"))
        variants[f"{model}_calibrated"] = calibration.apply_isotonic(calibrator, raw, "score", "_cal").withColumn(
            "score", F.col("_cal"))
    thresholds, scores = {}, None
    for variant, frame in variants.items():
        part = frame.select(F.lit(variant).alias("model"), *SCORE_COLUMNS[1:])
        scores = part if scores is None else scores.unionByName(part)
        thresholds[variant] = 0.5
        if config.tune:
            curve = metrics.tune_threshold(part.where(F.col("split") == "validation"))
            thresholds[variant] = float(curve.where(F.col("best")).first()["threshold"])
    scores.write.parquet(posixpath.join(folder, "scores"))
    return thresholds
