"""Encoding jobs and reports on the learned models.

The encoding jobs expose the frozen feature list, indicator rows, training
scales and test rows aligned to a training-only vocabulary.  The model
reports read the scores table of a stored training run (see
:mod:`podiumcast.plans.training`), so the models are fitted once per input and
settings, however many reports are asked of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import SPLIT_NAMES, SeasonSplits, grid_rule_score
from ..operators import calibration, encoding, metrics, models
from ..operators.boosting import split_log
from ..session import output_path
from ..sources import sinks
from .config import DEFAULT_CONFIG, RunConfig
from .features import labelled, stored_clean, stored_features
from .rule_reports import METRIC_NAMES, best_threshold, group_report, require_all_splits, rule_rows
from .training import KEY, MODEL_NAMES, TrainedRun, training_run

# Runs that are fitted at the same time.
FIT_THREADS = 3

LEARNED_METRICS = (*METRIC_NAMES, "threshold", "f1_at_opt")


class StoreMismatchError(RuntimeError):
    """A reloaded model differs from the one stored."""


# Encoding jobs -----------------------------------------------------------


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frozen feature list: eight numeric features, then indicator levels."""
    return encoding.vocabulary_table(stored_clean(spark, data_dir)).orderBy("position")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows of each entry's driver, team, circuit and country."""
    clean = stored_clean(spark, data_dir)
    return encoding.indicator_rows(clean, encoding.vocabulary_table(clean), KEY)


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-split standard deviation and scale of every feature."""
    feats = stored_features(spark, data_dir, DEFAULT_CONFIG)
    return encoding.feature_scales(feats.where(F.col("split") == "train"), encoding.vocabulary_table(feats), KEY)


def align_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test entries encoded against a feature list frozen from training seasons."""
    feats = stored_features(spark, data_dir, DEFAULT_CONFIG)
    vocab = encoding.vocabulary_table(feats.where(F.col("split") == "train"))
    test = feats.where(F.col("split") == "test")
    return encoding.numeric_rows(test, KEY).unionByName(encoding.indicator_rows(test, vocab, KEY))


# Model reports ------------------------------------------------------------


def _run(spark: SparkSession, data_dir: str, *models: str) -> TrainedRun:
    return training_run(spark, data_dir, models=models or None)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-balanced, L2-regularised logistic model on scaled inputs."""
    run = _run(spark, data_dir, "logistic")
    model = PipelineModel.load(run.models["logistic"].part("pipeline"))
    coefs = models.logistic_coefficients(model, encoding.Vocabulary.from_frame(run.vocabulary("logistic")))
    return spark.createDataFrame(coefs, "feature string, coefficient double")


def _model_scores(run: TrainedRun, model: str) -> DataFrame:
    return run.scores.where(F.col("model") == model).select(*KEY, "split", "label", "score")


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-three probabilities of the logistic model for validation and test entries."""
    return _model_scores(_run(spark, data_dir, "logistic"), "logistic")


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-three probabilities of the boosted trees for validation and test entries."""
    return _model_scores(_run(spark, data_dir, "boosted"), "boosted")


def importance_table(spark: SparkSession, run: TrainedRun, top: int = 50) -> DataFrame:
    """Mean split gain of each feature that the boosted model uses, and its
    share of all gains; the ``top`` features by mean gain."""
    gains = split_log(spark, run.models["boosted"].folder).groupBy("feature").agg(
        F.avg("gain").alias("gain"), F.sum("gain").alias("total"))
    names = run.vocabulary("boosted").select("position", F.col("feature").alias("name"))
    share = F.col("total") / F.sum("total").over(Window.partitionBy())
    best = Window.orderBy(F.col("gain").desc(), F.col("feature"))
    table = gains.join(names, F.col("feature") == F.col("position")).select(
        F.col("name").alias("feature"), "gain", share.alias("importance"))
    return table.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.col("rank").cast("int").alias("rank"), "feature", "gain", "importance")


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty features with the highest mean split gain in the boosted model, written out."""
    table = importance_table(spark, _run(spark, data_dir, "boosted"))
    return sinks.write_and_read(spark, table, report_path(spark, data_dir, "importance")).orderBy("rank")


def model_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each stored model in a new session and rescore the test rows.

    Raises :class:`StoreMismatchError` when the reloaded feature order differs
    from the one the features give, or when the reloaded calibrator and
    threshold don't turn the raw scores into the stored calibrated ones.
    """
    run = _run(spark, data_dir)
    expected = encoding.build_vocabulary(run.features, run.config.numeric_features())
    fresh = spark.newSession()
    parts = []
    for name in run.models:
        reloaded = _run(fresh, data_dir, name)
        if encoding.Vocabulary.from_frame(reloaded.vocabulary(name, fresh)) != expected:
            raise StoreMismatchError(f"reloaded feature order of {name} differs from the features'")
        if reloaded.thresholds != run.models[name].thresholds:
            raise StoreMismatchError(f"reloaded thresholds of {name} differ")
        check_calibrator(run.scores, reloaded.load_calibrator(name), name)
        test = reloaded.features.where(F.col("split") == "test")
        after = reloaded.with_scores(name, test, "score_after").select(*KEY, "score_after")
        before = reloaded.scores.where((F.col("model") == name) & (F.col("split") == "test")).select(
            *KEY, F.col("score").alias("score_before"))
        folder = sinks.new_version(report_path(spark, data_dir, "round_trip"))
        before.join(after, list(KEY)).select(F.lit(name).alias("model"), *KEY, "score_before", "score_after").write.parquet(folder)
        parts.append(folder)
    return spark.read.parquet(*parts)


def check_calibrator(scores: DataFrame, calibrator, model: str) -> None:
    """Raise unless ``calibrator`` gives the stored calibrated scores of ``model``."""
    raw = scores.where(F.col("model") == model).select(*KEY, "score")
    stored = scores.where(F.col("model") == f"{model}_calibrated").select(*KEY, F.col("score").alias("stored"))
    again = calibration.apply_isotonic(calibrator, raw, "score", "again").select(*KEY, "again")
    if not again.join(stored, list(KEY)).where(F.abs(F.col("again") - F.col("stored")) > 1e-12).isEmpty():
        raise StoreMismatchError(f"the reloaded calibrator of {model} differs")


def report_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, "reports", name)


def _threshold_of_model(thresholds: dict[str, float]) -> Column:
    expr = None
    for model, t in thresholds.items():
        cond = F.col("model") == F.lit(model)
        expr = F.when(cond, F.lit(float(t))) if expr is None else expr.when(cond, F.lit(float(t)))
    return expr


def learned_metrics(run: TrainedRun) -> DataFrame:
    """Per model and split: pr_auc, brier, f1_at_05, the tuned threshold and F1 there."""
    scores = run.scores
    ev = metrics.evaluate(scores, ["model", "split"])
    at_opt = metrics.f1_at_threshold(scores, _threshold_of_model(run.thresholds), ["model", "split"])
    out = ev.join(at_opt, ["model", "split"]).select(
        "model", "split", "pr_auc", "brier", "f1_at_05",
        _threshold_of_model(run.thresholds).alias("threshold"), F.col("f1").alias("f1_at_opt"))
    return out


def _model_order(df: DataFrame, *more: str) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_NAMES]), F.col("model"))
    return df.orderBy(order, *more)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test quality of the logistic and boosted models, raw and calibrated."""
    out = learned_metrics(_run(spark, data_dir))
    split_order = F.array_position(F.array(*[F.lit(s) for s in SPLIT_NAMES]), F.col("split"))
    return _model_order(out, split_order)


def model_threshold_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold sweeps of each model's raw and calibrated test scores."""
    return _model_order(metrics.threshold_sweep(_run(spark, data_dir).test_scores(), ["model"]), "threshold")


def model_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-circuit test quality of each model (circuits with 15+ entries)."""
    run = _run(spark, data_dir)
    return group_report(run.test_scores(), "circuitId", "score", run.config.min_group_rows, ("model",))


def per_team_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-team test quality of each model, raw and calibrated (team names with 15+ entries)."""
    run = _run(spark, data_dir)
    teams = run.features.select(*KEY, "constructor_name")
    return group_report(run.test_scores().join(teams, list(KEY)), "constructor_name", "score",
                        run.config.min_group_rows, ("model",))


def calibrator_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibration map of each stored model: the ends of every block of
    validation scores that share one calibrated value, with the rows up to there."""
    run = _run(spark, data_dir)
    parts = [stored_knots(run, name) for name in run.models]
    return reduce(DataFrame.unionByName, parts).orderBy("model", "knot")


def stored_knots(run: TrainedRun, model: str) -> DataFrame:
    raw = run.scores.where((F.col("model") == model) & (F.col("split") == "validation"))
    blocks = calibration.isotonic_knots(run.load_calibrator(model), raw).groupBy("calibrated").agg(
        F.min("score").alias("low"), F.max("score").alias("high"),
        F.min_by("n", "score").alias("at_low"), F.sum("n").alias("n"))
    single = F.array(F.struct(F.col("low").alias("score"), F.col("n").alias("rows")))
    double = F.array(F.struct(F.col("low").alias("score"), F.col("at_low").alias("rows")),
                     F.struct(F.col("high").alias("score"), (F.col("n") - F.col("at_low")).alias("rows")))
    knots = blocks.select("calibrated", F.inline(F.when(F.col("low") == F.col("high"), single).otherwise(double)))
    return knots.select(F.lit(model).alias("model"), F.row_number().over(Window.orderBy("score")).alias("knot"),
                        "score", "calibrated", "rows")


def walk_forward_backtest(spark: SparkSession, data_dir: str, first: int = 2019, last: int = 2023,
                          config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quality in each season from ``first`` to ``last`` of models that saw earlier seasons only.

    Each season is predicted by a logistic model trained on the seasons up to
    three before it, calibrated and tuned on the two in between, beside the grid rule.
    """
    stored_features(spark, data_dir, config)
    with ThreadPoolExecutor(max_workers=FIT_THREADS, thread_name_prefix="season") as pool:
        parts = list(pool.map(lambda season: season_backtest(spark, data_dir, season, config), range(first, last + 1)))
    return reduce(DataFrame.unionByName, parts).orderBy("year", "model")


def season_backtest(spark: SparkSession, data_dir: str, season: int, config: RunConfig) -> DataFrame:
    """One season's rows of :func:`walk_forward_backtest`; fails when a split is empty."""
    config = replace(config, splits=SeasonSplits((None, season - 3), (season - 2, season - 1), (season, season)))
    rows = stored_features(spark, data_dir, config).where(F.col("split").isNotNull())
    sizes = require_all_splits(rows.groupBy("split").count())
    train_rows = sizes.where(F.col("split") == "train").first()["count"]
    run = training_run(spark, data_dir, config, ("logistic",))
    test, threshold = run.test_scores(), _threshold_of_model(run.thresholds)
    learned = metrics.evaluate(test, ["model"]).join(
        metrics.f1_at_threshold(test, threshold, ["model"]).select("model", F.col("f1").alias("f1_at_opt")), "model")
    grid = metrics.evaluate(rows.where(F.col("split") == "test").select(
        F.lit("grid_rule").alias("model"), "label", grid_rule_score("grid").alias("score")), ["model"])
    result = learned.withColumn("threshold", threshold).unionByName(grid, allowMissingColumns=True)
    return result.select(
        F.lit(season).alias("year"), "model", F.lit(train_rows).cast("long").alias("train_rows"), "n", "positives", "pr_auc", "brier", "f1_at_05",
        "threshold", "f1_at_opt")


def model_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season test quality of each model."""
    res = metrics.evaluate(_run(spark, data_dir).test_scores(), ["model", "year"])
    return _model_order(res.select("model", "year", "n", "pr_auc", "brier", "f1_at_05"), "year")


def model_calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability tables of each model's test scores in ten quantile bins."""
    return _model_order(metrics.calibration_curve(_run(spark, data_dir).test_scores(), ["model"]), "bin")


def _rule_test_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    rows = rule_rows(spark, data_dir).where(F.col("split").isNotNull())
    test = rows.where(F.col("split") == "test")
    grid = metrics.evaluate(test, score="grid_score").select(
        F.lit("grid_rule").alias("predictor"), "pr_auc", "brier", "f1_at_05",
        F.lit(None).cast("double").alias("f1_at_opt"))
    threshold, _ = best_threshold(metrics.tune_threshold(rows.where(F.col("split") == "validation")))
    opt = metrics.f1_at_threshold(test, threshold).first()["f1"]
    rule = metrics.evaluate(test, score="score").select(
        F.lit("rule_score").alias("predictor"), "pr_auc", "brier", "f1_at_05",
        F.lit(float(opt)).alias("f1_at_opt"))
    return [grid, rule]


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test quality of the rule baselines and the learned models, one row each."""
    learned = learned_metrics(_run(spark, data_dir)).where(F.col("split") == "test").select(
        F.col("model").alias("predictor"), "pr_auc", "brier", "f1_at_05", "f1_at_opt")
    grid, rule = _rule_test_rows(spark, data_dir)
    return grid.unionByName(rule).unionByName(learned)


def long_metrics(df: DataFrame, id_cols: list[str], names: tuple[str, ...]) -> DataFrame:
    return df.select(*id_cols, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])))


def train_and_evaluate(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The full training run, ending in one (model, split, metric, value) table.

    ``data_dir`` is a folder of raw tables or one CSV of joined entries.
    ``config`` switches boosting, calibration and threshold tuning; what is off is
    neither fitted nor reported.

    Writes, beside the stored models, the threshold sweeps, the per-circuit and
    per-season reports, the feature importance and the metrics table (with
    each split's first and last season).  Report failures are raised.
    """
    run = training_run(spark, data_dir, config)
    rows = labelled(stored_clean(spark, data_dir), config).where(
        F.col("split").isin("validation", "test"))
    grid = metrics.evaluate(rows.withColumn("score", F.when(F.col("grid") <= 3, 1.0).otherwise(0.0)),
                            ["split"])
    grid_long = long_metrics(grid.withColumn("model", F.lit("grid_rule")), ["model", "split"], METRIC_NAMES)
    learned_long = long_metrics(learned_metrics(run), ["model", "split"], LEARNED_METRICS if config.tune else METRIC_NAMES)
    table = grid_long.unionByName(learned_long)

    test = run.test_scores()
    reports = {
        "threshold_sweeps": metrics.threshold_sweep(test, ["model"]),
        "by_circuit": group_report(test, "circuitId", "score", config.min_group_rows, ("model",)),
        "by_season": metrics.evaluate(test, ["model", "year"]),
    }
    if "boosted" in run.models:
        reports["importance"] = importance_table(spark, run)
    for name, report in reports.items():
        sinks.write_and_read(spark, report, report_path(spark, data_dir, name))
    years = run.features.where(F.col("split").isNotNull()).groupBy("split").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    ranges = long_metrics(years.withColumn("model", F.lit("data")), ["model", "split"], ("first_year", "last_year"))
    sinks.write_json_lines(table.unionByName(ranges).coalesce(1), report_path(spark, data_dir, "metrics.json"))
    return _model_order(table, "split", "metric")
