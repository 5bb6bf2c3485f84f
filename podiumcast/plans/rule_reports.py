"""Reports on two rules that need no model: the grid rule (start in the first
three slots) and a start-based score that also uses qualifying.

They answer how much of a top-three finish the starting position already
explains, per season split, circuit, team and season, and serve as the
baseline every learned model is compared against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SPLIT_NAMES, grid_rule_score, start_rule_score
from ..operators import calibration, metrics
from ..session import output_path
from ..sources import sinks
from .config import DEFAULT_CONFIG, RunConfig
from .features import ENTRY_ROWS_CTE, labelled, stored_clean

METRIC_NAMES = ("pr_auc", "brier", "f1_at_05")


class EmptySplitError(ValueError):
    """A season split selected no rows."""


def rule_rows(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labelled clean entries with both rule scores: ``grid_score`` and ``score``."""
    rows = labelled(stored_clean(spark, data_dir), config)
    return rows.withColumns({
        "grid_score": grid_rule_score("grid"),
        "score": start_rule_score("grid", "qpos_filled"),
    })


def split_rows(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return rule_rows(spark, data_dir, config).where(F.col("split").isNotNull())


def _split_order(df: DataFrame) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(s) for s in SPLIT_NAMES]), F.col("split"))
    return df.orderBy(order)


def require_all_splits(result: DataFrame) -> DataFrame:
    """Fail when a split has no rows; ``result`` holds one row per split present."""
    present = {r["split"] for r in result.select("split").collect()}
    missing = [s for s in SPLIT_NAMES if s not in present]
    if missing:
        raise EmptySplitError(f"season splits without rows: {missing}")
    return result


def grid_rule_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well starting in the first three grid slots predicts a top-three
    finish, in each season split."""
    res = metrics.evaluate(split_rows(spark, data_dir), ["split"], score="grid_score")
    res = res.select("split", "n", "positives", "pr_auc", "brier", "f1_at_05")
    return _split_order(require_all_splits(res))


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision, Brier score and F1 at 0.5 of the start-based score per split."""
    res = metrics.evaluate(split_rows(spark, data_dir), ["split"], score="score")
    return _split_order(res.select("split", "n", "positives", "pr_auc", "brier", "f1_at_05"))


def _split(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return split_rows(spark, data_dir).where(F.col("split") == name)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the start-based score at 19 thresholds on test rows."""
    return metrics.threshold_sweep(_split(spark, data_dir, "test")).orderBy("threshold")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising threshold of the start-based score on validation rows, with the curve."""
    return metrics.tune_threshold(_split(spark, data_dir, "validation")).orderBy("i")


def best_threshold(curve: DataFrame) -> tuple[float, float]:
    """(threshold, f1) of the best row of a tuning curve."""
    row = curve.where(F.col("best")).select("threshold", "f1").first()
    return float(row["threshold"]), float(row["f1"])


def tuned_f1_on_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation-tuned threshold applied to test rows, with F1 on both splits."""
    rows = split_rows(spark, data_dir)
    threshold, f1_val = best_threshold(metrics.tune_threshold(rows.where(F.col("split") == "validation")))
    test_f1 = metrics.f1_at_threshold(rows.where(F.col("split") == "test"), threshold)
    return test_f1.select(F.lit(threshold).alias("threshold"), F.lit(f1_val).alias("f1_validation"),
                          F.col("f1").alias("f1_test"))


def _fitted_rule_calibrator(rows: DataFrame):
    return calibration.fit_isotonic(rows.where(F.col("split") == "validation"), "score", "label")


def isotonic_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic map from the start-based score to the top-three rate, fitted on validation rows."""
    rows = split_rows(spark, data_dir)
    model = _fitted_rule_calibrator(rows)
    return calibration.isotonic_knots(model, rows.where(F.col("split") == "validation")).orderBy("score")


def _calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir).where(F.col("split").isin("validation", "test"))
    model = _fitted_rule_calibrator(rows)
    return calibration.apply_isotonic(model, rows, "score", "calibrated")


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split start-based scores mapped through the validation isotonic fit."""
    cal = _calibrated(spark, data_dir).where(F.col("split") == "test")
    return cal.select("year", "round", "driverId", "label", "score", "calibrated")


def calibrated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the calibrated score, with a threshold tuned on calibrated validation scores."""
    cal = _calibrated(spark, data_dir)
    evals = metrics.evaluate(cal, ["split"], score="calibrated")
    threshold, _ = best_threshold(metrics.tune_threshold(cal.where(F.col("split") == "validation"),
                                                         score="calibrated"))
    at_opt = metrics.f1_at_threshold(cal, threshold, ["split"], score="calibrated")
    out = evals.join(at_opt, "split").select(
        "split", "pr_auc", "brier", "f1_at_05",
        F.lit(threshold).alias("threshold"), F.col("f1").alias("f1_at_opt"))
    return _split_order(out)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of the start-based score on test rows, in ten quantile bins."""
    return metrics.calibration_curve(_split(spark, data_dir, "test")).orderBy("bin")


def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test reliability table from approximate quantile edges."""
    return metrics.calibration_curve(_split(spark, data_dir, "test"), approx=True).orderBy("bin")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the start-based score in each split."""
    qs = [k / 10 for k in range(1, 10)]
    out = metrics.approx_quantiles(split_rows(spark, data_dir), ["split"], qs)
    return out.orderBy("split", "q")


def calibrated_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of the calibrated score on test rows, in ten quantile bins."""
    cal = _calibrated(spark, data_dir).where(F.col("split") == "test")
    return metrics.calibration_curve(cal, score="calibrated").orderBy("bin")


def group_report(rows: DataFrame, group: str, score: str = "score", min_count: int = 15,
                 extra_groups: tuple[str, ...] = ()) -> DataFrame:
    """Per-group quality for groups of at least ``min_count`` rows, largest
    first, then best pr_auc, then the group value.  Null groups are dropped."""
    keys = [*extra_groups, group]
    res = metrics.evaluate(rows.where(F.col(group).isNotNull()), keys, score=score)
    res = res.where(F.col("n") >= min_count).select(*keys, "n", "pr_auc", "brier", "f1_at_05")
    return res.orderBy(*extra_groups, F.col("n").desc(), F.col("pr_auc").desc(), F.col(group).asc())


def per_circuit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-based score quality per circuit on test rows (circuits with 15+ entries)."""
    return group_report(_split(spark, data_dir, "test"), "circuitId")


def per_team_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-based score quality per team name on test rows (teams with 15+ entries)."""
    return group_report(_split(spark, data_dir, "test"), "constructor_name")


def grid_rule_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-rule quality per circuit on test rows (circuits with 15+ entries)."""
    return group_report(_split(spark, data_dir, "test"), "circuitId", score="grid_score")


def per_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-based score quality in each test season."""
    res = metrics.evaluate(_split(spark, data_dir, "test"), ["year"], score="score")
    return res.select("year", "n", "pr_auc", "brier", "f1_at_05").orderBy("year")


def grid_rule_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-rule quality in every season of the history, whatever its split."""
    res = metrics.evaluate(rule_rows(spark, data_dir), ["year"], score="grid_score")
    return res.select("year", "n", "positives", "pr_auc", "brier", "f1_at_05").orderBy("year")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, top-three finishes, drivers, races and season range of each split."""
    res = split_rows(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").cast("bigint").alias("positives"),
        F.count_distinct("driverId").alias("drivers"),
        F.count_distinct("raceId").alias("races"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return _split_order(res)


def class_weights_of(train: DataFrame) -> DataFrame:
    """Per-label weights from training rows: balanced logistic weights
    n / (2 * rows) and boosting weights (positives weigh negatives / positives,
    or 1.0 when there are none)."""
    totals = train.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("label") == 0).alias("_neg"),
        F.count_if(F.col("label") == 1).alias("_pos"),
    )
    per_label = totals.select("_n", "_neg", "_pos", F.inline(F.array(
        F.struct(F.lit(0).alias("label"), F.col("_neg").alias("rows")),
        F.struct(F.lit(1).alias("label"), F.col("_pos").alias("rows")),
    ))).where(F.col("rows") > 0)
    boosted_pos = F.when(F.col("_pos") > 0, F.col("_neg") / F.col("_pos")).otherwise(F.lit(1.0))
    return per_label.select(
        F.col("label").cast("int").alias("label"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("_n") / (2.0 * F.col("rows"))).alias("logistic_weight"),
        F.when(F.col("label") == 1, boosted_pos).otherwise(F.lit(1.0)).alias("boosted_weight"),
    ).orderBy("label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class training weights for the logistic and boosted models."""
    return class_weights_of(_split(spark, data_dir, "train"))


def rule_metric_rows(rows: DataFrame) -> DataFrame:
    """Long (model, split, metric, value) rows for both rules and each split's season range."""
    parts = []
    for model, score in (("grid_rule", "grid_score"), ("rule_score", "score")):
        ev = metrics.evaluate(rows, ["split"], score=score)
        parts.append(ev.select(F.lit(model).alias("model"), "split", F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRIC_NAMES
        ]))))
    years = rows.groupBy("split").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    parts.append(years.select(F.lit("data").alias("model"), "split", F.inline(F.array(
        F.struct(F.lit("first_year").alias("metric"), F.col("first_year").cast("double").alias("value")),
        F.struct(F.lit("last_year").alias("metric"), F.col("last_year").cast("double").alias("value")),
    ))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rules' metrics per split and each split's season range, written as JSON lines."""
    out = rule_metric_rows(split_rows(spark, data_dir))
    path = sinks.write_json_lines(out.coalesce(1), output_path(spark, data_dir, "reports", "rule_metrics.json"))
    back = spark.read.schema("model string, split string, metric string, value double").json(path)
    return back.orderBy("model", "split", "metric")


# Reference SQL (DuckDB) for the rule reports.  Each metric is stated directly
# from its definition over the rows: average precision as a sum over distinct
# scores of positives times precision at that score, Brier score as a mean
# squared error, F1 from confusion counts.


def _metric_sql(source: str, group: str, score: str, extra: str = "") -> str:
    return f"""WITH {ENTRY_ROWS_CTE},
src AS ({source}),
steps AS (
  SELECT {group} AS g, {score} AS v, count(*) AS n_v, sum(label) AS pos_v FROM src GROUP BY 1, 2
), run AS (
  SELECT *, sum(n_v) OVER (PARTITION BY g ORDER BY v DESC) AS cum_n,
            sum(pos_v) OVER (PARTITION BY g ORDER BY v DESC) AS cum_pos FROM steps
), ap AS (
  SELECT g, CASE WHEN sum(pos_v) > 0 THEN sum(pos_v * CAST(cum_pos AS DOUBLE) / cum_n) / sum(pos_v)
                 ELSE 0.0 END AS pr_auc FROM run GROUP BY g
), other AS (
  SELECT {group} AS g, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives,
         avg(({score} - label) * ({score} - label)) AS brier,
         count_if({score} >= 0.5 AND label = 1) AS tp,
         count_if({score} >= 0.5 AND label = 0) AS fp,
         count_if({score} < 0.5 AND label = 1) AS fn
  FROM src GROUP BY 1
)
SELECT other.g AS {group}, n, positives, pr_auc, brier,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_at_05
FROM other JOIN ap ON ap.g = other.g {extra}"""


GRID_RULE_BY_SPLIT_SQL = _metric_sql("SELECT * FROM rows WHERE split IS NOT NULL", "split", "grid_score")
EVALUATE_SCORES_SQL = _metric_sql("SELECT * FROM rows WHERE split IS NOT NULL", "split", "score")
PER_SEASON_REPORT_SQL = (
    "SELECT year, n, pr_auc, brier, f1_at_05 FROM ("
    + _metric_sql("SELECT * FROM rows WHERE split = 'test'", "year", "score") + ")")
GRID_RULE_BY_SEASON_SQL = _metric_sql("SELECT * FROM rows", "year", "grid_score")
PER_CIRCUIT_REPORT_SQL = (
    "SELECT circuitId, n, pr_auc, brier, f1_at_05 FROM ("
    + _metric_sql("SELECT * FROM rows WHERE split = 'test' AND circuitId IS NOT NULL", "circuitId", "score")
    + ") WHERE n >= 15")
GRID_RULE_BY_CIRCUIT_SQL = (
    "SELECT circuitId, n, pr_auc, brier, f1_at_05 FROM ("
    + _metric_sql("SELECT * FROM rows WHERE split = 'test' AND circuitId IS NOT NULL", "circuitId",
                  "grid_score")
    + ") WHERE n >= 15")
PER_TEAM_REPORT_SQL = (
    "SELECT constructor_name, n, pr_auc, brier, f1_at_05 FROM ("
    + _metric_sql("SELECT * FROM rows WHERE split = 'test' AND constructor_name IS NOT NULL",
                  "constructor_name", "score")
    + ") WHERE n >= 15")

_CONFUSION_CTE = """
expanded AS (
  SELECT score, label, unnest(range({lo}, {hi})) AS k FROM rows WHERE split = '{split}'
), conf AS (
  SELECT k, {expr} AS threshold,
         count_if(score >= {expr} AND label = 1) AS tp,
         count_if(score >= {expr} AND label = 0) AS fp,
         count_if(score < {expr} AND label = 1) AS fn,
         sum(label)::BIGINT AS support_pos
  FROM expanded GROUP BY k
)"""

THRESHOLD_SWEEP_SQL = f"""WITH {ENTRY_ROWS_CTE}, {_CONFUSION_CTE.format(
    expr='CAST(k AS DOUBLE) / 20.0', lo=1, hi=20, split='test')}
SELECT threshold,
       CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
       support_pos
FROM conf"""

_TUNE_EXPR = "CAST(k AS DOUBLE) * ((0.95::DOUBLE - 0.05::DOUBLE) / 18.0::DOUBLE) + 0.05::DOUBLE"

TUNE_THRESHOLD_SQL = f"""WITH {ENTRY_ROWS_CTE}, {_CONFUSION_CTE.format(
    expr=_TUNE_EXPR, lo=0, hi=19, split='validation')},
curve AS (
  SELECT CAST(k AS INTEGER) AS i, threshold,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM conf
)
SELECT i, threshold, f1, row_number() OVER (ORDER BY f1 DESC, threshold ASC) = 1 AS best FROM curve"""

TUNED_F1_ON_TEST_SQL = f"""WITH {ENTRY_ROWS_CTE}, {_CONFUSION_CTE.format(
    expr=_TUNE_EXPR, lo=0, hi=19, split='validation')},
best AS (
  SELECT threshold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM conf ORDER BY f1 DESC, threshold ASC LIMIT 1
), test AS (
  SELECT count_if(score >= (SELECT threshold FROM best) AND label = 1) AS tp,
         count_if(score >= (SELECT threshold FROM best) AND label = 0) AS fp,
         count_if(score < (SELECT threshold FROM best) AND label = 1) AS fn
  FROM rows WHERE split = 'test'
)
SELECT (SELECT threshold FROM best) AS threshold, (SELECT f1 FROM best) AS f1_validation,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1_test
FROM test"""

CALIBRATION_CURVE_SQL = f"""WITH {ENTRY_ROWS_CTE},
t AS (SELECT score, label FROM rows WHERE split = 'test'),
e AS (SELECT quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM t),
b AS (SELECT t.*, len(list_filter((SELECT edges FROM e), lambda x: x < t.score)) AS bin FROM t)
SELECT CAST(bin AS INTEGER) AS bin, count(*)::BIGINT AS n, avg(score) AS mean_score, avg(label) AS observed_rate
FROM b GROUP BY bin"""

SPLIT_SUMMARY_SQL = f"""WITH {ENTRY_ROWS_CTE}
SELECT split, count(*)::BIGINT AS n, sum(label)::BIGINT AS positives,
       count(DISTINCT driverId)::BIGINT AS drivers, count(DISTINCT raceId)::BIGINT AS races,
       min(year) AS first_year, max(year) AS last_year
FROM rows WHERE split IS NOT NULL GROUP BY split"""

CLASS_WEIGHTS_SQL = f"""WITH {ENTRY_ROWS_CTE},
t AS (SELECT label FROM rows WHERE split = 'train'),
tot AS (SELECT count(*) AS n, count_if(label = 0) AS neg, count_if(label = 1) AS pos FROM t)
SELECT label, count(*)::BIGINT AS rows,
       (SELECT n FROM tot) / (2.0 * count(*)) AS logistic_weight,
       CASE WHEN label = 1 THEN (SELECT neg / CAST(pos AS DOUBLE) FROM tot) ELSE 1.0 END AS boosted_weight
FROM t GROUP BY label"""

METRICS_TABLE_SQL = f"""WITH grid AS ({GRID_RULE_BY_SPLIT_SQL}), rule AS ({EVALUATE_SCORES_SQL}),
yrs AS (WITH {ENTRY_ROWS_CTE} SELECT split, min(year) AS first_year, max(year) AS last_year
        FROM rows WHERE split IS NOT NULL GROUP BY split)
SELECT 'grid_rule' AS model, split, 'pr_auc' AS metric, pr_auc AS value FROM grid
UNION ALL SELECT 'grid_rule', split, 'brier', brier FROM grid
UNION ALL SELECT 'grid_rule', split, 'f1_at_05', f1_at_05 FROM grid
UNION ALL SELECT 'rule_score', split, 'pr_auc', pr_auc FROM rule
UNION ALL SELECT 'rule_score', split, 'brier', brier FROM rule
UNION ALL SELECT 'rule_score', split, 'f1_at_05', f1_at_05 FROM rule
UNION ALL SELECT 'data', split, 'first_year', CAST(first_year AS DOUBLE) FROM yrs
UNION ALL SELECT 'data', split, 'last_year', CAST(last_year AS DOUBLE) FROM yrs"""
