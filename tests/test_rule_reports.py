"""Rule-score reports against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from podiumcast.plans import rule_reports as rr
from row_checks import assert_same_rows, duck_rows, spark_rows

CASES = [
    (rr.grid_rule_by_split, rr.GRID_RULE_BY_SPLIT_SQL, ["split"]),
    (rr.evaluate_scores, rr.EVALUATE_SCORES_SQL, ["split"]),
    (rr.per_season_report, rr.PER_SEASON_REPORT_SQL, ["year"]),
    (rr.grid_rule_by_season, rr.GRID_RULE_BY_SEASON_SQL, ["year"]),
    (rr.per_circuit_report, rr.PER_CIRCUIT_REPORT_SQL, ["circuitId"]),
    (rr.grid_rule_by_circuit, rr.GRID_RULE_BY_CIRCUIT_SQL, ["circuitId"]),
    (rr.per_team_report, rr.PER_TEAM_REPORT_SQL, ["constructor_name"]),
    (rr.threshold_sweep, rr.THRESHOLD_SWEEP_SQL, ["threshold"]),
    (rr.tune_threshold, rr.TUNE_THRESHOLD_SQL, ["i"]),
    (rr.tuned_f1_on_test, rr.TUNED_F1_ON_TEST_SQL, None),
    (rr.calibration_curve, rr.CALIBRATION_CURVE_SQL, ["bin"]),
    (rr.split_summary, rr.SPLIT_SUMMARY_SQL, ["split"]),
    (rr.class_weights, rr.CLASS_WEIGHTS_SQL, ["label"]),
    (rr.metrics_table, rr.METRICS_TABLE_SQL, ["model", "split", "metric"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, job, sql, keys):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck001, sql), keys)
