"""Stored tables stay readable while jobs run again, and each model is stored by itself."""

from __future__ import annotations

import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest

from podiumcast.plans import model_reports, training
from podiumcast.plans.config import DEFAULT_CONFIG
from podiumcast.sources import sinks
from podiumcast.sources.readers import read_table


def test_lookup_finds_only_what_was_built_from_the_same_inputs(spark, tmp_path):
    path = str(tmp_path / "table")
    assert sinks.published(spark, path, "a") is None
    sinks.publish(spark, path, "old", "a", {"n": 1})
    sinks.publish(spark, path, "new", "a", {"n": 2})
    sinks.publish(spark, path, "other", "b")
    assert sinks.published(spark, path, "a") == {"folder": "new", "info": {"n": 2}}
    assert sinks.published(spark, path, "c") is None


def test_every_fit_setting_changes_the_name_of_its_model_alone():
    deeper = replace(DEFAULT_CONFIG, boosted_depth=2)
    assert deeper.model_tag("boosted") != DEFAULT_CONFIG.model_tag("boosted")
    assert deeper.model_tag("logistic") == DEFAULT_CONFIG.model_tag("logistic")
    looser = replace(DEFAULT_CONFIG, logistic_c=9.0)
    assert looser.model_tag("logistic") != DEFAULT_CONFIG.model_tag("logistic")
    assert looser.feature_tag() == DEFAULT_CONFIG.feature_tag()


def test_logistic_reports_fit_no_boosted_model(spark, sf001, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("the boosted model was fitted")

    monkeypatch.setattr(training, "fit_boosted", refuse)
    scores = model_reports.logistic_scores(spark, sf001)
    assert scores.where("score < 0 or score > 1").isEmpty() and not scores.isEmpty()


def test_an_altered_calibrator_is_noticed(spark, sf001):
    run = training.training_run(spark, sf001, models=["logistic"])
    model_reports.check_calibrator(run.scores, run.load_calibrator("logistic"), "logistic")
    rows = run.scores.where("model = 'logistic' and split = 'test'")
    altered = training.calibration.fit_isotonic(rows, "score", "label")
    with pytest.raises(model_reports.StoreMismatchError):
        model_reports.check_calibrator(run.scores, altered, "logistic")


def test_whole_numbers_written_with_a_point_are_read_from_csv(spark, tmp_path):
    (tmp_path / "qualifying.csv").write_text(
        "qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3\n"
        "9007199254740993,1,2,3,4.0,3.0,\\N,\\N,\\N\n5,1,2,3,4,2.5,\\N,\\N,\\N\n")
    rows = read_table(spark, str(tmp_path), "qualifying", "csv").orderBy("qualifyId").collect()
    assert [(r["qualifyId"], r["position"]) for r in rows] == [(5, None), (9007199254740993, 3)]


CLUSTER_RUN = """
import sys
from pyspark.sql import SparkSession
from podiumcast.plans import entry_jobs, feature_jobs, rule_reports

data_dir, checkpoints = sys.argv[1:]
spark = SparkSession.builder.master("local-cluster[2,1,1024]").config(map={
    "spark.ui.enabled": "false", "spark.driver.host": "127.0.0.1", "spark.checkpoint.dir": checkpoints}).getOrCreate()
for job in (entry_jobs.build_entries, feature_jobs.cold_start_rows, rule_reports.class_weights):
    print(job.__name__, job(spark, data_dir).count() > 0)
"""


MOVED_RUN = """
import os, sys
from pyspark.sql import SparkSession
from podiumcast.session import store_root

spark = SparkSession.builder.master("local-cluster[1,1,1024]").config(map={
    "spark.ui.enabled": "false", "spark.driver.host": "127.0.0.1", "spark.checkpoint.dir": sys.argv[1]}).getOrCreate()
os.chdir("/")
print(store_root(spark))
"""
