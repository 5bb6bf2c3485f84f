"""Encoding, models, calibration and metrics against small NumPy references.

All rows here are made up for the tests: random feature-table rows whose
shape matches the real feature table.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from podiumcast.operators import boosting, calibration, encoding, metrics

KEY = ("year", "round", "driverId")
NUMERIC = ("year", "round", "grid", "qpos", "driver_points_lN", "team_points_lN",
           "driver_podiumrate_lN", "team_podiumrate_lN")


def made_up_features(n: int = 240, seed: int = 7) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    grid = rng.integers(0, 20, n)
    qpos = np.where(rng.random(n) < 0.1, grid, rng.integers(1, 21, n))
    label = (rng.random(n) < 1.0 / (1.0 + np.exp(0.4 * (grid - 4)))).astype(int)
    return pd.DataFrame({
        "year": rng.integers(2000, 2010, n).astype("int32"),
        "round": rng.integers(1, 18, n).astype("int32"),
        "driverId": np.arange(n, dtype="int64"),
        "split": "train",
        "label": label.astype("int32"),
        "grid": grid.astype("int32"),
        "qpos_filled": qpos.astype("int32"),
        "driver_points_lN": np.round(rng.random(n) * 10, 2),
        "team_points_lN": np.round(rng.random(n) * 8, 2),
        "driver_podiumrate_lN": np.round(rng.random(n), 2),
        "team_podiumrate_lN": np.zeros(n),
        "driverRef": rng.choice(["ábel", "Zed", "zed", "de_la_x", None], n),
        "constructor_name": rng.choice(["Alpha", "Beta-Rot", "Ceta"], n),
        "circuitId": rng.choice([2, 10, 7], n).astype("int64"),
        "country": rng.choice(["USA", "United States", "Italy "], n),
    })


@pytest.fixture(scope="module")
def train_rows(spark):
    return spark.createDataFrame(made_up_features())


def dense_matrix(pdf: pd.DataFrame, vocab: encoding.Vocabulary) -> np.ndarray:
    cols = []
    for name in vocab.numeric:
        cols.append(pdf[encoding.numeric_column(name)].to_numpy(dtype=float))
    for src, level in vocab.indicators:
        cols.append(pdf[src].map(lambda v: v is not None and str(v) == level).to_numpy(dtype=float))
    return np.column_stack(cols)


def newton_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimise sum w_i logloss_i + ||beta||^2 / 2 with the intercept unpenalised."""
    xa = np.column_stack([x, np.ones(len(x))])
    theta = np.zeros(xa.shape[1])
    penalty = np.ones(xa.shape[1])
    penalty[-1] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-xa @ theta))
        grad = xa.T @ (w * (p - y)) + penalty * theta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta[:-1], float(theta[-1])


def test_vocabulary_sorts_levels_in_their_type_and_drops_first(train_rows):
    vocab = encoding.build_vocabulary(train_rows)
    assert vocab.numeric == NUMERIC
    circuits = [lvl for src, lvl in vocab.indicators if src == "circuitId"]
    assert circuits == ["7", "10"]
    drivers = [lvl for src, lvl in vocab.indicators if src == "driverRef"]
    assert drivers == ["de_la_x", "zed", "ábel"]
    countries = [lvl for src, lvl in vocab.indicators if src == "country"]
    assert countries == ["USA", "United States"]


def test_scales_are_population_deviations(spark, train_rows):
    vocab = encoding.build_vocabulary(train_rows)
    scales = encoding.feature_scales(train_rows, vocab.to_frame(spark), KEY).toPandas()
    pdf = made_up_features()
    x = dense_matrix(pdf, vocab)
    expected = dict(zip(vocab.names, x.std(axis=0)))
    for row in scales.itertuples():
        assert row.std == pytest.approx(expected[row.feature], abs=1e-12)
        assert row.scale == (row.std if row.std > 0 else 1.0)


SETTINGS = boosting.BoostSettings(trees=6, depth=3, step=0.3, seed=11)
FIT = boosting.Fit("all", NUMERIC, 3, 0.3)


def chances(rows, vocab, model) -> np.ndarray:
    return boosting.boosted_probability(rows, vocab, {"score": model}).orderBy(*KEY).toPandas()["score"].to_numpy()


def test_boosted_passes_sum_each_level_in_few_blocks(spark):
    pdf = made_up_features(2400)
    pdf["driverRef"] = [f"driver{i % 600:03d}" for i in range(len(pdf))]
    rows = spark.createDataFrame(pdf)
    vocab = encoding.vocabulary_table(rows)
    space = boosting.feature_space(rows, vocab, NUMERIC, 16)
    blocks = boosting.training_blocks(rows, vocab, space, KEY, 1, 12)
    cells = boosting.CellSums([boosting.Tree(3)], [np.array([0])], [np.arange(len(NUMERIC) + 4)], 0, 0,
                              boosting.Target.over(len(pdf), 1.0), SETTINGS)
    sent = blocks.map(lambda block: cells(block)[0]).collect()
    drivers = sum(int(((found >= space.first_level) & (found < space.first_level + 599)).sum()) for found in sent)
    assert len(sent) == 12 and 599 <= drivers <= 599 + 12


def test_sums_combined_on_executors_equal_those_of_few_blocks(spark):
    rng = np.random.default_rng(2)
    parts = [(np.sort(rng.choice(40, 5, replace=False)), rng.integers(-9, 9, (2, 2, 5)).astype(float)) for _ in range(90)]
    expected = np.zeros((2, 2, 41))
    for cells, values in parts:
        expected[:, :, cells] += values
    for partitions in (3, 70):
        assert np.array_equal(boosting.sums_of_all(spark.sparkContext.parallelize(parts, partitions), 40), expected)


def plain_boosting(x: np.ndarray, y: np.ndarray, weight: float, trees: int, depth: int, step: float) -> np.ndarray:
    """Second-order boosting that tries every value of every column, without sampling."""
    margin, w = np.zeros(len(y)), np.where(y > 0, weight, 1.0)

    def grow(at: np.ndarray, level: int, g: np.ndarray, h: np.ndarray) -> None:
        total, curve = g[at].sum(), h[at].sum()
        best = (1e-6, None)
        for column in range(x.shape[1]) if level < depth else ():
            for cut in np.unique(x[at, column])[:-1]:
                left = at[x[at, column] <= cut]
                gl, hl = g[left].sum(), h[left].sum()
                if hl >= 1 and curve - hl >= 1:
                    gain = gl**2 / (hl + 1) + (total - gl)**2 / (curve - hl + 1) - total**2 / (curve + 1)
                    if gain > best[0] + 1e-9:
                        best = gain, (left, at[x[at, column] > cut])
        if best[1] is None:
            out[at] = -step * total / (curve + 1)
        else:
            for part in best[1]:
                grow(part, level + 1, g, h)

    for _ in range(trees):
        p, out = 1 / (1 + np.exp(-margin)), np.zeros(len(y))
        grow(np.arange(len(y)), 0, w * (p - y), w * p * (1 - p))
        margin += out
    return 1 / (1 + np.exp(-margin))


def pav(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool-adjacent-violators on distinct x (ties pooled), returning knots."""
    order = np.argsort(x, kind="mergesort")
    xs, ys = x[order], y[order]
    ux, start = np.unique(xs, return_index=True)
    sums = np.add.reduceat(ys, start)
    cnts = np.diff(np.append(start, len(xs))).astype(float)
    blocks = [[s, c, [v]] for s, c, v in zip(sums, cnts, ux)]
    merged = []
    for b in blocks:
        merged.append(b)
        while len(merged) > 1 and merged[-2][0] / merged[-2][1] > merged[-1][0] / merged[-1][1]:
            top = merged.pop()
            merged[-1][0] += top[0]
            merged[-1][1] += top[1]
            merged[-1][2] += top[2]
    fitted = {}
    for s, c, vals in merged:
        for v in vals:
            fitted[v] = s / c
    return ux, np.array([fitted[v] for v in ux])


def test_isotonic_fit_matches_pool_adjacent_violators(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.random(300), 2)
    y = (rng.random(300) < x).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"score": x, "label": y})).repartition(5)
    model = calibration.fit_isotonic(df)
    knots = calibration.isotonic_knots(model, df).orderBy("score").toPandas()
    ux, fitted = pav(x, y)
    assert np.allclose(knots["score"].to_numpy(), ux)
    assert np.allclose(knots["calibrated"].to_numpy(), fitted, atol=1e-12)
    assert (np.diff(knots["calibrated"].to_numpy()) >= -1e-15).all()


def stepwise_average_precision(score: np.ndarray, label: np.ndarray) -> float:
    total = label.sum()
    if total == 0:
        return 0.0
    ap, cum_n, cum_pos = 0.0, 0, 0
    for v in sorted(set(score), reverse=True):
        sel = score == v
        cum_n += sel.sum()
        pos = label[sel].sum()
        cum_pos += pos
        ap += pos * cum_pos / cum_n
    return ap / total


def test_metrics_match_stepwise_definitions(spark):
    rng = np.random.default_rng(5)
    score = np.round(rng.random(500), 2)
    label = (rng.random(500) < score).astype(int)
    group = rng.integers(0, 3, 500)
    pdf = pd.DataFrame({"g": group, "score": score, "label": label})
    got = metrics.evaluate(spark.createDataFrame(pdf).repartition(4), ["g"]).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        s, y = part["score"].to_numpy(), part["label"].to_numpy()
        assert got.loc[g, "pr_auc"] == pytest.approx(stepwise_average_precision(s, y), abs=1e-12)
        assert got.loc[g, "brier"] == pytest.approx(np.mean((s - y) ** 2), abs=1e-12)
        pred = s >= 0.5
        tp, fp, fn = (pred & (y == 1)).sum(), (pred & (y == 0)).sum(), (~pred & (y == 1)).sum()
        assert got.loc[g, "f1_at_05"] == pytest.approx(2 * tp / (2 * tp + fp + fn), abs=1e-12)


def test_recall_never_rises_with_the_threshold(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"score": rng.random(400), "label": rng.integers(0, 2, 400)})
    sweep = metrics.threshold_sweep(spark.createDataFrame(pdf)).orderBy("threshold").toPandas()
    assert (np.diff(sweep["recall"].to_numpy()) <= 1e-15).all()
    assert len(sweep) == 19
