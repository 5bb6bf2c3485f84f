"""Quality metrics of a probability score against a 0/1 label, per group.

Every metric here is computed from one aggregate: the rows of each
(group, distinct score) pair and how many of them are positive.  That
aggregate is partial on the map side, so what crosses the shuffle is bounded
by the number of distinct scores, not rows.

* Average precision (``pr_auc``) walks the distinct scores from the highest
  down; tied scores form one step.  The running totals it needs would put all
  distinct scores of a group in one task, so the scores are first cut into
  monotone buckets: bucket totals (at most ``SCORE_BUCKETS + 1`` per group) are
  summed in bucket order, and the running sum inside a bucket is a window over
  (group, bucket).  The result is exact whatever the bucket edges.
* Brier score and the confusion counts at any threshold are sums over the
  distinct scores.
* Exact percentiles come from the same running counts: the value at a sorted
  position is the distinct score whose count range holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 1 << 16

SWEEP_THRESHOLDS = tuple(k / 20 for k in range(1, 20))


def tuning_grid(start: float = 0.05, stop: float = 0.95, num: int = 19) -> tuple[float, ...]:
    """Evenly spaced thresholds, i * step + start in double precision, unrounded."""
    step = (stop - start) / (num - 1)
    return tuple(i * step + start for i in range(num))


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def _finish(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df if group_cols else df.drop("_all")


def score_counts(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                 label: str = "label") -> DataFrame:
    """Rows ``_n`` and positives ``_pos`` per group and distinct score ``_v``."""
    return df.groupBy(*group_cols, F.col(score).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(label).cast("long")).alias("_pos"),
    )


def with_running_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``_cum_n``/``_cum_pos``: rows and positives scoring at least ``_v``."""
    bucket = F.least(F.lit(SCORE_BUCKETS), F.greatest(F.lit(0), F.floor(F.col("_v") * SCORE_BUCKETS)))
    counts = counts.withColumn("_b", bucket.cast("int"))
    totals = counts.groupBy(*group_cols, "_b").agg(
        F.sum("_n").alias("_bn"), F.sum("_pos").alias("_bpos"))
    above = Window.partitionBy(*group_cols).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_b",
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_bpos").over(above), F.lit(0)).alias("_off_pos"),
    )
    inside = Window.partitionBy(*group_cols, "_b").orderBy(F.col("_v").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = counts.join(offsets, [*group_cols, "_b"], "inner")
    return joined.withColumns({
        "_cum_n": F.col("_off_n") + F.sum("_n").over(inside),
        "_cum_pos": F.col("_off_pos") + F.sum("_pos").over(inside),
    }).drop("_off_n", "_off_pos")


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def f1_expr(tp: Column, fp: Column, fn: Column) -> Column:
    return _safe_ratio(2 * tp, 2 * tp + fp + fn)


def evaluate(df: DataFrame, group_cols: Sequence[str] = (), score: str = "score",
             label: str = "label", threshold: float = 0.5) -> DataFrame:
    """Per group: ``n``, ``positives``, ``pr_auc``, ``brier`` and ``f1_at_05``
    (F1 of predicting positive when the score is at least ``threshold``)."""
    data, groups = _groups(df, group_cols)
    return _finish(evaluate_counts(score_counts(data, groups, score, label), groups, threshold), group_cols)


def evaluate_counts(counts: DataFrame, groups: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """:func:`evaluate` from :func:`score_counts`, which may be sums of several."""
    counts = with_running_counts(counts, groups)
    v, n, pos = F.col("_v"), F.col("_n"), F.col("_pos")
    predicted = v >= F.lit(threshold)
    out = counts.groupBy(*groups).agg(
        F.sum(n).alias("n"),
        F.sum(pos).alias("positives"),
        F.sum(pos * F.col("_cum_pos") / F.col("_cum_n")).alias("_ap"),
        F.sum(pos * (v - 1.0) * (v - 1.0) + (n - pos) * v * v).alias("_sq"),
        F.sum(F.when(predicted, pos).otherwise(0)).alias("_tp"),
        F.sum(F.when(predicted, n - pos).otherwise(0)).alias("_fp"),
        F.sum(F.when(~predicted, pos).otherwise(0)).alias("_fn"),
    )
    return out.select(
        *groups,
        F.col("n").cast("bigint").alias("n"),
        F.col("positives").cast("bigint").alias("positives"),
        _safe_ratio(F.col("_ap"), F.col("positives")).alias("pr_auc"),
        (F.col("_sq") / F.col("n")).alias("brier"),
        f1_expr(F.col("_tp"), F.col("_fp"), F.col("_fn")).alias("f1_at_05"),
    )


def confusion_at(df: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float],
                 score: str = "score", label: str = "label") -> DataFrame:
    """Per group and threshold index ``i``: tp, fp, fn of predicting positive
    when the score is at least the threshold, plus the group's positives."""
    data, groups = _groups(df, group_cols)
    counts = score_counts(data, groups, score, label)
    v, n, pos = F.col("_v"), F.col("_n"), F.col("_pos")
    aggs = [F.sum(pos).alias("_P")]
    for i, t in enumerate(thresholds):
        hit = v >= F.lit(float(t))
        aggs.append(F.sum(F.when(hit, pos).otherwise(0)).alias(f"_tp{i}"))
        aggs.append(F.sum(F.when(hit, n - pos).otherwise(0)).alias(f"_fp{i}"))
    wide = counts.groupBy(*groups).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("i"),
            F.lit(float(t)).alias("threshold"),
            F.col(f"_tp{i}").alias("tp"),
            F.col(f"_fp{i}").alias("fp"),
            (F.col("_P") - F.col(f"_tp{i}")).alias("fn"),
        )
        for i, t in enumerate(thresholds)
    ])
    out = wide.select(*groups, F.col("_P").cast("bigint").alias("support_pos"), F.inline(rows))
    return _finish(out, group_cols)


def threshold_sweep(df: DataFrame, group_cols: Sequence[str] = (),
                    thresholds: Sequence[float] = SWEEP_THRESHOLDS, score: str = "score",
                    label: str = "label") -> DataFrame:
    """Precision, recall and F1 at each threshold (0 on a zero denominator)."""
    conf = confusion_at(df, group_cols, thresholds, score, label)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return conf.select(
        *group_cols, "threshold",
        _safe_ratio(tp, tp + fp).alias("precision"),
        _safe_ratio(tp, tp + fn).alias("recall"),
        f1_expr(tp, fp, fn).alias("f1"),
        "support_pos",
    )


def tune_threshold(df: DataFrame, group_cols: Sequence[str] = (), start: float = 0.05,
                   stop: float = 0.95, num: int = 19, score: str = "score",
                   label: str = "label") -> DataFrame:
    """F1 at each tuning-grid threshold; ``best`` marks the highest F1, the
    lowest threshold among ties."""
    conf = confusion_at(df, group_cols, tuning_grid(start, stop, num), score, label)
    curve = conf.select(*group_cols, F.col("i").cast("int").alias("i"), "threshold",
                        f1_expr(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))
    part = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    pick = part.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return curve.withColumn("best", F.row_number().over(pick) == 1)


def f1_at_threshold(df: DataFrame, threshold: float | Column, group_cols: Sequence[str] = (),
                    score: str = "score", label: str = "label") -> DataFrame:
    """F1 per group of predicting positive when the score is at least
    ``threshold``: a number, or a column expression giving each row's
    threshold (for example one value per model)."""
    t = F.lit(float(threshold)) if isinstance(threshold, (int, float)) else threshold
    data, groups = _groups(df, group_cols)
    hit = F.col(score) >= t
    y = F.col(label) == 1
    agg = data.groupBy(*groups).agg(
        F.count_if(hit & y).alias("_tp"),
        F.count_if(hit & ~y).alias("_fp"),
        F.count_if(~hit & y).alias("_fn"),
    )
    out = agg.select(*groups, f1_expr(F.col("_tp"), F.col("_fp"), F.col("_fn")).alias("f1"))
    return _finish(out, group_cols)


def _edge_positions(bins: int) -> Column:
    return F.array(*[F.lit(k) for k in range(bins + 1)])


def exact_edges(df: DataFrame, group_cols: Sequence[str] = (), bins: int = 10,
                score: str = "score", label: str = "label") -> DataFrame:
    """Edges e_0..e_bins per group: the percentile k*100/bins of the score,
    linearly interpolated between sorted values at position (n-1)*k/bins."""
    data, groups = _groups(df, group_cols)
    counts = with_running_counts(score_counts(data, groups, score, label), groups)
    sizes = counts.groupBy(*groups).agg(F.sum("_n").alias("_total"))
    counts = counts.join(sizes, groups, "inner").withColumns({
        "_lt": F.col("_total") - F.col("_cum_n"),
    }).withColumn("_le", F.col("_lt") + F.col("_n"))
    # Positions in exact integer arithmetic: (n-1)*k = bins*lo + r.  Each
    # distinct score is exploded only into the edges whose neighbouring sorted
    # positions it holds, so at most a few rows per edge leave this step.
    def holds_edge(kc: Column) -> Column:
        s = (F.col("_total") - 1) * kc
        lo_k, hi_k = F.floor(s / bins), F.ceil(s / bins)
        return (((F.col("_lt") <= lo_k) & (lo_k < F.col("_le")))
                | ((F.col("_lt") <= hi_k) & (hi_k < F.col("_le"))))

    k = F.col("_k")
    scaled = (F.col("_total") - 1) * k
    exploded = counts.select(*groups, "_v", "_lt", "_le", "_total",
                             F.explode(F.filter(_edge_positions(bins), holds_edge)).alias("_k"))
    lo = F.floor(scaled / bins)
    hi = F.ceil(scaled / bins)
    hits = exploded.withColumns({"_lo": lo, "_hi": hi})
    at_lo = (F.col("_lt") <= F.col("_lo")) & (F.col("_lo") < F.col("_le"))
    at_hi = (F.col("_lt") <= F.col("_hi")) & (F.col("_hi") < F.col("_le"))
    hits = hits.where(at_lo | at_hi)
    edges = hits.groupBy(*groups, "_k").agg(
        F.max(F.when(at_lo, F.col("_v"))).alias("_vlo"),
        F.max(F.when(at_hi, F.col("_v"))).alias("_vhi"),
        F.first((F.col("_total") - 1) * F.col("_k") % bins).alias("_rem"),
    )
    frac = F.col("_rem").cast("double") / F.lit(float(bins))
    value = F.when((F.col("_vhi") == F.col("_vlo")) | (F.col("_rem") == 0), F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac)
    out = edges.select(*groups, F.col("_k").cast("int").alias("k"), value.alias("edge"))
    return _finish(out, group_cols)


def approx_edges(df: DataFrame, group_cols: Sequence[str] = (), bins: int = 10,
                 score: str = "score", accuracy: int = 10000) -> DataFrame:
    """Edges from approximate percentiles (rank error at most n/accuracy),
    with exact minimum and maximum as e_0 and e_bins."""
    data, groups = _groups(df, group_cols)
    qs = [k / bins for k in range(1, bins)]
    agg = data.groupBy(*groups).agg(
        F.min(score).alias("_min"), F.max(score).alias("_max"),
        F.percentile_approx(score, qs, accuracy).alias("_inner"),
    )
    arr = F.concat(F.array(F.col("_min")), F.col("_inner"), F.array(F.col("_max")))
    out = agg.select(*groups, F.posexplode(arr).alias("k", "edge")).withColumn("k", F.col("k").cast("int"))
    return _finish(out, group_cols)


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], quantiles: Sequence[float],
                     score: str = "score", accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group, as rows (group..., q, value)."""
    agg = df.groupBy(*group_cols).agg(
        F.percentile_approx(score, list(quantiles), accuracy).alias("_vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_vals").alias("value"))
    return agg.select(*group_cols, F.inline(pairs))


def binned_reliability(df: DataFrame, edges: DataFrame, group_cols: Sequence[str] = (),
                       bins: int = 10, score: str = "score", label: str = "label",
                       with_edges: bool = False) -> DataFrame:
    """Per non-empty bin: rows, mean score and observed positive rate.  A
    row's bin is how many inner edges e_1..e_(bins-1) lie strictly below its
    score, so tied scores share a bin."""
    data, groups = _groups(df, group_cols)
    e, _ = _groups(edges, group_cols)
    edge_list = e.groupBy(*groups).agg(
        F.array_sort(F.collect_list(F.struct(F.col("k").alias("k"), F.col("edge").alias("edge")))).alias("_edges"))
    counts = score_counts(data, groups, score, label)
    inner = F.filter(F.col("_edges"), lambda s: (s["k"] >= 1) & (s["k"] <= bins - 1))
    bin_of = F.size(F.filter(inner, lambda s: s["edge"] < F.col("_v")))
    binned = counts.join(edge_list, groups, "inner").withColumn("bin", bin_of.cast("int"))
    out = binned.groupBy(*groups, "bin").agg(
        F.sum("_n").alias("n"),
        (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean_score"),
        (F.sum("_pos") / F.sum("_n")).alias("observed_rate"),
        F.first("_edges").alias("_edges"),
    )
    cols = [*groups, "bin"]
    if with_edges:
        cols += [
            F.filter(F.col("_edges"), lambda s: s["k"] == F.col("bin"))[0]["edge"].alias("lower_edge"),
            F.filter(F.col("_edges"), lambda s: s["k"] == F.col("bin") + 1)[0]["edge"].alias("upper_edge"),
        ]
    cols += [F.col("n").cast("bigint").alias("n"), "mean_score", "observed_rate"]
    return _finish(out.select(*cols), group_cols)


def calibration_curve(df: DataFrame, group_cols: Sequence[str] = (), bins: int = 10,
                      score: str = "score", label: str = "label", approx: bool = False) -> DataFrame:
    """Reliability table in quantile bins, from exact or approximate edges."""
    edges = approx_edges(df, group_cols, bins, score) if approx else \
        exact_edges(df, group_cols, bins, score, label)
    return binned_reliability(df, edges, group_cols, bins, score, label, with_edges=approx)
