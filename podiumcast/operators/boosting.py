"""Gradient-boosted trees on binned columns and level codes.

Each training row is kept as a few whole numbers: the bin of each numeric
column and, for each category column, the code of the row's level.  One sum by
code gives the histograms of all indicators of a category column at once, so
every indicator can split a node while the cost follows the rows, not rows
times levels.

Trees grow level by level.  Every level is one pass over the cached rows that
sums gradients and curvatures by node and cell; only these sums reach the Spark
driver, which picks the splits.  Rows of one level lie together, and each part of
the rows sends sums of its own cells only, so that what is sent follows the number
of levels, not levels times parts.  Of two sibling nodes one is summed and the
other is what its parent has left.  Gradients are summed as whole numbers, row
sampling depends on a row's key and feature sampling on the tree, so one seed
gives one model however the rows are laid out.

Several fits over the same rows, such as variants with other columns or other
depths, share every pass.

RDDs are used here because a pass is imperative work on arrays, with thousands
of passes in a fit: a row's margin and the tree so far decide where it counts.
"""

from __future__ import annotations

import math
import pickle
import posixpath
from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..session import ensure_checkpoint_dir
from .encoding import CATEGORY_COLUMNS, numeric_column

# No cell reaches this, so a node with it as its lower bound sends every row left.
NEVER = np.int32(2**31 - 1)
CHECKPOINT_TREES = 50


@dataclass(frozen=True)
class BoostSettings:
    """How trees are fitted.  ``ridge`` is the L2 penalty of a leaf and
    ``least_curvature`` the least summed curvature of a child."""

    trees: int = 600
    depth: int = 5
    step: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 256
    ridge: float = 1.0
    least_curvature: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class FeatureSpace:
    """What a cell of a row's histograms stands for: ``bins`` cells for each
    numeric feature, cut at ``cuts``, then one for each indicator, of which each
    category column has as many as ``levels`` says."""

    numeric: tuple[str, ...]
    cuts: tuple[tuple[float, ...], ...]
    levels: tuple[int, ...]
    bins: int

    @property
    def first_level(self) -> int:
        return len(self.numeric) * self.bins

    @property
    def width(self) -> int:
        return self.first_level + sum(self.levels)

    def cells(self, numbers: Sequence[np.ndarray], codes: Sequence[np.ndarray]) -> np.ndarray:
        """One row of cells per entry; a code of -1 (no indicator) takes the
        cell after the last one."""
        out = np.empty((len(numbers[0]), len(numbers) + len(codes)), np.int32)
        for i, (values, cuts) in enumerate(zip(numbers, self.cuts)):
            out[:, i] = i * self.bins + np.searchsorted(np.asarray(cuts), values)
        for i, code in enumerate(codes, len(numbers)):
            out[:, i] = np.where(code < 0, self.width, self.first_level + code)
        return out

    def column_of(self, cell: int) -> int:
        """The column of :meth:`cells` in which a cell can stand."""
        if cell < self.first_level:
            return cell // self.bins
        return len(self.numeric) + int(np.searchsorted(np.cumsum(self.levels), cell - self.first_level, side="right"))


def feature_space(rows: DataFrame, vocab: DataFrame, numeric: Sequence[str], bins: int) -> FeatureSpace:
    found = {r["source"]: r["count"] for r in vocab.groupBy("source").count().collect()}
    return FeatureSpace(tuple(numeric), numeric_cuts(rows, numeric, bins), tuple(found.get(c, 0) for c in CATEGORY_COLUMNS), bins)


def numeric_cuts(rows: DataFrame, numeric: Sequence[str], bins: int) -> tuple[tuple[float, ...], ...]:
    """Up to ``bins`` - 1 values at which each numeric feature is cut, so that
    the bins hold about equally many rows.

    Values are counted after rounding up to 12 binary digits, which bounds how
    many distinct ones a feature can have, however many rows there are.
    """
    value = F.col("value")
    unit = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(value))) - 11)
    columns = [F.struct(F.lit(i).alias("feature"), F.col(numeric_column(f)).cast("double").alias("value"))
               for i, f in enumerate(numeric)]
    counts = (
        rows.select(F.inline(F.array(*columns)))
        .groupBy("feature", F.when(value == 0, 0.0).otherwise(F.ceil(value / unit) * unit).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    of_feature = Window.partitionBy("feature")
    upto = F.sum("n").over(of_feature.orderBy("value"))
    ranked = counts.select(
        "feature", "value", "n", upto.alias("upto"), F.sum("n").over(of_feature).alias("total"),
        F.count(F.lit(1)).over(of_feature).alias("distinct"))
    last_of_bin = F.floor(F.col("upto") * bins / F.col("total")) > F.floor((F.col("upto") - F.col("n")) * bins / F.col("total"))
    kept = ranked.where((F.col("upto") < F.col("total")) & ((F.col("distinct") <= bins) | last_of_bin))
    found = {r["feature"]: sorted(r["cuts"]) for r in kept.groupBy("feature").agg(F.collect_list("value").alias("cuts")).collect()}
    return tuple(tuple(found.get(i, ())[:bins - 1]) for i in range(len(numeric)))


def code_column(category: str) -> str:
    return f"_code_{category}"


def with_level_codes(rows: DataFrame, vocab: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add the code of each row's level: the number of its indicator, or -1 for
    null, for the dropped first level and for a level outside the vocabulary."""
    indicators = vocab.where(F.col("source") != "numeric")
    numbered = indicators.join(F.broadcast(indicators.agg(F.min("position").alias("_first"))))
    for category in categories:
        levels = numbered.where(F.col("source") == category).select(
            F.col("level").alias("_level"), (F.col("position") - F.col("_first")).alias("_code"))
        rows = rows.join(levels, F.col(category).cast("string") == F.col("_level"), "left").withColumn(
            code_column(category), F.coalesce("_code", F.lit(-1)).cast("int")).drop("_level", "_code")
    return rows


@dataclass
class TrainingBlock:
    """Some training rows: the cells present among them, sorted, each row's cells
    as places in ``present``, 0/1 labels, sampling keys and, for each fit, the
    summed tree outputs so far."""

    present: np.ndarray
    places: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    margins: np.ndarray


def training_blocks(train: DataFrame, vocab: DataFrame, space: FeatureSpace, key: Sequence[str], fits: int,
                    partitions: int) -> RDD:
    """The training rows as one block in each of ``partitions`` partitions, dealt
    by the level of the category column that has the most."""
    numbers = [F.col(numeric_column(f)).cast("double").alias(f"n{i}") for i, f in enumerate(space.numeric)]
    codes = [code_column(c) for c in CATEGORY_COLUMNS]
    rows = with_level_codes(train, vocab).select(
        F.xxhash64(*key).alias("draw"), F.col("label").cast("double").alias("label"), *numbers, *codes)
    count = len(numbers)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch.to_pandas() for batch in batches]
        if parts:
            part = pd.concat(parts)
            columns = [part[name].to_numpy() for name in part.columns[2:]]
            cells = space.cells(columns[:count], columns[count:])
            present, places = np.unique(cells, return_inverse=True)
            block = TrainingBlock(present, places.reshape(cells.shape).astype(np.int32), part["label"].to_numpy(),
                                  part["draw"].to_numpy().view(np.uint64), np.zeros((fits, len(part))))
            yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})

    placed = rows.repartitionByRange(partitions, codes[int(np.argmax(space.levels))], "draw")
    return placed.mapInArrow(packed, "block binary").rdd.map(lambda row: pickle.loads(row["block"])).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass(frozen=True)
class Fit:
    """One of the fits that share passes: which of the space's numeric features
    it reads, and its own depth and step."""

    name: str
    numeric: tuple[str, ...]
    depth: int
    step: float


@dataclass
class Tree:
    """A tree of fixed depth as flat arrays.  The children of node i are
    2i + 1 and 2i + 2.  A row goes right when the cell of the node's column lies
    above ``low`` and not above ``high``; a node that splits nothing sends all
    its rows left."""

    depth: int
    column: np.ndarray = field(init=False)
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)
    gain: np.ndarray = field(init=False)
    weight: np.ndarray = field(init=False)
    output: np.ndarray = field(init=False)

    def __post_init__(self):
        inner = 2**self.depth - 1
        self.column, self.high = np.zeros(inner, np.int32), np.full(inner, NEVER)
        self.low = np.full(inner, NEVER)
        self.gain, self.weight = np.zeros(inner), np.zeros(inner)
        self.output = np.zeros(inner + 1)

    def within(self, present: np.ndarray) -> Tree:
        """This tree for rows whose cells are given as places in ``present``."""
        tree = copy(self)
        tree.low, tree.high = (np.searchsorted(present, bound, side="right") - 1 for bound in (self.low, self.high))
        return tree

    def nodes_of(self, cells: np.ndarray, levels: int) -> np.ndarray:
        """Where each row stands after ``levels`` splits."""
        flat, start = cells.ravel(), np.arange(len(cells)) * cells.shape[1]
        node = np.zeros(len(cells), np.int64)
        for _ in range(levels):
            cell = flat[start + self.column[node]]
            node = 2 * node + 1 + ((cell > self.low[node]) & (cell <= self.high[node]))
        return node

    def outputs(self, cells: np.ndarray) -> np.ndarray:
        return self.output[self.nodes_of(cells, self.depth) - len(self.low)]

    def end_at(self, node: int, level: int, output: float) -> None:
        """Give ``output`` to all rows of a node that isn't split further."""
        leaf = (node + 1) * 2**(self.depth - level) - 1 - len(self.low)
        self.output[leaf] = output


def sampled(draws: np.ndarray, seed: int, tree: int, share: float) -> np.ndarray:
    """Which rows a tree sees: a hash of the row's key, the seed and the tree
    (the finaliser of the SplitMix64 generator) falls below ``share``."""
    mask = (1 << 64) - 1
    x = draws + np.uint64((seed * 0xD1B54A32D192ED03 + (tree + 1) * 0x9E3779B97F4A7C15) & mask)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) < share * 2.0**53


@dataclass(frozen=True)
class Target:
    """The loss that the trees lower: log loss with positives weighing
    ``positive_weight``.  Gradients are whole multiples of 1 / ``unit``, small
    enough that the sum over all rows stays exact in a double."""

    positive_weight: float
    unit: float

    @staticmethod
    def over(rows: int, positive_weight: float) -> Target:
        bits = 52 - math.ceil(math.log2(max(rows * max(positive_weight, 1.0), 2.0)))
        return Target(positive_weight, 2.0**min(bits, 30))

    def slopes(self, margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1.0 / (1.0 + np.exp(-margin))
        weight = np.where(label > 0, self.positive_weight, 1.0) * self.unit
        return np.rint(weight * (chance - label)), np.rint(weight * chance * (1.0 - chance))


@dataclass(frozen=True)
class CellSums:
    """One pass: the cells present in a block and the gradient and curvature of
    its rows by node slot and present cell, for every fit.  ``slots`` gives each
    node of the level its place among the sums, or -1 if it isn't summed."""

    trees: list[Tree]
    slots: list[np.ndarray]
    columns: list[np.ndarray]
    level: int
    number: int
    target: Target
    settings: BoostSettings

    def __call__(self, block: TrainingBlock) -> tuple[np.ndarray, np.ndarray]:
        seen = sampled(block.draws, self.settings.seed, self.number, self.settings.row_share)
        return block.present, np.concatenate([self.of_fit(block, seen, fit) for fit in range(len(self.trees))])

    def of_fit(self, block: TrainingBlock, seen: np.ndarray, fit: int) -> np.ndarray:
        slots, count, width = self.slots[fit], int(self.slots[fit].max(initial=-1)) + 1, len(block.present)
        if not count:
            return np.empty((0, 2, width))
        slot = slots[self.trees[fit].within(block.present).nodes_of(block.places, self.level) - (2**self.level - 1)]
        at = np.flatnonzero(seen & (slot >= 0))
        slope, curvature = self.target.slopes(block.margins[fit][at], block.labels[at])
        columns = self.columns[fit]
        place = (block.places[np.ix_(at, columns)] + (slot[at] * width)[:, None]).ravel()
        sums = [np.bincount(place, np.repeat(part, len(columns)), count * width) for part in (slope, curvature)]
        return np.stack(sums).reshape(2, count, width).swapaxes(0, 1)


def joined_sums(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The sums of two parts of the rows as those of one."""
    cells = np.union1d(one[0], other[0])
    values = np.zeros((*one[1].shape[:2], len(cells)))
    for present, part in (one, other):
        values[:, :, np.searchsorted(cells, present)] += part
    return cells, values


def sums_of_all(parts: RDD, width: int) -> np.ndarray:
    """The sums of all rows, for every cell.  Those of few partitions meet at once;
    neighbours among many are first combined on the executors."""
    count = parts.getNumPartitions()
    if count > 64:
        groups = math.isqrt(count)
        parts = parts.mapPartitionsWithIndex(lambda i, found: ((i * groups // count, part) for part in found)
                                             ).reduceByKey(joined_sums, groups).values()
    found = parts.collect()
    total = np.zeros((*found[0][1].shape[:2], width + 1))
    for present, part in found:
        total[:, :, present] += part
    return total


@dataclass(frozen=True)
class WithTrees:
    """Add the outputs of finished trees, one per fit, to a block's margins."""

    trees: list[Tree]

    def __call__(self, block: TrainingBlock) -> TrainingBlock:
        return replace(block, margins=block.margins + np.stack([t.within(block.present).outputs(block.places) for t in self.trees]))


class GrowingTree:
    """A tree while its levels are added."""

    def __init__(self, fit: Fit, space: FeatureSpace, settings: BoostSettings, target: Target, number: int):
        self.tree, self.fit, self.space, self.settings, self.target = Tree(fit.depth), fit, space, settings, target
        self.allowed = self.sampled_cells(number)
        # The nodes to sum in the next pass, each with the sibling that takes
        # what is left of their parent's sums.
        self.summed: dict[int, int | None] = {0: None}
        self.sums: dict[int, np.ndarray] = {}

    def sampled_cells(self, number: int) -> np.ndarray:
        """The cells of the features that this tree may split on."""
        features = len(self.fit.numeric) + sum(self.space.levels)
        chosen = np.zeros(features, bool)
        order = np.random.default_rng([self.settings.seed, number]).permutation(features)
        chosen[order[:max(1, round(self.settings.feature_share * features))]] = True
        cells = np.zeros(self.space.width, bool)
        for i, name in enumerate(self.fit.numeric):
            start = self.space.numeric.index(name) * self.space.bins
            cells[start:start + self.space.bins] = chosen[i]
        cells[self.space.first_level:] = chosen[len(self.fit.numeric):]
        return cells

    def slots(self, level: int) -> np.ndarray:
        out = np.full(2**level, -1)
        for slot, node in enumerate(self.summed):
            out[node - (2**level - 1)] = slot
        return out

    def add_level(self, level: int, sums: np.ndarray) -> None:
        """Split the nodes of ``level`` by the sums of its pass."""
        parents, self.sums = self.sums, {}
        for part, (node, sibling) in zip(sums[:, :, :-1], self.summed.items()):
            self.sums[node] = part
            if sibling is not None:
                self.sums[sibling] = parents[(node - 1) // 2] - part
        self.summed = {}
        for node in sorted(self.sums):
            self.split(node, level, self.sums[node] / self.target.unit)

    def split(self, node: int, level: int, sums: np.ndarray) -> None:
        left, total, cell, gain = self.best_split(sums)
        tree, space = self.tree, self.space
        tree.weight[node] = total[1]
        if not gain > 1e-6:
            tree.end_at(node, level, self.output(total))
            return
        tree.gain[node], tree.column[node] = gain, space.column_of(cell)
        if cell < space.first_level:
            tree.low[node] = cell
        else:
            tree.low[node], tree.high[node] = cell - 1, cell
        children = {2 * node + 1: left, 2 * node + 2: total - left}
        if level + 1 == self.fit.depth:
            for child, part in children.items():
                tree.end_at(child, level + 1, self.output(part))
        else:
            light, heavy = sorted(children, key=lambda child: children[child][1])
            self.summed[light] = heavy

    def output(self, sums: np.ndarray) -> float:
        return float(-self.fit.step * sums[0] / (sums[1] + self.settings.ridge))

    def best_split(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, float]:
        """Sums of the left child and of the node, the cell that splits it best
        and the gain; the first cell wins ties."""
        space, ridge, least = self.space, self.settings.ridge, self.settings.least_curvature
        by_number = sums[:, :space.first_level].reshape(2, len(space.numeric), space.bins).cumsum(axis=2)
        total = by_number[:, space.numeric.index(self.fit.numeric[0]), -1]
        left = np.concatenate([by_number.reshape(2, -1), total[:, None] - sums[:, space.first_level:]], axis=1)
        right = total[:, None] - left
        able = self.allowed & (left[1] >= least) & (right[1] >= least)
        gains = np.where(able, left[0]**2 / (left[1] + ridge) + right[0]**2 / (right[1] + ridge), -np.inf)
        best = int(np.argmax(gains))
        return left[:, best], total, best, float(gains[best] - total[0]**2 / (total[1] + ridge))


def grow(state: RDD, fits: Sequence[Fit], space: FeatureSpace, settings: BoostSettings, target: Target, number: int) -> list[Tree]:
    """The next tree of every fit."""
    growing = [GrowingTree(fit, space, settings, target, number) for fit in fits]
    columns = [np.array([*map(space.numeric.index, fit.numeric), *range(len(space.numeric), len(space.numeric) + len(space.levels))])
               for fit in fits]
    for level in range(max(fit.depth for fit in fits)):
        if not any(g.summed for g in growing):
            break
        slots = [g.slots(level) for g in growing]
        sums = sums_of_all(state.map(CellSums([g.tree for g in growing], slots, columns, level, number, target, settings)), space.width)
        for g, part in zip(growing, np.split(sums, np.cumsum([len(g.summed) for g in growing])[:-1])):
            g.add_level(level, part)
    return [g.tree for g in growing]


def fit_boosted(train: DataFrame, vocab: DataFrame, key: Sequence[str], positive_weight: float, rows: int,
                fits: Sequence[Fit], settings: BoostSettings = BoostSettings(), partitions: int = 2) -> dict[str, BoostedTrees]:
    """Fit boosted trees on the ``rows`` rows of ``train``, all ``fits`` at once.

    ``vocab`` is the vocabulary table, ``key`` names each row.  The margins
    after each tree are cached with the rows and, every ``CHECKPOINT_TREES``
    trees, written to the checkpoint folder: a lost executor costs the trees
    since then for its own rows, not the fit.
    """
    ensure_checkpoint_dir(train.sparkSession)
    numeric = tuple(dict.fromkeys(name for fit in fits for name in fit.numeric))
    space = feature_space(train, vocab, numeric, settings.bins)
    target = Target.over(rows, positive_weight)
    state, before, forest = training_blocks(train, vocab, space, key, len(fits), partitions), None, []
    for number in range(settings.trees):
        forest.append(grow(state, fits, space, settings, target, number))
        if before is not None:
            before.unpersist()
        before, state = state, state.map(WithTrees(forest[-1])).persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_TREES == CHECKPOINT_TREES - 1:
            state.checkpoint()
    before.unpersist()
    state.unpersist()
    return {fit.name: BoostedTrees(space, fit.numeric, [trees[i] for trees in forest]) for i, fit in enumerate(fits)}


TREE_ARRAYS = {"column": "int", "low": "int", "high": "int", "feature": "int", "gain": "double", "weight": "double", "output": "double"}
TREE_SCHEMA = "tree int, " + ", ".join(f"{name} array<{kind}>" for name, kind in TREE_ARRAYS.items())
SPACE_SCHEMA = "numeric array<string>, cuts array<array<double>>, levels array<int>, bins int, features array<string>"


@dataclass
class BoostedTrees:
    """A fitted model: its trees and what their cells stand for.  ``features``
    are the numeric features that it reads."""

    space: FeatureSpace
    features: tuple[str, ...]
    trees: list[Tree]

    def first(self, trees: int) -> BoostedTrees:
        """The model as it was after its first ``trees`` trees."""
        return replace(self, trees=self.trees[:trees])

    def split_feature(self, tree: Tree, node: int) -> int:
        """Vocabulary position of the feature that a node splits on, or -1."""
        low, high, space = int(tree.low[node]), int(tree.high[node]), self.space
        if low == NEVER:
            return -1
        if high == NEVER:
            return self.features.index(space.numeric[low // space.bins])
        return len(self.features) + high - space.first_level

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write one row per tree, its nodes as arrays, and the feature space."""
        rows = []
        for number, tree in enumerate(self.trees):
            arrays = {name: getattr(tree, name).tolist() for name in TREE_ARRAYS if name != "feature"}
            arrays["feature"] = [self.split_feature(tree, node) for node in range(len(tree.low))]
            rows.append((number, *[arrays[name] for name in TREE_ARRAYS]))
        spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1).write.parquet(posixpath.join(folder, "trees"))
        space = self.space
        row = (list(space.numeric), [list(c) for c in space.cuts], list(space.levels), space.bins, list(self.features))
        spark.createDataFrame([row], SPACE_SCHEMA).coalesce(1).write.parquet(posixpath.join(folder, "space"))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> BoostedTrees:
        row = spark.read.parquet(posixpath.join(folder, "space")).first()
        space = FeatureSpace(tuple(row["numeric"]), tuple(tuple(c) for c in row["cuts"]), tuple(row["levels"]), row["bins"])
        trees = []
        for stored in spark.read.parquet(posixpath.join(folder, "trees")).orderBy("tree").collect():
            tree = Tree((len(stored["low"]) + 1).bit_length() - 1)
            for name, kind in TREE_ARRAYS.items():
                if name != "feature":
                    setattr(tree, name, np.array(stored[name], np.int32 if kind == "int" else np.float64))
            trees.append(tree)
        return BoostedTrees(space, tuple(row["features"]), trees)

    def margin(self, cells: np.ndarray) -> np.ndarray:
        """Summed tree outputs, added in the order in which the fit added them."""
        total = np.zeros(len(cells))
        for tree in self.trees:
            total += tree.outputs(cells)
        return total


def split_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every split of a stored model: (tree, node, feature, gain, weight), with
    the feature as its vocabulary position and the curvature sum as weight."""
    trees = spark.read.parquet(posixpath.join(folder, "trees"))
    nodes = trees.select("tree", F.posexplode(F.arrays_zip("feature", "gain", "weight")).alias("node", "split"))
    return nodes.where(F.col("split.feature") >= 0).select("tree", "node", "split.*")


def probability_column(model: BoostedTrees) -> Column:
    """The model's probability of the positive class, for rows with level codes.
    Whole batches of rows walk each tree level by level."""
    numbers = len(model.space.numeric)

    @pandas_udf("double")
    def chance(columns: pd.DataFrame) -> pd.Series:
        values = [columns.iloc[:, i].to_numpy() for i in range(columns.shape[1])]
        cells = model.space.cells(values[:numbers], values[numbers:])
        return pd.Series(1.0 / (1.0 + np.exp(-model.margin(cells))))

    inputs = [F.col(numeric_column(f)).cast("double").alias(f"n{i}") for i, f in enumerate(model.space.numeric)]
    return chance(F.struct(*inputs, *[code_column(c) for c in CATEGORY_COLUMNS]))


def boosted_probability(rows: DataFrame, vocab: DataFrame, models: dict[str, BoostedTrees]) -> DataFrame:
    """Add each model's probability under its name; the models share ``vocab``."""
    coded = with_level_codes(rows, vocab)
    return coded.withColumns({name: probability_column(model) for name, model in models.items()}).drop(
        *[code_column(c) for c in CATEGORY_COLUMNS])
