"""Settings of one training or reporting run."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field, fields

from ..functions.columns import DEFAULT_SPLITS, SeasonSplits
from ..operators.boosting import BoostSettings
from ..operators.history import HistoryPlan

BASE_NUMERIC = ("year", "round", "grid", "qpos")
POINT_FORM = ("driver_points_lN", "team_points_lN")
RATE_FORM = ("driver_podiumrate_lN", "team_podiumrate_lN")
CATEGORY_COLUMNS = ("driverRef", "constructor_name", "circuitId", "country")


@dataclass(frozen=True)
class RunConfig:
    """Which features a run uses and how its models are fitted.

    ``boosted_trees`` and the other boosting settings follow the published
    configuration: 600 trees of depth 5, learning rate 0.05, row and feature
    sampling 0.8.  The training rows of a boosting fit lie in partitions of
    about ``boosted_rows_per_partition`` rows, as the fixed cost of a task outweighs
    that of a few thousand rows; the model doesn't depend on it.

    ``models`` names the models a run fits; without ``calibrate`` only raw
    scores are kept, and without ``tune`` every threshold is 0.5.
    """

    splits: SeasonSplits = DEFAULT_SPLITS
    window: int = 5
    include_points: bool = True
    include_rates: bool = True
    exclude_same_event: bool = False
    min_group_rows: int = 15
    boosted_trees: int = 600
    boosted_depth: int = 5
    boosted_step: float = 0.05
    boosted_subsample: float = 0.8
    boosted_feature_fraction: float = 0.8
    boosted_bins: int = 256
    boosted_rows_per_partition: int = 100_000
    logistic_c: float = 1.0
    logistic_max_iter: int = 100
    logistic_tol: float = 1e-6
    seed: int = 42
    models: tuple[str, ...] = ("logistic", "boosted")
    calibrate: bool = True
    tune: bool = True
    history: HistoryPlan = field(default_factory=HistoryPlan)

    def numeric_features(self) -> tuple[str, ...]:
        cols = list(BASE_NUMERIC)
        if self.include_points and self.include_rates:
            cols += ["driver_points_lN", "team_points_lN", "driver_podiumrate_lN", "team_podiumrate_lN"]
        elif self.include_points:
            cols += list(POINT_FORM)
        elif self.include_rates:
            cols += list(RATE_FORM)
        return tuple(cols)

    def boosting(self) -> BoostSettings:
        return BoostSettings(self.boosted_trees, self.boosted_depth, self.boosted_step, self.boosted_subsample,
                             self.boosted_feature_fraction, self.boosted_bins, seed=self.seed)

    def boosting_partitions(self, training_rows: int) -> int:
        return -(-training_rows // self.boosted_rows_per_partition)

    def feature_tag(self) -> str:
        """Short name of the settings that change the feature table's form columns."""
        return f"w{self.window}-x{int(self.exclude_same_event)}"

    def model_tag(self, model: str) -> str:
        """Short name of every setting that changes what ``model`` learns or how
        its scores are calibrated and thresholded."""
        used = [(f.name, getattr(self, f.name)) for f in fields(self)
                if (f.name.startswith(f"{model}_") and f.name != "boosted_rows_per_partition") or f.name in ("seed", "calibrate", "tune")]
        return f"{self.feature_tag()}-{_digest((tuple(self.splits.items()), self.numeric_features(), used))}"


def _digest(settings: object) -> str:
    return hashlib.sha1(repr(settings).encode("utf-8")).hexdigest()[:12]


DEFAULT_CONFIG = RunConfig()
