"""User-configurable analysis settings. Limits that only affect work distribution are in ``runtime.limits``."""

from dataclasses import dataclass
from datetime import datetime

from tillroll.errors import SettingsError


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for computing RFM metrics and scores.

    ``analysis_date`` is the timezone-naive reference timestamp for recency; it defaults to
    24 hours after the latest purchase. ``levels`` is the maximum score.
    """

    analysis_date: datetime | None = None
    levels: int = 5

    def __post_init__(self) -> None:
        if self.levels < 2:
            raise SettingsError(f"Scores need at least 2 levels, not {self.levels}.")
        if self.analysis_date is not None and self.analysis_date.tzinfo is not None:
            raise SettingsError(
                "Invoice dates have no time zone, so the analysis date cannot have one."
            )


@dataclass(frozen=True)
class ClusteringSettings:
    """Hyperparameter grids for K-Means and DBSCAN model selection."""

    k_values: tuple[int, ...] = tuple(range(2, 11))
    seed: int = 42
    eps_values: tuple[float, ...] = (0.3, 0.5, 0.7, 1.0, 1.5)
    min_samples_values: tuple[int, ...] = (3, 5, 10, 15)

    def __post_init__(self) -> None:
        if not self.k_values or min(self.k_values) < 2:
            raise SettingsError("Give at least one k, and none below 2.")
        if not self.eps_values or min(self.eps_values) <= 0:
            raise SettingsError("Give at least one eps, all above 0.")
        if not self.min_samples_values or min(self.min_samples_values) < 1:
            raise SettingsError("Give at least one min_samples, and none below 1.")
