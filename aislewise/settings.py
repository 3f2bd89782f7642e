"""Training settings and their default values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters of the implicit-feedback factor model."""

    n_factors: int = 30
    n_iterations: int = 20
    regularization: float = 0.01
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_factors < 1 or self.n_iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"factors, iterations and regularization must be positive: {self}"
            )


@dataclass(frozen=True)
class RetrainSettings:
    """Top-N limits and thresholds for a full retraining run.

    ``pair_support`` is a fraction of all interactions, ``itemset_support`` a fraction of all users.
    ``positional`` offsets each user's ranking by the number of products they have seen instead of
    filtering those products out. If ``database`` is set, published tables are registered in that
    catalog database rather than as temporary views.
    """

    factors: FactorSettings = FactorSettings()
    n_recommendations: int = 3
    max_sims: int = 3
    pair_support: float = 0.07
    itemset_support: float = 0.4
    min_confidence: float = 0.7
    positional: bool = False
    database: str | None = None

    def __post_init__(self) -> None:
        for name in ("n_recommendations", "max_sims"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        for name in ("pair_support", "itemset_support", "min_confidence"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie in 0..1, not {getattr(self, name)}")


DEFAULTS = RetrainSettings()
