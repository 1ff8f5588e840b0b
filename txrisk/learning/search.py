"""Hyperparameter search shared by all model families: candidate generation, cross-validation and model selection."""

import math
import random
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any, ClassVar, NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from txrisk import defaults
from txrisk.operators.metrics import exact_roc_auc
from txrisk.operators.sampling import FOLD

Candidate = Mapping[str, Any]

# ROC-AUC keyed by (candidate index, held-out fold).
FoldScores = dict[tuple[int, int], float | None]


def parameter_grid(space: Mapping[str, Sequence]) -> list[Candidate]:
    """Return every hyperparameter combination in `space`."""
    return [dict(zip(space, values)) for values in product(*space.values())]


def sample_parameters(
    space: Mapping[str, Sequence], n: int, seed: int = defaults.SEED
) -> list[Candidate]:
    """Sample `n` hyperparameter combinations from `space` without replacement."""
    return random.Random(seed).sample(parameter_grid(space), n)


def compute_fold_scores(predictions_df: DataFrame, n_folds: int) -> FoldScores:
    """Compute the ROC-AUC of out-of-fold predictions for each `candidate` and `fold`."""
    keyed_df = predictions_df.selectExpr("*", f"candidate * {n_folds} + {FOLD} AS fit")
    return {
        divmod(row.fit, n_folds): row.roc_auc
        for row in exact_roc_auc(keyed_df, "fit").collect()
    }


class Trial(NamedTuple):
    """A candidate's ROC-AUC on each held-out fold, or None for folds that are missing a class."""

    params: Candidate
    fold_aucs: list[float | None]

    @property
    def cv_auc(self) -> float | None:
        """Mean ROC-AUC over the folds that could be scored."""
        valid_aucs = [auc for auc in self.fold_aucs if auc is not None]
        return math.fsum(valid_aucs) / len(valid_aucs) if valid_aucs else None


class SearchResult(NamedTuple):
    """All trials, the best trial, and its classifier refitted on the full training set."""

    trials: list[Trial]
    best: Trial
    classifier: Transformer


@dataclass(frozen=True)
class ModelFamily(ABC):
    """A classifier type and its candidate hyperparameter combinations."""

    name: ClassVar[str]
    candidates: Sequence[Candidate]

    def __post_init__(self) -> None:
        if len(self.candidates) < 2:
            raise ValueError("A search needs at least two candidates")

    @abstractmethod
    def search(
        self, train_df: DataFrame, features: Sequence[str], n_folds: int, seed: int
    ) -> SearchResult:
        """Cross-validate every candidate over the `fold` column of `train_df` and refit the best one."""

    def _judge(self, scores: FoldScores, n_folds: int) -> tuple[list[Trial], int]:
        """Return one trial per candidate and the index of the highest mean ROC-AUC, taking the first on ties."""
        trials = [
            Trial(candidate, [scores.get((index, fold)) for fold in range(n_folds)])
            for index, candidate in enumerate(self.candidates)
        ]
        return trials, max(
            range(len(trials)), key=lambda index: round(trials[index].cv_auc or 0.0, 12)
        )
