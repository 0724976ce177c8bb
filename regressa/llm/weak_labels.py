"""Expectation-maximisation over the votes of noisy labellers.

Every labeller votes 1, votes 0 or abstains (-1). Votes are taken as independent given the true
label, and how often a labeller abstains may depend on that label too. The fit needs only the count
of each vote pattern, of which there are at most 3 to the number of labellers, so Spark counts
patterns over all rows and the driver fits the small table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ABSTAIN = -1
OUTCOMES = (1, 0, ABSTAIN)


@dataclass
class VoteModel:
    """Log-odds of the label: ``bias`` plus, for each labeller, the weight of its outcome."""

    names: list[str]
    bias: float
    weights: np.ndarray  # one row for each labeller, one column for each of OUTCOMES

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        votes = np.asarray(votes).reshape(-1, len(self.names))
        return self.bias + sum((votes == v) @ self.weights[:, k] for k, v in enumerate(OUTCOMES))

    def posterior(self) -> Column:
        """Probability of label 1 from the vote columns, in plain column arithmetic."""
        total = F.lit(self.bias)
        for name, (yes, no, none) in zip(self.names, self.weights.tolist()):
            total = total + F.when(F.col(name) == 1, F.lit(yes)).when(F.col(name) == 0, F.lit(no)).otherwise(F.lit(none))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_patterns(names: list[str], votes: np.ndarray, counts: np.ndarray, rounds: int = 300,
                 trust: float = 0.9, strength: float = 0.1) -> VoteModel:
    """Fits reliabilities to vote patterns (rows of ``votes``) that occur ``counts`` times.

    ``trust`` is the accuracy assumed beforehand and ``strength`` its weight as a share of all rows:
    it keeps label 1 meaning what the labellers call 1. Without rows the beforehand values hold.
    """
    votes = np.asarray(votes, int).reshape(-1, len(names))
    counts = np.asarray(counts, float)
    total = counts.sum()
    is_outcome = [(votes == v).astype(float) for v in OUTCOMES]
    cast = 1 - (counts @ is_outcome[2] + 0.5) / (total + 1)
    before = {1: (cast * trust, cast * (1 - trust), 1 - cast), 0: (cast * (1 - trust), cast * trust, 1 - cast)}
    extra = 1 + strength * total
    q = (1 + is_outcome[0].sum(axis=1)) / (2 + is_outcome[0].sum(axis=1) + is_outcome[1].sum(axis=1))
    for _ in range(rounds):
        share = (counts @ q + 1) / (total + 2)
        rates = {y: np.stack([(counts * r) @ o + extra * b for o, b in zip(is_outcome, before[y])], axis=1)
                 for y, r in ((1, q), (0, 1 - q))}
        weights = np.log(rates[1] / rates[1].sum(axis=1, keepdims=True)) - np.log(rates[0] / rates[0].sum(axis=1, keepdims=True))
        model = VoteModel(names, float(np.log(share / (1 - share))), weights)
        last, q = q, 1 / (1 + np.exp(-np.clip(model.log_odds(votes), -50, 50)))
        if len(q) == 0 or np.abs(q - last).max() < 1e-9:
            break
    return model


def fit_votes(df: DataFrame, names: list[str]) -> VoteModel:
    """Counts the vote patterns of all rows in Spark and fits them."""
    rows = df.groupBy(*names).count().collect()
    return fit_patterns(names, np.array([[r[n] for n in names] for r in rows]), np.array([r["count"] for r in rows]))
