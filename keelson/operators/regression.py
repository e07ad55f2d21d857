"""Logistic regression by maximum likelihood, over rows counted by value."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.storage import materialize


class LogisticFit(NamedTuple):
    """Coefficients and standard errors, the intercept first; both None without a single finite maximum."""

    rows: int
    coefficients: list[float] | None
    errors: list[float] | None


def _normal(vectors: tuple[tuple[Fraction, ...], ...]) -> list[Fraction]:
    """The vector at right angles to one vector fewer than there are dimensions (zeros if they are dependent)."""

    def det(m: list[list[Fraction]]) -> Fraction:
        if not m:
            return Fraction(1)
        return sum((-1) ** j * m[0][j] * det([r[:j] + r[j + 1 :] for r in m[1:]]) for j in range(len(m)) if m[0][j])

    return [(-1) ** j * det([list(v[:j] + v[j + 1 :]) for v in vectors]) for j in range(len(vectors) + 1)]


def has_finite_maximum(points: Iterable[tuple[bool, tuple]]) -> bool:
    """Whether the likelihood of (outcome, factors) points has one finite maximum.

    It has none if a plane through the points has every positive outcome on or
    above it and every negative one on or below it. If there is such a plane,
    there is also one that as many points as it has free coefficients lie on,
    so trying those in exact fractions settles it.
    """
    signed = {tuple((1 if outcome else -1) * Fraction(x) for x in (1, *factors)) for outcome, factors in points}
    spread = False
    for chosen in combinations(signed, len(next(iter(signed), ())) - 1) if signed else ():
        plane = _normal(chosen)
        if any(plane):
            spread = True
            sides = [sum(a * b for a, b in zip(plane, p, strict=True)) for p in signed]
            if min(sides) >= 0 or max(sides) <= 0:
                return False
    return spread


def logistic_fit(df: DataFrame, outcome: str, flags: list[str], measure: str) -> LogisticFit:
    """Fit ``outcome`` (0 or 1) by an intercept, ``flags`` and ``measure`` together, without penalty.

    ``flags`` have few different values; ``measure`` is a decimal. No value is null. Rows are
    first counted by value, so each Newton step reads at most one row for every combination
    of values however many rows there are, and brings one row of sums to the driver.
    For a given outcome and flags only the lowest and highest measure can decide
    whether a maximum exists, so that check needs no more than those.
    """
    factors = [*flags, measure]
    counted = materialize(df.groupBy(outcome, *factors).agg(F.count(F.lit(1)).alias("_n")))
    ends = counted.groupBy(outcome, *flags).agg(F.min(measure), F.max(measure), F.sum("_n")).collect()
    rows = sum(r[-1] for r in ends)
    k = len(flags) + 1
    if not has_finite_maximum((r[0] == 1, (*r[1:k], end)) for r in ends for end in r[k : k + 2]):
        return LogisticFit(rows, None, None)

    x = [F.lit(1.0), *[F.col(c).cast("double") for c in factors]]
    upper = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log-likelihood, its slope and the information matrix."""
        score = sum((F.lit(float(b)) * v for b, v in zip(at, x, strict=True)), F.lit(0.0))
        scored = counted.withColumn("_score", score).withColumn("_p", 1 / (1 + F.exp(-F.col("_score"))))
        likely = F.col(outcome) * F.col("_score") - F.greatest("_score", F.lit(0.0)) - F.log1p(F.exp(-F.abs("_score")))
        weight = F.col("_n") * F.col("_p") * (1 - F.col("_p"))
        row = scored.agg(
            F.sum(F.col("_n") * likely).alias("l"),
            *[F.sum(F.col("_n") * (F.col(outcome) - F.col("_p")) * v).alias(f"s{i}") for i, v in enumerate(x)],
            *[F.sum(weight * x[i] * x[j]).alias(f"i{i}_{j}") for i, j in upper],
        ).first()
        information = np.zeros((k + 1, k + 1))
        for (i, j), value in zip(upper, row[k + 2 :], strict=True):
            information[i, j] = information[j, i] = value
        return row[0], np.array(row[1 : k + 2]), information

    at = np.zeros(k + 1)
    likelihood, slope, information = sums(at)
    for _ in range(100):
        step = np.linalg.solve(information, slope)
        if np.all(np.abs(step) <= 1e-10 * (1 + np.abs(at))):
            break
        # A full step can overshoot; a short enough one never lowers the likelihood.
        found = sums(at + step)
        while found[0] < likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            found = sums(at + step)
        at, (likelihood, slope, information) = at + step, found
    return LogisticFit(rows, at.tolist(), np.sqrt(np.diag(np.linalg.inv(information))).tolist())
