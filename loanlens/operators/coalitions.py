"""Shapley values of the challenger from sampled coalitions.

With 15 features there are 32,768 coalitions, too many to evaluate for every
applicant. Shapley values are also the solution of a weighted least-squares
problem over all coalitions, constrained to add up to the explained score, so a
good sample of coalitions solves it nearly as well. Coalitions of one feature and
of all but one carry most of the weight and are always included; others are drawn
by weight, each with its complement, which cancels errors of the first order.

All applicants share one sample, so the problem's matrix is inverted once.
A network's first layer is linear: its inputs for every coalition of
background features are summed beforehand, and an applicant only adds their own.
Work per applicant is fixed, needs no shuffle and holds no rows but the background's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.operators.challenger import probability, unflatten
from loanlens.session import ship_package

#: Coalitions drawn besides those of one feature and of all but one.
SAMPLED = 96


@dataclass(frozen=True)
class Coalitions:
    """``masks`` (coalitions by features) and what turns their values into Shapley values."""

    masks: np.ndarray
    solve: np.ndarray
    share: np.ndarray

    def attributions(self, values: np.ndarray, base: float, full: np.ndarray) -> np.ndarray:
        """Shapley values (rows by features) that add up to ``full - base``."""
        free = (values - base) @ self.solve.T
        return free + (full - base - free.sum(axis=1))[:, None] * self.share


def draw_coalitions(d: int, sampled: int = SAMPLED, seed: int = 42) -> Coalitions:
    """Coalitions of ``d`` features; all of them once ``sampled`` covers them."""
    if d < 2:
        return Coalitions(np.zeros((0, d)), np.zeros((d, 0)), np.ones(d))
    every = 2**d - 2
    if sampled + 2 * d >= every:
        masks = (np.arange(1, every + 1)[:, None] >> np.arange(d)) & 1
        size = masks.sum(axis=1)
        weights = np.array([1 / (comb(d, s) * s * (d - s)) for s in size])
    else:
        single = np.eye(d, dtype=int)
        middle = np.arange(2, d - 1)
        mass = 1 / (middle * (d - middle))
        rng = np.random.default_rng(seed)
        sizes = rng.choice(middle, sampled // 2, p=mass / mass.sum())
        drawn = np.zeros((len(sizes), d), int)
        for row, s in zip(drawn, sizes):
            row[rng.permutation(d)[:s]] = 1
        masks = np.concatenate([single, 1 - single, drawn, 1 - drawn])
        weights = np.concatenate([np.full(2 * d, 1 / (d * (d - 1))), np.full(2 * len(sizes), mass.sum() / (2 * len(sizes)))])
    inverse = np.linalg.inv(masks.T @ (weights[:, None] * masks))
    return Coalitions(masks.astype(float), inverse @ (masks * weights[:, None]).T, inverse.sum(axis=1) / inverse.sum())


class NetworkExplainer:
    """Explains one year's ensemble against its background rows.

    ``widths`` tells how many neighbouring inputs encode each feature.
    """

    def __init__(self, nets: list[dict[str, np.ndarray]], background: np.ndarray, widths: Sequence[int], coalitions: Coalitions):
        self.nets, self.coalitions = nets, coalitions
        self.feature = np.repeat(np.arange(len(widths)), widths)
        self.base = float(np.mean([probability(net, background) for net in nets]))
        rest = 1 - coalitions.masks[:, self.feature]
        #: Per net, what background features add to the layers: coalitions by background rows by units.
        self.behind = [np.einsum("cf,bf,fh->cbh", rest, background, layer(net), optimize=True).astype(np.float32) for net in nets]

    def values(self, x: np.ndarray) -> np.ndarray:
        """Mean score of one applicant's coalitions over the background."""
        total = np.zeros(len(self.coalitions.masks))
        for net, behind in zip(self.nets, self.behind):
            own = (self.coalitions.masks[:, self.feature] * x) @ layer(net)
            units = own.astype(np.float32)[:, None, :] + behind
            z = np.tanh(units[:, :, :-1] + net["b1"].astype(np.float32)) @ net["w2"].astype(np.float32) + units[:, :, -1] + np.float32(net["b2"][0])
            total += (0.5 + 0.5 * np.tanh(0.5 * z)).mean(axis=1, dtype=float)
        return total / len(self.nets)

    def explain(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shapley values and scores of some rows."""
        score = np.mean([probability(net, rows) for net in self.nets], axis=0)
        values = np.stack([self.values(x) for x in rows])
        return self.coalitions.attributions(values, self.base, score), score


def layer(net: dict[str, np.ndarray]) -> np.ndarray:
    """Weights of the hidden units, and of the skip path as one more."""
    return np.column_stack([net["W1"], net["v"]])


def challenger_shapley(
    rows: DataFrame,
    background: dict[int, np.ndarray],
    members: dict[str, np.ndarray],
    dims: dict[str, tuple[int, int]],
    by_year: dict[int, list[str]],
    features: Sequence[str],
    widths: dict[int, Sequence[int]],
    sampled: int = SAMPLED,
) -> DataFrame:
    """One row per row of ``rows`` (``year``, ``app_id``, ``x``) and feature.

    ``background`` holds each year's background rows, encoded like ``x``.
    ``base`` is their mean score, and ``base`` plus an applicant's attributions is
    the applicant's ``score``. Years without a model or background are left out.
    """
    ship_package(rows.sparkSession)
    drawn = draw_coalitions(len(features), sampled)
    names = pa.array(list(features))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: dict[int, NetworkExplainer] = {}
        for batch in batches:
            years, ids, x = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            for year in np.unique(years).tolist():
                if year not in by_year or year not in background:
                    continue
                if year not in ready:
                    # Rows come by year, so one explainer at a time is enough.
                    nets = [unflatten(members[g], *dims[g]) for g in by_year[year]]
                    ready = {year: NetworkExplainer(nets, background[year], widths[year], drawn)}
                at = np.flatnonzero(years == year)
                found, score = ready[year].explain(np.stack([np.asarray(x[i].as_py()) for i in at.tolist()]))
                n = len(features)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(years[at], n)),
                        pa.array(np.repeat(ids[at], n)),
                        names.take(pa.array(np.tile(np.arange(n), len(at)))),
                        pa.array(found.ravel()),
                        pa.array(np.full(len(at) * n, ready[year].base)),
                        pa.array(np.repeat(score, n)),
                    ],
                    ["year", "app_id", "feature", "attribution", "base", "score"],
                )

    own = rows.selectExpr("cast(year as int) year", "app_id", "x")
    return own.mapInArrow(run, "year int, app_id long, feature string, attribution double, base double, score double")
