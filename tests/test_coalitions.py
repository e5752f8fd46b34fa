"""Sampled Shapley values against full enumeration."""

from math import comb

import numpy as np
import pytest

from loanlens.operators import challenger as CH
from loanlens.operators import coalitions as CO

WIDTHS = [1] * 9 + [3, 2, 4, 3, 4, 2]


def networks(d, count=5, seed=0):
    rng = np.random.default_rng(seed)
    nets = []
    for i in range(count):
        net = CH.init_params(d, CH.NetConfig(hidden=8, seed=seed + i))
        nets.append(net | {"v": rng.normal(0, 0.4, d), "b1": rng.normal(0, 0.3, 8), "b2": np.array([0.4])})
    return nets


def enumerated(nets, background, widths, x):
    """Shapley values by their definition, over all coalitions."""
    d, feature = len(widths), np.repeat(np.arange(len(widths)), widths)
    masks = (np.arange(2**d)[:, None] >> np.arange(d)) & 1
    value = np.zeros(2**d)
    for at in range(0, 2**d, 4096):
        mixed = np.where(masks[at : at + 4096, feature][:, None, :] == 1, x, background)
        value[at : at + 4096] = np.mean([CH.probability(net, mixed) for net in nets], axis=0).mean(axis=1)
    size = masks.sum(axis=1)
    out = []
    for f in range(d):
        without = np.flatnonzero(masks[:, f] == 0)
        weights = np.array([1 / (d * comb(d - 1, s)) for s in size[without]])
        out.append((weights * (value[without + 2**f] - value[without])).sum())
    return np.array(out)


def test_all_coalitions_give_exact_values():
    widths = [1, 2, 1, 3]
    nets, rng = networks(7), np.random.default_rng(2)
    background, rows = rng.normal(size=(20, 7)), rng.normal(size=(6, 7))
    found, score = CO.NetworkExplainer(nets, background, widths, CO.draw_coalitions(4)).explain(rows)
    for x, values in zip(rows, found):
        assert values == pytest.approx(enumerated(nets, background, widths, x), abs=1e-5)


def test_sampled_values_of_fifteen_features(spark):
    d, rng = sum(WIDTHS), np.random.default_rng(4)
    nets = {f"2012|{i}": CH.flatten(net) for i, net in enumerate(networks(d, seed=9))}
    background, rows = rng.normal(size=(10, d)), rng.normal(size=(24, d))
    frame = spark.createDataFrame([(2012, i, x.tolist()) for i, x in enumerate(rows)] + [(1999, 99, rows[0].tolist())], "year int, app_id long, x array<double>")
    names = [f"f{i}" for i in range(15)]
    out = CO.challenger_shapley(frame, {2012: background}, nets, {g: (d, 8) for g in nets}, {2012: list(nets)}, names, {2012: WIDTHS}).toPandas()
    assert len(out) == 24 * 15 and out.base.nunique() == 1
    own = [CH.unflatten(vec, d, 8) for vec in nets.values()]
    total = out.groupby("app_id").attribution.sum() + out.base.iloc[0]
    score = np.mean([CH.probability(net, rows) for net in own], axis=0)
    assert total.to_numpy() == pytest.approx(score, abs=1e-9)
    assert out.groupby("app_id").score.first().to_numpy() == pytest.approx(score)
    exact = np.array([enumerated(own, background, WIDTHS, x) for x in rows[:8]])
    found = out.pivot(index="app_id", columns="feature", values="attribution")[names].to_numpy()[:8]
    assert np.abs(found - exact).mean(axis=0).max() < 0.01
    print(np.abs(found - exact).mean(axis=0).max())
