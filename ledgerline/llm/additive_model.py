"""Generalised additive model with pairwise interactions for yes/no labels.

Each feature is cut into bins and has a table with one value per bin; chosen
pairs of features have a table each as well. A row's log-odds are the sum of its
table entries, so the model can be read feature by feature. Tables are learned by
cyclic boosting: features take turns, and each turn adds a slightly damped
shallow tree over that feature's bins.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

BINS, PAIR_BINS, PAIRS = 48, 12, 8
ROUNDS, PATIENCE, RATE, PENALTY = 400, 40, 0.15, 2.0
TREE_DEPTH = 2


class Term(NamedTuple):
    """A table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        parts = [np.searchsorted(e, x[:, f], side="right") for f, e in zip(self.features, self.edges)]
        return np.ravel_multi_index(parts, self.table.shape)


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[Term]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of features."""
        odds = np.full(len(x), self.intercept)
        for term in self.terms:
            odds += term.table.ravel()[term.bins(x)]
        return 1 / (1 + np.exp(-odds))


def shallow_tree(pull: np.ndarray, mass: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    """Leaf values for a grid of bins: split where the two sides differ most."""
    best, at = 1e-9, None
    whole = pull.sum() ** 2 / (mass.sum() + PENALTY)
    for axis in range(pull.ndim) if depth else ():
        others = tuple(a for a in range(pull.ndim) if a != axis)
        g, h = np.cumsum(pull.sum(others)), np.cumsum(mass.sum(others))
        gain = g[:-1] ** 2 / (h[:-1] + PENALTY) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + PENALTY) - whole
        if len(gain) and gain.max() > best:
            best, at = gain.max(), (axis, int(gain.argmax()) + 1)
    if at is None:
        return np.full(pull.shape, pull.sum() / (mass.sum() + PENALTY))
    sides = zip(np.split(pull, [at[1]], at[0]), np.split(mass, [at[1]], at[0]))
    return np.concatenate([shallow_tree(g, h, depth - 1) for g, h in sides], at[0])


def _term(x: np.ndarray, features: tuple[int, ...], bins: int) -> Term:
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = tuple(np.unique(np.quantile(x[:, f], cuts)) for f in features)
    return Term(features, edges, np.zeros([len(e) + 1 for e in edges]))


def _sums(at: np.ndarray, term: Term, y: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-odds))
    shape = term.table.shape
    return (np.bincount(at, y - p, term.table.size).reshape(shape),
            np.bincount(at, p * (1 - p), term.table.size).reshape(shape))


def _boost(terms: list[Term], x: np.ndarray, y: np.ndarray, odds: np.ndarray, check: np.ndarray) -> np.ndarray:
    """Fill the terms' tables in turns until the rows set aside (`check`) stop
    improving; returns the new log-odds."""
    ats = [term.bins(x) for term in terms]
    best, kept, since = np.inf, None, 0
    for _ in range(ROUNDS):
        for term, at in zip(terms, ats):
            step = RATE * shallow_tree(*_sums(at[~check], term, y[~check], odds[~check]))
            term.table[...] += step
            odds = odds + step.ravel()[at]
        loss = np.logaddexp(0, np.where(y[check] > 0, -odds[check], odds[check])).mean() if check.any() else 0
        since = 0 if loss < best - 1e-6 else since + 1
        if not since:
            best, kept = loss, ([t.table.copy() for t in terms], odds)
        if since >= PATIENCE:
            break
    for term, table in zip(terms, kept[0]):
        term.table[...] = table
    return kept[1]


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn from rows of features and labels 0 or 1. With one label only, or
    no rows, every prediction is the same smoothed share of label 1."""
    share = (y.sum() + 1) / (len(y) + 2)
    intercept = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return AdditiveModel(intercept, [])
    check = np.arange(len(y)) % 6 == 5
    singles = [_term(x, (f,), BINS) for f in range(x.shape[1])]
    odds = _boost(singles, x, y, np.full(len(y), intercept), check)
    pairs = [_term(x, pair, PAIR_BINS) for pair in combinations(range(x.shape[1]), 2)]

    def promise(term: Term) -> float:
        """How much one tree over the pair would explain of what is left."""
        pull, mass = _sums(term.bins(x), term, y, odds)
        return float((pull * shallow_tree(pull, mass)).sum())

    pairs = sorted(pairs, key=promise, reverse=True)[:PAIRS]
    _boost(pairs, x, y, odds, check)
    return AdditiveModel(intercept, singles + pairs)
