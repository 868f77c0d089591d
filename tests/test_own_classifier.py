"""Cross-validation of a classifier the caller brings, and scoring of new records with the winner."""

from __future__ import annotations

import numpy as np
from tablewright.plans import modeling


def exact_probabilities(x, y, train):
    """Newton's method on the mean log loss plus 0.005 |w|^2, with a free intercept."""
    x1 = np.c_[x, np.ones(len(x))]
    penalty = np.r_[np.full(x.shape[1], 0.01), 1e-12]
    w = np.zeros(x1.shape[1])
    a, b = x1[train], y[train]
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - b) / len(b) + penalty * w
        w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a / len(b) + np.diag(penalty), grad)
    return 1 / (1 + np.exp(-x1 @ w))


def test_logistic_regression_reaches_the_exact_optimum(spark, small_dir):
    rows = modeling.prepare(spark, small_dir).table.select("customerID", "label", "fold", "features").collect()
    x, y, fold = (np.array([r[i] for r in rows]) for i in ("features", "label", "fold"))
    want = np.zeros(len(rows))
    for f in range(5):
        want[fold == f] = exact_probabilities(x, y, fold != f)[fold == f]
    got = modeling.cross_val_own_classifier(spark, small_dir).collect()
    assert len(got) == len(rows)
    pairs = zip(sorted((r["customerID"], r["probability"]) for r in got), sorted(zip([r["customerID"] for r in rows], want, strict=True)), strict=True)
    assert all(a[0] == b[0] and abs(a[1] - b[1]) <= 0.005 * b[1] for a, b in pairs)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in got)
