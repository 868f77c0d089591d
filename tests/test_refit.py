"""Per-fold refitted kNN against a plain pandas/NumPy computation of the same rules."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd

from tablewright.plans import modeling
from tablewright.plans.tables import CATEGORICAL, NUMERIC


def _number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if t == "NaN":
        return float("nan")
    import re

    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def _round12(d: float) -> float:
    return float(f"{d:.11e}") if d > 0 else 0.0


def _brute_force(table: pd.DataFrame, k: int = 5) -> pd.DataFrame:
    df = table.copy()
    df["TotalCharges"] = df["TotalCharges"].map(_number)
    for c in CATEGORICAL:
        df[c] = df[c].where(df[c].notna(), "U")
    for c in NUMERIC:
        df[c] = pd.to_numeric(df[c], errors="coerce").astype(float).fillna(0.0)
    df["label"] = (table["Churn"] == "Yes").astype(int)
    df["fold"] = [int(hashlib.md5(f"42:{cid}".encode()).hexdigest()[:8], 16) % 5 for cid in df["customerID"]]
    rows = []
    for f in range(5):
        train = df[df["fold"] != f]
        test = df[df["fold"] == f]
        cats = {c: sorted(train[c].unique()) for c in CATEGORICAL}
        lo = {c: train[c].min() for c in NUMERIC}
        hi = {c: train[c].max() for c in NUMERIC}

        def encode(part):
            codes = np.stack([part[c].map({v: i for i, v in enumerate(cats[c])}).fillna(-1).to_numpy() for c in CATEGORICAL], 1)
            nums = np.stack(
                [((part[c] - lo[c]) / (hi[c] - lo[c])).to_numpy() if hi[c] != lo[c] else np.zeros(len(part)) for c in NUMERIC], 1
            )
            return codes.astype(int), nums

        tc, tn = encode(train)
        qc, qn = encode(test)
        keys = train["customerID"].to_numpy()
        labels = train["label"].to_numpy()
        for i in range(len(test)):
            dummy = np.where(qc[i] < 0, 1, np.where(qc[i] == tc, 0, 2)).sum(axis=1).astype(float)
            d2 = dummy.copy()
            for j in range(len(NUMERIC)):
                d2 += (qn[i, j] - tn[:, j]) ** 2
            dist = [_round12(x) for x in np.sqrt(d2)]
            order = sorted(range(len(dist)), key=lambda t: (dist[t], keys[t], labels[t]))[:k]
            ones = sum(labels[t] for t in order)
            rows.append((test["customerID"].iloc[i], int(test["label"].iloc[i]), f, 1 if 2 * ones > len(order) else 0))
    return pd.DataFrame(rows, columns=["customerID", "label", "fold", "prediction"])


def test_refit_matches_brute_force(spark, small_dir):
    table = pd.read_parquet(os.path.join(small_dir, "churn_accounts.parquet"))
    expected = _brute_force(table)
    got = modeling.cross_val_predict_refit(spark, small_dir).toPandas()
    key = ["customerID", "label", "fold", "prediction"]
    left = got.sort_values(key).reset_index(drop=True)
    right = expected.sort_values(key).reset_index(drop=True)
    mismatch = (left[key] != right[key]).any(axis=1)
    assert len(left) == len(right)
    assert not mismatch.any(), left[mismatch].head()
