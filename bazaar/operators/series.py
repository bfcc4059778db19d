"""Time-series models fitted to many series at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from bazaar.session import ship_by_value

ship_by_value(__name__)

INSIDE = 0.995
"""Greatest size of a coefficient, so that the model stays stationary and invertible."""


def _errors(d: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-step errors e of every series (rows of d), with e = 0 at the first, and their slopes in phi and theta."""
    e, by_phi, by_theta = np.zeros((3, *d.shape))
    for t in range(1, d.shape[1]):
        e[:, t] = d[:, t] - phi * d[:, t - 1] - theta * e[:, t - 1]
        by_phi[:, t] = -d[:, t - 1] - theta * by_phi[:, t - 1]
        by_theta[:, t] = -e[:, t - 1] - theta * by_theta[:, t - 1]
    return e, by_phi, by_theta


def _two_slopes(y: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least squares of y on a and b, row by row; on a alone where the two say the same."""
    aa, ab, bb, ay, by = ((p * q).sum(axis=1) for p, q in ((a, a), (a, b), (b, b), (a, y), (b, y)))
    det = aa * bb - ab * ab
    both = det > 1e-9 * aa * bb
    alone = np.divide(ay, aa, out=np.zeros_like(ay), where=aa > 0)
    det = np.where(both, det, 1)
    return np.where(both, (ay * bb - by * ab) / det, alone), np.where(both, (by * aa - ay * ab) / det, 0)


def fit_ar1_ma1(d: np.ndarray, steps: int = 25) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """phi, theta and errors of d(t) = phi d(t-1) + e(t) + theta e(t-1) for every row of d, by least squares of e.

    Two regressions give the start: one on the past alone, whose errors then serve as a regressor in the other.
    Gauss-Newton steps refine it, halved where they don't help. A series never does worse than without theta.
    """
    phi = np.clip(_two_slopes(d[:, 1:], d[:, :-1], np.zeros_like(d[:, 1:]))[0], -INSIDE, INSIDE)
    theta = np.zeros_like(phi)
    state = _errors(d, phi, theta)
    best = (state[0] ** 2).sum(axis=1)
    trial = _two_slopes(d[:, 2:], d[:, 1:-1], state[0][:, 1:-1])
    pace = np.ones_like(phi)
    for _ in range(steps):
        new_phi, new_theta = (np.clip(c, -INSIDE, INSIDE) for c in trial)
        new = _errors(d, new_phi, new_theta)
        square = (new[0] ** 2).sum(axis=1)
        better = square < best
        phi, theta, best = np.where(better, new_phi, phi), np.where(better, new_theta, theta), np.where(better, square, best)
        state = tuple(np.where(better[:, None], a, b) for a, b in zip(new, state))
        pace = np.where(better, np.minimum(1, 2 * pace), pace / 2)
        step = _two_slopes(state[0], state[1], state[2])
        trial = phi - pace * step[0], theta - pace * step[1]
    return phi, theta, state[0]


@pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in ("phi", "theta", "difference", "error")]))
def ar1_ma1(levels: pd.Series) -> pd.DataFrame:
    """ARIMA(1,1,1) of each array of levels: coefficients, last difference and its error. All arrays have one length."""
    d = np.diff(np.array(levels.tolist(), dtype=float), axis=1)
    phi, theta, error = fit_ar1_ma1(d)
    return pd.DataFrame({"phi": phi, "theta": theta, "difference": d[:, -1], "error": error[:, -1]})
