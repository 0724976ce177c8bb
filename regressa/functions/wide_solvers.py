"""Linear fits on designs of any width, from products with the cross-product matrix.

Least squares and ridge solve wide designs by elimination, as most of their features are answers that never
meet in a row, and others by conjugate gradients. L1 penalties use active sets: a small dense problem is
solved on the features in the set, and the gradient of all others proves the solution or names those
that have to join. All functions return coefficients with the intercept first; it is never penalized.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from regressa.functions import solvers
from regressa.functions.shipping import ship_by_value
from regressa.functions.solvers import coordinate_descent
from regressa.functions.wide_moments import WideMoments

#: Up to this width the inverse for standard errors is computed as one matrix, beyond it by elimination.
DENSE_WIDTH = 2000
#: Features that elimination may leave; beyond them the inverse is computed in blocks of columns.
MOST_LEFT, BLOCK = 6000, 64
#: Features that join an active set at once, at least.
JOINING = 200


def conjugate_gradients(times: Callable, rhs: np.ndarray, diagonal: np.ndarray, tol: float = 1e-14, most: int = 5000) -> np.ndarray:
    """Solves a positive semidefinite system for each column of ``rhs``, scaled by its ``diagonal``."""
    scale = np.where(diagonal > 0, 1.0 / np.where(diagonal > 0, diagonal, 1.0), 0.0)
    x, r = np.zeros_like(rhs), rhs.copy()
    z = scale * r
    p, rz = z.copy(), np.sum(r * z, axis=0)
    goal = tol**2 * rz
    best, best_x, since = rz.copy(), x.copy(), 0
    for _ in range(most):
        if np.all(rz <= goal) or since > 50:
            break
        ap = times(p)
        bend = np.sum(p * ap, axis=0)
        step = np.where(bend > 0, rz / np.where(bend > 0, bend, 1.0), 0.0)
        x, r = x + step * p, r - step * ap
        z = scale * r
        new = np.sum(r * z, axis=0)
        p = z + np.where(rz > 0, new / np.where(rz > 0, rz, 1.0), 0.0) * p
        rz = new
        # rounding ends the progress at some point; the best iterate counts
        better = rz < best
        since = 0 if np.any(rz < 0.5 * best) else since + 1
        best_x[:, better], best[better] = x[:, better], rz[better]
    return best_x


class Elimination:
    """The pseudo-inverse of X'X (constant first), with ``penalty`` added to the squares of all features.

    Features that never meet in a row have a diagonal block, which is eliminated exactly. A dense problem is left
    for all others, however many rare answers there are. ``null`` spans what has no effect on any row.
    """

    def __init__(self, m: WideMoments, penalty: float = 0.0):
        i, j, value = m.raw_entries()
        self.width = 1 + m.width
        diagonal = np.zeros(self.width)
        diagonal[i[i == j]] = value[i == j]
        diagonal[1:] += penalty
        off = i != j
        row, column, value = np.append(i[off], j[off]), np.append(j[off], i[off]), np.tile(value[off], 2)
        order = np.argsort(row, kind="stable")
        row, column, value = row[order], column[order], value[order]
        start = np.searchsorted(row, np.arange(self.width + 1))
        apart, free = np.zeros(self.width, dtype=bool), diagonal > 0
        for k in np.argsort(np.diff(start), kind="stable"):
            if free[k]:
                apart[k] = True
                free[column[start[k]:start[k + 1]]] = False
        self.apart, self.left = np.flatnonzero(apart), np.flatnonzero(~apart & (diagonal > 0))
        self.squares = diagonal[self.apart]
        place = np.zeros(self.width, dtype=int)
        place[self.apart], place[self.left] = np.arange(len(self.apart)), np.arange(len(self.left))
        if len(self.left) > MOST_LEFT:
            return
        both = ~apart[row] & ~apart[column]
        rest = np.diag(diagonal[self.left])
        rest[place[row[both]], place[column[both]]] = value[both]
        across = apart[row]
        self._row, self._column, self._value = place[column[across]], place[row[across]], value[across]
        self._start = np.searchsorted(self._column, np.arange(0, len(self.apart) + DENSE_WIDTH, DENSE_WIDTH))
        for at, part in self._parts():
            rest -= (part / self.squares[at]) @ part.T
        size, vector = np.linalg.eigh((rest + rest.T) / 2)
        live = size > 1e-12 * diagonal.max(initial=1e-300)
        self.rank = len(self.apart) + int(live.sum())
        self._inverse = (vector[:, live] / size[live]) @ vector[:, live].T
        null = np.zeros((self.width, int((~live).sum())))
        null[self.left] = vector[:, ~live]
        null[self.apart] = -self._down(vector[:, ~live])
        self.null = np.linalg.qr(null)[0]

    def _parts(self):
        """The products of the left features with those apart, as dense blocks of some of the latter."""
        for k, at in enumerate(range(0, len(self.apart), DENSE_WIDTH)):
            here = slice(self._start[k], self._start[k + 1])
            part = np.zeros((len(self.left), min(DENSE_WIDTH, len(self.apart) - at)))
            part[self._row[here], self._column[here] - at] = self._value[here]
            yield slice(at, at + part.shape[1]), part

    def _down(self, v: np.ndarray) -> np.ndarray:
        out = np.zeros((len(self.apart), v.shape[1]))
        for at, part in self._parts():
            out[at] = part.T @ v / self.squares[at, None]
        return out

    def _any(self, v: np.ndarray) -> np.ndarray:
        """A generalized inverse times ``v``."""
        scaled, right = v[self.apart] / self.squares[:, None], v[self.left].copy()
        for at, part in self._parts():
            right -= part @ scaled[at]
        out = np.zeros_like(v)
        out[self.left] = self._inverse @ right
        out[self.apart] = scaled - self._down(out[self.left])
        return out

    def times(self, v: np.ndarray) -> np.ndarray:
        seen = lambda x: x - self.null @ (self.null.T @ x)
        return seen(self._any(seen(v)))

    def diagonal(self) -> np.ndarray:
        out = np.zeros(self.width)
        out[self.left] = np.diag(self._inverse)
        found = 1 / self.squares
        for at, part in self._parts():
            found[at] += np.sum(part * (self._inverse @ part), axis=0) / self.squares[at] ** 2
        out[self.apart] = found
        turned = self._any(self.null)
        return out - 2 * np.sum(turned * self.null, axis=1) + np.sum(self.null @ (self.null.T @ turned) * self.null, axis=1)


def _elimination(m: WideMoments, dense_width: int, penalty: float = 0.0) -> Elimination | None:
    """For a wide design whose cross-products are at hand, unless too many of its features meet."""
    if 1 + m.width <= dense_width or m.cells.local is None or not m.n:
        return None
    found = Elimination(m, penalty)
    return found if len(found.left) <= MOST_LEFT else None


def _with_intercept(m: WideMoments, slopes: np.ndarray) -> np.ndarray:
    return np.column_stack([m.mean[-1] - m.mean[:-1] @ slopes, slopes.T])


def least_squares(m: WideMoments, dense_width: int = DENSE_WIDTH) -> np.ndarray:
    """Least squares; where features determine each other, the solution of least norm, intercept included."""
    if not m.n:
        return np.zeros(1 + m.width)
    direct = _elimination(m, dense_width)
    if direct:
        x = direct.times(m.raw_xy[:, None])
        return (x + direct.times(m.raw_xy[:, None] - m.raw_times(x)))[:, 0]
    x = conjugate_gradients(m.raw_times, m.raw_xy[:, None], m.raw_diagonal[:, None])
    return (x - _unseen(m, x))[:, 0]


def _unseen(m: WideMoments, x: np.ndarray) -> np.ndarray:
    """The part of each column of ``x`` that has no effect on any row of the design.

    Repeated damping leaves only that part.
    """
    d = m.raw_diagonal[:, None]
    small = 1e-3 * float(d[d > 0].min())
    for _ in range(12):
        left = small * conjugate_gradients(lambda v: m.raw_times(v) + small * v, x, d + small, tol=1e-12)
        change, x = np.abs(x - left).max(), left
        if change <= 1e-11 or np.abs(x).max() <= 1e-12:
            break
    return x


def ridge(m: WideMoments, penalties, dense_width: int = DENSE_WIDTH) -> np.ndarray:
    """Ridge coefficients, a row for each penalty; null (NaN) for penalties below zero."""
    lam = np.asarray(penalties, dtype=float)
    out = np.full((len(lam), 1 + m.width), np.nan)
    for k in np.flatnonzero(lam == 0):
        out[k] = least_squares(m, dense_width)
    at = np.flatnonzero(lam > 0)
    if len(at) and (direct := _elimination(m, dense_width, lam[at[0]])):
        for k in at:
            direct = direct if k == at[0] else Elimination(m, lam[k])
            slopes = direct.times(m.raw_xy[:, None])[1:]
            left = m.xy[:, None] - m.times(slopes) - lam[k] * slopes
            out[k] = _with_intercept(m, slopes + direct.times(np.vstack([np.zeros((1, 1)), left]))[1:])[0]
        return out
    if len(at) and m.n:
        slopes = conjugate_gradients(lambda v: m.times(v) + lam[at] * v, np.repeat(m.xy[:, None], len(at), axis=1),
                                     m.diagonal[:, None] + lam[at])
        out[at] = _with_intercept(m, slopes)
    return out


def elastic_net(m: WideMoments, lam1, lam2, tol: float = 1e-10) -> np.ndarray:
    """Coefficients for each pair of raw penalties: RSS + lam1 * sum |b| + lam2 * sum b^2."""
    lam1, lam2 = np.broadcast_arrays(np.atleast_1d(np.asarray(lam1, float)), np.atleast_1d(np.asarray(lam2, float)))
    b = np.zeros((m.width, len(lam1)))
    slack = 2e-9 * np.sqrt(m.syy * m.diagonal.max(initial=0.0))
    active, gradient = np.zeros(0, dtype=int), np.repeat(m.xy[:, None], len(lam1), axis=1)
    while True:
        excess = np.max(np.abs(gradient) - lam1 / 2, axis=1)
        excess[active] = 0.0
        joining = np.argsort(-excess, kind="stable")[:max(JOINING, len(active))]
        joining = joining[excess[joining] > slack]
        if not len(joining):
            return _with_intercept(m, b)
        active = np.sort(np.append(active, joining))
        b[active], _, _ = coordinate_descent(m.block(active), m.xy[active], lam1, lam2, m.syy, b[active], tol, 100_000)
        gradient = m.xy[:, None] - m.times(b) - lam2 * b


def inverse_diagonal(m: WideMoments, dense_width: int = DENSE_WIDTH) -> tuple[np.ndarray, int]:
    """Diagonal of the (pseudo-)inverse of X'X, constant first, and the rank of the design."""
    width = 1 + m.width
    if width <= dense_width:
        mean = np.append(1.0, m.mean[:-1])
        raw = m.n * np.outer(mean, mean)
        raw[1:, 1:] += m.block(np.arange(m.width))
        value, vector = np.linalg.eigh((raw + raw.T) / 2)
        live = value > 1e-12 * max(value.max(), 1e-300)
        return np.sum(vector[:, live] ** 2 / value[live], axis=1), int(live.sum())
    direct = _elimination(m, dense_width)
    if direct:
        return direct.diagonal(), direct.rank
    out, rank = np.zeros(width), 0.0
    for start in range(0, width, BLOCK):
        at = np.arange(start, min(start + BLOCK, width))
        unit = np.zeros((width, len(at)))
        unit[at, at - start] = 1.0
        seen = unit - _unseen(m, unit)
        rank += seen[at, at - start].sum()
        out[at] = np.sum(seen * conjugate_gradients(m.raw_times, seen, m.raw_diagonal[:, None]), axis=0)
    return out, int(round(rank))


def slope_tests(m: WideMoments) -> np.ndarray:
    """The degrees of freedom that least squares leaves, then the t statistic of each slope (NaN without a standard error)."""
    coef = least_squares(m)
    inverse, rank = inverse_diagonal(m)
    dof = max(m.n - rank, 1)
    se = np.sqrt(np.clip(inverse * m.rss(coef) / dof, 0.0, None))
    return np.append(dof, np.where(se > 0, coef / np.where(se > 0, se, 1.0), np.nan)[1:])


ship_by_value(__name__)
ship_by_value(solvers.__name__)
