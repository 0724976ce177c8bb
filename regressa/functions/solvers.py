"""Small dense algebra on moments: least squares, ridge and L1 penalties.

Inputs are centred cross-product matrices sized by the feature count, so all of
this runs on the driver after one distributed aggregate. The intercept is never
penalized: every solve works on centred columns and recovers the intercept from
the means.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from regressa.functions.moments import Moments

NONZERO_TOL = 1e-10
RANK_TOL = 1e-10


@dataclass
class LinearSolution:
    terms: list
    coef: np.ndarray | None  # intercept first
    n: int
    rss: float | None
    dof: int
    sigma2: float | None
    success: bool
    message: str = ""
    xtx_inv: np.ndarray | None = None  # inverse of X'X with the intercept, when full rank
    extra: dict = field(default_factory=dict)

    @property
    def slopes(self) -> np.ndarray:
        return self.coef[1:]

    @property
    def intercept(self) -> float:
        return float(self.coef[0])

    def nonzero(self) -> int:
        return int(np.sum(np.abs(self.coef[1:]) > NONZERO_TOL)) if self.coef is not None else 0


def _split(m: Moments, xs, y):
    xi = [m.index(c) for c in xs]
    yi = m.index(y)
    cxx = m.cross[np.ix_(xi, xi)]
    cxy = m.cross[xi, yi]
    syy = float(m.cross[yi, yi])
    return cxx, cxy, syy, m.mean[xi], float(m.mean[yi])


def design_rank(cxx: np.ndarray, n: int, mean_x: np.ndarray | None = None) -> int:
    """Rank of the design [1, X] judged on the correlation-scaled centred cross-products.

    Scaling makes the tolerance relative, so it holds for any units and any n.
    A constant column adds nothing beyond the intercept.
    """
    if n == 0:
        return 0
    p = cxx.shape[0]
    if p == 0:
        return 1
    d = np.diag(cxx).copy()
    if mean_x is None:
        mean_x = np.zeros(p)
    raw = d + n * mean_x ** 2
    live = d > 1e-12 * np.maximum(raw, np.finfo(float).tiny)
    if not np.any(live):
        return 1
    s = np.sqrt(d[live])
    r = cxx[np.ix_(live, live)] / np.outer(s, s)
    ev = np.linalg.eigvalsh((r + r.T) / 2)
    return 1 + int(np.sum(ev > RANK_TOL * max(ev.max(), 1.0)))


def ols(m: Moments, xs, y) -> LinearSolution:
    """Least squares of ``y`` on an intercept and ``xs``; fails when rank-deficient or dof <= 0."""
    xs = list(xs)
    terms = ["intercept"] + xs
    p = len(xs)
    n = m.n
    dof = n - p - 1
    if n == 0:
        return LinearSolution(terms, None, n, None, dof, None, False, "no rows")
    cxx, cxy, syy, mx, my = _split(m, xs, y)
    rank = design_rank(cxx, n, mx)
    if rank < p + 1:
        return LinearSolution(terms, None, n, None, dof, None, False, "design is rank-deficient")
    if dof <= 0:
        return LinearSolution(terms, None, n, None, dof, None, False, "no residual degrees of freedom")
    cinv = np.linalg.inv(cxx)
    beta = cinv @ cxy
    b0 = my - mx @ beta
    rss = max(syy - float(cxy @ beta), 0.0)
    full = np.empty((p + 1, p + 1))
    v = cinv @ mx
    full[0, 0] = 1.0 / n + float(mx @ v)
    full[0, 1:] = full[1:, 0] = -v
    full[1:, 1:] = cinv
    coef = np.concatenate([[b0], beta])
    return LinearSolution(terms, coef, n, rss, dof, rss / dof, True, "", full)


def least_norm(m: Moments, xs, y) -> LinearSolution:
    """Least squares that never fails: all-zero columns get 0, and a rank-deficient
    design takes the minimum-norm solution of the full problem [1, X]."""
    xs = list(xs)
    terms = ["intercept"] + xs
    p = len(xs)
    n = m.n
    if n == 0:
        return LinearSolution(terms, np.zeros(p + 1), 0, None, -p - 1, None, False, "no rows")
    cxx, cxy, syy, mx, my = _split(m, xs, y)
    raw_sq = np.diag(cxx) + n * mx ** 2
    live = raw_sq > 0
    li = np.flatnonzero(live)
    sub_c, sub_m = cxx[np.ix_(li, li)], mx[li]
    coef = np.zeros(p + 1)
    rank = design_rank(sub_c, n, sub_m)
    if rank == len(li) + 1:
        beta = np.linalg.solve(sub_c, cxy[li])
        b0 = my - sub_m @ beta
    else:
        k = len(li)
        g = np.empty((k + 1, k + 1))
        g[0, 0] = n
        g[0, 1:] = g[1:, 0] = n * sub_m
        g[1:, 1:] = sub_c + n * np.outer(sub_m, sub_m)
        xty = np.concatenate([[n * my], cxy[li] + n * sub_m * my])
        sol = np.linalg.pinv(g, rcond=1e-12, hermitian=True) @ xty
        b0, beta = sol[0], sol[1:]
    coef[0] = b0
    coef[1 + li] = beta
    slopes = coef[1:]
    rss = max(syy - 2 * float(slopes @ cxy) + float(slopes @ cxx @ slopes), 0.0)
    dof = n - rank
    return LinearSolution(terms, coef, n, rss, dof, rss / dof if dof > 0 else None, True,
                          "" if rank == len(li) + 1 else "minimum-norm", None,
                          {"rank": rank})


def centred_rss(cxx, cxy, syy, beta) -> float:
    return max(syy - 2 * float(beta @ cxy) + float(beta @ cxx @ beta), 0.0)


def ridge(m: Moments, xs, y, lam: float) -> LinearSolution:
    """Minimizes RSS + lam * sum of squared slopes; the intercept is free."""
    if lam < 0:
        raise ValueError("ridge penalty must be non-negative")
    xs = list(xs)
    terms = ["intercept"] + xs
    n = m.n
    p = len(xs)
    if n == 0:
        return LinearSolution(terms, None, n, None, n - p - 1, None, False, "no rows")
    cxx, cxy, syy, mx, my = _split(m, xs, y)
    a = cxx + lam * np.eye(p)
    try:
        if lam == 0 and design_rank(cxx, n, mx) < p + 1:
            raise np.linalg.LinAlgError("singular")
        beta = np.linalg.solve(a, cxy)
    except np.linalg.LinAlgError:
        return LinearSolution(terms, None, n, None, n - p - 1, None, False, "singular system")
    b0 = my - mx @ beta
    rss = centred_rss(cxx, cxy, syy, beta)
    penalty = lam * float(beta @ beta)
    sol = LinearSolution(terms, np.concatenate([[b0], beta]), n, rss, n - p - 1, None, True)
    sol.extra.update(penalty=penalty, loss=rss + penalty, lam=lam)
    return sol


def ridge_path(m: Moments, xs, y, lams):
    """Ridge for every lambda from one eigendecomposition, with effective df and GCV.

    edf = 1 + sum d^2/(d^2 + lam) over the singular values d of the centred design.
    """
    xs = list(xs)
    cxx, cxy, syy, mx, my = _split(m, xs, y)
    n = m.n
    ev, vec = np.linalg.eigh((cxx + cxx.T) / 2)
    ev = np.clip(ev, 0.0, None)
    proj = vec.T @ cxy
    rank_ok = design_rank(cxx, n, mx) == len(xs) + 1
    out = []
    for lam in lams:
        if lam < 0 or (lam == 0 and not rank_ok):
            out.append(dict(lam=lam, coef=None, rss=None, edf=None, gcv=None, success=False))
            continue
        beta = vec @ (proj / (ev + lam))
        b0 = my - mx @ beta
        rss = centred_rss(cxx, cxy, syy, beta)
        edf = 1.0 + float(np.sum(ev / (ev + lam))) if lam > 0 else float(1 + np.sum(ev > 0))
        denom = (1.0 - edf / n) ** 2 if n > 0 else 0.0
        gcv = (rss / n) / denom if denom > 0 else None
        out.append(dict(lam=lam, coef=np.concatenate([[b0], beta]), rss=rss, edf=edf, gcv=gcv,
                        success=True, penalty=lam * float(beta @ beta)))
    return out


def _objective(h, c, lam1, b):
    return float(b @ h @ b - 2.0 * c @ b + lam1 * np.abs(b).sum())


def feature_sign(g, c, lam1, lam2, b0, live, slack, max_iter=500):
    """Exact L1/L2-penalized least squares on cross-products by feature-sign search.

    Minimizes b'(G + lam2 I)b - 2c'b + lam1 |b|_1 (Lee, Battle, Raina and Ng, 2007).
    On the current support with fixed signs the minimizer is a linear solve; a line
    search to the first sign change keeps the objective decreasing, and the
    coordinate that violates optimality most joins the support. Returns None if the
    search does not finish, so the caller keeps iterating by coordinate descent.
    """
    p = len(c)
    h = g + lam2 * np.eye(p)
    b = np.where(live, b0, 0.0).astype(float)
    theta = np.sign(b)
    for _ in range(max_iter):
        grad = c - h @ b
        zero = (b == 0.0) & live
        viol = np.where(zero, np.abs(grad) - lam1 / 2.0, -np.inf)
        nonzero = b != 0.0
        ok_active = np.all(np.abs(grad[nonzero] - lam1 / 2.0 * np.sign(b[nonzero])) <= slack) if nonzero.any() else True
        if ok_active and (not zero.any() or viol.max() <= slack):
            return b
        if ok_active:
            j = int(np.argmax(viol))
            theta[j] = np.sign(grad[j])
        support = np.flatnonzero(theta != 0.0)
        try:
            x = np.linalg.solve(h[np.ix_(support, support)], c[support] - lam1 / 2.0 * theta[support])
        except np.linalg.LinAlgError:
            return None
        old = b[support]
        cand = np.zeros(p)
        cand[support] = x
        if np.all(np.sign(x) == theta[support]):
            b = cand
        else:
            best, best_f = cand, np.inf
            steps = [1.0]
            cross = (old != 0) & (np.sign(x) != np.sign(old))
            with np.errstate(divide="ignore", invalid="ignore"):
                ts = old[cross] / (old[cross] - x[cross])
            steps += [float(t) for t in ts if 0 < t < 1]
            for t in steps:
                trial = np.zeros(p)
                trial[support] = old + t * (x - old)
                trial[np.abs(trial) < 1e-15 * max(np.abs(trial).max(), 1.0)] = 0.0
                f = _objective(h, c, lam1, trial)
                if f < best_f:
                    best, best_f = trial, f
            b = best
        theta = np.sign(b)
    return None


def coordinate_descent(g, c, lam1, lam2, syy=1.0, beta0=None, tol=1e-10, max_sweeps=20000, polish_every=None):
    """Coordinate descent with covariance updates for many penalties at once.

    Minimizes (y - Xb)'(y - Xb) + lam1 * |b|_1 + lam2 * |b|^2 on centred data given
    g = X'X and c = X'y, for every column k of lam1 and lam2. Returns (B, converged,
    sweeps) with B of shape (p, K). Sweeps alternate between all coordinates and the
    active set, as in glmnet; every few sweeps each candidate's support is solved
    exactly and, when signs and optimality conditions verify, that candidate is done.
    """
    g = np.asarray(g, dtype=float)
    c = np.asarray(c, dtype=float)
    lam1 = np.atleast_1d(np.asarray(lam1, dtype=float))
    lam2 = np.atleast_1d(np.asarray(lam2, dtype=float))
    p, k = g.shape[0], max(len(lam1), len(lam2))
    if polish_every is None:
        # Narrow problems converge in few cheap sweeps; wide ones profit from early exact polishing.
        polish_every = 3 if p > 50 else 20
    lam1 = np.broadcast_to(lam1, (k,)).copy()
    lam2 = np.broadcast_to(lam2, (k,)).copy()
    result = np.zeros((p, k)) if beta0 is None else np.array(beta0, dtype=float).reshape(p, k).copy()
    diag = np.diag(g).copy()
    live = diag > 0
    result[~live] = 0.0
    scale = np.sqrt(np.where(live, diag, 0.0))
    limit = tol * max(np.sqrt(max(syy, 0.0)), 1e-300)
    slack = 1e-9 * max(np.sqrt(max(syy, 0.0)) * np.sqrt(max(diag.max(initial=0.0), 0.0)), 1e-300)
    open_k = np.arange(k)
    done = np.zeros(k, dtype=bool)
    sweeps = 0
    all_idx = np.flatnonzero(live)

    def sweep(b, half, l2, idx):
        worst = 0.0
        for j in idx:
            bj = b[j]
            rho = c[j] - g[j] @ b + diag[j] * bj
            new = np.sign(rho) * np.maximum(np.abs(rho) - half, 0.0) / (diag[j] + l2)
            d = np.abs(new - bj).max() * scale[j]
            if d > 0:
                b[j] = new
                if d > worst:
                    worst = d
        return worst

    while sweeps < max_sweeps and len(open_k):
        b = result[:, open_k]
        half, l2 = lam1[open_k] / 2.0, lam2[open_k]
        worst = 0.0
        for _ in range(polish_every):
            worst = sweep(b, half, l2, all_idx)
            sweeps += 1
            if worst <= limit:
                break
            active = np.flatnonzero(np.any(b != 0.0, axis=1))
            for _ in range(polish_every):
                w = sweep(b, half, l2, active)
                sweeps += 1
                if w <= limit:
                    break
        result[:, open_k] = b
        if worst <= limit:
            done[open_k] = True
            break
        still = []
        for pos, kk in enumerate(open_k):
            exact = feature_sign(g, c, lam1[kk], lam2[kk], result[:, kk], live, slack)
            if exact is None:
                still.append(kk)
            else:
                result[:, kk] = exact
                done[kk] = True
        open_k = np.array(still, dtype=int)
    return result, bool(done.all()), sweeps


def elastic_net(m: Moments, xs, y, lam1: float, lam2: float, beta0=None, tol=1e-12,
                max_sweeps=100000) -> LinearSolution:
    """Minimizes RSS + lam1 * sum |slopes| + lam2 * sum slopes^2, intercept free."""
    if lam1 < 0 or lam2 < 0:
        raise ValueError("penalties must be non-negative")
    xs = list(xs)
    terms = ["intercept"] + xs
    n = m.n
    p = len(xs)
    if n == 0:
        return LinearSolution(terms, None, 0, None, -p - 1, None, False, "no rows")
    cxx, cxy, syy, mx, my = _split(m, xs, y)
    b, conv, sweeps = coordinate_descent(cxx, cxy, [lam1], [lam2], syy, beta0, tol, max_sweeps)
    beta = b[:, 0]
    b0 = my - mx @ beta
    rss = centred_rss(cxx, cxy, syy, beta)
    loss = rss + lam1 * float(np.abs(beta).sum()) + lam2 * float(beta @ beta)
    sol = LinearSolution(terms, np.concatenate([[b0], beta]), n, rss, n - p - 1, None, True)
    sol.extra.update(loss=loss, converged=bool(conv), iterations=sweeps, lam1=lam1, lam2=lam2)
    return sol


def enet_penalties(n: int, alpha: float, l1_ratio: float):
    """Per-row scaled (alpha, l1_ratio) to the raw penalties of the objective."""
    return 2.0 * n * alpha * l1_ratio, n * alpha * (1.0 - l1_ratio)


def enet_grid(m: Moments, xs, y, lam1, lam2, tol=1e-10, max_sweeps=100000, beta0=None):
    """Elastic-net coefficients (intercept first) for many raw penalty pairs on one moments set."""
    xs = list(xs)
    cxx, cxy, syy, mx, my = _split(m, xs, y)
    b, conv, _ = coordinate_descent(cxx, cxy, lam1, lam2, syy, beta0=beta0, tol=tol, max_sweeps=max_sweeps)
    out = np.empty((b.shape[1], len(xs) + 1))
    out[:, 0] = my - mx @ b
    out[:, 1:] = b.T
    return out, conv


def ridge_grid(m: Moments, xs, y, lams):
    """Ridge coefficients (intercept first) for many lambdas from one eigendecomposition."""
    path = ridge_path(m, xs, y, lams)
    p = len(list(xs))
    out = np.full((len(lams), p + 1), np.nan)
    for k, r in enumerate(path):
        if r["coef"] is not None:
            out[k] = r["coef"]
    return out
