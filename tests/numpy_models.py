"""Plain numpy versions of the segment models, for checking the Spark queries.

They follow the definitions directly (pairwise distances, explicit loops over
permutations) and read the complete holders through DuckDB, so they share no code
with the library.
"""

import hashlib
import itertools

import numpy as np

from cardseg import FEATURES
from cardseg.plans import segments
from helpers import duck


def complete_holders(data_dir):
    rows = duck(data_dir).execute(segments.COMPLETE_HOLDERS_SQL + " ORDER BY CUST_ID").fetchall()
    keys = [r[0] for r in rows]
    x = np.array([[float(v) for v in r[1:]] for r in rows])
    return keys, x


def pca_points(x):
    std = x.std(axis=0, ddof=1)
    factor = np.where(std > 0, 1.0 / np.where(std > 0, std, 1.0), 0.0)
    z = x * factor
    cov = np.cov(z, rowvar=False)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(-values)[:2]
    comps = []
    for i in order:
        v = vectors[:, i]
        lead = np.flatnonzero(np.abs(v) == np.abs(v).max())[0]
        comps.append(v if v[lead] > 0 else -v)
    comps = np.array(comps)
    return z @ comps.T, comps, values[order], np.trace(cov)


def digest_order(keys, seed):
    return sorted(range(len(keys)), key=lambda i: hashlib.md5(f"{seed}:{keys[i]}".encode()).hexdigest())


def lloyd(points, keys, k, seed, rounds=20):
    cents = points[digest_order(keys, seed)[:k]].copy()
    for _ in range(rounds):
        d = ((points[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = cents.copy()
        for c in range(len(cents)):
            if (lab == c).any():
                new[c] = points[lab == c].mean(axis=0)
        if np.array_equal(new, cents):
            break
        cents = new
    d = ((points[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    return cents, d.argmin(axis=1), d.min(axis=1)


def silhouette(points, labels):
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
    ks = sorted(set(labels.tolist()))
    if len(ks) < 2:
        return None, None
    s = np.zeros(len(points))
    for i in range(len(points)):
        own = labels == labels[i]
        n = own.sum()
        if n == 1:
            continue
        a = d[i, own].sum() / (n - 1)
        b = min(d[i, labels == c].mean() for c in ks if c != labels[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return s.mean(), s


def renumber(labels, purchases, k):
    means = [(purchases[labels == c].mean(), c) if (labels == c).any() else (np.inf, c) for c in range(k)]
    order = sorted(means, key=lambda t: (np.isinf(t[0]), t[0], t[1]))
    mapping = np.zeros(k, dtype=int)
    for new, (_, old) in enumerate(order):
        mapping[old] = new
    return mapping[labels]


def best_map(overlap):
    k = len(overlap)
    best = None
    for perm in itertools.permutations(range(len(overlap[0])), k):
        total = sum(overlap[c][perm[c]] for c in range(k))
        if best is None or total > best[0]:
            best = (total, perm)
    return list(best[1])


def train_mask(keys, fraction=0.7, seed=6118):
    limit = int(fraction * 2**32)
    return np.array([int(hashlib.md5(f"{seed}:{k}".encode()).hexdigest()[:8], 16) < limit for k in keys])


def feature_index(name):
    return FEATURES.index(name)


def gmm_em(points, keys, k=3, seed=0, steps=10):
    means = points[digest_order(keys, seed)[:k]].copy()
    covs = np.array([np.eye(2)] * k)
    weights = np.full(k, 1.0 / k)
    for _ in range(steps):
        resp = posteriors(points, weights, means, covs)
        r = resp.sum(axis=0)
        weights = r / len(points)
        means = (resp.T @ points) / r[:, None]
        covs = np.array([
            ((resp[:, c, None] * (points - means[c])).T @ (points - means[c])) / r[c] + 1e-6 * np.eye(2)
            for c in range(k)
        ])
    return weights, means, covs


def posteriors(points, weights, means, covs):
    logs = []
    for w, m, c in zip(weights, means, covs):
        inv = np.linalg.inv(c)
        diff = points - m
        quad = np.einsum("ij,jk,ik->i", diff, inv, diff)
        logs.append(np.log(w) - np.log(2 * np.pi) - 0.5 * np.log(np.linalg.det(c)) - 0.5 * quad)
    logs = np.array(logs).T
    logs -= logs.max(axis=1, keepdims=True)
    p = np.exp(logs)
    return p / p.sum(axis=1, keepdims=True)
