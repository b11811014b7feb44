"""A small causal self-attention language model over subword ids, in numpy.

P(subword | before) = P(class | before) * P(subword | class).  Attention over the classes
of the subwords before gives the first factor, counts from the whole training corpus the
second.  A text is cut into overlapping windows: each predicts ``NEW`` subwords and also
sees the ``SEEN - NEW`` before them, so every subword is scored once.
"""

from __future__ import annotations

import numpy as np

CLASSES = 128
ALONE = 40  # most frequent subwords, each a class of its own
WIDTH = 16
NEW, SEEN = 24, 32
MOST = 30  # bound of a match between two subwords, before exp
_ALLOWED = np.arange(SEEN)[None, :] <= np.arange(NEW)[:, None] + SEEN - NEW


def add_neighbours(table: np.ndarray, ids: np.ndarray, common: np.ndarray, vocabulary: int) -> None:
    """Add to ``table`` how often each subword has each ``common`` one before it, then after it.

    ``table`` has one row per subword, flattened.  Only cells that occur are touched, so a
    piece of text costs memory for itself, not for another table.
    """
    place = np.full(vocabulary, -1)
    place[common] = np.arange(len(common))
    for side, (own, near) in enumerate(((ids[1:], ids[:-1]), (ids[:-1], ids[1:]))):
        near = place[near]
        some = near >= 0
        cells, times = np.unique((own[some].astype(np.int64) * 2 + side) * len(common) + near[some], return_counts=True)
        table[cells] += times


def subword_classes(counts: np.ndarray, common: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Class of every subword, by its count and by the ``common`` subwords around it.

    ``table`` has the neighbour counts, one row per subword.  Subwords that never occur
    join the class with the most subwords, so every class is one that occurs.
    """
    seen = np.flatnonzero(counts)
    classes = np.full(len(counts), ALONE)
    if not len(seen):
        return classes
    usual = table.sum(axis=0) + 1
    points = np.sqrt(table[seen] / np.maximum(counts[seen, None], 3).astype(np.float32)) / np.sqrt(usual / usual.sum()) ** 0.5
    points = (points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    weight = counts[seen].astype(np.float64)
    rest = CLASSES - ALONE
    random = np.random.default_rng(2)
    centres = points[random.choice(len(seen), rest, p=weight / weight.sum())]
    for _ in range(12):
        nearest = (points @ centres.T).argmax(axis=1)
        for c in range(rest):
            own = nearest == c
            if own.any():
                centres[c] = np.average(points[own], axis=0, weights=weight[own])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    classes[:] = ALONE + np.bincount(nearest).argmax()
    classes[seen] = ALONE + nearest
    alone = common[:ALONE]
    classes[alone] = np.arange(len(alone))
    return classes


def windows(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (windows x SEEN), and each window's first position and end of its text.

    Text i is ``classes[bounds[i]:bounds[i + 1]]``; ``CLASSES`` stands for what lies before a text.
    """
    sizes = np.diff(bounds)
    each = -(-sizes // NEW)
    text = np.repeat(np.arange(len(sizes)), each)
    first = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * NEW
    at = first[:, None] + np.arange(-(SEEN - NEW) - 1, NEW - 1)[None, :]
    seen = np.where(at >= bounds[text][:, None], classes[np.clip(at, 0, len(classes) - 1)], CLASSES)
    return seen, first, bounds[text + 1]


class Attention:
    """One attention layer with a direct path from the last subword."""

    def __init__(self) -> None:
        random = np.random.default_rng(7)
        small = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
        self.p = {"e": small(CLASSES + 1, WIDTH), "q": small(WIDTH, WIDTH), "k": small(WIDTH, WIDTH), "v": small(WIDTH, WIDTH), "r": np.zeros((NEW, SEEN), np.float32), "u": small(2 * WIDTH, CLASSES), "b": np.zeros(CLASSES, np.float32)}

    def step(self, seen: np.ndarray, wanted: np.ndarray, counted: np.ndarray) -> tuple[float, dict]:
        """Mean loss over the counted positions, and its gradients."""
        p = self.p
        e = p["e"][seen]
        last = e[:, SEEN - NEW :]
        q, k, v = last @ p["q"], e @ p["k"], e @ p["v"]
        match = q @ k.transpose(0, 2, 1)
        weight = np.exp(np.clip(match, -MOST, MOST) + p["r"]) * _ALLOWED
        weight /= weight.sum(axis=2, keepdims=True)
        mixed = weight @ v
        h = np.concatenate([mixed, last], axis=2).reshape(-1, 2 * WIDTH)
        z = (h @ p["u"] + p["b"]).reshape(*wanted.shape, CLASSES)
        np.exp(np.clip(z, -80, 80, out=z), out=z)
        sums = z.sum(axis=2)
        place = np.arange(wanted.size) * CLASSES + wanted.ravel()
        total = counted.sum()
        loss = -(np.log(z.ravel()[place].reshape(wanted.shape) / sums + 1e-12) * counted).sum() / total
        z *= (counted / total / sums)[:, :, None]
        z.reshape(-1)[place] -= counted.ravel() / total
        flat_z = z.reshape(-1, CLASSES)
        g = {"u": h.T @ flat_z, "b": flat_z.sum(axis=0)}
        dh = (flat_z @ p["u"].T).reshape(*wanted.shape, 2 * WIDTH)
        dmixed, dlast = dh[:, :, :WIDTH], dh[:, :, WIDTH:]
        dweight = dmixed @ v.transpose(0, 2, 1)
        dv = weight.transpose(0, 2, 1) @ dmixed
        ds = weight * (dweight - (dweight * weight).sum(axis=2, keepdims=True))
        g["r"] = ds.sum(axis=0)
        ds *= np.abs(match) < MOST
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        flat = lambda x: x.reshape(-1, WIDTH)
        g["q"], g["k"], g["v"] = flat(last).T @ flat(dq), flat(e).T @ flat(dk), flat(e).T @ flat(dv)
        de = dk @ p["k"].T + dv @ p["v"].T
        de[:, SEEN - NEW :] += dlast + dq @ p["q"].T
        one = np.zeros((seen.size, CLASSES + 1), np.float32)
        one[np.arange(seen.size), seen.ravel()] = 1
        g["e"] = one.T @ flat(de)
        return float(loss), g

    def train(self, classes: np.ndarray, bounds: np.ndarray, start: float = 0, stop: float = 1, least: int = 700, batch: int = 96) -> int:
        """Adam over all windows of the texts, again and again up to ``least`` steps; returns the number of windows.

        ``start`` and ``stop`` tell which part of the whole training this is; the rate falls along it.
        """
        seen, first, end = windows(classes, bounds)
        random = np.random.default_rng(9)
        steps = max(least, -(-len(seen) // batch))
        order = np.concatenate([random.permutation(len(seen)) for _ in range(-(-steps * batch // len(seen)))])
        m = {n: np.zeros_like(x) for n, x in self.p.items()}
        s = {n: np.zeros_like(x) for n, x in self.p.items()}
        for i in range(1, steps + 1):
            pick = order[(i - 1) * batch : i * batch]
            at = first[pick][:, None] + np.arange(NEW)
            _, gradients = self.step(seen[pick], classes[np.minimum(at, len(classes) - 1)], (at < end[pick][:, None]).astype(np.float32))
            rate = 0.01 * min(1, i / 30) * (1 - 0.9 * (start + (stop - start) * i / steps))
            for n, g in gradients.items():
                m[n] = 0.9 * m[n] + 0.1 * g
                s[n] = 0.98 * s[n] + 0.02 * g * g
                self.p[n] -= (rate * (m[n] / (1 - 0.9**i)) / (np.sqrt(s[n] / (1 - 0.98**i)) + 1e-8)).astype(np.float32)
        return len(seen)

    def scores(self, classes: np.ndarray, bounds: np.ndarray, batch: int = 128) -> np.ndarray:
        """Natural log of P(class | before) for every subword of the texts."""
        p, out = self.p, np.zeros(len(classes), dtype=np.float32)
        pairs = np.exp(np.clip((p["e"] @ p["q"]) @ (p["e"] @ p["k"]).T, -MOST, MOST)).ravel()  # weight of each class for each asking class
        value = np.hstack([p["e"] @ p["v"], np.ones((CLASSES + 1, 1), np.float32)])  # the last column sums the weights
        near = np.exp(p["r"]) * _ALLOWED
        direct, ones = p["e"] @ p["u"][WIDTH:] + p["b"], np.ones(CLASSES, np.float32)
        seen, first, end = windows(classes, bounds)
        for i in range(0, len(seen), batch):
            x = seen[i : i + batch]
            last = x[:, SEEN - NEW :]
            weight = pairs.take((last * (CLASSES + 1))[:, :, None] + x[:, None, :])
            weight *= near
            mixed = np.matmul(weight, value[x]).reshape(-1, WIDTH + 1)
            z = (mixed[:, :WIDTH] / mixed[:, WIDTH:]) @ p["u"][:WIDTH]
            z += direct[last.ravel()]
            np.clip(z, -80, 80, out=z)
            at = (first[i : i + batch, None] + np.arange(NEW)).ravel()
            ok = np.flatnonzero(at < np.repeat(end[i : i + batch], NEW))
            at = at[ok]
            chosen = z[ok, classes[at]]
            np.exp(z, out=z)
            out[at] = chosen - np.log((z @ ones)[ok])
        return out
