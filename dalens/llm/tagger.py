"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 16
LETTERS = 130  # ASCII, one for all other characters, one for what lies outside a text


def letters(codes: np.ndarray) -> np.ndarray:
    """Input numbers of code points."""
    return np.minimum(codes, 128).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Tagger:
    """Tags each character of equally long windows; tag 0 is "none of them"."""

    def __init__(self, tags: int):
        random = np.random.default_rng(13)
        draw = lambda *shape: random.normal(0, 0.25, shape).astype(np.float32)
        self.tags = tags
        self.p = {"xf": draw(LETTERS, 4 * HIDDEN), "hf": draw(HIDDEN, 4 * HIDDEN), "xb": draw(LETTERS, 4 * HIDDEN), "hb": draw(HIDDEN, 4 * HIDDEN), "o": draw(2 * HIDDEN, tags), "c": np.zeros(tags, np.float32), "t": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.p["x" + side][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first

    def _run(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps x windows x HIDDEN) of one direction; ``x`` is steps x windows."""
        from_letter, from_state = self.p["x" + side], self.p["h" + side]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape, HIDDEN), np.float32)
        for step in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            z = from_letter[x[step]] + h @ from_state
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            before = c
            c = gates[:, HIDDEN : 2 * HIDDEN] * c + gates[:, :HIDDEN] * new
            shown = np.tanh(c)
            if keep is not None:
                keep.append((step, h, before, gates, new, shown))
            h = gates[:, 2 * HIDDEN :] * shown
            out[step] = h
        return out

    def _back(self, x: np.ndarray, side: str, kept: list, dout: np.ndarray, g: dict) -> None:
        """Gradients of one direction, from those of its hidden states."""
        dx, dh_weights = np.zeros_like(self.p["x" + side]), np.zeros_like(self.p["h" + side])
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for step, h, before, gates, new, shown in reversed(kept):
            dh = dh + dout[step]
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            dc = dc + dh * o * (1 - shown**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * shown * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            np.add.at(dx, x[step], dz)
            dh_weights += h.T @ dz
            dh, dc = dz @ self.p["h" + side].T, dc * f
        g["x" + side], g["h" + side] = dx, dh_weights

    def step(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """CRF loss of windows ``x`` with tags ``y`` (windows x steps), and its gradients."""
        x, y = x.T, y.T
        forward, backward, g = [], [], {}
        h = np.concatenate([self._run(x, "f", forward), self._run(x, "b", backward)], axis=2)
        scores, moves = h @ self.p["o"] + self.p["c"], self.p["t"]
        steps, rows = x.shape
        add = lambda z, axis: np.log(np.exp(z - z.max(axis=axis, keepdims=True)).sum(axis=axis)) + z.max(axis=axis)
        a, b = np.empty_like(scores), np.zeros_like(scores)
        a[0] = scores[0]
        for s in range(1, steps):
            a[s] = add(a[s - 1][:, :, None] + moves, 1) + scores[s]
        for s in range(steps - 2, -1, -1):
            b[s] = add(moves + (scores[s + 1] + b[s + 1])[:, None, :], 2)
        total = add(a[-1], 1)
        ds = np.exp(a + b - total[None, :, None])
        both = np.exp(a[:-1][:, :, :, None] + moves + (scores[1:] + b[1:])[:, :, None, :] - total[None, :, None, None])
        dt = both.sum(axis=(0, 1))
        at = np.arange(steps)[:, None], np.arange(rows)[None, :], y
        loss = (total - scores[at].sum(axis=0) - moves[y[:-1], y[1:]].sum(axis=0)).mean()
        ds[at] -= 1
        np.subtract.at(dt, (y[:-1], y[1:]), 1)
        ds, g["t"] = (ds / rows).astype(np.float32), dt / rows
        g["o"], g["c"] = h.reshape(-1, 2 * HIDDEN).T @ ds.reshape(-1, self.tags), ds.sum(axis=(0, 1))
        dh = ds @ self.p["o"].T
        self._back(x, "f", forward, dh[:, :, :HIDDEN], g)
        self._back(x, "b", backward, dh[:, :, HIDDEN:], g)
        return float(loss), g

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 180, batch: int = 48) -> float:
        """Adam over random windows; returns the mean loss of the last steps."""
        random, losses = np.random.default_rng(17), []
        m = {n: np.zeros_like(v) for n, v in self.p.items()}
        s = {n: np.zeros_like(v) for n, v in self.p.items()}
        for i in range(1, steps + 1):
            pick = random.integers(0, len(x), batch)
            loss, gradients = self.step(x[pick], y[pick])
            losses.append(loss)
            size = np.sqrt(sum((g**2).sum() for g in gradients.values()))
            for n, g in gradients.items():
                g = g * min(1, 5 / (size + 1e-9))
                m[n] = 0.9 * m[n] + 0.1 * g
                s[n] = 0.98 * s[n] + 0.02 * g * g
                self.p[n] -= (0.02 * (1 - 0.8 * i / steps) * (m[n] / (1 - 0.9**i)) / (np.sqrt(s[n] / (1 - 0.98**i)) + 1e-7)).astype(np.float32)
        return float(np.mean(losses[-30:]))

    def tagged(self, x: np.ndarray) -> np.ndarray:
        """Most likely tags of each window (windows x steps)."""
        x = x.T
        scores = np.concatenate([self._run(x, "f"), self._run(x, "b")], axis=2) @ self.p["o"] + self.p["c"]
        came, best = np.empty(scores.shape, np.int8), scores[0]
        for s in range(1, len(x)):
            options = best[:, :, None] + self.p["t"]
            came[s] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[s]
        out = np.empty(x.shape, np.int8)
        out[-1] = best.argmax(axis=1)
        for s in range(len(x) - 1, 0, -1):
            out[s - 1] = came[s][np.arange(x.shape[1]), out[s]]
        return out.T
