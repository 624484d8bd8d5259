"""A small bidirectional gated recurrent network with attention pooling, trained in NumPy.

It reads windows of words and gives one logit for each.  A word's inputs are
given numbers, a learned vector of the word and the mean of learned vectors of
its groups of four characters; both kinds of vectors lie in one hashed table.
Windows are the last axis of every array, so that each step works on long rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Params = dict[str, np.ndarray]
#: Different hashes of words and groups of characters; rows of the table of learned vectors, and their length.
HASHES, ROWS, WIDTH = 1 << 18, 1 << 15, 8
#: Characters in a group.
GROUP = 4
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Windows that pass through the network together.
TOGETHER = 512


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass(frozen=True)
class Words:
    """Distinct words: their given numbers (words, numbers), and where the hashes of each begin in ``parts``: its own, then its groups'."""

    given: np.ndarray
    parts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> Words:
        """Hash words and their groups of characters, ends marked.  No numbers are given yet."""
        marked = [f"^{w}$" for w in words]
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        chars = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
        place = np.arange(len(chars)) - np.repeat(starts[:-1], sizes)
        powers = np.cumprod(np.full(max(GROUP, sizes.max(initial=0)), ODD))
        hashes = np.zeros(len(chars), np.uint64)
        for k in range(GROUP):
            hashes[: max(0, len(chars) - k)] += chars[k:] * powers[k]
        groups = np.maximum(sizes - GROUP + 1, 0)
        inside = place < np.repeat(groups, sizes)  # groups that end within their word
        parts = np.insert(hashes[inside], np.cumsum(groups) - groups, np.add.reduceat(chars * powers[place], starts[:-1]) ^ ODD) if words else hashes
        return cls(np.zeros((len(words), 0), np.float32), ((parts ^ (parts >> np.uint64(31))) * ODD >> np.uint64(46)).astype(np.int32), np.concatenate([[0], np.cumsum(groups + 1)]))

    def only(self, chosen: np.ndarray) -> Words:
        sizes = self.starts[chosen + 1] - self.starts[chosen]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return Words(self.given[chosen], self.parts[np.repeat(self.starts[chosen] - starts[:-1], sizes) + np.arange(starts[-1])], starts)

    @classmethod
    def joined(cls, pieces: Sequence[Words]) -> Words:
        sizes = np.concatenate([np.diff(p.starts) for p in pieces])
        return cls(np.concatenate([p.given for p in pieces]), np.concatenate([p.parts for p in pieces]), np.concatenate([[0], np.cumsum(sizes)]))

    def groups(self) -> np.ndarray:
        return np.maximum(np.diff(self.starts) - 1, 1)

    def inputs(self, table: np.ndarray) -> np.ndarray:
        """The input vectors, one column a word."""
        each, first = table[self.parts % ROWS], self.starts[:-1]
        own = each[first]
        return np.concatenate([self.given, own, (np.add.reduceat(each, first) - own) / self.groups()[:, None]], 1).T.astype(table.dtype)

    def table_gradient(self, d: np.ndarray) -> np.ndarray:
        """Gradient of the table, given that of ``inputs``."""
        d = d[self.given.shape[1] :]
        each = np.repeat(d[WIDTH:] / self.groups(), np.diff(self.starts), axis=1)
        each[:, self.starts[:-1]] = d[:WIDTH]
        return _sums(self.parts % ROWS, each, ROWS).T


def _sums(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(places, row, size) for row in values])


def new_network(given: int, hidden: int = 8, seed: int = 0) -> Params:
    """Both directions share arrays: index 0 reads forward, index 1 backward.  Words never learned have vectors of zeros."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
    return {
        "E": np.zeros((ROWS, WIDTH), np.float32),
        "W": draw(2, 3 * hidden, given + 2 * WIDTH),
        "U": draw(2, 3 * hidden, hidden),
        "b": np.zeros((2, 3 * hidden, 1), np.float32),
        "A": draw(hidden, 2 * hidden),
        "a": draw(1, hidden),
        "w": draw(1, 2 * hidden),
        "c": np.zeros(1, np.float32),
    }


def project(net: Params, x: np.ndarray) -> np.ndarray:
    """What each word adds to the gates wherever it stands: (words, directions * gates)."""
    return np.ascontiguousarray((np.matmul(net["W"], x) + net["b"]).reshape(-1, x.shape[1]).T)


def forward(net: Params, projected: np.ndarray, ids: np.ndarray, learn: bool = False) -> tuple[np.ndarray, tuple | None]:
    """Logits of windows ``ids`` (steps, windows) of projected words and, to ``learn``, what ``gradients`` needs."""
    steps, n = ids.shape
    hidden = net["U"].shape[2]
    half, gated = 3 * hidden, 2 * hidden
    h, seen, gates = np.zeros((2, hidden, n), projected.dtype), np.empty((steps, gated, n), projected.dtype), []
    now = np.empty((2, half, n), projected.dtype)
    for t in range(steps):
        now[0], now[1] = projected[ids[t], :half].T, projected[ids[-1 - t], half:].T
        own = np.matmul(net["U"], h)
        zr = sigmoid(now[:, :gated] + own[:, :gated])
        z, r = zr[:, :hidden], zr[:, hidden:]
        new = np.tanh(now[:, gated:] + r * own[:, gated:])
        if learn:
            gates.append((h, z, r, new, own[:, gated:]))
        h = new + z * (h - new)
        seen[t, :hidden], seen[-1 - t, hidden:] = h
    looked = np.tanh(np.matmul(net["A"], seen))
    weight = np.matmul(net["a"], looked)[:, 0]
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tkn->kn", weight, seen)
    return (net["w"] @ pooled)[0] + net["c"], (gates, seen, looked, weight, pooled) if learn else None


def gradients(net: Params, x: np.ndarray, ids: np.ndarray, kept: tuple, d: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of all parameters but the table, and of the words' inputs ``x``, given the loss's gradient ``d`` of each logit."""
    gates, seen, looked, weight, pooled = kept
    hidden, steps = net["U"].shape[2], len(ids)
    g = {k: np.zeros_like(v) for k, v in net.items() if k != "E"}
    g["w"], g["c"] = (pooled @ d)[None], d.sum(keepdims=True)
    d_pooled = net["w"].T * d
    d_weight = np.einsum("tkn,kn->tn", seen, d_pooled)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    g["a"] = np.einsum("thn,tn->h", looked, d_score)[None]
    d_looked = d_score[:, None] * net["a"].T * (1 - looked**2)
    g["A"] = np.matmul(d_looked, seen.transpose(0, 2, 1)).sum(0)
    d_seen = weight[:, None] * d_pooled + np.matmul(net["A"].T, d_looked)
    d_h, d_x = np.zeros_like(gates[0][0]), np.zeros((steps, *x[:, ids[0]].shape), x.dtype)
    for t in reversed(range(steps)):
        h, z, r, new, own = gates[t]
        d_h = d_h + np.stack([d_seen[t, :hidden], d_seen[-1 - t, hidden:]])
        d_new = d_h * (1 - z) * (1 - new**2)
        d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * own * r * (1 - r)
        d_own, d_given = np.concatenate([d_z, d_r, d_new * r], 1), np.concatenate([d_z, d_r, d_new], 1)
        for way, at in enumerate((t, steps - 1 - t)):
            g["W"][way] += d_given[way] @ x[:, ids[at]].T
            d_x[at] += net["W"][way].T @ d_given[way]
        g["b"] += d_given.sum(2, keepdims=True)
        g["U"] += np.matmul(d_own, h.transpose(0, 2, 1))
        d_h = d_h * z + np.matmul(net["U"].transpose(0, 2, 1), d_own)
    return g, _sums(ids.ravel(), d_x.transpose(1, 0, 2).reshape(len(x), -1), x.shape[1])


def logits(net: Params, projected: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Logits of any number of windows (windows, steps)."""
    return np.concatenate([np.zeros(0, np.float32), *(forward(net, projected, windows[at : at + TOGETHER].T)[0] for at in range(0, len(windows), TOGETHER))])


def highest(net: Params, words: Words, windows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The window with the highest logit of each text, whose windows begin at ``first``."""
    found = np.empty(len(windows), np.float32)
    for at in range(0, len(windows), 16 * TOGETHER):  # only the words of these windows are projected at a time
        used, ids = np.unique(windows[at : at + 16 * TOGETHER], return_inverse=True)
        found[at : at + 16 * TOGETHER] = logits(net, project(net, words.only(used).inputs(net["E"])), ids.reshape(-1, windows.shape[1]))
    return np.array([a + np.argmax(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])


def train(words: Words, windows: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 800, rounds: int = 4, batch: int = 256, rate: float = 0.01, seed: int = 0) -> Params:
    """Fit a network to texts that each have one or more windows (windows, steps) of places in ``words``.

    A text's windows begin at its entry of ``first``; ``labels`` holds a number from 0 to 1 for each text.  A text's
    logit is that of its highest window.  Each round looks for it among all
    windows and adds it to those that the text is learned from.
    """
    net = new_network(words.given.shape[1], seed=seed)
    rng = np.random.default_rng(seed)
    mean, square, step = {k: 0.0 for k in net}, {k: 0.0 for k in net}, 0
    batch = min(batch, len(labels) // 4 + 1)
    told = (np.maximum(words.given, 0) ** 2).sum(1)
    strength = sum(told[column] for column in windows.T)
    chosen = [np.array([a + np.argmax(strength[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])]
    order = np.zeros(0, np.int64)
    while step < steps:
        if step and step % (steps // rounds) == 0:
            chosen.append(highest(net, words, windows, first))
        if not len(order):
            order = rng.permutation(len(labels))
        texts, order = order[:batch], order[batch:]
        candidates = np.stack([c[texts] for c in chosen])
        used, ids = np.unique(windows[candidates], return_inverse=True)
        ids = ids.reshape(*candidates.shape, -1)
        own = words.only(used)
        x = own.inputs(net["E"])
        projected = project(net, x)
        best = np.argmax([forward(net, projected, i.T)[0] for i in ids], 0) if len(chosen) > 1 else np.zeros(len(texts), np.int64)
        ids = ids[best, np.arange(len(texts))].T
        found, kept = forward(net, projected, ids, learn=True)
        g, d_x = gradients(net, x, ids, kept, ((sigmoid(found) - labels[texts]) / len(texts)).astype(np.float32))
        g["E"] = own.table_gradient(d_x) + 1e-4 * net["E"]
        step += 1
        for k in net:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k].astype(np.float32)
            square[k] = 0.999 * square[k] + 0.001 * g[k].astype(np.float32) ** 2
            size = (0.02 if k == "E" else 1) * rate * max(0.02, 1 - step / steps) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            net[k] = (net[k] - size * mean[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)
    return net
