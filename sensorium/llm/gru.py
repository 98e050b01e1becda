"""A small gated recurrent network over word classes, in numpy.

It reads a sequence of classes and predicts the next one (Cho et al. 2014).
Sequences are rows of a batch; the first input is the end mark of the text before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

#: Steps that gradients flow back; the state itself is carried on.
TRUNCATE = 16
NAMES = ("embed", "recur", "inner", "out", "prior")


def initial_weights(classes: int, hidden: int, prior: np.ndarray, seed: int = 42) -> dict[str, np.ndarray]:
    """Weights whose first predictions are the ``prior`` class probabilities."""
    rng = np.random.default_rng(seed)
    scale = 1 / np.sqrt(hidden)
    weights = {
        "embed": rng.normal(0, 0.3, (classes, 3 * hidden)),
        "recur": rng.uniform(-scale, scale, (hidden, 3 * hidden)),
        "inner": np.zeros(3 * hidden),
        "out": np.zeros((hidden, classes)),
        "prior": np.log(prior),
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def step(w: dict[str, np.ndarray], h: np.ndarray, x: np.ndarray):
    """The state after reading classes ``x``, and what the backward pass needs."""
    n = h.shape[1]
    a, u = w["embed"][x], h @ w["recur"] + w["inner"]
    gates = _sigmoid(a[:, : 2 * n] + u[:, : 2 * n])
    keep, reset = gates[:, :n], gates[:, n:]
    new = np.tanh(a[:, 2 * n :] + reset * u[:, 2 * n :])
    return new + keep * (h - new), (x, h, keep, reset, new, u[:, 2 * n :])


def log_probabilities(w: dict[str, np.ndarray], h: np.ndarray) -> np.ndarray:
    """Natural log of the next class's distribution."""
    z = h @ w["out"] + w["prior"]
    z -= z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def gradients(w: dict[str, np.ndarray], h: np.ndarray, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray):
    """Loss gradients over one truncated stretch, its summed loss, and the states after each step.

    ``inputs``, ``targets`` and ``mask`` have a row per sequence and a column per step.
    """
    tape, loss, read = [], 0.0, []
    g = {k: np.zeros_like(v) for k, v in w.items()}
    rows, total = np.arange(len(h)), max(1.0, float(mask.sum()))
    n, out = h.shape[1], np.vstack([w["out"], w["prior"]])
    g_out, p = np.zeros_like(out), np.empty((len(h), out.shape[1]), out.dtype)
    for t in range(inputs.shape[1]):
        h, saved = step(w, h, inputs[:, t])
        state = np.ones((len(h), n + 1), out.dtype)  # the last column carries the prior
        state[:, :n] = h
        np.matmul(state, out, out=p)
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        sums, weight = p.sum(axis=1), mask[:, t] / total
        loss -= float(np.log(np.maximum(p[rows, targets[:, t]] / sums, 1e-30)) @ mask[:, t])
        p *= (weight / sums)[:, None]
        p[rows, targets[:, t]] -= weight
        g_out += state.T @ p
        tape.append((saved, h, p @ w["out"].T))
    g["out"], g["prior"] = g_out[:n], g_out[n]
    dh = np.zeros_like(h)
    for (x, before, keep, reset, new, u), _, from_output in reversed(tape):
        dh = dh + from_output
        da = np.empty((len(x), 3 * n), np.float32)
        dnew = np.multiply(dh * (1 - keep), 1 - new * new, out=da[:, 2 * n :])
        np.multiply(dh * (before - new), keep * (1 - keep), out=da[:, :n])
        np.multiply(dnew * u, reset * (1 - reset), out=da[:, n : 2 * n])
        read.append((x, da.copy()))
        da[:, 2 * n :] *= reset  # from here on the gradient of the recurrent part
        g["recur"] += before.T @ da
        g["inner"] += da.sum(axis=0)
        dh = dh * keep + da @ w["recur"].T
    x, da = (np.concatenate(part) for part in zip(*read))
    by_class = np.argsort(x, kind="stable")
    starts = np.flatnonzero(np.diff(x[by_class], prepend=-1))
    g["embed"][x[by_class[starts]]] = np.add.reduceat(da[by_class], starts, axis=0)
    return g, loss, [after for _, after, _ in tape]


def train(w: dict[str, np.ndarray], tables: Iterable[np.ndarray], classes: np.ndarray, watch: Callable, batch: int = 256, rate: float = 0.01) -> dict[str, np.ndarray]:
    """One pass of Adam over tables of windows.

    A window is a row of words to predict, after the word read before them; -1
    fills a row after its last word.  ``classes`` has the class of each word.
    ``watch(states, words)`` is told the states that predict the words.
    """
    w = {k: v.copy() for k, v in w.items()}
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    count = 0
    for rows in (table[at : at + batch] for table in tables for at in range(0, len(table), batch)):
        # Full windows first, so that those still running are always the first ones.
        lengths = (rows[:, 1:] >= 0).sum(axis=1)
        order = np.argsort(-lengths, kind="stable")
        rows, lengths = rows[order], lengths[order]
        h = np.zeros((len(rows), len(w["recur"])), np.float32)
        for t in range(0, lengths.max(initial=0), TRUNCATE):
            running = int((lengths > t).sum())
            words = rows[:running, t : t + TRUNCATE + 1]
            mask = (words[:, 1:] >= 0).astype(np.float32)
            known = classes[np.maximum(words, 0)]
            g, _, states = gradients(w, h[:running], known[:, :-1], known[:, 1:], mask)
            h = states[-1]
            watch(np.concatenate(states), words[:, 1:].T.ravel())
            norm = np.sqrt(sum(float((x * x).sum()) for x in g.values()))
            count += 1
            for k in w:
                x = g[k] * np.float32(min(1.0, 1.0 / max(norm, 1e-9)))
                first[k] += np.float32(0.1) * (x - first[k])
                second[k] += np.float32(0.01) * (x * x - second[k])
                w[k] -= np.float32(rate) * (first[k] / np.float32(1 - 0.9**count)) / (np.sqrt(second[k] / np.float32(1 - 0.99**count)) + np.float32(1e-6))
    return w


def sequence_scores(w: dict[str, np.ndarray], sequences: Sequence[np.ndarray], end: int, lanes: int = 2048, watch: Callable | None = None) -> np.ndarray:
    """Natural log-probability of every whole sequence of classes.

    ``watch(states, which, t)`` is told the states that predict item ``t`` of the sequences ``which``.

    The longest go first, so that the rows still running are always the first
    ones of the batch; the state is carried from the first class to the last.
    """
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    out = np.zeros(len(sequences))
    for at in range(0, len(order), lanes):
        group = order[at : at + lanes]
        length = lengths[group]
        flat = np.concatenate([sequences[i] for i in group]) if length.sum() else np.zeros(0, np.int64)
        starts = np.cumsum(length) - length
        running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        h, x, score = np.zeros((len(group), len(w["recur"])), np.float32), np.full(len(group), end), np.zeros(len(group))
        for t, n in enumerate(running):
            h, _ = step(w, h[:n], x[:n])
            x = flat[starts[:n] + t]
            if watch:
                watch(h, group[:n], t)
            z = h @ w["out"]
            z += w["prior"]
            z -= z.max(axis=1, keepdims=True)
            target = z[np.arange(n), x]
            score[:n] += target - np.log(np.exp(z, out=z).sum(axis=1))
        out[group] = score
    return out
