"""A small bidirectional recurrent classifier of word windows, in numpy.

A word enters as the sum of a vector of its own, if it is frequent, and the
mean of its character trigrams' vectors.  Two gated recurrent units read the
window in both directions, attention pools their states, and a linear layer
gives the logit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from ratewise.llm.collecting import uncollected

STATES = 8
TRIGRAMS = 1 << 13
# Word vectors that a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 250_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the trigram table for all words one after another, and where each word's begin."""
    text = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", dtype=np.uint8).astype(np.uint32)
    rows = ((text[:-2] * 961 + text[1:-1] * 31 + text[2:]) * np.uint32(2654435761)) >> np.uint32(19)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    keep = np.ones(len(rows), dtype=bool)
    keep[starts[1:] - 1] = False  # those around a separator
    return rows[keep], starts - np.arange(len(words))


def _run(inputs: np.ndarray, weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step; ``inputs`` is steps x windows x 3 gates, ``keep`` gets what ``_back`` needs."""
    n = STATES
    state = np.zeros((inputs.shape[1], n), dtype=np.float32)
    states = np.empty((len(inputs), inputs.shape[1], n), dtype=np.float32)
    for t, x in enumerate(inputs):
        recurrent = state @ weights
        gates = _sigmoid(x[:, : 2 * n] + recurrent[:, : 2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * recurrent[:, 2 * n :])
        if keep is not None:
            keep.append((state, update, reset, new, recurrent[:, 2 * n :]))
        state = new + update * (state - new)
        states[t] = state
    return states


def _back(kept: list, weights: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and the weights for the gradients ``wanted`` of the states."""
    inputs, total = np.empty((*wanted.shape[:2], 3 * STATES), dtype=np.float32), np.zeros_like(weights)
    later = np.zeros_like(wanted[0])
    for t in range(len(kept) - 1, -1, -1):
        state, update, reset, new, recurrent = kept[t]
        grad = wanted[t] + later
        d_new = grad * (1 - update) * (1 - new**2)
        d_update = grad * (state - new) * update * (1 - update)
        d_reset = d_new * recurrent * reset * (1 - reset)
        inputs[t] = np.hstack([d_update, d_reset, d_new])
        through = np.hstack([d_update, d_reset, d_new * reset])
        total += state.T @ through
        later = grad * update + through @ weights.T
    return inputs, total


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values of each row number."""
    order = np.argsort(rows, kind="stable")
    found, first = np.unique(rows[order], return_index=True)
    out = np.zeros((size, values.shape[1]), dtype=np.float32)
    out[found] = np.add.reduceat(values[order], first, axis=0)
    return out


@dataclass
class WindowClassifier:
    """``vocabulary`` gives each frequent word its row of ``words``; row 0 is for all others."""

    vocabulary: dict[bytes, int]
    window: int = 40
    stride: int = 32
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    scale: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        if not self.weights:
            rng, n = np.random.default_rng(3), STATES
            draw = lambda *shape, by=0.1: (rng.standard_normal(shape) * by).astype(np.float32)
            self.weights = {
                "words": np.zeros((len(self.vocabulary) + 1, 6 * n), dtype=np.float32),
                "trigrams": draw(TRIGRAMS, 6 * n),
                "bias": np.zeros(6 * n, dtype=np.float32),
                "forward": draw(n, 3 * n, by=0.3),
                "backward": draw(n, 3 * n, by=0.3),
                "attention": draw(2 * n),
                "out": draw(2 * n, by=0.5),
                "out_bias": np.zeros(1, dtype=np.float32),
            }
        self._rows: dict[bytes, int] = {}
        self._vectors = np.zeros((1, 6 * STATES), dtype=np.float32)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_rows": {}, "_vectors": np.zeros((1, 6 * STATES), dtype=np.float32)}

    def vectors(self, words: list[bytes]) -> np.ndarray:
        rows, starts = trigrams(words)
        counts = np.diff(np.append(starts, len(rows)))[:, None]
        own = np.fromiter((self.vocabulary.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        w = self.weights
        return np.add.reduceat(w["trigrams"][rows], starts, axis=0) / counts + w["words"][own] + w["bias"]

    def cut(self, length: int) -> np.ndarray:
        """Where the overlapping windows of a text of that many words start; the last ends with it."""
        last = max(0, length - self.window)
        return np.append(np.arange(0, last, self.stride), last)

    def _forward(self, inputs: np.ndarray, present: np.ndarray, keep: tuple[list, list] | None = None):
        w, half = self.weights, 3 * STATES
        ahead = _run(inputs[:, :, :half], w["forward"], keep and keep[0])
        behind = _run(inputs[::-1, :, half:], w["backward"], keep and keep[1])[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        share = np.where(present, np.exp(np.clip(states @ w["attention"], -30, 30)), np.float32(1e-9))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return states, share, pooled, pooled @ w["out"] + w["out_bias"][0]

    @uncollected()
    def logits(self, texts: list[list[bytes]]) -> np.ndarray:
        """The largest logit over all windows of each text."""
        if len(self._rows) > REMEMBERED_WORDS:
            self._rows, self._vectors = {}, self._vectors[:1]
        rows = self._rows
        new = list({word for text in texts for word in text if word not in rows})
        if new:
            first = len(self._vectors)
            parts = [self.vectors(new[a : a + 5000]) for a in range(0, len(new), 5000)]
            self._vectors = np.vstack([self._vectors, *parts])
            rows.update(zip(new, range(first, first + len(new))))
        lengths = np.array([len(t) for t in texts])
        flat = np.concatenate([np.fromiter(map(rows.__getitem__, t), dtype=np.int32, count=len(t)) for t in texts] + [np.zeros(self.window, np.int32)])
        offsets = np.cumsum(lengths) - lengths
        starts = [self.cut(n) for n in lengths]
        windows = np.concatenate([o + s for o, s in zip(offsets, starts)])
        filled = np.minimum(np.repeat(lengths, [len(s) for s in starts]), self.window)
        found = np.empty(len(windows), dtype=np.float32)
        steps = np.arange(self.window)[:, None]
        for a in range(0, len(windows), 2048):
            present = steps < filled[a : a + 2048]
            found[a : a + 2048] = self._forward(self._vectors[np.where(present, flat[windows[a : a + 2048] + steps], 0)], present)[3]
        return np.maximum.reduceat(found, np.cumsum([0] + [len(s) for s in starts[:-1]]))

    def scores(self, texts: list[list[bytes]]) -> np.ndarray:
        return _sigmoid(self.scale * self.logits(texts).astype(np.float64) + self.shift) if texts else np.array([])

    def fit(self, texts: list[list[bytes]], toxic: np.ndarray, epochs: int = 5, per_text: int = 8, rate: float = 0.03) -> None:
        """Learn from up to ``per_text`` random windows of each text; one bad window makes a text toxic."""
        rng, w = np.random.default_rng(5), self.weights
        squares = {k: np.full_like(v, 1e-8) for k, v in w.items()}
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for batch in range(0, len(order), 32):
                picked = [(i, s) for i in order[batch : batch + 32] for s in rng.permutation(self.cut(len(texts[i])))[:per_text]]
                windows = [texts[i][s : s + self.window] for i, s in picked]
                self._learn(windows, np.array([i for i, _ in picked]), toxic, squares, rate)

    def _learn(
        self, windows: list[list[bytes]], of: np.ndarray, toxic: np.ndarray, squares: dict[str, np.ndarray], rate: float
    ) -> None:
        w, half = self.weights, 3 * STATES
        words = list(dict.fromkeys(x for window in windows for x in window))
        if not words:
            return
        at = {word: i + 1 for i, word in enumerate(words)}
        rows = np.zeros((self.window, len(windows)), dtype=np.int64)
        for column, window in enumerate(windows):
            rows[: len(window), column] = [at[x] for x in window]
        present = rows > 0
        vectors = np.vstack([np.zeros((1, 2 * half), dtype=np.float32), self.vectors(words)])
        kept: tuple[list, list] = ([], [])
        states, share, pooled, logit = self._forward(vectors[rows], present, kept)
        first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        windows_of = np.diff(np.append(first, len(of)))
        odds = np.exp(np.clip(logit, -30, 30))
        whole = np.add.reduceat(odds, first)  # a text's odds are the sum of its windows'
        error = (np.repeat((whole / (1 + whole) - toxic[of[first]]) / whole, windows_of) * odds).astype(np.float32)
        d_pooled = error[:, None] * w["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_attention = share * (d_share - (share * d_share).sum(axis=0)) * present
        d_states = share[:, :, None] * d_pooled + d_attention[:, :, None] * w["attention"]
        ahead, d_forward = _back(kept[0], w["forward"], d_states[:, :, :STATES])
        behind, d_backward = _back(kept[1], w["backward"], d_states[::-1, :, STATES:])
        d_inputs = np.concatenate([ahead, behind[::-1]], axis=2)
        d_vectors = _summed(rows[present] - 1, d_inputs[present], len(words))
        grams, starts = trigrams(words)
        counts = np.diff(np.append(starts, len(grams)))
        d_trigrams = _summed(grams, np.repeat(d_vectors / counts[:, None], counts, axis=0), TRIGRAMS)
        d_words = _summed(np.array([self.vocabulary.get(x, 0) for x in words]), d_vectors, len(w["words"]))
        d_words[0] = 0
        gradients = {
            "words": d_words,
            "trigrams": d_trigrams,
            "bias": d_vectors.sum(axis=0),
            "forward": d_forward,
            "backward": d_backward,
            "attention": np.einsum("tb,tbh->h", d_attention, states),
            "out": error @ pooled,
            "out_bias": np.array([error.sum()], dtype=np.float32),
        }
        for name, gradient in gradients.items():
            squares[name] += gradient**2
            w[name] -= rate * gradient / np.sqrt(squares[name])

    def calibrate(self, texts: list[list[bytes]], toxic: np.ndarray, weights: np.ndarray) -> None:
        """Fit ``scale`` and ``shift`` so that scores of whole texts are probabilities."""
        largest = np.concatenate([self.logits(texts[a : a + 200]) for a in range(0, len(texts), 200)]).astype(np.float64)
        self._rows, self._vectors = {}, self._vectors[:1]
        self.scale, self.shift = 1.0, 0.0
        for _ in range(50):  # Newton steps with a little shrinkage
            p = _sigmoid(self.scale * largest + self.shift)
            x = np.stack([largest, np.ones_like(largest)])
            slope = x @ (weights * (p - toxic)) + 1e-3 * np.array([self.scale - 1, self.shift])
            curve = (x * (weights * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
            step = np.clip(np.linalg.solve(curve, slope), -1, 1)
            self.scale, self.shift = self.scale - step[0], self.shift - step[1]


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words between white space."""
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def train(texts: list[list[bytes]], toxic: np.ndarray, weights: np.ndarray, min_texts: int = 5) -> WindowClassifier:
    """``weights`` says how many texts of the corpus each of these stands for."""
    seen: dict[bytes, int] = {}
    for text in texts:
        for word in set(text):
            seen[word] = seen.get(word, 0) + 1
    frequent = sorted(word for word, count in seen.items() if count >= min_texts)
    model = WindowClassifier({word: row for row, word in enumerate(frequent, 1)})
    model.fit(texts, toxic)
    model.calibrate(texts, toxic, weights)
    return model
