"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

ALPHABET = 130
NEVER = -1e4


def char_classes(codes: np.ndarray) -> np.ndarray:
    """ASCII characters keep their number; other letters and other signs have one class each."""
    return np.where(codes < 128, codes, np.where(codes < 0x2000, 128, 129)).astype(np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character of equally long windows as outside, or first or later in a span of a kind.

    Tag 0 is outside; kind k has tag 2k + 1 for its first character and 2k + 2
    for the others.
    """

    def __init__(self, kinds: int, hidden: int = 16, seed: int = 0):
        rng, tags = np.random.default_rng(seed), 2 * kinds + 1
        self.hidden, self.tags = hidden, tags
        self.weights = {
            "input": rng.normal(0, 0.3, (2, ALPHABET, 4 * hidden)),
            "state": rng.normal(0, 0.5 / np.sqrt(hidden), (2, hidden, 4 * hidden)),
            "output": rng.normal(0, 0.3, (2 * hidden, tags)),
            "bias": np.r_[2.0, np.zeros(tags - 1)],
            "moves": np.zeros((tags, tags)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.weights["input"][:, :, hidden:2 * hidden] += 1
        inside = np.arange(2, tags, 2)
        self.legal = np.ones((tags, tags), bool)
        self.legal[:, inside] = False
        self.legal[inside, inside] = self.legal[inside - 1, inside] = True

    def _moves(self) -> np.ndarray:
        return np.where(self.legal, self.weights["moves"], NEVER).astype(np.float32)

    def _read(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Both directions at once: the second one reads each window from its end."""
        n, length, size = *windows.shape, self.hidden
        both = np.stack([windows, windows[:, ::-1]])
        h = c = np.zeros((2, n, size), np.float32)
        out, steps = np.empty((2, n, length, size), np.float32), []
        for t in range(length):
            z = np.stack([self.weights["input"][d][both[d, :, t]] for d in (0, 1)]) + h @ self.weights["state"]
            gates = 1 / (1 + np.exp(-z[..., :3 * size]))
            i, f, o = (gates[..., k * size:(k + 1) * size] for k in range(3))
            g, before, last = np.tanh(z[..., 3 * size:]), c, h
            c = f * before + i * g
            tanh = np.tanh(c)
            h = o * tanh
            out[:, :, t] = h
            if keep:
                steps.append((i, f, o, g, before, last, tanh))
        return np.concatenate([out[0], out[1][:, ::-1]], -1), steps

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        return self._read(windows)[0] @ self.weights["output"] + self.weights["bias"]

    def _gradients(self, windows: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of the gold tags, per window."""
        n, length, size = *windows.shape, self.hidden
        read, steps = self._read(windows, keep=True)
        scores, moves = read @ self.weights["output"] + self.weights["bias"], self._moves()
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = _log_sum(moves + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        d_scores = (np.exp(ahead + back - total) - np.eye(self.tags, dtype=np.float32)[gold]) / n
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - total[..., None]).sum((0, 1))
        np.subtract.at(pairs, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
        d_read = d_scores @ self.weights["output"].T
        d_out = np.stack([d_read[..., :size], d_read[:, ::-1, size:]])
        d_z = np.empty((2, n, length, 4 * size), np.float32)
        d_h = d_c = np.zeros((2, n, size), np.float32)
        d_state = np.zeros_like(self.weights["state"])
        for t in range(length - 1, -1, -1):
            i, f, o, g, before, last, tanh = steps[t]
            d_h = d_h + d_out[:, :, t]
            d_c = d_c + d_h * o * (1 - tanh * tanh)
            step = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f),
                                   d_h * tanh * o * (1 - o), d_c * i * (1 - g * g)], -1)
            d_z[:, :, t] = step
            d_state += last.transpose(0, 2, 1) @ step
            d_h, d_c = step @ self.weights["state"].transpose(0, 2, 1), d_c * f
        seen = np.eye(ALPHABET, dtype=np.float32)
        inputs = [seen[w.ravel()].T @ d_z[d].reshape(-1, 4 * size)
                  for d, w in enumerate((windows, windows[:, ::-1]))]
        return {"input": np.stack(inputs), "state": d_state, "bias": d_scores.sum((0, 1)),
                "output": np.einsum("nth,ntk->hk", read, d_scores), "moves": np.where(self.legal, pairs / n, 0)}

    def fit(self, windows: np.ndarray, gold: np.ndarray, steps: int = 250, batch: int = 64,
            rate: float = 0.02, seed: int = 0) -> Tagger:
        """Adam over random batches with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            for k, g in self._gradients(windows[rows], gold[rows]).items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of each window, and by how much each tag's score exceeds that of outside."""
        scores, moves = self.emissions(windows), self._moves()
        n, length, _ = scores.shape
        best, came = scores[:, 0], np.zeros((length, n, self.tags), np.int8)
        for t in range(1, length):
            options = best[:, :, None] + moves
            came[t] = options.argmax(1)
            best = options.max(1) + scores[:, t]
        tags, rows = np.empty((n, length), np.int8), np.arange(n)
        tags[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = came[t][rows, tags[:, t]]
        chosen = np.take_along_axis(scores, tags[..., None].astype(np.int64), 2)[..., 0]
        return tags, chosen - scores[..., 0]
