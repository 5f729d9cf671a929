"""A character-level bidirectional LSTM with CRF transitions, trained and run in NumPy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores every character of equal-length windows for each tag and finds the best tag sequence."""

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        small = lambda *shape: draw.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"out": small(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32),
                        "move": np.zeros((tags, tags), np.float32)}
        for side in ("left", "right"):
            bias = np.zeros(4 * hidden, np.float32)
            bias[hidden:2 * hidden] = 1  # remember at first
            self.weights |= {f"{side}_in": small(symbols, 4 * hidden), f"{side}_back": small(hidden, 4 * hidden),
                             f"{side}_bias": bias}

    def _read(self, side: str, symbols: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, unit) while reading in the order given, and what gradients need."""
        w, n = self.weights, self.hidden
        entering = w[f"{side}_in"][symbols] + w[f"{side}_bias"]
        state = cell = np.zeros((symbols.shape[1], n), np.float32)
        states, kept = np.empty((*symbols.shape, n), np.float32), []
        for t, entry in enumerate(entering):
            gates = entry + state @ w[f"{side}_back"]
            opened = _sigmoid(gates[:, :3 * n])
            new = np.tanh(gates[:, 3 * n:])
            before, was = cell, state
            cell = opened[:, n:2 * n] * cell + opened[:, :n] * new
            shown = np.tanh(cell)
            states[t] = state = opened[:, 2 * n:] * shown
            kept.append((opened, new, before, was, shown))
        return states, kept

    def _learn(self, side: str, symbols: np.ndarray, kept: list, wanted: np.ndarray) -> dict:
        """Gradients of one direction, from those of its hidden states."""
        n, back = self.hidden, self.weights[f"{side}_back"]
        by_gate = np.empty((*symbols.shape, 4 * n), np.float32)
        d_state = d_cell = np.zeros((symbols.shape[1], n), np.float32)
        d_back = np.zeros_like(back)
        for t in reversed(range(len(kept))):
            opened, new, before, was, shown = kept[t]
            enter, keep, show = opened[:, :n], opened[:, n:2 * n], opened[:, 2 * n:]
            d_state = d_state + wanted[t]
            d_cell = d_cell + d_state * show * (1 - shown**2)
            d_open = np.concatenate([d_cell * new, d_cell * before, d_state * shown], axis=1)
            by_gate[t] = np.concatenate([d_open * opened * (1 - opened), d_cell * enter * (1 - new**2)], axis=1)
            d_back += was.T @ by_gate[t]
            d_state, d_cell = by_gate[t] @ back.T, d_cell * keep
        flat = by_gate.reshape(-1, 4 * n)
        d_in = np.zeros_like(self.weights[f"{side}_in"])
        np.add.at(d_in, symbols.ravel(), flat)
        return {f"{side}_in": d_in, f"{side}_back": d_back, f"{side}_bias": flat.sum(0)}

    def _scores(self, symbols: np.ndarray) -> tuple:
        left, kept_left = self._read("left", symbols)
        right, kept_right = self._read("right", symbols[::-1])
        both = np.concatenate([left, right[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], both, kept_left, kept_right

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the tags (time, window) and its gradients."""
        scores, both, kept_left, kept_right = self._scores(symbols)
        move, (steps, windows, _) = self.weights["move"], scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _total(ahead[t - 1][:, :, None] + move, 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = _total(move + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _total(ahead[-1], 1)
        chance = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        true = np.eye(self.tags, dtype=np.float32)[tags]
        own = (scores * true).sum() + move[tags[:-1], tags[1:]].sum()
        d_scores = (chance - true) / windows
        d_move = pairs.sum((0, 1))
        np.subtract.at(d_move, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        d_both = d_scores @ self.weights["out"].T
        n = self.hidden
        found = {"out": both.reshape(-1, 2 * n).T @ d_scores.reshape(-1, self.tags), "out_bias": d_scores.sum((0, 1)),
                 "move": d_move / windows}
        found |= self._learn("left", symbols, kept_left, d_both[:, :, :n])
        found |= self._learn("right", symbols[::-1], kept_right, d_both[::-1, :, n:])
        return float((total.sum() - own) / windows), found

    def train(self, symbols: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02) -> "Tagger":
        """Fit to labelled windows (window, time) with Adam on ``steps`` batches."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = np.arange(step * batch, (step + 1) * batch) % len(symbols)
            _, slope = self.gradients(symbols[some].T, tags[some].T)
            pace = rate * min(1, 2 - 2 * step / steps + 0.02)
            for k, g in slope.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
        return self

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Most likely tags (window, time) of windows (window, time)."""
        scores = self._scores(symbols.T)[0]
        best, came = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + self.weights["move"]
            came.append(ways.argmax(1))
            best = ways.max(1) + score
        tags = np.empty(symbols.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(len(came) - 1, -1, -1):
            tags[:, t] = came[t][np.arange(len(tags)), tags[:, t + 1]]
        return tags
