"""A hidden Markov model in NumPy: exact state posteriors, re-estimation and likelihood.

Sequences stand in a row and are cut into equal stretches that advance together.  What each stretch does to
any state before it is a small matrix; chaining these carries the states over the cuts, so that results equal
those of a walk from token to token, however long a sequence is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Tokens per stretch, and steps after which products are scaled back.
STRETCH, RESCALE = 256, 8


@dataclass
class Chain:
    """States that follow each other: probabilities of the first state and of each move ``(from, to)``."""

    start: np.ndarray
    move: np.ndarray

    @classmethod
    def lasting(cls, states: int) -> "Chain":
        """States that last for about twenty tokens."""
        return cls(np.full(states, 1 / states), np.full((states, states), 0.05 / states) + 0.95 * np.eye(states))

    @classmethod
    def estimate(cls, starts: np.ndarray, moves: np.ndarray) -> "Chain":
        """The chain that fits expected counts best, with a little added so that nothing is impossible."""
        starts, moves = starts + 0.1, moves + 0.1
        return cls(starts / starts.sum(), moves / moves.sum(1, keepdims=True))

    def _cut(self, emitted: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Emissions (time, state, stretch) and opening marks (time, stretch), filled up with one-token sequences."""
        n = -(-len(opens) // STRETCH)
        full, marks = np.ones((n * STRETCH, len(self.start)), emitted.dtype), np.ones(n * STRETCH, bool)
        full[:len(opens)], marks[:len(opens)] = emitted, opens
        return np.ascontiguousarray(full.reshape(n, STRETCH, -1).transpose(1, 2, 0)), marks.reshape(n, STRETCH).T

    def _effects(self, emitted: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Per stretch, the (scaled) weight of ending in each state (row) after each state before it (column)."""
        _, states, n = emitted.shape
        step, start = self.move.T.astype(emitted.dtype), self.start.astype(emitted.dtype)[:, None, None]
        effect = np.repeat(np.eye(states, dtype=emitted.dtype)[:, :, None], n, axis=2)
        for t in range(STRETCH):
            came = (step @ effect.reshape(states, -1)).reshape(effect.shape)
            new = np.flatnonzero(opens[t])
            if len(new):
                came[:, :, new] = start * effect[:, :, new].sum(0)
            came *= emitted[t][:, None]
            if t % RESCALE == RESCALE - 1:
                came /= came.max((0, 1))
            effect = came
        return np.ascontiguousarray(effect.transpose(2, 0, 1))

    def _ahead(self, emitted: np.ndarray, opens: np.ndarray, effects: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scaled forward recursion: states before each stretch, states given the tokens so far, and scales."""
        before, state = np.empty(emitted.shape[1:], emitted.dtype), self.start
        for k, effect in enumerate(effects):
            before[:, k] = state
            state = effect @ state
            state = state / state.sum()
        step, start = self.move.T.astype(emitted.dtype), self.start.astype(emitted.dtype)[:, None]
        ahead, scale, state = np.empty_like(emitted), np.empty(opens.shape, emitted.dtype), before
        for t in range(STRETCH):
            came = step @ state
            came[:, np.flatnonzero(opens[t])] = start
            came *= emitted[t]
            scale[t] = came.sum(0)
            state = np.divide(came, scale[t], out=ahead[t])
        return before, ahead, scale

    def log_scales(self, emitted: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Natural logarithm of each token's probability after those before it; their sum is a sequence's."""
        if not len(opens):
            return np.zeros(0)
        cut = self._cut(emitted, opens)
        return np.log(self._ahead(*cut, self._effects(*cut))[2].T.ravel()[:len(opens)].astype(float))

    def expected(self, emitted: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts and moves, and each token's probability of every state, given whole sequences.

        ``emitted`` holds the weight of each token in each state (token, state), of about 1 at most; ``opens``
        marks the first token of a sequence.
        """
        states = len(self.start)
        if not len(opens):
            return np.zeros(states), np.zeros((states, states)), np.zeros((0, states))
        cut, marks = self._cut(emitted, opens)
        effects = self._effects(cut, marks)
        before, ahead, scale = self._ahead(cut, marks, effects)
        behind, later = np.empty_like(before), np.ones(states)
        for k in range(len(effects) - 1, -1, -1):
            behind[:, k] = later
            later = later @ effects[k]
            later = later / later.max()
        moves, step = np.zeros((states, states)), self.move.astype(emitted.dtype)
        for t in range(STRETCH - 1, -1, -1):
            likely, new = ahead[t] * behind, np.flatnonzero(marks[t])
            mass = likely.sum(0)
            behind *= cut[t]
            behind /= scale[t] * mass
            behind[:, new] = 0
            moves += (ahead[t - 1] if t else before) @ behind.T
            np.divide(likely, mass, out=ahead[t])
            behind = step @ behind
            behind[:, new] = 1
        likely = ahead.transpose(2, 0, 1).reshape(-1, states)[:len(opens)]
        return likely[opens].sum(0, dtype=float), moves * self.move, likely
