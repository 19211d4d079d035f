"""A character-level bidirectional LSTM with a conditional random field on top, in numpy.

Sequences are windows of character codes of one length. Both directions read
the window, a linear layer scores the tags of every character, and the field's
transitions make the whole tag sequence consistent. Training minimises the
negative log-likelihood of the labelled sequences with Adam.
"""

from __future__ import annotations

import numpy as np

# Codes: ASCII as it is, then one for all other letters and one for the rest.
CODES = 130


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    def __init__(self, tags: int, hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.hidden = hidden
        self.weights = {"out": normal(2 * hidden, tags, scale=0.2), "bias": np.zeros(tags, np.float32),
                        "moves": np.zeros((tags, tags), np.float32)}
        for side in ("right", "left"):
            self.weights[f"in_{side}"] = normal(CODES, 4 * hidden, scale=0.3)
            self.weights[f"state_{side}"] = normal(hidden, 4 * hidden, scale=hidden ** -0.5)

    def _read(self, codes: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """The hidden states (time, window, unit) of one direction; ``keep`` collects what training needs."""
        n = self.hidden
        inputs, recurrent = self.weights[f"in_{side}"], self.weights[f"state_{side}"]
        state = cell = np.zeros((codes.shape[1], n), np.float32)
        states = np.empty((*codes.shape, n), np.float32)
        for t in range(len(codes)) if side == "right" else range(len(codes) - 1, -1, -1):
            gates = inputs[codes[t]] + state @ recurrent
            doors = _sigmoid(gates[:, :3 * n])  # in, forget, out
            fresh = np.tanh(gates[:, 3 * n:])
            before, old = cell, state
            cell = doors[:, n:2 * n] * cell + doors[:, :n] * fresh
            bent = np.tanh(cell)
            state = states[t] = doors[:, 2 * n:] * bent
            if keep is not None:
                keep.append((t, doors, fresh, before, bent, old))
        return states

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) of windows given as (window, time)."""
        codes = codes.T
        both = np.concatenate([self._read(codes, "right"), self._read(codes, "left")], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        scores, moves = self.scores(codes), self.weights["moves"]
        best, back = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + moves
            back.append(ways.argmax(1))
            best = ways.max(1) + now
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], axis=1)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        codes, tags = codes.T, tags.T
        length, many = codes.shape
        kept = {side: [] for side in ("right", "left")}
        both = np.concatenate([self._read(codes, side, kept[side]) for side in kept], axis=2)
        w, n = self.weights, self.hidden
        scores, moves = both @ w["out"] + w["bias"], w["moves"]
        # Field: expected minus observed tags and moves.
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        error = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :]
                       - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        np.subtract.at(error.reshape(-1, error.shape[2]), (np.arange(tags.size), tags.ravel()), 1)
        error /= many
        out = {"moves": pairs / many, "bias": error.sum((0, 1)),
               "out": both.reshape(-1, 2 * n).T @ error.reshape(-1, error.shape[2])}
        into = error @ w["out"].T
        for k, side in enumerate(kept):
            recurrent = w[f"state_{side}"]
            inputs, loops = np.zeros_like(w[f"in_{side}"]), np.zeros_like(recurrent)
            later_state = later_cell = np.zeros((many, n), np.float32)
            for t, doors, fresh, before, bent, old in reversed(kept[side]):
                state = into[t][:, k * n:(k + 1) * n] + later_state
                enter, forget, leave = doors[:, :n], doors[:, n:2 * n], doors[:, 2 * n:]
                cell = state * leave * (1 - bent ** 2) + later_cell
                gates = np.concatenate([cell * fresh, cell * before, state * bent], axis=1) * doors * (1 - doors)
                gates = np.concatenate([gates, cell * enter * (1 - fresh ** 2)], axis=1)
                np.add.at(inputs, codes[t], gates)
                loops += old.T @ gates
                later_state, later_cell = gates @ recurrent.T, cell * forget
            out[f"in_{side}"], out[f"state_{side}"] = inputs, loops
        return out

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 150, batch: int = 128,
            rate: float = 0.02, seed: int = 1) -> Tagger:
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = random.integers(0, len(codes), batch)
            for name, slope in self._gradients(codes[pick], tags[pick]).items():
                slope = np.clip(slope, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope ** 2
                pace = rate * (1 - step / (steps + 1)) / (np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-6)
                self.weights[name] -= (pace * mean[name] / (1 - 0.9 ** step)).astype(np.float32)
        return self
