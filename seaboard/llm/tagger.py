"""A character tagger in numpy: a bidirectional LSTM under a conditional random field."""

from __future__ import annotations

import numpy as np

from seaboard.llm.sampling import Adam

HIDDEN = 16
CHARACTERS = 130
"""ASCII characters, all others as one, and the space outside a text."""

BATCH = 256
_FORBIDDEN = -30.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def encode(points: np.ndarray) -> np.ndarray:
    """Character numbers of code points; -1 stands for a place outside the text."""
    return np.where(points < 0, 129, np.minimum(points, 128)).astype(np.int64)


class Tagger:
    """Tags 0 (none), 2k + 1 (first character of kind k) and 2k + 2 (a later one)."""

    def __init__(self, n_kinds: int, seed: int = 3):
        rng, n = np.random.default_rng(seed), 2 * n_kinds + 1
        normal = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {"out": normal(2 * HIDDEN, n), "bias": np.zeros(n, np.float32), "next": np.zeros((n, n), np.float32)}
        for way in "fb":
            self.weights |= {f"in_{way}": normal(CHARACTERS, 4 * HIDDEN), f"re_{way}": normal(HIDDEN, 4 * HIDDEN)}
            self.weights[f"in_{way}"][:, :HIDDEN] += 0.5  # remember at first
        self.barred = np.zeros((n, n), np.float32)  # a later character follows one of its own kind only
        for later in range(2, n, 2):
            self.barred[:, later] = _FORBIDDEN
            self.barred[[later - 1, later], later] = 0

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction for character numbers ``x`` (place, text), and what training needs."""
        given, again = self.weights[f"in_{way}"], self.weights[f"re_{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*x.shape, HIDDEN), np.float32), []
        for t in range(len(x)):
            z = np.take(given, x[t], 0) + h @ again
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            before, c = (h, c), gates[:, :HIDDEN] * c + gates[:, HIDDEN : 2 * HIDDEN] * new
            out = np.tanh(c)
            h = states[t] = gates[:, 2 * HIDDEN :] * out
            kept.append((before, gates, new, out))
        return states, kept

    def _learn(self, x: np.ndarray, way: str, kept: list, back: np.ndarray, gradients: dict) -> None:
        again, n = self.weights[f"re_{way}"], HIDDEN
        to_in, to_re = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(again)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            (h, c), gates, new, out = kept[t]
            f, i, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            dh = dh + back[t]
            dc = dc + dh * o * (1 - out * out)
            dz = np.hstack([dc * c * f * (1 - f), dc * new * i * (1 - i), dh * out * o * (1 - o), dc * i * (1 - new * new)])
            np.add.at(to_in, x[t], dz)
            to_re += h.T @ dz
            dh, dc = dz @ again.T, dc * f
        gradients |= {f"in_{way}": to_in, f"re_{way}": to_re}

    def fit(self, windows: np.ndarray, tags: np.ndarray, passes: int = 8, batch: int = 32, seed: int = 3) -> Tagger:
        """Learn from encoded windows and the tags of their characters, both (window, place)."""
        rng, w = np.random.default_rng(seed), self.weights
        adam = Adam(w, 0.01)
        for _ in range(passes):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                x, y = windows[order[i : i + batch]].T, tags[order[i : i + batch]].T
                (ahead, kept_f), (behind, kept_b) = self._read(x, "f"), self._read(x[::-1], "b")
                both = np.concatenate([ahead, behind[::-1]], 2)
                unary = both @ w["out"] + w["bias"]
                at, step = np.exp(unary - unary.max(2, keepdims=True)), np.exp(w["next"] + self.barred)
                left, right = np.empty_like(at), np.ones_like(at)
                left[0] = at[0] / at[0].sum(1, keepdims=True)
                for t in range(1, len(x)):
                    left[t] = (left[t - 1] @ step) * at[t]
                    left[t] /= left[t].sum(1, keepdims=True)
                to_next = np.zeros_like(step)
                for t in range(len(x) - 1, 0, -1):
                    after = at[t] * right[t]
                    right[t - 1] = after @ step.T
                    total = (left[t - 1] * right[t - 1]).sum(1, keepdims=True)
                    to_next += (left[t - 1] / total).T @ after * step
                    right[t - 1] /= right[t - 1].sum(1, keepdims=True)
                np.add.at(to_next, (y[:-1], y[1:]), -1)
                share = left * right
                share /= share.sum(2, keepdims=True)
                np.put_along_axis(share, y[:, :, None], np.take_along_axis(share, y[:, :, None], 2) - 1, 2)
                share /= x.shape[1]
                gradients = {"out": np.einsum("tbh,tbn->hn", both, share), "bias": share.sum((0, 1)), "next": to_next / x.shape[1]}
                back = share @ w["out"].T
                self._learn(x, "f", kept_f, back[:, :, :HIDDEN], gradients)
                self._learn(x[::-1], "b", kept_b, back[::-1, :, HIDDEN:], gradients)
                norm = sum(float((g * g).sum()) for g in gradients.values()) ** 0.5
                adam.step({k: g * min(1.0, 5 / (norm + 1e-9)) for k, g in gradients.items()})
        return self

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window's characters."""
        out, step = np.empty(windows.shape, np.int8), self.weights["next"] + self.barred
        for i in range(0, len(windows), BATCH):
            x = windows[i : i + BATCH].T
            both = np.concatenate([self._read(x, "f")[0], self._read(x[::-1], "b")[0][::-1]], 2)
            unary = both @ self.weights["out"] + self.weights["bias"]
            best, came = unary[0], np.empty(unary.shape, np.int8)
            for t in range(1, len(x)):
                ways = best[:, :, None] + step
                came[t] = ways.argmax(1)
                best = ways.max(1) + unary[t]
            tags = best.argmax(1)
            for t in range(len(x) - 1, -1, -1):
                out[i : i + BATCH, t] = tags
                tags = came[t][np.arange(len(tags)), tags]
        return out
