"""A character-level bidirectional LSTM with CRF transitions, trained and run in numpy."""

from __future__ import annotations

import numpy as np

#: Characters with a class of their own; other ones are digits, capitals, small letters, white space or the rest.
#: The zero is among them because it opens many national phone numbers and few other ones.
SINGLE = "@.-+()_/:%,;=#*'\"0"
N_CLASSES = 5 + len(SINGLE)
_CLASS = np.full(128, 4, dtype=np.uint8)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = 0, 1, 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in SINGLE]] = np.arange(5, N_CLASSES)


def char_classes(text: str) -> np.ndarray:
    """One class per character; letters outside ASCII count as small letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 128, _CLASS[np.minimum(codes, 127)], 2).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class _Lstm:
    """One direction: gates are input, forget, output and candidate, in that order."""

    def __init__(self, p: dict[str, np.ndarray], side: str) -> None:
        self.p, self.side = p, side

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        w, u, b = (self.p[f"{n}_{self.side}"] for n in "wub")
        n, length = x.shape
        size = u.shape[0]
        h = c = np.zeros((n, size), dtype=np.float32)
        out, self.steps = np.empty((length, n, size), dtype=np.float32), []
        for t in range(length):
            z = w[x[:, t]] + h @ u + b
            gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
            i, f, o = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            before, c = c, f * c + i * new
            squashed = np.tanh(c)
            if keep:
                self.steps.append((h, before, i, f, o, new, squashed))
            h = o * squashed
            out[t] = h
        return out

    def backward(self, x: np.ndarray, grad: np.ndarray, into: dict[str, np.ndarray]) -> None:
        u = self.p[f"u_{self.side}"]
        dh = dc = np.zeros_like(grad[0])
        for t in range(len(grad) - 1, -1, -1):
            h, before, i, f, o, new, squashed = self.steps[t]
            dh = dh + grad[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            np.add.at(into[f"w_{self.side}"], x[:, t], dz)
            into[f"u_{self.side}"] += h.T @ dz
            into[f"b_{self.side}"] += dz.sum(0)
            dh, dc = dz @ u.T, dc * f


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Labels every character of equally long windows with one of ``n_labels``."""

    def __init__(self, n_labels: int, size: int = 16, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.p = {"out": draw(2 * size, n_labels), "bias": np.zeros(n_labels, np.float32), "moves": np.zeros((n_labels, n_labels), np.float32)}
        for side in ("ahead", "back"):
            self.p |= {f"w_{side}": draw(N_CLASSES, 4 * size), f"u_{side}": draw(size, 4 * size), f"b_{side}": np.zeros(4 * size, np.float32)}
            self.p[f"b_{side}"][size:2 * size] = 1

    def scores(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        """Label scores, by position, window and label."""
        self.ahead, self.back = _Lstm(self.p, "ahead"), _Lstm(self.p, "back")
        self.hidden = np.concatenate([self.ahead.forward(x, keep), self.back.forward(x[:, ::-1], keep)[::-1]], axis=2)
        return self.hidden @ self.p["out"] + self.p["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best label sequence of every window under scores and transitions."""
        scores, moves = self.scores(x), self.p["moves"]
        best, came = scores[0], []
        for row in scores[1:]:
            total = best[:, :, None] + moves
            came.append(total.argmax(1))
            best = total.max(1) + row
        labels = np.empty(x.shape, dtype=np.uint8)
        labels[:, -1] = best.argmax(1)
        for t in range(len(came) - 1, -1, -1):
            labels[:, t] = came[t][np.arange(len(x)), labels[:, t + 1]]
        return labels

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of ``y``."""
        scores, moves = self.scores(x, keep=True), self.p["moves"]
        length, n, _ = scores.shape
        ahead, back = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, length):
            ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + scores[t])
            back.append(_log_sum(moves + (scores[length - t] + back[-1])[:, None, :], 2))
        back.reverse()
        total = _log_sum(ahead[-1], 1)[:, None]
        grad = np.stack([np.exp(a + b - total) for a, b in zip(ahead, back)])
        into = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(1, length):
            pairs = ahead[t - 1][:, :, None] + moves + (scores[t] + back[t])[:, None, :] - total[:, :, None]
            into["moves"] += np.exp(pairs).sum(0)
        np.add.at(into["moves"], (y[:, :-1].ravel(), y[:, 1:].ravel()), -1)
        grad[np.arange(length)[:, None], np.arange(n)[None, :], y.T] -= 1
        into["out"] += np.einsum("tnh,tnl->hl", self.hidden, grad)
        into["bias"] += grad.sum((0, 1))
        hidden = grad @ self.p["out"].T
        size = hidden.shape[2] // 2
        self.ahead.backward(x, hidden[:, :, :size], into)
        self.back.backward(x[:, ::-1], hidden[::-1, :, size:], into)
        return {k: v / n for k, v in into.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 700, batch: int = 48, rate: float = 0.02, seed: int = 5) -> "Tagger":
        """Adam over random batches of the labelled windows."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(x), batch)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradient(x[chosen], y[chosen]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] = (self.p[k] - pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self
