"""A character tagger: a bidirectional LSTM with a CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

N_CHARS = 100  # 0 pads, 1 a letter beyond ASCII, 2 anything else, then ASCII from the space on


def char_ids(text: str, length: int) -> np.ndarray:
    """Numbers of the characters of ``text``, padded with zeros to ``length``."""
    codes = np.frombuffer(text[:length].encode("utf-32-le"), np.uint32).astype(np.int64)
    letters = np.fromiter((c.isalpha() for c in text[:length]), bool, len(codes))
    ids = np.where((codes >= 32) & (codes < 127), codes - 29, np.where(letters, 1, 2))
    return np.pad(ids, (0, length - len(ids)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Weights: ``E`` embeds characters; ``Wf``, ``Wb`` are the LSTM's gates forwards
    and backwards (rows: input, hidden state, bias); ``O`` scores tags; ``T`` holds the
    scores of moving from one tag to the next."""

    def __init__(self, n_tags: int, embed: int = 12, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"E": draw(N_CHARS, embed) * 5, "Wf": draw(embed + hidden + 1, 4 * hidden),
                  "Wb": draw(embed + hidden + 1, 4 * hidden), "O": draw(2 * hidden + 1, n_tags),
                  "T": np.zeros((n_tags, n_tags), np.float32)}
        for gates in ("Wf", "Wb"):
            self.w[gates][-1, hidden:2 * hidden] = 1  # remember at first

    def _lstm(self, x: np.ndarray, w: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states for inputs (time, batch, embed), and what the way back needs."""
        n, batch, h = len(x), x.shape[1], self.hidden
        from_input = x @ w[:x.shape[2]] + w[-1]
        state, cell = np.zeros((batch, h), np.float32), np.zeros((batch, h), np.float32)
        out, steps = np.empty((n, batch, h), np.float32), []
        for t in range(n):
            gates = from_input[t] + state @ w[x.shape[2]:-1]
            opened = _sigmoid(gates[:, :3 * h])
            new = np.tanh(gates[:, 3 * h:])
            before, prior = cell, state
            cell = opened[:, h:2 * h] * cell + opened[:, :h] * new
            shown = np.tanh(cell)
            state = out[t] = opened[:, 2 * h:] * shown
            if keep:
                steps.append((opened, new, before, prior, shown))
        return out, steps

    def _lstm_back(self, x, w, steps, d_out):
        h, e = self.hidden, x.shape[2]
        dw, dx = np.zeros_like(w), np.empty_like(x)
        d_state = d_cell = np.zeros_like(d_out[0])
        for t in reversed(range(len(x))):
            opened, new, before, prior, shown = steps[t]
            i, f, o = opened[:, :h], opened[:, h:2 * h], opened[:, 2 * h:]
            d_state = d_state + d_out[t]
            d_cell = d_cell + d_state * o * (1 - shown ** 2)
            d = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f),
                                d_state * shown * o * (1 - o), d_cell * i * (1 - new ** 2)], axis=1)
            dw[:e] += x[t].T @ d
            dw[e:-1] += prior.T @ d
            dw[-1] += d.sum(axis=0)
            dx[t] = d @ w[:e].T
            d_state, d_cell = d @ w[e:-1].T, d_cell * f
        return dw, dx

    def scores(self, ids: np.ndarray, keep: bool = False):
        """Tag scores (time, batch, tag) of windows of character numbers (batch, time)."""
        x = self.w["E"][ids.T]
        forward, f_steps = self._lstm(x, self.w["Wf"], keep)
        backward, b_steps = self._lstm(x[::-1], self.w["Wb"], keep)
        states = np.concatenate([forward, backward[::-1]], axis=2)
        return states @ self.w["O"][:-1] + self.w["O"][-1], (x, states, f_steps, b_steps)

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean loss (negative log-likelihood of ``tags``) and its gradient."""
        emit, (x, states, f_steps, b_steps) = self.scores(ids, keep=True)
        n, batch, k = emit.shape
        move, rows, gold = self.w["T"], np.arange(batch), tags.T
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, n):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + move, 1) + emit[t]
        for t in reversed(range(n - 1)):
            beta[t] = _log_sum(move + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        d_emit = np.exp(alpha + beta - total[:, None])
        d_move = np.zeros_like(move)
        loss = total.sum() - emit[0, rows, gold[0]].sum()
        for t in range(1, n):
            pair = alpha[t - 1][:, :, None] + move + (emit[t] + beta[t])[:, None, :] - total[:, None, None]
            d_move += np.exp(pair).sum(axis=0)
            loss -= emit[t, rows, gold[t]].sum() + move[gold[t - 1], gold[t]].sum()
        np.subtract.at(d_move, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        d_emit[np.arange(n)[:, None], rows, gold] -= 1
        d_emit = (d_emit / batch).astype(np.float32)
        flat = d_emit.reshape(-1, k)
        d_out = np.vstack([states.reshape(-1, states.shape[2]).T @ flat, flat.sum(axis=0)])
        d_states = d_emit @ self.w["O"][:-1].T
        h = self.hidden
        d_wf, d_xf = self._lstm_back(x, self.w["Wf"], f_steps, d_states[:, :, :h])
        d_wb, d_xb = self._lstm_back(x[::-1], self.w["Wb"], b_steps, d_states[::-1, :, h:])
        d_embed = np.zeros_like(self.w["E"])
        np.add.at(d_embed, ids.T, d_xf + d_xb[::-1])
        return loss / batch, {"E": d_embed, "Wf": d_wf, "Wb": d_wb, "O": d_out, "T": d_move / batch}

    def fit(self, ids: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.02, seed: int = 7):
        """Train on windows (rows of ``ids``) and their tags, by Adam."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for epoch in range(epochs):
            order = rng.permutation(len(ids))
            for start in range(0, len(ids), batch):
                rows = order[start:start + batch]
                _, gradient = self.gradient(ids[rows], tags[rows])
                step += 1
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for k, g in gradient.items():
                    g = np.clip(g, -1, 1)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.w[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        return self

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The most likely tags (batch, time) of each window, by Viterbi's algorithm."""
        emit, _ = self.scores(ids)
        best, back = emit[0], np.empty(emit.shape, np.int8)
        for t in range(1, len(emit)):
            options = best[:, :, None] + self.w["T"]
            back[t] = options.argmax(axis=1)
            best = options.max(axis=1) + emit[t]
        tags = np.empty(ids.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(emit) - 1, 0, -1):
            tags[:, t - 1] = back[t, np.arange(len(ids)), tags[:, t]]
        return tags
