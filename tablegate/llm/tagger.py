"""Bidirectional LSTM over characters with a linear-chain CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(symbols: int, hidden: int, tags: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}
    for side in "fb":
        weights |= {f"{side}x": rng.normal(0, 0.3, (symbols, 4 * hidden)), f"{side}h": rng.normal(0, 0.2, (hidden, 4 * hidden))}
        weights[f"{side}x"][:, hidden : 2 * hidden] += 1  # forget gates start open
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run(codes: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one LSTM over ``codes`` (time, batch), and what its gradient needs."""
    size = len(wh)
    h = c = np.zeros((codes.shape[1], size), np.float32)
    states, kept = np.empty((*codes.shape, size), np.float32), []
    for t, symbol in enumerate(codes):
        z = wx[symbol] + h @ wh
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = np.split(gates, 3, axis=1)
        before, last = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        kept.append((i, f, o, new, before, squashed, last))
    return states, kept


def _run_back(codes: np.ndarray, wx: np.ndarray, wh: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dwx, dwh, seen = np.zeros_like(wx), np.zeros_like(wh), np.eye(len(wx), dtype=wx.dtype)
    dh = dc = np.zeros(slope.shape[1:], np.float32)
    for t in range(len(codes) - 1, -1, -1):
        i, f, o, new, before, squashed, last = kept[t]
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        dwh += last.T @ dz
        dwx += seen[codes[t]].T @ dz
        dh, dc = dz @ wh.T, dc * f
    return dwx, dwh


def emissions(codes: np.ndarray, w: Weights) -> tuple[np.ndarray, tuple]:
    """Scores of every tag at every place of ``codes`` (time, batch)."""
    ahead, kept_ahead = _run(codes, w["fx"], w["fh"])
    back, kept_back = _run(codes[::-1], w["bx"], w["bh"])
    states = np.concatenate([ahead, back[::-1]], axis=2)
    return states @ w["out"] + w["bias"], (states, kept_ahead, kept_back)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def gradient(codes: np.ndarray, tags: np.ndarray, w: Weights) -> tuple[float, Weights]:
    """Mean negative log-likelihood per window of the tag sequences, and its slopes."""
    score, (states, kept_ahead, kept_back) = emissions(codes, w)
    steps, batch, n_tags = score.shape
    forward, backward = np.empty_like(score), np.zeros_like(score)
    forward[0] = score[0]
    for t in range(1, steps):
        forward[t] = score[t] + _logsum(forward[t - 1][:, :, None] + w["step"], 1)
    for t in range(steps - 2, -1, -1):
        backward[t] = _logsum(w["step"] + (score[t + 1] + backward[t + 1])[:, None, :], 2)
    total = _logsum(forward[-1], 1)
    gold = np.eye(n_tags, dtype=np.float32)[tags]
    dscore = (np.exp(forward + backward - total[:, None]) - gold) / batch
    dstep = np.zeros_like(w["step"])
    for t in range(1, steps):
        pair = forward[t - 1][:, :, None] + w["step"] + (score[t] + backward[t])[:, None, :] - total[:, None, None]
        dstep += np.exp(pair).sum(axis=0) - gold[t - 1].T @ gold[t]
    loss = float((total - (score * gold).sum(axis=(0, 2)) - w["step"][tags[:-1], tags[1:]].sum(axis=0)).mean())
    half = states.shape[2] // 2
    dstates = dscore @ w["out"].T
    slopes = {"out": np.einsum("tbh,tbk->hk", states, dscore), "bias": dscore.sum(axis=(0, 1)), "step": dstep / batch}
    slopes["fx"], slopes["fh"] = _run_back(codes, w["fx"], w["fh"], kept_ahead, dstates[:, :, :half])
    slopes["bx"], slopes["bh"] = _run_back(codes[::-1], w["bx"], w["bh"], kept_back, dstates[::-1, :, half:])
    return loss, slopes


def train(codes: np.ndarray, tags: np.ndarray, symbols: int, n_tags: int, hidden: int = 20, rounds: int = 350, batch: int = 64,
          rate: float = 0.02, seed: int = 7) -> Weights:
    """Fit by Adam on windows of equal length; ``codes`` and ``tags`` have the shape (window, time)."""
    rng, w = np.random.default_rng(seed), initial_weights(symbols, hidden, n_tags, seed)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for k in range(1, rounds + 1):
        rows = rng.integers(0, len(codes), batch)
        _, slopes = gradient(codes[rows].T, tags[rows].T, w)
        step = rate * min(1, 2 * (1 - (k - 1) / rounds))
        for name, slope in slopes.items():
            slope = np.clip(slope, -1, 1)
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            w[name] = (w[name] - step * (mean[name] / (1 - 0.9**k)) / (np.sqrt(square[name] / (1 - 0.99**k)) + 1e-6)).astype(np.float32)
    return w


def decode(codes: np.ndarray, w: Weights) -> np.ndarray:
    """Best tag sequence of every window (window, time)."""
    score, _ = emissions(codes.T, w)
    best, choices = score[0], []
    for t in range(1, len(score)):
        paths = best[:, :, None] + w["step"]
        choices.append(paths.argmax(axis=1))
        best = paths.max(axis=1) + score[t]
    tags = np.empty(codes.T.shape, np.int64)
    tags[-1] = best.argmax(axis=1)
    for t in range(len(score) - 2, -1, -1):
        tags[t] = np.take_along_axis(choices[t], tags[t + 1][:, None], axis=1)[:, 0]
    return tags.T
