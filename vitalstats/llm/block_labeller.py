"""A small two-way recurrent network that labels the text blocks of a page.

Each block is read as the sum of vectors for its tag path and its words (hashed
into a fixed number of rows) and a few measures. One LSTM reads the page's
blocks from the first to the last, another from the last to the first, so every
label depends on the whole page. Numpy only.
"""

from __future__ import annotations

import zlib

import numpy as np

from vitalstats.llm.page_blocks import Block

PATH_ROWS, WORD_ROWS, MEASURES = 512, 64, 4
ROWS = PATH_ROWS + WORD_ROWS + MEASURES
SIZE, HIDDEN = 16, 12


def vector(block: Block) -> np.ndarray:
    """Bag of the block's hashed path and words, and its measures."""
    x = np.zeros(ROWS, np.float32)
    for depth, name in enumerate(reversed(block.path)):
        x[zlib.crc32(name.encode()) % PATH_ROWS] += 1 / (1 + depth / 4)
    words = block.text.split(" ")
    for word in words:
        x[PATH_ROWS + zlib.crc32(word.lower().encode()) % WORD_ROWS] += 0.15 / len(words)
    x[-MEASURES:] = (min(1, len(block.text) / 400), block.linked / max(1, len(block.text), block.linked),
                     block.text[-1] in ".!?", 1)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def start(seed: int = 0) -> dict[str, np.ndarray]:
    """Random first weights."""
    r = np.random.default_rng(seed)
    shapes = {"read": (ROWS, SIZE), "out": (2 * HIDDEN + SIZE, 1)}
    for way in ("down", "up"):
        shapes[way] = (SIZE + HIDDEN + 1, 4 * HIDDEN)
    return {k: (r.normal(size=s) / np.sqrt(min(s[0], 40))).astype(np.float32) for k, s in shapes.items()}


def _run(x: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """LSTM over axis 0 of ``x`` (steps, pages, size); padded steps leave the state as it is."""
    state, cell = np.zeros((2, x.shape[1], HIDDEN), np.float32)
    outputs, trace = [], []
    one = np.ones((x.shape[1], 1), np.float32)
    for now, valid in zip(x, mask, strict=True):
        joined = np.concatenate([now, state, one], 1)
        gates = joined @ weights
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, 1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        new = f * cell + i * g
        flat = np.tanh(new)
        trace.append((joined, i, f, o, g, cell, flat, valid))
        cell = np.where(valid, new, cell)
        state = np.where(valid, o * flat, state)
        outputs.append(state)
    return np.array(outputs), trace


def _back(slopes: np.ndarray, trace: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for the inputs and the weights of ``_run``."""
    d_weights, d_inputs = np.zeros_like(weights), []
    d_state = d_cell = np.zeros(slopes.shape[1:], np.float32)
    for slope, (joined, i, f, o, g, before, flat, valid) in zip(slopes[::-1], trace[::-1], strict=True):
        d_state = d_state + slope
        inner = np.where(valid, d_state, 0)
        d_new = np.where(valid, d_cell, 0) + inner * o * (1 - flat**2)
        d_gates = np.concatenate([d_new * g * i * (1 - i), d_new * before * f * (1 - f),
                                  inner * flat * o * (1 - o), d_new * i * (1 - g**2)], 1)
        d_weights += joined.T @ d_gates
        d_joined = d_gates @ weights.T
        d_inputs.append(d_joined[:, :SIZE])
        d_state = np.where(valid, d_joined[:, SIZE:-1], d_state)
        d_cell = np.where(valid, d_new * f, d_cell)
    return np.array(d_inputs[::-1]), d_weights


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages), 1), bool)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, True
    return x, mask


def _forward(model: dict, read: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    down, trace_down = _run(read, mask, model["down"])
    up, trace_up = _run(read[::-1], mask[::-1], model["up"])
    joined = np.concatenate([down, up[::-1], read], 2)
    return _sigmoid(joined @ model["out"])[..., 0], joined, trace_down, trace_up


def fit(pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 24, batch: int = 25,
        rate: float = 0.015, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights fitted to pages (blocks x ROWS) and their labels (1: main text). Equal inputs give equal weights."""
    model = start(seed)
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.items()}
    order, step = np.random.default_rng(seed), 0
    by_length = sorted(range(len(pages)), key=lambda k: len(pages[k]))
    batches = [by_length[at:at + batch] for at in range(0, len(pages), batch)]
    for _ in range(epochs):
        for chosen in map(batches.__getitem__, order.permutation(len(batches))):
            x, mask = _batch([pages[k] for k in chosen])
            y, _ = _batch([labels[k][:, None] for k in chosen])
            p, joined, trace_down, trace_up = _forward(model, x @ model["read"], mask)
            error = np.where(mask, p[..., None] - y, 0) / mask.sum()
            slopes = error @ model["out"].T
            d_down, g_down = _back(slopes[..., :HIDDEN], trace_down, model["down"])
            d_up, g_up = _back(slopes[::-1, :, HIDDEN:2 * HIDDEN], trace_up, model["up"])
            d_read = d_down + d_up[::-1] + slopes[..., 2 * HIDDEN:]
            gradients = {"out": np.einsum("tbi,tbj->ij", joined, error), "down": g_down, "up": g_up,
                         "read": np.tensordot(x, d_read, ((0, 1), (0, 1)))}
            step += 1
            for k, g in gradients.items():
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                model[k] -= (rate * (first / (1 - 0.9**step))
                             / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def label(model: dict[str, np.ndarray], pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, which of its blocks are main text."""
    read = [np.array([vector(b) @ model["read"] for b in page], np.float32) for page in pages]
    result = [np.zeros(0, bool)] * len(pages)
    # Pages of like length together, so that little is padded.
    order = [k for k in sorted(range(len(pages)), key=lambda k: len(pages[k])) if len(pages[k])]
    at = 0
    while at < len(order):
        size = 1
        while size < 256 and at + size < len(order) and size * len(pages[order[at + size]]) < 50_000:
            size += 1
        chosen = order[at:at + size]
        p = _forward(model, *_batch([read[k] for k in chosen]))[0]
        for column, k in enumerate(chosen):
            result[k] = p[:len(pages[k]), column] > 0.5
        at += size
    return result
