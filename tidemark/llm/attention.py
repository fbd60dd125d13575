"""A small causal self-attention language model in numpy.

Texts are sequences of symbols, numbered by falling frequency. Each is predicted from the 8 to 15 symbols
before it: texts are cut into windows of 16 that overlap by half, and a window scores its second half,
so every symbol is scored once. Windows are worked on in batches, and a mask hides what comes later.

A symbol is predicted in two steps, its band of 64 frequencies and its place in the band, so no step
costs as much as the vocabulary is large. The bands cover all but a thousandth of the corpus; the symbols
beyond share the last place and are told apart by how often they occur. Choices are weighted by powers of two that are interpolated
between whole exponents; as they are divided by their sum, probabilities still add up to one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

STEP = 8
WINDOW = 2 * STEP
BAND = 64
_MOST_BANDS = 64
_WIDTH = 32
_BATCH = 4096
_DISTANCE = np.arange(STEP)[:, None] + STEP - np.arange(WINDOW)
_LATER = np.where(_DISTANCE < 0, np.float32(-100), np.float32(0))

_room: dict[str, np.ndarray] = {}


def _space(name: str, *shape: int, dtype=np.float32) -> np.ndarray:
    """Memory that is used again by every batch, which saves the cost of fresh pages."""
    size = int(np.prod(shape))
    if name not in _room or len(_room[name]) < size:
        _room[name] = np.empty(size, dtype)
    return _room[name][:size].reshape(shape)


def _product(rows: np.ndarray, weights: np.ndarray, name: str) -> np.ndarray:
    """Matrix product in pieces too small for the library to start threads, which would mostly wait for each other."""
    out, whole = _space(name, len(rows), weights.shape[1]), len(rows) // 128 * 128
    np.matmul(rows[:whole].reshape(-1, 128, rows.shape[1]), weights, out=out[:whole].reshape(-1, 128, weights.shape[1]))
    np.matmul(rows[whole:], weights, out=out[whole:])
    return out


def _powers(exponents: np.ndarray, name: str) -> np.ndarray:
    """Powers of two, linear between whole exponents: the exponent's bits read as a floating-point number."""
    np.clip(exponents, -100, 100, out=exponents)
    exponents += 127
    exponents *= 1 << 23
    bits = _space(name, *exponents.shape, dtype=np.int32)
    np.copyto(bits, exponents, casting="unsafe")
    return bits.view(np.float32)


def windows(flat: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut sequences, which lie one after another in ``flat``, into windows.

    Returns the symbols that each window reads (n, WINDOW), those it predicts (n, STEP), both -1 beyond the
    ends of a sequence, and the first window of each sequence. A sequence begins as if ``end`` came before it.
    """
    rows = -(-sizes // STEP)
    first = np.cumsum(rows) - rows
    at = np.arange(len(flat)) + np.repeat(first * STEP - (np.cumsum(sizes) - sizes), sizes)
    wanted = np.full(int(rows.sum()) * STEP, -1, np.int32)
    wanted[at] = flat
    read = np.empty_like(wanted)
    read[1:], read[first * STEP] = wanted[:-1], end
    read = read.reshape(-1, STEP)
    before = np.empty_like(read)
    before[1:], before[first] = read[:-1], -1
    return np.concatenate([before, read], 1), wanted.reshape(-1, STEP), first


@dataclass
class AttentionModel:
    """Tables of queries, keys, values and direct effects of each symbol, and the weights of both choices."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    direct: np.ndarray
    distance: np.ndarray
    bands: np.ndarray
    band_bias: np.ndarray
    places: np.ndarray
    place_bias: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int = 1) -> AttentionModel:
        """Untrained: it predicts symbols by how often they occur."""
        draw = np.random.default_rng(seed)
        often = int(np.searchsorted(np.cumsum(counts), 0.999 * counts.sum())) + 1
        n = BAND * min(_MOST_BANDS, -(-often // BAND))
        table = lambda scale: (draw.standard_normal((n + 1, _WIDTH)) * scale).astype(np.float32)
        share = np.zeros(n)
        share[:len(counts)] = counts[:n]
        share[-1] += counts[n:].sum()
        share = np.log2((share + 0.1) / (share + 0.1).sum()).reshape(-1, BAND).astype(np.float32)
        band = np.log2(np.exp2(share).sum(1))
        weights = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        return cls(table(0.3), table(0.3), table(0.1), table(0.3), np.zeros(WINDOW, np.float32),
                   weights(_WIDTH, len(share)), band, weights(len(share), _WIDTH, BAND), share - band[:, None])

    def packed(self) -> np.ndarray:
        """All numbers of the model in one row."""
        return np.concatenate([table.ravel() for table in vars(self).values()])

    def unpacked(self, row: np.ndarray) -> AttentionModel:
        """A model of the same shape from such a row."""
        tables = list(vars(self).values())
        parts = np.split(row.astype(np.float32), np.cumsum([table.size for table in tables])[:-1])
        return AttentionModel(*[part.reshape(table.shape) for part, table in zip(parts, tables)])

    @property
    def symbols(self) -> int:
        """How many symbols have a place; the last place holds all others too."""
        return self.place_bias.size

    def _rows(self, read: np.ndarray) -> np.ndarray:
        """Rows of the tables for symbols; the last one is for none."""
        return np.where(read < 0, self.symbols, np.minimum(read, self.symbols - 1))

    def _hidden(self, read: np.ndarray):
        """What the model knows before each predicted symbol, with the parts that training needs."""
        n, now = len(read), read[:, STEP:]
        take = lambda table, at, name: np.take(table, at, 0, out=_space(name, *at.shape, _WIDTH), mode="clip")
        q, k, v = take(self.query, now, "q"), take(self.key, read, "k"), take(self.value, read, "v")
        weight = np.matmul(q, k.transpose(0, 2, 1), out=_space("weight", n, STEP, WINDOW))
        weight += self.distance[np.maximum(_DISTANCE, 0)] + _LATER
        weight += np.where(read == self.symbols, np.float32(-100), np.float32(0))[:, None]
        weight = _powers(weight, "weights")
        weight /= weight.sum(-1, keepdims=True)
        hidden = np.matmul(weight, v, out=_space("hidden", n, STEP, _WIDTH))
        hidden += take(self.direct, now, "direct")
        return np.maximum(hidden, 0, out=hidden).reshape(-1, _WIDTH), q, k, v, weight

    def _places(self, hidden: np.ndarray, wanted: np.ndarray):
        """For each band that is wanted: the rows that want it, and the weight of every place in it."""
        order = np.argsort((wanted // BAND).astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(wanted // BAND, minlength=len(self.places)))
        for band, (start, end) in enumerate(zip(ends - np.diff(ends, prepend=0), ends)):
            if start < end:
                rows = order[start:end]
                scores = _product(hidden[rows], self.places[band], "places")
                scores += self.place_bias[band]
                yield band, rows, _powers(scores, "place")

    def log2_probabilities(self, read: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The logarithm of each wanted symbol's probability; 0 where none is wanted."""
        out = np.zeros(wanted.size)
        for i in range(0, len(read), _BATCH):
            hidden = self._hidden(self._rows(read[i:i + _BATCH]))[0]
            target = wanted[i:i + _BATCH].ravel()
            symbols = np.clip(target, 0, self.symbols - 1)
            scores = _product(hidden, self.bands, "bands")
            scores += self.band_bias
            band = _powers(scores, "band")
            chance = band[np.arange(len(band)), symbols // BAND] / band.sum(1)
            for _, rows, place in self._places(hidden, symbols):
                chance[rows] *= place[np.arange(len(rows)), symbols[rows] % BAND] / place.sum(1)
            out[i * STEP:i * STEP + len(target)] = np.where(target < 0, 0, np.log2(chance))
        return out

    def _slopes(self, read: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean surprise over ``wanted`` changes with every number of the model."""
        read = self._rows(read)
        hidden, q, k, v, weight = self._hidden(read)
        target = wanted.ravel()
        some, symbols = (target >= 0)[:, None], np.clip(target, 0, self.symbols - 1)
        share = np.float32(1 / max(1, some.sum()))
        slopes = {name: np.zeros_like(table) for name, table in vars(self).items()}
        band = _powers(hidden @ self.bands + self.band_bias, "band")
        band /= band.sum(1, keepdims=True)
        band[np.arange(len(band)), symbols // BAND] -= 1
        band *= some * share
        slopes["bands"], slopes["band_bias"] = hidden.T @ band, band.sum(0)
        back = band @ self.bands.T
        for b, rows, place in self._places(hidden, symbols):
            place /= place.sum(1, keepdims=True)
            place[np.arange(len(rows)), symbols[rows] % BAND] -= 1
            place *= some[rows] * share
            slopes["places"][b], slopes["place_bias"][b] = hidden[rows].T @ place, place.sum(0)
            back[rows] += place @ self.places[b].T
        back = (back * (hidden > 0)).reshape(len(read), STEP, _WIDTH)
        pull = weight * (back @ v.transpose(0, 2, 1))
        pull -= weight * pull.sum(-1, keepdims=True)
        slopes["distance"] = np.bincount(np.maximum(_DISTANCE, 0).ravel(), pull.sum(0).ravel(), WINDOW).astype(np.float32)
        now = read[:, STEP:]
        for name, at, cells in (("direct", now, back), ("query", now, pull @ k), ("key", read, pull.transpose(0, 2, 1) @ q),
                                ("value", read, weight.transpose(0, 2, 1) @ back)):
            order = np.argsort(at.ravel(), kind="stable")
            sorted_at = at.ravel()[order]
            starts = np.flatnonzero(np.diff(sorted_at, prepend=-1))
            slopes[name][sorted_at[starts]] = np.add.reduceat(cells.reshape(-1, _WIDTH)[order], starts)
        return slopes


def _descend(model: AttentionModel, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
    """Adam steps over batches of windows (read, wanted) with a rate each."""
    mean = {name: np.zeros_like(table) for name, table in vars(model).items()}
    spread = {name: np.zeros_like(table) for name, table in vars(model).items()}
    for t, (read, wanted, rate) in enumerate(batches, 1):
        for name, slope in model._slopes(read, wanted).items():
            mean[name] += 0.1 * (slope - mean[name])
            spread[name] += 0.01 * (slope * slope - spread[name])
            step = mean[name] / (np.sqrt(spread[name] / (1 - 0.99**t)) + 1e-8)
            getattr(model, name)[...] -= np.float32(rate / (1 - 0.9**t)) * step


def train(counts: np.ndarray, read: np.ndarray, wanted: np.ndarray, steps: int = 1500, batch: int = 512, rate: float = 0.01) -> AttentionModel:
    """Fit a model to windows by Adam. ``counts`` has how often each symbol occurs in the corpus."""
    model, draw = AttentionModel.fresh(counts), np.random.default_rng(2)
    if not len(read):
        return model

    def drawn():
        for t in range(1, steps + 1):
            chosen = draw.integers(0, len(read), batch)
            yield read[chosen], wanted[chosen], rate * min(1, t / 50) * max(0.05, 1 - t / steps)

    _descend(model, drawn())
    return model


def refine(model: AttentionModel, blocks: Iterable[tuple[np.ndarray, np.ndarray]], batch: int = 2048, rate: float = 0.001) -> int:
    """Go on fitting ``model`` to blocks of windows (read, wanted), every window once. Returns their number."""
    draw, seen = np.random.default_rng(3), 0

    def dealt():
        nonlocal seen
        for read, wanted in blocks:
            seen += len(read)
            for rows in np.array_split(draw.permutation(len(read)), -(-len(read) // batch)):
                yield read[rows], wanted[rows], rate

    _descend(model, dealt())
    return seen
