"""A text-quality classifier: a small convolutional network over bytes, in NumPy.

A text is cut into overlapping chunks that cover all of it.  Learned filters run over
the bytes of each chunk; each filter keeps its strongest response per chunk.  The
strongest and the mean response over the chunks are combined into one probability.
The network is trained by gradient descent on a bounded sample of labelled rows and
then scores every text on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.arrays import text_bytes
from growthlens.session import ship_package

CHUNK, WIDTH, STRIDE = 512, 12, 4
_OVERLAP = WIDTH - STRIDE
_PAD = 256


def _chunks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes of every chunk, one row each, and each text's first chunk.  An empty text has one chunk of padding."""
    count = np.maximum(1, -(-(np.diff(at) - _OVERLAP) // (CHUNK - _OVERLAP)))
    first = np.append(0, np.cumsum(count))
    text = np.repeat(np.arange(len(count)), count)
    start = at[text] + (np.arange(first[-1]) - first[text]) * (CHUNK - _OVERLAP)
    place = start[:, None] + np.arange(CHUNK)
    inside = place < at[text + 1][:, None]
    padded = np.append(data, 0).astype(np.uint16)
    return np.where(inside, padded[np.minimum(place, len(data))], np.uint16(_PAD)), first


@dataclass
class Network:
    """The network's weights; ``rng`` seeds their first values."""

    filters: int = 24
    depth: int = 6
    rng: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        r = np.random.default_rng(self.rng)
        normal = lambda scale, *shape: r.normal(0, scale, shape).astype(np.float32)
        self.weights = self.weights or {
            "bytes": normal(0.5, _PAD + 1, self.depth), "filters": normal((WIDTH * self.depth) ** -0.5, WIDTH * self.depth, self.filters),
            "bias": np.zeros(self.filters, np.float32), "out": normal(0.1, 2 * self.filters), "offset": np.zeros(1, np.float32)}
        self.weights["bytes"][_PAD] = 0

    def _respond(self, codes: np.ndarray) -> np.ndarray:
        """Response of each filter at each position of each chunk."""
        w = self.weights
        flat = w["bytes"][codes].reshape(len(codes), -1)
        views = np.lib.stride_tricks.sliding_window_view(flat, WIDTH * self.depth, axis=1)[:, ::STRIDE * self.depth]
        return (views.reshape(-1, WIDTH * self.depth) @ w["filters"]).reshape(len(codes), -1, self.filters)

    def _combine(self, peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features and probability of each text from the peaks of its chunks."""
        both = np.concatenate([np.maximum.reduceat(peaks, first[:-1]), np.add.reduceat(peaks, first[:-1]) / np.diff(first)[:, None]], 1)
        return both, 1 / (1 + np.exp(-np.clip(both @ self.weights["out"] + self.weights["offset"], -30, 30)))

    def score(self, data: np.ndarray, at: np.ndarray, step: int = 1 << 19) -> np.ndarray:
        """Probability of label 1 for each of some joined texts; memory is bounded by the step, not by a text."""
        codes_first = np.append(0, np.cumsum(np.maximum(1, -(-(np.diff(at) - _OVERLAP) // (CHUNK - _OVERLAP)))))
        peaks = np.empty((codes_first[-1], self.filters), np.float32)
        i = 0
        while i < len(at) - 1:
            j = max(i + 1, int(np.searchsorted(at, at[i] + step, "right")) - 1)
            j = min(j, i + step // CHUNK)
            size = int(at[j] - at[i])
            jump = step // (CHUNK - _OVERLAP) * (CHUNK - _OVERLAP)
            done = codes_first[i]
            for a in range(0, max(size, 1), jump) if j == i + 1 else [0]:
                b = min(a + jump + _OVERLAP, size) if j == i + 1 else size
                if a and b - a <= _OVERLAP:
                    break
                edges = np.array([0, b - a]) if j == i + 1 else at[i:j + 1] - at[i]
                codes, _ = _chunks(data[at[i] + a:at[i] + b], edges)
                peaks[done:done + len(codes)] = np.maximum(self._respond(codes).max(1) + self.weights["bias"], 0)
                done += len(codes)
            i = j
        return self._combine(peaks, codes_first)[1].astype(np.float64) if len(at) > 1 else np.zeros(0)

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.004,
            steps: int = 1000) -> Network:
        """Train on labelled texts by Adam; the order of rows is seeded, so the result repeats.

        steps: with few texts, they are gone through as often as it takes for so many steps.
        """
        epochs = max(epochs, -(-steps // max(1, len(texts) // batch)))
        w, r, t = self.weights, np.random.default_rng(self.rng), 0
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for epoch in range(epochs):
            order = r.permutation(len(texts))
            for rows in np.array_split(order, max(1, len(order) // batch)):
                chosen = [texts[i] for i in rows]
                codes, first = _chunks(np.frombuffer(b"".join(chosen), np.uint8), np.append(0, np.cumsum([len(x) for x in chosen])))
                responses = self._respond(codes)
                where = responses.argmax(1)
                peaks = np.maximum(np.take_along_axis(responses, where[:, None], 1)[:, 0] + w["bias"], 0)
                both, p = self._combine(peaks, first)
                slope = (p - labels[rows]).astype(np.float32) / len(rows)
                back = slope[:, None] * w["out"]
                text = np.repeat(np.arange(len(rows)), np.diff(first))
                top = peaks == both[text, :self.filters]
                down = back[text, self.filters:] / np.diff(first)[text][:, None] + back[text, :self.filters] * top
                down *= peaks > 0
                place = where[:, :, None] * STRIDE + np.arange(WIDTH)
                seen = codes[np.arange(len(codes))[:, None, None], place]
                grad = {"out": both.T @ slope, "offset": slope.sum(keepdims=True), "bias": down.sum(0),
                        "filters": np.einsum("cf,cfk->kf", down, w["bytes"][seen].reshape(len(codes), self.filters, -1))}
                back = down[:, :, None, None] * w["filters"].T.reshape(self.filters, WIDTH, self.depth)
                grad["bytes"] = np.stack([np.bincount(seen.ravel(), back[..., d].ravel(), _PAD + 1) for d in range(self.depth)], 1).astype(np.float32)
                grad["bytes"][_PAD] = 0
                t += 1
                for k, g in grad.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] -= rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.999 ** t)) + 1e-8)
        return self


def held_out(doc_id: str = "doc_id"):
    """Whether a row is kept out of training: the CRC-32 of its identifier as text leaves 2 when divided by 4."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, rows: int = 3000, longest: int = 1 << 16) -> Network:
    """Fit a network on at most ``rows`` labelled rows that are not held out, chosen by a hash of their identifier.

    labels: ``doc_id`` and ``quality`` (0 or 1); rows with other values are left out, as
    are texts of more than ``longest`` bytes, so that the sample has a bounded size.
    Without labelled rows the network keeps its first weights.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter(F.octet_length(F.coalesce("text", F.lit(""))) <= longest)
              .orderBy(F.xxhash64("doc_id"), "text").limit(rows).collect())
    texts = [(r.text or "").encode() for r in sample]
    return Network().fit(texts, np.array([r.quality for r in sample], np.float32)) if texts else Network()


def score(docs: DataFrame, network: Network) -> DataFrame:
    """The input with the column ``score``: the probability that a text is of good quality.

    Reads the whole of every text; a null text counts as empty.  A column named
    ``score`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches):
        for batch in batches:
            yield batch.append_column("score", pa.array(network.score(*text_bytes(batch["text"]))))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in [*docs.dtypes, ("score", "double")]))
