"""Document quality from a byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.text import runs_of_texts, utf8_column
from scorelake.llm.training import Adam, sampled_texts, sigmoid

CHUNK, STEP = 256, 224  # bytes of a chunk, and from one chunk to the next
WIDTH, DEPTH, FILTERS, HIDDEN = 6, 8, 24, 16
TRAINING_ROWS = 4000
TRAINING_STEPS = 700
BATCH = 32
CHUNKS_AT_ONCE = 512
ACCEPTED = 0.3


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks that cover every text (padded with zeros), and where each text's begin."""
    counts = np.maximum(1, -(-(np.diff(offsets) - (CHUNK - STEP)) // STEP))
    first = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[text] + (np.arange(first[-1]) - first[text]) * STEP
    at = start[:, None] + np.arange(CHUNK)
    inside = at < offsets[text + 1][:, None]
    padded = np.append(data, np.uint8(0))
    return padded[np.where(inside, at, len(data))], first


class ByteNetwork:
    """Byte embeddings, filters over every position, maximum per chunk, a hidden layer,
    maximum over the document's chunks, one probability."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        normal = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"bytes": 16 * normal(256, DEPTH), "filters": normal(WIDTH * DEPTH, FILTERS),
                        "shift": np.zeros(FILTERS, np.float32), "hidden": normal(FILTERS, HIDDEN),
                        "level": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, 1)[:, 0],
                        "bias": np.zeros(1, np.float32)}

    def _windows(self, part: np.ndarray) -> np.ndarray:
        embedded = self.weights["bytes"][part]
        windows = np.lib.stride_tricks.sliding_window_view(embedded.reshape(len(part), -1), WIDTH * DEPTH, axis=1)
        return np.ascontiguousarray(windows[:, ::DEPTH])

    def _peaks(self, found: np.ndarray, where: bool = False):
        peaks, places = [], []
        for at in range(0, len(found), CHUNKS_AT_ONCE):
            windows = self._windows(found[at:at + CHUNKS_AT_ONCE])
            heights = (windows.reshape(-1, WIDTH * DEPTH) @ self.weights["filters"]).reshape(*windows.shape[:2], -1)
            peaks.append(heights.max(axis=1))
            if where:
                places.append(heights.argmax(axis=1))
        return np.concatenate(peaks), np.concatenate(places) if where else None

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text."""
        w = self.weights
        found, first = chunks(data, offsets)
        top = np.tanh(np.tanh(self._peaks(found)[0] + w["shift"]) @ w["hidden"] + w["level"])
        return sigmoid(np.maximum.reduceat(top, first[:-1]) @ w["out"] + w["bias"])

    def gradients(self, data: np.ndarray, offsets: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w = self.weights
        found, first = chunks(data, offsets)
        peaks, places = self._peaks(found, where=True)
        chunk = np.tanh(peaks + w["shift"])
        top = np.tanh(chunk @ w["hidden"] + w["level"])
        pooled = np.maximum.reduceat(top, first[:-1])
        error = (sigmoid(pooled @ w["out"] + w["bias"]) - answers).astype(np.float32) / len(answers)
        source = np.stack([a + top[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:])])
        d_top = np.zeros_like(top)
        d_top[source, np.arange(HIDDEN)] = error[:, None] * w["out"] * (1 - pooled ** 2)
        used = np.flatnonzero(d_top.any(axis=1))  # only chunks and windows at a maximum matter
        d_peak = (d_top[used] @ w["hidden"].T) * (1 - chunk[used] ** 2)
        at = places[used][:, :, None] + np.arange(WIDTH)
        letters = found[used[:, None, None], at]
        seen = w["bytes"][letters].reshape(len(used), FILTERS, -1)
        d_filters = np.einsum("cf,cfk->kf", d_peak, seen)
        d_bytes = np.zeros_like(w["bytes"])
        np.add.at(d_bytes, letters.ravel(),
                  (d_peak[:, :, None] * w["filters"].T).reshape(-1, DEPTH))
        return {"bytes": d_bytes, "filters": d_filters, "shift": d_peak.sum(axis=0), "hidden": chunk.T @ d_top,
                "level": d_top.sum(axis=0), "out": error @ pooled, "bias": error.sum(keepdims=True)}


def train(texts: list[str], answers: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0) -> ByteNetwork:
    """Fit the network to whole texts with answers 0 or 1; without any, it scores 0.5 and the like."""
    network, order = ByteNetwork(seed), np.random.default_rng(seed)
    adam = Adam(network.weights, 0.01, steps)
    for _ in range(steps if len(texts) else 0):
        rows = order.integers(0, len(texts), BATCH)
        adam.step(network.gradients(*utf8_column(pa.array([texts[i] for i in rows])), answers[rows]))
    return network


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text between 0 and 1; higher means good quality is likelier.

    ``labels`` holds doc_id and quality (1 good, 0 bad) of the documents to learn
    from; at most ``training_rows`` of them are used.  Returns doc_id, score and
    predicted (1 from a score of ``ACCEPTED`` on) for each row.  Null counts as empty text.
    """
    network = train(*sampled_texts(docs, labels, "quality", training_rows))
    return docs.select("doc_id", "text").mapInArrow(scorer(network), "doc_id bigint, score double").withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def scorer(network):
    """An Arrow function over (doc_id, text) batches that returns doc_id and the network's score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(all_scores(network, batch["text"]))], ["doc_id", "score"])
    return score


def all_scores(network, texts: pa.Array) -> np.ndarray:
    """Scores of a column of texts, about a megabyte at a time."""
    data, offsets = utf8_column(texts)
    scores = [network.score(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
              for a, b in runs_of_texts(offsets, 1 << 20)]
    return np.concatenate([np.zeros(0), *scores]).astype(np.float64)


def keep_good(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Drop the documents that the classifier rejects; columns unchanged.

    Rows are judged where they are read, so nothing is shuffled.
    """
    network = train(*sampled_texts(docs, labels, "quality", training_rows))

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(all_scores(network, batch["text"]) >= ACCEPTED))

    return docs.mapInArrow(filtered, docs.schema)
