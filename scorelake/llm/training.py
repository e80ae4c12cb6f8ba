"""What the trained classifiers share: folds, bounded samples, means of networks and the optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 12  # weights averaged together


def fold(doc_id: str | Column, folds: int) -> Column:
    """A fixed fold number for each document: CRC-32 of its id as text, modulo ``folds``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sampled_texts(docs: DataFrame, answers: DataFrame, answer: str, rows: int) -> tuple[list[str], np.ndarray]:
    """Whole texts and answers of at most ``rows`` documents that have an answer.

    ``answers`` holds doc_id and the column ``answer``.  Ids are picked by their
    hash, so the sample is spread evenly, is the same again, and only its own texts
    leave the scan.
    """
    picked = (answers.where(F.col("doc_id").isNotNull() & F.col(answer).isNotNull()).select("doc_id", answer)
              .orderBy(F.xxhash64("doc_id"), "doc_id", answer).limit(rows))
    found = (docs.where("text is not null").select("doc_id", "text")
             .join(F.broadcast(picked.withColumnRenamed(answer, "_answer")), "doc_id")
             .toPandas().sort_values(["doc_id", "text"]).head(rows))
    return found["text"].tolist(), found["_answer"].to_numpy()


def mean_weights(rows: DataFrame, fit: Callable[[pa.Table], dict[str, np.ndarray]],
                 like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Mean of the weights that ``fit`` gives for each ``block`` of ``rows``, by the number of its rows.

    Weights have the shapes of ``like``.  They are averaged in pieces, so that neither a task nor
    the driver receives the weights of all blocks.
    """
    def pieces(block: pa.Table) -> pa.Table:
        found = fit(block)
        flat = np.concatenate([found[name].ravel() for name in like]).astype(np.float32)
        parts = [flat[at:at + PIECE].tobytes() for at in range(0, len(flat), PIECE)]
        return pa.table({"piece": np.arange(len(parts), dtype=np.int32), "block": np.full(len(parts), block["block"][0].as_py()),
                         "size": np.full(len(parts), len(block)), "weights": pa.array(parts, pa.binary())})

    def mean(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("block")
        total = sum(size * np.frombuffer(w, np.float32).astype(np.float64)
                    for size, w in zip(parts["size"].to_pylist(), parts["weights"].to_pylist()))
        return pa.table({"piece": parts["piece"][:1], "weights": pa.array(
            [(total / sum(parts["size"].to_pylist())).astype(np.float32).tobytes()], pa.binary())})

    found = (rows.groupBy("block").applyInArrow(pieces, "piece int, block bigint, size bigint, weights binary")
             .groupBy("piece").applyInArrow(mean, "piece int, weights binary").collect())
    if not found:
        return like
    flat = np.frombuffer(b"".join(row.weights for row in sorted(found, key=lambda row: row.piece)), np.float32)
    ends = np.cumsum([w.size for w in like.values()])
    return {name: part.reshape(w.shape).copy() for (name, w), part in zip(like.items(), np.split(flat, ends[:-1]))}


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


class Adam:
    """Adam steps on a dict of arrays, with the rate falling to a tenth over ``steps``."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, steps: int):
        self.weights, self.rate, self.steps, self.turn = weights, rate, steps, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.turn += 1
        rate = self.rate * (1 - 0.9 * self.turn / self.steps)
        rate *= (1 - 0.999 ** self.turn) ** 0.5 / (1 - 0.9 ** self.turn)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)
