"""Language of a text from a bidirectional gated recurrent network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelake.llm.text import runs_of_texts, utf8_column
from scorelake.llm.training import Adam, sampled_texts

WINDOW = 64  # bytes read by one run of the network; texts are read in such windows, end to end
EMBEDDED, UNITS = 8, 8
TRAINING_ROWS = 2000
TRAINING_STEPS = 500
BATCH = 256
AT_ONCE = 2048  # windows read side by side
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text cut to windows: bytes by (place, window), bytes used in each, and where each text's begin."""
    counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    first = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[text] + (np.arange(first[-1]) - first[text]) * WINDOW
    used = np.minimum(offsets[text + 1] - start, WINDOW)
    at = start + np.arange(WINDOW)[:, None]
    return np.append(data, np.uint8(0))[np.where(at < start + used, at, len(data))], used, first


class ByteReader:
    """Two gated recurrent layers read the bytes forwards and backwards; each position is given
    a language from both states, and the positions' probabilities are averaged."""

    def __init__(self, languages: list[str], seed: int = 0):
        r = np.random.default_rng(seed)
        normal = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.languages = languages
        self.weights = {"bytes": 16 * normal(256, EMBEDDED), "input": normal(2, EMBEDDED, 3 * UNITS),
                        "start": np.zeros((2, 1, 3 * UNITS), np.float32), "state": normal(2, UNITS, 3 * UNITS),
                        "out": normal(2, UNITS, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, letters: np.ndarray, keep: bool = False):
        """States by (place, direction, unit, window); the second direction runs from the end."""
        w = self.weights
        letters = letters.astype(np.intp)
        table = np.ascontiguousarray((w["bytes"] @ w["input"] + w["start"]).transpose(0, 2, 1))
        turn = np.ascontiguousarray(w["state"].transpose(0, 2, 1))
        states = np.zeros((len(letters) + 1, 2, UNITS, letters.shape[1]), np.float32)
        given, kept = np.empty((2, 3 * UNITS, letters.shape[1]), np.float32), []
        for t in range(len(letters)):
            np.take(table[0], letters[t], axis=1, out=given[0], mode="clip")
            np.take(table[1], letters[-1 - t], axis=1, out=given[1], mode="clip")
            old = states[t]
            recurrent = turn @ old
            gates = given[:, :2 * UNITS] + recurrent[:, :2 * UNITS]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            stay, reset = gates[:, :UNITS], gates[:, UNITS:]
            fresh = reset * recurrent[:, 2 * UNITS:]
            fresh += given[:, 2 * UNITS:]
            np.tanh(fresh, out=fresh)
            np.subtract(old, fresh, out=states[t + 1])
            states[t + 1] *= stay
            states[t + 1] += fresh
            if keep:
                kept.append((stay, reset, fresh, recurrent[:, 2 * UNITS:]))
        return states, kept

    def _chances(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities by (place, language, window)."""
        w = self.weights
        odds = w["out"][0].T @ states[1:, 0] + w["out"][1].T @ states[:0:-1, 1] + w["bias"][:, None]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities over all positions of each text."""
        letters, used, first = windows(data, offsets)
        sums = np.zeros((letters.shape[1], len(self.languages)))
        for at in range(0, letters.shape[1], AT_ONCE):
            part = slice(at, at + AT_ONCE)
            chances = self._chances(self._read(np.ascontiguousarray(letters[:, part]))[0])
            inside = (np.arange(WINDOW)[:, None] < used[part]).astype(np.float32)
            sums[part] = np.einsum("tln,tn->nl", chances, inside)
        return np.add.reduceat(sums, first[:-1]) / np.maximum(np.diff(offsets), 1)[:, None]

    def gradients(self, letters: np.ndarray, used: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all positions, by backpropagation through time."""
        w, (states, kept) = self.weights, self._read(letters, keep=True)
        error = self._chances(states)
        error[:, answers, np.arange(len(answers))] -= 1
        error *= (np.arange(len(letters))[:, None] < used)[:, None]
        error /= max(1, used.sum())
        into = np.stack([error, error[::-1]], axis=1)  # each direction in its own order
        found = {"out": np.einsum("tdun,tdln->dul", states[1:], into, optimize=True), "bias": error.sum(axis=(0, 2))}
        d_state, d_table = np.zeros_like(w["state"]), np.zeros((2, 256, 3 * UNITS), np.float32)
        back, every = np.zeros_like(states[0]), np.arange(256)
        for t in range(len(letters) - 1, -1, -1):
            stay, reset, fresh, recurrent = kept[t]
            d_new = back + w["out"] @ into[t]
            d_fresh = d_new * (1 - stay) * (1 - fresh ** 2)
            d_stay = d_new * (states[t] - fresh) * stay * (1 - stay)
            d_reset = d_fresh * recurrent * reset * (1 - reset)
            d_given = np.concatenate((d_stay, d_reset, d_fresh), axis=1)
            d_recurrent = np.concatenate((d_stay, d_reset, d_fresh * reset), axis=1)
            d_state += states[t] @ d_recurrent.transpose(0, 2, 1)
            back = d_new * stay + w["state"] @ d_recurrent
            for direction, row in enumerate((letters[t], letters[-1 - t])):
                d_table[direction] += (every[:, None] == row).astype(np.float32) @ d_given[direction].T
        return {**found, "state": d_state, "start": d_table.sum(axis=1, keepdims=True),
                "input": w["bytes"].T @ d_table,
                "bytes": (d_table @ w["input"].transpose(0, 2, 1)).sum(axis=0)}


def train(texts: list[str], languages: np.ndarray, steps: int = TRAINING_STEPS, seed: int = 0) -> ByteReader:
    """Fit the network to windows drawn from anywhere in the texts, as many of each language."""
    names = sorted(set(languages))
    reader, order = ByteReader(names or [UNKNOWN], seed), np.random.default_rng(seed)
    if len(names) < 2:
        return reader
    letters, used, first = windows(*utf8_column(pa.array(texts)))
    answers = np.repeat([names.index(x) for x in languages], np.diff(first))
    groups = [np.flatnonzero((answers == i) & (used > 0)) for i in range(len(names))]
    groups = [group for group in groups if len(group)]
    adam = Adam(reader.weights, 0.01, steps)
    for _ in range(steps):
        rows = np.concatenate([order.choice(group, -(-BATCH // len(groups))) for group in groups])
        gradients = reader.gradients(letters[:, rows], used[rows], answers[rows])
        size = np.sqrt(sum((g.astype(np.float64) ** 2).sum() for g in gradients.values()))
        adam.step({k: g / max(1.0, size) for k, g in gradients.items()})
    return reader


def identify_language(docs: DataFrame, known: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Predict the language of every whole text.

    ``known`` holds doc_id and lang of the documents to learn from; at most
    ``training_rows`` of them are used.  Returns doc_id, lang_pred and score (the
    mean probability of that language over all bytes).  A text without letters, an
    empty or a null one is ``und`` with score 0.
    """
    reader = train(*sampled_texts(docs, known, "lang", training_rows))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*reader.languages, UNKNOWN], object)
        for batch in batches:
            data, offsets = utf8_column(batch["text"])
            chances = np.concatenate([np.zeros((0, len(reader.languages))), *(
                reader.score(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                for a, b in runs_of_texts(offsets, 1 << 20))])
            written = np.array([any(map(str.isalpha, text.as_py() or "")) for text in batch["text"]], bool)
            best = np.where(written, chances.argmax(axis=1), len(reader.languages))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()),
                 pa.array(np.where(written, np.minimum(chances.max(axis=1), 1), 0.0))],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id bigint, lang_pred string, score double")
