"""Toxic documents found by a convolutional network over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.buckets import likely_among
from scorelake.llm.quality import scorer
from scorelake.llm.text import runs_of_texts, span_hashes, utf8_column
from scorelake.llm.training import Adam, mean_weights, sigmoid

SLOTS = 1 << 15  # of the hashed word embeddings
DEPTH = 12
WIDTHS, FILTERS = (1, 2, 3), 8  # words under a filter; filters of each width
PREFIX = 6  # bytes; words also share an embedding by their beginning
TRAINING_ROWS = 30_000  # fitted together; the steps reach each of them
TRAINING_WORDS = 1 << 25  # likewise, at most about so many
TRAINING_STEPS = 900  # at most, and no more than go PASSES times over the rarer answer
PASSES = 100
LEAST_TEXTS = 3  # words in fewer of the texts to learn from say nothing
PRIOR_TEXTS = 60  # of either kind, added to those that hold a word, so that few of them tell little
BATCH = 64
CALIBRATION_SHARE = 5  # one in five documents sets the thresholds
ODDS_STEPS = 1024  # log odds are told apart by this part of one there
TOXIC = 0.5


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding slots (word, beginning) of the words of every text, and where each text's begin.

    Words are runs of letters, A-Z as a-z; two empty words (slot 0) follow each text.
    """
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    letter = np.append((lower >= 128) | ((lower >= 97) & (lower <= 122)), False)
    fresh = np.zeros(len(letter), bool)
    fresh[offsets] = True
    before = np.concatenate(([False], letter[:-1]))
    starts = np.flatnonzero(letter & (~before | fresh))
    ends = np.flatnonzero(before & (~letter | fresh))
    counts = np.diff(np.searchsorted(starts, offsets))
    first = np.concatenate(([0], np.cumsum(counts + len(WIDTHS) - 1)))
    place = np.arange(len(starts)) + np.repeat(np.arange(len(counts)) * (len(WIDTHS) - 1), counts)
    slots = np.zeros((2, first[-1]), np.int64)
    for row, stops in enumerate((ends, np.minimum(ends, starts + PREFIX))):
        slots[row, place] = 1 + (span_hashes(lower, starts, stops) % np.uint64(SLOTS - 1)).astype(np.int64)
    return slots, first


def compact_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_slots``, hashed about a megabyte of text at a time and kept in two bytes a number."""
    slots, sizes = [np.zeros((2, 0), np.uint16)], [np.zeros(1, np.int64)]
    for a, b in runs_of_texts(offsets, 1 << 20):
        found, first = word_slots(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        slots.append(found.astype(np.uint16))
        sizes.append(np.diff(first))
    return np.hstack(slots), np.cumsum(np.concatenate(sizes))


@dataclass
class WordNetwork:
    """Hashed word embeddings, filters of several widths, maximum over the document, one probability.

    ``languages`` holds the log chance of each word slot in each language (from word
    counts) and ``thresholds`` the log odds from which a text of that language is
    toxic; scores are shifted so that this is 0.5 in all of them.
    """

    weights: dict[str, np.ndarray]
    languages: np.ndarray = field(default_factory=lambda: np.zeros((SLOTS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def fresh(cls, seed: int) -> WordNetwork:
        r = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: (scale * r.standard_normal(shape)).astype(np.float32)
        filters = {f"filter{w}": normal(w * DEPTH, FILTERS) for w in WIDTHS}
        return cls({"words": normal(SLOTS, DEPTH, scale=0.02),  # words never seen in training say little
                    "starts": normal(SLOTS, DEPTH, scale=0.02), **filters,
                    "shift": np.zeros(FILTERS * len(WIDTHS), np.float32),
                    "out": normal(FILTERS * len(WIDTHS)), "bias": np.zeros(1, np.float32)})

    def _heights(self, slots: np.ndarray, first: np.ndarray):
        w = self.weights
        seen = w["words"][slots[0]] + w["starts"][slots[1]]
        seen = np.concatenate((seen, np.zeros((len(WIDTHS) - 1, DEPTH), np.float32)))
        for width in WIDTHS:
            filters = w[f"filter{width}"].reshape(width, DEPTH, FILTERS)
            yield seen, sum(seen[k:k + first[-1]] @ filters[k] for k in range(width))

    def odds(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of each document, before calibration."""
        peaks = np.hstack([np.maximum.reduceat(h, first[:-1]) for _, h in self._heights(slots, first)])
        return np.tanh(peaks + self.weights["shift"]) @ self.weights["out"] + self.weights["bias"]

    def language(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.languages[slots[0]], first[:-1]).argmax(axis=1)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        slots, first = word_slots(data, offsets)
        return sigmoid(self.odds(slots, first) - self.thresholds[self.language(slots, first)])

    def gradients(self, slots: np.ndarray, first: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; only the words under a maximum get any."""
        w, found = self.weights, {}
        heights = list(self._heights(slots, first))
        places = [np.stack([a + h[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:])]) for _, h in heights]
        top = np.tanh(np.hstack([h[p, np.arange(FILTERS)] for (_, h), p in zip(heights, places)]) + w["shift"])
        error = (sigmoid(top @ w["out"] + w["bias"]) - answers).astype(np.float32) / len(answers)
        d_top = error[:, None] * w["out"] * (1 - top ** 2)
        d_words, d_starts = np.zeros_like(w["words"]), np.zeros_like(w["starts"])
        padded = np.pad(slots, ((0, 0), (0, len(WIDTHS) - 1)))
        for i, width in enumerate(WIDTHS):
            mine = d_top[:, i * FILTERS:(i + 1) * FILTERS]
            at = places[i][:, :, None] + np.arange(width)
            found[f"filter{width}"] = np.einsum(
                "nf,nfk->kf", mine, heights[0][0][at].reshape(len(answers), FILTERS, -1))
            back = (mine[:, :, None] * w[f"filter{width}"].T).reshape(-1, DEPTH)
            np.add.at(d_words, padded[0][at].ravel(), back)
            np.add.at(d_starts, padded[1][at].ravel(), back)
        return {"words": d_words, "starts": d_starts, **found, "shift": d_top.sum(axis=0),
                "out": error @ top, "bias": error.sum(keepdims=True)}


def word_counts(slots: np.ndarray, first: np.ndarray, answers: np.ndarray, fitted: np.ndarray, spoken: np.ndarray,
                languages: int) -> np.ndarray:
    """Texts to be ``fitted`` that hold each slot, then how often each language has it.

    Rows are clean and toxic texts with a word, both with a beginning, then one for each of the
    ``languages``; ``spoken`` holds the language of each text or -1.
    """
    text = np.repeat(np.arange(len(answers)), np.diff(first))
    fit, known = fitted[text], spoken[text] >= 0
    places = [(4 + spoken[text[known]]) * SLOTS + slots[0][known]]
    for kind, row in enumerate(slots):
        held = np.unique(text[fit] * SLOTS + row[fit])
        places.append((2 * kind + answers[held // SLOTS]) * SLOTS + held % SLOTS)
    return np.bincount(np.concatenate(places), minlength=(4 + languages) * SLOTS).reshape(-1, SLOTS)


def started(counts: np.ndarray, seed: int = 0) -> tuple[WordNetwork, dict[str, np.ndarray]]:
    """A network to be fitted, given all ``word_counts``, and the slots that are too rare to learn from."""
    # Where labels are few, a network learns toxic texts by their rare words: these stay at zero,
    # and the others start from how much likelier they are in toxic texts.
    network, rare = WordNetwork.fresh(seed), {}
    texts = counts[:2, 0]  # every text holds the empty word
    share = texts[1] / max(1, texts.sum())
    for name, seen in (("words", counts[:2]), ("starts", counts[2:4])):
        rare[name] = seen.sum(axis=0) < LEAST_TEXTS
        if 0 < share < 1:
            likelier = np.log((seen[1] / share + PRIOR_TEXTS) / (seen[0] / (1 - share) + PRIOR_TEXTS))
            network.weights[name][:, 0] = np.clip(2 * likelier, -2, 2)  # larger ones would leave nothing to learn
        network.weights[name][rare[name]] = 0
    if len(counts) > 4:
        spoken = (counts[4:].T + 1).astype(np.float32)
        spoken[0] = 1  # empty words tell nothing
        network.languages = np.log(spoken / spoken.sum(axis=0))
        network.languages[0] = 0
    return network, rare


def some_texts(slots: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the texts ``rows`` and where each of them begins."""
    sizes = np.diff(first)[rows]
    ends = np.cumsum(sizes)
    return slots[:, np.repeat(first[rows] - ends + sizes, sizes) + np.arange(ends[-1])], np.append(0, ends)


def fit(network: WordNetwork, rare: dict[str, np.ndarray], slots: np.ndarray, first: np.ndarray, answers: np.ndarray,
        steps: int = TRAINING_STEPS, seed: int = 0) -> None:
    """Fit the weights to texts with answers 0 or 1, as many toxic as clean ones in a batch.

    No text comes again before all others with its answer have come.
    """
    order = np.random.default_rng(seed)
    groups = [np.flatnonzero(answers == a) for a in (0, 1)]
    groups = [g for g in groups if len(g)]
    steps = min(steps, -(-PASSES * len(groups) * min(map(len, groups)) // BATCH))
    adam = Adam(network.weights, 0.01, steps)
    size = BATCH // len(groups)
    for rows in np.hstack([np.resize(order.permutation(g), (steps, size)) for g in groups]):
        found = network.gradients(*some_texts(slots, first, rows), answers[rows])
        for name, none in rare.items():
            found[name][none] = 0
        adam.step(found)


def calibrate(network: WordNetwork, odds: np.ndarray, answers: np.ndarray, guess: np.ndarray, counts: np.ndarray) -> None:
    """Set the threshold of each language from the log odds of texts that were not fitted; ``counts`` have the same."""
    shared = threshold(odds, answers, 0.0, counts)
    network.thresholds = np.array([threshold(odds[guess == i], answers[guess == i], shared, counts[guess == i])
                                   for i in range(network.languages.shape[1])])


def train(texts: list[str], answers: np.ndarray, languages: list[str | None], steps: int = TRAINING_STEPS,
          seed: int = 0) -> WordNetwork:
    """Fit the network and its thresholds to whole texts with answers 0 or 1 and their languages, if known."""
    if not len(texts):
        return WordNetwork.fresh(seed)
    slots, first = compact_slots(*utf8_column(pa.array(texts)))
    held = np.arange(len(texts)) % CALIBRATION_SHARE == 0
    fitted = ~held if len(texts) >= CALIBRATION_SHARE else np.ones(len(texts), bool)
    names = sorted({name for name in languages if name is not None})
    spoken = np.array([-1 if name is None else names.index(name) for name in languages])
    network, rare = started(word_counts(slots, first, answers, fitted, spoken, len(names)), seed)
    fit(network, rare, *some_texts(slots, first, np.flatnonzero(fitted)), answers[fitted], steps, seed)
    rows = np.flatnonzero(held)
    parts = [some_texts(slots, first, r) for r in np.array_split(rows, -(-len(rows) // BATCH))]
    calibrate(network, np.concatenate([network.odds(*part) for part in parts]), answers[rows],
              np.concatenate([network.language(*part) for part in parts]), np.ones(len(rows), np.int64))
    return network


def threshold(odds: np.ndarray, answers: np.ndarray, otherwise: float, counts: np.ndarray) -> float:
    """The log odds that divide the answers with the fewest errors, midway between two documents.

    ``counts`` documents have the same odds and answer.  ``otherwise`` where there are fewer
    than five of either answer.
    """
    values, at = np.unique(odds, return_inverse=True)
    clean, toxic = (np.bincount(at, counts * (answers == a), len(values)) for a in (0, 1))
    if min(clean.sum(), toxic.sum()) < 5 or len(values) < 2:
        return otherwise
    errors = np.cumsum(toxic)[:-1] + clean[::-1].cumsum()[::-1][1:]
    best = np.flatnonzero(errors == errors.min())
    cut = best[np.argmax(values[best + 1] - values[best])]
    return float(values[cut] + values[cut + 1]) / 2


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of each text, two bytes a number: words, then beginnings."""
    for batch in batches:
        data, offsets = utf8_column(batch["text"])
        for a, b in runs_of_texts(offsets, 1 << 20):
            slots, first = word_slots(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            slots = slots.astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(a, b - a), pa.array([slots[:, i:j].tobytes() for i, j in zip(first[:-1], first[1:])],
                                                           pa.binary())], ["doc_id", "slots"])


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all rows that ``_word_rows`` made, and where each text's begin."""
    texts = [np.frombuffer(row, np.uint16).reshape(2, -1) for row in column.to_pylist()]
    return np.hstack(texts), np.cumsum([0, *(text.shape[1] for text in texts)])


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 0) -> WordNetwork:
    """Fit the network to every text that ``labels`` (doc_id, toxic, lang) tell about.

    Words are counted over all of them.  Networks are then fitted side by side to blocks of about
    ``training_rows`` texts, from the same start, and their weights averaged.  One text in
    ``CALIBRATION_SHARE`` is kept from that, and all of these set the thresholds.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), "lang").distinct()
    names = sorted(row.lang for row in labels.where("lang is not null").select("lang").distinct().collect())
    texts = docs.where("text is not null").where(likely_among(labels, "doc_id")(F.col("doc_id"))).select("doc_id", "text")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0

    def examples(some: Column) -> DataFrame:
        return (texts.where(some).mapInArrow(_word_rows, "doc_id bigint, slots binary")
                .join(labels.where(some), "doc_id").withColumn("held", held))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, total = {name: i for i, name in enumerate(names)}, np.zeros((5 + len(names), SLOTS), np.int64)
        for batch in batches:
            if batch.num_rows:
                slots, first = _joined(batch["slots"])
                total[-1, 0] += first[-1]
                total[:-1] += word_counts(slots, first, batch["toxic"].to_numpy(), ~batch["held"].to_numpy(zero_copy_only=False),
                                          np.array([places.get(name, -1) for name in batch["lang"].to_pylist()]), len(names))
        kind, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(slot), pa.array(total[kind, slot])], ["kind", "slot", "n"])

    found = (examples(F.lit(True)).mapInArrow(count, "kind bigint, slot bigint, n bigint")
             .groupBy("kind", "slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((5 + len(names), SLOTS), np.int64)
    counts[found["kind"], found["slot"]] = found["n"]
    network, rare = started(counts[:-1], seed)
    blocks = max(-(-int(counts[:2, 0].sum()) // training_rows), -(-int(counts[-1, 0]) // TRAINING_WORDS))
    if not blocks:
        return network

    def fitted(block: pa.Table) -> dict[str, np.ndarray]:
        block = block.sort_by([("doc_id", "ascending"), ("toxic", "ascending"), ("slots", "ascending")])
        mine = WordNetwork({name: w.copy() for name, w in network.weights.items()})
        fit(mine, rare, *_joined(block["slots"]), block["toxic"].to_numpy(), seed=seed)
        return mine.weights

    dealt = examples(~held).select("doc_id", "toxic", "slots", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).alias("block"))
    network.weights = mean_weights(dealt, fitted, network.weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                slots = _joined(batch["slots"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.rint(network.odds(*slots) * ODDS_STEPS).astype(np.int64)), batch["toxic"],
                     pa.array(network.language(*slots))], ["odds", "toxic", "guess"])

    judged = (examples(held).mapInArrow(judge, "odds bigint, toxic int, guess bigint")
              .groupBy("odds", "toxic", "guess").count().toPandas())
    calibrate(network, judged["odds"].to_numpy() / ODDS_STEPS, *(judged[name].to_numpy() for name in ("toxic", "guess", "count")))
    return network


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Score every whole text between 0 and 1; higher means toxic is likelier.

    ``labels`` holds doc_id, toxic (1 or 0) and, if known, lang of the documents to
    learn from; all of them are used, about ``training_rows`` together (see :func:`learn`).
    Languages only set the thresholds and are guessed from the words when scoring.  Returns
    doc_id, score and predicted (1 from ``TOXIC`` on) for each row.  Null counts as empty text.
    """
    known = F.col("lang") if "lang" in labels.columns else F.lit(None).cast("string")
    network = learn(docs, labels.select("doc_id", "toxic", known.alias("lang")), training_rows)
    return docs.select("doc_id", "text").mapInArrow(scorer(network), "doc_id bigint, score double").withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))
