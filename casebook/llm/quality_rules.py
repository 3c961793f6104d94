"""Quality rules: counted text measures plus a calibrated n-gram logistic regression.

The fixed rules reject texts that are too short or mostly repeat themselves. All others are
judged by a logistic regression over hashed word and character n-grams, trained on labelled rows.
Its log-odds are calibrated on rows held back from the training, so the threshold is a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.features import feature_shares, mean_weights, repeated_windows
from casebook.llm.hashing import TextSlice, slices, totals
from casebook.llm.samples import labelled_texts

BITS = 18
MAX_TRAINING_ROWS = 4000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.5
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class RuleModel:
    """Feature weights and bias of the regression, then slope and shift of its calibration."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def logits(self, s: TextSlice) -> np.ndarray:
        return mean_weights(s, self.weights, BITS) + self.bias

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -30, 30)))


def measures(s: TextSlice) -> dict[str, np.ndarray]:
    """The counted measures of each text in a slice."""
    words = s.words()
    heads = np.concatenate([[0], np.cumsum((s.data & 0xC0) != 0x80)])
    symbol = np.isin(s.data, np.frombuffer(SYMBOLS, np.uint8))
    symbols = np.concatenate([[0], np.cumsum(symbol)])
    return {
        "n_words": np.diff(s.word_offsets),
        "word_chars": totals(heads[s.ends] - heads[s.starts], s.word_offsets),
        "n_symbols": symbols[s.offsets[1:]] - symbols[s.offsets[:-1]],
        "n_dup_lines": _repeated_lines(s),
        "n_repeat_words": totals(repeated_windows(s, words), s.word_offsets),
    }


def _repeated_lines(s: TextSlice) -> np.ndarray:
    """Lines holding a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(s.data == 10)
    starts = np.union1d(breaks + 1, s.offsets[:-1][np.diff(s.offsets) > 0])
    starts = starts[starts < len(s.data)]
    text = np.searchsorted(s.offsets, starts, "right") - 1
    next_break = np.append(breaks, len(s.data))[np.searchsorted(breaks, starts)]
    ends = np.minimum(next_break, s.offsets[text + 1])
    worded = np.searchsorted(s.starts, ends) > np.searchsorted(s.starts, starts)
    starts, ends, text = starts[worded], ends[worded], text[worded]
    offsets = np.searchsorted(text, np.arange(s.count + 1))
    tagged = s.tagged(s.hash_ranges(starts, ends), offsets)
    _, first = np.unique(tagged, return_index=True)
    later = np.ones(len(tagged), bool)
    later[first] = False
    return totals(later, offsets)


def _descend(rows: list, labels: np.ndarray, epochs: int, rate: float, seed: int) -> tuple[np.ndarray, float]:
    weights, bias, rng = np.zeros(1 << BITS, np.float32), 0.0, np.random.default_rng(seed)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            ids, shares = rows[i]
            own = weights[ids]
            error = 1 / (1 + np.exp(-np.clip(own @ shares + bias, -30, 30))) - labels[i]
            if len(ids):
                weights[ids] = own - shares * (step * error / (shares @ shares))
            bias -= 0.1 * step * error
    return weights, float(bias)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling: slope and shift that make held-back log-odds probabilities (Newton steps).

    Targets are pulled in from 0 and 1 by one pseudo-row, so separable rows keep a finite slope.
    """
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x, theta = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta -= np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (theta - [1, 0])), -1, 1)
    return (float(theta[0]), float(theta[1])) if theta[0] > 0 else (1.0, 0.0)


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 15, rate: float = 2.0, seed: int = 11) -> RuleModel:
    """Fit on four fifths of the rows and calibrate on the rest; with one label only, score its rate."""
    labels = np.asarray(labels, np.float64)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return RuleModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    rows = feature_shares(texts, BITS)
    order = np.random.default_rng(seed).permutation(len(rows))
    held, used = order[::5], np.setdiff1d(order, order[::5])
    if len(set(labels[used].tolist())) < 2 or len(set(labels[held].tolist())) < 2:
        return RuleModel(*_descend(rows, labels, epochs, rate, seed))
    weights, bias = _descend([rows[i] for i in used], labels[used], epochs, rate, seed)
    logits = np.array([weights[rows[i][0]] @ rows[i][1] + bias for i in held], np.float64)
    return RuleModel(weights, bias, *_calibrate(logits, labels[held]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> RuleModel:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of the id."""
    sample = labelled_texts(docs, labels.select(F.col(id_col), F.col(label).alias("label")), max_rows, id_col, text_col)
    return train(sample.column("text"), sample.column("label").to_numpy())


def apply_rules(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text",
                keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per input row: the id, the measures, ``base_failed``, ``score`` and ``kept``.

    A null text counts as empty: it has no words, so the base rules reject it. Repeated ids give
    repeated rows, and columns other than the two named ones are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            for s in slices(batch.column(1)):
                found = measures(s)
                score = fitted.probability(fitted.logits(s))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(s.first, s.count), *(pa.array(found[k].astype(np.int64)) for k in MEASURES),
                     pa.array(score)], ["id", *MEASURES, "score"])

    counted = docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, {', '.join(f'{k} long' for k in MEASURES)}, score double").withColumnRenamed("id", id_col)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= keep_from))
