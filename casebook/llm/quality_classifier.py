"""A supervised subword-embedding classifier of text quality.

Every hashed word, word pair and character n-gram has a learned vector; a text is the average of
its vectors, and a softmax layer over that average gives the class probabilities. Numpy trains
both by stochastic gradient descent, one text a step, on a bounded sample of labelled rows.

Averaging and the output layer are linear, so a fitted model is kept as one number per feature:
what it adds to the log-odds of label 1. Scoring a text is then a mean of such numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.features import feature_shares, mean_weights
from casebook.llm.hashing import slices
from casebook.llm.samples import fit_in_task, labelled_sample

BITS = 18
#: Labelled rows the model is fitted on at most; a seeded hash of the id chooses them.
MAX_TRAINING_ROWS = 4000
KEEP_FROM = 0.7


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a null or empty text gets the bias alone."""
        logits = [mean_weights(s, self.weights, BITS) + self.bias for s in slices(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(logits or [np.zeros(0)]), -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, dims: int = 8, epochs: int = 12, rate: float = 0.5,
          seed: int = 7) -> QualityModel:
    """Fit vectors and output layer; without rows of both labels the model scores the label's rate."""
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2:
        rate_of_one = (labels.sum() + 0.5) / (len(labels) + 1)
        return QualityModel(np.zeros(1 << BITS, np.float32), float(np.log(rate_of_one / (1 - rate_of_one))))
    rows = feature_shares(texts, BITS)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, dims)).astype(np.float32)
    output, bias = rng.normal(0, 0.5, (dims, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            ids, shares = rows[i]
            own = vectors[ids]
            mean = shares @ own
            logits = mean @ output + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[i]] -= 1
            # Shares are tiny in long texts; scaled by their square sum, texts of all lengths learn alike.
            if len(ids):
                vectors[ids] = own - np.outer(shares * (step / (shares @ shares)), output @ p)
            output -= step * 0.1 * np.outer(mean, p)
            bias -= step * 0.1 * p
    difference = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents.

    Rows with a null id or label are left out; of an id labelled twice, the larger label counts.
    """
    sample = labelled_sample(docs, labels.select(F.col(id_col), F.col(label).alias("label")), max_rows, id_col, text_col)
    return fit_in_task(sample, lambda rows: train(rows.column("text"), rows.column("label").to_numpy()))


def scorer(spark: SparkSession, model: QualityModel) -> Callable[[Column], Column]:
    """A column function that gives each text's probability of label 1, in Arrow batches."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(QualityModel(*shared.value).scores(texts))

    return probability


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: label 1 likelier) for every row.

    Repeated ids give repeated rows. Columns other than the two named ones are not read.
    """
    return docs.select(id_col, scorer(docs.sparkSession, model)(F.col(text_col)).alias("score"))
