"""Language identification with a string kernel.

Two texts are alike by the character n-grams, of all lengths up to ``MAX_SIZE``, that are present
in both (a blended-spectrum presence kernel, normalised by the texts' own counts). A bounded set of
landmark texts stands for the corpus (Nyström approximation), and one-versus-rest kernel ridge
regression over the landmarks gives a value per language. Tasks score their texts in blocks: a
presence matrix times the landmarks' presence matrix, times the regression's coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.hashing import TextSlice, slices
from casebook.llm.samples import labelled_texts

#: N-grams are hashed into this many presence columns.
COLUMNS = 1 << 13
MAX_SIZE = 3
#: Texts in one presence matrix, however short they are.
MATRIX_TEXTS = 256
#: Training rows in all, which is also the most languages that can be told apart, and of one language.
MAX_TRAINING_ROWS = 3000
MAX_LANGUAGE_ROWS = 1000
LANDMARKS = 128
RIDGE = 1e-2
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray      # presence columns x landmarks, each scaled to length 1
    coefficients: np.ndarray   # landmarks x languages

    def values(self, s: TextSlice) -> np.ndarray:
        return kernel(presence(s), self.landmarks) @ self.coefficients


def presence(s: TextSlice) -> np.ndarray:
    """One row per text: which hashed n-grams of 1 to ``MAX_SIZE`` characters it holds."""
    found = np.zeros((s.count, COLUMNS), np.float32)
    flat = found.reshape(-1)
    for size in range(1, MAX_SIZE + 1):
        grams, offsets = s.character_windows(size)
        columns = (grams % np.uint64(COLUMNS)).astype(np.int64)
        columns += np.repeat(np.arange(s.count) * COLUMNS, np.diff(offsets))
        flat[columns] = 1
    return found


def kernel(found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    return (found @ landmarks) / np.sqrt(np.maximum(found.sum(1), 1))[:, None]


def _rows(texts: pa.Array) -> np.ndarray:
    return np.concatenate([presence(s) for s in slices(texts, lower=True, max_texts=MATRIX_TEXTS)] or [np.zeros((0, COLUMNS), np.float32)])


def train(texts: pa.Array, languages: list[str], seed: int = 5) -> LanguageModel:
    """Choose landmarks evenly over the languages and solve the ridge regression on them."""
    names = sorted(set(languages))
    rows, owner = _rows(texts), np.array([names.index(x) for x in languages], np.int64)
    rng = np.random.default_rng(seed)
    share = max(1, LANDMARKS // max(len(names), 1))
    chosen = np.concatenate([rng.permutation(np.flatnonzero(owner == k))[:share] for k in range(len(names))] or [[]])
    marks = rows[chosen.astype(np.int64)]
    marks = (marks / np.sqrt(np.maximum(marks.sum(1), 1))[:, None]).T.copy()
    to_marks = kernel(rows, marks).astype(np.float64)
    targets = np.where(owner[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Each language weighs the same, however many training rows it has.
    weight = 1 / np.bincount(owner, minlength=max(len(names), 1))[owner] if len(names) else np.zeros(0)
    left = (to_marks * weight[:, None]).T @ to_marks + RIDGE * (marks.T @ marks) * (len(names) / max(len(chosen), 1))
    coefficients = np.linalg.lstsq(left, (to_marks * weight[:, None]).T @ targets, rcond=None)[0]
    return LanguageModel(names, marks, coefficients.astype(np.float32))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        max_rows: int = MAX_TRAINING_ROWS, max_language_rows: int = MAX_LANGUAGE_ROWS) -> LanguageModel:
    """Train on at most ``max_rows`` rows whose language is known, and ``max_language_rows`` of each.

    The languages give rows in turn, in the order of a hash of the id, so a rare one is learned too.
    """
    known = docs.select(F.col(id_col), F.col(lang_col).alias("label"))
    sample = labelled_texts(docs, known, max_rows, id_col, text_col, max_language_rows)
    return train(sample.column("text"), sample.column("label").to_pylist())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for every row.

    A null text, one without a letter, and any text when the model knows no language are
    ``und`` with score 0. Of equal values the alphabetically first language wins. Repeated ids
    give repeated rows, and columns other than the two named ones are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        names = np.array([*fitted.languages, UNKNOWN], object)
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(False)
            for s in slices(batch.column(1), lower=True, max_texts=MATRIX_TEXTS):
                own = lettered[s.first:s.first + s.count] & (len(names) > 1)
                values = fitted.values(s) if len(names) > 1 else np.zeros((s.count, 1))
                best = np.where(own, values.argmax(1), len(names) - 1)
                score = np.where(own, np.clip((values.max(1) + 1) / 2, 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(s.first, s.count), pa.array(names[best], pa.string()),
                                                  pa.array(score.astype(np.float64))], ["id", "lang_pred", "score"])

    return (docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
