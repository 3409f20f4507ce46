"""Toxicity by a chain of linear classifiers.

The label table marks several categories.  Each has a logistic model over the
presence of words, word beginnings and marks; from the second category on, the
models also see the probabilities of the categories before.  In training those
come from models that haven't seen the row (out of fold), so a later model
learns how far to trust them.

Training takes a bounded sample of labelled documents; scoring covers all.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volpanel.llm.tables import keep_table, read_documents, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labelled documents used for training at most: those with the smallest hashes of their ids.
TRAINING_DOCUMENTS = 8_000
#: Features chosen for each category, and the least chi-square value of a choice.
FEATURES = 150
MIN_CHI_SQUARE = 12
FOLDS = 5
#: Categories in the chain's order, as SQL over the label table.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
#: Lengths of the word beginnings that stand for all forms of a word.
STEMS = (4, 5)


def features(text: str) -> set[str]:
    """The distinct words, marks and word beginnings (with a hyphen) of a text."""
    words = set(TOKEN.findall(text.lower()))
    return words.union(*[{w[:n] + "-" for w in words if len(w) > n} for n in STEMS])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Weights and intercept (last) of an L2-penalised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float32)
    weights = np.zeros(x.shape[1])
    if not len(x):
        weights[-1] = -30  # nothing is known of the category, so no document is put in it
        return weights
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - y) / len(x) + ridge * weights
        bend = x.T @ (x * (chance * (1 - chance)).astype(np.float32)[:, None]) / len(x)
        step = np.linalg.solve(bend + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


@dataclass
class Chain:
    """Categories in order, the vocabulary (feature to column) and each category's weights."""
    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def table(self, texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        for row, text in enumerate(texts):
            x[row, [self.vocabulary[f] for f in features(text) & self.vocabulary.keys()]] = 1
        return x

    def fit(self, x: np.ndarray, labels: np.ndarray) -> None:
        """``x`` marks the vocabulary's features by row; ``labels`` has a column of 0 and 1 for each category."""
        fold = np.arange(len(x)) % FOLDS
        for column in range(len(self.categories)):
            y = labels[:, column]
            self.weights.append(fit_logistic(x, y))
            if column + 1 < len(self.categories):
                unseen = np.zeros(len(y), np.float32)
                for k in range(FOLDS):
                    unseen[fold == k] = probability(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
                x = np.column_stack([x, unseen])

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities, a column for each category."""
        x = self.table(texts)
        for weights in self.weights:
            x = np.column_stack([x, probability(x, weights)])
        return x[:, len(self.vocabulary):]


def _vocabulary(sample: DataFrame, categories: list[str], rows: int) -> list[str]:
    """For each category, the features whose presence tells most about it (by chi-square)."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(features(t)) for t in batch["text"].to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for own in found for f in own], pa.string()),
                 *[batch[c].take(pa.array(row)) for c in categories]], ["feature", *categories])

    seen = sample.select("text", *categories).mapInArrow(
        listed, "feature string, " + ", ".join(f"`{c}` int" for c in categories))
    counts = seen.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n >= 5")
    totals = sample.agg(*[F.sum(c) for c in categories]).first()
    chosen: set[str] = set()
    for c, total in zip(categories, totals):
        if total and total < rows:
            expected = F.col("n") * total / rows
            spread = expected * (1 - total / rows) * (1 - F.col("n") / (rows + 1))
            best = counts.select("feature", (F.pow(F.col(c) - expected, 2) / spread).alias("value")).where(
                F.col("value") >= MIN_CHI_SQUARE).orderBy(F.desc("value"), "feature").limit(FEATURES)
            chosen.update(r["feature"] for r in best.collect())
    return sorted(chosen)


def train_chain(documents: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None,
                key: str = "doc_id", text: str = "text", at_most: int = TRAINING_DOCUMENTS) -> Chain:
    """A chain for the categories, from labelled documents; labels with a null category are left out.

    Without labels, or for a category that all or no rows have, the model is a constant.
    """
    categories = categories or CATEGORIES
    names = list(categories)
    marked = labels.select(key, *[F.expr(rule).cast("int").alias(c) for c, rule in categories.items()]).dropna()
    # At most `at_most` rows, so small enough to send to every task.
    picked = marked.orderBy(F.xxhash64(key), key).limit(at_most)
    sample = keep_table(documents.select(key, text_of(text).alias("text")).join(F.broadcast(picked), key), "labelled")
    rows = sample.count()
    chain = Chain(names, {f: k for k, f in enumerate(_vocabulary(sample, names, rows))}, [])
    known = set(chain.vocabulary)

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(chain.vocabulary[f] for f in features(t) & known) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), *[batch[c] for c in names]], ["found", *names])

    rows_found = sample.orderBy(F.xxhash64(key, "text")).select("text", *names).mapInArrow(
        shortened, "found array<int>, " + ", ".join(f"`{c}` int" for c in names)).toArrow()
    x = np.zeros((rows_found.num_rows, len(chain.vocabulary)), np.float32)
    for row, found in enumerate(rows_found["found"].to_pylist()):
        x[row, found] = 1
    chain.fit(x, np.column_stack([rows_found[c].to_numpy() for c in names]).astype(np.float32))
    return chain


def scores(documents: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, one probability for each category) of every row; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                found = shared.value.predict(part["_text"].to_pylist()).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part[key], *[pa.array(c) for c in found.T]], [key, *shared.value.categories])

    rows = documents.select(key, text_of(text).alias("_text"))
    return rows.mapInArrow(scored, f"`{key}` {rows.schema[key].dataType.simpleString()}, "
                           + ", ".join(f"`{c}` double" for c in chain.categories))


def without_toxic(documents: DataFrame, chain: Chain, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose probability of the chain's last category stays under ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                found = shared.value.predict([t or "" for t in part[text].to_pylist()])
                yield part.filter(pa.array(found[:, -1] < threshold))

    return documents.mapInArrow(filtered, documents.schema)


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Every document's probability of each category, and whether it is toxic."""
    documents = read_documents(spark, folder)
    chain = train_chain(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scores(documents, chain).withColumn("is_toxic", F.col("toxic") >= threshold)
