"""Shared classifier utilities for preparing labelled data and calibrating scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import BloomFilter
from tillroll.llm.steps import stored_result
from tillroll.llm.words import text_or_empty
from tillroll.operators.joins import salted_join

MAX_TRAINING_ROWS = 20_000


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text``, ``label`` and ``lot`` (a sampling key hashed from the text) for each labelled document.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, ids with conflicting labels, and ids that
    are null or missing from ``docs`` are ignored. If an id has several texts, the lexicographically smallest is
    used. The result is deterministic.
    """
    # Use a Bloom filter to drop almost all unlabelled texts before the shuffle.
    id_filter = BloomFilter(
        labels.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType))
    )
    texts = (
        docs.filter(id_filter.might_hold("doc_id"))
        .groupBy("doc_id")
        .agg(F.min(text_or_empty()).alias("text"))
    )
    return _with_sampling_key(texts.join(_get_consistent_labels(labels), "doc_id"))


@stored_result
def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` of the rows that ``get_labelled_texts`` would return."""
    matched_labels = salted_join(
        _get_consistent_labels(labels),
        docs.select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return _with_sampling_key(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", "label")
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"),
            (F.min("label") == F.max("label")).alias("agreed"),
        )
        .filter("agreed")
    )


def _with_sampling_key(labelled_texts: DataFrame) -> DataFrame:
    return labelled_texts.select(
        "text", "label", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("lot")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def calibrate(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Fit logistic regression weights so that ``sigmoid(inputs @ weights)`` gives calibrated probabilities.

    Labels are smoothed following Platt (1999), so the weights stay finite when the classes are separable.
    ``counts`` is the number of examples each row represents and defaults to one per row.
    """
    counts = np.ones(len(labels)) if counts is None else counts
    n_positives = counts @ labels
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (counts.sum() - n_positives + 2),
    )

    def log_loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return np.sum(counts * (np.logaddexp(0.0, logits) - targets * logits))

    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs) * counts) @ inputs + 1e-9 * np.eye(
            len(weights)
        )
        newton_step = np.linalg.solve(hessian, inputs.T @ (counts * (probs - targets)))
        weights = min(
            (weights - newton_step * step_size for step_size in (0, 1, 0.3, 0.1, 0.01)),
            key=log_loss,
        )
    return weights
