"""A quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector, derived from its hash. A word's vector is the sum of the index
vectors of its context words across the corpus, so words in similar contexts get similar vectors. Words are
hashed into a fixed-size table, which bounds the model size regardless of the vocabulary. A document's features
are the mean and standard deviation of its word vectors and the cosine similarity of adjacent words. A two-layer
network maps these to a logit, which is converted to a probability with a temperature fitted on held-out rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import MAX_TRAINING_ROWS, calibrate, sigmoid, training_sample
from tillroll.llm.network import Network, train_network
from tillroll.llm.words import chunked_udf, iter_chunks, split_words
from tillroll.workspace import short_lived

_CALIBRATION_SHARE = 5
_TEMPERATURE_BOUNDS = (0.2, 20.0)
_WORD_BATCH_SIZE = 4096


class QualityModel(NamedTuple):
    vectors: np.ndarray
    network: Network
    temperature: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.network.logits(pool_word_vectors(texts, self.vectors))
                / self.temperature
            )
        )


@short_lived()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray | None = None,
    hidden_units: int = 32,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train on at most ``max_training_rows`` documents with a ``label`` (1: good), selected by ``training_sample``.

    ``vectors`` defaults to ``train_word_vectors`` on all of ``docs``. A fifth of the sample is held out to fit the
    temperature, which stays 1 if the holdout is missing a class. With no labels, every text scores 0.5.
    """
    vectors = train_word_vectors(docs) if vectors is None else vectors
    pool_udf = chunked_udf(
        lambda texts: pa.array(
            list(pool_word_vectors(texts, vectors)), pa.list_(pa.float64())
        ),
        "array<double>",
    )
    sample_df = training_sample(docs, labels, max_training_rows).select(
        "lot", "label", pool_udf("text").alias("pooled")
    )
    table = sample_df.toArrow().sort_by([("lot", "ascending"), ("label", "ascending")])
    features = (
        table["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 2 * vectors.shape[1] + 1)
    )
    targets = table["label"].to_numpy()
    is_holdout = table["lot"].to_numpy() % _CALIBRATION_SHARE == 0

    network = train_network(features[~is_holdout], targets[~is_holdout], hidden_units)
    if len(set(targets[is_holdout])) < 2:
        return QualityModel(vectors, network, 1.0)
    [inverse_temperature] = calibrate(
        network.logits(features[is_holdout])[:, None], targets[is_holdout]
    )
    return QualityModel(
        vectors,
        network,
        float(np.clip(1 / max(inverse_temperature, 1e-9), *_TEMPERATURE_BOUNDS)),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is good quality, for each input row.

    The score depends only on the text. Null and empty texts are scored as all-zero feature vectors. Duplicate
    rows and null ids are scored normally, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", chunked_udf(model.scores, "double")("text").alias("score")
    )


def train_word_vectors(
    docs: DataFrame, rows: int = 1 << 15, dimensions: int = 48, window: int = 2
) -> np.ndarray:
    """Build a table of unit-length word vectors from all texts, indexed by ``hash % rows``; unused rows are zero.

    The context is up to ``window`` words on either side. Each task computes partial sums, which Spark aggregates.
    """
    partial_sums_df = docs.select("text").mapInArrow(
        partial(_sum_contexts, rows=rows, dimensions=dimensions, window=window),
        "row long, sums array<int>",
    )
    sums = F.array(
        *(F.sum(F.col("sums")[dimension]) for dimension in range(dimensions))
    )
    table = partial_sums_df.groupBy("row").agg(sums.alias("sums")).toArrow()
    vectors = np.zeros((rows, dimensions))
    vectors[table["row"].to_numpy()] = (
        table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's word vector mean and standard deviation, and the mean cosine similarity of adjacent words."""
    words = split_words(texts)
    row_indices = (words.distinct_hashes() % len(vectors)).astype(np.int64)[words.codes]
    sums, sum_squares = np.zeros((2, len(texts), vectors.shape[1]))
    similarity_sums = np.zeros((len(texts), 1))
    for text_index, (start, end) in enumerate(zip(words.starts, words.starts[1:])):
        for batch_start in range(start, end, _WORD_BATCH_SIZE):
            batch_with_overlap = vectors.take(
                row_indices[batch_start : min(batch_start + _WORD_BATCH_SIZE + 1, end)],
                axis=0,
            )
            batch = batch_with_overlap[:_WORD_BATCH_SIZE]
            sums[text_index] += np.einsum("wd->d", batch)
            sum_squares[text_index] += np.einsum("wd,wd->d", batch, batch)
            similarity_sums[text_index] += np.einsum(
                "wd,wd->", batch_with_overlap[:-1], batch_with_overlap[1:]
            )
    counts = np.maximum(words.counts(), 1)[:, None]
    std = np.sqrt(np.maximum(sum_squares / counts - (sums / counts) ** 2, 0))
    return np.hstack([sums / counts, std, similarity_sums / np.maximum(counts - 1, 1)])


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], rows: int, dimensions: int, window: int
) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of each word's context. An index vector has one +1 and one -1 at hash-derived positions."""
    sums = np.zeros(rows * dimensions, np.int32)
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            words = split_words(texts)
            hashes, text_indices = words.distinct_hashes(), words.owners()
            row_offsets = (hashes % rows * dimensions).astype(np.int64)[words.codes]
            positive_dims, negative_dims = (
                ((hashes >> shift) % dimensions).astype(np.int64)[words.codes]
                for shift in (24, 44)
            )
            for distance in range(1, window + 1):
                left = slice(-distance)
                right = slice(distance, None)
                same_text_mask = (text_indices[left] == text_indices[right]).astype(
                    np.int32
                )
                for target, context in ((left, right), (right, left)):
                    np.add.at(
                        sums,
                        row_offsets[target] + positive_dims[context],
                        same_text_mask,
                    )
                    np.add.at(
                        sums,
                        row_offsets[target] + negative_dims[context],
                        -same_text_mask,
                    )
    table = sums.reshape(rows, dimensions)
    nonzero_rows = np.flatnonzero(table.any(axis=1))
    context_sums = pa.ListArray.from_arrays(
        np.arange(len(nonzero_rows) + 1) * dimensions, table[nonzero_rows].ravel()
    )
    yield pa.record_batch({"row": nonzero_rows, "sums": context_sums})
