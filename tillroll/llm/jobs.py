"""Jobs that run the operators with production settings on a folder of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
``toxic`` for a subset of documents. ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every job
reads its entire input table and returns one row per document or conversation.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import BpeVocabulary, encode_documents
from tillroll.llm.exact_dedup import find_exact_duplicate_groups
from tillroll.llm.fertility import check_fertility
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.line_dedup import drop_similar_lines
from tillroll.llm.mixing import MixConfig, compute_mix_rates, get_source_names
from tillroll.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from tillroll.llm.quality import fit_quality, score_quality
from tillroll.llm.reply_trees import to_reply_chains, format_reply_trees
from tillroll.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillroll.llm.vocabularies import resolve_vocabulary_path
from tillroll.llm.words import chunked_udf, struct_array

FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
ENCODING_VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fertility_verdicts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts, fertility metrics over two public vocabularies, and filter result."""
    vocabulary_files = [
        resolve_vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    results = check_fertility(read_table(spark, folder, "documents"), vocabulary_files)
    return results.withColumn("out_of_band", F.array_join("out_of_band", ","))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicate_groups(read_table(spark, folder, "documents"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = drop_similar_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "text",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped_lines"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count under ``build_training_mix``, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    rates = compute_mix_rates(docs, build_training_mix(docs))
    return rates.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group at a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(jaccard=0.85)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic. One of five label folds is held out for evaluation."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    return _build_predictions(scores, _is_toxicity_holdout(), threshold=0.5)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the chat template to ``conversations``, with loss spans marking the assistant's messages."""
    formatted = format_reply_trees(
        to_reply_chains(read_table(spark, folder, "conversations"))
    )
    return formatted.select(
        F.col("tree_id").alias("conv_id"), "formatted", "loss_spans"
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    vocabulary = training_vocabulary(tokenizer_dir)
    # Compute all digests in one UDF, because Spark would re-encode the text for each UDF that reads the ids.
    digest_udf = chunked_udf(
        partial(_hash_token_ids, vocabulary),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    encoded = encode_documents(read_table(spark, folder, "documents"), vocabulary)
    return encoded.select("doc_id", digest_udf("token_ids").alias("digests")).select(
        "doc_id", "digests.*"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and match score.

    The score is 1 for a phrase match, otherwise the highest notice containment, or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.greatest(
            (F.size("phrases") > 0).cast("double"), F.array_max("notices.containment")
        ).alias("score"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality. One of four label folds is held out for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_holdout = _assign_fold(4) == 2
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_holdout)
        .select("doc_id", F.col("quality").alias("label"))
    )
    return _build_predictions(
        score_quality(docs, fit_quality(docs, labels)), is_holdout, threshold=0.7
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the ``toxic`` labels, excluding the holdout set."""
    return fit_toxicity(
        docs,
        labels.filter(~_is_toxicity_holdout()).select(
            "doc_id", F.col("toxic").alias("label")
        ),
    )


def build_training_mix(docs: DataFrame) -> MixConfig:
    """Configure a mix of 1.5 times the corpus size with at most two copies per document.

    ``SOURCE_WEIGHTS`` are assigned to the sources round-robin.
    """
    return MixConfig(
        dict(zip(get_source_names(docs), cycle(SOURCE_WEIGHTS))),
        volume=1.5,
        max_copies=2,
    )


def training_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    return BpeVocabulary(resolve_vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(5) == 0


def _build_predictions(
    scores: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    """Convert scores to binary predictions. Documents with a null id are never trained on, so they count as held out."""
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        F.coalesce(is_holdout, F.lit(True)).alias("held_out"),
        "score",
        predicted,
    )


def _hash_token_ids(
    vocabulary: BpeVocabulary, token_ids: pa.ListArray
) -> pa.StructArray:
    return struct_array(
        n_tokens=token_ids.value_lengths().cast(pa.int64()),
        ids_sha256=[
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in token_ids
        ],
        decoded_sha256=[
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in vocabulary.decode(token_ids)
        ],
    )
