"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic text consists mostly of non-toxic words, so the toxic class is modelled as a mixture that draws a small
share of its words from the toxic model and the rest from the non-toxic model. This keeps noise in the two
models' estimates for common words from outweighing the few informative words. A text's raw score
(``evidence``) is its log-likelihood ratio between the two classes, normalized by length. Each distinct word
counts once, so repetition neither raises nor dilutes the score.

The model is a materialized table of n-gram counts from all labelled texts. Each distinct word is scored once:
words are grouped into blocks, whose n-grams are looked up in the model's shards, and the log ratios are summed
per word. Scores for the most frequent words are sent to every task; the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.kneser_ney import (
    MAX_ORDER,
    ClassModels,
    NgramLevel,
    ngram_suffix,
    build_lower_order_levels,
    iter_ngram_chunks,
    normalize_words,
    ngram_shard,
    word_ngrams,
)
from tillroll.llm.labelled import calibrate, get_labelled_texts
from tillroll.llm.steps import pack_rows_with_key, stored_result
from tillroll.llm.words import (
    LARGE_CHUNK_BYTES,
    Words,
    chunked_udf,
    iter_chunks,
    offsets,
    release_buffers,
    segment_sums,
    split_words,
    struct_array,
)
from tillroll.operators.joins import salted_join
from tillroll.session import get_shuffle_parallelism
from tillroll.workspace import materialize, short_lived

FOLDS = 4
# Sentinel fold for texts scored by the full model. Other texts are scored without the counts from their own fold.
NO_FOLD = FOLDS
# Pseudocount of neutral words added to every text's length, so one unusual word does not flag a very short text.
PRIOR_WORDS = 20
# Maximum number of word scores sent to every task. Affects only how scores are looked up, not their values.
FREQUENT_WORDS = 500_000
# A block's n-gram scores reach Python in one batch, with up to one 32-byte row per byte of the block.
_BLOCK_BYTES = 2 << 20
_NGRAMS_PER_BUNDLE = 250_000
# Bin width for calibration. Texts in the same bin are aggregated and represented by their mean evidence.
_EVIDENCE_STEP = 2**-13


@dataclass
class ToxicityModel:
    """A materialized ``table`` of n-gram counts by fold and class, and each fold's lower-order levels (``lowest``)."""

    table: DataFrame
    lowest: list[list[NgramLevel]]
    order: int
    toxic_share: float
    slope: float = 1.0
    intercept: float = 0.0

    @property
    def ngrams(self) -> np.ndarray:
        """All n-grams, sorted. Unlike scoring, this collects the table to the driver; use it to inspect small models."""
        return self._fetched[0]

    @property
    def counts(self) -> np.ndarray:
        """Per-class counts, aligned with ``ngrams``."""
        return _sum_excluding_fold(self._fetched[1], NO_FOLD)

    @cached_property
    def _fetched(self) -> tuple[np.ndarray, np.ndarray]:
        return _get_sorted_counts(self.table.toArrow())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = MAX_ORDER,
    toxic_share: float = 0.003,
) -> ToxicityModel:
    """Train on all documents with a ``label`` (1: toxic), as joined by ``get_labelled_texts``.

    Spark counts n-grams of up to ``order`` bytes, and the model keeps them all with no frequency cutoff. Scores
    are calibrated by cross-validation. If either class is missing, every text gets the same score: the smoothed
    share of toxic labels. With no labels that score is below 0.5, so nothing is dropped by default.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 2 to {MAX_ORDER}")
    examples = get_labelled_texts(docs, labels).select(
        "text", "label", (F.col("lot") % FOLDS).alias("fold")
    )
    counts_df = _build_ngram_count_table(examples, order)
    model = ToxicityModel(
        counts_df, _build_lower_levels_by_fold(counts_df, order), order, toxic_share
    )
    evidence, targets, counts = _cross_validate(examples, model)
    if len(set(targets)) == 2:
        slope, intercept = calibrate(
            np.column_stack([evidence, np.ones_like(evidence)]), targets, counts
        )
    else:
        slope = 0.0
        intercept = np.log((counts @ targets + 0.5) / (counts @ (1 - targets) + 1))
    return replace(model, slope=float(slope), intercept=float(intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each input row.

    The score depends only on the text. Null and empty texts are scored as having zero evidence. Duplicate
    rows and null ids are scored normally, other columns are ignored, and empty input returns no rows.
    """
    return salted_join(
        docs.select("doc_id", _text_key().alias("key")),
        _score_documents(docs, model),
        "key",
    ).drop("key")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
    toxic_keys_df = materialize(
        _score_documents(docs, model).filter(F.col("score") >= threshold).select("key")
    )
    return salted_join(
        pack_rows_with_key(docs, _text_key()), toxic_keys_df, "key", "left_anti"
    ).select("row.*")


def _text_key() -> Column:
    return F.xxhash64("text")


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    evidence_df = _compute_evidence(docs.select("text"), model)
    return evidence_df.select(
        "key",
        (1 / (1 + F.exp(-model.slope * F.col("evidence") - model.intercept))).alias(
            "score"
        ),
    )


@stored_result
def _materialize_rows(rows: DataFrame) -> DataFrame:
    return rows


@short_lived()
def _cross_validate(examples: DataFrame, model: ToxicityModel) -> list[np.ndarray]:
    """Bin examples by out-of-fold evidence and label, and return each bin's mean evidence, label and count."""
    examples = _materialize_rows(examples)
    bins = (
        salted_join(
            examples.select(_text_key().alias("key"), "label"),
            _compute_evidence(examples, model),
            "key",
        )
        .groupBy(F.floor(F.col("evidence") / _EVIDENCE_STEP).alias("step"), "label")
        .agg(F.avg("evidence").alias("evidence"), F.count("*").alias("count"))
        .toArrow()
        .sort_by([("step", "ascending"), ("label", "ascending")])
    )
    return [bins[name].to_numpy() for name in ("evidence", "label", "count")]


@stored_result
def _compute_evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the length-normalized log-likelihood ratio per distinct text ``key``, asinh-scaled to dampen outliers."""
    has_folds = "fold" in texts.columns
    word_scores_df = _score_words(
        texts if has_folds else texts.withColumn("fold", F.lit(NO_FOLD).cast("long")),
        model,
    )
    stats_udf = chunked_udf(
        partial(
            _aggregate_word_scores_by_fold if has_folds else _aggregate_word_scores,
            *_collect_frequent_words(word_scores_df),
        ),
        "n_words long, total double, unrated array<long>",
        LARGE_CHUNK_BYTES,
    )
    stats = stats_udf(F.struct("text", "fold") if has_folds else "text")
    stats_df = texts.select(_text_key().alias("key"), stats.alias("tally"))
    stats_df = materialize(stats_df.select("key", "tally.*"))
    rare_words_df = stats_df.select("key", F.explode("unrated").alias("word"))
    rare_scores_df = salted_join(rare_words_df, word_scores_df, "word").select(
        "key", F.col("ratio").alias("total")
    )
    # Each copy of a text contributes the same terms and one n_words value, so divide by the number of copies.
    mean_ratio = F.sum("total") / F.count("n_words") / (F.max("n_words") + PRIOR_WORDS)
    terms_df = stats_df.drop("unrated").unionByName(
        rare_scores_df, allowMissingColumns=True
    )
    return terms_df.groupBy("key").agg(
        F.asinh(mean_ratio / model.toxic_share).alias("evidence")
    )


def _collect_frequent_words(word_scores_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and log-likelihood ratios of the most frequent words, up to ``FREQUENT_WORDS``."""
    frequency_bin = F.floor(4 * F.log2("uses"))
    n_words, cutoff_bin = 0, -1
    for bin_id, count in sorted(
        word_scores_df.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (n_words := n_words + count) > FREQUENT_WORDS:
            cutoff_bin = bin_id
            break
    frequent_words = (
        word_scores_df.filter(frequency_bin > cutoff_bin)
        .select("word", "ratio")
        .toArrow()
        .sort_by("word")
    )
    return frequent_words["word"].to_numpy(), frequent_words["ratio"].to_numpy()


def _aggregate_word_scores(
    known: np.ndarray, ratios: np.ndarray, texts: pa.Array, fold: int = NO_FOLD
) -> pa.StructArray:
    """Return each text's distinct word count, the summed ratios of its ``known`` words, and the keys of the rest."""
    words, stats = split_words(texts), []
    normalized = normalize_words(words.distinct).dictionary_encode()
    keys = _hash_words(normalized.dictionary, fold)
    normalized_indices = normalized.indices.to_numpy()
    positions = np.searchsorted(known, keys)
    is_known = (positions < len(known)) & (np.append(known, 0)[positions] == keys)
    word_ratios = np.where(is_known, np.append(ratios, 0)[positions], 0)[
        normalized_indices
    ]
    keys = keys[normalized_indices]
    is_unscored = ~is_known[normalized_indices]
    for batch in map(_deduplicate_words_per_text, words.few_at_a_time()):
        unscored_keys = pa.ListArray.from_arrays(
            offsets(batch.totals(is_unscored)),
            keys[batch.codes[is_unscored[batch.codes]]],
        )
        stats.append(
            struct_array(
                n_words=batch.counts(),
                total=batch.totals(word_ratios),
                unrated=unscored_keys,
            )
        )
    return pa.concat_arrays(stats)


def _aggregate_word_scores_by_fold(
    known: np.ndarray, ratios: np.ndarray, rows: pa.StructArray
) -> pa.StructArray:
    texts = rows.field("text")
    folds = rows.field("fold").to_numpy()
    stats = [
        _aggregate_word_scores(known, ratios, texts.filter(folds == fold), fold)
        for fold in np.unique(folds)
    ]
    return pa.concat_arrays(stats).take(np.argsort(np.argsort(folds, kind="stable")))


def _hash_words(normalized_words: pa.Array, fold: int) -> np.ndarray:
    """Return a 64-bit hash of each word, salted with the fold because word scores differ between folds."""
    word_bytes = normalized_words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        ).view(np.int64)
        ^ fold
    )


@stored_result
def _score_words(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the key (``word``), frequency (``uses``) and log-likelihood ``ratio`` of each word in each fold."""
    lower_levels = model.lowest
    order = model.order
    toxic_share = model.toxic_share
    vocabulary_df = _build_vocabulary(texts)
    n_partitions = get_shuffle_parallelism(texts.sparkSession)
    fold_sizes = (
        vocabulary_df.groupBy("fold").agg(F.sum(F.octet_length("spelling"))).collect()
    )
    n_blocks = max((size for _, size in fold_sizes), default=0) // _BLOCK_BYTES + 1
    blocks_df = vocabulary_df.withColumn(
        "block", F.pmod(F.xxhash64("spelling"), F.lit(n_blocks))
    )
    block_cols = ["fold", "block"]
    word_blocks = blocks_df.repartition(n_partitions, *block_cols).groupBy(*block_cols)
    queries = word_blocks.applyInArrow(
        lambda words: _extract_block_ngrams(words, order),
        "fold long, block long, ngram long",
    )
    # Most shards are tiny, so bundle several into each group.
    n_bundles = (
        n_partitions
        + (model.table.count() + sum(size for _, size in fold_sizes))
        // _NGRAMS_PER_BUNDLE
    )
    bundle_id = F.pmod(F.xxhash64(ngram_shard("ngram")), F.lit(n_bundles))
    queries, model_shards = (
        df.withColumn("bundle", bundle_id)
        .repartition(n_partitions, "bundle")
        .groupBy("bundle")
        for df in (queries, model.table)
    )
    ngram_scores_df = queries.cogroup(model_shards).applyInArrow(
        lambda ngrams, shards: _score_ngrams(ngrams, shards, lower_levels, order),
        "fold long, block long, ngram long, ratio double",
    )
    cogrouped = word_blocks.cogroup(
        ngram_scores_df.repartition(n_partitions, *block_cols).groupBy(*block_cols)
    )
    return cogrouped.applyInArrow(
        lambda words, ngrams: _score_word_block(words, ngrams, order, toxic_share),
        "word long, uses long, ratio double",
    )


@stored_result
def _build_vocabulary(texts: DataFrame) -> DataFrame:
    partial_counts_df = texts.select("text", "fold").mapInArrow(
        _list_words, "fold long, spelling string, uses long"
    )
    return partial_counts_df.groupBy("fold", "spelling").agg(
        F.sum("uses").alias("uses")
    )


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            for words in map(
                split_words,
                iter_chunks(batch["text"].filter(folds == fold), LARGE_CHUNK_BYTES),
            ):
                normalized = normalize_words(words.distinct).dictionary_encode()
                counts = np.bincount(normalized.indices.to_numpy()[words.codes])
                yield pa.record_batch(
                    {
                        "fold": np.full(len(counts), fold),
                        "spelling": normalized.dictionary,
                        "uses": counts,
                    }
                )
    release_buffers()


def _extract_block_ngrams(block: pa.Table, order: int) -> pa.Table:
    """Return the distinct n-grams in a block of words."""
    chunks = iter_ngram_chunks(block["spelling"].combine_chunks(), order)
    ngrams = _sorted_unique(
        np.concatenate([_sorted_unique(ngrams.view(np.int64)) for ngrams, _ in chunks])
    )
    return pa.table(
        {name: pa.repeat(block[name][0], len(ngrams)) for name in ("fold", "block")}
        | {"ngram": ngrams}
    )


def _score_ngrams(
    queries: pa.Table,
    shards: pa.Table,
    lower_levels: list[list[NgramLevel]],
    order: int,
) -> pa.Table:
    """Add a ``ratio`` column with each n-gram's log probability ratio between the toxic and non-toxic models."""
    ngrams, counts = _get_sorted_counts(shards)
    folds = queries["fold"].to_numpy()
    query_ngrams = queries["ngram"].to_numpy().view(np.uint64)
    ratios = np.zeros(len(queries))
    for fold in np.unique(folds):
        models = ClassModels.from_counts(
            ngrams, _sum_excluding_fold(counts, fold), order
        ).above(lower_levels[fold])
        non_toxic_probs, toxic_probs = models.probabilities(query_ngrams[folds == fold])
        ratios[folds == fold] = np.log(toxic_probs / non_toxic_probs)
    return queries.select(["fold", "block", "ngram"]).append_column(
        "ratio", pa.array(ratios)
    )


def _score_word_block(
    block: pa.Table, ngram_scores: pa.Table, order: int, toxic_share: float
) -> pa.Table:
    sort_indices = np.argsort(ngram_scores["ngram"].to_numpy())
    words = block["spelling"].combine_chunks()
    sums = []
    sorted_ngrams, ratios = (
        ngram_scores[name].to_numpy()[sort_indices] for name in ("ngram", "ratio")
    )
    for ngrams, starts in iter_ngram_chunks(words, order):
        unique_ngrams, inverse_indices = np.unique(
            ngrams.view(np.int64), return_inverse=True
        )
        sums.append(
            segment_sums(
                ratios[np.searchsorted(sorted_ngrams, unique_ngrams)][inverse_indices],
                starts,
            )
        )
    mixture_ratios = np.logaddexp(
        np.log1p(-toxic_share), np.log(toxic_share) + np.concatenate(sums)
    )
    return pa.table(
        {
            "word": _hash_words(words, block["fold"][0].as_py()),
            "uses": block["uses"],
            "ratio": mixture_ratios,
        }
    )


@stored_result
def _build_ngram_count_table(examples: DataFrame, order: int) -> DataFrame:
    texts_df = examples.select(
        "text", (F.col("fold") * 2 + F.col("label")).alias("part")
    )
    count_exprs = [
        F.sum(F.when(F.col("part") == fold_class, F.col("count")).otherwise(0))
        for fold_class in range(FOLDS * 2)
    ]
    return (
        texts_df.mapInArrow(
            partial(_count_ngrams, order=order), "ngram long, part long, count long"
        )
        .groupBy("ngram")
        .agg(F.array(*count_exprs).alias("counts"))
    )


def _build_lower_levels_by_fold(
    counts_df: DataFrame, order: int
) -> list[list[NgramLevel]]:
    """Build each fold's lower-order levels, collecting only 3-byte suffixes with presence flags by fold and class."""
    presence_flags = F.array(
        *(F.max(F.col("counts")[fold_class]) > 0 for fold_class in range(FOLDS * 2))
    ).cast("array<byte>")
    suffixes_df = counts_df.groupBy(ngram_suffix("ngram").alias("ngram")).agg(
        presence_flags.alias("counts")
    )
    suffixes, flags = _get_sorted_counts(suffixes_df.toArrow())
    return [
        build_lower_order_levels(
            suffixes[_sum_excluding_fold(flags, fold).any(axis=0)], order
        )
        for fold in range(NO_FOLD + 1)
    ]


def _get_sorted_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams and their counts by fold and class."""
    ngrams = table["ngram"].to_numpy().view(np.uint64)
    counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, FOLDS, 2)
    sort_indices = np.argsort(ngrams)
    return ngrams[sort_indices], counts[sort_indices].transpose(1, 2, 0)


def _sum_excluding_fold(counts: np.ndarray, fold: int) -> np.ndarray:
    return counts[np.arange(FOLDS) != fold].sum(axis=0)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fold_classes = batch["part"].to_numpy()
        for fold_class in np.unique(fold_classes):
            for texts in iter_chunks(batch["text"].filter(fold_classes == fold_class)):
                words = _deduplicate_words_per_text(split_words(texts))
                ngrams, starts = word_ngrams(words.distinct, order)
                unique_ngrams, inverse_indices = np.unique(
                    ngrams.view(np.int64), return_inverse=True
                )
                counts = np.bincount(
                    inverse_indices,
                    np.repeat(np.bincount(words.codes), np.diff(starts)),
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "ngram": unique_ngrams,
                        "part": np.full(len(unique_ngrams), fold_class),
                        "count": counts,
                    }
                )
    release_buffers()


def _deduplicate_words_per_text(words: Words) -> Words:
    pairs = _sorted_unique(words.owners() << 32 | words.codes)
    return Words(
        words.distinct,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(words.starts)) << 32),
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, since a hash table would use several times the memory of its values."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
