from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ids_and_texts,
    generate_text,
    words_of,
)
from tests.support.compare import query_duckdb, assert_same_rows, rows_of
from tillroll.llm import toxicity
from tillroll.llm.jobs import quality_scores, toxicity_scores
from tillroll.llm.kneser_ney import ClassModels, word_ngrams
from tillroll.llm.labelled import calibrate, sigmoid, training_sample
from tillroll.llm.network import train_network
from tillroll.llm.quality import (
    fit_quality,
    pool_word_vectors,
    score_quality,
    train_word_vectors,
)
from tillroll.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def make_toxic_text(seed):
    """Generate text containing a made-up insult."""
    return f"{generate_text(seed, 50)} Grumbleworm! {generate_text(-seed, 50)}"


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = documents(
        spark,
        [
            (1, "b"),
            (1, "a"),
            (2, None),
            (3, "torn"),
            (4, "unknown"),
            (5, "odd"),
            (None, "no id"),
        ],
    )
    labels = create_labels_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1), (9, 1)],
    )
    assert_same_rows(
        training_sample(docs, labels, 10).select("text", "label"), [("a", 1), ("", 0)]
    )
    assert training_sample(docs, labels, 1).count() == 1


@pytest.mark.parametrize("order", [2, 3, 8])
@pytest.mark.parametrize("history", [b" ", b" an", b"becodiel", b"never"])
def test_kneser_ney_probabilities_sum_to_one(order, history):
    ngrams, counts = np.unique(
        word_ngrams(pa.array(words_of(generate_text(0, 500))), order)[0],
        return_counts=True,
    )
    models = ClassModels.from_counts(ngrams, np.array([counts // 2, counts % 3]), order)
    continuations = [
        int.from_bytes((history + bytes([byte]))[-order:]) for byte in range(256)
    ]
    assert np.sum(
        models.probabilities(np.array(continuations, np.uint64)), axis=1
    ) == pytest.approx([1, 1])


def test_kneser_ney_backs_off_to_shared_continuation_counts():
    ngrams = np.array(
        [int.from_bytes(bigram) for bigram in (b"ab", b"ac", b"db")], np.uint64
    )
    models = ClassModels.from_counts(ngrams, np.array([[3, 1, 0], [0, 0, 5]]), order=2)
    # Two of the three distinct bigrams end in "b", and there are two distinct final bytes.
    backoff_prob = (2 - 0.75) / 3 + 0.75 * 2 / 3 / 256
    assert np.ravel(models.probabilities(ngrams[:1])) == pytest.approx(
        [(3 - 0.75) / 4 + 0.75 * 2 / 4 * backoff_prob, backoff_prob]
    )


def test_drops_toxic_rows_and_keeps_edge_cases(spark):
    train_docs = documents(
        spark,
        [
            (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 100))
            for n in range(200)
        ],
    )
    model = fit_toxicity(
        train_docs, create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(500, 100_000)]),
        (None, generate_text(501, 80)),
        (None, generate_text(501, 80)),
    ]
    toxic_rows = [(50, make_toxic_text(502)), (None, "an " * 100_000 + "grumbleworms")]
    assert_same_rows(
        collect_ids_and_texts(
            drop_toxic(documents(spark, clean_rows + toxic_rows), model)
        ),
        clean_rows,
    )


def test_toxicity_model_retains_all_training_ngrams(spark):
    """Use hashes as synthetic words so that nearly every n-gram is rare."""
    words = [xxhash.xxh64_hexdigest(b"%d" % i) for i in range(40_000)]
    docs = documents(spark, [(n, " ".join(words[n::20])) for n in range(20)])
    model = fit_toxicity(docs, create_labels_df(spark, [(n, n % 2) for n in range(20)]))
    assert len(model.ngrams) > 500_000
    for label, class_counts in enumerate(model.counts):
        ngrams, counts = np.unique(
            word_ngrams(pa.array(words[label::2]), model.order)[0], return_counts=True
        )
        assert np.array_equal(
            model.ngrams[class_counts > 0], ngrams
        ) and np.array_equal(class_counts[class_counts > 0], counts)


def test_toxicity_model_counts_every_labelled_document(spark):
    """The toxic documents use a made-up insult."""
    labels = spark.range(30_000).selectExpr("id AS doc_id", "int(id % 10 = 0) AS label")
    docs = labels.selectExpr("doc_id", "if(label = 1, 'grumbleworm', 'kind') AS text")
    model = fit_toxicity(docs, labels)
    assert model.counts.max(axis=1).tolist() == [27_000, 3_000]
    scores = dict(rows_of(score_toxicity(docs.filter("doc_id < 2"), model)))
    assert scores[0] > 3_001 / 3_002 and scores[1] == pytest.approx(
        1 / 27_002, rel=1e-3
    )


@pytest.mark.parametrize("order", [2, 8])
def test_sharded_scoring_with_word_join_matches_unsharded_model(
    spark, monkeypatch, order
):
    monkeypatch.setattr(toxicity, "FREQUENT_WORDS", 30)
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 500)
    train_docs = documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    make_toxic_text(n) if n % 2 else generate_text(n, 100)
                    for n in range(40)
                ),
            ]
        ),
    )
    model = fit_toxicity(
        train_docs, create_labels_df(spark, [(n, n % 2) for n in range(50)]), order
    )
    unsharded_models = ClassModels.from_counts(model.ngrams, model.counts, order)

    def compute_log_ratio(word):
        clean_probs, toxic_probs = unsharded_models.probabilities(
            word_ngrams(pa.array([word]), order)[0]
        )
        return np.log(
            1
            - model.toxic_share
            + model.toxic_share * np.prod(toxic_probs / clean_probs)
        )

    def compute_expected_score(text):
        words = set(words_of(text))
        mean = sum(map(compute_log_ratio, words)) / (len(words) + toxicity.PRIOR_WORDS)
        return sigmoid(
            model.slope * np.arcsinh(mean / model.toxic_share) + model.intercept
        )

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(90, 200),
        make_toxic_text(91),
        make_toxic_text(91),
        "Quite unseen, QUITE quite!",
    ]
    assert_same_rows(
        score_toxicity(documents(spark, enumerate(texts)), model),
        enumerate(map(compute_expected_score, texts)),
    )


def test_toxicity_batch_size_is_bounded(spark, monkeypatch):
    """The toxic documents use a made-up insult."""
    original_list_words = toxicity._list_words

    def check_batch_size(batch):
        assert batch.nbytes < 8 << 20
        return batch

    monkeypatch.setattr(
        toxicity,
        "_list_words",
        lambda batches: original_list_words(map(check_batch_size, batches)),
    )
    labels = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "int(id % 10 = 0) AS label"
    )
    docs = labels.selectExpr(
        "doc_id",
        "repeat(if(label = 1, 'grumbleworm ', 'kindhearted '), 8000) || doc_id AS text",
    )
    clean_docs = drop_toxic(docs, fit_toxicity(docs, labels))
    assert_same_rows(clean_docs.select("doc_id"), [(n,) for n in range(200) if n % 10])


def test_word_vectors_sum_index_vectors_of_context_words(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300), generate_text(1, 300)]
    expected = np.zeros((64, 8))
    for text in texts:
        hashes = [xxhash.xxh3_64_intdigest(word) for word in words_of(text)]
        for i, word_hash in enumerate(hashes):
            for context_hash in hashes[max(i - 2, 0) : i] + hashes[i + 1 : i + 3]:
                expected[word_hash % 64, (context_hash >> 24) % 8] += 1
                expected[word_hash % 64, (context_hash >> 44) % 8] -= 1
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1)
    assert train_word_vectors(
        documents(spark, enumerate(texts)), rows=64, dimensions=8
    ) == pytest.approx(expected, abs=1e-6)


def test_pooling_does_not_truncate_long_text():
    embeddings = np.random.default_rng(0).normal(size=(50, 4))
    text = generate_text(0, 10_000)
    vectors = embeddings[
        [xxhash.xxh3_64_intdigest(word) % 50 for word in words_of(text)]
    ]
    expected = [
        *vectors.mean(axis=0),
        *vectors.std(axis=0),
        (vectors[:-1] * vectors[1:]).sum(axis=1).mean(),
    ]
    assert pool_word_vectors(pa.array([None, text]), embeddings) == pytest.approx(
        np.array([[0] * 9, expected])
    )


def test_network_learns_xor():
    inputs = np.random.default_rng(0).normal(5, 3, (2_000, 2))
    labels = (inputs[:, 0] > 5) ^ (inputs[:, 1] > 5)
    network = train_network(inputs[:1_500], labels[:1_500].astype(int), hidden_units=16)
    assert np.mean((network.logits(inputs[1_500:]) > 0) == labels[1_500:]) > 0.95


def test_calibration_recovers_temperature_of_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits / 3)).astype(int)
    assert 1 / calibrate(logits[:, None], labels)[0] == pytest.approx(3, rel=0.05)


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)], [(0, 0), (4, 1), (5, 0)]])
@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_scores_edge_case_texts_with_few_or_no_labels(spark, fit, score, labels):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (None, "one")])
    scores = rows_of(score(docs, fit(docs, create_labels_df(spark, labels))))
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= value <= 1 for _, value in scores
    )
    assert dict(scores)[None] == pytest.approx(dict(scores)[4]) and dict(scores)[
        0
    ] == pytest.approx(dict(scores)[1])


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_empty_table(spark, fit, score):
    assert (
        rows_of(
            score(
                documents(spark, []),
                fit(documents(spark, []), create_labels_df(spark, [(1, 1)])),
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("job", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_recall_is_high_for_both_classes(spark, large_corpus, job, label):
    true_labels = dict(
        query_duckdb(large_corpus, f"SELECT doc_id, {label} FROM labels")
    )
    held_out = job(spark, large_corpus).filter("held_out").collect()
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == target_class
                    for row in held_out
                    if true_labels.get(row.doc_id) == target_class
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize(
    ("job", "folds", "held_out"), [(toxicity_scores, 5, 0), (quality_scores, 4, 2)]
)
def test_held_out_labels_do_not_leak_into_training(
    spark, data_dir, tmp_path, job, folds, held_out
):
    sf_dir = str(data_dir / "sf0.001")
    ids = query_duckdb(sf_dir, "SELECT doc_id FROM documents")
    held_out_ids = {
        doc_id for (doc_id,) in ids if zlib.crc32(b"%d" % doc_id) % folds == held_out
    }
    flipped_labels = [
        (n, *(label ^ (n in held_out_ids) for label in labels))
        for n, *labels in query_duckdb(sf_dir, "FROM labels")
    ]
    spark.createDataFrame(
        flipped_labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sf_dir}/documents.parquet")
    scores = job(spark, sf_dir).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert_same_rows(job(spark, str(tmp_path)), map(tuple, scores))
