from __future__ import annotations

import os
import re
import subprocess
import sys
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    collect_ids_and_texts,
    generate_text,
    words_of,
)
from tests.support.compare import query_duckdb, assert_same_rows
from tests.support.plans import capture_physical_plans
from tillroll.llm import jobs
from tillroll.llm.__main__ import main
from tillroll.llm.vocabularies import resolve_vocabulary_path
from tillroll.workspace import materialize


def encode_with_reference(rows):
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(jobs.ENCODING_VOCABULARY))
    )
    return [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]


def write_labels(spark, data_dir, rows):
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean = [
        *((n, generate_text(n, 150)) for n in range(150)),
        *enumerate(EDGE_CASE_TEXTS[4:], 150),
        (160, None),
        (161, " "),
    ]
    clean += [(162, generate_text(162, 30_000)), (None, "no id")]
    # "grumbleworm" is a made-up stand-in for a toxic term.
    toxic = [(n, f"{generate_text(n, 100)} grumbleworm") for n in range(200, 240)]
    exact_duplicates = [(300, clean[0][1].replace(" ", "\n")), (301, ""), clean[1]]
    near_duplicates = [
        (400, replace_words(clean[2][1], 70)),
        (401, replace_words(clean[2][1], 70, 90)),
    ]
    write_labels(
        spark, tmp_path, [(n, int(n >= 200)) for n in [*range(120), *range(200, 230)]]
    )
    rows = [
        (*row, None, ["a", "b", None][n % 3])
        for n, row in enumerate(clean + toxic + exact_duplicates + near_duplicates)
    ]

    results = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    for result, expected in zip(
        results[1:],
        [clean + exact_duplicates + near_duplicates, clean + near_duplicates, clean],
    ):
        assert_same_rows(collect_ids_and_texts(result), expected)
    mixed = collect_ids_and_texts(results[4])
    assert set(mixed) <= set(clean) and max(Counter(mixed).values()) == 2
    n_mixed_words, n_clean_words = (
        sum(len(words_of(text)) for _, text in docs) for docs in (mixed, clean)
    )
    assert abs(n_mixed_words - 1.5 * n_clean_words) <= 30_000 / 2
    assert_same_rows(results[5], encode_with_reference(mixed))


def test_encoding_stage_limits_batch_bytes(spark, monkeypatch, tmp_path):
    vocabulary = jobs.training_vocabulary()

    def encode(texts):
        assert texts.get_total_buffer_size() < 8 << 20
        return vocabulary.encode(texts)

    monkeypatch.setattr(
        corpus_pipeline, "training_vocabulary", lambda: SimpleNamespace(encode=encode)
    )
    docs_df = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('information ', 8000) AS text"
    )
    tokens_df = corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path))
    assert_same_rows(
        tokens_df.selectExpr("doc_id", "size(token_ids)"),
        [(n, 8000) for n in range(200)],
    )


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_end_to_end_run_encodes_deduplicated_corpus(spark, corpus):
    texts = dict(query_duckdb(corpus, "SELECT doc_id, text FROM documents"))
    rows = corpus_pipeline.run(spark, corpus).collect()
    output_ids = {row.doc_id for row in rows}
    assert (
        len(texts) / 2
        < len(output_ids)
        == len({texts[doc_id] for doc_id in output_ids})
    )
    assert_same_rows(
        map(tuple, rows),
        encode_with_reference((row.doc_id, texts[row.doc_id]) for row in rows),
    )


def test_cli_writes_output(spark, corpus, tmp_path):
    main(["exact_copies", corpus, f"{tmp_path}/out"])
    assert [(spark.read.parquet(f"{tmp_path}/out").count(),)] == query_duckdb(
        corpus, "SELECT count(*) FROM documents"
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_copies,
        jobs.texts_without_repeated_lines,
        jobs.license_labels,
        jobs.formatted_conversations,
    ],
)
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, data_dir, job):
    plans = "\n".join(
        capture_physical_plans(lambda: job(spark, str(data_dir / "sf0.001")))
    )
    assert not re.findall("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    "job",
    [
        jobs.fertility_verdicts,
        jobs.token_digests,
        jobs.toxicity_scores,
        jobs.quality_scores,
    ],
)
def test_text_udf_runs_once_for_all_output_columns(spark, data_dir, job):
    plans = capture_physical_plans(lambda: job(spark, str(data_dir / "sf0.001")))
    assert sum(plan.count("in_chunks(text#") for plan in plans) == 1


def test_serialized_tasks_run_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a'])).to_pylist())"
    payload = cloudpickle.dumps(jobs.training_vocabulary().encode)
    env = {**os.environ, "PYTHONPATH": ""}
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=payload, cwd=tmp_path, env=env
        )
        == b"[[320]]\n"
    )
