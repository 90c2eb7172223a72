"""From raw documents to token ids: drop toxic texts and copies, mix the sources, and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the SparkSession, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns, regardless of their names. See the stage docstrings for how
null and empty texts, nulls in other columns, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll import build_session
from tillroll.llm.bpe import encode_documents
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jobs import (
    read_table,
    fit_toxicity_model,
    build_training_mix,
    training_vocabulary,
)
from tillroll.llm.mixing import mix_documents
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.steps import stored_result
from tillroll.llm.toxicity import drop_toxic
from tillroll.workspace import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels table and drop rows scoring at least 0.5. Without labels, keep all rows."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, using a similarity threshold of 0.8.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting each row up to twice with its original id.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return mix_documents(docs, build_training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates. Null text yields no tokens."""
    # Running as a materialized step keeps the encoder's input batches small, regardless of the session config.
    return stored_result(encode_documents)(docs, training_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is written to the shared checkpoint directory as Parquet, read back, and deleted
    once the next stage is materialized.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
