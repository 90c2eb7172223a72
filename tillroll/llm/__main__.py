"""Run one corpus job on a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillroll import build_session
from tillroll.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.fertility_verdicts,
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.license_labels,
        jobs.exact_copies,
        jobs.near_copies,
        jobs.texts_without_repeated_lines,
        jobs.source_mix,
        jobs.formatted_conversations,
        jobs.token_digests,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("tables", help="folder with <table>.parquet")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
