"""Run test cases concurrently, since scheduling overhead dominates the runtime of small Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

WORKERS = 6


def run_in_parallel(
    request: pytest.FixtureRequest, func: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Submit ``func`` to a thread pool with the parameters of each selected test in the module.

    For module-scoped fixtures. Yields a function that takes the same parameters and returns that call's result or raises its error.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    cases = [test.callspec.params for test in tests]
    with ThreadPoolExecutor(WORKERS) as pool:
        futures = {frozenset(case.items()): pool.submit(func, **case) for case in cases}
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)
