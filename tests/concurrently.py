"""Run parametrized test cases in a thread pool, because small Spark jobs spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` with the parameters of each selected test that uses the calling module-scoped fixture."""
    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(7)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in items
        if request.fixturename in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)
