"""Precompute the results of parametrised test cases concurrently.

On small data, Spark planning and scheduling dominate, so one machine can run several queries at once.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 4


def prefetch_results(
    request: pytest.FixtureRequest, func: Callable
) -> Iterator[dict[str, Future]]:
    """Yield `func(name)` futures, keyed by name, for the selected tests using the calling fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [item.callspec.params["name"] for item in test_items]
    pool = ThreadPoolExecutor(_MAX_WORKERS)
    yield {name: pool.submit(func, name) for name in names}
    pool.shutdown(cancel_futures=True)
