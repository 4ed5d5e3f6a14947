"""Run parametrized test cases concurrently, since a query on small tables uses only one core."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 4


def run_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` on the `name` parameter of each selected test that uses the calling fixture.

    Return futures keyed by name. Each test calls `result()` on its future to re-raise any exception from its check.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
