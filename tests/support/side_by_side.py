"""Run a module's tests in a thread pool, since even a tiny Spark job takes seconds and leaves most cores idle."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest

# Tests that use any other fixture run serially, because they might modify or inspect the shared session.
_SHAREABLE_FIXTURES = {
    "spark",
    "sample_dir",
    "large_dir",
    "awkward_dir",
    "empty_dir",
    "tmp_path",
}
_NUM_THREADS = 8

_futures: dict[pytest.Item, Future] = {}


@pytest.fixture(scope="module")
def side_by_side(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[None]:
    """Run the module's selected tests concurrently. Results are still reported in the usual order."""

    def resolve_fixture(fixture_name: str) -> object:
        return (
            tmp_path_factory.mktemp("test")
            if fixture_name == "tmp_path"
            else request.getfixturevalue(fixture_name)
        )

    pool = ThreadPoolExecutor(_NUM_THREADS)
    for item in request.session.items:
        # Fixture parameters are not test arguments, so only forward parameters from a parametrize mark.
        parameters = (
            item.callspec.params if item.get_closest_marker("parametrize") else {}
        )
        fixtures = (
            inspect.signature(item.function).parameters.keys() - parameters.keys()
        )
        if item.module is request.module and fixtures <= _SHAREABLE_FIXTURES:
            _futures[item] = pool.submit(
                item.function,
                **parameters,
                **{name: resolve_fixture(name) for name in fixtures}
            )
    yield
    pool.shutdown(cancel_futures=True)
    _futures.clear()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Item) -> bool | None:
    """Report the result of a test submitted to the pool, or wait for the pool's tests before running a serial one."""
    if pyfuncitem in _futures:
        _futures[pyfuncitem].result()
        return True
    wait(_futures.values())
    return None
