"""Check that every plan with an exact result matches its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from duecare.cli import get_available_plans
from tests.comparing import assert_same_rows, run_sql

PLANS = get_available_plans()
DATA_DIR_FIXTURES = ["sample_dir", "odd_dir", "awkward_dir", "empty_dir"]


def get_reference_sql(name: str) -> str | None:
    module = f"{PLANS[name].__module__}_sql"
    return getattr(import_module(module), f"{name.upper()}_SQL", None)


def check(spark, name: str, folder: str, expect_rows: bool) -> None:
    actual = PLANS[name](spark, folder)
    if query := get_reference_sql(name):
        expected = run_sql(folder, query)
        assert_same_rows(actual, expected)
        assert (
            expected.num_rows or not expect_rows
        ), "the tables leave this plan nothing to return"
    else:
        assert bool(actual.toArrow().num_rows) == expect_rows


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected checks concurrently, since on small tables each is mostly idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if getattr(item, "function", None) is test_plan
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, folder): pool.submit(
            check, spark, name, request.getfixturevalue(folder), folder != "empty_dir"
        )
        for name, folder in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", PLANS)
def test_plan(checks, odd_dir, name, folder):
    if folder == "odd_dir" and not Path(odd_dir).exists():
        pytest.skip("the data folder has no odd tables")
    checks[name, folder].result()


def test_only_estimates_and_models_lack_reference_sql():
    for name, plan in PLANS.items():
        is_estimate = name.startswith("approx_") or plan.__module__.endswith("learning")
        assert is_estimate or get_reference_sql(name), name
