"""Compare each plan with its brute-force reference on a capture with many edge cases."""

import pytest

from echoless.plans.catalog import discover_plans
from tests.support.capture import Capture
from tests.support.checking import LARGE_DATA_SETTINGS, check_plan, plans_in_background
from tests.support.odd_capture import write_edge_case_capture

PLANS = discover_plans()


@pytest.fixture(scope="module")
def odd_capture(tmp_path_factory) -> Capture:
    return Capture(write_edge_case_capture(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="module")
def empty_capture(tmp_path_factory) -> Capture:
    return Capture(write_edge_case_capture(tmp_path_factory.mktemp("empty"), size=0))


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def odd_results(request, odd_capture, outputs):
    with plans_in_background(
        request, odd_capture.folder, LARGE_DATA_SETTINGS, outputs
    ) as results:
        yield results


@pytest.mark.parametrize(
    "name",
    [
        "feeds_to_table_summary",
        "dedup_incremental_runs",
        "ttl_sweep",
        "hot_keys",
        "event_table_profile",
        "approx_seen_before",
        "decline_model",
        "merchant_segments",
        "feed_volume_forecast",
    ],
)
def test_plan_handles_empty_tables(spark, empty_capture, name):
    check_plan(name, PLANS[name](spark, empty_capture.folder).toArrow(), empty_capture)


@pytest.fixture(scope="module")
def realistic_capture(data_root) -> Capture:
    return Capture(data_root / "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_keys",
        "decline_model",
        "merchant_segments",
        "feed_volume_forecast",
    ],
)
def test_estimates_and_models_are_accurate_on_realistic_data(
    spark, realistic_capture, name
):
    check_plan(
        name, PLANS[name](spark, realistic_capture.folder).toArrow(), realistic_capture
    )
