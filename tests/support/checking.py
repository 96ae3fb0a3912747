"""Validate plan output against brute-force reference results and invariants."""

import json
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest

from echoless.plans.catalog import discover_plans
from echoless.sources.folders import CHECKPOINT_DIR
from tests.support import expected, laws
from tests.support.capture import Capture
from tests.support.rows import assert_same_rows, collect_tuples

# Force small inputs through the large-data code paths: hot keys and multiple Arrow batches.
LARGE_DATA_SETTINGS = {
    "spark.echoless.hotKeyRows": 12,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

# JSON string columns, compared by parsed value because their serialization can vary.
_JSON_COLUMNS = {"normalize_payloads": "payload"}

# Sums of doubles are order-dependent, and floats are serialized to JSON at single precision.
_TOLERANCES = {
    "daily_merchant_totals": 1e-9,
    "deduped_window_totals_stream": 1e-9,
    "dedup_avro_feeds": 1e-7,
}


@contextmanager
def plans_in_background(
    request: pytest.FixtureRequest,
    data_dir: str,
    settings: Mapping[str, object],
    outputs: Path,
) -> Iterator[dict[str, Future]]:
    """Submit the plans for the selected tests that use the fixture, each in its own SparkSession.

    Plans run concurrently because Spark scheduling overhead dominates on small tables. Each plan
    uses ``outputs / name`` as its shared checkpoint directory.
    """
    spark = request.getfixturevalue("spark")
    plans = discover_plans()

    def run_plan(name: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
        for key, value in {**settings, CHECKPOINT_DIR: str(outputs / name)}.items():
            session.conf.set(key, value)
        return plans[name](session, data_dir).toArrow()

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(run_plan, name)
            for name in (t.callspec.params["name"] for t in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def check_plan(name: str, result: pa.Table, capture: Capture) -> None:
    rows = collect_tuples(result)
    if hasattr(laws, name):
        getattr(laws, name)(capture, rows)
        return
    json_column = _JSON_COLUMNS.get(name, "json_value")
    if json_column in result.column_names:
        idx = result.column_names.index(json_column)
        rows = [
            (*row[:idx], row[idx] and json.loads(row[idx]), *row[idx + 1 :])
            for row in rows
        ]
    assert_same_rows(rows, getattr(expected, name)(capture), _TOLERANCES.get(name, 0.0))
