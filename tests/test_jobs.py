"""Tests for the long-running jobs, using folder topics. All authorizations are synthetic."""

import json
import re
import time

import pyarrow.parquet as pq
import pytest

from echoless import cli
from echoless.model import AUTHORIZATION
from tests.support.rows import collect_tuples


def authorization(auth_id: str, risk_score: object = 42) -> str:
    field_values = (
        auth_id,
        "NORTH",
        "2025-03-10 10:00:00.500",
        19.99,
        "USD",
        "M1",
        "US",
        "OK",
        risk_score,
        "99",
    )
    return json.dumps(dict(zip(AUTHORIZATION.field_names, field_values)))


def test_cli_lists_and_runs_plans(spark, data_root, tmp_path, capsys):
    cli.main(["plans"])
    assert "ingest_summary" in capsys.readouterr().out
    output_path = str(tmp_path / "summary")
    cli.main(
        ["plan", "ingest_summary", str(data_root / "sf0.001"), "--output", output_path]
    )
    assert spark.read.parquet(output_path).first().row_count > 0
    with pytest.raises(SystemExit):
        cli.main(["plan", "no_such_plan", "."])
