"""Command-line interface for the dedup job, the loader, table maintenance and plans."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from echoless.config import (
    DEFAULT_DEDUP_SETTINGS,
    ConfigError,
    DedupConfig,
    LoaderConfig,
)
from echoless.plans.catalog import discover_plans
from echoless.session import build_session
from echoless.sources.folders import Folder
from echoless.sources.tables import AppendTable
from echoless.streaming.dedup_job import DedupJob
from echoless.streaming.delivery import run_with_restarts
from echoless.streaming.loader_job import LoaderJob


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="echoless", description=__doc__)
    commands = parser.add_subparsers(required=True)

    dedup = commands.add_parser(
        "dedup", help="merge feeds, drop repeats, publish the survivors"
    )
    dedup.add_argument(
        "config", nargs="?", type=Path, help="JSON settings; default: local broker"
    )
    dedup.add_argument(
        "--final", action="store_true", help="the feeds have ended for good"
    )
    dedup.set_defaults(run=_dedup)

    load = commands.add_parser("load", help="append JSON topics to event tables")
    load.add_argument("config", type=Path, help="JSON settings")
    load.set_defaults(run=_load)

    for job in (dedup, load):
        job.add_argument(
            "--work-dir", help="folder for checkpoint and state; overrides work_dir"
        )
        job.add_argument(
            "--max-failures", type=int, default=5, help="restarts without progress"
        )

    recluster = commands.add_parser(
        "recluster", help="merge a table's batches by key ranges"
    )
    recluster.add_argument("table", help="folder of a table that jobs append to")
    recluster.add_argument("sort_key", nargs="+")
    recluster.add_argument(
        "--file-mb", type=int, default=128, help="size of the merged files"
    )
    recluster.set_defaults(run=_run_recluster)

    plan = commands.add_parser(
        "plan", help="run a job or report over a folder of captured data"
    )
    plan.add_argument("name", help="see the command plans")
    plan.add_argument("data_dir")
    plan.add_argument(
        "--output", help="new Parquet folder for the result; default: show some rows"
    )
    plan.set_defaults(run=_run_plan)

    commands.add_parser("plans", help="list the plans").set_defaults(run=_list_plans)

    options = parser.parse_args(argv)
    try:
        options.run(options)
    except ConfigError as error:
        parser.error(str(error))


def _dedup(options: argparse.Namespace) -> None:
    config = DedupConfig.from_settings(_build_settings(options))
    job = DedupJob(build_session("echoless-dedup"), config)
    run_with_restarts(job.start, options.max_failures)
    if options.final and config.clock == "aligned":
        job.dedup.close()


def _load(options: argparse.Namespace) -> None:
    config = LoaderConfig.from_settings(_build_settings(options))
    run_with_restarts(
        LoaderJob(build_session("echoless-load"), config).start, options.max_failures
    )


def _run_recluster(options: argparse.Namespace) -> None:
    folder = Folder(build_session("echoless-recluster"), options.table)
    for replaced in AppendTable(folder, options.sort_key).recluster(
        options.file_mb << 20
    ):
        print(replaced)


def _run_plan(options: argparse.Namespace) -> None:
    plan = discover_plans().get(options.name)
    if plan is None:
        raise ConfigError(f"there is no plan named {options.name}")
    result = plan(build_session(f"echoless-{options.name}"), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in sorted(discover_plans().items()):
        print(f"{name:31}{inspect.getdoc(plan).splitlines()[0]}")


def _build_settings(options: argparse.Namespace) -> dict:
    settings = DEFAULT_DEDUP_SETTINGS
    if options.config:
        try:
            settings = json.loads(options.config.read_bytes())
        except (OSError, ValueError) as error:
            raise ConfigError(f"can't read {options.config}: {error}") from error
    return settings | ({"work_dir": options.work_dir} if options.work_dir else {})
