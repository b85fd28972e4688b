"""Command-line interface to import tables, list and run jobs, run the weekly refresh, or stream a landing folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from caseflow.operators.quality import QualityError
from caseflow.plans import (
    checks,
    classification,
    dashboard,
    deliveries,
    extracts,
    forecasts,
    imports,
    loads,
    maps,
    marts,
    refresh,
    site,
    streams,
    timeliness,
    working_time,
    workload,
)
from caseflow.session import build_session
from caseflow.sources.layers import GOLD, Layers
from caseflow.sources.leftovers import find_superseded_folders
from caseflow.sources.snapshots import IncompleteOutput
from caseflow.sources.workspace import discarding_intermediates
from caseflow.streaming.arrivals import Progress

_JOB_MODULES = (
    loads,
    marts,
    working_time,
    checks,
    classification,
    dashboard,
    refresh,
    site,
    extracts,
    workload,
    timeliness,
    maps,
    forecasts,
)
_STREAMS = {
    "timed-tasks": streams.follow_timed_tasks,
    "case-clock": streams.follow_case_clock,
    "weekly-throughput": streams.follow_weekly_throughput,
    "group-map": streams.follow_group_map,
    "extracts": streams.follow_extracts,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs by name: public functions that take ``spark, data_dir`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if failed checks stopped a refresh."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caseflow").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (IncompleteOutput, QualityError, imports.WrongCrs) as error:
        raise SystemExit(str(error)) from error


def _import(arguments: argparse.Namespace) -> int:
    n_rows = imports.import_table(
        build_session(),
        arguments.table,
        arguments.source,
        arguments.data_dir,
        arguments.crs,
        arguments.one_per_line,
    )
    print(f"imported {n_rows} rows into {arguments.table}")
    return 0


def _load(arguments: argparse.Namespace) -> int:
    loaded_df = deliveries.load_delivery(
        build_session(), arguments.tasks, arguments.rivers, arguments.out_dir
    )
    loaded_df.groupBy("dataset").count().show()
    return 0


def _import_layer(arguments: argparse.Namespace) -> int:
    delivery = deliveries.LayerDelivery(
        arguments.layer, arguments.source, arguments.crs, arguments.one_per_line
    )
    print(
        f"imported {deliveries.import_layer(build_session(), delivery, arguments.out_dir)} features"
    )
    return 0


def _list(_: argparse.Namespace) -> int:
    print(
        "\n".join(
            f"{name:26}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs().items()
        )
    )
    return 0


def _run(arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.job]
    options = {
        name: getattr(arguments, name)
        for name in ("out_dir", "now")
        if getattr(arguments, name)
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.job} does not take {', '.join(sorted(unsupported))}"
        )
    spark = build_session()
    with discarding_intermediates(spark):
        result_df = job(spark, arguments.data_dir, **options)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show()
    return 0


def _refresh(arguments: argparse.Namespace) -> int:
    now = arguments.now or datetime.now()
    stop_after = refresh.Stage(arguments.stop_after)
    result = refresh.refresh(
        build_session(),
        arguments.data_dir,
        arguments.out_dir,
        now,
        arguments.ingest,
        stop_after,
    )
    if arguments.register:
        Layers(build_session(), arguments.out_dir, stored=(GOLD,)).register()
    print(
        f"finished stage {result.reached.value}; failed checks: {result.failed_checks or 'none'}"
    )
    return 1 if result.failed_checks else 0


def _follow(arguments: argparse.Namespace) -> int:
    stream_config = Progress(f"{arguments.table_dir}/_progress", arguments.every)
    start_stream = _STREAMS[arguments.stream]
    start_stream(
        build_session(),
        arguments.data_dir,
        arguments.landing,
        arguments.table_dir,
        stream_config,
    ).awaitTermination()
    return 0


def _superseded(arguments: argparse.Namespace) -> int:
    for path in find_superseded_folders(build_session(), arguments.folder):
        print(path)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    now_kwargs = {
        "type": datetime.fromisoformat,
        "help": "local time up to which open tasks age, as 2026-07-01T12:00",
    }

    import_parser = subparsers.add_parser(
        "import", help="replace an input table from a CSV or GeoJSON export"
    )
    import_parser.add_argument("table", choices=imports.IMPORTABLE_TABLES)
    import_parser.add_argument("source", help="exported file, or folder of files")
    import_parser.add_argument("data_dir", help="folder of the input tables")
    import_parser.add_argument(
        "--crs",
        help=f"coordinate system of exported shapes: {', '.join(imports.KNOWN_CRS)}",
    )
    import_parser.add_argument(
        "--one-per-line",
        action="store_true",
        help="each line is a whole row or Feature",
    )
    import_parser.set_defaults(command=_import)

    load_parser = subparsers.add_parser(
        "load", help="load one CSV file of tasks and one FeatureCollection of rivers"
    )
    load_parser.add_argument("tasks", help="CSV file of any size")
    load_parser.add_argument("rivers", help="GeoJSON file of any size")
    load_parser.add_argument("out_dir", help="folder of the layers")
    load_parser.set_defaults(command=_load)

    layer_parser = subparsers.add_parser(
        "import-layer", help="replace one layer of the feature table from GeoJSON"
    )
    layer_parser.add_argument("layer", help="name of the layer")
    layer_parser.add_argument("source", help="delivered file, or folder of files")
    layer_parser.add_argument("out_dir", help="folder of the layers")
    layer_parser.add_argument(
        "--crs",
        help=f"coordinate system of the delivery: {', '.join(imports.KNOWN_CRS)}",
    )
    layer_parser.add_argument(
        "--one-per-line", action="store_true", help="each line is a whole Feature"
    )
    layer_parser.set_defaults(command=_import_layer)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", help="run one job and show or save its result"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument("--out-dir", help="where a job that writes puts its output")
    run_parser.add_argument("--now", **now_kwargs)
    run_parser.add_argument("--save", help="new folder for the whole result as Parquet")
    run_parser.set_defaults(command=_run)

    refresh_parser = subparsers.add_parser(
        "refresh", help="build, check and export everything the dashboard reads"
    )
    refresh_parser.add_argument("data_dir", help="folder of the input tables")
    refresh_parser.add_argument("out_dir", help="folder of the layers and the export")
    refresh_parser.add_argument(
        "--ingest",
        default="no",
        help="1, true, yes, si or sí to load the raw extract first",
    )
    refresh_parser.add_argument("--now", **now_kwargs)
    refresh_parser.add_argument(
        "--stop-after",
        choices=[stage.value for stage in refresh.Stage],
        default="export",
    )
    refresh_parser.add_argument(
        "--register",
        action="store_true",
        help="enter the gold tables in the session's catalog",
    )
    refresh_parser.set_defaults(command=_refresh)

    follow_parser = subparsers.add_parser(
        "follow", help="keep a table current from the files in a landing folder"
    )
    follow_parser.add_argument("stream", choices=_STREAMS)
    follow_parser.add_argument(
        "data_dir", help="folder of the calendar, rules and signers"
    )
    follow_parser.add_argument("landing", help="folder in which the files arrive")
    follow_parser.add_argument(
        "table_dir", help="folder of the table and of the stream's progress"
    )
    follow_parser.add_argument(
        "--every", help="keep running and look for files this often, as '5 minutes'"
    )
    follow_parser.set_defaults(command=_follow)

    superseded_parser = subparsers.add_parser(
        "superseded",
        help="list the replaced versions under a folder, which may be deleted",
    )
    superseded_parser.add_argument("folder", help="output folder or maintained table")
    superseded_parser.set_defaults(command=_superseded)
    return parser
