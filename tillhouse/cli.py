"""The command line: load or audit a warehouse, query it in SQL, or run a named query."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.layers import (
    GOLD_RELATIONS,
    attach_warehouse,
    derive_gold,
    open_stored_gold,
    open_stored_silver,
)
from tillhouse.operators.relational import count_table_rows, union_with_label
from tillhouse.plans.loads import load_bronze, load_silver, publish_gold
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.plans.steps import StepFailed
from tillhouse.quality.audits import gold_quality_report, silver_quality_report
from tillhouse.quality.checks import FAIL
from tillhouse.session import build_session
from tillhouse.sources.commits import stale_folders
from tillhouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

log = logging.getLogger(__name__)

EXIT_OK = 0
EXIT_LOAD_FAILED = 1
EXIT_CHECKS_FAILED = 3
_QUERY_PACKAGES = (
    "operators",
    "sources",
    "plans",
    "quality",
    "streaming",
    "reports",
    "models",
)
_MAX_SHOWN_ROWS = 100

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Collect the queries from each package's ``queries`` module."""
    modules = [
        importlib.import_module(f"tillhouse.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(_MAX_SHOWN_ROWS, truncate=False)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(options.master), options.warehouse, options.name)


def _refresh(options: argparse.Namespace) -> int:
    summary = refresh_warehouse(
        _open_warehouse(options),
        options.feeds,
        options.run_id,
        options.expected_unknown_mailers,
    )
    _write_or_show(summary.orderBy("layer", "table_name"))
    return EXIT_OK


def _reload(options: argparse.Namespace) -> int:
    if (options.layer == BRONZE) != bool(options.feeds):
        _build_parser().error("--feeds is needed for bronze, and for no other layer")
    warehouse = _open_warehouse(options)
    if options.layer == BRONZE:
        _write_or_show(load_bronze(warehouse, options.feeds, run_id=options.run_id))
    elif options.layer == SILVER:
        _write_or_show(load_silver(warehouse, run_id=options.run_id))
    else:
        _write_or_show(
            count_table_rows(
                publish_gold(warehouse, open_stored_silver(warehouse), options.run_id)
            )
        )
    return EXIT_OK


def _audit(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(options)
    silver = open_stored_silver(warehouse)
    has_stored_gold = all(
        warehouse.has_table(GOLD, relation) for relation in GOLD_RELATIONS
    )
    gold = open_stored_gold(warehouse) if has_stored_gold else derive_gold(silver)
    reports = {
        SILVER: silver_quality_report(silver, options.expected_unknown_mailers),
        GOLD: gold_quality_report(gold, silver),
    }
    report = union_with_label(reports, "layer")
    _write_or_show(report)
    return (
        EXIT_OK
        if report.filter(col("status") == FAIL).isEmpty()
        else EXIT_CHECKS_FAILED
    )


def _sql(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(options)
    attach_warehouse(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options.output)
    return EXIT_OK


def _query(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    query = discover_queries()[options.query]
    storage_params = inspect.signature(query).parameters.keys() & {
        "warehouse",
        "location",
    }
    storage_args = {}
    if options.store:
        if not storage_params:
            _build_parser().error(
                f"{options.query} stores no tables; use --output for its result"
            )
        warehouse = Warehouse(spark, options.store, options.name)
        storage_args = {"warehouse": warehouse, "location": warehouse.location}
    elif storage_params:
        log.warning(
            "this is a trial run: without --store, its tables are gone when it ends"
        )
    query_kwargs = {
        name: value for name, value in storage_args.items() if name in storage_params
    }
    _write_or_show(query(spark, options.data, **query_kwargs), options.output)
    return EXIT_OK


def _stale(options: argparse.Namespace) -> int:
    for path in stale_folders(build_session(options.master), options.location):
        print(path)
    return EXIT_OK


def _list(options: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    name_args = argparse.ArgumentParser(add_help=False)
    name_args.add_argument(
        "--name", default="retail", help="the prefix of the warehouse's SQL names"
    )
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[name_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    resume_args = argparse.ArgumentParser(add_help=False)
    resume_args.add_argument(
        "--run-id", help="give the same id again to resume a failed run"
    )
    audit_args = argparse.ArgumentParser(add_help=False)
    audit_args.add_argument(
        "--expected-unknown-mailers",
        type=int,
        help="how many placements should have no mailer",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=list(parents))
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh",
        _refresh,
        "load and audit all layers",
        warehouse_args,
        audit_args,
        resume_args,
    )
    refresh.add_argument(
        "--feeds", required=True, help="the folder of the eight CSV feeds"
    )
    reload = add_command(
        "reload",
        _reload,
        "load one layer and leave the others",
        warehouse_args,
        resume_args,
    )
    reload.add_argument("layer", choices=[BRONZE, SILVER, GOLD])
    reload.add_argument("--feeds", help="for bronze, the folder of the eight CSV feeds")
    add_command(
        "audit",
        _audit,
        "audit the stored silver and gold layers",
        warehouse_args,
        audit_args,
    )
    add_command(
        "sql", _sql, "run SQL on the stored tables", warehouse_args, output_args
    ).add_argument("statement")
    query = add_command("query", _query, "run a named query", output_args, name_args)
    query.add_argument("query", choices=discover_queries(), metavar="QUERY")
    query.add_argument(
        "--data", required=True, help="a warehouse, or a folder of raw tables"
    )
    query.add_argument(
        "--store", help="where a load, merge or stream keeps its tables and resumes"
    )
    stale = add_command(
        "stale", _stale, "list the replaced folders that no table uses any more"
    )
    stale.add_argument(
        "location", help="a warehouse, or the store of a stream or merge"
    )
    add_command("list", _list, "list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return options.run(options)
    except StepFailed:
        return EXIT_LOAD_FAILED
