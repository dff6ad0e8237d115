"""Command-line interface. Each subcommand runs one job, with arguments derived from the job's signature."""

import argparse
import dataclasses
import inspect
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from dropsift.errors import DropsiftError
from dropsift.plans import (
    backups,
    checker,
    crawls,
    imports,
    learning,
    namespaces,
    shortlists,
    sql_access,
    summaries,
    upkeep,
)
from dropsift.queries.catalog import run_query
from dropsift.session import build_session
from dropsift.sources.scratch import clear_scratch
from dropsift.sources.store import Store
from dropsift.streaming import checks, flips, loads

JOBS: Sequence[Callable] = (
    namespaces.create_domains,
    namespaces.open_domains,
    namespaces.read_stored_table,
    crawls.scan_page_files,
    crawls.ingest_listings,
    crawls.ingest_listings_quarantine,
    crawls.extract_domain_links,
    crawls.backfill_listing_ranks,
    upkeep.upsert_domains,
    upkeep.load_scan_batches,
    upkeep.update_domains,
    upkeep.refresh_validity,
    upkeep.trim_domains,
    upkeep.flag_censored,
    upkeep.promote_to_prod,
    upkeep.migrate_wide_domains,
    shortlists.valid_domains,
    shortlists.lookup_domain,
    shortlists.approved_domains,
    shortlists.nightly_shortlist,
    shortlists.purchase_orders,
    sql_access.query_views,
    sql_access.publish_to_catalog,
    checker.recheck_queue,
    checker.check_availability_live,
    imports.import_files,
    imports.import_jdbc,
    imports.import_lakehouse,
    backups.export_database,
    backups.import_database,
    backups.replay_store,
    summaries.summarise_names,
    summaries.probe_names,
    learning.train_model,
    learning.apply_model,
    loads.stream_ingest_listings,
    loads.stream_upsert_scans,
    loads.stream_candidate_alerts,
    checks.daily_refresh,
    checks.stream_check_health,
    checks.stream_confirm_scans,
    flips.stream_availability_flips,
    run_query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    job = args["job"]
    spark = build_session(dict(args["conf"]))
    try:
        result = job(
            spark,
            **{
                parameter.name: _get_argument_value(parameter, args)
                for parameter in _get_job_parameters(job)
            },
        )
        _report_result(result, args)
    except (DropsiftError, AnalysisException, ValueError) as error:
        print(f"dropsift: {error}", file=sys.stderr)
        return 1
    finally:
        clear_scratch(spark)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dropsift", description="Find, store and screen dropped domain names."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_argument(subparser, field.name, field.type, field.default)
            else:
                _add_argument(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="new folder for the result as Parquet, in place of a preview",
            )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    """Add a positional argument for a parameter without a default, and an option for one with a default."""
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        kwargs = {"action": "store_true"}
    elif typing.get_origin(arg_type) is Sequence:
        kwargs = {"nargs": "+"}
    elif typing.get_origin(arg_type) is Mapping:
        kwargs = {"nargs": "+", "type": _pair, "metavar": "KEY=VALUE"}
    else:
        kwargs = {
            "type": arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
        }
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        help_text = "default: %(default)s" if default else None
        parser.add_argument(
            f"--{_to_kebab_case(name)}", default=default, help=help_text, **kwargs
        )


def _get_argument_value(parameter: inspect.Parameter, args: dict) -> object:
    arg_type = parameter.annotation
    if dataclasses.is_dataclass(arg_type):
        return arg_type(
            **{field.name: args[field.name] for field in dataclasses.fields(arg_type)}
        )
    value = args[parameter.name]
    return (
        dict(value)
        if isinstance(value, list) and isinstance(value[0], tuple)
        else value
    )


def _report_result(result: DataFrame | Store | None, args: dict) -> None:
    if isinstance(result, Store):
        snapshot = result.snapshot()
        print(
            f"{result.root} is at version {snapshot.version} and holds: {', '.join(sorted(snapshot.tables))}"
        )
    elif result is not None and args["output"]:
        result.write.parquet(args["output"], compression="zstd")
    elif result is not None:
        result.show(truncate=80)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
