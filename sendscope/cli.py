"""The command line: one subcommand per job.

The exit status is 0 on success, 1 if the numbers do not reconcile, and 2 if the job could not
run with the arguments, settings or tables that it was given.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module
from pathlib import Path
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sendscope.analyses import backtest, decay, efficiency, experiments, routing
from sendscope.analyses.settling import SETTLE_DAYS
from sendscope.functions.weeks import weeks_before
from sendscope.models import bayesian, mix
from sendscope.operators.cube import (
    NO_RULES,
    CubeRules,
    build_cube,
    build_settled_cube,
    cube_sql,
)
from sendscope.operators.filters import filter_week_range
from sendscope.operators.metrics import rollup_metrics
from sendscope.plans import ingest, publish, reconcile, repair, stored_cube, traffic
from sendscope.plans.backfill import ReportArchive
from sendscope.plans.change_log import ChangeLog
from sendscope.plans.remapping import Mappings, restate_cube
from sendscope.plans.store import Store
from sendscope.plans.sync_to_report import sync_to_report
from sendscope.quality.gate import ReconciliationError
from sendscope.reports.sections import Thresholds
from sendscope.session import get_session
from sendscope.settings import DEFAULT_SETTINGS, Settings
from sendscope.sources import database, monthly
from sendscope.sources.schemas import LEADS, SENDS
from sendscope.sources.versions import (
    RETAINED_VERSIONS,
    VersionedOutput,
    VersionedTable,
)
from sendscope.sources.warehouse import Warehouse
from sendscope.streaming import cube as cube_stream
from sendscope.streaming import leads as lead_stream
from sendscope.streaming import monitors
from sendscope.streaming.runner import Pace

Result = TypeVar("Result")
Options = argparse.Namespace
Command = Callable[[Warehouse, Options], DataFrame | None]

QUERY_PACKAGES = (
    "sources",
    "operators",
    "analyses",
    "quality",
    "reports",
    "plans",
    "models",
)

# Analyses that need only the cube, mapped to their default lookback window in weeks.
_DEFAULT_LOOKBACK_WEEKS = {
    efficiency.cohort_efficiency: None,
    efficiency.top_cells: None,
    efficiency.recipient_by_cohort: 4,
    efficiency.cohort_gap_trend: None,
    efficiency.efficiency_outliers: None,
    efficiency.opportunity_concentration: None,
    efficiency.source_kill_review: None,
    routing.sender_ranking: 4,
    routing.industry_sender_ranking: 4,
    routing.industry_routing: None,
    routing.sender_migration_impact: None,
    routing.cohort_winner_comparison: None,
    backtest.allocation_backtest: None,
    decay.source_decay: 8,
    decay.source_decline_streaks: None,
    decay.source_rolling_hrr: None,
    decay.source_resilience: decay.HISTORY_WEEKS,
    decay.cell_variance: decay.HISTORY_WEEKS,
    decay.cell_decay_alerts: None,
    decay.decay_rule_comparison: None,
    decay.reply_signal_diagnosis: None,
    decay.reply_change_decomposition: None,
    experiments.power_baseline: 8,
    experiments.cell_test_feasibility: decay.HISTORY_WEEKS,
    bayesian.bayesian_decay_alerts: None,
    bayesian.rare_outcome_alerts: None,
    bayesian.cell_rate_shrinkage: None,
    mix.mix_adjusted_effects: None,
    rollup_metrics: None,
}
ANALYSES = {analysis.__name__: analysis for analysis in _DEFAULT_LOOKBACK_WEEKS}

STREAMS = (
    "cube",
    "alerts",
    "clean",
    "leads",
    "lead-matches",
    "volume",
    "lifecycle",
    "gaps",
)

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": STREAMS},
    "name": {"help": "a function in one of the packages' `queries` modules"},
    "statement": {"help": "a query over the view outreach_cube, with :name markers"},
    "--active-accounts": {
        "action": "store_true",
        "help": "leave out inactive accounts",
    },
    "--as-of": {**_DATE_ARG_OPTIONS, "default": date.today(), "help": "default: today"},
    "--connections": {"type": int, "default": 5, "help": "the most to open at once"},
    "--csv": {"help": "a new folder for a CSV copy of each section"},
    "--cube": {"help": "a stored cube to use instead of building one"},
    "--deliveries": {"help": "the folder in which vendor deliveries land"},
    "--end": {**_DATE_ARG_OPTIONS, "help": "the last day of the window"},
    "--feed": {"help": "the folder in which sync batches land"},
    "--files-per-batch": {"type": int},
    "--full": {"action": "store_true", "help": "all twelve sections instead of three"},
    "--intent": {
        "nargs": "*",
        "default": [],
        "help": "sources to add to the intent cohort",
    },
    "--interval": {
        "help": "keep running and look for files this often, e.g. '30 minutes'"
    },
    "--keep": {
        "type": int,
        "default": RETAINED_VERSIONS,
        "help": "how many versions stay readable",
    },
    "--log-changes": {
        "action": "store_true",
        "help": "log what each run changes in the cube",
    },
    "--output": {"help": "the folder to publish to"},
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": "a JSON object of values",
    },
    "--settle-days": {
        "type": int,
        "help": "leave this many last days out of the rates",
    },
    "--settled": {
        "action": "store_true",
        "help": "rates, rankings and alerts of settled sends",
    },
    "--skip-checks": {"action": "store_true", "help": "publish without reconciling"},
    "--start": {**_DATE_ARG_OPTIONS, "help": "the first day of the window"},
    "--strict": {
        "action": "store_true",
        "help": "also check outcomes, cohorts and weeks",
    },
    "--tag-internal": {
        "action": "store_true",
        "help": "flag mail to internal recipients for good",
    },
    "--thresholds": {
        "type": json.loads,
        "default": {},
        "help": "a JSON object of minimums",
    },
    "--whole-weeks": {
        "action": "store_true",
        "help": "leave out weeks that the window cuts",
    },
}
_RULE_FLAGS = "--as-of --settle-days --active-accounts --whole-weeks"
_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _command(
    name: str, required_args: str, optional_args: str = ""
) -> Callable[[Command], Command]:
    """Register a subcommand with its required and optional arguments."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required_args.split(), optional_args.split())
        return handler

    return register


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all `queries` modules, keyed by name."""
    modules = [
        import_module(f"sendscope.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_cube(
    tables: Warehouse, options: Options, start: date | None, end: date | None
) -> DataFrame:
    settle_days = options.settle_days
    rates_through = (
        None if settle_days is None else options.as_of - timedelta(days=settle_days)
    )
    rules = CubeRules(rates_through, options.active_accounts, options.whole_weeks)
    if options.cube and rules != NO_RULES:
        raise ValueError("A stored cube has no days or accounts left to apply rules to")
    if options.cube:
        return filter_week_range(
            VersionedTable(tables.spark, options.cube).read(), start, end
        )
    if rules == NO_RULES:
        return build_cube(*tables.star, options.settings, start=start, end=end)
    if rules.whole_weeks:
        end = end or options.as_of - timedelta(days=1)
    return build_settled_cube(
        *tables.star, rules, options.settings, start=start, end=end
    )


def _store(
    tables: Warehouse,
    options: Options,
    root: str | None,
    *table_names: str,
    feed: DataFrame | None = None,
) -> Store:
    """Open the store at `root` (default: the data folder) and initialize the named tables."""
    internal_recipients = (
        tables.internal_recipients if getattr(options, "tag_internal", False) else None
    )
    store = Store(
        tables.spark, root or tables.root, options.settings, internal_recipients
    )
    return store.start_from(tables, *table_names, feed=feed)


def _save_result(result: DataFrame, options: Options) -> DataFrame:
    if options.output:
        return (
            VersionedTable(result.sparkSession, options.output).overwrite(result).read()
        )
    return result


def _call_with_user_args(
    function: Callable[..., Result], *args: object, given: dict[str, object]
) -> Result:
    """Call `function` after validating user-supplied keyword arguments against its signature."""
    try:
        inspect.signature(function).bind(*args, **given)
    except TypeError as error:
        raise ValueError(f"{function.__name__}: {error}") from error
    return function(*args, **given)


@_command(
    "analyze", "analysis", f"--start --end --parameters --cube --output {_RULE_FLAGS}"
)
def _analyze(tables: Warehouse, options: Options) -> DataFrame:
    """Run a cube analysis over its default lookback window, or over the given window."""
    analysis = ANALYSES[options.analysis]
    lookback_weeks = _DEFAULT_LOOKBACK_WEEKS[analysis]
    default_start = (
        weeks_before(options.as_of, lookback_weeks) if lookback_weeks else None
    )
    cube = _build_cube(tables, options, options.start or default_start, options.end)
    return _save_result(
        _call_with_user_args(analysis, cube, given=options.parameters), options
    )


@_command(
    "sql", "statement", f"--parameters --start --end --cube --output {_RULE_FLAGS}"
)
def _sql(tables: Warehouse, options: Options) -> DataFrame:
    """Run a read-only SQL query on the cube."""
    cube = _build_cube(tables, options, options.start, options.end)
    return _save_result(cube_sql(cube, options.statement, options.parameters), options)


@_command("query", "name", "--output")
def _query(tables: Warehouse, options: Options) -> DataFrame:
    """Run a predefined query with its preset dates, thresholds and settings."""
    queries = discover_queries()
    if options.name not in queries:
        raise ValueError(
            f"No query is called {options.name}. Choose from {', '.join(queries)}"
        )
    return _save_result(queries[options.name](tables.spark, tables.root), options)


@_command("reconcile", "--output", "--as-of --cube --strict")
def _reconcile(tables: Warehouse, options: Options) -> None:
    """Run the ten reconciliation checks, and fail if any of them finds violations."""
    cube = VersionedTable(tables.spark, options.cube).read() if options.cube else None
    result = reconcile.run_reconciliation(
        *tables.star,
        options.as_of,
        options.output,
        options.settings,
        cube,
        strict=options.strict,
    )
    result.summary.show(truncate=False)
    result.raise_on_failure()


@_command("validate", "--output")
def _validate(tables: Warehouse, options: Options) -> DataFrame:
    """List source rows that violate a documented key, foreign key or allowed-value constraint."""
    return reconcile.validate_source_tables(tables.spark, tables.root, options.output)


@_command("exclusions", "--output")
def _exclusions(tables: Warehouse, options: Options) -> DataFrame:
    """Account for every send row, and list orphaned rows for repair."""
    return reconcile.explain_exclusions(*tables.star, options.output).orderBy(
        "send_week", "reason"
    )


@_command("repair", "--output", "--as-of")
def _repair(tables: Warehouse, options: Options) -> DataFrame:
    """Deduplicate sends, recover missing leads, and show the check results before and after."""
    args = (tables.deliveries, options.as_of, options.output, options.settings)
    checks = repair.repair_send_log(*tables.star, *args).record.read("checks")
    return checks.orderBy("check_no", "stage", ascending=[True, False])


@_command(
    "report",
    "--start --end --output",
    f"--full --settled --cube --thresholds --skip-checks --csv {_RULE_FLAGS}",
)
def _report(tables: Warehouse, options: Options) -> DataFrame:
    """Reconcile a window and publish its report; --cube implies a full report and strict checks."""
    if sum([options.settled, bool(options.cube), options.skip_checks]) > 1:
        raise ValueError("Choose only one of --settled, --cube and --skip-checks")
    if (
        options.full
        if options.settled
        else options.active_accounts or options.whole_weeks
    ):
        raise ValueError(
            "--active-accounts and --whole-weeks need --settled; --full excludes it"
        )
    inputs = (*tables.star, options.start, options.end)
    common_kwargs = {"output": options.output, "settings": options.settings}
    report_kwargs = common_kwargs | {
        "as_of": options.as_of,
        "thresholds": _call_with_user_args(Thresholds, given=options.thresholds),
        "settle_days": (
            SETTLE_DAYS if options.settle_days is None else options.settle_days
        ),
    }
    if options.settled:
        rules = {
            name: getattr(options, name) for name in ("active_accounts", "whole_weeks")
        }
        report = publish.publish_settled_report(*inputs, **report_kwargs, **rules)
    elif options.cube:
        cube = VersionedTable(tables.spark, options.cube).read()
        report = publish.publish_from_stored_cube(cube, *inputs, **report_kwargs)
    elif options.full:
        report = publish.publish_full_report(
            *inputs, **report_kwargs, skip_checks=options.skip_checks
        )
    else:
        report = publish.publish_weekly_report(
            *inputs, **common_kwargs, skip_checks=options.skip_checks
        )
    if options.csv:
        report.export_csv(options.csv)
    return publish.build_manifest(report)


@_command("backfill", "--output")
def _backfill(tables: Warehouse, options: Options) -> DataFrame:
    """Publish the missing report for each past week that passes reconciliation."""
    archive = ReportArchive(tables.spark, options.output).backfill(
        *tables.star, options.settings
    )
    return archive.ledger().orderBy("send_week")


@_command("restate", "--output")
def _restate(tables: Warehouse, options: Options) -> DataFrame:
    """Restate past weekly reports from the synced data, and list what changed."""
    inputs = _store(tables, options, None, SENDS, LEADS).inputs(tables.senders)
    return (
        ReportArchive(tables.spark, options.output).restate(inputs).orderBy("send_week")
    )


@_command("remap", "--output", "--intent --as-of")
def _remap(tables: Warehouse, options: Options) -> DataFrame:
    """Restate the cube with the industry reviews and new intent sources, and show the changes."""
    old_mappings = Mappings(options.settings)
    new_mappings = Mappings(
        options.settings.with_intent_sources(*options.intent), tables.industry_reviews
    )
    return restate_cube(
        *tables.star, old_mappings, new_mappings, options.as_of, options.output
    ).read("moves")


@_command("sync", "--output", "--tag-internal")
def _sync(tables: Warehouse, options: Options) -> None:
    """Merge the sync feed into the send log of the store in OUTPUT."""
    _store(tables, options, options.output, SENDS, feed=tables.feed)


@_command("sync-changes", "--output", "--tag-internal")
def _sync_changes(tables: Warehouse, options: Options) -> DataFrame:
    """Sync the store in OUTPUT, refresh its cube, and log each run's changes to the cube."""
    change_log = ChangeLog(_store(tables, options, options.output, SENDS, LEADS))
    return (
        change_log.apply(tables.feed, tables.senders)
        .read()
        .orderBy("synced_at", ascending=False)
    )


@_command("apply-internal-list", "--output")
def _apply_internal_list(tables: Warehouse, options: Options) -> DataFrame:
    """Exclude mail to internal recipients from the send log and cube of the store in OUTPUT."""
    store = _store(tables, options, options.output, SENDS, LEADS)
    traffic.update_internal_list(store, tables.internal_recipients, tables.senders)
    return traffic.summarize_weekly_traffic(store).orderBy("send_week")


@_command("import-leads", "--output")
def _import_leads(tables: Warehouse, options: Options) -> None:
    """Add the delivered leads to the lead table of the store in OUTPUT."""
    _store(tables, options, options.output, LEADS).import_leads(tables.deliveries)


@_command("tag-internal", "--output")
def _tag_internal(tables: Warehouse, options: Options) -> None:
    """Flag sends to internal recipients as test mail."""
    ingest.write_tagged_sends(tables.sends, tables.internal_recipients, options.output)


@_command("by-month", "--output")
def _by_month(tables: Warehouse, options: Options) -> None:
    """Write the send log partitioned by calendar month."""
    monthly.write_sends_by_month(tables.sends, options.output)


@_command("store-cube", "--output")
def _store_cube(tables: Warehouse, options: Options) -> None:
    """Build the full cube and write it partitioned by week."""
    store = Store(tables.spark, tables.root, options.settings)
    is_initialized = store.sends.is_started() and store.leads.is_started()
    input_state = store.inputs(tables.senders).state() if is_initialized else None
    stored_cube.store_cube(*tables.star, options.output, options.settings, input_state)


@_command("refresh-cube", "", "--output --cube --tag-internal")
def _refresh_cube(tables: Warehouse, options: Options) -> None:
    """Import and sync into the store in OUTPUT (default: DATA), and refresh its cube, or CUBE."""
    store = _store(tables, options, options.output, SENDS, LEADS)
    store.take_in(tables.feed, tables.deliveries)
    stored_cube.refresh_cube(
        store.inputs(tables.senders), options.cube or store.cube.root
    )


@_command("sync-to-report", "--start --end --output", "--tag-internal")
def _sync_to_report(tables: Warehouse, options: Options) -> DataFrame:
    """Import, sync, refresh the cube, reconcile and publish, resuming an interrupted run."""
    args = (options.start, options.end, options.output, options.settings)
    report = sync_to_report(tables, *args, tag_internal=options.tag_internal)
    return publish.union_summary_sections(report)


@_command("unused-folders", "--output", "--keep")
def _unused_folders(tables: Warehouse, options: Options) -> None:
    """Print the folders of a published table or report that a retention job may remove."""
    for folder in VersionedOutput(tables.spark, options.output).unused_folders(
        options.keep
    ):
        print(folder)


@_command("load-database", "--start --end", "--connections")
def _load_database(tables: Warehouse, options: Options) -> None:
    """Copy the database at SENDSCOPE_JDBC_URL into the data folder."""
    source = database.Database.from_environment(options.connections)
    ranges = database.DateRanges(options.start, options.end, options.connections)
    database.load_from_database(tables.spark, source, tables.root, ranges)


@_command(
    "stream",
    "job --output",
    "--feed --deliveries --interval --files-per-batch --thresholds --log-changes",
)
def _stream(tables: Warehouse, options: Options) -> None:
    """Run a streaming job that updates tables from landing folders (default: DATA/landing)."""
    feed = options.feed or f"{tables.root}/landing/feed"
    deliveries = options.deliveries or f"{tables.root}/landing/deliveries"
    sink_kwargs = {
        "output": options.output,
        "pace": Pace(options.files_per_batch, options.interval),
    }
    kwargs_with_settings = {**sink_kwargs, "settings": options.settings}
    min_sends = _call_with_user_args(
        Thresholds, given=options.thresholds
    ).cell_weekly_sends
    jobs = {
        "cube": lambda: cube_stream.stream_cube_refresh(
            *tables.star, feed, log_changes=options.log_changes, **kwargs_with_settings
        ),
        "alerts": lambda: cube_stream.stream_decay_alerts(
            *tables.star, feed, min_sends=min_sends, **kwargs_with_settings
        ),
        "clean": lambda: cube_stream.stream_clean_ingest(
            tables.sends, tables.internal_recipients, feed, **sink_kwargs
        ),
        "leads": lambda: lead_stream.stream_lead_import(
            tables.leads, deliveries, **kwargs_with_settings
        ),
        "lead-matches": lambda: lead_stream.stream_late_lead_match(
            tables.leads, feed, deliveries, **sink_kwargs
        ),
        "volume": lambda: monitors.stream_daily_volume(
            tables.senders, feed, **sink_kwargs
        ),
        "lifecycle": lambda: monitors.stream_send_lifecycle(
            tables.spark, feed, **sink_kwargs
        ),
        "gaps": lambda: monitors.stream_sync_gaps(tables.senders, feed, **sink_kwargs),
    }
    jobs[options.job]().awaitTermination()


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sendscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required_args, optional_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        for argument in required_args + optional_args:
            required_kwargs = (
                {"required": argument in required_args}
                if argument.startswith("--")
                else {}
            )
            subparser.add_argument(argument, **_ARGUMENTS[argument], **required_kwargs)
        subparser.add_argument(
            "--settings",
            type=_settings_file,
            default=DEFAULT_SETTINGS,
            help="a JSON file",
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="how many rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("sendscope").setLevel(logging.INFO)
    try:
        result = options.run(
            Warehouse(get_session(), options.data, verify=True), options
        )
        if result is not None:
            result.show(options.show, truncate=False)
    except (ReconciliationError, database.IncompleteCopyError) as error:
        print(error, file=sys.stderr)
        return 1
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 2
    return 0
