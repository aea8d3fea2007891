"""Load and query a retail bank's bronze, silver and gold tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from ledgerlake.feeds import BRANCHES, CUSTOMERS, TRANSACTIONS
from ledgerlake.jobs import bronze, gold, inventory, medallion, repair, silver
from ledgerlake.plans.current import CUSTOMER_VERSIONING, TRANSACTION_VERSIONING
from ledgerlake.queries.catalogue import QUERIES
from ledgerlake.rules import REPORTING_TIMEZONE, FraudRules, SegmentRules, Settings
from ledgerlake.session import start_session
from ledgerlake.sources.landing import create_landing_zone
from ledgerlake.sources.warehouse import WRITE_MODES, Warehouse
from ledgerlake.streaming import activity, alerts, holding, upserts
from ledgerlake.streaming.runner import TriggerConfig, await_termination, running

# Tables supported by the `maintain` command, mapped to their job factory and bronze source feeds.
MAINTAINED_TABLES = {
    "current_transactions": (
        partial(upserts.CurrentRows, versioning=TRANSACTION_VERSIONING),
        TRANSACTIONS,
    ),
    "current_customers": (
        partial(upserts.CurrentRows, versioning=CUSTOMER_VERSIONING),
        CUSTOMERS,
    ),
    "customer_history": (upserts.CustomerHistory, CUSTOMERS),
    "branch_daily_totals": (upserts.BranchDailyTotals, TRANSACTIONS),
    "stream_row_counts": (activity.RowCounts, TRANSACTIONS),
    "channel_hours": (activity.HourlyChannelTotals, TRANSACTIONS),
    "customer_sessions": (activity.CustomerSessions, TRANSACTIONS),
    "velocity_alerts": (alerts.VelocityAlerts, TRANSACTIONS),
    "high_value_alerts": (alerts.HighValueAlerts, TRANSACTIONS),
    "pending_settlements": (alerts.PendingSettlements, TRANSACTIONS),
    "released_transactions": (
        holding.ReleasedTransactions,
        TRANSACTIONS,
        CUSTOMERS,
        BRANCHES,
    ),
}

# Each option maps to a field of `SegmentRules` or `FraudRules`, whose default applies if the option is omitted.
RULE_OPTIONS = {
    "--high-value-total": {
        "type": float,
        "help": "a customer whose amounts add up to more is of high value",
    },
    "--new-user-months": {
        "type": int,
        "help": "a customer who joined within so many months is new",
    },
    "--inactive-months": {
        "type": int,
        "help": "a customer without a transaction for so many months is inactive",
    },
    "--credit-risk-score": {
        "type": int,
        "help": "a customer with a lower score is a credit risk",
    },
    "--loyal-days": {
        "type": int,
        "help": "a customer who joined more than so many days ago is loyal",
    },
    "--amount-limit": {"type": float, "help": "flag larger amounts"},
    "--velocity-limit": {"type": int, "help": "flag customers with more transactions"},
    "--usual-location": {"help": "flag transactions at any other location"},
    "--watched-names": {
        "nargs": "*",
        "metavar": "NAME",
        "help": "flag the transactions of customers so named",
    },
    "--suspicious-type": {"help": "flag transactions of this type"},
}
OPTIONS = {
    **RULE_OPTIONS,
    "--catalog": {
        "default": "spark_catalog",
        "help": "catalog that holds the layer schemas",
    },
    "--location": {
        "help": "folder for the tables; needed unless the catalog has a lasting metastore"
    },
    "--prefix": {"default": "", "help": "put before the names of the layer schemas"},
    "--format": {"default": "parquet", "help": "file format of the tables"},
    "--landing": {
        "required": True,
        "help": "folder with raw_customers, raw_transactions and raw_branches",
    },
    "--checkpoints": {
        "required": True,
        "help": "shared folder in which streams keep their progress",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time of the run in ISO form, UTC by default; now if left out",
    },
    "--zone": {
        "default": REPORTING_TIMEZONE,
        "help": "time zone in which silver shows load times",
    },
    "--archive": {
        "help": "folder outside the landing zone to which loaded customer and transaction files move"
    },
    "--compact": {
        "action": "store_true",
        "help": "also discard the superseded rows, which rewrites the tables",
    },
    "--mode": {
        "choices": WRITE_MODES,
        "default": "overwrite",
        "help": "replace the stored rows, or add to them",
    },
    "--interval": {
        "help": 'keep running and look for input this often, e.g. "1 minute"'
    },
    "--data": {"required": True, "help": "folder of Parquet extracts"},
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "tables": {"nargs": "+", "choices": MAINTAINED_TABLES},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of those that `queries` lists",
    },
}
WAREHOUSE_OPTIONS = ("--catalog", "--location", "--prefix", "--format")


def _get_spark(settings: dict[str, str] | None = None) -> SparkSession:
    return SparkSession.getActiveSession() or start_session(settings=settings)


def _init_warehouse(args: Namespace) -> Warehouse:
    """Return the warehouse with bronze and silver tables registered. In-memory catalogs need this on every run."""
    warehouse = Warehouse(
        _get_spark(), args.catalog, args.location, args.prefix, args.format
    )
    bronze.create_tables(warehouse)
    silver.set_up(warehouse)
    return warehouse


def _build_rules(args: Namespace) -> tuple[SegmentRules, FraudRules]:
    def get_overrides(rules_cls: type) -> dict[str, object]:
        values = {
            field.name: getattr(args, field.name, None) for field in fields(rules_cls)
        }
        return {name: value for name, value in values.items() if value is not None}

    return SegmentRules(**get_overrides(SegmentRules)), FraudRules(
        **get_overrides(FraudRules)
    )


def _cmd_setup(args: Namespace) -> None:
    """Create the landing folders, the layer schemas, and the bronze and silver tables."""
    create_landing_zone(_init_warehouse(args).spark, args.landing)


def _cmd_bronze(args: Namespace) -> None:
    """Load newly landed CSV files into bronze."""
    bronze.load(
        _init_warehouse(args),
        args.landing,
        args.checkpoints,
        args.clock,
        args.mode,
        args.archive,
    )


def _cmd_silver(args: Namespace) -> None:
    """Clean new bronze rows into silver."""
    silver.load(_init_warehouse(args), args.checkpoints, args.zone)


def _cmd_gold(args: Namespace) -> None:
    """Publish the four gold tables from silver."""
    gold.load(_init_warehouse(args), args.clock, args.mode, *_build_rules(args))


def _cmd_run(args: Namespace) -> None:
    """Run bronze, silver and gold in turn, and show the size of every table."""
    warehouse = _init_warehouse(args)
    settings = Settings(*_build_rules(args), args.zone)
    medallion.run(
        warehouse, args.landing, args.checkpoints, args.clock, settings, args.archive
    )
    inventory.row_counts(medallion.tables(warehouse)).show(truncate=False)


def _cmd_repair(args: Namespace) -> None:
    """Load the files whose columns are swapped again, by their headers' names, and correct all layers."""
    settings = Settings(*_build_rules(args), args.zone)
    repair.repair_misread_files(
        _init_warehouse(args), args.landing, args.checkpoints, args.clock, settings
    )


def _cmd_feed(args: Namespace) -> None:
    """Keep transactions flowing from the landing folder to silver, until interrupted."""
    job_args = _init_warehouse(args), args.landing, args.checkpoints
    with medallion.run_transaction_streams(
        *job_args, args.interval or "1 minute", args.zone, args.archive
    ) as streams:
        await_termination(*streams)


def _cmd_maintain(args: Namespace) -> None:
    """Bring merged tables, running totals and alerts up to date with bronze."""
    warehouse = _init_warehouse(args)
    stream_starters = []
    for job_factory, *feeds in map(MAINTAINED_TABLES.get, args.tables):
        job = job_factory(warehouse, args.checkpoints)
        sources = [bronze.table(warehouse, feed) for feed in feeds]
        if args.compact:
            await_termination(job.follow(*sources))
            job.compact()
        stream_starters.append(
            partial(job.follow, *sources, pace=TriggerConfig(args.interval))
        )
    with running(*stream_starters) as streams:
        await_termination(*streams)


def _cmd_query(args: Namespace) -> None:
    """Run a ready-made query on a folder of extracts."""
    # Use an in-memory catalog to keep the query's scratch schemas out of a persistent metastore.
    result_df = QUERIES[args.name](
        _get_spark({"spark.sql.catalogImplementation": "in-memory"}), args.data
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _cmd_queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{query.__doc__}")


COMMANDS: dict[str, tuple[Callable[[Namespace], None], tuple[str, ...]]] = {
    "setup": (_cmd_setup, ("--landing", *WAREHOUSE_OPTIONS)),
    "bronze": (
        _cmd_bronze,
        (
            "--landing",
            "--checkpoints",
            "--clock",
            "--mode",
            "--archive",
            *WAREHOUSE_OPTIONS,
        ),
    ),
    "silver": (_cmd_silver, ("--checkpoints", "--zone", *WAREHOUSE_OPTIONS)),
    "gold": (_cmd_gold, ("--clock", "--mode", *RULE_OPTIONS, *WAREHOUSE_OPTIONS)),
    "run": (
        _cmd_run,
        (
            "--landing",
            "--checkpoints",
            "--clock",
            "--zone",
            "--archive",
            *RULE_OPTIONS,
            *WAREHOUSE_OPTIONS,
        ),
    ),
    "repair": (
        _cmd_repair,
        (
            "--landing",
            "--checkpoints",
            "--clock",
            "--zone",
            *RULE_OPTIONS,
            *WAREHOUSE_OPTIONS,
        ),
    ),
    "feed": (
        _cmd_feed,
        (
            "--landing",
            "--checkpoints",
            "--interval",
            "--zone",
            "--archive",
            *WAREHOUSE_OPTIONS,
        ),
    ),
    "maintain": (
        _cmd_maintain,
        ("tables", "--checkpoints", "--interval", "--compact", *WAREHOUSE_OPTIONS),
    ),
    "query": (_cmd_query, ("name", "--data", "--output")),
    "queries": (_cmd_queries, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="ledgerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    args.action(args)
