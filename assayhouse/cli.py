"""CLI for loading and querying warehouse layers, searching audit logs and processing data subject requests."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from assayhouse.plans.audit import exports, retention, search
from assayhouse.plans.layers import bronze, end_to_end, exchange, gold, silver
from assayhouse.plans.privacy import casework
from assayhouse.plans.quality import gate
from assayhouse.queries import discover_queries
from assayhouse.session import build_session
from assayhouse.sources import jdbc, landing
from assayhouse.sources.inputs import read_input
from assayhouse.storage import filesystem
from assayhouse.storage.warehouse import Warehouse
from assayhouse.streaming.batches import stream_settings_for
from assayhouse.streaming.layers import ingest_landed_files

_SEARCH_LISTS = ("--user-names", "--roles", "--datasets", "--actions", "--source-ips")
_ARGUMENTS = {
    "source": {"help": "a landing folder of CSV files, or one file"},
    "warehouse": {"help": "the folder that holds the layers"},
    "inputs": {"help": "the folder that holds the input tables"},
    "name": {"help": "a query, as shown by the list command"},
    "statement": {
        "help": "Spark SQL, in which the table layer.name is called layer_name"
    },
    "export": {"help": "the folder of a search's export"},
    "files": {"help": "the folder of the monthly exports' files"},
    "proofs": {"help": "the folder of the monthly exports' proofs"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "the earliest time of a hit, in UTC",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "the time before which hits must lie, in UTC",
    },
    **{
        option: {"nargs": "+", "help": "a hit must have one of these"}
        for option in _SEARCH_LISTS
    },
    "--every": {
        "type": float,
        "help": "keep running, and look for new files after this many seconds",
    },
    "--seed": {
        "action": "store_true",
        "help": "load the sample customers if the source has no records",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set rows with a null name or email aside instead of failing",
    },
    "--warehouse": {
        "help": "where the query keeps the tables and files it stores; by default they are temporary"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it the first rows are printed"
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run time in UTC; by default the clock's",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="assayhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(
            run=handler, now=datetime.now(timezone.utc).replace(tzinfo=None)
        )

    add_command("check", _run_check, "source")
    add_command("bronze", _run_bronze, "source", "warehouse", "--seed", "--now")
    add_command("silver", _run_silver, "warehouse", "--quarantine", "--now")
    add_command("load", _run_load, "source", "warehouse", "--seed", "--now")
    add_command("ingest", _run_ingest, "source", "warehouse", "--every")
    add_command("gold", _run_gold, "warehouse")
    add_command("import", _run_import, "warehouse")
    add_command("publish", _publish, "warehouse")
    add_command("export", _run_export, "inputs", "warehouse")
    add_command("erase", _run_erase, "inputs", "warehouse")
    add_command("superseded", _list_superseded, "warehouse")
    add_command(
        "search",
        _run_search,
        "warehouse",
        "export",
        "--since",
        "--until",
        *_SEARCH_LISTS,
    )
    add_command("verify-search", _run_verify_search, "export")
    add_command("export-log", _run_export_log, "inputs", "files", "proofs")
    add_command("verify-log", _run_verify_log, "files", "proofs")
    add_command("purge", _run_purge, "inputs", "warehouse", "--now")
    add_command("sql", _run_sql, "warehouse", "statement", "--output")
    add_command(
        "query", _run_query, "name", "inputs", "--warehouse", "--output", "--now"
    )
    add_command("list", _list_queries)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("assayhouse").setLevel(logging.INFO)
    options = parser.parse_args(argv)
    options.run(options)


def _run_check(options: argparse.Namespace) -> None:
    """Validate CSV files against the data quality thresholds without loading them, and fail on any violation."""
    spark = build_session()
    unreadable = filesystem.exists(
        spark, options.source
    ) and landing.find_unreadable_files(spark, options.source).take(100)
    if unreadable:
        raise SystemExit(
            "\n".join(
                f"cannot read {file.path or options.source}: {file.reason}"
                for file in unreadable
            )
        )
    customers_df = landing.read_csv(spark, options.source, bronze.CUSTOMER_FIELDS)
    if failures := gate.get_gate_failures(
        customers_df, gate.get_customer_rules(), bronze.CUSTOMER_FIELDS
    ):
        raise SystemExit("\n".join(failures))
    print("passed")


def _run_bronze(options: argparse.Namespace) -> None:
    """Overwrite the bronze table with customer records from CSV files."""
    target = _open_warehouse(options).table(bronze.BRONZE_TABLE)
    inserted_count = bronze.load_bronze(
        options.source, target, options.now, _get_seed_customers(options)
    )
    print(f"bronze: {inserted_count} rows inserted")


def _run_silver(options: argparse.Namespace) -> None:
    """Insert new customers from bronze into silver."""
    get_table = _open_warehouse(options).table
    quarantine = get_table(silver.QUARANTINE_TABLE) if options.quarantine else None
    source = get_table(bronze.BRONZE_TABLE)
    target = get_table(silver.SILVER_TABLE)
    inserted_count = silver.load_silver(source, target, options.now, quarantine)
    print(f"silver: {inserted_count} rows inserted")


def _run_load(options: argparse.Namespace) -> None:
    """Load bronze and then silver. Rerun with the same --now to resume."""
    inserted_counts = end_to_end.load_files(
        options.source,
        _open_warehouse(options),
        options.now,
        _get_seed_customers(options),
    )
    for layer, count in inserted_counts._asdict().items():
        print(f"{layer}: {count} rows inserted")


def _run_ingest(options: argparse.Namespace) -> None:
    """Incrementally append newly landed CSV files to the bronze table of landed customers."""
    target = _open_warehouse(options).table(bronze.LANDED_TABLE)
    settings = stream_settings_for(
        target, None if options.every is None else timedelta(seconds=options.every)
    )
    ingest_landed_files(options.source, target, settings).awaitTermination()
    print(f"{bronze.LANDED_TABLE}: {target.read().count()} rows")


def _run_gold(options: argparse.Namespace) -> None:
    """Rebuild the gold growth table from silver."""
    get_table = _open_warehouse(options).table
    print(
        f"gold: {gold.publish_growth(get_table(silver.SILVER_TABLE), get_table(gold.GROWTH_TABLE)).count()} rows"
    )


def _run_import(options: argparse.Namespace) -> None:
    """Bootstrap bronze and silver from the database configured by the ASSAYHOUSE_JDBC_* environment variables."""
    for name in exchange.import_layers(_get_database(), _open_warehouse(options)):
        print(f"{name}: imported")


def _publish(options: argparse.Namespace) -> None:
    """Copy bronze and silver to the database configured by the ASSAYHOUSE_JDBC_* environment variables."""
    for name in exchange.publish_layers(_open_warehouse(options), _get_database()):
        print(f"{name}: published")


def _run_export(options: argparse.Namespace) -> None:
    """Process open data subject export requests against every warehouse table that contains names or emails."""
    warehouse = _open_warehouse(options)
    report_df = casework.export_open_requests(
        read_input(warehouse.spark, options.inputs, "subject_requests"), warehouse
    )
    for folder, row_count in sorted(
        report_df.groupBy("folder").sum("rows_exported").collect()
    ):
        print(f"{row_count} rows exported to {folder}")


def _run_erase(options: argparse.Namespace) -> None:
    """Apply open erasure requests to tables that contain names or emails, and fail if superseded copies remain."""
    warehouse = _open_warehouse(options)
    requests_df = read_input(warehouse.spark, options.inputs, "subject_requests")
    if remaining_paths := casework.erase_open_requests(requests_df, warehouse):
        raise SystemExit(
            "\n".join(
                [
                    "the erasure is incomplete; dispose of these and run it again:",
                    *remaining_paths,
                ]
            )
        )
    print("the erasure is complete")


def _list_superseded(options: argparse.Namespace) -> None:
    """List table directories and files that are no longer in use, so the storage owner can delete them."""
    warehouse = _open_warehouse(options)
    for name in warehouse.table_names():
        for path in warehouse.table(name).superseded():
            print(path)


def _run_search(options: argparse.Namespace) -> None:
    """Search the combined audit log and export the hits with an integrity proof to a new directory."""
    filters = {
        name: value
        for name, value in vars(options).items()
        if hasattr(search.AuditFilter, name)
    }
    hits_df = search.search_stored(
        _open_warehouse(options).table(retention.COMBINED_LOG_TABLE),
        search.AuditFilter(**filters),
    )
    print(f"{exports.export_hits(hits_df, options.export).count()} hits")
    _run_verify_search(options)


def _run_verify_search(options: argparse.Namespace) -> None:
    """Verify a search export against its integrity proof, and fail on a mismatch."""
    try:
        exports.require_valid_export(build_session(), options.export)
    except exports.CorruptExportError as error:
        raise SystemExit(str(error)) from None
    print("intact")


def _run_export_log(options: argparse.Namespace) -> None:
    """Export the full audit log by month, writing the integrity proofs to a separate directory."""
    exports.export_by_month(
        read_input(build_session(), options.inputs, "audit_log"),
        options.files,
        options.proofs,
    )


def _run_verify_log(options: argparse.Namespace) -> None:
    """Verify the monthly exports against their integrity proofs, and fail on any mismatch."""
    results = (
        exports.verify_monthly_exports(build_session(), options.files, options.proofs)
        .orderBy("month")
        .collect()
    )
    if failures := [
        f"{row.month}: {row.state}" for row in results if row.state != "intact"
    ]:
        raise SystemExit("\n".join(failures))
    print("intact")


def _run_purge(options: argparse.Namespace) -> None:
    """Purge records past their retention period from the warehouse's audit logs."""
    warehouse = _open_warehouse(options)
    catalog_df = read_input(warehouse.spark, options.inputs, "dataset_catalog")
    for name, row_id in retention.RETAINED_LOGS.items():
        if warehouse.table(name).exists():
            daily_counts_df = retention.purge_expired(
                warehouse.table(name), catalog_df, options.now, row_id
            )
            print(
                f"{name}: {daily_counts_df.groupBy().sum('expired').first()[0] or 0} rows removed"
            )


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    _write_or_show(_open_warehouse(options).sql(options.statement), options)


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query against a directory of input tables."""
    query = discover_queries().get(options.name)
    if query is None:
        raise SystemExit(f"there is no query named {options.name}")
    all_kwargs = {
        "now": options.now,
        "warehouse": options.warehouse and _open_warehouse(options),
    }
    query_kwargs = {
        name: value
        for name, value in all_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    _write_or_show(query(build_session(), options.inputs, **query_kwargs), options)


def _list_queries(_options: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:<30}{inspect.getdoc(query)}")


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _get_database() -> jdbc.Database:
    database = jdbc.Database.from_environment()
    if database is None:
        raise SystemExit(f"set {jdbc.URL_VARIABLE}")
    return database


def _get_seed_customers(options: argparse.Namespace) -> bronze.Seed:
    return bronze.SEED_CUSTOMERS if options.seed else ()
