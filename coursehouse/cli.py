"""Command-line interface with one subcommand per job. Invalid arguments print the usage."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from coursehouse.entities import ENROLLMENTS, ENTITIES
from coursehouse.insights import jobs as insights
from coursehouse.plans import (
    bronze,
    database,
    erasure,
    export,
    gold,
    rollback,
    runs,
    silver,
    summaries,
    versions,
)
from coursehouse.plans.outcomes import FAILED, Outcome
from coursehouse.quality import jobs as quality
from coursehouse.session import session_builder
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.history import read_history
from coursehouse.sources.lines import last_modified, read_line_files
from coursehouse.storage.catalog import register_tables
from coursehouse.storage.database import Database, DatabaseSettings
from coursehouse.storage.lakehouse import GOLD, NAMESPACES, QUALITY, SILVER, Lakehouse
from coursehouse.streaming import jobs as streams
from coursehouse.streaming.runner import TriggerConfig
from coursehouse.workspace import temporary_workspace

Job = Callable[[Lakehouse, Namespace], list[Outcome]]

GOLD_BUILDERS = {
    "marts": gold.build_student_marts,
    "reports": gold.build_once,
    "refresh": gold.refresh,
    "supplement": lambda lake: gold.refresh(lake, gold.SUPPLEMENTARY_TABLES),
    "running": summaries.update_summaries,
    "restate": lambda lake: gold.rebuild_tables(
        lake, [table.name for table in lake.tables(GOLD)]
    ),
}

LOAD_POLICIES = {
    "insert": silver.insert_rows,
    "append": silver.append_rows,
    "upsert": silver.upsert_rows,
}
WHOLE_FILES_POLICY = "whole-files"

STREAMS = {
    "activity": streams.stream_activity,
    "revenue": streams.stream_revenue,
    "dashboard": streams.stream_dashboard,
    "enrollments": streams.stream_enrollments,
    "csv": streams.stream_csv_files,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print one line per table. The exit code is 1 if anything failed."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if (
        getattr(options, "policy", None) == WHOLE_FILES_POLICY
        and not options.deliveries
    ):
        parser.error(f"--policy {WHOLE_FILES_POLICY} needs --deliveries")
    spark = session_builder().appName(f"coursehouse {options.command}").getOrCreate()
    try:
        with temporary_workspace(spark):
            outcomes = options.job(Lakehouse(spark, options.store), options)
    except bronze.MissingExtractError as error:
        print(error, file=sys.stderr)
        return 1
    except bronze.MalformedExtractError as error:
        print(error, file=sys.stderr)
        outcomes = error.outcomes
    for outcome in outcomes:
        print(outcome)
    return int(any(outcome.status == FAILED for outcome in outcomes))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="coursehouse", description="Online-learning data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, **dir_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, help_text in {
            "store": "root folder of the lakehouse",
            **dir_args,
        }.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=help_text
            )
        return subparser

    extracts_help = "folder with the six <entity>_raw.csv extracts"
    deliveries_help = "folder with delivered <entity>_raw.csv files at any depth"
    history_help = "folder with the six <entity>_raw.parquet tables"
    output_help = "folder for the CSV exports"

    add_command("all", _run_all, extracts=extracts_help)
    add_command("bronze", _run_bronze, extracts=extracts_help).add_argument(
        "--strict",
        action="store_true",
        help="need all six, and load tables outside the layers",
    )
    silver_cmd = add_command("silver", _run_silver)
    silver_cmd.add_argument(
        "--policy", choices=[*LOAD_POLICIES, WHOLE_FILES_POLICY], default="insert"
    )
    source_group = silver_cmd.add_mutually_exclusive_group()
    source_group.add_argument("--extracts", metavar="FOLDER", help=extracts_help)
    source_group.add_argument("--deliveries", metavar="FOLDER", help=deliveries_help)
    add_command("gold", _run_gold).add_argument("tables", choices=GOLD_BUILDERS)
    export_group = add_command(
        "export", _run_export, output=output_help
    ).add_mutually_exclusive_group()
    export_group.add_argument(
        "--tables", nargs="+", default=list(gold.REFRESHED_TABLES)
    )
    export_group.add_argument(
        "--pack", dest="tables", action="store_const", const=export.REPORT_PACK
    )
    add_command("pack", _run_report_pack, output=output_help)
    publish_cmd = add_command("publish", _publish)
    db_cmd = add_command("database", _run_database)
    for cmd in (publish_cmd, db_cmd):
        cmd.add_argument(
            "--database", required=True, metavar="FILE", help="JDBC settings as JSON"
        )
    db_cmd.add_argument("layer", choices=[SILVER, GOLD])
    publish_cmd.add_argument("--tables", nargs="+", default=list(gold.REFRESHED_TABLES))
    add_command("history", _run_history, history=history_help)
    add_command(
        "deliver", _run_delivery, deliveries=deliveries_help, output=output_help
    )
    add_command("backfill", _run_backfill, history=history_help)
    add_command("versions", _run_versions, history=history_help).add_argument(
        "entities", nargs="+", choices=[entity.name for entity in ENTITIES]
    )
    add_command("withdraw", _run_withdraw, deliveries=deliveries_help).add_argument(
        "files",
        nargs="+",
        help="paths of the files to withdraw, relative to the deliveries",
    )
    add_command("erase", _run_erase, requests="Parquet table with a student_id column")
    add_command("check", _run_check, deliveries=deliveries_help)
    add_command("audit", _run_audit, history=history_help)
    add_command("insights", _run_insights).add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="first day not to learn from",
    )
    stream_cmd = add_command(
        "stream", _run_stream, landing="folder in which new files arrive"
    )
    stream_cmd.add_argument("stream", choices=STREAMS)
    stream_cmd.add_argument(
        "--every", help="keep running, such as '1 minute'; else catch up and end"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    add_command("tables", _list_tables)
    add_command("unused", _list_unused_folders)
    sql_cmd = add_command("sql", _run_sql)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")
    add_command("compact", _run_compact).add_argument("namespace", choices=NAMESPACES)
    return parser


def _run_all(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Run bronze, silver and the gold student marts in order."""
    return runs.run_all(lake, options.extracts)


def _run_bronze(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Overwrite the bronze tables with the extracts."""
    load = bronze.load_extracts_strictly if options.strict else bronze.load_extracts
    return load(lake, options.extracts)


def _run_silver(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Clean bronze tables or CSV files and load them into silver using the selected policy."""
    source = (
        _read_delivery(lake, options.deliveries)
        if options.deliveries
        else options.extracts
    )
    if options.policy == WHOLE_FILES_POLICY:
        results_table = lake.table(QUALITY, "file_verdicts")
        file_count = results_table.replace(silver.load_valid_files(lake, source))
        rejected_count = results_table.read().filter("status != 'committed'").count()
        summary = Outcome(
            QUALITY,
            results_table.name,
            "stored",
            file_count,
            f"{rejected_count} files refused",
        )
        return [*_get_table_outcomes(lake, [SILVER]), summary]
    if source:
        return runs.ingest(lake, source, LOAD_POLICIES[options.policy])
    return silver.load_from_bronze(lake, policy=LOAD_POLICIES[options.policy])


def _run_gold(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Build one set of gold tables from silver."""
    return GOLD_BUILDERS[options.tables](lake)


def _run_export(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Export the refreshed gold tables, the report pack or named tables as CSV."""
    return export.export_tables(lake, options.output, options.tables)


def _run_report_pack(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Rebuild the ten tables of the report pack and export them."""
    return runs.run_report_pack(lake, options.output)


def _publish(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Copy gold tables to a relational database."""
    target = Database(lake.spark, DatabaseSettings.from_file(options.database))
    return database.publish(lake, target, options.tables)


def _run_database(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Load silver from bronze, or rebuild gold from silver, in a relational database."""
    target = Database(lake.spark, DatabaseSettings.from_file(options.database))
    if options.layer == SILVER:
        return database.load_from_bronze(lake, target)
    return database.refresh(target)


def _run_history(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Load archived deliveries into silver."""
    return runs.load_history(lake, options.history)


def _run_delivery(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Load delivered CSV files, refresh gold and export it."""
    return runs.run_delivery(
        lake, _read_delivery(lake, options.deliveries), options.output
    )


def _run_backfill(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Backfill archived enrollments, including late arrivals, and record additions per year."""
    history_df = read_history(lake.spark, options.history, ENROLLMENTS)
    year_count = lake.table(QUALITY, "backfill").replace(
        summaries.backfill_enrollments(lake, history_df)
    )
    return [
        *_get_table_outcomes(lake, [SILVER]),
        Outcome(QUALITY, "backfill", "stored", year_count),
    ]


def _run_versions(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Merge archived rows into silver.<entity>_history, which keeps every version of a record."""
    return [
        versions.merge_versions(
            lake, entity, read_history(lake.spark, options.history, entity)
        )
        for entity in ENTITIES
        if entity.name in options.entities
    ]


def _run_withdraw(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Roll back files loaded into silver, falling back to the remaining delivered files."""
    delivery = _read_delivery(lake, options.deliveries)
    paths = [f"{options.deliveries}/{name}" for name in options.files]
    files_df = (
        lake.spark.read.format("binaryFile").load(paths).select("_metadata.file_path")
    )
    return rollback.withdraw_files(lake, files_df, delivery)


def _run_erase(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Permanently delete students from all tables. Afterwards, delete what `unused` lists."""
    return erasure.erase_students(lake, lake.spark.read.parquet(options.requests))


def _run_check(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Validate delivered CSV files without loading them, and store the results."""
    return quality.check_delivery(lake, _read_delivery(lake, options.deliveries))


def _run_audit(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Store audits of dropped rows, filled values, anomalies, orphaned keys and revenue gaps."""
    return quality.audit_history(lake, options.history)


def _run_insights(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Refresh the course graphs, models and student segments from silver."""
    return insights.refresh_insights(lake, options.cutoff)


def _run_stream(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Ingest files as they arrive, resuming from the last checkpoint."""
    trigger = TriggerConfig(options.every, options.files_per_batch)
    STREAMS[options.stream](lake, options.landing, trigger).awaitTermination()
    return _list_tables(lake, options)


def _list_tables(lake: Lakehouse, _: Namespace) -> list[Outcome]:
    """List the stored tables."""
    return _get_table_outcomes(lake, NAMESPACES)


def _list_unused_folders(lake: Lakehouse, _: Namespace) -> list[Outcome]:
    """List folders of superseded and incomplete loads for a retention job. Stop jobs first."""
    for namespace in NAMESPACES:
        for table in lake.tables(namespace):
            for folder in table.unused_folders():
                print(folder)
    return []


def _run_sql(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Show the result of a Spark SQL statement over tables such as silver.payments."""
    register_tables(lake)
    lake.spark.sql(options.statement).show(options.rows, truncate=False)
    return []


def _run_compact(lake: Lakehouse, options: Namespace) -> list[Outcome]:
    """Compact every table in a namespace that has more than one load."""
    return [
        Outcome(options.namespace, table.name, "compacted", table.compact())
        for table in lake.tables(options.namespace)
        if table.load_count() > 1
    ]


def _get_table_outcomes(lake: Lakehouse, namespaces: Sequence[str]) -> list[Outcome]:
    return [
        Outcome(namespace, table.name, "stored", table.shown_count())
        for namespace in namespaces
        for table in lake.tables(namespace)
    ]


def _read_delivery(lake: Lakehouse, folder: str) -> Delivery:
    return Delivery(
        read_line_files(lake.spark, folder), number=last_modified(lake.spark, folder)
    )
