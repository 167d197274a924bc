"""Turn grocery receipts into spending tables and reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tillroll.catalog import JOBS, JOBS_BY_SUBJECT, Job
from tillroll.plans.intake.ingest import Handover, ingest_receipts
from tillroll.plans.intake.skipped import report_skipped_files
from tillroll.plans.publishing import REPORTS, publish_reports
from tillroll.plans.sheet.export import export_sheet
from tillroll.plans.spending.normalize import DEFAULT_RULES, Rules
from tillroll.session import build_session
from tillroll.sinks.growing import ROWS_PER_FILE, GrowingTable
from tillroll.streaming.uploads import update_spending_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that a scheduler sees a non-zero exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    args.handler(SparkSession.getActiveSession() or build_session(args.master), args)


def _list_jobs() -> None:
    width = max(map(len, JOBS))
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "single_file": args.single_file,
        "chronological": args.chronological,
        "sheet": args.sheet,
    }
    ingest_receipts(
        spark, args.landing, args.dictionary, args.output, _build_rules(args), **options
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    exporter = Handover(args.single_file, args.chronological, args.sheet)
    update_spending_table(
        spark,
        args.landing,
        args.dictionary,
        args.output,
        _build_rules(args),
        args.files_per_batch,
        exporter,
    )


def _skipped(spark: SparkSession, args: argparse.Namespace) -> None:
    report_skipped_files(spark, args.folder, args.output).show(args.rows, truncate=60)


def _export_sheet(spark: SparkSession, args: argparse.Namespace) -> None:
    export_sheet(spark, args.sheet, args.export, args.single_file)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    GrowingTable(spark, args.table, partition_by="month").compact(args.max_rows)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    result_df = job(
        spark,
        args.data_dir,
        **{option.name: getattr(args, option.name) for option in _options(job)},
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_reports(spark, args.spending_lines, args.output, args.only or REPORTS)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(**{field.name: getattr(args, field.name) for field in fields(Rules)})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs, such as 'local[8]'; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it is for")

    ingest_parser = subparsers.add_parser(
        "ingest", help="turn the files in a landing folder into spending rows and a CSV"
    )
    _add_landing_arguments(ingest_parser)
    ingest_parser.set_defaults(handler=_ingest)

    stream_parser = subparsers.add_parser(
        "stream", help="append newly landed files to the spending table, batch by batch"
    )
    _add_landing_arguments(stream_parser)
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most landed files to commit at once"
    )
    stream_parser.set_defaults(handler=_stream)

    skipped_parser = subparsers.add_parser(
        "skipped",
        help="report the files in a folder that are not read, and absent stores",
    )
    skipped_parser.add_argument("folder", help="a folder of loose uploads")
    skipped_parser.add_argument("--output", help="where the report is stored")
    skipped_parser.add_argument(
        "--rows", type=int, default=20, help="how many notices to print"
    )
    skipped_parser.set_defaults(handler=_skipped)

    sheet_parser = subparsers.add_parser(
        "export-sheet", help="write a whole stored sheet as CSV, for people to open"
    )
    sheet_parser.add_argument("sheet", help="the stored sheet")
    sheet_parser.add_argument("export", help="the folder whose current/ gets the files")
    sheet_parser.add_argument(
        "--single-file",
        action="store_true",
        help="export one CSV file; for small sheets",
    )
    sheet_parser.set_defaults(handler=_export_sheet)

    compact_parser = subparsers.add_parser(
        "compact",
        help="merge the small files in each month of a growing spending table",
    )
    compact_parser.add_argument(
        "table", help="the --output of the job compact_spending_table"
    )
    compact_parser.add_argument(
        "--max-rows", type=int, default=ROWS_PER_FILE, help="the most rows in a file"
    )
    compact_parser.set_defaults(handler=_compact)

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of input tables"
    )
    job_subparsers = run_parser.add_subparsers(
        dest="job", required=True, metavar="job", help="a name that 'list' shows"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )
    run_parser.set_defaults(handler=_run)

    publish_parser = subparsers.add_parser(
        "publish", help="compute reports from the table that spending_lines stored"
    )
    publish_parser.add_argument(
        "spending_lines", help="the --output of the job spending_lines"
    )
    publish_parser.add_argument(
        "output", help="the folder that gets one table per report"
    )
    publish_parser.add_argument(
        "--only",
        nargs="+",
        choices=REPORTS,
        metavar="report",
        help="by default, all of them",
    )
    publish_parser.set_defaults(handler=_publish)
    return parser


def _options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after the SparkSession and the input directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "data_dir", help="the folder that holds <table>.parquet for each input table"
    )
    parser.add_argument(
        "--save", help="a new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --save"
    )
    kwargs_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int},
        date: {"type": date.fromisoformat},
        datetime: {"type": _instant},
        Sequence[str]: {"nargs": "*"},
    }
    help_by_option = {
        "output": "where the job keeps its tables and state; by default a new scratch folder"
    }
    for option in _options(job):
        flag = f"--{option.name.replace('_', '-')}"
        help_text = help_by_option.get(option.name, "by default %(default)s")
        parser.add_argument(
            flag,
            default=option.default,
            help=help_text,
            **kwargs_by_type.get(option.annotation, {}),
        )


def _add_landing_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("landing", help="the folder in which receipt files arrive")
    parser.add_argument(
        "dictionary",
        help="the keyword dictionary: a .json file, a stored table or Parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the spending table, the quarantine and the archive",
    )
    parser.add_argument(
        "--sheet", help="a stored sheet to which the rows are appended too"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="export one CSV file; for small runs"
    )
    parser.add_argument(
        "--chronological",
        action="store_true",
        help="sort by the calendar, not by the date's text",
    )
    rules_group = parser.add_argument_group("rules")
    rules_group.add_argument(
        "--place-a",
        default=DEFAULT_RULES.place_a,
        help="the name shown for JSON receipts",
    )
    rules_group.add_argument(
        "--place-b",
        default=DEFAULT_RULES.place_b,
        help="the name shown for CSV receipts",
    )
    rules_group.add_argument(
        "--currency", default=DEFAULT_RULES.currency, help="the receipts' currency"
    )
    rules_group.add_argument(
        "--ex-rate",
        type=int,
        default=DEFAULT_RULES.ex_rate,
        help="whole PLN per unit of it",
    )
    rules_group.add_argument(
        "--time-zone",
        default=DEFAULT_RULES.time_zone,
        help="the zone in which instants are shown",
    )
    boolean_flags = {
        "--keep-undated": "keep JSON receipts whose header has no date",
        "--missing-discount-is-zero": "let a line whose discount has no value cost its full price, not 0",
        "--whole-cents": "round a CSV line's price and discount to cents before subtracting",
        "--recover-csv": "read CSV files with reordered columns, semicolons or text around the data",
        "--fail-fast": "fail on an unusable file or date",
    }
    for flag, help_text in boolean_flags.items():
        rules_group.add_argument(flag, action="store_true", help=help_text)
    rules_group.add_argument(
        "--longest-match",
        dest="every_match",
        action="store_false",
        help="one row per line, not per matching keyword",
    )
    rules_group.add_argument(
        "--first-date",
        dest="every_date",
        action="store_false",
        help="one row per line, not per date in the header",
    )
