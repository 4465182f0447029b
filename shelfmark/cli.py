"""The command line: `python -m shelfmark <job> ...`, or the same arguments under spark-submit."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from shelfmark.config import ExportConfig
from shelfmark.errors import ShelfmarkError
from shelfmark.plans.catalogue_export import export_catalogue
from shelfmark.plans.library_export import export_libraries, write_manifest
from shelfmark.plans.match_list import write_match_list
from shelfmark.plans.register_export import export_registers
from shelfmark.plans.resumable_export import resume_catalogue_export
from shelfmark.queries.registry import all_queries
from shelfmark.session import build_session
from shelfmark.sources.scratch import temporary_scratch
from shelfmark.streaming.exports import CatalogueExportStream


def _catalogue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a dump folder's candidate records, one export per register."""
    config = replace(
        ExportConfig.from_file(args.config_file),
        skip_first_record=args.skip_first_record,
    )
    if args.watch:
        job = CatalogueExportStream(
            spark, args.input_folder, args.output_folder, config
        )
        job.start(job.arrivals(), args.watch).awaitTermination()
    elif args.resumable:
        resume_catalogue_export(spark, args.input_folder, args.output_folder, config)
    else:
        export_catalogue(
            spark, args.input_folder, args.output_folder, config, args.debug
        )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check, clean and export transcribed register files."""
    export_registers(
        spark,
        args.registers,
        args.output_folder,
        args.debug,
        strict=not args.keep_going,
    )


def _libraries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a Parquet table of library records, one export per library and register, with a manifest."""
    config = ExportConfig.from_file(args.config_file)
    write_manifest(
        export_libraries(
            spark.read.parquet(args.records), args.drop, config, args.output_folder
        )
    )


def _match(spark: SparkSession, args: argparse.Namespace) -> None:
    """List which books in the register files a dump folder holds."""
    write_match_list(
        spark,
        args.input_folder,
        args.registers,
        args.output_folder,
        strict=not args.keep_going,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a warehouse and save its result as a new Parquet folder."""
    query = all_queries()[args.name]
    report = {"report_folder": f"{args.output_folder.rstrip('/')}_quality"}
    options = report if "report_folder" in inspect.signature(query).parameters else {}
    query(spark, args.warehouse, **options).write.parquet(args.output_folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmark", description="Clean, export and match bibliographic records."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    config_help = "JSON or Python literal with the registers and the tolerance"
    debug_help = "also save the intermediate tables under the output folder"

    catalogue = command(_catalogue)
    catalogue.add_argument("input_folder", help="folder of *.txt dump files")
    catalogue.add_argument("output_folder")
    catalogue.add_argument("config_file", help=config_help)
    catalogue.add_argument(
        "--skip-first-record",
        action="store_true",
        help="give the rows and ids of older exports",
    )
    mode = catalogue.add_mutually_exclusive_group()
    mode.add_argument("--debug", action="store_true", help=debug_help)
    mode.add_argument(
        "--resumable",
        action="store_true",
        help="work in steps, and skip files that are finished",
    )
    mode.add_argument(
        "--watch",
        metavar="INTERVAL",
        help="keep exporting new files, such as every '5 minutes'",
    )

    register = command(_register)
    match = command(_match)
    register.add_argument("--debug", action="store_true", help=debug_help)
    match.add_argument("input_folder", help="folder of *.txt dump files")
    for reads_registers in (register, match):
        reads_registers.add_argument(
            "registers", nargs="+", help="register CSV files, or folders of them"
        )
        reads_registers.add_argument("output_folder")
        reads_registers.add_argument(
            "--keep-going",
            action="store_true",
            help="list bad files instead of failing",
        )

    libraries = command(_libraries)
    libraries.add_argument(
        "records", help="Parquet table with library, local_id and the record fields"
    )
    libraries.add_argument("output_folder")
    libraries.add_argument("config_file", help=config_help)
    libraries.add_argument(
        "--drop", nargs="+", default=[], metavar="COLUMN", help="columns to leave out"
    )

    query = command(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("warehouse", help="folder with one Parquet table per name")
    query.add_argument(
        "output_folder",
        help="a model's quality report goes beside it, to <output_folder>_quality",
    )

    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status: 1 if the job refused its input."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        print(
            "\n".join(
                f"{name:28} {inspect.getdoc(query)}"
                for name, query in all_queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            args.run(spark, args)
    except ShelfmarkError as error:
        print(f"error: {error.args[0]}", file=sys.stderr)
        return 1
    return 0
