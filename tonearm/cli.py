"""Run the warehouse's jobs against a lake. A job that fails can simply be started again."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tonearm.ask.language import Unanswerable, answer_question
from tonearm.ask.phrasebook import phrasebook
from tonearm.ask.scope import RefusedStatement, build_gold_scope
from tonearm.hits.experiment import Experiment, ModelStore, publish_scores
from tonearm.hits.model import BoostedTrees, Forest
from tonearm.ingest.loader import (
    LoadResult,
    LoadsFailed,
    LoadSpec,
    listed_loads,
    load_all,
    raise_failures,
)
from tonearm.lake import Lake
from tonearm.reports.index import REPORTS
from tonearm.session import build_session
from tonearm.sources.database import Database
from tonearm.sources.schemas import SchemaConflict
from tonearm.sources.systems import ParquetExport, SourceSystem
from tonearm.star import STAR_TABLES
from tonearm.streaming.gold import compact_gold
from tonearm.streaming.job import Mode
from tonearm.warehouse import (
    GOLD_SPECS,
    SOURCE_SCHEMA,
    build_bronze_to_gold_chain,
    refresh_warehouse,
    build_source_table,
)

_log = logging.getLogger(__name__)

_TABLES = {table.name: table for table in STAR_TABLES}
_LEARNERS = {learner.name: learner for learner in (Forest, BoostedTrees)}

# Failures whose message says all there is to say.
_EXPECTED_ERRORS = (
    LoadsFailed,
    SchemaConflict,
    RefusedStatement,
    Unanswerable,
    AnalysisException,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tonearm").setLevel(logging.INFO)
    try:
        args.command(Lake(build_session(), args.lake, args.database), args)
    except _EXPECTED_ERRORS as error:
        _log.error("%s", error)
        return 1
    return 0


def refresh(lake: Lake, args: Namespace) -> None:
    """Carry new source rows through bronze and silver into gold."""
    _report_load_results(
        refresh_warehouse(lake, _source(lake, args), args.schema, args.keep_changes)
    )


def load(lake: Lake, args: Namespace) -> None:
    """Copy new source rows into bronze."""
    if args.control:
        specs = listed_loads(lake.spark.read.parquet(args.control))
    else:
        specs = [
            LoadSpec(build_source_table(_TABLES[name], args.schema))
            for name in args.tables
        ]
    overlap = None if args.overlap_days is None else timedelta(days=args.overlap_days)
    options = {"overlap": overlap, "repair": args.repair}
    specs = [
        replace(spec, from_date=args.from_date or spec.from_date, **options)
        for spec in specs
    ]
    _report_load_results(load_all(lake, _source(lake, args), specs))


def stream(lake: Lake, args: Namespace) -> None:
    """Stream bronze files into silver and gold, once or until interrupted."""
    with build_bronze_to_gold_chain(
        lake, STAR_TABLES, args.mode, keep_changes=args.keep_changes
    ) as chain:
        chain.run()


def compact(lake: Lake, args: Namespace) -> None:
    """Rewrite gold tables that merges have amended, so that reading them takes no join."""
    compact_gold(lake, list(GOLD_SPECS.values()))


def report(lake: Lake, args: Namespace) -> None:
    """Compute a report or an audit from the stored tables."""
    _output_rows(lake, args, REPORTS[args.name](lake))


def sql(lake: Lake, args: Namespace) -> None:
    """Run a read-only query over fact_streams, dim_tracks and dim_artists."""
    _output_rows(lake, args, build_gold_scope(lake.gold_star()).run(args.statement))


def ask(lake: Lake, args: Namespace) -> None:
    """Answer a common question asked in plain language."""
    _output_rows(
        lake,
        args,
        answer_question(
            args.question, build_gold_scope(lake.gold_star()), phrasebook
        ).rows,
    )


def train(lake: Lake, args: Namespace) -> None:
    """Train hit models on one split, save them and show their test metrics."""
    learners = [
        _LEARNERS[name](args.trees, args.depth) for name in dict.fromkeys(args.models)
    ]
    _output_rows(lake, args, Experiment(lake.gold_star()).compare(lake, *learners))


def score(lake: Lake, args: Namespace) -> None:
    """Score candidate tracks with the newest saved model, into gold table candidate_scores."""
    model_folder = ModelStore(lake, args.model).newest()
    publish_scores(lake, model_folder, lake.spark.read.parquet(args.candidates))


def _source(lake: Lake, args: Namespace) -> SourceSystem:
    if args.export:
        return ParquetExport(lake.spark, args.export)
    return Database(lake.spark, **json.loads(args.connection.read_text()))


def _report_load_results(results: Sequence[LoadResult]) -> None:
    for result in results:
        print(f"{result.table}: {result.status}, {result.rows_copied} rows")
    raise_failures(results)


def _output_rows(lake: Lake, args: Namespace, rows: DataFrame) -> None:
    if args.publish:
        rows = lake.publish(args.publish, rows)
    rows.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tonearm", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the warehouse")
    parser.add_argument(
        "--database", default="tonearm", help="what catalog names begin with"
    )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(command=run)
        for add_options in option_groups:
            add_options(sub)
        return sub

    command(refresh, _source_options, _silver_options)
    command(load, _source_options, _load_options)
    command(stream, _silver_options).add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.TRIGGERED
    )
    command(compact)
    command(report, _output_options).add_argument("name", choices=REPORTS)
    command(sql, _output_options).add_argument("statement")
    command(ask, _output_options).add_argument("question")
    command(train, _training_options, _output_options)
    command(score, _scoring_options)
    return parser


def _source_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--export", help="folder with one <table>.parquet per table")
    source.add_argument(
        "--connection",
        type=Path,
        help="JSON file with a JDBC url, and optionally readers, split_columns and options",
    )
    parser.add_argument(
        "--schema", default=SOURCE_SCHEMA, help="schema of the source tables"
    )


def _load_options(parser: ArgumentParser) -> None:
    which = parser.add_mutually_exclusive_group()
    which.add_argument("--tables", nargs="+", choices=_TABLES, default=list(_TABLES))
    which.add_argument(
        "--control",
        help="Parquet list of schema_name, table_name, cdc_col, from_date and cdc",
    )
    parser.add_argument(
        "--from-date", help="backfill from this date instead of the stored mark"
    )
    parser.add_argument(
        "--overlap-days", type=float, help="also copy this far behind the mark"
    )
    parser.add_argument(
        "--repair", action="store_true", help="also copy older rows bronze lacks"
    )


def _silver_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep-changes",
        action="store_true",
        help="pass on every change of a user or artist, not only the first arrival",
    )


def _training_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--models", nargs="+", choices=_LEARNERS, default=list(_LEARNERS)
    )
    parser.add_argument("--trees", type=int, default=Forest.trees)
    parser.add_argument("--depth", type=int, default=Forest.depth)


def _scoring_options(parser: ArgumentParser) -> None:
    parser.add_argument("candidates", help="Parquet file or folder of tracks to score")
    parser.add_argument("--model", choices=_LEARNERS, default=Forest.name)


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--publish", metavar="TABLE", help="store all rows as this gold table"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
