"""Load, check and query a warehouse from the command line."""

import argparse
import logging
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from touchline.bronze.load import load_feed, stored_bronze
from touchline.expansion.plan import Targets
from touchline.expansion.run import expand, roll_back
from touchline.frames import TableProvider, create_report_df
from touchline.gold.model import FACTS
from touchline.gold.refresh import refresh_aggregates
from touchline.gold.star import StoredStar
from touchline.operators.merge import compact
from touchline.plans.catalog import MERGED_TABLES, PREDICTORS, PROFILES, REPORTS, TABLES
from touchline.plans.health import (
    Section,
    build_aggregate_section,
    build_expansion_section,
    build_health_report,
)
from touchline.plans.pipeline import LAYERS, apply_delivery, backfill_year, run_layers
from touchline.quality import baseline
from touchline.quality.latency import LIMIT_SECONDS
from touchline.session import build_session
from touchline.silver.entities import ENTITIES
from touchline.silver.ledger import LEDGER
from touchline.silver.lineage import build_row_lineage
from touchline.silver.load import exclude_synthetic_rows, read_silver_tables
from touchline.silver.replay import replay_orphans
from touchline.sources import landing
from touchline.storage import retention
from touchline.storage.warehouse import Run, Warehouse
from touchline.streaming.ingest import ingest_files, maintain_silver
from touchline.streaming.monitor import monitor_event_quality
from touchline.streaming.totals import CLUB_POINTS, SLOT_COUNTS, maintain_totals
from touchline.streaming.valuations import maintain_current_values

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

STREAMS = (
    "bronze",
    *ENTITIES,
    "slot_counts",
    "club_points",
    "current_values",
    "event_quality",
)
RETENTION_HOURS = 7 * 24
CLEANUP_INTERVAL_SECONDS = 3600


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    run = Warehouse(spark or build_session(args.master), args.warehouse).start_run(
        args.run_id
    )
    logger.info("Run %s: %s", run.run_id, args.command)
    return args.handler(run, args) or 0


def _load(run: Run, args: Arguments) -> None:
    """Load all layers, or one of them."""
    layers = LAYERS if args.layer == "all" else [args.layer]
    if args.landing and not args.exports and args.layer == "all":
        layers = ["silver", "gold"]
    if args.resume:
        run = run.warehouse.resume_run(run.run_id)
    run_layers(run, layers, args.exports, args.landing, args.rebuild)


def _delivery(run: Run, args: Arguments) -> None:
    """Carry one delivery through silver and gold into the aggregates."""
    apply_delivery(run, _read_raw_tables(run, args), args.load_no)


def _feed(run: Run, args: Arguments) -> None:
    """Reload bronze from the file feed of a landing folder."""
    files = landing.read_csv_feed(run.spark, args.landing)
    load_feed(
        run,
        files if args.delivery is None else files.where(f"load_no = {args.delivery}"),
    )


def _refresh(run: Run, args: Arguments) -> None:
    """Rebuild the five aggregates."""
    refresh_aggregates(run)


def _backfill(run: Run, args: Arguments) -> None:
    """Reload one calendar year of a fact from silver."""
    backfill_year(run, FACTS[args.fact], args.year)


def _replay(run: Run, args: Arguments) -> None:
    """Try the orphans of an earlier run again."""
    parents = exclude_synthetic_rows(read_silver_tables(run.warehouse))
    _write_or_show(
        replay_orphans(
            run,
            ENTITIES[args.entity],
            args.rejected_by,
            _read_raw_tables(run, args)(args.entity),
            parents,
        ),
        args,
    )


def _expand(run: Run, args: Arguments) -> None:
    """Grow the warehouse with marked clones."""
    expand(run, Targets(args.target_total, args.appearance_quota, args.valuation_quota))


def _rollback(run: Run, args: Arguments) -> None:
    """Delete all synthetic rows."""
    roll_back(run)


def _baseline(run: Run, args: Arguments) -> None:
    """Record the checksums and totals that validation will compare with."""
    baseline.record_silver(run.warehouse, read_silver_tables(run.warehouse))
    baseline.record_aggregates(run.warehouse, StoredStar(run.warehouse), args.baseline)


def _validate(run: Run, args: Arguments) -> int:
    """Check the warehouse without changing it; exit with 1 if anything fails."""
    latency_limit = args.latency_limit or None
    return _print_sections(
        build_health_report(
            run.warehouse,
            args.target_total,
            args.thorough,
            latency_limit,
            args.baseline,
        )
    )


def _compare(run: Run, args: Arguments) -> int:
    """Compare the aggregates' totals with a baseline; exit with 1 if any differs."""
    return _print_sections([build_aggregate_section(run.warehouse, args.baseline)])


def _accept(run: Run, args: Arguments) -> int:
    """Check an expansion against its target and the baseline; exit with 1 if anything fails."""
    return _print_sections([build_expansion_section(run.warehouse, args.target_total)])


def _report(run: Run, args: Arguments) -> None:
    """Run a report or a model on stored gold."""
    star = StoredStar(run.warehouse)
    if args.name in PREDICTORS:
        _write_or_show(PREDICTORS[args.name](star).record(run, args.name), args)
    else:
        _write_or_show(REPORTS[args.name](star), args)


def _profile(run: Run, args: Arguments) -> None:
    """Profile the uncleaned rows."""
    _write_or_show(PROFILES[args.name](_read_raw_tables(run, args)), args)


def _audit(run: Run, args: Arguments) -> None:
    """List the audit trail, newest step first."""
    _write_or_show(
        run.warehouse.audit.steps().orderBy("started_at", ascending=False), args
    )


def _rejects(run: Run, args: Arguments) -> None:
    """List the reject ledger."""
    _write_or_show(run.table(LEDGER).read(), args)


def _lineage(run: Run, args: Arguments) -> None:
    """Trace every silver row to the raw row that it came from."""
    _write_or_show(
        build_row_lineage(
            _read_raw_tables(run, args),
            exclude_synthetic_rows(read_silver_tables(run.warehouse)),
        ),
        args,
    )


def _compact(run: Run, args: Arguments) -> None:
    """Join the small files that frequent merges leave."""
    for spec in MERGED_TABLES:
        logger.info(
            "%s.%s: %d parts joined", spec.layer, spec.name, compact(run.table(spec))
        )


def _expired(run: Run, args: Arguments) -> None:
    """List the superseded files and folders that can be removed, with their sizes."""
    lines = [
        (spec.layer, spec.name, folder.size(name), f"{folder.path}/{name}")
        for spec in TABLES
        for folder, name in retention.expired(
            run.table(spec), timedelta(hours=args.retention_hours)
        )
    ]
    columns = {
        "layer": "string",
        "table_name": "string",
        "bytes": "bigint",
        "path": "string",
    }
    _write_or_show(create_report_df(run.spark, columns, lines), args)


def _stream(run: Run, args: Arguments) -> None:
    """Keep bronze, a silver table or a live table current from a landing folder."""
    warehouse = run.warehouse
    parents = exclude_synthetic_rows(read_silver_tables(run.warehouse))

    def rows_of(entity: str) -> DataFrame:
        return landing.read_raw_stream(run.spark, args.landing, entity)

    if args.job == "bronze":
        query = ingest_files(
            warehouse, landing.read_csv_feed_stream(run.spark, args.landing), args.every
        )
    elif args.job in ENTITIES:
        query = maintain_silver(
            warehouse, ENTITIES[args.job], rows_of(args.job), parents, args.every
        )
    elif args.job == "current_values":
        query = maintain_current_values(
            warehouse, rows_of("player_valuations"), parents, args.every
        )
    elif args.job == "event_quality":
        query = monitor_event_quality(
            warehouse, rows_of("game_events"), parents, args.every
        )
    else:
        live = SLOT_COUNTS if args.job == "slot_counts" else CLUB_POINTS
        query = maintain_totals(
            warehouse, live, rows_of(live.entity.name), parents, args.every
        )
    keep = timedelta(hours=args.retention_hours)
    while not query.awaitTermination(CLEANUP_INTERVAL_SECONDS):
        retention.clean_up(
            warehouse, max(keep, timedelta(seconds=CLEANUP_INTERVAL_SECONDS))
        )


def _read_raw_tables(run: Run, args: Arguments) -> TableProvider:
    return (
        landing.read_raw_tables(run.spark, args.landing)
        if args.landing
        else stored_bronze(run.warehouse)
    )


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=60)


def _print_sections(sections: Iterable[Section]) -> int:
    """Print the sections as they come; return the exit status."""
    failed = False
    for section in sections:
        print(_format_section(section), flush=True)
        failed |= not section.passed
    return int(failed)


def _format_section(section: Section) -> str:
    header = [list(line.asDict()) for line in section.lines[:1]]
    table = [[str(value) for value in line] for line in (*header, *section.lines)]
    widths = [max(map(len, column)) for column in zip(*table)]
    body = [
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in table
    ]
    return "\n".join(
        [f"== {section.title}: {'passed' if section.passed else 'FAILED'}", *body, ""]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--run-id", help="id for the audit trail; by default a new one")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(handler, prints_rows: bool = False) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        if prints_rows:
            sub.add_argument(
                "--output", help="write all rows as Parquet to this new folder"
            )
            sub.add_argument(
                "--show",
                type=int,
                default=40,
                help="rows to print when there is no --output",
            )
        return sub

    instead_of_bronze = "read the raw tables of this folder instead of stored bronze"

    load = command(_load)
    load.add_argument("--layer", choices=("all", *LAYERS), default="all")
    load.add_argument(
        "--exports", help="folder that holds <entity>.csv, needed for bronze"
    )
    load.add_argument("--landing", help=instead_of_bronze)
    load.add_argument(
        "--resume",
        action="store_true",
        help="skip the tables that --run-id has already finished",
    )
    load.add_argument(
        "--rebuild",
        action="store_true",
        help="compare all of gold with silver, not only what is new",
    )

    delivery = command(_delivery)
    delivery.add_argument("load_no", type=int)
    delivery.add_argument("--landing", help=instead_of_bronze)

    feed = command(_feed)
    feed.add_argument("--landing", required=True)
    feed.add_argument(
        "--delivery", type=int, help="take only the files with this load_no"
    )

    command(_refresh)

    backfill = command(_backfill)
    backfill.add_argument("fact", choices=FACTS)
    backfill.add_argument("year", type=int)

    replay = command(_replay, prints_rows=True)
    replay.add_argument("entity", choices=ENTITIES)
    replay.add_argument(
        "--rejected-by", required=True, help="id of the run that rejected the rows"
    )
    replay.add_argument("--landing", help=instead_of_bronze)

    grow = command(_expand)
    grow.add_argument(
        "--target-total",
        type=int,
        help="silver rows to reach; by default three times the real ones",
    )
    grow.add_argument(
        "--appearance-quota",
        type=int,
        help="appearances to add; by default a twentieth",
    )
    grow.add_argument(
        "--valuation-quota",
        type=int,
        help="valuations to add; by default as many as there are",
    )

    command(_rollback)
    command(_accept).add_argument(
        "--target-total",
        type=int,
        required=True,
        help="silver rows that were to be reached",
    )

    validate = command(_validate)
    for sub in (command(_baseline), command(_compare), validate):
        sub.add_argument(
            "--baseline",
            default=baseline.DEFAULT_NAME,
            help="name of the aggregates' baseline",
        )
    validate.add_argument(
        "--target-total", type=int, help="fail if silver has fewer rows"
    )
    validate.add_argument(
        "--thorough",
        action="store_true",
        help="check every key of every table, and the audit trail",
    )
    validate.add_argument(
        "--latency-limit",
        type=float,
        default=LIMIT_SECONDS,
        help="seconds per report; 0 skips the timing",
    )

    command(_report, prints_rows=True).add_argument(
        "name", choices=[*REPORTS, *PREDICTORS]
    )

    profile = command(_profile, prints_rows=True)
    profile.add_argument("name", choices=PROFILES)
    profile.add_argument("--landing", help=instead_of_bronze)

    command(_audit, prints_rows=True)
    command(_rejects, prints_rows=True)
    command(_lineage, prints_rows=True).add_argument(
        "--landing", help=instead_of_bronze
    )
    command(_compact)

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True)
    stream.add_argument(
        "--every", help="keep running and look for input this often, such as '1 minute'"
    )
    for sub in (command(_expired, prints_rows=True), stream):
        sub.add_argument(
            "--retention-hours",
            type=float,
            default=RETENTION_HOURS,
            help="how long superseded files stay readable",
        )
    return parser
