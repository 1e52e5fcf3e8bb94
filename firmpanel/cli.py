"""The command line: one subcommand per job."""

import argparse
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmpanel.catalog import discover_queries
from firmpanel.operators.periods import filter_years
from firmpanel.operators.sampling import lookup_firm_year, rollup_spot_check
from firmpanel.plans.conform import conform_year
from firmpanel.plans.duplicates import audit_duplicates, deduplicate_year
from firmpanel.plans.extension import extend_register
from firmpanel.plans.extracts import write_firm_sample
from firmpanel.plans.firm_years import (
    build_firm_years_from_archives,
    build_firm_years,
    refresh_firm_years,
)
from firmpanel.plans.ingest import DEFAULT_WAVE_BYTES, ingest_archives, read_register
from firmpanel.plans.ingest_log import read_error_log
from firmpanel.plans.maintenance import (
    migrate_register,
    compact_register,
    upsert_firm_months,
)
from firmpanel.plans.preprocessing import STAGES, run_preprocessing
from firmpanel.plans.repair import repair_register
from firmpanel.plans.statements import prepare_statements
from firmpanel.plans.support_study import run_support_study
from firmpanel.quality.register import count_by_source
from firmpanel.schemas import GRANT, LOADED_FIRM_MONTH, WIDE_FIRM_MONTH
from firmpanel.session import build_session
from firmpanel.sources.archives import inspect_downloads
from firmpanel.sources.files import list_folder
from firmpanel.sources.sinks import write_new_table
from firmpanel.sources.tables import read_table
from firmpanel.streaming.batches import process_available_and_stop, read_parquet_stream
from firmpanel.streaming.category_changes import start_category_changes
from firmpanel.streaming.confirmations import start_confirmations
from firmpanel.streaming.dedupe import start_dedupe
from firmpanel.streaming.ingest import start_ingest
from firmpanel.streaming.monitor import start_load_monitor
from firmpanel.streaming.rollup import start_rollup
from firmpanel.study import SEED

logger = logging.getLogger(__name__)

_GIB = 1 << 30
_REGISTER_STREAMS = {
    "dedupe": start_dedupe,
    "rollup": start_rollup,
    "monitor": start_load_monitor,
    "category-changes": start_category_changes,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the table that it returns, if any."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmpanel").setLevel(logging.INFO)
    spark = build_session()
    started = time.monotonic()
    try:
        result = args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"firmpanel {args.command}: {error}") from error
    if result is not None:
        result.show(args.show, truncate=False)
    logger.info("%s took %.1f s", args.command, time.monotonic() - started)


def _downloads(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a download folder and point out broken files."""
    return inspect_downloads(list_folder(spark, args.downloads, recursive=True))


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store zipped snapshots as firm-months and show the members that failed."""
    wave_bytes = int(args.wave_gib * _GIB)
    ingest_archives(
        spark, args.downloads, args.register, resume=args.resume, wave_bytes=wave_bytes
    )
    return read_error_log(spark, args.register)


def _extend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest into a register in plain month folders, and show the members that failed."""
    loaded_at = args.loaded_at or datetime.now(timezone.utc)
    options = {"resume": args.resume, "wave_bytes": int(args.wave_gib * _GIB)}
    extend_register(spark, args.downloads, args.register, loaded_at, **options)
    return read_error_log(spark, args.register)


def _sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what each delivery has contributed to each month of the register."""
    return count_by_source(read_register(spark, args.register)).orderBy(
        "source_tag", "year", "month"
    )


def _conform(spark: SparkSession, args: Namespace) -> None:
    """Rewrite years of an export with the core columns and their fixed types."""
    for year in args.years:
        conform_year(spark, args.export, args.output, year)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find firms that appear more than once in a month."""
    return audit_duplicates(
        spark, args.register, args.years, args.report
    ).summary.orderBy("year")


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Copy years of the register with a single row per firm and month."""
    for year in args.years:
        deduplicate_year(spark, args.register, year, args.output)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the register with padded and shortened taxpayer numbers given back to their firms."""
    repair = repair_register(spark, args.register, args.statements, args.output)
    return repair.irregular_ids.orderBy("n_rows", "inn", ascending=[False, True])


def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Link register, statements and grants, match firms, and estimate the effects of support."""
    study = run_support_study(
        spark, args.register, args.statements, args.grants, args.output
    )
    return study.effects.orderBy("measure", "event_time")


def _statements(spark: SparkSession, args: Namespace) -> None:
    """Store the statement cohort by year."""
    prepare_statements(spark, args.statements, args.output, args.years)


def _preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Prepare the statements, then audit and clean the register."""
    folders = (args.statements, args.register, args.output)
    years = (args.statement_years, args.register_years)
    return run_preprocessing(spark, *folders, *years, args.stages).orderBy(
        "stage", "year"
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Go from zipped snapshots all the way to the firm-year table."""
    build_firm_years_from_archives(spark, args.downloads, args.output)


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Roll the register up to firm-years."""
    register = _read_wide_register(spark, args)
    build_firm_years(
        filter_years(register, args.years) if args.years else register, args.output
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Revise the stored firm-years that newly ingested deliveries touch."""
    register = read_table(spark, args.register, LOADED_FIRM_MONTH)
    new_rows = register.filter(register["source_tag"].isin(args.sources))
    refresh_firm_years(register, new_rows, args.output)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a load into a table of the latest row per firm and month."""
    upsert_firm_months(read_table(spark, args.load), args.output, args.loaded_at)


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy a register without source folders into one that can be ingested into."""
    migrate_register(spark, args.register, args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the register into few large files per month."""
    compact_register(spark, args.register, args.output)


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one firm's monthly rows of one year."""
    return lookup_firm_year(
        _read_wide_register(spark, args), args.inn, args.year
    ).orderBy("month")


def _spot_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a drawn firm's monthly rows beside its rolled-up values."""
    return rollup_spot_check(
        _read_wide_register(spark, args), args.year, args.seed
    ).orderBy("month")


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Store a share of the firms of every region with their monthly rows."""
    write_firm_sample(
        _read_wide_register(spark, args), args.output, args.one_in, args.seed
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest archives as they appear in the download folder."""
    _await_query(start_ingest(spark, args.downloads, args.output, args.every), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the register files that appear in a folder."""
    firm_months = read_parquet_stream(
        spark, args.inbox, LOADED_FIRM_MONTH, args.files_per_batch
    )
    _await_query(
        _REGISTER_STREAMS[args.job](firm_months, args.output, args.every), args
    )


def _confirm(spark: SparkSession, args: Namespace) -> None:
    """Confirm streamed grants against the streamed register."""
    grants = read_parquet_stream(spark, args.grants_inbox, GRANT, args.files_per_batch)
    firm_months = read_parquet_stream(
        spark, args.register_inbox, LOADED_FIRM_MONTH, args.files_per_batch
    )
    _await_query(
        start_confirmations(grants, firm_months, args.output, args.every), args
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of tables."""
    result = discover_queries()[args.name](spark, args.tables)
    return write_new_table(result, args.output) if args.output else result


def _read_wide_register(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.register, WIDE_FIRM_MONTH)


def _await_query(query: StreamingQuery, args: Namespace) -> None:
    if args.every:
        query.awaitTermination()
    else:
        process_available_and_stop(query)


def year_list(text: str) -> list[int]:
    """Years written like ``2026``, ``2017-2024`` or ``2019,2021-2023``."""
    spans = [[int(year) for year in span.split("-", 1)] for span in text.split(",")]
    if any(span[0] > span[-1] for span in spans):
        raise ValueError(f"{text} runs backwards")
    return [year for span in spans for year in range(span[0], span[-1] + 1)]


def instant(text: str) -> datetime:
    """A time written like ``2026-01-10`` or ``2026-01-10T08:00+03:00``; UTC unless it says so."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmpanel", description="Firm-level panels on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *positionals: str, **options: dict
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for positional in positionals:
            subparser.add_argument(positional, **options.pop(positional, {}))
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
        subparser.add_argument(
            "--show", type=int, default=40, help="rows of the result to print"
        )
        return subparser

    some_years = {"type": year_list, "help": "such as 2026, 2017-2024 or 2019,2021"}
    years = {**some_years, "required": True}
    year = {"type": int, "required": True}
    seed = {"type": int, "default": SEED}
    every = {
        "help": "keep running at this interval, such as '1 minute'; else stop when caught up"
    }
    batching = {"every": every, "files_per_batch": {"type": int}}
    resume = {
        "action": "store_true",
        "help": "skip the deliveries that are already stored",
    }
    wave_gib = {
        "type": float,
        "default": DEFAULT_WAVE_BYTES / _GIB,
        "help": "record progress after this many GiB of archives",
    }
    sources = {
        "nargs": "+",
        "required": True,
        "help": "source tags of the new deliveries",
    }
    loaded_at = {
        "type": instant,
        "help": "the time of a load that has no loaded_at column",
    }
    loaded_now = {
        "type": instant,
        "help": "the load time of the new rows; default: now",
    }
    waves = {"resume": resume, "wave_gib": wave_gib}
    queries = discover_queries()

    command(_downloads, "downloads")
    command(_ingest, "downloads", "register", **waves)
    command(_extend, "downloads", "register", loaded_at=loaded_now, **waves)
    command(_sources, "register")
    command(_conform, "export", "output", years=years)
    command(
        _audit,
        "register",
        years=years,
        report={"help": "folder for the rows and the summary"},
    )
    command(
        _clean, "register", years=years, output={"help": "default: REGISTER_cleaned"}
    )
    command(_repair, "register", "statements", "output")
    command(_study, "register", "statements", "grants", "output")
    command(_statements, "statements", "output", years=years)
    command(
        _preprocess,
        "statements",
        "register",
        "output",
        statement_years=years,
        register_years=years,
        stages={"nargs": "+", "choices": STAGES, "default": STAGES},
    )
    command(_build, "downloads", "output")
    command(_rollup, "register", "output", years=some_years)
    command(_refresh, "register", "output", sources=sources)
    command(_upsert, "load", "output", loaded_at=loaded_at)
    command(_adopt, "register", "output")
    command(_compact, "register", "output")
    command(_lookup, "register", "inn", year=year)
    command(_spot_check, "register", year=year, seed=seed)
    command(
        _sample, "register", "output", one_in={"type": int, "default": 10}, seed=seed
    )
    command(_watch, "downloads", "output", every=every)
    command(
        _stream,
        "job",
        "inbox",
        "output",
        job={"choices": _REGISTER_STREAMS},
        **batching,
    )
    command(_confirm, "grants_inbox", "register_inbox", "output", **batching)
    query = command(
        _query,
        "name",
        "tables",
        name={"choices": queries, "metavar": "name"},
        output={"help": "a new folder for the whole result"},
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:28}{function.__doc__}" for name, function in queries.items()
    )
    return parser
