"""Command-line interface for managing a warehouse directory."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from chronomart.gold.publish import count_published_rows
from chronomart.plans.warehouse import Warehouse
from chronomart.quality.integrity import check_integrity
from chronomart.session import build_session
from chronomart.sources.reader import SchemaMismatch
from chronomart.storage.store import TableStore
from chronomart.vault.compaction import compact
from chronomart.vault.loader import ALL_STEPS, ALL_STEPS_MERGING_PITS
from chronomart.vault.progress import OutOfOrderExtract
from chronomart.vault.repair import repair
from chronomart.vault.rollback import roll_back
from chronomart.vault.sampling import sample_by_customer

EXIT_SUCCESS = 0
EXIT_NEEDS_ATTENTION = 1
EXIT_REJECTED = 2

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chronomart").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(args.master), args.warehouse)
    if "source" not in args and warehouse.vault_store.snapshot().number == 0:
        logger.error("%s holds no vault; load one first.", args.warehouse)
        return EXIT_REJECTED
    try:
        return args.command(warehouse, args)
    except (SchemaMismatch, OutOfOrderExtract) as error:
        logger.error("Nothing was loaded. %s", error)
        return EXIT_REJECTED


def _run(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Land and load new extracts from a source directory, then publish the star schema."""
    steps = ALL_STEPS_MERGING_PITS if args.merge_pits else ALL_STEPS
    _print_sorted_counts(
        count_published_rows(
            warehouse.run(args.source, args.now, steps, args.from_empty)
        )
    )
    return EXIT_SUCCESS


def _load_strict(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Land source extracts and load those without key violations; fail if the latest is rejected."""
    results_df = warehouse.load_strictly(args.source).orderBy(
        "extracted_at", ascending=False
    )
    results_df.show(truncate=False)
    return (
        EXIT_SUCCESS
        if all(result.committed for result in results_df.take(1))
        else EXIT_NEEDS_ATTENTION
    )


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Publish the star schema from the current state of the vault."""
    _print_sorted_counts(count_published_rows(warehouse.refresh_gold(args.now)))
    return EXIT_SUCCESS


def _show(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Print the first rows of a SQL query over the tables of all three layers."""
    warehouse.register_views()
    warehouse.spark.sql(args.query).show(args.rows, truncate=False)
    return EXIT_SUCCESS


def _check(warehouse: Warehouse, _: argparse.Namespace) -> int:
    """Check the vault's uniqueness, not-null and referential integrity constraints; fail on any violation."""
    counts_df = check_integrity(
        warehouse.vault_store.snapshot(), warehouse.findings_store
    )
    _print_sorted_counts(counts_df)
    failed_df = counts_df.filter(
        "repeated_keys > 0 OR repeated_business_keys > 0 OR null_rows > 0 OR orphan_rows > 0"
    )
    return EXIT_SUCCESS if failed_df.isEmpty() else EXIT_NEEDS_ATTENTION


def _repair(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Recompute all end dates and point-in-time tables, then republish the star schema."""
    _print_sorted_counts(repair(warehouse.vault_store).groupBy("table_name").sum())
    return _refresh(warehouse, args)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Backfill late-arriving extracts, then republish the star schema."""
    _print_sorted_counts(
        count_published_rows(warehouse.backfill(args.source, args.now))
    )
    return EXIT_SUCCESS


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> int:
    """Compact the vault tables into fewer files, sorted by key."""
    _print_sorted_counts(compact(warehouse.vault_store))
    return EXIT_SUCCESS


def _rollback(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Roll back all extracts taken after a timestamp, then republish the star schema."""
    roll_back(warehouse.vault_store, args.to)
    return _refresh(warehouse, args)


def _erase(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Erase customers that are still soft-deleted; list the old directories and fail if any remain."""
    remaining_dirs = warehouse.erase(args.deleted_before, args.now)
    print(*remaining_dirs, sep="\n")
    return EXIT_NEEDS_ATTENTION if remaining_dirs else EXIT_SUCCESS


def _sample(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Write a sample vault containing one eighth of the customers."""
    sample_by_customer(warehouse.vault(), TableStore(warehouse.spark, args.target))
    return EXIT_SUCCESS


def _list_superseded(warehouse: Warehouse, _: argparse.Namespace) -> int:
    """List superseded directories for a retention job. Do not run this during a load."""
    print(*warehouse.superseded_folders(), sep="\n")
    return EXIT_SUCCESS


def _print_sorted_counts(counts_df: DataFrame) -> None:
    counts_df.orderBy(counts_df.columns[0]).show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chronomart", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all layers"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc).replace(tzinfo=None),
        help="the moment up to which open periods are measured; by default the present in UTC",
    )
    subparsers = parser.add_subparsers(required=True)
    commands = {
        "run": _run,
        "load-strict": _load_strict,
        "refresh": _refresh,
        "show": _show,
        "check": _check,
        "repair": _repair,
        "backfill": _backfill,
        "compact": _compact,
        "rollback": _rollback,
        "erase": _erase,
        "sample": _sample,
        "superseded": _list_superseded,
    }
    parsers = {
        name: subparsers.add_parser(name, help=command.__doc__)
        for name, command in commands.items()
    }
    for name, command in commands.items():
        parsers[name].set_defaults(command=command)
    for name in ("run", "load-strict", "backfill"):
        parsers[name].add_argument(
            "source", help="the folder with the three source tables"
        )
    parsers["run"].add_argument(
        "--from-empty", action="store_true", help="replace all that earlier runs stored"
    )
    parsers["run"].add_argument(
        "--merge-pits",
        action="store_true",
        help="merge only the changed point-in-time rows",
    )
    parsers["show"].add_argument("query")
    parsers["show"].add_argument("--rows", type=int, default=20)
    parsers["rollback"].add_argument("--to", type=datetime.fromisoformat, required=True)
    parsers["erase"].add_argument(
        "--deleted-before", type=datetime.fromisoformat, required=True
    )
    parsers["sample"].add_argument("target", help="the folder for the sampled vault")
    return parser
