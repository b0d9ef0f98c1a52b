"""Move flat sales tables into document collections, keep them current, and report on both."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from salesnest.analytics.extracts import run_sql
from salesnest.catalog import discover_queries
from salesnest.documents import json_load
from salesnest.documents.repair import repair_migration, repair_orders
from salesnest.migration import full, incremental, resumable
from salesnest.migration.consolidation import consolidate_orders
from salesnest.migration.sync import sync_orders
from salesnest.model import SalesDocuments, SalesTables
from salesnest.quality.acceptance import assess_migration
from salesnest.quality.integrity import quarantine_lines
from salesnest.quality.losses import audit_losses
from salesnest.reports import suites
from salesnest.session import build_session
from salesnest.sources.collection import WRITE_MODES, Batch
from salesnest.sources.partitioning import choose_key_partitioning
from salesnest.sources.store import Store
from salesnest.streaming.jobs import JOBS, Wiring
from salesnest.streaming.runner import StreamRun

PREVIEW_ROWS = 40
Arguments = argparse.Namespace


def quarantine(arguments: Arguments) -> None:
    """Store the usable order lines apart from the others, and count the others by reason."""
    rejected = quarantine_lines(
        _read_source_tables(arguments), _store(arguments, "target")
    ).rejected
    _show_preview(rejected.groupBy("reason").count())


def audit(arguments: Arguments) -> None:
    """Store the rows that a migration would drop, and show their number and worth."""
    losses = audit_losses(_read_source_tables(arguments), _store(arguments, "target"))
    figures = ["lost_rows", "lost_amount"]
    _show_preview(
        losses.groupBy("source_table").sum(*figures).toDF("source_table", *figures)
    )


def migrate(arguments: Arguments) -> None:
    """Store the four collections, and describe them."""
    stored = full.migrate(
        _read_source_tables(arguments), _store(arguments, "target"), arguments.mode
    )
    _show_preview(full.describe_collections(stored))


def migrate_by_month(arguments: Arguments) -> None:
    """Store the orders month by month, going on where an earlier run stopped."""
    orders = _store(arguments, "target").collection("orders")
    left = resumable.migrate_by_month(
        _read_source_tables(arguments),
        orders,
        arguments.months_per_step,
        arguments.max_steps,
    )
    print(f"Months left: {len(left)}")


def apply_changes(arguments: Arguments) -> None:
    """Merge the source's order_changes into the stored orders."""
    changes = _store(arguments, "source").read("order_changes")
    orders = _store(arguments, "target").collection("orders")
    incremental.apply_changes(orders, changes, _read_source_tables(arguments))


def add_payments(arguments: Arguments) -> None:
    """Add the source's payments, all of them new, to the stored orders."""
    orders = _store(arguments, "target").collection("orders")
    incremental.add_payments(
        orders, _read_source_tables(arguments).payments, Batch(arguments.batch)
    )


def stream(arguments: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    wiring = Wiring(
        arguments.inbox,
        _read_source_tables(arguments),
        _store(arguments, "target"),
        StreamRun(arguments.checkpoint, arguments.interval),
        arguments.files_per_batch,
    )
    JOBS[arguments.name](wiring).awaitTermination()


def load_json(arguments: Arguments) -> None:
    """Load the source's order_json as typed documents, quarantining the lines that do not fit."""
    lines = _store(arguments, "source").read("order_json")
    target = _store(arguments, "target")
    orders = target.collection("orders")
    rejected = target.collection("quarantine")
    _show_preview(
        json_load.load_orders(lines, orders, rejected, arguments.mode)
        .groupBy("verdict")
        .count()
    )


def sync(arguments: Arguments) -> None:
    """Make the stored orders equal to the source, a newer snapshot, and count what changed."""
    orders = _store(arguments, "target").collection("orders")
    changed = sync_orders(
        orders, _read_source_tables(arguments), _store(arguments, "report")
    )
    _show_preview(changed.groupBy("action").count())


def consolidate(arguments: Arguments) -> None:
    """Store each order once, from the source's order_docs and order_json or the migrated orders."""
    source = _store(arguments, "source")
    migrated = _store(arguments, "collections").read("orders")
    candidates = (source.read("order_docs"), source.read("order_json"), migrated)
    _show_preview(
        consolidate_orders(*candidates, _store(arguments, "target"))
        .groupBy("source")
        .count()
    )


def repair(arguments: Arguments) -> None:
    """Keep only the last inserted document of each stored order."""
    orders = _store(arguments, "target").collection("orders")
    _show_preview(
        repair_orders(orders.read(), orders, "overwrite").groupBy("copies").count()
    )


def repair_all(arguments: Arguments) -> None:
    """Undo a migration that ran several times, keeping the last copy in all four collections."""
    for name, keys in repair_migration(_store(arguments, "target")).items():
        print(f"{name}: {keys.filter('copies > 1').count()} keys had several documents")


def publish(arguments: Arguments) -> None:
    """Write the four collections for other tools, in any format that holds nested data."""
    documents = SalesDocuments.read(
        _store(arguments, "source"), dict(arguments.stored_as)
    )
    full.publish(documents, _store(arguments, "target"), arguments.mode)


def convert(arguments: Arguments) -> None:
    """Copy tables or collections to plain files in another format, such as JSON Lines."""
    source = _store(arguments, "source")
    _store(arguments, "target").write_all(
        {name: source.read(name) for name in arguments.names}
    )


def compact(arguments: Arguments) -> None:
    """Rewrite a collection in files of even size, if wanted in folders by a key."""
    collection = _store(arguments, "target").collection(arguments.collection)
    documents = collection.read()
    partitioning = arguments.by and choose_key_partitioning(documents, arguments.by)
    collection.rewrite(documents.hint("rebalance"), partitioning)


def report(arguments: Arguments) -> None:
    """Store the answers to the ten sales questions, and show their control totals."""
    target = _store(arguments, "target")
    if arguments.model == "relational":
        _show_preview(
            suites.run_relational_reports(
                _read_source_tables(arguments), target, arguments.questions
            )
        )
    else:
        documents = SalesDocuments.read(
            _store(arguments, "source"), dict(arguments.stored_as)
        )
        _show_preview(
            suites.run_document_reports(documents, target, arguments.questions)
        )


def accept(arguments: Arguments) -> int:
    """Compare both models' answers. Exit with status 1 if any difference is unexplained."""
    documents = SalesDocuments.read(_store(arguments, "collections"))
    result = assess_migration(
        _read_source_tables(arguments), documents, _store(arguments, "target")
    )
    causes = ["question", "outcome", "explanation"]
    _show_preview(
        result.findings.groupBy(causes)
        .sum("row_count")
        .toDF(*causes, "rows")
        .orderBy(causes)
    )
    print("Accepted" if result.accepted else "Rejected")
    return 0 if result.accepted else 1


def sql(arguments: Arguments) -> None:
    """Run a SQL statement over the flat tables."""
    rows = run_sql(build_session(), _read_source_tables(arguments), arguments.statement)
    _write_and_preview(rows, "result", arguments)


def run(arguments: Arguments) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    rows = discover_queries()[arguments.query](build_session(), arguments.folder)
    _write_and_preview(rows, arguments.query, arguments)


def queries(arguments: Arguments) -> None:
    """List the ready-made queries."""
    print(
        "\n".join(
            f"{name:32} {query.__doc__}" for name, query in discover_queries().items()
        )
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.job(arguments) or 0
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesnest", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *stores: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for role in stores:
            _add_store_arguments(options, role, required=True)
        return options

    command(quarantine, "source", "target")
    command(audit, "source", "target")
    mode = {"choices": WRITE_MODES, "default": "error"}
    command(migrate, "source", "target").add_argument("--mode", **mode)
    options = command(migrate_by_month, "source", "target")
    options.add_argument(
        "--months-per-step", type=int, default=resumable.MONTHS_PER_STEP
    )
    options.add_argument("--max-steps", type=int)
    command(apply_changes, "source", "target")
    options = command(add_payments, "source", "target")
    options.add_argument(
        "--batch", required=True, help="a name; the same one is applied once"
    )
    options = command(stream, "source", "target")
    options.add_argument("name", choices=JOBS)
    options.add_argument(
        "--inbox", required=True, help="holds one folder per arriving table"
    )
    options.add_argument(
        "--checkpoint", required=True, help="where the job saves its position"
    )
    options.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when caught up'
    )
    options.add_argument("--files-per-batch", type=int)
    command(load_json, "source", "target").add_argument("--mode", **mode)
    command(sync, "source", "target", "report")
    command(consolidate, "source", "collections", "target")
    command(repair, "target")
    command(repair_all, "target")
    command(publish, "source", "target").add_argument("--mode", **mode)
    command(convert, "source", "target").add_argument(
        "names", nargs="+", metavar="name"
    )
    options = command(compact, "target")
    options.add_argument("collection")
    options.add_argument(
        "--by", metavar="KEY", help="the key by which later batches arrive"
    )
    options = command(report, "source", "target")
    options.add_argument("model", choices=("relational", "document"))
    options.add_argument(
        "--questions", type=int, nargs="+", default=suites.ALL_QUESTIONS
    )
    command(accept, "source", "collections", "target")
    options = command(sql, "source")
    options.add_argument("statement")
    _add_store_arguments(options, "target", required=False)
    options = command(run)
    options.add_argument("query", choices=discover_queries(), metavar="query")
    options.add_argument("folder")
    _add_store_arguments(options, "target", required=False)
    command(queries)
    return parser


def _add_store_arguments(
    options: argparse.ArgumentParser, role: str, required: bool
) -> None:
    pairs = {"type": _pair, "action": "append", "default": []}
    options.add_argument(f"--{role}", required=required, metavar="LOCATION")
    options.add_argument(f"--{role}-format", default="parquet", metavar="FORMAT")
    options.add_argument(f"--{role}-option", metavar="[TABLE:]NAME=VALUE", **pairs)
    if role == "target":
        options.add_argument(
            "--target-archive", metavar="LOCATION", help="takes replaced files"
        )
    if role == "source":
        options.add_argument("--stored-as", metavar="TABLE=STORED_NAME", **pairs)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _store(arguments: Arguments, role: str) -> Store:
    given = vars(arguments)
    options = dict(given[f"{role}_option"])
    archive = given.get(f"{role}_archive")
    return Store(
        build_session(), given[role], given[f"{role}_format"], options, archive
    )


def _read_source_tables(arguments: Arguments) -> SalesTables:
    return SalesTables.read(_store(arguments, "source"), dict(arguments.stored_as))


def _write_and_preview(rows: DataFrame, name: str, arguments: Arguments) -> None:
    """Store the whole result if a target is given, and show its first rows."""
    _show_preview(
        _store(arguments, "target").write(name, rows) if arguments.target else rows
    )


def _show_preview(rows: DataFrame) -> None:
    rows.show(PREVIEW_ROWS, truncate=80)
