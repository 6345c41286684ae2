"""Command-line interface: ``python -m cataloom <command> ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from cataloom import queries
from cataloom.codes import DOWNLOAD_EXTENSION
from cataloom.jobs.catalog_import import import_catalog
from cataloom.jobs.catalog_maintenance import (
    compact_vocabularies,
    extract_products,
    deduplicate_catalog,
    repair_mismatched_ids,
)
from cataloom.jobs.change_capture import (
    CHANGE_FEED,
    apply_change_feed,
    write_change_feed,
)
from cataloom.jobs.content_store import ContentStore
from cataloom.jobs.download_store import DownloadStore
from cataloom.jobs.export import (
    export_documents,
    export_to_table,
    free_exports,
    replaced_exports,
    restore_export,
)
from cataloom.jobs.publish import publish_catalog
from cataloom.jobs.published_documents import PublishedDocuments
from cataloom.jobs.serving_store import ServingStore
from cataloom.jobs.storefront import write_listing_feed, write_search_index
from cataloom.learning.categories import propose_categories, score_catalog
from cataloom.operators.deliveries import build_content_manifest
from cataloom.operators.documents import product_document, product_documents
from cataloom.operators.layout import DocumentOptions
from cataloom.operators.replacements import find_replacement_products
from cataloom.plans.reports import collect_reports
from cataloom.plans.staging import staging_scope
from cataloom.session import build_session
from cataloom.sources.catalog import (
    BATCH_BYTES,
    Catalog,
    read_catalog,
    read_table,
    stream_table,
)
from cataloom.sources.download_folder import (
    fetch_files,
    read_download_folder,
    stream_download_folder,
)
from cataloom.sources.retention import Cleanup
from cataloom.sources.schemas import DELIVERIES, REQUESTS
from cataloom.sources.tables import Table
from cataloom.streaming.deliveries import (
    start_content_load,
    start_delivery_quality,
    start_document_refresh,
)
from cataloom.streaming.requests import start_product_demand, start_responses

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], dict | str | None]

_ARGUMENTS = {
    "catalog": {"help": "folder of the catalog's Parquet tables"},
    "previous": {"help": "folder of the catalog's previous dump"},
    "feed": {"help": "folder of a feed of row changes"},
    "model": {"help": "folder of the category model"},
    "target": {"help": "folder to write to"},
    "dump": {"help": "folder of the supplier's delimited text files"},
    "export": {"help": "folder of a JSON Lines export"},
    "store": {"help": "folder of the content store"},
    "serving": {"help": "folder of the serving store"},
    "prodid": {"help": "a product id"},
    "name": {"help": "name of a function in cataloom.queries"},
    "id_file": {"help": "text file with one product id per line"},
    "--id-file": {"help": "only the products in this text file, one id per line"},
    "--store": {
        "help": "take XML from this content store, not from the catalog's own table"
    },
    "--downloads": {
        "help": "take files from this download folder, not from content_files"
    },
    "--list-downloads": {
        "action": "store_true",
        "help": "list the folder, if only Spark reads it",
    },
    "--ending": {
        "default": DOWNLOAD_EXTENSION,
        "help": "the ending of the files' names",
    },
    "--keep": {
        "type": int,
        "default": 0,
        "help": "spare so many of the last replaced exports",
    },
    "--number": {"type": int, "help": "the export to restore, as 'exports' lists it"},
    "--delimiter": {"default": ",", "help": "the character between fields"},
    "--single-line": {
        "action": "store_true",
        "help": "no value has a line break: split big files",
    },
    "--escaped": {
        "action": "store_true",
        "help": "line breaks are written \\n: split big files",
    },
    "--mode": {"choices": ["full", "append", "merge"], "default": "merge"},
    "--published": {
        "help": "look documents up in this published table instead of building them"
    },
    "--interval": {"help": "keep running, with a batch this often, as in '1 minute'"},
    "--batch-bytes": {
        "type": int,
        "default": BATCH_BYTES,
        "help": "the most input for one batch",
    },
    "--selling-points": {"action": "store_true", "help": "add the key selling points"},
    "--plain-text": {"action": "store_true", "help": "resolve XML escapes"},
    "--omit-empty": {"action": "store_true", "help": "leave out sections without data"},
    "--pairing": {
        "choices": ["pad", "cycle"],
        "default": "pad",
        "help": "how to pair features",
    },
    "--strict-numbers": {
        "action": "store_true",
        "help": "fail on a bad image attribute",
    },
    "--features-from": {
        "metavar": "PRODID",
        "help": "show this product's features everywhere",
    },
}
_FILE_OPTIONS = ("--downloads", "--list-downloads")
_STREAM_OPTIONS = ("--interval", "--batch-bytes")
_DOCUMENT_OPTIONS = tuple(
    f"--{field.name.replace('_', '-')}" for field in fields(DocumentOptions)
)

_COMMANDS: dict[str, tuple[CommandHandler, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result, if any."""
    parser = argparse.ArgumentParser(
        "cataloom", description="Product documents on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, downloads=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cataloom").setLevel(logging.INFO)
    if (report := args.run(build_session(), args)) is not None:
        print(report if isinstance(report, str) else json.dumps(report))


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``cataloom.queries`` that take a ``location``, by name."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "location" in inspect.signature(function).parameters
    }


def _register_command(
    name: str, *arg_names: str
) -> Callable[[CommandHandler], CommandHandler]:
    """Return a decorator that registers a subcommand with the named ``_ARGUMENTS``."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return register


def _catalog(spark: SparkSession, given: Arguments) -> Catalog:
    catalog = read_catalog(spark, given.catalog)
    if given.store is None:
        return catalog
    return catalog.replace(content=_open_existing_store(spark, given).table.read())


def _open_existing_store(spark: SparkSession, given: Arguments) -> ContentStore:
    store = ContentStore(spark, given.store)
    if not store.table.version():
        raise SystemExit(
            f"There is no content store at {given.store}; fill it with 'load'."
        )
    return store


def _read_deliveries(spark: SparkSession, given: Arguments) -> DataFrame:
    if not given.downloads:
        return read_table(spark, given.catalog, DELIVERIES)
    if given.list_downloads:
        return read_download_folder(spark, given.downloads)
    return fetch_files(
        build_content_manifest(read_catalog(spark, given.catalog).assets),
        given.downloads,
    )


def _read_delivery_stream(spark: SparkSession, given: Arguments) -> DataFrame:
    if given.downloads:
        return stream_download_folder(spark, given.downloads, given.batch_bytes)
    return stream_table(spark, given.catalog, DELIVERIES, given.batch_bytes)


def _read_request_stream(spark: SparkSession, given: Arguments) -> DataFrame:
    return stream_table(spark, given.catalog, REQUESTS, given.batch_bytes)


def _ids(spark: SparkSession, given: Arguments) -> DataFrame | None:
    return spark.read.text(given.id_file).toDF("prodid") if given.id_file else None


def _build_document_options(given: Arguments) -> DocumentOptions:
    field_names = [field.name for field in fields(DocumentOptions)]
    return DocumentOptions(**{name: getattr(given, name) for name in field_names})


def _build_cleanup_report(cleanup: Cleanup) -> dict:
    return {**asdict(cleanup), "message": str(cleanup)}


def _build_store_report(store: ContentStore, cleanup: Cleanup) -> dict:
    row_counts = {
        "stored": store.table.read().count(),
        "held_on_disk": store.table.held_rows(),
    }
    return row_counts | _build_cleanup_report(cleanup)


@_register_command(
    "import", "dump", "target", "--delimiter", "--single-line", "--escaped"
)
def _import(spark: SparkSession, given: Arguments) -> dict:
    """Import the supplier's delimited text files as a Parquet catalog."""
    options = {
        "sep": given.delimiter,
        "multiLine": not (given.single_line or given.escaped),
    }
    result = import_catalog(
        spark, given.dump, given.target, escaped=given.escaped, **options
    )
    return {"records_quarantined": result.quarantine.count()}


@_register_command("load", "catalog", "store", "--mode", *_FILE_OPTIONS)
def _load(spark: SparkSession, given: Arguments) -> dict:
    """Load delivered XML files into a content store."""
    store = ContentStore(spark, given.store)
    load = {"full": store.full_load, "append": store.append_load, "merge": store.merge}[
        given.mode
    ]
    load(read_catalog(spark, given.catalog).assets, _read_deliveries(spark, given))
    return {
        "stored": store.table.read().count(),
        "set_aside": store.quarantine.read().count(),
    }


@_register_command("purge", "catalog", "store")
def _purge(spark: SparkSession, given: Arguments) -> dict:
    """Delete stored XML that is not referenced by any product."""
    store = _open_existing_store(spark, given)
    return _build_store_report(
        store, store.purge(read_catalog(spark, given.catalog).links)
    )


@_register_command("empty", "store")
def _empty(spark: SparkSession, given: Arguments) -> dict:
    """Truncate a content store and list its obsolete folders."""
    store = _open_existing_store(spark, given)
    return _build_store_report(store, store.empty())


@_register_command("clear", "store")
def _clear(spark: SparkSession, given: Arguments) -> dict:
    """Rewrite a content store without superseded XML and list its obsolete folders."""
    store = _open_existing_store(spark, given)
    return _build_store_report(store, store.clear_superseded())


@_register_command("load-downloads", "catalog", "target", "--ending", *_FILE_OPTIONS)
def _load_downloads(spark: SparkSession, given: Arguments) -> dict:
    """Load data sheets, manuals and quick start guides, and report missing files."""
    store = DownloadStore(spark, given.target, given.ending)
    assets = read_catalog(spark, given.catalog).assets
    if given.downloads:
        store.load_folder(assets, given.downloads, given.list_downloads)
    else:
        store.load(assets, read_table(spark, given.catalog, DELIVERIES))
    return {"stored": store.files.read().count(), "missing": store.missing().count()}


@_register_command("capture", "previous", "catalog", "feed")
def _capture(spark: SparkSession, given: Arguments) -> dict:
    """Write the row-level differences between two catalog snapshots as a change feed."""
    before = read_catalog(spark, given.previous)
    after = read_catalog(spark, given.catalog)
    return {"changed_rows": write_change_feed(before, after, given.feed).read().count()}


@_register_command("apply", "feed", "catalog")
def _apply(spark: SparkSession, given: Arguments) -> None:
    """Apply a change feed to a catalog."""
    feed = Table(spark, given.feed, CHANGE_FEED)
    if not feed.version():
        raise SystemExit(f"There is no feed at {given.feed}; write it with 'capture'.")
    apply_change_feed(feed.read(), given.catalog)


@_register_command("redirects", "previous", "catalog", "target")
def _redirects(spark: SparkSession, given: Arguments) -> None:
    """Write the closest listed replacement for each withdrawn product to a new Parquet folder."""
    before = read_catalog(spark, given.previous)
    after = read_catalog(spark, given.catalog)
    with staging_scope(spark):
        find_replacement_products(before, after).write.parquet(given.target)


@_register_command("document", "catalog", "prodid", "--store", *_DOCUMENT_OPTIONS)
def _document(spark: SparkSession, given: Arguments) -> str:
    """Print the document for a single product."""
    return product_document(
        _catalog(spark, given), given.prodid, _build_document_options(given)
    )


@_register_command(
    "export", "catalog", "target", "--store", "--id-file", *_DOCUMENT_OPTIONS
)
def _export(spark: SparkSession, given: Arguments) -> dict:
    """Export documents as JSON Lines and report the storage used by superseded exports."""
    with staging_scope(spark):
        documents = product_documents(
            _catalog(spark, given), _ids(spark, given), _build_document_options(given)
        )
        num_written = export_documents(documents, given.target)
    sizes = [release.size_bytes for release in replaced_exports(spark, given.target)]
    return {
        "documents_written": num_written,
        "replaced": len(sizes),
        "replaced_bytes": sum(sizes),
    }


@_register_command("exports", "export")
def _exports(spark: SparkSession, given: Arguments) -> dict:
    """List the superseded exports retained in a folder, most recently superseded first."""
    return {
        "replaced": [
            asdict(release) for release in replaced_exports(spark, given.export)
        ]
    }


@_register_command("restore", "export", "--number")
def _restore(spark: SparkSession, given: Arguments) -> dict:
    """Restore a superseded export, retaining the one it replaces."""
    return {"restored": restore_export(spark, given.export, given.number)}


@_register_command("free", "export", "--keep")
def _free(spark: SparkSession, given: Arguments) -> dict:
    """List the folders and sizes of superseded exports that can be deleted."""
    return _build_cleanup_report(free_exports(spark, given.export, given.keep))


@_register_command("serve", "catalog", "serving", "--store", *_DOCUMENT_OPTIONS)
def _serve(spark: SparkSession, given: Arguments) -> dict:
    """Write all documents to a serving store optimized for point lookups."""
    store = ServingStore(spark, given.serving)
    manifest = store.publish(_catalog(spark, given), _build_document_options(given))
    return {"stored_products": manifest.products, "replaced": store.replaced()}


@_register_command("lookup", "serving", "prodid")
def _lookup(spark: SparkSession, given: Arguments) -> str:
    """Print the document for a single product from a serving store."""
    ServingStore(spark, given.serving).register_sql()
    return spark.sql("SELECT product_document(?)", [given.prodid]).first()[0]


@_register_command("publish", "catalog", "target", *_FILE_OPTIONS, *_DOCUMENT_OPTIONS)
def _publish(spark: SparkSession, given: Arguments) -> dict:
    """Load the delivered files, build all documents and export them."""
    catalog = read_catalog(spark, given.catalog)
    files = _read_deliveries(spark, given)
    return asdict(
        publish_catalog(catalog, files, given.target, _build_document_options(given))
    )


@_register_command("refresh", "catalog", "store", "target", *_DOCUMENT_OPTIONS)
def _refresh(spark: SparkSession, given: Arguments) -> None:
    """Sync a table of published documents with a content store."""
    published = PublishedDocuments(spark, given.target, _build_document_options(given))
    published.refresh(
        read_catalog(spark, given.catalog), _open_existing_store(spark, given)
    )


@_register_command(
    "follow", "previous", "catalog", "store", "target", *_DOCUMENT_OPTIONS
)
def _follow(spark: SparkSession, given: Arguments) -> None:
    """Update a table of published documents with the changes between two catalog snapshots."""
    before = read_catalog(spark, given.previous)
    after = read_catalog(spark, given.catalog)
    published = PublishedDocuments(spark, given.target, _build_document_options(given))
    published.follow_catalog(before, after, _open_existing_store(spark, given))


@_register_command("advance", "previous", "catalog", "target", *_DOCUMENT_OPTIONS)
def _advance(spark: SparkSession, given: Arguments) -> dict:
    """Like 'follow', but use the catalogs' own XML and count products by change status."""
    before = read_catalog(spark, given.previous)
    after = read_catalog(spark, given.catalog)
    published = PublishedDocuments(spark, given.target, _build_document_options(given))
    start_version = published.table.version()
    published.follow_catalog(before, after)
    return dict(
        sorted(published.changes(start_version).groupBy("status").count().collect())
    )


@_register_command("tabulate", "export", "target")
def _tabulate(spark: SparkSession, given: Arguments) -> dict:
    """Convert a JSON Lines export to a typed table."""
    return {
        "products": export_to_table(spark, given.export, given.target).read().count()
    }


@_register_command("extract", "catalog", "id_file", "target")
def _extract(spark: SparkSession, given: Arguments) -> dict:
    """Extract a self-contained catalog subset for the selected products."""
    counts = extract_products(
        read_catalog(spark, given.catalog), _ids(spark, given), given.target
    )
    return {row.table_name: row.rows_kept for row in counts.collect()}


@_register_command("deduplicate", "catalog", "target")
def _deduplicate(spark: SparkSession, given: Arguments) -> dict:
    """Write the catalog with duplicate rows removed."""
    counts = deduplicate_catalog(read_catalog(spark, given.catalog), given.target)
    return {row.table_name: row.rows_kept for row in counts.collect()}


@_register_command("repair", "catalog", "target")
def _repair(spark: SparkSession, given: Arguments) -> dict:
    """Write the catalog with case and whitespace mismatches in IDs corrected."""
    repairs = repair_mismatched_ids(read_catalog(spark, given.catalog), given.target)
    return dict(sorted(repairs.groupBy("table_name").sum("row_count").collect()))


@_register_command("compact-vocabularies", "catalog", "target")
def _compact(spark: SparkSession, given: Arguments) -> None:
    """Write the specification tables with compacted vocabularies."""
    compact_vocabularies(read_catalog(spark, given.catalog), given.target)


@_register_command("feed", "catalog", "target")
def _feed(spark: SparkSession, given: Arguments) -> None:
    """Write the listing feed as delimited text."""
    write_listing_feed(read_catalog(spark, given.catalog), given.target)


@_register_command("index", "catalog", "target", "--store")
def _index(spark: SparkSession, given: Arguments) -> None:
    """Write the search index."""
    write_search_index(_catalog(spark, given), given.target)


@_register_command("train", "catalog", "model")
def _train(spark: SparkSession, given: Arguments) -> dict:
    """Train and save a product category classifier."""
    with staging_scope(spark):
        report = propose_categories(read_catalog(spark, given.catalog), given.model)
    return {"held_out_accuracy": report.accuracy}


@_register_command("categorize", "catalog", "model", "target")
def _categorize(spark: SparkSession, given: Arguments) -> None:
    """Predict product categories with a saved model and write them to a new Parquet folder."""
    with staging_scope(spark):
        score_catalog(read_catalog(spark, given.catalog), given.model).write.parquet(
            given.target
        )


@_register_command("stream-load", "catalog", "store", "--downloads", *_STREAM_OPTIONS)
def _stream_load(spark: SparkSession, given: Arguments) -> None:
    """Stream incoming XML files into a content store without overwriting existing rows."""
    files = _read_delivery_stream(spark, given)
    store = ContentStore(spark, given.store)
    assets = read_catalog(spark, given.catalog).assets
    start_content_load(files, assets, store, given.interval).awaitTermination()


@_register_command(
    "stream-refresh", "catalog", "store", "target", *_STREAM_OPTIONS, *_DOCUMENT_OPTIONS
)
def _stream_refresh(spark: SparkSession, given: Arguments) -> None:
    """Update a content store and published documents as XML files arrive."""
    files = _read_delivery_stream(spark, given)
    store = _open_existing_store(spark, given)
    catalog = read_catalog(spark, given.catalog)
    published = PublishedDocuments(spark, given.target, _build_document_options(given))
    start_document_refresh(
        files, catalog, store, published, given.interval
    ).awaitTermination()


@_register_command(
    "stream-quality", "catalog", "target", "--downloads", *_STREAM_OPTIONS
)
def _stream_quality(spark: SparkSession, given: Arguments) -> None:
    """Count incoming files by day, directory and outcome."""
    files = _read_delivery_stream(spark, given)
    assets = read_catalog(spark, given.catalog).assets
    start_delivery_quality(
        files, assets, given.target, given.interval
    ).awaitTermination()


@_register_command(
    "stream-responses",
    "catalog",
    "target",
    "--store",
    "--published",
    *_STREAM_OPTIONS,
    *_DOCUMENT_OPTIONS,
)
def _stream_responses(spark: SparkSession, given: Arguments) -> None:
    """Respond to document requests as they arrive."""
    if given.published is None:
        source = _catalog(spark, given)
    elif not (source := PublishedDocuments(spark, given.published).table).version():
        raise SystemExit(
            f"There are no documents at {given.published}; write them with 'refresh'."
        )
    requests = _read_request_stream(spark, given)
    start_responses(
        requests, source, given.target, given.interval, _build_document_options(given)
    ).awaitTermination()


@_register_command("stream-demand", "catalog", "target", *_STREAM_OPTIONS)
def _stream_demand(spark: SparkSession, given: Arguments) -> None:
    """Count document requests by day and product as they arrive."""
    requests = _read_request_stream(spark, given)
    catalog = read_catalog(spark, given.catalog)
    start_product_demand(
        requests, catalog, given.target, given.interval
    ).awaitTermination()


@_register_command("report", "name", "catalog", "target")
def _report(spark: SparkSession, given: Arguments) -> dict | None:
    """Write the result of a named query to a new Parquet folder and report any exclusions."""
    query_map = get_named_queries()
    if given.name not in query_map:
        raise SystemExit(
            f"Unknown query {given.name}. Choose from: {', '.join(sorted(query_map))}"
        )
    with staging_scope(spark), collect_reports() as exclusions:
        query_map[given.name](spark, given.catalog).write.parquet(given.target)
    return exclusions or None
