"""CLI entry point: ``python -m placeflow schools | restaurants | manifest | index | compact | tables | fetch``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from placeflow.operators import exports, frontier, maps
from placeflow.operators.menu_items import MenuRules
from placeflow.operators.schools import SCHOOLS_PER_LOCATION
from placeflow.operators.search import SEARCH_ENDPOINT
from placeflow.plans import crawl
from placeflow.plans.enricher import RESTAURANT_LOGS, Enricher
from placeflow.plans.pages import load_compacted_log, site_capture_compaction
from placeflow.plans.places import write_manifest
from placeflow.plans.refresh import refresh_restaurant_job
from placeflow.plans.restaurants import ResumableRun, run_restaurant_job
from placeflow.plans.schools import SchoolJob
from placeflow.plans.sheets import MISSING_DATA_REPORT, SCHOOLS
from placeflow.session import get_or_create_session
from placeflow.sources.archives import read_archive_folder
from placeflow.sources.sheets import find_sheet
from placeflow.sources.tables import CAPTURE_LOGS, SCHEMAS, Tables
from placeflow.sources.web import Fetcher
from placeflow.storage.published import FORMATS, Output
from placeflow.storage.scratch import materialize, scratch_scope
from placeflow.stores.captures import CaptureStore

_RESTAURANT_SELECTORS = {
    "restaurants": frontier.never_made,
    "retries": frontier.worth_repeating,
    "stale": frontier.gone_stale,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("placeflow").setLevel(logging.INFO)
    spark = get_or_create_session(f"placeflow {options.command}")
    with scratch_scope(spark):
        options.run(Tables(spark, options.data), options)


def _run_schools(tables: Tables, options: argparse.Namespace) -> None:
    if options.curated:
        for name, sheet in (
            ("curated_schools", SCHOOLS),
            ("curated_report", MISSING_DATA_REPORT),
        ):
            tables.frames[name] = find_sheet(tables.spark, options.curated, sheet)
    output = Output(tables.spark, options.output, options.format)
    for row in (
        _build_school_job(tables, options)
        .publish(output, options.per_location or None)
        .collect()
    ):
        print(f"{row.table_name}: {row.row_count} rows {row.stage}")


def _run_restaurants(tables: Tables, options: argparse.Namespace) -> None:
    store = _get_capture_store(tables, options)
    logs = {name: store.log(name) for name in RESTAURANT_LOGS} if store else {}
    if options.pages:
        logs["site_pages"] = load_compacted_log(Output(tables.spark, options.pages))
    rules = MenuRules(items_per_menu=options.per_menu or None)
    job = Enricher(tables, rules, options.search, options.strict_host, logs)
    output = Output(tables.spark, options.output, options.format)
    if options.refresh:
        changes = refresh_restaurant_job(
            _load_archives(tables, options), job, output, options.buckets
        )
        print(f"{changes.count()} places changed")
        return
    if options.archives_per_batch:
        resumable_run = ResumableRun(tables.spark, f"{output.folder}/batches")
        processed_count = resumable_run.run(
            _load_archives(tables, options), job, options.archives_per_batch
        )
        resumable_run.publish(output)
    else:
        processed_count = run_restaurant_job(
            _load_archives(tables, options), job, output
        )
    print(f"{processed_count} places processed")


def _run_manifest(tables: Tables, options: argparse.Namespace) -> None:
    manifest = write_manifest(options.archives, Output(tables.spark, options.output))
    for state, count in sorted(manifest.groupBy("state").count().collect()):
        print(f"{count} files {state}")


def _run_index(tables: Tables, options: argparse.Namespace) -> None:
    store = CaptureStore(Output(tables.spark, options.store))
    is_new = store.add(
        options.delivery,
        {name: tables[name] for name in CAPTURE_LOGS if name in tables},
    )
    print(f"Delivery {options.delivery} {'stored' if is_new else 'was stored before'}")


def _run_tables(tables: Tables, options: argparse.Namespace) -> None:
    for name, layout in Output(tables.spark, options.output).tables().items():
        for folder in layout.parts.values():
            print(f"{name}\t{options.output}/{folder}")


def _run_compact(tables: Tables, options: argparse.Namespace) -> None:
    print(
        f"{site_capture_compaction(tables.spark, tables.folder, options.output).count()} current pages"
    )


def _run_fetch(tables: Tables, options: argparse.Namespace) -> None:
    crawl.init_capture_logs(tables)
    if options.job in _RESTAURANT_SELECTORS:
        places = exports.deduplicate_places(
            exports.read_listings(_load_archives(tables, options))
        )
        job = Enricher(tables, search_endpoint=options.search)
        requests = crawl.get_due_restaurant_requests(
            job, materialize(places), _RESTAURANT_SELECTORS[options.job]
        )
    elif options.job == "schools":
        geocoded = _build_school_job(tables, options).geocoded()
        requests = maps.find_pending_requests(
            geocoded, tables["map_responses"], options.areas
        )
    else:
        failed_requests = maps.find_failed_requests(
            _build_school_job(tables, options).geocoded(), tables["map_responses"]
        )
        requests = failed_requests.select("kind", "url", "request_body")
    results = crawl.fetch_and_log(requests, tables, Fetcher(options.pause))
    captured_count, refused_count = results.selectExpr(
        "count(capture_id)", "count_if(capture_id IS NULL)"
    ).first()
    print(f"{captured_count} requests captured, {refused_count} refused")


def _build_school_job(tables: Tables, options: argparse.Namespace) -> SchoolJob:
    if options.location:
        tables.frames["locations"] = tables.spark.createDataFrame(
            enumerate(options.location), SCHEMAS["locations"]
        )
    return SchoolJob(tables, options.geocoder, _get_capture_store(tables, options))


def _get_capture_store(
    tables: Tables, options: argparse.Namespace
) -> CaptureStore | None:
    if not options.store:
        return None
    output = Output(tables.spark, options.store)
    if not output.tables():
        raise FileNotFoundError(f"No delivery was indexed in {options.store}.")
    return CaptureStore(output)


def _load_archives(tables: Tables, options: argparse.Namespace) -> DataFrame:
    if options.archives:
        return materialize(read_archive_folder(tables.spark, options.archives))
    return tables["place_archives"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placeflow")
    subparsers = parser.add_subparsers(dest="command", required=True)
    schools = subparsers.add_parser(
        "schools", help="publish the school directory and its missing-data report"
    )
    restaurants = subparsers.add_parser(
        "restaurants", help="publish the menus, ordering links and failures of places"
    )
    fetch = subparsers.add_parser(
        "fetch",
        help="send a job's outstanding requests and append the answers to the logs",
    )
    manifest = subparsers.add_parser(
        "manifest", help="take stock of every file in a folder of exports"
    )
    manifest.set_defaults(run=_run_manifest, data=None)
    manifest.add_argument("--archives", required=True, help="folder of ZIP exports")
    manifest.add_argument(
        "--output", required=True, help="folder that takes the manifest"
    )
    compact = subparsers.add_parser(
        "compact", help="store the latest capture of each site page as current_pages"
    )
    compact.add_argument("--output", required=True, help="folder that takes the table")
    index = subparsers.add_parser(
        "index", help="add the capture logs of a data folder to a store, and index them"
    )
    index.add_argument("--store", required=True, help="folder of the store")
    index.add_argument(
        "--delivery",
        required=True,
        help="a name for these captures; each name is stored once",
    )
    list_tables = subparsers.add_parser(
        "tables", help="print the folders that hold the current tables of an output"
    )
    list_tables.set_defaults(run=_run_tables, data=None)
    list_tables.add_argument(
        "--output", required=True, help="folder of the published tables"
    )
    fetch.set_defaults(store=None)

    handlers = {
        schools: _run_schools,
        restaurants: _run_restaurants,
        index: _run_index,
        compact: _run_compact,
        fetch: _run_fetch,
    }
    for subparser, handler in handlers.items():
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
    for subparser in (schools, restaurants):
        subparser.add_argument(
            "--output", required=True, help="folder of the published tables"
        )
        subparser.add_argument("--format", choices=FORMATS, default="parquet")
        subparser.add_argument(
            "--store",
            help="a store of captures, read instead of the logs in the data folder",
        )
    for subparser in (schools, fetch):
        subparser.add_argument(
            "--location",
            action="append",
            help="a town, given instead of the locations table",
        )
        subparser.add_argument(
            "--geocoder", default=maps.GEOCODER_ENDPOINT, help="address of the geocoder"
        )
    for subparser in (restaurants, fetch):
        subparser.add_argument(
            "--archives",
            help="folder of ZIP exports, read instead of the place_archives table",
        )
        subparser.add_argument(
            "--search", default=SEARCH_ENDPOINT, help="address of the search engine"
        )

    schools.add_argument(
        "--curated",
        help="an earlier output, or a folder with the two sheets as NAME.csv",
    )
    schools.add_argument(
        "--per-location",
        type=int,
        default=SCHOOLS_PER_LOCATION,
        help="new schools; 0 for all",
    )
    restaurants.add_argument(
        "--per-menu",
        type=int,
        default=MenuRules.items_per_menu,
        help="items; 0 for all",
    )
    restaurants.add_argument(
        "--strict-host",
        action="store_true",
        help="take only links on their platform's host",
    )
    restaurants.add_argument(
        "--pages", help="the output of compact, read instead of the site_pages log"
    )
    mode = restaurants.add_mutually_exclusive_group()
    mode.add_argument(
        "--archives-per-batch",
        type=int,
        help="work in batches, and resume after a stop",
    )
    mode.add_argument(
        "--refresh",
        action="store_true",
        help="redo only the places affected since the last refresh",
    )
    restaurants.add_argument(
        "--buckets",
        type=int,
        help="parts of each refreshed table; a new number redoes all",
    )
    fetch.add_argument(
        "job",
        choices=["schools", "school-retries", *_RESTAURANT_SELECTORS],
        help="which work list to send",
    )
    fetch.add_argument(
        "--areas", default=maps.AREA_ENDPOINT, help="address of the Overpass service"
    )
    fetch.add_argument(
        "--pause",
        type=float,
        default=Fetcher.pause_seconds,
        help="seconds between requests to a host",
    )
    return parser
