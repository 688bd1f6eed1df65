"""Command-line interface. Run with `python -m studylake <command>` or through spark-submit."""

import argparse
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from studylake.errors import ConstraintError, SettingError, require_setting
from studylake.jobs import extract, ingest
from studylake.jobs.incremental import IncrementalLoad
from studylake.jobs.refresh import refresh
from studylake.lake import Lake
from studylake.plans import inspection, structure
from studylake.plans.diseases import disease_rollup
from studylake.plans.linkage import enrich_with_facilities
from studylake.plans.pages import explode_studies, extract_study_members
from studylake.plans.standardize import standardize_condition_names, with_disease_ids
from studylake.products import PRODUCTS, publish_product
from studylake.queries.catalog import all_queries
from studylake.schema import DISEASE_SCHEMA, FACILITY_SCHEMA, WATCH_SCHEMA
from studylake.session import create_session
from studylake.sources import landing
from studylake.sources.bronze import DEFAULT_TABLE
from studylake.sources.database import Database
from studylake.sources.published import publish
from studylake.sources.registry import RegistryConfig
from studylake.sources.tables import read_parquet
from studylake.streaming import monitoring, pages, studies, watches
from studylake.streaming.base import StreamJob

# Read database connection settings from the environment to keep the password out of the process list.
_DATABASE_URL = "STUDYLAKE_DATABASE_URL"
_DATABASE_PROPERTIES = {
    "user": "STUDYLAKE_DATABASE_USER",
    "password": "STUDYLAKE_DATABASE_PASSWORD",
}

_COMMON_ARGUMENTS = {
    "--input": {
        "required": True,
        "help": "the landing folder with the responses, or the feed folder",
    },
    "--lake": {"required": True, "help": "the folder that holds all tables written"},
    "--table": {
        "default": DEFAULT_TABLE,
        "help": "the name of the Bronze table (default: %(default)s)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time of the run, in ISO form (default: now)",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default: %(default)s)",
    },
    "--output": {"help": "publish the whole result in this folder"},
}
_STUDY_VIEWS = {
    "summary": (inspection.study_summary, inspection.SUMMARY_MEMBERS),
    "profile": (inspection.study_profile, inspection.PROFILE_MEMBERS),
    "values": (inspection.nested_values, inspection.NESTED_VALUE_MEMBERS),
    "objects": (inspection.nested_objects, inspection.NESTED_OBJECT_MEMBERS),
}
_PAGE_STREAMS = ("ingest", "fetch-health")
_FEED_STREAMS = ("studies", "countries", "alerts", "runs", "gaps", "digest")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.purpose}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("studylake").setLevel(logging.INFO)
    try:
        options.action(create_session(options.master), options)
    except (FileNotFoundError, SettingError, ConstraintError) as error:
        print(f"studylake: {error}", file=sys.stderr)
        return 1
    return 0


def _run_fetch(spark: SparkSession, options: Namespace) -> None:
    """Search the registry for conditions and add its responses to a landing folder."""
    registry_config = RegistryConfig(
        options.url, options.page_size, options.pages or None
    )
    searches_df = spark.createDataFrame(
        [(condition,) for condition in options.conditions], "query_cond STRING"
    )
    print(
        f"Responses by outcome: {extract.fetch_to_landing(searches_df, registry_config, options.landing)}"
    )


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Archive valid responses and list the rejected ones."""
    extract.archive_pages(
        landing.read_pages(spark, options.input),
        Lake(spark, options.lake).path("responses"),
    )


def _run_inspect(spark: SparkSession, options: Namespace) -> None:
    """Show the studies in saved responses, or the structure of their JSON."""
    responses_df = landing.read_pages(spark, options.input)
    if options.view == "structure" and options.study:
        _show_result(
            structure.describe_study_structure(
                explode_studies(responses_df), options.study
            ),
            options,
        )
        return
    if options.view == "structure":
        _show_result(
            structure.build_structure_report(responses_df).orderBy(
                "parent", "field", "json_type"
            ),
            options,
        )
        return
    build_view, fields = _STUDY_VIEWS[options.view]
    studies_df = extract_study_members(
        responses_df, *fields, *inspection.CONDITION_MEMBERS
    )
    if options.condition:
        studies_df = inspection.condition_search(studies_df, options.condition)
    if options.study:
        studies_df = studies_df.filter(studies_df.nct_id == options.study)
    _show_result(build_view(studies_df), options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Append saved responses to Bronze as one run."""
    bronze_path = Lake(spark, options.lake).path("bronze")
    load_kwargs = {"run_id": options.run_id, "log_outcomes": options.log_outcomes}
    print(
        ingest.load_files(
            spark,
            options.input,
            options.table,
            bronze_path,
            options.run_time,
            **load_kwargs,
        )
    )


def _run_load_database(spark: SparkSession, options: Namespace) -> None:
    """Load saved responses or a feed into the database configured by STUDYLAKE_DATABASE_URL, _USER and _PASSWORD."""
    properties = {
        name: os.environ[env_var]
        for name, env_var in _DATABASE_PROPERTIES.items()
        if env_var in os.environ
    }
    database = Database(
        require_setting(_DATABASE_URL, os.environ.get(_DATABASE_URL)),
        options.table,
        properties,
    )
    if options.feed:
        feed_df = landing.read_deliveries(spark, options.input)
    else:
        feed_df = ingest.convert_pages_to_feed(
            landing.read_pages(spark, options.input), options.run_time
        )
    print(ingest.write_bronze_jdbc(feed_df, database, options.run_time))


def _run_load_changes(spark: SparkSession, options: Namespace) -> None:
    """Append new and updated studies from a feed's pending runs to Bronze."""
    lake = Lake(spark, options.lake, options.table)
    loader = IncrementalLoad(lake.bronze, lake.path("incremental"))
    for run_id, (appended, skipped) in loader.apply(
        landing.read_deliveries(spark, options.input)
    ).items():
        print(f"{run_id}: {appended} appended, {skipped} skipped")


def _run_validate(spark: SparkSession, options: Namespace) -> None:
    """Validate a feed against the declared study schema and quarantine nonconforming records."""
    feed_df = landing.read_deliveries(spark, options.input)
    ingest.quarantine_deliveries(
        feed_df, Lake(spark, options.lake).path("deliveries")
    ).groupBy("route").count().show()


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a feed into the Silver tables without rebuilding them."""
    actions_df = Lake(spark, options.lake).silver.merge(
        landing.read_deliveries(spark, options.input)
    )
    actions_df.groupBy("action").count().show()


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Load saved responses, update Silver, run data quality checks and publish Gold."""
    responses_df = landing.read_pages(spark, options.input)
    lake = Lake(spark, options.lake, options.table)
    overview_df = refresh(
        responses_df,
        lake.bronze,
        lake.folder,
        options.run_time,
        dashboard=True,
        rebuild=options.rebuild,
    )
    overview_df.show(options.rows)


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Publish data products derived from the lake's Bronze and Silver tables."""
    lake = Lake(spark, options.lake, options.table)
    for name in options.products:
        publish_product(name, lake, options.as_of or datetime.now(UTC).date())
        print(f"Published {PRODUCTS[name].__doc__}")


def _run_link(spark: SparkSession, options: Namespace) -> None:
    """Link Silver study sites to a facility directory and publish the enriched studies."""
    lake = Lake(spark, options.lake)
    enriched_df = enrich_with_facilities(
        lake.silver.studies(), read_parquet(spark, options.directory, FACILITY_SCHEMA)
    )
    publish(enriched_df, lake.path("gold/study_facilities")).show(options.rows)


def _run_classify(spark: SparkSession, options: Namespace) -> None:
    """Match Silver study conditions to a disease vocabulary and publish per-disease metrics."""
    lake = Lake(spark, options.lake)
    silver_df = lake.silver.studies()
    vocabulary_df = read_parquet(spark, options.vocabulary, DISEASE_SCHEMA)
    mapping_df = publish(
        with_disease_ids(standardize_condition_names(silver_df), vocabulary_df),
        lake.path("silver/condition_diseases"),
    )
    publish(
        disease_rollup(silver_df, mapping_df, vocabulary_df), lake.path("gold/diseases")
    ).show(options.rows)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job until all available data is processed, or indefinitely with --every."""
    job = _build_stream_job(spark, options)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
        job.read().show(options.rows, truncate=60)


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    read_stream = (
        landing.stream_pages
        if options.job in _PAGE_STREAMS
        else landing.stream_deliveries
    )
    stream_df = read_stream(spark, options.input, options.files_per_batch)
    lake = Lake(spark, options.lake, options.table)
    job_dir = lake.path(f"streams/{options.job}")
    match options.job:
        case "ingest":
            return pages.build_page_ingest_job(stream_df, lake.bronze, job_dir)
        case "fetch-health":
            return pages.fetch_health(stream_df, job_dir)
        case "studies":
            return studies.latest_studies(stream_df, job_dir)
        case "countries":
            return studies.active_countries(stream_df, lake.silver.studies(), job_dir)
        case "alerts":
            return studies.status_alerts(stream_df, lake.silver.studies(), job_dir)
        case "runs":
            return monitoring.run_monitor(stream_df, job_dir)
        case "gaps":
            return monitoring.feed_gaps(stream_df, job_dir)
        case _:
            watches_df = read_parquet(
                spark, require_setting("--watches", options.watches), WATCH_SCHEMA
            )
            return watches.watch_digest(stream_df, watches_df, job_dir)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _show_result(all_queries()[options.name].run(spark, options.data), options)


def _show_result(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df = publish(df, options.output)
    df.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="studylake", description="Tables of clinical-study registry records."
    )
    parser.add_argument("--master", help="the Spark master, such as 'local[8]'")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None], *common_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for argument in common_args:
            subparser.add_argument(argument, **_COMMON_ARGUMENTS[argument])
        return subparser

    fetch_parser = add_command("fetch", _run_fetch)
    fetch_parser.add_argument(
        "conditions",
        nargs="+",
        metavar="condition",
        help="what to search for, such as lymphoma",
    )
    fetch_parser.add_argument(
        "--url", required=True, help="the address of the registry's study search"
    )
    fetch_parser.add_argument(
        "--landing", required=True, help="the folder to add the responses to"
    )
    fetch_parser.add_argument(
        "--page-size",
        type=int,
        default=RegistryConfig.page_size,
        help="studies per page (default: 5)",
    )
    fetch_parser.add_argument(
        "--pages",
        type=int,
        default=RegistryConfig.max_pages,
        help="pages per search, 0 for all (default: 1)",
    )

    add_command("archive", _run_archive, "--input", "--lake")

    inspect_parser = add_command(
        "inspect", _run_inspect, "--input", "--rows", "--output"
    )
    inspect_parser.add_argument("view", choices=[*_STUDY_VIEWS, "structure"])
    inspect_parser.add_argument(
        "--condition",
        help="show only the studies with this text in a condition or keyword",
    )
    inspect_parser.add_argument(
        "--study",
        help="show only the study with this id; its structure comes member by member",
    )

    load_parser = add_command(
        "load", _load, "--input", "--lake", "--table", "--run-time"
    )
    load_parser.add_argument(
        "--run-id", help="continue this run instead of beginning one"
    )
    load_parser.add_argument(
        "--log-outcomes",
        action="store_true",
        help="list every study in bronze/outcomes",
    )

    database_parser = add_command(
        "load-database", _run_load_database, "--input", "--table", "--run-time"
    )
    database_parser.add_argument(
        "--feed", action="store_true", help="the input is a feed folder"
    )

    add_command("load-changes", _run_load_changes, "--input", "--lake", "--table")
    add_command("validate", _run_validate, "--input", "--lake")
    add_command("merge", _run_merge, "--input", "--lake")

    refresh_parser = add_command(
        "refresh", _run_refresh, "--input", "--lake", "--table", "--run-time", "--rows"
    )
    refresh_parser.add_argument(
        "--rebuild", action="store_true", help="derive Silver from all of Bronze again"
    )

    publish_parser = add_command("publish", _run_publish, "--lake", "--table")
    publish_parser.add_argument(
        "products",
        nargs="+",
        choices=PRODUCTS,
        metavar="product",
        help="one of those below",
    )
    publish_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to judge ages by (default: today)",
    )
    publish_parser.epilog = "\n".join(
        f"{name:18}{builder.__doc__}" for name, builder in PRODUCTS.items()
    )

    link_parser = add_command("link", _run_link, "--lake", "--rows")
    link_parser.add_argument(
        "--directory",
        required=True,
        help=f"the Parquet table of facilities: {FACILITY_SCHEMA}",
    )

    classify_parser = add_command("classify", _run_classify, "--lake", "--rows")
    classify_parser.add_argument(
        "--vocabulary",
        required=True,
        help=f"the Parquet table of diseases: {DISEASE_SCHEMA}",
    )

    stream_parser = add_command(
        "stream", _run_stream, "--input", "--lake", "--table", "--rows"
    )
    stream_parser.add_argument("job", choices=_PAGE_STREAMS + _FEED_STREAMS)
    stream_parser.add_argument(
        "--every", help="the time between batches, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    stream_parser.add_argument(
        "--watches", help="the Parquet table of watches, for the digest"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")

    query_parser = add_command("query", _run_query, "--rows", "--output")
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="a name that the list command shows",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    return parser
