"""Transform scraped polling-station results into a validated relational model, and report on it."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from canvass.jobs import revise
from canvass.jobs.amendments import restore_edition
from canvass.jobs.append import append_batch
from canvass.jobs.consolidate import consolidate, read_page_sources
from canvass.jobs.export import export_results
from canvass.jobs.harvest import Harvest
from canvass.jobs.load import Load, with_loaded_votes
from canvass.jobs.migrate import migrate_rules, rule_changes
from canvass.jobs.recount import recount_pages, vote_changes
from canvass.jobs.releases import Edition, IncompleteModelError, Release, read_model
from canvass.jobs.retract import retract_day
from canvass.operators.constraints import check_constraints, compare_violations
from canvass.plans.model import CONSTRAINT_REPORT_TABLE, TABLE_SPECS, VIOLATIONS_TABLE
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Measures, ProfileError, RulesChangedError
from canvass.profiles.hungarian import HUNGARIAN
from canvass.queries import get_query_catalogue
from canvass.session import build_session
from canvass.sources.inputs import SchemaError
from canvass.sources.layouts import Source
from canvass.sources.tables import materialize, row_counts
from canvass.streaming.fetches import (
    CrawlProgress,
    FetchHealth,
    LinkDiscovery,
    PageArchive,
    PageVotes,
)
from canvass.streaming.revisions import LeadChanges, LiveTally

PROFILES = {"default": DEFAULT, "hungarian": HUNGARIAN}

STREAMS = {
    "page-archive": PageArchive,
    "link-discovery": LinkDiscovery,
    "crawl-progress": CrawlProgress,
    "page-votes": PageVotes,
    "fetch-health": FetchHealth,
    "live-tally": LiveTally,
    "lead-changes": LeadChanges,
}

MAX_DISPLAY_ROWS = 50


def _create_scrape(options: argparse.Namespace) -> Scrape:
    def get_overrides(*names: str) -> dict[str, str]:
        return {name: value for name in names if (value := getattr(options, name))}

    profile = PROFILES[options.profile]
    site = replace(profile.site, **get_overrides("base_url", "listing_script"))
    profile = replace(
        profile,
        site=site,
        measures=profile.measures._replace(**get_overrides(*Measures._fields)),
    )
    return Scrape(build_session(options.master), options.input, profile)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _report_violations(report_df: DataFrame) -> int:
    _show(report_df)
    return 0 if report_df.filter("n_violations > 0").isEmpty() else 1


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_query_catalogue().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query and show the first rows, or write the full result to a new directory."""
    scrape = _create_scrape(options)
    result_df = get_query_catalogue()[options.name](
        scrape.spark, scrape.folder, scrape.profile
    )
    if options.output:
        result_df.write.format(options.format).option("header", True).save(
            options.output
        )
    else:
        _show(result_df)


def _harvest(options: argparse.Namespace) -> None:
    """Write the links, station listings, page archive and frontier of a stored crawl."""
    _show(row_counts(Harvest(_create_scrape(options), options.output).run()))


def _convert(options: argparse.Namespace) -> None:
    """Convert a stored crawl to cells and precinct metadata for the load command, overwriting existing ones."""
    _show(
        Harvest(_create_scrape(options), options.output)
        .precinct_meta()
        .groupBy("problem")
        .count()
    )


def _build(options: argparse.Namespace) -> None:
    """Convert a stored crawl and publish it as a new release of the ten model tables."""
    _show(row_counts(Harvest(_create_scrape(options), options.output).model()))


def _consolidate(options: argparse.Namespace) -> None:
    """Publish a release using each page's latest revision, falling back to the converted cells, then the crawl."""
    _show(
        read_page_sources(consolidate(_create_scrape(options), options.output))
        .groupBy("source")
        .count()
    )


def _load(options: argparse.Namespace) -> int:
    """Publish the input cells and precinct metadata as a new release of the ten model tables."""
    paths = {"result_cells": options.cells, "precinct_meta": options.metadata}
    sources = {
        name: Source(path, dict(options.column)) for name, path in paths.items() if path
    }
    scrape = _create_scrape(options).reading(**sources)
    load = Load(
        scrape,
        options.output,
        options.compat,
        options.change_log,
        partial(print, "written:", file=sys.stderr),
    )
    if options.strict:
        return _report_violations(load.run_if_guards_pass(options.resume))
    load.run(options.resume)
    _show(row_counts(read_model(load.spark, options.output)))
    return 0


def _restore(options: argparse.Namespace) -> None:
    """Roll back the model in the input directory to an earlier release or edition."""
    release = Release(build_session(options.master), options.input, options.release)
    if options.edition is not None:
        restore_edition(release, options.edition)
    release.publish()


def _history(options: argparse.Namespace) -> None:
    """List the editions of the current release in the input directory, with their violation counts."""
    release = Release.current(build_session(options.master), options.input)
    for edition in release.editions():
        (n_violations,) = (
            edition.table(CONSTRAINT_REPORT_TABLE)
            .selectExpr("sum(n_violations)")
            .first()
        )
        print(
            f"release {release.number}, edition {edition.number}: {edition.change}; {n_violations} violations"
        )


def _append(options: argparse.Namespace) -> None:
    """Append the input precincts and votes, such as a new polling day, to a loaded model."""
    _show(
        row_counts(
            append_batch(
                _create_scrape(options), options.output, f"append {options.input}"
            ).tables()
        )
    )


def _recount(options: argparse.Namespace) -> None:
    """Apply the input page revisions to a loaded model, and show the changed votes and violations."""
    scrape = _create_scrape(options)
    base = Edition.current(scrape.spark, options.output)
    if (
        edition := recount_pages(scrape, options.output, f"recount {options.input}")
    ) == base:
        print("no revision is newer than the model")
        return
    _show(vote_changes(edition))
    _show(
        compare_violations(
            base.table(VIOLATIONS_TABLE), edition.table(VIOLATIONS_TABLE)
        ).filter("rows_before != rows_after")
    )


def _retract(options: argparse.Namespace) -> None:
    """Delete a polling day from the model in the input directory, along with any rows this orphans."""
    _show(
        row_counts(
            retract_day(
                build_session(options.master), options.input, options.day
            ).tables()
        )
    )


def _migrate(options: argparse.Namespace) -> None:
    """Migrate a loaded model to the input rewrite rules, preserving its vote ids."""
    scrape = _create_scrape(options)
    _show(
        rule_changes(migrate_rules(scrape.spark, options.output, scrape.rulebook))
        .groupBy("table_name")
        .count()
    )


def _check(options: argparse.Namespace) -> int:
    """Validate the model in the input directory against its declared constraints; exit with 1 on any violation."""
    model = read_model(build_session(options.master), options.input)
    return _report_violations(materialize(check_constraints(model, TABLE_SPECS)))


def _export(options: argparse.Namespace) -> None:
    """Export the votes as one denormalized dataset partitioned by election."""
    scrape = _create_scrape(options)
    scrape = (
        with_loaded_votes(scrape, options.model) if options.model else scrape.staged()
    )
    export_results(scrape, options.output, options.election)


def _merge(options: argparse.Namespace) -> None:
    """Apply the input page revisions to the stored cell table."""
    revise.merge_cells(_create_scrape(options), options.output)


def _refresh(options: argparse.Namespace) -> None:
    """Apply the input page revisions to the stored vote table."""
    revise.refresh_votes(_create_scrape(options), options.output)


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[options.job](_create_scrape(options), options.output)
    job.start(
        options.every, options.files_per_batch, options.expected_gb * 1024**3
    ).awaitTermination()
    _show(job.read())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="canvass", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(run=_list)

    def add_command(
        name: str, handler: Callable, requires_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        if requires_output:
            subparser.add_argument(
                "--output", required=True, help="folder that receives the tables"
            )
        subparser.add_argument(
            "--profile",
            choices=PROFILES,
            default="default",
            help="wording and rules of the source",
        )
        subparser.add_argument(
            "--base-url",
            help="address under which the crawled pages lie, ending in a slash",
        )
        subparser.add_argument(
            "--listing-script", help="script that serves the station listings"
        )
        for measure in Measures._fields:
            subparser.add_argument(
                f"--{measure.replace('_', '-')}",
                metavar="HEADER",
                help="summary header of this count",
            )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
        return subparser

    add_command("harvest", _harvest)
    add_command("convert", _convert)
    add_command("build", _build)
    add_command("consolidate", _consolidate)

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that are complete for these inputs",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="write nothing and exit with 1 if a guard fails",
    )
    load_parser.add_argument(
        "--compat",
        action="store_true",
        help="reproduce the losses and zeros of earlier releases",
    )
    load_parser.add_argument(
        "--change-log",
        action="store_true",
        help="store the rows that each table gains and loses",
    )
    load_parser.add_argument(
        "--cells",
        help="path of the cells, if they are not in the input folder or have another layout",
    )
    load_parser.add_argument(
        "--metadata", help="path of the precinct metadata, likewise"
    )
    column_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("STORED", "DECLARED"),
    }
    load_parser.add_argument(
        "--column",
        help="take a column of those files for a declared one",
        **column_kwargs,
    )

    restore_parser = add_command("restore", _restore, requires_output=False)
    restore_parser.add_argument("release", type=int, help="the release's number")
    restore_parser.add_argument(
        "--edition",
        type=int,
        help="undo the amendments after this edition; 0 is the load",
    )

    add_command("history", _history, requires_output=False)
    add_command("append", _append)
    add_command("recount", _recount)
    add_command("retract", _retract, requires_output=False).add_argument(
        "day", type=datetime.fromisoformat, help="as 2007-06-03"
    )
    add_command("migrate", _migrate)
    add_command("check", _check, requires_output=False)

    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "--model",
        help="take the votes and their ids from the model loaded in this folder",
    )
    export_parser.add_argument(
        "--election",
        action="append",
        default=[],
        help="replace only this election's folder",
    )

    add_command("merge", _merge)
    add_command("refresh", _refresh)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most input files in one micro-batch"
    )
    stream_parser.add_argument(
        "--expected-gb",
        type=int,
        default=0,
        help="size the state for so much input, on a first start",
    )

    query_parser = add_command("query", _query, requires_output=False)
    query_parser.add_argument(
        "name",
        choices=get_query_catalogue(),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("--output", help="new folder for the result")
    query_parser.add_argument(
        "--format", choices=("parquet", "orc", "json", "csv"), default="parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.run(options) or 0
    except (
        SchemaError,
        ProfileError,
        RulesChangedError,
        IncompleteModelError,
    ) as error:
        print(f"canvass: {error}", file=sys.stderr)
        return 2
