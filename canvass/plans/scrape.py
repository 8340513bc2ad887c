"""Lazy access to a folder of input tables and the intermediate stages shared by most jobs."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import cells, precincts, rules, summaries, turnout
from canvass.profiles import DEFAULT, Profile, Rulebook, Site, Vocabulary
from canvass.sources.inputs import (
    input_path,
    read_input,
    read_rulebook,
    read_vocabulary,
)
from canvass.sources.layouts import Source
from canvass.sources.tables import materialize

_INPUT_NAMES = (
    "cells",
    "precincts",
    "fetches",
    "revisions",
    "name_pairs",
    "rulebook",
    "vocabulary",
)


class Scrape:
    """Input tables read from ``folder``, or from per-table ``sources`` overrides, as configured by ``profile``.

    Attributes are built lazily, so a job requires only the tables it uses.
    ``is_as_stored`` is false once any input has been overridden with another DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile = DEFAULT,
        sources: Mapping[str, Source] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.profile = profile
        self.sources = dict(sources or {})
        self.is_as_stored = True

    def reading(self, **sources: Source) -> "Scrape":
        """Return a new scrape that reads the named inputs from the given sources."""
        return Scrape(self.spark, self.folder, self.profile, self.sources | sources)

    def using(self, **overrides: DataFrame) -> "Scrape":
        """Return a copy with the named attributes overridden. Other derived stages are rebuilt."""
        copy = self.reading()
        vars(copy).update(
            {name: vars(self)[name] for name in _INPUT_NAMES if name in vars(self)},
            **overrides
        )
        copy.is_as_stored = self.is_as_stored and not overrides.keys() & _INPUT_NAMES
        return copy

    def staged(self) -> "Scrape":
        """Return a copy with the labelled cells materialized, for reuse by jobs with multiple outputs."""
        return self.using(labelled=cells.materialize_by_cell_type(self.labelled))

    def with_stored_spellings(self) -> "Scrape":
        """Return a copy with the aggregated organization spellings materialized."""
        return self.using(
            labelled=self.labelled, org_spellings=materialize(self.org_spellings)
        )

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return (
            self.sources[name].path
            if name in self.sources
            else input_path(self.folder, name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the declared columns of an input table."""
        source = self.sources.get(name)
        return (
            source.read(self.spark, name)
            if source
            else read_input(self.spark, self.folder, name)
        )

    @property
    def site(self) -> Site:
        """The site layout, which must be fully configured to process the site's pages."""
        self.profile.require_site()
        return self.profile.site

    @cached_property
    def cells(self) -> DataFrame:
        """The scraped cells, with the page URL renamed to the precinct key ``meta_id``."""
        return self.read("result_cells").withColumnRenamed("inst_url", "meta_id")

    @cached_property
    def precincts(self) -> DataFrame:
        """The precinct metadata, with ``eid`` and ``election_year``."""
        return precincts.with_election(self.read("precinct_meta"), self.profile)

    @cached_property
    def fetches(self) -> DataFrame:
        """The crawler's fetch log."""
        return self.read("fetched_pages")

    @cached_property
    def revisions(self) -> DataFrame:
        """The feed of re-scraped pages."""
        return self.read("page_revisions")

    @cached_property
    def name_pairs(self) -> DataFrame:
        """Pairs of organization spellings, most of them labelled by hand."""
        return self.read("name_pairs")

    @cached_property
    def rulebook(self) -> Rulebook:
        """The profile's rewrite rules, falling back to those in the input folder."""
        return self.profile.rulebook or read_rulebook(self.spark, self.folder)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The profile's vocabulary, falling back to the one in the input folder."""
        return self.profile.vocabulary or read_vocabulary(self.spark, self.folder)

    @cached_property
    def repaired(self) -> DataFrame:
        """Blocks of deduplicated cells with repaired headers."""
        return cells.repair_headers(self.cells, self.profile)

    @cached_property
    def labelled(self) -> DataFrame:
        """The cells with their row labels, parsed count and kind."""
        return cells.label_cells(self.repaired, self.profile)

    @cached_property
    def votes(self) -> DataFrame:
        """One row per vote record, without IDs."""
        return cells.votes(self.labelled, self.rulebook)

    @cached_property
    def numbered_votes(self) -> DataFrame:
        """The vote records with IDs. First access sorts and materializes them with raw names only."""
        return cells.with_org_nid(
            cells.number_votes(self.votes.drop("org_nid")), self.rulebook
        )

    @cached_property
    def org_spellings(self) -> DataFrame:
        """One row per raw organization spelling, with its canonical name, record count and total votes."""
        return rules.org_spellings(self.labelled, self.rulebook)

    @cached_property
    def summary_cells(self) -> DataFrame:
        """The valid ballot-level summary cells, with normalized headers."""
        return summaries.extract_measures(self.labelled, self.rulebook, self.profile)

    @cached_property
    def summaries(self) -> DataFrame:
        """One row per page with its electorate, turnout and ballot counts."""
        return summaries.build_page_summaries(
            self.summary_cells, self.vocabulary, self.profile
        )

    @property
    def ballot_summaries(self) -> DataFrame:
        """The page summaries, after validating that the profile defines the ballot count headers."""
        self.profile.require_measures()
        return self.summaries

    @cached_property
    def turnouts(self) -> DataFrame:
        """The precincts that report a turnout, with their metadata."""
        return turnout.compute_precinct_turnouts(self.summaries, self.precincts)

    @cached_property
    def org_votes(self) -> DataFrame:
        """Votes per precinct and organization, joined with precinct metadata."""
        return self.located_sums("org_nid")

    @cached_property
    def candidate_votes(self) -> DataFrame:
        """Votes per precinct, candidate and organization, joined with precinct metadata."""
        return self.located_sums("candidate_cid", "org_nid").filter(
            "candidate_cid IS NOT NULL"
        )

    def located_sums(self, *group_cols: str, how: str = "inner") -> DataFrame:
        """Sum ``votes`` by precinct and ``group_cols``, then join the precinct metadata."""
        return precincts.join_precinct_metadata(
            cells.sum_votes_by_precinct(self.votes, *group_cols), self.precincts, how
        )
