"""Queries for maintaining the rewrite rules."""

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import matching, rules
from canvass.plans.scrape import Scrape
from canvass.profiles import DEFAULT, Profile


def org_name_mapping(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Map each raw organization spelling to its canonical name and weight."""
    return rules.build_org_name_mapping(Scrape(spark, folder, profile).org_spellings)


def header_catalogue(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """List each summary header variant with the measure that the rules map it to."""
    scrape = Scrape(spark, folder, profile)
    return rules.build_header_catalogue(
        scrape.labelled, scrape.rulebook, scrape.vocabulary
    )


def rewrite_rule_usage(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Count how often each rule matches, to identify unused and overly broad rules."""
    scrape = Scrape(spark, folder, profile)
    return rules.compute_rule_usage(scrape.labelled, scrape.rulebook)


def rewrite_to_fixpoint(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the result of repeatedly applying the rules to each canonical name."""
    scrape = Scrape(spark, folder, profile)
    return rules.rewrite_to_fixpoint(scrape.org_spellings, scrape.rulebook)


def approx_frequent_spellings(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Return the most frequent raw organization spellings, to help prioritize new rules."""
    return rules.find_frequent_spellings(
        Scrape(spark, folder, profile).repaired, profile
    )


def org_name_matcher(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Score each pair of spellings with a model's confidence that both refer to the same organization."""
    return matching.score_pairs(Scrape(spark, folder, profile).name_pairs)


def suggest_rewrite_rules(
    spark: SparkSession, folder: str, profile: Profile = DEFAULT
) -> DataFrame:
    """Suggest rules that are safe to append, for party names and headers that the existing rules miss."""
    scrape = Scrape(spark, folder, profile).staged()
    headers = rules.build_header_catalogue(
        scrape.labelled, scrape.rulebook, scrape.vocabulary
    )
    return matching.suggest_rules(
        scrape.org_spellings, headers, scrape.name_pairs, scrape.rulebook
    )
