"""Normalize and split the names of organizations and people."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    upper,
)

from canvass.functions.text import normalize_words, replace_ordered
from canvass.profiles import Rulebook

# Name prefixes that appear inconsistently across ballots.
TITLES = ("dr", "prof")


def canonical_org_name(raw_name: Column, rulebook: Rulebook) -> Column:
    """Upper-case an organization's name and apply the organization rewrite rules."""
    return replace_ordered(upper(raw_name), rulebook.organization)


def members(org_name: Column) -> Column:
    """Split a coalition name on hyphens into its parties, without trimming or dropping empty or duplicate entries."""
    return split(org_name, "-")


def coalition_members(org_name: Column) -> Column:
    """Return the distinct non-empty members of a coalition, in ascending order."""
    return sort_array(array_distinct(array_remove(members(org_name), "")))


def spelling_key(name: Column) -> Column:
    """Build a match key that ignores case, accents, spacing and punctuation."""
    return replace(normalize_words(name), lit(" "))


def person_key(name: Column) -> Column:
    """Build a match key like :func:`spelling_key` that also ignores leading titles."""
    return regexp_replace(
        normalize_words(name), f"^(?:(?:{'|'.join(TITLES)}) )++| ", ""
    )
