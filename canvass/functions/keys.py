"""Column expressions for the keys and derived names of the relational model."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    greatest,
    length,
    lit,
    lpad,
    md5,
    substr,
    substring,
    when,
    year,
)

from canvass.profiles import Profile

# Placeholder election key for pages without metadata.
UNKNOWN_ELECTION = "unknown"

# Maps each place tier to its administrative level: (outside the capital, in the capital).
LEVELS = {"region": ("county", "settlement"), "main": ("settlement", "district")}

VOTE_ID_PREFIX = "vi-"
VOTE_ID_DIGITS = 10
VOTES_PER_ID_BUCKET = 64


def election_key(
    held_date: Column, is_individual: Column, is_second_round: Column, profile: Profile
) -> Column:
    """Build a key from year, ballot type and round, e.g. ``hun-2007-indiv-1``. This allows four elections per year."""
    return concat(
        lit(f"{profile.key_prefix}-"),
        year(held_date).cast("string"),
        when(is_individual, "-indiv-").otherwise("-party-"),
        when(is_second_round, "2").otherwise("1"),
    )


def election_key_or_unknown(eid: Column) -> Column:
    """Return the election key, or ``UNKNOWN_ELECTION`` if it is null."""
    return coalesce(eid, lit(UNKNOWN_ELECTION))


def place_key(name: Column, tier: str, profile: Profile) -> Column:
    """Build a deterministic hash key from the place's tier (``region`` or ``main``) and exact name."""
    return concat(
        lit(f"{profile.key_prefix}-{tier}"),
        substring(md5(name), 1, profile.hash_digits),
    )


def place_level(name: Column, tier: str, profile: Profile) -> Column:
    """Return the administrative level of a place. The capital is a settlement divided into districts."""
    default_level, capital_level = LEVELS[tier]
    return when(name.contains(profile.capital), capital_level).otherwise(default_level)


def precinct_name(main_name: Column, loc_id: Column) -> Column:
    """Concatenate the settlement name and station number; null if either is null."""
    return concat(main_name, lit("-"), loc_id)


def vote_id(number: Column) -> Column:
    """Format a sequence number as a vote id, zero-padded to ten digits. Longer numbers are not truncated."""
    digits = number.cast("string")
    width = greatest(length(digits), lit(VOTE_ID_DIGITS))
    return concat(lit(VOTE_ID_PREFIX), lpad(digits, width, lit("0")))


def vote_id_bucket(vid: Column) -> Column:
    """Return the bucket number of a vote id. Each bucket holds ``VOTES_PER_ID_BUCKET`` consecutive ids."""
    return floor(
        substr(vid, lit(len(VOTE_ID_PREFIX) + 1)).cast("bigint") / VOTES_PER_ID_BUCKET
    )
