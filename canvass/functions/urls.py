"""Parse and build URLs of the results site.

The query parameters are ``EA`` (polling day), ``MAZ`` (region), ``TAZ`` (settlement), ``SORSZ`` (station)
and ``W`` (ballot).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_string, length, lit, when

from canvass.functions.text import first_match
from canvass.profiles import Site

# Patterns for polling-day links, settlement links, the day in a listing URL, and a station's query parameters.
POLLING_DAY_PATTERN = "EA=([0-9]+)"
SETTLEMENT_MARKER = "TAZ="
LISTING_DAY_PATTERN = "EA=([0-9]+)&"
STATION_PATTERN = "(EA=[0-9]+&MAZ=[0-9]+&TAZ=[0-9]+&SORSZ=[0-9]+)"

CANDIDATE_BALLOT = 1
LIST_BALLOT = 2

MAX_DAY_DIGITS = 18


def is_page_kind(url: Column, kind: str, site: Site) -> Column:
    """Check whether the URL points to a script that serves pages of this kind."""
    return reduce(or_, (url.contains(f"/{script}?") for script in site.scripts[kind]))


def page_kind(url: Column, site: Site) -> Column:
    """Classify a URL as the first match among ``start``, ``letter``, ``listing`` and ``result``, else ``other``."""
    return coalesce(
        *(when(is_page_kind(url, kind, site), kind) for kind in site.scripts),
        lit("other"),
    )


def polling_day(link: Column) -> Column:
    """Extract the first polling-day number from a link; null if it is missing or exceeds ``MAX_DAY_DIGITS`` digits."""
    digits = first_match(link, POLLING_DAY_PATTERN)
    return when(length(digits) <= MAX_DAY_DIGITS, digits).cast("bigint")


def numeric_query_param(url: Column, name: str) -> Column:
    """Extract a numeric parameter from any position in the query string; null if it is absent."""
    return first_match(url, f"[?&]{name}=([0-9]+)").try_cast("bigint")


def letter_url(day: Column, letter: Column, site: Site) -> Column:
    """Build the URL of the page that lists a polling day's settlements starting with ``letter``."""
    template = (site.base_url + site.letter_page).replace("%", "%%")
    return format_string(template.format(day="%1$s", letter="%2$s"), day, letter)


def result_url(listing_url: Column, link: Column, ballot: Column, site: Site) -> Column:
    """Build a listed station's result page URL; null if the listing's day or the station can't be parsed.

    The page format is determined by the day in ``listing_url``, not the day in ``link``.
    """
    day = first_match(listing_url, LISTING_DAY_PATTERN).cast("double")
    is_old_format = day < site.first_new_format_day
    script = when(is_old_format, site.old_result_script).when(
        ~is_old_format, site.new_result_script
    )
    station_params = first_match(link, STATION_PATTERN)
    return concat(
        lit(site.base_url),
        script,
        lit("?"),
        station_params,
        lit("&W="),
        ballot.cast("string"),
    )
