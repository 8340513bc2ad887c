"""Allowing and blocking URLs by rules and by a list, both of any size, with built-in functions only.

Every URL is cut into the *forms* under which it could be listed: its parent domains with the starts of its path, and
its canonical whole. A blocked Bloom filter discards nearly all of these where they are, and an exact hash join removes
its false positives. URLs with the same possible hits share one decision, so that few rules mean few decisions, which
are broadcast. Where there are many, only the rows that may have one are shuffled.
"""

import re
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    explode,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
)

from canvass.functions import sql
from canvass.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from canvass.llm.frames import stage, staged
from canvass.operators import joins

# With up to so many shapes of rules, each form is probed by a join of its own, without leaving its row.
MAX_PROBES_IN_ROW = 8

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Scheme, host, port, path and query. User information, the port's leading zeros and the fragment are skipped.
_URL_PARTS_PATTERN = r"(?i)\A(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*):?0*([^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORTS = {"": "80", "http": "80", "https": "443"}
# Escapes of the characters that never need one: letters, digits, hyphen, full stop, underscore and tilde.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)\A(?:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
# Tells the form of a whole URL from that of a rule, which starts with its host.
_EXACT_URL_MARKER = "://"


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    return _lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode the needless escapes, and write the others in upper case."""

    def spelled(part: Column, place: Column) -> Column:
        code = left(part, lit(2))
        rest = substr(part, lit(3))
        return (
            when(place == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(code).cast("string"), rest),
            )
            .when(part.rlike(r"\A\p{XDigit}{2}"), concat(lit("%"), upper(code), rest))
            .otherwise(concat(lit("%"), part))
        )

    return array_join(transform(split(text, "%"), spelled), "")


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` in a path that is empty or starts with a slash. An empty path becomes the root."""

    def follow(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, greatest(size(kept) - 1, lit(0)))
        return (
            when(segment == ".", kept)
            .when(segment == "..", parent)
            .otherwise(array_append(kept, segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    return concat(
        lit("/"),
        array_join(aggregate(segments, array().cast("array<string>"), follow), "/"),
    )


def canonicalize_url(url: Column | str) -> Column:
    """One spelling for all URLs that lead to the same page, after RFC 3986; null for null.

    Scheme, user information, default port, the host's trailing dots, an empty query and the fragment go, and the
    host's A to Z are lower-cased. Escapes are made uniform, and dot segments resolved. The scheme may be missing.
    """
    scheme, host, port, path, query = (
        regexp_extract(trim(url), _URL_PARTS_PATTERN, n) for n in range(1, 6)
    )
    default_port = create_map(
        *(lit(text) for entry in _DEFAULT_PORTS.items() for text in entry)
    )[lower(scheme)]
    return concat(
        rtrim(_lower_ascii(_normalize_percent_encoding(host)), lit(".")),
        when(port.isin("", default_port), "").otherwise(concat(lit(":"), port)),
        _remove_dot_segments(_normalize_percent_encoding(path)),
        when(query == "", "").otherwise(
            concat(lit("?"), _normalize_percent_encoding(query))
        ),
    )


def _entries(rules: DataFrame, listed: DataFrame | None) -> DataFrame:
    """Each distinct ``form`` that has a verdict: whether it ``blocks``, and its ``rule`` unless it is a listed URL."""
    rule = concat(
        _lower_ascii("host"),
        regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/"),
    )
    usable = rules.filter((col("host") != "") & col("verdict").isin("allow", "block"))
    entries = usable.select(rule, rule, col("verdict") == "block").toDF(
        "form", "rule", "blocks"
    )
    if listed is not None:
        urls = listed.filter(trim("url") != "").select(
            concat(lit(_EXACT_URL_MARKER), canonicalize_url("url"))
        )
        entries = entries.union(urls.select("*", lit(None), lit(True)))
    return entries.groupBy("form", "rule").agg(bool_or("blocks").alias("blocks"))


def _collect_rule_shapes(entries: DataFrame) -> list[list[int]]:
    """The distinct numbers of host labels and of path characters in the rules. The longest rule bounds these."""
    host = substring_index("rule", "/", 1)
    shape = array(size(split(host, r"\.")), length("rule") - length(host))
    return sorted(entries.dropna(subset="rule").agg(collect_set(shape)).first()[0])


def _build_lookup_key(n_labels: Column, path_length: Column) -> Column:
    domain = call_function("substring_index", col("host"), lit("."), -n_labels)
    return concat(domain, left("path", path_length))


def _with_lookup_keys(
    urls: DataFrame,
    shapes: list,
    wholes: list[Column],
    bloom_filter: BlockedBloomFilter,
) -> DataFrame:
    """Add an array of ``forms`` that has all the listed ones of each URL, and as ``case`` a digest of that array."""
    if len(shapes) > MAX_PROBES_IN_ROW:
        forms = concat(
            transform(lit(shapes), lambda shape: _build_lookup_key(shape[0], shape[1])),
            array(*wholes),
        )
    else:
        possible = []
        for n, form in enumerate(
            [*(_build_lookup_key(*map(lit, shape)) for shape in shapes), *wholes]
        ):
            urls = bloom_filter.mark(
                urls.withColumn(f"form_{n}", form), f"form_{n}", f"is_possible_{n}"
            )
            possible.append(when(col(f"is_possible_{n}"), col(f"form_{n}")))
        forms = array(*possible).cast("array<string>")
    return urls.select("row", "host", "path", forms.alias("forms")).withColumn(
        "case", sha2(to_json("forms"), 256)
    )


def _resolve_rule_matches(
    urls: DataFrame, entries: DataFrame, bloom_filter: BlockedBloomFilter
) -> DataFrame:
    """For each ``case`` with a listed form, the ``rule`` that wins, if any, and whether the winner ``blocks``."""
    forms = urls.select("case", explode("forms").alias("form")).dropna()
    possible = stage(bloom_filter.possible_hits(forms, "form").distinct())
    confirmed = stage(
        entries.join(possible.select("form").distinct().hint("shuffle_hash"), "form")
    )
    winner = F.max(struct(length("rule"), "blocks", "rule")).alias("winner")
    hits = joins.lookup_join(possible, confirmed, "form", ["case"])
    return (
        hits.groupBy("case").agg(winner).select("case", "winner.rule", "winner.blocks")
    )


def _join_decisions(
    urls: DataFrame, decisions: DataFrame, spread_by: Sequence[str], max_blocks: int
) -> DataFrame:
    if (
        decisions.agg(joins.broadcast_bytes(decisions)).first()[0]
        <= joins.MAX_BROADCAST_BYTES
    ):
        return urls.join(broadcast(decisions), "case", "left")
    marked = BlockedBloomFilter.build(decisions, "case", max_blocks).mark(
        urls, "case", "may_be_decided"
    )
    joined = joins.salted_join(
        marked.filter("may_be_decided"), decisions, "case", spread_by, how="left"
    )
    return joined.unionByName(
        marked.filter("NOT may_be_decided"), allowMissingColumns=True
    )


def classify_urls(
    rows: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    max_blocks: int = MAX_BLOCKS,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Add, or replace, each row's ``host``, ``path``, the ``rule`` that decides on it, and its ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict``, ``allow`` or ``block``. A rule fits its host and all
    subdomains, where the path starts with its own. The longest rule that fits wins; of equally long or repeated
    ones, one that blocks. A null path fits every path. Rules without a host or a known verdict are ignored.

    A URL that no rule fits has a null ``rule``. It is blocked if its :func:`canonical_url` is that of a ``url`` in
    ``listed``, where null and blank ones are ignored, and otherwise allowed. A null URL or one without ``://`` has an
    empty host and path. All rows are kept, repeated ones too, with their other columns; an empty table stays empty.
    """
    parts = {
        "host": extract_host(url_column),
        "path": extract_path(url_column),
        "url": col(url_column),
    }
    urls = rows.select(
        struct("*").alias("row"), *(part.alias(name) for name, part in parts.items())
    )
    wholes = (
        []
        if listed is None
        else [concat(lit(_EXACT_URL_MARKER), canonicalize_url("url"))]
    )
    with staged(_entries(rules, listed)) as entries:
        bloom_filter = BlockedBloomFilter.build(entries, "form", max_blocks)
        urls = _with_lookup_keys(
            urls, _collect_rule_shapes(entries), wholes, bloom_filter
        )
        decisions = stage(_resolve_rule_matches(urls, entries, bloom_filter))
    hashable = [
        f"row.{sql.quote_identifier(name)}"
        for name, kind in rows.dtypes
        if not re.search("map<|variant", kind)
    ]
    judged = _join_decisions(urls.drop("forms"), decisions, hashable, max_blocks)
    verdict = when(col("blocks"), "block").otherwise("allow")
    row = reduce(
        lambda row, name: row.withField(name, col(name)),
        ("host", "path", "rule"),
        col("row"),
    )
    return judged.select(row.withField("verdict", verdict).alias("row")).select("row.*")
