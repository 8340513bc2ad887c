"""Clean and parse scraped text."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Characters with the Unicode White_Space property. Excludes four separator controls that str.isspace also accepts.
WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)

# Maps accented lower-case Latin letters to their base letters.
UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}

# Nested calls benefit from codegen, but a very deep expression overflows the optimizer's stack.
MAX_NESTED_REPLACEMENTS = 64


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def differs_or_null(left: Column, right: Column) -> Column:
    """Return true if the values differ or either is null."""
    return coalesce(left != right, lit(True))


def first_match(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match of ``pattern``; null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def replace_ordered(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, each as one left-to-right pass over the previous result."""
    if len(replacements) > MAX_NESTED_REPLACEMENTS:
        pairs = array(*(array(lit(old), lit(new)) for old, new in replacements))
        return aggregate(pairs, text, lambda acc, pair: replace(acc, pair[0], pair[1]))
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def parse_count(text: Column) -> Column:
    """Parse a signed integer of up to 18 digits, allowing no-break spaces as separators; null for any other text."""
    without_separators = replace(text, lit(NO_BREAK_SPACE))
    return regexp_extract(
        without_separators, r"(?U)\A\s*+([+-]?[0-9]{1,18})\s*+\z", 1
    ).try_cast("bigint")


def split_tags(notes: Column) -> Column:
    """Split free-text notes into lower-case tags on ``+`` and on hyphens surrounded by spaces."""
    normalized = replace_ordered(
        notes, [(NO_BREAK_SPACE, ""), ("  ", " "), (" - ", " + ")]
    )
    return transform(split(lower(normalized), "[+]"), strip)


def normalize_alphanumeric(text: Column) -> Column:
    """Lower-case the text and keep only its letters and decimal digits."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def normalize_words(text: Column) -> Column:
    """Normalize text to lower-case words without accents or punctuation, separated by single spaces."""
    unaccented = translate(
        lower(text), "".join(UNACCENTED_LETTERS), "".join(UNACCENTED_LETTERS.values())
    )
    return trim(
        regexp_replace(
            regexp_replace(unaccented, r"\p{M}+", ""), r"[^\p{L}\p{Nd}]+", " "
        )
    )


def trigrams(text: Column) -> Column:
    """Return the distinct trigrams (three consecutive code points) of the lower-cased text."""
    return array_distinct(regexp_extract_all(lower(text), lit("(?s)(?=(...))."), 1))
