"""Configuration for a result site. The defaults describe the English-language sample site."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple


class ProfileError(ValueError):
    """Raised when a job requires a setting that the profile leaves unset."""


class RulesChangedError(ValueError):
    """Raised when stored results were built with different rewrite rules and must not be mixed with new results."""


class Labels(NamedTuple):
    """Headers of the label columns, which describe a table row rather than hold counts."""

    serial: str = "Serial"
    scope: str = "index"
    candidate: str = "Candidate"
    nominated_by: str = "Nominated by"
    party_list: str = "Party list"
    list_name: str = "List name"


class Measures(NamedTuple):
    """Summary headers after normalization by the header rules. ``None`` marks a header that the user must set."""

    appeared: str = "Voters who appeared"
    in_box: str | None = "Ballots in box"
    invalid_ballots: str | None = "Invalid ballots"
    valid_ballots: str | None = "Valid ballots"


class Rule(NamedTuple):
    """A literal substring replacement."""

    rule_no: int
    rule_set: str
    old_text: str
    new_text: str


@dataclass(frozen=True)
class Rulebook:
    """The rewrite rules for summary headers and organization names."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def of_rows(cls, rows: Iterable[Sequence]) -> "Rulebook":
        """Build a rulebook from ``(rule_no, rule_set, old_text, new_text)`` rows, given in any order."""
        return cls(tuple(sorted(Rule(*row) for row in rows)))

    def works_like(self, other: "Rulebook") -> bool:
        """Return whether both rulebooks apply the same replacements in the same order, ignoring rule numbers."""
        return (self.header, self.organization) == (other.header, other.organization)

    def of(self, rule_set: str) -> list[Rule]:
        """Return the rules in ``rule_set``, in the order they are applied."""
        return sorted(rule for rule in self.rules if rule.rule_set == rule_set)

    @property
    def header(self) -> list[tuple[str, str]]:
        """The ``(old_text, new_text)`` replacements for summary headers."""
        return [(rule.old_text, rule.new_text) for rule in self.of("header")]

    @property
    def organization(self) -> list[tuple[str, str]]:
        """The ``(old_text, new_text)`` replacements for upper-cased organization names."""
        return [(rule.old_text, rule.new_text) for rule in self.of("organization")]


@dataclass(frozen=True)
class Vocabulary:
    """Header variants for the number of registered voters, and tags for precincts that count votes cast elsewhere."""

    electorate: tuple[str, ...] = ()
    external: tuple[str, ...] = ()


@dataclass(frozen=True)
class Site:
    """URL layout of a result site. Pages and scripts are relative to ``base_url``; ``None`` means unset."""

    base_url: str | None = "https://tally.example/jsp/"
    start_page: str = "polls.jsp?TIP=2"
    letter_page: str = "letter.jsp?EA={day}&TIP=0&NEXT=URL%3D2%26PAR%3D2&CH={letter}"
    listing_script: str | None = "stations.jsp"
    old_result_script: str = "minutes.jsp"
    new_result_script: str = "minutes2.jsp"
    first_new_format_day: int = 33

    @property
    def start_url(self) -> str:
        """The seed URL of the crawl."""
        return self.base_url + self.start_page

    @property
    def scripts(self) -> dict[str, tuple[str, ...]]:
        """The scripts that serve each page kind, ordered by crawl depth."""
        return {
            "start": (self.start_page.partition("?")[0],),
            "letter": (self.letter_page.partition("?")[0],),
            "listing": (self.listing_script,),
            "result": (self.old_result_script, self.new_result_script),
        }


@dataclass(frozen=True)
class Profile:
    """Source-specific configuration for the jobs.

    Attributes:
        key_prefix: prefix of every election and place key.
        hash_digits: length of the hash in a place key; increase it for more than about 100,000 places.
        capital: places whose name contains this string rank one administrative level lower.
        placeholder_length: headers up to this length are treated as column positions, not names.
        counted_scopes: summary rows with one of these scopes, or no scope, describe the whole ballot.
        indicator_tags: ``(column name, tag)`` pairs for the tag indicator report.
        rulebook, vocabulary: read from the input folder when ``None``.
    """

    site: Site = Site()
    labels: Labels = Labels()
    measures: Measures = Measures()
    key_prefix: str = "hun"
    hash_digits: int = 10
    capital: str = "VELMORA"
    placeholder_length: int = 3
    counted_scopes: tuple[str, ...] = ("info", "List")
    indicator_tags: tuple[tuple[str, str], ...] = (
        ("emigre_count", "counts émigré ballots"),
        ("embassy", "embassy"),
        ("special", "special"),
        ("transferred", "transferred"),
        ("open_to_transferred", "open to transferred voters"),
    )
    rulebook: Rulebook | None = None
    vocabulary: Vocabulary | None = None

    def require_site(self) -> None:
        """Raise ``ProfileError`` if the site's base URL or any of its scripts is unset."""
        _require_settings(asdict(self.site), "the site's")

    def require_measures(self) -> None:
        """Raise ``ProfileError`` if any ballot count header is unset."""
        _require_settings(self.measures._asdict(), "the headers of")


def _require_settings(settings: dict, description: str) -> None:
    if missing := [name for name, value in settings.items() if value is None]:
        raise ProfileError(
            f"this job needs {description} {', '.join(missing)}, which the profile doesn't set"
        )


DEFAULT = Profile()
