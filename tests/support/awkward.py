"""A small scrape that has every flaw at least once. All names and pages are made up for the tests."""

from datetime import datetime

from tests.support.tables import timestamp_at, make_precinct, make_revision, table

NBSP = "\N{NO-BREAK SPACE}"
BASE_URL = "https://tally.example/jsp/"

LIST_HEADER = ("List name", "Votes")
CANDIDATE_HEADER = ("Serial", "Candidate", "Nominated by", "Votes")
SUMMARY_HEADER = (
    "On the roll",
    "Voters who appeared",
    "Ballots in box",
    "Invalid ballots",
    "Valid ballots",
)

RESULT_CELLS = [
    # Headers parsed as data and repeated mid-table; a vote count equal to its serial number; a null label.
    *table(
        "c1",
        1,
        "0123",
        CANDIDATE_HEADER,
        ("1", "Anna Bergström", "Red Party", "410"),
        ("2", "Béla Nagy", "Blue-Red Party", f"1{NBSP}204"),
        CANDIDATE_HEADER,
        ("3", "Csaba Tóth", None, "3"),
        ("4", "Same", "Same", "7"),
    ),
    *table("c1", 0, SUMMARY_HEADER, ("2000", "1630", "1630", "6", "1624")),
    # Unparseable counts, two counts in one row, empty names, and spelling variants of one name.
    *table(
        "c2",
        1,
        (*CANDIDATE_HEADER, "Postal votes"),
        ("1", "ANNA BERGSTRÖM", "red party", " 12\t", "+5"),
        ("2", "Dr. Anna Bergström", "Green", "-2", "5.0"),
        ("3", "", "", "0", None),
        ("4", "Al", "Green", "1 204", "9" * 19),
        ("5", "Bo 😀😀😀😀x", "Amber-Green", "17", ""),
        ("6", "Bo 😀😀😀x", "Green", "17", "١٢"),
    ),
    *table(
        "c3",
        1,
        CANDIDATE_HEADER,
        ("1", "Anna Bergström", "Red Party", "500"),
        ("2", "Béla Nagy", "Blue", "500"),
    ),
    *table(
        "c4",
        1,
        CANDIDATE_HEADER,
        ("1", "Anna Bergström", "Green", "90"),
        ("2", "Béla Nagy", "Blue", "-90"),
    ),
    # Multiple scopes, a non-integer mean, tied header variants, and a header with three consecutive spaces.
    *table(
        "l1",
        0,
        ("Serial", "On  the roll", "Entitled", "Voters who appeared"),
        ("List", "900", "901", "300"),
        ("Minority", "5000", "5000", "1"),
        ("info", "901", "900", "301"),
        (None, "901", "901", "300"),
    ),
    *table("l1", 3, ("On   the roll", "Remarks"), ("99999", "x" * 20_000)),
    # Coalitions with duplicate, whitespace-padded and empty members, and party names that differ by typos.
    *table(
        "l1",
        2,
        LIST_HEADER,
        ("Red Party", "120"),
        ("Blue-Blue", "60"),
        ("Blue - Green", "30"),
        ("Green-", "30"),
        ("Öreg Fellowship", "20"),
        ("Oreg Felowship", "1"),
        ("Oreg Felowsh", "1"),
        ("Ping", "0"),
        ("Grow", "2"),
    ),
    # A null header, a valid three-character header, and two columns with the same header.
    *table(
        "l2",
        1,
        ("0", "1", "2", "3", "Sum"),
        (*LIST_HEADER, "Votes", None, "9"),
        ("Blue", "40", "40", "1", "81"),
    ),
    *table("l2", 0, SUMMARY_HEADER, ("100", "115", "81", "1", "81")),
    # Rows with two and three organization labels.
    *table(
        "l3",
        1,
        ("Nominated by", "Party list", *LIST_HEADER),
        ("a", "b", None, "5"),
        ("a", "b", "c", "6"),
    ),
    *table(
        "l3",
        2,
        LIST_HEADER,
        ("Red Party", "15"),
        ("Blue", "80"),
        ("\U0001f600", "0"),
        ("～", "0"),
    ),
    *table("l3", 0, SUMMARY_HEADER, ("2000", "100", "100", "0", "100")),
    *table("l4", 0, SUMMARY_HEADER, ("0", "10", None, "n/a", "10")),
    *table("l4", 1, LIST_HEADER, ("Blue", "-4")),
    # A table that spans several blocks, on a page without metadata.
    *table(
        "long",
        5,
        "01",
        LIST_HEADER,
        *((("Red Party", "Blue", "List name")[n % 3], str(n)) for n in range(1100)),
    ),
    *[("long", 5, -700, header, value) for header, value in zip("01", ("Green", "8"))],
    # Duplicate page content under different URLs, plus a near duplicate and a partial copy.
    *[
        cell
        for page in ("copy1", "copy2", "l5")
        for cell in table(page, 0, LIST_HEADER, ("Blue", "250"), ("Green", None))
    ],
    *table("near copy", 0, LIST_HEADER, ("Blue", "250"), ("Green", "")),
    *table("part", 0, LIST_HEADER, ("Blue", "250")),
    # Turnout values with one outlier.
    *[
        cell
        for n, voters in enumerate((50, 52, 55, 57, 60, 100))
        for cell in table(f"t{n}", 0, SUMMARY_HEADER, ("100", str(voters)))
        + table(f"t{n}", 1, LIST_HEADER, ("Blue", "10"))
    ],
]
RESULT_CELLS += RESULT_CELLS[:40]

PRECINCT_META = [
    make_precinct(
        "c1",
        "1999-06-06",
        "candidate",
        loc="Elm St. 1",
        info=f"Mobile  box - EMBASSY{NBSP}",
    ),
    make_precinct(
        "c2",
        "1999-12-31T23:30",
        "candidate",
        number="002",
        loc=None,
        info="near embassy +",
    ),
    make_precinct("c3", "1999-06-20", "runoff", info=""),
    make_precinct(
        "c4",
        ballot="candidate",
        number="002",
        loc="ELM  st, 1",
        info=f"x{NBSP}-{NBSP}special",
    ),
    make_precinct("l1", "1999-06-06", loc="Elm St. 1", info="special\t+ Special"),
    make_precinct("l2", loc="Moved"),
    make_precinct("l3", number=None, loc="elm st 1"),
    make_precinct("l4", region="SOUTH", loc=""),
    make_precinct(
        "l5",
        "2011-06-05",
        region="VELMORA",
        main="VELMORA",
        info="Counts Émigré Ballots",
    ),
    make_precinct("no cells", "2007-06-17", "runoff", main="VELMORA I. WARD"),
    make_precinct("new", "2011-06-05", main=""),
    make_precinct(f"{BASE_URL}minutes.jsp?EA=9&MAZ=1&TAZ=2&SORSZ=1&W=2"),
    make_precinct(f"{BASE_URL}minutes.jsp?EA=9&MAZ=1&TAZ=2&SORSZ=2&W=1"),
    *[
        make_precinct(f"t{n}", region="EAST", main="COLBY", number=f"00{n}")
        for n in range(6)
    ],
]

_START_HTML = """<A HREF='overview.jsp?EA=09'>2003. 06. 01.</A> <a title=">" href=x?EA=33&amp;EA=34>b</a>
<a href="?ea=5"></a><a href="?EA=">c</a><a name=top></a><a href="?EA=1234567890123456789">d</a>
<!-- <a href="?EA=98"> --><script>w("<a href='?EA=99'>")</script>
<a href="./letter.jsp?EA=9&TIP=0&NEXT=URL%3D2%26PAR%3D2&CH=a#top">a</a>"""
_LETTER_HTML = """<a href="stations.jsp?EA=9&amp;MAZ=1&amp;TAZ=2"><b>ASHBY</b></a>
<a href="stations.jsp?EA=9&MAZ=1&TAZ=2">ASHBY</a><a href="./stations.jsp?EA=33&MAZ=1&TAZ=3">x</a><a href="?taz=1">"""
_LISTING_HTML = """<table><tr><td><table></table></td></tr></table><TABLE><tr><th>Station<th>Address<th>Notes
<tr><td><a href="m?EA=9&amp;MAZ=1&TAZ=2&SORSZ=1">001</a> <a href="map">map</a><td>&nbsp;Elm &amp; Oak <td>
<tr><td><a href="m?EA=9&MAZ=1&TAZ=2&SORSZ=1">001</a></td><td>Again</td><td><i>embassy</i></td></tr>
<tr><td><a href="m?EA=9&MAZ=1&TAZ=2&NO=3">003</a><td>Bad link<td>
<tr><td>004<td>No link<td>
<tr><td><a name=x></a><a href="m">005</a><td>First anchor has no link<td>
<tr><td>006<td>Two cells
<tr><td>007<td><table><tr><td><a href="in">a</a><td>b<td>c</table><td>
<tr></table>"""
_LONGER_LISTING_HTML = _LISTING_HTML.replace(
    "<tr></table>", '<tr><td><a href="m?EA=9&MAZ=1&TAZ=2&SORSZ=2">2</a><td>New<td>'
)
_RESULT_HTML = """<table class=frame><tr><td><table><thead><tr><th>On the roll<th></thead><tr><td>
 90&nbsp;<td>7<td></table>
<TABLE><TR><TD>List name<TD>Votes<TR><TD>Red <b>Party</b><TD>{}<tr><tr><td>Gr&eacute;en<td>n/a<tr><td>{}<td>4"""
_RESULT_URL_PREFIX = f"{BASE_URL}minutes.jsp?EA=9&MAZ=1&TAZ=2&SORSZ="

FETCHED_PAGES = [
    (1, f"{BASE_URL}polls.jsp?TIP=2", timestamp_at(0.1), 200, _START_HTML),
    (
        2,
        f"{BASE_URL}letter.jsp?EA=9&TIP=0&NEXT=URL%3D2%26PAR%3D2&CH=a",
        timestamp_at(0.5),
        200,
        _LETTER_HTML,
    ),
    (
        3,
        f"{BASE_URL}letter.jsp?EA=9&TIP=0&NEXT=URL%3D2%26PAR%3D2&CH=a",
        timestamp_at(1),
        200,
        _LETTER_HTML[:70],
    ),
    (
        4,
        f"{BASE_URL}letter.jsp?EA=9&TIP=0&NEXT=URL%3D2%26PAR%3D2&CH=b",
        timestamp_at(1),
        503,
        _LETTER_HTML,
    ),
    (
        5,
        f"{BASE_URL}stations.jsp?EA=9&MAZ=1&TAZ=2",
        timestamp_at(3),
        200,
        _LISTING_HTML,
    ),
    (
        6,
        f"{BASE_URL}stations.jsp?EA=9&MAZ=1&TAZ=2",
        timestamp_at(2),
        200,
        _LONGER_LISTING_HTML,
    ),
    (
        7,
        f"{BASE_URL}stations.jsp?EA=33&MAZ=1&TAZ=3",
        timestamp_at(2),
        200,
        _LISTING_HTML,
    ),
    (
        8,
        f"{BASE_URL}stations.jsp?MAZ=1&TAZ=4&EA=9",
        timestamp_at(2),
        200,
        _LISTING_HTML,
    ),
    (
        9,
        f"{BASE_URL}stations.jsp?EA=9&MAZ=1&TAZ=5",
        timestamp_at(2),
        200,
        "<table></table>",
    ),
    (
        10,
        f"{BASE_URL}stations.jsp?EA=9&MAZ=1&TAZ=6",
        timestamp_at(2),
        200,
        "<table></table>" * 3,
    ),
    (
        11,
        f"{BASE_URL}stations.jsp?EA=12&MAZ=1&TAZ=7",
        timestamp_at(9),
        200,
        _LISTING_HTML,
    ),
    # A page that changes, reverts at the same timestamp, and then fails to fetch.
    (
        12,
        f"{_RESULT_URL_PREFIX}1&W=2",
        timestamp_at(5),
        200,
        _RESULT_HTML.format(1, "Blue"),
    ),
    (
        13,
        f"{_RESULT_URL_PREFIX}1&W=2",
        timestamp_at(4),
        200,
        _RESULT_HTML.format(1, "Blue"),
    ),
    (
        15,
        f"{_RESULT_URL_PREFIX}1&W=2",
        timestamp_at(6),
        200,
        _RESULT_HTML.format(1, "Blue"),
    ),
    (
        14,
        f"{_RESULT_URL_PREFIX}1&W=2",
        timestamp_at(6),
        200,
        _RESULT_HTML.format(2, "Gone"),
    ),
    (
        16,
        f"{_RESULT_URL_PREFIX}1&W=2",
        timestamp_at(7),
        None,
        _RESULT_HTML.format(3, "Never"),
    ),
    # A page that is empty on refetch, one with a null body, one with no inbound links, and an off-site page.
    (
        17,
        f"{_RESULT_URL_PREFIX}1&W=1",
        timestamp_at(5),
        200,
        _RESULT_HTML.format(8, "Blue"),
    ),
    (18, f"{_RESULT_URL_PREFIX}1&W=1", timestamp_at(8), 200, ""),
    (19, f"{_RESULT_URL_PREFIX}2&W=1", timestamp_at(5), 200, None),
    (
        20,
        f"{BASE_URL}minutes2.jsp?EA=41&MAZ=1&TAZ=2&SORSZ=1&W=2",
        timestamp_at(30),
        200,
        _RESULT_HTML.format(5, "Red Party"),
    ),
    (21, "https://elsewhere.example/", timestamp_at(30), 200, "é"),
]
FETCHED_PAGES += FETCHED_PAGES[1:14:2]

PAGE_REVISIONS = [
    # A revision that changes the leading party, followed by a late-arriving older revision.
    make_revision(
        1,
        "l1",
        10,
        23.9,
        table("l1", 2, LIST_HEADER, ("Red Party", "120"), ("Blue", "121")),
    ),
    make_revision(2, "l1", 5, 60, table("l1", 2, LIST_HEADER, ("Green", "999"))),
    # A tombstone that a late-arriving older revision must not override.
    make_revision(3, "l2", 20, 24, None),
    make_revision(4, "l2", 10, 50, table("l2", 1, LIST_HEADER, ("Green", "1"))),
    make_revision(5, "l4", 20, 21, []),
    # Two revisions with the same scrape timestamp; the second restores the original leading party.
    make_revision(6, "l3", 8, 9, table("l3", 2, LIST_HEADER, ("Green", "70"))),
    make_revision(
        7, "l3", 8, 30, table("l3", 2, LIST_HEADER, ("Blue", "80"), ("Red Party", "0"))
    ),
    # A new page with null, duplicate and conflicting entries.
    make_revision(
        8,
        "new",
        1,
        2,
        [
            *table("new", 1, "01", LIST_HEADER, ("Blue", "5")) * 2,
            *table("new", 1, "01", ("Candidate", "Votes"), ("Amber", "6")),
            None,
            ("new", None, 1, "0", "x"),
            ("new", 1, 1, None, "x"),
            ("new", 1, 2, "1", None),
        ],
    ),
    make_revision(
        9, "stranger", 1, 100, table("stranger", 1, LIST_HEADER, ("Blue", "2"))
    ),
    make_revision(10, "part", 1, 100, [None]),
]
PAGE_REVISIONS += PAGE_REVISIONS[:3]

REWRITE_RULES = [
    (50, "organization", "BLUE-RP", "RP-BLUE"),
    (10, "header", "  ", " "),
    (20, "header", "", "nothing"),
    (30, "organization", "RED PARTY", "RP"),
    (40, "organization", "NEVER SEEN", "X"),
    # These rules never converge: one name grows without bound and another cycles.
    (60, "organization", "GROW", "GROWW"),
    (70, "organization", "PING", "$1\\"),
    (80, "organization", "PONG", "PING"),
    (90, "organization", "$1\\", "PONG"),
    (95, "retired", "BLUE", "X"),
]

VOCABULARY = [
    ("On the roll", "electorate"),
    ("Entitled", "electorate"),
    ("Never. `printed`", "electorate"),
    ("embassy", "external"),
    ("special", "external"),
    ("transferred", "external"),
]

NAME_PAIRS = [
    (1, "Öreg Fellowship", "Oreg Felowship", True),
    (2, "Oreg Felowship", "Öreg Fellowship", True),
    (3, "Red Party", "RP", True),
    (4, "Red Party", "Green", False),
    (5, None, "Green", False),
    (6, None, None, None),
    (7, "Blue", "x" * 20_000, None),
]

TABLES = {
    "result_cells": RESULT_CELLS,
    "precinct_meta": PRECINCT_META,
    "fetched_pages": FETCHED_PAGES,
    "page_revisions": PAGE_REVISIONS,
    "rewrite_rules": REWRITE_RULES,
    "vocabulary": VOCABULARY,
    "name_pairs": NAME_PAIRS,
    "polling_days": [
        (9, datetime(2003, 6, 1), False),
        (10, datetime(2003, 6, 15), True),
    ],
    "region_codes": [(1, "NORTH"), (2, "UNUSED")],
}
