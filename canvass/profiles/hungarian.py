"""Labels, URL layout and rewrite rules for Hungarian parliamentary election results."""

from canvass.profiles.profile import (
    Labels,
    Measures,
    Profile,
    Rule,
    Rulebook,
    Site,
    Vocabulary,
)

# Headers of the label columns.
LABELS = Labels(
    serial="Sorszám",
    scope="index",
    candidate="Jelölt neve",
    nominated_by="Jelölő szervezet(ek)",
    party_list="A pártlista neve, azonosítója",
    list_name="Lista neve",
)

# Only the turnout header is preset. Users must set the ballot count headers; the ``header_catalogue`` query lists them.
MEASURES = Measures(
    appeared="Szavazóként megjelentek száma összesen",
    in_box=None,
    invalid_ballots=None,
    valid_ballots=None,
)

# Header variants for the number of registered voters.
ELECTORATE_MEASURES = (
    "A választópolgárok száma a névjegyzékben a választás befejezésekor",
    "A névjegyzékben és a mozgóurnát igénylő választópolgárok jegyzékében lévő választópolgárok száma",
    "A névjegyzékben és a mozgóurnát igénylő választópolgárok jegyzékében szereplő, a szavazókörben lakcímmel rendelkező választópolgárok száma",
    "A névjegyzékben szereplők száma összesen",
    "A választópolgárok száma összesen",
    "A névjegyzékben lévő, a szavazókörben lakcímmel rendelkező választópolgárok száma",
)

# Tags for precincts that count votes cast elsewhere, keyed by indicator column name.
EXTERNAL_TAGS = {
    "emigre_count": "külképviseleten szavazók szavazat számlálásra kijelölt",
    "embassy": "küvi",
    "special": "speciális",
    "transferred": "átjelentkezettek",
    "open_to_transferred": "átjelentkezettek szavazására kijelölt",
}

# Replacements that normalize summary headers, applied in order.
HEADER_RULES = (
    ("  ", " "),
    ("Sorszám", "index"),
    ("szavazó lapok", "szavazólapok"),
    ("szavazatok", "szavazólapok"),
    ("választó polgár", "választópolgár"),
    ("szavazó választópolgárok", "szavazók"),
    ("/hiány:", "/ hiányzó:"),
    (
        "Eltérés a megjelentek számától (többlet:+ / hiányzó:-)",
        "Eltérés a szavazóként megjelentek számától (többlet: + / hiányzó: -)",
    ),
    ("szavazó-helyiségben", "szavazóhelyiségben"),
    ("Kapott érvényes szavazat", "Kapottérvényesszavazat"),
    ("névjegyzékben szereplő választópolgárok száma", "névjegyzékben szereplők száma"),
    (
        "A névjegyzékben lévő választópolgárok száma",
        "A névjegyzékben szereplők száma összesen",
    ),
)

# Replacements that normalize upper-cased organization names, applied in order.
ORGANIZATION_RULES = (
    ("  ", " "),
    ("MAGYAR DEMOKRATA FÓRUM", "MDF"),
    ("KERESZTÉNYDEMOKRATA NÉPPÁRT", "KDNP"),
    ("MAGYAR IGAZSÁG ÉS ÉLET PÁRTJA", "MIÉP"),
    ("MAGYAR IGAZSÁG ÉS ÉLET PÁRJA", "MIÉP"),
    ("FÜGGETLEN KISGAZDAPÁRT", "FKGP"),
    ("FÜGG. KISGAZDA FÖLDM. POLG. P.", "FKGP"),
    ("FÜGG.KISGAZDA FÖLDM. POLG. P.", "FKGP"),
    ("FIATAL DEMOKRATÁK SZÖVETSÉGE", "FIDESZ"),
    ("MO.-I SZOCIÁLDEMOKRATA PÁRT", "MSZDP"),
    ("SZABAD DEMOKRATÁK SZÖVETSÉGE", "SZDSZ"),
    ("FIDESZ MDF", "FIDESZ-MDF"),
    ("MDF-FIDESZ", "FIDESZ-MDF"),
    ("MAGYAR SZOCIALISTA PÁRT", "MSZP"),
    ("MAGYAR SZOCIALISTA MUNKÁSPÁRT", "MSZMP"),
    ("FÜGGETLEN JELÖLT", "FÜGGETLEN"),
    ("HAZAFIAS VÁL.KOAL.", "HAZAFIAS VÁLASZTÁSI KOALÍCIÓ"),
    ("AGRÁRSZÖV.", "AGRÁRSZÖVETSÉG"),
    ("MO.-I SZÖVETKEZETI AGRÁRPÁRT", "MO. SZÖVETKEZETI AGRÁRPÁRT "),
    ("SZ-SZ-B MEGYÉÉRT", "SZSZB MEGYÉÉRT"),
    ("ÚJ-BAL", "ÚJ BAL"),
    ("TORGYÁN-KISGAZDA", "TORGYÁN KISGAZDA"),
    ("FÖLDI-ÉLET-PÁRTJA", "FÖLDI ÉLET PÁRTJA"),
    ("KISGAZDAPÁRT-MIÉP", "FKGP-MIÉP"),
    ("PÁRBESZÉD", "PM"),
    ("CIVIL MOZGALOM", "CM"),
    ("FÜGGETLEN MAGYAR DEM. PÁRT", "FÜGGETL. MAGYAR DEMOKRATA PÁRT"),
    ("M NY P", "M.NY.P."),
    ("KOALICIÓ", "KOALÍCIÓ"),
    ("ÚJ BALOLDAL", "ÚJ BAL"),
)

# URL layout. Users must set ``base_url`` and ``listing_script`` from the URLs in their own crawl.
SITE = Site(
    base_url=None,
    start_page="tmd1.jsp?TIP=2",
    letter_page="telkiv.jsp?EA={day}&TIP=0&URLTIP=1&URL=szavkorval&URLPAR=URL%3D2%26URLPAR%3D2&CH={letter}",
    listing_script=None,
    old_result_script="szavjkv.jsp",
    new_result_script="szavjkv2014.jsp",
)

_RULES = [("header", *rule) for rule in HEADER_RULES] + [
    ("organization", *rule) for rule in ORGANIZATION_RULES
]

HUNGARIAN = Profile(
    site=SITE,
    labels=LABELS,
    measures=MEASURES,
    capital="BUDAPEST",
    counted_scopes=("info", "Pártlista"),
    indicator_tags=tuple(EXTERNAL_TAGS.items()),
    rulebook=Rulebook(
        tuple(Rule(rule_no, *rule) for rule_no, rule in enumerate(_RULES, start=1))
    ),
    vocabulary=Vocabulary(ELECTORATE_MEASURES, tuple(EXTERNAL_TAGS.values())),
)
