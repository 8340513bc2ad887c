"""Pure-Python reference implementation of the crawl queries, using the standard library's HTML parser."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from string import ascii_lowercase
from xml.etree.ElementTree import Element, SubElement

BASE_URL = "https://tally.example/jsp/"
START_URL = BASE_URL + "polls.jsp?TIP=2"

# Maps each start tag to the open elements it implicitly closes within the same table.
_IMPLICITLY_CLOSED_TAGS = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
    "a": ("a",),
}


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("root")]

    def handle_starttag(self, tag, attrs):
        self._end(_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
        self.path.append(
            SubElement(
                self.path[-1],
                tag,
                {name: value or "" for name, value in reversed(attrs)},
            )
        )

    def handle_endtag(self, tag):
        self._end((tag,))

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = (
            "" if self.path[-1].tag == "script" else data
        )

    def _end(self, tags):
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag in tags:
                del self.path[depth:]
                return
            if self.path[depth].tag == "table":
                return


def _parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def _text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def _hrefs(html: str) -> list[str]:
    return [
        anchor.get("href")
        for anchor in _parse(html).iter("a")
        if "href" in anchor.attrib
    ]


def _parse_stations(url: str, html: str):
    tables = list(_parse(html).iter("table"))
    if len(tables) < 3:
        yield url, 0, None, None, None, "no_table"
        return
    for row_no, row in list(enumerate(tables[2].iter("tr")))[1:]:
        cells = list(row.iter("td"))
        if len(cells) != 3:
            yield url, row_no, None, None, None, "cell_count"
        elif (link := next(cells[0].iter("a"), {}).get("href")) is None:
            yield url, row_no, None, None, None, "no_link"
        else:
            yield url, row_no, link, _text(cells[1]), _text(cells[2]), None


def _result_urls(listing_url: str, html: str):
    day_match = re.search("EA=([0-9]+)&", listing_url)
    for _, row_no, link, *_ in _parse_stations(listing_url, html):
        station_match = re.search(
            "EA=[0-9]+&MAZ=[0-9]+&TAZ=[0-9]+&SORSZ=[0-9]+", link or ""
        )
        if day_match and station_match:
            endpoint = "minutes2" if int(day_match[1]) >= 33 else "minutes"
            for ballot in (1, 2):
                yield listing_url, row_no, ballot, f"{BASE_URL}{endpoint}.jsp?{station_match[0]}&W={ballot}"


class PlainCrawl:
    """Each public method returns the expected rows for the query of the same name."""

    def __init__(self, fetches: list[tuple]):
        self.log = sorted(set(fetches), key=lambda fetch: (fetch[2], fetch[0]))

    def _good(self, endpoint: str | None = None) -> list[tuple]:
        return [
            (fetch_id, url, fetched_at, html)
            for fetch_id, url, fetched_at, status, html in self.log
            if status == 200
            and html is not None
            and (not endpoint or re.search(rf"/{endpoint}\.jsp\?", url))
        ]

    def _latest(self, endpoint: str) -> dict[str, str]:
        return {url: html for _, url, _, html in self._good(endpoint)}

    def extract_links(self):
        for fetch_id, url, _, html in self._good():
            for link_no, href in enumerate(
                href for href in _hrefs(html) if re.search("EA=[0-9]", href)
            ):
                yield fetch_id, link_no, url, href

    def extract_url_ids(self):
        for fetch_id, link_no, url, href in self.extract_links():
            page_match = re.search("EA=([0-9]+)&", url)
            digits = re.search("EA=([0-9]+)", href)[1]
            yield fetch_id, link_no, page_match and int(page_match[1]), (
                int(digits) if len(digits) <= 18 else None
            )

    def letter_index_urls(self):
        start_fetch_ids = {fetch[0] for fetch in self._good("polls")}
        for day_id in {
            day_id
            for fetch_id, *_, day_id in self.extract_url_ids()
            if fetch_id in start_fetch_ids
        } - {None}:
            for letter in ascii_lowercase:
                yield day_id, letter, f"{BASE_URL}letter.jsp?EA={day_id}&TIP=0&NEXT=URL%3D2%26PAR%3D2&CH={letter}"

    def settlement_links(self):
        links = [
            (url, BASE_URL + href)
            for _, url, _, html in self._good("letter")
            for href in _hrefs(html)
        ]
        return [(*link, n) for link, n in Counter(links).items() if "TAZ=" in link[1]]

    def station_listing_rows(self):
        return [
            row
            for page in self._latest("stations").items()
            for row in _parse_stations(*page)
        ]

    def result_page_urls(self):
        return [
            row
            for page in self._latest("stations").items()
            for row in _result_urls(*page)
        ]

    def _links_above_results(self) -> set[tuple]:
        letter_links = {(url, "letter") for *_, url in self.letter_index_urls()}
        return letter_links | {
            (url, "listing") for _, url, _ in self.settlement_links()
        }

    def crawl_frontier(self):
        attempts = Counter(fetch[1] for fetch in self.log)
        fetched_urls = {fetch[1] for fetch in self._good()}
        result_links = {(url, "result") for *_, url in self.result_page_urls()}
        for url, kind in (
            {(START_URL, "start")} | self._links_above_results() | result_links
        ):
            yield url, kind, attempts[url], (
                "done"
                if url in fetched_urls
                else "failed" if attempts[url] else "pending"
            )

    def crawl_harvest(self):
        yield "archive_result_pages", len(self._latest("minutes2?"))
        for step in (
            self.letter_index_urls,
            self.settlement_links,
            self.station_listing_rows,
        ):
            yield step.__name__, len(list(step()))
        for step in (self.result_page_urls, self.crawl_frontier):
            yield step.__name__, len(list(step()))

    def html_tables_to_cells(self):
        for url, html in self._latest("minutes2?").items():
            for table_no, table in enumerate(_parse(html).iter("table")):
                if table.find(".//table") is not None:
                    continue
                rows = [
                    [cell for cell in row if cell.tag in ("td", "th")]
                    for row in table.iter("tr")
                ]
                has_header = (
                    rows and rows[0] and all(cell.tag == "th" for cell in rows[0])
                )
                headers = dict(enumerate(map(_text, rows.pop(0)))) if has_header else {}
                for row_no, row in enumerate(rows):
                    for col_no, cell in enumerate(row):
                        yield url, table_no, row_no, col_no, headers.get(col_no) or str(
                            col_no
                        ), _text(cell) or None

    def metadata(self, polling_days: list[tuple], regions: list[tuple]):
        """Yield the expected rows for the ``precinct_meta_from_pages`` query."""

        def parse_ids(url: str) -> tuple:
            matches = (
                re.search(f"[?&]{name}=([0-9]+)", url)
                for name in ("EA", "MAZ", "TAZ", "SORSZ", "W")
            )
            return tuple(match and int(match[1]) for match in matches)

        links = [
            anchor
            for *_, html in self._good("letter")
            for anchor in _parse(html).iter("a")
            if _text(anchor)
        ]
        place_names = {
            parse_ids(anchor.get("href", ""))[:3]: _text(anchor)
            for anchor in sorted(links, key=_text, reverse=True)
        }
        rows = {row[:2]: row[3:5] for row in self.station_listing_rows()}
        stations = {
            url: rows[listing_url, row_no]
            for listing_url, row_no, _, url in sorted(self.result_page_urls())[::-1]
        }
        urls_with_cells = {row[0] for row in self.html_tables_to_cells()}
        for url in stations.keys() | urls_with_cells:
            day_id, region_id, _, station_no, ballot = parse_ids(url)
            held_date, is_second_round = {row[0]: row[1:] for row in polling_days}.get(
                day_id, (None, None)
            )
            checks = {
                "no_date": held_date,
                "no_ballot": {1: True, 2: False}.get(ballot),
                "no_region": dict(regions).get(region_id),
                "no_place": (
                    None
                    if None in parse_ids(url)[:3]
                    else place_names.get(parse_ids(url)[:3])
                ),
                "no_cells": url in urls_with_cells or None,
            }
            fields = (
                held_date,
                checks["no_ballot"],
                is_second_round,
                checks["no_region"],
                checks["no_place"],
            )
            error_code = next(
                (name for name, value in checks.items() if value is None), None
            )
            yield url, *fields, (
                None if station_no is None else f"{station_no:03}"
            ), *stations.get(url, (None, None)), error_code

    def crawl_depth(self):
        outlinks = {fetch[1]: set() for fetch in self._good()}
        for _, url, _, html in self._good():
            for href in (href.partition("#")[0] for href in _hrefs(html)):
                outlinks[url].add(
                    href
                    if re.match("https?://", href)
                    else BASE_URL + href.removeprefix("./")
                )
        depths, frontier, depth = {}, {START_URL}, 0
        while frontier := (frontier & outlinks.keys()) - depths.keys():
            depths |= dict.fromkeys(frontier, depth)
            frontier, depth = {
                target for url in frontier for target in outlinks[url]
            }, depth + 1
        return [(url, depths.get(url)) for url in outlinks]

    def _expected(self) -> dict[str, set[str]]:
        expected = defaultdict(set)
        for _, listing_url, _, html in self._good("stations"):
            for *_, url in _result_urls(listing_url, html):
                expected[listing_url].add(url)
        return expected

    def stream_link_discovery(self):
        return self._links_above_results() | {
            (url, "result") for urls in self._expected().values() for url in urls
        }

    def stream_crawl_progress(self):
        first_fetched_at = {
            url: fetched_at for _, url, fetched_at, _ in reversed(self._good())
        }
        for listing_url, urls in self._expected().items():
            fetch_times = [
                first_fetched_at[url] for url in urls if url in first_fetched_at
            ]
            yield listing_url, len(urls), len(fetch_times), (
                max(fetch_times) if len(fetch_times) == len(urls) else None
            )
