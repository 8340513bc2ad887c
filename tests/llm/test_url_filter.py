"""Test URL filtering against brute-force matching of every URL with every rule. All hosts and rules are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canvass.llm import definitions, queries, url_filter
from canvass.llm.bloom import BlockedBloomFilter
from canvass.llm.url_filter import canonicalize_url, classify_urls
from canvass.operators import joins
from tests.llm.support import make_df, query_duckdb, with_extra_columns
from tests.support.tables import assert_same_rows, final_plan

RULES = [tuple(rule.values()) for rule in queries.URL_RULES]
EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "example.net/de/": ("", "", None, "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://NET/": ("net", "/", "net/", "block"),
    "x://É.Example.NET/en/a?q=/b#c": (
        "É.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://example.com?u=http://a.net/": ("example.com", "", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://a.org/fr/\n"
    + "é/" * 20_000: ("a.org", "/fr/\n" + "é/" * 20_000, "org/fr/", "allow"),
}


def rules(spark, rows):
    return make_df(spark, rows, verdict=pa.string(), host=pa.string(), path=pa.string())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).selectExpr("id", "concat('host', id, '/') AS key")
    hits_df = BlockedBloomFilter.build(
        keys_df.filter("id < 20000"), "key"
    ).possible_hits(keys_df, "key")
    assert hits_df.filter("id < 20000").count() == 20_000
    assert 0 < hits_df.filter("id >= 20000").count() < 80_000 * 0.005


def test_classifying_edge_case_urls_preserves_rows_and_extra_columns(spark):
    urls_df = with_extra_columns(
        make_df(spark, zip([*EXPECTED_BY_URL] * 2), url=pa.string()),
        "address",
        "row",
        "host",
    )
    classified_df = classify_urls(urls_df, rules(spark, RULES))
    assert classified_df.columns == [
        "url",
        "address",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_same_rows(
        classified_df,
        [
            (url, "address", "row", *expected)
            for url, expected in EXPECTED_BY_URL.items()
        ]
        * 2,
    )


def test_verdicts_are_exact_with_saturated_bloom_filter_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(12)

    def make_host_and_path(n_labels, n_chars):
        return ".".join(rng.choices("abcdef", k=n_labels)), "/" + "".join(
            rng.choices("xy/", k=n_chars)
        )

    random_rules = [
        (kind, *make_host_and_path(rng.randint(2, 3), rng.randint(1, 4)))
        for kind in ["allow", "block"] * 200
    ]
    expected = []
    for host, path in (
        make_host_and_path(rng.randint(1, 4), rng.randint(0, 6)) for _ in range(600)
    ):
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in [
                *random_rules,
                ("block", "f.f", ""),
                ("block", "e", "/y"),
            ]
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    edge_case_rules = [
        ("block", "F.f", None),
        ("block", "e", "y"),
        ("block", None, "/"),
    ]
    edge_case_rules += [(None, "a", "/"), ("maybe", "b", "/")]
    urls_df = make_df(spark, (row[:1] for row in expected), link=pa.string())
    assert_same_rows(
        classify_urls(
            urls_df, rules(spark, random_rules + edge_case_rules), "link", max_blocks=1
        ),
        expected,
    )


# Maps each canonical URL to variants that normalize to it.
URL_VARIANTS = {
    "bad.example/x": [
        "http://bad.example:80/x",
        "https://BAD.example.:0443/x?#top",
        " HTTP://u:p@w@b%61d.example:/x",
        "http://bad.example/%78",
        "http://bad.example/a/../x",
        "http://bad.example/../a/b/%2e%2E/.././x",
    ],
    "bad.example/": [
        "http://bad.example",
        "http://bad.example/x/..",
        "http://bad.example/.",
        "bad.example?",
    ],
    "bad.example:443/X%2Fy//?q=~%3D%zz%": [
        "http://bad.example:443/X%2fy//.?q=%7e%3d%zz%"
    ],
    "[::1]:8080/é/..a": ["http://[::1]:8080/é/..a"],
    "good.example/?u=http://u@bad.example/../x": [
        "http://good.example?u=http://u@bad.example/../x"
    ],
    None: [],
}


def test_url_variants_normalize_to_canonical_form(spark):
    pairs = [
        (url, canonical)
        for canonical, variants in URL_VARIANTS.items()
        for url in (canonical, *variants)
    ]
    urls_df = make_df(spark, (pair[:1] for pair in pairs), url=pa.string())
    assert_same_rows(urls_df.select("url", canonicalize_url("url")), pairs)


def test_blocklist_covers_all_url_variants_unless_rule_matches(spark, tmp_path):
    verdicts = dict.fromkeys(URL_VARIANTS["bad.example/x"], "block")
    verdicts |= dict.fromkeys(
        ["x://bad.example/x/y", "x://a.bad.example/x", "x://a.org/fr/", "", None],
        "allow",
    )
    pq.write_table(
        pa.table({"page_id": range(len(verdicts)), "url": list(verdicts)}),
        tmp_path / "pages.parquet",
    )
    blocklist = ["bad.example/x", "https://bad.example/./x", "a.org/fr/", " ", None]
    pq.write_table(pa.table({"url": blocklist}), tmp_path / "blocked_urls.parquet")
    classified_df = queries.url_verdicts(spark, str(tmp_path))
    assert_same_rows(
        classified_df.select("page_id", "verdict"), enumerate(verdicts.values())
    )


@pytest.mark.parametrize("max_probes", [0, url_filter.MAX_PROBES_IN_ROW])
def test_large_blocklist_joins_only_bloom_filter_hits(spark, monkeypatch, max_probes):
    join_inputs, join = [], joins.salted_join
    monkeypatch.setattr(url_filter, "MAX_PROBES_IN_ROW", max_probes)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        joins,
        "salted_join",
        lambda *args, **kwargs: join_inputs.append(args[0]) or join(*args, **kwargs),
    )
    urls_df = spark.range(100_000).selectExpr(
        "id", "concat('http://Host', id % 97, '.example/', id) AS url"
    )
    blocklist_df = spark.range(0, 2_000_000, 10).selectExpr(
        "concat('host', id % 97, '.example/', id) AS url"
    )
    classified_df = classify_urls(urls_df, rules(spark, RULES), listed=blocklist_df)
    counts_df = classified_df.groupBy(classified_df.id % 10 == 0, "verdict").count()
    assert_same_rows(counts_df, [(True, "block", 10_000), (False, "allow", 90_000)])
    assert 10_000 <= join_inputs[-1].count() < 10_500


def test_small_rule_set_stages_few_rows_and_avoids_shuffling_urls(spark, monkeypatch):
    staged_dfs, stage = [], url_filter.stage
    monkeypatch.setattr(
        url_filter, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    urls_df = spark.range(200_000).selectExpr(
        "concat('http://site', id, if(id % 2 = 0, '.net/', '.org/'), id) AS url"
    )
    classified_df = classify_urls(urls_df, rules(spark, RULES))
    assert max(df.count() for df in staged_dfs) < 10
    assert classified_df.filter("verdict = 'block'").count() == 100_000
    assert "Exchange hashpartitioning" not in final_plan(
        classified_df.filter("url LIKE '%/7'")
    )


def test_handles_empty_rules_and_empty_urls(spark):
    urls_df = make_df(spark, [("http://a.net/",)], url=pa.string())
    assert_same_rows(
        classify_urls(urls_df, rules(spark, [])),
        [("http://a.net/", "a.net", "/", None, "allow")],
    )
    assert classify_urls(urls_df.limit(0), rules(spark, RULES)).collect() == []


def test_sample_verdicts_match_reference_sql_without_python_udfs(spark, sample):
    classified_df = queries.url_verdicts(spark, sample)
    assert_same_rows(
        classified_df, query_duckdb(sample, "pages", definitions.URL_VERDICTS)
    )
    assert "Python" not in (plan := final_plan(classified_df)) and "html" not in plan
