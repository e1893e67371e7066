"""Sweep-based URL rule matching agrees with a brute-force check of every rule against every URL."""

from random import Random

from fleetmeter.llm import queries
from fleetmeter.llm.queries_sql import URL_VERDICTS
from fleetmeter.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    with_conflicting_columns,
)
from tests.support.builders import table
from tests.support.compare import assert_same_rows, run_sql

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_query_matches_reference_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)
    assert_same_rows(
        verdicts_df,
        run_sql(
            data_dir,
            URL_VERDICTS,
            pages=spark.read.parquet(f"{data_dir}/pages.parquet"),
        ),
    )
    assert_native_plan(verdicts_df)


def test_deeply_nested_rules_match_brute_force(spark):
    rng = Random(1)

    def generate_address(max_labels):
        labels = rng.choices(["a", "ab", "a-", "b", "é"], k=rng.randint(1, max_labels))
        return ".".join(labels), "/" + "".join(
            rng.choices("a/\U0010ffff", k=rng.randint(0, 2 * max_labels))
        )

    rules = {generate_address(3): rng.choice([ALLOW, BLOCK]) for _ in range(400)}
    addresses = [generate_address(4) for _ in range(2_000)] + [
        ("a.a", f"/a{n}") for n in range(1_000)
    ]

    def match_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, BLOCK)
        )

    pages_df = table(
        spark,
        [(n, f"https://{host}{path}?q") for n, (host, path) in enumerate(addresses)],
        PAGES,
    )
    verdicts_df = apply_url_rules(
        pages_df,
        table(spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES),
        BLOCK,
    )
    assert verdicts_df.orderBy("page_id").select("rule", "verdict").collect() == [
        match_brute_force(*address) for address in addresses
    ]


def test_edge_case_urls_and_rules(spark):
    long_path = "/en/" + "x" * 100_000
    cases = {
        None: ("", "", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "http://example.com?next=/en/": ("example.com", "", None, ALLOW),
        "HTTP://É.EXAMPLE.Com/en/#top": (
            "É.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "://a.www.example.com/en/\n://b": (
            "a.www.example.com",
            "/en/\n://b",
            "www.example.com/en/",
            ALLOW,
        ),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/admin/": ("example.com", "/admin/", "/admin/", BLOCK),
        "http://example.org": ("example.org", "", "org", BLOCK),
    }
    edge_case_rules = [
        (None, "/admin/", None),
        ("ORG", None, ALLOW),
        ("org", "", BLOCK),
        ("com/example", "", BLOCK),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url in [*cases, *cases]], PAGES)
    )
    rows = apply_url_rules(
        pages_df, table(spark, [*queries.URL_RULES, *edge_case_rules], RULES)
    ).collect()
    assert len(rows) == 2 * len(cases)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == cases[row.url] for row in rows
    )
    assert_conflicting_columns_preserved(rows, but=["host", "path"])


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGES), table(spark, queries.URL_RULES, RULES)
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        table(spark, [(1, "http://example.com/")], PAGES), table(spark, [], RULES)
    )
    assert verdicts_df.select("rule", "verdict").collect() == [(None, ALLOW)]
