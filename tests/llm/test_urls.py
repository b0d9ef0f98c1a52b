"""Tests for URL filtering rules and path templates. All URLs are synthetic."""

from pyspark.sql.functions import col, lit

from salesnest.llm import queries
from salesnest.llm.urls import TreeSettings, UrlRule, filter_urls
from tests.llm.corpus import WORDS, make_df
from tests.support import assert_rows_equal, collect_rows

URL_SCHEMA = "url string, bad boolean"


def test_parsing_and_rule_matching_handle_edge_cases_and_column_name_conflicts(spark):
    deep_path = "/x" * 50_000
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "http://A.Example.COM/en/1?x=/y#z",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://b.net/es/", "example.com", "", None, "allow"),
        ("x://É.net/fr/\na", "É.net", "/fr/\na", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://tie.org/a", "tie.org", "/a", "tie.org/", "block"),
        (f"://{deep_path}", "", deep_path, None, "allow"),
    ]
    conflicting_rules = [
        UrlRule("allow", "tie.org", "/"),
        UrlRule("block", "tie.org", "/"),
    ]
    pages_df = make_df(spark, [row[:1] for row in expected], "url string")
    pages_df = pages_df.withColumns({"Host": lit(1), "shape": lit(2), "row": lit(3)})
    verdicts_df = filter_urls(
        pages_df,
        lit(None),
        [*queries.URL_RULES, *conflicting_rules],
        TreeSettings(levels=2),
    )
    actual_df = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "shape", "row"
    )
    assert_rows_equal(actual_df, [(*row, 2, 3) for row in expected])


def test_templates_generalize_merge_and_classify_unlabeled_urls(spark, large_tables):
    rows = [
        (f"http://a.test/{segment}/{n}", n == 0)
        for segment in ("news", "blog")
        for n in range(40)
    ]
    rows += [(f"http://a.test/tag/{n}", n > 0) for n in range(30)]
    for page in ("offers", "posts"):
        rows += [
            (f"http://b.test/user/{name}/{page}", page == "offers") for name in WORDS
        ]
    rows += [("http://c.test/only", True)]
    expected = [
        ("http://a.test/news/900", "/*/{n}", "allow"),
        ("http://a.test/blog/900", "/*/{n}", "allow"),
        ("http://a.test/tag/900", "/tag/{n}", "block"),
        ("http://b.test/user/newcomer/offers", "/user/*/offers", "block"),
        ("http://b.test/user/trusted/offers", "/user/*/offers", "allow"),
        ("http://b.test/user/newcomer/posts", "/user/*/posts", "allow"),
        ("http://c.test/other", "/*", "allow"),
    ]
    pages_df = make_df(
        spark, rows + [(url, None) for url, _, _ in expected], URL_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df, col("bad"), [UrlRule("allow", "b.test", "/user/trusted/")]
    )
    assert_rows_equal(
        verdicts_df.filter("bad IS NULL").select("url", "template", "verdict"), expected
    )


def test_handles_empty_input(spark):
    assert filter_urls(make_df(spark, [], URL_SCHEMA), col("bad")).isEmpty()


def test_classifies_every_sample_page(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    urls = dict(
        collect_rows(queries.read_table(spark, data_dir, "pages"), "page_id", "url")
    )
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in rows)
    assert {row.verdict for row in rows} == {"allow", "block"}
