"""Test HTML parsing, inference and training for the extraction model. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from salesnest.llm import queries
from salesnest.llm.extraction import (
    TreeModel,
    bootstrap_extractor,
    extract_main_text,
    fit_extractor,
)
from salesnest.llm.extraction.dom import parse_page
from salesnest.llm.extraction.forest import Forest
from salesnest.llm.extraction.model import compute_marginals, prior_model
from tests.llm.corpus import make_df, collect_ordered_column, generate_prose
from tests.support import assert_rows_equal, collect_rows

PAGES_SCHEMA = "page_id long, html string"
FIRST, SECOND, REMARK = (
    " ".join(generate_prose(70, seed).split()) for seed in range(3)
)
ARTICLE_HTML = f"""<h1>Winter &amp; the harbour</h1><p>{FIRST}<h2>Details</h2>
    <ul><li>One <a href=/x>stone</a><li>Two</ul><p>{SECOND}</p><p>End.</p>"""
MAIN_TEXT = f"Winter & the harbour {FIRST} Details One stone Two {SECOND} End."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <div class="share-bar">Share this story.</div><form><label>Your address</label></form>
        <section id=comments><article><p>{REMARK * 9}</article></section></article>
        <aside><p>{REMARK}</aside></main><footer>Made by us.</footer>""",
    "named": f"""<div id=cookieNotice><p>We use cookies.</div><div class="page has-sidebar">
        <div class=post-body>{ARTICLE_HTML}<div class=ad>Buy lanterns now.</div></div>
        <div class=sidebar><p>{REMARK}</div></div>""",
    "bare": f"""<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><p>Offers for you</div></div>
        <div>Imprint <a href=/t>Terms</a></div>""",
    "discussion": f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><p>{REMARK}</div>' * 6}</div></div>",
    "table in a form": f"<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table></form>",
}


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return bootstrap_extractor(
        queries.read_table(spark, str(sample_data / "sf0.001"), "pages")
    )


# Deliberately malformed HTML.
@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a<b>b</p><p>c<br>d&nbsp;&lt;e&#62;\n f", ["ab", "c d <e> f"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style>a<!-- b -->", ["a"]),
        ("a<div>b</span></div>c</div>d", ["a", "b", "cd"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<button>d</button>",
            ["c"],
        ),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
        ("<![bogus]>a < b<svg/><script src=x /> <I title='>'>c", ["a < b c"]),
        ("a" + "<a x='" * 200_000, ["a"]),
    ],
    ids=range(7),
)
def test_parses_text_blocks_from_malformed_html(source, blocks):
    assert [node.text for node in parse_page(source) if node.text] == blocks


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "< </ <! <![ <? > &# x <p> </p> <li> <td> <tr> <a> </div> <div> <svg> <p/> </>".split()
        )
    )
)
def test_marginals_sum_to_one_for_arbitrary_markup(fragments):
    forest = Forest([parse_page("".join(fragments))])
    marginals = compute_marginals(prior_model(), forest, forest.features(forest.mark))
    assert marginals.sum(axis=(1, 2)) == pytest.approx(1)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = Forest([parse_page("<div><p>a</p><nav><a>b</a><p>c.</nav></div>d")])
    random_model = TreeModel(
        *(rng.normal(size=weights.shape) for weights in prior_model())
    )
    features = forest.features(forest.mark)
    nodes = np.arange(len(forest.role))
    expected = np.zeros((len(nodes), 2, 2))
    for states in map(np.array, product((0, 1), repeat=len(nodes))):
        parent_states = states[forest.parent] * (nodes > 0)
        unary_score = random_model.odds[features].sum(axis=1) @ states
        pairwise_score = random_model.edges[forest.role, parent_states, states].sum()
        expected[nodes, parent_states, states] += np.exp(unary_score + pairwise_score)
    assert compute_marginals(random_model, forest, features) == pytest.approx(
        expected / expected[0].sum()
    )


def test_extracts_main_text_from_unseen_layouts(spark, model):
    pages = make_df(spark, enumerate(LAYOUTS.values()), PAGES_SCHEMA)
    actual = collect_ordered_column(extract_main_text(pages, model), "text")
    assert dict(zip(LAYOUTS, actual)) == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_supervised_training_learns_boilerplate_without_markup_hints(spark):
    def make_page(seed: int) -> tuple[str, list[str]]:
        body = [generate_prose(40, seed), generate_prose(40, seed + 500)]
        return (
            f"<div><h2>Advert</h2><p>{body[0]}<h2>Read on</h2><p>{body[1]}</div>",
            body,
        )

    train_df = make_df(
        spark, map(make_page, range(1, 30)), "html string, main_blocks array<string>"
    )
    source, body = make_page(99)
    test_df = make_df(spark, [(1, source)], PAGES_SCHEMA)
    assert "Advert" in extract_main_text(test_df, prior_model()).first().text
    actual = extract_main_text(test_df, fit_extractor(train_df)).first().text
    assert actual.split() == " ".join(body).split()


def test_supervised_training_learns_site_specific_class_names(spark):
    def make_page(seed: int) -> tuple[str, list[str]]:
        main_text = generate_prose(40, seed)
        teaser = generate_prose(40, seed + 500)
        return f"<div><p class=k1>{main_text}<p class=k2>{teaser}</div>", [main_text]

    train_df = make_df(
        spark, map(make_page, range(1, 30)), "html string, main_blocks array<string>"
    )
    source, (expected,) = make_page(99)
    actual = extract_main_text(
        make_df(spark, [(1, source)], PAGES_SCHEMA), fit_extractor(train_df)
    )
    assert actual.first().text.split() == expected.split()


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    nested_html = "<article>" + "<div>" * 5000 + FIRST
    long_html = "<article>" + f"<p>{FIRST}" * 5000
    pages = make_df(
        spark,
        [(1, None), (2, ""), (2, ""), (None, nested_html), (4, long_html)],
        PAGES_SCHEMA,
    )
    actual = extract_main_text(
        pages.withColumns({"text": lit(1), "blocks": lit(2)}), model
    )
    expected = [(1, ""), (2, ""), (2, ""), (None, FIRST), (4, " ".join([FIRST] * 5000))]
    assert_rows_equal(actual.select("page_id", "text"), expected)
    empty_df = make_df(spark, [], PAGES_SCHEMA)
    assert extract_main_text(empty_df, bootstrap_extractor(empty_df)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    folder, expected = str(sample_data / "sf0.01"), []
    for page_id, url, source in collect_rows(
        queries.read_table(spark, folder, "pages")
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_main_texts(spark, folder), expected)
