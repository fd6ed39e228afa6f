"""Tests for HTML block parsing, the LSTM and main text extraction. All pages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import lstm
from candlemill.llm.html_blocks import BlockParser
from candlemill.llm.main_text import BlockLabeller
from candlemill.llm.page_layouts import SyntheticPageGenerator
from tests.comparing import collect_sorted_rows
from tests.llm.gradients import assert_gradients
from tests.llm.prose import TextGenerator, with_clashing_columns

TITLE = "Harbour wall to be rebuilt"
FIRST_PARAGRAPH = "The council voted on Tuesday to rebuild the harbour wall, which storms have battered for three winters."
SECOND_PARAGRAPH = "Work starts in May and should take two years. Fishing boats will use the north quay for as long as it lasts."
READER_COMMENT = "I have lived here for forty years and I never thought that I would see the day. It is about time, too."

LAYOUTS = {
    "semantic": f"""<body><header><h1><a href="/">The Gazette</a></h1><nav><a href="/n">News</a> <a href="/s">Sport</a>
        </nav></header><main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Boats for less.</div>
        <p>{SECOND_PARAGRAPH}</p></article><section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article>
        </section></main><aside><p>{READER_COMMENT}</p></aside><footer>All rights reserved.</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBanner"><p>We use cookies to improve this site.</p></div>
        <div class="top-menu"><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></div><div class="story">
        <h2>{TITLE}</h2><div class="story-body"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <div class="share"><a href="#">Share</a></div>
        <div class="comment-list"><div class="comment">{READER_COMMENT}</div></div></div><form><p>Get our newsletter.</p>
        <button>Send</button></form><div class="site-footer"><p>Published in Port Town.</p></div>""",
    "no hints": f"""<body><div class="x1"><a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a></div>
        <div class="x2"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div class="x3"><h3>More</h3><ul>
        <li><a href="/1">Ferry fares rise again</a></li><li><a href="/2">New school opens</a></li></ul></div>
        <div class="x4">Published in Port Town.</div></body>""",
}


def make_pages(spark, pages):
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string")
    )


@pytest.fixture(scope="module")
def labeller(spark, sample_folder):
    return BlockLabeller.fit(spark.read.parquet(f"{sample_folder}/pages.parquet"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a <b>b</b>c<br>d<p>\n e&amp;lt;&nbsp;&#233; </P>f",
            ["a bc d", "e&lt; é", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style><svg/>a",
            ["a"],
        ),
        ("<div title='a > b' x=\"<p>\">1 < 2</div></div></li>3", ["1 < 2", "3"]),
        ("a<script>never closed <p>b", ["a"]),
        ("a<p class='cut off", ["a"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in BlockParser().read(html)] == texts


def test_parent_end_tag_closes_unclosed_elements_and_links():
    first, second, after_list = BlockParser().read(
        "<ul><li><a href=/>one<li><p>two</ul><p>three"
    )
    assert first.element.parent == second.element.grandparent
    assert (first.link_share, after_list.link_share, after_list.element.parent) == (
        1,
        0,
        0,
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float)
        for name, value in lstm.init_weights(rng, 5, 4, 3).items()
    }
    features = rng.normal(size=(12, 5))
    lengths = np.array([3, 0, 5, 1, 3])
    targets = rng.integers(2, size=12)
    gradients = lstm.compute_gradients(weights, features, lengths, targets)
    assert_gradients(
        weights,
        gradients,
        lambda perturbed: lstm.forward(perturbed, features, lengths).probabilities,
        targets,
    )


def test_lstm_is_bidirectional_and_isolates_sequences():
    rng = np.random.default_rng(2)
    weights = lstm.init_weights(rng, 5)
    features = rng.normal(size=(9, 5))
    lengths = np.array([4, 5])
    baseline = lstm.forward(weights, features, lengths).probabilities
    features[6] += 1
    assert (
        lstm.forward(weights, features, lengths).probabilities != baseline
    ).tolist() == [False] * 4 + [True] * 5


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_layouts(labeller, layout):
    assert labeller.extract(pa.array([LAYOUTS[layout]])).to_pylist() == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


def test_labelling_accuracy_on_held_out_layouts(labeller):
    prose = TextGenerator(seed=8)
    page_generator = SyntheticPageGenerator(
        [f"{prose.text(prose.random.randint(8, 80))}." for _ in range(100)], seed=99
    )
    pages, labels = zip(*(page_generator.example() for _ in range(400)), strict=True)
    assert (
        np.concatenate(labeller.label(pages)) == np.concatenate(labels)
    ).mean() > 0.99


def test_extracts_edge_case_and_long_pages_without_truncation(spark, labeller, prose):
    paragraphs = [f"{prose.text(20)}." for _ in range(5000)]
    long_page = f"<nav><a href=/>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    pages_df = make_pages(
        spark,
        [
            None,
            "",
            "<nav><a href=/>Home</a></nav><footer>End</footer>",
            long_page,
            long_page,
        ],
    )
    expected = ["", "", "", *["\n\n".join(paragraphs)] * 2]
    assert collect_sorted_rows(
        pages_df.select("page_id", labeller.main_text())
    ) == list(enumerate(expected))


def test_fit_on_empty_crawl_returns_usable_labeller(spark):
    labeller = BlockLabeller.fit(make_pages(spark, []), composed=100)
    assert labeller.extract(
        pa.array([f"<article><p>{FIRST_PARAGRAPH}</article>"])
    ).to_pylist() == [FIRST_PARAGRAPH]
