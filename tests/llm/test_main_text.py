"""All pages in this module are synthetic test data."""

import html
import re

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.bilstm import BiLstm
from millrace.llm.html_blocks import parse_blocks
from millrace.llm.main_text import BlockLabeller, TrainingConfig, extract_main_text
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.tables import make_dataframe, collect_tuples

PAGE_SCHEMA = "page_id long, html string"
ONE, TWO, NOISE = (generate_text(seed, 40) + "." for seed in range(3))
STORY = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p>"
STORY_TEXT = f"A title\n{ONE}\n{TWO}"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'
FOOTER = "<footer>Made by Example Media</footer>"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{STORY}</main><aside><p>{NOISE}</p></aside>",
    "classes": f'<div id="cookieNotice">{NOISE}</div><div class="post-body">{STORY}</div><p id="footer">{NOISE}</p>',
    "comments": f'<article>{STORY}</article><section id="comments"><h2>Replies</h2><article><p>{NOISE}</article>',
    "inner advert": f'<article><h1>A title</h1><p>{ONE}<div class="ad-slot"><p>{NOISE}</div><p>{TWO}</article>',
    "inline advert": f'<article><h1>A title</h1><p>{ONE} <span class="ad">Buy <b>now</b></span><p>{TWO}</article>',
    "inner form": f"<article>{STORY}<form><label>Your name</label><button>Send</button></form></article>",
    "wrapper": f'<body class="sidebar"><div class="layout has-sidebar"><article>{STORY}</article></div>',
    "own header": f"<header>Site</header><article><header><h1>A title</h1></header><p>{ONE}<p>{TWO}</article>",
    "unannounced": f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}</div>",
    "loose text": f"<div><p>{NOISE}</p></div><article>{STORY}</article><div><p>{NOISE}</p></div>",
    "page in a form": f'<form id="page"><nav>{LINKS}</nav><article>{STORY}</article><footer>{NOISE}</footer></form>',
    "sidebar wrapper": f'<div class="content-sidebar-wrap"><article>{STORY}</article><aside>{NOISE}</aside></div>',
    "layout class": f'<div class="right-sidebar"><article>{STORY}</article><div class="sidebar">{NOISE}</div></div>',
    "style class": f'<div class="overflow-hidden"><article>{STORY}</article></div>',
    "long teaser": f'<div class="sidebar"><article><h1>More</h1><p>{NOISE * 9}</article></div><main>{STORY}</main>',
    "short teaser": f'<div>{STORY}</div><div class="sidebar"><article><h1>More</h1><p>{NOISE}</article></div>',
    "heading anchor": f'<article><h1 id="search-for-life">A title</h1><p>{ONE}<p>{TWO}</article>',
    "open for comments": f'<nav>{LINKS}</nav><article class="post comments-open">{STORY}</article>{FOOTER}',
    "named for its subject": f'<nav>{LINKS}</nav><article id="social-housing-plan">{STORY}</article>{FOOTER}',
    "a recipe": f'<article id="cookie-recipe">{STORY}</article><div id="comments"><article><p>{NOISE}</article></div>',
    "h2 headline in a form": f"<form><nav>{LINKS}</nav><article>{STORY.replace('h1', 'h2')}</article>{FOOTER}</form>",
    "content in a form": f'<form><nav>{LINKS}</nav><div class="content">{STORY}</div>{FOOTER}</form>',
    **{
        f"section {name}": f'<article><h1>A title</h1><p>{ONE}</p><section id="{name}"><p>{TWO}</p></section></article>'
        for name in ("discussion", "related-work", "legal-background")
    },
    "related links": f'<article>{STORY}<div class="related">{LINKS}</div></article>{FOOTER}',
    "meaningless names": (
        f'<div class="x1">{LINKS}</div><div class="x2">{STORY}</div><div class="x3"><h3>3 Comments</h3><p>{NOISE}</p>'
        '</div><div class="x4">© 2024 Example Media. All rights reserved.</div>'
    ),
    "table layout": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Copyright 1999 Example</table>",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return BlockLabeller.fit(
        make_dataframe(
            spark,
            PAGE_SCHEMA,
            [(n, f"<p>{generate_text(n + 9, 3 + n)}.</p>") for n in range(80)],
        )
    )


def extract_texts(spark, labeller, pages):
    extracted_df = extract_main_text(
        make_dataframe(spark, PAGE_SCHEMA, enumerate(pages)), labeller
    )
    return [text for _, text in collect_tuples(extracted_df, "page_id", "text")]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt;<br>d<p>e", ["a bc &A<p> d", "e"]),
        (
            '<title>t</title><script>x="<p>s</p>"</script><style>p{}</style><!-- <p>c --><p>a<svg>x</svg>b',
            ["ab"],
        ),
        (
            "<b><p>one</b> two</p></i></div><ul><li>a<li>b</ul>c<hr>d",
            ["one two", "a", "b", "c", "d"],
        ),
        ('<![if x]><![broken]><p>1 < 2</p><p>cut <a href="', ["1 < 2", "cut"]),
        (
            '<p>a <span style="display:none">x<b>y</b></span>b<i hidden>z<p>c',
            ["a b", "c"],
        ),
        (
            '<p>a <ins class="adsbygoogle">x</ins><a class="sponsored">b</a><span id="ad-2">y<p>c',
            ["a b", "c"],
        ),
        pytest.param(
            f"<p title='&#{'9' * 5000};'>&#{'0' * 5000}65;&#{'9' * 5000};",
            ["A\ufffd"],
            id="long references",
        ),
    ],
)
def test_parse_blocks_extracts_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(5 * weights.astype(float) for weights in BiLstm.random(3, 2, rng))
    )
    inputs = rng.normal(size=(7, 3))
    lengths = np.array([2, 0, 4, 1])
    labels = np.array([1, 0, np.nan, 1, 0, 0, 1])

    def compute_loss():
        logits = network.margins(inputs, lengths)
        return np.nanmean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(network, network.gradients(inputs, lengths, labels)):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_block_context_is_bidirectional_and_isolated_per_page():
    rng = np.random.default_rng(1)
    network = BiLstm.random(3, 4, rng)
    inputs = rng.normal(size=(9, 3))
    lengths = np.array([2, 3, 4])
    perturbed = inputs + (np.arange(9) == 3)[:, None]
    assert np.flatnonzero(
        network.margins(inputs, lengths) != network.margins(perturbed, lengths)
    ).tolist() == [2, 3, 4]


def test_extracts_article_from_unseen_layouts(spark, labeller):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, labeller, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, STORY_TEXT)


def test_learns_labels_from_middle_of_large_page(spark):
    def make_page(seed, num_paragraphs):
        body_html = f"<p>{generate_text(seed, 400)}." * num_paragraphs
        return f'<article>{body_html}<p class="blurb" data-main-text="0">Tide tables inside</p>{body_html}</article>'

    pages_df = make_dataframe(
        spark, PAGE_SCHEMA, [(page_id, make_page(page_id, 70)) for page_id in range(60)]
    )
    labeller = BlockLabeller.fit(
        pages_df, TrainingConfig(composed_pages=200, steps=200)
    )
    assert len(make_page(0, 70)) > 250_000
    assert extract_texts(spark, labeller, [make_page(99, 3)]) == [
        "\n".join([f"{generate_text(99, 400)}."] * 6)
    ]


def test_handles_empty_long_and_deeply_nested_pages(spark, labeller):
    long_page = f"<article>{f'<p>{ONE}' * 5000}</article>"
    nested_page = f"<article>{'<div>' * 20_000}<p>{ONE}"
    texts = extract_texts(
        spark,
        labeller,
        [None, "", "<html></html>", f"<nav>{LINKS}</nav>", long_page, nested_page],
    )
    assert texts == ["", "", "", "", "\n".join([ONE] * 5000), ONE]


def test_extraction_preserves_rows_and_columns(spark, labeller):
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, f"{PAGE_SCHEMA}, text int", [(None, LAYOUTS["landmarks"], 0)] * 2
        )
    )
    assert extract_main_text(pages_df, labeller).columns == pages_df.columns
    assert (
        collect_tuples(extract_main_text(pages_df, labeller), "page_id", "text")
        == [(None, STORY_TEXT)] * 2
    )
    assert extract_main_text(
        pages_df.limit(0), BlockLabeller.fit(pages_df.limit(0))
    ).isEmpty()


def test_extracts_sample_articles_exactly(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = [
        (n, extract_article(page), len(extract_article(page)))
        for n, page in collect_tuples(sample.table("pages"), "page_id", "html")
    ]
    assert (
        collect_tuples(
            queries.page_texts(spark, sample.path), "page_id", "text", "n_chars"
        )
        == expected
    )
