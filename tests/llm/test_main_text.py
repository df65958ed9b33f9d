"""Test main text extraction on synthetic HTML pages."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import coalesce, col

from batchwell.llm.block_features import extract_block_features
from batchwell.llm.crf import LinearChainCRF, fit_crf
from batchwell.llm.html_blocks import HtmlPage
from batchwell.llm.main_text import fit_block_model, extract_main_text
from tests.support import assert_rows, collect_rows


def made_up_page(seed):
    """Return a synthetic labeled HTML page and its expected article text."""
    rng = random.Random(seed)

    def random_sentence(max_words):
        return (
            " ".join(
                rng.choices(
                    ["lorem", "ipsum", "dolor", "sit", "amet"],
                    k=rng.randint(1, max_words),
                )
            )
            + "."
        )

    def random_boilerplate():
        parts = [
            "<nav><ul>"
            + f'<li><a href="/">{random_sentence(2)}</a>' * 4
            + "</ul></nav>",
            f'<div class="cookieNotice">{random_sentence(20)}</div>',
            f"<aside><h3>{random_sentence(2)}</h3><p>{random_sentence(40)}</p></aside>",
            f'<div id="comments"><article><p>{random_sentence(80)}</p></article></div>',
            f"<form><label>{random_sentence(3)}</label></form>",
            f"<footer>{random_sentence(9)}</footer>",
        ]
        return "".join(rng.sample(parts, rng.randint(0, 3)))

    blocks = [
        random_sentence(6),
        *(random_sentence(60) for _ in range(rng.randint(1, 6))),
    ]
    ad_html = f'<div class="ad" data-main="0">{random_sentence(20)}</div>'
    body = "".join(
        f"<p>{block}" + ad_html * (rng.random() < 0.2) for block in blocks[1:]
    )
    tag = rng.choice(["article", "main", 'div class="post"'])
    article = f'<{tag} data-main="1"><h1>{blocks[0]}</h1>{body}</{tag.split()[0]}>'
    return (
        f"<body>{random_boilerplate()}{article}{random_boilerplate()}</body>",
        " ".join(blocks),
    )


@pytest.fixture(scope="module")
def model(cluttered):
    pages = [made_up_page(seed)[0] for seed in range(300)]
    return fit_block_model(
        cluttered("html string", [(page,) for page in [*pages, None, ""]]),
        max_chains=200,
    )


def test_extracts_article_text_from_held_out_pages(frame, model):
    pages = [
        (html.replace("data-main", "data-other"), text)
        for html, text in map(made_up_page, range(1000, 1200))
    ]
    matches = collect_rows(
        frame("html string, text string", pages).select(
            extract_main_text(col("html"), model) == col("text")
        )
    )
    assert matches.count((True,)) >= 198


def test_handles_edge_case_pages(cluttered, model):
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav>": "",
        "<" * 50_000 + "<!--": None,
        "<div>" * 50_000: "",
    }
    cases["<article>" + "<p>One more line." * 20_000] = " ".join(
        ["One more line."] * 20_000
    )
    pages_df = cluttered("html string, text string", [*cases.items()] * 2)
    matches_expected = extract_main_text(col("html"), model) == coalesce(
        "text", extract_main_text(col("html"), model)
    )
    assert_rows(pages_df.select(matches_expected), [(True,)] * 2 * len(cases))
    assert_rows(pages_df.limit(0).select(extract_main_text(col("html"), model)), [])
    with pytest.raises(ValueError, match="no labelled blocks"):
        fit_block_model(pages_df.limit(0))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<P>e", [("p", "ab c d"), ("p", "e")]),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&#xE9;&nbsp;&copy &bogus; 1 < 2",
            [("p", "<i> &amp; éé © &bogus; 1 < 2")],
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>x --><title>t</title>y',
            [("", "y")],
        ),
        ('<div title="a>b">x</span></p>y<svg/>z</div>', [("div", "x"), ("div", "yz")]),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul>e",
            [("li", "a"), ("li", "b"), ("li", "c"), ("li", "d"), ("", "e")],
        ),
        ("<p>a<script>never closed", [("p", "a")]),
        ("&#" + "1" * 5000 + ";", [("", "�")]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [
        (block.element.tag, block.text) for block in HtmlPage(html).blocks
    ] == blocks


@pytest.mark.parametrize(
    ("html", "furniture"),
    [
        (
            '<div class="has-comments no-ads">a</div><div class="comments">b</div>',
            ["b"],
        ),
        (
            '<div id="topnav">a</div><div id="maincontent">b<div class="adbox">c</div></div>',
            ["a", "c"],
        ),
        (
            '<div class="widget"><h1>a</h1>b</div><aside>longer than the article</aside>',
            ["longer than the article"],
        ),
        (
            '<div class="header"><h1>Site</h1></div>a<aside>longer</aside>',
            ["Site", "longer"],
        ),
        (
            '<p><ins class="ad">a <b>b</b></ins> <p><i class="meta">c</i> d<p><img class="ad">e',
            ["a b"],
        ),
    ],
)
def test_tag_class_and_id_names_flag_only_boilerplate_blocks(html, furniture):
    page = HtmlPage(html)
    flagged = [
        block.text
        for block, features in zip(page.blocks, extract_block_features(page))
        if "furniture:True" in features
    ]
    assert flagged == furniture


def test_viterbi_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(100):
        weights = {feature: rng.gauss(0, 1) for feature in "abcd"}
        transitions = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]
        chain = [rng.sample("abcd", 2) for _ in range(rng.randint(1, 7))]

        def score(labels):
            emission_score = sum(
                weights[feature]
                for label, features in zip(labels, chain)
                if label
                for feature in features
            )
            return emission_score + sum(
                transitions[a][b] for a, b in zip(labels, labels[1:])
            )

        best_score = max(map(score, product((0, 1), repeat=len(chain))))
        assert score(
            LinearChainCRF(weights, transitions).decode(chain)
        ) == pytest.approx(best_score)


def test_crf_labels_ambiguous_block_from_neighbors():
    chains = [[["yes"], ["mute"], ["yes"]], [["no"], ["mute"], ["no"]]]
    model = fit_crf(chains * 20, [[1, 1, 1], [0, 0, 0]] * 20)
    assert [model.decode(chain) for chain in chains] == [[1, 1, 1], [0, 0, 0]]
