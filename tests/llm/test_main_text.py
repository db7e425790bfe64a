"""Tests for main text extraction. All pages are synthetic; some are intentionally malformed."""

import itertools

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from liftwise.llm import main_text
from liftwise.llm.crf import ChainCRF, forward_backward
from liftwise.llm.page_blocks import parse_blocks

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday after three weeks of repairs to its outer wall, "
    "and the first ferries left on time."
)
SECOND_PARAGRAPH = (
    "Engineers said that the storm had moved several blocks, "
    "each of which weighs more than a lorry."
)
ARTICLE_TEXT = f"Harbour reopens\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
ARTICLE_HTML = (
    f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'
COMMENT_HTML = (
    "<p>I took that ferry for twenty years and never saw the wall in such a state, "
    "well done to all.</p>"
)
HTML_FUZZ_TOKENS = [
    *"< > </ <! <![ <? -- & &# p li td tr a div script ' = x".split(),
    " ",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Coast Times</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <footer>Filed under news</footer></article><section id="comments"><h2>2 comments</h2>
        <article>{COMMENT_HTML}</article><article>{COMMENT_HTML}</article></section></main>
        <aside>{COMMENT_HTML}</aside><footer>&copy; Coast Times</footer>""",
    "insets": f"""<article class="post has-comments"><header><h1>Harbour reopens</h1></header>
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy a boat today, and pay next year.</div><p>{SECOND_PARAGRAPH}</p>
        <form><label>Your email</label><button>Send</button></form>
        <div class="commentList">{COMMENT_HTML * 5}</div></article>""",
    "named": f"""<body class="sidebar"><div id="cookie-bar">We use cookies on this site.</div>
        <div class="topbar">{MENU_HTML}</div><div id="content"><div class="entry">{ARTICLE_HTML}</div></div>
        <div class="widget">{COMMENT_HTML}</div><div id="foot">All rights reserved.</div>""",
    "bare": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}</div><div>© Coast</div>",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><main>{ARTICLE_HTML}</main><footer>Contact</footer></form>",
    "unclosed": f"<nav>{MENU_HTML}</nav><article><h1>Harbour reopens</h1><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article>{COMMENT_HTML}</article></main>",
    "title above": f'<h1>Harbour reopens</h1><div class="post"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>{MENU_HTML}',
    "sections": f"""<div>{MENU_HTML}</div><div id="main"><div><h1>Harbour reopens</h1>
        <div><p>{FIRST_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div></div>
        <div><h3>1 comment</h3><div><b>Sam</b>{COMMENT_HTML}</div></div></div>""",
    "table": f"<table><tr><td>Coast Times<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Buy a boat today.</table>",
    "plain": ARTICLE_HTML,
}


def make_pages_df(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )


def extract_texts(spark, model, html_pages) -> list[str]:
    rows = (
        main_text.extract_main_text(make_pages_df(spark, html_pages), model)
        .orderBy("page_id")
        .collect()
    )
    return [row.text for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    return main_text.train_extractor(
        main_text.build_weakly_labelled_pages(make_pages_df(spark, [None, ""]))
    )


def test_extracts_article_from_unseen_layouts(spark, model):
    actual = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_extractor_learns_main_text_from_labels(spark):
    def make_page(n: int) -> str:
        return f"<article><p>story {n}</p></article><aside><p>note {n}</p></aside>"

    labelled_rows = [(make_page(n), f"note {n}") for n in range(5)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    model = main_text.train_extractor(
        spark.createDataFrame(labelled_rows, ["html", "main_text"])
    )
    assert extract_texts(spark, model, [make_page(9)]) == ["note 9"]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x41;&nbsp;<b>c</b>d </p>",
            ["a&b <i> éA cd"],
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>c --><title>t</title>a',
            ["a"],
        ),
        (
            "<div>a<p>b</p>c<br>d</div></span><ul><li>e<li>f</ul>",
            ["a", "b", "c d", "e", "f"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<svg><text>d</text></svg>e', ["ce"]),
        ("<p>a<![bogus[ x ]]></p>", ["a"]),
        ('<p>a</p><a href="cut off', ["a"]),
        ("<p>a<!-- cut off", ["a"]),
        ("<p>a</p", ["a"]),
        ("a</p>b", ["a", "b"]),
        ("<p>1 < 2 &amp", ["1 < 2 &"]),
    ],
)
def test_parse_blocks_extracts_visible_text(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS)))
def test_parse_blocks_handles_malformed_html(tokens):
    assert all(block.text for block in parse_blocks("".join(tokens)))


def test_viterbi_and_posteriors_match_brute_force():
    rng = np.random.default_rng(1)
    for length in [1, 2, 3, 4, 5, 6] * 5:
        scores = rng.normal(size=6)
        transitions = rng.normal(size=(2, 2))
        paths = np.array(list(itertools.product([0, 1], repeat=length)))
        path_scores = paths @ scores[:length] + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        crf = ChainCRF(dict(zip("abcdef", scores.tolist())), transitions.tolist())
        assert crf.decode("abcdef"[:length]) == list(paths[path_scores.argmax()])
        marginals, transition_counts = forward_backward(
            scores[:, None], np.arange(6)[:, None] < length, transitions
        )
        assert marginals[:length, 0] == pytest.approx(path_probs @ paths)
        assert transition_counts[0, 1] == pytest.approx(
            path_probs @ (paths[:, :-1] < paths[:, 1:]).sum(axis=1)
        )


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    nested_page = f"<article>{'<div><b>' * 20_000}{ARTICLE_HTML}"
    actual = extract_texts(
        spark,
        model,
        [
            None,
            "",
            "<nav>Home</nav>",
            ARTICLE_HTML,
            ARTICLE_HTML,
            long_page,
            nested_page,
        ],
    )
    assert actual == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        ARTICLE_TEXT,
    ]
    assert extract_texts(spark, model, []) == []
    name_collision_df = spark.createDataFrame(
        [(None, ARTICLE_HTML, 7)], "url string, html string, text int"
    )
    assert main_text.extract_main_text(name_collision_df, model).collect() == [
        (None, ARTICLE_HTML, ARTICLE_TEXT)
    ]
