"""Tests for main text extraction. All pages here, including their reader comments, are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableaudit.llm.extraction import extract_main_text, fit_extractor
from tableaudit.llm.extraction.boosting import fit_trees
from tableaudit.llm.extraction.dom import TEXT, Node, get_block_text, parse
from tableaudit.llm.extraction.features import Forest
from tableaudit.llm.extraction.layouts import MAIN_LETTER, LayoutGenerator
from tableaudit.llm.extraction.main_text import decode, extract_main_texts
from tableaudit.llm.jobs import page_texts
from tableaudit.llm.tables import read_table
from tests.llm.corpus import make_random_text, with_conflicting_columns
from tests.support.comparing import collect_by_key, collect_row_multiset, sql_rows

FIRST = make_random_text(1, 60)
SECOND = make_random_text(2, 25)
CHATTER = make_random_text(3, 150)
TITLE = "<h1>The title</h1>"
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><p>{SECOND}</p>"
MAIN_TEXT = f"The title\n\n{FIRST}\n\nPart two\n\nYes.\n\n{SECOND}"
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a><li><a href="/us">About</a></ul>'
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{TITLE}</header>{BODY}
        <footer>Filed under things</footer></article><aside><p>{CHATTER}</p></aside></main><footer>Legal</footer>""",
    "named divs": f"""<div id="cookieBar">We use cookies.</div><div class="topMenu">{LINKS}</div><div id="content">
        {TITLE}<div class="post-body">{BODY}</div></div><div id="sidebar"><p>{CHATTER}</p></div>""",
    "nameless divs": f"<div><div class=x2>{LINKS}</div><div class=x3>{TITLE}{BODY}</div><div>{LINKS}</div></div>",
    "nothing named": f"<div>We use cookies.</div><div><div>{TITLE}{BODY}</div></div><div>&copy; 2020 Someone</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td class=footer>All rights reserved</table>",
    "long comments": f"""<article>{TITLE}{BODY}</article><section id="comments"><h2>Comments</h2>
        {f"<article><p>{CHATTER}</p></article>" * 40}</section>""",
    "clutter inside": f"""<article>{TITLE}<div class="share">{LINKS}</div><div class="ad-slot">Buy this now.</div>{BODY}
        <form><p>Get our letter.</p><label>Address</label><input><button>Send</button></form>
        <div class="comments"><div class="comment"><p>{CHATTER}</p></div></div></article>""",
    "misleading wrapper": f"""<body class="no-sidebar"><form><div class="page has-sidebar"><nav>{LINKS}</nav>
        <article>{TITLE}{BODY}</article><div class="sidebar">{CHATTER}</div></div></form></body>""",
    "tagged article": f"""<nav>{LINKS}</nav><article class="post tag-social has-comments">{TITLE}{BODY}</article>
        <footer>Legal</footer>""",
    "unnamed clutter": f"""<div class="x1">We use cookies on this site.</div><article>{TITLE}{BODY}</article>
        <div class="x2"><h3>From our readers</h3><p>{SECOND}</p></div><div>Copyright 2020 Someone</div>""",
    "roles": f"""<div role="banner"><p>A site about things</p></div><div role="navigation">{LINKS}</div>
        <div role="main">{TITLE}{BODY}</div><div role="complementary"><p>{CHATTER}</p></div>""",
    "marked paragraphs": f"""<main><p class="notice">We are moving soon.</p><article>{TITLE}<span class="ad">Buy.</span>
        {BODY}<p class="advert">Buy more.</p><aside>{SECOND}</aside></article>
        <ol class="comment-list"><li><p>{CHATTER}</p></li></ol></main>""",
    "bare": f"{TITLE}{BODY}",
}


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    return fit_extractor(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(classifier, layout):
    assert list(extract_main_texts([LAYOUTS[layout]], classifier)) == [MAIN_TEXT]


TOPICS = [
    "Discussion",
    "Side effects",
    "Social history",
    "Binary search",
    "Immune response",
    "Related work",
]
TOPICS += ["Cookie dough", "Legal status", "Celestial navigation", "Market share"]
PARTS = {
    **{
        markup.format(topic.lower().replace(" ", "-"), topic, SECOND): [topic, SECOND]
        for markup in (
            '<section id="{}"><h2>{}</h2><p>{}</p></section>',
            '<h2 id="{}">{}</h2><p>{}</p>',
        )
        for topic in TOPICS
    },
    f'<section id="side-effects"><p>{SECOND}</p></section>': [SECOND],
    '<table><tr class="header"><th>Dose<th>Rate<tr class="odd"><td>5<td>7</table>': [
        "Dose",
        "Rate",
        "5",
        "7",
    ],
    '<h2>Sources</h2><ul><li><a href="/a">A study</a><li><a href="/b">Book</a></ul>': [
        "Sources",
        "A study",
        "Book",
    ],
    '<p>It rained <span class="advert">Buy an umbrella!</span> all day.</p>': [
        "It rained all day."
    ],
    '<p>Read on.<a class="sponsored-link" href="/x">Our partner</a></p>': ["Read on."],
    '<p>Type the <b class="search-term">word</b>s.</p>': ["Type the words."],
    '<pre>x = 1 <span class="comment"># one</span></pre>': ["x = 1 # one"],
    f'<section id="comments"><h2>Comments</h2><p>{CHATTER}</p></section>': [],
    f'<section id="discussion"><h2>Discussion</h2><div class="comment"><p>{CHATTER}</p></div></section>': [],
    f'<section id="related-posts"><h2>Related posts</h2>{LINKS}</section>': [],
    '<div id="cookie-notice"><h2>Cookie notice</h2><p>We use cookies.</p></div>': [],
}


@pytest.mark.parametrize("part", PARTS, ids=lambda part: part[:40])
def test_boilerplate_keyword_in_id_or_class_drops_only_actual_boilerplate(
    classifier, part
):
    page = f"<nav>{LINKS}</nav><article>{TITLE}{BODY}{part}</article><footer>Legal</footer>"
    assert list(extract_main_texts([page], classifier)) == [
        "\n\n".join([MAIN_TEXT, *PARTS[part]])
    ]


def test_unseen_generated_layouts_are_extracted_exactly(classifier):
    generator = LayoutGenerator(seed=1)
    pages = [generator.page() for _ in range(500)]

    def get_expected_text(nodes):
        is_main = [MAIN_LETTER in node.text for node in nodes]
        block_indices = (
            i for i, node in enumerate(nodes) if node.tag == TEXT and is_main[i]
        )
        return "\n\n".join(
            get_block_text(nodes[i], is_main[i + 1 :]) for i in block_indices
        )

    expected = [get_expected_text(parse(page)) for page in pages]
    assert sum(
        map(str.__eq__, extract_main_texts(pages, classifier), expected)
    ) >= 0.97 * len(pages)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a \n\t b&nbsp;c<br>d </p>", ["a b c d"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F511; &copy AT&T",
            ["<b> &amp; é\U0001f511 © AT&T"],
        ),
        (
            "<p>un<b>bro<i>ken</b></i> <a href=x>link</a><p><b>next<p>last",
            ["unbroken link", "next", "last"],
        ),
        (
            "<div>before<p>inside</p>after<hr>below</div>",
            ["before", "inside", "after", "below"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><button><div>d</div></button>e",
            ["be"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul></span></div><table><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "<p title='a > b'>c < d<svg><path/><text>e</text></svg><img alt=f> g<a hre",
            ["c < d g"],
        ),
        pytest.param(
            f"&#{'9' * 5_000};{'<a b=<!--' * 100_000}",
            ["\N{REPLACEMENT CHARACTER}"],
            id="hostile",
        ),
    ],
)
def test_parses_markup_into_plain_text_blocks(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> </div> <div> <a> <svg> <![ <!-- < > &# x <p/> <hr>".split()
        )
    )
)
def test_handles_malformed_html(classifier, fragments):
    [text] = extract_main_texts(["".join(fragments)], classifier)
    assert text == text.strip()


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(-5, 5)), min_size=1, max_size=7)
)
def test_decode_finds_most_likely_consistent_labeling(nodes):
    forest = Forest.of(
        [[Node("div", parent % max(i, 1)) for i, (parent, _) in enumerate(nodes)]]
    )
    log_odds = np.array([odds for _, odds in nodes])
    candidate_masks = map(np.array, product([False, True], repeat=len(nodes)))
    best_score = max(
        log_odds[mask].sum()
        for mask in candidate_masks
        if mask[forest.parent[mask]].all()
    )
    mask = decode(forest, log_odds)
    assert mask[forest.parent[mask]].all() and log_odds[mask].sum() == best_score


def test_trees_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (3, 4_000))
    labels = features[0] * features[1] > 0
    predicted = (
        fit_trees(features[:, :3_000], labels[:3_000]).log_odds(features[:, 3_000:]) > 0
    )
    assert np.mean(predicted == labels[3_000:]) > 0.95


def test_handles_edge_case_rows(frame, classifier):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{SECOND}' * 15_000}</article>"
    nested_page = f"{'<div>' * 3_000}<article>{TITLE}{BODY}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, long_page),
        (5, nested_page),
        *[(None, "Just text.")] * 2,
    ]
    result = extract_main_text(
        with_conflicting_columns(frame("page_id long, html string", rows), "text"),
        classifier,
    )
    expected = {
        (1, ""): 1,
        (2, ""): 1,
        (3, ""): 1,
        (4, "\n\n".join([SECOND] * 15_000)): 1,
        (5, MAIN_TEXT): 1,
    }
    assert collect_row_multiset(result, "page_id", "text") == {
        **expected,
        (None, "Just text."): 2,
    }


def test_empty_input_returns_no_rows(frame):
    pages = frame("html string", [])
    assert extract_main_text(pages, fit_extractor(pages, generated_pages=20)).isEmpty()


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    def get_expected_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        return text, len(text)

    expected = {
        page_id: get_expected_article(page)
        for page_id, _, page in sql_rows(sample_dir, "FROM pages")
    }
    assert (
        collect_by_key(page_texts(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )
