import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimlake.llm.extraction import (
    Weights,
    find_max_subarray,
    extract_main_text,
    learn_weights,
    main_text,
)
from tests.llm.corpus import make_df, generate_prose, with_conflicting_columns
from tests.results import sort_rows, rows

LONG_TEXT = " ".join(generate_prose(0, 30).split())


def make_page(seed, wrapper_tag):
    """Return a synthetic HTML page and its main text. Some boilerplate has no identifying tag, class or ID."""
    rng = random.Random(seed)

    def make_text(min_words, max_words):
        return " ".join(
            generate_prose(
                rng.getrandbits(32), rng.randint(min_words, max_words)
            ).split()
        )

    links = "".join(f'<li><a href="/x">{make_text(1, 3)}</a>' for _ in range(6))
    blocks = [
        make_text(2, 8),
        *(make_text(20, 60) for _ in range(rng.randint(2, 6))),
        make_text(1, 30),
    ]
    body = [f"<p>{block}</p>" for block in blocks[1:]]
    body.insert(
        1, rng.choice(["", f'<div class="ad-slot"><p>{make_text(5, 30)}</p></div>'])
    )
    html = (
        f"<html><head><title>{make_text(3, 6)}</title></head><body><div><ul>{links}</ul></div>"
        f'<div id="cookie-notice">{make_text(20, 40)}</div><{wrapper_tag}><h1>{blocks[0]}</h1>{"".join(body)}</{wrapper_tag}>'
        f'<section class="comments"><article><p>{make_text(50, 200)}</p></article></section>'
        f"<div><ul>{links}</ul></div><div>{make_text(3, 12)}</div></body></html>"
    )
    return html, "\n".join(blocks)


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&#233;\n\t c</p><p>d<b>e</b> 1 < 2", "a & bé c\nde 1 < 2"),
        (
            '<script>"</p> x y z"</script><!-- <p>x y --><P title="a>b">one two<STYLE>x y z',
            "one two",
        ),
        (f'<p class="notice">x y<p><a href=x>See</a> {LONG_TEXT}', f"See {LONG_TEXT}"),
        (
            f'<body class="sidebar"><form><article><header><h1>{LONG_TEXT}</h1></header><p>{LONG_TEXT}',
            f"{LONG_TEXT}\n{LONG_TEXT}",
        ),
        (f"<nav>{LONG_TEXT}</nav><footer>{LONG_TEXT}</footer>", ""),
        ("<a " * 50_000, ""),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        (f"<p>a &#{'9' * 5000}; &#{'0' * 5000}233;", "a \ufffd é"),
        (
            f'<p>{LONG_TEXT}</p><iframe src="x"/><p>{LONG_TEXT}</p>',
            f"{LONG_TEXT}\n{LONG_TEXT}",
        ),
    ],
    ids=range(9),
)
def test_handles_malformed_and_edge_case_markup(html, text):
    assert main_text(html, Weights()) == text


ARTICLE_HTML = f"<h1>A headline</h1><p>{LONG_TEXT}</p>"
BOILERPLATE_TEXT = " ".join(generate_prose(1, 20).split())

LAYOUTS = {
    "form around the page": f"<form><nav>{BOILERPLATE_TEXT}</nav><div>{ARTICLE_HTML}</div><footer>{BOILERPLATE_TEXT}</footer></form>",
    "frame named for its sidebar": f'<div id="content-sidebar-wrap">{ARTICLE_HTML}<div class="sidebar">{BOILERPLATE_TEXT}</div></div>',
    "two frames": f'<form><div class="page sidebar-left"><aside><h1>{BOILERPLATE_TEXT}</h1></aside><article>{ARTICLE_HTML}',
    "comments in a frame": f'<form><article>{ARTICLE_HTML}</article><div class="comments"><article>{LONG_TEXT} {LONG_TEXT}',
    "main by role": f'<div class="nav-layout"><div role="main">{ARTICLE_HTML}</div>{BOILERPLATE_TEXT}</div>',
    "state in a class": f'<article class="post comments-open share-enabled">{ARTICLE_HTML}</article>',
    "header of main": f"<header>{BOILERPLATE_TEXT}</header><main><header><h1>A headline</h1></header><p>{LONG_TEXT}</p></main>",
    "sidebar with a headline": f'<div class="sidebar"><h1>More</h1><p>{BOILERPLATE_TEXT}</p></div><div>{ARTICLE_HTML}</div>',
    "camel case": f'<div>{ARTICLE_HTML}</div><div id="readerComments"><p>{LONG_TEXT} {LONG_TEXT}</p></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_distinguishes_boilerplate_from_article_wrappers(layout):
    weights = learn_weights(
        [f"<article><header><h1>A headline</h1></header><p>{LONG_TEXT}</p></article>"]
        * 200
    )
    assert main_text(LAYOUTS[layout], weights) == f"A headline\n{LONG_TEXT}"


def test_learned_weights_generalize_to_unlabelled_pages():
    weights = learn_weights([make_page(seed, "article")[0] for seed in range(100)])
    assert all(
        (weight < 0) == feature.startswith("<") for feature, weight in weights.items()
    )
    held_out = [
        make_page(seed, wrapper_tag)
        for seed in range(100, 200)
        for wrapper_tag in ("article", "div")
    ]
    assert sum(
        main_text(html, weights) == text for html, text in held_out
    ) >= 0.97 * len(held_out)


def test_training_on_labelled_pages_corrects_default_weights():
    html = f"<article><p>{LONG_TEXT}</p></article><center>{LONG_TEXT}</center>"
    assert main_text(html, Weights()) != LONG_TEXT
    assert main_text(html, learn_weights([html] * 20)) == LONG_TEXT


def test_extracts_text_from_edge_case_pages_and_preserves_columns(spark):
    large_text = " ".join(generate_prose(1, 100_000).split())
    cases = [(1, *make_page(1, "article"))] * 2 + [
        (None, *make_page(2, "div")),
        (3, None, ""),
        (4, "", ""),
        (5, large_text, large_text),
    ]
    schema = "page_id long, html string"
    result = extract_main_text(
        with_conflicting_columns(
            make_df(spark, [case[:2] for case in cases], schema), "text"
        )
    )
    assert rows(result, "page_id", "text", "row") == sort_rows(
        (page_id, text, "mine") for page_id, _, text in cases
    )
    assert rows(extract_main_text(make_df(spark, [], schema))) == []
