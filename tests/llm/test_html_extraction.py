"""Tests for HTML main text extraction. The pages and reader comments defined here are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.corpus import read_table
from doorstep.llm.html_blocks import leaf_blocks
from doorstep.llm.html_extraction import (
    extract_block_features,
    extract_main_text,
    train_labeller,
)
from doorstep.llm.lstm import UNLABELLED, BiLstm, Sequences
from doorstep.llm.page_layouts import made_up_page
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, THIRD, OTHER = (" ".join(random_words(seed, 45)) for seed in range(4))
ARTICLE = f"<h1>The title</h1><p>{FIRST}<h2>Part two</h2><p>{SECOND}</p><p>Yes.</p><p>{THIRD}</p>"
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About us</a></ul>"
)
FOOTER = f"<footer><p>{OTHER}</footer>"


def wrap_in_divs(text: str) -> str:
    return f"<div class=row><div class=text><p>{text}</div></div>"


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}
        <section id=comments><article><p>{OTHER}</article></section></article>
        <aside><p>{OTHER}</aside></main><form><label>Your name</label></form><footer>{OTHER}""",
    "classes": f"""<div class="page has-sidebar"><div id=cookieBar>We use cookies. {OTHER}</div>
        <div class=top-menu>{LINKS}</div><div class=post-body>{ARTICLE}<div class=ad>{OTHER}</div>
        </div><div class=user-comments><div class=content>{OTHER}</div></div></div>""",
    "bare": f"""<div>{LINKS}</div><div><div>{ARTICLE}</div><div><h3>Comments</h3>
        <div><div>Kim says:</div><p>{OTHER}</p><a href=#>Reply</a></div></div></div>
        <div>All rights reserved. <a href=/p>Privacy</a></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}</table><div><a href=/p>Privacy</a></div>",
    "page-wide form": f"<form><nav>{LINKS}</nav><div id=content>{ARTICLE}</div></form>",
    "nothing else": ARTICLE,
    "topics as classes": f"""<nav>{LINKS}</nav><article class="post category-social tag-ads">
        {ARTICLE.replace("h1", "h2")}</article>{FOOTER}""",
    "wrapper named after its sidebar": f"""<div class=content-sidebar-wrap><main>
        {ARTICLE.replace("h1", "h2")}</main><aside><p>{OTHER}</aside></div>{FOOTER}""",
    "unnamed article in a form": f"<form><nav>{LINKS}</nav><div>{ARTICLE}</div>{FOOTER}</form>",
    "names run together": f"""<article>{ARTICLE}<div class=adbox><p>{OTHER}</div>
        <div class=usercomments><p>{OTHER}</div></article><div id=cookiebar><p>{OTHER}</div>""",
    "unclosed link": f"<nav><a href=/>Home</nav><article>{ARTICLE}</article>{FOOTER}",
    "anchored heading": f"<article>{ARTICLE}</article>{FOOTER}".replace(
        "<h2>", '<h2 id=social-life class=section-header><a href="#social-life">'
    ),
    "boxed paragraphs": f"<nav>{LINKS}</nav><div id=content><h1>The title</h1>{wrap_in_divs(FIRST)}"
    f"<h2>Part two</h2>{wrap_in_divs(SECOND)}{wrap_in_divs('Yes.')}{wrap_in_divs(THIRD)}</div>{FOOTER}",
}


@pytest.fixture(scope="module")
def labeller(spark, medium_data) -> BiLstm:
    return train_labeller(read_table(spark, medium_data, "pages"))


def main_text(labeller: BiLstm, page: str) -> list[str]:
    blocks = leaf_blocks(page)
    return [
        b.text
        for b, logit in zip(blocks, labeller.logits(extract_block_features([blocks])))
        if logit > 0
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> \n c<br>d&nbsp;&lt;p&gt;&#233;<p>e", ["ab c d <p>é", "e"]),
        (
            '<title>t</title><script>"</p><p>x"</script><STYLE>p{}</STYLE><!-- <p>y -->z',
            ["z"],
        ),
        (
            "<div title='a>b'>1 < 2<div>inner</div>tail</div>",
            ["1 < 2", "inner", "tail"],
        ),
        (
            "<p>a<span hidden>b</span>c<div style='display: none'><p>d</div>e",
            ["ac", "e"],
        ),
        ("</div></p>a<svg/>b<a href='cut off", ["ab"]),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["\ufffdA"]),
        (
            "<div>a<video><source src=v>No video</video>b<audio>No sound</div>c",
            ["ab", "c"],
        ),
    ],
    ids=["inline", "unseen", "nested", "hidden", "broken", "references", "fallback"],
)
def test_leaf_blocks(page, expected):
    assert [block.text for block in leaf_blocks(page)] == expected


@given(
    st.lists(
        st.sampled_from([*"<>/&'\"= a", "p", "li", "td", "<!--", "script", " class=ad"])
    )
)
@settings(deadline=None, max_examples=300)
def test_features_are_finite_for_arbitrary_markup(parts):
    assert np.isfinite(
        extract_block_features([leaf_blocks("".join(parts))]).features
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(3, width=2, dtype=np.float64)
    sequences = Sequences(rng.normal(size=(8, 3)), np.array([0, 2, 2, 7, 8]))
    labels = np.array([1, 0, 1, UNLABELLED, 0, 0, 1, 1])

    def compute_loss() -> float:
        logits = model.logits(sequences)
        return (np.logaddexp(0, logits) - labels * logits)[labels != UNLABELLED].mean()

    for name, gradient in model.gradients(sequences, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            model.weights[name][index] -= 1e-7


def test_context_is_bidirectional_and_does_not_cross_sequences():
    model = BiLstm(1, dtype=np.float64)
    offsets = np.array([0, 5, 7])
    baseline, perturbed = (np.eye(7)[:, [2]] * value for value in (0, 1))
    changed = model.logits(Sequences(perturbed, offsets)) != model.logits(
        Sequences(baseline, offsets)
    )
    assert changed.tolist() == [True] * 5 + [False] * 2


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(labeller, layout):
    expected = ["The title", FIRST, "Part two", SECOND, "Yes.", THIRD]
    assert main_text(labeller, LAYOUTS[layout]) == expected


def test_block_label_accuracy_on_unseen_synthetic_pages(labeller):
    pages, labels = zip(*map(made_up_page, range(10_000, 10_300)))
    assert (
        np.mean(
            (labeller.logits(extract_block_features(pages)) > 0)
            == np.concatenate(labels)
        )
        > 0.99
    )


def test_extracts_exact_article_text_from_unseen_sample_pages(
    spark, large_data, labeller
):
    def extract_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, texts))

    pages = read_table(spark, large_data, "pages")
    expected = [
        (page_id, extract_article(page))
        for page_id, page in collect_sorted(pages, "page_id", "html")
    ]
    assert (
        collect_sorted(extract_main_text(pages, labeller), "page_id", "text")
        == expected
    )


def test_handles_edge_case_pages(cluster, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 5000}</article><footer>The end</footer>"
    nested_page = f"<article>{'<div>' * 20_000}<p>{FIRST}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", long_page),
        (4, "u", nested_page),
    ]
    pages = with_conflicting_columns(
        make_dataframe(cluster, [*rows, (None, "u", ARTICLE)], PAGE_SCHEMA)
    )
    assert collect_sorted(
        extract_main_text(pages, labeller), "page_id", "url", "text"
    ) == [
        *[(1, None, ""), (2, "u", ""), (2, "u", "")],
        *[(3, "u", "\n".join([FIRST] * 5000)), (4, "u", FIRST)],
    ]
