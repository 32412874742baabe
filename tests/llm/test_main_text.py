"""Tests for main text extraction on sample pages and synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from sshsift.llm.jobs import page_texts, read_corpus_table
from sshsift.llm.main_text import extract_main_text, main_texts, train_extractor
from sshsift.llm.page_composer import compose_page
from sshsift.llm.tree_crf import Forest, TreeCrf, crf_loss
from tests.builders import values
from tests.llm.corpus import make_df, prose
from tests.llm.unseen_layouts import ARTICLE, TITLE, UNSEEN_LAYOUTS

BLOCKS = [
    "A headline",
    f"{prose(1)}.",
    "Yes.",
    f"{prose(2, 30)}.",
    "first item",
    "second item",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "<p>{}<p>{}</p><p>{}</p><ul><li>{}<li>{}</ul>".format(*BLOCKS[1:])
STORY = HEADLINE + PARAGRAPHS
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 3)}</a></li>' for n in range(6))
USER_COMMENTS = "".join(
    f"<div><b>{prose(n, 2)}</b><p>{prose(n, 90)}.</p></div>" for n in range(10, 30)
)
BLURB = f"<p>{prose(4, 40)}.</p>"
OPENING = f"{HEADLINE}<p>{BLOCKS[1]}</p>"
ENDING = "".join(f"<p>{text}</p>" for text in BLOCKS[3:])
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{BLURB}</header><nav><ul>{LINKS}</ul></nav><main>
        <article>{STORY}<footer>{BLURB}</footer></article><section id="comments">{USER_COMMENTS}
        </section></main><aside>{BLURB}</aside><form><label>{prose(5)}</label></form>""",
    "classes": f"""<div class="cookie-notice">{BLURB}</div><div class="page has-sidebar">
        <div class="postBody">{STORY}<div class="ad">{prose(5)}.</div></div>
        <div id="sidebar">{BLURB * 3}</div><div class="comments">{USER_COMMENTS}</div></div>""",
    "nameless": f"""<div class="x1"><ul>{LINKS}</ul></div><div><div class="x2">{STORY}</div>
        <div class="x3">{BLURB}<ul>{LINKS}</ul></div></div><div>&copy; {prose(6, 9)}</div>""",
    "table": f"""<form><table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>{prose(7, 5)}</table>
        </form>""",
    "apart": f"""<div id="top"><ul>{LINKS}</ul></div><div class="entry"><header>{HEADLINE}</header>
        <div class="entry-content">{PARAGRAPHS}</div></div><div>{USER_COMMENTS}</div>""",
    "divs": "<div><div>{}</div></div>".format("</div><div>".join(BLOCKS))
    + f"<ul>{LINKS}</ul>",
    "nested": f"""<article>{STORY}<aside>{BLURB}</aside><div class="share">{LINKS}</div>
        <p hidden>{prose(8)}</p><div class="comment-list"><article>{USER_COMMENTS}</article></div>""",
    "replies inside": f"<article>{STORY}<section><article>{BLURB}</article></section></article>",
    "replies beside": f"<main><article>{STORY}</article><article>{USER_COMMENTS}</article></main>",
    "announced": f"<div>{STORY}<div><h3>20 Comments</h3>{USER_COMMENTS}</div></div>",
    "teaser": f'<div class="post">{STORY}</div><article><h3>Read on</h3>{BLURB}</article>',
    "cut up": f"""<div class="x1">{HEADLINE}<p>{BLOCKS[1]}</div><div class="x2">{prose(5, 9)}</div>
        <div class="x1"><p>{"<p>".join(BLOCKS[2:])}</div><div class="x1">{prose(6, 4)}</div>""",
    "section header": f"""<article>{HEADLINE}<p>{BLOCKS[1]}<section><header><h2>{BLOCKS[2]}</h2>
        </header><p>{"<p>".join(BLOCKS[3:])}</section></article>""",
    "topics": f'<article class="post tag-social"><h2>{BLOCKS[0]}</h2>{PARAGRAPHS}</article>',
    "discussion section": f"""<nav>{LINKS}</nav><article>{OPENING}<section id="discussion">
        <h2>{BLOCKS[2]}</h2>{ENDING}</section></article>""",
    "side effects section": f"""<article>{OPENING}<section id="side-effects"><h2>{BLOCKS[2]}</h2>
        {ENDING}</section></article><footer>{BLURB}</footer>""",
    "plain siblings": f"""<div><ul>{LINKS}</ul></div><div>{OPENING}</div>
        <div><p>{BLOCKS[2]}</p>{ENDING}</div>""",
    "bare comments": f"<article>{STORY}<h2>Comments</h2>{BLURB}<p>{prose(9, 12)}!</p></article>",
    "inline advert": f"""<article>{HEADLINE}<p>{BLOCKS[1]} <span class="ad">{prose(5, 6)}!</span>
        <p><span class="first">{BLOCKS[2]}</span></p>
        <span class="ad">{prose(6, 5)}</span>{ENDING}""",
}


@pytest.fixture(scope="module")
def general_model(session):
    return train_extractor(make_df(session, "pages", []))


@pytest.fixture(scope="module", params=["general", "with the sample"])
def extract(request, session, sample, general_model):
    pages = read_corpus_table(session, sample, "pages")
    model = general_model if request.param == "general" else train_extractor(pages)
    return lambda page: main_texts(model, 0.5, [page])["text"][0]


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 3])
    depths = np.array([0, 1, 1, 2, 2, 3])
    features = rng.integers(0, 9, size=(6, 4))
    params = rng.normal(size=(9 + 3) * 3)
    tree = Forest(parents, depths, np.full(6, 4), features.ravel())
    model = TreeCrf.at(params, 3)
    labellings = np.array(list(product(range(3), repeat=6)))
    scores = model.node_weights[features].sum(axis=1)[range(6), labellings].sum(axis=1)
    scores += model.edge_weights[labellings[:, parents[1:]], labellings[:, 1:]].sum(
        axis=1
    )
    expected = np.tensordot(
        np.exp(scores) / np.exp(scores).sum(), np.eye(3)[labellings], axes=1
    )

    marginals = model.marginals(Forest.of([tree, tree]))
    assert marginals.nodes == pytest.approx(np.vstack([expected, expected]))
    assert marginals.log_partition == pytest.approx(2 * np.log(np.exp(scores).sum()))
    assert marginals.edges.sum(axis=0) == pytest.approx(2 * expected[1:].sum(axis=0))

    loss_fn = crf_loss(tree, labellings[500], 3)
    loss, gradient = loss_fn(params)
    assert loss == pytest.approx(np.log(np.exp(scores).sum()) - scores[500])
    finite_diffs = [
        (loss_fn(params + 1e-6 * step)[0] - loss) / 1e-6 for step in np.eye(len(params))
    ]
    assert gradient == pytest.approx(finite_diffs, abs=1e-4)


def test_precision_and_recall_on_layouts_held_out_from_feature_design(extract):
    title = f"<title>{TITLE}</title>"
    texts = {name: extract(title + page) for name, page in UNSEEN_LAYOUTS.items()}
    blocks = [block for text in texts.values() for block in text.split("\n\n")]
    correct_chars = sum(len(block) for block in blocks if block in ARTICLE)
    precision = correct_chars / len("".join(blocks))
    recall = correct_chars / len("".join(ARTICLE) * len(texts))
    failed_layouts = [
        name for name, text in texts.items() if text != "\n\n".join(ARTICLE)
    ]
    assert min(precision, recall) >= 0.95 and len(failed_layouts) <= 2


def test_edge_potentials_improve_exact_match_rate(general_model):
    def exact_match_rate(model: TreeCrf) -> float:
        texts = main_texts(model, 0.5, list(pages))["text"]
        return np.mean(
            [
                set(text.split("\n\n")) == set(expected)
                for text, expected in zip(texts, blocks)
            ]
        )

    pages, blocks = zip(*map(compose_page, range(100_000, 100_200)))
    node_only_model = TreeCrf(general_model.node_weights, np.zeros((3, 3)))
    assert (
        exact_match_rate(general_model) > 0.8 > 0.5 > exact_match_rate(node_only_model)
    )


def test_distributed_training_matches_local_training(spark):
    kwargs = {
        "pages": make_df(spark, "pages", []),
        "composed_pages": 20,
        "iterations": 2,
    }
    local = train_extractor(**kwargs)
    distributed = train_extractor(**kwargs, local_bytes=0)
    assert local.edge_weights.any()
    np.testing.assert_allclose(distributed.node_weights, local.node_weights, atol=1e-9)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layouts_not_in_training_set(extract, layout):
    assert extract(f"<html><body>{LAYOUTS[layout]}</body></html>") == "\n\n".join(
        BLOCKS
    )


def test_decodes_entities_once_and_normalizes_whitespace(extract):
    page = """<article><header><h1> R&amp;D </h1></header><script>a = "</p>";</script><!-- note -->
        <p>un<b>broken</b>\n\t&amp;lt; &#x1F600;<br>next <a href=x>link</a> and on
        <style>p{}</style>"""
    assert extract(page) == "R&D\n\nunbroken &lt; 😀 next link and on"


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            [
                *"<p> </p> <li> <div <a href> </div> <![x <!-- <svg> <td> <title> &# é \0".split(
                    " "
                )
            ]
            + ["9" * 5000, "<span class=a>", "</span>", "<b hidden>"]
        )
    )
)
def test_handles_malformed_html(general_model, fragments):
    assert len(main_texts(general_model, 0.5, ["".join(fragments)])["text"]) == 1


def test_training_on_labels_corrects_general_model_errors(spark, general_model):
    def make_page(n: int) -> tuple[str, str]:
        items = [prose(10 * n + k, 4) for k in range(4)]
        items_html = "".join(f'<li><a href="/">{item}</a>' for item in items)
        return f"<div>{prose(n, 20)}.</div><ul>{items_html}</ul>", "\n\n".join(items)

    labelled_df = make_df(
        spark, "html string, truth string", [*map(make_page, range(60)), (None, None)]
    )
    held_out, expected = make_page(99)
    assert main_texts(general_model, 0.5, [held_out])["text"] != [expected]
    assert main_texts(train_extractor(labelled_df, "truth"), 0.5, [held_out])[
        "text"
    ] == [expected]


def test_handles_null_empty_large_deeply_nested_and_duplicate_pages(
    spark, general_model
):
    lines = [f"line {n}." for n in range(30_000)]
    large_html = "<article><p>" + "<p>".join(lines)
    nested_html = "<div>" * 5000 + f"<main>{BLURB}"
    htmls = [None, "", f"<nav>{LINKS}</nav>", large_html, nested_html]
    pages = make_df(
        spark,
        "pages",
        [*((n, None, page) for n, page in enumerate(htmls)), (4, "", nested_html)],
    )
    texts = [
        text
        for _, text in values(
            extract_main_text(pages, general_model), "page_id", "text"
        )
    ]
    assert texts == ["", "", "", "\n\n".join(lines), *[f"{prose(4, 40)}."] * 2]


def test_extracts_exact_article_from_every_sample_page(spark, sample):
    expected = []
    for page in pq.read_table(f"{sample}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<b>|<br>", "", block) for block in re.split("</?p>|</?h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(page_texts(spark, sample)) == sorted(expected)
