import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from echoless.llm import queries
from echoless.llm.html_blocks import page_blocks
from echoless.llm.html_extraction import extract_main_text, train_block_labeller
from echoless.llm.html_layouts import LayoutGenerator
from echoless.llm.lstm import BiLstm
from tests.llm.support import make_documents_df, sorted_row_reprs, with_clashing_columns

# The pages and the reader comment are synthetic.
FIRST = "The river rose overnight, and by morning the lower road was under a foot of brown water."
SECOND = "Crews from the two nearest towns expect to have the bridge open again before the weekend."
STORY = f"<h1>Flood closes road</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
COMMENT = (
    "<p>I drove past there this morning and it looked much worse than in the photo.</p>"
)
PAGES = [
    f"<body><header><h1>Gazette</h1>{MENU}</header><main><article>{STORY}</article>"
    f"<aside>{COMMENT}</aside></main><footer>All rights reserved.</footer>",
    '<body class="has-sidebar"><div id="cookieNotice">We use cookies.</div>'
    f'<div class="post">{STORY}<div class="ad-slot">Buy boots now!</div>'
    f'<section id="comments"><article>{COMMENT}</article>'
    "</section></div><form><p>Sign up for more.</p><button>Go</button></form>",
    f"<article><header><h1>Flood closes road</h1></header><p>{FIRST}<aside>Read also</aside>"
    f"<p>{SECOND}<footer>Filed under weather</footer></article>",
    f'<html><body><div class="x1">{MENU}</div><div class="x2">{STORY}</div><div>{MENU}</div>',
]


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("a <b>bo</b>ld\n move<br>next", ["a bold move", "next"]),
        ("<p>&lt;x&gt; &amp &#233;&nbsp;&am</p><p>&nbsp;</p>", ["<x> & é &am"]),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"]),
        (
            '<title>t</title><SCRIPT>a="</p>"</script ><style>p{}</style>x<!-- <p>y -->z',
            ["xz"],
        ),
        ("<a title='a>b' href=/x>1 < 2</a><img alt=\"<p>\">", ["1 < 2"]),
        (
            '<p hidden>a</p><div style="display: none"><p>b</div><svg><text>c</svg><svg/>d',
            ["d"],
        ),
        ("<ul><li hidden>a<li>b</ul></div></p>c<!-- cut off", ["b", "c"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000 + '<a b="' * 50_001, ["deep"]),
    ],
    ids=[
        "inline",
        "references",
        "long numbers",
        "raw",
        "quotes",
        "hidden",
        "unclosed",
        "huge",
    ],
)
def test_page_blocks_extracts_visible_text(markup, texts):
    assert [block.text for block in page_blocks(markup)] == texts


def test_generated_layouts_have_one_label_per_block():
    generator = LayoutGenerator([FIRST, "<b>"])
    for markup, labels in (generator.page() for _ in range(300)):
        assert len(page_blocks(markup)) == len(labels)


def test_bilstm_gradients_match_finite_differences_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    model = BiLstm.untrained(5, 4, 3, float)
    inputs = 5 * rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def compute_logits() -> np.ndarray:
        return model.logits(model.embed(inputs), offsets)

    for parameter, gradient in zip(
        model.parameters, model.gradients(inputs, offsets, labels)
    ):
        perturbation = 1e-7 * rng.normal(size=parameter.shape)
        baseline = np.logaddexp(0, compute_logits() * (1 - 2 * labels)).mean()
        parameter += perturbation
        loss_delta = (
            np.logaddexp(0, compute_logits() * (1 - 2 * labels)).mean() - baseline
        )
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-15
        )

    baseline = compute_logits()
    inputs[4] += 1
    assert np.flatnonzero(compute_logits() != baseline).tolist() == [2, 3, 4, 5, 6, 7]


def test_handles_unseen_layouts_and_edge_case_rows(spark):
    empty_df = make_documents_df(spark, [], "page_id", "html")
    labeller = train_block_labeller(empty_df)
    expected_text = f"Flood closes road\n{FIRST}\n{SECOND}"
    cases = [
        *((n, page, expected_text) for n, page in enumerate(PAGES)),
        *[(None, PAGES[0], expected_text)] * 2,
        (10, None, ""),
        (11, "", ""),
        (12, f"<nav>{MENU}</nav><footer>Nothing here.</footer>", ""),
        (
            13,
            f"<nav>{MENU}</nav><article>{f'<p>{FIRST}' * 5000}",
            "\n".join([FIRST] * 5000),
        ),
    ]
    pages = with_clashing_columns(make_documents_df(spark, cases, "page_id", "html"))
    actual = (
        extract_main_text(pages, labeller).select("page_id", "html", "text").collect()
    )
    assert sorted_row_reprs(actual) == sorted_row_reprs(cases)
    assert extract_main_text(empty_df, labeller).isEmpty()


def test_extracts_article_text_from_corpus_pages(spark, data_root):
    """Most of these pages are not in the training sample."""
    data_dir, expected = data_root / "sf0.1", {}
    for page in pq.read_table(data_dir / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected[page["page_id"]] = (page["url"], text, len(text))
    actual = queries.page_main_text(spark, str(data_dir)).collect()
    assert {row.page_id: row[1:] for row in actual} == expected
