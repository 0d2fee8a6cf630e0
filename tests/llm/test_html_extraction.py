import html
import itertools
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from geocloak.llm import jobs
from geocloak.llm.html_extraction import (
    PageBatch,
    extract_article_text,
    extract_main_text,
    fit_extractor,
    sample_training_pages,
)
from geocloak.llm.page_layouts import composed_page
from geocloak.llm.page_trees import parse_page
from geocloak.llm.tree_model import Forest, TreeModel
from tests.llm.made_up import sort_rows, generate_text, table

# All pages in this file are synthetic test data.
A = generate_text(1, 80)
B = generate_text(2, 60)
C = generate_text(3, 150)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
LAYOUTS = {
    f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><h1>Title</h1><p>{A}<p>Yes.<div class='ad-slot'>{C}</div>"
    f"<ul><li>one<li>two</ul><form><p>{C}</form></main><aside><p>{C}</aside>"
    f"<section id=comments><article><p>{C}</article></section><footer>{C}": f"Title\n\n{A}\n\nYes.\n\none\n\ntwo",
    f"<div class='with-sidebar'><div class=cookieNotice>{B}</div><div class=post><h1>T</h1><p>{C}</p>"
    f"<p hidden>{A}</p><p>see <a href=x>this</a></div></div>": f"T\n\n{C}\n\nsee this",
    f"<div>{NAV_LINKS_HTML}</div><div><p>{A}</p><p>No.</p><p>{B}</p></div><div>{NAV_LINKS_HTML}</div>": f"{A}\n\nNo.\n\n{B}",
    f"<article class='post tag-legal has-comments'><h2>T</h2><p>{A}</article><div id=comments><p>{C}": f"T\n\n{A}",
    f"<article><p>{A} <span class=ad>Buy <span>this</span> now</span><p class=css-1ad2f>{B}": f"{A}\n\n{B}",
    f"<div class=post><p>{A}</p><button><div>Like</div> it</button><p>{B}</p></div><p>{C}": f"{A}\n\n{B}",
    "<article><p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp; x\n\ty": "a&b <i> é😀 x y",
    "<article><p>y<b>z</b><br>w<script>'</p>'</script>!": "yz w!",
    "<article>" + f"<p>{A}" * 5000: "\n\n".join([A] * 5000),
    "<article>" + "<div>" * 5000 + A: A,
    f"<nav>{NAV_LINKS_HTML}</nav><script>{A}": "",
    f"<article class='post comments-open'><h2>T</h2><p>{A}<p>{B}</article>": f"T\n\n{A}\n\n{B}",
    f"<div class='layout sidebar-right'><article><h2>T</h2><p>{A}<p>{B}</article></div>": f"T\n\n{A}\n\n{B}",
    f"<div><h1>T</h1><div class=post-date>3 May</div><p>{A}<p>{B}</div>": f"T\n\n3 May\n\n{A}\n\n{B}",
    f"<div><h1>T</h1><p>{A}<p>{B}</div><div class=next-post><a href=x>Next one</a></div>": f"T\n\n{A}\n\n{B}",
    f"<form><h2>T</h2><p>{A}<p>{B}</form>": f"T\n\n{A}\n\n{B}",
    f"<article><p>{A}</p><section id=social-history><h2>T</h2><p>{B}</section></article>": f"{A}\n\nT\n\n{B}",
    f"<article><p>{A}<h2 id=binary-search>T</h2><p>{B}</article>": f"{A}\n\nT\n\n{B}",
    f"<article><header><h1>T</h1></header><p>{A}<p>{B}</article>": f"T\n\n{A}\n\n{B}",
    f"<main><article><h1>T</h1><p>{A}</article><div class=responses><p>{B}</div></main>": f"T\n\n{A}",
    f"<div id=content><article><h1>T</h1><p>{A}</article><div id=talk_thread><p>{B}</div></div>": f"T\n\n{A}",
    "": "",
    None: "",
}
FRAGMENTS = [
    *"<>/&#;='\" x9",
    "<p",
    "</p>",
    "<div>",
    "</div>",
    "<!--",
    "<svg>",
    "&#" + "9" * 5000,
]


def pages(spark, htmls):
    return table(spark, [(page,) for page in htmls], html=pa.string())


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    parents, depths, kinds = np.array(
        [[0, 0, 0, 1, 1, 4, 6, 6], [0, 1, 1, 2, 2, 3, 0, 1], [0, 0, 1, 1, 0, 1, 0, 1]]
    )
    features = rng.normal(size=(8, 3))
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    states = np.array(list(itertools.product((0, 1), repeat=8)))
    edge_scores = model.edge_weights[kinds, states[:, parents], states] @ (depths > 0)
    weights = np.exp(states @ features @ model.node_weights + edge_scores)
    node_marginals, edge_marginals = model.marginals(
        Forest(parents, depths), features, kinds
    )
    assert node_marginals == pytest.approx(weights @ states / weights.sum())
    expected_joint = weights @ (states & states[:, parents]) / weights.sum()
    assert edge_marginals[depths > 0, 1, 1] == pytest.approx(expected_joint[depths > 0])


@pytest.mark.parametrize("n_training_pages", [0, 200])
def test_extracts_main_text_from_unseen_layouts(spark, sample_dir, n_training_pages):
    sample_df = sample_training_pages(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), n_training_pages
    )
    model = fit_extractor(sample_df.withColumn("text", extract_article_text("html")))
    actual = (
        pages(spark, [*LAYOUTS, *LAYOUTS])
        .select("html", extract_main_text("html", model))
        .collect()
    )
    assert len(actual) == 2 * len(LAYOUTS)
    assert [text for _, text in actual] == [LAYOUTS[page] for page, _ in actual]
    assert pages(spark, []).select(extract_main_text("html", model)).count() == 0


def test_unseen_layouts_without_semantic_names_require_edge_potentials(spark):
    model = fit_extractor(table(spark, [], html=pa.string(), text=pa.string()))
    htmls, texts = zip(
        *(
            composed_page(seed, telling_names=False)
            for seed in range(10**6, 10**6 + 400)
        )
    )
    holdout = PageBatch(list(map(parse_page, htmls)))

    def compute_accuracy(edge_weights):
        return np.mean(
            np.equal(
                holdout.join(
                    holdout.content(replace(model, edge_weights=edge_weights))
                ),
                texts,
            )
        )

    assert (
        compute_accuracy(model.edge_weights) >= 0.9
        and compute_accuracy(0 * model.edge_weights) < 0.5
    )


def test_trains_on_large_pages(spark):
    def make_example(seed):
        return (
            f"<div><p>{generate_text(seed, 40)}</div><aside>{f'<p>{C}' * 400}</aside>",
            "\n\n".join([C] * 400),
        )

    assert len(make_example(0)[0]) > 300 << 10
    sample_df = sample_training_pages(
        table(
            spark,
            [make_example(1), make_example(2)],
            html=pa.string(),
            text=pa.string(),
        )
    )
    model = fit_extractor(sample_df, n_composed=0)
    assert (
        pages(spark, [make_example(3)[0]])
        .select(extract_main_text("html", model))
        .first()[0]
        == make_example(3)[1]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None, "<article><p>Short one."), (1, "u", None), (1, "u", None)]],
)
def test_job_handles_empty_input_nulls_and_duplicate_rows(spark, tmp_path, rows):
    table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    ).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (page_id, url, *(("Short one.", 10) if html else ("", 0)))
        for page_id, url, html in rows
    ]
    assert sort_rows(jobs.page_main_texts(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


def test_training_labels_determine_extracted_content(spark):
    def make_page(seed):
        return f"<article><p>{generate_text(seed, 30)}</p><div>{generate_text(-seed, 30)}</div><p>End.</p></article>"

    examples = [(make_page(n), f"{generate_text(n, 30)}\n\nEnd.") for n in range(1, 9)]
    labelled_df = table(spark, examples, html=pa.string(), text=pa.string())
    trained, untrained = (
        extract_main_text("html", fit_extractor(df))
        for df in (labelled_df, labelled_df.limit(0))
    )
    texts = pages(spark, [make_page(99)]).select(trained, untrained).first()
    assert [text.count("\n\n") + 1 for text in texts] == [2, 3]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    tree = parse_page("".join(fragments))
    assert all(parent < node for node, parent in enumerate(tree.parents) if node)


def test_job_extracts_article_text_for_each_page(spark, sample_dir):
    def reference_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<b>|<br>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    expected = {
        p["page_id"]: reference_article_text(p["html"])
        for p in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    }
    actual = jobs.page_main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
