"""Tests for main text extraction. The sites and pages defined here are synthetic."""

import html
import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.extraction import Wrapper, extract_main_text, induce_wrappers
from shelfcast.llm.page_tree import Node, align_trees, parse
from tests.llm.support import get_test_data_dir, read_test_rows, generate_text
from tests.support.compare import rows_of

SINGLE_PAGE_CASES = {
    "": "",
    "bare &amp; plain": "bare & plain",
    "<P>a\n  b&nbsp;<b>c</b>d<br>e<p>1 &lt; 2 < 3 &#x1F600;<hr>f": "a b cd e\n1 < 2 < 3 😀\nf",
    '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">kept': "kept",
    "<article><header><h1>T</h1></header>a<ul><li>b<li>c</ul>d</article>": "T\na\nb\nc\nd",
    "<article><table><tr><td>a<td>b<tr><td>c</table>d</article>": "a\nb\nc\nd",
    "<header><h1>Site</h1></header><nav>n</nav><article>a</article><aside>s</aside><footer>f</footer>": "a",
    '<article><p>a <span class="ad">buy <span>it</span> now</span>b<form>f</form><div hidden>h</div></article>': "a b",
    '<article>a</article><section id="comments"><article>a much longer reply</article></section>': "a",
    '<form><div class="with-sidebar"><h1>T</h1><p>body</p><div class="sidebar">s</div></div></form>': "T\nbody",
    '<div><a href="/">Home</a> <a href="/b">More</a></div><div>The story.</div>': "The story.",
    '<div class="header">Site</div><div><div class="post-header"><h1>T</h1></div><p>body</div>': "T\nbody",
    '<div><a href="/">Never closed</div><div>The story.</div>': "The story.",
    "<div>" * 5000 + "deep": "deep",
    "<article></article><div>beside</div>": "",
}


def generate_nonsemantic_page(seed: int) -> tuple[str, str]:
    """Return an HTML page without semantic markup and its expected article text."""
    blocks = [
        f"Title {seed}",
        *(generate_text(100 * seed + i, 60) for i in range(2 + seed % 3)),
    ]
    page = f"""
        <div><div>The Daily Example</div><div>Teaser {seed}</div></div>
        <div><div>{generate_text(-1, 40)}</div>
             <div><h2>{blocks[0]}</h2><p>{"<p>".join(blocks[1:])}<p>Tell your friends about us.</div></div>
        <div>Visitor {seed}</div>
    """
    return page, "\n".join(blocks)


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize(
    "page, text", SINGLE_PAGE_CASES.items(), ids=range(len(SINGLE_PAGE_CASES))
)
def test_falls_back_to_markup_heuristics_without_wrapper(page, text):
    assert Wrapper(None).main_text(parse(page)) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <p> </p> <div </div> <nav> <li> <a <!-- = " & <svg/> <form> <h1> x'.split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(parts):
    text = Wrapper(None).main_text(parse(" ".join(parts)))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize("depth", [0, 99, 150, 5000])
def test_finds_article_inside_container_at_any_depth(depth):
    for container in ("<form>", '<div class="with-sidebar">'):
        page = (
            "<div>" * depth
            + container
            + "<article><h1>T</h1><p>body</article><div>beside</div><nav>n</nav>"
        )
        assert Wrapper(None).main_text(parse(page)) == "T\nbody"


def test_serializes_and_aligns_deeply_nested_trees():
    seed_tree, page_tree = (
        parse("<div>" * 5000 + f"{teaser}<div>notice</div>")
        for teaser in ("", "<div>teaser</div>")
    )
    score, pairs = align_trees(
        Node.from_outline(json.loads(json.dumps(seed_tree.outline()))), page_tree
    )
    assert (score, len(pairs)) == (5003, 5002)


def test_alignment_preserves_order_and_prefers_equal_text():
    left = parse("<div>a</div><h1>b</h1><div>c</div>")
    right = parse("<div>x</div><div>c</div><div>y</div><h1>z</h1>")
    score, pairs = align_trees(left, right)
    assert score == 4 and sorted((a.blocks(), b.blocks()) for a, b in pairs[1:]) == [
        (["a"], ["x"]),
        (["c"], ["c"]),
    ]
    wide_tree = parse("<h2>a</h2><div>b</div>" * 20_000)
    assert len(align_trees(wide_tree, wide_tree)[1]) == 40_001


def reference_tree_matching(left_tree, right_tree):
    """Compute Simple Tree Matching by naive dynamic programming; each cell holds a score and its matched pairs."""
    row = [(0, [])] * (len(right_tree.children) + 1)
    for left in left_tree.children:
        prev_row, row = row, [(0, [])]
        for j, right in enumerate(right_tree.children):
            subtree_score, subtree_pairs = (
                reference_tree_matching(left, right)
                if left.label == right.label
                else (0, [])
            )
            matched = prev_row[j][0] + subtree_score, prev_row[j][1] + subtree_pairs
            row.append(max(prev_row[j + 1], row[-1], matched, key=lambda cell: cell[0]))
    return 1 + len(left_tree.keys & right_tree.keys) + row[-1][0], [
        (left_tree, right_tree),
        *row[-1][1],
    ]


@pytest.mark.parametrize("width, trials", [(2, 300), (9, 300), (150, 3)])
def test_alignment_matches_reference_at_any_width(width, trials):
    rng = random.Random(width)

    def generate_element(depth):
        tag = rng.choice(["div", "section"])
        inner = "".join(
            generate_element(depth - 1) for _ in range(rng.randint(0, depth))
        )
        return f"<{tag}>{rng.choice(['', 'a', 'b', rng.random()])}{inner}</{tag}>"

    for _ in range(trials):
        left, right = (
            parse(
                "".join(generate_element(2) for _ in range(width + rng.randint(-2, 2)))
            )
            for _ in range(2)
        )
        (score, pairs), (expected_score, expected_pairs) = align_trees(
            left, right
        ), reference_tree_matching(left, right)
        assert (score, set(pairs)) == (expected_score, set(expected_pairs))


def test_removes_host_template_regardless_of_page_length(spark):
    sizes = [30, 31, 32, 100, 400, 450, 500]
    articles = {
        size: [generate_text(1000 * size + i, 12) for i in range(size)]
        for size in sizes
    }
    rows = [
        (
            size,
            "http://long.example/",
            "".join(
                f"<div>{block}</div>" for block in [*blocks, "Printed on Sundays."]
            ),
        )
        for size, blocks in articles.items()
    ]
    for training_rows in (rows[:3], rows[-3:]):
        extracted = extract_main_text(
            pages(spark, rows), induce_wrappers(pages(spark, training_rows))
        )
        assert rows_of(extracted, "page_id", "text") == [
            (size, "\n".join(articles[size])) for size in sizes
        ]


def test_nonsemantic_template_detection_requires_other_pages_from_host(spark):
    samples = [generate_nonsemantic_page(seed) for seed in range(1, 9)]
    rows = [
        (page_id, f"https://News.example.org:8080/{page_id}", page)
        for page_id, (page, _) in enumerate(samples)
    ]
    extracted = extract_main_text(pages(spark, rows))
    assert rows_of(extracted, "page_id", "text") == list(
        enumerate(text for _, text in samples)
    )
    assert "Tell your friends" in Wrapper(None).main_text(parse(samples[0][0]))

    new_page, text = generate_nonsemantic_page(50)
    unseen = pages(
        spark,
        [
            (0, "http://news.example.org/new", new_page),
            (1, "http://news.example.org/", "<h3>Gone</h3>"),
        ],
    )
    extracted = extract_main_text(unseen, induce_wrappers(pages(spark, rows)))
    assert rows_of(extracted, "page_id", "text") == [(0, text), (1, "Gone")]


def test_removes_template_for_each_host_layout(spark):
    samples = [generate_nonsemantic_page(seed) for seed in range(1, 7)]
    for text in (generate_text(seed, 80) for seed in range(6)):
        samples.append(
            (
                f"<section><p>Letters to the editor<p>{text}<p>Write to us.</section>",
                text,
            )
        )
    samples += [(f"<h3>Error {code}</h3>", f"Error {code}") for code in range(400, 420)]
    rows = [
        (page_id, "http://mixed.example/", page)
        for page_id, (page, _) in enumerate(samples)
    ]
    # Every page on this host has a different layout, so the template must be inferred across all of them.
    for seed, name in enumerate("abcde", 1):
        samples.append(generate_nonsemantic_page(seed))
        rows.append(
            (
                len(rows),
                "http://varied.example/",
                f'{samples[-1][0]}<div class="{name}"></div>',
            )
        )
    extracted = extract_main_text(pages(spark, rows))
    assert rows_of(extracted, "page_id", "text") == list(
        enumerate(text for _, text in samples)
    )


def test_preserves_content_with_duplicates_shared_paragraphs_nulls_and_long_pages(
    spark,
):
    long_text = generate_text(1, 200_000)
    duplicate_text = generate_text(2, 300)
    rows = [
        *[(1, "http://copies.example/a", f"<div><p>{duplicate_text}<p>one</div>")] * 2,
        (2, "http://copies.example/b", f"<div><p>{duplicate_text}<p>two</div>"),
        *[
            (
                seed,
                "http://two.example/",
                f"<article><p>Shared.<p>{generate_text(seed, 20)}</article>",
            )
            for seed in (3, 4)
        ],
        *[
            (5, None, "<p>no url"),
            (6, "http://two.example/", None),
            (7, "", ""),
            (None, "::", f"<p>{long_text}"),
        ],
    ]
    input_pages = pages(spark, rows).withColumns(
        {name: lit(0) for name in ("text", "host", "wrapper", "row")}
    )
    extracted = extract_main_text(input_pages)
    assert extracted.columns == input_pages.columns
    assert rows_of(extracted, "page_id", "text") == [
        (None, long_text),
        *[(1, f"{duplicate_text}\none")] * 2,
        (2, f"{duplicate_text}\ntwo"),
        *[(seed, f"Shared.\n{generate_text(seed, 20)}") for seed in (3, 4)],
        *[(5, "no url"), (6, ""), (7, "")],
    ]


def test_page_texts_query_extracts_article_blocks(spark):
    expected = []
    for page in read_test_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows_of(queries.page_texts(spark, str(get_test_data_dir()))) == sorted(
        expected
    )
