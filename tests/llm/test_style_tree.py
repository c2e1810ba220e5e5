import html
import math
import random
import re
import time
from collections import Counter
from functools import cache
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import page_tree, queries, style_tree
from shelfwatch.llm.page_tree import PageTree
from shelfwatch.llm.style_tree import (
    extract_main_text,
    parse_pages,
    build_site_style_tree,
)
from tests.llm.corpus import column, generate_text, table

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    f"a&#{'9' * 5000};b": "a\N{REPLACEMENT CHARACTER}b",
    "just  text": "just text",
    "<p>a &amp;lt; b&nbsp;&#233;<p>un<b>bro</b>ken<br>line": "a &lt; b é unbroken line",
    "<title>t</title><script>'</p>'</script><!-- <p>x --><p title='a>b'>1 < 2": "1 < 2",
    "<nav>Home</nav><footer>Imprint</footer>": "",
    "<p>shown<p hidden>not<p style='display: none'>not<p>too<script>cut off": "shown too",
    "<form><h1>Title</h1><p>A page within a form.</p><button>Send</button></form>": (
        "Title A page within a form."
    ),
    "<header><h1>Site</h1></header><div>Sale!</div><article><header><h1>Title</h1></header>"
    "<p>See <a href=x>this</a> now.<ul><li>one<li>two</ul><aside>Quote</aside>"
    "<div class='share-bar'>Share</div></article>"
    "<section id=comments><article><p>A long comment by a reader.</article></section>": (
        "Title See this now. one two"
    ),
    "<div><h1>Title</h1><p>The story of this page.</div><div><article>Teaser</article></div>": (
        "Title The story of this page."
    ),
    "<div class=has-sidebar><article><h1>T</h1>short</article></div><footer>A longer footer": (
        "T short"
    ),
    "<div class=siteHeader>Site</div><div class=post-header><h2>Title</h2></div><p>Text": (
        "Title Text"
    ),
    "<table><tr><td>Offers<td><h1>Title</h1><p>The story.</table>": "Title The story.",
    "<article><table><tr><td>a<td>b<tr><td>c</table></article>": "a b c",
    "<p>Take <span class='ad'>Buy <span>now</span>!</span>two <i hidden>x</i>a day.": (
        "Take two a day."
    ),
    "<p>a <span class=ad>never closed<p>b <code><span class=comment># c</span></code>": "a b # c",
    "<div><h1>Title</h1><p>The story.</div><div>&copy; Somebody</div>": "Title The story.",
    "<div>" * 3000 + "deep": "deep",
}


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return table(
        spark, rows_with_ids, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def texts(pages_df):
    return column(extract_main_text(pages_df), "text", key="page_id")


def test_extracts_main_text_from_single_pages(spark):
    pages_df = pages(spark, [(None, page) for page in SINGLE_PAGE_CASES])
    assert texts(pages_df.withColumn("text", F.lit(1))) == list(
        SINGLE_PAGE_CASES.values()
    )


def test_removes_boilerplate_using_only_entropy(spark, as_on_a_cluster):
    """The pages have no semantic markup, and the boilerplate is much longer than the article."""
    notice = generate_text(200, 1000)
    promotion = generate_text(30, 1001)

    def make_page(page_num):
        sidebar = f"<div><h1>Shop</h1><p>{notice}</p><div>Visit {page_num}</div></div>"
        return f"{sidebar}<div><p>{generate_text(20, page_num)}<div>{promotion}</div><p>{page_num}</div>{sidebar}"

    rows = [
        (f"https://Shop.example/{page_num}", make_page(page_num))
        for page_num in range(6)
    ]
    *site_texts, single_page_text = texts(
        pages(spark, [*rows, ("http://other.example", make_page(0))])
    )
    assert site_texts == [
        f"{generate_text(20, page_num)} {page_num}" for page_num in range(6)
    ]
    assert notice in single_page_text


def test_keeps_all_sections_without_article_tag(spark):
    layouts = [
        ("<section><h1>{}</h1><p>{}</section><section><p>{}</section>", 60, 90),
        ("<section><h1>{}</h1><p>{}</section><section>{}</section>", 900, 3),
        ("<div><h2>{}</h2><p>{}</div><div><p>{}</div>", 900, 3),
        ("<div><p>{}</div><div><h1>{}</h1><p>{}</div>", 3, 90),
        ("<div><h1>{}</h1><p>{}</div><div>{}</div>", 60, 90),
        ("<div><h1>{}</h1><p>{}</div><p>{}", 60, 5),
        ("<div><h1>{}</h1><p>{}</div>{}", 60, 5),
    ]
    rows, expected = [], []
    for host, (layout, *sizes) in enumerate(layouts):
        for page_num in range(4):
            parts = [
                generate_text(size, 10 * page_num + i)
                for i, size in enumerate([4, *sizes])
            ]
            page = f"<div>{layout.format(*parts)}</div><div><p>{generate_text(40, 1000)}</div>"
            rows.append((f"http://h{host}.example/{page_num}", page))
            expected.append(" ".join(parts))
    assert texts(pages(spark, rows)) == expected


def test_keeps_long_text_where_other_pages_have_an_ad(spark):
    contents = [(f"Title {n}", generate_text(200, n), f"Offer {n}") for n in range(60)]
    contents[0] = (*contents[0][:2], generate_text(900, 1000))
    layout = "<div><h1>{}</h1><p>{}</div><div>{}</div>"
    actual = texts(
        pages(
            spark, [("http://a.example", layout.format(*parts)) for parts in contents]
        )
    )
    assert actual == [
        " ".join(contents[0]),
        *(" ".join(parts[:2]) for parts in contents[1:]),
    ]


def test_keeps_text_of_duplicate_articles(spark):
    duplicate_page = "<nav>Home</nav><div><h1>Title</h1><p>The same story.</div>"
    same_title_pages = [
        f"<article><h1>Title</h1><p>{generate_text(9, n)}</article>" for n in range(3)
    ]
    rows = [("http://a.example", duplicate_page)] * 30 + [
        ("http://b.example", page) for page in same_title_pages
    ]
    expected = ["Title The same story."] * 30 + [
        f"Title {generate_text(9, n)}" for n in range(3)
    ]
    assert texts(pages(spark, rows)) == expected


def test_heavily_duplicated_page_does_not_affect_other_pages(spark, as_on_a_cluster):
    """The duplicates differ in their ads and comment counts."""
    duplicate = ("Copied", generate_text(150, 1))
    distinct = ("Different", generate_text(150, 2), generate_text(75, 3))
    bodies = ["<h1>{}</h1><p>{}".format(*duplicate)] * 1000
    bodies.append("<h1>{}</h1><p>{}<ul><li>{}</ul>".format(*distinct))

    def make_page(tag, page_num):
        comments = f"<div id=comments>{'<div>Nice</div>' * (1 + page_num % 9)}</div>"
        boilerplate = f"<div><p>{generate_text(40, 1000)}</div>"
        return f"<div class=ad>{page_num}</div><{tag}>{bodies[page_num]}</{tag}>{comments}{boilerplate}"

    tags = ("article", "div")
    rows = [
        (f"http://{tag}.example/{n}", make_page(tag, n))
        for tag in tags
        for n in range(1001)
    ]
    assert (
        texts(pages(spark, rows))
        == ([" ".join(duplicate)] * 1000 + [" ".join(distinct)]) * 2
    )


def test_keeps_last_paragraph_regardless_of_length(spark):
    parts_by_url = {
        f"http://h{chars}.example/{n}": (
            generate_text(4, n),
            generate_text(150, 10 + n),
            generate_text(60, 20 + n)[:chars],
        )
        for chars in (9, 200, 201)
        for n in range(6)
    }
    layout = "<div><div><h1>{}</h1><p>{}</p></div><div>{}</div></div>"
    actual = texts(
        pages(
            spark, [(url, layout.format(*parts)) for url, parts in parts_by_url.items()]
        )
    )
    assert actual == [" ".join(parts).strip() for parts in parts_by_url.values()]


def test_keeps_content_with_boilerplate_like_attributes_or_repeated_headings(spark):
    layouts = [
        "<article><h1>{}</h1><p>{}<section id='related-work'><p>{}</section></article>",
        "<article><h1>{}</h1><h2 id='binary-search'>{}</h2><p>{}</article>",
        "<article><h1>{}</h1><h2 id='search'><a href='#s'>{}</a></h2><p>{}</article>",
        "<h1>{}</h1><div class='post category-social'><p>{}<p>{}</div>",
        "<div><section><h1>{}</h1><p>{}</section><section id='related-work'>{}</section></div>",
        "<article><h1>{}</h1><h2>Ingredients</h2><p>{}<h2>Side effects</h2><p>{}</article>",
        "<div><h1>{}</h1><p>{}<div><h2>Side effects</h2><h3>Rare</h3></div><p>{}</div>",
    ]
    rows = [
        (
            f"//{count}.h{host}.example",
            layout.format(
                generate_text(4, n), generate_text(9, -n), generate_text(40, n + 99)
            ),
        )
        for host, layout in enumerate(layouts)
        for count in (1, 40)
        for n in range(1, count + 1)
    ]
    expected = [" ".join(re.sub("<[^>]*>", " ", page).split()) for _, page in rows]
    assert texts(pages(spark, rows)) == expected


def test_removes_boilerplate_block_and_its_heading(spark):
    contents = [(generate_text(4, n), generate_text(80, n + 99)) for n in range(40)]
    layout = (
        "<article><h1>{}</h1><p>{}<div><h2>Join us</h2><p>It is free.</div></article>"
    )
    actual = texts(
        pages(
            spark, [("http://a.example", layout.format(*parts)) for parts in contents]
        )
    )
    assert actual == [" ".join(parts) for parts in contents]


def test_keeps_article_text_of_near_duplicate_and_distinct_pages(spark):
    duplicate_body = f"<h1>Copied</h1><p>{generate_text(150, 1)}"
    distinct_body = f"<h1>Different</h1><p>{generate_text(150, 2)}<ul><li>{generate_text(75, 3)}</ul>"
    layouts = [
        "<div>{body}</div><div>Viewed {n} times</div>",
        "<div>{body}</div><div>Shared by {name}</div>",
        "<article>{body}<div>Viewed {n} times</div></article>",
        "<article>{body}<div>{name}</div></article>",
    ]
    cases = list(
        product(enumerate(layouts), enumerate([duplicate_body] * 300 + [distinct_body]))
    )
    rows = [
        (
            f"http://h{host}.example",
            layout.format(body=body, n=n, name=chr(0x4E00 + n) * 30),
        )
        for (host, layout), (n, body) in cases
    ]
    for text, (_, (_, body)) in zip(texts(pages(spark, rows)), cases, strict=True):
        assert text.startswith(" ".join(re.sub("<[^>]*>", " ", body).split()))


def reference_page_texts(host, html_pages):
    """Extract the main text of a site's pages with a single-process reference implementation."""
    parsed_pages = [style_tree.parse_page(host, page) for page in html_pages]
    distinct_pages = {page.story: page for page in parsed_pages}.values()
    styles = [
        (e[0], style)
        for page in distinct_pages
        for e, style in zip(page.elements, page.styles)
    ]
    blocks = [
        (page.elements[block[0]][0], *block[1:])
        for page in distinct_pages
        for block in {repr(block): block for block in page.blocks}.values()
    ]

    @cache
    def compute_node_stats(node):
        style_counts = Counter(
            style for style_node, style in styles if style_node == node
        )
        node_blocks = [block[1:] for block in blocks if block[0] == node]
        page_count = style_counts.total()
        feature_counts = Counter(feature for feature, *_ in node_blocks)
        word_counts = Counter(word for *_, words in node_blocks for word in words)
        total_chars = sum(block[1] for block in node_blocks)

        def normalized_entropy(weighted_counts):
            total = sum(weight for weight, _ in weighted_counts) * math.log(
                page_count or 1
            )
            return (
                1 - sum(weight * math.log(n) for weight, n in weighted_counts) / total
                if total
                else 0
            )

        common_words = {
            word for word, n in word_counts.items() if n > max(1, page_count / 2)
        }
        boilerplate = {
            *common_words,
            *(
                feature
                for feature, n in feature_counts.items()
                if n > max(1, page_count / 20)
            ),
        }
        presentation_entropy = normalized_entropy(
            [(n, n) for n in style_counts.values()]
        )
        content_entropy = normalized_entropy(
            [(size, feature_counts[feature]) for feature, size, *_ in node_blocks]
        )
        link_density = sum(block[2] for block in node_blocks) / (total_chars or 1)
        overlap_sum = sum(
            len(common_words.intersection(words)) / len(words)
            for *_, words in node_blocks
            if words
        )
        is_formulaic = page_count and round(overlap_sum / page_count, 9) >= 0.4
        return (
            page_count,
            presentation_entropy,
            content_entropy,
            total_chars / (page_count or 1),
            link_density,
            is_formulaic,
        ), boilerplate

    def extract_text_blocks(page):
        node_stats, boilerplate_sets = zip(
            *(compute_node_stats(element[0]) for element in page.elements)
        )
        labels = style_tree.classify_elements(
            [
                style_tree.Branch(i, *e[1:], *node_stats[i])
                for i, e in enumerate(page.elements)
            ]
        )

        def should_keep(element_index, feature, chars, link_chars, words):
            label = labels[element_index]
            boilerplate = boilerplate_sets[element_index]
            is_formulaic = words and 2 * len(boilerplate.intersection(words)) >= len(
                words
            )
            is_content = feature not in boilerplate and 2 * link_chars <= chars
            keep_by_label = {style_tree.DROPPED: False, style_tree.KEPT: True}
            keep_by_label[style_tree.UNLESS_FORMULAIC] = is_content and not is_formulaic
            return keep_by_label.get(label, is_content)

        for i, (block, text) in enumerate(zip(page.blocks, page.texts)):
            is_heading = labels[block[0]] == style_tree.WITH_ITS_TEXT
            if should_keep(*block) or (
                is_heading and should_keep(*page.blocks[i + page.leads[i]])
            ):
                yield text

    return [" ".join(extract_text_blocks(page)) for page in parsed_pages]


def test_random_sites_match_reference_implementation(spark, as_on_a_cluster):
    rng = random.Random(5)

    def generate_layout(depth):
        if depth and rng.random() < 0.7:
            tag = rng.choice(["div", "div", "div", "section", "article", "nav"])
            return f"<{tag}>{''.join(generate_layout(depth - 1) for _ in range(3))}</{tag}>"
        tag = rng.choice(["p", "p", "div", "h1", "h2"])
        text = rng.choice(
            [
                "OWN",
                "OWN",
                "<a href=x>OWN</a>",
                "Offer of NAME",
                generate_text(20, depth),
            ]
        )
        return f"<{tag}>{text}</{tag}>"

    def fill_placeholder(match):
        return generate_text(
            rng.randint(1, 40) if match[0] == "OWN" else 1, rng.randrange(10**6)
        )

    rows, expected = [], []
    for host in (f"h{n}.example" for n in range(30)):
        layout = f"{generate_layout(3)}{generate_layout(2)}<p>OWN OWN"
        site_pages = [
            re.sub("OWN|NAME", fill_placeholder, layout)
            for _ in range(rng.choice([1, 2, 5, 25]))
        ]
        rows += [(f"http://{host}", page) for page in site_pages]
        expected += reference_page_texts(host, site_pages)
    assert texts(pages(spark, rows)) == expected


def test_computes_presentation_and_content_entropy(spark):
    bodies = ["<h1>a</h1><p>x", "<h1>b</h1><p>x", "<p>x<h1>c</h1>", "<p>x<h1>c</h1>"]
    nodes_df = build_site_style_tree(
        parse_pages(pages(spark, [("http://a.example", b) for b in bodies]))
    )
    node_stats = sorted(
        (row.pages, row.presentation, row.content) for row in nodes_df.collect()
    )
    assert node_stats == [(4, 0, 0), (4, 0, 0.75), (4, 0.5, 0)]


def test_handles_empty_input_and_duplicate_rows(spark):
    assert texts(pages(spark, [])) == []
    pages_df = pages(spark, [("not an address", f"<p>{generate_text(50_000, 1)}")])
    assert texts(pages_df.union(pages_df)) == [generate_text(50_000, 1)] * 2


@pytest.mark.parametrize(
    "unit", ["<", "<a b='", "<!--", "</div>", "<li>", "<div>x", "<script "]
)
def test_parses_pathological_html_in_linear_time(unit):
    start = time.process_time()
    PageTree(unit * 50_000, "a.example")
    assert time.process_time() - start < 3


def test_repeated_start_tag_is_parsed_once(monkeypatch):
    attributes_spy = Mock(wraps=page_tree._attributes)
    monkeypatch.setattr(page_tree, "_attributes", attributes_spy)
    tree = PageTree('<div class="row">x</div>' * 50, "a.example")
    assert [text for _, text, _ in tree.blocks] == ["x"] * 50
    assert attributes_spy.call_count == 1


def test_repeated_header_role_depends_on_context():
    tree = PageTree(
        "<header>x</header><article><header>y</header></article>", "a.example"
    )
    roles = [tree.elements[element_index].role for element_index, _, _ in tree.blocks]
    assert roles == [page_tree.FURNITURE, page_tree.ARTICLE]


@pytest.fixture(scope="module")
def articles(dataset):
    articles_by_page_id = {}
    for page in (
        pq.read_table(f"{dataset}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        articles_by_page_id[page["page_id"]] = (page["url"], text, len(text))
    return articles_by_page_id


def test_page_texts_query_returns_article_text(spark, dataset, articles):
    assert {
        row[0]: row[1:] for row in queries.page_texts(spark, dataset).collect()
    } == articles


def test_extracts_dataset_articles_without_semantic_tags_or_classes(
    spark, dataset, articles
):
    plain_html = F.regexp_replace(
        "html", "<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"
    )
    plain_pages_df = queries.read_table(spark, dataset, "pages").withColumn(
        "html", plain_html
    )
    assert texts(plain_pages_df) == [text for _, text, _ in articles.values()]
