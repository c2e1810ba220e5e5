"""Extract the main text of web pages using a site style tree.

The DOM trees of a host's pages are merged by path. Template content varies little across pages,
while main content varies a lot, so node importance is measured by entropy: presentation importance
from the arrangements of a node's children, and content importance from its texts across pages.
Low-importance branches are then pruned from each page.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003).
Variation alone cannot distinguish an article from reader comments or rotating ads, and a
single-page host has no variation. Semantic markup is therefore used as a prior, and link text gets
zero weight.

Node statistics are host-level averages and may not fit an individual page. A low-importance branch
therefore loses only the blocks that are themselves boilerplate: repeated across the host, or mostly
links. Outside the main branch, this includes blocks in which at least half the words are template
words. Ambiguous blocks are kept.

The merged tree is a table of nodes built by partial aggregation, so no task has to hold an entire
host in memory.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwatch.llm.batches import sliced_udf, text_or_empty
from shelfwatch.llm.page_tree import ARTICLE, FURNITURE, UNMARKED, PageTree, digest
from shelfwatch.operators.joins import join_aggregate
from shelfwatch.session import checkpoint_table, materialize_and_cleanup

# Branches below this fraction of the importance of the page's main branch are pruned.
MIN_IMPORTANCE = 0.3

# Weight of a branch's content, as opposed to its own presentation, in its composite importance.
ATTENUATION = 0.9

# Text is assumed important until the data shows otherwise. These are the weights of that prior, as
# page pseudo-counts, inside and outside a declared main section.
MARKED_PRIOR, UNMARKED_PRIOR = 4.0, 0.01

# Fraction of a page's important text that the main branch must hold, with and without the title.
TITLED_SHARE, UNTITLED_SHARE = 1 / 3, 2 / 3

# Importance multiplier for a branch if part of its name suggests boilerplate.
SUSPECT_WEIGHT = 0.5

# A text, or a word at a given position, is template content if it appears on more than this
# fraction of a node's pages.
TEMPLATE_TEXT_SHARE = 0.05
TEMPLATE_WORD_SHARE = 0.5

# A node is formulaic if, on average, at least this fraction of its words are template words.
FORMULAIC_SHARE = 0.4

# Pruning decisions for an element's blocks. A ``WITH_ITS_TEXT`` heading is also kept if the text
# that follows it is kept.
DROPPED, UNLESS_FORMULAIC, UNLESS_REPEATED, WITH_ITS_TEXT, KEPT = range(5)

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]+)"
_NUMBER_RE = re.compile(r"[0-9][0-9.,:]*")
_TREE_SCHEMA = (
    "layout long, elements array<struct<node: long, parent: int, role: int, is_container: boolean,"
    " is_title: boolean, is_heading: boolean, marks_prose: boolean, is_suspect: boolean>>,"
    " styles array<long>, texts array<string>, blocks array<struct<element: int, feature: long,"
    " chars: int, link_chars: int, words: array<long>>>, leads array<int>, story long"
)


class ParsedPage(NamedTuple):
    """A parsed page. See :func:`parse_pages`."""

    layout: int
    elements: list[tuple]
    styles: list[int]
    texts: list[str]
    blocks: list[tuple]
    leads: list[int]
    story: int


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a space in document order. Null, empty and boilerplate-only pages yield an empty string. A
    page without a host is treated as its own site. Duplicate rows each get their text, even if the
    host has no other pages. Pages that differ only in boilerplate and numbers are counted once when
    detecting the host's template. Other columns are ignored.
    """
    trees_df = checkpoint_table(parse_pages(pages), compression="zstd")
    decisions_df = materialize_and_cleanup(
        pages.sparkSession, "layouts", lambda: _prune_layouts(trees_df, min_importance)
    )

    def should_keep(_: Column, index: Column) -> Column:
        precedes_kept_text = _is_standalone_content(
            F.col("blocks")[index + F.col("leads")[index]]
        )
        block = F.col("blocks")[index]
        return _is_standalone_content(block) | (
            (_get_block_decision(block) == WITH_ITS_TEXT) & precedes_kept_text
        )

    text = F.array_join(F.filter("texts", should_keep), " ").alias("text")
    return trees_df.join(decisions_df, "layout").select("page_id", "url", text)


def _get_block_decision(block: Column) -> Column:
    return F.col("verdicts")[block["element"]]


def _is_standalone_content(block: Column) -> Column:
    template = F.col("templates")[block["element"]]
    words = block["words"]
    is_mostly_links = 2 * block["link_chars"] > block["chars"]
    is_page_specific = ~is_mostly_links & ~F.array_contains(template, block["feature"])
    template_word_count = F.size(F.array_intersect(words, template))
    is_formulaic = (template_word_count > 0) & (
        2 * template_word_count >= F.size(words)
    )
    return (
        F.when(
            _get_block_decision(block).isin(DROPPED, KEPT),
            _get_block_decision(block) == KEPT,
        )
        .when(
            _get_block_decision(block) == UNLESS_FORMULAIC,
            is_page_specific & ~is_formulaic,
        )
        .otherwise(is_page_specific)
    )


def _prune_layouts(trees_df: DataFrame, min_importance: float) -> DataFrame:
    """Return each ``layout``'s pruning decisions (``verdicts``) and its nodes' ``templates``."""
    layouts_df = trees_df.select("layout", F.posexplode("elements")).select(
        "layout", "pos", "col.*"
    )
    nodes_df = checkpoint_table(build_site_style_tree(_deduplicate_pages(trees_df)))
    # Boilerplate found only on a dropped duplicate is not in the tree and needs no statistics.
    element_stats_df = (
        layouts_df.distinct().join(nodes_df, "node", "left").drop("node").fillna(0)
    )
    stats = F.struct(*element_stats_df.drop("layout", "template").columns)
    template = F.coalesce("template", F.array().cast("array<long>")).alias("template")

    @F.arrow_udf("array<int>")
    def prune(layouts: pa.Array) -> pa.Array:
        layout_branches = (
            [Branch(**fields) for fields in layout.as_py()] for layout in layouts
        )
        return pa.array(
            (
                classify_elements(branches, min_importance)
                for branches in layout_branches
            ),
            pa.list_(pa.int32()),
        )

    # Pages with the same layout share pruning decisions, and a layout is no larger than a few pages.
    grouped_df = element_stats_df.groupBy("layout").agg(
        F.sort_array(F.collect_list(stats)).alias("figures"),
        F.sort_array(F.collect_list(F.struct("pos", template)))["template"].alias(
            "templates"
        ),
    )
    return grouped_df.select("layout", prune("figures").alias("verdicts"), "templates")


def _deduplicate_pages(trees_df: DataFrame) -> DataFrame:
    """Keep one page per ``story``, so a frequently copied article isn't mistaken for a template."""
    nodes = F.transform(
        "elements", lambda element: F.struct(element["node"].alias("node"))
    )
    projected_df = trees_df.select("story", nodes.alias("elements"), "styles", "blocks")
    return checkpoint_table(projected_df.dropDuplicates(["story"]))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``elements``, their ``layout`` hash, ``styles``, ``texts`` and ``blocks``.

    ``leads`` is the offset from each block to the first non-heading block at or after it. ``story``
    is a content hash shared by pages of the same host that differ only in boilerplate and numbers,
    such as a counter.
    """
    tree_type = to_arrow_type(DataType.fromDDL(_TREE_SCHEMA))

    def parse_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            (parse_page(*row.split(" ", 1)) for row in rows.to_pylist()), tree_type
        )

    parse_udf = sliced_udf(parse_batch, _TREE_SCHEMA)
    host = F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)
    tree = parse_udf(F.concat_ws(" ", host, text_or_empty("html")))
    return pages.select("page_id", "url", tree.alias("tree")).select(
        "page_id", "url", "tree.*"
    )


def parse_page(host: str, html: str) -> ParsedPage:
    """Parse a single page into a :func:`parse_pages` row."""
    tree = PageTree(html, site=host or html)
    elements = [
        (e.node, e.parent, e.role, e.is_container, e.tag == "h1", e.is_heading)
        + (e.marks_prose, e.is_suspect)
        for e in tree.elements
    ]
    blocks = []
    content_hashes = []
    leads = [0] * len(tree.blocks)
    for element_index, text, link_chars in tree.blocks:
        owner = tree.elements[element_index]
        # A template slot is a block that is alone in its element, outside any declared article.
        is_slot = owner.role == UNMARKED and owner.blocks == 1 and not owner.is_heading
        word_hashes = list(map(digest, text.split(), count(1))) if is_slot else []
        blocks.append((element_index, digest(text), len(text), link_chars, word_hashes))
        if owner.role != FURNITURE:
            content_hashes.append(digest(_NUMBER_RE.sub("0", text), owner.node))
    for i in reversed(range(len(blocks) - 1)):
        if tree.elements[blocks[i][0]].is_heading:
            leads[i] = leads[i + 1] + 1
    styles = [element.style for element in tree.elements]
    texts = [text for _, text, _ in tree.blocks]
    return ParsedPage(
        digest(repr(elements)),
        elements,
        styles,
        texts,
        blocks,
        leads,
        digest(repr(content_hashes)),
    )


def build_site_style_tree(trees_df: DataFrame) -> DataFrame:
    """Merge parsed pages into one row per ``node``.

    Each row has the node's page count (``pages``), ``presentation`` and ``content`` importance,
    mean ``chars`` and ``link_share``. Entropies use the page count as the logarithm base.
    Presentation importance is the entropy of the node's styles. A text that appears on ``n`` pages
    has entropy ``log n``, and content importance is 1 minus the length-weighted mean of that value.

    ``template`` holds the hashes of the node's frequent texts and words. ``is_formulaic`` is true
    if its texts differ in only some of their words, such as 'Offer 1' and 'Offer 2'.
    """
    n = F.col("count")
    styles_df = trees_df.select(
        F.inline(F.arrays_zip(F.col("elements.node").alias("node"), "styles"))
    )
    presentation_df = (
        styles_df.groupBy("node", "styles")
        .count()
        .groupBy("node")
        .agg(
            F.sum(n).alias("pages"),
            (F.sum(n * F.log(n)) / F.sum(n)).alias("style_sameness"),
        )
    )
    blocks_df = trees_df.select(
        F.col("elements.node").alias("nodes"), F.inline(F.array_distinct("blocks"))
    ).withColumn("node", F.col("nodes")[F.col("element")])
    content_df = (
        blocks_df.groupBy("node", "feature")
        .agg(
            F.count("*").alias("count"),
            *(F.sum(c).alias(c) for c in ("chars", "link_chars")),
        )
        .groupBy("node")
        .agg(
            F.sum("chars").alias("all_chars"),
            (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
            (F.sum(F.col("chars") * F.log(n)) / F.sum("chars")).alias("text_sameness"),
        )
    )

    def compute_importance(similarity_col: str) -> Column:
        return F.round(1 - F.try_divide(similarity_col, F.log("pages")), 9)

    templates_df = _compute_node_templates(
        blocks_df, presentation_df.select("node", "pages")
    )
    merged_df = presentation_df.join(content_df, "node", "left").join(
        templates_df, "node", "left"
    )
    return merged_df.select(
        "node",
        "pages",
        compute_importance("style_sameness").alias("presentation"),
        compute_importance("text_sameness").alias("content"),
        (F.col("all_chars") / F.col("pages")).alias("chars"),
        "link_share",
        (F.round(F.col("formula") / F.col("pages"), 9) >= FORMULAIC_SHARE).alias(
            "is_formulaic"
        ),
        "template",
    ).fillna(0.0)


def _compute_node_templates(
    blocks_df: DataFrame, page_counts_df: DataFrame
) -> DataFrame:
    """Compute each node's ``template`` hashes and ``formula`` score.

    ``formula`` sums the fraction of template words over the node's texts. Because a hash must
    appear on a minimum fraction of the pages, a template has at most 20 times as many hashes as the
    node has on an average page.
    """
    n, is_word = F.col("count"), F.col("is_word")
    features = F.posexplode(F.array_prepend("words", F.col("feature")))
    repeated_df = (
        blocks_df.select("node", F.size("words").alias("n_words"), features)
        .groupBy("node", "col", (F.col("pos") > 0).alias("is_word"))
        .agg(
            F.count("*").alias("count"),
            F.sum(F.try_divide(F.lit(1), "n_words")).alias("parts"),
        )
        .where(n > 1)
    )
    min_share = F.when(is_word, TEMPLATE_WORD_SHARE).otherwise(TEMPLATE_TEXT_SHARE)
    frequent_df = join_aggregate(repeated_df, page_counts_df, ["node"]).where(
        n > min_share * F.col("pages")
    )
    formula_score = F.sum(F.when(is_word, F.col("parts"))).alias("formula")
    return frequent_df.groupBy("node").agg(
        F.collect_list("col").alias("template"), formula_score
    )


@dataclass(eq=False)
class Branch:
    """A layout element with its node statistics and aggregates over its subtree."""

    pos: int
    parent: int
    role: int
    is_container: bool
    is_title: bool
    is_heading: bool
    marks_prose: bool
    is_suspect: bool
    pages: int
    presentation: float
    content: float
    chars: float
    link_share: float
    is_formulaic: bool | None
    children: list["Branch"] = field(default_factory=list)
    held_chars: float = 0.0
    held_mass: float = 0.0
    title_mass: float = 0.0
    holds_title: bool = False
    holds_prose: bool = False
    holds_unmarked: bool = False

    @property
    def text_importance(self) -> float:
        """The importance of the element's own text."""
        prior = UNMARKED_PRIOR if self.role == UNMARKED else MARKED_PRIOR
        content = 0.0 if self.is_formulaic else self.content
        smoothed = (content * (self.pages - 1) + prior) / (self.pages - 1 + prior)
        return smoothed if self.is_title else smoothed * (1 - self.link_share)

    @property
    def content_importance(self) -> float:
        """The length-weighted mean importance of all text in the subtree."""
        return self.held_mass / self.held_chars if self.held_chars else 0.0

    @property
    def importance(self) -> float:
        """The composite of content importance and, for non-leaf elements, presentation."""
        local_importance = (
            self.presentation if self.children else self.content_importance
        )
        composite = (
            ATTENUATION * self.content_importance + (1 - ATTENUATION) * local_importance
        )
        return composite * (SUSPECT_WEIGHT if self.is_suspect else 1)

    def descendants(self) -> Iterator["Branch"]:
        """Yield this branch and all its descendants, excluding ``FURNITURE`` (boilerplate)."""
        stack = [self]
        while stack:
            yield (branch := stack.pop())
            stack += branch.children


def classify_elements(
    branches: Sequence[Branch], min_importance: float = MIN_IMPORTANCE
) -> list[int]:
    """Return the pruning decision for each element's own text. Parents must precede children."""
    _accumulate_subtree_stats(branches, min_importance)
    main, skipped_siblings = _find_declared_main(branches), []
    if not main:
        main, skipped_siblings = _find_main_content_branch(branches[0], min_importance)
    decisions = [DROPPED] * len(branches)
    for branch in (
        descendant
        for sibling in skipped_siblings
        for descendant in sibling.descendants()
    ):
        decisions[branch.pos] = UNLESS_FORMULAIC
    for branch in main.descendants():
        may_be_site_name = branch.is_title and main is branches[0]
        is_content_heading = branch.is_heading and not may_be_site_name
        decisions[branch.pos] = WITH_ITS_TEXT if is_content_heading else UNLESS_REPEATED

    # A declared article that is mostly identical across pages is duplicated content, not a template.
    is_duplicated = main.role == ARTICLE and main.content_importance < min_importance
    threshold = 0.0 if is_duplicated else min_importance * main.content_importance
    stack = [main]
    while stack:
        branch = stack.pop()
        if branch.text_importance > threshold:
            decisions[branch.pos] = KEPT
        stack += [child for child in branch.children if child.importance > threshold]
    return decisions


def _accumulate_subtree_stats(
    branches: Sequence[Branch], min_importance: float
) -> None:
    for branch in reversed(branches):
        if branch.role == FURNITURE:
            continue
        branch.held_chars += branch.chars
        branch.held_mass += branch.chars * branch.text_importance
        branch.holds_title |= branch.is_title
        branch.holds_prose |= branch.marks_prose and branch.held_chars > 0
        branch.holds_unmarked |= branch.role != ARTICLE and branch.chars > 0
        # A heading shared by all pages is the site name, not the page title.
        if branch.is_title and branch.text_importance > min_importance:
            branch.title_mass = branch.held_mass
        if branch.parent >= 0:
            parent = branches[branch.parent]
            parent.children.append(branch)
            parent.held_chars += branch.held_chars
            parent.held_mass += branch.held_mass
            parent.title_mass += branch.title_mass
            parent.holds_title |= branch.holds_title
            parent.holds_prose |= branch.holds_prose
            parent.holds_unmarked |= branch.holds_unmarked


def _find_declared_main(branches: Sequence[Branch]) -> Branch | None:
    """Find the article or main section declared in the markup, ignoring teasers without the title."""
    root = branches[0]
    candidates = [
        branch
        for branch in branches[1:]
        if branch.role > branches[branch.parent].role
        and branch.held_mass
        and (
            branch.title_mass
            or not root.title_mass
            or branch.held_mass >= UNTITLED_SHARE * root.held_mass
        )
    ]
    return max(
        candidates, key=lambda b: (b.title_mass > 0, b.role, b.held_mass), default=None
    )


def _find_main_content_branch(
    root: Branch, min_importance: float
) -> tuple[Branch, list[Branch]]:
    """Find the main content branch by descending from the root.

    Descends while one container holds the title and more than ``TITLED_SHARE`` of the remaining
    important text, or more than ``UNTITLED_SHARE`` on a page without a title. Stops above a
    container that holds only part of the article, however large that part is. Also returns the
    sibling branches that were skipped only because of their low importance.
    """
    min_share = TITLED_SHARE if root.title_mass else UNTITLED_SHARE
    main, skipped_siblings, min_mass = (
        root,
        [],
        min_share * (root.held_mass - root.title_mass),
    )
    while candidates := [
        child
        for child in main.children
        if child.is_container
        and bool(child.title_mass) == bool(root.title_mass)
        and child.held_mass - child.title_mass > min_mass
    ]:
        best_child = max(candidates, key=lambda child: child.held_mass)
        siblings = [
            child
            for child in main.children
            if _is_possible_continuation(best_child, child)
        ]
        importances = [
            main.text_importance * bool(main.chars),
            *(s.importance for s in siblings),
        ]
        if max(importances) > min_importance * best_child.content_importance:
            break
        main = best_child
        skipped_siblings += siblings
    return main, skipped_siblings


def _is_possible_continuation(branch: Branch, sibling: Branch) -> bool:
    """Return whether the markup allows ``sibling`` to be part of the same article as ``branch``.

    Excludes other declared articles, suspected boilerplate containers, and text without prose
    markup that precedes the title.
    """
    if sibling is branch or not sibling.holds_unmarked:
        return False
    if sibling.is_suspect and not sibling.marks_prose:
        return False
    return sibling.holds_prose or sibling.pos > branch.pos or not branch.holds_title
