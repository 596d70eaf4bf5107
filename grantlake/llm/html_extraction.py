"""Main content extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree. A node with the same layout and text across pages
has low entropy and is part of the template; a node that varies holds content. Low-importance
branches are pruned from each page, along with those that the markup identifies as boilerplate.

Each tree is a table with one row per node, built by aggregation, so even a skewed host with a third
of all pages is never processed in a single task. Each page is parsed once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    flatten,
    greatest,
    inline_outer,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from grantlake.llm.columns import deduplicate_sorted, let, null_to_empty
from grantlake.llm.page_outline import ARTICLE, FURNITURE, OUTLYING, outline
from grantlake.operators.joins import splittable_join
from grantlake.session import distribute_package, write_work_table

PRESENTATION_WEIGHT = 0.25
NOTICE_MIN_SHARE = 0.9
NOTICE_MIN_ARTICLES = 3

_HOST_PATTERN = r"^(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:]*)"
_BRANCH_TYPE = pa.struct(
    {"node": pa.int64(), "style": pa.int64(), "role": pa.string(), "chars": pa.int64()}
)
_BLOCK_TYPE = pa.struct({"branch": pa.int32(), "text": pa.string()})
_OUTLINE_TYPE = pa.struct(
    {"branches": pa.list_(_BRANCH_TYPE), "blocks": pa.list_(_BLOCK_TYPE)}
)


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. A branch is kept if its importance is at
    least ``min_importance`` times that of the page's best branch. An explicitly marked article is
    always kept, except for blocks reported by ``find_site_notices``. Blocks are joined in order
    with newlines, and whitespace within each is collapsed to single spaces.

    Null or empty HTML yields an empty string. Pages are parsed in full, regardless of length or
    depth. A page with no host is treated as its own site. Duplicate pages count once in the tree,
    but each gets an output row. Extra columns are ignored, and empty input yields an empty result.
    """
    outlines = write_work_table(extract_page_outlines(pages))
    layouts = outlines.select(
        "layout", explode("branches.node").alias("node")
    ).distinct()
    score_entry = struct("node", struct("importance", "is_outlying").alias("rating"))
    scores_by_node = map_from_entries(collect_list(score_entry)).alias("ratings")
    tree = build_site_style_tree(outlines).join(
        find_site_notices(outlines), "node", "full"
    )
    layout_scores = (
        splittable_join(layouts, tree, ["node"])
        .groupBy("layout")
        .agg(scores_by_node, flatten(collect_list("notices")).alias("notices"))
    )
    # Sites have far fewer layouts than pages. Spark broadcasts the table if it is small enough.
    return (
        outlines.join(write_work_table(layout_scores), "layout", "left")
        .select("page_id", "url", _select_important_text(min_importance).alias("text"))
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def extract_page_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page into ``branches``, ``blocks`` and ``layout`` (a hash of its node set)."""
    distribute_package(pages.sparkSession)
    html = null_to_empty("html")
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    parsed = arrow_udf(_parse_outlines, from_arrow_type(_OUTLINE_TYPE))(
        coalesce(host, md5(html)), html
    )
    return (
        pages.select("page_id", "url", parsed.alias("outline"))
        .select("page_id", "url", "outline.*")
        .withColumn("layout", xxhash64(sort_array(array_distinct("branches.node"))))
    )


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute an ``importance`` from 0 to 1 for each ``node`` that occurs on multiple ``pages``.

    ``presentation`` is the entropy of the node's styles, using its page count as the log base.
    ``content`` is the mean of ``exp(-entropy)`` over its distinct blocks, where entropy is that of
    the block's distribution across pages. It is scaled to 0 if every block is on every page and 1
    if none repeats. ``is_outlying`` is a majority vote of the node's pages, which distinguishes
    long comments from a short article.
    """

    def extract_feature(block: Column) -> Column:
        node = col("branches")[block.branch].node
        text_hash = xxhash64(block.text)
        char_count = length(block.text)
        return struct(
            node.alias("node"), text_hash.alias("text"), char_count.alias("chars")
        )

    def extract_style(branch: Column) -> Column:
        return branch.withField("is_outlying", branch.role == OUTLYING).dropFields(
            "role", "chars"
        )

    # A node may occur several times on a page, so keep one representative style per page.
    styles = transform("branches", extract_style)
    pages = outlines.select(
        deduplicate_sorted(styles, lambda x: x.node).alias("styles"),
        array_distinct(transform("blocks", extract_feature)).alias("features"),
    ).distinct()

    count, total = col("count"), F.sum("count")
    style_entropy = log(total) - F.sum(count * log(count)) / total
    presentation = (
        pages.select(inline_outer("styles"))
        .groupBy("node", "style")
        .agg(F.count("*").alias("count"), count_if("is_outlying").alias("votes"))
        .groupBy("node")
        .agg(
            total.alias("pages"),
            style_entropy.alias("style_entropy"),
            (2 * F.sum("votes") > total).alias("is_outlying"),
        )
    )
    block_entropy = log(count)
    content = (
        pages.select(inline_outer("features"))
        .groupBy("node", "text", "chars")
        .count()
        .groupBy("node")
        .agg(
            (F.sum(exp(-block_entropy) * col("chars")) / F.sum("chars")).alias(
                "novelty"
            )
        )
    )
    importance = PRESENTATION_WEIGHT * col("presentation") + (
        1 - PRESENTATION_WEIGHT
    ) * col("content")
    return (
        presentation.where("pages > 1")
        .join(content, "node")
        .selectExpr(
            "node",
            "pages",
            "round(style_entropy / ln(pages), 9) AS presentation",
            "round((novelty * pages - 1) / (pages - 1), 9) AS content",
            "is_outlying",
        )
        .withColumn("importance", importance)
    )


def find_site_notices(outlines: DataFrame) -> DataFrame:
    """Find boilerplate blocks that occur in nearly all of a site's marked articles.

    Returns their hashes as ``notices``, keyed by the site's root ``node``. Plain paragraphs aren't
    nodes, so the style tree can't separate these blocks from the surrounding article. Duplicate
    articles count once. If the blocks make up at least half of the article text, the articles are
    treated as near-duplicates and the site has no notices.
    """

    def extract_feature(block: Column) -> Column:
        return struct(
            xxhash64(block.text).alias("text"), length(block.text).alias("chars")
        )

    # Everything outside a marked article has the FURNITURE (boilerplate) role.
    article_blocks = F.filter(
        "blocks", lambda x: col("branches")[x.branch].role != FURNITURE
    )
    articles = (
        outlines.where(array_contains("branches.role", ARTICLE))
        .select(
            col("branches")[0].node.alias("node"),
            deduplicate_sorted(
                transform(article_blocks, extract_feature), lambda x: x.text
            ).alias("features"),
        )
        .distinct()
    )
    char_count = aggregate("features", lit(0), lambda acc, x: acc + x.chars)
    sites = articles.groupBy("node").agg(
        F.count("*").alias("articles"), F.sum(char_count).alias("size")
    )
    count = col("count")
    repeated_blocks = (
        articles.select("node", inline_outer("features"))
        .groupBy("node", "text", "chars")
        .count()
        .where(count >= NOTICE_MIN_ARTICLES)
    )
    return (
        splittable_join(repeated_blocks, sites, ["node"])
        .where(count >= NOTICE_MIN_SHARE * col("articles"))
        .groupBy("node", "size")
        .agg(
            collect_list("text").alias("notices"),
            F.sum(count * col("chars")).alias("chars"),
        )
        .where("2 * chars < size")
        .select("node", "notices")
    )


def _select_important_text(min_importance: float) -> Column:
    """Concatenate the text of the branches that meet the page's importance threshold.

    A branch unique to the page is kept, but affects the threshold only if it is the longest.
    Using a per-page threshold preserves the article on sites whose pages are near-duplicates.
    """

    def score_branch(branch: Column) -> Column:
        node_score = col("ratings")[branch.node]
        is_excluded = (branch.role == FURNITURE) | coalesce(
            node_score.is_outlying, branch.role == OUTLYING
        )
        importance = when(~is_excluded, coalesce(node_score.importance, lit(1.0)))
        return branch.withField("importance", importance).withField(
            "is_known", node_score.isNotNull()
        )

    def extract_text(branches: Column) -> Column:
        candidates = F.filter(
            branches, lambda x: x.importance.isNotNull() & (x.chars > 0)
        )
        longest = array_max(
            transform(candidates, lambda x: array(x.chars, x.importance))
        )
        max_known_importance = array_max(
            F.filter(candidates, lambda x: x.is_known).importance
        )
        threshold = greatest(longest[1], max_known_importance) * min_importance
        return let(threshold, lambda value: concat_content_blocks(branches, value))

    def concat_content_blocks(branches: Column, threshold: Column) -> Column:
        def is_content(block: Column) -> Column:
            branch = branches[block.branch]
            is_notice = array_contains("notices", xxhash64(block.text)).eqNullSafe(True)
            return (
                (branch.role == ARTICLE) | (branch.importance >= threshold)
            ) & ~is_notice

        return array_join(F.filter("blocks", is_content).text, "\n")

    return let(transform("branches", score_branch), extract_text)


def _parse_outlines(sites: pa.Array, pages: pa.Array) -> pa.Array:
    parsed = (outline(site.as_py(), html.as_py()) for site, html in zip(sites, pages))
    return pa.array(parsed, _OUTLINE_TYPE, size=len(pages))
