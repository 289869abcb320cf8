"""Two-pass main text extraction for web pages, based on Pomikálek, "Removing Boilerplate and Duplicate Content" (2011).

The first pass classifies each block by length, link density and stop-word density. The second
resolves undecided blocks from their nearest decided neighbours. Both passes are array expressions
on a single page's row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.html_blocks import ARTICLE, FURNITURE, extract_blocks

SHORT_CHARS = 70
LONG_CHARS = 200
LOW_STOP_WORD_DENSITY = 0.1
HIGH_STOP_WORD_DENSITY = 0.2
MAX_LINK_DENSITY = 0.3
MAX_LINK_DENSITY_IN_ARTICLE = 0.8

# Article markup is ignored unless it covers more than this fraction of the page's unlinked text.
MIN_ARTICLE_SHARE = 0.2

# Accept prose outright only if its parent contains much of the page's text. Otherwise it may be a notice or comment.
MIN_PARENT_SHARE = 0.5

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
UNDECIDED = "undecided"


def _count_unlinked_chars(
    blocks: Column, predicate: Callable[[Column], Column]
) -> Column:
    char_counts = F.transform(
        F.filter(blocks, predicate),
        lambda block: F.length(block["text"]) - block["link_chars"],
    )
    return F.aggregate(char_counts, F.lit(0), lambda acc, count: acc + count)


def _is_central(block: Column) -> Column:
    return block["parent_share"] >= MIN_PARENT_SHARE


def _classify_block(block: Column, in_article: Column) -> Column:
    length = F.length(block["text"])
    link_density = block["link_chars"] / length
    stop_word_density = block["stop_words"] / block["words"]
    return (
        F.when(in_article & block["heading"], NEARLY_GOOD)
        .when(
            link_density
            > F.when(in_article, MAX_LINK_DENSITY_IN_ARTICLE).otherwise(
                MAX_LINK_DENSITY
            ),
            BAD,
        )
        .when(~in_article & block["text"].startswith("©"), BAD)
        .when(length < SHORT_CHARS, UNDECIDED)
        .when(
            (stop_word_density >= HIGH_STOP_WORD_DENSITY)
            & (length > LONG_CHARS)
            & (in_article | _is_central(block)),
            GOOD,
        )
        .when(stop_word_density >= LOW_STOP_WORD_DENSITY, NEARLY_GOOD)
        # Tables, code and unsupported languages also lack stop words, so low density alone doesn't reject a block.
        .when(in_article | (block["link_chars"] == 0), UNDECIDED)
        .otherwise(BAD)
    )


def _fallback_label(block: Column, label: Column) -> Column:
    """Return the label to use when no block on the page was classified as good."""
    return F.when(
        (label != BAD) & _is_central(block) & (F.length(block["text"]) >= SHORT_CHARS),
        GOOD,
    ).otherwise(label)


def _get_decided_blocks(blocks: Column, labels: Column, in_article: Column) -> Column:
    """Return the good and bad blocks with a sentinel at each end. Sentinels are good in an article, otherwise bad."""

    def make_entry(
        index: Column, is_good: Column, parent: Column, path: Column
    ) -> Column:
        return F.struct(
            index.alias("place"),
            is_good.alias("good"),
            parent.alias("parent"),
            path.alias("path"),
        )

    def make_entry_if_decided(block: Column, index: Column) -> Column:
        label = block["label"]
        return F.when(
            label.isin(GOOD, BAD),
            make_entry(index, label == GOOD, block["parent"], block["path"]),
        )

    labelled_blocks = F.arrays_zip(
        labels.alias("label"),
        blocks["parent"].alias("parent"),
        blocks["path"].alias("path"),
    )
    start_sentinel, end_sentinel = (
        F.array(make_entry(index, in_article, F.lit(-1), F.lit(-1)))
        for index in (F.lit(-1), F.size(blocks))
    )
    return F.concat(
        start_sentinel,
        F.array_compact(F.transform(labelled_blocks, make_entry_if_decided)),
        end_sentinel,
    )


def _find_decided_neighbours(decided_blocks: Column) -> Column:
    """Return the nearest decided blocks ``before`` and ``after`` each block. A decided block is its own ``after``."""
    neighbours_by_gap = F.zip_with(
        F.slice(decided_blocks, 1, F.size(decided_blocks) - 1),
        F.slice(decided_blocks, 2, F.size(decided_blocks)),
        lambda before, after: F.array_repeat(
            F.struct(before.alias("before"), after.alias("after")),
            after["place"] - before["place"],
        ),
    )
    return F.flatten(neighbours_by_gap)


def _should_keep_block(entry: Column, in_article: Column) -> Column:
    """Return whether to keep a block. Outside an article, a block between a good and a bad neighbour is kept
    only if it is the good one's sibling, is nearly good with the same DOM path, or is its heading.
    """
    block = entry["blocks"]
    label = entry["labels"]
    before = entry["around"]["before"]
    after = entry["around"]["after"]
    good_neighbour = F.when(before["good"], before).otherwise(after)
    is_related_to_good = (
        (block["parent"] == good_neighbour["parent"])
        | ((label == NEARLY_GOOD) & (block["path"] == good_neighbour["path"]))
        | (block["heading"] & after["good"])
    )
    return (
        F.when(label.isin(GOOD, BAD), label == GOOD)
        .when(before["good"] & after["good"], True)
        .when(before["good"] | after["good"], in_article | is_related_to_good)
        .otherwise(in_article & (label == NEARLY_GOOD))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``html`` into a ``text`` column, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with newlines. Regions marked up as boilerplate (menus, ads, comments, etc.) are removed
    first. If the markup identifies an article, only that region is considered. Pages are never
    truncated. A null page, or one with no main text, yields an empty string. Rows are processed
    independently, so duplicates are preserved and other columns pass through.
    """
    blocks = F.col("blocks")
    in_article = F.col("in_article")
    labels = F.col("labels")
    article_chars = _count_unlinked_chars(
        blocks, lambda block: block["region"] == ARTICLE
    )
    page_chars = _count_unlinked_chars(
        blocks, lambda block: block["region"] != FURNITURE
    )

    def is_candidate(block: Column) -> Column:
        return F.when(in_article, block["region"] == ARTICLE).otherwise(
            block["region"] != FURNITURE
        )

    fallback_labels = F.zip_with(blocks, labels, _fallback_label)
    content_entries = F.filter(
        F.arrays_zip("blocks", "labels", "around"),
        lambda entry: _should_keep_block(entry, in_article),
    )
    return (
        pages.select(F.struct("*").alias("row"), extract_blocks("html").alias("blocks"))
        .withColumn("in_article", article_chars > MIN_ARTICLE_SHARE * page_chars)
        .withColumn("blocks", F.filter(blocks, is_candidate))
        .withColumn(
            "labels",
            F.transform(blocks, lambda block: _classify_block(block, in_article)),
        )
        .withColumn(
            "labels",
            F.when(F.array_contains(labels, GOOD), labels).otherwise(fallback_labels),
        )
        .withColumn("decided", _get_decided_blocks(blocks, labels, in_article))
        .withColumn("around", _find_decided_neighbours(F.col("decided")))
        .select(
            F.col("row")
            .withField("text", F.array_join(content_entries["blocks"]["text"], "\n"))
            .alias("row")
        )
        .select("row.*")
    )
