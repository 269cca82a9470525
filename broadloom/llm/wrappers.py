"""Main text extraction from web pages using wrapper induction.

Each page's DOM tree is aligned with its host's most frequent tree, assigning each text block to a slot shared across
the host's pages. Spark then measures how the text in each slot varies over all pages. Repeated slots and blocks form
the host's template; those that vary are its content. Menus, adverts and reader comments also vary, so elements that
the markup identifies as such boilerplate are never treated as content.
"""

import ast
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    xxhash64,
)

from broadloom.cluster import stage_as_parquet
from broadloom.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    TextBlock,
    Node,
    Page,
    TreeMatcher,
)
from broadloom.llm.text import slice_by_text_bytes
from broadloom.operators.keyed import join_lookup

# A slot is part of the template if at least this fraction of its blocks also appears on other pages. A block is part
# of the template if it appears on at least this fraction of the pages containing its slot.
CONSTANT_TEXT_RATIO = 0.8
# Minimum number of pages a slot or block must appear on, regardless of host size.
MIN_SUPPORT_PAGES = 4
# On a small host, a slot qualifies with less support if its repeated block count reaches this fraction of the pages.
SMALL_HOST_RATIO = 0.01
# Maximum rules per host to attach to every page. Above this, each page looks up only the rules for its own slots.
INLINE_RULES = 256
# Weight of template text when locating the article: enough to find it on a host that has only duplicate pages.
TEMPLATE_WEIGHT = 0.02


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


# The slot present on every page, and the sentinel digest that matches all blocks in a slot.
ROOT_SLOT, WHOLE_SLOT = _hash_text(""), -1


@dataclass(frozen=True)
class Wrappers:
    """The ``model`` outline of each ``host``, and its template as rules of ``host``, ``slot`` and ``digest``.

    A rule applies to pages containing its slot. Its digest identifies a constant block, or is ``WHOLE_SLOT``.
    """

    models: DataFrame
    rules: DataFrame


def _with_hosts(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url``, the HTML as ``text``, and ``host``, which is null if the URL has no host."""
    host = regexp_extract(
        lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    markup = coalesce("html", lit(""))
    return pages.select(
        "page_id", "url", markup.alias("text"), nullif(host, lit("")).alias("host")
    )


def _drop_boilerplate(page: Page) -> list[TextBlock]:
    """Return the blocks outside boilerplate elements, exempting whole-article containers and article headlines."""
    text_lengths, article_ancestors = Counter(), set()
    for block in page.blocks:
        lineage = block.node.lineage()
        for depth, node in enumerate(lineage):
            text_lengths[node] += len(block.text)
            if node.tag == "h1" or node.role == "main":
                article_ancestors.update(
                    ancestor
                    for ancestor in lineage[depth + 1 :]
                    if ancestor.tag not in ("header", "nav")
                )

    def is_content(block: TextBlock) -> bool:
        lineage = block.node.lineage()
        is_headline = block.node.tag in HEADING_TAGS and any(
            node.role in ("article", "main") for node in lineage
        )
        return all(
            (is_headline and node.tag == "header")
            or (
                node in article_ancestors
                and 2 * text_lengths[node] > text_lengths[page.root]
            )
            for node in lineage
            if node.role == "furniture"
        )

    return list(filter(is_content, page.blocks))


def _summarize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    list_type = pa.list_(pa.int64())
    for batch in slice_by_text_bytes(batches):
        outlines, positions, digests = [], [], []
        for page in map(Page, batch["text"].to_pylist()):
            outlines.append(repr(page.outline()))
            blocks = _drop_boilerplate(page)
            positions.append([block.node.place for block in blocks])
            digests.append([_hash_text(block.text) for block in blocks])
        columns = {
            "outline": outlines,
            "places": pa.array(positions, list_type),
            "digests": pa.array(digests, list_type),
        }
        yield pa.record_batch({"host": batch["host"], **columns})


def _assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matcher = TreeMatcher()
    parse_outline = lru_cache(1 << 10)(ast.literal_eval)
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in ("outline", "model", "places"))
        )
        slots = [
            list(
                map(
                    matcher.slots(
                        parse_outline(outline), parse_outline(model)
                    ).__getitem__,
                    positions,
                )
            )
            for outline, model, positions in rows
        ]
        yield batch.select(["host", "n_pages", "digests"]).append_column(
            "slots", pa.array(slots, pa.list_(pa.int64()))
        )


def induce_wrappers(pages: DataFrame) -> Wrappers:
    """Learn each host's template. Slots are evaluated on the pages containing them, so small sections are learned too.

    Uses all pages after deduplication. Only their outlines and digests are shuffled, in partial aggregations.
    """
    host_pages = _with_hosts(pages).where("host IS NOT NULL")
    summaries = host_pages.mapInArrow(
        _summarize_pages,
        "host string, outline string, places array<long>, digests array<long>",
    )
    summaries = stage_as_parquet(summaries.where("size(places) > 0").distinct())
    models = summaries.groupBy("host", "outline").count().groupBy("host")
    models = models.agg(
        expr("min(struct(-count, length(outline), outline)).outline"), F.sum("count")
    )
    models = stage_as_parquet(models.toDF("host", "model", "n_pages"))

    aligned = join_lookup(summaries, models, "host", "digests", "inner")
    aligned = aligned.mapInArrow(
        _assign_slots,
        "host string, n_pages long, digests array<long>, slots array<long>",
    )
    whole_slots_sql = f"transform(array_distinct(slots), slot -> struct(slot AS slots, {WHOLE_SLOT}L AS digests))"
    explode_sql = f"inline(concat(array_distinct(arrays_zip(slots, digests)), {whole_slots_sql})) AS (slot, digest)"
    digest_counts = stage_as_parquet(
        aligned.selectExpr("host", "n_pages", explode_sql)
        .groupBy("host", "n_pages", "slot", "digest")
        .count()
    )
    slot_stats = digest_counts.groupBy("host", "n_pages", "slot").agg(
        expr(f"sum(if(digest = {WHOLE_SLOT}, count, 0)) AS witnesses"),
        expr(f"sum(if(digest != {WHOLE_SLOT}, count, 0)) AS blocks"),
        expr(f"sum(if(digest != {WHOLE_SLOT} AND count > 1, count, 0)) AS repeated"),
    )
    slot_stats = stage_as_parquet(
        slot_stats.where(
            f"witnesses >= {MIN_SUPPORT_PAGES} OR repeated >= {SMALL_HOST_RATIO} * n_pages"
        )
    )
    slot_rules = slot_stats.where(
        f"repeated >= {CONSTANT_TEXT_RATIO} * blocks"
    ).selectExpr("host", "slot", f"{WHOLE_SLOT}L")
    frequent_blocks = digest_counts.where(
        f"digest != {WHOLE_SLOT} AND count >= {MIN_SUPPORT_PAGES}"
    )
    block_rules = (
        join_lookup(
            frequent_blocks,
            slot_stats.select("slot", "host", "witnesses"),
            ["slot", "host"],
            "digest",
            "inner",
        )
        .where(f"count >= {CONSTANT_TEXT_RATIO} * witnesses")
        .selectExpr(
            "host",
            f"if(count >= {CONSTANT_TEXT_RATIO} * n_pages, {ROOT_SLOT}L, slot) AS slot",
            "digest",
        )
    )
    return Wrappers(
        models.drop("n_pages"), stage_as_parquet(block_rules.union(slot_rules))
    )


def _list_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matcher = TreeMatcher()
    parse_outline = lru_cache(1 << 10)(ast.literal_eval)
    for batch in slice_by_text_bytes(batches):
        slots = [
            matcher.slots(Page(row["text"]).outline(), parse_outline(row["model"]))
            for row in batch.to_pylist()
        ]
        yield batch.select(["host", "page"]).append_column(
            "slots", pa.array(slots, pa.list_(pa.int64()))
        )


def _group_rules(rules: DataFrame, key: str) -> DataFrame:
    grouped = rules.groupBy(key).agg(
        collect_set(struct("slot", "digest")).alias("rules")
    )
    return grouped.selectExpr(key, "rules.slot AS slots", "rules.digest AS digests")


def _join_rules(pages: DataFrame, wrappers: Wrappers) -> DataFrame:
    """Join each page with its host's ``model`` and the ``slots`` and ``digests`` of all rules that may apply."""
    large_hosts = (
        wrappers.rules.groupBy("host").count().where(f"count > {INLINE_RULES}")
    )
    large_hosts = stage_as_parquet(large_hosts.selectExpr("host", "true AS is_large"))
    inline_rules = _group_rules(
        join_lookup(wrappers.rules, large_hosts, "host", "slot").where(
            "is_large IS NULL"
        ),
        "host",
    )
    hosts = stage_as_parquet(
        wrappers.models.join(large_hosts, "host", "left").join(
            inline_rules, "host", "left"
        )
    )
    host_pages = join_lookup(_with_hosts(pages), hosts, "host", "page_id")
    if large_hosts.isEmpty():
        return host_pages

    large_host_pages = stage_as_parquet(
        host_pages.where("is_large")
        .drop("slots", "digests")
        .withColumn("page", xxhash64("host", "text"))
    )
    slots = stage_as_parquet(
        large_host_pages.mapInArrow(
            _list_slots, "host string, page long, slots array<long>"
        )
    )
    slots = slots.selectExpr("host", "page", "explode(slots) AS slot")
    page_rules = stage_as_parquet(
        _group_rules(
            join_lookup(slots, wrappers.rules, ["slot", "host"], "page", "inner"),
            "page",
        )
    )
    return host_pages.where("is_large IS NULL").unionByName(
        join_lookup(large_host_pages, page_rules, "page", "page_id").drop("page")
    )


def _find_article_node(
    root: Node, weights: dict[TextBlock, float], headlines: list[TextBlock]
) -> Node:
    """Return the element marked as the article, falling back to the one where non-template text is concentrated."""
    scores = Counter()
    for block, weight in weights.items():
        for node in block.node.lineage():
            scores[node] += weight
    h1_ancestors = {
        node
        for block in weights
        if block.node.tag == "h1"
        for node in block.node.lineage()
    }
    articles = [
        n
        for n in scores
        if n.role == "article" and (n in h1_ancestors or 4 * scores[n] >= scores[root])
    ]
    if articles:
        return max(articles, key=lambda node: (node in h1_ancestors, scores[node]))

    node = max(
        (node for node in scores if node.role == "main"), key=scores.get, default=root
    )
    paragraph_counts = Counter(
        ancestor
        for block in weights
        if block.node.tag == "p"
        for ancestor in block.node.lineage()
    )
    for candidate in headlines[0].node.lineage()[1:-1] if headlines else ():
        score_ratio = (scores[candidate] - weights[headlines[0]]) / scores[root]
        if score_ratio >= (0.1 if paragraph_counts[candidate] > 2 else 0.5):
            return candidate
    block_counts = Counter(
        ancestor for block in weights for ancestor in block.node.lineage()
    )
    while containers := [
        child for child in node.children if child.tag not in PROSE_TAGS
    ]:
        best = max(containers, key=scores.__getitem__)
        sections = [
            n
            for n in containers
            if n.label == best.label != "div"
            and n.tag not in ("tr", "td")
            and scores[n]
        ]
        nested_score = sum(
            scores[child]
            for child in node.children
            if child.tag == "h1" or child.tag not in PROSE_TAGS
        )
        is_dominant = (
            scores[best] >= 0.6 * scores[node] and nested_score >= 0.95 * scores[node]
        )
        is_one_paragraph = (
            node is not root and block_counts[best] == 1 and not best.children
        )
        if len(sections) > 1 or is_one_paragraph or not is_dominant:
            break
        node = best
    return node


def _find_container(block: TextBlock) -> Node:
    return next(node for node in block.node.lineage() if node.tag not in PROSE_TAGS)


def extract_article_text(
    page: Page, template_positions: set[int], constant_digests: set[int]
) -> str:
    """Return the article text with template blocks removed.

    Slot rules never drop plain paragraphs in the article body, because a host may publish duplicate articles.
    Those paragraphs are removed only if they are constant blocks and such blocks make up a minor part of the article.
    """
    blocks = _drop_boilerplate(page)
    template_blocks = {
        block for block in blocks if block.node.place in template_positions
    }
    lacks_unique_text = all(
        block in template_blocks or 2 * block.linked > len(block.text)
        for block in blocks
    )
    weights = {
        b: (len(b.text) - b.linked + 1)
        * (TEMPLATE_WEIGHT if b in template_blocks else 1)
        for b in blocks
    }
    headlines = [
        block
        for block in blocks
        if block.node.tag == "h1"
        and (lacks_unique_text or block not in template_blocks)
    ]
    article = _find_article_node(page.root, weights, headlines)
    article_blocks = [block for block in blocks if article in block.node.lineage()]

    container_scores = Counter()
    for block in article_blocks:
        container_scores[_find_container(block)] += weights[block]
    body = max(container_scores, key=container_scores.get, default=None)
    body_blocks = {
        block
        for block in article_blocks
        if _find_container(block) is body
        and (block.node is body or "." not in block.node.label)
    }
    content_blocks = body_blocks | {
        b
        for b in article_blocks
        if b not in template_blocks
        and (b.linked < 0.8 * len(b.text) or b in headlines[:1])
    }
    constant_blocks = (
        {
            block
            for block in content_blocks
            if _hash_text(block.text) in constant_digests
        }
        if constant_digests
        else set()
    )
    if len(constant_blocks) < len(content_blocks) and len(constant_blocks) <= max(
        len(content_blocks) // 2, 2
    ):
        content_blocks -= constant_blocks
    if article.role != "article" and not any(
        block.node.tag == "h1" for block in content_blocks
    ):
        content_blocks.update(headlines[:1])
    return "\n".join(block.text for block in blocks if block in content_blocks)


def _extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matcher = TreeMatcher()
    parse_outline = lru_cache(1 << 10)(ast.literal_eval)
    for batch in slice_by_text_bytes(batches):
        texts = []
        for row in batch.to_pylist():
            page, rules = Page(row["text"]), set(
                zip(row["slots"] or (), row["digests"] or ())
            )
            slots = (
                matcher.slots(page.outline(), parse_outline(row["model"]))
                if row["model"]
                else ()
            )
            template_positions, page_slots = {
                i for i, slot in enumerate(slots) if (slot, WHOLE_SLOT) in rules
            }, set(slots)
            constant_digests = {
                digest for slot, digest in rules if slot in page_slots
            } - {WHOLE_SLOT}
            texts.append(
                extract_article_text(page, template_positions, constant_digests)
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame, wrappers: Wrappers | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each input row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines. If ``wrappers`` is omitted, they are induced from these pages, with the shortest outline chosen as the
    model when frequencies tie. If a page has no host or is its host's only page, extraction relies on markup alone.
    Null or empty HTML yields empty text, and pages are never truncated.
    """
    pages_with_rules = _join_rules(
        pages, induce_wrappers(pages) if wrappers is None else wrappers
    )
    extracted = pages_with_rules.mapInArrow(
        _extract_texts, pages_with_rules.select("page_id", "url", "text").schema
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
