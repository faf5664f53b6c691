"""Main-text extraction by wrapper induction.

Each host's most frequent layout is used as its template. Pages are aligned to the template by simple tree matching,
which assigns each text block to a slot. Text that appears in the same slot on most pages is constant (boilerplate),
and the subtree containing the varying text is the main content. Dynamic menus and ads also vary between pages,
so they are additionally penalized by their identifying markup and link density.

Only layouts and hashes are shuffled and all counts are additive, so the job tolerates arbitrary skew by host.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    flatten,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from reachledger.llm import dom
from reachledger.llm.joins import join_lookup_table
from reachledger.llm.tasks import map_records
from reachledger.llm.tree_matching import Tree, layout_text, slots, tree_of
from reachledger.operators.keyed import first_per_key
from reachledger.workspace import work_table

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"
_CONTENT_SHARE = 0.6
_LINK_SHARE = 0.8


def _with_host(pages: DataFrame) -> DataFrame:
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    return pages.select(col("page_id").cast("long"), "url", "html", host.alias("host"))


def _hash_block(block: dom.Block) -> int:
    return xxh3_64_intdigest(block.text.encode()) >> 1


def _count_non_link_chars(block: dom.Block) -> int:
    return max(len(block.text) - block.link_chars, 0)


def induce_wrappers(
    pages: DataFrame, *, min_pages: int = 3, constant_share: float = 0.8
) -> DataFrame:
    """Return one wrapper per host: its ``template``, ``content`` node and ``constants`` (slot and text hash).

    All pages are used, but they are deduplicated by text so that copies of an article are not treated as boilerplate.
    To handle near-duplicates, an ``article`` element with mostly constant text is treated as multiple versions of
    one article. Hosts with fewer than ``min_pages`` distinct pages get no wrapper.
    If several layouts are equally frequent, the shortest becomes the template.
    """
    outlines = map_records(
        _with_host(pages).filter("host IS NOT NULL").select("host", "html"),
        _extract_outlines,
        "host string, layout string, nodes array<int>, digests array<long>, chars array<long>",
    )
    outlines = outlines.withColumn("texts", xxhash64("digests"))
    outlines = work_table(first_per_key(outlines, ["host", "texts"], ["layout"]))

    most_frequent_layout = F.min(struct(-col("count"), length("layout"), "layout"))[
        "layout"
    ]
    templates = outlines.groupBy("host", "layout").count().groupBy("host")
    templates = templates.agg(
        most_frequent_layout.alias("template"), F.sum("count").alias("n_pages")
    )
    templates = work_table(templates.filter(col("n_pages") >= min_pages))

    joined = join_lookup_table(outlines, templates, ["host"], "inner")
    slot_values = map_records(
        joined.select(
            "host", "n_pages", "layout", "template", "nodes", "digests", "chars"
        ),
        _extract_slot_values,
        "host string, n_pages long, fillings array<struct<slot: int, digest: long, chars: long>>",
    )
    is_constant = count("*") >= constant_share * F.max("n_pages")
    text_stats = slot_values.select("host", "n_pages", inline("fillings")).groupBy(
        "host", "slot", "digest"
    )
    text_stats = text_stats.agg(
        is_constant.alias("constant"), F.sum("chars").alias("chars")
    )
    # Constants appear on most pages, so a host's collected list is only about as long as one page's block list.
    slot_stats = text_stats.groupBy("host", "slot").agg(
        collect_list(when(col("constant"), struct("slot", "digest"))).alias(
            "constants"
        ),
        F.sum(when(col("constant"), 0).otherwise(col("chars"))).alias("varying"),
        F.sum("chars").alias("chars"),
    )
    host_stats = slot_stats.groupBy("host").agg(
        array_sort(flatten(collect_list("constants"))).alias("constants"),
        map_from_entries(collect_list(struct("slot", "varying"))).alias("varying"),
        map_from_entries(collect_list(struct("slot", "chars"))).alias("chars"),
    )
    wrappers = map_records(
        templates.join(host_stats, "host").select(
            "host", "n_pages", "template", "constants", "varying", "chars"
        ),
        _build_wrappers,
        "host string, n_pages long, template string, constants array<struct<slot: int, digest: long>>, content int",
    )
    return work_table(wrappers)


def _extract_outlines(pages: Iterator[tuple]) -> Iterator[tuple]:
    for host, html in pages:
        layout, blocks = dom.parse(html)
        if blocks:
            nodes = [block.node for block in blocks]
            yield host, layout_text(layout), nodes, list(
                map(_hash_block, blocks)
            ), list(map(_count_non_link_chars, blocks))


def _extract_slot_values(outlines: Iterator[tuple]) -> Iterator[tuple]:
    for host, n_pages, layout, template, nodes, digests, chars in outlines:
        node_slots = slots(layout, template)
        deduped = {
            (node_slots[node], digest): size
            for node, digest, size in zip(nodes, digests, chars, strict=True)
        }
        yield host, n_pages, [
            (*slot_value, size) for slot_value, size in deduped.items()
        ]


def _build_wrappers(hosts: Iterator[tuple]) -> Iterator[tuple]:
    for host, n_pages, template, constants, varying_chars, chars in hosts:
        tree, varying_chars, chars = tree_of(template), dict(varying_chars), dict(chars)
        article_chars = {
            slot: chars[slot]
            for slot in _find_repeated_article_slots(tree, varying_chars, chars)
        }
        constants = [
            constant for constant in constants if constant["slot"] not in article_chars
        ]
        yield host, n_pages, template, constants, _find_content_node(
            tree, varying_chars | article_chars
        )


def _find_repeated_article_slots(
    tree: Tree, varying_chars: Mapping[int, int], chars: Mapping[int, int]
) -> Iterator[int]:
    """Yield the slots of mostly constant articles, skipping static teasers (no varying text and no title)."""
    for article in (
        node for node in range(len(tree.labels)) if tree.tag(node) == "article"
    ):
        text_slots = [
            slot for slot in range(article, tree.ends[article]) if slot in chars
        ]
        n_varying, n_total = (
            sum(sizes[slot] for slot in text_slots) for sizes in (varying_chars, chars)
        )
        if 2 * n_varying < n_total and (
            n_varying or any(tree.tag(slot) == "h1" for slot in text_slots)
        ):
            yield from text_slots


def _find_content_node(tree: Tree, chars: Mapping[int, int]) -> int:
    """Find the content root by descending into the subtree with the most text.

    Stop at an article, or before dropping the title or entering one of several similar sibling sections.
    """
    weights = [chars.get(i, 0) for i in range(len(tree.labels))]
    for i in range(len(weights) - 1, 0, -1):
        weights[tree.parents[i]] += weights[i]

    def contains_tag(tag: str, root: int) -> bool:
        return any(
            weights[i] and tree.tag(i) == tag for i in range(root, tree.ends[root])
        )

    node = 0
    while tree.tag(node) != "article":
        candidates = [child for child in tree.children[node] if weights[child]]
        semantic_nodes = [
            child
            for child in candidates
            if contains_tag("article", child) or contains_tag("main", child)
        ]
        best_child = max(
            semantic_nodes or candidates, key=weights.__getitem__, default=None
        )
        if len(semantic_nodes) != 1:
            if best_child is None or tree.tag(best_child) not in dom.CONTAINER_TAGS:
                break
            label = tree.labels[best_child]
            is_repeated = (label == "section" or "." in label) and sum(
                tree.labels[child] == label for child in candidates
            ) > 1
            has_title = any(tree.tag(child) == "h1" for child in candidates) or (
                node > 0 and contains_tag("h1", node)
            )
            drops_title = has_title and not contains_tag("h1", best_child)
            if (
                is_repeated
                or drops_title
                or weights[best_child] < _CONTENT_SHARE * weights[node]
            ):
                break
        node = best_child
    return node


def _extract_page_text(
    html: str | None,
    template: str | None,
    constants: list[dict] | None,
    content_slot: int | None,
) -> str:
    page = dom.parse(html)
    layout, blocks, content_root = layout_text(page.layout), page.blocks, None
    tree = tree_of(layout)
    if template:
        node_slots = slots(layout, template)
        if boilerplate := {
            (constant["slot"], constant["digest"]) for constant in constants
        }:
            blocks = [
                block
                for block in blocks
                if (node_slots[block.node], _hash_block(block)) not in boilerplate
            ]
        content_root = (
            node_slots.index(content_slot) if content_slot in node_slots else None
        )
    if not content_root or not any(
        content_root <= block.node < tree.ends[content_root] for block in blocks
    ):
        chars = Counter()
        for block in blocks:
            chars[block.node] += _count_non_link_chars(block)
        content_root = _find_content_node(tree, chars)
    blocks = [
        block
        for block in blocks
        if content_root <= block.node < tree.ends[content_root]
    ]
    if tree.tag(content_root) != "article":
        blocks = [
            block
            for block in blocks
            if block.link_chars < _LINK_SHARE * len(block.text)
            or tree.tag(block.node) in dom.HEADING_TAGS
        ]
    return "\n\n".join(block.text for block in blocks)


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text`` (content blocks in document order, joined by blank lines).

    Pages that have no host or wrapper, or do not match their wrapper, fall back to their own DOM tree. Null HTML
    produces empty text. Text is never truncated, and null or duplicate IDs are preserved.
    Other columns are ignored, and empty input returns no rows.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (page_id, url, _extract_page_text(*page)) for page_id, url, *page in rows
        )

    joined = join_lookup_table(
        _with_host(pages),
        wrappers.select("host", "template", "constants", "content"),
        ["host"],
    )
    inputs = joined.select("page_id", "url", "html", "template", "constants", "content")
    return map_records(
        inputs, extract_partition, "page_id long, url string, text string"
    )
