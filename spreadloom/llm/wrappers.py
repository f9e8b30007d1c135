"""Main text extraction from web pages using per-host template induction.

Each host's pages are incrementally aligned to a template tree by simple tree matching (Yang, 1991). A template node
(slot) whose text is constant across pages is boilerplate; slots whose text varies are content. Rotating ads, teasers
and reader comments also vary, so the article is the subtree where varying prose is concentrated, excluding anything
the markup identifies as non-content.

Pages are aligned one cohort at a time. To detect constant text regardless of how pages are assigned to cohorts,
texts are also counted per host and per layout, keyed by the label path to their element.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from spreadloom.llm.frames import (
    ddl_to_arrow_schema,
    setting,
    stored,
    with_computed_columns,
)
from spreadloom.llm.markup import HEADINGS, Page, parse_page
from spreadloom.operators.joins import broadcast_if_small

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]+)"
_EXTRACTED_SCHEMA = "page_id long, url string, text string"
_DIGEST_SCHEMA = "layout long, headline long, keys array<long>, prose array<struct<head long, tail long, chars long>>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parsed pages are aligned in batches of this size to bound task memory. Every batch gets the host-wide counts.
_COHORT_BYTES = 8 << 20
# Layouts are identified by their containers down to this depth. Deeper ones mostly belong to the article.
_LAYOUT_DEPTH = 3
# Siblings with the same label share a slot, except for the first few with labels used mostly for layout.
_LAYOUT_LABELS = {"div", "td", "table"}
_LAYOUT_SLOTS = 8
# Once a node has this many distinct children, further ones are distinguished by tag only.
_MAX_KINDS = 64
# A page is not a near-duplicate if its new prose reaches this character count or this share of its prose.
_NEW_CHARS, _NEW_SHARE = 300, 0.2
_CONSTANT_RATIO = 0.9
# Minimum pages sharing an in-article text for it to be boilerplate: in its own slot, and among varying text.
_MIN_WITNESSES, _MIN_WITNESSES_IN_PROSE = 2, 6
_MAX_LINK_DENSITY = 0.7
# A container with one text per page holds rotating notices if this share of its text recurs with other articles.
_ROTATING_RATIO = 0.25
# Elements that contain part of an article, never all of it.
_CONTENT_TAGS = set(
    "blockquote dd dl figure li ol p pre section table tbody tr ul".split()
)


def extract_main_text(pages: DataFrame, cohort_size: int = 64) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from the full ``html`` of each row of ``pages``.

    Whitespace within a block is collapsed to one space, and blocks are joined with newlines. A null page, or one with
    no article, yields an empty string. A page with no host, or the only page of its host, is extracted from its own
    structure alone. Duplicate pages are all returned but counted once, so they do not make an article look constant.

    Pages are parsed twice on the map side: once for text hashes, which are counted per host, and once for compressed
    trees. Only these are shuffled. The pages of each host layout are hash-partitioned into cohorts of about
    ``cohort_size`` that are aligned independently, so hosts of any size are handled without sampling.
    """
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    host_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        host.alias("host"),
        col("html").alias("text"),
    )
    row_hash = xxhash64("page_id", "url", "text")
    host_pages = host_pages.withColumns(
        {
            "draw": row_hash,
            "site": when(isnull("host"), row_hash).otherwise(xxhash64("host")),
        }
    )

    digests = with_computed_columns(
        host_pages.where("host IS NOT NULL"), _compute_digests, _DIGEST_SCHEMA, "site"
    )
    # Order by row hash, with a tiebreaker so that duplicate rows also get distinct keys.
    sort_key = expr(
        "shiftleft(shiftright(draw, 32), 32) | (xxhash64(monotonically_increasing_id()) & 4294967295)"
    )
    digests = digests.withColumn("turn", sort_key).drop(
        "page_id", "url", "host", "text"
    )
    with setting(pages.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        digests = _flag_representative_pages(stored(digests, "page-digests"))
        layout_groups = broadcast_if_small(_group_layouts(digests, cohort_size))
        page_counts = _count_pages_by_key(_with_cohorts(digests, layout_groups))

    parsed = with_computed_columns(
        host_pages, _parse_pages, "layout long, tree binary", "site"
    ).drop("text")
    cohort_pages = _with_cohorts(parsed, layout_groups).select(
        "cohort", "draw", "site", "page_id", "url", "tree"
    )
    schema = ddl_to_arrow_schema(_EXTRACTED_SCHEMA)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, counts in _iter_cohorts(
            row for batch in batches for row in batch.to_pylist()
        ):
            texts = extract_articles(
                [row["page"] for row in rows], counts, rows[0]["site"]
            )
            yield pa.RecordBatch.from_pylist(
                [row | {"text": text} for row, text in zip(rows, texts)], schema
            )

    # Count rows have a null `draw`, so they sort before their cohort's pages.
    combined = cohort_pages.unionByName(page_counts, allowMissingColumns=True)
    return (
        combined.repartition("cohort")
        .sortWithinPartitions("cohort", "draw")
        .mapInArrow(extract_partition, _EXTRACTED_SCHEMA)
    )


def extract_articles(
    pages: list[Page],
    page_counts: Mapping[int, PageCounts] | None = None,
    site: int = 0,
) -> list[str]:
    """Induce a template from a batch of pages of one host and return each page's article text.

    ``page_counts`` covers all pages of the host, with keys derived from the host hash ``site``.
    """
    template, page_counts = Node("body"), page_counts or {}
    # Agreement among a few pages is weak evidence if their layout has pages outside this batch.
    is_full_group = page_counts.get(site, PageCounts()).in_group <= len(pages)
    min_support = _MIN_WITNESSES if is_full_group else _MIN_WITNESSES_IN_PROSE
    aligned_pages = [
        _AlignedPage(page, template, page_counts, site, min_support) for page in pages
    ]
    seen_affixes: set[str] = set()
    representatives = [page for page in aligned_pages if page.testify(seen_affixes)]
    for page in representatives:
        page.weigh()
    _collect_rotating_texts(representatives)
    return ["\n".join(text for _, text in page.article()) for page in aligned_pages]


class PageCounts(NamedTuple):
    """Deduplicated counts of the pages that contain a path, or a text at a path, per host and per layout group."""

    on_host: int = 0
    in_group: int = 0
    headlines_differ: bool = False


@dataclass(eq=False)
class Node:
    """A node in a page outline, with the ``elements`` it represents, or a slot in the template."""

    label: str
    children: list[Node] = field(default_factory=list)
    elements: list[int] = field(default_factory=list)
    n_pages: int = 0
    pages_by_text: Counter[str] = field(default_factory=Counter)
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    repeated_chars: int = 0
    stock: set[str] = field(default_factory=set)
    varying_prose: float = 0.0


def match_trees(left: Node, right: Node) -> tuple[int, tuple]:
    """Return the maximum number of node pairs that preserve labels, ancestry and sibling order (simple tree matching).

    Also returns the alignment, as (``left`` child index, ``right`` child index, subtree alignment) per matched pair.
    """
    if left.label != right.label:
        return 0, ()
    prev_row = [(0, ())] * (len(right.children) + 1)
    for i, left_child in enumerate(left.children):
        row = [(0, ())]
        for j, right_child in enumerate(right.children):
            best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            size, alignment = match_trees(left_child, right_child)
            if size and prev_row[j][0] + size > best[0]:
                best = prev_row[j][0] + size, (*prev_row[j][1], (i, j, alignment))
            row.append(best)
        prev_row = row
    return prev_row[-1][0] + 1, prev_row[-1][1]


class _AlignedPage:
    """A page with each of its elements mapped to a template slot."""

    def __init__(
        self,
        page: Page,
        template: Node,
        page_counts: Mapping[int, PageCounts],
        site: int,
        min_support: int,
    ):
        self.page = page
        self.tallies = page_counts
        self.quorum = min_support
        self.paths = _hash_paths(page, site)
        keys = {
            (element, text): _hash(text, self.paths[element])
            for element, text, _ in page.blocks
        }
        self.recurring = {
            block: page_counts[key] for block, key in keys.items() if key in page_counts
        }
        self.furniture = page.furniture()
        self.slots = [template] * len(page.parents)
        outline = _build_outline(page)
        self._merge(template, outline, match_trees(template, outline)[1])

    def _merge(self, slot: Node, node: Node, alignment: tuple) -> None:
        """Map the node's elements to ``slot`` and insert slots for children missing from the template."""
        for element in node.elements:
            self.slots[element] = slot
        matches = {
            j: (slot.children[i], child_alignment)
            for i, j, child_alignment in alignment
        }
        position = 0
        for j, child in enumerate(node.children):
            if j not in matches:
                slot.children.insert(position, Node(child.label))
            child_slot, child_alignment = matches.get(j, (slot.children[position], ()))
            position = slot.children.index(child_slot, position) + 1
            self._merge(child_slot, child, child_alignment)

    def testify(self, seen_affixes: set[str]) -> bool:
        """Add the page's texts to the slot statistics, or return False if it is a near-duplicate of earlier pages.

        An edited block usually keeps its prefix or suffix, so a block is new only if neither is in ``seen_affixes``.
        """
        prose_chars = {
            text: len(text) - link_chars
            for element, text, link_chars in self.page.blocks
            if not self.furniture[element]
        }
        new_chars = sum(
            chars
            for text, chars in prose_chars.items()
            if seen_affixes.isdisjoint(_prefix_and_suffix(text))
        )
        if new_chars < min(_NEW_SHARE * sum(prose_chars.values()), _NEW_CHARS):
            return False
        seen_affixes.update(*map(_prefix_and_suffix, prose_chars))
        for slot in set(self.slots):
            slot.n_pages += 1
        for slot, text in {
            (self.slots[element], text) for element, text, _ in self.page.blocks
        }:
            slot.repeated_chars += len(text) * (text in slot.pages_by_text)
            slot.pages_by_text[text] += 1
        for element, text, link_chars in self.page.blocks:
            self.slots[element].n_blocks += 1
            self.slots[element].chars += len(text)
            self.slots[element].link_chars += link_chars
        return True

    def weigh(self) -> None:
        """Add each slot's maximum element weight to its score, so many short comments do not outweigh one article."""
        max_weights: Counter[Node] = Counter()
        for element, weight in self._varying_prose().items():
            max_weights[self.slots[element]] = max(
                max_weights[self.slots[element]], weight
            )
        for slot, weight in max_weights.items():
            slot.varying_prose += weight / slot.n_pages

    def article(self) -> list[tuple[int, str]]:
        page = self.page
        prose_weights = self._varying_prose()
        container = self._container(prose_weights)
        if container is None:
            return []
        headline = self._headline_beside(container)
        in_region = self._region(container, headline, prose_weights)
        content = [
            (element, text)
            for element, text, _ in page.blocks
            if self._is_content(element, text, in_region)
        ]
        body_indices = [
            i for i, (element, _) in enumerate(content) if in_region[element]
        ]
        if not body_indices:
            return []
        # The headline and lead paragraph often come just before the element that contains the body.
        headline_indices = [
            i for i in range(body_indices[-1] + 1) if page.tag(content[i][0]) == "h1"
        ]
        headline_indices = headline_indices or [
            i for i in range(body_indices[0]) if content[i][0] == headline
        ]
        lead_indices = (
            range(headline_indices[-1], body_indices[0]) if headline_indices else ()
        )
        return [content[i] for i in (*lead_indices, *body_indices)]

    def may_rotate(self, element: int) -> bool:
        """Return whether the element is a container with one text per page that often repeats across pages."""
        slot = self.slots[element]
        tag = self.page.tag(element)
        is_single_block = (
            tag == "div" or (tag == "p" and slot.label != tag)
        ) and slot.n_blocks <= slot.n_pages
        return (
            is_single_block
            and slot.n_pages >= _MIN_WITNESSES_IN_PROSE
            and slot.repeated_chars > _ROTATING_RATIO * slot.chars
        )

    def _container(self, prose_weights: Counter[int]) -> int | None:
        """Find the article container from the slot with the most varying prose across pages, or None if there is none."""
        page = self.page
        weights = [
            slot.varying_prose if slot.n_pages else prose_weights[element]
            for element, slot in enumerate(self.slots)
        ]
        best = max(
            (element for element in range(len(weights)) if not self.furniture[element]),
            key=weights.__getitem__,
        )
        if not weights[best]:
            return None
        articles = (
            element for element in page.lineage(best) if page.tag(element) == "article"
        )
        candidates = (
            element
            for element in page.lineage(best)
            if page.tag(element) not in _CONTENT_TAGS
        )
        container = next(articles, next(candidates))
        # A <section> directly under <body> is the whole article rather than part of one.
        return best if container == 0 and page.tag(best) == "section" else container

    def _headline_beside(self, container: int) -> int | None:
        """Return the highest-level varying heading under the container's parent, if it precedes the container."""
        page = self.page
        parent = self.page.parents[container]
        headings = [
            element
            for element, text, _ in page.blocks
            if parent
            and page.tag(element) in HEADINGS
            and self._varies(element, text)
            and parent in page.lineage(element)
        ]
        top_heading = min(headings, key=page.tag, default=container)
        # A heading in its own wrapper may be the site name, unless other pages show that it varies.
        is_title = (
            page.tag(top_heading) == "h1"
            and self.slots[top_heading].n_pages >= _MIN_WITNESSES
        )
        return (
            top_heading
            if top_heading < container
            and (page.parents[top_heading] == parent or is_title)
            else None
        )

    def _region(
        self, container: int, headline: int | None, prose_weights: Counter[int]
    ) -> list[bool]:
        """Return a mask of the elements within the container's slot or a same-label sibling under the same headline."""
        page, region = self.page, {self.slots[container]}
        if headline is not None and page.tag(container) == "div":
            sibling_key = page.parents[container], page.labels[container]
            siblings = (
                i
                for i in +prose_weights
                if i > headline and (page.parents[i], page.labels[i]) == sibling_key
            )
            region.update(self.slots[sibling] for sibling in siblings)
        in_region = [slot in region for slot in self.slots]
        for element, parent in enumerate(page.parents):
            in_region[element] |= in_region[parent]
        return in_region

    def _varies(self, element: int, text: str) -> bool:
        return not self._is_constant(element, text, _MIN_WITNESSES, element)

    def _is_constant(
        self, element: int, text: str, min_pages: int, scope_element: int
    ) -> bool:
        """Return whether nearly all pages with ``scope_element`` contain the text, at host, layout or slot level."""
        if (element, text) in self.recurring:
            counts = zip(
                self.recurring[element, text][:2],
                self.tallies.get(self.paths[scope_element], PageCounts()),
            )
            if any(
                n_texts >= max(min_pages, _CONSTANT_RATIO * n_pages)
                for n_texts, n_pages in counts
            ):
                return True
        n_in_slot = self.slots[element].pages_by_text[text]
        return n_in_slot >= max(
            min_pages, self.quorum, _CONSTANT_RATIO * self.slots[scope_element].n_pages
        )

    def _varying_prose(self) -> Counter[int]:
        """Count the non-link characters in each container's varying blocks, down-weighting text shared across pages."""
        page, weights = self.page, Counter()
        containers = set(page.parents)
        n_blocks = Counter(element for element, _, _ in page.blocks)
        for element, text, link_chars in page.blocks:
            if not self.furniture[element] and self._varies(element, text):
                n_on_host = self.recurring.get((element, text), PageCounts()).on_host
                tag = page.tag(element)
                page_frequency = max(
                    self.slots[element].pages_by_text[text], n_on_host, 1
                )
                is_multiline = tag != "p" and n_blocks[element] > 1
                is_container = (
                    is_multiline or element in containers or tag in ("article", "main")
                )
                weights[element if is_container else page.parents[element]] += (
                    len(text) - link_chars
                ) / page_frequency
        return weights

    def _is_content(self, element: int, text: str, in_region: list[bool]) -> bool:
        page = self.page
        slot = self.slots[element]
        tag = self.page.tag(element)
        is_article_heading = tag in HEADINGS and (
            (in_region[element] and not in_region[0])
            or any(page.tag(ancestor) == "main" for ancestor in page.lineage(element))
        )
        parent = page.parents[element]
        in_content_header = (
            page.tag(parent) == "header" and not self.furniture[page.parents[parent]]
        )
        if self.furniture[element] and not (
            is_article_heading and (tag == "h1" or in_content_header)
        ):
            return False
        if tag not in HEADINGS and slot.link_chars > _MAX_LINK_DENSITY * slot.chars:
            return False
        if text in slot.stock or (
            slot.stock
            and self.recurring.get((element, text), PageCounts()).headlines_differ
        ):
            return False
        min_pages = (
            _MIN_WITNESSES_IN_PROSE
            if is_article_heading or len(slot.pages_by_text) > 1
            else _MIN_WITNESSES
        )
        return not self._is_constant(element, text, min_pages, parent)


def _collect_rotating_texts(representatives: list[_AlignedPage]) -> None:
    """Give each slot of rotating notices the texts that recur in it under different articles.

    Copies that differ in their comments repeat a lead or a body too. They are known by opening alike, or by having
    much other text in common.
    """
    cooccurring_texts: dict[tuple[Node, str], set[str]] = {}
    repeated_texts: dict[Node, list[str]] = {}
    for page in representatives:
        if not any(
            page.may_rotate(element)
            for element, _, _ in page.page.blocks
            if not page.furniture[element]
        ):
            continue
        blocks = page.article()
        opening_text = next(
            (text for element, text in blocks if not page.may_rotate(element)), None
        )
        for slot, text in {
            (page.slots[element], text)
            for element, text in blocks
            if page.may_rotate(element)
        }:
            other_texts = {other for _, other in blocks} - {text}
            seen_texts = cooccurring_texts.setdefault((slot, text), set())
            is_new_article = sum(map(len, other_texts & seen_texts)) < min(
                sum(map(len, other_texts)) / 2, _NEW_CHARS
            )
            if seen_texts and is_new_article and opening_text not in seen_texts:
                repeated_texts.setdefault(slot, []).append(text)
            seen_texts |= other_texts
    for slot, texts in repeated_texts.items():
        if sum(map(len, texts)) > _ROTATING_RATIO * slot.chars:
            slot.stock = set(texts)


def _prefix_and_suffix(text: str) -> tuple[str, str]:
    return text[:24], text[-24:]


def _build_outline(page: Page) -> Node:
    """Build the page's tree, collapsing repeated siblings such as paragraphs into one node."""
    nodes = [Node("body", elements=[0])]
    nodes_by_key: dict[tuple, Node] = {}
    sibling_counts: Counter[tuple[int, str]] = Counter()
    for element in range(1, len(page.parents)):
        parent = page.parents[element]
        label = page.labels[element]
        sibling_counts[parent, label] += label in _LAYOUT_LABELS
        key = (nodes[parent], label, min(sibling_counts[parent, label], _LAYOUT_SLOTS))
        if key not in nodes_by_key and len(nodes[parent].children) >= _MAX_KINDS:
            key = (nodes[parent], page.tag(element), 0)
        if key not in nodes_by_key:
            nodes_by_key[key] = Node(key[1])
            nodes[parent].children.append(nodes_by_key[key])
        nodes_by_key[key].elements.append(element)
        nodes.append(nodes_by_key[key])
    return nodes[0]


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def _hash_paths(page: Page, site: int) -> list[int]:
    """Hash the label path from the root to each element. The hashes are stable across cohorts."""
    paths = [site]
    for parent, label in zip(page.parents[1:], page.labels[1:]):
        paths.append(_hash(f" {label}", paths[parent]))
    return paths


def _hash_layout(page: Page, paths: list[int]) -> int:
    """Hash the page's outer containers, ignoring the paragraphs and lists inside them."""
    depths, container_counts = [0], Counter()
    for parent, label, path in zip(page.parents[1:], page.labels[1:], paths[1:]):
        depths.append(depths[parent] + 1)
        if (
            depths[-1] <= _LAYOUT_DEPTH
            and label not in _CONTENT_TAGS
            and label not in HEADINGS
        ):
            container_counts[path] = min(
                container_counts[path] + 1,
                _LAYOUT_SLOTS if label in _LAYOUT_LABELS and not parent else 1,
            )
    return _hash(str(sorted(container_counts.items())), paths[0])


def _compute_digests(htmls: pa.Array, sites: pa.Array) -> dict[str, list]:
    """Hash each page's layout, headline, paths and texts (``keys``), and the prefix and suffix of each prose block."""
    digests: dict[str, list] = {"layout": [], "headline": [], "keys": [], "prose": []}
    for html, site in zip(htmls.to_pylist(), sites.to_pylist()):
        page = parse_page(html or "")
        paths = _hash_paths(page, site)
        is_boilerplate = page.furniture()
        keys, prose_chars, titles = {site}, {}, []
        for element, text, link_chars in page.blocks:
            if not is_boilerplate[element] or page.tag(element) in HEADINGS:
                keys.update(
                    (
                        _hash(text, paths[element]),
                        paths[element],
                        paths[page.parents[element]],
                    )
                )
            if not is_boilerplate[element]:
                prose_chars[text] = len(text) - link_chars
            if page.tag(element) == "h1" or (
                page.tag(element) == "h2" and not is_boilerplate[element]
            ):
                titles.append(text)
        digests["layout"].append(_hash_layout(page, paths))
        digests["headline"].append(
            _hash("\n".join(titles) or next(iter(prose_chars), ""), site)
        )
        digests["keys"].append(list(keys))
        digests["prose"].append(
            [
                (*(_hash(affix, site) for affix in _prefix_and_suffix(text)), n)
                for text, n in prose_chars.items()
            ]
        )
    return digests


def _parse_pages(htmls: pa.Array, sites: pa.Array) -> dict[str, list]:
    compressor = zstandard.ZstdCompressor(level=1)
    layouts, trees = [], []
    for html, site in zip(htmls.to_pylist(), sites.to_pylist()):
        page = parse_page(html or "")
        layouts.append(_hash_layout(page, _hash_paths(page, site)))
        trees.append(
            compressor.compress(json.dumps(vars(page), ensure_ascii=False).encode())
        )
    return {"layout": layouts, "tree": trees}


def _flag_representative_pages(digests: DataFrame) -> DataFrame:
    """Add a ``witness`` flag that is false for near-duplicates of the host's earlier pages, ordered by ``turn``."""
    total_chars = expr("aggregate(prose.chars, 0L, (total, chars) -> total + chars)")
    blocks = digests.withColumn("total", total_chars).select(
        "turn", "total", posexplode("prose")
    )
    affixes = blocks.selectExpr(
        "turn",
        "total",
        "pos",
        "col.chars",
        "explode(array(col.head, col.tail)) AS edge",
    )
    shared_affixes = (
        affixes.groupBy("edge")
        .agg(F.min("turn").alias("earliest"), count("*").alias("n"))
        .where("n > 1")
    )
    overlap = affixes.join(broadcast_if_small(shared_affixes.drop("n")), "edge").where(
        "earliest < turn"
    )
    overlap = (
        overlap.drop("edge", "earliest")
        .distinct()
        .groupBy("turn", "total")
        .agg(F.sum("chars").alias("old"))
    )
    duplicates = overlap.where(
        col("total") - col("old") < least(_NEW_SHARE * col("total"), lit(_NEW_CHARS))
    )
    flagged = digests.join(
        broadcast_if_small(duplicates.selectExpr("turn", "false AS witness")),
        "turn",
        "left",
    )
    return flagged.fillna(True, "witness").drop("prose")


def _group_layouts(digests: DataFrame, cohort_size: int) -> DataFrame:
    """Map each ``layout`` to its ``group`` and that group's ``n_cohorts``, omitting main groups with a single cohort.

    A layout with too few distinct articles to induce a template is merged into the host's main group, which is the
    group of the layout with the most articles.
    """
    n_articles = count_distinct(when(col("witness"), col("headline"))).alias(
        "n_articles"
    )
    layouts = stored(
        digests.groupBy("site", "layout").agg(count("*").alias("n_pages"), n_articles),
        "layouts",
    )
    main_layouts = layouts.groupBy("site").agg(
        F.max(struct("n_articles", "layout"))["layout"].alias("main")
    )
    has_own_group = (col("n_articles") >= _MIN_WITNESSES_IN_PROSE) & (
        col("layout") != col("main")
    )
    group = when(has_own_group, col("layout")).otherwise(col("site"))
    grouped = layouts.join(broadcast_if_small(main_layouts), "site").withColumn(
        "group", group
    )
    cohort_counts = grouped.groupBy("site", "group").agg(
        ceil(F.sum("n_pages") / cohort_size).alias("n_cohorts")
    )
    cohort_counts = cohort_counts.where(
        (col("n_cohorts") > 1) | (col("group") != col("site"))
    ).drop("site")
    return grouped.join(broadcast_if_small(cohort_counts), "group").select(
        "layout", "group", "n_cohorts"
    )


def _with_cohorts(rows: DataFrame, layout_groups: DataFrame) -> DataFrame:
    grouped = rows.join(layout_groups, "layout", "left").withColumn(
        "group", coalesce("group", "site")
    )
    return grouped.withColumn(
        "cohort", xxhash64("group", pmod("draw", coalesce("n_cohorts", lit(1))))
    )


def _count_pages_by_key(digests: DataFrame) -> DataFrame:
    """Return the cross-cohort page counts (``tally``) of every recurring ``key`` in each ``cohort``."""
    keys = digests.select(
        "group", "cohort", "witness", "headline", explode("keys").alias("key")
    )
    recurring = (
        keys.where("witness")
        .groupBy("key")
        .agg(count("*").alias("on_host"))
        .where("on_host > 1")
    )
    cohort_keys = keys.join(broadcast_if_small(recurring), "key").groupBy(
        "group", "cohort", "key", "on_host"
    )
    headline = when(col("witness"), col("headline"))
    cohort_keys = cohort_keys.agg(
        count_if("witness").alias("n"),
        F.min(headline).alias("low"),
        F.max(headline).alias("high"),
    )
    cohort_keys = stored(cohort_keys, "cohort-keys")
    headlines_differ = expr("coalesce(min(low) < max(high), false) AS headlines_differ")
    group_totals = cohort_keys.groupBy("group", "key").agg(
        F.sum("n").alias("in_group"), headlines_differ
    )
    page_counts = cohort_keys.join(broadcast_if_small(group_totals), ["group", "key"])
    return page_counts.select(
        "cohort", "key", struct(*PageCounts._fields).alias("tally")
    )


def _iter_cohorts(
    rows: Iterable[dict],
) -> Iterator[tuple[list[dict], dict[int, PageCounts]]]:
    decompressor = zstandard.ZstdDecompressor()
    for _, cohort in groupby(rows, itemgetter("cohort")):
        batch, batch_bytes, page_counts = [], 0, {}
        for row in cohort:
            if row["tally"]:
                page_counts[row["key"]] = PageCounts(**row["tally"])
                continue
            if batch_bytes > _COHORT_BYTES:
                yield batch, page_counts
                batch, batch_bytes = [], 0
            tree = decompressor.decompress(row.pop("tree"))
            batch.append(row | {"page": Page(**json.loads(tree))})
            batch_bytes += len(tree) + 1024
        yield batch, page_counts
