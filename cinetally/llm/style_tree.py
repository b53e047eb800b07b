"""Main text extraction with site style trees (Yi, Liu and Li, 2003).

The pages of each host are merged into a tree of their layout elements. Template content gets a low
importance score: elements whose children always have the same style, and text that is distributed
evenly across pages. Low-importance branches are then pruned from each page.

The tree is a table with one row per node, built by aggregation, so it scales to hosts of any size.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.arrays import split_batches
from cinetally.llm.page_layout import Element, Page, text_hash
from cinetally.llm.rows import checkpoint_and_clean_shuffles, utf8_bytes
from cinetally.operators.joins import lookup_join

# Trees of up to this many nodes are broadcast, which takes about 50 MB per Python worker.
MAX_BROADCAST_NODES = 200_000

# Each additional style shifts weight from an element's children to its own presentation entropy.
_ATTENUATION = 0.9

# Declared articles are treated as teasers only if other text scores this many times higher.
_MARKUP_BOOST = 5

# Ads and comments vary between pages, and a single-page host has no repetition, so entropy cannot
# distinguish them from an article. Detect them by tag, or by keyword in a class, id or role.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_COMMENT_NAMES = frozenset("comment comments discussion replies reply".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs complementary"
    " consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related share sharing sidebar social sponsor"
    " sponsored subscribe widget".split()
)

_HOST = re.compile(
    r"\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)

# Maps a path to (style count, presentation importance, importance of the element's own text).
NodeStatsByPath = Mapping[int, tuple[int, float, float]]
_SINGLETON_NODE_STATS = (1, 1.0, 1.0)


def site_style_tree(pages: DataFrame) -> DataFrame:
    """Return (path, site, pages, styles, presentation, content) for elements on multiple pages.

    `presentation` is the entropy of the element's styles (its child sequences), using its page
    count as the log base. `content` is 1 minus the mean entropy of its text blocks over those
    pages, normalized by the site maximum so that a site of identical pages has no template text.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            counts = Counter(
                feature
                for page in _parse_pages(batch)
                for feature in _extract_features(page)
            )
            columns = [*zip(*counts), counts.values()]
            names = ["site", "path", "is_style", "feature", "pages"]
            yield pa.record_batch([pa.array(column) for column in columns], names)

    is_style = F.col("is_style")
    log_pages = F.log("pages")
    max_entropy = F.log("pages")
    schema = "site long, path long, is_style boolean, feature long, pages long"
    nodes = checkpoint_and_clean_shuffles(
        _select_sources(pages)
        .mapInArrow(count_features, schema)
        .groupBy("site", "path", "is_style", "feature")
        .agg(F.sum("pages").alias("pages"))
        .groupBy("site", "path")
        .agg(
            F.count_if(is_style).alias("styles"),
            F.sum(F.when(is_style, F.col("pages") * log_pages)).alias("style_spread"),
            F.avg(F.when(~is_style, log_pages)).alias("text_spread"),
            F.sum(F.when(is_style, F.col("pages"))).alias("pages"),
        )
        .filter(F.col("pages") > 1)
        .withColumn(
            "presentation",
            1 - F.try_divide(F.col("style_spread") / F.col("pages"), max_entropy),
        )
        .withColumn("content", F.round(1 - F.try_divide("text_spread", max_entropy), 9))
    )
    site_maxima = checkpoint_and_clean_shuffles(
        nodes.groupBy("site").agg(F.max("content").alias("peak"))
    )
    normalized_content = F.coalesce(F.try_divide("content", "peak"), F.lit(1.0)).alias(
        "content"
    )
    joined = lookup_join(nodes, site_maxima, ["site"])
    return joined.select(
        "path", "site", "pages", "styles", "presentation", normalized_content
    )


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.3,
    trust_markup: bool = True,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return (page_id, url, text, n_chars) for every (page_id, url, html) row.

    Branches with an importance (0 to 1) below `threshold` are pruned. Link text has zero
    importance. With `trust_markup`, so does anything marked up as a menu, ad, comment or similar,
    or located outside the page's declared articles. The remaining blocks are joined with newlines,
    with character references decoded and whitespace collapsed.

    Pages are never truncated, and null or text-free HTML yields an empty string. Pages whose url
    has no host are scored in isolation. Ids may be null or duplicated: every row gets its own
    result, and duplicate pages do not turn an article into a template. Other columns are dropped.
    """
    tree = checkpoint_and_clean_shuffles(site_style_tree(pages).drop("site", "pages"))
    sources = _select_sources(pages)
    make_pruner = partial(_PagePruner, threshold=threshold, trust_markup=trust_markup)
    if tree.count() <= broadcast_nodes:
        nodes = _index_by_path(tree.collect())
        sources = sources.withColumn("nodes", F.lit(None))
    else:
        nodes = {}
        sources = _attach_page_nodes(sources, tree)
    nodes_bc = pages.sparkSession.sparkContext.broadcast(nodes)

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            texts = [
                make_pruner(
                    page,
                    (
                        _index_by_path(map(dict.values, page_nodes))
                        if page_nodes
                        else nodes_bc.value
                    ),
                ).main_text()
                for page, page_nodes in zip(
                    _parse_pages(batch), batch["nodes"].to_pylist()
                )
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, "string")
            )

    extracted = sources.mapInArrow(
        extract_text, "page_id long, url binary, text string"
    )
    url = F.col("url").cast("string")
    return extracted.select(
        "page_id", url, "text", F.length("text").cast("long").alias("n_chars")
    )


class _PagePruner:
    """Scores and prunes a single page using its site's style tree."""

    def __init__(
        self, page: Page, nodes: NodeStatsByPath, threshold: float, trust_markup: bool
    ):
        self._page = page
        self._threshold = threshold
        self._trust_markup = trust_markup
        self._nodes = {
            element: nodes.get(element.path, _SINGLETON_NODE_STATS)
            for element in page.elements
        }
        boilerplate = _find_boilerplate(page) if trust_markup else set()
        self._length = {
            e: 0 if e in boilerplate else sum(map(len, e.blocks)) for e in page.elements
        }

    def main_text(self) -> str:
        """Return the text that remains after pruning low-importance branches."""
        important = [
            e
            for e, length in self._length.items()
            if self._worth(e) > self._threshold * length
        ]
        article_elements = [
            e
            for e in self._length
            if self._trust_markup and e.article and self._prose(e)
        ]
        scores = {e: self._worth(e) for e in important}
        scores |= {e: _MARKUP_BOOST * self._worth(e) for e in article_elements}
        if not scores:
            return ""
        best = max(scores, key=lambda e: (scores[e], self._prose(e)))
        if best in article_elements:
            important = [
                e for e in important if e.article == best.article or e.has_title
            ]

        # Always retain the path to the top-scoring element, however much template surrounds it.
        retained = set(best.lineage())
        importance = self._branch_importance()
        for element in self._page.elements:
            if element.parent in retained and importance[element] > self._threshold:
                retained.add(element)
        content_elements = retained.intersection([best, *important])
        return "\n".join(
            text for element, text in self._page.blocks if element in content_elements
        )

    def _prose(self, element: Element) -> int:
        return max(self._length[element] - element.linked, 0)

    def _worth(self, element: Element) -> float:
        _, _, content = self._nodes[element]
        return self._prose(element) * content

    def _branch_importance(self) -> dict[Element, float]:
        """Blend each element's presentation score with its subtree's length-weighted score."""
        subtree_length = Counter(self._length)
        child_scores = Counter()
        importance = {}
        for element in reversed(self._page.elements):
            num_styles, presentation, _ = self._nodes[element]
            subtree_score = (self._worth(element) + child_scores[element]) / max(
                subtree_length[element], 1
            )
            weight = _ATTENUATION**num_styles if element.child_labels else 1
            importance[element] = (1 - weight) * presentation + weight * subtree_score
            subtree_length[element.parent] += subtree_length[element]
            child_scores[element.parent] += (
                importance[element] * subtree_length[element]
            )
        return importance


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked up as boilerplate, including their descendants.

    An article's own header is not boilerplate. Neither is an element that wraps the article, even
    if it is a form or its class indicates that the page has a sidebar.
    """
    subtree_length = Counter()
    subtree_tags = defaultdict(set)
    for element in reversed(page.elements):
        subtree_length[element] += sum(map(len, element.blocks))
        subtree_tags[element] |= (
            {element.tag, "h1"} if element.has_title else {element.tag}
        )
        subtree_length[element.parent] += subtree_length[element]
        subtree_tags[element.parent] |= subtree_tags[element]

    def is_boilerplate(element: Element) -> bool:
        markers = _BOILERPLATE_NAMES.intersection(element.names) | _BOILERPLATE_TAGS & {
            element.tag
        }
        if (
            not markers
            or markers == {"header"}
            and element.article
            or "main" in subtree_tags[element]
        ):
            return False
        if element.tag == "article" and "h1" in subtree_tags[element]:
            return False
        content_tags = {"h1"} if markers & _COMMENT_NAMES else {"h1", "article"}
        return not (
            content_tags & subtree_tags[element]
            and 2 * subtree_length[element] > subtree_length[None]
        )

    boilerplate = set()
    for element in page.elements:
        if element.parent in boilerplate or is_boilerplate(element):
            boilerplate.add(element)
    return boilerplate


def _extract_features(page: Page) -> Iterator[tuple[int, int, bool, int]]:
    site = page.elements[0].path
    for element in page.elements:
        yield site, element.path, True, text_hash(repr(element.child_labels))
        for text in set(element.blocks):
            yield site, element.path, False, text_hash(text)


def _attach_page_nodes(sources: DataFrame, tree: DataFrame) -> DataFrame:
    """Join each page to the nodes on its paths. Used when the tree is too large to broadcast."""

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            paths = [
                [element.path for element in page.elements]
                for page in _parse_pages(batch)
            ]
            yield pa.record_batch({"page": batch["page"], "paths": paths})

    sources = sources.withColumn("page", F.struct("page_id", F.xxhash64("url", "html")))
    schema = f"{sources.select('page').schema.toDDL()}, paths array<long>"
    paths = sources.mapInArrow(list_paths, schema).select(
        "page", F.explode("paths").alias("path")
    )
    nodes = F.collect_list(F.struct(*tree.columns)).alias("nodes")
    page_nodes = (
        lookup_join(checkpoint_and_clean_shuffles(paths.distinct()), tree, ["path"])
        .groupBy("page")
        .agg(nodes)
    )
    return sources.join(checkpoint_and_clean_shuffles(page_nodes), "page", "left")


def _select_sources(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("binary")
    return pages.select(
        F.col("page_id").cast("long"), url, utf8_bytes("html").alias("html")
    )


def _parse_pages(batch: pa.RecordBatch) -> Iterator[Page]:
    for url, html_bytes in zip(batch["url"].to_pylist(), batch["html"].to_pylist()):
        html = html_bytes.decode("utf-8-sig", errors="replace")
        host = _HOST.match((url or b"").decode(errors="replace").lower())[1]
        yield Page(text_hash(host or html), html, _BOILERPLATE_NAMES)


def _index_by_path(rows: Iterable[Iterable]) -> NodeStatsByPath:
    return {path: tuple(stats) for path, *stats in rows}
