"""Extract the main text of web pages by removing each site's template boilerplate.

Every block subtree is hashed, and the pages containing each hash are counted per host across the whole crawl.
Subtrees that appear on many of a host's pages form its template. Counts are pre-aggregated within packs of pages
before the shuffle, and pages are never grouped by host, so a crawl dominated by one host does not cause skew.

A host with several layouts or editions has no template shared by most of its pages. Boxes (non-prose blocks) are
therefore also detected by their distinct page count, regardless of the size of the host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
)

from cardtally.llm.arrays import sum_by_key
from cardtally.llm.html_tree import BLOCK_TAGS, Page
from cardtally.llm.main_content import BOX_TAGS, extract_article_text
from cardtally.llm.packs import Buckets, Columns, Packs, lookup_global_counts

PACK_BYTES = 4 << 20

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a subtree as part of its host's template.

    The subtree must appear on at least ``min_pages`` pages and a fraction ``share`` of the host's pages. Paragraphs,
    lists and headings must meet ``min_prose_pages`` and ``prose_share``. Any other block (a *box*) is exempt from
    the share threshold if it appears on at least ``many_pages`` pages, excluding duplicates.
    """

    min_pages: int = 3
    share: float = 0.5
    min_prose_pages: int = 8
    prose_share: float = 0.9
    many_pages: int = 100


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main ``text`` and text length in code points (``n_chars``).

    Character references are decoded, whitespace within a block is collapsed, and each block becomes one line.
    There is no limit on page size or depth, and null or empty HTML yields an empty string. A page whose URL
    is null or has no host skips template detection and is extracted from its markup alone. Every row is counted
    and returned, including duplicates and rows with a null id. Other columns are ignored.
    """
    url = make_valid_utf8(url_column)
    normalized = pages.select(
        col(id_column).cast("long"),
        url,
        extract_host(url),
        make_valid_utf8(html_column),
    )
    packs = Packs.of(normalized.toDF("id", "url", "host", "html"), "html", PACK_BYTES)
    counts = lookup_global_counts(
        packs.ask(
            lambda pack: sum_by_key(
                np.concatenate([page.keys for page in _parse_pages(pack)])
            )
        )
    )
    answers = counts.unionByName(
        _find_common_boxes(packs, rule.many_pages), allowMissingColumns=True
    )
    extracted = packs.map_with(
        answers,
        partial(_extract, rule, packs.buckets),
        "id long, url string, text string",
    )
    n_chars = length("text").cast("long")
    return extracted.select("id", "url", "text", n_chars).toDF(
        id_column, url_column, "text", "n_chars"
    )


class _SitePage(NamedTuple):
    """A parsed page with its distinct block ``digests`` and the host-scoped ``keys`` used to count them.

    The first digest is the sentinel 0 on every page, so its count is the host's total page count.
    """

    tree: Page
    digests: np.ndarray
    keys: np.ndarray


def _parse_pages(pack: pa.Table) -> Iterator[_SitePage]:
    for host, html in zip(
        pack["host"].to_pylist(), pack["html"].fill_null("").to_pylist(), strict=True
    ):
        tree = Page(html)
        digest_set = (
            {
                0,
                *(
                    element.digest
                    for element in tree.elements
                    if element.tag in BLOCK_TAGS
                ),
            }
            if host
            else ()
        )
        digests = np.array(sorted(digest_set), np.uint64)
        host_hash = np.uint64(xxhash.xxh3_64_intdigest((host or "").encode()))
        yield _SitePage(tree, digests, (digests ^ host_hash).view(np.int64))


def _find_common_boxes(packs: Packs, min_pages: int) -> DataFrame:
    """Return the ``box`` keys found on at least ``min_pages`` distinct pages, once per ``pack`` containing them."""
    boxes = packs.map(_extract_box_keys, "page long, boxes array<long>").select(
        "pack", "page", explode("boxes").alias("box")
    )
    box_counts = boxes.groupBy("box").agg(
        count_distinct("page").alias("pages"), collect_set("pack").alias("packs")
    )
    return box_counts.filter(col("pages") >= min_pages).select(
        explode("packs").alias("pack"), "box"
    )


def _extract_box_keys(pack: pa.Table) -> Columns:
    boxes_by_page = {}
    for page in _parse_pages(pack):
        key_by_digest, elements = (
            dict(zip(page.digests.tolist(), page.keys.tolist(), strict=True)),
            page.tree.elements,
        )
        if key_by_digest:
            keys = {
                key_by_digest[element.digest]
                for element in elements
                if element.digest and element.tag in BOX_TAGS
            }
            boxes_by_page[key_by_digest[elements[0].digest]] = list(keys)
    return {"page": list(boxes_by_page), "boxes": list(boxes_by_page.values())}


def _extract(
    rule: TemplateRule, buckets: Buckets, pack: pa.Table, answers: pa.Table
) -> Columns:
    pages = list(_parse_pages(pack))
    keys, _ = sum_by_key(np.concatenate([page.keys for page in pages]))
    page_counts = buckets.answers_for(keys, answers)
    texts = []
    common_box_keys = set(answers["box"].drop_null().to_pylist())
    for page in pages:
        counts = page_counts[np.searchsorted(keys, page.keys)]
        # Exclude duplicates of this page from the counts, since they are not evidence of a template.
        counts = counts - counts[page.digests == page.tree.elements[0].digest] + 1
        shares = counts / counts[:1]
        frequent = page.digests[(counts >= rule.min_pages) & (shares >= rule.share)]
        frequent_prose = page.digests[
            (counts >= rule.min_prose_pages) & (shares >= rule.prose_share)
        ]
        common_boxes = page.digests[
            [key in common_box_keys for key in page.keys.tolist()]
        ]
        texts.append(
            extract_article_text(
                page.tree,
                *(
                    set(digests.tolist()) - {0}
                    for digests in (frequent, frequent_prose, common_boxes)
                ),
            )
        )
    return {"id": pack["id"], "url": pack["url"], "text": texts}
