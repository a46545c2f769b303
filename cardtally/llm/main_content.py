"""Extract the main content of a page, given the subtrees that belong to its site's template.

Subtree frequency alone cannot detect adverts and reader comments, which differ on every page, or any
boilerplate on a single-page site. Those are detected from their markup. The article is then, in order of
preference, an explicit ``<article>`` element, the container in which body text follows the title, or the
span from the last heading through the largest block of body text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence, Set
from functools import cached_property
from itertools import accumulate, pairwise

from cardtally.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, Page

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment comments
    consent cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Captions that introduce a boilerplate section.
BOILERPLATE_CAPTION = re.compile(
    r"(\d+ |reader )?(comments|replies|responses)( \(\d+\))?|advertisement|sponsored|related (articles|posts|stories)",
    re.IGNORECASE,
)
# Prefixes of classes that describe a state or a topic, such as "has-sidebar" or "tag-cookies".
QUALIFIER_PREFIXES = frozenset("category has is no tag with".split())
# Classes of the element that wraps an article's own title.
TITLE_CONTAINER_NAMES = frozenset("article-header entry-header post-header".split())
# Tags that make up prose content.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt li ol p pre table tbody td th thead tr ul".split()
)
BOX_TAGS = BLOCK_TAGS - PROSE_TAGS - {"body", "html"}
MENU_TAGS = frozenset("div dl ol section table td ul".split())
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())

# An explicit article with a lower fraction of unique text is a near-duplicate of others, not mostly template.
MIN_OWN_SHARE = 0.3
# A title with at least this much body text beside it identifies the article, regardless of page size.
MIN_ARTICLE_CHARS = 150
MENU_LINK_DENSITY = 0.7


def extract_article_text(
    page: Page,
    frequent: Set[int],
    ubiquitous: Set[int],
    widespread: Set[int] = frozenset(),
) -> str:
    """Return the article text, one block per line.

    ``frequent`` holds the digests of subtrees found on many pages of the site, and ``ubiquitous`` those found
    on nearly all. Prose inside the article is deleted only if it is ubiquitous, since articles quote each other.
    An explicit article that is frequent as a whole is a duplicate rather than a template, and is kept.

    ``widespread`` holds the digests of layout blocks with a high absolute page count, however small their fraction
    of the site. These are deleted from the selected article, unless they contain its title or most of its text.
    """
    pruner = _PagePruner(page)
    pruner.delete_surroundings()
    article = pruner.declared_article()
    if article is None:
        # A fully recurring page is either a widely duplicated article or empty. Only the latter is fully ubiquitous.
        pruner.delete_recurring(
            0, frequent, ubiquitous, keep_chars=1 if ubiquitous else 0
        )
        pruner.delete_recurring(0, ubiquitous, ubiquitous)
    elif page.elements[article].digest not in frequent:
        pruner.delete_recurring(
            article,
            frequent,
            ubiquitous,
            keep_chars=MIN_OWN_SHARE * pruner.size_of(article),
        )
    pruner.delete_menus(article or 0)
    span = pruner.likeliest_stretch() if article is None else pruner.stretch_of(article)
    pruner.delete_boxes(*span, widespread)
    return pruner.render(*span)


def _is_boilerplate(element: Element) -> bool:
    return element.tag in BOILERPLATE_TAGS or _has_boilerplate_attributes(element)


def _has_boilerplate_attributes(element: Element) -> bool:
    if not element.markup or element.tag in ("html", "body", "main"):
        return False
    attributes = element.attributes()
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    if re.search(
        r"display\s*:\s*none|visibility\s*:\s*hidden", attributes.get("style", "")
    ):
        return True
    labels = (
        set(f"{attributes.get('class', '')} {attributes.get('id', '')}".split())
        - TITLE_CONTAINER_NAMES
    )
    label_tokens = (re.split(r"[^a-z]+", label) for label in labels)
    return any(
        tokens[0] not in QUALIFIER_PREFIXES and not BOILERPLATE_WORDS.isdisjoint(tokens)
        for tokens in label_tokens
    )


def _find_article_titles(block: Element, subtree: Sequence[Element]) -> list[Element]:
    """Return the titles to keep from boilerplate in an article: its h1s, or the first heading of a plain header."""
    titles = [element for element in subtree if element.tag == "h1"]
    if titles or block.tag != "header" or _has_boilerplate_attributes(block):
        return titles
    return [
        element
        for element in subtree
        if element.tag in HEADING_TAGS and not _is_boilerplate(element)
    ][:1]


def _is_main(element: Element) -> bool:
    return (
        element.tag == "main"
        or "main" in element.markup
        and element.attributes().get("role") == "main"
    )


def _any_between(sorted_values: list[int], start: int, end: int) -> bool:
    return bisect_left(sorted_values, start) < bisect_left(sorted_values, end)


class _PagePruner:
    """Incrementally deletes subtrees from a page. Elements are referenced by index."""

    def __init__(self, page: Page) -> None:
        self._elements = page.elements
        self._texts = list(page.texts)
        self._measure()

    def delete_surroundings(self) -> None:
        """Delete boilerplate subtrees, keeping article headings, syntax-highlighted code and content wrappers."""
        elements = self._elements
        index = 1
        article_end = 0
        code_end = 0
        title_starts = [elements[title].start for title in self._headings({"h1"})]
        while index < len(elements):
            element = elements[index]
            is_flagged = element.digest and (
                _is_boilerplate(element) or self._is_captioned(element, title_starts)
            )
            is_code_span = element.tag == "span" and index < code_end
            if (
                not is_flagged
                or is_code_span
                or self._is_named_after_itself(element)
                or self._wraps_content(index)
            ):
                code_end = max(
                    code_end, element.after if element.tag in ("code", "pre") else 0
                )
                article_end = max(
                    article_end,
                    (
                        element.after
                        if element.tag == "article" or _is_main(element)
                        else 0
                    ),
                )
                index += 1
                continue
            subtree = elements[index : element.after] if index < article_end else ()
            titles = [
                (title, self._texts[title.start : title.end])
                for title in _find_article_titles(element, subtree)
            ]
            self._delete(element)
            for title, texts in titles:
                self._texts[title.start : title.end] = texts
            index = element.after
        self._measure()

    def declared_article(self) -> int | None:
        """Return the index of the largest ``<article>``, or of its parent if it has siblings of similar size.

        Titled articles take precedence. Untitled ones are ignored if the page has a titled container.
        """
        elements = self._elements
        articles = [
            index
            for index, element in enumerate(elements)
            if element.tag == "article" and self._size(element)
        ]
        titles = self._headings({"h1"})
        titled = [
            index
            for index in articles
            if _any_between(titles, index, elements[index].after)
        ]
        if not titled and (
            not articles or self._titled_container(self._running_text()) is not None
        ):
            return None
        largest = max(titled or articles, key=self.size_of)
        siblings = [
            index
            for index in titled or articles
            if elements[index].parent == elements[largest].parent
        ]
        return (
            largest
            if 2 * self.size_of(largest) > sum(map(self.size_of, siblings))
            else elements[largest].parent
        )

    def likeliest_stretch(self) -> tuple[int, int]:
        """Infer the text span of an article with no explicit markup, within the main element if there is one."""
        elements = self._elements
        main = next(
            (
                element
                for element in elements
                if _is_main(element) and self._size(element)
            ),
            elements[0],
        )
        self._texts = [
            text if main.start <= i < main.end else ""
            for i, text in enumerate(self._texts)
        ]
        self._measure()

        body_sizes = self._running_text()
        titled_container = self._titled_container(body_sizes)
        first_title = min(self._headings({"h1"}), default=0)
        body_sizes = {
            index: size
            for index, size in body_sizes.items()
            if elements[index].after > first_title
        }
        max_size = max(body_sizes.values(), default=0)
        if titled_container is not None or not max_size:
            return self.stretch_of(titled_container or 0)
        body = elements[
            min(index for index, size in body_sizes.items() if 2 * size >= max_size)
        ]
        signature = body.tag, body.markup
        matches = [
            index
            for index in body_sizes
            if (elements[index].tag, elements[index].markup) == signature
        ]
        titles = [
            index
            for index in self._headings({"h1"}) or self._headings(HEADING_TAGS)
            if index < body.after
        ]
        first_index = min([*matches, *titles[-1:]])
        return elements[first_index].start, max(
            elements[index].end for index in matches
        )

    def stretch_of(self, index: int) -> tuple[int, int]:
        """Return an element's text span as a half-open range of text node indices."""
        return self._elements[index].start, self._elements[index].end

    def size_of(self, index: int) -> int:
        """Return the number of characters remaining in an element."""
        return self._size(self._elements[index])

    def delete_recurring(
        self, root: int, frequent: Set[int], ubiquitous: Set[int], keep_chars: float = 0
    ) -> None:
        """Delete the recurring blocks under ``root``, unless fewer than ``keep_chars`` characters would remain."""
        container = self._elements[root]
        snapshot = list(self._texts)
        for element in self._elements[root + 1 : container.after]:
            if element.tag in BLOCK_TAGS and element.digest in (
                ubiquitous if element.tag in PROSE_TAGS else frequent
            ):
                self._delete(element)
        self._measure()
        if self._size(container) < keep_chars:
            self._texts = snapshot
            self._measure()

    def delete_boxes(self, span_start: int, span_end: int, digests: Set[int]) -> None:
        """Delete small, untitled blocks matching ``digests`` from a span, unless too little text would remain."""
        span_size = self._size_before[span_end] - self._size_before[span_start]
        blocks = [
            (index, block)
            for index, block in enumerate(self._elements)
            if block.digest in digests
            and span_start <= block.start
            and block.end <= span_end
            and 0 < 2 * self._size(block) <= span_size
        ]
        if not blocks:
            return
        titles = self._headings({"h1"})
        snapshot = list(self._texts)
        for index, block in blocks:
            if not _any_between(titles, index, block.after):
                self._delete(block)
        self._measure()
        if (
            self._size_before[span_end] - self._size_before[span_start]
            < MIN_OWN_SHARE * span_size
        ):
            self._texts = snapshot
            self._measure()

    def delete_menus(self, root: int) -> None:
        """Delete the lists and blocks under ``root`` that have no title and little text outside links."""
        link_sizes = [0] * len(self._texts)
        last_link_end = 0
        for link in self._elements:
            if (
                link.tag == "a"
                and link.start >= last_link_end
                and "href" in link.markup.lower()
            ):
                link_sizes[link.start : link.end] = (
                    len(text.strip()) for text in self._texts[link.start : link.end]
                )
                last_link_end = link.end
        link_prefix_sums = [0, *accumulate(link_sizes)]
        titles = self._headings({"h1"})
        for index in (
            range(root + 1, self._elements[root].after) if link_prefix_sums[-1] else ()
        ):
            element = self._elements[index]
            non_link_size = self._size(element) - (
                link_prefix_sums[element.end] - link_prefix_sums[element.start]
            )
            is_menu = non_link_size < min(
                (1 - MENU_LINK_DENSITY) * self._size(element), MIN_ARTICLE_CHARS
            )
            if (
                is_menu
                and element.tag in MENU_TAGS
                and not _any_between(titles, index, element.after)
            ):
                self._delete(element)
        self._measure()

    def render(self, span_start: int, span_end: int) -> str:
        """Return the text remaining in a span, one block per line."""
        boundaries = {
            pos
            for block in self._elements
            if block.tag in BLOCK_TAGS
            for pos in (block.start, block.end)
        }
        boundaries = sorted(
            {
                span_start,
                span_end,
                *(pos for pos in boundaries if span_start < pos < span_end),
            }
        )
        lines = (
            " ".join("".join(self._texts[start:end]).split())
            for start, end in pairwise(boundaries)
        )
        return "\n".join(filter(None, lines))

    def _headings(self, tags: Set[str]) -> list[int]:
        return [
            index
            for index, element in enumerate(self._elements)
            if element.tag in tags and self._size(element)
        ]

    def _running_text(self) -> Counter:
        """Count the body text characters of each container, excluding headings and nested containers."""
        body_sizes = Counter({0: self.size_of(0)})
        for index, element in enumerate(self._elements[1:], 1):
            if self._containers[index] == index:
                body_sizes[index] += self._size(element)
            if self._containers[index] == index or element.tag in HEADING_TAGS:
                body_sizes[self._containers[element.parent]] -= self._size(element)
        return +body_sizes

    @cached_property
    def _containers(self) -> list[int]:
        """Each element's nearest container with block children, possibly itself. A text-only div does not count."""
        block_parents = {
            element.parent for element in self._elements if element.tag in BLOCK_TAGS
        }
        containers = [0]
        for index, element in enumerate(self._elements[1:], 1):
            is_container = element.tag in CONTAINER_TAGS and index in block_parents
            containers.append(index if is_container else containers[element.parent])
        return containers

    def _titled_container(self, body_sizes: Counter) -> int | None:
        """Find the innermost container with enough body text around each title, and return the largest, if any."""
        nearest = [0]
        for index, element in enumerate(self._elements[1:], 1):
            nearest.append(
                index
                if body_sizes[index] >= MIN_ARTICLE_CHARS
                else nearest[element.parent]
            )
        largest = max(
            (nearest[title] for title in self._headings({"h1"})),
            key=body_sizes.__getitem__,
            default=None,
        )
        return largest if body_sizes[largest] >= MIN_ARTICLE_CHARS else None

    def _is_captioned(self, element: Element, title_starts: list[int]) -> bool:
        """Check whether an element is the innermost block that starts with a boilerplate caption and has more text."""
        if element.tag not in ("div", "section") or not self._size(element):
            return False
        text_index = (
            bisect_right(self._size_before, self._size_before[element.start]) - 1
        )
        if not BOILERPLATE_CAPTION.fullmatch(
            self._texts[text_index].strip().rstrip(":")
        ):
            return False
        block = self._elements[
            bisect_right(self._elements, text_index, key=lambda e: e.start) - 1
        ]
        while block.parent >= 0 and not (
            block.tag in BLOCK_TAGS
            and self._size_before[block.end] > self._size_before[text_index + 1]
        ):
            block = self._elements[block.parent]
        return block is element and not _any_between(
            title_starts, element.start, element.end
        )

    def _is_named_after_itself(self, element: Element) -> bool:
        """Check whether a heading has only an anchor id that is a multi-word slug of its text, like "related-work"."""
        if element.tag not in HEADING_TAGS or element.attributes().keys() != {"id"}:
            return False
        text = "".join(self._texts[element.start : element.end]).lower()
        text_words, id_words = (
            re.findall("[a-z]+", value) for value in (text, element.attributes()["id"])
        )
        return (
            text_words == id_words
            and len(text_words) > 1
            and not BOILERPLATE_CAPTION.fullmatch(" ".join(text_words))
        )

    def _wraps_content(self, index: int) -> bool:
        element = self._elements[index]
        if element.tag not in ("article", "div", "form", "section"):
            return False
        has_main, has_title = (
            _any_between(indices, index + 1, element.after)
            for indices in self._mains_and_titles
        )
        return (
            has_main
            or has_title
            and 2 * self._size(element) > self._size(self._elements[0])
        )

    @cached_property
    def _mains_and_titles(self) -> tuple[list[int], list[int]]:
        main_indices = [
            index for index, element in enumerate(self._elements) if _is_main(element)
        ]
        return main_indices, [
            index for index, element in enumerate(self._elements) if element.tag == "h1"
        ]

    def _delete(self, element: Element) -> None:
        self._texts[element.start : element.end] = [""] * (element.end - element.start)

    def _measure(self) -> None:
        self._size_before = [0, *accumulate(len(text.strip()) for text in self._texts)]

    def _size(self, element: Element) -> int:
        return self._size_before[element.end] - self._size_before[element.start]
