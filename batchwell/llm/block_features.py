"""Per-block features for content extraction: DOM ancestry, text statistics and the page's text distribution."""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

from batchwell.llm.html_blocks import TextBlock, Element, HtmlPage

# Keywords that commonly identify page regions in tags, classes, ids and roles. Region weights are learned in training.
_REGION_KEYWORDS = {
    "content": "article main content post entry story prose",
    "menu": "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser more",
    "notice": "cookie consent gdpr notice alert modal popup overlay dialog disclaimer paywall",
    "advert": "ad advert advertisement advertising adsbygoogle adslot sponsor sponsored promo promotion",
    "form": "form button select label newsletter subscribe signup login search",
    "comments": "comment commentlist reply replies respond response discussion disqus feedback",
    "byline": "byline meta share sharing social tags",
}
_REGION_BY_KEYWORD = {
    word + suffix: region
    for region, words in _REGION_KEYWORDS.items()
    for word in words.split()
    for suffix in ("", "s")
}
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Prefixes and suffixes attached to a region keyword, as in ``topnav`` and ``cookiebar``.
_QUALIFIER_PATTERN = re.compile(
    "^(?:top|bottom|left|right|site|page|main|sub|global|user|reader)"
    "|(?:bar|box|area|wrap|wrapper|container|list|block|unit|section|panel|body)$"
)
# Classes like ``has-comments`` and ``category-ads`` describe a state or topic, not the element's role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_A-Z]\S*+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_KEYWORDS = (
    "cookie",
    "rights reserved",
    "subscribe",
    "advertisement",
    "sponsored",
    "privacy",
    "comments",
)
_MAX_BOILERPLATE_CHARS = 300
# Tags that structure body text rather than the page layout.
_TEXT_LEVEL_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd pre blockquote figure figcaption "
    "table caption thead tbody tfoot tr th".split()
)
_STRUCTURAL_TAGS = _TEXT_LEVEL_TAGS | frozenset(
    "article main section nav header footer aside form div td address".split()
)


class _AncestorContext(NamedTuple):
    """The tags and regions (``parts``) of an element and its ancestors, plus its nearest region and container."""

    tags: frozenset[str]
    parts: frozenset[str]
    nearest: str
    container: Element


def extract_block_features(page: HtmlPage) -> list[list[str]]:
    """Return the feature names for each block of the page."""
    contexts = _build_ancestor_contexts(page)
    prose_chars: Counter[Element] = Counter()
    for block in page.blocks:
        if contexts[block.element].parts <= {"content"}:
            prose_chars[contexts[block.element].container] += (
                len(block.text) - block.linked
            )
    total_chars = max(1, prose_chars.total())
    has_content_region = any(contexts[container].parts for container in +prose_chars)
    main_container = _find_main_container(prose_chars)
    has_article = any(
        "article" in contexts[container].tags for container in +prose_chars
    )
    h1_containers = {
        contexts[element].container for element in page.elements if element.tag == "h1"
    } & prose_chars.keys()
    main_subtree = _include_descendants(page, {main_container})
    h1_subtrees = _include_descendants(page, set(h1_containers))
    # If the headline's container has no prose, the article body must be elsewhere.
    h1_has_prose = any(
        _is_prose(block) and contexts[block.element].container in h1_subtrees
        for block in page.blocks
    )
    page_layout = f"{'none' if not h1_containers else 'prose' if h1_has_prose else 'alone'}:{has_content_region}"

    features, seen_headline = [], False
    for block, link_density in zip(
        page.blocks, _get_container_link_density(page, contexts)
    ):
        tags, regions, nearest_region, container = contexts[block.element]
        # Inside a heading, an inline element named "header" is just the heading's anchor.
        is_inline_boilerplate = not _detect_regions("", block.wrapping) <= {
            "content",
            "header",
        }
        is_boilerplate = is_inline_boilerplate or not regions <= {"content"}
        seen_headline |= "h1" in tags
        placement = (
            "furniture"
            if is_boilerplate
            else f"{container in main_subtree}:{container in h1_subtrees}:{page_layout}"
        )
        features.append(
            [
                f"leaf:{block.element.tag if block.element.tag in _STRUCTURAL_TAGS else 'other'}",
                *[f"under:{tag}" for tag in tags],
                *[f"part:{region}" for region in regions],
                f"nearest:{nearest_region}",
                f"furniture:{is_boilerplate}",
                f"inline_furniture:{is_inline_boilerplate}",
                f"headline:{'h1' in tags}:{'content' in regions}:{'h1' in tags and link_density > 1}",
                f"headline_passed:{seen_headline}",
                f"content_marked:{has_content_region}:{'content' in regions}:{is_boilerplate}",
                f"beside_article:{has_article and 'article' not in tags}:{'h1' in tags or 'h2' in tags}",
                f"gathering:{placement}",
                f"prose_share:{4 * prose_chars[container] // total_chars}",
                f"container_links:{link_density}",
                *_extract_text_features(block),
            ]
        )
    return features


def _find_main_container(prose_chars: Counter[Element]) -> Element | None:
    """Return the container with the most prose, weighting prose in its direct children by two thirds."""
    scores = prose_chars.copy()
    for container, num_chars in prose_chars.items():
        scores[container.parent] += 2 * num_chars // 3
    return max(scores, key=scores.get, default=None)


def _is_prose(block: TextBlock) -> bool:
    return block.element.tag != "h1" and 2 * block.linked < len(block.text)


def _get_container_link_density(
    page: HtmlPage, contexts: dict[Element, _AncestorContext]
) -> list[int]:
    """Return the link density of each block's container in thirds (0 to 3), rounded up."""
    containers = [contexts[block.element].container for block in page.blocks]
    link_chars, text_chars = Counter(), Counter()
    for block, container in zip(page.blocks, containers):
        link_chars[container] += block.linked
        text_chars[container] += len(block.text)
    return [
        math.ceil(3 * link_chars[container] / text_chars[container])
        for container in containers
    ]


def _extract_text_features(block: TextBlock) -> list[str]:
    text = block.text
    lowered = text.lower() if len(text) <= _MAX_BOILERPLATE_CHARS else ""
    return [
        f"length:{min(len(text).bit_length(), 10)}",
        f"links:{math.ceil(3 * block.linked / len(text))}",
        f"ends_sentence:{text[-1] in '.!?。'}",
        f"copyright:{'©' in lowered}",
        f"notice_words:{any([word in lowered for word in _BOILERPLATE_KEYWORDS])}",
    ]


def _build_ancestor_contexts(page: HtmlPage) -> dict[Element, _AncestorContext]:
    root, *elements = page.elements
    regions_by_element = {
        element: _detect_regions(element.tag, element.attributes)
        for element in page.elements
    }
    wrappers = _find_wrapper_elements(page, regions_by_element)
    contexts = {root: _AncestorContext(frozenset(), frozenset(), "", root)}
    for element in elements:
        tags, inherited_regions, nearest_region, container = contexts[element.parent]
        detected_regions = regions_by_element[element]
        own_regions = (
            detected_regions & {"content"}
            if element in wrappers
            else detected_regions - {"content"} or detected_regions
        )
        contexts[element] = _AncestorContext(
            (
                tags | {element.tag}
                if element.tag in _STRUCTURAL_TAGS
                and (own_regions or element not in wrappers)
                else tags
            ),
            inherited_regions | own_regions,
            min(own_regions, default=nearest_region),
            container if element.tag in _TEXT_LEVEL_TAGS else element,
        )
    return contexts


def _find_wrapper_elements(
    page: HtmlPage, regions_by_element: dict[Element, set[str]]
) -> set[Element]:
    """Return the elements that wrap the headline and most of the text. Classes like ``sidebar-left`` mislabel these.

    Long comments and sidebars must not outweigh a short article, so wrapping most of the non-boilerplate text is
    enough. That does not apply to a header, whose headline may be just the site name.
    """
    text_chars: Counter[Element | None] = Counter()
    for block in page.blocks:
        text_chars[block.element] += len(block.text)
    content_chars = text_chars.copy()
    headline_ancestors = set()
    for element in reversed(page.elements):
        text_chars[element.parent] += text_chars[element]
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)
        if element in headline_ancestors or regions_by_element[element] <= {"content"}:
            content_chars[element.parent] += content_chars[element]
    return {
        element
        for element in headline_ancestors - {None}
        if 2 * text_chars[element] > text_chars[None]
        or 2 * content_chars[element] > content_chars[None]
        and "header" not in regions_by_element[element]
    }


def _detect_regions(tag: str, attributes: dict[str, str]) -> set[str]:
    if tag in ("html", "body"):
        return set()
    regions = {_REGION_BY_KEYWORD.get(tag)}
    if attributes:
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        tokens = map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", attribute_text)),
        )
        regions.update(
            _REGION_BY_KEYWORD.get(token)
            or _REGION_BY_KEYWORD.get(_QUALIFIER_PATTERN.sub("", token))
            for token in tokens
        )
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            regions.add("hidden")
    return regions - {None}


def _include_descendants(page: HtmlPage, elements: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements
