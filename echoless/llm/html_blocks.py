"""Split an HTML page into blocks of visible text, each with its tag path.

A path is an integer bitmask: one bit per known ancestor tag, semantic flags inferred from element
names, and hash buckets for all other names. The ``FURNITURE`` flag marks boilerplate.
"""

import re
import zlib
from collections import Counter
from html import unescape
from itertools import takewhile
from typing import NamedTuple

# Elements that start a new block, and void elements, which have no content.
_BLOCK_TAGS = (
    """address article aside blockquote body br button caption center dd details dialog
    div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend
    li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered: raw text elements, then those that contain markup.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_RENDERED_TAGS = set(
    "audio canvas datalist object select svg template video".split()
)
# Elements implicitly closed by a sibling's start tag, unless a container lies between the two.
_SIBLINGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "a": {"a"},
}
_SIBLINGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_CONTAINERS = {"dl", "menu", "ol", "table", "ul"}

# Tags and class/id/role tokens that commonly indicate boilerplate or main content.
BOILERPLATE_TAGS = "aside button dialog footer form header menu nav".split()
BOILERPLATE_NAMES = (
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer discussion foot footer gdpr header legal login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
CONTENT_TAGS = ["article", "main"]
CONTENT_NAMES = ["article", "content", "entry", "main", "post", "story"]
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_LANDMARK_TAGS = {*BOILERPLATE_TAGS, *CONTENT_TAGS}
# Tokens after one of these qualifiers, as in "has-sidebar", don't describe the element itself.
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

FURNITURE, CONTENT, ARTICLE, HEADING, HEADER, LINK, UNSHOWN = (1 << n for n in range(7))
_TAG_FLAGS = {tag: 1 << n for n, tag in enumerate(_BLOCK_TAGS, 7)}
_FIRST_HASHED = 7 + len(_BLOCK_TAGS)
PATH_FLAGS = 96
_FLAGS_OF_TAG = _TAG_FLAGS | dict.fromkeys(_NON_RENDERED_TAGS, UNSHOWN) | {"a": LINK}
_FLAGS_OF_TAG |= {
    f"h{level}": _TAG_FLAGS[f"h{level}"] | HEADING for level in range(1, 7)
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"<(?:({'|'.join(_RAW_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|itemprop|hidden|style", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OPEN_SIBLING_DEPTH = 16
# Truncate to eight digits: that already exceeds any code point, and int() rejects very long input.
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    text: str
    path: int
    link_share: float


def page_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed.

    Malformed markup is parsed leniently, in linear time.
    """
    blocks: list[Block] = []
    tag_stack = [""]
    path_stack = [0]
    open_counts = Counter()
    text_parts: list[str] = []
    path, text_length, link_length = -1, 0, 0

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            path_stack.pop()
            open_counts[closed_tag := tag_stack.pop()] -= 1
            if closed_tag == tag:
                break

    tokens = _MARKUP.split(html) + [None, "/html", ""]
    for text, tag, attributes in zip(tokens[::4], tokens[2::4], tokens[3::4]):
        if text and not path_stack[-1] & UNSHOWN:
            text_parts.append(text := _decode_entities(text))
            if text and not text.isspace():
                path &= path_stack[-1]
                text_length += len(text)
                link_length += len(text) if path_stack[-1] & LINK else 0
        if tag is None:
            continue
        tag_name = tag.lower().lstrip("/")
        if tag_name in _TAG_FLAGS:
            if text_length:
                blocks.append(
                    Block(
                        " ".join("".join(text_parts).split()),
                        path,
                        link_length / text_length,
                    )
                )
            text_parts = []
            path = -1
            text_length = 0
            link_length = 0
        if tag[0] == "/":
            close_tag(tag_name)
        elif tag_name not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            if tag_name in _TAG_FLAGS and tag_name != "button":
                close_tag("p")
            if tag_name in _SIBLINGS:
                close_tag(_find_open_sibling(tag_stack, tag_name))
            if attributes != "/":
                path_stack.append(_extend_path(path_stack[-1], tag_name, attributes))
                tag_stack.append(tag_name)
                open_counts[tag_name] += 1
    return blocks


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _find_open_sibling(tag_stack: list[str], tag: str) -> str:
    for open_tag in reversed(tag_stack[-_OPEN_SIBLING_DEPTH:]):
        if open_tag in _SIBLINGS[tag]:
            return open_tag
        if open_tag in _CONTAINERS:
            break
    return ""


def _extend_path(path: int, tag: str, attributes: str) -> int:
    """Compute an element's path bitmask from its parent's path, its tag and its attributes."""
    path |= _FLAGS_OF_TAG.get(tag, 0)
    names = set()
    if _RELEVANT_ATTRIBUTE.search(attributes) and tag not in ("html", "body"):
        for key, value in _ATTRIBUTE.findall(attributes):
            if (key := key.lower()) in ("class", "id", "role", "itemprop"):
                for name in value.split():
                    parts = map(str.lower, _NAME_PART.findall(name))
                    names.update(takewhile(lambda part: part not in _QUALIFIERS, parts))
            elif key == "hidden" or (key == "style" and _HIDDEN_STYLE.search(value)):
                path |= UNSHOWN
    elif tag not in _LANDMARK_TAGS:
        return path

    boilerplate_hints = names.intersection(BOILERPLATE_NAMES) | {tag}.intersection(
        BOILERPLATE_TAGS
    )
    is_article = tag == "article" or not names.isdisjoint(_ARTICLE_NAMES)
    if tag == "main":
        path = path & ~FURNITURE | CONTENT
    elif boilerplate_hints == {"header"} and (path & ARTICLE or is_article):
        path |= HEADER
    elif boilerplate_hints:
        path |= FURNITURE
    elif is_article and not path & FURNITURE:
        path |= CONTENT | ARTICLE
    elif is_article or not names.isdisjoint(CONTENT_NAMES):
        path |= CONTENT
    for name in names:
        path |= 1 << _FIRST_HASHED + zlib.crc32(name.encode()) % (
            PATH_FLAGS - _FIRST_HASHED
        )
    return path
