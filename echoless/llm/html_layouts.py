"""Generate synthetic training pages for the block labeller from known text and random layouts.

Labels derived from a crawl's markup cover only the layouts in that crawl. These pages add layouts
it may lack, such as comments inside the article or pages built entirely from generic ``div`` tags.
"""

import random
import string
from collections.abc import Callable, Sequence
from functools import partial
from html import escape

from echoless.llm.html_blocks import (
    CONTENT_NAMES,
    CONTENT_TAGS,
    BOILERPLATE_NAMES,
    BOILERPLATE_TAGS,
)

# HTML markup and one label per block (True for main content).
Fragment = tuple[str, list[bool]]


class LayoutGenerator:
    def __init__(self, paragraphs: list[str], seed: int = 0):
        self._random = random.Random(seed)
        self._prose = paragraphs + [
            self._filler() for _ in range(100 - len(paragraphs))
        ]

    def page(self) -> Fragment:
        """Generate a random page and its block labels.

        Most pages use semantic markup for boilerplate, some also for content, and some for neither.
        """
        mark_boilerplate = self._chance(0.85)
        mark_content = mark_boilerplate and self._chance(0.8)

        def make_boilerplate(max_count: int) -> list[Fragment]:
            count = self._random.randint(0, max_count)
            return [
                self._furniture(mark_boilerplate, mark_content) for _ in range(count)
            ]

        content = (
            [self._article(mark_boilerplate, mark_content)]
            if self._chance(0.97)
            else []
        )
        if self._chance(0.4):
            wrapper = (
                self._random.choice(["main", 'div id="content"'])
                if mark_content
                else "div"
            )
            boilerplate = [
                self._furniture(True, False) for _ in range(2 * mark_boilerplate)
            ]
            content = [
                self._inside(wrapper, *boilerplate[:1], *content, *boilerplate[1:])
            ]
        parts = [*make_boilerplate(3), *content, *make_boilerplate(4)]
        if self._chance(0.3):
            parts = [self._inside(self._unnamed(), *parts)]
        if self._chance(0.9):
            parts = [self._inside("html", self._inside("body", *parts))]
        return _concat_fragments(parts)

    def _article(self, mark_boilerplate: bool, mark_content: bool) -> Fragment:
        parts = [
            self._passage() for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 14]))
        ]
        while mark_boilerplate and self._chance(0.35):
            parts.insert(
                self._random.randint(0, len(parts)), self._furniture(True, False)
            )
        tag = self._unnamed()
        if mark_content:
            content_div = f'div class="{self._random.choice(CONTENT_NAMES)}"'
            tag = self._random.choice(
                [*CONTENT_TAGS, "article", content_div, content_div]
            )
        if self._chance(0.85):
            headline = self._leaf(
                self._random.choice(["h1", "h1", "h2"]), self._words(12), True
            )
            if tag == "article" and self._chance(0.3):
                byline = [self._leaf("p", self._words(5), False)] * self._chance(0.5)
                headline = self._inside("header", headline, *byline)
            parts.insert(0, headline)
        return self._inside(tag, *parts)

    def _passage(self) -> Fragment:
        match self._random.randrange(20):
            case 0 | 1:
                return self._leaf(
                    f"h{self._random.randint(2, 6)}", self._words(8), True
                )
            case 2 | 3:
                list_tag, item_tag = self._random.choice(
                    ["ul li", "ol li", "dl dd", "dl dt"]
                ).split()
                items = self._several(
                    lambda: self._leaf(item_tag, self._words(20), True)
                )
                return self._inside(list_tag, *items)
            case 4:
                cell_tag = self._random.choice(["td", "th"])
                cells = self._several(
                    lambda: self._leaf(cell_tag, self._words(4), True)
                )
                return self._inside("table", self._inside("tr", *cells))
            case 5 | 6:
                tag = self._random.choice(
                    ["blockquote", "pre", "figcaption", self._unnamed()]
                )
                return self._leaf(tag, self._words(), True)
            case 7 | 8:
                tag = self._random.choice(["blockquote", "figure", self._unnamed()])
                return self._inside(tag, self._passage(), self._passage())
            case 9 | 10:
                return self._leaf(
                    "p", f"{self._words()} <a>{self._words(4)}</a>.", True
                )
        return self._leaf("p", self._words(), True)

    def _furniture(self, mark_boilerplate: bool, allow_unmarked: bool) -> Fragment:
        """Generate a boilerplate section.

        Without semantic markup, links and short text are the only signals that identify it.
        """
        is_marked = mark_boilerplate and not (allow_unmarked and self._chance(0.3))
        comment_factories = (
            [partial(self._remarks, like_content=is_marked)] * 2 * mark_boilerplate
        )
        factories = [self._links, self._links, self._notice, *comment_factories]
        parts = [
            self._random.choice(factories)()
            for _ in range(self._random.choice([1, 1, 2]))
        ]
        if mark_boilerplate and self._chance(0.3):
            parts.insert(
                0, self._leaf(f"h{self._random.randint(1, 4)}", self._words(5), False)
            )
        if not is_marked:
            return self._inside(self._unnamed(), *parts)
        if self._chance(0.5):
            return self._inside(self._random.choice(BOILERPLATE_TAGS), *parts)
        tag = self._random.choice(["div", "div", "section"])
        return self._inside(
            f'{tag} class="{self._random.choice(BOILERPLATE_NAMES)}"', *parts
        )

    def _links(self) -> Fragment:
        links = self._several(
            lambda: f"<a>{self._words(self._random.choice([2, 2, 8]))}</a>"
        )
        if self._chance(0.3):
            return self._leaf("div", " | ".join(links), False)
        return self._inside("ul", *(self._leaf("li", link, False) for link in links))

    def _notice(self) -> Fragment:
        link = f" <a>{self._words(2)}</a>" * self._chance(0.3)
        return f"{self._words(14)}{link}<br>", [False]

    def _remarks(self, like_content: bool) -> Fragment:
        tags = ["li", self._unnamed()] + [
            "article",
            'div class="content"',
        ] * like_content
        tag = self._random.choice(tags)
        comments = self._several(
            lambda: self._inside(tag, self._leaf("p", self._words(), False))
        )
        return _concat_fragments(comments)

    def _words(self, max_words: int | None = None) -> str:
        text = self._random.choice(self._prose)
        return escape(
            " ".join(text.split()[: self._random.randint(1, max_words)])
            if max_words
            else text
        )

    def _filler(self) -> str:
        return " ".join(self._name() for _ in range(self._random.randint(1, 60))) + "."

    def _name(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(4, 8))
        )

    def _unnamed(self) -> str:
        return self._random.choice(
            ["div", "section", f'div class="{self._name()} {self._name()}"']
        )

    def _several(self, factory: Callable) -> list:
        return [factory() for _ in range(self._random.randint(1, 4))]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _leaf(self, tag: str, markup: str, is_main: bool) -> Fragment:
        return self._inside(tag, (markup, [is_main]))

    @staticmethod
    def _inside(tag: str, *children: Fragment) -> Fragment:
        markup, labels = _concat_fragments(children)
        return f"<{tag}>{markup}</{tag.split()[0]}>", labels


def _concat_fragments(parts: Sequence[Fragment]) -> Fragment:
    return "".join(markup for markup, _ in parts), [
        label for _, labels in parts for label in labels
    ]
