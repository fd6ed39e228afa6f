"""Generate labelled training pages for the block labeller by inserting crawled paragraphs into random layouts.

Each page section has a semantic tag, a descriptive CSS class, or neither. This trains the labeller to use markup cues
when they are available and to fall back on page structure otherwise.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

from candlemill.llm.html_blocks import ROLE_WORDS, Block, BlockParser

# Private-use character that marks main text in the generated HTML. It is removed after parsing.
_MAIN_TEXT_MARKER = "\ue000"

_SEMANTIC_TAGS = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_GENERIC_CLASS_NAMES = "box wrap inner row col container grid block item text body panel page layout left right top".split()


class SyntheticPageGenerator:
    """Generates random pages from a non-empty list of paragraphs."""

    def __init__(self, paragraphs: Sequence[str], seed: int = 0) -> None:
        self._paragraphs = [
            escape(paragraph.replace(_MAIN_TEXT_MARKER, "")).split() or ["-"]
            for paragraph in paragraphs
        ]
        self._random = random.Random(seed)
        self._reader = BlockParser()
        self._semantic = self._named = 0.0

    def example(self) -> tuple[list[Block], list[bool]]:
        """Generate a page and return its blocks with their main text labels."""
        self._semantic, self._named = self._random.choice(
            [(1, 1), (0.6, 1), (0, 1), (0.5, 0.7), (1, 0), (0, 0)]
        )
        blocks = self._reader.read(self._page())
        labels = [_MAIN_TEXT_MARKER in block.text for block in blocks]
        return [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _page(self) -> str:
        main_column = self._some(0.25, self._menu, self._advert) + self._article()
        main_column += self._some(
            0.3, self._sidebar, self._advert, self._comments, self._form
        )
        main_column = self._maybe(
            0.5,
            self._random.choice(
                ["main", "div", 'div id="main"', 'div class="content"']
            ),
            main_column,
        )
        content = (
            self._some(0.25, self._sidebar)
            + main_column
            + self._some(0.4, self._sidebar)
        )
        page = self._some(0.55, self._notice, self._header, self._menu, self._advert)
        page += self._maybe(0.4, self._plain(), content)
        page += self._some(0.85, self._footer) + self._some(0.15, self._notice)
        return self._maybe(
            0.9,
            "body",
            self._maybe(0.02, "form", self._maybe(0.3, self._plain(), page)),
        )

    def _article(self) -> str:
        paragraph_tag = self._random.choices(["p", "div", self._plain()], [8, 1, 1])[0]
        parts = []
        for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 9, 14, 25])):
            parts.append(_wrap_in_tag(paragraph_tag, self._prose(_MAIN_TEXT_MARKER)))
            parts.append(self._some(0.15, self._rich_text))
            if self._named == 1:
                parts.append(
                    self._some(
                        0.025, self._advert, self._sidebar, self._form, self._notice
                    )
                )
        if self._chance(0.15):
            parts = [
                _wrap_in_tag("section", "".join(parts[start : start + 6]))
                for start in range(0, len(parts), 6)
            ]
        body = self._maybe(
            0.3,
            self._random.choice([self._plain(), 'div class="entry-content"']),
            "".join(parts),
        )
        title = (
            _wrap_in_tag(
                "h1" if self._chance(0.85) else "h2",
                _MAIN_TEXT_MARKER + self._words(12),
            )
            if self._chance(0.9)
            else ""
        )
        title = self._maybe(
            0.2,
            self._random.choice(["header", 'div class="post-header"', self._plain()]),
            title,
        )
        boilerplate = (
            self._some(0.12, self._menu, self._footer, self._comments)
            if self._named == 1
            else ""
        )
        return (
            self._part("article", title + body + boilerplate)
            if self._chance(0.97)
            else ""
        )

    def _rich_text(self) -> str:
        def build_items(tag: str) -> str:
            return "".join(
                _wrap_in_tag(tag, _MAIN_TEXT_MARKER + self._words(10))
                for _ in range(self._random.randint(2, 4))
            )

        match self._random.choice(
            [
                "h2",
                "h2",
                "h3",
                "h4",
                "ul",
                "ol",
                "dl",
                "table",
                "blockquote",
                "pre",
                "figure",
            ]
        ):
            case "ul" | "ol" as tag:
                return _wrap_in_tag(tag, build_items("li"))
            case "dl":
                return _wrap_in_tag("dl", build_items("dt") + build_items("dd"))
            case "table":
                rows = _wrap_in_tag("tr", build_items("th")) + _wrap_in_tag(
                    "tr", build_items("td")
                )
                return _wrap_in_tag("table", self._maybe(0.5, "tbody", rows))
            case "blockquote" | "pre" as tag:
                return _wrap_in_tag(
                    tag, self._maybe(0.4, "p", self._prose(_MAIN_TEXT_MARKER))
                )
            case "figure":
                return _wrap_in_tag(
                    "figure",
                    _wrap_in_tag("figcaption", _MAIN_TEXT_MARKER + self._words(12)),
                )
            case heading:
                return _wrap_in_tag(heading, _MAIN_TEXT_MARKER + self._words(8))

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        site_name = _wrap_in_tag(
            self._random.choice(["h1", "div", "p"]),
            self._maybe(0.6, "a", self._words(3)),
        )
        return self._part(
            "header", site_name + self._some(0.4, self._line, self._menu, self._form)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._some(0.3, self._menu, self._line) + self._line()
        )

    def _sidebar(self) -> str:
        def build_teasers() -> str:
            tag = (
                self._random.choice(["article", self._plain()])
                if self._named == 1
                else self._plain()
            )
            headings = (
                _wrap_in_tag("h3", _wrap_in_tag("a", self._words(8)))
                for _ in range(self._random.randint(1, 3))
            )
            return "".join(
                _wrap_in_tag(tag, heading + self._line()) for heading in headings
            )

        entries = self._links(8) if self._chance(0.6) else build_teasers()
        content = self._some(0.6, self._heading) + self._some(0.3, self._line) + entries
        return self._part(
            "sidebar",
            self._line() if self._named == 1 and self._chance(0.2) else content,
        )

    def _notice(self) -> str:
        return self._part("notice", self._line() + self._some(0.6, self._button))

    def _advert(self) -> str:
        return self._part("advert", self._maybe(0.3, "a", self._line()))

    def _form(self) -> str:
        fields = (
            self._some(0.5, self._heading, self._line)
            + _wrap_in_tag("label", self._words(3))
            + self._button()
        )
        return (
            _wrap_in_tag("form", fields)
            if self._chance(0.6)
            else self._part("form", fields)
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["li", "div", *["article", 'div class="comment"'] * (self._named == 1)]
        )
        body_tag = self._random.choice(
            ["p", "div", *['div class="comment-content"'] * (self._named == 1)]
        )
        show_author = self._named < 1 or self._chance(0.6)
        authors = [
            _wrap_in_tag("div", self._maybe(0.5, "a", self._words(3)))
            for _ in range(self._random.randint(1, 6))
        ]
        entries = "".join(
            _wrap_in_tag(
                tag, show_author * author + _wrap_in_tag(body_tag, self._prose())
            )
            for author in authors
        )
        return self._part(
            "comments",
            self._some(0.6, self._heading) + self._maybe(tag == "li", "ol", entries),
        )

    def _links(self, max_words: int) -> str:
        links = [
            _wrap_in_tag("a", self._words(max_words))
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            _wrap_in_tag("ul", "".join(_wrap_in_tag("li", link) for link in links))
            if self._chance(0.7)
            else " ".join(links)
        )

    def _heading(self) -> str:
        return _wrap_in_tag(self._random.choice(["h2", "h3", "h4"]), self._words(3))

    def _button(self) -> str:
        return _wrap_in_tag("button", self._words(2))

    def _line(self) -> str:
        return self._maybe(
            0.6,
            "p",
            (
                self._prose()
                if self._named == 1 and self._chance(0.4)
                else self._words(25)
            ),
        )

    def _prose(self, marker: str = "") -> str:
        link = (
            f" <a>{self._words(3)}</a> {self._words(8)}." if self._chance(0.2) else ""
        )
        return marker + " ".join(self._random.choice(self._paragraphs)) + link

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._random.choice(self._paragraphs)[: self._random.randint(1, max_words)]
        )

    def _part(self, role: str, content: str) -> str:
        if role in _SEMANTIC_TAGS and self._chance(self._semantic):
            return _wrap_in_tag(
                _SEMANTIC_TAGS[role], self._maybe(0.15, self._plain(), content)
            )
        class_names = (
            [self._random.choice(ROLE_WORDS[role])] if self._chance(self._named) else []
        )
        class_names += [
            self._random.choice(
                [*_GENERIC_CLASS_NAMES, *["post", "content"] * 3 * len(class_names)]
            )
        ] * self._chance(0.5)
        tag = "div" if self._chance(0.8) else "section"
        if self._named == 1 and "<" not in content and self._chance(0.3):
            tag = "p"
        return _wrap_in_tag(
            f'{tag} class="{"-".join(class_names)}"',
            self._maybe(0.15 * (tag != "p"), self._plain(), content),
        )

    def _plain(self) -> str:
        return f'div class="{self._random.choice(_GENERIC_CLASS_NAMES)}{self._random.choice("abcdefg") * self._chance(0.5)}"'

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _maybe(self, probability: float, start_tag: str, content: str) -> str:
        return (
            _wrap_in_tag(start_tag, content) if self._chance(probability) else content
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap_in_tag(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.partition(' ')[0]}>"
