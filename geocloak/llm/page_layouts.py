"""Generate synthetic labelled pages with random layouts and filler text.

A crawl's labelled pages tend to come from only a few sites. These pages extend the extractor's training data to
other layouts: with and without semantic tags, and with descriptive, auto-generated, missing or misleading class
names. Labels come from the generation process, not from any feature available to the extractor.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from geocloak.llm.page_trees import HINT_KEYWORDS

BLOCK_SEPARATOR = "\n\n"


def composed_page(seed: int, telling_names: bool | None = None) -> tuple[str, str]:
    """Return a synthetic page's HTML and main text.

    `telling_names` controls whether class names are descriptive. By default, they are on about half of all pages.
    """
    generator = _LayoutGenerator(seed, telling_names)
    return generator.page(), BLOCK_SEPARATOR.join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, seed: int, telling_names: bool | None):
        self._draw = random.Random(seed)
        self.main_blocks = []
        self._is_semantic = self._chance(0.55)
        self._is_named = self._chance(0.55) if telling_names is None else telling_names
        self._clutter = self._draw.choice([0.0, 0.05, 0.1, 0.2, 0.4, 0.7])

    def page(self) -> str:
        column = self._some(self._menu, self._advert) + self._article()
        column += self._some(
            self._link,
            self._menu,
            self._advert,
            self._teasers,
            self._comments,
            self._comments,
        )
        column += self._small_print() * self._chance(0.15)
        if self._chance(0.5):
            column = self._box("main", "article", column, may_mislead=True)
        body = (
            self._some(self._sidebar)
            + column
            + self._some(self._sidebar, self._comments)
        )
        if self._chance(0.4):
            body = self._box("div", None, body, may_mislead=True)
        page = self._some(self._notice, self._masthead, self._menu, self._advert) + body
        page += self._some(self._form, self._footer, self._notice, self._small_print)
        return (
            self._box(self._draw.choice(["div", "form"]), None, page, True, True)
            if self._chance(0.3)
            else page
        )

    def _article(self) -> str:
        heading_tag = self._draw.choice(["h1", "h1", "h1", "h2", None])
        head = (
            f"<{heading_tag}>{self._main(1, 12)}</{heading_tag}>" if heading_tag else ""
        )
        if head and self._chance(0.2):
            head += self._box("div", "article", self._main(1, 5))
        if head and self._chance(0.25):
            head = self._box(
                "header", self._draw.choice([None, "article", "furniture"]), head
            )
        has_markup_hints = self._is_semantic or self._is_named
        max_words = (
            self._draw.choice([3, 12, 200, 200, 200, 200]) if has_markup_hints else 200
        )
        body = f"<p>{self._main(max_words // 8 + 1, max_words)}</p>"
        body += "".join(
            self._block(max_words)
            for _ in range(self._between(1 if has_markup_hints else 2, 16) - 1)
        )
        if self._chance(0.3):
            body = self._box("div", "article", body)
        tail = (
            self._some(self._menu, self._comments)
            if self._is_named and self._chance(0.3)
            else ""
        )
        tags = ["article", "article", "main"] * 2 + ["section", "form", "td"] * (
            max_words > 100
        )
        tag = self._draw.choice(tags)
        return self._box(
            tag,
            "article",
            head + body + tail,
            may_mislead=True,
            keeps_tag=tag in ("form", "td"),
        )

    def _block(self, max_words: int) -> str:
        kind = self._draw.choice(
            ["p"] * 12
            + ["h2", "inset"] * 2
            + ["ul", "table", "quote", "section", "div"]
        )
        if kind == "p":
            text = self._main(
                1 if self._chance(0.25) else max_words // 8 + 1, max_words
            )
            link_start = text.rfind(" ") + 1 if self._chance(0.3) else 0
            return (
                f"<p{self._slug()}>{text[:link_start]}<a href=x>{text[link_start:]}</a></p>"
                if link_start
                else f"<p>{text}</p>"
            )
        if kind == "h2":
            return f"<h2{self._slug()}>{self._main(1, 8)}</h2>"
        if kind in ("ul", "table"):
            item_prefix = "<li>" if kind == "ul" else "<tr><td>"
            return f"<{kind}>{''.join(item_prefix + self._main(1, 15) for _ in range(self._between(2, 6)))}</{kind}>"
        if kind == "quote":
            return f"<blockquote>{self._main(3, 60)}</blockquote>"
        if kind == "section":
            inner = f"<h2>{self._main(1, 8)}</h2>" if self._chance(0.7) else ""
            inner += "".join(
                f"<p>{self._main(10, 200)}</p>" for _ in range(self._between(1, 4))
            )
            return f"<section{self._slug()}>{inner}</section>"
        if kind == "div":
            return f"<div>{self._main(5, 100)}</div>"
        inset_builders = (
            [self._menu, self._form]
            + [self._advert] * 2 * self._is_named
            + [self._sidebar] * self._is_semantic
        )
        return self._draw.choice(inset_builders)()

    def _menu(self) -> str:
        links = [
            f"<a href=x>{self._words(1, 3)}</a>" for _ in range(self._between(2, 7))
        ]
        inner = (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )
        return self._box("nav", "furniture", inner)

    def _link(self) -> str:
        return self._box(
            "div",
            self._draw.choice([None, "article"]),
            f"<a href=x>{self._words(1, 10)}</a>",
        )

    def _masthead(self) -> str:
        tag = self._draw.choice(["h1", "div", "p"])
        inner = (
            f"<{tag}>{self._words(1, 4)}</{tag}>"
            + f"<p>{self._words(3, 20)}</p>" * self._chance(0.3)
        )
        return self._box(
            "header", "furniture", inner + self._menu() * self._chance(0.7)
        )

    def _advert(self) -> str:
        return self._box("div", "advert", self._prose(1, 160 if self._is_named else 25))

    def _notice(self) -> str:
        return self._box(
            "div", "furniture", self._prose(5, 90 if self._is_named else 40)
        )

    def _footer(self) -> str:
        footer_text = self._prose(2, 160 if self._is_semantic else 30)
        return self._box("footer", "furniture", footer_text + self._some(self._menu))

    def _small_print(self) -> str:
        return self._prose(3, 160)

    def _form(self) -> str:
        return f"<form>{self._prose(2, 160)}</form>"

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._box(
                "article",
                None,
                f"<h3><a href=x>{self._words(3, 9)}</a></h3><p>{self._words(5, 25)}</p>",
            )

        return self._box(
            "section",
            "furniture",
            "".join(build_teaser() for _ in range(self._between(2, 4))),
        )

    def _sidebar(self) -> str:
        inner = f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.5)
        inner += self._prose(5, 160 if self._is_semantic or self._is_named else 40)
        return self._box(
            "aside",
            "furniture",
            inner + self._some(self._menu, self._menu, self._advert),
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = (
                f"<div><a href=x>{self._words(1, 2)}</a> {self._words(1, 3)}</div>"
                * self._chance(0.5)
            )
            body = author + self._prose(
                3, 160 if self._is_semantic or self._is_named else 50
            )
            return self._box(tag, "comment", body) if tag else body

        tag = self._draw.choice(["div", "article", "li", None])
        title = f"<h3>{self._words(1, 3)}</h3>"
        inner = title * self._chance(0.4) + "".join(
            build_comment() for _ in range(self._between(1, 5))
        )
        return self._box(
            self._draw.choice(["div", "section"]),
            "comment" if self._chance(0.8) else None,
            inner,
        )

    def _box(
        self,
        tag: str,
        role: str | None,
        inner: str,
        may_mislead: bool = False,
        keeps_tag: bool = False,
    ) -> str:
        tag = tag if self._is_semantic or keeps_tag else "div"
        class_names = [self._name(role if self._is_named else None)] * (
            self._is_named or self._chance(0.7)
        )
        if may_mislead and self._chance(0.25):
            class_names.append(
                self._name(self._draw.choice(["furniture", "comment"])) + "-open"
            )
        return f"<{tag} class='{' '.join(class_names)}'>{inner}</{tag}>"

    def _name(self, role: str | None) -> str:
        random_name = f"x{self._draw.getrandbits(20)}"
        return (
            self._draw.choice(HINT_KEYWORDS[role]) + "-box" * self._chance(0.4)
            if role
            else random_name
        )

    def _slug(self) -> str:
        """Return an optional `id` attribute that mimics a title slug, which may contain a boilerplate keyword."""
        return (
            f" id='on-{self._name(self._draw.choice([None, 'furniture', 'comment']))}'"
            * self._chance(0.5)
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._words(
            max_words // 2 if self._chance(0.3) else min_words, max_words
        )
        return f"<p>{words}</p>" if self._chance(0.6) else f"{words} "

    def _main(self, min_words: int, max_words: int) -> str:
        self.main_blocks.append(self._words(min_words, max_words).upper())
        return self.main_blocks[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            ["filler"[: self._draw.randint(2, 6)]] * self._between(min_words, max_words)
        )

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(self._clutter))

    def _between(self, low: int, high: int) -> int:
        """Sample a log-uniform integer from `low` to `high` inclusive, so smaller values are more likely."""
        return int(low * ((high + 1) / low) ** self._draw.random())

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
