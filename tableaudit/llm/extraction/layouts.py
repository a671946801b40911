"""Synthetic training pages in common web layouts, whose main text is known by construction.

Crawled pages are unlabeled, and those with explicit article markup are the easy cases. Synthetic pages cover the rest:
plain ``div`` layouts, boilerplate inside the article, comments longer than the article, and misleading names.
The features ignore what the text says, so main text is filled with one letter and boilerplate with another.
"""

from collections.abc import Callable
from random import Random

from tableaudit.llm.extraction import names

MAIN_LETTER, CLUTTER_LETTER = "m", "c"
# Article styles: wrapped in an element marked as main content, wrapped in a generic element, or unwrapped.
MARKED, BOXED, BARE = "marked", "boxed", "bare"
NEUTRAL_NAMES = ("box", "col", "container", "grid", "inner", "page", "row", "wrapper")
# Class names of page-level wrappers that contain a boilerplate token but are not boilerplate.
LAYOUT_NAMES = (
    "has-sidebar",
    "content-sidebar-wrap",
    "with-ads",
    "nav-closed",
    "comments-open",
)


class LayoutGenerator:
    """Random page generator. Output is deterministic for a given ``seed``."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def page(self) -> str:
        """Generate the HTML of the next page."""
        style = self._pick(*[MARKED] * 11, *[BOXED] * 4, *[BARE] * 2, None)
        # Unmarked boilerplate is only distinguishable from the article when the article has its own wrapper element.
        unmarked = (
            [self._unmarked] * 2
            if style in (MARKED, BOXED) and self._chance(0.4)
            else []
        )
        middle = [
            self._article(style) if style else "",
            *self._some(0.5, self._comments, self._sidebar),
        ]
        if self._chance(0.2):
            self.random.shuffle(middle)
        before = self._some(
            0.6, self._notice, self._site_header, self._menu, self._advert, *unmarked
        )
        after = self._some(
            0.5, *unmarked, self._form, self._advert, self._menu, self._footer
        )
        parts = [*before, self._wrapped("".join(middle), main_chance=0.3), *after]
        if self._chance(0.15):
            parts = [
                "<table><tr>",
                *(_render_element("td", part) for part in parts),
                "</table>",
            ]
        body = self._wrapped("".join(parts))
        if self._chance(0.1):
            body = self._pick(
                f"<form>{body}</form>",
                f'<div class="{self._pick(*LAYOUT_NAMES)}">{body}</div>',
            )
        return f"<html><body>{body}</body></html>"

    def _article(self, style: str) -> str:
        max_words = self._pick(4, 15, 60, 60, 200, 1_000)
        parts = [
            self._prose(max_words) for _ in range(self._pick(1, 1, 2, 3, 5, 8, 14))
        ]
        parts += self._some(
            0.12, *[self._topic, self._data_table, self._sources] * (style == MARKED)
        )
        for boilerplate in self._some(
            0.15, self._advert, self._sidebar, self._form, self._notice
        ):
            parts.insert(self.random.randint(0, len(parts)), boilerplate)
        if self._chance(0.15):
            tag = self._pick("section", "div")
            parts = [
                _render_element(tag, "".join(parts[start : start + 2]))
                for start in range(0, len(parts), 2)
            ]
        title = (
            _render_element(
                self._pick("h1", "h1", "h1", "h2"), self._words(MAIN_LETTER, 12)
            )
            if self._chance(0.9)
            else ""
        )
        body = self._wrapped("".join(parts), main_chance=0.15) + "".join(
            self._some(0.15, self._footer, self._comments)
        )
        if style == BARE:
            return title + body
        if style == BOXED:
            return self._pick(
                *[_render_element("div", title + body)] * 2,
                f"<table><tr><td>{title}{body}</table>",
            )
        if title.startswith("<h1") and self._chance(0.25):
            title = self._pick(
                _render_element("header", title),
                _render_element("div", title, "entry-header"),
            )
        if title.startswith("<h1") and self._chance(0.1):
            return _render_element("article", title + body, self._pick(*LAYOUT_NAMES))
        return self._marked(
            title + body, self._pick("article", "article", "main"), names.MAIN_TOKENS
        )

    def _prose(self, max_words: int) -> str:
        def render_items(tag: str, max_item_words: int) -> str:
            return "".join(
                _render_element(tag, self._sentences(MAIN_LETTER, max_item_words))
                for _ in range(self.random.randint(2, 4))
            )

        if self._chance(0.08):
            return _render_element(
                "p",
                f"{self._sentences(MAIN_LETTER, max_words)} {self._named_inline()} {MAIN_LETTER}",
            )
        if self._chance(0.75):
            return _render_element(
                self._pick(*"ppppp", "div"), self._sentences(MAIN_LETTER, max_words)
            )
        return self._pick(
            _render_element(self._pick("h2", "h3"), self._words(MAIN_LETTER, 8)),
            _render_element(self._pick("ul", "ol"), render_items("li", 12)),
            _render_element(
                "table",
                _render_element("tr", render_items("th", 2))
                + _render_element("tr", render_items("td", 4)),
            ),
            _render_element(
                "blockquote",
                _render_element("p", self._sentences(MAIN_LETTER, max_words)),
            ),
            _render_element(
                self._pick("blockquote", "pre"), self._words(MAIN_LETTER, max_words)
            ),
            _render_element("p", self._link(MAIN_LETTER)),
            _render_element(
                "figure", _render_element("figcaption", self._words(MAIN_LETTER, 12))
            ),
            self._sentences(MAIN_LETTER, max_words) + "<hr>",
        )

    def _topic(self) -> str:
        """Generate an article section whose id happens to contain a boilerplate token."""
        token = self._pick(
            *sorted(
                self._pick(
                    names.AMBIGUOUS_TOKENS, names.TOKEN_BITS.keys() - names.MAIN_TOKENS
                )
            )
        )
        is_ambiguous = token in names.AMBIGUOUS_TOKENS
        id_tokens = (
            [token]
            if is_ambiguous and self._chance(0.4)
            else self.random.sample([token, "zz"], 2)
        )
        anchor = "-".join(id_tokens)
        title = f"{' '.join(id_tokens)} {MAIN_LETTER}"
        body = "".join(self._prose(60) for _ in range(self._pick(1, 1, 2, 3)))
        if self._chance(0.4):
            return f'<h2 id="{anchor}">{title}</h2>{body}'
        heading = (
            "" if is_ambiguous and self._chance(0.3) else _render_element("h2", title)
        )
        tag = self._pick("section", "section", "div") if heading else "section"
        return f'<{tag} id="{anchor}">{heading}{body}</{tag}>'

    def _data_table(self) -> str:
        def render_row(cell_tag: str, name: str) -> str:
            return _render_element(
                "tr",
                _render_element(cell_tag, self._words(MAIN_LETTER, 3))
                * self.random.randint(1, 4),
                name,
            )

        return _render_element(
            "table",
            render_row(self._pick("th", "td"), self._pick("header", "table-head"))
            + render_row("td", "odd"),
        )

    def _sources(self) -> str:
        heading = (
            _render_element("h2", self._words(MAIN_LETTER, 2))
            if self._chance(0.7)
            else ""
        )
        items = "".join(
            _render_element("li", self._link(MAIN_LETTER))
            for _ in range(self.random.randint(1, 8))
        )
        return heading + _render_element(self._pick("ul", "ol"), items)

    def _named_inline(self) -> str:
        """Generate either an inline advert or a span of main text whose class is some other boilerplate token."""
        is_advert = self._chance(0.5)
        tokens = names.ADVERT_TOKENS - names.AMBIGUOUS_TOKENS
        tokens = (
            tokens
            if is_advert
            else names.TOKEN_BITS.keys() - names.MAIN_TOKENS - tokens
        )
        words = self._words(CLUTTER_LETTER if is_advert else MAIN_LETTER, 6)
        return _render_element("span", words, self._pick(*sorted(tokens)))

    def _menu(self) -> str:
        links = self._links()
        marked = self._marked(links, "nav", names.FRAME_TOKENS)
        return self._pick(links, _render_element("div", links), marked, marked) + "<hr>"

    def _unmarked(self) -> str:
        heading = (
            _render_element("h3", self._words(CLUTTER_LETTER, 4))
            if self._chance(0.3)
            else ""
        )
        return _render_element(
            "div",
            heading
            + _render_element(
                self._pick("p", "span"), self._sentences(CLUTTER_LETTER, 40)
            ),
        )

    def _site_header(self) -> str:
        site_name = _render_element(
            self._pick("h1", "div", "p"), self._sentences(CLUTTER_LETTER, 8)
        )
        return self._marked(
            site_name + "".join(self._some(0.5, self._menu)),
            "header",
            names.FRAME_TOKENS,
        )

    def _footer(self) -> str:
        return self._marked(
            self._blurb(30) + "".join(self._some(0.3, self._links)),
            "footer",
            names.FRAME_TOKENS,
        )

    def _sidebar(self) -> str:
        heading = (
            _render_element("h3", self._words(CLUTTER_LETTER, 4))
            if self._chance(0.6)
            else ""
        )
        return self._marked(
            heading + self._pick(self._links(), self._blurb(80)),
            "aside",
            names.SIDEBAR_TOKENS,
        )

    def _advert(self) -> str:
        return self._marked(self._blurb(30), None, names.ADVERT_TOKENS)

    def _notice(self) -> str:
        return self._marked(self._blurb(50), None, names.NOTICE_TOKENS)

    def _form(self) -> str:
        return _render_element("form", self._blurb(20) + "<input>")

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article")
        name = self._pick("comment", "comment-body", "post", "")
        author = (
            _render_element("div", self._words(CLUTTER_LETTER, 3))
            if self._chance(0.5)
            else ""
        )
        heading = (
            _render_element(self._pick("h2", "h3"), self._words(CLUTTER_LETTER, 3))
            if self._chance(0.5)
            else ""
        )
        comments = (
            _render_element(tag, author + self._blurb(self._pick(20, 150)), name)
            for _ in range(self._pick(1, 2, 5))
        )
        return self._marked(heading + "".join(comments), None, names.COMMENT_TOKENS)

    def _links(self) -> str:
        links = [self._link(CLUTTER_LETTER) for _ in range(self.random.randint(2, 6))]
        return self._pick(
            _render_element(
                "ul", "".join(_render_element("li", link) for link in links)
            ),
            " | ".join(links),
        )

    def _link(self, letter: str) -> str:
        return f'<a href="/">{self._words(letter, self._pick(1, 3, 8))}</a>'

    def _blurb(self, max_words: int) -> str:
        text = self._sentences(CLUTTER_LETTER, max_words)
        return self._pick(
            text,
            _render_element("p", text),
            _render_element("p", text),
            _render_element("div", text, "text"),
        )

    def _sentences(self, letter: str, max_words: int) -> str:
        inline = self._pick(
            "", "", "", self._link(letter), f"<b>{self._words(letter, 3)}</b>"
        )
        return f"{self._words(letter, max_words)} {inline}"

    def _words(self, letter: str, max_words: int) -> str:
        return " ".join(
            [letter * self.random.randint(2, 8)] * self.random.randint(1, max_words)
        )

    def _marked(
        self, content: str, landmark: str | None, tokens: frozenset[str]
    ) -> str:
        """Wrap ``content`` in an element marked by the ``landmark`` tag or by one of ``tokens`` in its class or id."""
        if landmark and self._chance(0.5):
            return _render_element(landmark, content)
        name = self._pick(*sorted(tokens))
        if "<" not in content and self._chance(0.5):
            return self._pick(
                _render_element("p", content, name),
                f"<hr>{_render_element('span', content, name)}<hr>",
            )
        if self._chance(0.15):
            cell = _render_element("td", content, name)
            items = _render_element("ul", _render_element("li", content), name)
            return self._pick(
                _render_element("table", _render_element("tr", cell)),
                items,
                _render_element("figure", content, name),
            )
        if name not in names.AMBIGUOUS_TOKENS and self._chance(0.3):
            return _render_element(
                self._pick("div", "section"),
                content,
                self._pick(name, f"site-{name}", f"{name}-zz"),
                "id",
            )
        return _render_element(self._pick("div", "div", "section"), content, name)

    def _wrapped(self, content: str, main_chance: float = 0.0) -> str:
        if self._chance(main_chance):
            content = self._marked(content, "main", names.MAIN_TOKENS)
        while self._chance(0.3):
            content = _render_element("div", content, self._pick(*NEUTRAL_NAMES))
        return content

    def _some(self, probability: float, *factories: Callable[[], str]) -> list[str]:
        return [factory() for factory in factories if self._chance(probability)]

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _pick(self, *options):
        return self.random.choice(options)


def _render_element(
    tag: str, content: str, name: str = "", attribute: str = "class"
) -> str:
    return (
        f'<{tag} {attribute}="{name}">{content}</{tag}>'
        if name
        else f"<{tag}>{content}</{tag}>"
    )
