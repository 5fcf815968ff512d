"""Generate synthetic pages with labelled main text to train the block labeller on page structure.

Crawl data is unlabelled, and the pages that mark up their article cover few layouts. Synthetic
pages arrange common components at random, using semantic tags, descriptive class names, or plain
`div`s, where only context distinguishes an article from its comments.
"""

from __future__ import annotations

import random
import string

from doorstep.llm.html_blocks import ROLES, Block, leaf_blocks

# A private-use character prefixed to each main-text block and stripped once labels are extracted.
_MARK = "\ue000"

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "article": "article",
    "main": "main",
}
# Typical boilerplate phrases for each page component.
STOCK_PHRASES = {
    "comments": ["Comments", "Leave a reply", "Reply", "says:", "Posted 2 days ago"],
    "advert": ["Advertisement", "Sponsored", "Buy now and save", "Special offer"],
    "notice": ["We use cookies to improve your experience.", "Accept all cookies"],
    "form": ["Subscribe to our newsletter", "Your email address", "Sign up", "Search"],
    "sidebar": ["Related articles", "Most read", "Share this", "Follow us"],
    "footer": [
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Contact us",
    ],
}


def made_up_page(seed: int) -> tuple[list[Block], list[int]]:
    """Generate a synthetic page and return its blocks and labels (1 for main text, else 0)."""
    blocks = leaf_blocks(_LayoutGenerator(seed).page())
    labels = [int(block.text.startswith(_MARK)) for block in blocks]
    for block in blocks:
        block.text = block.text.removeprefix(_MARK)
    return blocks, labels


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._named_share = self._random.choice([0.0, 0.0, 0.6, 1.0, 1.0])
        self._semantic_share = self._random.choice([0.0, 0.7, 1.0])
        self._text_tag = self._random.choice(["p", "p", "p", "div"])
        self._boxes_per_paragraph = self._random.choice([0] * 8 + [1, 2])

    def page(self) -> str:
        if self._chance(0.04):
            return self._random.choice([self._article(), _MARK + self._words(1, 120)])
        main_column = self._some(0.15, self._menu, self._advert) + self._article()
        main_column += self._some(
            0.35, self._sidebar, self._comments, self._form, self._advert
        )
        if self._chance(0.6):
            main_column = self._part("main", main_column)
        columns = [
            self._some(0.25, self._sidebar),
            main_column,
            self._some(0.4, self._sidebar),
        ]
        if self._chance(0.1):
            body = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</tr></table>"
            )
        else:
            body = self._wrapped("".join(columns))
        top = self._some(0.6, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.15, self._comments, self._advert, self._form)
        return self._wrapped(
            top
            + body
            + bottom
            + self._some(0.85, self._footer)
            + self._some(0.15, self._notice)
        )

    def _article(self) -> str:
        named = self._chance(self._named_share)
        if named and self._chance(0.1):
            return self._part("article", f"<p>{_MARK}{self._words(1, 3)}</p>", named)
        title = f"<h1>{_MARK}{self._words(1, 12)}</h1>" if self._chance(0.85) else ""
        if named and self._chance(0.2):
            title = f"<header>{title}</header>"
        body = self._paragraph()
        for _ in range(self._random.choice([0, 1, 2, 4, 6, 9, 14])):
            if self._chance(0.1):
                body += self._random.choice([self._advert, self._sidebar, self._form])(
                    named=True
                )
            body += self._some(
                0.08, self._heading, self._list, self._quote, self._table
            )
            body += self._paragraph()
        if self._chance(0.15):
            body = (body if self._chance(0.5) else "") + self._several(
                2, 4, self._section
            )
        body = self._wrapped(body + self._some(0.1, self._list))
        if named and self._chance(0.3):
            body += self._random.choice([self._comments, self._footer, self._menu])(
                named=True
            )
        if self._chance(0.15):
            return title + self._part("article", body, named)
        return self._part(
            self._random.choice(["article", "article", "main"]), title + body, named
        )

    def _paragraph(self) -> str:
        text = self._words(1, 12) if self._chance(0.2) else self._words(12, 120)
        if self._chance(0.25):
            text += f" {self._link()} {self._words(1, 20)}"
        elif self._text_tag == "p" and self._chance(0.03):
            text = f"{self._words(1, 3)} {self._link(60)}"
        tag = self._text_tag
        n_wrappers = self._boxes_per_paragraph
        return (
            f"{'<div>' * n_wrappers}<{tag}>{_MARK}{text}</{tag}>{'</div>' * n_wrappers}"
        )

    def _section(self) -> str:
        return f"<div>{self._heading()}{self._several(1, 3, self._paragraph)}</div>"

    def _heading(self) -> str:
        return f"<h2>{_MARK}{self._words(1, 8)}</h2>"

    def _list(self) -> str:
        items = self._several(2, 5, lambda: f"<li>{_MARK}{self._words(1, 20)}</li>")
        return f"<ul>{items}</ul>"

    def _quote(self) -> str:
        templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<blockquote>{}</blockquote>",
        ]
        templates += [
            "<pre>{}</pre>",
            "<figure><figcaption>{}</figcaption></figure>",
            "<hr>{}<hr>",
        ]
        return self._random.choice(templates).format(_MARK + self._words(3, 50))

    def _table(self) -> str:
        def make_row() -> str:
            return "<tr>" + self._several(
                2, 3, lambda: f"<td>{_MARK}{self._words(1, 4)}</td>"
            )

        return f"<table>{self._several(1, 3, make_row)}</table>"

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "h1", "p"])
        name = self._link() if self._chance(0.5) else self._words(1, 3)
        slogan = self._some(0.4, lambda: self._text("header", 3, 12))
        return self._part(
            "header", f"<{tag}>{name}</{tag}>{slogan}{self._some(0.5, self._menu)}"
        )

    def _menu(self, named: bool | None = None) -> str:
        return self._part("menu", self._links(2), named)

    def _advert(self, named: bool | None = None) -> str:
        text = self._words(2, 30) if self._chance(0.5) else self._text("advert", 2, 30)
        return self._part("advert", text + self._some(0.4, self._link), named)

    def _notice(self) -> str:
        button = self._some(0.5, lambda: f"<button>{self._words(1, 2)}</button>")
        return self._part("notice", self._text("notice", 5, 40) + button)

    def _form(self, named: bool | None = None) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        call_to_action = self._some(0.7, lambda: self._text("form", 2, 25))
        return self._part("form", call_to_action + fields, named)

    def _sidebar(self, named: bool | None = None) -> str:
        def make_teaser() -> str:
            return self._part(
                "article", f"<h3>{self._link(8)}</h3>{self._text('sidebar', 8, 40)}"
            )

        content = self._some(0.7, lambda: f"<h3>{self._phrase('sidebar', 1, 3)}</h3>")
        content += (
            self._several(1, 3, make_teaser) if self._chance(0.25) else self._links(8)
        )
        content += self._some(0.3, lambda: self._text("sidebar", 8, 60))
        return self._part("sidebar", content, named)

    def _comments(self, named: bool | None = None) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        has_author = self._chance(0.85)
        has_reply = self._chance(0.5)

        def make_comment() -> str:
            author = (
                f"<div>{self._phrase('comments', 1, 4)}</div>" if has_author else ""
            )
            text = f"<{self._text_tag}>{self._words(3, 80)}</{self._text_tag}>"
            return f"<{tag}>{author}{text}{self._link(1) if has_reply else ''}</{tag}>"

        heading = self._some(0.8, lambda: f"<h3>{self._phrase('comments', 1, 2)}</h3>")
        return self._part(
            "comments", heading + self._several(1, 6, make_comment), named
        )

    def _footer(self, named: bool | None = None) -> str:
        text = (
            self._phrase("footer", 2, 25)
            if self._chance(0.5)
            else self._text("footer", 2, 40)
        )
        return self._part(
            "footer", self._some(0.5, lambda: self._links(2)) + text, named
        )

    def _part(self, role: str, inner_html: str, named: bool | None = None) -> str:
        if not (self._chance(self._named_share) if named is None else named):
            return f"<div>{inner_html}</div>"
        if role in SEMANTIC_TAGS and self._chance(self._semantic_share):
            return f"<{SEMANTIC_TAGS[role]}>{inner_html}</{SEMANTIC_TAGS[role]}>"
        return f'<div class="{self._random.choice(ROLES[role].split())}">{inner_html}</div>'

    def _wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._chance(0.4) else inner_html

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(2, 6, lambda: self._link(max_words) + " | ")
        return (
            "<ul>"
            + self._several(2, 7, lambda: f"<li>{self._link(max_words)}</li>")
            + "</ul>"
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _text(self, role: str, min_words: int, max_words: int) -> str:
        return f"<{self._text_tag}>{self._phrase(role, min_words, max_words)}</{self._text_tag}>"

    def _phrase(self, role: str, min_words: int, max_words: int) -> str:
        prefix = (
            self._random.choice(STOCK_PHRASES.get(role, [""]))
            if self._chance(0.5)
            else ""
        )
        return f"{prefix} {self._words(min_words, max_words)}"

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        lengths = self._random.choices(range(2, 10), k=n_words)
        return " ".join(
            "".join(self._random.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    def _several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *factories) -> str:
        """Call each factory with the given probability, in random order, and join the results."""
        shuffled = self._random.sample(factories, len(factories))
        return "".join(factory() for factory in shuffled if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
