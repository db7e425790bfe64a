"""Synthetic labelled pages for training the extractor on common layouts that a corpus may lack.

Pages whose markup identifies the article can be labelled automatically, but give no training signal
for pages without such markup. These examples render random text in three markup styles: semantic
tags, descriptive class names and generic containers.
"""

import random
from collections.abc import Iterator

# Maps each page section to its semantic tag and a commonly used class name.
_MARKUP = {
    "masthead": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "advert": ("aside", "ad"),
    "notice": ("dialog", "cookie-notice"),
    "comments": ("section", "comments"),
}
_MARKUP_STYLES = ("semantic", "named", "bare")


class _PageGenerator:
    def __init__(self, markup_style: str, seed: int):
        self.dialect = markup_style
        self.random = random.Random(seed)
        self.main_blocks = []

    def words(self, min_words: int, max_words: int, suffix: str = "") -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return (
            " ".join(f"w{self.random.randrange(9999)}" for _ in range(count)) + suffix
        )

    def box(self, *content: str) -> str:
        templates = ["<div>{}</div>"] * 3 + ["<table><tr><td>{}</td></tr></table>"]
        return self.random.choice(templates).format("".join(content))

    def part(self, role: str, *content: str) -> str:
        tag, class_name = _MARKUP[role]
        if self.dialect == "bare" and role != "form":
            return self.box(*content)
        if self.dialect == "named" or role == "comments":
            return f'<div class="{class_name}">{"".join(content)}</div>'
        return f"<{tag}>{''.join(content)}</{tag}>"

    def maybe(self, html: str, probability: float = 0.5) -> str:
        return html if self.random.random() < probability else ""

    def links(self) -> str:
        labels = [self.words(1, 8) for _ in range(self.random.randint(2, 5))]
        items = (f'<li><a href="/">{label}</a></li>' for label in labels)
        return f"<ul>{''.join(items)}</ul>"

    def kept(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        if self.random.random() < 0.1:
            words = text.split()
            link_start = (
                self.random.randrange(len(words))
                if self.dialect != "bare"
                else len(words) - 1
            )
            text = f'{" ".join(words[:link_start])} <a href="/">{" ".join(words[link_start:])}</a>'
        return f"<{tag}>{text}</{tag}>"

    def passage(self) -> str:
        kind = self.random.choice(
            ["p"] * 8 + ["h2", "ul", "blockquote", "pre", "table", "inset"]
        )
        if kind == "ul":
            return f"<ul>{''.join(self.kept('li', self.words(1, 15)) for _ in range(2))}</ul>"
        if kind == "table":
            return f"<table><tr>{self.kept('td', self.words(1, 4))}</tr></table>"
        if kind == "inset":
            role = (
                "form"
                if self.dialect == "bare"
                else self.random.choice(["advert", "form"])
            )
            template = self.random.choice(["<p>{}</p>", "{}"])
            return self.part(role, template.format(self.words(2, 40, ".")))
        suffix = self.maybe(".", 0.85)
        return self.kept(
            kind, self.words(2, 8) if kind == "h2" else self.words(2, 150, suffix)
        )

    def comments(self, is_named: bool = True) -> str:
        tag = "article" if self.dialect == "semantic" and is_named else "div"
        posts = (
            f'<{tag}><a href="/">{self.words(1, 2)}</a><p>{self.words(3, 60, ".")}</p></{tag}>'
            for _ in range(self.random.randint(1, 3))
        )
        thread = f"<h3>{self.words(1, 3)}</h3>{''.join(posts)}"
        return self.part("comments", thread) if is_named else self.box(thread)

    def article(self) -> str:
        title = self.kept("h1", self.words(2, 12)) if self.random.random() < 0.9 else ""
        has_landmarks = self.dialect != "bare"
        if has_landmarks and self.random.random() < 0.3:
            title = self.part("masthead", title, f"<p>{self.words(2, 6)}</p>")
        lead_paragraph = self.kept(
            "p", self.words(1 if has_landmarks else 40, 150, ".")
        )
        body = [self.passage() for _ in range(self.random.randint(0, 8))]
        closing_section = self.random.choice(
            [self.comments(), self.part("footer", self.words(2, 12))]
        )
        role = self.random.choice(["article", "article", "main"])
        return self.part(
            role,
            title,
            lead_paragraph,
            *body,
            self.maybe(closing_section, 0.3 * has_landmarks),
        )

    def page(self) -> str:
        if self.random.random() < 0.1:
            return "".join(self.passage() for _ in range(self.random.randint(1, 3)))
        comments = self.comments(is_named=self.random.random() < 0.5)
        about = self.maybe(f"<p>{self.words(5, 30, '.')}</p>")
        sidebar = self.part(
            "sidebar", f"<h3>{self.words(1, 3)}</h3>", self.links(), about
        )
        footer = self.part(
            "footer", f"<p>{self.maybe('© ')}{self.words(3, 20, '.')}</p>"
        )
        sections = [
            self.maybe(self.part("notice", self.words(8, 30, "."))),
            self.maybe(self.part("masthead", f"<div>{self.words(1, 6)}</div>")),
            self.maybe(self.part("menu", self.links()), 0.8),
            self.maybe(self.part("advert", self.words(3, 20, "."))),
            self.maybe(f"<div>{self.words(3, 25, '.')}</div>", 0.3),
            self.part("main", self.article(), self.maybe(comments)),
            self.maybe(sidebar),
            self.maybe(footer, 0.8),
        ]
        return f"<html><body>{''.join(sections)}</body></html>"


def generate_layout_examples(num_pages: int) -> Iterator[tuple[str, str]]:
    """Yield `(html, main_text)` for `num_pages` deterministically generated pages."""
    for seed in range(num_pages):
        generator = _PageGenerator(_MARKUP_STYLES[seed % len(_MARKUP_STYLES)], seed)
        yield generator.page(), "\n\n".join(generator.main_blocks)
