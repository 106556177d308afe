"""Synthetic web pages in varied layouts, each with its expected article text blocks."""

import random
from html import escape

from tests.llm.corpus import VOCABULARY

# Maps each page region to its semantic HTML tag and commonly used CSS class names.
REGIONS = {
    "header": ("header", ["site-header", "masthead", "topbar"]),
    "menu": ("nav", ["main-nav", "menu", "breadcrumbs"]),
    "notice": ("dialog", ["cookie-banner", "notice", "consentBox"]),
    "article": (
        "article",
        ["post", "entry comments-open", "content sidebar-left", "story"],
    ),
    "title": ("header", ["entry-header", "headline"]),
    "section": ("section", ["section", "text"]),
    "advert": ("aside", ["ad", "sponsored", "ad-slot"]),
    "sidebar": ("aside", ["sidebar", "widget-area"]),
    "comments": ('section id="comments"', ["comments", "comment-list", "responses"]),
    "comment": ("article", ["comment", "item"]),
    "footer": ("footer", ["footer", "site-footer"]),
    "wrapper": ("div", ["container", "row", "page has-sidebar"]),
}


class Page:
    """A randomly generated HTML page and its expected article text blocks.

    `style` controls how regions are marked up: with HTML tags (`semantic`), CSS classes
    (`named`) or generic divs (any other value).
    """

    def __init__(self, seed, style):
        self.draw = random.Random(seed)
        self.style = style
        self.blocks = []
        main = self.article() + self.sometimes(self.comments())
        columns = [
            self.draw.choice([main, self.region("wrapper", main)]),
            self.sidebar(),
        ]
        self.draw.shuffle(columns)
        layouts = [
            "{}{}",
            self.region("wrapper", "{}{}"),
            "<table><tr><td>{}<td>{}</table>",
        ]
        self.html = "".join(
            [
                self.sometimes(
                    self.region("notice", f"{self.words(10, 30)} <button>OK</button>")
                ),
                self.region("header", self.link() + self.region("menu", self.links())),
                self.sometimes(self.advert()),
                self.draw.choice(layouts).format(*columns),
                self.region(
                    "footer", f"{self.sometimes(self.links())}<p>© {self.words(3, 15)}"
                ),
            ]
        )

    def article(self):
        title = self.block("h1", 3, 9)
        parts = [self.draw.choice([title, title, self.region("title", title)])]
        num_sections = self.draw.choice([1, 1, 1, 2, 4])
        wrap_sections = self.draw.random() < 0.5
        for _ in range(num_sections):
            heading = self.block("h2", 2, 5) if num_sections > 1 else ""
            body = heading + "".join(
                self.passage() for _ in range(self.draw.randint(1, 7))
            )
            parts.append(self.region("section", body) if wrap_sections else body)
        return self.region("article", "".join(parts))

    def passage(self):
        paragraph = self.block("p", 5, 110)
        random_value = self.draw.random()
        if random_value < 0.1:
            return f"{paragraph}<ul>{''.join(self.block('li', 2, 9) for _ in range(4))}</ul>"
        if random_value < 0.2:
            return f"{paragraph}<blockquote>{self.block('p', 5, 30)}</blockquote>"
        return paragraph + (self.advert() if random_value < 0.25 else "")

    def block(self, tag, min_words, max_words):
        first, *rest = self.words(min_words, max_words).split()
        self.blocks.append(" ".join([first, *rest]))
        first_html = self.draw.choice(
            ["{}", "{}", "<em>{}</em>", '<a href="/">{}</a>']
        ).format(first)
        return f"<{tag}>{first_html}\n  {escape(' '.join(rest))}</{tag}>"

    def comments(self):
        render_author = self.draw.choice(
            [self.link, lambda: f"<b>{self.words(1, 2)}</b>"]
        )
        entries = (
            f"{render_author()}<p>{self.words(5, 90)}</p>"
            for _ in range(self.draw.randint(1, 9))
        )
        heading = self.draw.choice(
            ["", "<h3>12 Comments</h3>", f"<h3>{self.words(1, 2)}</h3>"]
        )
        thread = "".join(self.region("comment", entry) for entry in entries)
        return self.region("comments", heading + thread)

    def sidebar(self):
        about = self.sometimes(f"<p>{self.words(10, 40)}</p>")
        return self.region(
            "sidebar", f"<h3>{self.words(1, 2)}</h3>{about}{self.links()}"
        )

    def advert(self):
        return self.region("advert", f'<a href="/">{self.words(4, 12)}</a>')

    def links(self):
        return f"<ul>{''.join(f'<li>{self.link()}' for _ in range(self.draw.randint(4, 14)))}</ul>"

    def link(self):
        return f'<a href="/">{self.words(1, 4)}</a>'

    def region(self, name, content):
        tag, classes = REGIONS[name]
        if self.style == "semantic":
            return f"<{tag}>{content}</{tag.split()[0]}>"
        css_class = self.draw.choice(classes) if self.style == "named" else "box"
        return f'<div class="{css_class}">{content}</div>'

    def words(self, min_words, max_words):
        return " ".join(
            self.draw.choices(VOCABULARY, k=self.draw.randint(min_words, max_words))
        )

    def sometimes(self, html):
        return self.draw.choice([html, ""])
