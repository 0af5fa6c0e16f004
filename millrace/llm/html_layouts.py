"""Generate labelled synthetic training pages by placing corpus text in random HTML layouts.

A sample from one site covers few layouts. Synthetic pages expose the block classifier to every role
at any position on a page. They also include misleading markup, such as a form wrapping the whole page
or an article with its topic as a CSS class, and non-semantic markup, where text and context are the only signals.
"""

from collections.abc import Sequence
from html import escape
from itertools import batched
from random import Random
from string import ascii_lowercase

from millrace.llm.html_blocks import HEADINGS, LABEL_ATTRIBUTE, ROLES

ABOVE = ("header", "menu", "notice", "advert", "form")
BESIDE = ("sidebar", "advert", "form", "notice", "hidden")
BELOW_ARTICLE_ROLES = ("sidebar", "comments", "advert", "form", "menu", "doubtful")
WRAPPER_ROLES = ("form", "form", "sidebar", "menu", "header", "doubtful")
SUBJECT_ROLES = (
    "comments",
    "comments",
    "doubtful",
    "doubtful",
    *ABOVE,
    "sidebar",
    "footer",
)
PARAGRAPH_WORDS = 100
# Boilerplate templates for comment threads and legal notices: {0} is a number and {1} is a name.
THREAD_HEADINGS = """
    {0} Comments|{0} comments|Comments ({0})|Comments|1 Comment|{0} Responses|{0} replies|Reader comments|Leave a Reply
    |{0} thoughts on {1}|Join the discussion|{0} Kommentare|{0} commentaires|{0} comentarios
""".split("|")
BYLINES = "{1} says:|{1} wrote:|Posted by {1}|{1}, {0} days ago|{1}".split("|")
LEGAL_NOTICE_TEMPLATES = """
    © 20{0} {1}|© {1}|Copyright 20{0} {1}|Copyright © 20{0} {1}. All rights reserved.|(c) 20{0} {1} Inc.|Powered by {1}
    |© 20{0} {1} Ltd. All rights reserved|All rights reserved.|Privacy Policy - Terms of Use|Alle Rechte vorbehalten.
    |Tous droits réservés.|Todos los derechos reservados.|This site uses cookies.|We use cookies on our website.
""".split("|")
PROSE_TEMPLATES = (
    *["<p>{}</p>"] * 10,
    "<div>{}</div>",
    "<section><p>{}</p></section>",
    "<blockquote>{}</blockquote>",
    "<blockquote><p>{}</p></blockquote>",
    "<pre>{}</pre>",
    "<hr>{}<hr>",
)
PHRASE_TEMPLATES = (
    *(f"<{heading}>{{}}</{heading}>" for heading in HEADINGS[1:]),
    "<p>{}</p>",
    "<ul><li>{}</li><li>{}</li><li>{}</li></ul>",
    "<ol><li>{}</li><li>{}</li></ol>",
    "<dl><dt>{}</dt><dd>{}</dd></dl>",
    "<table><tr><th>{}</th><td>{}</td><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
)


class SyntheticPageGenerator:
    """Generates pages whose elements are labelled as main content or boilerplate in `data-main-text`."""

    def __init__(self, texts: Sequence[str], seed: int) -> None:
        paragraphs = [
            " ".join(words)
            for text in texts
            for words in batched(text.split(), PARAGRAPH_WORDS)
        ]
        self._sentences = paragraphs or [
            "A plain sentence stands in here for the text that a corpus would give."
        ]
        self._random = Random(seed)
        self._announced, self._clutter = True, 1.0

    def page(self) -> str:
        self._announced, self._clutter = self._chance(0.75), self._random.choice(
            [0.1, 0.5, 1.0, 1.0]
        )
        is_semantic_article = self._chance(0.75 if self._announced else 0.2)
        article = self._article(is_semantic_article)
        if is_semantic_article:
            topic_class = (
                self._word_for(self._random.choice(SUBJECT_ROLES))
                if self._chance(0.25)
                else ""
            )
            body = self._element(
                self._random.choice(["article", "article", "main"]),
                article,
                True,
                topic_class,
            )
            body = self._loose_text() + body + self._loose_text()
        else:
            body = self._element(None, article, True)
        body = (
            self._extras(BESIDE, 0.15) + body + self._extras(BELOW_ARTICLE_ROLES, 0.3)
        )
        if self._chance(0.4):
            body = self._element(
                "main" if is_semantic_article and "<article" in body else None,
                body,
                False,
            )
        footer = self._extras(["footer"], 0.8) + self._extras(BESIDE, 0.1)
        return self._wrapped(
            self._extras(ABOVE, 0.4)
            + self._wrapped(body, 0.1 * is_semantic_article)
            + footer,
            0.15,
        )

    def _wrapped(self, content: str, probability: float) -> str:
        if not self._chance(probability):
            return content
        return self._element(
            self._random.choice(WRAPPER_ROLES),
            content,
            False,
            "content" if self._chance(0.2) else "",
        )

    def _article(self, is_semantic: bool) -> str:
        headline = "<{0}>{1}</{0}>".format(
            self._random.choice(["h1", "h1", "h2"]), self._phrase()
        )
        headline = (
            f"<header>{headline}</header>"
            if is_semantic and self._chance(0.2)
            else headline
        )
        parts = [headline] if self._chance(0.85) else []
        for _ in range(self._random.choice([1, 1, 2, 2, 3, 4, 9])):
            if self._chance(0.25):
                parts.append(
                    self._random.choice(PHRASE_TEMPLATES).format(
                        *(self._phrase() for _ in range(3))
                    )
                )
            paragraph = self._random.choice(PROSE_TEMPLATES).format(self._prose())
            parts.append(
                self._element(None, paragraph, True)
                if self._chance(0.15)
                else paragraph
            )
            if is_semantic and self._chance(0.04):
                parts.append(f"<p><a>{self._phrase()}</a></p>")
            while is_semantic and self._chance(0.15):
                heading = f"<h2>{self._phrase()}</h2>" if self._chance(0.7) else ""
                parts.append(
                    self._element("doubtful", f"{heading}<p>{self._prose()}</p>", True)
                )
            if self._announced:
                parts.append(self._extras(BESIDE, 0.02))
        if self._announced and self._chance(0.1):
            parts.append(self._element("doubtful", self._links(), False))
        return "".join(parts) + (
            self._extras([*BELOW_ARTICLE_ROLES[:-1], "footer"], 0.08)
            if self._announced
            else ""
        )

    def _extras(self, roles: Sequence[str], probability: float) -> str:
        sampled_roles = [
            role
            for role in self._random.sample(roles, len(roles))
            if self._chance(probability * self._clutter)
        ]
        if self._announced:
            return "".join(
                self._element(role, self._filling(), False) for role in sampled_roles
            )
        generators = {
            "comments": self._thread,
            "doubtful": self._thread,
            "footer": self._small_print,
        }
        return "".join(
            self._element(None, generators.get(role, self._links)(), False)
            for role in sampled_roles
        )

    def _filling(self) -> str:
        """Generate arbitrary content for boilerplate with an explicit role, including teasers or comments in `<article>`."""
        templates = (
            self._random.choice(PROSE_TEMPLATES)
            for _ in range(self._random.randint(1, 3))
        )
        prose = "".join(template.format(self._prose()) for template in templates)
        phrases = self._random.choice([*PHRASE_TEMPLATES, "<h1>{}</h1>"]).format(
            *(self._phrase() for _ in range(3))
        )
        teaser = self._random.choice(["", f"<h1>{self._phrase()}</h1>"]) + prose
        role, class_name = self._random.choice([("article", ""), (None, "content")])
        nested = self._random.choice(["", phrases]) + self._element(
            role, teaser, False, class_name
        )
        unwrapped = [self._links(), self._prose(), self._phrase(), self._thread()]
        return self._random.choice(
            [*unwrapped, prose, phrases + prose, phrases, nested]
        )

    def _thread(self) -> str:
        def generate_comment() -> str:
            byline = (
                f"<div>{self._stock_phrase(BYLINES)}</div>" if self._chance(0.4) else ""
            )
            text = self._random.choice([self._prose, self._phrase])()
            comment = byline + self._random.choice(
                ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
            ).format(text)
            return self._element(None, comment, False) if self._chance(0.6) else comment

        tag = self._random.choice(["h2", "h3", "h4", "div"])
        count = self._random.choice([1, 1, 2, 5])
        return f"<{tag}>{self._stock_phrase(THREAD_HEADINGS)}</{tag}>" + "".join(
            generate_comment() for _ in range(count)
        )

    def _small_print(self) -> str:
        notice = self._random.choice(["{}", "<p>{}</p>"]).format(
            self._stock_phrase(LEGAL_NOTICE_TEMPLATES)
        )
        return self._random.choice(
            [notice, notice, f"<div>{self._links()}</div>{notice}", self._links()]
        )

    def _stock_phrase(self, templates: Sequence[str]) -> str:
        name = " ".join(self._phrase().split()[:3])
        return (
            self._random.choice(templates)
            .format(self._random.randint(2, 40), name)
            .strip()
        )

    def _word_for(self, role: str) -> str:
        return self._random.choice(ROLES[role][1].split())

    def _loose_text(self) -> str:
        content = self._random.choice(
            [self._links(), self._phrase(), self._prose(), f"<p>{self._prose()}</p>"]
        )
        return (
            self._element(None, content, False)
            if self._chance(0.25 * self._clutter)
            else ""
        )

    def _links(self) -> str:
        links = [f"<a>{self._phrase()}</a>" for _ in range(self._random.randint(1, 5))]
        template, separator = self._random.choice(
            [("<ul><li>{}</ul>", "<li>"), ("{}", " | "), ("<p>{}</p>", "<p>")]
        )
        return template.format(separator.join(links))

    def _element(
        self, role: str | None, content: str, is_main: bool, extra_class: str = ""
    ) -> str:
        tag = self._random.choice(["div", "div", "div", "section", "section", "td"])
        classes = [
            "".join(self._random.choices(ascii_lowercase, k=7))
            for _ in range(self._random.randint(0, 2))
        ]
        if role and ROLES[role][0] and self._chance(0.5):
            tag = self._random.choice(ROLES[role][0].split())
        elif role:
            classes.append(self._word_for(role))
            tag = "p" if "<" not in content and self._chance(0.3) else tag
        element = f'<{tag} class="{" ".join(classes)} {extra_class}" {LABEL_ATTRIBUTE}="{is_main:d}">{content}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _prose(self) -> str:
        sentence = escape(self._random.choice(self._sentences))
        return (
            f"{sentence} <a>{self._phrase()}</a> {sentence}"
            if self._chance(0.15)
            else sentence
        )

    def _phrase(self) -> str:
        return escape(
            " ".join(
                self._random.choice(self._sentences).split()[
                    : self._random.randint(1, 8)
                ]
            )
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
