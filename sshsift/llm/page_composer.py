"""Synthetic labelled training pages, generated at random from common web design patterns.

Corpora rarely include ground-truth main text. This module surrounds an article of filler words with
menus, adverts and comments, so the labels are known independently of the markup. Pages use semantic
tags, descriptive class names, both or neither, and some class names are deliberately misleading.
"""

import random
from string import ascii_lowercase

# Boilerplate types, mapped to the tags and class names commonly used for them.
_BOILERPLATE_ELEMENTS = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumbs pager pagination toolbar",
    ),
    "masthead": ("header", "header masthead banner topbar"),
    "footer": ("footer", "footer foot copyright contentinfo legal colophon"),
    "sidebar": ("aside", "sidebar side widget complementary rail"),
    "notice": ("dialog aside", "cookie consent gdpr notice alert modal popup"),
    "advert": (
        "aside",
        "ad ad ads advert advertisement sponsor sponsored promo promotion",
    ),
    "form": ("form search", "newsletter subscribe signup login search"),
    "links": ("nav aside", "share sharing social related recommended"),
    "comments": (
        "section",
        "comment comments comments discussion disqus replies reply responses",
    ),
}
# Headings for boilerplate sections and for article sections.
_COMMENT_HEADINGS = """Comments, Comments, Comments, Reader comments, User comments, Responses,
    Replies, Leave a reply, Add a comment, Kommentare, Commentaires, Comentarios""".split(
    ","
)
_TEASER_HEADINGS = (
    "Related articles, Related posts, More stories, Read next, Most read".split(",")
)
_SECTION_HEADINGS = """Introduction, Background, Related work, Methods, Results, Discussion, Side
    effects, Social impact, Legal status, Search strategy, Market share, Conclusion""".split(
    ","
)
# Class names for articles, generic layout and inline formatting.
_ARTICLE_WORDS = "article body content entry main post story text".split()
_NEUTRAL_WORDS = (
    "area block box col container inner item list page row top wrap wrapper".split()
)
_INLINE_WORDS = "caps code dropcap highlight lead math name note quote term".split()


def compose_page(seed: int) -> tuple[str, list[str]]:
    """Generate a synthetic page and return its HTML and article text blocks."""
    composer = _PageComposer(seed)
    return composer.page(), composer.blocks


class _PageComposer:
    def __init__(self, seed: int) -> None:
        self._chance = rng = random.Random(seed)
        self._is_semantic, self._is_named = self._at_times(0.5), self._at_times(0.6)
        self._has_classes = self._is_named or self._at_times(0.5)
        self._paragraph_tag = rng.choice(["p"] * 5 + ["div"])
        self._paragraph_words = rng.choice([3, 12, 30, 30, 60, 60, 120])
        self.blocks: list[str] = []

    def page(self) -> str:
        choice = self._chance.choice
        article, title = self._article()
        before = self._some("masthead menu notice advert", 0.35)
        after = self._some("links comments teaser advert", 0.25)
        main_column = f"{article}{after}"
        if self._at_times(0.4):
            main_column = self._box(
                main_column, choice(["div", "main"]) if self._is_semantic else "div"
            )
        columns = [
            self._some("menu sidebar", 0.15),
            main_column,
            self._some("sidebar form", 0.3),
        ]
        body = "".join(columns)
        if self._at_times(0.08):
            body = "<table><tr><td>{}</table>".format("<td>".join(columns))
        for tag in self._chance.choices(
            ["div", "div", "div", "form"], k=choice([0, 0, 1, 2])
        ):
            misleading_class = (
                choice(["has", "with", "no"])
                + " "
                + self._mark(choice([*_BOILERPLATE_ELEMENTS]))[1]
            )
            body = self._box(body, tag, misleading_class if self._at_times(0.3) else "")
        return f"<title>{title}</title><body>{before}{body}{self._some('notice footer', 0.4)}"

    def _article(self) -> tuple[str, str]:
        choice = self._chance.choice
        title = self._words(self._chance.randint(1, 10))
        plain_tags = ["div"] * 10 if self._paragraph_tag == "div" else ["p"]
        tag = choice([*["h1"] * 10, "h2", "h2", *plain_tags, None])
        headline = self._own(tag, title) if tag else ""
        if self._at_times(0.2):
            headline = self._box(
                headline, choice(["header", "div"]), choice(["", "entry header"])
            )
        passages = [self._passage() for _ in range(choice([1, 1, 1, 2, 2, 3]))]
        variant = self._chance.random()
        class_name = choice(_ARTICLE_WORDS)
        if variant < 0.15 and len(passages) > 1:
            opening_tag = self._box("", "div", class_name).removesuffix("</div>")
            separator = f"</div>{self._some('advert', 0.5)}{opening_tag}"
            return f"{opening_tag}{headline}{separator.join(passages)}</div>", title
        body = passages[0] + "".join(map(self._section, passages[1:]))
        if variant > 0.75:
            body = self._box(body, "div", f"{choice(_ARTICLE_WORDS)} {class_name}")
        footer = self._some("links footer comments", 0.15, inside=True)
        if self._at_times(0.15):
            class_name += f" {choice(['tag', 'category'])} {self._mark(choice([*_BOILERPLATE_ELEMENTS]))[1]}"
        tag = choice(["article"] * 5 + ["main"]) if self._is_semantic else "div"
        return self._box(headline + body + footer, tag, class_name), (
            title if self._at_times(0.6) else ""
        )

    def _passage(self) -> str:
        choice = self._chance.choice
        fragments = [self._paragraph()]
        for _ in range(choice([0, 1, 1, 2, 3, 6])):
            variant = self._chance.random()
            if variant < 0.55:
                fragments.append(self._paragraph())
            elif variant < 0.65:
                container_tag, item_tag = choice(
                    [("ul", "li"), ("ul", "li"), ("ol", "li"), ("table", "td")]
                )
                items = (
                    self._own(item_tag, self._words(choice([1, 2, 5, 12])))
                    for _ in range(2)
                )
                fragments.append(f"<{container_tag}>{''.join(items)}</{container_tag}>")
            elif variant < 0.75:
                tag = choice(
                    ["h2", "h3", "blockquote", "pre", *[self._paragraph_tag] * 3]
                )
                fragments.append(self._own(tag, self._words(choice([1, 2, 3, 7]))))
            else:
                kind = choice(
                    "menu footer sidebar notice advert advert form links".split()
                )
                fragments.append(self._furniture(kind, inside=True))
        return "".join(fragments)

    def _section(self, passage: str) -> str:
        choice = self._chance.choice
        topic = " ".join(choice(_SECTION_HEADINGS).split())
        heading = self._own(
            choice(["h2", "h3"]), choice([topic, topic, self._words(3)])
        )
        if self._at_times(0.15):
            heading = f"<header>{heading}</header>"
        if self._at_times(0.3):
            return heading + passage
        anchor = topic.lower().replace(" ", "-") if self._at_times(0.7) else ""
        return f'<section id="{anchor}">{heading}{passage}</section>'

    def _paragraph(self) -> str:
        choice = self._chance.choice
        text = self._sentence()
        variant = self._chance.random()
        if variant < 0.15:
            kind = choice(["advert", "advert", "advert", "links", "form"])
            advert = f'<span class="{self._mark(kind)[1]}">{self._sentence(8)}</span>'
            if self._at_times(0.3):
                return self._own(self._paragraph_tag, text) + advert
            return self._own(self._paragraph_tag, text, f"{text} {advert}")
        if variant < 0.35:
            tag = choice(["span", "span", "em", "a"])
            words = self._words(choice([1, 3, 9]))
            class_name = choice(
                [choice(_INLINE_WORDS), choice(_ARTICLE_WORDS), self._words(1)]
            )
            inline_html = f'<{tag} class="{class_name}" href="/">{words}</{tag}>'
            text = "" if tag != "a" and self._at_times(0.2) else f" {text}"
            return self._own(self._paragraph_tag, words + text, inline_html + text)
        return self._own(self._paragraph_tag, text)

    def _some(self, kinds: str, probability: float, inside: bool = False) -> str:
        return "".join(
            self._furniture(kind, inside)
            for kind in kinds.split()
            if self._at_times(probability)
        )

    def _furniture(self, kind: str, inside: bool) -> str:
        """Generate boilerplate HTML. Inside the article, it always includes an identifying cue."""
        choice = self._chance.choice
        if kind == "teaser":
            teaser = (
                f"<h3>{choice([*_TEASER_HEADINGS, self._words(3)])}</h3>{self._blurb()}"
            )
            return self._box(teaser, choice(["article", "aside"]))
        tag, class_name = self._mark(kind)
        use_semantic_tag = (
            self._is_semantic and self._at_times(0.6) and kind != "comments"
        )
        force_class = inside and not use_semantic_tag
        if kind == "comments":
            content = self._comments()
            if self._at_times(0.6):
                level = choice("223")
                count = choice(["", "", f"{self._chance.randint(2, 99)} "])
                content = (
                    f"<h{level}>{count}{choice(_COMMENT_HEADINGS)}</h{level}>{content}"
                )
                if self._at_times(0.5):
                    return content
                force_class = False
        elif kind in ("menu", "links") and not (force_class and self._at_times(0.7)):
            content, force_class = self._links(), False
        elif kind == "footer":
            content = choice(["&copy; ", ""]) + choice([self._words(6), self._blurb()])
        elif kind == "masthead":
            content = f"<h1>{self._words(2)}</h1>" * self._at_times(0.3) + self._links()
        elif self._is_named or use_semantic_tag or force_class:
            content = choice(
                [self._sentence(), self._sentence(8), self._blurb(), self._blurb()]
            )
        else:
            content = choice([self._words(7), self._blurb() + self._links()])
        return self._box(
            content, tag if use_semantic_tag else "div", class_name, force_class
        )

    def _comments(self) -> str:
        choice = self._chance.choice
        wrapper = choice(["<div>{}</div>", "<li>{}</li>", "{}", "{}"])
        if self._is_semantic and self._at_times(0.3):
            wrapper = "<article>{}</article>"
        author_template = choice(["<b>{}</b>", "<div>{}</div>", "", ""])
        replies = range(choice([1, 2, 2, 3, 4, 12]))
        avg_words = choice([8, 30, 100])
        comments = (
            f"{author_template.format(self._words(2))}<p>{self._sentence(avg_words)}</p>"
            for _ in replies
        )
        return "".join(map(wrapper.format, comments))

    def _mark(self, kind: str) -> list[str]:
        return [
            self._chance.choice(options.split())
            for options in _BOILERPLATE_ELEMENTS[kind]
        ]

    def _box(
        self, content: str, tag: str, class_name: str = "", force_class: bool = False
    ) -> str:
        if class_name and (self._is_named or force_class):
            class_name += self._chance.choice(
                ["", "", f"-{self._chance.choice(_NEUTRAL_WORDS)}"]
            )
        elif self._has_classes:
            class_name = (
                self._chance.choice(_NEUTRAL_WORDS)
                if self._is_named
                else self._words(1)
            )
        else:
            class_name = ""
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _own(self, tag: str, text: str, markup: str = "") -> str:
        self.blocks.append(text)
        return f"<{tag}>{markup or text}</{tag}>"

    def _links(self) -> str:
        labels = map(
            self._words, self._chance.choices([1, 2, 6], k=self._chance.randint(1, 4))
        )
        return "<ul>{}</ul>".format(
            "".join(f'<li><a href="/">{label}</a>' for label in labels)
        )

    def _blurb(self) -> str:
        paragraphs = range(self._chance.choice([1, 1, 3]))
        return "".join(f"<p>{self._sentence(40)}</p>" for _ in paragraphs)

    def _sentence(self, avg_words: int = 0) -> str:
        word_count = self._chance.randint(1, 2 * (avg_words or self._paragraph_words))
        return self._words(word_count) + "." * self._at_times(0.85)

    def _words(self, count: int) -> str:
        return " ".join(
            "".join(self._chance.choices(ascii_lowercase, k=5)) for _ in range(count)
        )

    def _at_times(self, probability: float) -> bool:
        return self._chance.random() < probability
