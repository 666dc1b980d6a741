"""Synthetic HTML pages with non-semantic tags and class names, plus ground-truth article text."""

import random

from tests.llm.corpus import generate_text


class _SiteGenerator:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.has_classes = self.rng.random() < 0.7

    def text(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self.rng.getrandbits(32), self.rng.randint(min_words, max_words)
        )

    def box(self, class_id: int, *children: str) -> str:
        return (
            f"<div{f' class=c{class_id}' * self.has_classes}>{''.join(children)}</div>"
        )

    def link(self, max_words: int = 2) -> str:
        return f"<a href='/x'>{self.text(1, max_words)}</a> "

    def links(self, max_words: int = 2) -> str:
        items = (f"<li>{self.link(max_words)}" for _ in range(self.rng.randint(4, 9)))
        return f"<ul>{''.join(items)}</ul>"

    def maybe(self, markup: str) -> str:
        return markup * (self.rng.random() < 0.6)

    def remarks(self) -> str:
        comments = (
            self.box(
                8,
                self.link(),
                f"<span>2 May</span><p>{self.text(5, 70)}</p>",
                self.link(),
            )
            for _ in range(self.rng.randint(1, 8))
        )
        return self.box(7, f"<h3>{self.text(1, 2)}</h3>", *comments)


def unmarked_page(seed: int) -> tuple[str, list[str]]:
    """Generate a page and return its HTML along with the article's text blocks."""
    site = _SiteGenerator(seed)
    blocks = [
        site.text(3, 9),
        *(site.text(4, 90) for _ in range(site.rng.randint(1, 9))),
    ]
    headline = f"<h1>{blocks[0]}</h1>"
    paragraphs = [f"<p>{block}</p>" for block in blocks[1:]]
    advert = site.maybe(site.box(9, site.link(6), site.text(1, 2)))
    article = site.rng.choice(
        [
            site.box(1, headline, paragraphs[0], advert, *paragraphs[1:]),
            site.box(1, headline, site.box(2, *paragraphs)),
            site.box(
                1, headline, *(site.box(2, paragraph) for paragraph in paragraphs)
            ),
            site.box(1, headline, *(site.box(2, block) for block in blocks[1:])),
            headline
            + site.box(2, *paragraphs[:2])
            + advert
            + site.box(2, *paragraphs[2:]),
            headline + "".join(paragraphs),
        ]
    )
    main = article + site.maybe(site.remarks())
    sidebar = site.maybe(
        site.box(4, f"<h3>More</h3><p>{site.text(8, 35)}</p>", site.links(7))
    )
    content = site.rng.choice(
        [
            main + sidebar,
            site.box(3, main) + sidebar,
            f"<table><tr><td>{sidebar}<td>{main}</table>",
        ]
    )
    banner = site.maybe(site.box(5, f"<p>{site.text(10, 30)}</p>", site.link()))
    footer = site.box(6, f"<p>{site.text(5, 25)}</p>", site.maybe(site.links()))
    return (
        f"<body>{site.box(0, site.link(), site.links())}{banner}{content}{footer}",
        blocks,
    )
