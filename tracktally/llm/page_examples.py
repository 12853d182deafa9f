"""Build training pages for the content model when a corpus has no manual labels."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tracktally.llm.dom import TEXT_TAG, parse
from tracktally.llm.frames import deterministic_sample, text_of, with_struct_fields
from tracktally.llm.main_text import MAX_PAGE_CHARS
from tracktally.llm.page_features import build_node_profiles
from tracktally.llm.texts import map_texts
from tracktally.settings import SEED
from tracktally.sources.tables import from_records
from tracktally.storage.scratch import materialize


def build_training_pages(
    pages: DataFrame, html: str = "html", seed: int = SEED
) -> DataFrame:
    """Combine synthetic pages, for layout variety, with corpus pages labelled from their markup."""
    corpus_pages = label_pages_from_markup(pages, html, seed=seed)
    return materialize(
        generate_synthetic_pages(pages.sparkSession, seed=seed).unionByName(
            corpus_pages
        )
    )


def label_pages_from_markup(
    pages: DataFrame, html: str = "html", n_pages: int = 200, seed: int = SEED
) -> DataFrame:
    """Sample `n_pages` pages and keep those with a single `<article>`, labelled with its `text`."""

    def extract_labels(html_batch: pa.Array) -> list[str | None]:
        return [_extract_article_text(page) for page in html_batch.to_pylist()]

    html_within_limit = F.when(
        F.length(text_of(html)) <= MAX_PAGE_CHARS, text_of(html)
    ).alias("html")
    sample = deterministic_sample(pages.select(html_within_limit), n_pages, seed)
    text = map_texts(extract_labels, text_of("html"), "string").alias("text")
    return with_struct_fields(sample, F.struct(text)).dropna()


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 500, seed: int = SEED
) -> DataFrame:
    """Generate random pages and their main `text`, using semantic tags, class names or neither."""
    pages = (_SyntheticPage(random.Random(f"{seed} {i}")) for i in range(n_pages))
    records = ({"html": page.html, "text": "\n".join(page.blocks)} for page in pages)
    return from_records(spark, records, DataType.fromDDL("html string, text string"))


def _extract_article_text(html: str) -> str | None:
    nodes = parse(html)
    profiled_nodes = list(zip(nodes, build_node_profiles(nodes)))
    article_positions = [
        profile.place
        for node, profile in profiled_nodes
        if node.tag == "article" and not profile.fenced
    ]
    if article_positions != ["lead"]:
        return None
    text_nodes = (
        (node, profile)
        for node, profile in profiled_nodes
        if node.tag == TEXT_TAG and profile.place == "inside"
    )
    return "\n".join(
        node.text
        for node, profile in text_nodes
        if not profile.fenced or profile.tag.endswith("h1")
    )


class _SyntheticPage:
    """A random page that builds its `html` top to bottom and records article text in `blocks`."""

    def __init__(self, rng: random.Random):
        self.rng = rng
        self.style = rng.choice(["tags", "tags", "classes", "classes", "bare"])
        self.blocks: list[str] = []
        header = self._some(self._site_header, self._menu, self._notice, self._advert)
        main_column = self._some(self._advert, self._menu, chance=0.2) + self._article()
        main_column += self._some(self._comments, self._related, self._form, chance=0.4)
        columns = [
            (
                self._part("main", "main content", main_column)
                if self._maybe()
                else main_column
            )
        ]
        columns.insert(rng.randint(0, 1), self._some(self._sidebar))
        body = (
            header
            + self._wrapped("".join(columns))
            + self._some(self._footer, chance=0.9)
        )
        self.html = (
            f"<html><body>{self._wrapped(body)}{self._some(self._notice, chance=0.2)}"
        )

    def _maybe(self, chance: float = 0.5) -> bool:
        return self.rng.random() < chance

    def _some(self, *builders, chance: float = 0.6) -> str:
        selected = [
            builder
            for builder in self.rng.sample(builders, len(builders))
            if self._maybe(chance)
        ]
        return "".join(builder() for builder in selected)

    def _several(self, builder, max_count: int) -> str:
        return "".join(builder() for _ in range(round(max_count ** self.rng.random())))

    def _words(self, max_words: int) -> str:
        count = round(max_words ** (self.rng.random() ** 0.6))
        return " ".join(f"{self.rng.getrandbits(20):x}" for _ in range(count))

    def _part(self, tag: str, class_names: str, inner_html: str) -> str:
        if self.style == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            f"c{self.rng.randint(1, 99)}"
            if self.style == "bare"
            else self.rng.choice(class_names.split())
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _wrapped(self, inner_html: str) -> str:
        start_tag = self.rng.choice(
            ["", "", "", "div", "div", 'div class="sidebar-left"', "form"]
        )
        if not start_tag or (start_tag != "div" and "<h1>" not in inner_html):
            return inner_html
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._maybe(0.3):
            return self._several(lambda: self._link(max_words), 8)
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 10)}</ul>"
        )

    def _aside_text(self, max_words: int) -> str:
        text = f"{self._words(max_words)} {self._some(self._link, chance=0.3)}"
        return f"<p>{text}</p>" if self._maybe() else text

    def _heading(self) -> str:
        level = self.rng.randint(2, 4)
        return f"<h{level}>{self._words(4)}</h{level}>" if self._maybe() else ""

    def _menu(self) -> str:
        return self._part("nav", "menu navbar breadcrumbs", self._links(3))

    def _site_header(self) -> str:
        site_name = self.rng.choice(
            [f"<h1 id=top>{self._link()}</h1>", self._aside_text(8)]
        )
        if self.style != "bare" and self._maybe(0.2):
            site_name = f"<h1 id=top>{self._words(3)}</h1>"
        return self._part(
            "header", "header masthead", site_name + self._some(self._menu)
        )

    def _notice(self) -> str:
        button = f"<button>{self._words(2)}</button>" if self._maybe() else ""
        return self._part("div", "cookie-notice alert", self._aside_text(50) + button)

    def _advert(self) -> str:
        return self._part("div", "ad sponsored promo", self._aside_text(40))

    def _form(self) -> str:
        return (
            f"<form>{self._aside_text(25)}<label>{self._words(2)}</label><input></form>"
        )

    def _related(self) -> str:
        return self._part("aside", "related share", self._heading() + self._links(10))

    def _sidebar(self) -> str:
        about = self._heading() + self._some(lambda: self._aside_text(60))
        return self._part(
            "aside", "sidebar", about + self._some(self._related, self._advert)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", "footer legal", self._aside_text(30) + self._some(self._menu)
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            return self._part(
                "article", "comment item", f"{self._link(2)}<p>{self._words(70)}</p>"
            )

        return self._part(
            "div",
            "comments replies",
            self._heading() + self._several(build_comment, 20),
        )

    def _block(self, tag: str, max_words: int) -> str:
        text = self._words(max_words)
        link = self._words(4) if tag == "p" and self._maybe(0.2) else ""
        self.blocks.append(f"{text} {link}".strip())
        return (
            f'<{tag}>{text} <a href="/">{link}</a></{tag}>'
            if link
            else f"<{tag}>{text}</{tag}>"
        )

    def _passage(self, paragraph_tag: str) -> str:
        def build_row() -> str:
            cell_tag = self.rng.choice(["td", "th"])
            return f"<tr>{self._several(lambda: self._block(cell_tag, 5), 4)}</tr>"

        non_paragraph_builders = [
            lambda: self._block(self.rng.choice(["h2", "h3", "h4"]), 8),
            lambda: self._block(self.rng.choice(["blockquote", "pre", "div"]), 50),
            lambda: f"<blockquote>{self._block('p', 50)}</blockquote>",
            lambda: f"<figure><img>{self._block('figcaption', 15)}</figure>",
            lambda: f"<ul>{self._several(lambda: self._block('li', 20), 6)}</ul>",
            lambda: f"<ol>{self._several(lambda: self._block('li', 20), 6)}</ol>",
            lambda: f"<dl>{self._block('dt', 3)}{self._block('dd', 20)}</dl>",
            lambda: f"<table>{self._several(build_row, 4)}</table>",
            self._related,
            self._form if self.style == "bare" else self._advert,
        ]
        return (
            self.rng.choice(non_paragraph_builders)()
            if self._maybe(0.25)
            else self._block(paragraph_tag, 150)
        )

    def _article(self) -> str:
        if self._maybe(0.03):
            return ""
        title = self._block("h1", 12) if self._maybe(0.9) else ""
        outer_title, title = (title, "") if self._maybe(0.15) else ("", title)
        if title and self.style != "bare" and self._maybe(0.3):
            title = self._part("header", "entry-header", title + self._aside_text(6))

        paragraph_tag = "div" if self._maybe(0.15) else "p"

        def build_passages(max_count: int) -> str:
            return self._block(paragraph_tag, 150) + self._several(
                lambda: self._passage(paragraph_tag), max_count
            )

        if self._maybe(0.15):
            body = self._several(lambda: f"<section>{build_passages(6)}</section>", 5)
        else:
            body = (
                self._block(paragraph_tag, 20)
                if self._maybe(0.1)
                else build_passages(25)
            )
            body = (
                self._part("div", "entry-content text", body)
                if self._maybe(0.25)
                else body
            )
        if self.style != "bare":
            body += self._some(self._footer, self._comments, chance=0.15)
        return outer_title + self._part(
            "article", "post story article-body", title + body
        )
