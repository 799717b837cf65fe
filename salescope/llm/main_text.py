"""Extracting the article from web pages.

Pages of one host share a layout. Each page names the containers that hold most of its
text, as paths of tags and classes with numbers blanked out. The pages of a host vote,
and the text is then taken from the article around the winning path, which also works on pages where
a short article would lose to a long sidebar. Pages without that path keep their own
best container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.staging import stored

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*> | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.S | re.X
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
CONTAINERS = frozenset("html article body center div main section table tbody td tr".split())
# The open elements that a start tag ends.
CLOSES = {
    "p": {"p"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
ENDS_PARAGRAPH = BLOCKS - {"html", "body"}
LIMITS = frozenset("table ul ol dl article section div body".split())

NOISE_TAGS = frozenset(
    """aside button canvas datalist dialog footer form head iframe label math menu nav noscript object script select
    style svg template textarea title""".split()
)
NOISE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words in a class or id that mark what surrounds an article.
NOISE_WORDS = frozenset(
    """ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    pager pagination popup promo promoted promotion related replies respond search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that say what part of a page such an element is, but nothing about its content.
LAYOUT_WORDS = frozenset(
    """area bar block body bottom box button buttons col column container content form group heading holder icons inline
    inner item items left line link links list module outer panel post posts primary right row secondary section site
    slot small text title top unit wide wrap wrapper""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_WORDS = frozenset("article articlebody content entry main post story text".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An element of a page; ``bonus`` is what its tag or class adds to its score.

    ``path`` is the number of its path in the page's ``paths``; ``article`` is the nearest
    article or main part that it belongs to, itself included.
    """

    tag: str
    path: int
    parent: Element | None
    noise: bool
    bonus: float = 1.0
    article: Element | None = None


@dataclass
class Page:
    """The blocks of text of a page, each with the element that holds it.

    A path is the number of the path above it and a tag with its classes, so that a
    page takes no more room however deep it is nested.
    """

    blocks: list[tuple[Element, str, bool]] = field(default_factory=list)  # element, text, whether all is links
    elements: list[Element] = field(default_factory=list)  # parents before their children
    paths: dict[tuple[int, str], int] = field(default_factory=dict)

    def path_text(self, path: int) -> str:
        """The tags and classes from the top of the page to the end of a path."""
        above, steps = list(self.paths), []
        while path >= 0:
            path, step = above[path]
            steps.append(step)
        return ">".join(reversed(steps))

    def path_number(self, text: str) -> int | None:
        """The number of a path given as text, if the page has it."""
        path: int | None = -1
        for step in text.split(">"):
            path = self.paths.get((path, step))
            if path is None:
                break
        return path


def _words(name: str) -> set[str]:
    return {word.lower() for word in _WORDS.findall(name)}


def _marks_noise(name: str) -> bool:
    """Whether a class or id names something around an article and nothing else, as ``ad-box`` does.

    Inside an article, names often tell its subject: ``category-social``, ``search-methods``.
    """
    words = {word for word in _words(name) if len(word) > 1}
    return bool(words & NOISE_WORDS) and words <= NOISE_WORDS | LAYOUT_WORDS


def _element(page: Page, tag: str, attributes: str, parent: Element | None) -> Element:
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)}
    classes, ids = values.get("class", "").split(), values.get("id", "").split()
    main = tag in ("article", "main") or values.get("role") == "main"
    article = parent.article if parent else None
    # "has-sidebar" tells about the layout, not about the element.
    own = [name for name in classes + ids if not re.match(r"(has|with|no|without)[-_]", name)]
    words = set().union(*map(_words, own))
    noise = tag in NOISE_TAGS or values.get("role", "").lower() in NOISE_ROLES or "hidden" in values
    if tag in HEADINGS:
        # A heading's id is often made from its text.
        noise = noise or tag != "h1" and any(_marks_noise(name) for name in own if name in classes)
    elif article is not None or tag == "section":
        noise = noise or not main and any(map(_marks_noise, own))
    elif not main and tag not in ("html", "body"):
        noise = noise or bool(words & NOISE_WORDS)
    # A header on top of the page is noise, that of an article holds its title.
    if article is None and not main and (tag == "header" or "header" in words and tag != "body"):
        noise = True
    named = ".".join(sorted(re.sub(r"\d+", "#", c.replace(">", "")) for c in classes))
    step = parent.path if parent else -1, f"{tag}.{named}" if named else tag
    element = Element(
        tag,
        page.paths.setdefault(step, len(page.paths)),
        parent,
        noise or parent is not None and parent.noise,
        1.5 if main or tag != "body" and words & ARTICLE_WORDS else 1.0,
        article,
    )
    if main:
        element.article = element
    page.elements.append(element)
    return element


def parse(page: str) -> Page:
    """Split a page into blocks of text outside of noise elements."""
    found, buffer, linked = Page(), [], 0
    open_elements = [_element(found, "html", "", None)]
    links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(buffer)).split())
        if text:
            element = open_elements[-1]
            while element.tag not in BLOCKS and element.parent:
                element = element.parent
            found.blocks.append((element, text, linked * 2 > sum(map(len, buffer))))
        buffer.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not open_elements[-1].noise:
            buffer.append(text)
            linked += len(text) * (links > 0)

    def close(index: int) -> None:
        nonlocal links
        if any(e.tag in BLOCKS for e in open_elements[index:]):
            flush()
        links -= sum(e.tag == "a" for e in open_elements[index:])
        del open_elements[index:]

    at = 0
    while match := _MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            for index in range(len(open_elements) - 1, 0, -1):
                if open_elements[index].tag == tag:
                    close(index)
                    break
                if open_elements[index].tag in ("td", "th", "table") and tag not in BLOCKS:
                    break
            continue
        if tag == "br":
            add(" ")
        if tag in VOID:
            if tag in BLOCKS:
                flush()
            continue
        if tag in ("html", "body") and any(e.tag == tag for e in open_elements):
            continue
        ended = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        for index in range(len(open_elements) - 1, 0, -1) if ended else ():
            if open_elements[index].tag in ended:
                close(index)
                if tag != "tr":
                    break
            elif open_elements[index].tag in LIMITS:
                break
        if tag in BLOCKS:
            flush()
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
            gap = page.find(">", at)
            at = gap + 1 if end and gap >= 0 else len(page)
            continue
        open_elements.append(_element(found, tag, match[3], open_elements[-1]))
        links += tag == "a"
    add(page[at:])
    close(1)
    flush()
    return found


def containers(page: Page) -> dict[int, float]:
    """The score of each container path: its text, less the deeper it lies."""
    scores: dict[int, float] = {}
    weights: dict[Element | None, float] = {}
    for element, text, links in page.blocks:
        if not links:
            weights[element] = weights.get(element, 0.0) + len(text)
    for element in reversed(page.elements):
        weight = weights.get(element, 0.0)
        if weight and element.tag in CONTAINERS:
            scores[element.path] = scores.get(element.path, 0.0) + weight * element.bonus
            weight *= 0.75
        weights[element.parent] = weights.get(element.parent, 0.0) + weight
    return scores


def best_container(page: Page) -> str | None:
    """The path with the highest score, if the page has any text; of equal ones, the first on the page."""
    scores = containers(page)
    return page.path_text(max(scores, key=lambda path: (scores[path], -path))) if scores else None


def text_within(page: Page, path: str) -> str | None:
    """The blocks of the articles at ``path``, one a line; null if there are none.

    The article is the nearest article or main element around the element of that path,
    because title, lead and further sections often stand beside the container of most of
    the text. Without one, it is the element itself.
    """
    number, filled = page.path_number(path), {element for element, _, _ in page.blocks}
    for element in reversed(page.elements):
        if element in filled and element.parent:
            filled.add(element.parent)
    inside = {e.article or e for e in page.elements if e.path == number and e in filled}
    for element in page.elements:
        if element.parent in inside:
            inside.add(element)
    lines = [text for element, text, _ in page.blocks if element in inside]
    return "\n".join(lines) if lines else None


def _with_host(pages: DataFrame, url: str) -> DataFrame:
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.withColumn("_host", F.when(host != "", host))


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The container path that the pages of each host agree on: ``host``, ``path``, ``votes``.

    Each page votes for its best path. Votes are summed per task before they meet; of
    paths with equal votes, the one last in order wins.
    """
    source = _with_host(pages, url).where("_host IS NOT NULL").select("_host", F.col(page).alias("page"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_container(parse(value.as_py() or "")) for value in batch.column("page")]
            yield pa.RecordBatch.from_arrays([batch.column("_host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = source.mapInArrow(vote, "host string, path string").where("path IS NOT NULL")
    summed = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    best = F.max(F.struct("votes", "path")).alias("best")
    return summed.groupBy("host").agg(best).select("host", "best.path", "best.votes")


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the article of each page, to ``pages``.

    Blocks stand in page order, one a line, with character references decoded and
    white space made single. All rows and columns stay; a column named like
    ``text`` is replaced. A page without an article, or a null one, has an empty text.
    Pages without a host are judged on their own.
    """
    paths = stored(host_paths(pages, url, page), "host-paths")
    paths = paths.select(F.col("host").alias("_of"), F.col("path").alias("_path"))
    rows = _with_host(pages.drop(text) if text not in (url, page) else pages, url)
    joined = rows.join(paths, F.col("_host") == F.col("_of"), "left").drop("_host", "_of")
    names = [c for c in joined.columns if c != "_path"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, path in zip(batch.column(page), batch.column("_path")):
                parsed = parse(value.as_py() or "")
                found = text_within(parsed, path.as_py()) if path.is_valid else None
                if found is None and (own := best_container(parsed)):
                    found = text_within(parsed, own)
                texts.append(found or "")
            columns = [*(batch.column(c) for c in names), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*names, text])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name != "_path")
    return joined.mapInArrow(extract, f"{schema}, `{text}` string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
