"""Extract the main text of web pages by scoring the element tree.

Each text block (paragraph, heading, list item, cell) passes points for its length and
commas to the container around it, and half as many to each next one out; text inside
links counts against it.  Wrappers that add no text of their own don't halve them.  The
container with the most points holds the core of the article.  From there the article grows
outwards, up to an article or main element, as long as what lies beside it is text rather
than links: so titles, openings and short sections stay, and lists of links don't.

Elements that are never part of an article, by their kind or role, are left out with all
they hold.  A form, or a word in a class or id, is only a hint, as page builders wrap whole
articles in such elements: it counts unless most of the page's points are inside.

Pages are parsed as browsers do in the common cases: unclosed paragraphs and list items
end at the next block, stray end tags are ignored, and a page may break off anywhere.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitchside.llm.tables import read

MOST_LINKED = 0.5  # share of the characters beside the article
# Hints are ignored for an element with more than HELD_SHARE of the page's points (a notice
# may have half, beside a very short article), and on the whole page if they would leave
# less than LEFT_SHARE.
HELD_SHARE, LEFT_SHARE = 2 / 3, 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
_HINTS = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""",
                    re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd "
                    "label mark meta link q ruby rt rp s samp small source span strike strong sub sup "
                    "time tt u var wbr picture object embed param track audio video map area".split())
_NEVER = frozenset("head title nav header footer aside button menu dialog fieldset".split())
_WORDS = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
                   "navigation newsletter notice notices popup promo promoted related replies respond share "
                   "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Readers' own texts can outweigh the article, so an element named just so never holds it.
_REPLIES = frozenset("comment comments disqus replies respond".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar "
                   "navigation search".split())
_CONTENT = frozenset("html body main article".split())
_WHOLE = frozenset("article main".split())
# What a start tag ends if it is still open, looking no further out than the containers.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
         "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
_ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in _ENDS.items()}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())


_KEPT, _HINTED, _THREAD, _OUT = range(4)


def _kind(tag: str, rest: str) -> int:
    """Whether an element is kept, doubtful, a thread of replies, or left out."""
    if tag in _NEVER:
        return _OUT
    kind = _HINTED if tag == "form" else _KEPT
    if not rest or tag in _CONTENT:
        return kind
    for name, value in _HINTS.findall(rest):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return _OUT
        if name == "role" and value in _ROLES:
            return _OUT
        if name in ("class", "id"):
            if not _REPLIES.isdisjoint(value.split()):
                kind = _THREAD
            elif not _WORDS.isdisjoint(re.split(r"[^a-z]+", value)):
                kind = max(kind, _HINTED)
    return kind


def _without_hinted(parents: list[int], kinds: list[int], blocks: list[tuple]) -> list[tuple]:
    """The blocks (element, text, points, linked characters) outside of all elements that hints rule out."""
    if not any(kinds):
        return blocks
    thread = [False] * len(parents)
    for element, parent in enumerate(parents):  # parents come before their children
        thread[element] = kinds[element] == _THREAD or parent >= 0 and thread[parent]
    article = [b for b in blocks if not thread[b[0]]]
    if not any(worth for _, _, worth, _ in article):
        article = blocks  # nothing but replies
    held = [0.0] * len(parents)
    for element, _, worth, _ in article:
        held[element] += worth
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element]
    out = [False] * len(parents)
    for element, parent in enumerate(parents):
        out[element] = (kinds[element] != _KEPT and held[element] <= HELD_SHARE * held[0]
                        or parent >= 0 and out[parent])
    left = [b for b in article if not out[b[0]]]
    return left if sum(b[2] for b in left) >= LEFT_SHARE * held[0] else article


def _chosen(tags: list[str], parents: list[int], blocks: list[tuple]) -> list[bool]:
    """Which elements belong to the article."""
    count = len(tags)
    points, held, size, linked = [0.0] * count, [0] * count, [0] * count, [0] * count
    for element, text, worth, links in blocks:
        points[element] += worth
        held[element] += 1
        size[element] += len(text)
        linked[element] += links
    for element in range(count - 1, 0, -1):  # parents come before their children
        for sums in (held, size, linked):
            sums[parents[element]] += sums[element]
    for element in range(count - 1, 0, -1):
        parent = parents[element]
        whole = tags[element] in _PARAGRAPHS or held[element] in (1, held[parent])
        points[parent] += points[element] if whole else points[element] / 2
    core = best = max(range(count), key=points.__getitem__)
    path = {core}
    while tags[best] not in _WHOLE and best:
        around = parents[best]
        if linked[around] - linked[best] > MOST_LINKED * (size[around] - size[best]):
            break
        best = around
        path.add(best)

    def fits(element: int) -> bool:
        """Whether an element beside the core reads like a part of the article."""
        if parents[element] not in path and tags[best] in _WHOLE:
            return tags[element] in _HEADINGS
        return tags[element] in _PARAGRAPHS or linked[element] <= MOST_LINKED * size[element]

    beside = (path - {core}) | {parents[best]}
    chosen = [best == 0]
    for element in range(1, count):
        parent = parents[element]
        chosen.append(element in path or (fits(element) if parent in beside else chosen[parent]))
    return chosen


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, empty if there is none."""
    html = html or ""
    # Elements by number: tag, parent, left out or not, what its name hints at.
    tags, parents, dropped, kinds = ["#page"], [-1], [False], [_KEPT]
    blocks: list[tuple[int, str, float, int]] = []  # element, text, points, linked characters
    stack, pieces, linked, in_link, at = [0], [], 0, False, 0
    opened = Counter()  # open elements of each kind

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        links, linked = min(linked, len(text)), 0
        element = stack[-1]
        if not text or dropped[element]:
            return
        worth = (1 + min(len(text) / 100, 3) + text.count(",")) * (1 - links / len(text))
        blocks.append((element, text, worth, links))

    def add(text: str) -> None:
        nonlocal linked
        if text and not dropped[stack[-1]]:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if in_link:
                linked += len(text)

    def close(depth: int) -> None:
        """End all elements but the ``depth`` outermost."""
        while len(stack) > depth:
            opened[tags[stack.pop()]] -= 1

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br" or tag == "hr":
            pieces.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                in_link = not token["end"]
        elif token["end"]:
            if opened[tag]:
                end_block()
                in_link = False
                while tags[stack[-1]] != tag:
                    close(len(stack) - 1)
                close(len(stack) - 1)
        else:
            end_block()
            in_link = False
            if tag == "body":
                close(1)
            while tags[stack[-1]] == "p":
                close(len(stack) - 1)
            ended, within = _ENDS.get(tag, ((), ()))
            if any(opened[t] for t in ended):
                for depth in range(len(stack) - 1, 0, -1):
                    if tags[stack[depth]] in within:
                        break
                    if tags[stack[depth]] in ended:
                        close(depth)
                        break
            tags.append(tag)
            parents.append(stack[-1])
            kinds.append(_kind(tag, token["rest"]))
            dropped.append(dropped[stack[-1]] or kinds[-1] == _OUT)
            stack.append(len(tags) - 1)
            opened[tag] += 1
    add(html[at:])
    end_block()
    blocks = _without_hinted(parents, kinds, blocks)
    if not blocks:
        return ""
    chosen = _chosen(tags, parents, blocks)
    return "\n".join(text for element, text, *_ in blocks if chosen[element])


def with_main_text(df: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the article text of each page; empty for NULL, empty and article-less pages.

    All columns are kept; one that already has the new name is replaced.
    """
    df = df.drop(name) if name != html else df

    def extracted(batches):
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, name])

    return df.mapInArrow(extracted, StructType([*df.schema.fields, StructField(name, StringType())]))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    return with_main_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
