"""Main text of web pages, with containers agreed on by the pages of a host."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.joins import bounded_broadcast
from folio.llm.frames import add_columns, checkpointed
from folio.sources.tables import read_table

# Host paths are broadcast up to this many hosts and joined by shuffle beyond.
BROADCAST_HOSTS = 50_000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*?/>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>",
    re.IGNORECASE | re.DOTALL)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements without content, elements that stand inside a line, and elements that are never main text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
ASIDE = frozenset("nav footer aside form head button dialog menu".split())
# Elements that end an open paragraph, and those that end an open one of their own kind.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
SIBLINGS = frozenset("li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset("article main".split())
# Share of a container's unlinked text from which a part beside the best one belongs to the same article.
PART_SHARE = 0.2
# Elements that can hold an article as a whole; lists, tables and quotations are parts of one.
CONTAINERS = frozenset("div section article main body".split())
# Class, id or role words of page parts that are not the article. A hyphenated word counts if all its parts
# are such words or say only where or how the part stands: site-footer does, has-sidebar and side-effects don't.
_PART = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu[a-z]*|breadcrumbs?|sidebar|side|footer|"
         r"site-header|page-header|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|"
         r"comments?|disqus|respond|replies|related|recommend[a-z]*|share|sharing|social|widget|pagination|pager)")
_PLACE = (r"(?:site|page|main|top|bottom|left|right|primary|secondary|global|bar|box|area|wrap|wrapper|container|inner|"
          r"section|block|list|links?|items?|buttons?|icons?|form|posts?|articles?|stories|media|slot|"
          r"unit|policy|law|message|overlay|thread|col|column|row|panel|\d+)")
ASIDE_NAME = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_PART}(?:[_-]+(?:{_PART}|{_PLACE}))*(?!\S)", re.IGNORECASE)
ID = re.compile(r"\bid\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


@dataclass
class Block:
    """A run of text with the path of the elements around it."""

    text: str
    path: tuple[str, ...]
    linked: int


def _attributes(text: str) -> str:
    return " ".join("".join(m) for m in CLASS.findall(text)) if text else ""


def _step(tag: str, names: str) -> str:
    """An element as tag and sorted class words, with numbers made alike."""
    words = sorted(set(re.sub(r"\d+", "#", names.lower()).split()))
    return ".".join([tag, *words])


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, without menus, notices, adverts and the like.

    Character references are decoded, white space inside a block is one space.
    A page header is left out; a header inside an article is part of it. What
    looks like a menu or the like stays if it holds the article, or, on a page
    without one, if it is a form or only named so and holds most unlinked text.
    """
    found: list[tuple[Block, tuple[int, ...]]] = []
    # Tag, step, whether text directly inside is left out, and the number of an element that may be left out.
    stack: list[tuple[str, str, bool, int | None]] = []
    by_name: list[bool] = []
    holders: set[int] = set()
    pieces: list[str] = []
    linked = end = 0
    page = page or ""

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            path = tuple(s for t, s, _, _ in stack if t not in INLINE and t not in TEXT_BLOCKS)
            found.append((Block(text, path, linked), tuple(n for _, _, _, n in stack if n is not None)))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not (stack and stack[-1][2]):
            pieces.append(text)
            if any(t == "a" for t, *_ in stack):
                linked += len(text)

    def pop_to(place: int) -> None:
        if any(t not in INLINE for t, *_ in stack[place:]):
            close_block()
        del stack[place:]

    for m in MARKUP.finditer(page):
        add(page[end:m.start()])
        end = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        if m[2] or m[5]:
            place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if place is not None:
                pop_to(place)
            elif tag not in INLINE:
                close_block()
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            close_block()
            place = next((i for i, s in enumerate(stack) if s[0] in TEXT_BLOCKS), None)
            if place is None and tag in SIBLINGS:
                place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if place is not None and any(s[0] in ("ul", "ol", "dl", "table") for s in stack[place:]):
                    place = None
            if place is not None:
                del stack[place:]
        if tag in VOID:
            continue
        attributes = m[4] or m[7]
        names = _attributes(attributes)
        inside = any(t in ARTICLE for t, *_ in stack)
        # The id of a section says what an article's part is about.
        tried = _attributes(ID.sub("", attributes)) if names and inside and tag == "section" else names
        named = bool(tried and tag not in ("html", "body") and tag not in ARTICLE and tag not in HEADINGS
                     and ASIDE_NAME.search(tried))
        if tag in INLINE:
            stack.append((tag, _step(tag, names), named or bool(stack and stack[-1][2]), None))
            continue
        if tag in ARTICLE and not inside:
            holders.update(n for *_, n in stack if n is not None)
        number = None
        if named or tag in ASIDE or tag == "header" and not inside:
            number = len(by_name)
            by_name.append(tag == "form" or tag not in ASIDE and tag != "header")
        stack.append((tag, _step(tag, names), False, number))
    add(page[end:])
    close_block()
    if not any(_tag(s) in ARTICLE for block, around in found if holders.issuperset(around) for s in block.path):
        worth: dict[int, int] = defaultdict(int)
        for block, around in found:
            for n in around:
                worth[n] += _unlinked(block)
        most = sum(_unlinked(block) for block, _ in found) / 2
        holders.update(n for n, w in worth.items() if by_name[n] and w > most)
    return [block for block, around in found if holders.issuperset(around)]


def _unlinked(block: Block) -> int:
    return max(0, len(block.text) - 2 * block.linked)


def _tag(step: str) -> str:
    return step.partition(".")[0]


def best_container(found: list[Block]) -> tuple[str, ...] | None:
    """The path of the container that holds the whole article.

    A block's unlinked characters count in full for the container around it and
    half as much for each one further out. From the best one the way leads out
    to the last container that is an article, has unlinked text of its own
    beside the containers in it, or has another part with much of its text.
    """
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    whole: dict[tuple[str, ...], int] = defaultdict(int)
    own: set[tuple[str, ...]] = set()
    for block in found:
        worth = float(_unlinked(block))
        around = [d for d in range(len(block.path), 0, -1) if _tag(block.path[d - 1]) in CONTAINERS]
        if worth and around:
            own.add(block.path[:around[0]])
        for depth in around:
            scores[block.path[:depth]] += worth
            whole[block.path[:depth]] += _unlinked(block)
            worth /= 2
    best = max(scores, key=lambda p: (scores[p], len(p), p), default=None)
    if best is None:
        return None
    parts: dict[tuple[str, ...], int] = defaultdict(int)
    for path, size in whole.items():
        above = next((path[:d] for d in range(len(path) - 1, 0, -1) if path[:d] in whole), None)
        if above is not None and size >= PART_SHARE * whole[above]:
            parts[above] += 1
    return next((best[:d] for d in range(1, len(best)) if best[:d] in own or parts[best[:d]] > 1
                 or _tag(best[d - 1]) in ARTICLE), best)


def text_in(found: list[Block], path: tuple[str, ...] | None) -> str:
    """The blocks below ``path``, one a line."""
    return "\n".join(b.text for b in found if path is None or b.path[:len(path)] == path)


def host_paths(pages: DataFrame) -> DataFrame:
    """For each ``host``, the container path that most of its pages find best.

    Pages of one host vote alike, so the votes are counted before they are
    shuffled. Ties go to the longer path, then to the later one in the alphabet.
    """
    def vote(texts: list[str | None]) -> list[list]:
        return [["\n".join(best_container(blocks(t)) or ()) for t in texts]]

    votes = add_columns(pages.select("host", "html"), ["html"], "path string", vote).where("path <> '' and host <> ''")
    return (votes.groupBy("host", "path").count().groupBy("host")
            .agg(F.max(F.struct("count", F.length("path").alias("length"), "path"))["path"].alias("path")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` of each page (``url``, ``html``), in place of such a column.

    Pages are read twice: first each votes for the container it finds best, then
    its text is taken from the one its host agreed on. A page without it, or
    without a host in its url, uses its own. A null or empty page has no text.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    winners = checkpointed(host_paths(pages.select(host.alias("host"), "html")))
    agreed = bounded_broadcast(winners.select(F.col("host").alias("_host"), F.col("path").alias("_path")), BROADCAST_HOSTS)

    def extract(texts: list[str | None], paths: list[str | None]) -> list[list]:
        rows = []
        for text, path in zip(texts, paths):
            found = blocks(text)
            rows.append((path and text_in(found, tuple(path.split("\n")))) or text_in(found, best_container(found)))
        return [rows]

    joined = pages.join(agreed, host == F.col("_host"), "left").drop("_host")
    return add_columns(joined, ["html", "_path"], "text string", extract).drop("_path")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
