"""Main text of web pages, by the containers that a host's pages agree on.

Pages of one host share a layout. Every page scores its own containers by the text that they hold
outside links; Spark adds up these votes for each host and generalised path (tags and classes,
with numbers left out). The host's winning path then says where each of its pages keeps the main
text: in the article around it, with its title and all its parts. A page that keeps most of its text
elsewhere uses its own best container.

Furniture inside that container is left out: blocks that are set apart by tag or name, and small
containers whose text is the same on all pages of the host that have them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.url_rules import split_url
from faresettle.session import checkpointed

#: Bytes of paths that are sent to every task; with more, the pages are joined by host.
SENT_BYTES = 32_000_000
#: A container is furniture if its text, of so many words or more, is the same on all pages that have it: on so many
#: pages at least, and on this share of the host's pages. It must be a small part of them; copied articles are not.
SAME_WORDS, SAME_PAGES, SAME_SHARE, SMALL_PART = 5, 5, 0.05, 0.25

#: Tags whose paths tell containers apart; other blocks count as containers of their own only if they are named.
CONTAINERS = frozenset("body div section article main td nav header footer aside form figure head button dialog menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption hr html legend li ol option p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
#: Open blocks that end where one of the given tags begins, as their end tags may be left out.
ENDS_BEFORE = dict.fromkeys(HEADINGS | {"p", "pre", "head"}, BLOCKS) | {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"},
}
#: Blocks that never hold main text, by tag.
ASIDE_TAGS = frozenset("nav footer aside form head button dialog menu".split())
#: Names (classes, ids, roles) of readers' comments and of other furniture, and words that say nothing beside them.
#: A name counts only as a whole: "comment-list" is furniture, "related-work" and "share-price" are not.
COMMENT_NAMES = frozenset("comment comments disqus".split())
ASIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies dialog disclaimer footer login menu menubar modal nav navbar navigation newsletter notice notices popup promo "
    "promotion related replies reply responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "widgets".split()
)
HEADER_NAMES = frozenset("header masthead".split())
PLAIN_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form global group inner item items left link links list "
    "main outer page panel post posts primary right secondary section site slot text title top unit wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|select|iframe|object|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"<]*"|'[^'<]*')*+)>
      | </?[a-z!?][^>]*>""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")


@lru_cache(maxsize=10_000)
def _meaning(name: str) -> str:
    """What a class, id or role says as a whole: "comment", "header", "aside" or nothing."""
    words = [word.lower() for word in _WORDS.findall(name)]
    telling = {word for word in words if len(word) > 1} - PLAIN_WORDS or {"".join(words)}
    if telling <= COMMENT_NAMES:
        return "comment"
    if telling <= HEADER_NAMES:
        return "header"
    return "aside" if telling <= ASIDE_NAMES | HEADER_NAMES or "".join(words) in ASIDE_NAMES else ""


@dataclass
class Block:
    """An open block: its tag, its container's path, the tag that sets it apart from main text, and whether an article is around it."""

    tag: str
    path: str = ""
    apart: str = ""
    in_article: bool = False


def _opened(tag: str, attributes: str, around: Block) -> Block:
    """The block that begins with this tag inside ``around``."""
    named = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)} if attributes else {}
    classes = named.get("class", "").split()
    meanings = {_meaning(name) for name in (*classes, *named.get("role", "").split())}
    own_id = _meaning(named.get("id", ""))
    # Ids of headings and sections are often made from their titles, so that only comments are told by them.
    if tag not in HEADINGS and (tag != "section" or own_id == "comment"):
        meanings.add(own_id)
    if tag in ("body", "main"):
        apart = False
    elif tag == "article":
        apart = "comment" in meanings
    else:
        is_header = tag == "header" or "header" in meanings
        apart = tag in ASIDE_TAGS or bool(meanings & {"comment", "aside"}) or (is_header and not around.in_article)
    # Some sites put the whole page into a form.
    above = "" if tag == "main" or (tag == "article" and around.apart == "form") else around.apart
    path = around.path
    if tag in CONTAINERS or classes:
        path += "/" + ".".join([tag, *sorted(_NUMBER.sub("#", c) for c in classes)])
    return Block(tag, path, above or (tag if apart else ""), around.in_article or tag in ("article", "main"))


def text_blocks(page: str) -> list[tuple[str, str, int]]:
    """(container path, text, characters inside links) of each block outside menus, adverts and the like."""
    blocks: list[tuple[str, str, int]] = []
    stack = [Block("")]
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text and not stack[-1].apart:
                blocks.append((stack[-1].path, text, min(linked, len(text))))
            pieces.clear()
        linked = 0

    for mark in _MARKUP.finditer(page):
        if mark.start() > at:
            pieces.append(page[at : mark.start()])
            linked += (mark.start() - at) * in_link
        at = mark.end()
        tag = mark["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close()
            if not mark["end"]:
                while tag in ENDS_BEFORE.get(stack[-1].tag, ()):
                    stack.pop()
                if tag != "hr":
                    stack.append(_opened(tag, mark["attributes"], stack[-1]))
            elif any(block.tag == tag for block in stack):
                while stack.pop().tag != tag:
                    pass
    pieces.append(page[at:])
    close()
    return blocks


def container_scores(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """Share of the page's unlinked text in each container; half as much counts for the one around it."""
    scores: dict[str, float] = defaultdict(float)
    total = sum(len(text) - linked for _, text, linked in blocks) or 1
    for path, text, linked in blocks:
        share = (len(text) - linked) / total
        scores[path] += share
        if path:
            scores[path.rpartition("/")[0]] += share / 2
    return scores


def whole_container(path: str, blocks: list[tuple[str, str, int]]) -> str:
    """The outermost article around ``path``; without one, the nearest container around it that holds all text outside links."""
    names = path.split("/")
    for i, name in enumerate(names):
        if name.partition(".")[0] == "article":
            return "/".join(names[: i + 1])
    for own, text, linked in blocks:
        if 2 * linked <= len(text):
            while not _holds(path, own):
                path = path.rpartition("/")[0]
    return path


def _holds(path: str, own: str) -> bool:
    return not path or own == path or own.startswith(f"{path}/")


def main_text(page: str, path: str | None, furniture: Collection[str] = ()) -> str:
    """Blocks of the container around ``path``, or around the page's own best one if that has over twice the text; a line each.

    Blocks of the containers in ``furniture`` are left out.
    """
    blocks = [block for block in text_blocks(page) if block[0] not in furniture]
    if not blocks:
        return ""
    scores = container_scores(blocks)
    best = max(scores, key=lambda p: (scores[p], p))
    inside = lambda wanted: [b for b in blocks if _holds(wanted, b[0])]
    size = lambda found: sum(len(text) - linked for _, text, linked in found)
    found = inside(whole_container(best, blocks))
    if path is not None and any(_holds(path, own) for own, _, _ in blocks):
        agreed = inside(whole_container(path, blocks))
        if 2 * size(agreed) >= size(found):
            found = agreed
    return "\n".join(text for _, text, _ in found)


def container_texts(blocks: list[tuple[str, str, int]]) -> dict[str, int | None]:
    """A hash of the text that each container holds itself; None for texts of few words and for headings."""
    texts: dict[str, list[str]] = defaultdict(list)
    for path, text, _ in blocks:
        texts[path].append(text)
    hashes: dict[str, int | None] = {}
    for path, lines in texts.items():
        text = " ".join(lines)
        telling = text.count(" ") + 1 >= SAME_WORDS and path.rpartition("/")[2].partition(".")[0] not in HEADINGS
        hashes[path] = int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) if telling else None
    return hashes


@dataclass
class Votes:
    """What pages of a host say of a path: its score, the pages that have it, and the lowest and highest hash of its text.

    The empty path counts all pages.
    """

    votes: float = 0.0
    pages: int = 0
    low: int | None = None
    high: int | None = None
    telling: bool = True


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple[str, str], Votes] = defaultdict(Votes)
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            blocks = text_blocks(page.as_py())
            found[host, ""].pages += 1
            for path, score in container_scores(blocks).items():
                found[host, path].votes += score
            for path, text in container_texts(blocks).items():
                own = found[host, path]
                own.pages += path != ""
                if text is None:
                    own.telling = False
                else:
                    own.low = text if own.low is None else min(own.low, text)
                    own.high = text if own.high is None else max(own.high, text)
        rows = [{"host": host, "path": path, **vars(own)} for (host, path), own in found.items()]
        yield pa.RecordBatch.from_pylist(rows, _VOTES)


_VOTES = pa.schema(
    [("host", pa.string()), ("path", pa.string()), ("votes", pa.float64()), ("pages", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("telling", pa.bool_())]
)


def host_paths(source: DataFrame) -> DataFrame:
    """(host, path, furniture): where the pages of each host (host, html) keep their main text, and containers that are the same on all.

    Where the main text itself is the same on all pages, nothing is told from that.
    """
    votes = source.select("host", "html").mapInArrow(_votes, "host string, path string, votes double, pages long, low long, high long, telling boolean")
    # Rounding makes the sums, and so the winners, independent of the order of addition.
    same = F.coalesce(F.min("telling") & (F.min("low") == F.max("high")), F.lit(False))
    sums = checkpointed(votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"), F.sum("pages").alias("pages"), same.alias("same")))
    winners = sums.groupBy("host").agg(F.max(F.struct("votes", "path", "same")).alias("best"), F.max("pages").alias("most"))
    # A page has few paths, so that few can be on a given share of a host's pages.
    often = (F.col("pages") >= SAME_PAGES) & (F.col("pages") >= SAME_SHARE * F.col("most")) & (F.col("votes") < SMALL_PART * F.col("pages"))
    fixed = sums.where("same AND path <> ''").join(winners.where("NOT best.same"), "host").where(often).groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("furniture"))
    return checkpointed(winners.select("host", "best.path").join(fixed, "host", "left"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column(2), batch.column(3).to_pylist(), batch.column(4).to_pylist())
        texts = [main_text(page.as_py(), path, furniture or ()) for page, path, furniture in rows]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: id, url, ``text`` (empty if there is none) and ``n_chars``.

    Null html is an empty page; pages without a host vote together. White space, also from character
    references, becomes one space inside a block; blocks are lines. Repeated rows and null ids are
    kept; other columns take no part.
    """
    url = F.col(url_col).cast("string")
    source = pages.select(
        F.col(id_col).alias("id"), url.alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"), split_url(url)[0].alias("host")
    )
    paths = host_paths(source)
    size = paths.agg(F.sum(F.length("host") + F.length("path") + F.coalesce(F.length(F.array_join("furniture", "")), F.lit(0)) + 50)).first()[0]
    joined = source.join(F.broadcast(paths) if (size or 0) <= SENT_BYTES else paths, "host", "left").select("id", "url", "html", "path", "furniture")
    schema = f"id {source.schema['id'].dataType.simpleString()}, url string, text string"
    return joined.mapInArrow(_extracted, schema).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars")
    )
