"""Main text of web pages through wrappers inferred per host.

Pages of one host come from few templates. The element with most of the varying text, or the page's
article element, holds the article. For it and each element around it, the contents on at most
`host_pages` pages of a host are written as elements and text slots. Runs that repeat are folded into
repeated groups, and the pages are aligned one after another: what only some have becomes optional. The
result is the host's wrapper, a union-free regular expression per element, in which the places that
aren't part of the article are marked. Every page of the host is then read whole and matched against
the wrapper, and its text is taken from the places without mark.

Nothing in an article or main element goes because other pages have it too. Where a host's pages have
neither, a division whose whole text is on all of them, counted over every page, is part of the template,
and a division that most pages have at the same place, with most of its text in links, is a menu.

Menus, headers and footers of the site, sidebars, notices, adverts, forms, scripts, styles and reader
comments go; headings, paragraphs, lists and tables of the article stay. A page whose structure
lacks the wrapper's article element is judged by its own structure. A null or empty page gives an
empty text. Repeated rows give equal texts; an unreadable url counts as a host of its own.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.llm.tables import pages, saved

_RAW = "script|style|noscript|template|svg|iframe|textarea|title|object|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?/]?[A-Za-z](?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|<[!?/]?[A-Za-z][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9]*)")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CONTAINERS = frozenset(
    "article aside blockquote body button dialog div dl fieldset figure footer form header main menu nav ol section select table ul".split()
)
_BLOCKS = _CONTAINERS | frozenset("address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre tbody td th thead tr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FRAME = frozenset("aside button dialog footer form menu nav select".split())
#: Words in class, id and role names of elements that aren't part of an article.
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer login masthead menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


#: Words that only say what kind of box a name is for: comment-list is a frame, related-work isn't.
_BOX_NAMES = frozenset(
    "area articles bar block bottom box buttons card container content footer global header icons inner item items js left links "
    "list main outer page panel posts right section site slot stories text thread title top unit wrap wrapper".split()
)
_ADVERT_NAMES = frozenset("ad ads advert adverts advertisement promo promoted sponsor sponsored".split())
_MARK = "~"  # follows the names of an element that is named as frame
_LINKS = "^"  # follows an element without names that has most of its text in links
_OTHER = "!"  # precedes a place of a wrapper that isn't part of the article
_SYMBOL = re.compile(r"\(|\)[+?]|[^\s()]+")


class Text(NamedTuple):
    path: tuple[str, ...]
    words: str
    #: Numbers of the elements in path, which tell apart elements of the same name.
    places: tuple[int, ...] = ()


def _names(token: str) -> list[list[str]]:
    """The words of every class, id and role name of a tag."""
    values = [next(filter(None, m.groups()), "").lower() for m in _NAMES.finditer(token)]
    return [words for value in values for name in value.split() if (words := [x for x in re.split(r"[^a-z]+", name) if x])]


def _named(names: list[list[str]], frame: frozenset[str]) -> bool:
    """Whether one of the names is for a frame: it has a frame's word and otherwise only words for boxes."""
    return any(not frame.isdisjoint(x) and frame.union(_BOX_NAMES).issuperset(x) for x in names)


def _element(tag: str, token: str) -> str:
    names = _names(token)
    marked = [_MARK] if _named(names, _FRAME_NAMES) else []
    return ".".join([tag, *sorted({x for words in names for x in words}), *marked])


def _muted(tag: str, token: str) -> bool:
    """Whether an element that is no container is an advert, or a paragraph or list item named as frame."""
    return "=" in token and _named(_names(token), _FRAME_NAMES if tag in ("p", "li") else _ADVERT_NAMES)


def read(page: str) -> tuple[Counter[int], list[Text]]:
    """The characters in links by element, and the page's blocks of text with the elements around them."""
    links: Counter[int] = Counter()
    blocks: list[Text] = []
    path: list[str] = []
    places: list[int] = []
    open_text: list[str] = []
    muted, depth = "", 0
    in_link, linked = False, 0

    def close() -> None:
        nonlocal in_link, linked
        if words := " ".join(html.unescape("".join(open_text)).split()):
            blocks.append(Text(tuple(path), words, tuple(places)))
            if linked:
                links.update(dict.fromkeys(places, min(linked, len(words))))
        open_text.clear()
        in_link, linked = False, 0

    for match in _TOKEN.finditer(page):
        token = match[0]
        if token[0] != "<" or token == "<":
            if not muted:
                open_text.append(token)
                linked += in_link * len(token)
            continue
        tag = _TAG.match(token)
        if match[1] or not tag:
            continue
        name = tag[2].lower()
        if muted == "li":
            # A list item ends with the next one or with its list; lists inside it belong to it.
            depth += (name in ("ul", "ol")) * (-1 if tag[1] else 1)
            if not (depth < 0 or depth == 0 and name == "li"):
                continue
            muted = ""
        elif muted and (name in _BLOCKS or name == muted):
            depth += (name == muted) * (-1 if tag[1] else 1)
            if name in _BLOCKS or depth <= 0:
                muted = ""
        if not muted and not tag[1] and name not in _CONTAINERS and name not in _VOID and _muted(name, token):
            if name in _BLOCKS:
                close()
            muted, depth = name, int(name != "li")
            continue
        if name == "br":
            open_text.append(" ")
        if name == "a":
            in_link = not tag[1]
        if name not in _BLOCKS:
            continue
        close()
        if name in _CONTAINERS and not tag[1]:
            path.append(_element(name, token))
            places.append(match.start())
        elif name in _CONTAINERS:
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i].split(".")[0] == name), None)
            if at is not None:
                del path[at:], places[at:]
    close()
    return links, blocks


def fold(stream: list[str], longest: int = 8) -> list[str]:
    """The stream with runs of equal neighboring groups written once, as (…)+."""
    for size in range(1, longest + 1):
        folded: list[str] = []
        at = 0
        while at < len(stream):
            group, end = stream[at : at + size], at + size
            while len(group) == size and stream[end : end + size] == group:
                end += size
            if end > at + size:
                inner = " ".join(group)
                folded.append(inner if inner.endswith(")+") and size == 1 else f"({inner})+")
                at = end
            else:
                folded.append(stream[at])
                at += 1
        stream = folded
    return stream


def _once(item: str) -> str:
    """What an item of a wrapper repeats or leaves out."""
    item = item[1:-2] if item.endswith(")?") else item
    return item[1:-2] if item.endswith(")+") else item


def _widened(item: str, other: str) -> str:
    if not other.endswith(")+") or item.endswith((")+", ")+)?")):
        return item
    return f"({other})?" if item.endswith(")?") else other


def align(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened so that it also matches stream: what either lacks becomes optional, (…)?."""
    wider: list[str] = []
    matcher = SequenceMatcher(None, [_once(x) for x in wrapper], [_once(x) for x in stream], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            wider += map(_widened, wrapper[a:b], stream[c:d])
        else:
            wider += [x if x.endswith(")?") else f"({x})?" for x in wrapper[a:b]] + [f"({x})?" for x in stream[c:d]]
    return wider


@lru_cache(maxsize=1000)
def _places(expression: str) -> tuple[list[str], dict[str, list[int]], list[tuple[int, int]]]:
    """The places of an expression in order, those of each kind, and the first place and end of its repeated groups, inner ones first."""
    places: list[str] = []
    kinds: dict[str, list[int]] = {}
    groups: list[tuple[int, int]] = []
    starts: list[int] = []
    for token in _SYMBOL.findall(expression):
        if token == "(":
            starts.append(len(places))
        elif token[0] == ")":
            start = starts.pop()
            if token == ")+":
                groups.append((start, len(places)))
        else:
            kinds.setdefault(token.removeprefix(_OTHER), []).append(len(places))
            places.append(token)
    return places, kinds, groups


def match(stream: list[str], expression: str) -> list[int | None]:
    """The place in the expression of each item of stream; None for what the expression doesn't have there.

    Neighbors of one kind share a place. An item goes to the next place of its kind, within a repeated group first.
    """
    _, kinds, groups = _places(expression)
    found: list[int | None] = []
    at, last = -1, None
    for kind in stream:
        if kind != last or not found:
            of_kind = kinds.get(kind, [])
            around = [[x for x in of_kind if start <= x < end] for start, end in groups if start <= at < end] if of_kind else []
            again = next((next((x for x in same if x > at), same[0]) for same in around if same), None)
            place = again if again is not None else next((x for x in of_kind if x > at), None)
            at = at if place is None else place
        found.append(place)
        last = kind
    return found


def _is_frame(block: Text, outer: frozenset[int] | set[int] = frozenset()) -> bool:
    inside = False
    for element, place in zip(block.path, block.places, strict=True):
        tag, *names = element.split(".")
        named = tag in _FRAME or _MARK in names and tag != "body" or tag == "header" and not inside
        if named and place not in outer:
            return True
        inside |= tag in ("article", "main")
    return False


def without_frame(blocks: list[Text]) -> list[Text]:
    """The blocks outside menus, adverts and the like.

    A name such as has-sidebar, or a form around the page, doesn't make a frame of an element that holds
    the article or most of the text. Menus and elements with no other name than a frame's stay frame.
    """
    kept = [x for x in blocks if not _is_frame(x)]
    kept_size, size = sum(len(x.words) for x in kept), sum(len(x.words) for x in blocks)
    if 2 * kept_size >= size:
        return kept
    sizes: Counter[int] = Counter()
    around: dict[int, tuple[int, ...]] = {}
    unsure: set[int] = set()
    for path, words, places in blocks:
        for depth, (element, place) in enumerate(zip(path, places, strict=True)):
            sizes[place] += len(words)
            tag, *names = element.split(".")
            if tag in ("article", "main"):
                around[place] = places[: depth + 1]
            if tag in ("form", "header") or tag not in _FRAME and not _FRAME_NAMES.union(_MARK).issuperset(names):
                unsure.add(place)
    outer = {x for x in unsure if 2 * sizes[x] > size}
    if around and sizes[fullest := max(around, key=lambda x: sizes[x])] > kept_size:
        outer |= unsure.intersection(around[fullest])
    return [x for x in blocks if not _is_frame(x, outer)]


def article_element(blocks: list[Text]) -> tuple[str, ...]:
    """Path of the element that holds the article, from blocks without frame: the fullest article or main element, or else the
    innermost one with most of the text."""
    sizes: Counter[tuple[str, ...]] = Counter()
    for path, words, _ in blocks:
        for depth in range(len(path) + 1):
            sizes[path[:depth]] += len(words)
    if named := [x for x in sizes if x and x[-1].split(".")[0] in ("article", "main")]:
        return max(named, key=lambda x: (sizes[x], len(x)))
    return max((x for x in sizes if sizes[x] >= 0.6 * sizes[()]), key=len, default=())


def _has_article(path: tuple[str, ...]) -> bool:
    return any(x.split(".")[0] in ("article", "main") for x in path)


def _contents(blocks: list[Text], links: Counter[int], depth: int) -> Iterator[tuple[list[str], list[list[Text]]]]:
    """For each element at a depth, the kinds of the elements and texts right in it, and the blocks of each."""
    for _, element in groupby(blocks, lambda x: x.places[:depth]):
        kinds: list[str] = []
        parts: list[list[Text]] = []
        for place, inside in groupby(element, lambda x: x.places[depth] if len(x.places) > depth else None):
            part = list(inside)
            if place is None:
                kinds += ["#"] * len(part)
                parts += [[x] for x in part]
            else:
                kind = part[0].path[depth]
                mostly_links = kind in ("div", "section") and 2 * links[place] > sum(len(x.words) for x in part)
                kinds.append(kind + _LINKS * mostly_links)
                parts.append(part)
        yield kinds, parts


def _on_path(kind: str, article: tuple[str, ...], depth: int) -> bool:
    return depth == len(article) or kind.removesuffix(_LINKS) == article[depth]


def _expression(read_pages: list[tuple[Counter[int], list[Text]]], article: tuple[str, ...], depth: int, menus: bool) -> str:
    """What lies in the element at a depth of the article's path, with a mark at places that aren't part of the article."""
    contents = [
        (n, links, *found)
        for n, (links, blocks) in enumerate(read_pages)
        for found in _contents([x for x in blocks if x.path[:depth] == article[:depth]], links, depth)
    ]
    items: list[str] = []
    for stream in dict.fromkeys(tuple(fold(kinds)) for _, _, kinds, _ in contents):
        items = align(items, list(stream)) if items else list(stream)
    expression = " ".join(items)
    on_pages: dict[int, set[int]] = {}
    sizes: Counter[int] = Counter()
    in_links: Counter[int] = Counter()
    for n, links, kinds, parts in contents if menus else []:
        for kind, part, place in zip(kinds, parts, match(kinds, expression), strict=True):
            if place is not None and re.split(r"\W", kind)[0] in ("div", "section"):
                on_pages.setdefault(place, set()).add(n)
                sizes[place] += sum(len(x.words) for x in part)
                in_links[place] += links[part[0].places[depth]]
    others = {x for x, found in on_pages.items() if 2 * len(found) > len(read_pages) and 2 * in_links[x] > sizes[x]}
    others |= {x for x, kind in enumerate(_places(expression)[0]) if not _on_path(kind, article, depth)}
    number = iter(range(len(expression)))
    mark = lambda x: x[0] if x[0][0] in "()" else _OTHER * (next(number) in others) + x[0]
    return _SYMBOL.sub(mark, expression)


def infer_wrapper(sample: list[str]) -> dict:
    """The wrapper of a host's pages, the path of its article element and its template's texts.

    The wrapper has a line for each element on that path, from the page itself to the article element.
    """
    read_pages = [(links, without_frame(blocks)) for links, blocks in map(read, sample)]
    texts = [[x._replace(places=()) for x in blocks] for _, blocks in read_pages]
    on_pages = Counter(x for blocks in texts for x in set(blocks))
    # Text can be told from template only where several different pages agree on it.
    several = len({tuple(blocks) for blocks in texts}) >= 5
    fixed = {x for x, n in on_pages.items() if several and n == len(texts)}
    article = article_element([x for blocks in texts for x in blocks if x not in fixed])
    menus = several and not _has_article(article)
    wrapper = "\n".join(_expression(read_pages, article, depth, menus) for depth in range(len(article) + 1))
    return {"wrapper": wrapper, "article": article, "template": [x.words for x in fixed if x.path[: len(article)] == article]}


def article_blocks(blocks: list[Text], links: Counter[int], wrapper: dict) -> list[Text]:
    """The blocks at the places of a wrapper that are part of the article.

    What the wrapper has no place for is part of it if its elements are those of the article's path.
    """
    article = tuple(wrapper["article"])
    levels = wrapper.get("wrapper", "").split("\n")
    if not _has_article(article) and any(_has_article(x.path) for x in blocks):
        levels = []  # other pages' menus say nothing about a page with an article element
    for depth in range(len(article) + 1):
        expression = levels[depth] if depth < len(levels) else ""
        if depth == len(article) and _OTHER not in expression:
            break
        places = _places(expression)[0]
        kept: list[Text] = []
        for kinds, parts in _contents(blocks, links, depth):
            for kind, part, place in zip(kinds, parts, match(kinds, expression), strict=True):
                if _on_path(kind, article, depth) if place is None else places[place][0] != _OTHER:
                    kept += part
        blocks = kept
    return blocks


def _block_key(block: Text) -> int:
    written = "\n".join([*block.path, block.words]).encode()
    return int.from_bytes(hashlib.blake2b(written, digest_size=8).digest(), "big", signed=True)


def main_text(page: str | None, wrapper: dict, template: frozenset[int] = frozenset()) -> str:
    """The article text of a page; template has the keys of the blocks that all pages of its host share."""
    links, blocks = read(page or "")
    blocks = without_frame(blocks)
    kept = article_blocks(blocks, links, wrapper)
    article = tuple(wrapper["article"])
    if not kept:
        article = article_element(blocks)
        kept = [x for x in blocks if x.path[: len(article)] == article]
    if template and not any(_has_article(x.path) for x in blocks):
        below = len(article) + 1
        own = {x.places[:below] for x in kept if _block_key(x) not in template}
        division = lambda x: len(x.path) >= below and x.path[below - 1].split(".")[0] in ("div", "section")
        kept = [x for x in kept if x.places[:below] in own or not division(x)]
    return "\n".join(x.words for x in kept)


def _with_host(web_pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    return web_pages.select("page_id", "url", "html", host.alias("host"))


def host_wrappers(web_pages: DataFrame, host_pages: int = 12) -> DataFrame:
    """(host, wrapper), one row per host; the wrapper is written as JSON."""
    draw = F.xxhash64("url", "page_id")
    # One page per host and slot, picked before anything is gathered: a large host costs no more.
    sample = (
        _with_host(web_pages)
        .where("html is not null")
        .groupBy("host", F.pmod(draw, F.lit(host_pages)).alias("slot"))
        .agg(F.min_by("html", draw).alias("html"))
    )

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer_wrapper(rows.sort_values("slot")["html"].tolist())
        del wrapper["template"]  # host_templates counts it over all pages
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": json.dumps(wrapper)})

    return sample.groupBy("host").applyInPandas(infer, "host string, wrapper string")


def host_templates(web_pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """(host, template): keys of the blocks on all of a host's different pages without article or main element.

    Text can be told from template only where at least `least_pages` different pages agree on it.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for host, page in zip(rows["host"], rows["html"], strict=True):
                blocks = without_frame(read(page)[1])
                if blocks and not any(_has_article(x.path) for x in blocks):
                    own = [_block_key(x) for x in blocks]
                    found += [(host, hash(tuple(own)), key) for key in {None, *own}]
            yield pd.DataFrame(found, columns=["host", "page", "block"]).astype({"page": "int64", "block": "Int64"})

    on_pages = _with_host(web_pages).where("html is not null").select("host", "html").mapInPandas(keys, "host string, page long, block long")
    counts = on_pages.groupBy("host", "block").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= least_pages)
    counts = saved(counts, "shared-blocks")
    # The row without a block counts the host's pages.
    shared = counts.where("block is not null").join(counts.where("block is null").select("host", "n"), ["host", "n"])
    return shared.groupBy("host").agg(F.collect_list("block").alias("template"))


def extract_main_text(web_pages: DataFrame, host_pages: int = 12, slices: int = 16) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    The pages of a host meet its wrapper in `slices` parts, so that a large host isn't the work of one task.
    """

    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        read_wrappers: dict[str, dict] = {}
        for sources, wrappers, templates in batches:
            texts = []
            for page, written, template in zip(sources, wrappers, templates, strict=True):
                wrapper = read_wrappers.get(written) or json.loads(written or '{"article": ["?"], "template": []}')
                if len(read_wrappers) < 1000:
                    read_wrappers[written] = wrapper
                texts.append(main_text(page, wrapper, frozenset(() if template is None else template)))
            yield pd.Series(texts, dtype=object)

    hosts = host_wrappers(web_pages, host_pages).join(host_templates(web_pages), "host", "left")
    sliced = _with_host(web_pages).withColumn("slice", F.pmod(F.xxhash64("page_id", "url"), F.lit(slices)).cast("int"))
    with_wrapper = sliced.join(hosts.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))), ["host", "slice"], "left")
    found = with_wrapper.select("page_id", "url", F.pandas_udf(extract, "string")("html", "wrapper", "template").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(pages(spark, folder))
