"""Main text of web pages, with a host's boilerplate found by sorting suffixes.

The pages of a host are put together to one stream of tokens, whose suffixes are sorted; runs of
tokens found on a good share of the host's distinct pages are boilerplate. They are cut out, and all
other words stay. Where markup names the article, only its text is read, and a run that many articles
share is cut out only if many pages also have it outside of the article, as in a menu or footer. The
stream of a large host is split: what a share of all pages has, the same share of the pages has in one of
the parts at least, so no run is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhold.llm.common import read_table, written

#: Tokens of a run that counts as boilerplate when enough pages of a host have it.
RUN = 8

#: Enough pages: this share of the host's distinct pages in percent, and so many at least, or all of a smaller host.
SHARE, LEAST_PAGES = 20, 3

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(r"(?i)\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

#: Tokens of a host, about, whose suffixes are sorted together.
STREAM = 1_000_000

#: Pages whose words are held in memory together.
PAGES_AT_ONCE = 100

#: Elements whose content is not markup, and never text of the page.
RAW = frozenset("script style textarea title noscript template iframe svg annotation object".split())

#: Elements around menus, notices, adverts and forms. Headers count only outside an article.
NOISE = frozenset("nav footer aside form menu dialog button select datalist".split())

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 header "
    "hr li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)

#: Elements that part words without ending a block.
GAPS = frozenset("br td th img input option".split())

#: Elements that aren't part of a line: the end tag of a phrase around one doesn't end it.
STRUCTURE = BLOCKS | NOISE | {"td", "th"}

_CELLS, _ROWS, _ROW_GROUPS = ("td", "th"), ("tr",), ("tbody", "thead", "tfoot")
_LISTS = ("ul", "ol", "menu", "table", "td", "th")
#: Open elements that a start tag ends, as their own end tags may be left out, and those that it doesn't look beyond.
ENDED_BY = {
    "li": [(("li",), _LISTS)],
    **dict.fromkeys(("dt", "dd"), [(("dt", "dd"), ("dl", "table", "td", "th"))]),
    **dict.fromkeys(_CELLS, [(_CELLS, ("table",))]),
    "tr": [(_CELLS + _ROWS, ("table",))],
    **dict.fromkeys(_ROW_GROUPS, [(_CELLS + _ROWS + _ROW_GROUPS, ("table",))]),
    "option": [(("option",), ("select", "datalist"))],
}
for _name in BLOCKS | {"form", "menu", "dialog"}:
    ENDED_BY[_name] = [*ENDED_BY.get(_name, ()), (("p",), ("button", "table", "td", "th", "caption"))]

#: Names of things that aren't the article, as class, id and role attributes spell them, alone or with words for places and shapes.
_THINGS = (
    "ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|menu|modal|nav|navbar|"
    "navigation|newsletter|notice|pagination|popup|promo|promotion|related|replies|share|sharing|sidebar|signup|social|sponsored|sponsor|subscribe|toolbar|widget"
)
_SHAPES = (
    "main|site|page|global|top|bottom|left|right|primary|secondary|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|links?|list|"
    "posts?|section|slot|thread|unit|wrap|wrapper|\\d+"
)
NOISE_NAME = re.compile(rf"(?i)(?<!\S)(?:(?:{_SHAPES})[_-]+)*(?:{_THINGS})(?:[_-]+(?:{_THINGS}|{_SHAPES}))*(?!\S)")

#: Elements that hold what a page is about.
SUBJECT = frozenset(["article", "main", "h1"])


def is_noise(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element holds menus, notices, adverts, forms, comments or hidden text, and whether it may yet wrap the article."""
    if name != "form" and name in NOISE or name == "header" and not in_article:
        return True, False
    named = name == "form"
    if attributes and (name not in ("html", "body", "article", "main") or "comment" in attributes):
        for key, value in ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'")
            if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
                return True, False
            named = named or key in ("class", "id", "role") and bool(NOISE_NAME.search(value))
    return named, named and not in_article


class OpenElements:
    """The elements open at a place of a page, also where HTML ends them without an end tag of their own."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = {}
        self.structure: list[int] = []

    def __len__(self) -> int:
        return len(self.names)

    def last(self, names: tuple[str, ...]) -> int:
        """Place of the innermost open element with one of the names, or -1."""
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def end_from(self, place: int) -> None:
        while len(self.names) > place:
            name = self.names.pop()
            self.places[name].pop()
            if name in STRUCTURE:
                self.structure.pop()

    def make_way(self, name: str) -> None:
        """End what a start tag of this name ends."""
        for ended, within in ENDED_BY.get(name, ()):
            while (place := self.last(ended)) > self.last(within):
                self.end_from(place)

    def start(self, name: str) -> None:
        if name in STRUCTURE:
            self.structure.append(len(self.names))
        self.places.setdefault(name, []).append(len(self.names))
        self.names.append(name)

    def end(self, name: str, skipped: int | None) -> None:
        """End the innermost element of this name and all in it; an end tag without an open element does nothing."""
        place = self.last((name,))
        if place >= 0 and (name in STRUCTURE or place == skipped or place > (self.structure or [-1])[-1]):
            self.end_from(place)


def text_blocks(html: str) -> tuple[list[str], bool, list[str]]:
    """A page's text blocks without noise, whether they come from an element that names the article, and the text around it.

    Character references are decoded, and white space within a block becomes one space. A form, or an
    element named like noise, that holds the only article or main heading is a wrapper of the page.
    """
    blocks, found, around, wrapped = read_blocks(html, frozenset())
    return read_blocks(html, wrapped)[:3] if wrapped and not (found and blocks) else (blocks, found, around)


def read_blocks(html: str, wrappers: frozenset[int]) -> tuple[list[str], bool, list[str], frozenset[int]]:
    """As ``text_blocks``; also the places of skipped elements that may be wrappers. Those in ``wrappers`` aren't skipped."""
    inside: list[str] = []
    outside: list[str] = []
    parts: list[str] = []
    noise_parts: list[str] = []
    depth = 0  # open article elements
    elements = OpenElements()
    skipped: int | None = None  # place of the noise element being left out
    found, at = False, 0
    maybe: list[tuple[int, int]] = []  # depth of the noise elements now open, and their places in the page, or -1 for no wrapper
    wrapping: set[int] = set()

    def end_block() -> None:
        block = " ".join("".join(parts).split())
        parts.clear()
        if block:
            (inside if depth else outside).append(block)

    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            (parts if skipped is None else noise_parts).append(unescape(text))
        if not tag:
            break
        at = tag.end()
        name, closing = (tag[2] or "").lower(), tag[1]
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if closing:
            elements.end(name, skipped)
        else:
            elements.make_way(name)
        if skipped is not None:
            if name in STRUCTURE or name in GAPS:
                noise_parts.append(" ")
            if len(elements) > skipped:
                if not closing and name not in VOID:
                    while maybe and maybe[-1][0] >= len(elements):
                        maybe.pop()
                    noise, may_wrap = is_noise(name, tag[3], False)
                    if may_wrap or noise:
                        maybe.append((len(elements), tag.start() if may_wrap else -1))
                    if name in SUBJECT and all(place >= 0 for _, place in maybe):
                        wrapping.update(place for _, place in maybe)
                    elements.start(name)
                continue
            own_end = closing and len(elements) == skipped
            skipped = None
            if own_end:
                continue
        if name in GAPS:
            parts.append(" ")
        if name in BLOCKS:
            end_block()
        if closing:
            depth -= name in ("article", "main") and depth > 0
        elif name not in VOID:
            noise, may_wrap = is_noise(name, tag[3], depth > 0)
            if noise and tag.start() not in wrappers:
                noise_parts.append(" ")
                skipped, maybe = len(elements), [(len(elements), tag.start() if may_wrap else -1)]
            elif name in ("article", "main"):
                depth, found = depth + 1, True
            elements.start(name)
    end_block()
    noise_text = " ".join("".join(noise_parts).split())
    around = outside + [noise_text] * bool(noise_text) if found else []
    return inside if found else outside, found, around, frozenset(wrapping)


def host_of(url: Column) -> Column:
    """Lower-case host of a url without ``www.``; empty for a null or malformed url."""
    return F.regexp_replace(F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", 1), F.lit(""))), r"^www\.", "")


def parsed(html: str) -> Column:
    """``blocks`` of an html column, whether they are an article (``named``), and the text ``around`` it."""

    @F.pandas_udf("struct<blocks: array<string>, named: boolean, around: array<string>>")
    def parse(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_blocks(h or "") for h in pages], columns=["blocks", "named", "around"])

    return parse(html)


def frequent_runs(pages: Sequence[Sequence], run: int, least: int) -> list[tuple[int, int]]:
    """Page and token at which one copy begins of each run of ``run`` tokens that ``least`` pages or more have.

    Suffixes of all pages are ranked by their first token, and each step ranks them by more tokens:
    the rank of a suffix and that of the one some tokens later are a rank for their joint length.
    """
    lengths = np.array([len(p) for p in pages])
    owner = np.repeat(np.arange(len(pages)), lengths)
    if len(owner) < run:
        return []
    start = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rank, depth = pd.factorize(np.concatenate([np.asarray(p) for p in pages if len(p)]))[0].astype(np.int64), 1
    while depth < run:
        step = min(depth, run - depth)
        rank = np.unique(rank[:-step] * (rank.max() + 1) + rank[step:], return_inverse=True)[1]
        depth += step
    whole = np.flatnonzero(start[: len(rank)] + run <= lengths[owner[: len(rank)]])
    if not len(whole):
        return []
    order = whole[np.lexsort((owner[whole], rank[whole]))]
    new_run = np.append(True, np.diff(rank[order]) > 0)
    new_page = new_run | np.append(True, np.diff(owner[order]) > 0)
    found = np.add.reduceat(new_page, np.flatnonzero(new_run), dtype=np.int64)
    return [(int(owner[i]), int(start[i])) for i in order[new_run][found >= least]]


def token_codes(blocks: pd.Series) -> Iterator[np.ndarray]:
    """A 16-bit code for every token of each page, in turn. Equal tokens have equal codes, different ones seldom.

    Words need many times the memory of their text, so only those of a few pages are held at once.
    """
    for at in range(0, len(blocks), PAGES_AT_ONCE):
        tokens = [" ".join(b).split() for b in blocks.iloc[at : at + PAGES_AT_ONCE]]
        place, words = pd.factorize(np.array([t for p in tokens for t in p], dtype=object))
        codes = np.array([crc32(w.encode()) & 0xFFFF for w in words], dtype=np.uint16)[place]
        yield from np.split(codes, np.cumsum([len(t) for t in tokens])[:-1])


def run_codes(codes: np.ndarray, run: int) -> np.ndarray:
    """A number for each run of ``run`` tokens, from the tokens' codes."""
    n = max(len(codes) - run + 1, 0)
    numbers = np.zeros(n, dtype=np.uint64)
    for k in range(run):
        numbers = numbers * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    return numbers.view(np.int64)


def without_shared_runs(pages: DataFrame, run: int = RUN, stream: int = STREAM, around: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of stored pages (with ``host`` and ``blocks``) without the boilerplate of their host.

    Pages of a host with equal blocks count as one page, and so do rows that share a page_id. A part
    of a host has about ``stream`` tokens, or one page, and only runs that may be boilerplate leave it.
    Of the hosts in ``around`` (``host``, ``page`` and ``blocks``), a shared run is boilerplate only if as many pages have it there too.
    """

    def name_of(host: str, tokens: list[str]) -> int:
        import xxhash

        return xxhash.xxh3_64_intdigest("\n".join([host, *tokens])) - (1 << 63)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["content", "host"]].assign(codes=[c.tobytes() for c in token_codes(batch["blocks"])])

    def candidates(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("content")
        codes, host = [np.frombuffer(c, dtype=np.uint16) for c in part["codes"]], part.iloc[0]
        # A run needs so many pages of the host; in one of several parts the share alone is sure to be reached.
        least = -(-len(part) * SHARE * int(host["pages"]) // (100 * int(host["contents"])))
        least = max(least, min(LEAST_PAGES, max(int(host["pages"]), 2)) if host["parts"] == 1 else 1)
        found = {int(run_codes(codes[p][i : i + run], run)[0]) for p, i in frequent_runs(codes, run, least)}
        return pd.DataFrame({"host": host["host"], "code": sorted(found)}).astype({"code": "int64"})

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for (_, page), codes in zip(batch.iterrows(), token_codes(batch["blocks"])):
                tokens = " ".join(page["blocks"]).split()
                starts = np.flatnonzero(np.isin(run_codes(codes, run), page["codes"])).tolist()
                rows += [(page["page_id"], page["content"], page["host"], i, name_of(page["host"], tokens[i : i + run])) for i in starts]
            if rows:
                yield pd.DataFrame(rows, columns=["page_id", "content", "host", "start", "run"])

    def unique(page_blocks: list[str], starts: set[int]) -> str:
        if not starts:
            return "\n".join(page_blocks)
        covered = {i + k for i in starts for k in range(run)}
        kept, at = [], 0
        for block in page_blocks:
            tokens = block.split()
            end = at + len(tokens)
            if not covered.issuperset(range(at, end)):
                # Only runs within the block: one from the block before may end on a word that many texts begin with.
                cut = {i + k for i in range(at, end - run + 1) if i in starts for k in range(run)}
                kept.append(" ".join(t for i, t in enumerate(tokens, at) if i not in cut) if cut else block)
            at = end
        return "\n".join(kept)

    @F.pandas_udf("string")
    def strip(blocks: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([unique(b, set() if s is None else set(s)) for b, s in zip(blocks, starts)], dtype=object)

    pages = pages.withColumn("content", F.sha2(F.to_json(F.struct("host", "blocks")), 256))
    length = F.aggregate("blocks", F.lit(0).cast("long"), lambda n, b: n + F.size(F.split(b, " ")))
    distinct = pages.select("content", "page_id", "host", length.alias("length")).groupBy("content").agg(
        F.min("page_id").alias("page_id"), F.min("host").alias("host"), F.min("length").alias("length")
    )
    hosts = written(
        distinct.groupBy("host").agg(
            F.count_distinct("page_id").alias("pages"), F.count(F.lit(1)).alias("contents"), F.greatest(F.ceil(F.sum("length") / stream), F.lit(1)).alias("parts")
        ), "hosts",
    )
    # Tokens travel as short codes. Runs that only their codes make equal are told apart when the pages are counted.
    streams = pages.select("content", "host", "blocks").mapInPandas(coded, "content string, host string, codes binary")
    parts = streams.join(hosts, "host").withColumn("part", F.pmod(F.xxhash64("content"), "parts"))
    likely = parts.groupBy("host", "part").applyInPandas(candidates, "host string, code long")
    likely = written(likely.groupBy("host").agg(F.collect_set("code").alias("codes")), "likely-runs")
    run_schema = "page_id long, content string, host string, start int, run long"
    each = written(
        pages.select("page_id", "content", "host", "blocks").join(likely, "host").mapInPandas(runs, run_schema)
        .groupBy("content", "host", "start", "run").agg(F.min("page_id").alias("page_id")), "text-runs",
    )
    counts = each.groupBy("host", "run").agg(F.count_distinct("page_id").alias("found")).where("found > 1")
    # On so many of the host's pages a run is boilerplate.
    enough = (F.col("found") * 100 >= F.col("pages") * SHARE) & (F.col("found") >= F.least("pages", F.lit(LEAST_PAGES)))
    shared = written(counts.join(hosts, "host").where(enough).select("host", "run"), "shared-runs")
    if around is not None:
        near = around.join(shared.select("host").distinct(), "host", "left_semi").join(likely, "host")
        near = near.select(F.col("page").alias("page_id"), F.lit("").alias("content"), "host", "blocks", "codes").mapInPandas(runs, run_schema)
        stands = near.groupBy("host", "run").agg(F.count_distinct("page_id").alias("found")).join(hosts, "host").where(enough)
        judged = around.select("host").distinct()
        shared = shared.join(judged, "host", "left_anti").unionByName(shared.join(stands, ["host", "run"], "left_semi"))
    covered = written(each.join(shared.distinct(), ["host", "run"]).groupBy("content").agg(F.collect_set("start").alias("starts")), "boilerplate")
    return pages.join(covered, "content", "left").select("page_id", "url", strip("blocks", "starts").alias("text"))


def extract_text(pages: DataFrame, run: int = RUN) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page (``page_id``, ``url``, ``html``); no text gives an empty string.

    Articles are compared with the host's other articles. As they may quote each other, or be versions of
    one text, they lose only shared runs that as many of the host's pages also have outside their article.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("copy"), parsed("html").alias("page"))
    read = written(parts.select("page_id", "url", "host", "page.blocks", "page.named"), "page-blocks", compression="zstd")
    articles_of = F.concat(F.lit("articles of "), "host")
    alike = read.withColumn("host", F.when(F.col("named"), articles_of).otherwise(F.col("host")))
    text_around = F.when(F.col("page.named"), F.col("page.around")).otherwise(F.col("page.blocks"))
    # Only read for hosts whose articles share runs, so it isn't stored.
    around = parts.select(articles_of.alias("host"), F.col("copy").alias("page"), text_around.alias("blocks"))
    return without_shared_runs(alike.select("page_id", "url", "host", "blocks"), run, around=around)


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
