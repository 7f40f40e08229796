"""The main text of web pages, without what a site repeats around it.

Markup tells articles from menus, adverts and the like where a site marks them.
For the rest, a suffix array over the pages of each host finds long runs of
words that a good part of its pages share; they are boilerplate, and other runs
stay. Near copies of a page count as one page, so they do not make its text
boilerplate. Tasks build the array for a chunk of pages, and the first words of
its suffixes are counted over all chunks, so a host may be of any size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mercurate.llm.common import ORDERS, chunk_number, sketch, stored_chunks, written

#: Words of a run that counts as long; a power of two.
RUN = 8
#: A run is boilerplate if, besides one page, more than this share of the host's pages have it.
SHARE = 0.1
#: Where a block of text stands.
OPEN, ARTICLE, MARKED = 0, 1, 2

#: Elements without visible text.
HIDDEN = {"head", "svg", "object", "canvas", "audio", "video"}
#: Elements that are never part of an article.
AROUND = {"nav", "aside", "footer", "form", "button", "select", "textarea", "dialog", "menu"}
#: Elements that begin and end blocks.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "nav", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that end when others of their kind begin or their parent ends; they hold no sections.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "option"}
#: Elements whose content is not markup; it is dropped.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements that only change how text looks.
INLINE = {"a", "abbr", "b", "cite", "code", "em", "font", "i", "mark", "q", "s", "small", "strong", "sub", "sup", "time", "u"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Words in a class, id or role that mark what stands around an article, but not in names like "has-sidebar", which tell a page's layout.
MARKS = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|adverts?|advertisements?|adsense|sponsor(?:ed)?|promo(?:tion)?s?|banner|sidebar|nav|navbar|navigation|menu|breadcrumbs?"
    r"|footer|masthead|site-header|page-header|comments?|disqus|respond|cookies?|consent|gdpr|notice|alert|newsletter|subscribe|subscription|signup"
    r"|login|popup|modal|overlay|share|sharing|social|related|recommended|widget|search|pagination|pager|contentinfo|complementary|skip-link)(?:$|[\s_-])", re.I)
#: Words in a class, id, role or item property that mark an article.
ARTICLES = re.compile(r"(?:^|\s)(?:main|articlebody|article-(?:body|content|text)|post-(?:body|content)|entry-content|story-body|main-content)(?:$|\s)", re.I)


#: A tag, with quoted attribute values that may hold ">", or else a comment or declaration; unclosed ones run to the end.
_TAG = re.compile(r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|!--.*?(?:-->|\Z)|[!?/][^>]*(?:>|\Z)|([A-Za-z])[^>]*(?:>|\Z))""", re.S)
_ABOUT = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.I)


class _Page:
    """Collects a page's blocks of text, each with the marked containers and the article around it.

    Only the whole page shows whether a marked container holds its article, so
    places are told at the end.
    """

    def __init__(self):
        self.open: list[tuple[str, tuple[int, ...] | None, int]] = []
        #: Numbers of the marked containers around the current place, 0 for those that never hold the page's article; None where text is dropped.
        self.marks: tuple[int, ...] | None = ()
        #: Number of the article around the current place; 0 for none.
        self.article = 0
        self.elements = 0
        self.forms: set[int] = set()
        self.mains: set[int] = set()
        #: Marked containers around each article.
        self.around: dict[int, tuple[int, ...]] = {}
        self.parts: list[str] = []
        self.blocks: list[tuple[str, tuple[int, ...], int]] = []

    def end_block(self) -> None:
        if self.parts:
            text = "".join(self.parts)
            if text := " ".join((unescape(text) if "&" in text else text).split()):
                self.blocks.append((text, self.marks, self.article))
            self.parts = []

    def begin(self, tag: str, attributes: str) -> None:
        about = {name.lower(): value.strip("\"'") for name, value in _ABOUT.findall(attributes)} if "=" in attributes or "hidden" in attributes else {}
        if tag in LOOSE and not about:
            return
        self.open.append((tag, self.marks, self.article))
        self.elements += 1
        words = " ".join(v for k, v in about.items() if k != "hidden")
        if tag in HIDDEN:
            self.marks = None
        elif self.marks is not None:
            in_article = self.around.get(self.article) == self.marks
            never = "hidden" in about or (tag in AROUND and tag != "form") or (tag == "header" and not in_article)
            if never or tag == "form" or (words and tag not in ("html", "body", "article", "main") and MARKS.search(words)):
                self.marks = (*self.marks, 0 if never else self.elements) if tag in BLOCKS else None
                if tag == "form":
                    self.forms.add(self.elements)
            elif not in_article and (tag in ("article", "main") or (words and ARTICLES.search(words))):
                self.article = self.elements
                self.around[self.article] = self.marks
                if tag == "main":
                    self.mains.add(self.article)

    def page_wide(self) -> set[int]:
        """Marked containers that hold the page's article, so that their marks say nothing.

        These are all around a main element, and forms around an article. Other
        containers may hold comments or teasers that are articles too; they count
        if one article in them is longer than all unmarked text. So does a form
        with that much text.
        """
        wide: set[int] = set()
        for article, marks in self.around.items():
            if 0 not in marks and (article in self.mains or self.forms.issuperset(marks)):
                wide.update(marks)
        unmarked, lengths = 0, Counter()
        for text, marks, article in self.blocks:
            if wide.issuperset(marks):
                unmarked += len(text)
            elif 0 not in marks and (self.around.get(article) == marks or (not article and marks[-1] in self.forms)):
                lengths[marks, article] += len(text)
        if lengths:
            (marks, _), length = lengths.most_common(1)[0]
            if length > unmarked:
                wide.update(marks)
        return wide

    def placed(self) -> list[tuple[str, int]]:
        """The blocks, each with OPEN, ARTICLE or MARKED."""
        wide = self.page_wide()
        return [(text, MARKED if not wide.issuperset(marks) else ARTICLE if article else OPEN) for text, marks, article in self.blocks]

    def end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            name, marks, article = self.open[i]
            if name == tag:
                self.marks, self.article = marks, article
                del self.open[i:]
                break
            if tag in LOOSE and name not in LOOSE:
                break


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """Blocks of visible text in page order, each with OPEN, ARTICLE or MARKED."""
    page, html, at = _Page(), html or "", 0
    while (tag := _TAG.search(html, at)) is not None:
        if page.marks is not None and tag.start() > at:
            page.parts.append(html[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if name in BLOCKS:
            page.end_block()
        elif name == "br":
            page.parts.append(" ")
        if tag[1]:
            page.end(name)
        elif name in RAW:
            end = re.compile(f"</{name}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name and name not in VOID and name not in INLINE and not tag[3].endswith("/"):
            page.begin(name, tag[3])
    if page.marks is not None:
        page.parts.append(html[at:])
    page.end_block()
    return page.placed()


def suffix_ranks(tokens: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes of a token stream by their first ``RUN`` tokens; equal beginnings share a rank.

    Sorting by pairs of ranks doubles the length that is in order.
    """
    ranks, length = tokens, 1
    while length < RUN:
        following = np.concatenate((ranks[length:], np.zeros(min(length, len(ranks)), np.int64)))
        ranks = np.unique(ranks * (following.max(initial=0) + 1) + following, return_inverse=True)[1]
        length *= 2
    return ranks


def run_key(host: str, words: list[str]) -> int:
    """Number of a run of words on a host, the same in every task."""
    return xxhash.xxh64_intdigest(" ".join([host, *words]).encode()) >> 1


def _runs(hosts: list[str], pages: list[list[tuple[str, int]]]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Keys of the runs of ``RUN`` words outside articles, and pairs of a run and a page that has it, as places in the lists."""
    numbers, tokens, words, owner, left = {}, [], [], [], []
    for i, (host, blocks) in enumerate(zip(hosts, pages)):
        stream = [w for text, place in blocks if place != ARTICLE for w in text.split()]
        tokens += [numbers.setdefault((host, w), len(numbers) + 1) for w in stream]
        words += stream
        owner += [i] * len(stream)
        left += range(len(stream), 0, -1)
    whole = np.flatnonzero(np.array(left, np.int64) >= RUN)
    if not len(whole):
        return [], whole, whole
    ranks, first, run = np.unique(suffix_ranks(np.array(tokens, np.int64))[whole], return_index=True, return_inverse=True)
    keys = [run_key(hosts[owner[i]], words[i:i + RUN]) for i in whole[first].tolist()]
    pairs = np.unique(run * len(pages) + np.array(owner)[whole])
    return keys, pairs // len(pages), pairs % len(pages)


def _count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a chunk's ``own`` pages have each run, with the run's host."""
    for batch in batches:
        for row in range(batch.num_rows):
            runs, run_of, page_of, own, sites = (batch[n][row].values.to_numpy() for n in ("runs", "run_of", "page_of", "own", "sites"))
            counted = np.isin(page_of, own)
            pages = np.bincount(run_of[counted], minlength=len(runs))
            site = np.zeros(len(runs), np.int64)
            site[run_of] = sites[page_of]
            used = pages > 0
            yield pa.RecordBatch.from_arrays([pa.array(runs[used], pa.int64()), pa.array(site[used], pa.int64()), pa.array(pages[used], pa.int64())], ["runs", "site", "pages"])


def _own_pages(chunks: DataFrame) -> DataFrame:
    """By chunk, the places of pages that are no near copy of an earlier page of their host.

    A page is one if an earlier page has the same first sequence in at least half of all orders.
    """
    pages = chunks.select("chunk", F.posexplode(F.arrays_zip("numbers", "sketches")).alias("page", "p"))
    marks = pages.select("chunk", "page", "p.numbers", F.posexplode("p.sketches").alias("order", "first"))
    firsts = marks.groupBy("order", "first").agg(F.min(F.struct("numbers", "chunk", "page")).alias("p")).select("p.*")
    return firsts.groupBy("chunk", "page").count().where(F.col("count") * 2 > len(ORDERS)).groupBy("chunk").agg(F.collect_list("page").alias("own"))


def _main_text(host: str, blocks: list[dict], shared: set[int]) -> str:
    """Articles whole, and of open blocks the words that no shared run covers."""
    stream = [(w, i) for i, b in enumerate(blocks) if b["place"] != ARTICLE for w in b["text"].split()]
    covered = 0
    unique: dict[int, list[str]] = {}
    for at, (word, block) in enumerate(stream):
        if at + RUN <= len(stream) and run_key(host, [w for w, _ in stream[at:at + RUN]]) in shared:
            covered = at + RUN
        if at >= covered and blocks[block]["place"] == OPEN:
            unique.setdefault(block, []).append(word)
    return "\n".join(b["text"] if b["place"] == ARTICLE else " ".join(unique[i]) for i, b in enumerate(blocks) if b["place"] == ARTICLE or i in unique)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", address_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``id``, ``address`` and ``text``, blocks in page order on lines of their own.

    Text inside an article's markup is kept, text marked as menu, advert,
    comment and the like is dropped. Of other text, runs of ``RUN`` words that
    more than a ``SHARE`` of the host's other pages have too are dropped; near
    copies count as one page. Null and empty pages give an empty text; pages
    without an address count as one host.
    """
    kind = pages.schema[id_col].dataType
    arrow_kind = to_arrow_type(kind)
    block = pa.struct([("text", pa.string()), ("place", pa.int8())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hosts = [page_blocks(h.as_py()) for h in batch["html"]], batch["host"].to_pylist()
            keys, run_of, page_of = _runs(hosts, found)
            words: dict[str, int] = {}
            sketches = [sketch([w for t, p in page if p != MARKED for w in t.split()], words) ^ run_key(h, []) for h, page in zip(hosts, found)]
            numbers = [xxhash.xxh64_intdigest("\n".join(t for t, _ in page).encode()) >> 1 for page in found]
            blocks = [[{"text": t, "place": p} for t, p in page if p != MARKED or any(q == OPEN for _, q in page)] for page in found]
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk_number()], pa.int64()), pa.array([batch["id"].to_pylist()], pa.list_(arrow_kind)),
                pa.array([batch["address"].to_pylist()], pa.list_(pa.string())), pa.array([hosts], pa.list_(pa.string())),
                pa.array([blocks], pa.list_(pa.list_(block))), pa.array([keys], pa.list_(pa.int64())),
                pa.array([run_of.astype(np.int32)], pa.list_(pa.int32())), pa.array([page_of.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([[run_key(h, []) for h in hosts]], pa.list_(pa.int64())), pa.array([numbers], pa.list_(pa.int64())),
                pa.array([sketches], pa.list_(pa.list_(pa.int64()))),
            ], ["chunk", "ids", "addresses", "hosts", "blocks", "runs", "run_of", "page_of", "sites", "numbers", "sketches"])

    host = F.lower(F.regexp_extract(F.coalesce(address_col, F.lit("")), "^[^/?#]*//([^/?#]*)", 1))
    chunks = stored_chunks(pages.select(
        F.col(id_col).alias("id"), F.col(address_col).alias("address"), host.alias("host"), F.col(html_col).alias("html")).mapInArrow(
        parse, f"chunk long, ids array<{kind.simpleString()}>, addresses array<string>, hosts array<string>, "
               "blocks array<array<struct<text:string,place:byte>>>, runs array<long>, run_of array<int>, page_of array<int>, "
               "sites array<long>, numbers array<long>, sketches array<array<long>>"))
    own = written(_own_pages(chunks), "own_pages")
    sites = chunks.select("chunk", "sites").join(own, "chunk").select(F.explode(F.transform("own", lambda p: F.get("sites", p))).alias("site"))
    counts = chunks.select("chunk", "runs", "run_of", "page_of", "sites").join(own, "chunk").mapInArrow(_count_runs, "runs long, site long, pages long")
    shared = written(counts.groupBy("runs", "site").agg(F.sum("pages").alias("pages")).where("pages > 1").join(
        written(sites.groupBy("site").agg(F.count("*").alias("all")), "sites"), "site").where(F.col("pages") - 1 > SHARE * F.col("all")).select("runs"), "shared_runs")
    back = chunks.select("chunk", F.explode("runs").alias("runs")).join(shared, "runs").groupBy("chunk").agg(F.collect_list("runs").alias("shared"))

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {n: batch[n][row] for n in batch.schema.names}
                known = set(part["shared"].as_py() or ())
                texts = [_main_text(h, page.as_py(), known) for h, page in zip(part["hosts"].as_py(), part["blocks"])]
                yield pa.RecordBatch.from_arrays([part["ids"].values, part["addresses"].values, pa.array(texts, pa.string())], ["id", "address", "text"])

    return chunks.select("chunk", "ids", "addresses", "hosts", "blocks").join(back, "chunk", "left").mapInArrow(
        assemble, f"id {kind.simpleString()}, address string, text string")
