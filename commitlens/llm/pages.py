"""Main text of web pages by wrapper induction.

Pages of one host come from one template. ``slots`` parses a page into a tree
of containers (sections, divisions, lists, ...), each with the blocks of text
that stand in it. One page of each host is the pattern; simple tree matching
aligns the containers of all other pages with it. Text that is the same on the
aligned pages belongs to the template, and slots whose text varies hold content.
The wrapper of a host says which slots those are.

Containers that the pattern lacks, as in a second layout of the host, are told
apart by their path of labels: they hold content unless pages repeat their text.
Numbers in names, such as that of a post, make no difference to a label.

Menus, adverts and footers vary as well on many sites, so containers that name
themselves as such are never content. Where content slots lie in an element that
marks an article, that whole element is the article, with its constant parts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import filled, stored, without

#: Elements whose content is no text of the page.
_SILENT = "script|style|template|noscript|svg|iframe|object|select|textarea|head"
#: Elements that are never part of an article.
_ASIDE = frozenset("nav footer aside form menu dialog button header".split())
#: Elements that hold blocks of text.
_CONTAINERS = frozenset("body main article section div table ul ol dl blockquote figure details".split()) | _ASIDE
#: Elements that start and end a block of text.
_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr pre address hr figcaption summary caption legend html title option".split()
)
#: Names by which containers say that they are not part of the article.
_CHROME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav(?:bar|igation)?|menu|breadcrumbs?"
    r"|footer|sidebar|side|aside|related|widget|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|comments?|replies|respond|disqus|share|sharing|social|login|search|toolbar|copyright)(?:$|[\s_-])",
    re.IGNORECASE,
)
_HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
_ARTICLE = ("article", "main")
#: Elements that hold headers of their own, and those that no name makes an aside.
_OWN_HEADER, _WHOLE = frozenset(_ARTICLE), frozenset((*_ARTICLE, "body"))
_NUMBER = re.compile(r"\d+")
_DROPPED = re.compile(rf"<!--.*?(?:-->|$)|<!\[CDATA\[|<({_SILENT})\b[^>]*>.*?(?:</\1\s*>|$)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass
class Node:
    """A container: its label, the blocks of text right in it, and what it holds."""

    label: str
    aside: bool
    blocks: list[tuple[int, str]] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


def slots(page: str) -> Node:
    """The tree of containers of a page. Blocks carry their place in the page."""
    page = _DROPPED.sub(" ", page)
    root = Node("page", False)
    path, names, text, at, place = [root], ["page"], [], 0, 0

    def end_block() -> None:
        nonlocal place
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            path[-1].blocks.append((place, block))
            place += 1

    for tag in _TAG.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in _CONTAINERS:
            end_block()
            if not tag[1]:
                own = " ".join(filter(None, (x for found in _NAMES.findall(tag[3]) for x in found)))
                # A header within an article is the article's own. Names of whole
                # pages and articles tell of their layout or topic.
                header = (name == "header" or _HEADER.search(own)) and not _OWN_HEADER.intersection(names)
                chrome = name not in _WHOLE and (header or (name in _ASIDE and name != "header") or _CHROME.search(own))
                node = Node(f"{name}.{_NUMBER.sub('0', own)}" if own else name, path[-1].aside or bool(chrome))
                path[-1].children.append(node)
                path.append(node)
                names.append(name)
            elif name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del path[keep:], names[keep:]
        elif name in _BLOCKS:
            end_block()
        elif name == "br":
            text.append(" ")
    text.append(page[at:])
    end_block()
    return root


def _best(a: Node, b: Node, size: dict[tuple[int, int], int]) -> list[tuple[Node, Node]]:
    """The pairs of children of two nodes that hold the most matches in order."""
    if [c.label for c in a.children] == [c.label for c in b.children]:
        return list(zip(a.children, b.children))
    table = [[0] * (len(b.children) + 1)]
    for x in a.children:
        above, row = table[-1], [0]
        for j, y in enumerate(b.children):
            taken = above[j] + size[id(x), id(y)] if x.label == y.label else 0
            row.append(max(above[j + 1], row[j], taken))
        table.append(row)
    pairs, i, j = [], len(a.children), len(b.children)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((a.children[i], b.children[j]))
    return pairs[::-1]


def match(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the most pairs of equally labelled nodes that keep
    order and parents. Pages may be nested to any depth."""
    if a.label != b.label:
        return []
    size: dict[tuple[int, int], int] = {}
    waiting = [(a, b)]
    while waiting:
        x, y = waiting[-1]
        same = [c.label for c in x.children] == [c.label for c in y.children]
        below = zip(x.children, y.children) if same else ((c, d) for c in x.children for d in y.children if c.label == d.label)
        missing = [(c, d) for c, d in below if (id(c), id(d)) not in size]
        if missing:
            waiting += missing
            continue
        waiting.pop()
        size[id(x), id(y)] = 1 + sum(size[id(c), id(d)] for c, d in _best(x, y, size))
    pairs, waiting = [], [(a, b)]
    while waiting:
        pair = waiting.pop()
        pairs.append(pair)
        waiting += _best(*pair, size)[::-1]
    return pairs


def _walk(node: Node) -> Iterator[Node]:
    waiting = [node]
    while waiting:
        node = waiting.pop()
        yield node
        waiting += node.children[::-1]


def encode(node: Node) -> str:
    """The containers of a tree as text, for ``decode``. A pattern needs no more."""
    written, waiting = [], [node]
    while waiting:
        node = waiting.pop()
        if node is None:
            written.append(">")
            continue
        written.append(f"{int(node.aside)}{html.escape(node.label)}<")
        waiting += [None, *node.children[::-1]]
    return "".join(written)


def decode(outline: str) -> Node:
    path = [Node("", False)]
    for label, bracket in re.findall(r"([^<>]*)([<>])", outline):
        if bracket == "<":
            node = Node(html.unescape(label[1:]), label[0] == "1")
            path[-1].children.append(node)
            path.append(node)
        else:
            path.pop()
    return path[0].children[0]


def _unaligned(page: Node, aligned: list[Node]) -> Iterator[tuple[Node, int]]:
    """Containers with text that the pattern lacks, each with a hash of its path."""
    known = {id(node) for node in aligned}
    waiting = [(page, page.label)]
    while waiting:
        node, path = waiting.pop()
        if node.blocks and not node.aside and id(node) not in known:
            yield node, zlib.crc32(path.encode())
        waiting += [(child, f"{path}>{child.label}") for child in node.children]


def main_text(page: Node, content: set[int], pattern: Node, repeated: set[int] = frozenset()) -> str:
    """Blocks in the content slots of a page, in page order.

    Containers that the pattern lacks count as well, but for ``repeated`` paths.

    A page that has no text in these slots shows its largest container instead.
    """
    numbers = {id(node): n for n, node in enumerate(_walk(pattern))}
    pairs = match(page, pattern)
    chosen = [own for own, theirs in pairs if numbers[id(theirs)] in content]
    chosen += [node for node, path in _unaligned(page, [own for own, _ in pairs]) if path not in repeated]
    parents = {id(child): node for node in _walk(page) for child in node.children}
    articles = []
    for node in chosen:
        above = [node]
        while id(above[-1]) in parents:
            above.append(parents[id(above[-1])])
        articles += [n for n in above if n.label.split(".")[0] in _ARTICLE][-1:]
    blocks = _below(articles) or {n: text for node in chosen for n, text in node.blocks}
    if not blocks:
        free = [node for node in _walk(page) if not node.aside and node.blocks]
        blocks = _below([max(free, key=lambda node: sum(len(t) for _, t in node.blocks))]) if free else {}
    return "\n".join(blocks[n] for n in sorted(blocks))


def _below(nodes: list[Node]) -> dict[int, str]:
    return {n: text for top in nodes for node in _walk(top) if not node.aside for n, text in node.blocks}


def host(url: str) -> Column:
    """The host of an address, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _patterns(pages: DataFrame) -> DataFrame:
    """``host, pattern``: the commonest outline of each host's pages."""

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [encode(slots(page.as_py())) for page in batch["html"]]
            yield pa.record_batch([batch["host"], pa.array(found, pa.string())], ["host", "pattern"])

    counted = pages.select("host", "html").mapInArrow(outlines, "host string, pattern string").groupBy("host", "pattern").count()
    return counted.groupBy("host").agg(F.max(F.struct("count", "pattern"))["pattern"].alias("pattern"))


def _wrappers(pages: DataFrame) -> DataFrame:
    """``host, content, repeated``: numbers of the pattern's slots that hold the
    article, and paths outside the pattern whose text is part of the template."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, pattern, page in zip(*(batch[c].to_pylist() for c in ("host", "pattern", "html"))):
                tree = decode(pattern)
                numbers = {id(node): n for n, node in enumerate(_walk(tree))}
                parsed = slots(page)
                pairs = match(parsed, tree)
                found = [(own, True, numbers[id(theirs)]) for own, theirs in pairs if own.blocks and not own.aside]
                found += [(node, False, path) for node, path in _unaligned(parsed, [own for own, _ in pairs])]
                for node, aligned, slot in found:
                    text = "\n".join(t for _, t in node.blocks)
                    rows.append((name, aligned, slot, zlib.crc32(text.encode())))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = (pa.string(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "aligned", "slot", "text"])

    found = pages.select("host", "pattern", "html").mapInArrow(align, "host string, aligned boolean, slot long, text long")
    slot = found.groupBy("host", "aligned", "slot").agg(
        (F.min("text") != F.max("text")).alias("varies"), F.count("*").alias("n")
    )
    # Where nothing on a host varies, its pages show all they have. A pattern
    # has few slots, so the sets are small.
    varying = F.collect_set(F.when(F.col("aligned") & F.col("varies"), F.col("slot")))
    shown = F.collect_set(F.when(F.col("aligned"), F.col("slot")))
    repeated = F.collect_set(F.when(~F.col("aligned") & ~F.col("varies") & (F.col("n") > 1), F.col("slot")))
    return slot.groupBy("host").agg(
        F.when(F.size(varying) > 0, varying).otherwise(shown).alias("content"), repeated.alias("repeated")
    )


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, and ``n_chars`` to all ``pages``.

    ``pages`` has ``url`` and ``html``. White space within a block of text is
    one space and blocks are joined by line breaks. A NULL page is empty, and a
    page without text has the empty text. Pages without a host share a wrapper.
    Columns called ``text`` or ``n_chars`` are replaced. Very long and deeply
    nested pages are read whole.
    """
    kept = without(pages, "text", "n_chars")
    rows = pages.select(F.struct(*kept).alias("_page"), host("url").alias("_host"), filled("html").alias("_html"))
    sources = rows.select(F.col("_host").alias("host"), F.col("_html").alias("html"))
    patterns = stored(_patterns(sources), "patterns")
    wrappers = stored(patterns.join(_wrappers(sources.join(patterns, "host")), "host", "left"), "wrappers")

    @F.pandas_udf("string")
    def text_of(html_, pattern, content, repeated):
        trees = {p: decode(p) for p in set(pattern)}
        known = ([set() if c is None else set(c) for c in column] for column in (content, repeated))
        return pd.Series(
            [main_text(slots(h), shown, trees[p], again) for h, p, shown, again in zip(html_, pattern, *known)], dtype=object
        )

    joined = rows.join(wrappers.withColumnRenamed("host", "_host"), "_host")
    text = joined.withColumn("text", text_of("_html", "pattern", "content", "repeated"))
    return text.select("_page.*", "text", F.length("text").cast("long").alias("n_chars"))
