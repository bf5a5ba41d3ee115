"""Main text of web pages, chosen by boosted trees over the nodes of the page.

Every element becomes a row of features: what its tag and attribute words say,
how dense its text is, how much of that is links, how deep it lies and how it
compares with its siblings.  Gradient-boosted trees tell how likely it is that
the element leads to article text.  The final choice is made for the whole page
at once: an element can only be kept inside kept elements, and the set with the
largest total evidence wins, so ancestors and descendants never contradict.

The trees are trained on a bounded sample of the pages themselves and on small
made-up layouts, labelled by unambiguous markup.  Half of the training rows have
their markup cues hidden, which teaches the trees to judge pages without any.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import Materializer

#: Elements and attribute words that mark what surrounds an article.
NOISE_TAGS = frozenset("aside button dialog datalist fieldset footer form header head iframe label menu nav noscript "
                       "object option select svg template".split())
NOISE_WORDS = frozenset("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies copyright disclaimer disqus footer form header login masthead menu nav "
                        "navbar navigation newsletter notice notification pager pagination popup promo promotion "
                        "related replies search share sharing sidebar signup social sponsor sponsored subscribe "
                        "toolbar widget".split())
#: Elements and attribute words that mark an article.
CONTENT_TAGS = frozenset(["article", "main"])
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
#: Elements whose content is never text of the page.
SILENT_TAGS = frozenset("script style template noscript textarea title svg iframe".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo big cite code data dfn del em font i ins kbd label mark q s samp small span "
                        "strike strong sub sup time tt u var wbr".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a sibling of the same kind closes.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("table td th ul ol dl select button".split())

#: A comment, a declaration or a tag.  A quote opens a value only after ``=``; whatever is left open runs to the end.
MARKUP = re.compile(r"""<!--(?:.*?-->|.*\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
                    r"""((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)""", re.S)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Columns of the features: the first five are markup cues; logarithm of the text's length; part of a line.
CUES, TEXT, IN_LINE = 5, 7, 11
INLINE = sorted(INLINE_TAGS)


@dataclass
class Page:
    """Elements of a page in document order, and its text as pieces of elements.

    ``None`` as a piece stands for the border of a block.
    """

    tags: list[str] = field(default_factory=lambda: ["#page"])
    words: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    pieces: list[tuple[int, str | None]] = field(default_factory=list)


class OpenElements:
    """The elements around the place being read, with the depths at which each tag is open.

    Looking up a tag takes the same time however many elements are open.
    """

    def __init__(self):
        self.stack: list[tuple[int, str]] = [(0, "#page")]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)

    @property
    def innermost(self) -> int:
        return self.stack[-1][0]

    def deepest(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element with one of the tags, 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)

    def open(self, element: int, tag: str) -> None:
        self.depths[tag].append(len(self.stack))
        self.stack.append((element, tag))

    def close(self, depth: int) -> None:
        """Close the element at this depth and all inside it; depth 0 closes nothing."""
        while 0 < depth < len(self.stack):
            self.depths[self.stack.pop()[1]].pop()


def parse(source: str) -> Page:
    """Read a page the way browsers do for the cases that matter to its text: open ends are closed.

    The time grows with the page's length, however malformed it is.
    """
    page, around, at = Page(), OpenElements(), 0
    while True:
        found = MARKUP.search(source, at)
        text = source[at:found.start() if found else len(source)]
        if text:
            page.pieces.append((around.innermost, html.unescape(text)))
        if not found:
            return page
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in INLINE_TAGS:
            page.pieces.append((around.innermost, None))
        if found[1]:
            around.close(around.deepest([tag]))
            continue
        closed = around.deepest(SELF_CLOSING.get(tag, () if tag in INLINE_TAGS or tag in VOID_TAGS else ("p",)))
        if closed and closed >= around.deepest(SCOPES):
            around.close(closed)
        if tag in VOID_TAGS:
            continue
        page.tags.append(tag)
        page.words.append(" ".join(a or b or c for a, b, c in ATTRIBUTES.findall(found[3])) if found[3] else "")
        page.parents.append(around.innermost)
        if tag in SILENT_TAGS:
            end = re.compile(rf"</{re.escape(tag)}(?![^\s/>])[^>]*+(?:>|\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif not found[3].endswith("/"):
            around.open(len(page.tags) - 1, tag)


def features_of(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Features of each element, and whether unambiguous markup shows article text in it.

    The second is only meaningful for pages with a marked article.
    """
    n = len(page.tags)
    parents = page.parents
    noise, content = [0] * n, [0] * n
    for i, (tag, words) in enumerate(zip(page.tags, page.words)):
        named = {w.lower() for w in ATTRIBUTE_WORD.findall(words)} if words else ()
        noise[i] = int(tag in NOISE_TAGS or bool(named and named & NOISE_WORDS and tag not in ("html", "body")))
        content[i] = int(tag in CONTENT_TAGS or bool(named and named & CONTENT_WORDS and not noise[i]))
    chars, links, stops, below = [0] * n, [0] * n, [0] * n, [1] * n
    depth, in_noise, in_content, in_link = [0] * n, [0] * n, [0] * n, [0] * n
    order, children = [0] * n, [0] * n
    for i in range(1, n):
        up = parents[i]
        depth[i] = depth[up] + 1
        in_noise[i] = in_noise[up] | noise[up]
        in_content[i] = in_content[up] | content[up]
        in_link[i] = in_link[up] | (page.tags[i] == "a")
        order[i] = children[up]
        children[up] += 1
    main = [0] * n
    for i, text in page.pieces:
        if text and not text.isspace():
            chars[i] += len(text)
            links[i] += len(text) * in_link[i]
            stops[i] += text.count(".") + text.count(",")
            main[i] |= (in_content[i] | content[i]) & ~(in_noise[i] | noise[i]) & 1
    has_content = content[:]
    for i in range(n - 1, 0, -1):
        up = parents[i]
        for sums in (chars, links, stops, below):
            sums[up] += sums[i]
        main[up] |= main[i]
        has_content[up] |= has_content[i]
    up = np.array(parents)
    up[0] = 0
    a = {k: np.array(v, float) for k, v in dict(chars=chars, links=links, stops=stops, below=below, order=order,
                                                children=children).items()}
    some = np.maximum(a["chars"], 1)
    own_depth = np.array(depth, float)
    table = np.stack([
        noise, content, in_noise, in_content, has_content, np.isin(page.tags, ["p", "h1", "h2", "h3", "blockquote", "pre"]),
        own_depth, np.log1p(a["chars"]), a["links"] / some, a["below"] / some * 100, a["stops"] / some * 100,
        np.isin(page.tags, INLINE), a["chars"] / max(chars[0], 1), a["chars"] / some[up], a["children"][up], a["order"] / np.maximum(a["children"][up], 1),
    ], 1).astype(np.float32)
    return table, np.array(main, bool)


def without_say(table: np.ndarray) -> np.ndarray:
    """Elements that go with their parent: empty ones, and parts of a line that no cue marks as noise."""
    return (table[:, TEXT] == 0) | ((table[:, IN_LINE] == 1) & (table[:, 0] == 0))


@dataclass
class Trees:
    """Boosted trees as flat arrays; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[int]
    depth: int

    def evidence(self, table: np.ndarray) -> np.ndarray:
        """Log odds, halved, of each row's element leading to article text."""
        total, rows = np.zeros(len(table)), np.arange(len(table))
        for root in self.roots:
            at = np.full(len(table), root)
            for _ in range(self.depth):
                at = np.where(table[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            total += self.value[at]
        return total


def _flatten(model) -> Trees:
    """The fitted trees of a Spark model; a tree's weight goes into its leaves."""
    nodes: list[list] = []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, weight * node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            nodes[at][:2] = split.featureIndex(), split.threshold()
            nodes[at][2] = add(node.leftChild(), weight)
            nodes[at][3] = add(node.rightChild(), weight)
        return at

    roots = [add(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    columns = [np.array(c) for c in zip(*nodes)]
    return Trees(*columns, roots, max(tree.depth for tree in model.trees))


def made_up_layouts() -> list[str]:
    """Small invented pages in which each kind of article container meets each kind of surrounding."""
    line = "<p>Some words of an invented article, written out here as plain prose.</p><p>Short.</p>"
    articles = ["<article>{}</article>", "<main>{}</main>", '<div class="post-content">{}</div>', '<div id="story">{}</div>']
    around = ["<nav><ul><li><a href='/'>One</a></li><li><a href='/'>Two</a></li></ul></nav>", "<header><h1>Site</h1></header>",
              "<aside><h2>More</h2><p>Other things to read, on the side.</p></aside>", "<footer>All rights reserved.</footer>",
              '<section class="comments"><p>I liked this text, thank you for it.</p></section>',
              "<form><label>Name</label><p>Leave your name, please.</p><button>Send</button></form>",
              '<div class="ad">Buy this, now.</div>', '<div class="cookie-notice"><p>We use cookies, as others do.</p></div>']
    pages = []
    for article in articles:
        for i, noise in enumerate(around):
            other = around[(i + 3) % len(around)]
            pages.append(f"<html><body>{noise}{article.format('<h1>Title</h1>' + line * (1 + i % 3))}{other}</body></html>")
            pages.append(f"<html><body>{other}<div>{article.format(line + noise + line)}</div></body></html>")
    return pages


def train(pages: DataFrame, sample_pages: int = 300, iterations: int = 12) -> Trees:
    """Fit the trees on at most ``sample_pages`` pages, picked by a hash of their ids, and the made-up layouts."""
    spark = pages.sparkSession
    chosen = (pages.where(F.col("html").isNotNull()).select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages))
    sample = pages.join(F.broadcast(chosen), "page_id").select("html") \
        .unionByName(spark.createDataFrame([(x,) for x in made_up_layouts()], "html string"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["html"].to_pylist():
                table, main = features_of(parse(source or ""))
                judged = ~without_say(table)
                table, main = table[judged], main[judged]
                if not main.any():
                    continue
                hidden = table.copy()
                hidden[:, :CUES] = 0
                both = np.concatenate([table, table, hidden]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(list(both)), pa.array(np.tile(main, 3).astype(float))],
                                                 names=["row", "label"])

    labelled = Materializer(spark, "main-text").save(sample.mapInArrow(rows, "row array<double>, label double"))
    learner = GBTClassifier(maxIter=iterations, maxDepth=5, stepSize=0.3, seed=1)
    return _flatten(learner.fit(labelled.select(array_to_vector("row").alias("features"), "label")))


def choose(parents: list[int], evidence: np.ndarray, follows: np.ndarray) -> list[bool]:
    """The set of elements with the largest total evidence in which each one's parent is in the set too.

    Elements that ``follows`` marks have no say and share their parent's fate.
    """
    gain = evidence.tolist()
    for i in range(len(gain) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    kept = [gain[0] > 0] * len(gain)
    for i in range(1, len(gain)):
        kept[i] = kept[parents[i]] and (gain[i] > 0 or bool(follows[i]))
    return kept


def text_of(page: Page, kept: list[bool]) -> str:
    """Text of the kept elements, with one space for any white space and between blocks."""
    return " ".join("".join(" " if text is None else text for i, text in page.pieces if text is None or kept[i]).split())


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """``page_id, url, text`` of each row; a NULL or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                parsed = [parse(source or "") for source in batch["html"].to_pylist()]
                tables = [features_of(page)[0] for page in parsed]
                table = np.concatenate(tables)
                follows = without_say(table)
                evidence = np.where(follows, 0, trees.evidence(table))
                ends = np.cumsum([len(t) for t in tables])[:-1]
                texts = [text_of(page, choose(page.parents, own, free))
                         for page, own, free in zip(parsed, np.split(evidence, ends), np.split(follows, ends))]
                yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return extract_main_text(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))
