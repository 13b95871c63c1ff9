"""Main text of web pages by the best-scoring run of their words and tags.

Words score positive and tags negative, by weights learned from pages whose
markup names the main text: a word scores by the elements around it, so words in
elements that never hold main text count against a region as well. One scan
finds the contiguous region with the highest sum.
"""

from __future__ import annotations

import math
import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.plan import materialize

# Elements that name the main text. They label the pages to learn from and are no
# features, like those around every word.
MAIN = {"article", "main"}
AROUND_ALL = {"html", "body"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stay within the line around them.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
# What HTML defines as navigation, asides, page heads and feet, and controls, and the usual names of such blocks.
ASIDE = {"nav", "aside", "footer", "header", "form", "button", "select", "textarea", "dialog", "noscript", "template",
         "iframe", "object", "svg", "head", "title"}
BESIDE = (r"ads?|advert\w*|comments?|cookies?|footer|menu|nav\w*|newsletter|promo\w*|related|share|sidebar|social|"
          r"sponsor\w*|subscribe")
ASIDE_NAME = re.compile(rf"(?:^|[-_])(?:{BESIDE}|banner|header|notice|widget)(?:$|[-_])", re.I)
# Blocks that hold no main text within MAIN either. The whole name must say so: "related-links" does, while
# "related-work" and "social-impact" may head a part of the article. Headers there have the headline.
PLACES = "article|post|page|site|entry|reader|user"
HOLDERS = "area|bar|block|box|buttons?|container|form|icons?|items?|links?|list|panel|posts?|section|slot|unit|widget|wrapper"
BESIDE_NAME = re.compile(rf"(?:(?:{PLACES})[-_])?(?:{BESIDE})(?:[-_](?:{HOLDERS}|\d+))*", re.I)
# Names whose weights every task gets, the most frequent first. The weights of all
# others are joined to the pages that have them.
NAMES = 10_000
PRIOR_WORDS = 20.0
# Words count against a region only where an element around them holds main text
# in less than a tenth of its words.
LENIENCE = math.log(9)
TAG_SCORE = -0.01

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(script|style)\b.*?(?:</\1\s*>|\Z) | <[!?][^>]*>
                   | <(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)> | (?P<text>(?:[^<]|<(?![a-z/!?]))+|<)""", re.S | re.I | re.X)
# A tag that never ends takes the rest of the page with it.
OPEN_TAG = re.compile(r"<[a-z/!]", re.I)
NAMED = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def beside(tag: str, names: set[str]) -> bool:
    """Whether an element within MAIN holds something else than main text."""
    return tag in ASIDE - {"header"} or tag not in INLINE | {"main"} and any(BESIDE_NAME.fullmatch(n[1:]) for n in names)


def parts(html: str) -> Iterator[tuple[str, str, tuple[frozenset[str], bool | None]]]:
    """The page's tags and texts: the tag's name or "", the raw text, the names around it, and whether it is main text.

    That is true within MAIN, except (None) in the asides there, whatever they hold.
    """
    unended = OPEN_TAG.search(html, html.rfind(">") + 1)
    if unended:
        html = html[:unended.start()]
    stack = [("", (frozenset(), False))]
    for token in TOKEN.finditer(html):
        tag = (token[3] or "").lower()
        if not tag:
            if token["text"]:
                yield "", token["text"], stack[-1][1]
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            names = {f".{n.lower()}" for found in NAMED.findall(token[4]) for n in "".join(found).split()}
            around, main = stack[-1][1]
            if main is not None and (main or tag in MAIN):
                main = None if beside(tag, names) else True
            stack.append((tag, (around | (names or {tag} - MAIN - AROUND_ALL), main)))
        yield tag, "", stack[-1][1]


def prior(name: str) -> float:
    """The share of main text expected in an element before any page is seen."""
    return 0.01 if name in ASIDE or name[0] == "." and ASIDE_NAME.search(name[1:]) else 0.99


def learn(pages: DataFrame) -> DataFrame:
    """``name`` of each element, class and id, the ``words`` inside it, and the log ``odds`` that one is main text.

    Words are counted over all of ``pages`` (html) that mark their main text.
    """
    prior_of = F.udf(prior, "double")

    def run(batches):
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                seen = [(len(text.split()), around) for tag, text, around in parts(html) if not tag]
                if any(main for _, (_, main) in seen):
                    for words, (around, main) in seen:
                        for name in around:
                            (inside if main else outside)[name] += words
        found = sorted(inside.keys() | outside.keys())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([inside[n] for n in found], pa.int64()),
                                          pa.array([outside[n] for n in found], pa.int64())],
                                         names=["name", "inside", "outside"])
    counts = (pages.select("html").where("html IS NOT NULL").mapInArrow(run, "name string, inside long, outside long")
              .groupBy("name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .withColumn("prior", prior_of("name")))
    return counts.select("name", (F.col("inside") + F.col("outside")).alias("words"),
                         F.log((F.col("inside") + PRIOR_WORDS * F.col("prior"))
                               / (F.col("outside") + PRIOR_WORDS * (1 - F.col("prior")))).alias("odds"))


def with_rare_odds(pages: DataFrame, rare: DataFrame, common: dict[str, float]) -> DataFrame:
    """Add ``rare``, the names and odds of the page's names that are not ``common``, to each of ``pages`` (html)."""
    def run(batches):
        for batch in batches:
            found = [(key, name) for key, html in zip(batch.column("page_key").to_pylist(), batch.column("html").to_pylist())
                     for name in {n for _, _, (around, _) in parts(html) for n in around} - common.keys()]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()),
                                              pa.array([n for _, n in found], pa.string())], names=["page_key", "name"])
    # Pages that share a key share their names' odds, which are the same for all pages.
    keyed = pages.withColumn("page_key", F.xxhash64("html"))
    used = (keyed.select("page_key", "html").where("html IS NOT NULL")
            .mapInArrow(run, "page_key long, name string").distinct())
    own = used.join(rare, "name").groupBy("page_key").agg(F.collect_list(F.struct("name", "odds")).alias("rare"))
    return keyed.join(own, "page_key", "left").drop("page_key")


def main_text(html: str | None, weights: Mapping[str, float]) -> str:
    """The main text of one page, its blocks separated by an empty line."""
    def word_score(around):
        odds = (weights[n] if n in weights else math.log(prior(n) / (1 - prior(n))) for n in around)
        return min(odds, default=0.0) + LENIENCE
    scores: dict[frozenset[str], float] = {}
    tokens, total, start, best = [], 0.0, 0, (0.0, 0, 0)
    for tag, text, (around, main) in parts(html or ""):
        if around not in scores:
            scores[around] = word_score(around)
        # An aside within MAIN is left out, but does not part the text before it from the text after it.
        score = TAG_SCORE if tag or main is None else scores[around] * len(text.split())
        if total <= 0:
            total, start = 0.0, len(tokens)
        total += score
        tokens.append((tag, text, score))
        if total > best[0]:
            best = total, start, len(tokens)
    blocks = [""]
    for tag, text, score in tokens[best[1]:best[2]]:
        if tag == "br":
            blocks[-1] += " "
        elif tag and tag not in INLINE:
            blocks.append("")
        elif score >= 0:
            blocks[-1] += text
    return "\n\n".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def extract(pages: DataFrame, names: int = NAMES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page (page_id, url, html).

    White space inside a block becomes one space. A null or empty page, and one
    without main text, has the empty text. Repeated rows are returned each; an
    empty table gives no rows.
    """
    pages = pages.select("page_id", "url", "html")
    learned = materialize(pages.sparkSession, learn(pages), "name-odds")
    top = learned.orderBy(F.desc("words"), "name").limit(names + 1).collect()
    common = {r["name"]: r["odds"] for r in top[:names]}
    if len(top) > names:
        last = top[names - 1]
        rarer = (F.col("words") < last["words"]) | (F.col("words") == last["words"]) & (F.col("name") > last["name"])
        pages = with_rare_odds(pages, learned.where(rarer).select("name", "odds"), common)

    def run(batches):
        for batch in batches:
            rare = batch.column("rare").to_pylist() if "rare" in batch.schema.names else [None] * batch.num_rows
            found = [main_text(html, ChainMap({r["name"]: r["odds"] for r in own or ()}, common))
                     for html, own in zip(batch.column("html").to_pylist(), rare)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                              pa.array([len(t) for t in found], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])
    return pages.mapInArrow(run, pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long"))
