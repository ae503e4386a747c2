"""Main text of web pages by wrappers learned from pages of the same host.

Pages of one host are filled from one template.  A wrapper is a union-free regular
expression over page tokens: it starts as one page and is aligned with further pages of the
host.  Runs that repeat become repeated groups, runs that only one side has become optional,
and texts that differ become slots.  What stays equal is the template.  Every page is matched
with the wrapper of its host from its first token to its last, and its text is what fills
slots, groups and optional parts.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.llm.common import slices

PAGES_PER_HOST = 6
LONGEST_GROUP = 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)

# Elements that nest and can hold an article or what surrounds it.
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form table ul ol dl "
    "button select textarea dialog figure".split()
)
# Elements that neither start nor end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
SURROUNDINGS = frozenset("head nav footer aside button select textarea dialog".split())
# Parts of class names, ids and roles that hint at what is not the article.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted related reply replies share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)


class Text:
    """A run of text, where it stands, and the containers around it that hints speak against."""

    __slots__ = ("article", "block", "doubts", "token", "value")

    def __init__(self, value: str, block: int, token: int, article: bool, doubts: tuple[int, ...]):
        self.value, self.block, self.token, self.article, self.doubts = value, block, token, article, doubts


def read_page(page: str) -> tuple[list[Text], list[str]]:
    """The texts of a page outside its surroundings, and all its tokens.

    Tokens are tags by name, and ``#`` for a text.
    """
    texts: list[Text] = []
    tokens: list[str] = []
    # Name, whether it is inside surroundings, whether inside an article, doubted containers.
    open_: list[tuple[str, bool, bool, tuple[int, ...]]] = []
    block = 0
    for found in _TOKEN.finditer(page):
        closing, name, rest, text = found.group(2, 3, 4, 5)
        _, around, article, doubts = open_[-1] if open_ else ("", False, False, ())
        if text is not None:
            if not around and text:
                texts.append(Text(text, block, len(tokens), article, doubts))
            if text.strip():
                tokens.append("#")
            continue
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            block += 1
            tokens.append(f"<{closing}{name}>")
        if name not in CONTAINERS:
            continue
        if closing:
            names = [n for n, *_ in open_]
            if name in names:
                del open_[len(names) - 1 - names[::-1].index(name) :]
        elif not rest.endswith("/"):
            around = around or name in SURROUNDINGS or (name == "header" and not article)
            words = re.split(r"[^a-z]+", " ".join(_NAMES.findall(rest)).lower())
            if name == "form" or not MARKS.isdisjoint(words):
                doubts = (*doubts, found.start())
            open_.append((name, around, article or name in ("article", "main"), doubts))
    return texts, tokens


def _size(texts: list[Text]) -> int:
    return sum(len(t.value.strip()) for t in texts)


def _main_part(texts: list[Text], in_articles: bool) -> list[Text]:
    """The texts of a page's article and main elements, or all texts, without doubted containers.

    A hint only counts against a container that holds at most half of these texts, so it
    cannot drop the main one.
    """
    if in_articles and any(t.article and t.value.strip() for t in texts):
        texts = [t for t in texts if t.article]
    room: Counter[int] = Counter()
    for text in texts:
        for container in text.doubts:
            room[container] += len(text.value.strip())
    total = _size(texts)
    return [t for t in texts if all(2 * room[container] > total for container in t.doubts)]


def fold(tokens: list[str]) -> list[str]:
    """Write runs of equal token groups as one repeated group."""
    return _fold(tokens)[0]


def _fold(tokens: list[str]) -> tuple[list[str], list[int]]:
    """The folded tokens, and where each of them starts in ``tokens``."""
    folded: list[str] = []
    starts: list[int] = []
    for at, token in enumerate(tokens):
        folded.append(token)
        starts.append(at)
        for size in range(1, min(LONGEST_GROUP, len(folded) - 1) + 1):
            # Equal groups end alike, and so does a group that repeats once more.
            before = folded[-size - 1]
            if before != folded[-1] and not before.endswith(")+"):
                continue
            group = folded[-size:]
            if group == folded[-2 * size : -size]:
                del folded[-2 * size :], starts[-2 * size + 1 :]
                folded.append(f"({' '.join(group)})+")
                break
            if before == f"({' '.join(group)})+":
                del folded[-size:], starts[-size:]
                break
    return folded, starts


def _members(group: str) -> list[str]:
    """The tokens of a repeated group; groups inside it stay whole.  Other tokens have none."""
    if not group.endswith(")+"):
        return []
    members: list[str] = []
    depth = 0
    for part in group[1:-2].split(" "):
        if depth:
            members[-1] += " " + part
        else:
            members.append(part)
        depth += part.count("(") - part.count(")")
    return members


def _steps(wrapper: list[str], page: list[str]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Walk through a wrapper and a page: the part of either side, and whether they match.

    At a mismatch, the nearest token that both sides share again is searched.  A search looks
    no further than the walk then moves on, so the work grows with the length of the sides only.
    """
    plain = [token.removesuffix("?") for token in wrapper]
    places: defaultdict[str, list[int]] = defaultdict(list)
    for at, token in enumerate(page):
        places[token].append(at)
    w = p = 0
    while w < len(plain) and p < len(page):
        next_w, next_p, same = w + 1, p + 1, plain[w] == page[p]
        if not same and (group := _members(plain[w])) and page[p : p + len(group)] == group:
            next_p, same = p + len(group), True
        elif not same and (group := _members(page[p])) and plain[w : w + len(group)] == group:
            next_w, same = w + len(group), True
        elif not same:
            next_w, next_p, nearest = len(plain), len(page), len(plain) + len(page)
            for at in range(w, len(plain)):
                if at - w >= nearest:
                    break
                found = places.get(plain[at], ())
                first = bisect_left(found, p)
                if first < len(found) and at - w + found[first] - p < nearest:
                    next_w, next_p, nearest = at, found[first], at - w + found[first] - p
        yield w, next_w, p, next_p, same
        w, p = next_w, next_p
    if w < len(plain) or p < len(page):
        yield w, len(plain), p, len(page), False


def align(wrapper: list[str], page: list[str]) -> list[str]:
    """Generalize a wrapper so that it also matches ``page``.

    What either side has alone becomes optional.  A group met once on one side and repeatedly
    on the other stays a repeated group.
    """
    merged: list[str] = []
    for w, next_w, p, next_p, same in _steps(wrapper, page):
        if same:
            merged += page[p:next_p] if next_w - w > 1 else wrapper[w:next_w]
        else:
            merged += [t if t.endswith("?") else t + "?" for t in (*wrapper[w:next_w], *page[p:next_p])]
    return merged


def _with_template(texts: list[Text], tokens: list[str], template: dict[str, int]) -> list[str]:
    """The tokens of a page, with the number of the template's text where one stands."""
    tokens = list(tokens)
    for text in texts:
        number = template.get(text.value.strip())
        if number is not None:
            tokens[text.token] = f"#{number}"
    return tokens


def infer_wrapper(pages: list[str]) -> dict:
    """The wrapper of a host from some of its pages.

    ``pattern`` is the expression and ``template`` the texts that all pages share; ``#3`` in
    the pattern is the place of the fourth of them and ``#`` a slot.  Pages that share more
    than half of their text are copies of each other and do not show what the template is.
    ``in_articles`` tells whether article and main elements hold the text: at least a quarter
    of it, as short articles can have longer surroundings and teasers are shorter still.
    """
    read = [read_page(page) for page in dict.fromkeys(pages)]
    inside = sum(_size([t for t in texts if t.article]) for texts, _ in read)
    in_articles = 4 * inside >= sum(_size(texts) for texts, _ in read)
    values = [{t.value.strip() for t in _main_part(texts, in_articles)} - {""} for texts, _ in read]
    shared = set.intersection(*values) if len(read) > 1 else set()
    if 2 * len(values) * sum(map(len, shared)) > sum(len(text) for own in values for text in own):
        shared = set()
    template = {text: number for number, text in enumerate(sorted(shared))}
    pattern: list[str] = []
    # Without texts of a template, every text of every page fills a slot.
    for number, (texts, tokens) in enumerate(read if template else []):
        folded = fold(_with_template(texts, tokens, template))
        pattern = align(pattern, folded) if number else folded
    return {"pattern": pattern, "template": list(template), "in_articles": in_articles}


def _template_tokens(tokens: list[str], pattern: list[str]) -> set[int]:
    """Places in ``tokens`` where the wrapper has a text of the template as well."""
    folded, starts = _fold(tokens)
    starts.append(len(tokens))
    return {
        at
        for _, _, p, next_p, same in _steps(pattern, folded)
        if same
        for at in range(starts[p], starts[next_p])
        if tokens[at][0] == "#" != tokens[at]
    }


def apply_wrapper(page: str, wrapper: dict) -> str:
    """The main text of a page: its blocks in page order, one a line.

    The page is matched with the wrapper as a whole.  Texts of the template are left out;
    what fills slots, groups and optional parts is taken, and so are parts that the wrapper
    does not know.
    """
    texts, tokens = read_page(page)
    texts = _main_part(texts, wrapper["in_articles"])
    template = {text: number for number, text in enumerate(wrapper["template"])}
    numbered = _with_template(texts, tokens, template)
    if numbered != tokens:
        fixed = _template_tokens(numbered, wrapper["pattern"])
        # A word that all pages have inside a sentence is no template: only whole blocks are.
        filled = {t.block for t in texts if t.value.strip() and t.token not in fixed}
        texts = [t for t in texts if t.block in filled]
    blocks: dict[int, list[str]] = {}
    for text in texts:
        blocks.setdefault(text.block, []).append(text.value)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))


def learn_wrappers(pages: DataFrame, pages_per_host: int = PAGES_PER_HOST) -> DataFrame:
    """One wrapper per host, from up to ``pages_per_host`` of its pages.

    ``pages`` has ``host``, ``page_id`` and ``html``.  The pages with the smallest hashes are
    taken, so reruns agree, and a host with very many pages costs no more than others.
    """
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id", "html"))
    sample = (
        pages.where("html is not null")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= pages_per_host)
        .select("host", "rank", "html")
    )

    def infer(found: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer_wrapper(found.sort_values("rank")["html"].tolist())
        return pd.DataFrame({"host": [found["host"].iloc[0]], "wrapper": [json.dumps(wrapper)]})

    return sample.groupBy("host").applyInPandas(infer, "host string, wrapper string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of every page.

    Needs ``page_id``, ``url`` and ``html``; other columns pass through, one named ``text`` is
    replaced.  A null or empty page has an empty text.  Pages without a host in their address
    are taken as one host.  Repeated pages each get their own row.
    """
    pages = pages.drop("text")
    names = [c for c in pages.columns if c != "html"]
    hosted = pages.withColumn("host", host(F.col("url")))
    wrappers = learn_wrappers(hosted.select("host", "page_id", "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "__html", 8 << 20):
                found = []
                for page, wrapper in zip(batch["__html"], batch["__wrapper"], strict=True):
                    page = page.as_py()
                    found.append(apply_wrapper(page, json.loads(wrapper.as_py())) if page else "")
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(found, pa.string())], names=[*names, "text"])

    joined = hosted.withColumnRenamed("host", "__host").join(
        wrappers.select(F.col("host").alias("__host"), F.col("wrapper").alias("__wrapper")), "__host", "left"
    )
    schema = pages.drop("html").withColumn("text", F.lit("")).schema
    return joined.select(*names, F.col("html").alias("__html"), "__wrapper").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, source_root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{source_root}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
