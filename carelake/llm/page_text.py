"""Main text of web pages by differencing each page with the nearest page of its host.

A page is cut into lines, one per block of text. Pages of a host are sorted by URL path, so that
neighbours are likely built from the same template, and the lines of neighbours are aligned by
their longest common subsequence. Lines that both pages share are template and are deleted.
Elements that say what they are settle the rest: what stands in an article stays although a
neighbour repeats it, and menus, adverts and the like go although their texts differ.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.workspace import run_dir

#: Comments, declarations, elements whose content is not text, and tags. Quotes count only after ``=``.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<more>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
WHOLE = frozenset(("html", "body"))
CHROME = frozenset("nav header footer aside form menu dialog button head".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Whole class names, ids and roles of menus, adverts and the like, such as ``site-footer`` or ``cookie-banner``.
CHROME_NAMES = re.compile(
    r"(?:(?:site|page|top|bottom|left|right|main|primary|secondary|global|mobile|google)[-_]+)?"
    r"(?:ads?|advert\w*|sponsor\w*|promos?|promotions?|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|subscription"
    r"|nav|navbar|navigation|menus?|breadcrumbs?|sidebar|header|footer|share|sharing|social|related|login|search|complementary|contentinfo)"
    r"(?:[-_]+(?:bar|box|block|wrap|wrapper|container|area|list|links?|menu|nav|banner|notice|consent|items?|buttons?|form|icons?|section|panel"
    r"|slot|unit|message|overlay|posts?|articles|media|top|bottom|left|right|\d+))*"
)
COMMENT_NAMES = re.compile(
    r"(?:(?:reader|user|post|article)[-_]*)?(?:comments?|replies|disqus(?:[-_]thread)?|respond)(?:[-_]*(?:list|body|area|section|thread|form|wrapper|container|box|\d+))*"
)
ARTICLE_NAMES = re.compile(r"(?:(?:article|main|post|entry|story|page|blog)[-_]*)?(?:article|main|story|content|body|text)")

RESULT = ["page_id", "url", "text"]
#: What is stored of a range: a row for each page, and one with ``lines`` for each run at an edge.
RANGE = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string(), "host": pa.string(), "range": pa.int32(), "run": pa.int64(), "lines": pa.string()}
)
EDGE = pa.schema({"range": pa.int32(), "run": pa.int64(), "text": pa.string()})
BODY, MAIN, PART, COMMENTS = 0, 1, 2, 3  # plain text, text of an article, of a menu, advert or the like, of readers


def _kind(name: str, names: list[str], around: int) -> int:
    """What an element with these class names holds, inside an element of kind ``around``.

    Elements that mark an article or the whole page count more than their class names, which often tell
    what stands beside them. Nothing among readers' comments is part of the article.
    """
    if around == COMMENTS or (name not in WHOLE and any(map(COMMENT_NAMES.fullmatch, names))):
        return COMMENTS
    if name in ARTICLE:
        return MAIN  # also inside a part that was never closed
    if name in WHOLE or (name == "header" and around == MAIN):
        return around
    if name in CHROME or any(map(CHROME_NAMES.fullmatch, names)):
        return PART
    return MAIN if around == BODY and any(map(ARTICLE_NAMES.fullmatch, names)) else around


def page_lines(page: str | None) -> list[tuple[str, int, str]]:
    """The page's blocks of text in order: text, kind, and a key that template lines share.

    Character references are decoded, white space becomes one space and empty blocks are left out. A
    line break (``<br>``) ends a block.
    The key of a part is the element path, as parts hold other texts on each page; all other lines
    have their text as key.
    """
    lines: list[tuple[str, int, str]] = []
    stack: list[tuple[str, int, str]] = [("", BODY, "")]
    text: list[str] = []

    def close() -> None:
        line = " ".join(entities.unescape("".join(text)).split())
        text.clear()
        if line:
            _, kind, path = stack[-1]
            lines.append((line, min(kind, PART), path if kind >= PART else line))

    at, page = 0, page or ""
    for token in TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        name = (token["name"] or token["raw"] or "").lower()
        if name in INLINE or not name:
            continue
        close()
        if name in VOID or token["raw"]:
            continue
        if token["end"]:
            opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if opened:
                del stack[opened:]
            continue
        if name == "p" and stack[-1][0] == "p":
            stack.pop()
        _, kind, path = stack[-1]
        names = " ".join("".join(x) for x in NAMES.findall(token["more"])).lower().split()
        stack.append((name, _kind(name, names, kind), f"{path}/{name}.{'.'.join(names)}" if len(path) < 500 else path))
    text.append(page[at:])
    close()
    return lines


def shared_lines(keys: list[str], other: list[str]) -> set[int]:
    """Places of the lines in ``keys`` that a longest common subsequence with ``other`` holds."""
    start, end = 0, len(keys)
    gap = len(other) - len(keys)
    while start < min(end, len(other)) and keys[start] == other[start]:
        start += 1
    while end > start and end + gap > start and keys[end - 1] == other[end - 1 + gap]:
        end -= 1
    shared = {*range(start), *range(end, len(keys))}
    common = set(other[start : end + gap])
    rows = [i for i in range(start, end) if keys[i] in common]
    mine = {keys[i] for i in rows}
    columns = [k for k in other[start : end + gap] if k in mine]
    # one bit per column: rows of the dynamic programme as whole numbers
    places: dict[str, int] = {}
    for j, k in enumerate(columns):
        places[k] = places.get(k, 0) | 1 << j
    full = (1 << len(columns)) - 1
    row, history = full, []
    for i in rows:
        history.append(row)
        hit = row & places[keys[i]]
        row = ((row + hit) | (row - hit)) & full
    j = len(columns)
    for i, before in zip(reversed(rows), reversed(history), strict=True):
        after = row & ((1 << j) - 1)
        if after.bit_count() < (before & ((1 << j) - 1)).bit_count():
            shared.add(i)
            while j and (row >> (j - 1)) & 1:  # the last column where the count still rises
                j -= 1
            j -= 1
        row = before
    return shared


def main_text(lines: list[tuple[str, int, str]], others: list[list[tuple[str, int, str]]]) -> str:
    """The page's text after deleting what it shares with other pages of its host.

    Beside an article, plain text stays only if there are other pages that it differs from.
    """
    keys = [key for *_, key in lines]
    gone = set().union(*(shared_lines(keys, [key for *_, key in other]) for other in others))
    article = any(kind == MAIN for _, kind, _ in lines)
    return "\n".join(
        text for i, (text, kind, _) in enumerate(lines) if kind == MAIN or (kind == BODY and (others or not article) and i not in gone)
    )


def plain_lines(lines: list[tuple[str, int, str]]) -> list[tuple[str, int]]:
    """What makes two pages equal: all lines but those of menus, adverts and the like."""
    return [(text, kind) for text, kind, _ in lines if kind != PART]


def _compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with their ``html`` compressed, as all of them are sent between tasks."""
    for batch in batches:
        pages = [page and pa.compress(page, codec="zstd", asbytes=True) for page in batch.column("html").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("html"), "html", pa.array(pages, pa.binary()))


def _difference(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages of one range, and the runs at its edges.

    A run holds pages of equal text and waits for the next different one. The neighbours of a range's
    first two and last runs may lie in another range; where the text depends on them it is left null.
    """
    part = TaskContext.get().partitionId()
    run: dict | None = None
    first, count = None, 0

    def settled(after: list, last: bool) -> Iterator[pa.RecordBatch]:
        number, lines, before = run["number"], run["lines"], run["before"]
        start = number if run["host"] == first else 3  # place among the runs of the range's first host
        unknown = run["host"] and (last or start < 2) and any(kind == BODY for _, kind, _ in lines)
        text = None if unknown else main_text(lines, [x for x in (before, after) if x])
        rows = [{"page_id": i, "url": url, "text": text, "range": part, "run": number if unknown else None} for i, url in run["pages"]]
        edge = [(number, lines)] if last or start < 3 else []
        if last and before and (run["host"] != first or number > 3):
            edge.append((number - 1, before))
        if run["host"]:
            rows += [{"host": run["host"], "range": part, "run": n, "lines": json.dumps(x)} for n, x in edge]
        yield pa.RecordBatch.from_pylist(rows, RANGE)

    for batch in batches:
        for row in batch.to_pylist():
            page = row["html"] and pa.decompress(row["html"], row["_size"], codec="zstd", asbytes=True).decode(errors="replace")
            lines = page_lines(page)
            body = plain_lines(lines)
            near = run and row["_host"] and row["_host"] == run["host"]
            if near and body == run["body"]:
                run["pages"].append((row["page_id"], row["url"]))
                continue
            if run:
                yield from settled(lines if near else [], False)
            else:
                first = row["_host"]
            before = run["lines"] if near else []
            run = {"host": row["_host"], "number": count, "lines": lines, "body": body, "before": before, "pages": [(row["page_id"], row["url"])]}
            count += 1
    if run:
        yield from settled([], True)


def _join_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the runs at the edges of ranges, given together by host and in order."""
    run: dict | None = None

    def settled(after: list) -> pa.RecordBatch:
        text = main_text(run["lines"], [x for x in (run["before"], after) if x])
        return pa.RecordBatch.from_pylist([{"range": part, "run": number, "text": text} for part, number in run["places"]], EDGE)

    for batch in batches:
        for row in batch.to_pylist():
            place, lines = (row["range"], row["run"]), [tuple(x) for x in json.loads(row["lines"])]
            near = run and row["host"] == run["host"]
            if near and place[0] == run["places"][-1][0]:
                near = place[1] == run["places"][-1][1] + 1  # runs inside a range are left out
            elif near and plain_lines(lines) == plain_lines(run["lines"]):
                run["places"].append(place)
                continue
            if run:
                yield settled(lines if near else [])
            run = {"host": row["host"], "lines": lines, "before": run["lines"] if near else [], "places": [place]}
    if run:
        yield settled([])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page; ``pages`` has ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url`` and ``text``, the kept lines joined by a line feed. Null and empty
    pages, and pages without main text, give an empty text. A page is compared with the pages before
    and after it in its host's URL order; neighbours of equal text say nothing about the template and
    are passed over. A page without such a neighbour is judged by its elements alone, and so are pages whose
    URL is null. The rows are dealt out by range, so a host of any size is spread over tasks; the
    texts are stored, and pages at the edges of ranges get theirs once both neighbours are known.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    html = F.col("html").cast("binary")
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length("html").alias("_size"), host.alias("_host"), path.alias("_path"))
    rows = rows.mapInArrow(_compressed, rows.schema)
    order = ("_host", "_path", "page_id")
    folder = run_dir(spark, "page_text")
    kind = "page_id long, url string, text string, host string, range int, run long, lines string"
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_difference, kind)
    ranges.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    edges = stored.where("lines IS NOT NULL").select("host", "range", "run", "lines")
    edges = edges.repartition("host").sortWithinPartitions("host", "range", "run")
    texts = edges.mapInArrow(_join_edges, "range int, run long, text string")
    found = stored.where("lines IS NULL AND run IS NOT NULL").drop("text").join(texts, ["range", "run"])
    return stored.where("lines IS NULL AND run IS NULL").select(RESULT).union(found.select(RESULT))


def extracted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
