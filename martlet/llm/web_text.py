"""Main text of web pages: structure first, then what a host repeats on many pages.

A page becomes blocks of text.  Menus, headers, footers, sidebars, notices,
adverts, forms and reader comments are known by their elements and by the names
in their classes, ids and roles.  Blocks inside a declared article are kept as
they are.  Blocks outside one are compared over the host: runs of ``RUN`` words
are brought together by their hash, and a block that runs found on several pages
cover by half or more is boilerplate.  Equal runs of all pages of a host meet,
however many pages it has.  Pages with the same text apart from menus and the
like are copies and count once, so they do not erase each other.

Defined results: a null page is empty; a page without text gives an empty text;
unclosed elements end with the page, or where an article begins; rows are
handled one by one, also where ids repeat; other columns are not read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.staging import staged, table

RUN = 6
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.S | re.I,
)
SPACE = re.compile(r"\s+")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?until-found)|display\s*:\s*none", re.I)
# Elements that hold no main text.
CHROME = frozenset("nav header footer aside form button menu dialog object canvas".split())
# Words in class, id and role that mark such parts on any element.
CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice popup promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that continue the block they stand in.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])


def is_chrome(name: str, attributes: str, in_main: bool) -> bool:
    if name in CHROME and not (name == "header" and in_main):
        return True
    if not attributes or name in ("html", "body") or name in MAIN:
        return False
    names = {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z0-9]+", m.lower())}
    return not names.isdisjoint(CHROME_NAMES) or bool(HIDDEN.search(attributes))


def blocks(page: str) -> list[tuple[str, str]]:
    """Text blocks in page order, each from the ``main`` part, from ``chrome``, or ``open`` to question."""
    out: list[tuple[str, str]] = []
    parts: list[str] = []
    skipped, depth, main, end = "", 0, 0, 0

    def close() -> None:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            out.append((text, "chrome" if skipped else "main" if main else "open"))

    for m in MARKUP.finditer(page):
        parts.append(page[end : m.start()])
        end = m.end()
        if not m[3]:
            continue
        name, closing = m[3].lower(), bool(m[2])
        if name in INLINE and not (not closing and m[4] and not skipped and is_chrome(name, m[4], bool(main))):
            if name == "br":
                parts.append(" ")
            if not (skipped and name == skipped):
                continue
        close()
        if skipped and name in MAIN and not closing and not main:
            skipped = ""
        if skipped:
            if name == skipped and name not in VOID:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
        elif not closing and name not in VOID and is_chrome(name, m[4], bool(main)):
            skipped, depth = name, 1
        if name in MAIN and not skipped:
            main = max(0, main + (-1 if closing else 1))
    parts.append(page[end:])
    close()
    return out


def parsed(pages: DataFrame) -> DataFrame:
    """``page_id, url, main, outside``: main text, and the other blocks with their place among all."""

    @F.pandas_udf("main array<struct<place:int,text:string>>, outside array<struct<place:int,kind:string,text:string>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch:
                found = list(enumerate(blocks(page or "")))
                main = [{"place": i, "text": text} for i, (text, kind) in found if kind == "main"]
                rows.append((main, [{"place": i, "kind": kind, "text": text} for i, (text, kind) in found if kind != "main"]))
            yield pd.DataFrame(rows, columns=["main", "outside"])

    return pages.select("page_id", "url", parse("html").alias("parsed")).select("page_id", "url", "parsed.*", F.monotonically_increasing_id().alias("row"))


def repeated_blocks(outside: DataFrame) -> DataFrame:
    """``row, place`` of the open blocks that runs shared between pages of a host cover by half or more.

    ``outside`` has ``host, page, row, place, kind, text``; rows with the same ``page`` are copies of one page.
    """
    several = (F.min("page") < F.max("page")) & F.max(F.col("kind") == "open")
    words = outside.withColumn("words", F.split("text", " "))
    run = f"transform(sequence(1, size(words) - {RUN - 1}), i -> xxhash64(host, slice(words, i, {RUN})))"
    runs = words.where(F.size("words") >= RUN).select("page", "row", "place", "kind", F.size("words").alias("size"), F.expr(f"posexplode({run}) as (start, run)"))
    shared = runs.groupBy("run").agg(several.alias("several")).where("several").select("run")
    found = runs.where("kind = 'open'").join(shared, "run", "left_semi").groupBy("row", "place", "size").agg(F.sort_array(F.collect_list("start")).alias("starts"))
    # A run adds the words that the one before it does not reach.
    covered = F.expr(f"{RUN} + aggregate(sequence(1, size(starts) - 1, 1), 0, (n, i) -> n + least(starts[i] - starts[i - 1], {RUN}))")
    covered = F.when(F.size("starts") > 1, covered).otherwise(RUN)
    # Blocks shorter than a run count if several pages hold them whole.
    block = F.xxhash64("host", "text")
    whole = outside.groupBy(block.alias("block")).agg(several.alias("several")).where("several").select("block")
    same = outside.where("kind = 'open'").withColumn("block", block).join(whole, "block", "left_semi")
    return found.where(2 * covered >= F.col("size")).select("row", "place").union(same.select("row", "place")).distinct()


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page."""
    found = staged(parsed(pages), "parsed-pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    page = F.xxhash64("main.text", F.expr("filter(outside, b -> b.kind = 'open').text"))
    outside = found.select(host.alias("host"), page.alias("page"), "row", F.inline("outside"))
    open_hosts = outside.where("kind = 'open'").select("host").distinct()
    outside = staged(outside.join(open_hosts, "host", "left_semi"), "outside-blocks")
    unique = outside.where("kind = 'open'").select("row", "place", "text").join(repeated_blocks(outside), ["row", "place"], "left_anti")
    unique = staged(unique.groupBy("row").agg(F.collect_list(F.struct("place", "text")).alias("open")), "unique-blocks")
    kept = F.sort_array(F.concat("main", F.coalesce("open", F.array())))
    return found.join(unique, "row", "left").select("page_id", "url", F.array_join(kept["text"], "\n").alias("text"))


def web_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length."""
    return main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
