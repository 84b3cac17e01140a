"""Main text of web pages, without the template of their site.

The text of a page is that of its article, or of the whole page if it has none.
Elements whose tag, class or role names them as furniture (menus, adverts,
forms, comments, ...) are left out.  Every other block in the article is hashed
with all it contains, and Spark counts on how many different pages of a host
each hash occurs; blocks that recur there are the site's template and are
deleted.

Copies of one article count as one page, whatever surrounds them, so an article
that is mirrored stays whole.  Versions of one article share most of their lines:
an article of which more than half recurs says nothing about the template, so its
paragraphs stay too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.markup import BLOCKS, Element, parse, text_blocks
from stubwise.llm.texts import table
from stubwise.session import materialize, ship_package

FURNITURE_TAGS = frozenset("""
    aside button dialog footer form head iframe menu nav noscript script select style svg template textarea title
""".split())
FURNITURE_NAMES = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo
    related search share sharing sidebar social sponsor sponsored subscribe toolbar widget
""".split())


def furniture(element: Element) -> bool:
    """Whether tag, class or role name an element that is no main text; the
    page as a whole never is, whatever its class."""
    return element.tag in FURNITURE_TAGS or element.tag not in ("html", "body") and bool(element.names() & FURNITURE_NAMES)


def outermost(root: Element, tag: str, closed: Callable[[Element], bool]) -> list[Element]:
    """The outermost elements with a tag, outside those that are ``closed``."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            continue
        if node.tag == tag and (tag == "form" or not furniture(node)):
            found.append(node)
        elif not closed(node):
            todo.extend(reversed(node.children))
    return found


def articles(root: Element) -> list[Element]:
    """The outermost article elements outside furniture, else main elements,
    else the page itself.

    What wraps the only articles is no furniture, be it a form or of a telling
    class; nor is a form that holds all the text of a page.
    """
    for closed in (furniture, lambda e: e.tag in FURNITURE_TAGS and e.tag != "form"):
        for tag in ("article", "main"):
            found = [a for a in outermost(root, tag, closed) if main_blocks(a)]
            if found:
                return found
    return [root] if main_blocks(root) else outermost(root, "form", furniture) or [root]


def main_blocks(article: Element, gone: Container[int] = ()) -> list[str]:
    """Text blocks of an article without furniture and the elements in ``gone``.
    A header belongs to an article, but not to a page that has none."""
    headless = article.tag not in ("article", "main")
    return text_blocks(article, lambda e: id(e) in gone or e is not article and (
        furniture(e) or headless and e.tag == "header"))


def subtrees(host: str, article: Element) -> list[tuple[Element, int, bool]]:
    """Block elements inside an article with the hash of their host, tag,
    attributes and everything below them, and whether they hold a line of text
    outside the blocks in them; furniture is left out."""
    import xxhash

    found, parts, inline = [], {}, set()
    todo = [(article, False)]
    while todo:
        node, done = todo.pop()
        if isinstance(node, str) or node is not article and furniture(node):
            continue
        if not done:
            todo.append((node, True))
            todo.extend((c, False) for c in node.children)
            continue
        if node is article:
            continue
        inner = [" ".join(c.split()) if isinstance(c, str) else parts.get(id(c), "*") for c in node.children]
        digest = xxhash.xxh64_hexdigest("\x00".join([host, node.tag, node.attributes, *inner]).encode("utf-8", "replace"))
        parts[id(node)] = digest
        line = any(c.strip() if isinstance(c, str) else id(c) in inline for c in node.children)
        if node.tag not in BLOCKS:
            inline.update([id(node)] if line else [])
        elif node.tag not in ("html", "body"):
            found.append((node, int(digest, 16) - (1 << 63), line))
    return found


def host_of(url: str | None) -> str:
    """Host part of a URL, in lower case; empty if there is none."""
    from urllib.parse import urlsplit

    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def extract(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text, n_chars).

    ``text`` has one line per block, in page order, and is empty for a page
    without any.  A subtree is template if it occurs in ``min_pages`` different
    articles of its host, those that mostly consist of such subtrees left out.
    Repeated rows are extracted alike; null html is empty.
    """
    ship_package()

    @F.pandas_udf("array<struct<hash: long, article: long, lines: int, of: int>>")
    def hashed(urls: pd.Series, htmls: pd.Series) -> pd.Series:
        import xxhash

        rows = []
        for url, page in zip(urls, htmls, strict=True):
            # A block counts once a page, for the article that holds it.
            owner: dict[int, tuple[int, int, int]] = {}
            for a in articles(parse(page or "")):
                blocks = main_blocks(a)
                main = xxhash.xxh64_intdigest("\n".join(blocks).encode("utf-8", "replace")) - (1 << 63)
                lines: Counter[int] = Counter()
                for _, h, line in subtrees(host_of(url), a):
                    lines[h] += line
                for h, n in lines.items():
                    owner[h] = min((main, n, len(blocks)), owner.get(h, (main, n, len(blocks))))
            rows.append([{"hash": h, "article": a, "lines": n, "of": of} for h, (a, n, of) in owner.items()])
        return pd.Series(rows, dtype=object)

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for urls, htmls, templates in batches:
            out = []
            for url, page, template in zip(urls, htmls, templates, strict=True):
                root, known = parse(page or ""), set(template if template is not None else ())
                found = articles(root)
                gone = {id(e) for a in found for e, h, _ in subtrees(host_of(url), a) if h in known} if known else set()
                out.append("\n".join(b for a in found for b in main_blocks(a, gone)))
            yield pd.Series(out, dtype=object)

    # Pages are named by their content, so that repeated or missing ids do no harm.
    keyed = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("key"))
    seen = materialize(keyed.select("key", F.explode(hashed("url", "html")).alias("s")).select("key", "s.*"))

    def recurring(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages).select("hash")

    blocks = seen.drop("key").distinct()
    shared = materialize(blocks.join(recurring(blocks), "hash"))
    versions = shared.groupBy("article").agg((2 * F.sum("lines") > F.max("of")).alias("mostly")).filter("mostly")
    template = recurring(shared.join(versions, "article", "left_anti"))
    # Written, so that Spark knows its size when it chooses how to join the pages.
    gone = materialize(seen.join(template, "hash").groupBy("key").agg(F.collect_set("hash").alias("template")))
    out = keyed.join(gone, "key", "left").select("page_id", "url", text("url", "html", "template").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(table(spark, tables_dir, "pages"))
