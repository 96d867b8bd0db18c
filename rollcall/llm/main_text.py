"""Extract the main text of web pages with the templates of their hosts.

The tokens of a page are its elements (with class and id) and its blocks of text. Over the pages of one
host each token has an occurrence vector: on which pages it occurs once. Tokens with equal vectors form
an equivalence class. A class is valid if it has a text or several elements and shows on most pages of the
host, as the frame of a template does. The elements of all valid classes nest into one template; its slots hold
the text that changes from page to page. The main slots are those inside the smallest element that still
has most of the host's changing text: going inwards stops where hardly any text would be left out. An
<article> or <main> that holds more than half of it is taken at once. Text in a valid class is the
template's own and goes, except inside an <article> or <main>: a sentence that most articles share is theirs.

Menus, forms, adverts and the like are set aside by tag and class names, but never an element around
the article. Pages without the main element, and hosts with too few pages for a template, give the text
of their articles if that is the larger part, or else all text that isn't set aside.

Vectors are compared by sums of hashed pages, which add up before the shuffle, so a host with very
many pages is no burden. Null and empty pages have an empty text; pages without a host share one.
Copies of a page count once for the template, so they can't turn an article into one. Quotes in tags count
only around whole values, open elements end with their page, and character references are decoded.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import cut_lineage

MIN_PAGES, SHARE = 5, 0.6  # a template shows on so many pages, and on this share of its host's pages
INWARDS = 0.9  # an inner element is the main one if it leaves out more than the rest of its outer element's text
PIECES = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|iframe|svg)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|$)|<[!?/][^>]*(?:>|$)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = set("nav header footer aside form button menu dialog head title".split())
ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|menu|nav\w*|breadcrumbs?|sidebar|widget"
    r"|footer|header|masthead|comments?|replies|disqus|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|search)(?:$|[\s_-])", re.I)
LAYOUT = re.compile(r"^(?:no|not|non|with|without|has|have|hide|show)[_-]|[_-](?:none|off|layout|enabled|disabled)$", re.I)  # tells of a part elsewhere
ARTICLE = ("article", "main")
ALONE = set("dd dt li option p td th tr".split())  # ends where the next one starts


class Element:
    """An open or closed element of a page; `aside` if its own names tell that it isn't main text."""

    __slots__ = ("name", "token", "aside", "up", "article", "hidden", "size")

    def __init__(self, name: str, token: int, aside: bool, up: Element | None):
        self.name, self.token, self.aside, self.up = name, token, aside, up
        self.article = name in ARTICLE or up is not None and up.article
        self.hidden, self.size = False, 0

    def around(self) -> Iterator[Element]:
        """This element and all that it lies in."""
        at: Element | None = self
        while at is not None:
            yield at
            at = at.up


def number(token: str, text: bool = False) -> int:
    """A token as a 64-bit number, odd for text and even for elements."""
    return int.from_bytes(blake2b(token.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True) & ~1 | text


@lru_cache(1 << 14)
def described(name: str, attributes: str, article: bool) -> tuple[int, bool]:
    """An element's token, and whether its names set it aside; a header inside an article belongs to it."""
    roles = " ".join("".join(found) for found in NAMES.findall(attributes)).split()
    token = number(name if name in ARTICLE else re.sub(r"\d+", "", " ".join([name, *roles])))
    if name in ("html", "body", *ARTICLE):
        return token, False
    hints = [m[0].strip("_-").lower() for role in roles if not LAYOUT.search(role) and (m := ROLES.search(role))]
    hints += [name] if name in ASIDE else []
    return token, any(hint != "header" or not article for hint in hints)


def parsed(page: str) -> tuple[list[Element], list[tuple[str, Element]]]:
    """The elements of a page and its blocks of text with the element around each, in page order."""
    here = Element("", 0, False, None)
    elements, texts, text, at = [here], [], [], 0

    def block() -> None:
        said = " ".join(markup.unescape("".join(text)).split())
        text.clear()
        if said:
            texts.append((said, here))

    for m in PIECES.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name in ("br", "wbr"):  # the text goes on in the same block
            text.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        block()
        if m[2]:
            closed = next((e for e in here.around() if e.name == name), None)
            here = closed.up if closed else here
        elif name not in VOID:
            if here.name == "p" or here.name == name and name in ALONE:
                here = here.up
            here = Element(name, *described(name, m[4] or "", here.article), here)
            elements.append(here)
    text.append(page[at:])
    block()
    for said, inside in texts:
        for e in inside.around():
            e.size += len(said)
    hide(elements)
    free_article(elements, texts)
    return elements, texts


def hide(elements: list[Element]) -> None:
    """Mark everything in elements that are set aside."""
    for e in elements:
        e.hidden = e.aside or e.up is not None and e.up.hidden


def free_article(elements: list[Element], texts: list[tuple[str, Element]]) -> None:
    """Don't set aside what lies around the article: the largest one, or else the place of the headline, or a form around all."""
    found = [e for e in elements if e.name in ARTICLE and e.size] or [e.up for e in elements if e.name == "h1"] or [e for e in elements if e.name == "form"]
    if found and all(e.hidden for e in found):
        largest = max(found, key=lambda e: e.size)
        if largest.size > sum(len(said) for said, e in texts if not e.hidden):
            for e in largest.around():
                e.aside = False
            hide(elements)


def page_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The tokens that occur once on each page."""
    for batch in batches:
        out = []
        for page in batch:
            elements, texts = parsed(page.as_py() or "")
            seen = Counter([e.token for e in elements[1:]] + [number(said, True) for said, _ in texts])
            out.append([t for t, n in seen.items() if n == 1])
        yield pa.array(out, pa.list_(pa.int64()))


def changing(page: str, template: set[int]) -> tuple[dict[int, Element], list[tuple[str, Element]]]:
    """The template's elements on a page by their tokens, and the text in its slots."""
    elements, texts = parsed(page)
    seen = Counter(e.token for e in elements)
    frame = {e.token: e for e in elements if e.token in template and seen[e.token] == 1}
    return frame, [(said, e) for said, e in texts if not e.hidden and (e.article or number(said, True) not in template)]


SLOTS = "array<struct<token:bigint,size:bigint,article:boolean>>"


def slot_sizes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """How much changing text each element of the template holds on each page; token 0 is the whole page."""
    kind = pa.list_(pa.struct([("token", pa.int64()), ("size", pa.int64()), ("article", pa.bool_())]))
    for pages, templates in batches:
        out = []
        for page, template in zip(pages, templates):
            frame, texts = changing(page.as_py() or "", set(template.as_py() or ()))
            sizes: Counter = Counter()
            for said, inside in texts:
                for e in inside.around():
                    if e.up is None or frame.get(e.token) is e:
                        sizes[e.token, e.name in ARTICLE] += len(said)
            out.append([{"token": t, "size": n, "article": a} for (t, a), n in sizes.items()])
        yield pa.array(out, kind)


def slot_texts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The text in the main slots of each page."""
    for pages, templates, mains in batches:
        out = []
        for page, template, main in zip(pages, templates, mains):
            frame, texts = changing(page.as_py() or "", set(template.as_py() or ()))
            top = frame.get(main.as_py())
            found = [said for said, inside in texts if top and any(e is top for e in inside.around())]
            if not found:
                found = [said for said, inside in texts if inside.article]
                if 2 * sum(map(len, found)) <= sum(len(said) for said, _ in texts):
                    found = [said for said, _ in texts]
            out.append(" ".join(found))
        yield pa.array(out, pa.string())


def host_templates(pages: DataFrame, host: str, html: str) -> DataFrame:
    """(host, template): the tokens in the valid equivalence classes of each host. Pages are told apart by their html."""
    page = F.xxhash64(html).alias("page")
    tokens = pages.select(F.col(host).alias("host"), page, F.explode(F.arrow_udf(page_tokens, "array<bigint>")(html)).alias("token")).distinct()
    vectors = tokens.groupBy("host", "token").agg(F.count("*").alias("pages"), F.sum(F.col("page").cast("decimal(38,0)")).alias("vector"))
    sizes = pages.groupBy(F.col(host).alias("host")).agg(F.countDistinct(page).alias("all"))
    usual = vectors.where(F.col("pages") >= MIN_PAGES).join(sizes, "host").where(F.col("pages") >= SHARE * F.col("all"))
    classes = usual.groupBy("host", "vector", "pages").agg(F.collect_list("token").alias("tokens")).where("size(tokens) > 1 or tokens[0] % 2 != 0")
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_elements(pages: DataFrame, host: str, html: str, template: str) -> DataFrame:
    """(host, main): the template's element around the main slots of each host, 0 for the whole page."""
    slots = pages.where(F.col(template).isNotNull()).select(F.col(host).alias("host"), F.inline(F.arrow_udf(slot_sizes, SLOTS)(html, template)))
    slots = slots.groupBy("host", "token", "article").agg(F.sum("size").alias("size"))
    nested = slots.groupBy("host").agg(F.max("size").alias("all"), F.array_sort(F.collect_list(
        F.struct((-F.col("size")).alias("minus"), (F.col("token") != 0).alias("inner"), "token", "article"))).alias("outside_in"))
    large = F.filter("outside_in", lambda e: -2 * e["minus"] > F.col("all"))  # any two of them share text, so they nest
    articles = F.filter(large, lambda e: e["article"])
    inmost = F.aggregate(large, F.get(large, F.lit(0)), lambda outer, e: F.when(-e["minus"] < -INWARDS * outer["minus"], e).otherwise(outer))
    return nested.select("host", F.coalesce(F.element_at(F.when(F.size(articles) > 0, articles), -1), inmost)["token"].alias("main"))


def extract(pages: DataFrame, url: str = "url", html: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of every page."""
    hosted = pages.withColumn("_host", F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)))
    templates = cut_lineage(host_templates(hosted, "_host", html).select(F.col("host").alias("_of"), F.col("template").alias("_template")), "templates")
    same = F.col("_host") == F.col("_of")
    mains = main_elements(hosted.join(templates, same), "_host", html, "_template")
    templates = cut_lineage(templates.join(mains, F.col("_of") == F.col("host"), "left").select("_of", "_template", F.col("main").alias("_main")), "main-slots")
    joined = hosted.join(templates, same, "left")
    return joined.withColumn(to, F.arrow_udf(slot_texts, "string")(html, "_template", "_main")).drop("_host", "_of", "_template", "_main")
