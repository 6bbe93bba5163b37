"""Extract the main text of web pages with templates learned per host.

Pages of one host share a template, which is deduced from equivalence classes. An
element's role is the path of containers above it. Roles that occur equally often on
every page (the same occurrence vector) form a class; classes of several roles that most
pages have are the template, nested by their paths, and their roles are its slots. A
slot is no content if it says the same on every page or holds mostly links. Whatever
else lies in a slot, such as a list or a quotation that some texts have, is no part
of the template and shares the slot's fate. Menus, adverts, forms, comments and the
like are also known by their tags and names. All other slots are main text.

Occurrence vectors are never gathered: a role's vector is summed into one hash over
pages, so a host with a third of all pages is counted in many tasks. Only roles
that half of a host's pages have meet in one task; their number doesn't grow with the host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import cut, small
from ledgerline.llm.textarrays import mix
from ledgerline.sources import read_table

#: Elements whose whole content is never text of the page.
HIDDEN = "script|style|title|noscript|template|svg|math|textarea|select|button|iframe|object"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?:{HIDDEN})(?:\s[^>]*[\s\"'])?\s*/>|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
                   r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
CONTAINERS = frozenset("div section article main nav header footer aside form ul ol dl table figure blockquote fieldset "
                       "dialog details menu".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
OTHER_TAGS = frozenset("nav header footer aside form menu dialog fieldset".split())
ARTICLE_TAGS = frozenset(("article", "main"))
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "reply respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Names of elements that hold the text itself, whatever else they are called.
CONTENT_NAMES = frozenset("content article post entry main story body text".split())
#: Beginnings of names that say what an element has around it, such as has-sidebar.
MODIFIERS = ("has-", "with-", "no-", "without-", "hide-", "show-")
#: Pages that must agree before their common text counts as the template's.
AGREEING = 3


class Piece(NamedTuple):
    path: str
    text: str
    linked: bool


@cache
def is_other(step: str) -> bool:
    """Whether a path step, such as `div.top-menu`, names something besides content."""
    tag, _, names = step.partition(".")
    names = [name for name in names.split() if not name.startswith(MODIFIERS)]
    return tag in OTHER_TAGS or (CONTENT_NAMES.isdisjoint(names)
                                 and any(not OTHER_NAMES.isdisjoint(re.split(r"[^a-z]+", name)) for name in names))


def prefixes(path: str) -> list[str]:
    """The path and those of all containers above it, the page's own ('') first."""
    steps = path.split("/") if path else []
    return ["/".join(steps[:n]) for n in range(len(steps) + 1)]


def other_part(path: str, wrappers: frozenset[str]) -> bool:
    """Whether a container on the path is a menu, advert or the like. `wrappers` are called so but
    hold the page. An article's own header belongs to it."""
    inside = False
    for prefix in prefixes(path)[1:]:
        step = prefix.rpartition("/")[2]
        tag = step.partition(".")[0]
        if is_other(step) and prefix not in wrappers and not (inside and tag == "header"):
            return True
        inside |= tag in ARTICLE_TAGS
    return False


def pieces(page: str) -> Iterator[Piece]:
    """The texts of a page with the containers above them; other block
    elements and line breaks turn into a space, unclosed ones do no harm."""
    steps, tags, link, start, path = [], [], False, 0, ""
    for token in TOKEN.finditer(page):
        if token.start() > start:
            yield Piece(path, html.unescape(page[start:token.start()]), link)
        start = token.end()
        closing, tag, attributes = token.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not closing
        elif tag in CONTAINERS:
            yield Piece(path, " ", False)
            if not closing:
                # numbers in names, as in id=post-7, differ from page to page
                names = re.sub(r"[0-9]+", "", " ".join(" ".join(m) for m in NAMES.findall(attributes)).lower()).split()
                tags.append(tag)
                steps.append(f"{tag}.{' '.join(names)}".replace("/", "-") if names else tag)
            elif tag in tags:
                at = len(tags) - 1 - tags[::-1].index(tag)
                del tags[at:], steps[at:]
            path = "/".join(steps)
            yield Piece(path, " ", False)
        elif tag not in INLINE:
            yield Piece(path, " ", False)
    if start < len(page):
        yield Piece(path, html.unescape(page[start:]), link)


def roles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(host, page_key, html) -> per host and path, sums over the task's pages. Texts
    count for every container around them."""
    for batch in batches:
        found: dict[tuple[str, str], list] = {}
        for host, key, page in zip(batch["host"], batch["page_key"], batch["html"]):
            here: dict[str, list] = {"": [1, 0, 0, 0]}
            above, last = {"": [""]}, ""
            for path, text, linked in pieces(page):
                if path not in above:
                    above[path] = prefixes(path)
                if path != last and path.startswith(last):  # a container opened
                    here.setdefault(path, [0, 0, 0, 0])[0] += 1
                last = path
                if words := text.split():
                    data = " ".join(words).encode("utf-8", "replace")
                    for prefix in above[path]:
                        role = here.setdefault(prefix, [0, 0, 0, 0])
                        role[1] += len(data)
                        role[2] += len(data) * linked
                        role[3] = crc32(data, role[3])
            for path, (times, chars, links, text) in here.items():
                vector = int(mix(np.array([(key ^ times * 0x9E3779B97F4A7C15) & (1 << 64) - 1], np.uint64))[0]) >> 20
                old = found.get((host, path), (0, 0, 0, 0, text, text))
                found[host, path] = (old[0] + vector, old[1] + 1, old[2] + chars, old[3] + links,
                                     min(old[4], text), max(old[5], text))
        yield pd.DataFrame([(*k, *v) for k, v in found.items()],
                           columns=["host", "path", "vector", "pages", "chars", "links", "low", "high"])


def template(roles: pd.DataFrame) -> pd.DataFrame:
    """One host's frequent roles -> the slots that are no content, and the wrappers."""
    chars = dict(zip(roles["path"], roles["chars"]))
    most = {}  # the largest container inside each
    for path in chars:
        parent = path.rpartition("/")[0]
        if path:
            most[parent] = max(chars[path], most.get(parent, 0))
    wrappers = [p for p in chars if p and is_other(p.rpartition("/")[2]) and 2 * chars[p] > chars[""] and 2 * most.get(p, 0) > chars[p]
                and not p.rpartition("/")[2].startswith(("nav", "footer", "aside", "menu"))]
    page = roles.loc[roles["path"] == ""].iloc[0]
    dropped = []
    for _, members in roles.groupby("vector"):
        if len(members) < 2:  # too small a class to be the template's
            continue
        for slot in members.itertuples():
            if slot.path and ARTICLE_TAGS.isdisjoint(step.partition(".")[0] for step in slot.path.split("/")):
                same = slot.pages >= AGREEING and slot.low == slot.high and page.low != page.high
                if same or 2 * slot.links > slot.chars:
                    dropped.append(slot.path)
    return pd.DataFrame({"host": roles["host"][:1], "dropped": [sorted(dropped)], "wrappers": [sorted(wrappers)]})


def main_text(page: str, dropped: list[str], wrappers: list[str] = ()) -> str:
    """The page's text in all slots but the dropped ones; if they leave
    nothing, all text outside menus and the like."""
    slots, held = frozenset(dropped), frozenset(wrappers)
    known: dict[str, tuple[bool, bool]] = {}
    inside, outside = [], []
    for path, text, _ in pieces(page):
        if path not in known:
            other = other_part(path, held)
            known[path] = other, other or not slots.isdisjoint(prefixes(path))
        other, gone = known[path]
        inside.append(" " if gone else text)
        outside.append(" " if other else text)
    return " ".join("".join(inside).split()) or " ".join("".join(outside).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if none) and n_chars.

    A null html is an empty page. Pages whose url is null or has no host share one
    template. Each input row gives a row; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    found = (pages.select("host", F.xxhash64("page_id", "url").alias("page_key"), "html")
             .mapInPandas(roles, "host string, path string, vector long, pages long, chars long, links long, low long, high long")
             .groupBy("host", "path").agg(F.sum(F.col("vector").cast("decimal(38,0)")).cast("string").alias("vector"),
                                          *(F.sum(c).alias(c) for c in ("pages", "chars", "links")),
                                          F.min("low").alias("low"), F.max("high").alias("high")))
    found = cut(found)
    frequent = (found.join(found.where("path = ''").select("host", F.col("pages").alias("all_pages")), "host")
                .where("2 * pages >= all_pages"))
    templates = cut(frequent.groupBy("host").applyInPandas(template, "host string, dropped array<string>, wrappers array<string>"))

    @F.arrow_udf("string")
    def text(page: pa.Array, dropped: pa.Array, wrappers: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), d.as_py() or [], w.as_py() or []) for p, d, w in zip(page, dropped, wrappers)], pa.string())

    return (pages.join(small(templates), "host", "left").select("page_id", "url", text("html", "dropped", "wrappers").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_text(read_table(spark, data_dir, "pages"))
