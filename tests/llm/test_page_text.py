"""Main text of pages: given pages with an article element, and made-up layouts without."""

from __future__ import annotations

import html
import re

from ledgerline.llm.page_text import extract_text, main_text
from ledgerline.sources import read_table


def test_given_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.page_id: r for r in extract_text(read_table(spark, folder, "pages")).collect()}
    for page in read_table(spark, folder, "pages").collect():
        article = re.search(r"<article>(.*?)</article>", page.html or "", re.S)
        text = re.sub(r"</?(p|h1|br|li|ul)\b[^>]*>", " ", article[1]) if article else ""
        want = " ".join(html.unescape(re.sub(r"<[^>]*>", "", text)).split())
        assert got[page.page_id].text == want and got[page.page_id].n_chars == len(want)


def test_layout_of_plain_containers(spark):
    """The slots differ only in what they hold over the host's pages."""
    def page(i):
        return (f"<body><div id=a1><a href=/x>Home</a> <a href=/{i}>Next {i}</a></div><div id=b2>Every page says this.</div>"
                f"<div id=c3><p>Text {i} &amp; more<br>of <b>i</b>t &lt;{i}&gt;<div class='user-comments'>I disagree</div>"
                f"<p>End {i}</div><form>Name {i}<input></form></body>")

    rows = [(i, f"http://h.example/{i}", page(i), "x") for i in range(6)]
    rows += [(10, None, None, "x"), (11, "nonsense", "", "x"), (12, "http://one.example", "<p>Only <i>text</i>", "x"),
             (13, "http://one.example:80/b", "<nav>a</nav><!-- <p>no", "x"), (None, None, "a<b>b</b>" * 30000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    for i in range(6):
        assert got[i] == f"Text {i} & more of it <{i}> End {i}"
    assert got[10] == got[11] == got[13] == "" and got[12] == "Only text" and got[None] == "ab" * 30000
    assert extract_text(pages.limit(0)).collect() == []


def test_broken_markup():
    assert main_text("<article><p>a<b>b<p>c</div></article><footer>x", []) == "ab c"
    assert main_text("<script>if (a < b) '</p>'</script>text<style>p{", []) == "text"


def test_unclosed_head_and_self_closed_elements_hide_nothing():
    assert main_text("<html><head><meta charset=utf-8><title>t</title><style>p{}</style><body><p>all of it", []) == "all of it"
    assert main_text("<p>a<svg/>b<iframe src='x'/>c<svg class=i />d<svg><text>no</text></svg>e", []) == "abcde"
    assert main_text("<script src=/a/>no</script>yes", []) == "yes"


WORDS = "one two three four five six seven eight nine ten".split()


def prose(i, n=12):
    """Made-up sentences that differ from page to page."""
    return " ".join(WORDS[(i * 7 + k * (i + 3)) % 10] for k in range(n + i)) + f" {i}."


MENU = "<div class=top><a href=/>Home</a> <a href=/all>All posts</a></div><div class=bar>We value your privacy.</div>"
#: Layouts of whole hosts: page number -> (body, main text).
LAYOUTS = {
    "numbered article": lambda i: (f"<div class=by>By author {i}</div><article id=post-{i}><header><h1>Head {i}</h1></header><p>{prose(i)}</article>",
                                   f"By author {i} Head {i} {prose(i)}"),
    "named after its neighbour": lambda i: (f"<div class='content has-sidebar'><p>{prose(i)}</div>", prose(i)),
    "form around the page": lambda i: (f"<form id=aspnet><div class=a><p>{prose(i)}</div><div class=b>{i} more</div></form>", f"{prose(i)} {i} more"),
    "short lead": lambda i: (f"<div class=lead>Lead {i}</div><div class=text>{prose(i, 300)}</div>", f"Lead {i} {prose(i, 300)}"),
    "text beside the body": lambda i: (f"<p>Intro {i}</p><div class=long>{prose(i, 300)}</div><blockquote>Said {i}</blockquote>",
                                       f"Intro {i} {prose(i, 300)} Said {i}"),
    "comments": lambda i: (f"<div class=x><p>{prose(i)}</div><section id=comments>" + "<div class=c>I disagree</div>" * i + "</section>", prose(i)),
}


def test_layouts_keep_their_whole_text(spark):
    rows, want = [], {}
    for k, layout in enumerate(LAYOUTS.values()):
        for i in range(6):
            body, want[k * 10 + i] = layout(i)
            rows.append((k * 10 + i, f"http://h{k}.example/{i}", f"<html><body>{MENU}{body}<footer>The end {i}</footer></body></html>"))
    rows += rows[:3]  # repeated rows
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want


def test_classes_tell_the_template_from_what_texts_hold(spark):
    """Lists of links: the template's goes, those that some texts have stay. Without
    classes, both lists are alike."""
    def page(i):
        links = "".join(f"<ul class=s><a href=/{k}>Source {k}</a></ul>" for k in range((0, 2, 1, 4, 1, 3)[i]))
        return f"<div class=m><ol><a href=/{i}>Next {i}</a></ol></div><div class=t>{prose(i, 40)}{links}</div>"

    pages = spark.createDataFrame([(i, "http://a.example", page(i)) for i in range(6)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[3] == f"{prose(3, 40)} Source 0 Source 1 Source 2 Source 3" and got[0] == prose(0, 40)
