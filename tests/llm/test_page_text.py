"""Main texts of small pages that are written out here."""

from __future__ import annotations

import random

from samples import prose

from roadpulse.llm.page_text import main_text

MENU = '<nav><ul><li><a href="/a">Home</a></li><li>About</li></ul></nav>'
SCHEMA = "page_id long, url string, html string, text string, host string"


def extracted(spark, pages):
    rows = [(k, url, html, "clash", "clash") for k, (url, html) in enumerate(pages)]
    return {r.page_id: r for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_the_article_is_the_text(spark):
    pages = {
        f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<div class='ad'>Buy</div><article><h1>A  title</h1>"
        "<p><b>Bold</b> &amp; plain<br>next\nline<p>Unclosed before</p><script>var t='</p>';</script>"
        "<div class=\"comments\"><p>Nice!</p></div><aside>Side</aside></article><footer>&copy; X</footer></body></html>":
            "A title\nBold & plain next line\nUnclosed before",
        "<article><p>caf&eacute; &#x1F600;</p><form><input><p>Name</p></form><p> kept </p></article>": "café \U0001F600\n kept ",
        "<article></article>": "",
        "<p>never closed": "never closed",
        "no markup at all": "no markup at all",
        "": "",
        "<article><p>" + "long " * 20_000 + "</p></article>": ("long " * 20_000).strip(),
    }
    got = extracted(spark, [("https://one.example/p", html) for html in pages])
    for k, want in enumerate(pages.values()):
        assert (got[k].text, got[k].n_chars) == (want, len(want))


def test_an_article_within_a_form_or_a_named_wrapper_is_kept(spark):
    article = "<article><h1>Title</h1><p>Text</p><form><p>Search</p></form><div class='ad'>Buy</div></article>"
    pages = {
        f"<body><form id='aspnetForm'><div>Menu</div>{article}<div>More</div></form><p>Foot</p></body>": "Title\nText",
        f"<div class='page has-sidebar'><p>Before</p>{article}</div>": "Title\nText",
        f"<div class='sidebar'><div><main>{article}</main></div><p>Side</p></div>": "Title\nText",
        f"<main><form>{article}</form></main>": "Title\nText",
        "<div class='no-sidebar'><p>Plain text</p></div><div class='sidebar'>Side</div>": "Plain text",
        f"{article}<div class='comments'><article>Nice!</article></div><form><article>Other</article></form>": "Title\nText",
        "<p>Plain text</p><div class='comments'><article>Nice!</article></div><aside><article>Tip</article></aside>": "Plain text",
    }
    got = extracted(spark, [(f"https://{k}.example/p", html) for k, html in enumerate(pages)])
    assert [got[k].text for k in range(len(pages))] == list(pages.values())


def test_what_pages_of_a_host_share_goes_where_no_article_is_marked(spark):
    frame = "Welcome to our site where you can read all about everything each day"
    bodies = [prose(k, 30) for k in range(6)]
    pages = [(f"https://host.example/{k}", f"<body><div>{frame}</div><div>{body}</div></body>") for k, body in enumerate(bodies)]
    pages += [("https://other.example/", f"<body><div>{frame}</div></body>"), (None, None), pages[0]]
    got = extracted(spark, pages)
    assert [got[k].text for k in range(6)] == bodies
    assert got[6].text == frame  # no other page of its host has it
    assert (got[7].text, got[7].n_chars, got[7].url) == ("", 0, None)
    assert got[8].text == bodies[0]


def test_side_parts_within_an_article_go(spark):
    links = "".join(f"<li><a href='/{k}'>Other page {k}</a></li>" for k in range(4))
    long = prose(5, 60)
    pages = {
        f"<article><h1>Title</h1><p>{long}</p><div class='comment-list'><div><p>{long} {long}</p></div><p>Nice</p></div>"
        "<div class='share-buttons'>Share</div><ul id='related_posts'><li>One<li>Two</ul></article>": f"Title\n{long}",
        f"<article><h1>Title</h1><div class='has-sidebar'><p>{long}</p></div></article>": f"Title\n{long}",
        f"<article><h1>Title</h1><div class='social-story'><p>{long}</p></div><p>End</p></article>": f"Title\n{long}\nEnd",
        f"<article><p>{long}</p><ul>{links}</ul></article>": long,
        f"<article><p>{long}</p><p><a href='/'>Source</a></p></article>": f"{long}\nSource",
        f"<article><ul>{links}</ul></article>": "\n".join(f"Other page {k}" for k in range(4)),
    }
    got = extracted(spark, [(f"https://{k}.example/p", html) for k, html in enumerate(pages)])
    assert [got[k].text for k in range(len(pages))] == list(pages.values())


def test_addresses_of_one_page_do_not_erase_each_other(spark):
    frame, body = "All about everything that happens in our small town each day", prose(1, 40)
    page = "<body><div>{}</div><div>{}</div><div>Seen {} times</div></body>"
    pages = [("https://host.example/a", page.format(frame, body, 7)), ("https://host.example/a?utm_source=x", page.format(frame, body, 12))]
    got = extracted(spark, pages)
    assert got[0].text == f"{frame}\n{body}\nSeen 7 times" and got[1].text == f"{frame}\n{body}\nSeen 12 times"
    got = extracted(spark, [*pages, ("https://host.example/b", page.format(frame, prose(2, 40), 3))])
    assert got[0].text == f"{body}\nSeen 7 times" and got[1].text == f"{body}\nSeen 12 times"


def test_what_most_articles_of_a_host_hold_goes(spark):
    notice = "Our reporters work for you every day so please support them now"
    bodies = [prose(k, 40) for k in range(5)]
    pages = [(f"https://host.example/{k}", f"<article><p>{body}</p><div>{notice}</div></article>") for k, body in enumerate(bodies)]
    pages += [("https://other.example/", pages[0][1]), ("https://host.example/6", f"<article>{notice}</article>")]
    got = extracted(spark, pages)
    assert [got[k].text for k in range(5)] == bodies
    assert got[5].text == f"{bodies[0]}\n{notice}"  # the only article of its host
    assert got[6].text == notice  # all that the article says


def test_common_runs_are_those_that_three_quarters_of_the_articles_hold(spark):
    pick = random.Random(7)
    phrases = [prose(100 + k, 9, prefix=f"p{k}x") for k in range(12)]
    pages = []
    for host, n in enumerate((1, 2, 3, 4, 9, 40)):
        for k in range(n):
            some = [p for i, p in enumerate(phrases) if pick.random() < 0.45 + i / 20]
            pages += [(f"https://{host}.example/{k}", [prose(1000 * host + k, 300), *some])] * pick.choice((1, 1, 3))
    pick.shuffle(pages)

    def text_of(url, blocks):
        articles = {u: b for u, b in pages if u.split("/")[2] == url.split("/")[2]}.values()
        common = {p for p in phrases if len(articles) >= 3 and 4 * sum(p in b for b in articles) >= 3 * len(articles)}
        return "\n".join(b for b in blocks if b not in common)

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")  # many small slices
    try:
        got = extracted(spark, [(url, f"<article>{''.join(f'<p>{b}</p>' for b in blocks)}</article>") for url, blocks in pages])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = [text_of(*page) for page in pages]
    assert [got[k].text for k in range(len(pages))] == want
    assert want != ["\n".join(blocks) for _, blocks in pages]


def test_no_pages_give_no_texts(spark):
    assert main_text(spark.createDataFrame([], SCHEMA)).collect() == []
