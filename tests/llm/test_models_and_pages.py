"""Held-out accuracy of the models, the source mix, pages and urls on hand-built rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ordersift.llm import html_text, language, mixing, quality, urls

from .rows import ODD_TEXTS, documents, prose


def test_languages_of_unseen_texts(spark):
    words = {"en": "the of and to in that with which", "de": "der die und nicht ein zu mit auf", "fr": "le les des est une dans pour que"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang, "x") for i, lang in enumerate(list(words) * 40)]
    model = language.train(documents(spark, rows[:60] + [(900, None, "en", "x"), (901, "abc", None, "x")]).select("lang", "text"))
    got = language.identify(documents(spark, rows[60:]), model, "text", ["doc_id", "lang"]).collect()
    assert all(r.lang == r.lang_pred and r.score > 0.5 for r in got) and len(got) == 60
    odd = language.identify(documents(spark, list(enumerate(ODD_TEXTS))), model, "text", ["doc_id"]).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {0, 1, 2, 7} and all(0 <= r.score <= 1 for r in odd)
    empty = language.train(documents(spark, []).select("lang", "text"))
    assert {r.lang_pred for r in language.identify(documents(spark, rows[:3]), empty, "text", ["doc_id"]).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_documents(docs, labels).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= quality.GOOD) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9
    odd = quality.score_documents(documents(spark, [*enumerate(ODD_TEXTS), (None, "x")]), labels).collect()
    assert len(odd) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in quality.score_documents(docs.limit(5), labels.limit(0)).collect()} == {1.0}


def test_long_texts_count_the_same_in_parts():
    text = (prose(8, 400) + "\n\u00e9t\u00e9 \u4e2d\u6587\u5b57 \U0001f600 same same same ! " + prose(9, 300)).encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    whole = quality.statistics(data, offsets)
    rows, buckets = language.trigram_buckets(data, offsets)
    for most in (61, 64, 301, 2048, len(text) - 1):
        assert np.array_equal(quality.statistics(data, offsets, most), whole)
        parts = [b for _, b in language.trigram_parts(data, offsets, most)]
        assert np.array_equal(np.concatenate(parts), buckets)
    assert not rows.any()


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 90), "en", "abc"[i % 11 % 3]) for i in range(400)] + [(401, prose(1, 50), "en", None), (402, None, "en", "z"), (402, "", "en", "z")]
    got = mixing.mix_sources(documents(spark, rows), ["doc_id", "source"], shard_docs=40).collect()
    assert len(got) == len(rows) and all(r.taken <= 2 * r["size"] for r in got)
    total, by = sum(r["size"] for r in got), {}
    for r in got:
        by.setdefault(r.source, []).append(r)
    # Weights 5, 2, 1, 5, 2 in order; sources that would get over twice their size are full.
    weight, size = dict(zip(["a", "b", "c", "z", None], [5, 2, 1, 5, 2], strict=True)), {s: x[0].source_size for s, x in by.items()}
    full: set = set()
    while True:
        level = (1.5 * total - sum(2 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s, w in weight.items() if 2 * size[s] <= level * w} | full
        if more == full:
            break
        full = more
    for s, own in by.items():
        target = 2 * size[s] if s in full else level * weight[s]
        assert abs(own[0].target - target) < 1e-6 * total and abs(sum(r.taken for r in own) - target) <= 40
    again = mixing.mix_sources(documents(spark, rows[::-1]).repartition(5), ["doc_id", "source"], shard_docs=40).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mix_sources(documents(spark, []), ["doc_id"]).count() == 0


# Made up for the test: a page with every kind of frame around its article.
PAGE = """<!DOCTYPE html><html><head><title>No</title></head><body class="no-sidebar"><header>Site name</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies and that is all there is to it.</div>
<div class="ad">Buy this</div><main><article><h1>A &amp; B</h1><p>First   paragraph of the text,<br>with a &lt;tag&gt; and some of the words.
<p>Short.</p><script>var t="</p>";</script><p><a href="/x">Only a link to the rest of it</a></p></article>
<section id="comments"><p>I think that this is the best of all the posts.</p></section></main>
<aside>More</aside><form><p>Your name</p></form><footer>&copy; us</footer></body></html>"""


def test_article_text_of_a_page(spark):
    assert html_text.main_text(PAGE) == "A & B\nFirst paragraph of the text, with a <tag> and some of the words.\nShort."
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "<script>x"), (6, "u", "<!-- x"), (7, "u", "<a href='" * 2000)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"), ["page_id"]).collect()
    assert len(got) == 7 and all(r.n_chars == len(r.text) for r in got) and got[1].text == ""


def test_text_of_pages_without_an_article_element():
    # Made up for the test: pages in several languages, framed by links and a copyright line.
    page = '<body><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>&copy; us</p></body>'
    texts = [
        ("A title", "This is the first of the paragraphs, and it is long enough to be told from the frame of the page.", "Short.", "The end."),
        ("Tytuł", "Wczoraj wieczorem mieszkańcy miasteczka spotkali się przy ratuszu, żeby wspólnie obejrzeć pokaz. " * 3, "Krótko.", "Koniec."),
        ("Заголовок", "Вчера вечером жители городка собрались у ратуши, чтобы вместе посмотреть представление. " * 3, "Кратко.", "Конец."),
        ("标题", "昨天晚上小镇的居民聚集在市政厅前一起观看了精彩的表演并且讨论了明年的计划。" * 6, "简短。", "结束。"),
    ]
    for parts in texts:
        assert html_text.main_text(page.format(*parts)) == "\n".join(p.strip() for p in parts)
    listed = "Blue shirt, red shirt, green shirt, " * 8
    assert listed.strip() not in html_text.main_text(page.format("A title", texts[0][1] * 3, listed, "The end."))


def test_names_that_only_describe_the_article():
    # Made up for the test: class names and ids that hold words of menus and adverts.
    text = "This is some of the text and it is long enough to be told from the frame, as it has the words."
    pages = [
        '<article class="post category-social"><p>{}</p></article>', '<article class="post tag-search"><p>{}</p></article>',
        '<div class="content has-sidebar"><p>{}</p></div>', '<article><section id="search-for-meaning"><p>{}</p></section></article>',
        '<article><p>{}</p><div class="social-links">Share</div><p><a href="x">One</a> | <a href="y">Two</a></p></article>',
    ]
    assert {html_text.main_text(page.format(text)) for page in pages} == {text}
    heading = '<article><h2 id="related-work">Related work</h2><p>{}</p><p>See <a href="x">this much longer title of a link</a>.</p></article>'
    assert html_text.main_text(heading.format(text)) == f"Related work\n{text}\nSee this much longer title of a link."


def test_very_many_short_blocks_keep_their_neighbours_label():
    page = "<article><p>a b</p>" + "<p>c</p>" * 100_000 + "</article>" + "<p>d</p>" * 100_000
    assert html_text.main_text(page).count("\n") == 100_000


def test_character_references_in_links(spark):
    link = '<link rel="canonical" href="http://d.com/no?a=1{}b=2">'
    rows = [(i, f"http://e.com/{i}", link.format(ref)) for i, ref in enumerate(["&amp;", "&#38;", "&#x26;", "&", "&#038;", "&amp;amp;"])]
    rows += [(10, "http://d.com/no?a=1&b=2", None), (11, "http://e.com/11", '<meta http-equiv="refresh" content="0; url=/no&#47;&#x00e9;&copy;">'),
             (12, "http://e.com/no/é&copy;", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = urls.judge_urls(pages, rules=(("d.com/no", "block"), ("e.com/no/", "block"))).collect()
    assert all(r.verdict == "block" for r in got)
    # Other parameters are another address, which the same rule fits here; decoding happens once.
    decoded = spark.range(1).select(urls._decoded(F.lit("a&amp;#38;b&lt&#99999;&#x1F600;&"))).first()[0]
    assert decoded == "a&#38;b&lt&#99999;&#x1F600;&"


def test_relative_links_lead_to_equivalent_pages(spark):
    link = '<link rel="canonical" href="{}">'
    cases = [
        ("http://a.com/new/1", "../no/1", "block"), ("http://a.com/new/2", "./../no/./2?id=2", "block"), ("http://a.com", "no/3", "block"),
        ("http://a.com/4?q=/x/", "no/4", "block"), ("http://a.com/new/5", "no/5", "allow"), ("http://a.com/6", "../../no/6#top", "block"),
        ("http://a.com/new/7/", "../../no/7", "block"), ("http://a.com/new/8", "mailto:no/8", "allow"), ("http://a.com/new/9", "../no/.", "block"),
        ("http://a.com/q", "?id=2", "block"), ("http://a.com/q?id=2", "/no/10", "block"), ("http://a.com/new/11", "#no", "allow"),
    ]
    rows = [(i, url, link.format(to)) for i, (url, to, _) in enumerate(cases)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules=(("a.com/no/", "block"),)).collect()
    assert {r.page_id: r.verdict for r in got} == {i: verdict for i, (_, _, verdict) in enumerate(cases)}


def test_url_rules_and_equivalent_pages(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.NET/x", None), (2, "https://b.example.net/en/1?q", None), (3, "http://example.com/de/", None),
        (4, "http://other.com/1", link.format("http://a.net/x")), (5, "http://other.com/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (6, "http://mixed.com/", link.format("http://a.net/x2")), (7, "http://a.net/x2", link.format("http://q.org/fr/1")),
        (8, None, None), (9, "no scheme", None), (10, "http://notnet/", None), (11, "http://www.other.com/1/?utm_source=x#top", None), (11, "http://free.com", ""),
    ]
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect())
    verdicts = [(g[0], g[3], g[4]) for g in got]
    assert got[0][1:3] == ("a.net", "/x") and got[7][1:3] == ("", "")
    assert verdicts == [
        (1, "net/", "block"), (2, "example.net/en/", "allow"), (3, "example.com/de/", "block"), (4, None, "block"), (5, None, "block"),
        (6, None, "allow"), (7, "net/", "block"), (8, None, "allow"), (9, None, "allow"), (10, None, "allow"), (11, None, "allow"), (11, None, "block"),
    ]
    assert urls.judge_urls(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
