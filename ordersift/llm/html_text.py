"""The main text of web pages by two passes of rules over their blocks.

Markup that never holds the article (scripts, menus, forms, adverts, comments and so on) is left
out while the page is cut into blocks.  The first pass judges each block by its length, its share
of function words and its share of linked text.  The second gives undecided blocks, mostly short
ones, the label of the nearest decided neighbours; the inside of an article element counts as
text, the rest of the page as its frame.  A page without such an element is judged by its blocks
alone, and by their length and links alone if it is in a language without listed function words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = frozenset(
    """
    a about after all also an and are as at be been but by for from had has have he her his if in into is it its more
    no not of on one or other she so some than that the their them there they this to was we were what when which who will with would you
    aber als am auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich im
    ist mit nach nicht noch nur oder sein sich sie sind über um und von vor war wenn werden wie wird zu zum zur
    au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous on ont ou par pas plus pour que
    qui sa se ses son sont sur un une vous
    al como con del desde el ella entre era esta este fue ha hay las lo los más muy o para pero por porque si sin sobre su sus también una y ya
    che di della gli nel non per più sono da do dos em mais não os uma aan dat een het maar niet ook op te van voor zijn
    """.split()
)

# Elements whose content is never read as text, and those that frame an article.
RAW = frozenset("script style template noscript iframe object svg math title textarea select head".split())
FRAME = frozenset("nav footer aside form button menu dialog".split())
# Words in class, id and role attributes that mark the same parts of a page.
FRAME_NAMES = frozenset(
    """
    ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie
    cookies disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo
    related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget
    """.split()
)
ARTICLE = frozenset(("article", "main"))
# Elements that are text whatever they are called, and first words of names that only describe an element.
TEXT_ITSELF = frozenset("article h1 h2 h3 h4 h5 h6".split())
DESCRIBING = frozenset("has with no category tag".split())
WHOLE_PAGE = frozenset(("html", "body", "main"))
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+> | <(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""", re.S | re.X
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
WORD = re.compile(r"[^\W\d_]+")
# Chinese, Japanese and Korean characters, which say as much as several letters.
WIDE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FRAME or (tag == "header" and not in_article):
        return True
    if tag in WHOLE_PAGE or tag in TEXT_ITSELF or not attributes:
        return False
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).split():
            words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
            # "has-sidebar" and "category-social" describe the text; the id "search-for-meaning" is a heading's.
            described = words[0] in DESCRIBING or (kind.lower() == "id" and not FUNCTION_WORDS.isdisjoint(words[1:]))
            if not described and not FRAME_NAMES.isdisjoint(words):
                return True
    return False


def blocks(html: str) -> Iterator[tuple[str, int, bool]]:
    """(text, linked characters, inside an article) of each block outside the page's frame."""
    parts: list[str] = []
    linked = articles = depth = 0
    plain = False  # whether the block has words outside links
    in_link, skipped, at = False, "", 0

    def close() -> Iterator[tuple[str, int, bool]]:
        nonlocal linked, plain
        text = " ".join("".join(parts).split())
        if text:
            yield text, linked if plain else len(text) * (linked > 0), articles > 0
        parts.clear()
        linked, plain = 0, False

    while at < len(html):
        mark = MARKUP.search(html, at)
        piece = html[at : mark.start() if mark else len(html)]
        if piece and not skipped:
            piece = unescape(piece)
            parts.append(piece)
            linked += in_link * len(piece.strip())
            plain = plain or not in_link and WORD.search(piece) is not None
        if not mark:
            break
        at = mark.end()
        tag, closes = (mark[2] or "").lower(), bool(mark[1])
        if not tag:
            continue
        if tag in RAW and not closes:
            if tag == "head":
                body = re.compile(r"</head\s*>|<body\b", re.I).search(html, at)
                at = body.start() if body else at
            elif not (mark[3] or "").endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*+>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        frame = not closes and tag not in VOID and _is_frame(tag, mark[3], articles > 0)
        if skipped:
            if tag in ARTICLE and not closes and not frame and not articles:
                skipped = ""  # an unclosed menu or advert ends where the article starts
            else:
                depth += (tag == skipped) * (-1 if closes else 1)
                skipped = skipped if depth > 0 else ""
                continue
        if tag not in INLINE or frame:
            yield from close()
        if frame:
            skipped, depth = tag, 1
        elif tag == "a":
            in_link = not closes
        elif tag == "br":
            parts.append(" ")
        elif tag in ARTICLE:
            articles = max(0, articles + (-1 if closes else 1))
    yield from close()


def first_label(text: str, linked: int, in_article: bool) -> bool | None:
    """True for text, False for the page's frame, None if the block alone doesn't tell."""
    if linked >= len(text) or (linked > 0.5 * len(text) and not in_article):
        return False
    if "©" in text and not in_article:
        return False
    words = WORD.findall(text.lower())
    share = sum(w in FUNCTION_WORDS for w in words) / max(len(words), 1)
    if len(text) >= 70 and share >= (0.05 if in_article else 0.2):
        return True
    return False if len(text) >= 200 and not in_article else None


def _has_listed_words(texts: list[str]) -> bool:
    """Whether texts are in a language whose function words are listed; related languages share up to one word in seven."""
    words = WORD.findall(" ".join(texts).lower())
    return sum(w in FUNCTION_WORDS for w in words) >= 0.15 * len(words)


def _label_by_length(text: str, linked: int) -> bool | None:
    """Like ``first_label``, for a page without an article whose function words aren't listed."""
    if linked > 0.5 * len(text) or "©" in text:
        return False
    return True if len(text) + 2 * len(WIDE.findall(text)) >= 70 and linked <= 0.2 * len(text) else None


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    found = list(blocks(html or ""))
    plain = not any(in_article for _, _, in_article in found)
    if plain and not _has_listed_words([text for text, linked, _ in found if linked <= 0.5 * len(text)]):
        labels = [_label_by_length(text, linked) for text, linked, _ in found]
    else:
        labels = [first_label(*b) for b in found]
    before = _nearest(found, labels)
    after = _nearest(found[::-1], labels[::-1])[::-1]
    kept = []
    for (text, _, in_article), label, one, other in zip(found, labels, before, after, strict=True):
        if label is None:
            # Without an article element nothing else tells titles and short paragraphs at the text's ends from the frame.
            label = (one or other) if in_article or plain else (one and other)
        if label:
            kept.append(text)
    return "\n".join(kept)


def _nearest(found: list[tuple[str, int, bool]], labels: list[bool | None]) -> list[bool]:
    """The label of the last decided block before each, of those as far inside or outside the article."""
    last = {True: True, False: False}
    out = []
    for (_, _, in_article), label in zip(found, labels, strict=True):
        out.append(last[in_article])
        if label is not None:
            last[in_article] = label
    return out


def extract_text(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Columns ``keep`` with ``text`` and ``n_chars`` for every row; null pages give an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("_html")]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(texts, pa.string()), sizes], [*keep, "text", "n_chars"]
            )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*keep).schema)
    return pages.select(*keep, F.col(html).alias("_html")).mapInArrow(extract, f"{fields}text string, n_chars bigint")
