"""URL policy with decisions that follow redirects and canonical links.

A short list of host and path rules blocks or allows pages.  A page that no rule fits takes the
decision of the pages it is equivalent to: pages name a canonical address or redirect to one in
their html, and addresses that differ only in scheme, ``www.``, fragment, tracking parameters or
a final slash are one.  Equivalence is the connected components over these links.  An allowed
member keeps its whole group open, whatever else blocks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.components import connected_components
from ordersift.session import staged

# Host and path, and whether pages below them are blocked or allowed; the longest that fits wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*(?:&|$)"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as (rule, verdict), or null; of equal length, an allowing one first."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[1] == "allow")):
        name, slash, below = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + below))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """The address that equivalent spellings of a url share; null without a host."""
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    asked = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    asked = F.regexp_replace(asked, r"[?&]$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/$", ""), asked))


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")

    def take(done: Column, step: Column) -> Column:
        back = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(step == ".", done).when(step == "..", back).otherwise(F.concat(done, F.array(step)))

    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), take), "/")


def _decoded(link: Column) -> Column:
    """An attribute's value with its character references replaced, each once."""
    # Every piece but the first starts with an ampersand.
    pieces = F.split(link, "(?=&)")
    named = {"&amp;": "&", "&quot;": '"', "&apos;": "'", "&lt;": "<", "&gt;": ">"}

    def decode(piece: Column) -> Column:
        digits = F.regexp_extract(piece, "^&#([0-9]{1,5})(?![0-9]);?", 1)
        code = F.when(digits != "", F.conv(digits, 10, 16)).otherwise(F.regexp_extract(piece, "^&#[xX]([0-9a-fA-F]{1,4})(?![0-9a-fA-F]);?", 1))
        char = F.decode(F.unhex(F.lpad(code, 4, "0")), "UTF-16BE")
        out = F.when((code != "") & (F.length(code) <= 4), F.concat(char, F.regexp_replace(piece, "^&#[xX]?[0-9a-fA-F]+;?", ""))).otherwise(piece)
        for reference, value in named.items():
            out = F.when(F.startswith(piece, F.lit(reference)), F.concat(F.lit(value), F.substring(piece, len(reference) + 1, 1 << 30))).otherwise(out)
        return out

    return F.array_join(F.transform(pieces, decode), "")


def _absolute(link: Column, page: Column) -> Column:
    """A link found in a page, resolved against the page's own url; null if it leads to no page, like ``mailto:``."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    own = F.when(path_of(page) == "", "/").otherwise(path_of(page))
    path, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)", 1)
    below = F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.regexp_extract(own, r"(?s)^(.*/)", 1), path))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link))
        .when(F.startswith(link, F.lit("#")), page)
        .when(path == "", F.concat(site, own, rest))
        .otherwise(F.concat(site, _without_dots(below), rest))
    )


def judge_urls(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    rules: tuple[tuple[str, str], ...] = RULES,
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row.

    A fitting rule decides.  Without one, the page is allowed if any equivalent address is, else
    blocked if any is, else allowed.  Null urls and those without ``://`` have an empty host and
    path, fit no rule and are allowed.  ``rules`` is compiled into the plan, so keep it short.
    """
    link = F.col(html)
    found = staged(
        pages.select(
            F.col(page_id).alias("page_id"),
            F.col(url).alias("url"),
            F.filter(
                F.array(F.regexp_extract(link, CANONICAL, 1), F.regexp_extract(link, REFRESH, 1)), lambda x: x != ""
            ).alias("links"),
        ).select(
            "page_id",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            address(F.col("url")).alias("address"),
            F.filter(F.transform(F.transform("links", _decoded), lambda x: _absolute(x, F.col("url"))), lambda x: x.isNotNull()).alias("links"),
        ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)),
        "page-links",
    )
    targets = found.select("address", F.explode("links").alias("link")).select(
        "address", address(F.col("link")).alias("to"), matching_rule(host_of(F.col("link")), path_of(F.col("link")), rules).alias("own")
    )
    groups = connected_components(targets.select("address", "to"))
    decided = (
        found.select("address", "own.verdict")
        .union(targets.select("to", "own.verdict"))
        .where("verdict is not null and address is not null")
        .distinct()
        .join(groups.withColumnRenamed("node", "address"), "address", "left")
        .groupBy(F.coalesce("component", "address").alias("component"))
        .agg(F.min("verdict").alias("inherited"))  # "allow" comes before "block"
    )
    known = staged(decided, "group-verdicts")
    open_pages = (
        found.where("own is null")
        .join(groups.withColumnRenamed("node", "address"), "address", "left")
        .withColumn("component", F.coalesce("component", "address"))
        .join(known, "component", "left")
        .select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.coalesce("inherited", F.lit("allow")).alias("verdict"))
    )
    return found.where("own is not null").select("page_id", "host", "path", "own.rule", "own.verdict").union(open_pages)
