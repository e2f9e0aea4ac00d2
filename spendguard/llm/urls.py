"""URL filters that follow redirects.

Rules name a host and a path prefix and allow or block it. Blocked sites often stay reachable
under other addresses, so pages that no rule names take the decision of their aliases: pages
connected by redirects and canonical links. Among aliases an explicit allow outweighs a block.

An address is first brought to the form that servers usually redirect to (no scheme, no ``www.`` or
``m.``, no fragment, ``.html`` or closing slash). Addresses with one such form are aliases outright;
canonical links and refresh redirects in the pages connect others. Rules judge the addresses that links
name as well, so a copy of a blocked page is blocked even if that page itself is not in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendguard.llm.components import connected_components
from spendguard.llm.storage import stored

#: host, path prefix, action
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, with A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_form(url: Column) -> Column:
    """The address under which a server usually answers; null for addresses without a host.

    ``www.`` and ``m.`` go only if a domain of two parts is left. Queries stay: they name pages, too.
    """
    host, query = host_of(url), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    short = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.[^.])", ""), short, query))


def _without_steps(path: Column) -> Column:
    """A path with ``.`` and ``..`` resolved."""
    parts = F.split(path, "/")
    last = F.element_at(parts, -1)
    up = lambda kept: F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))  # the first part, before the root, stays
    step = lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    kept = F.aggregate(parts, F.array().cast("array<string>"), step)
    return F.concat(F.array_join(kept, "/"), F.when(last.isin(".", ".."), "/").otherwise(""))


def _attribute(tag: Column, name: str) -> Column:
    """An attribute's value, in double, single or no quotes."""
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.concat(*[F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)])


def link_targets(html: Column) -> Column:
    """Addresses that a page names as its canonical form or refreshes to."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    is_canonical = lambda t: F.lower(_attribute(t, "rel")) == "canonical"
    is_refresh = lambda t: F.lower(_attribute(t, "http-equiv")) == "refresh"
    found = F.concat(
        F.transform(F.filter(tags, is_canonical), lambda t: F.trim(_attribute(t, "href"))),
        F.transform(F.filter(tags, is_refresh), lambda t: F.regexp_extract(_attribute(t, "content"), r"(?is)url\s*=\s*['\"]?([^'\"]*)", 1)),
    )
    return F.transform(found, lambda link: F.replace(link, F.lit("&amp;"), F.lit("&")))


def absolute(target: Column, url: Column) -> Column:
    """A link as a full address, relative to the page that holds it."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?):", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    page = F.regexp_extract(url, r"(?s)^([^?#]*)", 1)
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?") | target.startswith("#"), F.concat(page, target))
        .otherwise(F.concat(F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/"))), target))
    )
    before = F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1)
    return F.concat(before, _without_steps(path_of(full)), F.regexp_extract(full, r"(?s)^[^?#]*(.*)", 1))


def longest_rule(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host of ``hosts`` (column host, distinct) the rules of its domains, longest first.

    A host is looked up under each of its suffixes, so the number of rules does not matter.
    """
    labels = F.split("host", r"\.")
    suffix = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = hosts.select("host", F.explode(suffix).alias("domain")).join(rules, "domain")
    rule = F.struct((F.length("domain") + F.length("prefix")).alias("length"), F.concat("domain", "prefix").alias("rule"), "prefix", "action")
    return named.groupBy("host").agg(F.sort_array(F.collect_list(rule), asc=False).alias("rules"))


def _with_rule(addresses: DataFrame, fitting: DataFrame) -> DataFrame:
    """Adds the longest rule that fits each address (host, path) and its action; null if none does."""
    fits = F.filter("rules", lambda r: F.col("path").startswith(r["prefix"]))
    found = addresses.join(fitting, "host", "left").withColumn("fit", F.get(fits, F.lit(0)))
    return found.select(*addresses.columns, F.col("fit.rule").alias("rule"), F.col("fit.action").alias("action"))


def judged_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Decides for every page whether to crawl it.

    ``rules`` has domain, prefix and action (allow or block). A rule fits its domain and all
    subdomains if the path starts with its prefix; the longest wins. Returns one row per row of
    ``pages``: page_id, host, path, rule (null if none fits) and verdict. Pages that neither a
    rule nor an alias decides are allowed, as are null and malformed addresses.
    """
    url = F.col("url")
    parsed = stored(
        pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), usual_form(url).alias("form"), link_targets(F.col("html")).alias("links")),
        "url-pages",
    )
    links = parsed.where("form is not null").select("form", "url", F.explode("links").alias("link")).where("link <> ''")
    links = links.select("form", absolute(F.col("link"), url).alias("to"))
    links = stored(
        links.select("form", usual_form(F.col("to")).alias("target"), host_of(F.col("to")).alias("host"), path_of(F.col("to")).alias("path")).where("target is not null"),
        "url-links",
    )
    fitting = stored(longest_rule(parsed.select("host").unionByName(links.select("host")).distinct(), rules), "url-rules")
    alias = connected_components(links.select(F.col("form").alias("a"), F.col("target").alias("b"))).withColumnRenamed("node", "form")

    ruled = _with_rule(parsed.select("page_id", "host", "path", "form"), fitting)
    named = _with_rule(links.select(F.col("target").alias("form"), "host", "path"), fitting)
    grouped = lambda df: df.join(alias, "form", "left").withColumn("group", F.coalesce("component", "form")).drop("component")
    ruled = stored(grouped(ruled), "url-ruled")
    actions = ruled.select("group", "action").unionByName(grouped(named).select("group", "action"))
    decided = actions.where("action is not null and group is not null").groupBy("group").agg(F.min("action").alias("inherited"))  # allow sorts before block
    return ruled.join(decided, "group", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all ``pages`` under the standard rules."""
    rules = spark.createDataFrame(list(RULES), "domain string, prefix string, action string")
    return judged_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
