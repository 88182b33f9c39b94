"""URL filtering with block and allow rules, where blocks propagate to every alias of a blocked URL.

Redirects and canonical links mark two URLs as the same page. Connected components over those edges find all aliases,
regardless of chain length or direction, so a link shortener or a mirror cannot bypass a rule. Only DataFrame
operations are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.llm.components import connected_components
from sheetmill.llm.text import ascii_lower, repartition_small_file
from sheetmill.operators.hot_keys import salted_join, with_group_totals
from sheetmill.runtime import broadcast_if_few_rows

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")

_QUOTE_PATTERN = "[\"']?"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"
_CANONICAL_LINK_PATTERN = rf"""(?i)<link(?=[^<>]*\srel\s*=\s*{_QUOTE_PATTERN}canonical\b)[^<>]*\shref\s*=\s*{_QUOTE_PATTERN}([^"'\s>]+)"""
_META_REFRESH_PATTERN = rf"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*{_QUOTE_PATTERN}refresh\b)[^<>]*\burl\s*=\s*{_QUOTE_PATTERN}([^"'\s>]+)"""
_TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|fbclid|gclid)=|^$"


def url_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to the rules matching its aliases.

    Aliases are extracted from the pages' HTML. The verdicts are written to ``output`` if given.
    """
    pages = repartition_small_file(spark.read.parquet(f"{data_dir}/pages.parquet"))
    verdicts = classify_urls(
        pages,
        build_rule_table(spark, BLOCKED_URLS, ALLOWED_URLS),
        extract_aliases(pages),
    )
    if output:
        verdicts.write.parquet(output)
    return verdicts


def build_rule_table(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Parse a short list of rules such as ``example.com/news/`` into ``host, path, verdict`` rows."""
    rules = [(*rule.partition("/"), "block") for rule in block] + [
        (*rule.partition("/"), "allow") for rule in allow
    ]
    rule_array = F.lit(
        [[host, slash + path, verdict] for host, slash, path, verdict in rules]
    )
    rules_df = spark.range(1, numPartitions=1).select(
        F.explode(rule_array.cast("array<array<string>>")).alias("rule")
    )
    return rules_df.select(
        *(
            F.col("rule")[i].alias(name)
            for i, name in enumerate(["host", "path", "verdict"])
        )
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url, target`` for each canonical link and meta refresh in ``html``, ignoring comments and scripts.

    Each target is resolved to an absolute URL with dot segments removed.
    """
    url, html, reference, target = map(F.col, ["url", "html", "reference", "target"])
    links = F.concat(
        *(
            F.regexp_extract_all(html, F.lit(pattern), 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    references = (
        pages.filter(html.rlike("(?i)canonical|refresh"))
        .select(
            url, F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "").alias("html")
        )
        .select(url, F.explode(links).alias("reference"))
        .withColumn("reference", F.replace(reference, F.lit("&amp;"), F.lit("&")))
    )
    origin = F.regexp_extract(url, "^.*?://[^/?#]*", 0)
    absolute_url = (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(
            reference.startswith("//"),
            F.concat(F.substring_index(url, "//", 1), reference),
        )
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(
            reference.startswith("?"), F.concat(origin, _extract_path(url), reference)
        )
        .when(reference.startswith("#"), url)
        .otherwise(
            F.concat(
                origin,
                F.lit("/"),
                F.regexp_extract(_extract_path(url), "/(.*/)", 1),
                reference,
            )
        )
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    path = F.array_join(
        F.aggregate(
            F.split(_extract_path(target), "/"),
            F.array().cast("array<string>"),
            resolve_segment,
        ),
        "/",
    )
    prefix, suffix = (
        F.regexp_extract(target, "^(.*?://[^/?#]*)[^?#]*(.*)", group)
        for group in (1, 2)
    )
    # The explode makes Spark evaluate the target once instead of inlining it at every use.
    targets = references.select(url, F.explode(F.array(absolute_url)).alias("target"))
    return targets.withColumn("target", F.concat(prefix, path, suffix))


def classify_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, blocked_alias`` for each ``page_id, url`` row.

    ``rules`` has ``host, path, verdict``. A rule matches its host and all subdomains by path prefix. The longest
    match takes precedence, and allow rules win ties. ``aliases`` has ``url, target``: HTTP redirects from a crawl log,
    the result of :func:`extract_aliases`, or both.

    A URL with no matching rule is blocked if a rule blocks any of its aliases, crawled or not; ``blocked_alias`` is
    then the first of those in sort order. An explicit allow always applies to the URL it matches, but does not
    propagate to aliases. URLs that differ only in scheme, fragment or tracking parameters normalize to one address. A
    null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed. Duplicate rows get the
    same result, empty input yields empty output, and other columns are ignored.
    """
    rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("verdict") == "allow").alias("allows"),
    )
    rules = broadcast_if_few_rows(rules)
    url = F.col("url")
    allows = F.col("allows")
    blocked_alias = F.col("blocked_alias")
    parsed_pages = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_path(url).alias("path"),
        _normalize_url(url).alias("address"),
    )

    components = connected_components(
        aliases.select(
            _normalize_url(url).alias("a"), _normalize_url(F.col("target")).alias("b")
        )
    )
    nodes = components.select(
        F.explode(F.array("node", "root")).alias("address"), "root"
    ).distinct()
    node_verdicts = nodes.join(_match_rules(nodes, rules), "address", "left").select(
        "address", "root", allows
    )
    first_blocked = F.min(F.when(~allows, F.col("address"))).alias("blocked_alias")
    alias_blocks = with_group_totals(
        node_verdicts, ["root"], [first_blocked], "address"
    ).filter(blocked_alias.isNotNull())

    decisions = (
        _match_rules(parsed_pages, rules)
        .unionByName(
            alias_blocks.select("address", blocked_alias), allowMissingColumns=True
        )
        .groupBy("address")
        .agg(*(F.max(name).alias(name) for name in ("rule", "allows", "blocked_alias")))
    )
    return salted_join(parsed_pages, decisions, ["address"], "page_id").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.coalesce(allows, blocked_alias.isNull()), "allow")
        .otherwise("block")
        .alias("verdict"),
        F.when(F.col("rule").isNull(), blocked_alias).alias("blocked_alias"),
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``address, rule, allows`` with the longest matching rule for each distinct address that has one."""
    url = F.concat(F.lit("://"), "address")
    labels = F.col("labels")
    rule = F.concat("domain", "prefix")
    domain_suffixes = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    return (
        addresses.select(
            "address",
            F.split(_extract_host(url), "[.]").alias("labels"),
            _extract_path(url).alias("path"),
        )
        .select("address", "path", F.explode(domain_suffixes).alias("domain"))
        .join(rules, "domain")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("address")
        .agg(
            F.max(
                F.struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
            ).alias("best")
        )
        .select("address", "best.rule", "best.allows")
    )


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def _extract_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and non-tracking query parameters, or null if it has no host."""
    parameters = F.split(F.regexp_extract(url, "://[^?#]*[?]?([^#]*)", 1), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    return F.concat(
        F.nullif(_extract_host(url), F.lit("")),
        _extract_path(url),
        F.rtrim(F.concat(F.lit("?"), query), F.lit("?")),
    )
