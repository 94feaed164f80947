"""Apply block and allow rules to URLs and their aliases, using only DataFrame functions.

Two URLs are aliases if they are in the same connected component of the undirected graph of
redirects and canonical links. URL comparison ignores the scheme, fragment and tracking parameters.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.literals import quoted
from txrisk.llm.components import with_roots
from txrisk.operators.joins import lookup_join
from txrisk.storage.scratch import materialize, scratch_scope

RULE_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|msclkid)="
# Comments and scripts are matched only to skip the tags inside them.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_TAG_PATTERN = r"""(?is)^link\b.*\srel\s*=\s*["']?canonical\b"""
_REFRESH_TAG_PATTERN = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. It is empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def _normalize_url(url: Column) -> Column:
    """Normalise a URL to its host, path and non-tracking query, or null if it has no host."""
    params = F.split(F.regexp_extract(url, _URL_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(filtered_params, "&"), F.lit(""))
    host = url_host(url)
    return F.when(host != "", F.concat_ws("?", F.concat(host, url_path(url)), query))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)$", "$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _resolve_link(link: Column, host: Column, path: Column) -> Column:
    """Resolve a link to an absolute URL using its page's host and path."""
    base_url = F.concat(F.lit("://"), host)
    merged_path = F.concat_ws("/", F.regexp_replace(path, "/[^/]*$", ""), link)
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(base_url, link))
        .when(link.startswith("?"), F.concat(base_url, path, link))
        .when(
            link.rlike("^[^#]"), F.concat(base_url, _remove_dot_segments(merged_path))
        )
    )


def _extract_declared_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        link = F.when(
            tag.rlike(_CANONICAL_TAG_PATTERN),
            F.regexp_extract(tag, _CANONICAL_TARGET_PATTERN, 1),
        )
        link = link.when(
            tag.rlike(_REFRESH_TAG_PATTERN),
            F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    return F.array_compact(
        F.transform(
            F.regexp_extract_all(html, F.lit(_LINK_TAG_PATTERN), 1), extract_target
        )
    )


def _build_alias_edges(
    parsed_pages: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    page_links = parsed_pages.select(
        "node", "host", "path", F.explode("links").alias("link")
    )
    target = _resolve_link(F.col("link"), F.col("host"), F.col("path"))
    edges = page_links.select("node", target.alias("url")).select(
        "node", _normalize_url(F.col("url"))
    )
    if redirects is not None:
        endpoints = (_normalize_url(F.col(name)) for name in ("from_url", "to_url"))
        edges = edges.union(redirects.select(*endpoints))
    return edges.toDF("node", "alias").filter("node != alias")


def _with_longest_matching_rule(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its longest matching ``rule`` and an ``allows`` flag.

    Each URL looks up the rule prefix lengths for its domains, then joins on its path truncated to
    those lengths. This avoids comparing it with every rule, however many rules a host has.
    """
    rules = rules.filter("host IS NOT NULL").select(
        url_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    [(max_depth, invalid_count)] = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)",
        "count_if(verdict IS NULL OR verdict NOT IN ('allow', 'block'))",
    ).collect()
    if invalid_count:
        raise ValueError("every rule's verdict must be 'allow' or 'block'")
    domains = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    url = F.concat(F.lit("://"), "node")
    url_parts = nodes.select(
        "node", url_host(url).alias("host"), url_path(url).alias("path")
    )
    url_parts = url_parts.selectExpr(
        "node", "path", f"explode(array_distinct({domains})) AS domain"
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("cuts")
    )
    candidates = lookup_join(
        url_parts, materialize(prefix_lengths), "domain"
    ).selectExpr(
        "node",
        "explode_outer(transform(cuts, n -> concat(domain, left(path, n)))) AS rule",
    )
    verdicts = (
        rules.filter("prefix = '' OR startswith(prefix, '/')")
        .groupBy(F.concat("domain", "prefix").alias("rule"))
        .agg(F.bool_or(F.col("verdict") == "allow").alias("allows"))
    )
    priority = F.when(
        F.isnotnull("allows"), F.struct(F.length("rule"), "allows", "rule")
    )
    return (
        lookup_join(candidates, materialize(verdicts), "rule")
        .groupBy("node")
        .agg(F.max(priority).alias("best"))
        .select("node", "best.rule", "best.allows")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str | None = "html",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_group``.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches its host and all subdomains by path prefix.
    The longest matching rule applies, and allow takes precedence on ties. A URL with no matching
    rule is blocked if a rule blocks one of its aliases and no rule allows any. Aliases come from
    the pages' canonical links and meta refresh redirects and from ``redirects`` (``from_url``,
    ``to_url``), and need not appear in ``pages``. ``alias_group`` is the group's first URL.

    Returns one row per input row, including duplicates and null ids. Other columns are ignored. A
    URL that is null or has no host has no rule and no aliases, and is allowed. Null HTML has no
    links, and long HTML is scanned without truncation.
    """
    url = F.col(quoted(url_column)).cast("string")
    html = (F.col(quoted(html_column)) if html_column else F.lit(None)).cast("string")
    with scratch_scope(pages.sparkSession) as persist_result:
        parsed_pages = persist_result(
            pages.select(
                F.col(quoted(id_column)).alias("id"),
                url_host(url).alias("host"),
                url_path(url).alias("path"),
                _normalize_url(url).alias("node"),
                _extract_declared_links(html).alias("links"),
            )
        )
        edges = materialize(_build_alias_edges(parsed_pages, redirects))
        nodes = parsed_pages.select("node").union(
            edges.select(F.explode(F.array("node", "alias")))
        )
        node_rules = materialize(_with_longest_matching_rule(nodes.dropna(), rules))
        components = materialize(with_roots(node_rules, edges))
        matches_by_root = components.filter("rule IS NOT NULL").groupBy("root")
        group_verdicts = materialize(
            matches_by_root.agg(F.bool_or("allows").alias("group_allows"))
        )
        node_verdicts = persist_result(lookup_join(components, group_verdicts, "root"))
    return lookup_join(parsed_pages.drop("links"), node_verdicts, "node").selectExpr(
        f"id AS {quoted(id_column)}",
        "host",
        "path",
        "rule",
        "if(coalesce(allows, group_allows, true), 'allow', 'block') AS verdict",
        "root AS alias_group",
    )
