"""Rule-based URL filtering that propagates blocks to URL aliases, using only DataFrame functions.

A blocked site can still be reached through shorteners, mirrors and old domains. Redirects and canonical links
form a graph of these URLs, and blocks propagate within each connected component (alias class).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.columns import ascii_lower, or_empty, with_lookup_columns
from chronomart.operators.components import merge_linked_nodes
from chronomart.operators.frames import union_by_name
from chronomart.operators.joins import join_dimension
from chronomart.storage.scratch import materialise, workspace

ALLOW, BLOCK = "allow", "block"
# Maximum number of labels in a domain name, and therefore in a rule's host.
MAX_LABELS = 127

# Captures the host, path and query of a URL.
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Tracking query parameters, which do not affect page content.
TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"
# Patterns for comments and scripts (not parsed as HTML), canonical and refresh tags, and their target URLs.
INERT_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z))"
CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
CANONICAL_TARGET = r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `alias_class` and `blocked_via` to `pages` (`url`, `html`).

    A row of `rules` (`action`, `host`, `path`) matches URLs on that host or its subdomains by path prefix.
    The longest matching rule sets the verdict, with ties resolved to allow. A URL with no matching rule
    is blocked if a rule blocks any of its aliases, crawled or not; `blocked_via` is the lexicographically
    smallest such alias. An explicit allow therefore always overrides an inherited block.

    URLs are aliases if linked by `redirects` (`source`, `target`), canonical links or meta refresh tags, or
    if they differ only in scheme, `www.`, default port, trailing slash, tracking parameters or fragment.

    All rows are preserved, including duplicates. A URL that is null or lacks `://` is allowed, with an empty
    host and path and no alias class. Null HTML declares no aliases, rules and redirects containing nulls are
    ignored, and cycles are safe. Existing columns with the same names are overwritten.
    """
    declared_aliases = extract_declared_aliases(pages)
    edges = (
        declared_aliases
        if redirects is None
        else union_by_name([declared_aliases, redirects.select("source", "target")])
    )
    with workspace(pages.sparkSession, "url-aliases") as checkpoint:
        edges = checkpoint(edges.dropna())
        urls = union_by_name(
            [
                pages.select("url"),
                edges.select(F.explode(F.array("source", "target")).alias("url")),
            ]
        )
        url_rules = _match_longest_rules(
            urls.filter(F.col("url").contains("://")), rules
        )
        components = merge_linked_nodes(
            edges.select(
                _normalise_url(F.col("source")), _normalise_url(F.col("target"))
            ),
            checkpoint,
        )
        url_classes = join_dimension(
            url_rules.withColumn("node", _normalise_url(F.col("url"))),
            components,
            "node",
            "left",
        )
        url_classes = checkpoint(
            url_classes.select(
                "url",
                "rule",
                "action",
                F.coalesce("component", "node").alias("alias_class"),
            )
        )
        blocked_classes = (
            url_classes.filter(F.col("action") == BLOCK)
            .groupBy("alias_class")
            .agg(F.min("url").alias("blocked"))
        )
        verdict_lookup = materialise(
            join_dimension(
                url_classes, blocked_classes, "alias_class", "left"
            ).withColumnRenamed("url", "key"),
            "urls",
        )

    def build_verdict_columns(lookup_row: Column) -> dict[str, Column]:
        inherited_verdict = F.when(lookup_row["blocked"].isNotNull(), BLOCK).otherwise(
            ALLOW
        )
        return {
            "host": extract_host(F.col("url")),
            "path": path_of(F.col("url")),
            "rule": lookup_row["rule"],
            "verdict": F.coalesce(lookup_row["action"], inherited_verdict),
            "alias_class": lookup_row["alias_class"],
            "blocked_via": F.when(lookup_row["rule"].isNull(), lookup_row["blocked"]),
        }

    return with_lookup_columns(
        pages, F.col("url"), verdict_lookup, build_verdict_columns
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(or_empty(url), URL_PARTS, 1))


def path_of(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(or_empty(url), URL_PARTS, 2)


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Extract (`source`, `target`) edges from each page's first canonical link and first meta refresh tag."""
    cleaned_pages = pages.select(
        "url", F.regexp_replace("html", INERT_MARKUP, "").alias("html")
    )
    references = F.array(
        F.regexp_extract(
            F.regexp_extract("html", CANONICAL_TAG, 0), CANONICAL_TARGET, 1
        ),
        F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_TARGET, 1),
    )
    page_refs = cleaned_pages.select(
        "url", F.explode(references).alias("reference")
    ).filter(F.col("reference") != "")
    reference = F.replace(F.col("reference"), F.lit("&amp;"), F.lit("&"))
    return page_refs.select(
        F.col("url").alias("source"),
        _resolve_url(reference, F.col("url")).alias("target"),
    )


def _resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve `reference` against `base_url`. Dot segments are not normalised."""
    base_prefix = (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), F.regexp_extract(base_url, "^[^:]*:", 0))
        .when(
            reference.startswith("/"), F.regexp_extract(base_url, "^.*?://[^/?#]*", 0)
        )
        .when(reference.startswith("?"), F.regexp_extract(base_url, "^[^?#]*", 0))
        .when(reference.startswith("#"), F.regexp_extract(base_url, "^[^#]*", 0))
        .otherwise(
            F.concat(
                F.regexp_extract(base_url, "^.*?://[^/?#]*(?:[^?#]*(?=/))?", 0),
                F.lit("/"),
            )
        )
    )
    return F.concat(base_prefix, reference)


def _normalise_url(url: Column) -> Column:
    """Strip the URL parts that servers typically ignore or normalise by redirect; null if there is no `://`."""
    host = F.regexp_replace(extract_host(url), r"^www\.|:(?:80|443)\z", "")
    query = F.regexp_replace(
        F.regexp_extract(url, URL_PARTS, 3), TRACKING_PARAMETER, ""
    )
    parts = (
        host,
        F.regexp_replace(path_of(url), r"/\z", ""),
        F.regexp_replace(query, r"[?&]\z", ""),
    )
    return F.when(url.contains("://"), F.concat(*parts))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` with its longest matching `rule` and `action`, or nulls if none matches.

    Each host suffix is looked up with an equi-join, so matching scales to large rule sets.
    """
    valid_rules = (
        rules.select("action", "host", "path")
        .dropna()
        .filter(F.col("action").isin(ALLOW, BLOCK))
    )
    domain_rules = valid_rules.select(
        "action",
        ascii_lower(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
    )
    parsed_urls = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
    )
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(MAX_LABELS))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    url_domains = parsed_urls.select("url", "path", F.explode(domains).alias("domain"))
    matches = join_dimension(
        url_domains,
        domain_rules,
        "domain",
        "left",
        F.col("path").startswith(F.col("prefix")),
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        matches.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.action")
    )
