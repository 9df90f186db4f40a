"""URL classification using allow and block rules, with host reputation as the fallback.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate has a prior centred on
the rate of its registered domain. The domain's prior is centred on the rate of its public suffix,
and the suffix's on the global rate. Each prior's strength is estimated from the variance between
groups with the same parent. Hosts with many labelled pages are therefore scored mostly on their own
data, while those with few or none are shrunk towards the parent rate.
"""

from collections.abc import Collection
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from courtbook.llm.rows import pack_rows, unpack_rows
from courtbook.operators.joins import join_summary
from courtbook.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For a production crawl, pass the Public Suffix List.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
    "wordpress.com",
)

# Prior strength as a pseudo-count of pages. The default applies with no sibling groups to compare.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

# Maximum number of labels in a DNS name.
_MAX_LABELS = 127


def url_host(url: Column | str) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host is the text after the first `://`, up to the next `/`, `?` or `#`.
    """
    host = coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL has no host."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    *,
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` to rows with a `url`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match wins, with ties broken by
    the longer host and then in favour of block. If no rule matches, a page is blocked when its
    host's bad-page rate exceeds `max_bad_rate` at the given `confidence` (see
    `compute_host_reputation`).

    Null URLs and URLs without `://` get an empty host and path and are classified normally. A null
    rule path is treated as empty, and rules without a host or verdict are ignored. Duplicate rows
    are preserved.
    """
    parsed = pack_rows(pages, host=url_host("url"), path=url_path("url"))
    reputation = compute_host_reputation(
        outcomes, pages, confidence=confidence, suffixes=suffixes
    )
    matches = _match_rules(parsed.select("host", "path").distinct(), rules)
    classified = join_summary(parsed, matches, ["host", "path"], "left").join(
        reputation, "host"
    )
    fallback_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    classified = classified.withColumn("verdict", coalesce("verdict", fallback_verdict))
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def compute_host_reputation(
    outcomes: DataFrame,
    pages: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each `host` in `pages` or `outcomes`.

    `outcomes` labels each `url` as `bad` or not. The result has one row per host with `domain`,
    `n_labelled`, `n_bad`, the posterior mean `bad_rate`, and `bad_rate_bound`, the lower credible
    bound at the given `confidence`. Null outcomes are ignored, and duplicates are counted each
    time. If there are no outcomes, every bound is 0.
    """
    bad = col("bad").cast("boolean").cast("long")
    unlabelled = pages.select("url", lit(None).cast("long"))
    hosts = (
        outcomes.select("url", bad.alias("bad"))
        .union(unlabelled)
        .groupBy(url_host("url").alias("host"))
        .agg(count("bad").alias("n"), coalesce(F.sum("bad"), lit(0)).alias("k"))
    )
    hosts = materialize(
        _with_suffix_and_domain(hosts, suffixes).withColumn("web", lit("")), "hosts"
    )

    def sum_by(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))

    n = col("n")
    k = col("k")
    prior = col("prior")
    rates = sum_by("web").withColumn(
        "bad_rate", when(n > 0, (k + 0.5) / (n + 1)).otherwise(0.0)
    )
    for parent, level in (("web", "suffix"), ("suffix", "domain"), ("domain", "host")):
        parent_rates = rates.select(parent, "n", "k", "bad_rate")
        parent_rates = parent_rates.toDF(parent, "parent_n", "parent_k", "prior")
        groups = materialize(
            join_summary(sum_by(level, parent), parent_rates, [parent]), level
        )
        strength = _estimate_prior_strength(groups)
        alpha = k + strength * prior
        beta = n - k + strength * (1 - prior)
        rates = groups.withColumn("bad_rate", alpha / (alpha + beta))

    bound = beta_lower_bound(alpha, beta, confidence).alias("bad_rate_bound")
    domain = col("domain.name").alias("domain")
    return rates.select(
        "host", domain, n.alias("n_labelled"), k.alias("n_bad"), "bad_rate", bound
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the value that a beta-distributed variable exceeds with probability `confidence`.

    Uses Paulson's cube-root approximation (1942). `confidence` must be at least 0.5. If a shape
    parameter is too small for the approximation, the bound is underestimated.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a = 1 / (9 * greatest(alpha, lit(1 / 9)))
    b = 1 / (9 * beta)
    slack = (1 - a) ** 2 - z**2 * a
    root = slack / ((1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * slack))
    return when(slack > 0, 1 - beta / (beta + alpha * root**3)).otherwise(0.0)


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior's pseudo-count using the beta-binomial method of moments.

    The excess of Pearson's chi-squared statistic over its degrees of freedom measures the
    overdispersion between groups with the same parent.
    """
    n, prior = col("n"), col("prior")
    dof = 1 - n / col("parent_n")
    residual = col("k") - n * col("parent_k") / col("parent_n")
    chi_squared = residual**2 / (n * prior * (1 - prior))
    moments = groups.filter(n > 0).agg(F.sum(chi_squared - dof), F.sum((n - 1) * dof))
    excess, total_weight = moments.first()
    if not total_weight:
        return DEFAULT_STRENGTH
    if excess <= 0:
        return MAX_STRENGTH
    # Round so the result does not depend on the order in which partitions are summed.
    return round(min(max(total_weight / excess - 1, MIN_STRENGTH), MAX_STRENGTH), 3)


def _last_labels(hostname: Column, n_labels: Column) -> Column:
    return call_function("substring_index", hostname, lit("."), -n_labels)


def _with_suffix_and_domain(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the longest public `suffix` and registered `domain`. An IP address is its own domain."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    n_suffix_labels = lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        candidates = [
            suffix for suffix in suffixes if suffix.count(".") + 1 == n_labels
        ]
        is_listed = substring_index(hostname, ".", -n_labels).isin(candidates)
        n_suffix_labels = when(is_listed, n_labels).otherwise(n_suffix_labels)
    is_ip = hostname.rlike(r"^[\d.]+$|^\[")
    suffix = when(is_ip, "").otherwise(_last_labels(hostname, n_suffix_labels))
    domain_name = when(is_ip, hostname).otherwise(
        _last_labels(hostname, n_suffix_labels + 1)
    )
    domain = struct(domain_name.alias("name"), suffix.alias("suffix"))
    return hosts.withColumns({"suffix": suffix, "domain": domain})


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching `rule` and its `verdict` for each `host` and `path` with a match.

    Each URL generates one path prefix per distinct rule path length on its domains. Both joins are
    therefore equi-joins, and the cost per URL scales with the number of distinct lengths rather
    than the number of rules.
    """
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
        "verdict",
    )
    prefix_lengths = rules.select(
        "rule_host", length("rule_path").alias("length")
    ).distinct()
    n_labels = least(size(split("host", r"\.")), lit(_MAX_LABELS))
    domains = transform(
        sequence(lit(1), n_labels), lambda n: _last_labels(col("host"), n)
    )
    rule = concat("rule_host", "rule_path")
    priority = struct(length(rule), length("rule_host"), "verdict", rule.alias("rule"))
    return (
        urls.withColumn("rule_host", explode(domains))
        .transform(join_summary, prefix_lengths, ["rule_host"])
        .withColumn("rule_path", left("path", "length"))
        .join(rules, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
