"""Classify URLs against a list of canonical URL rules, using a blocked Bloom filter before an exact hash join.

Each URL is expanded into lookup keys for the rules that could match it: its host or a parent domain, followed by its
path or a parent directory. The broadcast filter discards nearly all of these map-side. Only the possible hits are
shuffled and joined with the rules, which removes the false positives. A second filter, built from the hosts that
matched a rule, lets pages on all other hosts skip the shuffle. Only built-in expressions are used.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from tableaudit.operators.skew import skew_join
from tableaudit.sources.frames import get_unused_column_name
from tableaudit.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
Canonicalizer = Callable[[Column], tuple[Column, Column]]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (A-Z lowercased) and the path (no query or fragment). Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def bare_host_and_path(url: Column) -> tuple[Column, Column]:
    """Like ``host_and_path``, but strip user info, port, trailing dot and repeated slashes. An empty path is ``/``."""
    host, path = host_and_path(url)
    bare_host = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    return bare_host, F.when(host == "", path).otherwise(
        F.regexp_replace(F.concat(F.lit("/"), path), "/+", "/")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    canonicalize: Canonicalizer = host_and_path,
    default_verdict: str = ALLOW,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Return every row of ``pages`` with its ``url``'s ``host`` and ``path``, the matching ``rule`` and a ``verdict``.

    ``rules`` has the columns ``rule``, a canonical host and path such as ``example.com/en/``, and ``verdict``. A rule
    matches its host and all subdomains. A rule ending in a slash matches by path prefix; otherwise the path must match
    exactly. The longest rule wins, then ``block`` over ``allow``, then the last in lexicographic order. If none matches,
    ``rule`` is null and the verdict is ``default_verdict``. Rules are canonicalized like URLs, and a bare host matches
    all its pages. A rule with no host, with a query or fragment, or with any other verdict raises an error.

    A null URL or one without ``://`` has an empty host and path and matches no rule. Rule rows containing a null are
    ignored, and rules are deduplicated. Duplicate pages are preserved. The four columns overwrite any with the same
    names, and empty input returns no rows. ``bits_per_key`` sizes the Bloom filter and does not affect the result.
    """
    canonical_rules = _canonicalize_rules(rules, canonicalize)
    host, path = canonicalize(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    lookup_keys = _generate_lookup_keys(parsed, canonical_rules)
    candidates = BlockedBloomFilter.of(
        canonical_rules, "rule", bits_per_key
    ).possible_hits(lookup_keys, "rule")
    hits = candidates.join(canonical_rules.hint("shuffle_hash"), "rule")

    match_col = get_unused_column_name(pages, "winner")
    precedence = F.struct(F.length("rule").alias("length"), "verdict", "rule")
    matched = materialize(
        hits.groupBy("url").agg(F.max(precedence).alias(match_col)), "matched-urls"
    )
    host_filter = BlockedBloomFilter.of(
        materialize(matched.select(host.alias("host")).distinct(), "matched-hosts"),
        "host",
    )
    # URLs compress so well that their size on disk could lead the planner to choose an oversized broadcast.
    joined = skew_join(
        host_filter.possible_hits(parsed, "host"), matched.hint("merge"), "url", "left"
    )
    classified = host_filter.certain_misses(parsed, "host").unionByName(
        joined, allowMissingColumns=True
    )
    rule = F.col(match_col)["rule"]
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default_verdict))
    return classified.withColumns({"rule": rule, "verdict": verdict}).drop(match_col)


def _canonicalize_rules(rules: DataFrame, canonicalize: Canonicalizer) -> DataFrame:
    """Validate the rules, canonicalize them like URLs and return one row per rule."""
    raw_rule = F.trim("rule")
    as_url = F.when(raw_rule.rlike(r"^[A-Za-z][\w+.-]*://"), raw_rule).otherwise(
        F.concat(F.lit("://"), raw_rule)
    )
    host, path = canonicalize(as_url)
    is_valid = (
        (host != "") & ~raw_rule.rlike("[?#]") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    error_msg = F.format_string(
        "a rule needs a host, no query, and allow or block: %s %s", "verdict", "rule"
    )
    rule = F.when(
        is_valid, F.concat(host, F.when(path == "", "/").otherwise(path))
    ).otherwise(F.raise_error(error_msg))
    by_rule = (
        rules.select("rule", "verdict")
        .dropna()
        .withColumn("rule", rule)
        .groupBy("rule")
    )
    return materialize(by_rule.agg(F.max("verdict").alias("verdict")), "listed-urls")


def _generate_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each ``url`` into every ``rule`` that could match it, up to the rules' maximum domain and path depth."""
    max_labels, max_path_depth = rules.agg(
        F.max(_count_occurrences(F.substring_index("rule", "/", 1), ".") + 1),
        F.max(_count_occurrences("rule", "/")),
    ).first()
    n_labels = F.least(_count_occurrences("host", ".") + 1, F.lit(max_labels or 1))
    path_depth = F.least(_count_occurrences("path", "/"), F.lit(max_path_depth or 0))
    domains = F.transform(
        F.sequence(F.lit(1), n_labels),
        lambda count: _substring_index("host", ".", -count),
    )
    paths = F.transform(
        F.sequence(F.lit(0), path_depth),
        lambda count: F.when(count == 0, F.col("path")).otherwise(
            F.concat(_substring_index("path", "/", count), F.lit("/"))
        ),
    )
    by_path = urls.select("url", domains.alias("domains"), paths.alias("paths"))
    by_path = by_path.select(
        "url", "domains", F.explode(F.array_distinct("paths")).alias("path")
    )
    by_domain = by_path.select("url", F.explode("domains").alias("domain"), "path")
    return by_domain.select("url", F.concat("domain", "path").alias("rule"))


def _count_occurrences(text: Column | str, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _substring_index(col_name: str, separator: str, count: Column) -> Column:
    return F.call_function("substring_index", F.col(col_name), F.lit(separator), count)
