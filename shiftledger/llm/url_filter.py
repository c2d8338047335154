"""Allow or block pages by URL, using only built-in Spark functions.

Explicit rules take precedence. Their verdicts also seed trust propagation over the link graph, which classifies the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.link_graph import PropagationConfig
from shiftledger.llm.tables import create_literal_table, stored, with_struct_fields
from shiftledger.llm.text import ascii_lower, null_to_empty
from shiftledger.operators.relational import add_pushdown_barrier, null_safe_join

# A host is seeded as blocked if its name contains one of these as a whole word.
SUSPECT_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Also matches comments and scripts, without capturing a host, so that links inside them are skipped.
_LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++))"""
)
_MAX_DNS_LABELS = 127


def parse_url_parts(url: Column | str) -> Column:
    """Parse a URL into the ASCII-lowercased ``host`` after the first ``://`` and the ``path`` up to ``?`` or ``#``.

    Both fields are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(null_to_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.struct(ascii_lower(host).alias("host"), path.alias("path"))


def extract_host_edges(pages_df: DataFrame) -> DataFrame:
    """Return an edge from the ``source`` host of each page (``url``, ``html``) to each ``target`` host it links to."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINK_HOST_PATTERN), 1)
    )
    edges_df = pages_df.select(
        parse_url_parts("url")["host"].alias("source"),
        F.explode(targets).alias("target"),
    )
    return edges_df.filter("source != '' AND target != ''").withColumn(
        "target", ascii_lower("target")
    )


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Rules written like ``example.net/en/`` as a table of ``host``, ``path`` and ``verdict``."""
    rules_by_verdict = {"allow": allow, "block": block}
    parsed_rules = [
        (rule.partition("/"), verdict)
        for verdict, rules in rules_by_verdict.items()
        for rule in rules
    ]
    rows = [
        (host, slash + path, verdict) for (host, slash, path), verdict in parsed_rules
    ]
    return create_literal_table(spark, rows, "host string, path string, verdict string")


def _match_url_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the best matching ``rule``, if any, per host and path. Each host joins the rules once, on its suffixes."""
    rules_df = rules_df.filter("host != '' AND verdict IN ('allow', 'block')")
    rules_df = rules_df.select(
        ascii_lower("host").alias("suffix"),
        null_to_empty("path").alias("start"),
        "verdict",
    )
    num_labels = F.least(F.size(F.split("host", r"\.")), F.lit(_MAX_DNS_LABELS))
    hosts_df = (
        urls_df.select("host")
        .distinct()
        .withColumn("labels", F.explode(F.sequence(F.lit(1), num_labels)))
    )
    matches_df = hosts_df.selectExpr(
        "host", "substring_index(host, '.', -labels) AS suffix"
    ).join(rules_df, "suffix")
    matches_df = null_safe_join(urls_df, matches_df, ["host"]).filter(
        F.startswith("path", "start")
    )
    rule = F.concat("suffix", "start")
    best_match = F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
        "winner"
    )
    return (
        matches_df.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _label_seed_hosts(urls_df: DataFrame, suspect_words: Sequence[str]) -> DataFrame:
    """Label the seed hosts for trust propagation.

    A host is blocked if its name contains a suspect word or rules block most of its URLs. Otherwise it is trusted
    if more of its URLs are allowed than blocked.
    """
    allowed_count, blocked_count = (
        F.count_if(F.col("verdict") == verdict) for verdict in ("allow", "block")
    )
    has_suspect_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(suspect_words)).cast("array<string>")
    )
    is_trusted = F.when(
        has_suspect_word | (2 * blocked_count > F.count("*")), False
    ).when(allowed_count > blocked_count, True)
    return urls_df.groupBy("host").agg(is_trusted.alias("trusted"))


def filter_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    edges_df: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Classify the ``url`` of each ``page_id``, using the rules and the host edges from :func:`extract_host_edges`.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), and the host's ``trust`` and
    ``distrust``. A rule matches its host and all subdomains by path prefix. The longest match wins, and block rules
    win ties. If no rule matches, ``rule`` is null and the host's scores determine the verdict.

    Every row gets a verdict, including duplicates; URLs without a host are allowed. Rules without a host or a verdict
    are ignored, and a rule without a path matches every path.
    """
    pages_df = with_struct_fields(
        pages_df.select("page_id", "url"), parse_url_parts("url")
    ).drop("url")
    urls_df = pages_df.select("host", "path").distinct()
    urls_df = null_safe_join(
        urls_df, _match_url_rules(urls_df, rules_df), ["host", "path"], "left"
    )
    urls_df = stored(urls_df, "ruled-addresses")
    host_scores_df = propagation.judge_hosts(
        add_pushdown_barrier(edges_df, "source", "target"),
        _label_seed_hosts(urls_df, suspect_words),
    )
    classified_df = null_safe_join(
        null_safe_join(pages_df, urls_df, ["host", "path"]),
        host_scores_df,
        ["host"],
        "left",
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("blocked"), "block").otherwise("allow")
    ).alias("verdict")
    classified_df = classified_df.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )
    return classified_df.fillna(0.0, ["trust", "distrust"])
