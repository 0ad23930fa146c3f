"""Allow or block web pages using URL rules, falling back to host reputation when no rule matches.

Reputation propagates over the host link graph as personalised PageRank. Trust flows from trusted seeds along
links (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004). Distrust flows from blocked seeds in reverse,
to the hosts that link to spam (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

import re
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.steps import checkpoint_and_release_shuffle
from fleetmeter.llm.tables import read_text_table
from fleetmeter.operators.joins import prepare_lookup
from fleetmeter.operators.lineage import materialize
from fleetmeter.sources.tables import create_literal_df

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# A host becomes a blocked seed if its name contains any of these as a whole word.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "xxx")

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    max_distrust: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return host, path, `rule`, `verdict` and the host's `trust` and `distrust` for each (page_id, url, html) row.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the page's. The
    longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    distrust exceeds both `max_distrust` and its trust.

    A host's trust seed weight is the fraction of its pages that rules allow, and its distrust seed weight is the
    fraction they block. A host name with a spam word is seeded with distrust 1 and trust 0. See propagate_trust
    for how the scores are computed.

    A URL that is null or lacks "://" has an empty host and path and no reputation, and is blocked. Null html has
    no links, and rules with a null field are ignored. Every row is counted and evaluated regardless of its id.
    Other columns are ignored.
    """
    host_and_path = F.coalesce(F.regexp_extract("url", "(?s)://([^?#]*)", 1), F.lit(""))
    linked_hosts = F.transform(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN)), _lower_ascii
    )
    parsed_pages = materialize(
        pages.select(
            "page_id",
            _lower_ascii(F.substring_index(host_and_path, "/", 1)).alias("host"),
            F.regexp_extract(host_and_path, "(?s)/.*", 0).alias("path"),
            F.array_distinct(linked_hosts).alias("linked"),
        )
    )
    # Materialize here so that pages are counted per host map-side instead of in this join's shuffle.
    pages_with_rules = materialize(_with_rules(parsed_pages.drop("linked"), rules))
    links = parsed_pages.select(
        F.col("host").alias("source"), F.explode("linked").alias("target")
    )
    scores = propagate_trust(
        links.filter(F.col("source") != ""),
        _compute_trust_seeds(pages_with_rules, spam_words),
        damping,
        tolerance,
    )
    is_distrusted = (F.col("host") == "") | (
        F.col("distrust") > F.greatest(F.lit(max_distrust), "trust")
    )
    return (
        pages_with_rules.join(prepare_lookup(scores), "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)),
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Propagate `trust` and `distrust` from `seeds` (host, trust, distrust) over `links` (source, target).

    Each reachable host's score is its seed weight plus `damping` times its neighbours' contributions. Trust is split
    evenly over outgoing links, distrust over incoming links. This is personalised PageRank in units of one seed, so
    thresholds are independent of graph size. Duplicate links count once and self-loops are ignored. Each iteration
    propagates only the previous iteration's delta, until the total mass that further iterations could add across
    all hosts is below `tolerance` for both scores.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0."
        )
    edges = checkpoint_and_release_shuffle(
        links.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
        .selectExpr(
            "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, receiver)"
        )
    )
    degrees = checkpoint_and_release_shuffle(
        edges.groupBy("kind", "host").agg(F.count("*").alias("degree"))
    )

    seed_masses = seeds.selectExpr(
        "host", "stack(2, 'trust', trust, 'distrust', distrust) AS (kind, mass)"
    )
    deltas = [checkpoint_and_release_shuffle(seed_masses.filter(F.col("mass") > 0))]
    while _remaining_mass_bound(deltas[-1], damping) >= tolerance:
        # With both join sides materialized, Spark can split a high-degree host's skewed edges across tasks.
        deltas_with_degree = checkpoint_and_release_shuffle(
            deltas[-1].join(degrees, ["kind", "host"])
        )
        deltas.append(
            checkpoint_and_release_shuffle(
                edges.join(deltas_with_degree, ["kind", "host"])
                .groupBy(F.col("receiver").alias("host"), "kind")
                .agg(F.sum(damping * F.col("mass") / F.col("degree")).alias("mass"))
            )
        )
    scores = (
        reduce(DataFrame.unionByName, deltas)
        .groupBy("host")
        .pivot("kind", ["trust", "distrust"])
    )
    return scores.agg(F.round(F.sum("mass"), 12)).fillna(0.0)


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page."""
    return evaluate_urls(
        read_text_table(spark, data_dir, "pages"),
        create_literal_df(spark, RULES, RULE_SCHEMA),
    )


def _remaining_mass_bound(deltas: DataFrame, damping: float) -> float:
    """Return an upper bound on the trust or distrust mass that propagating `deltas` can still add.

    Each iteration propagates at most `damping` times the mass of the previous one.
    """
    mass_by_kind = deltas.groupBy("kind").agg(F.sum("mass")).collect()
    return (
        max((mass for _, mass in mass_by_kind), default=0.0) * damping / (1 - damping)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict` to each page. Rules are looked up once per host."""
    rule_name = F.concat("domain", "path")
    rule_struct = F.struct(
        F.length(rule_name),
        F.col("verdict") == BLOCK,
        rule_name.alias("rule"),
        "path",
        "verdict",
    )
    rules = (
        rules.select(_lower_ascii(F.col("host")).alias("domain"), "path", "verdict")
        .dropna()
        .distinct()
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -n_labels)
                for n_labels in range(1, max_labels + 1)
            )
        )
    )
    rules_by_host = (
        pages.select("host")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .join(prepare_lookup(rules), "domain")
        .groupBy("host")
        .agg(F.collect_list(rule_struct).alias("rules"))
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    return (
        pages.join(prepare_lookup(rules_by_host), "host", "left")
        .withColumn("best", best_match)
        .select(*pages.columns, "best.rule", "best.verdict")
    )


def _compute_trust_seeds(
    pages_with_rules: DataFrame, spam_words: Sequence[str]
) -> DataFrame:
    pattern = f"(?<![a-z])(?:{'|'.join(map(re.escape, spam_words))})(?![a-z])"
    is_spam = F.col("host").rlike(pattern) & F.lit(bool(spam_words))
    allow_rate, block_rate = (
        F.count_if(F.col("verdict") == verdict) / F.count("*")
        for verdict in (ALLOW, BLOCK)
    )
    return (
        pages_with_rules.filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            F.when(is_spam, 0.0).otherwise(allow_rate).alias("trust"),
            F.when(is_spam, 1.0).otherwise(block_rate).alias("distrust"),
        )
    )
