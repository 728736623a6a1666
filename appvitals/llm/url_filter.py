"""Classify URLs with a curated rule list, falling back to association rules mined from labelled URLs.

FP-growth finds the token patterns that are frequent in blocked URLs. Each pattern is stored in an inverted index under
its rarest token, so a URL is checked only against the few patterns it could match. The index is used first to compute
each pattern's support and confidence over all labelled URLs, and then to apply the accepted rules. Frequent patterns
below the confidence threshold are extended one token at a time until no candidates remain.
"""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.columns import ascii_lower, row_key, text_or_empty
from appvitals.llm.urls import url_host, url_path, url_tokens
from appvitals.workspace import materialized, materialize_with_aggregates

ALLOW, BLOCK = "allow", "block"


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 10,
    min_confidence: float = 0.9,
    seed_tokens: int = 3,
    basket_tokens: int = 12,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> DataFrame:
    """Mine block rules as an inverted index with columns ``token``, ``pattern``, ``confidence`` and ``support``.

    A rule blocks URLs that contain every token in its pattern. It can combine any number of tokens from anywhere in
    a URL of any length. It must reach ``min_confidence``, and the blocked URLs it matches must number at least
    ``min_urls`` and make up at least ``min_support`` of all labelled URLs. Supersets of another rule are pruned, and
    tokens that occur in exactly the same URLs are represented in multi-token patterns by the one that sorts first.
    Input is deduplicated by URL and verdict, rows with a null in either are dropped, and empty input returns no
    rules. FP-growth runs on baskets of up to ``basket_tokens`` tokens and proposes patterns of up to ``seed_tokens``,
    which are then extended into longer ones; neither parameter affects the result.
    """
    if not 1 <= seed_tokens <= basket_tokens:
        raise ValueError("seed_tokens must lie between 1 and basket_tokens")
    examples = labelled.select(
        F.col(url_col).alias("url"), (F.col(verdict_col) == BLOCK).alias("blocked")
    )
    tokenized = (
        examples.dropna()
        .distinct()
        .select("blocked", url_tokens("url").alias("tokens"))
    )
    urls, (url_count,) = materialize_with_aggregates(
        tokenized.withColumn("example", F.monotonically_increasing_id()), F.count("*")
    )
    min_hits = max(1, min_urls, ceil(min_support * url_count))
    count_aggs = F.count_if("blocked").alias("hits"), F.count("*").alias("urls")
    is_frequent = F.col("hits") >= min_hits
    confidence = F.col("hits") / F.col("urls")
    is_confident = confidence >= min_confidence

    occurrences = urls.select("example", "blocked", F.explode("tokens").alias("token"))
    url_set_hash = F.bit_xor(F.xxhash64("example")).alias("holders")
    frequent_tokens = materialized(
        occurrences.groupBy("token").agg(*count_aggs, url_set_hash).filter(is_frequent)
    )
    # A token that is already a rule on its own is excluded from longer patterns.
    canonical_tokens = (
        frequent_tokens.filter(~is_confident)
        .groupBy("holders")
        .agg(F.min("token").alias("token"))
        .select("token")
    )
    singletons = frequent_tokens.select(
        "token", F.array("token").alias("pattern"), "hits", "urls"
    )
    frontier, (frontier_count,) = materialize_with_aggregates(
        singletons.join(canonical_tokens, "token"), F.count("*")
    )
    blocked_by_url = (
        occurrences.filter("blocked").join(frontier, "token").groupBy("example")
    )
    baskets = _build_baskets(
        blocked_by_url.agg(F.sort_array(F.collect_list("token")).alias("tokens")),
        seed_tokens,
        basket_tokens,
    )
    seeds = materialized(
        _mine_frequent_patterns(baskets, min_hits).filter(
            F.size("pattern").between(2, seed_tokens)
        )
    )

    rules = singletons.filter(is_confident)
    pattern_size = 2
    # A pattern of k tokens has k subpatterns of size k - 1, all of which must be in the frontier.
    while frontier_count >= pattern_size:
        proposed = (
            seeds.filter(F.size("pattern") == pattern_size)
            if pattern_size <= seed_tokens
            else _extend_patterns(frontier)
        )
        candidates, (has_candidates,) = materialize_with_aggregates(
            _prune_candidates(proposed, frontier, frequent_tokens), F.count("*") > 0
        )
        if not has_candidates:
            break
        match_counts = (
            _match_rules(urls, candidates)
            .groupBy("token", "pattern", "part_misses")
            .agg(*count_aggs)
        )
        # A token that removes no false positives cannot raise the confidence of any longer pattern either.
        improving = match_counts.filter(
            is_frequent & (F.col("urls") - F.col("hits") < F.col("part_misses"))
        ).drop("part_misses")
        scored, (frontier_count,) = materialize_with_aggregates(
            improving, F.count_if(~is_confident)
        )
        rules = rules.unionByName(scored.filter(is_confident))
        frontier = scored.filter(~is_confident)
        pattern_size = pattern_size + 1
    support = F.col("hits") / url_count
    return materialized(
        rules.select(
            "token", "pattern", confidence.alias("confidence"), support.alias("support")
        )
    )


def match_listed_rules(
    pages: DataFrame,
    listed_rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``key``, ``url``, ``rule`` and ``verdict`` for pages matching a listed rule; see :func:`classify_urls`."""
    host = ascii_lower(F.col("host"))
    path = text_or_empty("path")
    rules, (max_domain_labels,) = materialize_with_aggregates(
        listed_rules.filter(
            F.isnotnull("host") & F.col("verdict").isin(ALLOW, BLOCK)
        ).select(
            host.alias("domain"),
            path.alias("prefix"),
            F.concat(host, path).alias("rule"),
            "verdict",
        ),
        F.max(F.size(F.split("domain", r"\."))),
    )
    urls = _parse_urls(pages, id_col, url_col)
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -n - 1)
                for n in range(max_domain_labels or 1)
            )
        )
    )
    matches = (
        urls.withColumn("domain", F.explode(domains))
        .join(rules, "domain")
        .filter(F.startswith("path", "prefix"))
    )
    longest_matches = matches.groupBy("key", "url").agg(
        F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best")
    )
    return longest_matches.select("key", "url", "best.rule", "best.verdict")


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, listed ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    ``listed_rules`` has columns ``host``, ``path`` and ``verdict``. A listed rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match wins, with ties resolved in favour of block. If no
    listed rule matches, a URL is blocked when it contains every token of a rule in ``mined_rules`` (from
    :func:`mine_block_rules`) and allowed otherwise. Null or malformed URLs have an empty host and path and are
    allowed. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.

    Both rule tables are materialized, so Spark broadcasts them if their actual size allows and splits skewed keys
    otherwise.
    """
    urls = _parse_urls(pages, id_col, url_col)
    best_rule = F.max(F.struct("confidence", "support", "pattern"))
    mined_matches = _match_rules(
        urls.select("key", url_tokens("url").alias("tokens")), mined_rules
    )
    joined = urls.join(
        match_listed_rules(pages, listed_rules, id_col, url_col).drop("url"),
        "key",
        "left",
    ).join(mined_matches.groupBy("key").agg(best_rule.alias("mined")), "key", "left")
    return joined.select(
        F.col("key.id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(F.isnotnull("mined"), BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        F.array_join("mined.pattern", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _build_baskets(urls: DataFrame, seed_tokens: int, basket_tokens: int) -> DataFrame:
    """Split each URL's ``tokens`` into baskets of ``items`` such that any ``seed_tokens`` of them share a basket.

    FP-growth's cost doubles with each item in a frequent basket, so the tokens are split into short chunks and each
    combination of ``seed_tokens`` chunks forms a basket. A typical URL needs only one basket.
    """
    chunk_size = basket_tokens // seed_tokens
    chunk_count = F.greatest(
        F.ceil(F.size("tokens") / chunk_size), F.lit(seed_tokens)
    ).cast("int")
    baskets = urls.select(
        "tokens", F.array().cast("array<string>").alias("items"), F.lit(-1).alias("run")
    )
    for remaining in range(seed_tokens, 0, -1):
        exploded = baskets.select(
            "tokens",
            "items",
            F.explode(F.sequence(F.col("run") + 1, chunk_count - remaining)).alias(
                "run"
            ),
        )
        baskets = exploded.withColumn(
            "items",
            F.concat(
                "items", F.slice("tokens", F.col("run") * chunk_size + 1, chunk_size)
            ),
        )
    return baskets.select("items")


def _mine_frequent_patterns(baskets: DataFrame, min_baskets: int) -> DataFrame:
    materialized_baskets, (basket_count,) = materialize_with_aggregates(
        baskets, F.count("*")
    )
    if basket_count < min_baskets:
        return baskets.sparkSession.createDataFrame([], "pattern array<string>")
    model = FPGrowth(minSupport=(min_baskets - 0.5) / basket_count).fit(
        materialized_baskets
    )
    return model.freqItemsets.select(F.sort_array("items").alias("pattern"))


def _extend_patterns(patterns: DataFrame) -> DataFrame:
    """Merge each pair of sorted patterns that differ only in their last token (the Apriori join step)."""
    prefix = F.slice("pattern", 1, F.size("pattern") - 1)
    last_token = F.element_at("pattern", -1)
    split_patterns = patterns.select(prefix.alias("stem"), last_token.alias("last"))
    pairs = split_patterns.join(
        split_patterns.withColumnRenamed("last", "added"), "stem"
    ).filter(F.col("last") < F.col("added"))
    return pairs.select(F.concat("stem", F.array("last", "added")).alias("pattern"))


def _prune_candidates(
    proposed: DataFrame, frontier: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Keep the patterns whose subpatterns with one token removed are all in ``frontier`` (the Apriori prune step).

    Adds each pattern's rarest ``token`` and ``part_misses``, the fewest allowed URLs matched by any such subpattern.
    """
    subpatterns = frontier.select(
        F.col("pattern").alias("part"), (F.col("urls") - F.col("hits")).alias("misses")
    )
    rarest_token = F.min(F.struct("urls", "token"))["token"]
    return (
        proposed.withColumn("token", F.explode("pattern"))
        .withColumn("part", F.array_remove("pattern", F.col("token")))
        .join(subpatterns, "part")
        .join(frequent_tokens, "token")
        .groupBy("pattern")
        .agg(
            rarest_token.alias("token"),
            F.min("misses").alias("part_misses"),
            F.count("*").alias("parts"),
        )
        .filter(F.col("parts") == F.size("pattern"))
        .drop("parts")
    )


def _parse_urls(pages: DataFrame, id_col: str, url_col: str) -> DataFrame:
    return pages.select(
        row_key(id_col, url_col).alias("key"),
        F.col(url_col).alias("url"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )


def _match_rules(urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Join each row to every rule whose pattern is a subset of the row's ``tokens``."""
    candidates = urls.withColumn("token", F.explode("tokens")).join(rule_index, "token")
    return candidates.filter(F.size(F.array_except("pattern", "tokens")) == 0)
