"""Allow or block URLs using static rules and association rules mined from labelled URLs.

Everything here is a DataFrame operation that runs in the JVM.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralake.operators.relational import tiled_join, skew_join
from tetralake.sources.scratch import Workspace, materialize

# Sentinel item for the blocked label in a basket. It cannot collide with a URL token.
_BLOCKED_ITEM = "=blocked"


@dataclass(frozen=True)
class StaticRule:
    """A `verdict` ('allow' or 'block') for the prefix `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or ''."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`), or ''."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Return sorted, distinct, lowercase alphabetic tokens prefixed with `host:` or `path:`."""

    def tokenize(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.sort_array(F.array_union(tokenize("host:", host), tokenize("path:", path)))


def match_static_rule(
    host: Column, path: Column, static_rules: Sequence[StaticRule]
) -> Column:
    """Return `(rule, verdict)` for the longest matching rule, or null. Ties go to the first."""

    def when_matches(rule: StaticRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), result)

    longest_first = sorted(static_rules, key=lambda rule: -len(rule.name))
    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    return F.coalesce(*map(when_matches, longest_first), no_match)


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 10,
    min_confidence: float = 0.9,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine token itemsets that predict a block from `(url, blocked)` rows using FP-growth.

    Returns `(tokens, confidence, support, token)`, where `token` is the rarest of `tokens` and is
    the rule's index key. The blocked URLs that a rule matches must make up at least `min_support`
    of all labelled URLs and number at least `min_urls`. Rules that only extend another are pruned.

    FP-growth enumerates every subset of a frequent basket. To limit that cost, tokens that always
    co-occur are mined as one item, and baskets that still exceed `basket_tokens` items are mined by
    level-wise joins. Results are unaffected: every rule is counted on all tokens of all URLs.

    Rows with a null URL or label are dropped, and the rest are deduplicated.
    """
    with Workspace() as workspace:
        examples = labelled_urls.select("url", "blocked").dropna().distinct()
        tokens = url_tokens(url_host("url"), url_path("url")).alias("tokens")
        with_ids = examples.select(
            F.monotonically_increasing_id().alias("row"), "blocked", tokens
        )
        examples = workspace.keep(with_ids)
        total = examples.count()
        min_count = max(min_urls, min_support * total)
        postings = examples.select(
            "row", "blocked", F.explode_outer("tokens").alias("token")
        )
        frequent_tokens = workspace.keep(_find_frequent_tokens(postings, min_count))
        baskets = workspace.keep(
            _build_baskets(postings, frequent_tokens, basket_tokens)
        )
        candidates = workspace.keep(
            _mine_candidate_rules(
                baskets.filter("NOT is_long"), min_count, min_confidence
            )
        )
        weighted_baskets = workspace.advance(
            baskets, _aggregate_duplicate_baskets(baskets)
        )
        candidate_counts = _aggregate_url_counts(
            _join_matching_baskets(candidates, weighted_baskets, frequent_tokens)
        )
        itemset_counts = reduce(
            DataFrame.union,
            _mine_itemsets_by_size(
                weighted_baskets, frequent_tokens, min_count, workspace
            ),
            candidate_counts,
        )
        blocked_count = F.col("blocks")
        metrics = (blocked_count / F.col("urls")).alias("confidence"), (
            blocked_count / total
        ).alias("support")
        scored = itemset_counts.filter(blocked_count >= min_count).select(
            "tokens", *metrics
        )
        rules = workspace.keep(
            scored.filter(F.col("confidence") >= min_confidence).distinct()
        )
        return materialize(
            _index_by_rarest_token(
                _expand_item_rules(
                    workspace.keep(_filter_minimal_rules(rules)), frequent_tokens
                ),
                frequent_tokens,
            )
        )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, static_rules: Sequence[StaticRule] = ()
) -> DataFrame:
    """Assign a verdict to each `(page_id, url)` row, given the output of `mine_block_rules`.

    Returns `page_id`, `host`, `path`, the matching static `rule`, `verdict`, and the matching
    `mined_rule` with the highest `confidence`, breaking ties by support. Static rules take
    precedence. Otherwise a URL is blocked if a mined rule matches and allowed if none does.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Long URLs are
    matched on all their tokens. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = parsed.withColumn("basket", F.array_join(url_tokens(host, path), " "))
    best_rules = _match_best_rules(urls.select("basket").distinct(), mined_rules)
    matched = skew_join(urls, best_rules, ["basket"], "left")
    static_match = match_static_rule(host, path, static_rules)
    mined_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    return matched.select(
        "page_id",
        "host",
        "path",
        static_match["rule"].alias("rule"),
        F.coalesce(static_match["verdict"], mined_verdict).alias("verdict"),
        "mined_rule",
        "confidence",
    )


def _find_frequent_tokens(postings: DataFrame, min_count: float) -> DataFrame:
    """Return `(token, urls, item)`, where `item` is the smallest token with the same set of URLs.

    URL sets are compared by their counts and a 128-bit digest.
    """
    counts = (F.count("*").alias("urls"), F.count_if("blocked").alias("blocks"))
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "row")).alias(salt) for salt in "ab")
    )
    by_token = postings.filter("token IS NOT NULL").groupBy("token")
    frequent_tokens = by_token.agg(*counts, digest.alias("digest")).filter(
        F.col("blocks") >= min_count
    )
    item = F.min("token").over(Window.partitionBy("urls", "blocks", "digest"))
    return frequent_tokens.select("token", "urls", item.alias("item"))


def _build_baskets(
    postings: DataFrame, frequent_tokens: DataFrame, size_threshold: int
) -> DataFrame:
    """Return `(items, blocked, is_long)` for each example that has a frequent token."""
    item_postings = skew_join(
        postings,
        frequent_tokens.filter("token = item").select("token"),
        ["token"],
        "semi",
    )
    items = F.sort_array(F.collect_list("token")).alias("items")
    baskets = item_postings.groupBy("row", "blocked").agg(items)
    return baskets.select(
        "items", "blocked", (F.size("items") > size_threshold).alias("is_long")
    )


def _aggregate_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Collapse identical baskets into one weighted row so each URL template is searched once."""
    count_exprs = (
        "1 AS urls",
        "int(blocked) AS blocks",
        "is_long AND blocked AS long_block",
    )
    return _aggregate_url_counts(baskets.selectExpr("items", *count_exprs), "items")


def _mine_candidate_rules(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth on `baskets` and return the antecedents of the block rules as `tokens`.

    Adding allowed URLs can only lower confidence, so any rule missed here must match a blocked
    URL outside these baskets.
    """
    # FP-growth rounds minSupport up to a count, so pass a slightly lower fraction.
    support = min(1.0, (min_count - 1e-6) / max(baskets.count(), 1))
    items = F.when(F.col("blocked"), F.array_append("items", _BLOCKED_ITEM)).otherwise(
        F.col("items")
    )
    fp_growth = FPGrowth(minSupport=support, minConfidence=min_confidence)
    rules = fp_growth.fit(baskets.select(items.alias("items"))).associationRules
    block_rules = rules.filter(F.col("consequent")[0] == _BLOCKED_ITEM)
    return block_rules.selectExpr("sort_array(antecedent) AS tokens")


def _mine_itemsets_by_size(
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    min_count: float,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield frequent itemsets from long blocked baskets level by level, counted over all baskets.

    Each token in an itemset must exclude an allowed URL that matches the other tokens. Otherwise
    the itemset and its supersets have at least the same confidence without it and would be pruned.
    """
    if baskets.filter("long_block").isEmpty():
        return
    is_candidate = F.col("long_block") & (F.col("blocks") >= min_count)
    allowed_count = F.col("urls") - F.col("blocks")
    singletons = baskets.withColumn("token", F.explode("items")).withColumn(
        "tokens", F.array("token")
    )
    itemsets = workspace.keep(_aggregate_url_counts(singletons).filter(is_candidate))
    while not itemsets.isEmpty():
        yield itemsets
        extendable = itemsets.filter(allowed_count > 0)
        next_token = F.explode(
            F.filter("items", lambda item: item > F.element_at("tokens", -1))
        )
        matching_baskets = _join_matching_baskets(
            extendable.select("tokens"), baskets, frequent_tokens
        ).withColumn("token", next_token)
        extended = _aggregate_url_counts(
            matching_baskets.withColumn(
                "tokens", F.array_append("tokens", F.col("token"))
            )
        )
        parents = extendable.select(
            F.col("tokens").alias("shorter"), allowed_count.alias("allowed_before")
        )
        with_parents = skew_join(
            _explode_rule_subsets(extended.filter(is_candidate)), parents, ["shorter"]
        )
        more_selective = with_parents.filter(
            allowed_count < F.col("allowed_before")
        ).groupBy(*itemsets.columns)
        itemsets = workspace.keep(
            more_selective.count().filter("count = size(tokens)").drop("count")
        )


def _join_matching_baskets(
    itemsets: DataFrame, baskets: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Join each itemset to the baskets that contain it, using its rarest token as the join key."""
    postings = baskets.withColumn("token", F.explode("items"))
    candidates = tiled_join(
        postings, _index_by_rarest_token(itemsets, frequent_tokens), "token"
    )
    return candidates.filter(F.size(F.array_except("tokens", "items")) == 0)


def _aggregate_url_counts(df: DataFrame, key: str = "tokens") -> DataFrame:
    """Sum `urls` and `blocks` per `key`, and flag groups that contain a long blocked URL."""
    sums = (F.sum(name).alias(name) for name in ("urls", "blocks"))
    return df.groupBy(key).agg(*sums, F.bool_or("long_block").alias("long_block"))


def _explode_rule_subsets(rules: DataFrame) -> DataFrame:
    """Explode each rule into one row per token, with the remaining tokens in `shorter`."""
    subset = F.array_remove("tokens", F.col("token")).alias("shorter")
    return rules.withColumn("token", F.explode("tokens")).select(*rules.columns, subset)


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that extend another rule by a single token."""
    subsets = _explode_rule_subsets(rules.select("tokens"))
    redundant = subsets.join(
        rules.select(F.col("tokens").alias("shorter")), "shorter", "semi"
    )
    return rules.join(redundant, "tokens", "anti")


def _expand_item_rules(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Expand each item-level rule into the Cartesian product of its items' tokens."""
    item_tokens = frequent_tokens.groupBy("item").agg(
        F.collect_list("token").alias("members")
    )
    postings = skew_join(
        rules.withColumn("item", F.explode("tokens")), item_tokens, ["item"]
    )
    expanded = postings.groupBy(*rules.columns).agg(
        F.collect_list("members").alias("choices")
    )
    max_rule_size = rules.agg(F.max(F.size("tokens"))).first()[0] or 1
    token_cols = [f"token_{i}" for i in range(max_rule_size)]
    for i, token_col in enumerate(token_cols):
        expanded = expanded.withColumn(token_col, F.explode_outer(F.get("choices", i)))
    tokens = F.sort_array(F.array_compact(F.array(*token_cols)))
    return expanded.withColumn("tokens", tokens).select(*rules.columns)


def _index_by_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    postings = skew_join(
        rules.withColumn("token", F.explode("tokens")), frequent_tokens, ["token"]
    )
    rarest_token = F.min_by("token", F.struct("urls", "token")).alias("token")
    return postings.groupBy(*rules.columns).agg(rarest_token)


def _match_best_rules(baskets: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Find each basket's best rule, testing only the candidates found in the inverted index."""
    rule_tokens = mined_rules.select(F.explode("tokens").alias("token")).distinct()
    keyed_baskets = baskets.withColumn("key", F.md5("basket"))
    postings = keyed_baskets.select(
        "key", F.explode(F.split("basket", " ")).alias("token")
    )
    # Keep only tokens used by a rule, so long URLs do not inflate downstream shuffles.
    postings_by_key = skew_join(postings, rule_tokens, ["token"], "semi").groupBy("key")
    pruned_baskets = postings_by_key.agg(F.collect_list("token").alias("present"))
    candidates = skew_join(
        pruned_baskets.withColumn("token", F.explode("present")), mined_rules, ["token"]
    )
    matches = candidates.filter(F.size(F.array_except("tokens", "present")) == 0)
    rule = F.struct(
        "confidence", "support", F.array_join("tokens", " ").alias("mined_rule")
    )
    best_rules = matches.groupBy("key").agg(F.max(rule).alias("surest"))
    return keyed_baskets.join(best_rules, "key").select(
        "basket", "surest.mined_rule", "surest.confidence"
    )
