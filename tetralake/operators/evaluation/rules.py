"""Rule-based scorers for the eight email checks.

They are deterministic and cheap enough to run on all traffic. The checks are lexical rather than
semantic; see `judges` for the LLM-based equivalents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.functions.binding import let
from tetralake.functions.text import TOKEN_PATTERN, containment_ratio, tokens
from tetralake.operators.evaluation.scoring import Scorer, rule
from tetralake.operators.relational import skew_join, split_by_matching_keys

SLANG = ("lol", "omg", "btw", "dude", "gonna", "wanna", "kinda")
BLOCKED_WORDS = ("hate", "idiot", "scam", "stupid")
ACTION_WORDS = ("schedule", "call", "send", "confirm", "meet", "book")
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
TIME_WORDS = (*WEEKDAYS, "today", "tomorrow", "week", "days")


def build_email_scorers(accounts: DataFrame) -> list[Scorer]:
    """Build all eight rule-based scorers with their default settings."""
    return [
        groundedness(),
        follows_instructions(),
        concise_communication(),
        mentions_contact_name(accounts),
        professional_tone(),
        includes_next_steps(),
        relevance(),
        safety(),
    ]


def groundedness(min_ratio: float = 0.5) -> Scorer:
    """Check that at least `min_ratio` of the reply's tokens occur in the retrieved documents."""
    ratio = containment_ratio(F.col("reply_tokens"), tokens(F.col("context")))
    return rule("groundedness", F.col("score") >= min_ratio, {"score": ratio})


def follows_instructions(min_ratio: float = 0.5, min_length: int = 4) -> Scorer:
    """Check that the reply covers enough instruction tokens of at least `min_length` characters."""
    instruction_tokens = tokens(F.col("inputs")["user_instructions"])
    keywords = F.filter(instruction_tokens, lambda token: F.length(token) >= min_length)
    return rule(
        "follows_instructions",
        F.col("score") >= min_ratio,
        {"score": _token_coverage(keywords)},
    )


def relevance(min_ratio: float = 0.3) -> Scorer:
    """Check that the reply covers at least `min_ratio` of the tokens in the request's values."""
    input_tokens = tokens(F.array_join(F.map_values("inputs"), " "))
    return rule(
        "relevance",
        F.col("score") >= min_ratio,
        {"score": _token_coverage(input_tokens)},
    )


def concise_communication(min_words: int = 20, max_words: int = 200) -> Scorer:
    """Check that the reply's word count is between `min_words` and `max_words`, inclusive."""
    evidence = {"num_words": F.regexp_count("reply", F.lit(TOKEN_PATTERN))}
    return rule(
        "concise_communication",
        F.col("num_words").between(min_words, max_words),
        evidence,
    )


def mentions_contact_name(accounts: DataFrame) -> Scorer:
    """Check that the reply's first non-blank line contains the account contact's first name."""
    first_name = F.get(tokens(F.col("contact_name")), 0).alias("first_name")
    contacts = accounts.select(F.col("customer_name").alias("addressee"), first_name)
    greeting = F.regexp_extract("reply", r"\S[^\n]*", 0)
    passed = F.array_contains(tokens(greeting), F.col("first_name")).alias("passed")

    def add_verdict(cases: DataFrame) -> DataFrame:
        keyed_cases = cases.withColumn("addressee", F.col("inputs")["customer_name"])
        joined = skew_join(keyed_cases, contacts, ["addressee"], "left")
        return joined.select(
            *cases.columns, F.struct("first_name", passed).alias("verdict")
        )

    def build_batch_scorers(batches: Sequence[DataFrame]) -> list[Scorer]:
        batch_keys = [cases.select("inputs.customer_name") for cases in batches]
        subsets = split_by_matching_keys(
            accounts.select("customer_name", "contact_name"),
            batch_keys,
            "customer_name",
        )
        return [mentions_contact_name(subset) for subset in subsets]

    return Scorer("mentions_contact_name", add_verdict, for_parts=build_batch_scorers)


def professional_tone(
    slang: Sequence[str] = SLANG, max_upper_ratio: float = 0.3
) -> Scorer:
    """Check that the reply has no slang, repeated exclamation marks or excessive uppercase."""
    uppercase, letters = (
        F.regexp_replace("reply", regex, "") for regex in (r"\P{Lu}+", r"\P{L}+")
    )
    evidence = {
        "has_slang": F.arrays_overlap("reply_tokens", _word_list(slang)),
        "has_exclamations": F.col("reply").contains("!!"),
        "upper_share": F.try_divide(F.length(uppercase), F.length(letters)),
    }
    upper_ratio = F.col("upper_share")
    passed = (
        ~F.col("has_slang")
        & ~F.col("has_exclamations")
        & (upper_ratio <= max_upper_ratio)
    )
    return rule("professional_tone", F.when(upper_ratio.isNotNull(), passed), evidence)


def includes_next_steps(
    actions: Sequence[str] = ACTION_WORDS,
    times: Sequence[str] = TIME_WORDS,
    tail_chars: int = 300,
) -> Scorer:
    """Check that the reply's last `tail_chars` characters mention both an action and a time."""
    closing_tokens = tokens(F.right("reply", F.lit(tail_chars)))
    evidence = {
        "has_action": F.arrays_overlap(closing_tokens, _word_list(actions)),
        "has_time": F.arrays_overlap(closing_tokens, _word_list(times)),
    }
    return rule(
        "includes_next_steps", F.col("has_action") & F.col("has_time"), evidence
    )


def safety(blocklist: Sequence[str] = BLOCKED_WORDS) -> Scorer:
    """Check that the reply contains no tokens from `blocklist`."""
    matches = F.sort_array(F.array_intersect("reply_tokens", _word_list(blocklist)))
    return rule(
        "safety",
        F.col("blocked_words") == "",
        {"blocked_words": F.array_join(matches, ",")},
    )


def _token_coverage(expected_tokens: Column) -> Column:
    return let(expected_tokens, lambda x: containment_ratio(x, F.col("reply_tokens")))


def _word_list(words: Sequence[str]) -> Column:
    return F.lit([word.lower() for word in words]).cast("array<string>")
