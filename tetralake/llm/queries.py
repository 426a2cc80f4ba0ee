"""Queries that run each training-data operator on Parquet tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.llm import url_rules
from tetralake.llm.byte_bpe import ByteBpe
from tetralake.llm.curve_packing import pack_along_curve
from tetralake.llm.host_quality import evaluate_document_quality
from tetralake.llm.license_notices import find_notices
from tetralake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tetralake.llm.neighbour_graph import build_graph
from tetralake.llm.prefix_counts import prefix_token_counts
from tetralake.llm.repeated_passages import remove_repeated_passages
from tetralake.llm.token_stream import id_dtype
from tetralake.llm.training_shards import write_training_shards
from tetralake.operators.relational import skew_join, spread
from tetralake.sources.scratch import create_scratch_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 2
STATIC_URL_RULES = (
    url_rules.StaticRule("allow", "com"),
    url_rules.StaticRule("block", "example.com", "/en/"),
    url_rules.StaticRule("allow", "www.example.com", "/en/"),
    url_rules.StaticRule("block", "net", "/es/"),
    url_rules.StaticRule("block", "net", "/fr/"),
)
# Phrases whose exact matches are counted separately in the license report.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def training_shards(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    key: str = "epoch-0",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled binary shards and return the index of sequence locations."""
    bpe = ByteBpe(spark, get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    eos_id = bpe.vocabulary_size
    encoded_df = bpe.encode(_read_documents(spark, sf_dir), id_dtype(eos_id), eos_id)
    folder = output or create_scratch_folder(spark, "shards")
    return write_training_shards(
        encoded_df, folder, key, pad_id=eos_id, dtype=id_dtype(eos_id)
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and its source's reputation."""
    return evaluate_document_quality(_read_documents(spark, sf_dir), host="source")


def graph_neighbours(
    spark: SparkSession, sf_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Index all embeddings and find the `k` nearest neighbours for each ID divisible by `every`."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return build_graph(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % every == 0), k
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page URL using the static rules, falling back to mined rules."""
    pages_df = read_table(spark, sf_dir, "pages")
    mined_rules = url_rules.mine_block_rules(
        _label_urls(pages_df, read_table(spark, sf_dir, "labels"))
    )
    return url_rules.classify_urls(pages_df, mined_rules, STATIC_URL_RULES)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents at 0.8 word-bigram Jaccard similarity; mark the first of each as kept."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), SimilarityConfig(shingle_words=2)
    )


def token_counts(
    spark: SparkSession,
    sf_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count and how many characters fit within `limit` tokens."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    return prefix_token_counts(
        _read_documents(spark, sf_dir), tokenizer_path, limit
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.col("chars_within_budget").alias("chars_within_limit"),
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's license notices; `score` is the edit similarity of the best match."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    base_matches = F.filter(
        "notices", lambda x: (x.edits == 0) & x.phrase.isin(*BASE_PHRASES)
    )
    similarities = F.transform("notices", lambda x: 1 - x.edits / F.length(x.phrase))
    return find_notices(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        "notices",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the location of each piece."""
    return pack_documents(_read_documents(spark, sf_dir), tokenizer_dir).drop("ids")


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs_df` and return each piece with its token IDs and their CRC32 checksum."""
    pieces_df = pack_along_curve(
        docs_df, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words; return word counts and the remaining text's hash."""
    cleaned_df = remove_repeated_passages(
        _read_documents(spark, sf_dir).select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning hashes of the token IDs and decoded bytes."""
    bpe = ByteBpe(spark, get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return bpe.decode(bpe.encode(_read_documents(spark, sf_dir))).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "documents"))


def _label_urls(pages_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return `(url, blocked)` from static rules, falling back to labels for the path's doc ID."""
    host = url_rules.url_host("url")
    path = url_rules.url_path("url")
    urls_df = pages_df.select(
        "url",
        (
            url_rules.match_static_rule(host, path, STATIC_URL_RULES)["verdict"]
            == "block"
        ).alias("listed"),
        F.regexp_extract(path, r"/(\d+)", 1).try_cast("long").alias("doc_id"),
    )
    is_unwanted = F.bool_or(F.expr("quality = 0 OR toxic = 1")).alias("unwanted")
    joined_df = skew_join(
        urls_df, labels_df.groupBy("doc_id").agg(is_unwanted), ["doc_id"], "left"
    )
    return joined_df.select("url", F.coalesce("listed", "unwanted").alias("blocked"))
