"""Queries that run each operator on a data directory's tables with production settings and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldcast.llm.decontamination import find_contamination
from fieldcast.llm.frames import read
from fieldcast.llm.jaccard_join import jaccard_join
from fieldcast.llm.licences import fit_licence_model, scan_licences
from fieldcast.llm.linking import with_components
from fieldcast.llm.packing import pack_sequences
from fieldcast.llm.repeats import remove_repeats
from fieldcast.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from fieldcast.llm.sharding import assign_shards, shard_for_key
from fieldcast.llm.text import SMALL_BATCH_CONF, utf8
from fieldcast.llm.token_counts import count_tokens
from fieldcast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from fieldcast.session import preferring

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKEN_LIMIT = 512

_NULL_CLUSTER_ID = -(1 << 63)


def _n_bytes() -> Column:
    return length(utf8()).cast("long")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, with a count and digest of those items."""
    return find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans as `kind:start:end`, with counts and a digest of known-pattern matches.

    A span covers the full match, so an assignment's span starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        rank = array_position(lit([*PATTERNS, RANDOM_KIND]), secret["kind"])
        span = concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return struct(
            secret["match_start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    return find_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard if one more shard were added."""
    records = read(spark, data_dir).select(
        "doc_id",
        (_n_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    shard_after_resize = shard_for_key("doc_id", SHARDS + 1).alias("grown_shard")
    return assign_shards(records, SHARDS).select(
        *records.columns, lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in `data_dir`, holding out a third of the IDs for testing."""
    return fit_toxicity(
        docs, read(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, predicted class, contributing terms and holdout flag."""
    docs = read(spark, data_dir)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    terms = array_join("terms", ",").alias("terms")
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, terms
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents by token count, with identical texts in separate bins. Assumes near-duplicates are already removed."""
    return pack_sequences(
        count_tokens(docs, tokenizer_path).withColumn("cluster", xxhash64(utf8()))
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a training sequence and offset, keeping near-duplicates in separate sequences.

    Texts without words have no near-duplicates and are clustered by text hash. Components with a null ID share one cluster.
    """
    docs = read(spark, data_dir)
    columns = "doc_id", "source", "n_tokens", xxhash64(utf8()).alias("text_hash")
    component = coalesce("component_id", lit(_NULL_CLUSTER_ID))
    cluster = when(col("n_shingles") > 0, component).otherwise(col("text_hash"))
    with preferring(spark, SMALL_BATCH_CONF):
        items = with_components(
            count_tokens(docs), jaccard_join(docs, with_links=False), *columns
        )
        return pack_sequences(items.withColumn("cluster", cluster))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence families found in each document and its highest-confidence notice."""
    docs = read(spark, data_dir)
    scored_notices = transform(
        "notices", lambda notice: struct(notice["confidence"], notice.alias("notice"))
    )
    scanned = scan_licences(docs, fit_licence_model(docs)).withColumn(
        "best", array_max(scored_notices)["notice"]
    )
    return scanned.select(
        "doc_id",
        size("notices").cast("long").alias("n_notices"),
        array_join("families", ",").alias("families"),
        *(
            col("best")[field].alias(field)
            for field in ("family", "paragraph", "confidence", "similarity")
        ),
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates and its link count."""
    return jaccard_join(read(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is duplicated in the corpus, with a digest of the remaining bytes."""
    return remove_repeats(read(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the token limit."""
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return count_tokens(read(spark, data_dir)).select(
        "doc_id", _n_bytes().alias("n_bytes"), "n_tokens", over_limit
    )
