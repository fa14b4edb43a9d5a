"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    language_id,
    mixing,
    neighbours,
    pii,
    repeats,
    sharding,
    simhash,
    url_filter,
)
from skyledger.llm.frames import write_and_reload
from skyledger.llm.pii_labelers import BASE_PATTERNS
from skyledger.llm.spans import covered
from skyledger.llm.text import null_to_empty
from skyledger.llm.url_filter import ALLOW, BLOCK, Rule
from skyledger.sources.dataset import table_path
from skyledger.sources.folders import Folder

URL_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)
BENCHMARK_WINDOW = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16

# DuckDB SQL equivalent of ``benchmark_overlap``.
BENCHMARK_OVERLAP_SQL = (
    resources.files(__package__)
    .joinpath("benchmark_overlap.sql")
    .read_text(encoding="utf-8")
)

_SINGLE_SPLIT_BYTES = 2**27


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, rebalancing a single small file so that one task doesn't process all of it."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    location = Folder(spark, path)
    return (
        df.hint("rebalance")
        if location.is_file() and location.size_in_bytes() < _SINGLE_SPLIT_BYTES
        else df
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training, based on a checksum of its id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def shard_documents(documents: DataFrame, ids_only: bool = False) -> DataFrame:
    """Assign each document a ``shard`` and ``slot`` by source, language and size, and add verification columns.

    With ``ids_only``, ``doc_id`` is the only input column retained.
    """
    text_bytes = null_to_empty("text").cast("binary")
    metadata_cols = {name: F.col(name) for name in ("doc_id", "source", "lang")}
    metadata_cols |= {
        "size": F.length(text_bytes).cast("long") + 1,
        "text_crc32": F.crc32(text_bytes),
    }
    df = documents.select(
        F.struct("doc_id" if ids_only else "*"), *metadata_cols.values()
    ).toDF("kept", *metadata_cols)
    if ids_only:
        # Sharding scans its input three times, so materialize the metadata to avoid rereading the text.
        df = write_and_reload(df, "facts")
    sharded = sharding.assign_shards(
        df, ["source", "lang", "size"], SHARDS, then_by=["size", "text_crc32", "doc_id"]
    )
    added_cols = {
        "size": F.col("size"),
        "text_crc32": F.col("text_crc32"),
        # Shards are balanced by row count. Adding a shard would move every boundary, so ``grown_shard`` is null.
        "law": F.lit("rows"),
        "shard": F.col("shard"),
        "slot": F.col("slot"),
        "grown_shard": F.lit(None).cast("int"),
    }
    passthrough_cols = [
        F.col("kept")[name].alias(name)
        for name in df.schema["kept"].dataType.names
        if name.lower() not in added_cols
    ]
    return sharded.select(
        *passthrough_cols, *(column.alias(name) for name, column in added_cols.items())
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to templates learned from the rules and suspect hosts."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(
        pages, URL_RULES, url_filter.has_suspect_host("url")
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams shared with benchmark items, and hash those items' ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    serialized_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.mark_contamination(
        documents, benchmark, BENCHMARK_WINDOW
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(serialized_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    documents = read_corpus_table(spark, data_dir, "documents")
    clusters = simhash.cluster_near_duplicates(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes; return per-document counts and a hash of the remainder."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        covered(F.col("repeated_spans")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with per-kind counts and a hash of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pii_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_spans, BASE_PATTERNS),
        F.sha2(
            serialize_spans(F.filter("pii_spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards balanced by row count."""
    return shard_documents(
        read_corpus_table(spark, data_dir, "documents"), ids_only=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a ``SOURCE_WEIGHTS`` mixture, in at most three full ``copies``."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the ``held_out`` documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = language_id.train_language_model(documents.filter(~is_held_out()))
    predictions = language_id.identify_language(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
