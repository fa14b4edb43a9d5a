"""Five-stage pipeline that turns raw documents into training shards. Each stage consumes the previous one's full output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve the input
schema, including extra columns, and all return empty output for empty input. Text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import decontamination, language_id, mixing, queries, simhash
from skyledger.workspace import new_scratch_path, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified, such as those with null text or no letters.

    The model is trained on rows that have a ``lang`` and are not held out. If there are none, all rows are dropped.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs.filter(~queries.is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item in ``sf_dir``. Null and empty texts are kept."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(
        docs, benchmark, "documents", queries.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, using each row up to three times with the same id. Drop rows with no words."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including duplicates and nulls. Overwrites columns of the same name."""
    return queries.shard_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
