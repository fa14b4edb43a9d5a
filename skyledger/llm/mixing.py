"""Mix sources to target weights, using pivotal sampling (dependent rounding) to choose integer copy counts.

All documents in a source have the same fractional expected copy count. Each step pairs two documents and randomly
transfers words between their fractional copies until one of them has an integer count (Deville and Tillé, 1998;
Srinivasan, 2001). This preserves the total word count and each document's expected share. The other document stays
unresolved (``open``), and unresolved documents are paired in a tree reduction until one per source remains.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import document_key, replicate_documents
from skyledger.llm.ordering import number_rows
from skyledger.llm.text import bind_once, word_count
from skyledger.operators.scaling.joins import join_lookup
from skyledger.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_FAN_IN = 64
_DRAW_BITS = 53


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    ``weights`` maps sources to weights; unlisted sources get zero. A sequence is assigned round-robin to the sources
    in sorted order, nulls last. The budget, ``budget_share`` times the total word count, is split by weight. Each
    source is capped at ``max_copies`` times its size, and any excess is redistributed.

    The last unresolved document in a source is rounded to the nearest whole copy, so the source misses its target
    by at most half that document's size. The plan is deterministic for the given rows and ``seed``.

    Null is treated as a regular source, and null ids are allowed. Null, empty and blank texts have size zero and
    get no copies. Texts are never truncated. Duplicate rows are all counted and split their copies evenly.
    Other columns are ignored, and empty input produces empty output.
    """
    allocation = _allocate_copies(documents, weights, budget_share, max_copies, seed)
    exploded = allocation.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    copies = F.floor((F.col("copies") + F.col("turn")) / F.col("rows"))
    return exploded.select(
        "key.doc_id",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus by replicating rows according to ``plan_mix``, preserving ids and all other columns."""
    allocation = _allocate_copies(documents, weights, budget_share, max_copies, seed)
    return replicate_documents(
        documents, document_key("source"), allocation.select("key", "copies")
    )


def _allocate_copies(
    documents: DataFrame,
    weights: Weights,
    budget_share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute the total ``copies`` for each ``key``, shared across its duplicate ``rows``."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_share, max_copies) < 0:
        raise ValueError(
            "there must be weights, and weights, budget_share and max_copies must not be negative"
        )
    doc_sizes = documents.select(
        document_key("source").alias("key"), "source", word_count("text").alias("size")
    )
    distinct_docs = materialize(
        doc_sizes.groupBy("key", "source", "size").agg(F.count("*").alias("rows"))
    )
    source_size = F.sum(F.col("size") * F.col("rows")).alias("source_size")
    sources = materialize(
        _with_source_weights(
            distinct_docs.groupBy("source").agg(
                source_size, F.count("*").alias("units")
            ),
            weights,
        )
    )
    total_words, max_docs_per_source = sources.agg(
        F.sum("source_size"), F.max("units")
    ).first()
    targets = sources.withColumn(
        "target",
        _target_word_count(sources, budget_share * (total_words or 0), max_copies),
    )

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("rows")
    ).otherwise(0.0)
    seeded_hash = F.xxhash64(F.lit(seed), "key")
    document = F.struct(
        "key",
        "size",
        "rows",
        "source_size",
        "target",
        F.floor(expected_copies).alias("copies"),
    )
    leaves = join_lookup(distinct_docs, targets, ["source"]).select(
        "source",
        F.pmod(seeded_hash, F.ceil(F.col("units") / _FAN_IN)).alias("node"),
        _rounding_entry(
            seeded_hash,
            (expected_copies - F.floor(expected_copies)) * F.col("size"),
            document,
        ).alias("open"),
    )
    resolved = _tree_pivotal_sample(
        leaves, math.ceil((max_docs_per_source or 0) / _FAN_IN)
    )
    extra_copy = (2 * F.col("words") > F.col("size")).cast("long")
    return resolved.select("words", "document.*").withColumn(
        "copies", F.col("copies") + extra_copy
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = number_rows(
        sources.withColumn("unnamed", F.col("source").isNull()), "unnamed", "source"
    )
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("position") % len(weights)).cast("int")
    ]
    return numbered.select(*sources.columns, round_robin_weight.alias("weight"))


def _target_word_count(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Allocate the budget by water-filling: raise words per unit weight until uncapped sources absorb the remainder."""
    word_cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        words_if_capped = F.when(is_capped, word_cap)
        weight_if_uncapped = F.when(~is_capped, F.col("weight"))
        capped_words, uncapped_weight = sources.agg(
            F.sum(words_if_capped), F.sum(weight_if_uncapped)
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return F.least(F.col("weight") * words_per_weight, word_cap)
        words_per_weight = next_words_per_weight


def _rounding_entry(
    seeded_hash: Column, residual_words: Column, document: Column
) -> Column:
    """Build a sampling entry from a document, its ``seeded_hash`` and the ``residual_words`` in its fractional copy.

    Entries sort by descending size, so the last unresolved document tends to be short.
    """
    sort_key = (-document["size"]).alias("turn")
    return F.struct(
        sort_key,
        seeded_hash.alias("lot"),
        residual_words.alias("words"),
        document.alias("document"),
    )


def _tree_pivotal_sample(entries: DataFrame, num_nodes: int) -> DataFrame:
    """Return all entries with ``words`` rounded to zero or the document size, except for the last one per source."""
    members, resolved_dfs = F.col("members"), []
    while True:
        initial_state = F.struct(
            members[0].alias("open"), F.slice(members, 1, 0).alias("settled")
        )
        tree_level = materialize(
            entries.groupBy("source", "node")
            .agg(F.sort_array(F.collect_list("open")).alias("members"))
            .select(
                "source",
                "node",
                F.aggregate(
                    F.slice(members, 2, F.size(members)), initial_state, _pivotal_step
                ).alias("outcome"),
            )
        )
        resolved_dfs.append(tree_level.select(F.inline("outcome.settled")))
        entries = tree_level.select(
            "source", F.floor(F.col("node") / _FAN_IN).alias("node"), "outcome.open"
        )
        if num_nodes <= 1:
            return reduce(DataFrame.union, resolved_dfs, entries.select("open.*"))
        num_nodes = math.ceil(num_nodes / _FAN_IN)


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Move words between the unresolved entry and ``challenger`` until the recipient is full or the donor is empty."""
    pivot = state["open"]
    max_gain = F.least(pivot["document"]["size"] - pivot["words"], challenger["words"])
    max_loss = F.least(
        challenger["document"]["size"] - challenger["words"], pivot["words"]
    )
    uniform_draw = (
        F.shiftrightunsigned(
            F.xxhash64(pivot["lot"], challenger["lot"]), 64 - _DRAW_BITS
        )
        / 2.0**_DRAW_BITS
    )
    ordered_pair = F.when(
        uniform_draw * (max_gain + max_loss) < max_loss, F.array(pivot, challenger)
    ).otherwise(F.array(challenger, pivot))

    def build_state(
        resolved: Column, resolved_words: Column, unresolved: Column
    ) -> Column:
        remaining_words = pivot["words"] + challenger["words"] - resolved_words
        resolved_entry = _rounding_entry(
            resolved["lot"], resolved_words, resolved["document"]
        )
        return F.struct(
            _rounding_entry(
                unresolved["lot"], remaining_words, unresolved["document"]
            ).alias("open"),
            F.concat(state["settled"], F.array(resolved_entry)).alias("settled"),
        )

    def transfer_words(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        capacity = recipient["document"]["size"].cast("double")
        reaches_capacity = pivot["words"] + challenger["words"] >= capacity
        return F.when(
            reaches_capacity, build_state(recipient, capacity, donor)
        ).otherwise(build_state(donor, F.lit(0.0), recipient))

    return bind_once(ordered_pair, transfer_words)
