"""Finding benchmark passages in training texts with a broadcast hash set of the benchmark's word windows."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import select_with_passthrough, restore
from skyledger.llm.spans import covered, map_gaps, merge_spans
from skyledger.llm.text import bind_once, lower_ascii, null_to_empty, text_key
from skyledger.operators.scaling.joins import join_lookup, join_sparse_lookup
from skyledger.workspace import materialize

# Everything in ASCII but letters and digits parts words. Java looks listed characters up in one table, whereas it
# tests ranges one after the other.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_MAX_SET_BYTES = 64 * 2**20
_ENTRY_BYTES = 64
_MASK_BITS = 64


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    set_bytes: int = _MAX_SET_BYTES,
) -> DataFrame:
    """Mark where the ``text`` of documents repeats ``window`` words of a ``benchmark`` item (``item_id``, ``text``).

    Words are compared with A to Z lower-cased, and an item of fewer words is one window. Adds ``n_words``,
    ``hit_spans`` (in words), ``n_hit``, ``item_ids`` (sorted), ``contaminated`` and ``clean_text``, which lacks
    the hit words and the separators after them.

    The set of windows is measured before it is broadcast. One of more than ``set_bytes`` is cut into parts of
    that size, and the documents are scanned once for each. Only verified hits are shuffled.

    Null and empty texts have no words, so they neither hit nor are hit, and stay as they are. Texts of any length
    are read whole. Equal texts get equal results. An item with a null id hits, but is not listed in ``item_ids``.
    With an empty benchmark every document is clean.
    """
    hits = _find_window_matches(
        documents, _build_benchmark_windows(benchmark, window), set_bytes
    )
    items = (
        hits.select("key", F.explode_outer("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    found = materialize(merge_spans(hits).join(items, "key"))
    # Words are counted before the join, so that a caller who wants only figures never shuffles a text.
    n_words = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast("long")
    rows = join_lookup(
        select_with_passthrough(
            documents, text=F.col("text"), key=text_key("text"), n_words=n_words
        ),
        found,
        ["key"],
    )
    spans = F.coalesce("spans", F.array())
    return restore(
        rows,
        documents,
        n_words=F.col("n_words"),
        hit_spans=spans,
        n_hit=covered(spans),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.col("spans").isNotNull(),
        clean_text=_remove_word_spans(F.col("text"), F.col("spans")),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
) -> DataFrame:
    """Remove the contaminated ``"documents"``, or only the hit ``"spans"`` of their texts. The columns stay the same.

    Odd rows are judged as by ``mark_contamination``. Only texts that may have been hit are ever shuffled.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    found = materialize(
        merge_spans(
            _find_window_matches(
                documents, _build_benchmark_windows(benchmark, window), _MAX_SET_BYTES
            )
        )
    )
    marked = join_sparse_lookup(
        select_with_passthrough(documents, text=F.col("text"), key=text_key("text")),
        found,
        ["key"],
    )
    if remove == "documents":
        return restore(marked.filter(F.col("spans").isNull()), documents)
    return restore(
        marked, documents, text=_remove_word_spans(F.col("text"), F.col("spans"))
    )


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(
        lower_ascii(null_to_empty(text)), F.lit(_WORD_PATTERN), 0
    )


def _explode_windows(texts: DataFrame) -> DataFrame:
    """A row for each ``start`` at which ``length`` of the ``words`` follow, with their ``hash``."""
    last = F.size("words") - F.col("length")
    starts = texts.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    return starts.withColumn("hash", F.xxhash64(_window_words()))


def _window_words() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select("item_id", _tokenize("text").alias("words")).filter(
        F.size("words") > 0
    )
    return materialize(
        _explode_windows(
            items.withColumn("length", F.least(F.size("words"), F.lit(window)))
        )
        .groupBy("hash", "length", F.array_join(_window_words(), " ").alias("phrase"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _find_window_matches(
    documents: DataFrame, wanted: DataFrame, set_bytes: int
) -> DataFrame:
    """Where the ``wanted`` windows occur in each distinct text, as ``key``, ``start``, ``end`` and ``item_ids``."""
    entry_bytes = (
        _ENTRY_BYTES + F.octet_length("phrase") + F.octet_length(F.to_json("item_ids"))
    )
    total_bytes, lengths = wanted.agg(
        F.sum(entry_bytes), F.collect_set("length")
    ).first()
    parts = math.ceil((total_bytes or 1) / set_bytes)
    texts = documents.select(
        text_key("text").alias("key"), _tokenize("text").alias("words")
    )
    scanned = _explode_windows(
        texts.withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
    )
    # As an equality this would become part of the join key, and the phrase of every window would be built.
    verified = F.array_contains(F.array("phrase"), F.array_join(_window_words(), " "))

    def hits_in(part: int) -> DataFrame:
        hash_set = F.broadcast(
            wanted.filter(F.pmod("hash", F.lit(parts)) == part).drop("length")
        )
        return materialize(
            _merge_consecutive_matches(scanned.join(hash_set, "hash").filter(verified))
        )

    return reduce(DataFrame.union, map(hits_in, range(parts)))


def _merge_consecutive_matches(matches: DataFrame) -> DataFrame:
    """One span for matches at consecutive words. They cross the shuffle as bits, so a long passage is a few rows."""
    offset = F.col("start") % _MASK_BITS
    masks = matches.groupBy(
        "key", "length", "item_ids", (F.col("start") - offset).alias("base")
    ).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), offset)).alias(
            "mask"
        )
    )

    def without(neighbours: Column) -> Column:
        edges = F.col("mask").bitwiseAND(F.bitwise_not(neighbours))
        return F.filter(
            F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)),
            lambda bit: F.bit_get(edges, bit) == 1,
        )

    def span(first: Column, last: Column) -> Column:
        return F.struct(
            (F.col("base") + first).alias("start"),
            (F.col("base") + last + F.col("length")).alias("end"),
        )

    runs = F.zip_with(
        without(F.shiftleft("mask", 1)), without(F.shiftrightunsigned("mask", 1)), span
    )
    return masks.select("key", F.inline(runs), "item_ids")


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def kept(pieces: Column) -> Column:
        return map_gaps(
            spans["start"],
            spans["end"],
            F.size(pieces),
            lambda at, size: F.slice(pieces, at, size),
        )

    pieces = F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    lead = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    shortened = F.concat(lead, F.array_join(F.flatten(bind_once(pieces, kept)), ""))
    return F.when(spans.isNull(), text).otherwise(shortened)
