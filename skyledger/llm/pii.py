"""Detect and redact personally identifiable information (PII) using weak supervision.

Patterns extract candidate spans, and regex, gazetteer and context labelers vote on them. Expectation-maximisation
over the votes for the whole corpus estimates each labeler's reliability. The resulting probabilistic labels train a
classifier on each span's text and context, so it can also score spans on which every labeler abstained.
"""

import json
import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    select_with_passthrough,
    is_sampled,
    restore,
    write_and_reload,
)
from skyledger.llm.pii_labelers import LABELERS, PATTERNS, match_by_kind, is_valid
from skyledger.llm.spans import byte_gaps
from skyledger.llm.text import bind_once, text_key
from skyledger.llm.weak_labels import LabelModel, fit_logistic
from skyledger.operators.scaling.joins import join_lookup
from skyledger.workspace import materialize

logger = logging.getLogger(__name__)

# Each PII kind has its own hashed feature space, so large weights for a common kind can't affect a rare one.
_FEATURES_PER_KIND = 2**13
_NUM_FEATURES = len(PATTERNS) * _FEATURES_PER_KIND

_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 40, 2

# Some labelers vote for only one class. With a non-uniform prior, unopposed votes alone would shift their reliability.
_UNIFORM_PRIOR = 0.5

# Soft label and (low) sample weight for spans on which every labeler abstains.
_PROBABILITY_UNVOTED = 0.2
_IMPORTANCE_UNVOTED = 0.02


def find_personal_data(
    documents: DataFrame, threshold: float = 0.6, max_examples: int = 20_000
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, which replaces each span in ``text`` with a tag such as ``<EMAIL>``.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets), ``is_base`` and ``probability``. Spans are
    sorted by kind and start. Valid e-mail addresses, IP addresses, card numbers and international phone numbers are
    base spans and are always included. Local phone numbers, social security numbers, secrets and names are included
    if their probability is at least ``threshold`` and they do not overlap a base span.

    Labeler reliabilities are estimated from all candidates; the classifier is trained on at most ``max_examples``.

    Null and empty texts have no spans and are returned unchanged. Texts are never truncated. Duplicate texts get
    identical results and count once in training. Ids are not used, and an empty input gives an empty result.
    """
    candidates = write_and_reload(
        _with_evidence(_extract_candidates(documents)), "candidates"
    )
    # There is at most one stratum per kind and vote pattern, which bounds the data collected and broadcast.
    strata = materialize(candidates.groupBy("kind", "votes").count())
    weights = _train_classifier(
        candidates, strata, _estimate_reliabilities(strata), max_examples
    )
    scored = candidates.withColumn("probability", _predict_probability(weights))
    is_predicted_pii = (
        F.col("valid").isNull()
        & ~F.col("overlaps_base")
        & (F.col("probability") >= threshold)
    )
    span = F.struct("kind", "start", "end", "is_base", "probability").alias("span")
    redaction = F.struct(
        "first_byte",
        "end_byte",
        F.concat(F.lit("<"), F.upper("kind"), F.lit(">")).alias("mark"),
    )
    spans_by_text = (
        scored.filter(F.col("is_base") | is_predicted_pii)
        .withColumn(
            "end_byte",
            F.max("end_byte").over(Window.partitionBy("key").orderBy("first_byte")),
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct(_kind_index(), span)))["span"].alias(
                "spans"
            ),
            F.sort_array(F.collect_list(redaction)).alias("cuts"),
        )
    )
    joined = join_lookup(
        select_with_passthrough(documents, key=text_key("text"), text=F.col("text")),
        materialize(spans_by_text),
        ["key"],
    )
    redacted = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(
        _redact_spans(F.col("text"), F.col("cuts"))
    )
    return restore(
        joined,
        documents,
        pii_spans=F.coalesce("spans", F.array()),
        redacted_text=redacted,
    )


def _estimate_reliabilities(strata: DataFrame) -> LabelModel:
    vote_counts = sorted(strata.select("votes", "count").collect())
    votes = np.array([votes for votes, _ in vote_counts]).reshape(-1, len(LABELERS))
    prior_model = LabelModel(
        np.array([labeler.reliability for labeler in LABELERS]), _UNIFORM_PRIOR
    )
    model = prior_model.fitted(votes, np.array([count for _, count in vote_counts]))
    for labeler, reliability in zip(LABELERS, model.reliabilities):
        logger.info(
            "%s is right in %.0f%% of its votes", labeler.name, 100 * reliability
        )
    return model


def _extract_candidates(documents: DataFrame) -> DataFrame:
    """Extract the leftmost matches of each pattern from each distinct text, with their offsets and context."""

    def extract_matches(kind: str, pattern: str) -> Column:
        search_text = (
            F.when(F.col("text").contains("@"), F.col("text"))
            if kind == "email"
            else F.col("text")
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all(search_text, F.lit(pattern), 0).alias("value"),
        )

    matches_by_kind = documents.select(
        "text",
        F.inline(F.array(*(extract_matches(*entry) for entry in PATTERNS.items()))),
    )
    gaps = match_by_kind(PATTERNS, lambda pattern: F.split("text", pattern)).alias(
        "gap"
    )
    segments = matches_by_kind.filter(F.size("value") > 0).select(
        text_key("text").alias("key"), "kind", "value", gaps
    )
    next_gaps = F.slice("gap", 2, F.size("value")).alias("following")
    matches = (
        segments.select(
            "key",
            "kind",
            F.posexplode(F.arrays_zip("value", "gap", next_gaps)).alias(
                "number", "match"
            ),
        )
        .filter(F.col("match.value").isNotNull())
        .select(
            *("key", "kind", "number", "match.value"),
            F.substring("match.gap", -_CHARACTERS_BEFORE, _CHARACTERS_BEFORE).alias(
                "before"
            ),
            F.substring("match.following", 1, _CHARACTERS_AFTER).alias("after"),
            (F.length("match.gap") + F.length("match.value")).alias("characters"),
            (F.octet_length("match.gap") + F.octet_length("match.value")).alias(
                "bytes"
            ),
        )
        .distinct()
    )
    match_window = Window.partitionBy("key", "kind").orderBy("number")
    end, end_byte = (
        F.sum(name).over(match_window).cast("int") for name in ("characters", "bytes")
    )
    start_offsets = {
        "start": end - F.length("value"),
        "first_byte": end_byte - F.octet_length("value"),
    }
    return matches.withColumns({"end": end, "end_byte": end_byte, **start_offsets})


def _with_evidence(candidates: DataFrame) -> DataFrame:
    is_base = F.coalesce("valid", F.lit(False))
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("start")) for order in (F.asc, F.desc)
    )
    overlaps_previous = F.max(F.when(is_base, F.col("end"))).over(asc_window) > F.col(
        "start"
    )
    overlaps_next = F.min(F.when(is_base, F.col("start"))).over(desc_window) < F.col(
        "end"
    )
    return candidates.withColumn("valid", is_valid()).select(
        *("key", "kind", "start", "end", "first_byte", "end_byte", "valid"),
        is_base.alias("is_base"),
        F.coalesce(overlaps_previous | overlaps_next, F.lit(False)).alias(
            "overlaps_base"
        ),
        F.array(*(labeler.vote() for labeler in LABELERS)).alias("votes"),
        _hashed_features().alias("features"),
    )


def _hashed_features() -> Column:
    def get_word_shape(text: Column) -> Column:
        letter_shape = F.regexp_replace(
            F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"
        )
        return F.substring(F.regexp_replace(letter_shape, "[0-9]+", "9"), 1, 8)

    def get_token(text_col: str, position: int) -> Column:
        return F.try_element_at(
            F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+|\p{N}+"), 0),
            F.lit(position),
        )

    raw_features = [
        F.col("valid"),
        F.lower("value"),
        get_word_shape(F.col("value")),
        F.least(F.length("value"), F.lit(65)),
        F.substring("value", 1, 4),
        get_token("value", 1),
        get_token("value", -2),
        get_token("value", -1),
        get_token("before", -1),
        get_token("before", -2),
        get_token("before", -3),
        get_word_shape(F.substring("before", -2, 2)),
        get_word_shape(F.col("after")),
    ]
    hashes = (
        F.pmod(F.hash(F.lit(i), feature), F.lit(_FEATURES_PER_KIND))
        for i, feature in enumerate(raw_features)
    )
    return F.array(
        *(_kind_index() * _FEATURES_PER_KIND + feature_hash for feature_hash in hashes)
    )


def _kind_index() -> Column:
    return F.array_position(F.lit(list(PATTERNS)), F.col("kind")).cast("int") - 1


def _train_classifier(
    candidates: DataFrame, strata: DataFrame, label_model: LabelModel, max_examples: int
) -> np.ndarray:
    """Fit a logistic regression on a stratified sample of the candidates and return its weights.

    Each stratum contributes about the same number of examples, so rare strata are learned despite any imbalance.
    Examples are weighted by their inverse sampling probability.
    """
    sampling_weight = F.greatest(
        F.col("count") * strata.count() / max_examples, F.lit(1.0)
    )
    span_hash = F.xxhash64("key", "kind", "start")
    examples = (
        candidates.join(
            F.broadcast(strata.withColumn("stands_for", sampling_weight)),
            ["kind", "votes"],
        )
        .filter(is_sampled(span_hash, 1 / F.col("stands_for")))
        .orderBy(span_hash)
        .select("features", "votes", "stands_for")
        .head(max_examples)
    )
    if not examples:
        return np.zeros(_NUM_FEATURES)
    features, votes, sample_weights = map(np.array, zip(*examples))
    has_votes = votes.any(axis=1)
    targets = np.where(
        has_votes, label_model.probabilities(votes), _PROBABILITY_UNVOTED
    )
    return fit_logistic(
        features,
        targets,
        sample_weights * np.where(has_votes, 1.0, _IMPORTANCE_UNVOTED),
        _NUM_FEATURES,
    )


def _predict_probability(weights: np.ndarray) -> Column:
    # A JSON string reaches the JVM in one Py4J call, whereas a list would need one call per weight.
    weight_array = F.from_json(
        F.lit(json.dumps(weights.round(4).tolist())), "array<double>"
    )
    log_odds = F.aggregate(
        "features", F.lit(0.0), lambda acc, feature: acc + weight_array[feature]
    )
    return 1 / (1 + F.exp(-log_odds))


def _redact_spans(text: Column, redactions: Column) -> Column:
    gaps = bind_once(
        text.cast("binary"),
        lambda text_bytes: byte_gaps(
            text_bytes, redactions["first_byte"], redactions["end_byte"]
        ),
    )
    return F.array_join(
        F.zip_with(
            gaps, redactions["mark"], lambda gap, tag: F.concat_ws("", gap, tag)
        ),
        "",
    )
