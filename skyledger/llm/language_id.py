"""Two-stage language identification: predict the family, then the language by one-vs-one SVM voting within it.

All classifiers are linear and use hashed byte n-grams of the full text as features.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import select_with_passthrough, is_sampled, restore
from skyledger.llm.linear_svm import (
    NUM_FEATURES,
    SparseVector,
    margin,
    ngram_vector,
    train_svm,
)
from skyledger.llm.text import null_to_empty
from skyledger.operators.scaling.reuse import evaluate_once

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages, grouped by family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en is nb nl nn no sv",
    "indic": "hi mr ne",
    "malayic": "id ms",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk tr uz",
}

# Caps the model at 128 MiB, since it is broadcast to every executor.
_MAX_CLASSIFIERS = 2**27 // (4 * NUM_FEATURES)

# Each training text is augmented with excerpts of these lengths. Without them, accuracy on short texts is poor.
_EXCERPT_WORD_COUNTS = (1, 1, 2, 2, 3, 5, 8, 20)

# Maps a text that lies on a classifier's margin to a confidence of 98%.
_SIGMOID_SCALE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, with one-vs-rest classifiers for families and one-vs-one classifiers within each family."""

    members: Mapping[str, list[str]]
    family_machines: Mapping[str, np.ndarray]
    pair_machines: Mapping[tuple[str, str], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and its score: the family confidence times its lowest pairwise confidence."""
        if not self.members or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = ngram_vector(text)
        margins = {
            family: margin(weights, vector)
            for family, weights in self.family_machines.items()
        }
        family = max(self.members, key=lambda name: margins.get(name, 0.0))
        margin_gaps = [
            (margins[family] - other_margin) / 2
            for name, other_margin in margins.items()
            if name != family
        ]
        votes = Counter()
        min_margins = dict.fromkeys(self.members[family], math.inf)
        for lang_a, lang_b in combinations(self.members[family], 2):
            pair_margin = margin(self.pair_machines[lang_a, lang_b], vector)
            votes[lang_a if pair_margin >= 0 else lang_b] += 1
            min_margins[lang_a], min_margins[lang_b] = min(
                min_margins[lang_a], pair_margin
            ), min(min_margins[lang_b], -pair_margin)
        language = max(min_margins, key=lambda name: (votes[name], min_margins[name]))
        return language, _margin_to_confidence(
            min(margin_gaps, default=math.inf)
        ) * _margin_to_confidence(min_margins[language])


def train_language_model(
    documents: DataFrame, sample_size: int = 500, families: Mapping[str, str] = FAMILIES
) -> LanguageModel:
    """Train on ``text`` and ``lang``. Each classifier is fit in one task, on at most ``sample_size`` texts per class.

    ``families`` maps each family to its space-separated languages; an unlisted language forms its own family.
    Rows with a null language or no letters are ignored, and duplicate texts count once. If no rows remain, the
    model is empty. Raises ``ValueError`` if the languages require more than 512 classifiers.
    """
    labelled = documents.select("lang", "text", F.xxhash64("text").alias("lot")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .orderBy("lang")
        .head(_MAX_CLASSIFIERS + 1)
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages.split()
    }
    members = defaultdict(list)
    for language in counts:
        members[family_by_language.get(language, f"only {language}")].append(language)
    family_classes = list(members) if len(members) > 1 else []
    language_pairs = [
        pair for languages in members.values() for pair in combinations(languages, 2)
    ]
    if len(family_classes) + len(language_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"the languages need more than {_MAX_CLASSIFIERS} machines; part them into smaller families"
        )
    label_maps = [
        {language: language in members[family] for language in counts}
        for family in family_classes
    ]
    label_maps += [{lang_a: True, lang_b: False} for lang_a, lang_b in language_pairs]
    classifiers = (
        _train_classifiers(
            _sample_per_language(labelled, counts, sample_size), label_maps, sample_size
        )
        if label_maps
        else []
    )
    return LanguageModel(
        dict(members),
        dict(zip(family_classes, classifiers)),
        dict(zip(language_pairs, classifiers[len(family_classes) :])),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` between 0 and 1. Reads only ``text`` and does not shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
    Texts are never truncated, identical texts produce identical results, and ties are broken by language code in
    ascending order. Empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        predictions = [
            local_model.predict(text.as_py().decode(errors="replace")) for text in texts
        ]
        return pa.array(
            predictions, pa.struct([("lang", pa.string()), ("score", pa.float64())])
        )

    scored = evaluate_once(
        select_with_passthrough(
            documents, content=null_to_empty("text").cast("binary")
        ),
        found=predict("content"),
    )
    return restore(
        scored, documents, lang_pred=F.col("found.lang"), score=F.col("found.score")
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, for which ``identify_language`` predicts a language with at least ``min_score``."""
    scored = identify_language(
        select_with_passthrough(documents, text=F.col("text")), model
    )
    return restore(
        scored.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        ),
        documents,
    )


def _margin_to_confidence(margin_value: float) -> float:
    return (1 + math.tanh(_SIGMOID_SCALE * margin_value / 2)) / 2


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample the ``sample_size`` distinct texts with the lowest hashes per language, numbered by ``rank``.

    The scan is prefiltered to about twice that many rows, so a dominant language cannot skew a task.
    """
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts.items()
            for value in (lang, 2 * sample_size / count)
        )
    )
    sampled = labelled.filter(
        is_sampled(F.col("lot"), fractions[F.col("lang")])
    ).distinct()
    ranked = sampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    return ranked.filter(F.col("rank") <= sample_size)


def _train_classifiers(
    sample: DataFrame, label_maps: list[dict[str, bool]], sample_size: int
) -> list[np.ndarray]:
    """Train one classifier per language-to-binary-label mapping in ``label_maps`` and return their weights."""
    assignments = [
        (
            classifier_id,
            language,
            is_positive,
            max(sample_size // list(label_map.values()).count(is_positive), 1),
        )
        for classifier_id, label_map in enumerate(label_maps)
        for language, is_positive in label_map.items()
    ]
    column_names = ["machine", "lang", "positive", "quota"]
    assignments_df = sample.sparkSession.createDataFrame(
        pa.table([list(column) for column in zip(*assignments)], column_names)
    )
    training_data = sample.join(F.broadcast(assignments_df), "lang").filter(
        F.col("rank") <= F.col("quota")
    )
    trained = (
        training_data.select("machine", F.col("text").cast("binary"), "positive")
        .repartitionById(len(label_maps), F.col("machine").cast("int"))
        .groupBy("machine")
        .applyInArrow(_train_classifier, "machine long, weights binary")
    )
    return [
        np.frombuffer(weights, np.float32) for _, weights in sorted(trained.collect())
    ]


def _train_classifier(lessons: pa.Table) -> pa.Table:
    rng = np.random.default_rng(0)
    examples = [
        (vector, is_positive)
        for text, is_positive in sorted(
            zip(lessons["text"].to_pylist(), lessons["positive"].to_pylist())
        )
        for vector in _vectorize_with_excerpts(text.decode(errors="replace"), rng)
    ]
    return pa.table(
        {
            "machine": lessons["machine"][:1],
            "weights": [train_svm(examples, rng).tobytes()],
        }
    )


def _vectorize_with_excerpts(
    text: str, rng: np.random.Generator
) -> Iterator[SparseVector]:
    yield ngram_vector(text)
    words = text.split()
    for length in _EXCERPT_WORD_COUNTS:
        if length < len(words):
            start = rng.integers(len(words) - length + 1)
            yield ngram_vector(" ".join(words[start : start + length]))
