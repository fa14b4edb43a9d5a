"""Detect each file's license by TF-IDF cosine similarity to templates, or inherit it from the nearest license file."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import select_with_passthrough, restore, write_and_reload
from skyledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from skyledger.llm.text import any_of, bind_once, null_to_empty, text_key
from skyledger.operators.scaling.joins import join_lookup, join_lookups
from skyledger.operators.scaling.reuse import evaluate_once
from skyledger.workspace import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)(?:[-_][\w-]+(?:\.[0-9]+)?)?(?:\.(?:lesser|md|rst|txt))?$"

# A sentence or line containing one of these keywords can extend a notice even if it differs from the templates.
_LEGAL_WORDS = (
    *"conditions contributors copies copyright disclaimer distribut implied liab licenc licens merchantab".split(),
    *"modif notice permission permit restriction software version warrant".split(),
    "public domain",
    "rights reserved",
)
_GRANTING_WORDS = any_of("available distributed provided published released")
_SENTENCE_END_PATTERN = r"\n|[.!?](?<!\bv\.)\s"

# Stop words are only used to prune candidates before scoring. They do not affect the results.
_STOP_WORDS = any_of(
    "a an and are as at be by for from in is it not of on or that the this to was with"
)

_MAX_TEMPLATE_CHARS = 2**22
_DECIMALS = 6


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.55,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``evidence`` and ``license_path`` to files with ``path`` and ``text`` columns.

    Every notice in a text, whether header or footer, is scored against the templates. License files such as
    ``LICENSE`` or ``COPYING`` are also scored as a whole. The best match at or above ``min_similarity`` is used, with
    ``evidence`` set to ``notice`` or ``license file``. Other files take the license of the nearest enclosing folder
    with a license file (``inherited``), or get nulls. An unmatched license file propagates ``NOASSERTION``.

    A notice is a sentence or line, or a consecutive run of them that uses legal keywords or template vocabulary.
    Scoring is skipped only when a notice's terms prove that it cannot reach ``min_similarity``.

    ``templates`` maps each license to its texts, limited to 4 Mi characters in total to bound the broadcast size.

    Null and empty texts have no notices, and a file with a null path neither inherits nor propagates a license.
    Texts are never truncated. Ties are broken by license, then path, in ascending order. Duplicate rows produce
    identical results, and empty input produces empty output.
    """
    postings = _build_postings(files.sparkSession, templates)
    prepared = select_with_passthrough(
        files,
        path=F.col("path"),
        folder=F.regexp_replace(
            F.concat(F.lit("/"), F.regexp_extract("path", "(?s)^(.*/)?", 0)), "/+", "/"
        ),
        is_license_file=F.coalesce(
            F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
        ),
        key=text_key("text"),
        text=null_to_empty("text"),
    )
    content_keys = ["key", "is_license_file"]
    candidates = _extract_passages(prepared, postings, *content_keys).filter(
        _can_reach_similarity(postings, min_similarity)
    )
    passages = write_and_reload(
        candidates.select(*content_keys, "passage").distinct(), "notices"
    )
    keyed_passages = passages.withColumn("passage_id", text_key("passage"))
    scores = _cosine_similarities(
        keyed_passages.select("passage_id", "passage").distinct(), postings
    )
    passage_matches = materialize(
        _select_best_match(
            scores.filter(F.col("similarity") >= min_similarity), ["passage_id"]
        )
    )
    file_matches = materialize(
        _select_best_match(
            join_lookup(keyed_passages, passage_matches, ["passage_id"], "inner"),
            content_keys,
        )
    )

    license_files = join_lookup(
        prepared.filter("is_license_file").select("folder", "path", *content_keys),
        file_matches,
        content_keys,
    )
    folder_licenses = materialize(
        _find_nearest_license_file(
            prepared, license_files.fillna({"license": UNRECOGNISED, "similarity": 0.0})
        )
    )
    has_own_license = F.col("is_license_file") | F.col("license").isNotNull()
    # An "All rights reserved" notice alone does not override the folder's license.
    inherits_license = F.col("above").isNotNull() & (
        ~has_own_license
        | ~F.col("is_license_file") & (F.col("license") == ALL_RIGHTS_RESERVED)
    )

    def resolve(inherited_value: Column | str, own_value: Column) -> Column:
        return F.when(inherits_license, inherited_value).when(
            has_own_license, own_value
        )

    return restore(
        join_lookups(
            prepared, (file_matches, content_keys), (folder_licenses, ["folder"])
        ),
        files,
        license=resolve(
            F.col("above.license"), F.coalesce("license", F.lit(UNRECOGNISED))
        ),
        similarity=resolve(
            F.col("above.similarity"), F.coalesce("similarity", F.lit(0.0))
        ),
        evidence=resolve(
            "inherited",
            F.when(F.col("is_license_file"), "license file").otherwise("notice"),
        ),
        license_path=resolve(F.col("above.path"), F.col("path")),
    )


def _extract_passages(files: DataFrame, postings: DataFrame, *keys: str) -> DataFrame:
    """Extract each ``passage`` and its ``terms``: sentences, candidate multi-sentence notices and full license files."""

    def merge_consecutive(mask: Column) -> Column:
        masked = F.zip_with(
            "sentences",
            mask,
            lambda sentence, is_included: F.when(
                is_included, sentence.passage
            ).otherwise("\n"),
        )
        return F.split(F.array_join(masked, " "), r"\n\s*")

    def with_words(passage: Column) -> Column:
        return F.struct(passage.alias("passage"), _tokenize(passage).alias("words"))

    def is_legal_text(sentence: Column) -> Column:
        return reduce(
            or_, map(sentence.contains, _LEGAL_WORDS), ~sentence.rlike("[a-z]")
        )

    text = F.lower("text")
    segmented = evaluate_once(
        files, sentences=F.transform(F.split(text, _SENTENCE_END_PATTERN), with_words)
    )
    in_vocabulary = _is_among(postings.filter(~F.col("term").contains(" ")))
    is_template_like = F.expr(
        f"transform(sentences.words, words -> 2 * size(filter(words, {in_vocabulary})) >= size(words))"
    )
    merged = F.array_union(
        merge_consecutive(F.transform("sentences.passage", is_legal_text)),
        merge_consecutive(is_template_like),
    )
    long_passages = F.when(
        F.col("is_license_file"), F.array_append(merged, text)
    ).otherwise(merged)
    passages = segmented.select(
        *keys, F.inline(F.concat("sentences", F.transform(long_passages, with_words)))
    )
    return passages.select(
        *keys, "passage", _with_bigrams(F.col("words")).alias("terms")
    )


def _can_reach_similarity(postings: DataFrame, min_similarity: float) -> Column:
    """Build a prefix filter that rejects ``terms`` only if they cannot reach ``min_similarity`` with any template.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the norm of the template's unit vector restricted
    to the shared terms. Each template's most common terms are excluded while their cumulative norm stays below the
    threshold, so a match must contain at least one of the remaining terms.
    """
    is_stop_term = F.col("term").rlike(f"^{_STOP_WORDS}(?: {_STOP_WORDS})?$")
    common_first_window = Window.partitionBy("template").orderBy(
        ~is_stop_term, F.length("term"), "term"
    )
    cumulative_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(common_first_window))
    terms = postings.select("term", F.inline("postings")).withColumn(
        "length", cumulative_norm
    )
    # Allow for rounding, which can raise a similarity to the threshold.
    required_terms = terms.filter(F.col("length") >= min_similarity - 10**-_DECIMALS)
    return F.expr(f"exists(terms, {_is_among(required_terms)})")


def _is_among(template_terms: DataFrame) -> str:
    """Build a SQL lambda that tests membership in the ``term`` column, avoiding the per-term JVM call of ``isin``."""
    # Terms are never empty and contain no characters that need escaping.
    in_list = "', '".join(
        sorted(term for (term,) in template_terms.select("term").distinct().collect())
    )
    return f"term -> term IN ('{in_list}')"


def _tokenize(passage: Column) -> Column:
    """Split a passage into words and numbers, normalizing variants such as 'licence' and '2.0'."""
    normalized = F.replace(F.lower(passage), F.lit("licenc"), F.lit("licens"))
    grant_normalized = F.regexp_replace(
        normalized, rf"\b{_GRANTING_WORDS} under\b", "licensed under"
    )
    # The substring check is much faster than the regex and lets most passages skip it.
    normalized = F.when(
        F.lower(passage).contains(" under"), grant_normalized
    ).otherwise(normalized)
    return F.regexp_extract_all(
        F.regexp_replace(normalized, r"\.0\b", ""),
        F.lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"),
        0,
    )


def _with_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda word, next_word: F.concat(word, F.lit(" "), next_word)
    )
    return F.concat(words, F.array_compact(bigrams))


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term ``frequency`` of each unigram and bigram."""
    terms = passages.select(
        *keys,
        F.explode(bind_once(_tokenize(F.col("passage")), _with_bigrams)).alias("term"),
    )
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_postings(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``idf`` and its L2-normalized ``weight`` in each template."""
    spdx_tags = [
        (name, f"SPDX-License-Identifier: {name}")
        for name in templates
        if name != ALL_RIGHTS_RESERVED
    ]
    template_rows = [
        (name, text) for name, texts in templates.items() for text in texts
    ] + spdx_tags
    if (
        not template_rows
        or sum(len(text) for _, text in template_rows) > _MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"there must be templates, of at most {_MAX_TEMPLATE_CHARS} characters in all"
        )
    names, texts = (F.lit(list(column)) for column in zip(*template_rows))
    template_id = F.col("id").cast("int")
    templates_df = spark.range(0, len(template_rows), 1, 1).select(
        template_id.alias("template"),
        names[template_id].alias("license"),
        texts[template_id].alias("passage"),
    )
    idf = 1 + F.log(len(template_rows) / F.count("*").over(Window.partitionBy("term")))
    weighted = _term_frequencies(templates_df, "template", "license").withColumn(
        "idf", idf
    )
    tf_idf = F.col("frequency") * F.col("idf")
    normalized = weighted.withColumn(
        "weight", tf_idf / F.sqrt(F.sum(tf_idf**2).over(Window.partitionBy("template")))
    )
    posting = F.struct("template", "license", "weight")
    return materialize(
        normalized.groupBy("term", "idf").agg(F.collect_list(posting).alias("postings"))
    )


def _cosine_similarities(passages: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute cosine ``similarity`` and dot product (``extent``) for each passage and template that share a term."""
    # Out-of-vocabulary terms do not help distinguish licenses, so they get the minimum IDF.
    terms = (
        _term_frequencies(passages.repartition("passage_id"), "passage_id")
        .join(F.broadcast(postings), "term", "left")
        .withColumn("own_weight", F.col("frequency") * F.coalesce("idf", F.lit(1.0)))
        .withColumn(
            "norm",
            F.sqrt(
                F.sum(F.col("own_weight") ** 2).over(Window.partitionBy("passage_id"))
            ),
        )
    )
    shared_terms = terms.select(
        "passage_id", "own_weight", "norm", F.inline("postings")
    )
    dot_product = F.sum(F.col("own_weight") * F.col("weight"))
    return shared_terms.groupBy("passage_id", "template", "license").agg(
        F.round(dot_product / F.max("norm"), _DECIMALS).alias("similarity"),
        F.round(dot_product, _DECIMALS).alias("extent"),
    )


def _select_best_match(
    matches: DataFrame, group_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Select the best match per group. At equal similarity, a match to a long template outranks one to part of it."""
    match_score = F.coalesce(F.col("extent") * F.col("similarity") ** 2, F.lit(0.0))
    output_cols = ["license", "similarity", "extent", *extra_cols]
    best_matches = matches.groupBy(*group_cols).agg(
        F.min(
            F.struct(
                F.col("license") == ALL_RIGHTS_RESERVED, -match_score, *output_cols
            )
        ).alias("best")
    )
    return best_matches.select(*group_cols, *(f"best.{name}" for name in output_cols))


def _find_nearest_license_file(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """For each ``folder``, return the best license file in it or in its nearest ancestor that has one, as ``above``."""
    licensed_folders = materialize(
        _select_best_match(license_files, ["folder"], "path").withColumnRenamed(
            "folder", "ancestor"
        )
    )
    folders = files.select("folder").filter(F.col("folder").isNotNull()).distinct()
    depths = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.regexp_count("folder", F.lit("/"))))
    )
    ancestors = depths.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth) || '/'")
    )
    nearest_license = F.max_by(
        F.struct("license", "similarity", "path"), "depth"
    ).alias("above")
    return (
        join_lookup(ancestors, licensed_folders, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(nearest_license)
    )
