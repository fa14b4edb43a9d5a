"""Classify URLs by explicit rules, falling back to a tree of path templates learned for each host.

The tree grows one path segment at a time. Numbers, dates and IDs are replaced with wildcards by pattern matching.
A branch stays literal only if its labels differ significantly from its siblings'; all others merge into one wildcard
branch and pool their subtrees. A template's purity is its fraction of bad labels, smoothed towards its parent's.
There is no maximum depth: a node is expanded while it has longer paths whose labels could yield a significant split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import select_with_passthrough, restore, write_and_reload
from skyledger.llm.text import any_of, lower_ascii, null_to_empty
from skyledger.operators.scaling.joins import join_lookup
from skyledger.operators.scaling.reuse import evaluate_once
from skyledger.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Words in a host name that suggest gambling, drug sales, pornography, advertising or spam.
SUSPECT_WORDS = (
    "ads adult bet bets betting casino gambling pills poker porn spam viagra xxx"
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VARIABLE_PATTERN = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}|[0-9]+"
)

# Placeholders for a number or ID within a segment, and for any segment. The first cannot occur in a path.
_NUMBER, _WILDCARD = "#", "*"


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for growing the template tree."""

    # From this depth on, a node with no possible significant split ends in one wildcard for the rest of its paths.
    levels: int = 3
    # A branch with fewer URLs is treated as a variable and merged into the wildcard.
    min_support: int = 5
    # Two-proportion z statistic above which a branch differs significantly from its siblings.
    significance: float = 2.58
    # Weight of the parent's purity, as a pseudo-count of labels.
    smoothing: float = 4.0


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, 2)


def has_suspect_host(url: Column | str, words: str = SUSPECT_WORDS) -> Column:
    """Return a label for ``filter_urls``: true if the host contains any of ``words`` as a whole word, else null."""
    return F.when(url_host(url).rlike(f"(?<![a-z]){any_of(words)}(?![a-z])"), True)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    min_purity: float = 0.7,
    params: TreeParams = TreeParams(),
) -> DataFrame:
    """Classify each ``url``. Adds ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule applies, with ties going to the first. Any other URL is blocked if its template has
    at least ``min_purity``. The tree is trained on the rules' verdicts and, for other pages, on the label
    ``is_bad``, which is null when unknown. Pages are pre-aggregated by path pattern before any shuffle.

    A URL that is null or lacks ``://`` is classified with an empty host and path. Long URLs are never truncated.
    Duplicate rows each count and get the same verdict. A host without labels gets the purity of the whole table,
    in which unlabelled pages count as good. Empty input produces empty output.
    """
    labelled = select_with_passthrough(
        pages, url=F.col("url"), label=F.lit(is_bad).cast("boolean")
    )
    parsed = evaluate_once(labelled, host=url_host("url"), path=url_path("url"))
    rows = evaluate_once(
        parsed,
        ruling=_match_rule(rules),
        shape=F.regexp_replace("path", _VARIABLE_PATTERN, _NUMBER),
    )
    label = F.coalesce(F.col("ruling.verdict") == BLOCK, F.col("label"))
    count_aggs = (
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    templates = _grow_tree(
        materialize(rows.groupBy("host", "shape").agg(*count_aggs)), params
    )
    return restore(
        join_lookup(rows, templates, ["host", "shape"]),
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("ruling.rule"),
        verdict=F.coalesce(
            "ruling.verdict",
            F.when(F.col("purity") >= min_purity, BLOCK).otherwise(ALLOW),
        ),
        template=F.col("template"),
        purity=F.col("purity"),
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _grow_tree(pattern_counts: DataFrame, params: TreeParams) -> DataFrame:
    """Compute the ``template`` and ``purity`` of each ``host`` and path pattern (``shape``)."""
    base_rate = (
        pattern_counts.agg(F.try_divide(F.sum("bad"), F.sum("urls"))).first()[0] or 0.0
    )
    # A path is empty or starts with a slash, so the segment at index 0 is always empty.
    frontier = pattern_counts.withColumns(
        {
            "segments": F.split("shape", "/"),
            "template": F.lit(""),
            "above": F.lit(base_rate),
        }
    )
    leaves = []
    for level in count(1):
        paths = frontier.withColumns(
            {
                "segment": F.get("segments", level),
                "longer": F.size("segments") > level + 1,
            }
        )
        branches = materialize(_compute_branches(paths, params))
        frontier = materialize(
            join_lookup(
                paths.drop("above", "purity", "grows"),
                branches,
                ["host", "template", "segment"],
            )
            .withColumn("template", F.concat_ws("/", "template", "branch"))
            .drop("segment", "longer", "branch")
        )
        if level >= params.levels:
            leaves.append(
                frontier.filter(~F.col("grows")).select(
                    "host", "shape", "template", "purity"
                )
            )
            expandable = frontier.filter("grows")
            if expandable.isEmpty():
                return reduce(DataFrame.union, leaves)
            # A checkpoint would keep Spark's size estimate, whose digit count multiplies per level until planning stalls.
            frontier = write_and_reload(expandable, "paths")


def _compute_branches(paths: DataFrame, params: TreeParams) -> DataFrame:
    """Compute ``branch``, the ``grows`` flag, ``purity`` and parent purity (``above``) for each child ``segment``."""
    node_keys = ["host", "template"]
    sums = [F.sum(name).alias(name) for name in ("urls", "labelled", "bad")]
    bad_rate = F.try_divide("bad", "labelled")
    min_max_aggs = (
        F.min(bad_rate).alias("least"),
        F.max(bad_rate).alias("most"),
        F.max("longer").alias("longer"),
    )
    children = materialize(
        paths.groupBy(*node_keys, "segment").agg(
            *sums, *min_max_aggs, F.max("above").alias("above")
        )
    )
    # A significant split requires paths with different bad-label rates, and n labels give z <= sqrt(n).
    can_split = (F.min("least") < F.max("most")) & (
        F.sqrt(F.sum("labelled")) >= params.significance
    )
    totals = children.groupBy(*node_keys).agg(
        F.sum("labelled").alias("all_labelled"),
        F.sum("bad").alias("all_bad"),
        (F.max("longer") & can_split).eqNullSafe(True).alias("grows"),
    )
    tested = join_lookup(children, totals, node_keys).withColumn(
        "literal", F.col("segment").isNull() | _differs_significantly(params)
    )
    wildcard_groups = tested.filter(~F.col("literal")).groupBy(*node_keys)
    wildcard_totals = materialize(
        wildcard_groups.agg(
            F.sum("labelled").alias("pool_labelled"), F.sum("bad").alias("pool_bad")
        )
    )

    def smooth_purity(prefix: str, prior: Column) -> Column:
        return (F.col(f"{prefix}bad") + params.smoothing * prior) / (
            F.col(f"{prefix}labelled") + params.smoothing
        )

    node_purity = smooth_purity("all_", F.col("above"))
    is_path_end = F.col("segment").isNull()
    return join_lookup(tested, wildcard_totals, node_keys).select(
        *node_keys,
        "segment",
        F.when(F.col("literal"), F.col("segment")).otherwise(_WILDCARD).alias("branch"),
        F.when(is_path_end, smooth_purity("", F.col("above")))
        .when(F.col("literal"), smooth_purity("", node_purity))
        .otherwise(smooth_purity("pool_", node_purity))
        .alias("purity"),
        F.when(is_path_end, F.col("above")).otherwise(node_purity).alias("above"),
        (F.col("grows") & ~is_path_end).alias("grows"),
    )


def _differs_significantly(params: TreeParams) -> Column:
    branch_labelled = F.col("labelled")
    sibling_labelled = F.col("all_labelled") - F.col("labelled")
    pooled_rate = F.col("all_bad") / F.col("all_labelled")
    difference = (
        F.col("bad") / branch_labelled
        - (F.col("all_bad") - F.col("bad")) / sibling_labelled
    )
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / branch_labelled + 1 / sibling_labelled)
    )
    is_testable = (
        (F.col("urls") >= params.min_support)
        & (branch_labelled > 0)
        & (sibling_labelled > 0)
    )
    return F.when(
        is_testable, F.abs(difference) > params.significance * std_error
    ).otherwise(False)
