"""Allow or block URLs by explicit rules, falling back to the labels of their path template.

Each host's paths form a tree, which is generalised level by level. Numbers and identifiers become
placeholders, rare segments become ``*``, and sibling branches with statistically indistinguishable
label rates are merged into that ``*`` together with their subtrees. A template is blocked if its
unwanted rate, smoothed towards the host's rate, reaches a threshold. This classifies unlabelled
URLs by their template and overrides isolated label errors.

The full tree is never built in memory. Each level is an aggregation and a join, so it scales to any
host size. Only deep branches that fit in one task are completed in memory, which avoids running a
job per segment for very long paths.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    lower,
    nvl,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from erario.llm.tasks import map_groups, materialize_table
from erario.operators.joins import salted_join

# Keywords common in gambling, adult, pharmacy, advertising and spam URLs.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("urls", "labelled", "unwanted")
# Two rates differ significantly if they are more than this many standard errors apart.
_Z_THRESHOLD = 2.0
# Every _LEVELS_PER_PASS levels, branches of at most _BRANCH_BYTES are completed in one task each.
_LEVELS_PER_PASS = 6
_BRANCH_BYTES = 2**23
_ROW_BYTES = 100
_TEMPLATE_SCHEMA = "host string, shape string, urls long, labelled long, unwanted long, template string"


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def has_spam_word(url: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Check whether a URL contains any of ``words``, as a weak label when no better one exists."""
    return arrays_overlap(split(lower(url), r"\P{L}+"), lit(list(words)))


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = nvl(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return nvl(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule, breaking ties by longest host."""
    candidates = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    ):
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        candidates.append(
            when(matches_host & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(*candidates)


def _normalize_path(path: Column) -> Column:
    """Replace hexadecimal identifiers and numbers in a path with placeholders."""
    hex_id_pattern = (
        r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])(?=[0-9-]*+[A-Fa-f])[0-9A-Fa-f-]{8,}+\b"
    )
    return regexp_replace(regexp_replace(path, hex_id_pattern, "{id}"), "[0-9]+", "{n}")


def _sum_counts(df: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _find_retained_branches(
    shapes: DataFrame, min_urls: int, min_labels: int
) -> DataFrame:
    """Return the branches at one level that are not merged into the ``*`` wildcard.

    A frequent branch is merged only if it has siblings, both sides have enough labels, and a
    two-proportion z-test finds no significant difference between them.
    """
    branches = materialize_table(
        _sum_counts(shapes, "host", "template", "segment"), "url-branches"
    )
    parents = materialize_table(
        _sum_counts(branches, "host", "template", prefix="all_"), "url-parents"
    )
    frequent = branches.filter(col("urls") >= min_urls)
    labelled = col("labelled")
    sibling_labelled = col("all_labelled") - col("labelled")
    pooled_rate = try_divide("all_unwanted", "all_labelled")
    sibling_rate = try_divide(col("all_unwanted") - col("unwanted"), sibling_labelled)
    std_error = sqrt(
        try_divide(
            pooled_rate * (1 - pooled_rate) * (labelled + sibling_labelled),
            1.0 * labelled * sibling_labelled,
        )
    )
    has_similar_rate = (
        F.abs(try_divide("unwanted", labelled) - sibling_rate)
        <= _Z_THRESHOLD * std_error
    )
    should_merge = (
        (labelled >= min_labels)
        & (sibling_labelled >= min_labels)
        & nvl(has_similar_rate, lit(False))
    )
    joined = salted_join(frequent, parents, ["host", "template"], "inner")
    return joined.filter(~should_merge).selectExpr(
        "host", "template", "segment", "segment AS name"
    )


def _should_retain_branch(
    branch: Sequence[int], parent: Sequence[int], min_urls: int, min_labels: int
) -> bool:
    """Apply the ``_find_retained_branches`` test to the counts of one branch and its parent."""
    (urls, labelled, unwanted), (_, all_labelled, all_unwanted) = branch, parent
    sibling_labelled = all_labelled - labelled
    if urls < min_urls or min(labelled, sibling_labelled) < max(min_labels, 1):
        return urls >= min_urls
    pooled_rate = all_unwanted / all_labelled
    std_error = math.sqrt(
        pooled_rate * (1 - pooled_rate) * all_labelled / (labelled * sibling_labelled)
    )
    return (
        abs(unwanted / labelled - (all_unwanted - unwanted) / sibling_labelled)
        > _Z_THRESHOLD * std_error
    )


def _extend_branch_templates(
    levels: range, min_urls: int, min_labels: int, shapes: pa.Table
) -> pa.Table:
    """Extend the ``template`` of each path in one branch through ``levels``, in memory."""
    paths = [shape.split("/")[: levels.stop] for shape in shapes["shape"].to_pylist()]
    counts = [shapes[name].to_pylist() for name in _COUNT_COLUMNS]
    template_parts = [[template] for template in shapes["template"].to_pylist()]

    def sum_row_counts(rows: list[int]) -> list[int]:
        return [sum(column[row] for row in rows) for column in counts]

    stack = [(levels.start, range(len(paths)))]
    while stack:
        level, rows = stack.pop()
        rows = [row for row in rows if level < len(paths[row])]
        parent_counts, branches, merged = (
            sum_row_counts(rows),
            defaultdict(list),
            defaultdict(list),
        )
        for row in rows:
            branches[paths[row][level]].append(row)
        for segment, branch_rows in branches.items():
            name = (
                segment
                if _should_retain_branch(
                    sum_row_counts(branch_rows), parent_counts, min_urls, min_labels
                )
                else "*"
            )
            merged[name] += branch_rows
            for row in branch_rows:
                template_parts[row].append(name)
        stack += [(level + 1, branch_rows) for branch_rows in merged.values()]
    return shapes.drop_columns("template").append_column(
        "template", pa.array(map("/".join, template_parts))
    )


def _build_templates(
    shapes: DataFrame, max_depth: int | None, min_urls: int, min_labels: int
) -> DataFrame:
    """Add a ``template`` to each normalized path. Levels beyond ``max_depth`` become ``**``."""
    segments = split("shape", "/")
    branch_keys = ["host", "template"]
    depth = shapes.agg(F.max(size(segments) - 1)).first()[0] or 0
    depth = depth if max_depth is None else min(depth, max_depth)
    shapes = shapes.withColumn("template", lit(""))
    columns = ["host", "shape", *_COUNT_COLUMNS]
    completed = []
    for level in range(1, depth + 1):
        shapes = shapes.withColumn("segment", get(segments, level))
        retained = _find_retained_branches(
            shapes.filter("segment IS NOT NULL"), min_urls, min_labels
        )
        joined = salted_join(
            shapes,
            materialize_table(retained, "url-names"),
            ["host", "template", "segment"],
        )
        template_expr = "IF(segment IS NULL, template, concat(template, '/', nvl(name, '*'))) AS template"
        shapes = materialize_table(
            joined.selectExpr(*columns, template_expr), "url-templates"
        )
        if level % _LEVELS_PER_PASS or level == depth:
            continue
        has_more_levels = size(segments) - 1 > level
        size_bytes = F.sum(octet_length("shape") + _ROW_BYTES).alias("bytes")
        branch_sizes = (
            shapes.filter(has_more_levels).groupBy(*branch_keys).agg(size_bytes)
        )
        large_branches = materialize_table(
            branch_sizes.filter(col("bytes") > _BRANCH_BYTES).drop("bytes"), "url-large"
        )
        small_branches = salted_join(
            shapes.filter(has_more_levels), large_branches, branch_keys, "left_anti"
        )
        extend_branch = partial(
            _extend_branch_templates, range(level + 1, depth + 1), min_urls, min_labels
        )
        extended = map_groups(
            small_branches.select(*columns, "template"),
            branch_keys,
            extend_branch,
            _TEMPLATE_SCHEMA,
        )
        completed.append(
            materialize_table(
                shapes.filter(~has_more_levels).unionByName(extended), "url-finished"
            )
        )
        shapes = salted_join(
            shapes.filter(has_more_levels), large_branches, branch_keys, "inner"
        )
        if large_branches.isEmpty():
            break
    shapes = reduce(lambda acc, df: acc.unionByName(df), completed, shapes)
    suffix = when(size(segments) - 1 > depth, "/**").otherwise("")
    return shapes.withColumn("template", concat("template", suffix))


def _compute_template_purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    """Compute each template's unwanted rate with hierarchical smoothing (host, then global)."""

    def smoothed_rate(prior: Column | float) -> Column:
        return (col("unwanted") + smoothing * prior) / (col("labelled") + smoothing)

    templates = materialize_table(
        _sum_counts(shapes, "host", "template"), "url-template-totals"
    )
    global_rate = (
        _sum_counts(templates).select(nvl(smoothed_rate(0.5), lit(0.5))).first()[0]
    )
    host_rates = _sum_counts(templates, "host").select(
        "host", smoothed_rate(global_rate).alias("host_share")
    )
    return salted_join(
        templates, materialize_table(host_rates, "url-hosts"), ["host"]
    ).select(
        "host",
        "template",
        col("labelled").alias("n_labelled"),
        smoothed_rate(col("host_share")).alias("purity"),
    )


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[Rule] = (),
    *,
    min_purity: float = 0.7,
    smoothing: float = 2.0,
    min_urls: int = 5,
    min_labels: int = 5,
    max_depth: int | None = None,
) -> DataFrame:
    """Classify the ``url`` of every row as ``allow`` or ``block``.

    ``is_unwanted`` labels the rows: true, false, or null if unknown. The result has ``page_id``,
    ``host``, ``path``, the matching ``rule``, ``verdict``, and the supporting ``template``,
    ``n_labelled`` and ``purity``. Templates with no labels are allowed. Paths are processed to full
    depth unless ``max_depth`` is set, in which case everything below it shares one template.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and rows with a
    null id are each counted and classified. Other columns are ignored, and empty input returns an
    empty result.
    """
    url = col("url").cast("string")
    urls = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_unwanted.cast("boolean").alias("label"),
    ).withColumn("shape", _normalize_path(col("path")))
    shape_counts = urls.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("label").alias("labelled"),
        count_if("label").alias("unwanted"),
    )
    shapes = _build_templates(
        materialize_table(shape_counts, "url-shapes"), max_depth, min_urls, min_labels
    )
    purities = materialize_table(
        _compute_template_purity(shapes, smoothing), "url-purities"
    )
    shape_scores = salted_join(
        shapes.drop(*_COUNT_COLUMNS), purities, ["host", "template"]
    )
    scored_urls = salted_join(
        urls, materialize_table(shape_scores, "url-verdicts"), ["host", "shape"]
    )

    should_block = (col("n_labelled") > 0) & (col("purity") >= min_purity)
    template_verdict = when(should_block, "block").otherwise("allow")
    return scored_urls.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("fitting.name").alias("rule"),
        coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "n_labelled",
        "purity",
    )
