"""Remove boilerplate lines, including variants that differ in dates, names or counters.

Lines are parsed like log messages (He et al., "Drain", ICWS 2017). A fixed-depth parse tree
assigns each line to a leaf based on its token count and leading tokens. Within a leaf, infrequent
fields are replaced with wildcards to produce the line's template. A template that occurs in
enough documents is treated as boilerplate.

Fields are classified by frequency rather than by comparing lines sequentially. The result is
therefore independent of row order, and a leaf of any size needs only aggregations and joins.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    md5,
    nvl,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from erario.llm.jaccard_join import JaccardJoin
from erario.llm.tasks import (
    select_id_and_text,
    materialize_table,
    materialize_with_cleanup,
)
from erario.operators.joins import lookup, salted_join

WILDCARD = "<*>"

_LINE_KEY = ("text_key", "line_no")
# A field is constant if its support is at least this fraction of that of the line's typical
# constant field.
_CONSTANT_SHARE = 0.5


def _text_key() -> Column:
    return unhex(md5(col("text").cast("string").cast("binary")))


def _mask_variable_tokens(tokens: Column) -> Column:
    """Replace tokens containing digits, email addresses and URLs with wildcards."""
    return transform(
        tokens, lambda token: when(token.rlike("[0-9@]|://"), WILDCARD).otherwise(token)
    )


def _lines(documents: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its tokens and parse tree leaf."""
    texts = select_id_and_text(documents).withColumn("text_key", _text_key())
    normalised = replace(replace("text", lit("\t"), lit(" ")), lit("\r"), lit(" "))
    exploded = posexplode(split(normalised, "\n")).alias("line_no", "line")
    lines = texts.select("doc_id", "text_key", exploded).filter("trim(line) <> ''")
    lines = lines.selectExpr(
        *_LINE_KEY, "doc_id", "array_remove(split(line, ' '), '') AS tokens"
    )
    leaf_key = xxhash64(
        size("tokens"), _mask_variable_tokens(F.slice("tokens", 1, leading_tokens))
    )
    return lines.withColumn("leaf", leaf_key)


def _filter_frequent_leaf_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Keep lines in leaves large enough to contain a recurring template, deduplicated by text."""
    frequent_leaves = (
        lines.groupBy("leaf").count().filter(col("count") >= min_documents)
    )
    matched = salted_join(
        lines,
        materialize_table(frequent_leaves.select("leaf"), "busy-leaves"),
        ["leaf"],
        "inner",
    )
    deduplicated = matched.groupBy(*_LINE_KEY, "leaf").agg(
        F.min("doc_id").alias("doc_id"), first("tokens").alias("tokens")
    )
    return materialize_table(
        deduplicated.withColumn("tokens", _mask_variable_tokens(col("tokens"))),
        "busy-lines",
    )


def _extract_templates(
    lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Extract a template from each line that has enough constant tokens."""
    fields = lines.select(
        *_LINE_KEY,
        "doc_id",
        "leaf",
        size("tokens").alias("width"),
        posexplode("tokens").alias("place", "token"),
    ).withColumn("field", xxhash64("leaf", "place", "token"))
    field_counts = fields.groupBy("field").agg(F.count("*").alias("support"))
    frequent_fields = materialize_table(
        field_counts.filter(col("support") >= min_documents), "frequent-fields"
    )
    candidates = (
        salted_join(fields, frequent_fields, ["field"], "inner")
        .groupBy(*_LINE_KEY, "doc_id", "width")
        .agg(collect_list(struct("support", "place", "token")).alias("fields"))
        .withColumn("needed", ceil(F.round(col("width") * similarity, 6)).cast("int"))
        .filter("size(fields) >= needed")
        .withColumn("typical", expr("sort_array(fields.support, false)[needed - 1]"))
    )
    min_support = col("typical") * _CONSTANT_SHARE
    masked_fields = transform(
        "fields",
        lambda field: struct(
            field.place.alias("place"),
            when(field.support >= min_support, field.token)
            .otherwise(WILDCARD)
            .alias("token"),
        ),
    )
    rare_fields = transform(
        expr("array_except(sequence(0, width - 1), fields.place)"),
        lambda position: struct(position.alias("place"), lit(WILDCARD).alias("token")),
    )
    template = array_join(
        sort_array(concat(masked_fields, rare_fields)).getField("token"), " "
    )
    return candidates.select(*_LINE_KEY, "doc_id", template.alias("template"))


def _join_retained_lines() -> Column:
    """Concatenate the ``lines`` whose indices are not in ``dropped``."""
    retained_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    return array_join(expr(retained_expr), "\n")


def _group_near_duplicates(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Clean the given texts and return the ``group`` of each ``node`` that has near-duplicates.

    Texts with a null id are not grouped, since document deduplication could not remove them.
    """
    keyed = select_id_and_text(documents).withColumn("text_key", _text_key())
    matched = lookup(keyed, texts, ["doc_id", "text_key"], "inner")
    cleaned = matched.withColumn("lines", split("text", "\n")).select(
        xxhash64("text_key").alias("doc_id"), _join_retained_lines().alias("text")
    )

    def compute_groups() -> DataFrame:
        components = (
            JaccardJoin(materialize_table(cleaned, "template-holders"))
            .components()
            .filter("n_links > 0")
        )
        return components.selectExpr(
            "doc_id AS node", "component_id AS group"
        ).distinct()

    return materialize_with_cleanup(documents.sparkSession, compute_groups, "groups")


def _filter_recurring_across_groups(
    documents: DataFrame, recurring: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Keep lines whose template occurs in at least ``min_documents`` near-duplicate groups.

    Dropping lines can split a group, so texts that still have exempt lines are regrouped on their
    cleaned content until none of them changes.
    """
    lines = materialize_table(
        recurring.withColumn("found_in", lit(None).cast("int")), "recurring-lines"
    )
    is_dropped = isnotnull("found_in") & ~(col("is_first") & lit(keep_first))
    for iteration in count():
        texts = lines.groupBy("doc_id", "text_key").agg(
            collect_list(when(is_dropped, col("line_no"))).alias("dropped"),
            bool_or(isnull("found_in")).alias("has_spared"),
            bool_or(col("found_in") == iteration - 1).alias("has_changed"),
        )
        texts = materialize_table(texts.filter("has_spared"), "spared-texts")
        if (texts.filter("has_changed") if iteration else texts).isEmpty():
            return lines.filter("found_in IS NOT NULL").drop("found_in")
        exempt_lines = lines.filter("found_in IS NULL").withColumn(
            "node", xxhash64("text_key")
        )
        grouped = lookup(
            exempt_lines, _group_near_duplicates(documents, texts), ["node"]
        )
        template_groups = grouped.select(
            "template", nvl("group", "node").alias("group")
        ).distinct()
        group_counts = (
            template_groups.groupBy("template")
            .count()
            .filter(col("count") >= min_documents)
        )
        new_templates = materialize_table(
            group_counts.select("template", lit(iteration).alias("turn")),
            "spread-templates",
        )
        flagged = salted_join(lines, new_templates, ["template"])
        flagged = flagged.withColumn("found_in", nvl("found_in", "turn")).drop("turn")
        lines = materialize_table(flagged.select(*lines.columns), "recurring-lines")


def find_recurring_lines(
    documents: DataFrame,
    *,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    spare_copies: bool = False,
    spared_texts: DataFrame | None = None,
    keep_first: bool = True,
) -> DataFrame:
    """Find lines whose template occurs in at least ``min_documents`` distinct texts.

    Returns one row per matching line of each distinct text, with ``text_key``, ``doc_id`` (the
    lowest id with that text), zero-based ``line_no``, ``template``, ``n_documents`` and
    ``is_first`` (true for the text with the lowest id among those containing the template).
    The fraction of a line's tokens that match its template must be at least ``similarity``.
    Templates must contain a letter, so numeric rows and closing brackets are never boilerplate.

    ``spare_copies`` excludes templates that occur in fewer than ``min_documents`` near-duplicate
    groups. ``JaccardJoin`` groups the texts containing such templates after the other recurring
    lines are dropped (from all but their first text if ``keep_first`` is set). Use it before
    document deduplication, which removes whole near-duplicates but would not recognise the
    fragments otherwise left behind. Similarly, lines in the ``text`` column of ``spared_texts``
    are preserved so that decontamination can detect them.
    """
    lines = _filter_frequent_leaf_lines(
        _lines(documents, leading_tokens), min_documents
    )
    if spared_texts is not None:
        exempt_lines = _lines(
            spared_texts.selectExpr("0 AS doc_id", "text"), leading_tokens
        )
        exempt_lines = exempt_lines.select(
            _mask_variable_tokens(col("tokens")).alias("tokens")
        ).distinct()
        lines = salted_join(
            lines,
            materialize_table(exempt_lines, "spared-lines"),
            ["tokens"],
            "left_anti",
        )
    line_templates = materialize_table(
        _extract_templates(lines, min_documents, similarity), "line-templates"
    )
    template_texts = line_templates.select("template", "text_key", "doc_id").distinct()
    template_stats = template_texts.groupBy("template").agg(
        F.count("*").alias("n_documents"),
        F.min(struct(isnull("doc_id"), "doc_id", "text_key")).text_key.alias(
            "first_text"
        ),
    )
    is_recurring = (col("n_documents") >= min_documents) & col("template").rlike(
        r"\p{L}"
    )
    recurring_templates = materialize_table(
        template_stats.filter(is_recurring), "recurring-templates"
    )
    matched = salted_join(
        line_templates, recurring_templates, ["template"], "inner"
    ).selectExpr(
        "text_key",
        "doc_id",
        "line_no",
        "template",
        "n_documents",
        "text_key = first_text AS is_first",
    )
    return (
        _filter_recurring_across_groups(documents, matched, min_documents, keep_first)
        if spare_copies
        else matched
    )


def drop_recurring_lines(
    documents: DataFrame, *, keep_first: bool = True, **options
) -> DataFrame:
    """Remove recurring lines from ``text`` and add ``n_lines`` and ``n_dropped`` columns.

    All rows and columns are preserved. With ``keep_first``, the first document containing each
    template keeps its lines, so no template is removed from the corpus entirely. Exact duplicates
    count as one document and produce identical output; removing them is left to document
    deduplication. ``options`` are passed to ``find_recurring_lines``.

    Lines are split on line feeds, and blank lines are kept. Null text stays null and has zero
    lines. Repeated rows are treated as exact duplicates, and null ids sort last. Existing
    ``n_lines`` and ``n_dropped`` columns are overwritten. Empty input produces empty output.
    """

    def find_lines_to_drop() -> DataFrame:
        recurring = find_recurring_lines(documents, keep_first=keep_first, **options)
        to_drop = recurring.filter("NOT is_first") if keep_first else recurring
        return to_drop.groupBy("text_key").agg(collect_list("line_no").alias("dropped"))

    dropped_by_text = materialize_with_cleanup(
        documents.sparkSession, find_lines_to_drop, "dropped-lines"
    )
    keyed = documents.select(struct("*").alias("row"), _text_key().alias("text_key"))
    joined = salted_join(keyed, dropped_by_text, ["text_key"])
    joined = joined.withColumn("lines", split(col("row.text").cast("string"), "\n"))

    cleaned_text = when(isnull("dropped"), col("row.text")).otherwise(
        _join_retained_lines()
    )
    row = (
        col("row")
        .withField("text", cleaned_text)
        .withField("n_lines", expr("cast(coalesce(array_size(lines), 0) AS long)"))
        .withField("n_dropped", expr("cast(coalesce(array_size(dropped), 0) AS long)"))
    )
    return joined.select(row.alias("row")).select("row.*")
