"""Detect benchmark items in training documents, including edited or paraphrased copies.

Uses seed-and-extend, as in sequence search, with the items' word n-grams as seeds. Each seed hit
pairs an item with the surrounding passage, and a Smith-Waterman alignment scores how much of the
item is present, allowing for word substitutions, insertions and deletions. Case, punctuation and
line breaks are ignored.

Common seeds mostly match by chance, but a heavily duplicated leak also makes its seeds common.
Their passages are therefore pruned only when an upper bound on the score rules out a leak.

Benchmark size is unbounded: tasks receive only a fixed-size bitmap, and the rest is done by joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_distinct,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    posexplode,
    struct,
    when,
    xxhash64,
)

from erario.llm import arrays
from erario.llm.tasks import (
    Batches,
    select_id_and_text,
    slice_batches,
    map_batches,
    materialize_table,
    sanitize_text,
)
from erario.llm.words import hash_ngrams, split_normalized_words
from erario.operators.joins import lookup, salted_join

# Per-word alignment scoring: match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_BITMAP_WORDS = 2**20
_SKETCH_BYTES = 64
_BAND_WIDTH = 16
_CELLS_PER_BATCH = 2**18
# A seed is rare if its frequency is within any of these limits: an absolute count, a rate per
# corpus document, or a multiple of its item's median seed frequency.
_RARE_COUNT = 20
_RARE_RATE = 2e-4
_RARE_FACTOR = 4
# Runs of at least this many consecutive seed hits are leaks rather than chance matches, so they do
# not count towards seed frequency.
_MIN_LEAK_RUN_LENGTH = 11


def _pad_rows(
    values: np.ndarray, bounds: np.ndarray, rows: np.ndarray, fill_value: int
) -> np.ndarray:
    lengths = bounds[rows + 1] - bounds[rows]
    matrix = np.full((len(rows), lengths.max()), fill_value, values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values[
        arrays.concat_ranges(bounds[rows], lengths)
    ]
    return matrix


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the best local alignment's score and passage start and end for each pair of rows.

    Each cell packs its score into the high 32 bits and its alignment start into the low 32, so one
    maximum propagates both. With a linear gap penalty, each row of cells is a running maximum.
    """
    columns = np.arange(passages.shape[1] + 1)
    gap_costs = (GAP * columns) << 32
    cells = np.tile(columns, (len(items), 1))
    column_max = cells.copy()
    for word in items.T:
        match_scores = np.where(passages == word[:, None], MATCH << 32, -MISMATCH << 32)
        cells[:, 1:] = np.maximum(
            cells[:, :-1] + match_scores, cells[:, 1:] - (GAP << 32)
        )
        cells = (
            np.maximum.accumulate(np.maximum(cells, columns) + gap_costs, axis=1)
            - gap_costs
        )
        np.maximum(column_max, cells, out=column_max)
    end = (column_max >> 32).argmax(axis=1)
    best_cell = column_max[np.arange(len(column_max)), end]
    return best_cell >> 32, best_cell & 0xFFFFFFFF, end


def _align(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "passage"):
        items, item_bounds = arrays.from_binary(batch["words"], np.uint64)
        passages, passage_bounds = arrays.from_binary(batch["passage"], np.uint64)
        # Bucket pairs by length to minimize padding.
        widths = np.diff(passage_bounds) + np.diff(item_bounds)
        order = np.argsort(widths)
        size_bucket = np.log2(widths[order]).astype(int)
        chunk_bounds = arrays.run_bounds(
            size_bucket, np.cumsum(widths[order]) // _CELLS_PER_BATCH
        )
        for rows in np.split(order, chunk_bounds[1:-1]):
            scores, start, end = smith_waterman(
                _pad_rows(items, item_bounds, rows, 0),
                _pad_rows(passages, passage_bounds, rows, 1),
            )
            passage_start = batch["start"].to_numpy()[rows]
            alignments = pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in ("doc_id", "item_id", "n_words")
                    },
                    "matched": scores / MATCH,
                    "word_start": passage_start + start,
                    "word_end": passage_start + end,
                }
            )
            yield alignments.filter(scores / MATCH >= batch["least"].to_numpy()[rows])


def _build_sketches(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a bitmap sketch of each item's words, indexed by the high bits of their hashes."""
    bits = _sketch_bits(hashes)
    sketches = np.zeros((len(bounds) - 1, _SKETCH_BYTES), np.uint8)
    np.bitwise_or.at(sketches, (arrays.rows_of(bounds), bits >> 3), 1 << (bits & 7))
    return arrays.to_binary(sketches.ravel(), np.arange(len(bounds)) * _SKETCH_BYTES)


def _sketch_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 48).astype(np.uint16) % (8 * _SKETCH_BYTES)


def score_upper_bounds(may_match: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an upper bound on each passage's alignment score. Passages must be non-empty.

    The bound is the maximum subarray sum when every word that may be in the item scores as a match.
    """
    scores = np.where(may_match, MATCH, -min(MISMATCH, GAP))
    # Offset each passage's prefix sums far below the previous one's so that no subarray spans both.
    totals = np.cumsum(scores) - (arrays.rows_of(bounds) << 32)
    return np.maximum.reduceat(
        totals - np.minimum.accumulate(totals - scores), bounds[:-1]
    ).clip(0)


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Deduplicate items, keeping the lowest ID, and compute word hashes, seeds and sketches."""

    def tokenize_items(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = split_normalized_words(batch["text"])
            hashes = words.hashes()
            seeds, bounds = hash_ngrams(hashes, words.bounds, seed_words)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "n_words": np.diff(words.bounds),
                    "words": arrays.to_binary(hashes, words.bounds),
                    "seeds": arrays.to_lists(seeds.view(np.int64), bounds),
                    "sketch": _build_sketches(hashes, words.bounds),
                }
            )

    deduped = benchmark.groupBy(sanitize_text()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    schema = (
        "item_id long, n_words long, words binary, seeds array<long>, sketch binary"
    )
    tokenized = map_batches(deduped, tokenize_items, schema)
    return materialize_table(
        tokenized.withColumn("item", xxhash64("item_id", "words")), "benchmark-items"
    )


def _broadcast_seed_bitmap(seeds: DataFrame) -> Broadcast:
    """Broadcast a fixed-size membership bitmap indexed by the low bits of each seed hash."""
    word_index = expr(f"shiftrightunsigned(seed, 6) & {_BITMAP_WORDS - 1} AS word")
    masks = seeds.groupBy(word_index).agg(
        expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits")
    )
    masks = masks.toArrow()
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _find_seed_hits(batches: Batches, bitmap: Broadcast, seed_words: int) -> Batches:
    """Yield the positions of n-grams found in the seed bitmap. False positives are possible."""
    for batch in slice_batches(batches):
        words = split_normalized_words(batch["text"])
        ngrams, bounds = hash_ngrams(words.hashes(), words.bounds, seed_words)
        ngrams = ngrams.view(np.int64)
        idx = np.flatnonzero(
            bitmap.value[ngrams >> 6 & _BITMAP_WORDS - 1] >> (ngrams & 63) & 1
        )
        rows = np.searchsorted(bounds, idx, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "seed": ngrams[idx],
                "at": idx - bounds[rows],
            }
        )


def _filter_chance_hits(hits: pa.RecordBatch) -> np.ndarray:
    diagonals = hits["at"].to_numpy() - np.arange(len(hits))
    run_lengths = np.diff(arrays.run_bounds(hits["doc_id"].to_numpy(), diagonals))
    return hits["seed"].to_numpy()[
        np.repeat(run_lengths < _MIN_LEAK_RUN_LENGTH, run_lengths)
    ]


def _flag_rare_seeds(
    documents: DataFrame, seeds: DataFrame, bitmap: Broadcast, seed_words: int
) -> DataFrame:
    """Add ``is_rare`` to each seed, based on the number of join pairs its chance hits produce."""

    def count_chance_hits(batches: Batches) -> Batches:
        for chunk in arrays.concat_in_batches(
            map(_filter_chance_hits, _find_seed_hits(batches, bitmap, seed_words)),
            2**21,
        ):
            yield pa.record_batch(list(np.unique_counts(chunk)), ["seed", "in_corpus"])

    corpus_counts = map_batches(
        documents, count_chance_hits, "seed long, in_corpus long"
    )
    combined = corpus_counts.unionByName(
        seeds.selectExpr("seed", "1L AS in_items"), True
    )
    pair_count = expr("nvl(sum(in_corpus), 0) * double(sum(in_items)) AS pairs")
    seed_counts = materialize_table(
        combined.groupBy("seed").agg(pair_count).filter("pairs IS NOT NULL"),
        "seed-counts",
    )
    min_threshold = lit(max(_RARE_COUNT, _RARE_RATE * documents.count()))
    median_pairs = median("pairs").over(Window.partitionBy("item"))
    seed_stats = salted_join(seeds, seed_counts, ["seed"]).withColumn(
        "limit", greatest(_RARE_FACTOR * median_pairs, min_threshold)
    )
    flagged = seed_stats.selectExpr(
        "seed", "item", "n_words", "place", "pairs <= limit AS is_rare"
    )
    return materialize_table(flagged, "judged-seeds")


def _extract_candidate_passages(batches: Batches) -> Batches:
    """Extract candidate passages, pruning those that cannot score ``least`` matched words."""
    for batch in slice_batches(batches):
        words = split_normalized_words(batch["text"])
        hashes, spans = words.hashes(), batch["wanted"].flatten()
        rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        doc_len = np.diff(words.bounds)[rows]
        start, end = (
            np.clip(spans.field(name).to_numpy(), 0, doc_len)
            for name in ("start", "end")
        )
        sketches = arrays.from_binary(spans.field("sketch"))[0].reshape(
            -1, _SKETCH_BYTES
        )
        min_matched = spans.field("least").to_numpy()
        chunk_bounds = arrays.run_bounds(np.cumsum(end - start) // _CELLS_PER_BATCH)
        for chunk in np.split(np.arange(len(rows)), chunk_bounds[1:-1]):
            lengths = (end - start)[chunk]
            passages = hashes[
                arrays.concat_ranges(words.bounds[rows[chunk]] + start[chunk], lengths)
            ]
            bits = _sketch_bits(passages)
            bounds = arrays.lengths_to_bounds(lengths)
            may_match = sketches[np.repeat(chunk, lengths), bits >> 3] >> (bits & 7) & 1
            candidates = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows[chunk]),
                    "item": spans.field("item").take(chunk),
                    "start": start[chunk],
                    "least": min_matched[chunk],
                    "passage": arrays.to_binary(passages, bounds),
                }
            )
            yield candidates.filter(
                score_upper_bounds(may_match, bounds) / MATCH >= min_matched[chunk]
            )


def find_alignments(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_matched: Column | float = 0,
) -> DataFrame:
    """Return the best alignment for every passage that shares a seed with a benchmark item.

    If all shared seeds are common, the alignment is returned only if ``matched`` is at least
    ``min_matched``, which may be an expression over ``n_words``.

    Columns: ``doc_id``, ``item_id``, the item's ``n_words``, ``matched`` (the score in units of
    matched words) and the half-open word span ``[word_start, word_end)`` in the document.
    """
    documents = (
        select_id_and_text(documents)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", sanitize_text())
    )
    items = _prepare_benchmark_items(benchmark, seed_words)
    seeds = items.select("item", "n_words", posexplode("seeds").alias("place", "seed"))
    bitmap = _broadcast_seed_bitmap(seeds)
    seeds = _flag_rare_seeds(documents, seeds, bitmap, seed_words)
    hits = map_batches(
        documents,
        lambda batches: _find_seed_hits(batches, bitmap, seed_words),
        "doc_id long, seed long, at long",
    )
    # Merge hits in the same diagonal band (similar implied item start) into one candidate passage.
    joined = salted_join(materialize_table(hits, "seed-hits"), seeds, ["seed"], "inner")
    diagonal = col("at") - col("place")
    padding = expr(f"n_words DIV 2 + {_BAND_WIDTH}")
    spans = joined.groupBy(
        "doc_id", "item", "n_words", floor(diagonal / _BAND_WIDTH)
    ).agg(
        (F.min(diagonal) - padding).alias("start"),
        (F.max(diagonal) + col("n_words") + padding).alias("end"),
        when(bool_or("is_rare"), 0.0).otherwise(min_matched).alias("least"),
    )
    spans = salted_join(
        materialize_table(spans, "places"), items.select("item", "sketch"), ["item"]
    )
    span_list = collect_list(struct("item", "start", "end", "least", "sketch")).alias(
        "wanted"
    )
    spans_by_doc = materialize_table(
        spans.groupBy("doc_id").agg(span_list), "wanted-passages"
    )
    candidate_docs = lookup(documents, spans_by_doc, ["doc_id"], "inner")
    passage_schema = "doc_id long, item long, start long, least double, passage binary"
    passages = materialize_table(
        map_batches(candidate_docs, _extract_candidate_passages, passage_schema),
        "passages",
    )
    pairs = salted_join(passages, items.drop("seeds", "sketch"), ["item"], "inner")
    schema = "doc_id long, item_id long, n_words long, matched double"
    return map_batches(pairs, _align, f"{schema}, word_start long, word_end long")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    seed_words: int = 3,
    min_share: float = 0.5,
    min_words: int = 8,
    max_required_words: int = 13,
) -> DataFrame:
    """Return each document's contamination flag, matching item count and best alignment.

    An alignment is a leak if its score, in matched words, reaches ``min_share`` of the item's
    length. This threshold is capped at ``max_required_words``, floored at ``min_words`` and never
    exceeds the item's length. Columns: ``doc_id``, ``contaminated``, ``n_items``, and the best
    alignment's ``score`` (as a fraction of the item; 0 if there is none), ``item_id``,
    ``word_start`` and ``word_end``. Ties break by lower item ID, then by earlier span. The flag
    does not depend on how often a leak is duplicated; an alignment below the threshold is reported
    only if it has a rare seed.

    Null texts and items shorter than a seed match nothing. Duplicate items count once. Rows with
    the same ID are treated as one document and share its result; rows with a null ID are not
    checked. Other columns are ignored. An empty corpus returns no rows, and an empty benchmark
    marks every document as clean.
    """
    capped_threshold = least(col("n_words") * min_share, lit(max_required_words))
    min_matched = least("n_words", greatest(capped_threshold, lit(min_words)))
    alignments = find_alignments(
        documents, benchmark, seed_words, min_matched
    ).withColumns(
        {"counts": col("matched") >= min_matched, "score": expr("matched / n_words")}
    )
    sort_key = struct(
        ~col("counts"), -col("score"), "item_id", "word_start", "word_end", "score"
    )
    doc_results = alignments.groupBy("doc_id").agg(
        count_distinct(when(col("counts"), struct("item_id"))).alias("n_items"),
        F.min(sort_key).alias("best"),
    )
    doc_ids = select_id_and_text(documents).select("doc_id")
    return lookup(
        doc_ids, materialize_table(doc_results, "contamination"), ["doc_id"]
    ).selectExpr(
        "doc_id",
        "nvl(n_items, 0) > 0 AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(best.score, 0) AS score",
        "best.item_id",
        "best.word_start",
        "best.word_end",
    )
