"""Extract the main text of web pages by removing boilerplate repeated across their host.

Each page becomes a token stream: the words of its blocks, each combined with its layout slot.
A host's streams are concatenated, and a suffix array groups identical runs of tokens. Boilerplate
is any text covered by a run found on a large share of the host's pages, or located in a slot whose
text mostly recurs on other pages, such as rotating adverts. Blocks that are mostly covered are
dropped, and unique runs are kept. Repetition cannot detect boilerplate that occurs only once on a
host, so a final step drops the remaining blocks that the markup identifies as non-article content.

A large host is split into shards (the ``volume`` column) that each fit in one task. Each shard
first emits its locally frequent runs as candidates, then all shards count every candidate
(Savasere, Omiecinski and Navathe, VLDB 1995). A candidate needs at least two pages and half the
boilerplate share, and the number of shards is capped at half that share of the page count. A run
that is not a candidate in any shard is therefore too rare to be boilerplate.

A slot's text recurs if it appears on any two pages of the host. Recurrence within shards gives a
lower bound on a slot's recurring share. For an upper bound, shards compare only anchors
(minimizers): the minimum hash over the slightly shorter windows within each run. Identical runs
always share an anchor, and adjacent runs often do. Full runs are compared only for the slots that
these bounds leave undecided.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    isnull,
    least,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from erario.llm import arrays
from erario.llm.html_blocks import ARTICLE, FURNITURE, extract_text_blocks
from erario.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    map_groups,
    materialize_table,
    sanitize_text,
)
from erario.llm.url_filter import extract_host
from erario.llm.words import sliding_hashes, split_on_whitespace
from erario.operators.joins import salted_join
from erario.operators.reshape import union_tables

# A block or slot is boilerplate if more than this share of its tokens is covered.
_COVERAGE_THRESHOLD = 0.6
# The slot with the most words on a page is treated as an article if it has at least this many.
_MIN_ARTICLE_WORDS = 50

_BLOCK_DTYPE = np.dtype([("slot", "<u4"), ("bytes", "<u4"), ("zone", "u1")])
_ROW_BYTES = 100
_NULL_ID_SENTINEL = -(2**63)
_SHARDS_PER_BUCKET = 8
# A run's anchor is the minimum hash over this many windows within the run.
_ANCHOR_CHOICES = 3
_SHARD_KEY = ["host", "volume"]
_PARSED_SCHEMA = "host long, volume long, volumes long, page_id long, url string, blocks binary, text binary"
_OCCURRENCES_SCHEMA = (
    "host long, bucket long, volume long, hashes binary, has_id binary"
)
_MATCHES_SCHEMA = "host long, volume long, bucket long, recurring binary"
_COUNTS_SCHEMA = (
    "host long, mark long, is_slot boolean, hits long, most long, total long"
)
_RESULT_SCHEMA = (
    "page_id long, url string, text string, n_repeated long, n_declared long"
)


def suffix_classes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted to ``depth`` tokens and the bounds of its equal-prefix groups.

    The array is built by prefix doubling.
    """
    rank = pd.factorize(tokens)[0] + 1
    prefix_length, step = 1, 0
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = rank << 32
        keys[: max(len(rank) - step, 0)] |= rank[step:]
        order = np.argsort(keys)
        bounds = arrays.run_bounds(keys[order])
        prefix_length += step
        if prefix_length >= depth:
            return order, bounds
        rank[order] = arrays.rows_of(bounds) + 1


class _HostShard:
    """The token stream for one shard of a host's pages.

    Blocks shorter than a run are padded to the run length so they can match as a whole. Runs never
    cross block boundaries.
    """

    def __init__(self, pages: pa.Table, run_words: int):
        self.run_words = run_words
        self.blocks, self.page_bounds = arrays.from_binary(
            pages["blocks"], _BLOCK_DTYPE
        )
        content = b"".join(map(zlib.decompress, pages["text"].to_pylist()))
        byte_bounds = arrays.lengths_to_bounds(self.blocks["bytes"])
        self.texts = arrays.to_binary(np.frombuffer(content, np.uint8), byte_bounds)
        words = split_on_whitespace(self.texts)
        self.n_words = np.diff(words.bounds)
        self.lengths = np.maximum(self.n_words, run_words)
        self.bounds = arrays.lengths_to_bounds(self.lengths)
        self.slots = arrays.mix64(self.blocks["slot"]).view(np.int64)
        self.tokens = np.repeat(self.slots.view(np.uint64), self.lengths)
        self.tokens[
            arrays.concat_ranges(self.bounds[:-1], self.n_words)
        ] ^= words.hashes()
        self.starts = arrays.concat_ranges(
            self.bounds[:-1], self.lengths - run_words + 1
        )
        self.runs = sliding_hashes(self.tokens, run_words)[self.starts].view(np.int64)
        self.page, self.ids = pd.factorize(
            pages["page_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        )
        self.n_pages = len(self.ids)

    def page_per_token(self) -> np.ndarray:
        return np.repeat(self.page, np.diff(self.bounds[self.page_bounds]))

    def pages_per_run(self) -> np.ndarray:
        """For each run start position, count the distinct pages that contain the run."""
        order, bounds = suffix_classes(self.tokens, self.run_words)
        class_ids = np.empty(len(order), np.int64)
        class_ids[order] = arrays.rows_of(bounds)
        pairs = np.sort((class_ids << 32 | self.page_per_token())[self.starts])
        distinct_pairs = pairs[arrays.run_bounds(pairs)[:-1]]
        return np.bincount(distinct_pairs >> 32)[class_ids[self.starts]]

    def anchors(self, buckets: int) -> np.ndarray:
        """Return each run's anchor: a bucket in the high 32 bits and hash bits in the low 32."""
        n_windows = min(_ANCHOR_CHOICES, self.run_words)
        window_hashes = arrays.mix64(
            sliding_hashes(self.tokens, self.run_words - n_windows + 1)
        )
        min_hashes = arrays.mix64(
            np.min([window_hashes[self.starts + i] for i in range(n_windows)], axis=0)
        )
        return ((min_hashes >> 32) % buckets << 32 | min_hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def covered(self, run_mask: np.ndarray) -> np.ndarray:
        """Count the tokens in each block that are covered by the selected runs."""
        starts = self.starts[run_mask]
        starts, ends = arrays.merge_spans(starts, starts + self.run_words)
        return np.diff(
            np.searchsorted(arrays.concat_ranges(starts, ends - starts), self.bounds)
        )


def _parse_pages(batches: Batches) -> Batches:
    """Parse each page into blocks, compressing their text because it dominates the shuffle."""
    for batch in slice_batches(batches, "html"):
        blocks, texts = [], []
        for page_blocks in map(extract_text_blocks, batch["html"].to_pylist()):
            encoded = [block.text.encode() for block in page_blocks]
            metadata = [
                (block.slot, len(text), block.zone)
                for block, text in zip(page_blocks, encoded)
            ]
            blocks.append(np.array(metadata, _BLOCK_DTYPE).tobytes())
            texts.append(zlib.compress(b"".join(encoded), 1))
        parsed = batch.drop_columns("html").append_column(
            "blocks", pa.array(blocks, pa.binary())
        )
        yield parsed.append_column("text", pa.array(texts, pa.binary()))


def _is_in(values: np.ndarray, lookup_table: pa.Table) -> np.ndarray:
    return pd.Index(values).isin(lookup_table["mark"].to_numpy())


def _find_candidate_runs(run_words: int, min_share: float, pages: pa.Table) -> pa.Table:
    shard = _HostShard(pages, run_words)
    runs = np.unique(
        shard.runs[shard.pages_per_run() >= max(2, min_share / 2 * shard.n_pages)]
    )
    return pa.table(
        {"host": np.full(len(runs), pages["host"][0].as_py()), "mark": runs}
    )


def _bucket_count(pages: pa.Table) -> int:
    """Return the number of buckets for cross-shard hash matching, or 0 for a single-shard host."""
    n_shards = pages["volumes"][0].as_py() if len(pages) else 1
    return -(-n_shards // _SHARDS_PER_BUCKET) if n_shards > 1 else 0


def _bucket_hashes(
    pages: pa.Table, hashes: np.ndarray, bucket_ids: np.ndarray, has_id: np.ndarray
) -> pa.Table:
    """Group a shard's hashes by bucket, flagging those found on a page with a non-null id."""
    order = np.argsort(bucket_ids, kind="stable")
    bounds = arrays.run_bounds(bucket_ids[order])
    return pa.table(
        {
            "host": np.full(len(bounds) - 1, pages["host"][0].as_py()),
            "bucket": bucket_ids[order[bounds[:-1]]],
            "volume": np.full(len(bounds) - 1, pages["volume"][0].as_py()),
            "hashes": arrays.to_binary(hashes[order], bounds),
            "has_id": arrays.to_binary(has_id[order], bounds),
        }
    )


def _emit_anchor_hashes(run_words: int, pages: pa.Table) -> pa.Table:
    """Emit a shard's distinct anchors.

    Every page is treated as having an id, which can only raise the upper bound.
    """
    if not (buckets := _bucket_count(pages)):
        return pa.table({})
    anchors = pd.unique(_HostShard(pages, run_words).anchors(buckets))
    return _bucket_hashes(
        pages, anchors.astype(np.uint32), anchors >> 32, np.ones(len(anchors), bool)
    )


def _emit_run_hashes(run_words: int, pages: pa.Table, candidates: pa.Table) -> pa.Table:
    """Emit a shard's distinct run hashes for the undecided slots."""
    undecided = candidates.filter(candidates["is_undecided"])
    if not len(undecided) or not (buckets := _bucket_count(pages)):
        return pa.table({})
    shard = _HostShard(pages, run_words)
    in_undecided_slot = np.repeat(_is_in(shard.slots, undecided), shard.lengths)[
        shard.starts
    ]
    page_ids = shard.ids[shard.page_per_token()[shard.starts[in_undecided_slot]]]
    run_idx, runs = pd.factorize(shard.runs[in_undecided_slot])
    bucket_ids = (arrays.mix64(runs) >> 1).view(np.int64) % buckets
    return _bucket_hashes(
        pages, runs, bucket_ids, np.bincount(run_idx, page_ids != _NULL_ID_SENTINEL) > 0
    )


def _match_across_shards(dtype: DTypeLike, claims: pa.Table) -> pa.Table:
    """For each shard, return its hashes in this bucket that also occur in another shard.

    Rows with a null id count as a single page, even when they span several shards.
    """
    hashes, bounds = arrays.from_binary(claims["hashes"], dtype)
    hash_idx = pd.factorize(hashes)[0]
    has_id = arrays.from_binary(claims["has_id"], bool)[0]
    recurring = np.flatnonzero(
        ((np.bincount(hash_idx) > 1) & (np.bincount(hash_idx, has_id) > 0))[hash_idx]
    )
    matches = arrays.to_binary(hashes[recurring], np.searchsorted(recurring, bounds))
    return claims.select([*_SHARD_KEY, "bucket"]).append_column("recurring", matches)


def _count_recurrences(run_words: int, pages: pa.Table, given: pa.Table) -> pa.Table:
    """Count pages per candidate run and compute lower and upper bounds on recurring tokens per slot."""
    shard = _HostShard(pages, run_words)
    candidate_runs = given.filter(given["mark"].is_valid())
    shared_anchors, bounds = arrays.from_binary(given["recurring"], np.uint32)
    shared_anchors = (
        np.repeat(given["bucket"].fill_null(0).to_numpy(), np.diff(bounds)) << 32
        | shared_anchors
    )
    page_counts = shard.pages_per_run()
    runs = candidate_runs["mark"].to_numpy()
    may_recur = page_counts > 1
    if len(shared_anchors):
        may_recur |= pd.Index(shard.anchors(_bucket_count(pages))).isin(shared_anchors)
    run_hits = np.zeros(len(runs) + 1, np.int64)
    run_hits[pd.Index(runs).get_indexer(shard.runs)] = page_counts
    slots, slot_idx = np.unique_inverse(shard.slots)

    def build_count_column(
        run_counts: np.ndarray, block_counts: np.ndarray
    ) -> np.ndarray:
        return np.concatenate(
            [run_counts, np.bincount(slot_idx, block_counts).astype(np.int64)]
        )

    host = (pages if len(pages) else given)["host"][0].as_py()
    return pa.table(
        {
            "host": np.full(len(runs) + len(slots), host),
            "mark": np.concatenate([runs, slots]),
            "is_slot": np.arange(len(runs) + len(slots)) >= len(runs),
            "hits": build_count_column(run_hits[:-1], shard.covered(page_counts > 1)),
            "most": build_count_column(run_hits[:-1], shard.covered(may_recur)),
            "total": build_count_column(
                np.full(len(runs), shard.n_pages), shard.lengths
            ),
        }
    )


def _count_cross_shard_recurrences(
    run_words: int, pages: pa.Table, replies: pa.Table
) -> pa.Table:
    """Count the tokens per slot that recur on the host but not within this shard."""
    shared_runs, _ = arrays.from_binary(replies["recurring"], np.int64)
    if not len(shared_runs):
        return pa.table({})
    shard = _HostShard(pages, run_words)
    recurs_locally = shard.pages_per_run() > 1
    extra_coverage = shard.covered(
        recurs_locally | pd.Index(shard.runs).isin(shared_runs)
    ) - shard.covered(recurs_locally)
    slots, slot_idx = np.unique_inverse(shard.slots)
    return pa.table(
        {
            "host": np.full(len(slots), pages["host"][0].as_py()),
            "mark": slots,
            "is_slot": np.ones(len(slots), bool),
            "hits": np.bincount(slot_idx, extra_coverage).astype(np.int64),
        }
    )


def _is_article_like(slots: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    slot_idx = np.unique_inverse(slots).inverse_indices
    words_per_slot = np.bincount(slot_idx, n_words)
    return (slot_idx == words_per_slot.argmax()) & (
        words_per_slot.max() >= _MIN_ARTICLE_WORDS
    )


def _flag_boilerplate_blocks(
    blocks: np.ndarray,
    n_words: np.ndarray,
    is_covered: np.ndarray,
    in_recurring_slot: np.ndarray,
) -> np.ndarray:
    """Flag a page's boilerplate blocks. An article duplicated on other pages is not flagged."""
    if not (is_covered | in_recurring_slot).any():
        return is_covered
    in_article = blocks["zone"] == ARTICLE
    n_words = n_words * (blocks["zone"] != FURNITURE)
    if in_article.any():
        is_duplicate = n_words[is_covered].sum() > _COVERAGE_THRESHOLD * n_words.sum()
        return np.where(
            in_article, is_covered & ~is_duplicate, is_covered | in_recurring_slot
        )
    is_unique_content = _is_article_like(blocks["slot"], n_words * ~is_covered)
    is_repeated = is_covered | (in_recurring_slot & ~is_unique_content)
    if n_words[~is_repeated].any():
        return is_repeated
    return is_repeated & ~_is_article_like(blocks["slot"], n_words)


def _extract_shard_text(
    run_words: int, article_pages: int, pages: pa.Table, template: pa.Table
) -> pa.Table:
    shard = _HostShard(pages, run_words)
    is_slot = template["is_slot"].to_numpy()
    hits = template["hits"].to_numpy()
    in_article = shard.blocks["zone"] == ARTICLE

    def is_covered_by(run_mask: np.ndarray) -> np.ndarray:
        n_covered = shard.covered(_is_in(shard.runs, template.filter(run_mask)))
        return n_covered > _COVERAGE_THRESHOLD * shard.lengths

    is_covered = np.where(
        in_article,
        is_covered_by(~is_slot & (hits >= article_pages)),
        is_covered_by(~is_slot),
    )
    in_recurring_slot = _is_in(shard.slots, template.filter(is_slot))
    page_slices = [slice(*pair) for pair in pairwise(shard.page_bounds.tolist())]
    features = (shard.blocks, shard.n_words, is_covered, in_recurring_slot)
    is_repeated = is_covered.copy()
    for page_slice in page_slices:
        is_repeated[page_slice] = _flag_boilerplate_blocks(
            *(feature[page_slice] for feature in features)
        )
    is_markup_boilerplate = ~is_repeated & (shard.blocks["zone"] == FURNITURE)
    block_texts = shard.texts.to_pylist()
    is_content = ~is_repeated & ~is_markup_boilerplate
    texts = [
        b"\n".join(compress(block_texts[page_slice], is_content[page_slice]))
        for page_slice in page_slices
    ]
    return pa.table(
        {
            "page_id": pages["page_id"],
            "url": pages["url"],
            "text": pa.array(texts, pa.string()),
            "n_repeated": arrays.row_sums(is_repeated, shard.page_bounds),
            "n_declared": arrays.row_sums(is_markup_boilerplate, shard.page_bounds),
        }
    )


def extract_main_text(
    pages: DataFrame,
    *,
    run_words: int = 8,
    min_share: float = 0.6,
    article_pages: int = 8,
    volume_bytes: int = 2**20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, one block per line.

    ``n_repeated`` counts the blocks removed for repetition, and ``n_declared`` counts those removed
    based on markup alone.

    A run is ``run_words`` consecutive words, or an entire shorter block. It is boilerplate if it
    occurs in the same slot on at least ``min_share`` of a host's pages, with a minimum of two.
    Inside a marked article it must also occur on ``article_pages`` pages, so lines shared by only a
    few articles are kept. ``volume_bytes`` is the target amount of HTML per shard, and thus per
    suffix array; run counts and recurrence are still computed over the whole host.

    Null HTML produces empty text. Pages without a host are grouped as one host. Rows that share an
    id, or have a null id, count as one page, but each produces an output row. Other columns are
    ignored, and empty input produces empty output.
    """
    pages = pages.select(
        xxhash64(extract_host(col("url").cast("string"))).alias("host"),
        col("page_id").cast("long"),
        col("url").cast("string"),
        sanitize_text("html"),
    )
    shards_by_size = ceil(F.sum(octet_length("html") + _ROW_BYTES) / volume_bytes)
    n_shards = least(shards_by_size, floor(count("*") * min_share / 2)).alias("volumes")
    large_hosts = materialize_table(
        pages.groupBy("host").agg(n_shards).filter("volumes > 1"), "large-hosts"
    )
    # Rows with the same id count as one page, so they must hash to the same shard.
    shard_hash = xxhash64("page_id", when(isnull("page_id"), col("url")))
    sharded = salted_join(pages, large_hosts, ["host"]).fillna({"volumes": 1})
    sharded = sharded.withColumn("volume", pmod(shard_hash, "volumes"))
    # Every pass groups this table by the same key, so Spark parses and shuffles it only once.
    parser_input = sharded.select(*_SHARD_KEY, "volumes", "page_id", "url", "html")
    parsed = map_batches(parser_input, _parse_pages, _PARSED_SCHEMA)

    def replicate_to_shards(df: DataFrame) -> DataFrame:
        shard_ids = expr("explode(sequence(0L, nvl(volumes, 1) - 1))")
        return salted_join(df, large_hosts, ["host"]).withColumn("volume", shard_ids)

    def apply_per_shard(
        side_input: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = parsed.groupBy(*_SHARD_KEY).cogroup(side_input.groupBy(*_SHARD_KEY))
        return cogrouped.applyInArrow(
            lambda shard_pages, given: func(shard_pages, given), schema
        )

    def find_matches(claims: DataFrame, dtype: DTypeLike) -> DataFrame:
        return map_groups(
            claims,
            ["host", "bucket"],
            partial(_match_across_shards, dtype),
            _MATCHES_SCHEMA,
        )

    def sum_counts(counts: DataFrame, *columns: str) -> DataFrame:
        sums = [F.sum(column).alias(column) for column in columns]
        return counts.groupBy("host", "mark", "is_slot").agg(*sums)

    find_candidates = partial(_find_candidate_runs, run_words, min_share)
    candidate_runs = map_groups(
        parsed, _SHARD_KEY, find_candidates, "host long, mark long"
    ).distinct()
    anchors = map_groups(
        parsed, _SHARD_KEY, partial(_emit_anchor_hashes, run_words), _OCCURRENCES_SCHEMA
    )
    runs_and_anchors = union_tables(
        [replicate_to_shards(candidate_runs), find_matches(anchors, np.uint32)]
    )
    shard_counts = apply_per_shard(
        runs_and_anchors, partial(_count_recurrences, run_words), _COUNTS_SCHEMA
    )

    hits, total = col("hits"), col("total")
    is_template = when(col("is_slot"), hits > _COVERAGE_THRESHOLD * total).otherwise(
        (hits >= min_share * total) & (hits > 1)
    )
    is_undecided = (
        col("is_slot") & ~is_template & (col("most") > _COVERAGE_THRESHOLD * total)
    )
    candidates = sum_counts(shard_counts, "hits", "most", "total").filter(
        is_template | is_undecided
    )
    shard_candidates = replicate_to_shards(
        candidates.withColumn("is_undecided", is_undecided)
    )
    run_hashes = apply_per_shard(
        shard_candidates, partial(_emit_run_hashes, run_words), _OCCURRENCES_SCHEMA
    )
    cross_shard_counts = apply_per_shard(
        find_matches(run_hashes, np.int64),
        partial(_count_cross_shard_recurrences, run_words),
        "host long, mark long, is_slot boolean, hits long",
    )
    template = sum_counts(
        union_tables([candidates, cross_shard_counts]), "hits", "total"
    ).filter(is_template)
    extract_text = partial(_extract_shard_text, run_words, article_pages)
    return apply_per_shard(replicate_to_shards(template), extract_text, _RESULT_SCHEMA)
