"""Link near-duplicate documents with an exact Jaccard similarity join on word shingles.

Links are found by the metric-space join in ``metric_join``. Random pivots do not work for its
initial partitioning, because almost all document pairs are at distance 1 and would fall into every
window. The initial pivots are chosen by prefix filtering instead: with shingles ordered from rare
to common, two linked sets must share a shingle in their prefixes (Chaudhuri et al., ICDE 2006).
The pivot of a shingle is the lowest-id document with that shingle in its prefix, and each set is
assigned to the regions of its prefix shingles' pivots. No link is missed, and sets made up mostly
of unique shingles are not assigned to any region.

Identical sets are deduplicated before the join, so each is joined only once.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    expr,
    first,
    posexplode,
    sort_array,
)

from erario.llm import arrays
from erario.llm.holders import DocumentFrequencyReader, with_document_frequencies
from erario.llm.metric_join import join_regions
from erario.llm.tasks import (
    Batches,
    select_id_and_text,
    slice_batches,
    map_batches,
    materialize_table,
    total_bytes,
)
from erario.llm.words import hash_ngrams, split_on_whitespace
from erario.operators.components import connected_components
from erario.operators.joins import lookup, salted_join

_BYTES_PER_WORD = 6
_SETS_SCHEMA = "doc_id long, key binary, size long, elements binary, first array<long>"


def _distinct_shingles(
    shingle_words: int, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    ngrams = hash_ngrams(words.hashes(), words.bounds, shingle_words, short_as_one=True)
    return arrays.distinct_per_row(*ngrams)


def _build_shingle_sets(
    batches: Batches, shingle_words: int, percent: int, counts: DocumentFrequencyReader
) -> Batches:
    """Build each document's shingle set, listing shared and prefix shingles only if it can link."""
    for batch in slice_batches(batches):
        shingles, bounds = _distinct_shingles(shingle_words, batch["text"])
        keys = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(bounds.tolist())
        ]
        sizes = np.diff(bounds)
        frequencies = counts.of(shingles, batch)
        n_shared = arrays.row_sums(frequencies > 1, bounds)
        min_overlap = np.maximum(-(-percent * sizes // 100), 1)
        prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
        shared_idx = np.flatnonzero(
            (frequencies > 1) & np.repeat(prefix_lengths > 0, sizes)
        )
        shared_bounds = arrays.lengths_to_bounds(
            np.where(prefix_lengths > 0, n_shared, 0)
        )
        order = np.lexsort((frequencies[shared_idx], arrays.rows_of(shared_bounds)))
        elements = shingles[shared_idx[order]].view(np.int64)
        prefixes = elements[arrays.concat_ranges(shared_bounds[:-1], prefix_lengths)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": pa.array(keys, pa.binary()),
                "size": sizes,
                "elements": arrays.to_binary(elements, shared_bounds),
                "first": arrays.to_lists(
                    prefixes, arrays.lengths_to_bounds(prefix_lengths)
                ),
            }
        )


def _assign_regions(distinct_sets: DataFrame) -> DataFrame:
    """Replicate each distinct set once per pivot of its prefix shingles."""
    prefix_shingles = distinct_sets.select(
        "key", "node", explode("first").alias("shingle")
    )
    shingle_stats = prefix_shingles.groupBy("shingle").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    pivots = materialize_table(
        shingle_stats.filter("n > 1").drop("n"), "shingle-pivots"
    )
    matched = salted_join(prefix_shingles, pivots, ["shingle"], "inner")
    set_pivots = matched.groupBy("key").agg(
        sort_array(collect_set("pivot")).alias("pivots")
    )
    sets_with_pivots = lookup(
        distinct_sets.drop("first"),
        materialize_table(set_pivots, "set-pivots"),
        ["key"],
        "inner",
    )
    members = sets_with_pivots.select("*", posexplode("pivots").alias("rank", "region"))
    return members.withColumn("earlier", expr("slice(pivots, 1, rank)")).drop(
        "pivots", "rank"
    )


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        edge_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _links_to_star_edges(members: pa.Table, links: np.ndarray) -> pa.Table:
    """Collapse links into one row per linked member, with its component root and link count."""
    src, dst, _ = links
    copies = members["copies"].to_numpy()
    n_links = np.zeros(len(members), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    root = members["node"].take(_connected_components(len(members), src, dst))
    star_edges = {
        "key": members["key"],
        "node": members["node"],
        "root": root,
        "links": n_links,
    }
    return pa.table(star_edges).filter(n_links > 0)


def _links_to_pairs(members: pa.Table, links: np.ndarray) -> pa.Table:
    src, dst, overlap = links
    nodes = members["node"].to_numpy()
    sizes = members["size"].to_numpy()
    return pa.table(
        {
            "doc_id": np.minimum(nodes[src], nodes[dst]),
            "other_id": np.maximum(nodes[src], nodes[dst]),
            "similarity": overlap / (sizes[src] + sizes[dst] - overlap),
        }
    )


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle forms a
    single shingle; null or blank text has no shingles and is never linked. Shingles are compared by
    64-bit hash. Each row is a document: duplicate rows are linked to each other, and rows with a
    null id are excluded from the join. Other columns are ignored, and empty input produces empty
    output.

    ``sets_per_task`` limits memory per task; a set with over 1,024 shingles counts as several.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        shingle_words: int = 5,
        percent: int = 80,
        sets_per_task: int = 768,
    ):
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100.")
        documents = select_id_and_text(documents)
        expected_shingles = total_bytes(documents) / _BYTES_PER_WORD
        annotated, frequency_reader = with_document_frequencies(
            documents, partial(_distinct_shingles, shingle_words), expected_shingles
        )
        build_sets = partial(
            _build_shingle_sets,
            shingle_words=shingle_words,
            percent=percent,
            counts=frequency_reader,
        )
        self._sets = materialize_table(
            map_batches(annotated, build_sets, _SETS_SCHEMA), "shingle-sets"
        )
        candidates = self._sets.filter("doc_id IS NOT NULL AND size(first) > 0")
        distinct_sets = candidates.groupBy("key", "size").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("elements").alias("elements"),
            first("first").alias("first"),
        )
        self._classes = materialize_table(distinct_sets, "distinct-sets")
        self._join = partial(
            join_regions,
            _assign_regions(self._classes),
            percent,
            sets_per_task=sets_per_task,
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` for each link between distinct sets.

        Each set is represented by its lowest document id.
        """
        return self._join(
            _links_to_pairs, "doc_id long, other_id long, similarity double"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        ``component_id`` is the lowest id in the row's connected component, including its own.
        ``n_links`` counts the other rows directly linked to it, including duplicates.
        """
        star_edges = materialize_table(
            self._join(
                _links_to_star_edges, "key binary, node long, root long, links long"
            ),
            "stars",
        )
        components = connected_components(star_edges.select("node", "root"))
        degrees = star_edges.groupBy("key").agg(F.sum("links").alias("links"))
        linked_sets = (
            self._classes.join(degrees, "key", "left")
            .join(components, "node", "left")
            .selectExpr(
                "key",
                "nvl(component, node) AS lowest",
                "nvl(links, 0) + copies - 1 AS n",
            )
        )
        document_sets = self._sets.select("doc_id", "key", "size")
        return salted_join(
            document_sets, materialize_table(linked_sets, "linked-sets"), ["key"]
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "nvl2(doc_id, nvl(lowest, doc_id), NULL) AS component_id",
            "nvl2(doc_id, nvl(n, 0), 0) AS n_links",
        )
