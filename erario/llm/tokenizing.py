"""Tokenize documents and split their token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from erario.llm import arrays
from erario.llm.tasks import (
    Batches,
    select_id_and_text,
    slice_batches,
    map_batches,
    sanitize_text,
)
from erario.llm.words import WordSpans, split_on_whitespace

_SLICE_BYTES = 3 * 2**20
_MAX_CACHED_IDS = 2**23
_WORDS_PER_CALL = 256

# Synthetic text used to detect whether a tokenizer is whitespace-sensitive.
_PROBE_TEXT = "One  two,\nthree\tit's 45.\r\n Été \x0b(x)\x0c- end "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _CachingEncoder:
    """A tokenizer with a bounded cache of token ids per word.

    The cache is used only if the tokenizer discards whitespace, so that a text's ids are the
    concatenation of its words' ids. Lookups are many times faster than re-tokenizing each word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_PROBE_TEXT) == list(
            chain(*map(self._ids, _PROBE_TEXT.split()))
        )
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._separator = self._tokenizer.token_to_id("\n")
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        """Reset the cache.

        Word ``i`` in hash order has ``_counts[i]`` token ids, starting at ``_pool[_starts[i]]``.
        """
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._starts, self._counts = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._pool = np.empty(0, "<u4")

    def _learn(
        self, words: WordSpans, word_idx: np.ndarray, hashes: np.ndarray
    ) -> None:
        """Tokenize and cache the words at ``word_idx``, which must be in hash order."""
        content = words.data.tobytes()
        starts = words.starts[word_idx]
        ends = starts + words.lengths[word_idx]
        new_words = [
            content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        word_batches = (
            new_words[idx : idx + _WORDS_PER_CALL]
            for idx in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encoded = (
            self._ids(b"\n".join(batch).decode() + "\n") for batch in word_batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        counts = np.diff(np.flatnonzero(ids == self._separator), prepend=-1) - 1
        idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, idx, hashes)
        self._starts = np.insert(
            self._starts, idx, len(self._pool) + arrays.lengths_to_bounds(counts)[:-1]
        )
        self._counts = np.insert(self._counts, idx, counts)
        self._pool = np.concatenate([self._pool, ids[ids != self._separator]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's bounds."""
        if not self._by_word:
            encoded = [np.array(self._ids(text), "<u4") for text in texts.to_pylist()]
            return np.concatenate(encoded), arrays.lengths_to_bounds(
                np.array([len(ids) for ids in encoded])
            )
        if len(self._pool) > _MAX_CACHED_IDS:
            self._forget()
        words = split_on_whitespace(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        unique_word_idx = np.empty(len(hashes), np.int64)
        unique_word_idx[codes] = np.arange(len(codes))
        is_cache_miss = self._hashes[np.searchsorted(self._hashes, hashes)] != hashes
        if is_cache_miss.any():
            self._learn(words, unique_word_idx[is_cache_miss], hashes[is_cache_miss])
        cache_idx = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_idx][codes]
        counts = self._counts[cache_idx][codes]
        return (
            self._pool[arrays.concat_ranges(starts, counts)],
            arrays.lengths_to_bounds(counts)[words.bounds],
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return this Python worker's encoder, single-threaded as Spark runs one worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_id: int, size: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``size`` tokens.

    Output columns: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). ``tokenizer_path`` points to a
    ``tokenizers`` library file, which is only needed on the driver.

    Null or empty text produces just ``eos_id``. Duplicate rows and rows with a null id are chunked
    like any other. Other columns are ignored, and empty input produces empty output.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            ids, bounds = _get_encoder(definition.value).encode(batch["text"])
            token_counts = np.diff(bounds) + 1
            chunk_counts = -(-token_counts // size)
            row_idx = arrays.rows_of(arrays.lengths_to_bounds(chunk_counts))
            chunk_idx = arrays.concat_ranges(0, chunk_counts)
            lengths = np.minimum(token_counts[row_idx] - chunk_idx * size, size)
            ids_with_eos = np.insert(ids, bounds[1:], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * size,
                    "length": lengths,
                    "ids": arrays.to_binary(
                        ids_with_eos, arrays.lengths_to_bounds(lengths)
                    ),
                }
            )

    texts_df = select_id_and_text(documents).select("doc_id", sanitize_text())
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )
