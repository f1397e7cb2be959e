"""Small synthetic corpora for testing the training-data operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from erario.sources.workspace import materialize

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu ña zé".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "bucket count dropped evidence holders host item_id key label leaf length lines node offset"
    " partition path rank records region row score shape size spans template text_key vector volume"
).split()


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def replace_words(text: str, count: int, seed: int) -> str:
    """Replace ``count`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i, word in zip(
        rng.sample(range(len(words)), count), generate_words(count, seed)
    ):
        words[i] = word
    return " ".join(words)


def make_stored_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame backed by a few Parquet files, like the operators' real inputs."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return materialize(spark.createDataFrame(arrow_table).coalesce(3))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_stored_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_stored_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: lit("extra") for name in names})
