from __future__ import annotations

import random

import pytest

from erario.schemas import BRONZE_TABLES
from erario.silver.stage import clean_table
from erario.silver.star import StarSchema
from erario.sources.tables import read_tables
from erario.sources.workspace import BROADCAST_LIMIT
from tests.support import (
    assert_same_rows,
    make_income_line,
    measure_shuffle,
    write_sources,
)


@pytest.mark.parametrize("mode", ["legacy", "remap"])
def test_long_unit_names_do_not_trigger_fact_shuffle(spark, tmp_path, configure, mode):
    # The synthetic names are long and use random bytes so that they do not compress.
    names = [
        f"MUNICIPALIDAD {random.Random(i).randbytes(500).hex()}" for i in range(200)
    ]
    lines = [
        make_income_line(sec_ejec=str(i), ejecutora_nombre=name)
        for i, name in enumerate(names)
    ]
    bronze = read_tables(
        spark, write_sources(tmp_path, {"income_lines": lines}, sample_rows=False)
    )
    configure({BROADCAST_LIMIT: "50000", "spark.sql.autoBroadcastJoinThreshold": "-1"})

    fact = StarSchema(bronze.only(BRONZE_TABLES).each(clean_table), bronze, mode)[
        "fact_income"
    ]
    assert measure_shuffle(fact, "shuffleRecordsWritten") == 0
    assert_same_rows(fact.select("id_ejecutora"), [(i + 1,) for i in range(200)])
