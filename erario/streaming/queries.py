"""Queries that run the streaming jobs until all available data in a folder is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.silver.queries import get_star_schema
from erario.sources.workspace import allocate_temp_path
