"""Dimension tables as streams keep them: each job applies its change feed to stored tables and reads them back.

``out_dir`` holds the tables and the stream's checkpoint; the same folder
goes on where it stopped.  By default each run takes a new folder under the
session's checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table, table_path
from cartwheel.streaming import dimensions


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or f"{checkpoint_root(spark)}/dimensions/{uuid.uuid4().hex}"


def dimension_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current rows of every dimension table; deletes remove rows, empty values never clear cells."""
    return dimensions.keep_dimensions(spark, table_path(base_dir, "dim_topic"), _root(spark, out_dir))


def mirror_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current row per primary key of every business table."""
    return dimensions.keep_mirror(spark, table_path(base_dir, "db_topic"), _root(spark, out_dir))


def routed_dimension_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dimension tables that the routing rules configure, with the rules as they are at each batch."""
    return dimensions.keep_routed_dimensions(
        spark, table_path(base_dir, "dim_topic"), _root(spark, out_dir), lambda: read_table(spark, base_dir, "table_process_dim"))
