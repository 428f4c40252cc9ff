"""Bundles of lookup tables and their settings, committed atomically as a single version."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from halfstar.operators.lookup import LookupTable
from halfstar.session import run_concurrently
from halfstar.sources.store import (
    TableVersion,
    allocate_version_dir,
    commit_version,
    require_latest_version,
)


def write_bundle(
    spark: SparkSession, path: str, tables: Mapping[str, LookupTable], **settings: Any
) -> None:
    """Overwrite the bundle at ``path``. Readers see the previous version until all tables are written."""
    version_dir = allocate_version_dir(spark, path)
    run_concurrently(
        spark,
        (
            partial(table.frame.write.parquet, f"{version_dir}/{name}")
            for name, table in tables.items()
        ),
    )
    table_metadata = {
        name: {
            "keys": table.keys,
            "size": table.size(),
            "schema": table.frame.schema.jsonValue(),
        }
        for name, table in tables.items()
    }
    commit_version(spark, version_dir, {**settings, "tables": table_metadata})


def read_bundle(
    spark: SparkSession, source: str | TableVersion
) -> tuple[dict[str, LookupTable], dict[str, Any]]:
    """Read a bundle's tables and settings from the given version, or from the latest version at a path."""
    version_dir, settings = (
        source
        if isinstance(source, TableVersion)
        else require_latest_version(spark, source)
    )
    tables = {}
    for name, metadata in settings["tables"].items():
        df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{version_dir}/{name}"
        )
        tables[name] = LookupTable(df, *metadata["keys"], size=metadata["size"])
    return tables, settings
