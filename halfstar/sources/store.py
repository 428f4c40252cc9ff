"""Versioned result tables with atomic commits.

Each write goes to a new ``v<number>-<suffix>`` directory of plain Parquet under the table's path and
is committed only once its manifest exists. Readers use the latest committed version, so an interrupted job
leaves the previous version in use, and a job can read the table that it overwrites. A process deletes
only versions that it wrote itself; :func:`list_expired_versions` lists all expired versions.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_manifest.json"
VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]+")

# Upserts are stored as delta layers on top of the last full snapshot and compacted at this many layers.
MAX_LAYERS = 16
# Retain the previous version as well, for readers that have just opened it.
VERSIONS_KEPT = 2

_versions_written_by_process: set[str] = set()


class TableVersion(NamedTuple):
    """A committed table version: its directory and manifest."""

    folder: str
    manifest: dict[str, Any]

    @property
    def name(self) -> str:
        """The directory's base name, which other versions use to reference this one."""
        return self.folder.rpartition("/")[2]


def allocate_version_dir(spark: SparkSession, path: str) -> str:
    """Allocate a directory path for the next version of the table at ``path``."""
    version_names = _list_version_names(spark, path)
    next_number = (
        int(VERSION_NAME.fullmatch(version_names[-1]).group(1)) + 1
        if version_names
        else 1
    )
    folder = f"{path}/v{next_number:010d}-{uuid.uuid4().hex[:8]}"
    _versions_written_by_process.add(folder)
    return folder


def commit_version(
    spark: SparkSession, folder: str, manifest: dict[str, Any]
) -> TableVersion:
    """Commit a fully written directory as the current version by writing its manifest."""
    fs, temp_path = locate(spark, f"{folder}/{MANIFEST}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(manifest).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, locate(spark, f"{folder}/{MANIFEST}")[1]):
        raise OSError(f"Could not commit {folder}")
    return TableVersion(folder, manifest)


def get_latest_version(spark: SparkSession, path: str) -> TableVersion | None:
    """Return the latest committed version of ``path``, or ``None`` if there is none."""
    return next(iter_committed_versions(spark, path), None)


def iter_committed_versions(spark: SparkSession, path: str) -> Iterator[TableVersion]:
    """Iterate over the committed versions of ``path``, newest first."""
    return filter(
        None,
        (
            get_version_at(spark, f"{path}/{name}")
            for name in reversed(_list_version_names(spark, path))
        ),
    )


def get_version_at(spark: SparkSession, folder: str) -> TableVersion | None:
    """Return the version stored in ``folder``, or ``None`` if it is not committed."""
    fs, manifest_path = locate(spark, f"{folder}/{MANIFEST}")
    if not fs.exists(manifest_path):
        return None
    stream = fs.open(manifest_path)
    try:
        return TableVersion(folder, json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


def list_expired_versions(spark: SparkSession, path: str) -> list[str]:
    """List directories older than the retained versions, excluding any they reference as a layer or ``base``."""
    retained_versions = list(
        islice(iter_committed_versions(spark, path), VERSIONS_KEPT)
    )
    referenced_names = {
        name
        for _, manifest in retained_versions
        for name in (*manifest.get("below", []), manifest.get("base"))
    }
    older_names = (
        name
        for name in _list_version_names(spark, path)
        if retained_versions and name < retained_versions[-1].name
    )
    return [f"{path}/{name}" for name in older_names if name not in referenced_names]


def delete_expired_versions(spark: SparkSession, path: str) -> None:
    """Delete the expired versions that were written by this process."""
    for folder in _versions_written_by_process.intersection(
        list_expired_versions(spark, path)
    ):
        fs, hadoop_path = locate(spark, folder)
        fs.delete(hadoop_path, True)
        _versions_written_by_process.discard(folder)


def require_latest_version(spark: SparkSession, path: str) -> TableVersion:
    """Return the latest committed version of ``path``, or raise ``FileNotFoundError`` if there is none."""
    version = get_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"Nothing has been stored at {path}")
    return version


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **metadata: Any
) -> DataFrame:
    """Overwrite the table at ``path`` and return the committed data. ``metadata`` is added to the manifest."""
    spark = df.sparkSession
    folder = allocate_version_dir(spark, path)
    df.write.partitionBy(*partition_by).parquet(folder)
    return read_version(
        spark,
        commit_version(spark, folder, {"schema": df.schema.jsonValue(), **metadata}),
    )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return read_version(spark, require_latest_version(spark, path))


def read_or_create_table(initial: DataFrame, path: str) -> DataFrame:
    """Read the table at ``path``, creating it from ``initial`` if it does not exist."""
    version = get_latest_version(initial.sparkSession, path)
    return (
        read_version(initial.sparkSession, version)
        if version
        else write_table(initial, path)
    )


def upsert_table(
    updates_df: DataFrame, path: str, keys: Sequence[str], **metadata: Any
) -> DataFrame:
    """Upsert rows by key. ``updates_df`` must have at most one row per key.

    Only the updates are written (merge-on-read), so frequent small upserts do not each rewrite a large table.
    """
    version = get_latest_version(updates_df.sparkSession, path)
    previous_layers = (
        [*version.manifest.get("below", []), version.name] if version else []
    )
    merged_df = write_table(
        updates_df, path, keys=list(keys), below=previous_layers, **metadata
    )
    return (
        merged_df
        if len(previous_layers) < MAX_LAYERS
        else write_table(merged_df, path, **metadata)
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the name, size and modification time of every file at ``path``, which may be a file, directory or glob."""
    fs, pattern = locate(spark, path)
    entries = []
    for match in fs.globStatus(pattern) or []:
        file_iter = fs.listFiles(match.getPath(), True)
        while file_iter.hasNext():
            status = file_iter.next()
            entries.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(sorted(entries))).hex


def read_version(spark: SparkSession, version: TableVersion) -> DataFrame:
    """Read the table as of ``version``, merging any upsert layers to keep the latest row per key."""
    schema = StructType.fromJson(version.manifest["schema"])
    path = version.folder.rpartition("/")[0]
    layer_dirs = [
        *(f"{path}/{name}" for name in version.manifest.get("below", [])),
        version.folder,
    ]
    layers = [spark.read.schema(schema).parquet(folder) for folder in layer_dirs]
    if len(layers) == 1:
        return layers[0]
    unioned_df = reduce(
        DataFrame.union,
        (layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)),
    )
    latest_row = F.max_by(F.struct(*schema.names), "_layer").alias("_row")
    return (
        unioned_df.groupBy(*version.manifest["keys"]).agg(latest_row).select("_row.*")
    )


def _list_version_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if VERSION_NAME.fullmatch(name))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that other programs resolve it to the same location as Spark."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, to support any storage Spark can write to."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
