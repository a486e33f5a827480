"""Atomic, idempotent outputs: a failed or retried job leaves no partial or duplicate data.

Spark's ``overwrite`` mode deletes before it writes, so a failure loses the table, and a job can't
replace a table that it is reading. The classes here always write to a new directory first.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64
from pyspark.sql.types import StructType

from gaugeworks.operators.joins import null_safe_join
from gaugeworks.session import cached
from gaugeworks.sources.files import HadoopFileSystem

_PARTITION = "part"
_UNPARTITIONED = ""
_PARQUET_CODEC = "zstd"

# Number of recent versions to retain, so that in-flight reads of them can finish.
RETAINED_VERSIONS = 3

# A partition with this many directories is compacted into one on the next append.
FOLDERS_PER_PARTITION = 32

# For batches up to this size, broadcast the row hashes to prefilter the table for deduplication.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Version:
    """A committed table snapshot: its directories by partition, and writer metadata (``notes``)."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def pointer(self) -> str:
        """The path of the manifest that commits this version, relative to the table root."""
        return f"versions/{self.number:012d}.json"

    def contents(self) -> set[str]:
        """Return all paths referenced by this version, relative to the table root."""
        leaves = [folder for group in self.folders.values() for folder in group]
        return {
            self.pointer,
            *leaves,
            *(leaf.partition(f"/{_PARTITION}=")[0] for leaf in leaves),
        }


class VersionedTable:
    """A single-writer table that commits by writing new directories and then a small manifest.

    Readers use the latest manifest, so commits are atomic. A commit rewrites only the partitions
    that it replaces.

    Args:
        spark: The session used for reads.
        path: The table's root directory.
        schema: The table schema, as a DDL string.
        partition_by: An expression of bounded cardinality, yielding a number or path-safe string.
        rebalance: Whether to shuffle each partition's rows into a few well-sized files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._files = HadoopFileSystem(spark, path)
        self._recent = [_read_latest_version(self._files, self._path)]
        self._made_here: set[str] = set()

    @property
    def version(self) -> Version:
        """The latest version loaded or committed by this instance; number 0 if there is none."""
        return self._recent[-1]

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the table, or of the given partitions."""
        stored = self.version.folders
        names = stored if partitions is None else partitions
        return [
            f"{self._path}/{folder}"
            for name in names
            for folder in stored.get(name, ())
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table or the given partitions; the result is empty if nothing was written."""
        folders = self.folders(partitions)
        if not folders:
            null_cols = [
                lit(None).cast(col.dataType).alias(col.name) for col in self._schema
            ]
            return self._spark.range(0).limit(0).select(null_cols)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, whether or not the table has them."""
        partitions_df = df.select(self.partition_by.cast("string")).distinct()
        return sorted(name for (name,) in partitions_df.collect())

    def overlap_with(self, df: DataFrame) -> list[str]:
        """Return the partition values of ``df`` that already exist in the table."""
        stored = self.version.folders
        return (
            [name for name in self.partitions_of(df) if name in stored]
            if stored
            else []
        )

    def changed_since(self, version_number: int) -> list[str]:
        """Return the partitions written to after the given version."""
        return [
            name
            for name, folders in self.version.folders.items()
            if int(folders[-1].removeprefix("data/").partition("-")[0]) > version_number
        ]

    def replace(self, df: DataFrame, order: Sequence[str] = (), **notes) -> None:
        """Atomically overwrite the whole table with ``df``."""
        self.append(df, replacing=self.version.folders, order=order, **notes)

    def append(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        order: Sequence[str] = (),
        **notes,
    ) -> None:
        """In one commit, drop the partitions in ``replacing``, append ``df`` and update ``notes``.

        Pass ``order`` if the rows are already clustered by partition. They are then sorted locally
        by those columns and written without a shuffle.
        """
        dropped = set(replacing)
        folders = {
            name: dirs
            for name, dirs in self.version.folders.items()
            if name not in dropped
        }
        df = df.select(self._schema.names)
        to_compact = [
            name for name, dirs in folders.items() if len(dirs) >= FOLDERS_PER_PARTITION
        ]
        if to_compact:
            df = df.unionByName(self.read(to_compact))
            folders = {
                name: dirs for name, dirs in folders.items() if name not in to_compact
            }
        folder = f"data/{self.version.number + 1}-{uuid.uuid4().hex}"
        written = self._write(df, folder, order)
        for name, leaf in written.items():
            folders[name] = [*folders.get(name, ()), leaf]
        version = Version(
            self.version.number + 1, folders, {**self.version.notes, **notes}
        )
        self._files.create(
            f"{self._path}/{version.pointer}", json.dumps(asdict(version))
        )
        self._made_here.update(written.values(), [folder, version.pointer])
        self._recent = [*self._recent, version][-RETAINED_VERSIONS:]
        self._drop_own_superseded_files()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
        **notes,
    ) -> None:
        """Delete the rows whose keys appear in ``scope`` (default: ``df``), and insert ``df``."""
        scope = df if scope is None else scope
        affected = self.overlap_with(scope)
        unmatched_df = null_safe_join(
            self.read(affected), scope.select(*keys), keys, "left_anti"
        )
        self.append(
            unmatched_df.union(df.select(self._schema.names)),
            replacing=affected,
            **notes,
        )

    def insert_new(self, df: DataFrame) -> None:
        """Insert the distinct rows not already in this partitioned table; nulls compare equal.

        Only the affected partitions are read. For a small batch, only existing rows whose hash
        matches an incoming row are shuffled.
        """
        df = df.select(self._schema.names).distinct()
        if not self.version.folders:
            self.append(df)
            return
        with cached(df):
            existing_df = self.read(self.partitions_of(df))
            if df.count() <= MAX_BROADCAST_ROWS:
                row_hash = xxhash64(*df.columns)
                hashes_df = broadcast(df.select(row_hash.alias("_digest")))
                existing_df = existing_df.join(
                    hashes_df, row_hash == F.col("_digest"), "left_semi"
                )
            self.append(df.subtract(existing_df))

    def _write(
        self, df: DataFrame, folder: str, order: Sequence[str]
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return the relative path of each partition."""
        target = f"{self._path}/{folder}"
        if self.partition_by is None:
            df.write.parquet(target, compression=_PARQUET_CODEC)
            return {_UNPARTITIONED: folder}
        df = df.withColumn(_PARTITION, self.partition_by)
        if order:
            df = df.sortWithinPartitions(_PARTITION, *order)
        elif self._rebalance:
            df = df.hint("rebalance", _PARTITION)
        df.write.parquet(target, partitionBy=_PARTITION, compression=_PARQUET_CODEC)
        prefix = f"{_PARTITION}="
        names = [name for name in self._files.names(target) if name.startswith(prefix)]
        return {name.removeprefix(prefix): f"{folder}/{name}" for name in names}

    def _drop_own_superseded_files(self) -> None:
        """Delete files written by this instance that no retained version references.

        This bounds the disk usage of a long-running writer. Files from earlier runs are kept.
        """
        referenced = set().union(*(version.contents() for version in self._recent))
        for entry in sorted(self._made_here - referenced):
            self._files.remove_own(f"{self._path}/{entry}")
        self._made_here &= referenced


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the current data directories of a :class:`VersionedTable`, for external readers."""
    version = _read_latest_version(HadoopFileSystem(spark, path), path)
    return [
        f"{path}/{folder}" for group in version.folders.values() for folder in group
    ]


def stale_folders(spark: SparkSession, path: str) -> list[str]:
    """Return a :class:`VersionedTable`'s unreferenced directories, excluding in-flight writes."""
    fs = HadoopFileSystem(spark, path)
    version = _read_latest_version(fs, path)
    referenced = version.contents()
    return [
        f"{path}/data/{name}"
        for name in fs.names(f"{path}/data")
        if int(name.partition("-")[0]) <= version.number
        and f"data/{name}" not in referenced
    ]


def _read_latest_version(fs: HadoopFileSystem, path: str) -> Version:
    manifests = [
        name for name in fs.names(f"{path}/versions") if name.endswith(".json")
    ]
    if not manifests:
        return Version()
    return Version(**json.loads(fs.read_bytes(f"{path}/versions/{manifests[-1]}")))


class BatchFolder:
    """A directory of named batches, each written atomically and exactly once.

    Several streams may write to it, and another may read it as its source.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self._spark = spark
        self._path = path.rstrip("/")
        self._file_format = file_format
        self._files = HadoopFileSystem(spark, path)
        self._files.make_folder(path)

    def add(self, df: DataFrame, batch_id: str, day: str = "") -> bool:
        """Write a batch idempotently, under a daily subdirectory if ``day`` is given.

        Returns:
            True if this call wrote the batch, False if an earlier attempt already did.
        """
        parent = f"{self._path}/day-{day}" if day else self._path
        if self._files.exists(f"{parent}/batch-{batch_id}"):
            return False
        staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
        options = (
            {"compression": _PARQUET_CODEC} if self._file_format == "parquet" else {}
        )
        df.write.save(staging_path, self._file_format, **options)
        self._files.publish(staging_path, f"{parent}/batch-{batch_id}")
        return True

    def read(self, schema: str) -> DataFrame:
        """Read all committed batches that haven't been archived."""
        reader = self._spark.read.option("recursiveFileLookup", True)
        return reader.load(self._path, self._file_format, schema)

    def retire(self, keep_days: int) -> None:
        """Archive all but the latest ``keep_days`` days to ``_retired``, which readers skip."""
        days = [
            name for name in self._files.names(self._path) if name.startswith("day-")
        ]
        for day in days[:-keep_days]:
            archive_dir = f"{self._path}/_retired/{day}"
            self._files.make_folder(archive_dir)
            self._files.publish(
                f"{self._path}/{day}", f"{archive_dir}/{uuid.uuid4().hex}"
            )


class TextDocument:
    """A text document at a fixed path, stored as one directory's part files in name order.

    New content is written to a staging directory and swapped in with two renames, so the directory
    never mixes two versions. The document from an earlier run is kept under ``_replaced``.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = f"{parent.rstrip('/')}/{name}"
        self._spark = spark
        self._spare = f"{parent.rstrip('/')}/_replaced"
        self._files = HadoopFileSystem(spark, parent)
        self._made_here = False

    def exists(self) -> bool:
        """Return whether the document exists."""
        return self._files.exists(self.path)

    def replace(self, lines_df: DataFrame, compression: str = "none") -> None:
        """Overwrite the document, preserving line order; ``compression`` is a codec name."""
        staging_path, backup_path = (
            f"{self._spare}/{uuid.uuid4().hex}" for _ in range(2)
        )
        lines_df.write.text(staging_path, compression=compression)
        if self.exists():
            self._files.publish(self.path, backup_path)
        self._files.publish(staging_path, self.path)
        if self._made_here:
            self._files.remove_own(backup_path)
        self._made_here = True

    def read(self) -> DataFrame:
        """Read the lines into a ``value`` column; a missing document yields no rows."""
        return self._spark.read.text([self.path] if self.exists() else [], lineSep="\n")

    def parts(self) -> Iterator[bytes]:
        """Yield the contents of each part file, in order."""
        for name in self._files.names(self.path):
            if name.startswith("part-"):
                yield self._files.read_bytes(f"{self.path}/{name}")
