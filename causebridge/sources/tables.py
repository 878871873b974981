"""Versioned tables stored as plain zstd Parquet directories, with crash-safe commits.

A write stages its data in ``_work``, next to the table, and records a commit intent. The staged
files are then moved into place together with a small version file. If a job fails before the intent
is recorded, the table is unchanged; if it fails afterwards, the next access to the table completes
the commit. Replaced files are retained in ``_work``. Concurrent writers are not supported.
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from causebridge.errors import InvalidDataError, MissingInputError, StaleTableError
from causebridge.functions.columns import named
from causebridge.schema import require_columns
from causebridge.sources import files

COMPRESSION = "zstd"
FOLDER_BYTES_SETTING = "spark.causebridge.folderBytes"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Partition column for tables that are updated by key and are too large for a single directory.
KEY_RANGE = "key_range"

TableMetadata = dict[str, Any]

_DEFAULT_FOLDER_BYTES = 2**28
_MAX_FOLDERS = 2**16
_BYTES_PER_ID = 16
_MAX_OPEN_FILES = 32
# Updates compact files that would average below this size into files of about _PIECE_ROWS rows.
_SMALL_FILE_BYTES = 2**21
_PIECE_ROWS = 500_000
_VERSION_FILE = "_version.json"


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. ``build_id`` changes only when the table is overwritten.

    ``figures`` holds the metrics observed during the write. If the partition count ``folders``
    exceeds one, each row's partition is the SQL expression ``spread_by`` modulo that count.
    """

    build_id: str
    number: int
    schema: dict[str, Any]
    notes: TableMetadata
    figures: dict[str, Any] = field(default_factory=dict)
    folders: int = 1
    spread_by: str | None = None

    @property
    def id(self) -> str:
        return f"{self.build_id}/{self.number}"

    def next(self, notes: TableMetadata | None) -> "Version":
        return replace(
            self, number=self.number + 1, notes=self.notes | (notes or {}), figures={}
        )

    def folder_columns(self) -> dict[str, Column]:
        if self.folders == 1:
            return {}
        return {KEY_RANGE: F.pmod(F.expr(self.spread_by), F.lit(self.folders))}


class StoredTable:
    """A versioned Parquet table at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        parent, name = posixpath.split(str(path).rstrip("/"))
        self.work_folder = posixpath.join(parent, "_work", name)
        self._intent = files.join(self.work_folder, "intent.json")

    def exists(self) -> bool:
        """Complete any pending commit and return whether a committed version exists."""
        self._finish_swap()
        return files.exists(self.spark, files.join(self.path, _VERSION_FILE))

    def current(self) -> Version:
        """Return the current version, or raise if the table is missing or was never committed."""
        if not self.exists():
            raise MissingInputError(f"no finished table at {self.path}")
        return Version(
            **files.read_json(self.spark, files.join(self.path, _VERSION_FILE))
        )

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``folders`` without listing the rest."""
        schema = StructType.fromJson(self.current().schema)
        paths = (
            [self.path]
            if folders is None
            else [files.join(self.path, f) for f in folders]
        )
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return (
            self.spark.read.schema(schema)
            .parquet(*existing_paths)
            .select(*map(named, schema.names))
        )

    def read_holding(self, keys: DataFrame) -> DataFrame:
        """Read the partitions that may contain ``keys``, the key column as passed to ``update``."""
        return self.read(_find_partitions_for_keys(self.current(), keys))

    def overwrite(
        self,
        df: DataFrame,
        notes: TableMetadata | None = None,
        folders: dict[str, Column] | None = None,
        figures: Sequence[Column] = (),
    ) -> Version:
        """Overwrite the table, one file per task, and observe the aggregate metrics ``figures``.

        ``folders`` defines partition columns, which are not part of the table's schema.
        """
        self._finish_swap()
        version = Version(uuid.uuid4().hex, 0, {}, notes or {})
        return self._swap_in(*self._stage(df, version, folders or {}, figures))

    def replace(self, df: DataFrame, notes: TableMetadata | None = None) -> Version:
        """Write ``df``, which may be derived from this table, as the next version."""
        if not self.exists():
            return self.overwrite(df, notes)
        base_version = self.current()
        return self._swap_in(
            *self._stage(df, base_version.next(notes), base_version.folder_columns()),
            base_version,
        )

    def annotate(self, notes: TableMetadata) -> Version:
        """Commit a metadata-only version with ``notes`` merged into the existing metadata."""
        base_version = self.current()
        return self._swap_in(
            uuid.uuid4().hex, base_version.next(notes), base_version, only=[]
        )

    def update(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        notes: TableMetadata | None = None,
    ) -> Version:
        """Apply ``transform`` to the partitions that may contain ``keys`` and rewrite them.

        ``keys`` must use the same column on every call, and ``transform`` may only add or remove
        rows with those keys. The whole table is rewritten only if it gains a column or needs twice
        as many partitions, as on the first update after a fresh build. Rows are written by the task
        that reads them, and shuffled only to avoid many small files.
        """
        base_version = self.current()
        version = base_version.next(notes)
        partitions = _find_partitions_for_keys(base_version, keys)
        if repartitioned_version := self._wider_layout(version, partitions, keys):
            version, partitions = repartitioned_version, None
        updated_df = transform(current_df := self.read(partitions))
        if (
            partitions is not None
            and updated_df.columns != StructType.fromJson(base_version.schema).names
        ):
            updated_df, partitions = transform(current_df := self.read()), None
        partition_cols = version.folder_columns()
        if self._would_scatter(
            current_df, partitions, version.folders if repartitioned_version else 1
        ):
            (key_col,) = map(named, keys.columns)
            num_partitions = len(partitions) if partitions else version.folders
            files_per_partition = (
                current_df.select(key_col).union(keys).count()
                // (num_partitions * _PIECE_ROWS)
                + 1
            )
            shuffle_cols = partition_cols | {
                "_piece": F.pmod(
                    F.xxhash64(key_col, F.lit(0)), F.lit(files_per_partition)
                )
            }
            rebalanced_df = updated_df.withColumns(shuffle_cols).hint(
                "rebalance", num_partitions * files_per_partition, *shuffle_cols
            )
            updated_df = rebalanced_df.drop(*shuffle_cols)
        return self._swap_in(
            *self._stage(updated_df, version, partition_cols), base_version, partitions
        )

    def _would_scatter(
        self, df: DataFrame, partitions: list[str] | None, fanout: int
    ) -> bool:
        """Return whether splitting each file of ``df`` ``fanout`` ways creates too many files."""
        paths = (
            [self.path]
            if partitions is None
            else [files.join(self.path, p) for p in partitions]
        )
        total_bytes = sum(files.get_size_bytes(self.spark, path) for path in paths)
        return (
            fanout >= _MAX_OPEN_FILES
            or total_bytes <= len(df.inputFiles()) * fanout * _SMALL_FILE_BYTES
        )

    def _wider_layout(
        self, version: Version, partitions: list[str] | None, keys: DataFrame
    ) -> Version | None:
        """Return ``version`` with more partitions to meet the target size, or ``None`` if unneeded.

        Integer keys are partitioned by range, and other keys by hash.
        """
        target_bytes = int(
            self.spark.conf.get(FOLDER_BYTES_SETTING, str(_DEFAULT_FOLDER_BYTES))
        )
        sample_paths = (
            [self.path]
            if partitions is None
            else [files.join(self.path, p) for p in partitions]
        )
        if (
            not sample_paths
            or files.get_size_bytes(self.spark, sample_paths[0]) <= 2 * target_bytes
        ):
            return None
        num_partitions = min(
            math.ceil(files.get_size_bytes(self.spark, self.path) / target_bytes),
            _MAX_FOLDERS,
        )
        if num_partitions < 2 * version.folders:
            return None
        if KEY_RANGE in map(str.lower, StructType.fromJson(version.schema).names):
            raise InvalidDataError(
                f"rename the column {KEY_RANGE}, which must name folders now"
            )
        (key_field,) = keys.schema
        partition_expr = f"xxhash64(`{key_field.name}`)"
        if isinstance(key_field.dataType, IntegralType):
            partition_expr = f"zeroifnull(`{key_field.name}`) div {max(target_bytes // _BYTES_PER_ID, 1)}"
        return replace(version, folders=num_partitions, spread_by=partition_expr)

    def _stage(
        self,
        df: DataFrame,
        version: Version,
        folders: dict[str, Column],
        figures: Sequence[Column] = (),
    ) -> tuple[str, Version]:
        swap = uuid.uuid4().hex
        observation = Observation()
        observed_df = df.observe(observation, *figures) if figures else df
        with unsorted_writes(df.sparkSession):
            observed_df.withColumns(folders).write.parquet(
                self._in_swap(swap, "new"),
                partitionBy=list(folders),
                compression=COMPRESSION,
            )
        metrics = dict(observation.get) if figures else {}
        return swap, replace(version, schema=df.schema.jsonValue(), figures=metrics)

    def _swap_in(
        self,
        swap: str,
        version: Version,
        base_version: Version | None = None,
        only: list[str] | None = None,
    ) -> Version:
        """Commit the staged data, replacing the whole table or just the partitions in ``only``."""
        if base_version and self.current() != base_version:
            raise StaleTableError(f"{self.path} was changed by another job")
        files.publish_json(
            self.spark, self._in_swap(swap, "new", _VERSION_FILE), asdict(version)
        )
        relative_paths = (
            [[]] if only is None else [[name] for name in (*only, _VERSION_FILE)]
        )
        moves = [
            (parts, files.exists(self.spark, files.join(self.path, *parts)))
            for parts in relative_paths
        ]
        files.publish_json(self.spark, self._intent, {"swap": swap, "moves": moves})
        self._finish_swap()
        return version

    def _finish_swap(self) -> None:
        """Complete the pending commit, if any. Each move is idempotent, so retries are safe."""
        if not files.exists(self.spark, self._intent):
            return
        intent = files.read_json(self.spark, self._intent)
        for parts, replaces_existing in intent["moves"]:
            backup_path, staged_path = (
                self._in_swap(intent["swap"], subdir, *parts)
                for subdir in ("old", "new")
            )
            if replaces_existing:
                files.move(self.spark, files.join(self.path, *parts), backup_path)
            if files.exists(self.spark, staged_path):
                files.move(self.spark, staged_path, files.join(self.path, *parts))
        files.move(self.spark, self._intent, self._in_swap(intent["swap"], "done.json"))

    def _in_swap(self, swap: str, *names: str) -> str:
        return files.join(self.work_folder, swap, *names)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session sets its own limit.

    By default Spark first sorts a task's rows by partition column, at many times their on-disk size.
    It still falls back to sorting the remaining rows once a task reaches the open file limit.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def _find_partitions_for_keys(version: Version, keys: DataFrame) -> list[str] | None:
    """Return the partition directories for ``keys``, or ``None`` if not partitioned by key.

    The collected result is bounded by the partition count.
    """
    if version.folders == 1:
        return None
    partition_ids = keys.select(*version.folder_columns().values()).distinct().collect()
    return [f"{KEY_RANGE}={partition_id}" for (partition_id,) in sorted(partition_ids)]


def load(spark: SparkSession, path: str, file_format: str, **options: Any) -> DataFrame:
    """Call ``spark.read.load``, raising ``MissingInputError`` if the path is missing or empty."""
    try:
        return spark.read.load(path, format=file_format, **options)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"no input at {path}") from error
        raise


def read_parquet(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    open_schema: bool = False,
) -> DataFrame:
    """Read a Parquet file, directory or stored table, and check for the ``required`` columns.

    ``open_schema`` enables schema merging, which reads every file's footer.
    """
    table = StoredTable(spark, path)
    if table.exists():
        return require_columns(table.read(), required, path)
    if files.exists(spark, files.join(path, "_temporary")):
        raise MissingInputError(f"{path} is being written, or its writer stopped")
    return require_columns(
        load(spark, path, "parquet", mergeSchema=open_schema), required, path
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a value that changes whenever the input files do, without reading their content."""
    table = StoredTable(spark, path)
    if table.exists():
        return table.current().id
    if files.is_file(spark, path):
        return files.get_file_signature(spark, path)
    files_df = load(spark, path, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.agg(F.count("*"), digest).first())
