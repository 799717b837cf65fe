"""Feather (Arrow IPC file) tables through PySpark's Python data source API.

A Feather table is a folder of ``part-*.arrow`` files, each a complete Arrow
IPC file that any Arrow reader can open without Spark.

Writing runs on the executors, one task per partition. Each task streams its
Arrow batches into staging files under ``<folder>/_staging-<write id>/`` and
starts a new file when the current one passes ``maxFileBytes``, so no file
outgrows what a reader can map. The files become visible only when the job
commits: the driver moves exactly the files reported by successful tasks
into the folder, so a failed or retried task leaves no partial or duplicate
file behind. On abort, the staged files of this write are removed. File
names carry a tag of the Spark application, and overwriting replaces only
files with the current tag: the library never deletes data it did not
write in the same run. On request, a write also takes the place of files of
other runs. It then adds a ``_replaced-*`` file that names them; readers skip
the named files, and whoever owns them can delete them later.

Reading packs small files into partitions of about ``maxPartitionBytes``
(a larger file is a partition of its own); a task opens its files one by
one and yields them batch by batch, converted to the requested schema.

Paths may be local or any URI that ``pyarrow.fs`` understands (``s3://``,
``hdfs://``, ``gs://``), which is what a cluster needs: every executor must
see the folder.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

FORMAT_NAME = "feather"
FILE_SUFFIX = ".arrow"
REPLACED_PREFIX = "_replaced-"
# Largest file a writer produces before rolling to the next one.
DEFAULT_MAX_FILE_BYTES = 512 * 1024 * 1024
# Bytes of small files a reader task takes on before starting another task.
DEFAULT_PARTITION_BYTES = 128 * 1024 * 1024


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _data_file_infos(filesystem, folder: str) -> list:
    from pyarrow import fs

    infos = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    files = {posixpath.basename(i.path): i for i in infos if i.type == fs.FileType.File}
    replaced: set[str] = set()
    for name, info in files.items():
        if name.startswith(REPLACED_PREFIX):
            with filesystem.open_input_stream(info.path) as names:
                replaced.update(names.read().decode().split("\n"))
    return [
        files[name]
        for name in sorted(files)
        if name.startswith("part-") and name.endswith(FILE_SUFFIX) and name not in replaced
    ]


def _data_files(filesystem, folder: str) -> list[str]:
    return [i.path for i in _data_file_infos(filesystem, folder)]


@dataclass
class _FeatherFiles(InputPartition):
    paths: list[str]


def _pack(infos, prefix: str, target_bytes: int) -> list[_FeatherFiles]:
    """Group files into partitions of about ``target_bytes`` each; a file
    larger than that is a partition of its own."""
    parts, current, size = [], [], 0
    for info in infos:
        if current and size + info.size > target_bytes:
            parts.append(_FeatherFiles(current))
            current, size = [], 0
        current.append(prefix + info.path)
        size += info.size
    if current:
        parts.append(_FeatherFiles(current))
    return parts


@dataclass
class _StagedFiles(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


class FeatherSource(DataSource):
    """``spark.read.format("feather")`` / ``df.write.format("feather")``."""

    @classmethod
    def name(cls) -> str:
        """The format name used with ``spark.read.format`` and ``df.write.format``."""
        return FORMAT_NAME

    def schema(self):
        """The schema of the first data file, when the reader was given none."""
        folder = self.options.get("path")
        if not folder:
            raise ValueError("feather: a path is required")
        filesystem, root = _filesystem(folder)
        files = _data_files(filesystem, root)
        if not files:
            raise ValueError(f"feather: no data files in {folder!r}; pass a schema")
        import pyarrow as pa
        from pyspark.sql.pandas.types import from_arrow_schema

        with filesystem.open_input_file(files[0]) as handle:
            return from_arrow_schema(pa.ipc.open_file(handle).schema, prefer_timestamp_ntz=True)

    def reader(self, schema: T.StructType) -> DataSourceReader:
        """A reader packing small files into partitions of ``maxPartitionBytes``."""
        target = int(self.options.get("maxPartitionBytes", DEFAULT_PARTITION_BYTES))
        return _FeatherReader(self.options["path"], schema, target)

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        """A staged writer rolling files at ``maxFileBytes``, tagged with ``runTag``."""
        max_bytes = int(self.options.get("maxFileBytes", DEFAULT_MAX_FILE_BYTES))
        run_tag = self.options.get("runTag") or "untagged"
        others = self.options.get("replaceOtherRuns", "false").lower() == "true"
        return _FeatherWriter(self.options["path"], schema, overwrite, max_bytes, run_tag, others)


class _FeatherReader(DataSourceReader):
    def __init__(self, folder: str, schema: T.StructType, partition_bytes: int):
        self.folder = folder
        self.schema = schema
        self.partition_bytes = partition_bytes

    def partitions(self):
        """Groups of data files, listed once on the driver."""
        filesystem, root = _filesystem(self.folder)
        prefix = self.folder[: len(self.folder) - len(root)] if "://" in self.folder else ""
        return _pack(_data_file_infos(filesystem, root), prefix, self.partition_bytes)

    def read(self, partition: _FeatherFiles):
        """Arrow batches of one group of files, cast to the requested schema."""
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(self.schema)
        for name in partition.paths:
            filesystem, path = _filesystem(name)
            with filesystem.open_input_file(path) as handle:
                reader = pa.ipc.open_file(handle)
                for i in range(reader.num_record_batches):
                    batch = reader.get_batch(i)
                    columns = [batch.column(f.name).cast(f.type) for f in target]
                    yield pa.RecordBatch.from_arrays(columns, schema=target)


class _FeatherWriter(DataSourceArrowWriter):
    def __init__(
        self,
        folder: str,
        schema: T.StructType,
        overwrite: bool,
        max_bytes: int,
        run_tag: str,
        replace_other_runs: bool = False,
    ):
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.overwrite = overwrite
        self.max_bytes = max_bytes
        self.run_tag = run_tag
        self.replace_other_runs = replace_other_runs
        self.write_id = uuid.uuid4().hex
        self.staging = f"{self.folder}/_staging-{self.write_id}"

    def write(self, iterator):
        """Stage one task's batches as Arrow IPC files; report their paths."""
        import pyarrow as pa
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task = f"{ctx.partitionId():05d}-{ctx.taskAttemptId()}" if ctx else uuid.uuid4().hex
        filesystem, staging = _filesystem(self.staging)
        filesystem.create_dir(staging, recursive=True)
        staged: list[str] = []
        sink = writer = None
        try:
            for batch in iterator:
                if writer is None:
                    name = f"part-{task}-{len(staged):04d}-{self.run_tag}-{self.write_id}{FILE_SUFFIX}"
                    staged.append(posixpath.join(self.staging, name))
                    sink = filesystem.open_output_stream(posixpath.join(staging, name))
                    writer = pa.ipc.new_file(sink, batch.schema)
                writer.write_batch(batch)
                if sink.tell() >= self.max_bytes:
                    writer.close()
                    sink.close()
                    writer = sink = None
        finally:
            if writer is not None:
                writer.close()
            if sink is not None:
                sink.close()
        return _StagedFiles(staged)

    def commit(self, messages):
        """Publish the staged files of successful tasks, then drop the staging folder.

        If a file cannot be published, those that already were are removed again, and
        the folder keeps its earlier content.
        """
        from concurrent.futures import ThreadPoolExecutor

        filesystem, root = _filesystem(self.folder)
        staged = [f for m in messages if m is not None for f in m.files]
        earlier, foreign = [], []
        if self.overwrite:
            earlier = _data_files(filesystem, root)
            # Overwrite deletes only data files this application wrote; others stay,
            # and the write stops unless it was asked to take their place.
            foreign = [p for p in earlier if f"-{self.run_tag}-" not in posixpath.basename(p)]
            if foreign and not self.replace_other_runs:
                self.abort(messages)
                raise FileExistsError(
                    f"feather: {self.folder!r} holds {len(foreign)} data file(s) from another run; "
                    "write to a new folder, remove them first or ask to replace them"
                )
        moves = []
        for path in staged:
            _, src = _filesystem(path)
            moves.append((src, posixpath.join(root, posixpath.basename(src))))
        _, staging = _filesystem(self.staging)
        if foreign:
            name = f"{REPLACED_PREFIX}{self.write_id}"
            filesystem.create_dir(staging, recursive=True)
            with filesystem.open_output_stream(posixpath.join(staging, name)) as names:
                names.write("\n".join(map(posixpath.basename, foreign)).encode())
            moves.append((posixpath.join(staging, name), posixpath.join(root, name)))
        # Moves on object stores are copies; run them side by side.
        with ThreadPoolExecutor(max_workers=16) as pool:
            moving = [pool.submit(filesystem.move, *m) for m in moves]
        if any(m.exception() for m in moving):
            for (_, published), move in zip(moves, moving):
                if not move.exception():
                    filesystem.delete_file(published)
            self.abort(messages)
            raise next(m.exception() for m in moving if m.exception())
        for old in set(earlier) - set(foreign):
            filesystem.delete_file(old)
        filesystem.delete_dir(staging)

    def abort(self, messages):
        """Remove everything this write staged; the folder keeps its earlier content."""
        filesystem, staging = _filesystem(self.staging)
        for m in messages:
            for path in getattr(m, "files", []) or []:
                _, p = _filesystem(path)
                try:
                    filesystem.delete_file(p)
                except FileNotFoundError:
                    pass
        try:
            filesystem.delete_dir(staging)
        except FileNotFoundError:
            pass


def register(spark: SparkSession) -> None:
    """Make ``format("feather")`` available in ``spark``.

    The source's classes are shipped to the executors by value, so workers
    need pyarrow but not this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeatherSource)


def _run_tag(spark: SparkSession) -> str:
    """A short tag naming this Spark application in file names."""
    import hashlib

    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = spark.conf.get("spark.app.id", None) or "session"
    return hashlib.sha256(app.encode()).hexdigest()[:12]


def write_feather(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    max_file_bytes: int | None = None,
    replace_other_runs: bool = False,
) -> None:
    """Write ``df`` as a folder of Feather files, one or more per partition.

    ``overwrite`` replaces the data files this application wrote to the
    folder earlier; a folder holding other data files is refused (nothing
    is published and ``FileExistsError`` names the cause). With ``replace_other_runs``
    those are replaced too: ``scan_feather`` no longer reads them, but they stay on disk.
    """
    register(df.sparkSession)
    writer = df.write.format(FORMAT_NAME).mode(mode).option("runTag", _run_tag(df.sparkSession))
    writer = writer.option("replaceOtherRuns", str(replace_other_runs))
    if max_file_bytes is not None:
        writer = writer.option("maxFileBytes", str(max_file_bytes))
    writer.save(path)


def scan_feather(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a folder of Feather files as one table; small files share a task."""
    register(spark)
    reader = spark.read.format(FORMAT_NAME)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
