"""Document collections stored as plain directories that any reader of the file format can open.

Initial writes and appends are ordinary Spark writes. Merges and idempotent batch writes are staged
first and committed to a metadata log; the replaced files are then archived and the staged files
moved into place. If a job fails after the commit, the next job completes the moves. Files are never
deleted. Only one writer is supported at a time, and reads must not overlap with a merge.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from salesnest.functions.names import quoted
from salesnest.operators.joins import semi_join
from salesnest.sources.files import Folder, VersionedMetadataLog
from salesnest.sources.partitioning import Partitioning

# Directories ignored by readers: the metadata log, and auxiliary tables maintained by jobs.
RECORDS, NOTES = "_batches", "_notes"
WRITE_MODES = ("error", "append", "overwrite")
SELF_DESCRIBING_FORMATS = ("parquet", "orc", "avro")


class Batch(NamedTuple):
    """Idempotency key for a write. Streams use monotonically increasing batch numbers."""

    name: str
    number: int = 0


class FileSubset(NamedTuple):
    """A subset of a collection's ``files`` and all the ``documents`` they contain."""

    documents: DataFrame
    files: Sequence[str]


class _CollectionMetadata(NamedTuple):
    """Applied batches, schema, partitioning, and the file moves of the latest write."""

    batches: dict[str, int]
    schema: dict | None = None
    partitioning: Sequence | None = None
    workspace: str | None = None
    replaced: Sequence[str] = ()


class Collection:
    """Documents stored at ``path``. Replaced files move to ``archive`` on the same file system."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str,
        options: Mapping[str, str],
        archive: str,
    ):
        self.spark, self.path = spark, path
        self._format = format
        self._options = options
        self._archive = archive
        self._folder = Folder(spark, path)
        self._records = VersionedMetadataLog(spark, f"{path}/{RECORDS}")

    def exists(self) -> bool:
        return self._record().schema is not None or any(self._folder.files())

    def pending(self, batches: Iterable[Batch]) -> list[Batch]:
        """Return the ``batches`` that have not been committed yet."""
        applied = self._record().batches
        return [
            batch for batch in batches if applied.get(batch.name, -1) < batch.number
        ]

    def schema(self) -> StructType:
        """Return the stored schema, or an empty schema if the collection does not exist."""
        if schema_json := self._record().schema:
            return StructType.fromJson(schema_json)
        if not any(self._folder.files()):
            return StructType()
        return self.spark.read.load(self.path, self._format, **self._options).schema

    def read(self) -> DataFrame:
        """Read all documents. Call this again after a merge or overwrite, as both move files."""
        if not self.exists():
            raise FileNotFoundError(f"No collection is stored at {self.path}.")
        return self._scan([self.path])

    def section(self, keys_df: DataFrame, key: str) -> FileSubset:
        """Return a file subset containing every document whose ``key`` occurs in ``keys_df``.

        If the collection is partitioned by ``key``, only matching partitions are listed. Otherwise
        the key column is scanned to find the files that contain a match.
        """
        partitioning = self._partitioning()
        if partitioning and partitioning.column == key:
            values = keys_df.select(partitioning.value()).distinct().collect()
            folders = [
                *filter(
                    self._folder.has, (f"{partitioning.name}={v}" for (v,) in values)
                )
            ]
            files = [file for folder in folders for file in self._folder.files(folder)]
            return FileSubset(
                self._scan([f"{self.path}/{folder}" for folder in folders]), files
            )
        matches = semi_join(
            self.read().select(key, "_metadata.file_path"), keys_df, key
        )
        paths = (
            unquote(path).split("/")
            for (path,) in matches.drop(key).distinct().collect()
        )
        files = ["/".join(parts[-2 if partitioning else -1 :]) for parts in paths]
        return FileSubset(self._scan([f"{self.path}/{file}" for file in files]), files)

    def check_writable(self, mode: str) -> None:
        """Validate ``mode`` as :meth:`write` would, without writing any documents."""
        if mode not in WRITE_MODES:
            raise ValueError(
                f"The write mode must be one of {WRITE_MODES}, not {mode!r}."
            )
        partitioning = self._partitioning()
        first_file = next(self._folder.files(), "")
        if first_file and mode == "error":
            raise FileExistsError(
                f"{self.path} holds documents: ask for append or overwrite."
            )
        if "/" in first_file and mode == "append" and not partitioning:
            raise FileExistsError(
                f"{self.path} was partitioned by another tool: overwrite it."
            )

    def create(
        self, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        """Create an empty collection if it does not already exist."""
        if not self.exists():
            self._note(
                _CollectionMetadata({}, schema.toNullable().jsonValue(), partitioning)
            )

    def write(
        self,
        documents: DataFrame,
        mode: str = "error",
        batches: Sequence[Batch] = (),
        partitioning: Partitioning | None = None,
        rebalance: bool = True,
    ) -> None:
        """Write documents, skipping the write if ``batches`` are given and all already committed.

        Appends use the stored partitioning. Overwriting resets the batch history, whereas
        :meth:`rewrite` preserves it. If ``rebalance`` is false, documents are not shuffled by
        partition value first, so each task writes a file to every partition it has rows for.
        """
        if batches and not self.pending(batches):
            return
        self.check_writable(mode)
        if mode == "overwrite" or not self.exists():
            old_files = [*self._folder.files(), *self._folder.files(NOTES)]
            self._store(
                documents, StructType(), partitioning, {}, batches, old_files, rebalance
            )
        else:
            self.replace(
                FileSubset(documents.limit(0), ()), documents, batches, rebalance
            )

    def replace(
        self,
        subset: FileSubset,
        documents: DataFrame,
        batches: Sequence[Batch] = (),
        rebalance: bool = True,
    ) -> None:
        """Replace ``subset`` with ``documents``, unless ``batches`` are given and all committed."""
        if not batches or self.pending(batches):
            self.check_writable("append")
            layout = self._partitioning()
            applied = self._record().batches
            self._store(
                documents,
                self.schema(),
                layout,
                applied,
                batches,
                subset.files,
                rebalance,
            )

    def rewrite(
        self, documents: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Replace the whole collection with a repaired, compacted or repartitioned version."""
        layout = partitioning or self._partitioning()
        applied = self._record().batches
        self._store(
            documents, StructType(), layout, applied, (), list(self._folder.files())
        )

    def _store(
        self,
        documents: DataFrame,
        stored_schema: StructType,
        partitioning: Partitioning | None,
        applied: dict[str, int],
        batches: Sequence[Batch],
        replaced_files: Sequence[str],
        rebalance: bool = True,
    ) -> None:
        documents = _align_to_stored_schema(documents, stored_schema)
        schema = documents.schema.toNullable()
        metadata = _CollectionMetadata(
            applied | dict(batches), schema.jsonValue(), partitioning
        )
        writer = documents.write
        if partitioning:
            df = documents.withColumn(partitioning.name, partitioning.value())
            writer = (
                df.hint("rebalance", partitioning.name) if rebalance else df
            ).write
            writer = writer.partitionBy(partitioning.name)
        writer = writer.format(self._format).options(**self._options)
        if batches or replaced_files:
            staging_path = f"{self._archive}/{uuid.uuid4().hex}"
            writer.save(f"{staging_path}/new")
            self._note(
                metadata._replace(workspace=staging_path, replaced=replaced_files)
            )
            return
        writer.mode("append").save(self.path)
        can_infer_schema = self._format in SELF_DESCRIBING_FORMATS and len(
            stored_schema
        ) in (0, len(schema))
        if partitioning or not can_infer_schema or self._record().schema:
            self._note(metadata)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        extras = {"recursiveFileLookup": "true"} if self._partitioning() else {}
        return self.spark.read.load(
            paths, self._format, self.schema(), **self._options, **extras
        )

    def _partitioning(self) -> Partitioning | None:
        spec = self._record().partitioning
        return spec and Partitioning(*spec)

    def _note(self, metadata: _CollectionMetadata) -> None:
        self._records.add(json.dumps(metadata._asdict()))
        self._finish_moves(metadata)

    def _record(self) -> _CollectionMetadata:
        entry = self._records.latest()
        metadata = (
            _CollectionMetadata(**json.loads(entry))
            if entry
            else _CollectionMetadata({})
        )
        self._finish_moves(metadata)
        return metadata

    def _finish_moves(self, metadata: _CollectionMetadata) -> None:
        """Complete pending file moves. This is idempotent because file names are never reused."""
        if metadata.workspace and (
            staging := Folder(self.spark, metadata.workspace)
        ).has("new"):
            self._folder.move(metadata.replaced, staging.child("replaced"))
            new_folder = staging.child("new")
            new_folder.move(list(new_folder.files()), self._folder)
            staging.move(["new"], staging.child("done"))


def _align_to_stored_schema(
    documents: DataFrame, stored_schema: StructType
) -> DataFrame:
    """Select the stored columns (null if missing), then any new ones. Reject type changes."""
    new_types = {
        field.name: field.dataType.simpleString() for field in documents.schema
    }
    columns = {}
    for field in stored_schema:
        old_type = field.dataType.simpleString()
        if new_types.get(field.name, old_type) != old_type:
            raise TypeError(
                f"{field.name} is stored as {old_type}, not {new_types[field.name]}."
            )
        columns[field.name] = lit(None).cast(field.dataType).alias(field.name)
    return documents.select(
        *(columns | {name: quoted(name) for name in new_types}).values()
    )
