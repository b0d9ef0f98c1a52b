"""A store of named tables, backed by a directory of files or a JDBC database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesnest.plans.concurrency import run_concurrently
from salesnest.plans.lineage import new_scratch_path
from salesnest.sources.collection import RECORDS, Collection
from salesnest.sources.conforming import conform_to_schema, with_declared_types
from salesnest.sources.files import Folder
from salesnest.sources.schemas import SCHEMAS
from salesnest.sources.text_dump import read_dump, write_dump

# Options that make the text formats round-trip losslessly.
DEFAULT_OPTIONS = {
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# Documents repeat entire arrays, which zstd compresses far better than the default codec.
DOCUMENT_OPTIONS = {"parquet": {"compression": "zstd"}}
UNTYPED_FORMATS = ("csv", "json")


@dataclass(frozen=True)
class Store:
    """A set of tables that share a ``format`` and a ``location``.

    ``format`` is any Spark format (parquet, orc, json, csv, jdbc, ...) or ``dump``, the lossless
    text dialect of :mod:`salesnest.sources.text_dump`. ``options`` are passed to Spark's reader or
    writer. An option named ``table:option`` applies only to that table, as JDBC partitioning
    requires. Replaced collection files are kept in ``archive``, by default ``location/_archive``.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    archive: str | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, format: str = "parquet"
    ) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, label), format)

    @property
    def is_columnar(self) -> bool:
        return self.format in ("parquet", "orc")

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def collection(self, name: str) -> Collection:
        """Return the table as a collection, which supports appends, updates and overwrites."""
        archive = f"{self.archive or self.path('_archive')}/{name}"
        options = DOCUMENT_OPTIONS.get(self.format, {}) | self.options_for(name)
        return Collection(self.spark, self.path(name), self.format, options, archive)

    def read(
        self, name: str, schema: StructType | None = None, discover: bool = True
    ) -> DataFrame:
        """Read the file ``name.format``, or the directory or collection ``name``.

        ``schema`` defaults to the declared schema of the sales table ``name``. It determines column
        names, the decimal type of money columns and, for text formats, all other column types.
        Undeclared columns are preserved. If ``discover`` is false, JSON is read with ``schema``
        alone, which skips the schema inference pass.
        """
        schema = schema or SCHEMAS.get(name, StructType())
        return conform_to_schema(self._load(name, schema, discover), schema)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` to a directory, which must not exist yet, and return the stored table."""
        path = self.path(name)
        options = self.options_for(name)
        if self.format == "dump":
            write_dump(rows, path, options, partition_by)
            return read_dump(self.spark, path, rows.schema, options)
        if self.format == "jdbc":
            raise ValueError("A JDBC store can only be read.")
        rows.write.format(self.format).options(**options).partitionBy(
            *partition_by
        ).save(path)
        return (
            self.spark.read.format(self.format)
            .options(**options)
            .schema(rows.schema)
            .load(path)
        )

    def write_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently with :meth:`write`."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, dfs[name]), dfs
        )
        return dict(zip(dfs, stored_dfs))

    def options_for(self, name: str) -> dict[str, str]:
        """Merge format defaults, store options and table options, in increasing precedence."""
        options = dict(DEFAULT_OPTIONS.get(self.format, {}))
        if self.format == "jdbc":
            options.update(url=self.location, dbtable=name)
        for scope in ("", name):
            for scoped_option, value in self.options.items():
                table, _, option = scoped_option.rpartition(":")
                if table == scope:
                    options[option] = value
        return options

    def _load(self, name: str, schema: StructType, discover: bool) -> DataFrame:
        options = self.options_for(name)
        reader = self.spark.read.format(self.format).options(**options)
        if self.format == "jdbc":
            return reader.load()
        folder = Folder(self.spark, self.location)
        single_file = f"{name}.{self.format}"
        path = self.path(single_file if folder.has(single_file) else name)
        if folder.has(f"{name}/{RECORDS}"):
            return self.collection(name).read()
        if self.format == "dump":
            return read_dump(self.spark, path, schema, options)
        if self.format == "json" and not discover:
            return reader.schema(schema).load(path)
        inferred_df = reader.load(path)
        if self.format not in UNTYPED_FORMATS:
            return inferred_df
        return reader.schema(with_declared_types(inferred_df.schema, schema)).load(path)
