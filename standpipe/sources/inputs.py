"""Readers for the tables in an input folder.

A table name resolves to the first of these that exists: `<table>.parquet`, `<table>.csv` (each a
file or a folder of files), or a table stored there by a job. This lets one job's output serve as
another's input.
"""

from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from standpipe.parallel import run_in_parallel
from standpipe.sources.exports import check_csv, read_csv
from standpipe.sources.files import SharedPath
from standpipe.sources.footers import NewFileValidator, check_files
from standpipe.sources.outputs import Outputs, StoredTable
from standpipe.sources.schemas import SCHEMAS, SchemaError, check_schema

# Groups of tables that many operators take together, in argument order.
SITE_TABLES = ("water_source", "visits", "locations", "well_pollution")
AUDIT_TABLES = ("auditor_report", "visits", "water_quality", "employee")
# Tables co-bucketed by `source_id` on load. Visits are excluded because one tap is a hot key.
PAIRED_TABLES = ("water_source", "well_pollution")

# Maximum input size per micro-batch, unless a single file is larger.
BATCH_BYTES = 256 * 2**30


def scan_table(
    spark: SparkSession, path: str, table: str, check_every_file: bool = False
) -> DataFrame:
    """Read a table's files and validate its declared columns. Extra columns pass through."""
    is_csv = path.endswith(".csv")
    if check_every_file and not is_csv and not SharedPath(spark, path).is_file():
        check_files(spark, table, [path])
    df = read_csv(spark, path, SCHEMAS[table]) if is_csv else spark.read.parquet(path)
    check_schema(table, df.schema)
    if check_every_file and is_csv:
        check_csv(table, df)
    return df


class SiteTables(NamedTuple):
    """The four tables that describe water source sites, in operator argument order."""

    sources: DataFrame
    visits: DataFrame
    locations: DataFrame
    tests: DataFrame


def _table(name: str) -> cached_property:
    return cached_property(lambda inputs: inputs.read(name))


class Inputs:
    """The tables of an input folder, each loaded and validated on first access.

    Reporting jobs validate one file per table. Jobs that write tables validate every file.
    """

    visits = _table("visits")
    water_quality = _table("water_quality")
    water_source = _table("water_source")
    locations = _table("locations")
    well_pollution = _table("well_pollution")
    employee = _table("employee")
    auditor_report = _table("auditor_report")
    global_water_access = _table("global_water_access")
    project_progress = _table("project_progress")
    project_updates = _table("project_updates")
    source_changes = _table("source_changes")
    follow_up_visits = _table("follow_up_visits")

    def __init__(
        self, spark: SparkSession, folder: str, check_every_file: bool = False
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._check_every_file = check_every_file
        self.arrivals: list[NewFileValidator] = []

    def path(self, table: str, extension: str = "parquet") -> str:
        """Return the path of the table's files for the given format."""
        return f"{self.folder}/{table}.{extension}"

    def has_files(self, table: str) -> bool:
        """Return whether the table exists as plain Parquet or CSV files."""
        return self._files(table) is not None

    def has(self, table: str) -> bool:
        """Return whether the table exists as plain files or as a stored table."""
        return (
            self.has_files(table)
            or Outputs(self.spark, self.folder).table(table).exists()
        )

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents and validate its schema."""
        if table not in SCHEMAS:
            raise SchemaError(
                f"{table} is none of the input tables: {', '.join(SCHEMAS)}"
            )
        if path := self._files(table):
            return scan_table(self.spark, path, table, self._check_every_file)
        df = self._stored(table).read()
        check_schema(table, df.schema)
        return df

    def tables(self, *names: str) -> list[DataFrame]:
        """Load several tables, listing and validating their files in parallel."""
        return run_in_parallel(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Return the tables keyed by name. All are validated before any is returned."""
        return dict(zip(names, self.tables(*names), strict=True))

    def site_tables(self) -> SiteTables:
        """Return the sources, visits, locations and well tests.

        If `are_paired` is true, sources and tests are read as bucketed tables; see `buckets`.
        """
        tables = SiteTables(*self.tables(*SITE_TABLES))
        if not self.are_paired:
            return tables
        sources, tests = (self._stored(name).read_bucketed() for name in PAIRED_TABLES)
        return tables._replace(sources=sources, tests=tests)

    @cached_property
    def are_paired(self) -> bool:
        """Whether the sources and well tests are stored with the same bucket spec."""
        if any(map(self.has_files, PAIRED_TABLES)):
            return False
        source_spec, test_spec = (
            self._stored(name).layout().buckets for name in PAIRED_TABLES
        )
        return source_spec is not None and source_spec == test_spec

    def audit_tables(self) -> list[DataFrame]:
        """Return the auditor report, visits, quality scores and employees."""
        return self.tables(*AUDIT_TABLES)

    def stream(self, table: str, target: StoredTable) -> DataFrame:
        """Read the table's Parquet files as a stream, using its declared schema.

        Existing files are validated immediately, and later ones by the validators in `arrivals`.
        """
        path = self.path(table)
        location = SharedPath(self.spark, path)
        if not location.exists():
            raise SchemaError(f"table {table} is missing: nothing to stream at {path}")
        if location.is_file():
            scan_table(self.spark, path, table)
            # The file source accepts a folder or a glob pattern, but not a single file path.
            path = path.removesuffix("parquet") + "{parquet}"
        else:
            validator = NewFileValidator(
                self.spark, table, path, f"{target.folder}/_checked_files/{table}"
            )
            validator.check()
            self.arrivals.append(validator)
        reader = self.spark.readStream.schema(SCHEMAS[table])
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)

    def fingerprint(self, *tables: str) -> str:
        """Return a hash that changes when a file of the tables is added, removed or rewritten."""
        paths = []
        for table in tables:
            path = self._files(table)
            paths += [path] if path else self._stored(table).data_folders()
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files.agg(F.hex(digest)).first()[0]

    def _files(self, table: str) -> str | None:
        paths = (self.path(table, extension) for extension in ("parquet", "csv"))
        return next(
            (path for path in paths if SharedPath(self.spark, path).exists()), None
        )

    def _stored(self, table: str) -> StoredTable:
        stored_table = Outputs(self.spark, self.folder).table(table)
        if not stored_table.exists():
            raise SchemaError(f"table {table} is missing from {self.folder}")
        return stored_table
