"""Read access to the tables in a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from sendscope.sources import schemas
from sendscope.sources.files import Folder
from sendscope.sources.versions import VersionedTable


def read_table(
    spark: SparkSession, table: str, path: str, *, verify: bool = False
) -> DataFrame:
    """Read Parquet files with the declared schema of `table`.

    With `verify`, the file schema is validated first: a missing column or type mismatch raises
    `SchemaError`, and extra columns are passed through.
    """
    schema = schemas.SCHEMAS[table]
    if verify:
        file_schema = spark.read.parquet(path).schema
        schemas.verify_schema(table, file_schema)
        extra_columns = [
            column for column in file_schema if column.name not in schema.names
        ]
        schema = StructType([*schema, *extra_columns])
    return spark.read.schema(schema).parquet(path)


class Warehouse:
    """Plain Parquet tables at `<root>/<name>.parquet` and versioned tables at `<root>/<name>`.

    A table's files are listed once, on first access. All queries through one `Warehouse`
    therefore see the same snapshot, even if a sync adds files in the meantime.
    """

    def __init__(self, spark: SparkSession, root: str, *, verify: bool = False) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._verify = verify
        self._folder = Folder(spark, self.root)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            versioned_table = self._published(name)
            if versioned_table is None:
                df = read_table(
                    self.spark, name, self._plain_path(name), verify=self._verify
                )
            else:
                df = versioned_table.read()
                schemas.verify_schema(name, df.schema)
            self._tables[name] = df
        return self._tables[name]

    @property
    def sends(self) -> DataFrame:
        return self.table(schemas.SENDS)

    @property
    def leads(self) -> DataFrame:
        return self.table(schemas.LEADS)

    @property
    def senders(self) -> DataFrame:
        return self.table(schemas.SENDERS)

    @property
    def feed(self) -> DataFrame:
        return self.table(schemas.FEED)

    @property
    def deliveries(self) -> DataFrame:
        return self.table(schemas.DELIVERIES)

    @property
    def internal_recipients(self) -> DataFrame:
        return self.table(schemas.INTERNAL_RECIPIENTS)

    @property
    def industry_reviews(self) -> DataFrame:
        return self.table(schemas.INDUSTRY_REVIEWS)

    @property
    def prices(self) -> tuple[DataFrame, DataFrame]:
        """The cost per send by platform, and the cost per lead by source."""
        return self.table(schemas.SEND_COSTS), self.table(schemas.LEAD_COSTS)

    @property
    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The star schema tables (sends, leads, senders), in the order most jobs take them."""
        return self.sends, self.leads, self.senders

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes with the table's files, without opening data files."""
        versioned_table = self._published(name)
        if versioned_table is not None:
            return f"{versioned_table.root}@{versioned_table.current().number}"
        files = self.spark.read.load(self._plain_path(name), format="binaryFile")
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return str(files.agg(digest).first()[0])

    def _plain_path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _published(self, name: str) -> VersionedTable | None:
        if not self._folder.holds(name):
            return None
        table = VersionedTable(self.spark, f"{self.root}/{name}")
        return table if table.exists() else None
