"""Storage layout and catalog registration for a data lake under one root folder."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.functions.names import validate_identifier
from tonearm.operators.versions import END_DATE, START_DATE
from tonearm.session import empty_frame
from tonearm.sources.append_table import AppendTable
from tonearm.sources.files import Location
from tonearm.sources.records import RecordLog
from tonearm.sources.versioned_table import VersionedTable
from tonearm.star import STAR_TABLES, FeedStar, GoldStar, StarTable


class Lake:
    """Stateless accessor for the tables and record logs under ``root``.

    Silver tables are registered in the session catalog as ``<database>.silver_<table>``, and gold
    tables as ``<database>_gold.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "tonearm"):
        self.spark = spark
        self.root = Location(spark, root)
        self.database = validate_identifier(database)

    def bronze(self, table: str) -> AppendTable:
        return AppendTable(self._folder("bronze", table))

    def silver(self, table: str) -> AppendTable:
        return AppendTable(self._folder("silver", table))

    def gold(self, table: str) -> VersionedTable:
        return VersionedTable(self._folder("gold", table))

    def control(self, table: str) -> RecordLog:
        """Return the log of high-water marks for a bronze table's loads."""
        return RecordLog(self._folder("control", table))

    def alerts(self) -> RecordLog:
        """Return the alert log, with one record per ingestion run in which any table failed."""
        return RecordLog(self.root / "alerts")

    def models(self, name: str) -> Location:
        return self._folder("models", name)

    def bronze_star(self) -> FeedStar:
        """Return the raw feeds ingested so far, for auditing."""

        def read_bronze(table: StarTable) -> DataFrame:
            bronze = self.bronze(table.name)
            return bronze.read() if bronze.batches() else self._empty(table)

        return FeedStar(self.spark, read_bronze)

    def gold_star(self) -> GoldStar:
        """Snapshot the gold star schema, isolated from later merges. Unwritten tables are empty."""
        versions = {table: self.gold(table.name).version() for table in STAR_TABLES}

        def read_gold(table: StarTable) -> DataFrame:
            if versions[table].number:
                return versions[table].read()
            df = self._empty(table)
            return df.withColumns(
                {START_DATE: df[table.sequence], END_DATE: df[table.sequence]}
            )

        return GoldStar(self.spark, read_gold)

    def silver_name(self, table: str) -> str:
        """Return the qualified catalog name of a silver table."""
        return f"{self.database}.silver_{validate_identifier(table)}"

    def register_silver(self, table: str, schema: StructType) -> None:
        """Register or refresh a silver table, adding any missing columns from ``schema``."""
        name = self.silver_name(table)
        catalog = self.spark.catalog
        schema = schema.toNullable()
        self._claim_database(self.database, self.root / "catalog")
        if not catalog.tableExists(name):
            uri = self.silver(table).folder.uri
            catalog.createTable(
                name, uri, "parquet", schema, recursiveFileLookup="true"
            )
            return
        existing_columns = self.spark.table(name).columns
        new_fields = StructType(
            [field for field in schema if field.name not in existing_columns]
        )
        if new_fields:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toDDL()})")
        catalog.refreshTable(name)

    def gold_name(self, table: str) -> str:
        """Return the qualified catalog name of a gold table."""
        return f"{self.database}_gold.{validate_identifier(table)}"

    def register_gold(self, table: str) -> None:
        """Register a view of a gold table's current version, so partial writes stay hidden."""
        name = self.gold_name(table)
        self._claim_database(name.partition(".")[0], self.root / "gold_catalog")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {self.gold(table).version().as_sql()}"
        )

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a gold table with ``df``, register it, and return the stored rows."""
        version = self.gold(table).replace(df)
        self.register_gold(table)
        return version.read()

    def _claim_database(self, name: str, folder: Location) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :folder"
        self.spark.sql(statement, {"folder": folder.uri})
        registered_uri = unquote(self.spark.catalog.getDatabase(name).locationUri)
        if Location(self.spark, registered_uri).uri != folder.uri:
            raise ValueError(
                f"database {name} belongs to another lake, at {registered_uri}"
            )

    def _folder(self, layer: str, name: str) -> Location:
        return self.root / layer / validate_identifier(name)

    def _empty(self, table: StarTable) -> DataFrame:
        return empty_frame(self.spark, StructType.fromDDL(table.ddl))
