"""Metadata tables with one row per model, run or day, regardless of data volume."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracktally.sources.tables import from_records
from tracktally.storage.table import Table


class MetadataTable:
    """A small persisted table that is collected to the driver and overwritten in a single write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: DataFrame | None = None,
    ):
        if initial is not None:
            initial = from_records(spark, [], schema).unionByName(
                initial, allowMissingColumns=True
            )
        self._spark = spark
        self._schema = schema
        self._table = Table(spark, path, schema, initial=initial)
        self._records: list[dict] = []
        self._records_version: int | None = None

    def read(self) -> DataFrame:
        return self._table.read()

    def records(self) -> list[dict]:
        if (version := self._table.version()) != self._records_version:
            self._records = [row.asDict() for row in self.read().collect()]
            self._records_version = version
        return [dict(record) for record in self._records]

    def is_written(self) -> bool:
        return self._table.is_written()

    def write(self, records: Iterable[Mapping]) -> None:
        """Overwrite the table with `records`; missing fields are set to null."""
        records = [
            {name: record.get(name) for name in self._schema.names}
            for record in records
        ]
        self._table.replace(
            from_records(self._spark, records, self._schema).coalesce(1)
        )
        self._records, self._records_version = records, self._table.version()
