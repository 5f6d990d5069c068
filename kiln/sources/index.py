"""Search indexes, through the Elasticsearch Spark connector (its jar must be on the classpath)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ES_FORMAT = "org.elasticsearch.spark.sql"


def stale_documents(indexed: DataFrame, documents: DataFrame, id_column: str) -> DataFrame:
    """Ids of indexed documents that ``documents`` no longer holds."""
    return indexed.select(id_column).join(documents, id_column, "left_anti")


@dataclass(frozen=True)
class SearchIndex:
    """An index by name; ``options`` are the connector's, such as node list and credentials."""

    name: str
    options: dict[str, str] = field(default_factory=dict)

    def write_options(self, id_column: str | None, operation: str = "index") -> dict[str, str]:
        opts = {"es.index.auto.create": "true", **self.options}
        if id_column:
            opts["es.mapping.id"] = id_column
            opts.setdefault("es.write.operation", operation)
        return opts

    def read_options(self) -> dict[str, str]:
        return {"es.index.read.missing.as.empty": "true", **self.options}

    def write(self, df: DataFrame, id_column: str | None = None, operation: str = "index") -> None:
        """Write one document per row; with ``id_column`` (one row per id) they replace those with their ids."""
        df.write.format(ES_FORMAT).options(**self.write_options(id_column, operation)).mode("append").save(self.name)

    def replace(self, df: DataFrame, id_column: str) -> None:
        """Make the index hold one document per row of ``df`` and no others; writing twice changes nothing."""
        self.write(stale_documents(self.read(df.sparkSession), df, id_column), id_column, "delete")
        self.write(df, id_column)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """The current documents, with ``schema`` if given; a missing index gives no rows."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.format(ES_FORMAT).options(**self.read_options()).load(self.name)
