"""Published tables in Spark's catalogue, switched partition by partition.

A warehouse is three schemas: ``raw`` for landed rows, ``staging`` for staged matches and ``analytics``
for the models. Any session that shares the catalogue reads them by name.

Every write goes to a new folder. Publishing then points the table, or the partitions concerned, to the new
files, so partitions that a run does not touch are never written again, a stopped run leaves the last
publication in place, and a query that is still reading old files finishes. Old files stay where they
are; removing them is up to the storage's retention.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.sources.sinks import by_size, new_run_id

SCHEMA_OF = {
    "raw_matches_flat": "raw", "withdrawn_rows": "raw", "staged_versions": "staging", "stg_matches": "staging",
}


def literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """Tables below ``folder``, in schemas whose names start with ``prefix``.

    ``buckets`` is the number of files that hold the staged matches of one load date; a large cluster wants
    at least one for each core.
    """

    spark: SparkSession
    folder: str
    prefix: str = ""
    buckets: int = 16

    def name(self, table: str) -> str:
        return f"{self.prefix}{SCHEMA_OF.get(table, 'analytics')}.{table}"

    def open(self) -> None:
        for schema in ("raw", "staging", "analytics"):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{schema} LOCATION {literal(f'{self.folder}/{schema}')}")

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write(self, df: DataFrame, table: str, *partition_by: str, summary: bool = False, dealt: bool = False) -> str:
        """Write rows to a new folder of the table, which no reader sees yet.

        Large partitions are split over tasks. In a ``summary`` no partition is large, but there are many of
        them, so the partitions are dealt over tasks instead. Rows that are ``dealt`` come by partition already.
        """
        path = f"{self.folder}/{table}/{new_run_id()}"
        if summary and partition_by:
            df = df.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *partition_by)
        elif partition_by and not dealt:
            df = by_size(df, *partition_by)
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        return path

    def written(self, df: DataFrame, path: str) -> DataFrame:
        """What ``write`` put into a folder."""
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def publish(self, df: DataFrame, table: str, path: str, *partition_by: str) -> None:
        """Let the table's name stand for the rows of ``df`` that were written to ``path``, and no others."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")  # the table is external: its files stay
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet{partitioned} LOCATION {literal(path)}")
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(table)}")
        self.measure(table)

    def measure(self, table: str) -> None:
        """Store the table's size, from its file listing, for the planner's choice of joins.

        Without it the planner takes every partitioned table for a huge one and never sends it to the other side.
        """
        self.spark.sql(f"ANALYZE TABLE {self.name(table)} COMPUTE STATISTICS NOSCAN")

    def partitions(self, path: str, *partition_by: str) -> list[tuple[dict, str]]:
        """The partitions written to a folder, with their own folders."""
        return self.folders(self.spark.read.schema(", ".join(f"{c} string" for c in partition_by)).parquet(path), *partition_by)

    @staticmethod
    def folders(rows: DataFrame, *partition_by: str) -> list[tuple[dict, str]]:
        """The partitions that hold some rows of a table, with their folders."""
        folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("folder")
        found = rows.select(*partition_by, folder).distinct().collect()
        return [({c: r[c] for c in partition_by}, r["folder"]) for r in found]

    def switch(self, table: str, gone: list[dict], come: list[tuple[dict, str]]) -> None:
        """Take partitions, given by all partition columns, out of a table and put others in, by name only."""
        def spec(values: dict) -> str:
            return "PARTITION (" + ", ".join(f"{c} = {literal(v)}" for c, v in values.items()) + ")"

        if gone:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {', '.join(map(spec, gone))}")
        if come:
            added = " ".join(f"{spec(values)} LOCATION {literal(folder)}" for values, folder in come)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {added}")
        self.measure(table)
        self.spark.catalog.refreshTable(self.name(table))
