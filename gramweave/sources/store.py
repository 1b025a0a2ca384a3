"""A Parquet table that grows by batches, each in a folder of its own.

Nothing stored is ever rewritten, so a job that stops half way can't damage
earlier rows, and the cost of a batch follows the size of the batch. A batch
written again replaces its own folder only. Readers resolve the rows: they take
the newest version of a key, or add up changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_COL = "_batch"


class BatchTable:
    """A Parquet folder of rows, partitioned by the batch that brought them."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def read(self, without: str | None = None) -> DataFrame:
        """Rows of all batches, or of all but one (empty when nothing was written yet)."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField(BATCH_COL, StringType())])
        rows = self.spark.read.schema(stored).parquet(self.path)
        if without is not None:
            rows = rows.where(F.col(BATCH_COL) != without)
        return rows.select(self.schema.names)

    def write(self, rows: DataFrame, batch: str) -> DataFrame:
        """Store the rows of a batch, in place of what an earlier try of it left; returns them read back."""
        folder = f"{self.path.rstrip('/')}/{BATCH_COL}={batch}"
        rows.select(self.schema.names).write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def compact(self, path: str, resolve: Callable[[DataFrame], DataFrame]) -> BatchTable:
        """A new table at ``path`` with only the resolved rows of this one.

        For tables of very many small batches. Run it while no job writes to the
        table and every stream has ended normally, then point the streams, with
        their old checkpoints, at the new table.
        """
        table = BatchTable(self.spark, path, self.schema)
        table.write(resolve(self.read()), "compacted")
        return table
