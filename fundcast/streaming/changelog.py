"""An idempotent sink for streaming aggregates: one folder of changed rows per micro-batch.

Each micro-batch writes the rows it changed to ``changelog/batch=<id>``,
replacing that folder if the batch is replayed after a failure, so replays
never duplicate rows.  The current view is the latest changed row per key.
Offsets and operator state live in ``checkpoint``; restarting with the same
root resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundcast.operators.relational import latest_by


class ChangelogSink:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changelog(self) -> str:
        return f"{self.root}/changelog"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.changelog}/batch={batch_id}")

    def run(self, updates: DataFrame, output_mode: str = "update") -> None:
        """Run ``updates`` until every input available now is processed."""
        self.schema = updates.schema
        query = (updates.writeStream.outputMode(output_mode).foreachBatch(self._write_batch)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        """The latest row of every key over all committed micro-batches."""
        if self.schema is None:
            raise ValueError("schema unknown: pass it to the constructor or run the stream first")
        cols = [f.name for f in self.schema.fields]
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        try:
            log = self.spark.read.schema(schema).parquet(self.changelog)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        values = [c for c in cols if c not in self.keys]
        return latest_by(log, self.keys, "batch", values).select(*cols)
