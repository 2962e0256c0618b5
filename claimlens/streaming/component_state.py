"""Current state of every job component, kept from a stream of component transactions.

The stream is read from a folder of Parquet files with the declared schema, and
each micro-batch is merged into a table with a row per component: its
transaction with the highest sequence, then key. So a late row never replaces a
newer one, and repeats change nothing. A merge rewrites only the parts of the
table that the batch has components of. Its version is the number of the batch,
so one that is delivered again after a restart is not merged twice. The stream
itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.columns import code
from claimlens.sources.tables import declared_schema
from claimlens.sources.upsert import PARTS, merge_by_key, newest_parts, read_merged

STATE_SCHEMA = (
    "job_component_id bigint, claim_id bigint, status string, transaction_seq bigint, "
    "transaction_date timestamp_ntz, component_txn_key bigint"
)


def component_states(transactions: DataFrame) -> DataFrame:
    """Transactions with the columns of the state table."""
    return transactions.select(
        "job_component_id", "claim_id", code("status_description").alias("status"), "transaction_seq", "transaction_date", "component_txn_key"
    )


def start_component_state(
    spark: SparkSession,
    source_dir: str,
    state_root: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    parts: int = PARTS,
) -> StreamingQuery:
    """Start (or resume, from the checkpoint under ``state_root``) the stream."""
    root = state_root.rstrip("/")
    newest = [F.col("transaction_seq").desc(), F.col("component_txn_key").desc()]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, f"{root}/table", batch, ["job_component_id"], newest, version=batch_id, parts=parts)

    stream = (
        spark.readStream.schema(declared_schema("job_components"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    writer = component_states(stream).writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_component_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The current-state table: one row per component."""
    table = f"{state_root.rstrip('/')}/table"
    if not newest_parts(spark, table):
        return spark.createDataFrame([], STATE_SCHEMA)
    return read_merged(spark, table)


def run_component_state(spark: SparkSession, source_dir: str, state_root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Process everything available now, then return the current state."""
    q = start_component_state(spark, source_dir, state_root, max_files_per_trigger)
    q.awaitTermination()
    return current_component_state(spark, state_root)
