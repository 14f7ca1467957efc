"""Continuous reply processing: a per-request ledger kept by Structured Streaming.

Replies arrive late, out of order and more than once.  A streaming
aggregation keeps, per request, the reply of its greatest attempt seen so
far (``max_by``) and the delivery count; every micro-batch emits the
requests it changed (update mode) and ``foreachBatch`` writes them to
``<ledger>/batch_id=<n>``.  Writing a batch id overwrites that folder, so a
replayed batch after a restart is idempotent.  Readers reduce the ledger to
the latest update per request, which is the current effective reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskqa.operators.replies import REPLY_COLUMNS, with_extracted, with_quality_verdict

REPLY_SCHEMA = ("request_id bigint, source_path string, stage string, model string, attempt int, "
                "generated_text string, finish_reason string, received_at timestamp")


def start_reply_ledger(replies: DataFrame, ledger_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None
                       ) -> StreamingQuery:
    """Start maintaining the ledger from a streaming reply DataFrame."""
    payload = F.struct(*[F.col(c) for c in REPLY_COLUMNS])
    agg = (replies.groupBy("request_id")
           .agg(F.max_by(payload, F.col("attempt")).alias("r"), F.count(F.lit(1)).alias("deliveries"))
           .select(*[F.col("r")[c].alias(c) for c in REPLY_COLUMNS], "deliveries"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(f"{ledger_path.rstrip('/')}/batch_id={batch_id}"))

    writer = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Current effective reply per request: the update with the most deliveries
    (delivery counts only grow), ties broken by the later batch."""
    led = spark.read.schema(REPLY_SCHEMA + ", deliveries bigint, batch_id bigint").parquet(ledger_path)
    payload = F.struct(*[F.col(c) for c in REPLY_COLUMNS], F.col("deliveries"))
    return (led.groupBy("request_id")
            .agg(F.max_by(payload, F.struct("deliveries", "attempt", "batch_id")).alias("r"))
            .select("r.*"))


def current_verdicts(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Quality verdicts of the current effective replies."""
    q = read_ledger(spark, ledger_path).where(F.col("stage") == "quality")
    return with_quality_verdict(q).select("request_id", "source_path", "quality_score",
                                          "quality_keep", "quality_reason", "quality_raw")


def running_report(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Per stage: deliveries, requests, parsed effective replies, cut-off replies."""
    cur = with_extracted(read_ledger(spark, ledger_path))
    return cur.groupBy("stage").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_obj").isNotNull()).alias("parsed"),
        F.count_if(F.col("finish_reason") == "length").alias("cut_off"))
