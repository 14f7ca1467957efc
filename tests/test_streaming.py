"""Streaming jobs: replies and export files landing in two waves, with a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from deskqa.operators.rules import load_rule_sets
from deskqa.plans import replies as reply_jobs
from deskqa.sources.tables import read_table
from deskqa.streaming import replies as stream_replies


def land_in_two_waves(spark, df, time_col, schema, start):
    base = tempfile.mkdtemp(prefix="landing-")
    landing, checkpoint = os.path.join(base, "in"), os.path.join(base, "ck")
    cut = df.select(F.percentile_approx(F.unix_micros(time_col), 0.5)).first()[0]
    early = F.unix_micros(time_col) <= F.lit(cut)
    df.where(early).write.mode("append").parquet(landing)
    start(spark.readStream.schema(schema).parquet(landing), checkpoint).awaitTermination()
    df.where(~early).write.mode("append").parquet(landing)
    start(spark.readStream.schema(schema).parquet(landing), checkpoint).awaitTermination()


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_reply_ledger_matches_batch(spark, tables):
    replies = read_table(spark, tables, "model_replies")
    ledger = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    land_in_two_waves(spark, replies, "received_at", stream_replies.REPLY_SCHEMA,
                      lambda s, ck: stream_replies.start_reply_ledger(s, ledger, ck))
    assert rows(stream_replies.current_verdicts(spark, ledger), "request_id") == rows(
        reply_jobs.score_quality_replies(spark, tables), "request_id")
    report = rows(stream_replies.running_report(spark, ledger), "stage")
    assert sum(r["deliveries"] for r in report.values()) == replies.count()
