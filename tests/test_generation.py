"""Model stages: request building, batched backend calls, staging and resume."""

import gc
import json
import os
import tempfile

from pyspark.sql import functions as F

from deskqa.operators.context import build_ticket_context, with_ticket_context
from deskqa.operators.models import EndpointBackend, LetterCountEncoder, generate
from deskqa.plans import dataset as ds
from deskqa.plans import generate as G
from deskqa.sources.tables import read_table


def test_quality_requests(spark, tables):
    contexts = {r.source_path: r.ticket_context for r in build_ticket_context(
        read_table(spark, tables, "tickets"), 24000).collect()}
    rows = G.quality_requests(spark, tables).collect()
    assert len(rows) == len(contexts)
    for r in rows[:50]:
        ctx = contexts[r.source_path].strip()[:24000]
        assert r.context_sent == ctx
        assert [m.role for m in r.messages] == ["system", "user"]
        assert r.messages[1].content.endswith(ctx)
        schema = json.loads(r.response_schema)
        assert set(schema["required"]) == {"score", "keep", "reason"}
        assert (r.temperature, r.max_tokens) == (0.0, 512)


def test_endpoint_backend_batches_every_row_once(spark, tables):
    # The transport stands in for an HTTP endpoint; the reply is made up for the test.
    def transport(url, payload, headers):
        assert url.endswith("/v1/chat/completions")
        assert payload["response_format"]["type"] == "json_schema"
        n = len(payload["messages"][-1]["content"])
        return {"choices": [{"message": {"content": json.dumps({"score": n % 101, "keep": True,
                                                                "reason": "made up"})}}]}

    backend = EndpointBackend("http://model.invalid", "test-model", transport=transport)
    requests = G.quality_requests(spark, tables)
    out = generate(requests, backend, batch_size=5, concurrency=3).collect()
    assert len(out) == requests.count()
    assert all(json.loads(r.generated_text)["reason"] == "made up" for r in out)


def test_generation_holds_one_batch_of_requests(spark):
    # Defined here, the class is sent to the workers, which cannot import this file.
    class RequestsHeld:
        """A stand-in model that answers with the number of requests in its worker's memory."""

        def complete(self, requests):
            held = sum(1 for o in gc.get_objects() if isinstance(o, dict) and "messages" in o and "max_tokens" in o)
            return [str(held)] * len(requests)

    rows = spark.range(0, 400, 1, 1).selectExpr(
        "id", "array(struct('user' AS role, string(id) AS content)) AS messages", "'{}' AS response_schema",
        "0.0D AS temperature", "9 AS max_tokens")
    out = generate(rows, RequestsHeld(), batch_size=20).collect()
    assert sorted(r.id for r in out) == list(range(400))
    assert max(int(r.generated_text) for r in out) <= 2 * 20


def test_recorded_replies_are_reduced_once_for_all_waves(spark, tables):
    source = G.RecordedReplies(read_table(spark, tables, "model_replies"), "quality")
    requests = read_table(spark, tables, "tickets").select("source_path")
    first = sorted(map(tuple, source(requests).collect()), key=str)
    again = source(requests)
    assert sorted(map(tuple, again.collect()), key=str) == first
    assert "Aggregate" not in again._jdf.queryExecution().optimizedPlan().toString()


def test_answers_are_matched_with_their_requests_once(spark, tables):
    source = G.RecordedReplies(read_table(spark, tables, "model_replies"), "quality")
    requests = G.quality_requests(spark, tables)
    replies = G.staged_replies(requests, source, os.path.join(tempfile.mkdtemp(prefix="answers-test-"), "stage"))
    assert replies.count() == requests.count()
    assert "Join" not in replies._jdf.queryExecution().optimizedPlan().toString()


def test_a_run_builds_each_context_once(spark, tables, monkeypatch):
    built = spark.sparkContext.accumulator(0)

    def count(text):
        built.add(1)
        return text

    seen = F.udf(count, "string").asNondeterministic()
    monkeypatch.setattr(G, "with_ticket_context", lambda *args, **options: with_ticket_context(*args, **options)
                        .withColumn("ticket_context", seen("ticket_context")))
    tickets, replies = (read_table(spark, tables, n) for n in ("tickets", "model_replies"))
    run = G.run_qa_dataset(spark, tickets, G.RecordedReplies(replies, "quality"), G.RecordedReplies(replies, "qa"),
                           tempfile.mkdtemp(prefix="contexts-test-"))
    assert run.outcomes.count() == tickets.count() == built.value


def test_staging_resumes_without_repeat_calls(spark, tables):
    replies = read_table(spark, tables, "model_replies")
    base = tempfile.mkdtemp(prefix="stage-test-")
    calls = os.path.join(base, "calls")

    class Logged:
        def __init__(self, inner):
            self.inner = inner

        def __call__(self, requests):
            requests.select("source_path").write.mode("append").parquet(calls)
            return self.inner(requests)

    source = Logged(G.RecordedReplies(replies, "quality"))
    requests = G.quality_requests(spark, tables)
    first = requests.orderBy("source_path").limit(7)
    G.staged_replies(first, source, os.path.join(base, "stage"), waves=2)
    staged = G.staged_replies(requests, source, os.path.join(base, "stage"), waves=3)
    paths = [r.source_path for r in staged.collect()]
    assert len(paths) == len(set(paths)) == requests.count()
    asked = [r.source_path for r in spark.read.parquet(calls).collect()]
    assert len(asked) == len(set(asked)) == requests.count()


def test_recorded_pipeline_equals_replay(spark, tables):
    tickets = read_table(spark, tables, "tickets")
    replies = read_table(spark, tables, "model_replies")
    base = tempfile.mkdtemp(prefix="run-test-")
    run = G.run_qa_dataset(spark, tickets, G.RecordedReplies(replies, "quality"),
                           G.RecordedReplies(replies, "qa"), os.path.join(base, "stage"),
                           out_dir=os.path.join(base, "accepted"),
                           rejected_dir=os.path.join(base, "rejected"))
    got = sorted(tuple(r) for r in run.accepted.collect())
    want = sorted(tuple(r) for r in ds.replay_qa_dataset(spark, tables).collect())
    assert got == want
    rep = run.report.collect()[0]
    assert rep.loaded == tickets.count()
    assert rep.accepted + rep.rejected + rep.dropped == rep.loaded


def test_stand_in_encoder_is_unit_length():
    vecs = LetterCountEncoder().encode(["Hello, World", "", "1234", "ÀBC abc"])
    norms = (vecs * vecs).sum(axis=1) ** 0.5
    assert abs(norms[0] - 1) < 1e-9 and norms[1] == 0 and norms[2] == 0
    assert abs(norms[3] - 1) < 1e-9


def test_trace_matches_full_jobs(spark, tables):
    from deskqa.plans import docs as docs_jobs
    from deskqa.plans import replies as reply_jobs

    traces = G.trace_tickets(spark, tables).collect()
    assert len(traces) == read_table(spark, tables, "trace_requests").count()
    ctx = {r.source_path: list(r.docs_chunks) for r in docs_jobs.attach_docs_context(spark, tables).collect()}
    scores = {r.source_path: r for r in reply_jobs.score_quality_replies(spark, tables).collect()}
    for t in traces:
        if t.source_path is None:
            assert t.quality_score is None and t.qa_ran is None
            continue
        assert list(t.docs_chunks) == ctx[t.source_path]
        s = scores.get(t.source_path)
        assert t.quality_score == (s.quality_score if s else 0)
        assert (t.qa_question is None) == (not t.qa_ran)
