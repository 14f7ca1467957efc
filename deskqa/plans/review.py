"""Jobs around published datasets: checks before sharing, comparison of runs,
trials of prompt wordings, and answers suggested for new tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.functions.text import norm
from deskqa.operators import dataset as D
from deskqa.operators import replies as R
from deskqa.operators.context import with_ticket_context
from deskqa.operators.ingest import incident_view, parse_files
from deskqa.operators.models import LetterCountEncoder, embed, stage
from deskqa.operators.names import known_names, name_occurrences
from deskqa.operators.prompts import CONTEXT_CHARS, quality_requests
from deskqa.operators.retrieval import top_k
from deskqa.plans.dataset import replay_qa_dataset
from deskqa.plans.generate import staged_replies
from deskqa.session import scratch_path
from deskqa.sources.tables import read_table

# Published fields that may still hold a user's name after redaction.
SEARCHED_FIELDS = ("short_description", "qa_question", "qa_answer", "qa_summary", "quality_reason", "qa_tags")
# Tickets in these states have their answer already.
SETTLED_STATES = ("closed", "resolved")


def find_published_user_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names that redaction left in the accepted records, per record and field."""
    records = replay_qa_dataset(spark, tables_dir)
    fields = [F.struct(F.lit(f).alias("field"), (F.col(f) if f == "qa_tags" else F.array(f)).alias("texts"))
              for f in SEARCHED_FIELDS]
    texts = records.select("source_path", F.explode(F.array(*fields)).alias("f")).select(
        "source_path", "f.field", F.posexplode("f.texts").alias("part", "text"))
    names = stage(known_names(read_table(spark, tables_dir, "tickets")), scratch_path(spark, "user-names"))
    found = name_occurrences(texts, names, "source_path", "field", "part")
    return found.groupBy("source_path", "field", "user_name").agg(F.sum("occurrences").alias("occurrences"))


def run_differences(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Tickets that two runs treat differently.

    A run is its outcomes (``source_path``, ``status``, ``quality_score``) and
    its accepted records.  ``changed`` names the published columns that differ
    where both runs accept the ticket.
    """
    def side(run, name):
        outcomes, accepted = run
        record = accepted.select("source_path", F.struct(*D.QA_COLUMNS).alias(f"record_{name}"))
        return outcomes.select("source_path", F.col("status").alias(f"status_{name}"),
                               F.col("quality_score").alias(f"score_{name}")).join(record, "source_path", "left")

    both = side(before, "before").join(side(after, "after"), "source_path", "full")
    a, b = F.col("record_before"), F.col("record_after")
    differing = F.array_compact(F.array(*[F.when(~a[c].eqNullSafe(b[c]), F.lit(c)) for c in D.QA_COLUMNS]))
    changed = F.when(a.isNotNull() & b.isNotNull(), differing).otherwise(F.array().cast("array<string>"))
    rows = both.select("source_path", "status_before", "status_after", "score_before", "score_after", changed.alias("changed"))
    return rows.where(~F.col("status_before").eqNullSafe(F.col("status_after"))
                      | ~F.col("score_before").eqNullSafe(F.col("score_after")) | (F.size("changed") > 0))


def trial_wordings(tickets: DataFrame, reviews: DataFrame, templates: dict[str, str], source, stage_dir: str,
                   threshold: int = R.QUALITY_THRESHOLD) -> DataFrame:
    """How the scores under each wording of the grading message fit human grades.

    ``templates`` maps names to messages with ``{context}`` in them.  Each
    reviewed ticket is asked for once per wording, however many reviews it
    has.  Per template and grade: ``reviews``, how many of their tickets are
    ``kept``, and the ``mean_score``.
    """
    graded = reviews.select("source_path", F.lower(norm("grade")).alias("grade")).where("grade != ''").join(
        tickets.select("source_path"), "source_path", "left_semi")
    wanted = tickets.join(graded, "source_path", "left_semi")
    contexts = stage(with_ticket_context(wanted, CONTEXT_CHARS).select("source_path", "ticket_context"),
                     scratch_path(tickets.sparkSession, "reviewed-tickets"))
    results = []
    for name, template in templates.items():
        replies = staged_replies(quality_requests(contexts, template=template), source, f"{stage_dir}/{name}")
        verdicts = R.with_quality_verdict(replies, threshold).select("source_path", "quality_score", "quality_keep")
        results.append(graded.join(verdicts, "source_path").groupBy("grade").agg(
            F.count("*").alias("reviews"), F.count_if("quality_keep").alias("kept"),
            F.avg(F.col("quality_score").cast("double")).alias("mean_score")).select(F.lit(name).alias("template"), "*"))
    everything = results[0]
    for result in results[1:]:
        everything = everything.unionByName(result)
    return everything


def suggest_published_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each unresolved ticket among new exports, the published answers to the most similar questions."""
    parsed = parse_files(read_table(spark, tables_dir, "ticket_files")).where("error is null")
    fields = parsed.select("path", incident_view(F.col("obj")).alias("i")).select(
        "path", F.lower(norm("i.state")).alias("state"), norm("i.short_description").alias("title"))
    unsettled = fields.where(~F.col("state").isin(*SETTLED_STATES) & (F.col("title") != ""))
    encoder = LetterCountEncoder()
    records = replay_qa_dataset(spark, tables_dir)
    vectors = stage(embed(records.select(F.col("source_path").alias("path"), F.lit(0).alias("chunk_no"), "qa_question"),
                          "qa_question", encoder, out="vec", element_type="double").drop("qa_question"),
                    scratch_path(spark, "question-vectors"))
    hits = top_k(unsettled.select(F.col("path").alias("qid"), "title"), vectors, 3, encoder=encoder, text_col="title",
                 decimals=9)
    return hits.select(F.col("qid").alias("file"), F.col("rank").cast("int").alias("rank"), F.round("score", 9).alias("score"),
                       F.col("path").alias("source_path")).join(
        records.select("source_path", "qa_question", "qa_answer"), "source_path").select(
        F.col("file").alias("path"), "rank", "score", "source_path", "qa_question", "qa_answer")
