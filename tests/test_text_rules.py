"""Text rules on small cases worked out by hand.  All texts, names and addresses are made up."""

import json

import pytest
from pyspark.sql import functions as F

from deskqa.functions import json as reply_json
from deskqa.operators.context import build_ticket_context
from deskqa.operators.docs import chunk_pages
from deskqa.operators.ingest import with_parsed_document
from deskqa.operators.threads import pack_thread

THREAD = "thread array<struct<created_by:string,text:string>>"


def applied(spark, rule, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    return [r.out for r in rows.select("k", rule(F.col("t")).alias("out")).orderBy("k").collect()]


def packed(spark, entries, budget):
    rows = spark.createDataFrame([(entries,)], THREAD)
    return rows.select(pack_thread(F.col("thread"), F.lit(budget)).alias("p")).first().p


def test_thread_packing(spark):
    oldest, middle, newest = "a" * 100, "b" * 60, "c" * 10
    thread = [("bo", newest), ("System", "noise"), ("bo", middle), None, ("bo", " "), ("bo", oldest)]
    assert packed(spark, thread, 400) == f"{oldest}\n\n{middle}\n\n{newest}"
    assert packed(spark, thread, 200) == f"{oldest}\n\n{middle}\n\n...[1 more comment(s) omitted]"
    assert packed(spark, thread, 110) == "a" * 90 + "...\n\n...[2 more comment(s) omitted]"
    assert packed(spark, thread, 60) == "...[3 more comment(s) omitted]"
    assert packed(spark, [], 400) == "" == packed(spark, None, 400)


def test_ticket_context(spark):
    fields = ("u_resource category subcategory u_user_category close_code short_description description "
              "close_notes").split()
    schema = ("source_path string, incident_fields struct<" + ",".join(f"{f}:string" for f in fields)
              + ">, discussions struct<customer_facing_comments:array<struct<created_by:string,text:string>>,"
                "internal_work_notes:array<struct<created_by:string,text:string>>>")
    rows = [("a", ("Halcyon", "Jobs", "Queue", "Other", "Solved", "Job waits", "It waits all day.", "Raised the limit."),
             ([("bo", "Thanks"), ("bo", "Please help")], [("al", "Checked the queue")])),
            ("b", (None, None, "Queue", "Staff", None, None, "Only text", "User resolved."), None)]
    got = {r.source_path: r.ticket_context for r in
           build_ticket_context(spark.createDataFrame(rows, schema), 2000).collect()}
    assert got["a"] == (
        "Resource: Halcyon | Category: Jobs > Queue | Resolved: Solved\n\nIssue: Job waits\nDetails: It waits all day."
        "\n\nResolution:\nRaised the limit.\n\nComments:\nPlease help\n\nThanks\n\nWork Notes:\nChecked the queue")
    assert got["b"] == "User category: Staff\n\nOnly text"


def test_objects_in_replies(spark):
    cases = [
        ('{"a": 1}', {"a": 1}), ('```json\n{"a": 1}\n```', {"a": 1}), ('Sure! {"a": {"b": 2}} Done.', {"a": {"b": 2}}),
        ('[{"a": 1}]', None), ('1,2] {"a":1}', {"a": 1}), ('{"a":1},{"b":2}]', {"a": 1}), ('json {"a": 1}', {"a": 1}),
        ('{"a": 1', None), ("{x} {\"a\": 1}", None), ("no object", None), ("", None), (None, None), ("null", None),
    ]
    texts = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "k int, t string")
    bound = texts.select("k", reply_json.unwrap_reply("t").alias("u"))
    got = {r.k: r.o for r in bound.select("k", F.to_json(reply_json.extract_object("u")).alias("o")).collect()}
    for k, (text, want) in enumerate(cases):
        assert (json.loads(got[k]) if got[k] is not None else None) == want, text


def test_only_one_whole_value_is_a_document(spark):
    cases = {'{"a":1}': None, ' {"a":[1,2]} ': None, '{"a":1},{"b":2}]': "not_json", '{"a":1}]': "not_json",
             '{"a":1} x': "not_json", '1},{"b":2}]': "not_json", "[1]": "not_object", "null": "not_object",
             '"x"': "not_object", "": "not_json", '{"a":1},0': "not_json"}
    rows = spark.createDataFrame(list(enumerate(cases)), "k int, t string")
    got = with_parsed_document(rows, "t").select("k", "error").orderBy("k").collect()
    assert [r.error for r in got] == list(cases.values())


def test_chunks(spark):
    long = "word " * 20
    text = f"# \nintro {long}\n# Later title\n## First\n{long}\n### Deeper\nmore\n## \n{long}\n## Short\ntiny\n## Last\n{long}"
    pages = spark.createDataFrame([("a/b.md", text)], "path string, text string")
    got = {r.chunk_no: r for r in chunk_pages(pages).collect()}
    assert sorted(got) == [0, 1, 2, 4]
    assert {r.page_title for r in got.values()} == {""}
    assert [got[k].section_heading for k in (1, 2, 4)] == ["First", "", "Last"]
    assert got[1].text == f" — First\n\n{long.strip()} \nDeeper\nmore" and "Later title" in got[0].text
