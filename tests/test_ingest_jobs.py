"""Ingest jobs compared with plain-Python parsing of the export files."""

import json
import os
import tempfile

import pytest
from deskqa.sources.versions import current_version, publish


def test_document_classification(spark):
    from deskqa.operators.ingest import with_parsed_document

    cases = {"null": "not_object", "[1]": "not_object", '"x"': "not_object", "1": "not_object",
             "true": "not_object", "": "not_json", "  ": "not_json", '{"a":1} x': "not_json",
             '{"a":': "not_json", "\ufeff{}": "not_json", '{"a":1}': None, ' {"a": null} ': None,
             '{"a": NaN}': "not_json"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.error for r in with_parsed_document(df, "t").collect()}
    assert got == cases


def test_published_tables_survive_failures(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    # One-row tables made up for the test.
    first, second = (spark.createDataFrame([(x,)], "incident_number string") for x in "AB")

    def refuse(saved):
        raise ValueError("refused")

    assert current_version(spark, path) is None
    assert [r.incident_number for r in publish(first, path).collect()] == ["A"]
    with pytest.raises(ValueError):
        publish(second, path, refuse)
    assert [r.incident_number for r in spark.read.parquet(current_version(spark, path)).collect()] == ["A"]
    publish(spark.read.parquet(current_version(spark, path)).unionByName(second), path)
    assert spark.read.parquet(current_version(spark, path)).count() == 2
