"""Reply jobs and the replayed dataset compared with plain-Python statements."""

import json
import os

import pytest
from deskqa.plans import dataset as ds
from deskqa.plans import replies as jobs


@pytest.fixture(scope="module")
def objects(spark, tables):
    """The recovered object of each reply, None without one."""
    return {(r.request_id, r.attempt): json.loads(r.extracted) if r.extracted is not None else None
            for r in jobs.extract_json_replies(spark, tables).collect()}


def test_written_results(spark, tables):
    counts = {r.table: (r.rows, r.columns) for r in ds.read_results(spark, tables).collect()}
    assert counts["accepted"][1] == 14 and counts["rejected"][1] == 4
    review = ds.review_results(spark, tables)
    assert review.columns == ["source_path", "incident_number", "qa_question", "qa_answer", "qa_tags"]


def test_result_folders_are_guarded(spark, tables):
    import tempfile

    import pytest as _pytest

    from deskqa.sources.results import write_qa_dataset

    out = tempfile.mkdtemp(prefix="guard-") + "/accepted"
    accepted = ds.replay_qa_dataset(spark, tables)
    write_qa_dataset(accepted, out)
    before = sorted(os.listdir(out))
    with _pytest.raises(FileExistsError):
        write_qa_dataset(accepted, out)
    assert sorted(os.listdir(out)) == before
    write_qa_dataset(accepted.limit(1), out, overwrite=True)
    assert spark.read.parquet(out).count() == min(1, accepted.count())
