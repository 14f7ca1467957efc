"""Folder readers: export files and docs trees written to a scratch folder."""


import os
import tempfile
from deskqa.plans import docs as docs_jobs
from deskqa.operators.rules import RuleSet
from deskqa.sources.files import read_docs_tree
from deskqa.sources.tables import read_table


def test_docs_tree(spark, tables):
    root = tempfile.mkdtemp(prefix="docs-")
    pages = read_table(spark, tables, "doc_pages").collect()
    for p in pages:
        target = os.path.join(root, p.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(p.content)
    tree = read_docs_tree(spark, root)
    assert {r.path for r in tree.collect()} == {p.path for p in pages if p.path.endswith(".md")
                                                 and len(p.content) > 0
                                                 and not os.path.basename(p.path).startswith((".", "_"))}
    idx = docs_jobs.index_docs_tree(spark, root, tempfile.mkdtemp(prefix="idx-") + "/index")
    want = {(r.path, r.chunk_no) for r in docs_jobs.chunk_pages(spark, tables).collect()
            if not os.path.basename(r.path).startswith((".", "_"))}
    assert {(r.path, r.chunk_no) for r in idx.collect()} == want
