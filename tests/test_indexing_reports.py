"""Indexing report checks on made-up runs and reports, with outcomes written by hand."""

import json

from runlens.operators.indexing_reports import indexing_report_checks

CHECKS = ("documents_ok", "failed_ok", "chunks_ok", "store_ok", "provider_ok", "model_ok", "chunk_size_ok", "chunk_overlap_ok")


def report(totals=(4, 4, 0, 30), store="vs-1", provider="milvus", model="small", size=512, overlap=64):
    settings = {
        "vector_store_binding": {"vector_store_id": store, "provider_id": provider},
        "chunking": {"chunk_size": size, "chunk_overlap": overlap}, "embedding": {"model_id": model},
    }
    names = ("total_documents", "completed", "failed", "total_chunks")
    return json.dumps({k: v for k, v in zip(names, totals) if v is not None} | {"settings": settings})


# run: (chunk settings asked for, its reports, totals, failed checks, checks not made)
RUNS = {
    "right": ((512, 64), {"e/indexing_report.json": report()}, (4, 4, 0, 30), [], []),
    "not asked": ((None, None), {"e/Indexing_Report.json": report(size=9)}, (4, 4, 0, 30), [], ["chunk_size_ok", "chunk_overlap_ok"]),
    "other settings": ((512, 64), {"e/indexing_report": report(provider="Milvus", model=7, size="512", overlap=65)}, (4, 4, 0, 30), list(CHECKS[4:]), []),
    "nothing done": ((512, 64), {"e/indexing_report": report((0, 0, 2, 0), store="")}, (0, 0, 2, 0), list(CHECKS[:4]), []),
    "odd totals": ((512, 64), {"e/indexing_report": report((True, "4", None, 1.5))}, (None,) * 4, list(CHECKS[:3]), []),
    "least key": ((512, 64), {"b/indexing_report": "{}", "a/indexing_report": report()}, (4, 4, 0, 30), [], []),
    "truncated": ((512, None), {"e/indexing_report": report()[:-9]}, (None,) * 4, list(CHECKS[:7]), ["chunk_overlap_ok"]),
    "list": ((512, 64), {"e/indexing_report": "[1]"}, (None,) * 4, list(CHECKS), []),
    "no body": ((512, 64), {"e/indexing_report": None}, (None,) * 4, list(CHECKS), []),
    "no report": ((512, 64), {"e/chunks.json": report()}, (None,) * 4, list(CHECKS), []),
}


def test_every_run_is_checked(spark):
    runs = [(name, "milvus", "small", *asked) for name, (asked, *_) in RUNS.items()]
    objects = [(f"documents-indexing-pipeline/{name}/indexing/{key}", body) for name, (_, own, *_) in RUNS.items() for key, body in own.items()]
    objects.append(("other-pipeline/no report/e/indexing_report.json", report()))
    found = indexing_report_checks(
        spark.createDataFrame(runs, "run_id string, vector_io_provider_id string, embedding_model_id string, chunk_size int, chunk_overlap int"),
        spark.createDataFrame(objects, "object_key string, body string"),
    ).collect()
    assert len(found) == len(RUNS)
    for row in found:
        _, reports, totals, failed, not_made = RUNS[row.run_id]
        assert (row.total_documents, row.completed, row.failed, row.total_chunks) == totals, row.run_id
        assert [x for x in CHECKS if row[x] is False] == failed, row.run_id
        assert [x for x in CHECKS if row[x] is None] == not_made, row.run_id
        assert row.passed == (not failed), row.run_id
        assert row.readable == (row.run_id not in ("truncated", "list", "no body", "no report")), row.run_id
        assert (row.object_key is None) == (row.run_id == "no report")
    assert next(r.object_key for r in found if r.run_id == "least key").endswith("/a/indexing_report")
