"""Shards: near-equal, contiguous, gapless and lossless."""

import itertools

import pytest

from runlens.llm.sharding import write_shards
from tests.llm.rows import documents, texts


def placed(frame, path, shards):
    found = write_shards(frame, str(path), shards)
    return sorted((r["shard"], r["slot"], r["size"], r["doc"]) for r in found.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_shards_are_balanced_and_keep_whole_rows(spark, tmp_path, parts):
    frame = documents(spark).withColumnsRenamed({"print": "shard", "score": "slot", "length": "size"}).coalesce(parts)
    rows = placed(frame, tmp_path / "shards", 4)
    assert [r[3].doc_id for r in rows] == [r.doc_id for r in frame.collect()]
    assert {r[3].doc_id: r[3].text for r in rows} == dict(enumerate(texts()))
    assert all(r[2] == len((r[3].text or "").encode()) + 16 for r in rows)
    share = sum(r[2] for r in rows) / 4
    for shard, own in itertools.groupby(rows, lambda r: r[0]):
        own = list(own)
        assert [r[1] for r in own] == list(range(len(own)))
        assert abs(sum(r[2] for r in own) - share) <= (own[0][2] + own[-1][2] + max(r[2] for r in rows)) / 2
    assert {r[0] for r in rows} <= set(range(4))


def test_copies_are_spread(spark, tmp_path):
    same = spark.range(1000).selectExpr("1L AS doc_id", "'one text' AS text")
    rows = placed(same, tmp_path / "shards", 10)
    assert [len(list(own)) for _, own in itertools.groupby(rows, lambda r: r[0])] == [100] * 10


def test_few_rows_and_none(spark, tmp_path):
    frame = documents(spark, [None])
    assert len(placed(frame, tmp_path / "one", 5)) == 1
    assert placed(frame.filter("false"), tmp_path / "none", 5) == []
    with pytest.raises(ValueError):
        write_shards(frame, str(tmp_path / "bad"), 0)
