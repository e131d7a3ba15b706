"""First rows within a byte budget against a plain loop over each dataset."""

import random

import pytest

from runlens.operators.sampling import leading_rows


def plain(rows, budget, chunk):
    kept = {}
    for dataset in {r[1] for r in rows}:
        own, free, position = sorted(r for r in rows if r[1] == dataset), budget, 0
        sizes = [8 + len((dataset or "").encode()) + len((text or "").encode()) + 8 * (number is not None) for _, _, text, number in own]
        for at in range(0, len(own), chunk):
            part = sizes[at : at + chunk]
            fits = sum(part) <= free
            for row in own[at : at + (len(part) if fits else free * len(part) // sum(part))]:
                position += 1
                kept[row[0]] = position
            free -= sum(part)
            if not fits:
                break
    return kept


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(7)
    ids = pick.sample(range(-500, 5000), 700)
    return [(i, pick.choice(["a", "b", "b", "b", None]), pick.choice([None, "é" * pick.randint(0, 9)]), pick.choice([None, 1.5])) for i in ids]


def test_same_rows_as_a_plain_loop(spark, rows):
    frame = spark.createDataFrame(rows, "row_id long, dataset_id string, text string, number double").repartition(5)
    before = {}
    for budget in (0, 7, 500, 2500, 9000, 10**9):
        found = {r.row_id: r.position for r in leading_rows(frame, budget, chunk=20).collect()}
        assert found == plain(rows, budget, 20)
        assert before.items() <= found.items()
        before = found
    assert len(before) == len(rows)
