"""Removal of repeated byte strings against a table of every string."""

import random

from paystar.llm import repeated_bytes
from paystar.llm.repeated_bytes import remove_repeats


def brute_force(rows, length=50):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            first[data[at:at + length]] = min(i, first.get(data[at:at + length], i))
    found = []
    for i, text in rows:
        data = (text or "").encode()
        gone = {at + k for at in range(len(data) - length + 1) if first[data[at:at + length]] < i for k in range(length)}
        runs = [at for at in sorted(gone) if at - 1 not in gone]
        found.append((i, len(data), len(runs), bytes(b for at, b in enumerate(data) if at not in gone)))
    return sorted(found)


def test_equals_brute_force(spark):
    draw = random.Random(6)

    def words(n):
        return " ".join(draw.choice(["the", "été", "ration", "x", "語", "of", "ing"]) + str(draw.randrange(99)) for _ in range(n))

    shared = [words(n) for n in (9, 12, 15, 40, 80)]
    rows = [(i, " ".join(draw.choice([words(draw.randrange(1, 20)), draw.choice(shared), draw.choice(shared)[draw.randrange(40):]]) for _ in range(4)))
            for i in range(120)]
    rows += [(i, rows[i - 200][1]) for i in range(200, 215)] + [(i, rows[i - 300][1].replace("x", "y", 1)) for i in range(300, 320)]
    rows += [(400, None), (401, ""), (402, "a" * 300), (403, "a" * 49), (404, "a" * 50), (405, "ab" * 100), (406, "b" + "ab" * 60), (407, "same" * 20), (407, "same" * 20)]
    draw.shuffle(rows)
    frame = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, mark int")
    found = sorted((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(frame).collect())
    assert found == brute_force(rows)
    assert remove_repeats(frame.limit(0)).collect() == []


def test_both_comparisons_of_runs_free_their_shuffle_files(spark, monkeypatch):
    kept, saved = [], repeated_bytes.saved
    monkeypatch.setattr(repeated_bytes, "saved", lambda frame: kept.append(frame.columns) or saved(frame))
    frame = spark.createDataFrame([(1, "an invented text " * 9), (2, "another invented text " * 9)], "doc_id long, text string")
    remove_repeats(frame).collect()
    assert kept == [["id", "mark", "whole"], ["id", "mark", "parts"]]
