"""Secret scans.  All credentials here are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from paystar.llm import secrets


def test_pattern_spans():
    text = "é PassWord : 'abcdefgh1' token=short7. secret: token: abcdefgh; AKIAABCDEFGHIJKL AKIASHORT " + "0a" * 16
    assert [(text[a:b], kind) for a, b, kind in secrets.pattern_spans(text)] == [
        ("PassWord : 'abcdefgh1", "assign"), ("AKIAABCDEFGHIJKL", "access"), ("0a" * 16, "hex")]
    assert secrets.pattern_spans("api-key=abcdefgh1 api_key=abcdefgh1")[0][0] == 18
    assert secrets.pattern_spans("token=" + "0b" * 20) == [(0, 46, "assign"), (6, 46, "hex")]


def made_up(draw, secret):
    """An invented credential, or a harmless number."""
    return "".join(draw.choices("0123456789abcdef", k=24)) if secret else "".join(draw.choices("0123456789", k=16))


def test_network_finds_held_out_secrets(spark):
    draw = random.Random(1)
    labels = [draw.random() < 0.5 for _ in range(500)]
    texts = [f"some words {'password=' if label else 'card '}{made_up(draw, label)} end" for label in labels]
    rows = [(view, label) for text, label in zip(texts, labels) for _, _, views in secrets.candidate_views(text) for view in views]
    network = secrets.train(spark.createDataFrame(rows, "view string, secret boolean"))
    unseen = [draw.random() < 0.5 for _ in range(300)]
    views = [next(secrets.candidate_views(f"plain words {made_up(draw, label)} end"))[2][0] for label in unseen]
    found = network.scores(secrets.encode_views(views)) >= network.threshold
    assert np.mean(found == np.array(unseen)) > 0.95
    assert network.scores(secrets.encode_views([])).shape == (0,)


def test_every_finding_is_used(spark):
    draw = random.Random(3)
    rows = [(next(secrets.candidate_views(f"w{i} {made_up(draw, i % 8 == 0)} end"))[2][0], i % 8 == 0) for i in range(8_000)]
    network = secrets.train(spark.createDataFrame(rows * 2, "view string, secret boolean"), findings_per_task=3_000)
    assert network.learned + network.held == len(set(rows)) and network.held > 1_400
    found = network.scores(secrets.encode_views([view for view, _ in rows])) >= network.threshold
    assert np.mean(found == np.array([secret for _, secret in rows])) > 0.95


def test_learners_do_not_depend_on_shuffle_partitions(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(next(secrets.candidate_views(f"w{i} {made_up(draw, i % 2 == 0)} end"))[2][0], i % 2 == 0) for i in range(400)]
    frame = spark.createDataFrame(rows, "view string, secret boolean")
    expected = secrets.train(frame, rounds=1)
    few = type(frame).repartition
    monkeypatch.setattr(type(frame), "repartition", lambda self, number, *columns: few(self, max(number, 20), *columns))
    found = secrets.train(frame, rounds=1)
    assert np.array_equal(found.flat_weights(), expected.flat_weights()) and found.threshold == expected.threshold


def test_documents_and_redaction(spark):
    draw = random.Random(2)
    rows = [(i, f"w{i} password={made_up(draw, True)} and card {made_up(draw, False)}", 0) for i in range(60)]
    rows += [(60, None, 0), (61, "", 0), (62, f"é the key {made_up(draw, True)} here", 0), (62, "x" * 200_000, 0), (63, "9" * 5_000, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, known int")
    found = secrets.find_secrets(frame)
    by_id = {r.doc_id: r for r in found.where("doc_id != 62 or size(learned) > 0").collect()}
    assert found.count() == len(rows)
    assert all(len(by_id[i].known) == 1 and not by_id[i].learned for i in range(60))
    assert not by_id[60].known and not by_id[61].known
    assert [(s.begin, s.end) for s in by_id[62].learned] == [(10, 34)]
    spans = F.concat("known", "learned")
    text = frame.where("doc_id = 62 and length(text) < 100").join(found.where("size(learned) > 0").select("doc_id", spans.alias("spans")), "doc_id")
    assert text.select(secrets.redact("text", "spans")).first()[0] == "é the key [SECRET] here"


def test_without_findings_of_both_labels(spark):
    frame = spark.createDataFrame([(1, "token=abcdefgh12"), (2, "nothing")], "doc_id long, text string")
    assert {r.doc_id: (len(r.known), len(r.learned)) for r in secrets.find_secrets(frame).collect()} == {1: (1, 0), 2: (0, 0)}
    assert secrets.find_secrets(frame.limit(0)).collect() == []
