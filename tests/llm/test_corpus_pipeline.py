"""Stages of the corpus pipeline on invented documents with missing and repeated ids."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows], COLUMNS)


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(5_000)}" for _ in range(80)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (None, texts[2]), (9, texts[3]), (8, texts[3]), (7, texts[4])]
    kept = corpus_pipeline.one_of_near_copies(spark, documents(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r.text, r.doc_id or 0) for r in kept.collect()) == sorted(zip(texts, (0, 0, 7, 8, 7)))


def test_secrets_are_blacked_out_in_every_row(spark):
    secret = "see password=abcdefgh12 here"  # made up for this test
    rows = [(None, secret), (None, "nothing"), (3, secret), (3, secret), (3, "nothing else"), (4, secret + " and there")]
    cleaned = corpus_pipeline.without_secrets(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, r.text, r.n_chars) for r in cleaned) == sorted(
        (i or 0, new, len(new)) for i, new in ((i, text.replace("password=abcdefgh12", "[SECRET]")) for i, text in rows))
