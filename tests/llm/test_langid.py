"""Language identification: exact word probabilities and held-out accuracy on invented texts."""

import math
import random

import numpy as np

from paystar.llm import langid

PIECES = [" a", " ab", "a", "b", "ab", "ba", "c"]


def test_word_score_sums_all_segmentations():
    model = langid.PieceModel(PIECES, ["x", "y"])
    draw = np.random.default_rng(1).random((len(PIECES) + 1, 2))
    model.chances = draw / draw.sum(0)

    def total(text, k):
        if not text:
            return 1.0
        found = sum(model.chances[i, k] * total(text[len(p):], k) for i, p in enumerate(PIECES) if text.startswith(p))
        return found if text[0] in PIECES else found + model.chances[-1, k] * total(text[1:], k)

    words = ["a", "abab", "cabba", "é", "bébé"]
    for word, row in zip(words, model.word_scores(words)):
        assert np.allclose(row, [math.log(total(" " + word, k)) for k in range(2)])


def made_up_text(draw, syllables):
    """An invented text of random syllables."""
    return " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(12))


def test_held_out_accuracy_and_odd_rows(spark):
    draw = random.Random(3)
    sounds = {"one": ["ba", "to", "ri", "en"], "two": ["sch", "ung", "er", "ba"], "three": ["eau", "ou", "tion", "ri"]}
    rows = [(i, made_up_text(draw, sounds[lang]), lang) for i, lang in enumerate(list(sounds) * 60)]
    learn = spark.createDataFrame([*rows[:120], (900, None, "one"), (901, "x", None), (902, "", "two")], "doc_id long, text string, lang string")
    model = langid.train(learn, langid.public_pieces())
    odd = [(1000, None, ""), (1001, "", ""), (1002, "12 ½ ² !?", ""), (1003, "語", ""), (1004, "eauoution" * 5000, "three")]
    test = spark.createDataFrame([*rows[120:], *odd], "doc_id long, text string, score string")
    found = {r.doc_id: r.found for r in test.select("doc_id", langid.language_column(spark, model, "text").alias("found")).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[120:]) >= 58
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1004)] == ["und", "und", "und", "three"]
    assert found[1003].lang_pred in sounds and all(0 <= one.score <= 1 for one in found.values())


def test_nothing_to_learn_from(spark):
    model = langid.train(spark.createDataFrame([], "doc_id long, text string, lang string"), PIECES)
    assert [*model.predict(["a text", None])] == [("und", 0.0)] * 2


def test_each_language_keeps_its_own_most_frequent_words(spark):
    rows = [(i, "ba bo bi be bu", "common") for i in range(50)] + [(100, "xyx yxy xxy yyx", "rare")]
    learn = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train(learn, [" ", *"abeioux", "y"], words_per_language=2)
    assert model.languages == ["common", "rare"]
    assert [lang for lang, _ in model.predict(["xyxy", "baba"])] == ["rare", "common"]


def test_long_pieces_belong_to_the_vocabulary():
    assert langid.vocabulary_pieces([b" international", b"ab", b"A", b"1"]) == [" international", "ab"]
