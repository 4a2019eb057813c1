"""Benchmark passages against a search of every window at every place."""

import random
import re

from paystar.llm.decontamination import find_benchmark_passages, is_contaminated


def brute_force(text, items, size=13):
    def words(value):
        value = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", value)

    own, hit, names = words(text), set(), set()
    for item, content in items:
        theirs = words(content)
        for window in [theirs[i:i + size] for i in range(max(1, len(theirs) - size + 1))] if theirs else []:
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(str(item))
    return len(own), len(hit), sorted(names)


def test_equals_brute_force(spark):
    draw = random.Random(2)
    vocabulary = ["the", "of", "a", "Été", "x1", "straße", "語", "rare%d"]

    def passage(n):
        return draw.choice([" ", ", ", "\n"]).join(w % draw.randrange(30) if "%" in w else w for w in draw.choices(vocabulary, k=n))

    items = [(i, passage(draw.randrange(1, 40))) for i in range(30)]
    items += [(30, items[0][1]), (31, None), (32, "--"), (33, "The OF"), (33, "of the of"), (34, "a " * 20)]
    texts = [passage(20) + " " + draw.choice(items[:30])[1][:150] + "! " + passage(40) if i % 2 else passage(60) for i in range(0, 60)
             ] + [None, "", " .. ", items[3][1], items[3][1], "A " * 500]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, passages string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [brute_force(t, items) for t in texts]
    for block_chars in (16_000_000, 700):
        found = {r.doc_id: r.passages for r in find_benchmark_passages(frame, benchmark, block_chars=block_chars).collect()}
        assert [(found[i].n_words, found[i].n_hit, found[i]["items"]) for i in range(len(texts))] == expected


def test_empty_tables_and_rule(spark):
    documents = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    found = find_benchmark_passages(documents, empty).select("passages.*", is_contaminated().alias("bad")).collect()
    assert [(r.n_words, r.n_hit, r.bad) for r in found] == [(3, 0, False), (0, 0, False)]
    assert find_benchmark_passages(documents.limit(0), empty).collect() == []
    item = spark.createDataFrame([(7, "needle")], "item_id long, text string")
    near = spark.createDataFrame([(1, "w " * 19 + "needle"), (2, "w " * 20 + "needle")], "doc_id long, text string")
    assert [r.bad for r in find_benchmark_passages(near, item).select(is_contaminated().alias("bad")).collect()] == [True, False]
