"""License scans over invented texts with whole, changed and partial notices."""

from paystar.llm.licenses import NOTICES, find_licenses


def test_notices_are_found_with_spans(spark):
    filler = "some plain words of a text about the version of a work " * 30
    changed = NOTICES["BSD"].replace("source", "SOURCE").replace("permitted", "allowed").replace("with or without", "with, or even without")
    texts = [None, "", filler, *(f"{filler}{notice}. {filler}" for notice in NOTICES.values()), filler + changed + filler,
             "x " + NOTICES["BSD"][:60], (NOTICES["MIT"] + ".\n") * 3, "İé " + NOTICES["MIT"]]
    frame = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, license string")
    found = {}
    for row in find_licenses(frame).collect():
        found.setdefault(row.doc_id, []).append(row)
    for i, (name, notice) in enumerate(NOTICES.items(), 3):
        own = [row for row in found[i] if row.license == name]
        assert [(row.coverage, texts[i][row.begin:row.end]) for row in own] == [(1.0, notice)]
    at = 3 + len(NOTICES)
    assert [(row.license, row.coverage > 0.9) for row in found[at]] == [("BSD", True)]
    assert len(found[at + 2]) == 3 and texts[at + 3][found[at + 3][0].begin:] == NOTICES["MIT"]
    assert not {0, 1, 2, at + 1} & found.keys()
    assert find_licenses(frame.limit(0)).collect() == []
