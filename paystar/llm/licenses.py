"""Finds license texts in documents, also where words were changed or left out.

Each template is cut into runs of three words; of every few neighbouring runs
the one with the smallest hash is its fingerprint in an inverted index.  Where a
document holds fingerprints of a template in about the right places, the two are
aligned word by word within a band around that place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paystar.llm.common import read_table

# Public license notices as authors put them into their texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction",
}

WORD = re.compile(r"\w+")
FOUND = "array<struct<license:string,coverage:double,begin:int,end:int>>"
FOUND_ARROW = pa.list_(pa.struct({"license": pa.string(), "coverage": pa.float64(), "begin": pa.int32(), "end": pa.int32()}))


def _lowered(text: str) -> str:
    """Lower case of the same length."""
    return text.replace("İ", "I").lower()


class TemplateIndex:
    """Fingerprints of templates: the smallest hash of every ``window`` neighbouring runs of ``run`` words."""

    def __init__(self, templates: Mapping[str, str], run: int = 3, window: int = 2, band: int = 8):
        self.run, self.band = run, band
        self.templates = {name: WORD.findall(_lowered(text)) for name, text in templates.items()}
        self.places: dict[tuple[str, ...], list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.templates.items():
            runs = [tuple(words[i:i + run]) for i in range(max(1, len(words) - run + 1))]
            hashes = [xxh64_intdigest(" ".join(one)) for one in runs]
            chosen = {min(range(i, min(i + window, len(runs))), key=hashes.__getitem__) for i in range(max(1, len(runs) - window + 1))}
            for i in sorted(chosen):
                self.places[runs[i]].append((name, i))

    def search(self, text: str | None, least: float) -> list[dict]:
        """Templates of which at least the share ``least`` stands in the text, with code-point spans."""
        words = WORD.findall(_lowered(text)) if text else []
        runs = zip(*(words[i:] for i in range(self.run)))
        hits = [(i, run) for i, run in enumerate(runs) if run in self.places]
        if not hits:
            return []
        starts: dict[str, list[int]] = defaultdict(list)  # where the template would begin
        for i, run in hits:
            for name, at in self.places[run]:
                starts[name].append(i - at)
        spans, found = [m.span() for m in WORD.finditer(text)], []
        for name, places in starts.items():
            last = -1
            for place in sorted(places):
                if place + len(self.templates[name]) // 2 <= last:
                    continue  # most of it has been aligned
                matched, first, last = self._align(self.templates[name], words, place, last + 1)
                if matched >= least * len(self.templates[name]):
                    found.append({"license": name, "coverage": matched / len(self.templates[name]), "begin": spans[first][0], "end": spans[last][1]})
        return sorted(found, key=lambda one: (one["begin"], one["end"], one["license"]))

    def _align(self, template: list[str], words: list[str], place: int, begin: int) -> tuple[int, int, int]:
        """Best local alignment near the diagonal, from word ``begin`` on: (equal words, first and last of them in the text).

        An equal word scores 2; a changed, added or missing one costs 1.
        """
        none = (0, 0, -1, -1)  # score, equal words, first, last
        above: dict[int, tuple[int, int, int, int]] = {}
        best = none
        for i, word in enumerate(template):
            row: dict[int, tuple[int, int, int, int]] = {}
            for j in range(max(begin, place + i - self.band), min(len(words), place + i + self.band + 1)):
                score, equal, first, last = above.get(j - 1, none)
                if words[j] == word:
                    cell = (score + 2, equal + 1, j if first < 0 else first, j)
                else:
                    cell = max((score - 1, equal, first, last), *((s - 1, *rest) for s, *rest in (above.get(j, none), row.get(j - 1, none))))
                if cell[0] > 0:
                    row[j] = cell
                    best = max(best, cell, key=lambda one: one[:2])
            above = row
        return best[1:]


def find_licenses(documents: DataFrame, templates: Mapping[str, str] = NOTICES, id_column: str = "doc_id", text_column: str = "text",
                  least: float = 0.8) -> DataFrame:
    """One row (``id_column``, license, coverage, begin, end) for each place where a template stands in a document.

    ``coverage`` is the share of the template's words found in order, at least
    ``least``; begin and end are code points, the end exclusive.  Null and empty
    texts have none; repeated rows repeat their findings.
    """
    index = documents.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    @F.arrow_udf(FOUND)
    def searched(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.search(text, least) for text in texts.to_pylist()], FOUND_ARROW)

    found = documents.select(F.col(id_column).alias("id"), searched(text_column).alias("found"))
    return found.select("id", F.inline("found")).withColumnRenamed("id", id_column)


def run_document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """License notices in documents: doc_id, license, coverage, begin, end."""
    return find_licenses(read_table(spark, location, "documents"))
