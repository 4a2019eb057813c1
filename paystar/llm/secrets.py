"""Finds secrets in texts: known forms by pattern, others by a small convolutional network.

Patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Every other string that could be a secret is read,
together with its surroundings, by a character network in numpy.  It learns
from labelled findings.  Its calibrated threshold is lowered as far as a stated
recall needs on findings that it has not learned from.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm.common import read_table, saved, sha256, small_batches

# Kind, pattern, the group that is measured and its least length; in the order in which spans of one start are listed.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PATTERNS = (("assign", ASSIGNED, 2, 8), ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32))
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEARNED = "learned"
KINDS = [*(kind for kind, *_ in PATTERNS), LEARNED]

# Strings that the network judges: at least ten characters without a break, a digit among them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{10,}={0,2}")
DIGIT = re.compile(r"[0-9]")
BEFORE, INSIDE, AFTER = 20, 40, 8
WIDTH = BEFORE + INSIDE + AFTER


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(begin, end, kind) of the known forms, by begin, then in the order of the patterns."""
    lowered = text.lower()
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind != "assign" or any(word in lowered for word in KEYWORDS):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidate_views(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """(begin, end, views) of each candidate: windows of WIDTH characters that together show all of it."""
    for m in CANDIDATE.finditer(text):
        if DIGIT.search(text, *m.span()):
            before = text[max(0, m.start() - BEFORE):m.start()].rjust(BEFORE, "\0")
            after = text[m.end():m.end() + AFTER].ljust(AFTER, "\0")
            yield *m.span(), [before + m[0][i:i + INSIDE].ljust(INSIDE, "\0") + after for i in range(0, len(m[0]), INSIDE)]


def encode_views(views: list[str]) -> np.ndarray:
    """Character codes: 0 for none, 127 for any beyond ASCII."""
    codes = np.frombuffer("".join(views).encode("utf-32-le"), np.uint32).reshape(-1, WIDTH)
    return np.minimum(codes, 127).astype(np.int64)


class SecretNetwork:
    """One convolution over characters, maxima over the surroundings and over the candidate, one logistic unit."""

    def __init__(self, filters: int = 24, span: int = 4, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.span = span
        self.weights = {"kernel": draw.normal(0, 0.1, (span, 128, filters)), "bias": np.zeros(filters),
                        "out": draw.normal(0, 0.1, 3 * filters), "base": np.zeros(1)}
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5
        # Numbers of findings that it has learned from and that have set its threshold.
        self.learned = self.held = 0

    def _features(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Maxima of each filter before, inside and after the candidate, and where they stand."""
        size = WIDTH - self.span + 1
        outputs = self.weights["bias"] + sum(self.weights["kernel"][i, codes[:, i:i + size]] for i in range(self.span))
        borders = (0, BEFORE, BEFORE + INSIDE - self.span + 1, size)
        at = np.stack([outputs[:, a:b].argmax(1) + a for a, b in zip(borders, borders[1:])], 1)
        return np.maximum(np.take_along_axis(outputs, at, 1), 0), at

    def raw(self, codes: np.ndarray) -> np.ndarray:
        """The logistic unit's input for each view, before calibration."""
        return np.concatenate([self._features(part)[0].reshape(len(part), len(self.weights["out"])) @ self.weights["out"] + self.weights["base"]
                               for part in np.array_split(codes, len(codes) // 4_096 + 1)])

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each view shows a secret."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(codes) + self.shift, -50, 50)))

    def fit(self, codes: np.ndarray, secret: np.ndarray, weights: np.ndarray, least_steps: int = 200, batch: int = 64, rate: float = 0.003,
            seed: int = 7) -> None:
        """Adam on the weighted log loss, in as many steps as it takes to use every view, and ``least_steps`` at least."""
        draw = np.random.default_rng(seed)
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        steps = max(least_steps, -(-len(codes) // batch))
        order = np.concatenate([draw.permutation(len(codes)) for _ in range(-(-steps * batch // len(codes)))])
        for step in range(1, steps + 1):
            rows = order[(step - 1) * batch:step * batch]
            features, at = self._features(codes[rows])
            flat = features.reshape(len(rows), -1)
            chance = 1 / (1 + np.exp(-np.clip(flat @ self.weights["out"] + self.weights["base"], -50, 50)))
            error = (chance - secret[rows]) * weights[rows] / len(rows)
            back = (error[:, None] * self.weights["out"]).reshape(features.shape) * (features > 0)
            kernel = np.zeros_like(self.weights["kernel"])
            filters = np.arange(features.shape[2])
            for i in range(self.span):
                np.add.at(kernel[i], (codes[rows][np.arange(len(rows))[:, None, None], at + i], filters), back)
            for name, slope in (("kernel", kernel), ("bias", back.sum((0, 1))), ("out", flat.T @ error), ("base", error.sum(keepdims=True))):
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                self.weights[name] -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        """Takes over weights in the order of ``flat_weights``."""
        parts = np.split(flat, np.cumsum([w.size for w in self.weights.values()])[:-1])
        self.weights = {name: part.reshape(w.shape) for (name, w), part in zip(self.weights.items(), parts)}

    def calibrate(self, raw: np.ndarray, secret: np.ndarray, counts: np.ndarray, recall: float) -> None:
        """Fits a logistic curve to counted outputs for unseen findings; the threshold is one half, or lower where ``recall`` needs it.

        Both labels weigh the same, however many findings each has.
        """
        weights = counts / np.where(secret > 0, counts[secret > 0].sum(), counts[secret == 0].sum()) * counts.sum() / 2
        scale = np.sqrt(np.cov(raw, aweights=weights, ddof=0)) or 1.0
        inputs, params = np.stack([raw / scale, np.ones_like(raw)], 1), np.zeros(2)
        for _ in range(20):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ params, -50, 50)))
            hessian = (inputs * (weights * chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
            params -= np.linalg.solve(hessian, inputs.T @ (weights * (chance - secret)) + 1e-2 * params)
        self.slope, self.shift = params[0] / scale, params[1]
        found = 1 / (1 + np.exp(-np.clip(self.slope * raw[secret > 0] + self.shift, -50, 50)))
        order = np.argsort(found)
        missed = np.cumsum(counts[secret > 0][order])
        self.threshold = float(min(0.5, found[order][np.searchsorted(missed, int((1 - recall) * missed[-1]), "right")]))


def _learned_round(rows: DataFrame, network: SecretNetwork, weights: dict[bool, float]) -> tuple[np.ndarray, int]:
    """Weights after every task has gone on learning from its own rows, averaged over the rows, and how many rows there were."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, count = copy.deepcopy(shared.value), 0
        for batch in batches:
            if batch.num_rows:
                codes, secret = encode_views(batch["view"].to_pylist()), np.array(batch["secret"].to_pylist(), bool)
                swapped = codes[np.random.default_rng(7).permutation(len(codes))]
                swapped[:, BEFORE:BEFORE + INSIDE] = codes[:, BEFORE:BEFORE + INSIDE]
                labels = np.concatenate([secret, secret])
                own.fit(np.concatenate([codes, swapped]), labels.astype(float), np.where(labels, weights[True], weights[False]))
                count += len(codes)
        if count:
            flat = own.flat_weights()
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat)), "value": flat * count, "rows": np.full(len(flat), count)})

    sums = rows.mapInArrow(learn, "place long, value double, rows long").groupBy("place").agg(F.sum("value").alias("value"), F.sum("rows").alias("rows"))
    found = sums.toPandas().sort_values("place")
    # Sums may come in any order; rounded, they give the same network every time.
    return np.round(found["value"].to_numpy() / found["rows"].to_numpy(), 9), int(found["rows"].iloc[0])


def train(findings: DataFrame, recall: float = 0.95, rounds: int = 4, findings_per_task: int = 20_000) -> SecretNetwork | None:
    """Learns from labelled findings: rows (view, secret), views as ``candidate_views`` gives them.

    All different findings take part.  Four fifths are learned from, in tasks
    whose networks are averaged after each round; the others set the calibration
    and the threshold.  Each finding is also shown with the surroundings of
    another, so that the network doesn't rely on words such as "password" alone.
    With fewer than ten findings of a label there is no network.
    """
    different = findings.dropDuplicates(["view", "secret"])
    sizes = {row.secret: row["count"] for row in different.groupBy("secret").count().collect()}
    if min(sizes.get(label, 0) for label in (True, False)) < 10:
        return None
    total = sum(sizes.values())
    # A learner takes its fixed number of steps at least, so there are as many as the findings need, not as many as shuffles have partitions.
    learners = total // findings_per_task + 1
    rows = saved(different.repartitionById(learners, F.pmod(F.hash("view"), F.lit(learners))).sortWithinPartitions(F.xxhash64("view"), "view", "secret")
                 .withColumn("held", F.pmod(F.xxhash64(F.lit(5), "view"), F.lit(5)) == 0))
    network = SecretNetwork()
    for _ in range(rounds):
        weights, network.learned = _learned_round(rows.where("not held"), network, {label: total / 2 / size for label, size in sizes.items()})
        network.set_weights(weights)
    shared = rows.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def output(views: pa.Array) -> pa.Array:
        return pa.array(np.floor(np.clip(shared.value.raw(encode_views(views.to_pylist())), -50, 50) * 100) / 100)

    # Outputs in steps of a hundredth: few enough to count, however many findings there are.
    held = rows.where("held").groupBy(output("view").alias("raw"), "secret").count().toPandas().sort_values(["raw", "secret"])
    network.held = int(held["count"].sum())
    if held["secret"].nunique() == 2:
        network.calibrate(held["raw"].to_numpy(), held["secret"].to_numpy(float), held["count"].to_numpy(float), recall)
    return network


SPANS = "array<struct<begin:int,end:int,kind:string>>"
SPANS_ARROW = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32(), "kind": pa.string()}))
CANDIDATES = "array<struct<begin:int,end:int,secret:boolean,views:array<string>>>"
CANDIDATES_ARROW = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32(), "secret": pa.bool_(), "views": pa.list_(pa.string())}))


def _scanned(texts: pa.Array) -> pa.Array:
    """Known secrets and candidates of each text; a candidate that overlaps a known secret is labelled as one."""
    known, candidates = [], []
    for text in texts.to_pylist():
        spans = pattern_spans(text or "")
        known.append([{"begin": a, "end": b, "kind": kind} for a, b, kind in spans])
        candidates.append([{"begin": a, "end": b, "secret": any(a < end and begin < b for begin, end, _ in spans), "views": views}
                           for a, b, views in candidate_views(text or "")])
    return pa.StructArray.from_arrays([pa.array(known, SPANS_ARROW), pa.array(candidates, CANDIDATES_ARROW)], ["known", "candidates"])


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", recall: float = 0.95) -> DataFrame:
    """One row (``id_column``, known, learned) for each row of ``documents``.

    Both are arrays of struct(begin, end, kind) in code points, ends exclusive:
    ``known`` by pattern, ``learned`` the further candidates that the network
    takes for secrets.  It learns from this corpus: candidates that a pattern
    confirms against those that none does.  Since a few of the latter are the
    secrets to be found, there are two networks, each learning from one half of
    the candidates and judging the other.  A null or empty text has none.
    """
    scanned = saved(small_batches(documents).select(F.col(id_column).alias("id"), F.arrow_udf(_scanned, f"struct<known:{SPANS},candidates:{CANDIDATES}>")(text_column).alias("found")).select("id", "found.*"))
    findings = scanned.select(F.explode("candidates").alias("one")).select(F.explode("one.views").alias("view"), "one.secret")
    half = F.crc32(F.col("view").cast("binary")) % 2
    networks = [train(findings.where(half != own), recall) for own in (0, 1)]
    learned = F.expr("array()").cast(SPANS)
    if all(networks):
        shared = scanned.sparkSession.sparkContext.broadcast(networks)

        @F.arrow_udf(SPANS)
        def judged(column: pa.Array) -> pa.Array:
            rows = [[one for one in own if not one["secret"]] for own in column.to_pylist()]
            views = [view for own in rows for one in own for view in one["views"]]
            halves = np.array([crc32(view.encode()) % 2 for view in views], bool)
            codes = encode_views(views)
            likely = iter(np.where(halves, *(network.scores(codes) >= network.threshold for network in shared.value[::-1])).tolist())
            return pa.array([[{"begin": one["begin"], "end": one["end"], "kind": LEARNED} for one in own
                              if max([next(likely) for _ in one["views"]])] for own in rows], SPANS_ARROW)

        learned = judged("candidates")
    return scanned.select(F.col("id").alias(id_column), "known", learned.alias("learned"))


def listed(spans: Column) -> Column:
    """Spans as kind:begin:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one.kind, one.begin, one.end)), ",")


def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for begin, end in sorted((one["begin"], one["end"]) for one in own or []):
            if begin >= at:
                parts += [text[at:begin], "[SECRET]"]
            at = max(at, end)
        rows.append(text if text is None else "".join([*parts, text[at:]]))
    return pa.array(rows, pa.string())


def redact(text: Column | str, spans: Column | str) -> Column:
    """The text with ``[SECRET]`` in place of each group of overlapping spans."""
    return F.arrow_udf(_redacted, "string")(text, spans)


def run_document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets of each document.

    Columns: doc_id; n_assign, n_access and n_hex, the known secrets by kind;
    base_sha256, a digest of the known spans; spans, all spans including those
    that the network adds, as kind:begin:end.
    """
    found = find_secrets(read_table(spark, location, "documents"))
    counts = [F.size(F.filter(F.transform("known", lambda one: one.kind), F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}")
              for kind, *_ in PATTERNS]
    in_order = F.array_sort(F.concat("known", "learned"), lambda a, b: F.when(a.begin != b.begin, a.begin - b.begin).otherwise(
        F.array_position(F.lit(KINDS), a.kind).cast("int") - F.array_position(F.lit(KINDS), b.kind).cast("int")))
    return found.select("doc_id", *counts, sha256(listed(F.col("known"))).alias("base_sha256"), listed(in_order).alias("spans"))
