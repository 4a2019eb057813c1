"""SimHash groups against comparing all pairs, and connected components against union-find."""

import random

import pytest
from xxhash import xxh64_intdigest

from paystar.llm import simhash
from paystar.llm.components import connected_components


def groups_of(nodes, linked):
    """Smallest reachable node of each node, by union-find."""
    parent = {node: node for node in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in nodes}


def test_fingerprint_bits():
    words = "The cat  sat\ton The CAT sat on Été".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The cat  sat\ton The CAT sat on été") == expected
    assert simhash.fingerprint("two Words") == xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits,longest_list", [(0, 16), (1, 2), (2, 2), (2, 16), (3, 3)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, longest_list):
    draw = random.Random(max_bits)
    centres = [draw.getrandbits(64) for _ in range(6)] + [0]
    values = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(0, 5))) for c in centres for _ in range(40)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits, longest_list).collect()
    assert {tuple(sorted((r.a, r.b))) for r in found} <= close
    assert groups_of(signed, [(r.a, r.b) for r in found]) == groups_of(signed, close)


def test_documents_with_copies_and_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base + " end"), (4, None), (8, ""), (7, " "), (6, "other"), (6, "other"), (2, "x" * 50_000)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect())
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    names = groups_of(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert found == sorted((i, names[i]) for i, _ in rows)
    assert simhash.near_duplicates(frame.limit(0)).collect() == []


def test_components(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (300, 300)]
    links += [(draw.randrange(400, 600), draw.randrange(400, 600)) for _ in range(90)]
    draw.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 1), links[0]], "a long, b long")).collect()
    expected = groups_of({x for link in links for x in link if link[0] != link[1]}, [link for link in links if link[0] != link[1]])
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
