import random
from itertools import combinations

import pytest
import xxhash

from diaryfuse.llm import simhash
from diaryfuse.llm.components import connected_components


def plain_fingerprint(text: str, shingle: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    runs = [words[i:i + shingle] for i in range(len(words) - shingle + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in prints}


@pytest.mark.parametrize("text", ["", "One", "ÀB a b", "a b c d", "A B c d e\nf  g\x0b h", "x " * 50])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 7])
def test_some_key_of_every_near_pair_is_equal(distance):
    draw, ring = random.Random(distance), simhash._ring(distance)
    import numpy as np

    for _ in range(2000):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), draw.randint(0, distance)):
            b ^= 1 << bit
        assert any(a & mask == b & mask and simhash._linked(np.uint64(a), np.array([b], np.uint64), start, ring)[0]
                   for start, mask in simhash._keys(distance))


@pytest.mark.parametrize("largest_run", [1, 1 << 16])
def test_links_connect_what_all_pairs_connect(spark, largest_run):
    draw = random.Random(1)
    prints = {}
    for centre in [draw.getrandbits(64) for _ in range(40)]:  # groups of up to 60 near copies around a centre
        for _ in range(draw.choice([1, 3, 60])):
            value = centre
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                value ^= 1 << bit
            if value not in prints.values():
                prints[len(prints)] = value
    rows = [(i, simhash._signed(p)) for i, p in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, bits long"), 4, largest_run)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {i: roots.get(i, i) for i in prints} == smallest_reachable(prints, 4)


def test_groups_of_odd_documents(docs_of):
    rows = [(5, "a b c d e f"), (2, "A b c d e f"), (9, None), (7, ""), (3, " \n"), (4, "something else here now"), (None, "a b c d e f")]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs_of(rows)).collect()}
    assert {i: r.component_id for i, r in found.items()} == {5: 2, 2: 2, 9: 3, 7: 3, 3: 3, 4: 4, None: 2}
    assert found[9].fingerprint == "0" * 16


def test_near_copies_without_ids(docs_of):
    words = [f"word{i}" for i in range(400)]
    near = " ".join(words[:200] + ["other"] + words[201:])
    alone = " ".join(f"x{i}" for i in range(50))
    bits = [simhash.fingerprint(t, 4) for t in (" ".join(words), near)]
    assert 0 < (bits[0] ^ bits[1]).bit_count() <= 6
    found = simhash.near_duplicate_groups(docs_of([(3, " ".join(words)), (None, near), (None, alone)]), distance=6).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("3", "3"), ("None", "3"), ("None", "None")]


def test_frequent_fingerprints(docs_of):
    rows = [(i, "very common text here" if i % 2 else f"text number {i} of many others {i}") for i in range(3000)]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs_of(rows), distance=0).collect()}
    assert len(found) == 3000 and all(found[i] == (1 if i % 2 else i) for i in range(3000))


def test_empty_table(docs_of):
    assert simhash.near_duplicate_groups(docs_of([])).count() == 0


def test_components_of_a_long_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 400)] + [(50, 51), (51, 52), (52, 50), (50, 50)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 400)}, 51: 50, 52: 50}
