import numpy as np
import pytest
import xxhash

from orderlake.operators.components import connected_components
from orderlake.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """Smallest index reachable over pairs within ``radius`` bits."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= radius and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(len(values))]


def test_groups_equal_all_pairs(spark, documents):
    rows = documents.collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    roots = plain_groups(prints, 2)
    lowest = {}
    for r, root in zip(rows, roots):
        if r["doc_id"] is not None:
            lowest[root] = min(r["doc_id"], lowest.get(root, r["doc_id"]))
    got = {r["doc_id"]: (r["print"] % 2 ** 64, r["component_id"]) for r in near_duplicate_groups(documents).collect()}
    assert got == {r["doc_id"]: (p, lowest.get(root)) for r, p, root in zip(rows, prints, roots)}


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_all_pairs_within_the_radius(spark, radius):
    rng = np.random.default_rng(radius)
    seeds = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    near = [int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 64, (12, 2))]
    values = sorted({*map(int, seeds), *near})
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "print long"), radius)
    got = {r["node"] % 2 ** 64: r["root"] % 2 ** 64 for r in connected_components(links).collect()}
    groups = {}
    for v, root in zip(values, plain_groups(values, radius)):
        groups.setdefault(root, set()).add(v)
    found = {}
    for v in values:
        found.setdefault(got.get(v, v), set()).add(v)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    links = spark.createDataFrame(chain + star + [(5, 5), (3, 2)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 0), **dict.fromkeys(range(1001, 1300), 1000)}


def test_one_document_of_each_group_stays(spark, documents):
    twice = documents.unionByName(documents.where("doc_id < 20"))
    kept = drop_near_duplicates(twice)
    assert kept.columns == documents.columns
    groups = near_duplicate_groups(documents).select("component_id").distinct().count()
    assert kept.count() == groups


def test_empty_table(spark, documents):
    assert near_duplicate_groups(documents.where("false")).count() == 0
    assert drop_near_duplicates(documents.where("false")).count() == 0
