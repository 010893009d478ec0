"""Exact and near duplicates against plain restatements of the same rules."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from ledgerscope.llm import exact_dedup, simhash
from ledgerscope.operators.components import connected_components


def test_exact_groups(odd_docs, no_docs):
    groups, rows = defaultdict(list), odd_docs.collect()
    for r in rows:
        groups[r["text"] or ""].append(-1 if r["doc_id"] is None else r["doc_id"])
    want = Counter((r["doc_id"], m if (m := max(groups[t := r["text"] or ""])) >= 0 else None, len(groups[t]),
                    hashlib.sha256(t.encode()).hexdigest()) for r in rows)
    got = exact_dedup.exact_groups(odd_docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)
    assert exact_dedup.exact_groups(no_docs).count() == 0


def test_drop_copies_keeps_one_row_and_all_columns(odd_docs):
    left = exact_dedup.drop_copies(odd_docs)
    assert left.schema == odd_docs.schema
    assert sorted(r["text"] or "" for r in left.collect()) == sorted({r["text"] or "" for r in odd_docs.collect()})


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    want = {r["doc_id"]: plain_fingerprint(r["text"], 3) for r in odd_docs.collect() if r["doc_id"] not in (14, None)}
    got = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in simhash.fingerprints(odd_docs, 3).collect()}
    assert {k: got[k] for k in want} == want


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_find_all_pairs(spark, max_bits):
    import random
    draw = random.Random(max_bits)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for flips in (1, 2, 3, 4):
            prints.add(p ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {(r["a"], r["b"]) for r in simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    assert got == want


def test_near_groups(odd_docs, no_docs):
    rows = simhash.near_groups(odd_docs, 3, 2).collect()
    assert len(rows) == odd_docs.count()
    prints = sorted({r["fingerprint"] for r in rows})
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if ((a ^ b) % (1 << 64)).bit_count() <= 2)
    smallest = defaultdict(lambda: None)
    for r in rows:
        ids = [i for i in (smallest[group[r["fingerprint"]]], r["doc_id"]) if i is not None]
        smallest[group[r["fingerprint"]]] = min(ids, default=None)
    assert all(r["component_id"] == smallest[group[r["fingerprint"]]] for r in rows)
    assert sum(r["kept"] for r in rows) == len(set(group.values()))
    assert simhash.near_groups(no_docs, 3, 2).count() == 0
    assert simhash.drop_near_copies(odd_docs, 3, 2).schema == odd_docs.schema


def test_large_groups_and_text_ids(spark):
    # A third of the rows are copies of one text, others come in pairs.
    texts = ["the same words in each of these rows"] * 3000 + [f"pair {i // 2} of texts" for i in range(3000)] + [f"single text {i}" for i in range(3000)]
    docs = spark.createDataFrame([(f"d{i:05d}", t) for i, t in enumerate(texts)], "doc_id string, text string").repartition(6)
    rows = exact_dedup.exact_groups(docs).collect()
    assert Counter(r["group_size"] for r in rows) == {3000: 3000, 2: 3000, 1: 3000}
    assert {r["keep_id"] for r in rows if r["group_size"] == 3000} == {"d02999"}
    near = simhash.near_groups(docs, 3, 0).collect()
    assert {r["component_id"] for r in near if r["doc_id"] < "d03000"} == {"d00000"}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(139, 200), (300, 301), (301, 300), (5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in [*range(100, 140), 200]}, 300: 300, 301: 300}
