"""Operators that join rows by number, on a table that each reading splits and orders anew."""

from collections import Counter

import pytest

from ledgerscope.llm import exact_dedup, mixing, simhash

MIX = ([3.0, 1.0, 2.0], 1.5, 2.0)


@pytest.fixture(scope="module")
def steady(spark):
    """Made-up documents: 300 single texts and 100 that occur twice."""
    texts = [" ".join(f"w{i * 31 + k}" for k in range(5 + i % 40)) for i in range(400)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts + texts[300:])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def shifting(steady):
    def shuffled(frames):
        for frame in frames:
            yield frame.sample(frac=1)

    return steady.mapInPandas(shuffled, steady.schema)


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_exact_dedup_of_a_shifting_table(shifting):
    want = Counter(i for i in range(500) if not 300 <= i < 400)
    assert ids(exact_dedup.drop_copies(shifting)) == want
    rows = exact_dedup.exact_groups(shifting).collect()
    assert {r["doc_id"]: r["keep_id"] for r in rows} == {i: i + 100 * (300 <= i < 400) for i in range(500)}
    assert Counter(r["doc_id"] for r in rows if r["kept"]) == want


def test_near_dedup_of_a_shifting_table(steady, shifting):
    want = Counter(r["doc_id"] for r in simhash.near_groups(steady, 3, 0).collect() if r["kept"])
    assert ids(simhash.drop_near_copies(shifting, 3, 0)) == want


def test_mix_of_a_shifting_table(steady, shifting):
    want = Counter({r["doc_id"]: r["copies"] for r in mixing.mix(steady, *MIX).collect() if r["copies"]})
    assert ids(mixing.mixed_documents(shifting, *MIX)) == want
