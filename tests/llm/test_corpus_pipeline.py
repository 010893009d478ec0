"""The whole pipeline over a small made-up corpus."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerscope.llm import jobs


def text_of(seed, words=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {i: text_of(i) for i in range(60)}
    texts |= {i: texts[i - 60] for i in range(60, 70)}
    # Near copies differ in the case of letters only, which fingerprints ignore.
    texts |= {i: texts[i - 50].title() for i in range(70, 80)}
    texts |= {80: None, 81: "", 82: "too short", 83: "again and again " * 40}
    path = tmp_path_factory.mktemp("corpus")
    docs = [(i, t, "en", f"s{i % 2}" if i % 5 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts


def test_stages(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, left = docs.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, path).write.parquet(f"{path}/stage{k}")
        docs = spark.read.parquet(f"{path}/stage{k}")
        left.append(Counter(r["doc_id"] for r in docs.select("doc_id").collect()))
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert left[0] == Counter(range(80))
    assert left[1] == Counter(range(10, 80))
    # Of a text and its near copy the smaller id stays.
    assert left[2] == Counter(range(10, 70))
    assert set(left[3]) <= set(left[2]) and max(left[3].values()) <= jobs.MAX_EPOCHS
    assert left[4] == left[3]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(list(r["ids"]) == tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids for r in docs.collect())


def test_run_over_an_empty_table(spark, folder, tmp_path):
    path, _ = folder
    for name in ("documents", "labels"):
        spark.read.parquet(f"{path}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
