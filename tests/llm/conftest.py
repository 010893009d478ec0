import pytest

# Made up for the tests: white space of all kinds, repeats, missing and long texts.
TEXTS = [
    None, "", " \t\n", "one", "two words", "The same three words here", "the SAME three words here",
    "a b c a b c a b c d", "line one\nline one\n \n\nline two\nline one", "tab\tand\x0bfeed\x0cand\rreturn  end \n",
    "déjà vu — naïve café 中文 字符 🎉 🎉🎉", "no break and wide and\x1cseparator\x85next", "<|endoftext|> in <|endoftext|>text",
    "symbols # * $ % & | < > ### ***", "word " * 20000, "x" * 50000, " ".join(f"w{i}" for i in range(300)),
    " ".join(f"w{i}" for i in range(299)) + " changed", "one", "it's we'll I'd  don't\n\n\n  x", "1234567890 12.5% 3,000\t\n b",
]


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Stored documents with odd texts, repeated rows, missing ids and extra columns."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, i, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[7], rows[7], (None, "one", None, None, None), (None, None, "s1", None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, source string, row_id long, size string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
