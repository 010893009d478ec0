"""Byte-pair encoding and decoding with a public byte-level tokenizer.

Documents are cut into words, each distinct word is encoded once, and the ids
are joined back by the words' positions. Decoding joins ids to the pieces they
stand for.
"""

from __future__ import annotations

import ctypes
import os
import re
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerscope.llm.rows import number_rows, text_of

# Unicode white space. No token runs from other characters into white space, so
# a text may be cut before each run of it; the parts encode as they do in place.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART = f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"

# Distinct words that a task remembers at a time, which bounds its memory.
TABLE_WORDS = 250_000
PORTION_CHARS = 1_000_000


def encode(docs: DataFrame, tokenizer_file: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """``row_id``, ``doc_id`` and ``ids`` (array of int) of every document.

    The result equals encoding each whole text with the tokenizer, without
    adding special tokens; the names of special tokens inside a text become
    those tokens. Empty and missing texts give no ids. ``tokenizer_file`` is
    read here and travels with the job, so executors need no copy.

    Each task holds the distinct-word table of the documents it reads. Words
    are mostly rare, so that one table for all documents would send every
    word's positions through a shuffle, several times the size of the texts.
    """
    model = Path(tokenizer_file).read_text(encoding="utf-8")

    def batches(tables):
        yield from encoded(tables)
        _free_memory()

    def encoded(tables):
        # Spark already runs a task on each core; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _plain(model)
        find, known = re.compile(PART).findall, {}
        for batch in tables:
            joined = []
            for some in _portions(batch.column("text").to_pylist()):
                parts = [find(text) for text in some]
                words = set(chain.from_iterable(parts))
                if len(known) + len(words) > table_words:
                    known = {}
                new = [word for word in words if word not in known]
                known.update(zip(new, (array("i", e.ids).tobytes() for e in tokenizer.encode_batch(new, add_special_tokens=False))))
                joined += [b"".join(map(known.__getitem__, words)) for words in parts]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in joined)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(joined), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), batch.column("doc_id"), lists], ["row_id", "doc_id", "ids"])

    texts = number_rows(docs).select("row_id", "row.doc_id", text_of("row.text").alias("text"))
    return texts.mapInArrow(batches, f"row_id long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text``, the decoded ``ids`` with special tokens written out.

    The vocabulary is the table of pieces; its size is fixed by the tokenizer,
    so each task joins against a copy. Bytes that aren't UTF-8, as from cut
    characters, become replacement characters. Missing ids give an empty text.
    """
    pieces = _pieces(Path(tokenizer_file).read_text(encoding="utf-8"))
    fields = [f for f in encoded.schema.fields if f.name != "text"]

    def batches(tables):
        table = pa.array(pieces, pa.large_binary())
        for batch in tables:
            ids = batch.column("ids").fill_null([]) if batch.column("ids").null_count else batch.column("ids")
            joined = table.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1) if len(joined) else np.zeros(1, np.int64)
            data = memoryview(joined.buffers()[2] or b"")
            cuts = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)]
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
            columns = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*(f.name for f in fields), "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return encoded.select(*(f.name for f in fields)).mapInArrow(batches, f"{kinds}, text string")


def _portions(texts: list[str]):
    """The texts in runs of about a million characters, as their words take many times the memory."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= PORTION_CHARS:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    yield texts[start:]


def _free_memory():
    """Give what a finished task has freed back to the system. Spark keeps its
    worker for later tasks, and the next stage needs the memory meanwhile."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _plain(model: str) -> Tokenizer:
    """The tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(model: str) -> list[bytes]:
    """The bytes of each id. Byte-level vocabularies write bytes as visible
    characters: printable Latin-1 ones as themselves, the rest from U+0100 on."""
    tokenizer = Tokenizer.from_str(model)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {i: token.content for i, token in tokenizer.get_added_tokens_decoder().items()}
    size = max([*tokenizer.get_vocab().values(), -1]) + 1
    return [special[i].encode() if i in special else bytes(byte_of[c] for c in tokenizer.id_to_token(i) or "") for i in range(size)]
