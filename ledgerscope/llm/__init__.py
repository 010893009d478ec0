"""Preparation of text for training language models, as Spark jobs.

Every operator takes DataFrames and returns a lazy DataFrame. A document is a
row with ``doc_id`` and ``text`` (and any further columns); a missing text
counts as an empty one.

    conversations   turn event logs into rendered chats with a loss mask
    toxicity        subword-embedding classifier of harmful texts
    line_quality    line-by-line quality with a conditional random field
    bpe             byte-pair encoding and decoding
    pseudonyms      format-preserving pseudonyms for personal data
    credentials     leaked keys, tokens and passwords
    simhash         near-duplicate groups
    exact_dedup     groups of equal texts
    mixing          mixing sources to target weights
    quality_rules   learned, readable rules for dropping poor documents
    vector_codes    short codes for embeddings
    prefix_trie     turns that conversations have in common
    sharding        even shards that stay put when one is added
    jobs            the operators over a folder of tables
"""
