"""Ids equal those of an independent implementation of the same vocabulary, and decode to the text."""

import os
import random

import tiktoken

from tidewater.llm.byte_pairs import decode, encode, read_ranks, token_digests

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_and_round_trip(spark, data_root):
    tokens = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    draw = random.Random(2)
    letters = list(" \n\t'sretvmld  12é½²三　 \u0085\x1c!?-abS")
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(30))) for _ in range(3000)]
    texts += [None, "", "a" * 20_000, "'ll", "<|endoftext|>", "x\x00y", *[r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in decode(encode(df, tokens), tokens).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == reference.encode_ordinary(text or "") and bytes(rows[i].data) == (text or "").encode()
    assert encode(df.limit(0), tokens).count() == 0 and token_digests(df.limit(0), tokens).count() == 0
