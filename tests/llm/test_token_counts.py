import base64
import os
import random

import pytest
from pyspark.sql import functions as F

from creditpulse.llm import token_counts as tc

PIECES = ["a", "b c", " ", "  ", "'s", "é", "1", "\n", "x y z", ".", "²", "'"]


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    """All single bytes and a few merges, in the format of rank files."""
    tokens = [bytes([b]) for b in range(256)] + [b" b", b"x ", b" y", b"ab", b" c", b"'s", b"  "]
    path = tmp_path_factory.mktemp("ranks") / "small.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    return os.fspath(path)


def test_edits_give_the_counts_of_a_full_encoding(rank_file):
    count, rng = tc._encoder(open(rank_file, "rb").read()), random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 60)))
        tree = tc.TokenTree.build([(len(x), count(x)) for x in tc.cut_leaves(text, 4)])
        assert tree.tokens[1] == count(text)
        for _ in range(3):
            start, removed, inserted = rng.randint(0, len(text) + 2), rng.randint(0, 6), rng.choice(["", *PIECES])
            expected = text[:start] + inserted + text[start + removed:]
            text, _ = tc.edit(tree, text, start, removed, inserted, count)
            assert text == expected and (tree.tokens[1], tree.chars[1]) == (count(text), len(text))


def test_a_small_edit_encodes_a_small_part(spark, make_docs, odd_docs, rank_file):
    ranks = tc.load_ranks(spark, rank_file)
    docs = make_docs({1: "some words here " * 5000})
    counted = docs.join(tc.count_tokens(docs, ranks), "doc_id")
    edits = F.array(F.struct(F.lit(40_000).alias("start"), F.lit(3).alias("removed"), F.lit("new").alias("inserted")))
    row = tc.recount_edited(counted.withColumn("edits", edits), ranks).first()
    assert row.n_chars_edited == 80_000 and 0 < row.n_chars_encoded < 3000
    odd = tc.recount_edited(odd_docs.withColumn("edits", F.lit(None).cast(tc.EDITS)), ranks)
    assert odd.count() == odd_docs.count() and odd.where("n_tokens <> n_tokens_edited").count() == 0
    assert tc.count_tokens(odd_docs.limit(0), ranks).count() == 0
