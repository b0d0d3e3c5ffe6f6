import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from creditpulse.llm import sentence_pieces as sp
from creditpulse.llm.token_counts import load_ranks

# Scraps that the character map changes, that lie outside the vocabulary, or that look like special pieces.
SCRAPS = ["a", "the", " ", "  ", "é", "é", "ﷺ", "\U0001d4b3", sp.MARK, "\n", "\t", "\x00", "\x01", "ｶﾞ", "가",
          "가", "ﬁ", "…", " .", "12", "Hello", " ", "　", "​", "<s>", "<0x0A>", "word" * 20]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _variant(path, mapped, single_spaces, byte_pieces, leading_mark):
    """The model file with other normalisation rules."""
    with open(path, "rb") as file:
        model = formats.ModelProto.FromString(file.read())
    rules = formats.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    if mapped:
        model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = single_spaces
    model.normalizer_spec.add_dummy_prefix = leading_mark
    model.trainer_spec.byte_fallback = byte_pieces
    for piece in model.pieces:
        if piece.type == sp.BYTE and not byte_pieces:
            piece.type = sp.CONTROL
    return model.SerializeToString()


@pytest.mark.parametrize("rules", [(False, False, True, True), (True, True, True, True), (True, False, False, True),
                                   (False, True, True, True), (True, True, False, False)])
def test_pieces_and_places_are_those_of_the_library(model_path, rules):
    serialized, rng = _variant(model_path, *rules), random.Random(1)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=serialized), sp.PieceModel(serialized)
    for _ in range(1500):
        text = "".join(rng.choice(SCRAPS) for _ in range(rng.randint(0, 12)))
        expected = [(x.id, x.begin, x.end) for x in library.encode(text, return_type="proto").pieces]
        assert list(zip(*(x.tolist() for x in own.encode(np.frombuffer(text.encode(), dtype=np.uint8))))) == expected
        ids = [rng.randrange(rng.choice([300, 32_000])) for _ in range(rng.randint(0, 8))]
        assert own.decode(ids) == library.decode(ids)


def test_documents_come_back_from_their_pieces(spark, make_docs, odd_docs, model_path):
    model = load_ranks(spark, model_path)
    texts = {1: "Two  words\né \U0001d4b3", 2: "", 3: None, 4: " x" * 70_000}
    encoded = sp.encode_documents(make_docs(texts), model)
    assert {r.doc_id: r.text for r in sp.decode_documents(encoded, model).collect()} == {k: t or "" for k, t in texts.items()}
    for row in encoded.collect():
        raw = (texts[row.doc_id] or "").encode()
        assert b"".join(raw[a:b] for a, b in zip(row.begins, row.ends)) == raw
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = sp.encoding_digest(odd_docs, model).collect()
    given = {r.doc_id: r.text or "" for r in odd_docs.collect() if r.doc_id}
    assert len(rows) == odd_docs.count()
    for row in rows:
        if row.doc_id:
            ids = library.encode(given[row.doc_id])
            assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert sp.encode_documents(odd_docs.limit(0), model).count() == 0
