from collections import Counter

import numpy as np
import pytest
from brute_text import invented_corpus, repeated, words

from creditpulse.llm import repeated_bytes
from creditpulse.llm.repeated_bytes import _match_pieces, matches_earlier, previous_smaller, remove_repeated_bytes
from creditpulse.llm.repeated_windows import remove_repeated_windows


@pytest.mark.parametrize("length", [1, 4, 20])
def test_repeated_windows_match_the_definition(make_docs, length):
    texts = invented_corpus()
    gone = repeated({d: words(t) for d, t in texts.items()}, length)
    for row in remove_repeated_windows(make_docs(texts), length).collect():
        kept = [w for k, w in enumerate(words(texts[row.doc_id])) if k not in gone[row.doc_id]]
        assert row.kept == " ".join(kept)
        assert row.n_removed == len(gone[row.doc_id])
        assert {k for s in row.spans for k in range(s["first"], s["last"])} == gone[row.doc_id]


@pytest.mark.parametrize("length, group_bytes", [(5, 1 << 20), (100, 1 << 20), (5, 50), (100, 0), (100, 2000)])
def test_repeated_bytes_match_the_definition(make_docs, length, group_bytes):
    texts = invented_corpus(seed=4)
    gone = repeated({d: t.encode() for d, t in texts.items()}, length)
    for row in remove_repeated_bytes(make_docs(texts), length, group_bytes).collect():
        kept = bytes(b for k, b in enumerate(texts[row.doc_id].encode()) if k not in gone[row.doc_id])
        assert bytes(row.kept) == kept
        assert row.n_removed == len(gone[row.doc_id])


def test_no_group_of_texts_outgrows_its_bound(make_docs, monkeypatch):
    rng = np.random.default_rng(2)
    own = ["".join(map(chr, rng.integers(97, 123, 150))) for _ in range(401)]
    texts = {k: own[k] + own[400] + own[k][::-1] for k in range(400)}
    gone = repeated({d: t.encode() for d, t in texts.items()}, 100)

    def checked(batches, length):
        batches = list(batches)
        groups = Counter(a for x in batches for a, piece in zip(x["anchor"].to_pylist(), x["piece"].to_pylist()) if piece)
        assert max(groups.values(), default=0) <= 100
        yield from _match_pieces(iter(batches), length)

    # Every document has text under the anchors at the passage's edges: 400 runs, where 100 are allowed.
    monkeypatch.setattr(repeated_bytes, "_match_pieces", checked)
    found = {r.doc_id: r.n_removed for r in remove_repeated_bytes(make_docs(texts), 100, 20_000).collect()}
    assert found == {d: len(places) for d, places in gone.items()}


def test_odd_rows_have_the_stated_results(odd_docs):
    cut = remove_repeated_windows(odd_docs, 10).collect()
    assert len(cut) == odd_docs.count()
    by_id = {r.doc_id: r for r in cut if r.doc_id is not None}
    assert by_id[1].n_words == by_id[2].n_words == by_id[3].n_words == 0
    assert all(r.n_removed == 0 for r in cut if r.doc_id in (4, None))  # repeated rows and rows without an id
    assert by_id[5].n_removed == 20
    kept = {r.doc_id: r for r in remove_repeated_bytes(odd_docs, 20).collect() if r.doc_id is not None}
    assert bytes(kept[7].kept) == b"word"  # every later window repeats one that starts in the first word
    assert kept[4].n_removed == 0


def test_an_empty_table_gives_no_rows(odd_docs):
    assert remove_repeated_windows(odd_docs.limit(0)).count() == 0
    assert remove_repeated_bytes(odd_docs.limit(0)).count() == 0


def test_previous_smaller_positions():
    values = np.random.default_rng(1).permutation(500)
    expected = [max([j for j in range(i) if values[j] < values[i]], default=-1) for i in range(len(values))]
    assert previous_smaller(values).tolist() == expected


@pytest.mark.parametrize("depth", [1, 3, 8, 13, 40])
def test_earlier_matches_by_suffix_order(depth):
    data = np.random.default_rng(depth).integers(97, 99, 400).astype(np.uint8)
    data[200:300] = data[50:150]
    places = np.arange(len(data) - depth + 1)
    text = data.tobytes()
    assert matches_earlier(data, places, depth).tolist() == [text.find(text[p:p + depth]) < p for p in places]
