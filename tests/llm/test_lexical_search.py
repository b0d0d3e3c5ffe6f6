import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditpulse.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, top):
    """The definition, over every pair of item and document."""
    counts = {d: Counter(_terms(t)) for d, t in docs.items()}
    n_docs, n_terms = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    having, rows = Counter(t for c in counts.values() for t in c), []
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 100 - 25 + 25 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in _terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return rows


@pytest.mark.parametrize("limits", [{}, {"block_counts": 40}, {"pass_terms": 20}])
def test_ranks_match_the_definition(spark, make_docs, limits):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "ka lo é MI ñ1 x".split() for b in range(30)]

    def text(most):
        return "".join(rng.choice(vocabulary[:rng.choice([5, 180])]) + rng.choice([" ", ", ", "\n", "_", "’"]) for _ in range(rng.randint(0, most)))

    docs, items = {k: text(60) for k in range(300)}, {k: text(12) for k in range(12)}
    docs |= {k: docs[k % 7] for k in range(300, 330)}
    table = spark.createDataFrame([*items.items(), (3, items[3])], "item_id long, text string")
    found = [tuple(r) for r in ls.rank_documents(make_docs(docs), table, ls.SearchSpec(7, **limits)).orderBy("item_id", "rank").collect()]
    assert found == _ranked(docs, items, 7)


@pytest.mark.parametrize("seed", range(8))
def test_best_columns_of_a_tree(monkeypatch, seed):
    monkeypatch.setattr(ls, "OPENED_AT_ONCE", 1 + seed)
    rng = np.random.default_rng(seed)
    grid = np.where(rng.random((13, 70)) < 0.3, rng.integers(1, 9, (13, 70)), 0)
    row, column = np.nonzero(grid)
    tree = ls.ImpactTree(row, column, grid[row, column])
    rows, weights = np.array([0, 3, 12]), np.array([5, 1, 2])
    scores = weights @ grid[rows]
    least = max(np.sort(scores)[-6], 1)
    found, reached = tree.search(rows, weights, 6, 1)
    assert dict(zip(found.tolist(), reached.tolist())) == {int(c): int(scores[c]) for c in np.flatnonzero(scores >= least)}


def test_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "ONE two"), (1, "three"), (2, None), (3, "..."), (None, "one"), (4, "absent")], "item_id long, text string")
    clash = odd_docs.withColumns({"terms": F.lit(1), "score": F.lit("x"), "item_id": F.lit(None)})
    found = ls.rank_documents(clash, items.withColumn("doc_id", F.lit(1))).collect()
    assert {r.item_id for r in found} == {1} and sorted(r.doc_id for r in found) == [4, 4, 5, 9]
    assert ls.rank_documents(odd_docs.limit(0), items).count() == 0
    assert ls.rank_documents(odd_docs, items.limit(0)).count() == 0
