import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from creditpulse.llm import language_id
from creditpulse.llm.decontamination import find_overlaps, plain_words, without_overlaps
from creditpulse.llm.secret_scan import find_secrets, secret_digest

ENGLISH = "the of and that with this from have which were there their would about when into more other".split()
GERMAN = "der die und nicht ist ein eine auf mit sich dem auch werden über nach wurde können müssen".split()


def _text(rng, vocabulary, n=25):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def test_languages_of_held_out_texts(make_docs, odd_docs):
    rng = random.Random(1)
    rows = [(k, _text(rng, (ENGLISH, GERMAN)[k % 2]), ("en", "de")[k % 2], "s") for k in range(200)]
    model = language_id.train(make_docs(rows[:100]))
    found = language_id.predict(make_docs(rows[100:]), model).collect()
    assert all(r.lang_pred == ("en", "de")[r.doc_id % 2] and 0.5 <= r.score <= 1 for r in found)
    odd = language_id.predict(odd_docs, model).collect()
    assert len(odd) == odd_docs.count()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {1, 2, 3, None}
    kept = language_id.identified(odd_docs.withColumn("score", F.lit("x")), model)
    assert kept.count() == 8 and "score" in kept.columns


def test_texts_without_letters_have_no_language(make_docs):
    model = language_id.train(make_docs({k: "some words" for k in range(3)}))
    texts = {1: "\U0001f600\U0001f680", 2: "12 \u20ac \u2014", 3: "\U00010400\U0001d4b3", 4: "\U0010ffff"}  # 3: letters beyond the basic plane
    assert {r.doc_id for r in language_id.predict(make_docs(texts), model).collect() if r.lang_pred == "en"} == {3}
    assert [r.doc_id for r in language_id.identified(make_docs(texts), model).collect()] == [3]


def test_hundreds_of_languages_share_the_table(make_docs):
    rng = random.Random(6)
    rows = [(k, _text(rng, (ENGLISH, GERMAN)[k % 2]), ("en", "de")[k % 2], "s") for k in range(100)]
    stray = [(k, f"x{k}", f"tag{k}", "s") for k in range(100, 400)]
    spec = language_id.NgramSpec(cells=1 << 18)
    model = language_id.train(make_docs(rows + stray), spec)
    assert len(model.languages) == 302 and model.log_prob.size <= spec.cells
    found = language_id.predict(make_docs(rows), model).collect()
    assert sum(r.lang_pred == ("en", "de")[r.doc_id % 2] for r in found) >= 95


def test_scores_are_those_of_the_definition(make_docs):
    rng = random.Random(7)
    texts = {k: (_text(rng, (ENGLISH, GERMAN)[k % 2], 6), ("en", "de")[k % 2]) for k in range(20)}
    spec = language_id.NgramSpec(sizes=(2,), buckets=1 << 20)
    model = language_id.train(make_docs([(k, *x, "s") for k, x in texts.items()]), spec)

    def pairs(text):
        return Counter(a + b for a, b in zip(text.lower(), text.lower()[1:]))

    seen = {lang: sum((pairs(t) for t, x in texts.values() if x == lang), Counter()) for lang in ("de", "en")}
    for row in language_id.predict(make_docs({k: t for k, (t, _) in texts.items()}), model).collect():
        points = {lang: math.log(0.5) + sum(n * math.log((c[p] + spec.smoothing) / (c.total() + spec.smoothing * spec.buckets))
                                            for p, n in pairs(texts[row.doc_id][0]).items()) for lang, c in seen.items()}
        best = max(points, key=points.get)
        assert row.lang_pred == best
        assert abs(row.score - 1 / sum(math.exp(p - points[best]) for p in points.values())) < 1e-6


def test_nothing_learned_means_unknown(odd_docs):
    model = language_id.train(odd_docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(odd_docs, model).collect()} == {"und"}
    assert language_id.identified(odd_docs, model).count() == 8  # all texts with letters


def test_unlabelled_documents_get_the_predicted_language(make_docs):
    rng = random.Random(4)
    rows = [(k, _text(rng, (ENGLISH, GERMAN)[k % 2]), None if k % 3 == 0 else ("en", "de")[k % 2], "s") for k in range(120)]
    docs = make_docs(rows)
    kept = language_id.identified(docs, language_id.train(docs))
    assert kept.schema == docs.schema
    assert {r.doc_id: r.lang for r in kept.collect()} == {k: ("en", "de")[k % 2] for k in range(120)}


def test_changed_words_do_not_hide_a_benchmark_item(spark, make_docs, odd_docs):
    rng = random.Random(2)
    vocabulary = [f"term{k}" for k in range(500)]
    items = {k: _text(rng, vocabulary, 30) for k in range(5)}
    benchmark = spark.createDataFrame([*items.items(), (None, "x"), (99, None)], "item_id long, text string")
    changed = items[1].split()
    changed[4] = changed[17] = "other"
    docs = {1: _text(rng, vocabulary, 80) + " " + items[0].upper().replace(" ", ", ") + " end", 2: " ".join(changed),
            3: _text(rng, vocabulary, 200), 4: " ".join(items[2].split()[:8])}
    found = {(r.doc_id, r.item_id): r.first_word for r in find_overlaps(make_docs(docs), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1)} and found[1, 0] in range(80, 100)
    assert {r.doc_id for r in without_overlaps(make_docs(docs), benchmark).collect()} == {3, 4}
    assert without_overlaps(odd_docs, benchmark).count() == odd_docs.count()
    assert find_overlaps(odd_docs, benchmark.limit(0)).count() == 0


def test_words_are_runs_of_letters_and_digits_of_any_script():
    text = "\u201cQuote\u201d\u2014\u00c9t\u00c9 \u0416\u0418\u017d1\u00b2 \u20ac5\u2026 \U00010400\U0001f600 \u00a0\u212a\u00d7"
    found = plain_words(np.frombuffer(text.encode(), dtype=np.uint8)).tobytes().decode()
    # The Kelvin sign takes more bytes than its small letter and stays.
    assert found.split() == ["quote", "\u00e9t\u00e9", "\u0436\u0438\u017e1\u00b2", "5", "\U00010428", "\u212a"]


def test_typography_does_not_hide_an_item(spark, make_docs):
    words = [f"\u00e9term{k}" for k in range(16)]
    quoted = " ".join(f"\u201c{w}\u201d" if k % 4 == 0 else w for k, w in enumerate(words))
    dashed = " ".join(w + "\u2014" if k % 4 == 0 else w.upper() for k, w in enumerate(words))
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "yes")], "item_id long, text string")
    docs = make_docs({1: quoted, 2: dashed, 3: "Yes, it is."})
    assert {(r.doc_id, r.item_id) for r in find_overlaps(docs, benchmark).collect()} == {(1, 1), (2, 1), (3, 2)}
    assert [r.doc_id for r in without_overlaps(docs, benchmark).collect()] == [3]


def _overlap(doc, item, length=12, changed=2):
    """Whether a stretch of the item, or a shorter item whole, stands in the document with few words changed."""
    length = min(length, len(item))
    allowed = min(changed, length // 5)
    return any(sum(a != b for a, b in zip(doc[i:i + length], item[j:j + length])) <= allowed
               for i in range(len(doc) - length + 1) for j in range(len(item) - length + 1)) if item else False


def test_overlaps_are_those_of_the_definition(spark, make_docs):
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(40)]
    items = {k: _text(rng, vocabulary, rng.randint(1, 25)).split() for k in range(20)}
    docs = {}
    for k in range(150):
        item = rng.choice(items)
        copy = [rng.choice(vocabulary) if rng.random() < 0.12 else w for w in item[rng.randint(0, 3):]]
        docs[k] = _text(rng, vocabulary, rng.randint(0, 20)).split() + copy + _text(rng, vocabulary, 3).split()
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_overlaps(make_docs({k: " ".join(w) for k, w in docs.items()}), benchmark).collect()}
    assert found == {(d, i) for d, doc in docs.items() for i, item in items.items() if _overlap(doc, item)}


def test_no_pattern_of_changed_words_hides_an_item(spark, make_docs):
    items = {n: [f"item{n}word{k}" for k in range(n)] for n in (*range(1, 13), 15)}
    docs, expected = {}, set()
    for n, words in items.items():
        for changes in range(min(2, n // 5) + 1):
            for changed in combinations(range(n), changes):
                if n == 15 and changed != (4, 5):
                    continue
                copy = ["other" if k in changed else w for k, w in enumerate(words)]
                expected.add((len(docs), n))
                docs[len(docs)] = " ".join(["before"] * 3 + copy + ["after"] * 3)
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = find_overlaps(make_docs(docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.first_word == 3 for r in found if r.item_id < 12)


def test_secrets_by_pattern_and_by_randomness(make_docs, odd_docs):
    rng = random.Random(3)  # every credential below is made up for this test

    def key(alphabet, n):
        return "".join(rng.choice(alphabet) for _ in range(n))

    hexes, upper = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    texts = {k: f"éa internationalization {_text(rng, ENGLISH + GERMAN)} Token = \"{key(hexes, 40)}\" AKIA{key(upper, 16)} end" for k in range(40)}
    texts[100] = f"plain {key(hexes, 24)} characteristically token=short secret:abcdefgh token=secret:abcdefgh"
    found = {r.doc_id: r for r in find_secrets(make_docs(texts)).collect()}
    for doc, text in texts.items():
        pieces = [(f.kind, text[f["first"]:f["last"]]) for f in found[doc].finds]
        if doc < 100:
            assert [k for k, _ in pieces] == ["assign", "hex", "access"]
            assert pieces[0][1].startswith("Token") and re.fullmatch("[0-9a-f]{40}", pieces[1][1])
        else:
            assert [k for k, _ in pieces] == ["random", "assign"]
            assert pieces[0][1] == text.split()[1] and pieces[1][1] == "secret:abcdefgh"
    digest = secret_digest(find_secrets(odd_docs))
    assert digest.count() == odd_docs.count() and digest.where("spans <> ''").count() == 0
