from brute_text import groups, invented_corpus, shingles
from pyspark.sql import functions as F

from creditpulse.llm.components import connected_components
from creditpulse.llm.fingerprints import compare_edited, containment, distinct_shingles, fingerprint, merged
from creditpulse.llm.jaccard_join import JoinSpec, one_per_group, similar_documents


def test_groups_match_the_comparison_of_all_pairs(make_docs):
    for seed, block in ((5, 256), (6, 2)):
        texts = invented_corpus(seed, docs=80)
        found = similar_documents(make_docs(texts), JoinSpec(block_sets=block)).collect()
        assert {r.doc_id: r.component_id for r in found} == groups(texts)
        assert {r.doc_id: r.n_shingles for r in found} == {d: len(shingles(t)) for d, t in texts.items()}


def test_a_link_at_exactly_the_threshold_counts(make_docs):
    base = [f"w{k}" for k in range(22)]  # 18 shingles
    texts = {1: " ".join(base), 2: " ".join(base[2:] + ["x", "y"]), 3: " ".join(base[3:] + ["p", "q", "r"])}
    # 16 of 20 shingles are common to 1 and 2; 3 shares fewer with either.
    assert {r.doc_id: r.component_id for r in similar_documents(make_docs(texts)).collect()} == {1: 1, 2: 1, 3: 3}


def test_odd_rows_and_extra_columns(odd_docs):
    found = {r.doc_id: r.component_id for r in similar_documents(odd_docs).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 4}
    clash = odd_docs.withColumns({"selected_id": F.lit(0), "component_id": F.lit("x")})
    kept = one_per_group(clash)
    assert kept.columns == clash.columns
    assert kept.where("doc_id = 9").count() == 0 and kept.where("doc_id IS NULL").count() == 2
    assert similar_documents(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 60)] + [(3, 5), (5, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 10 for k in range(10, 61)}, 3: 3, 5: 3}


def test_fingerprints_estimate_likeness(make_docs):
    texts = invented_corpus(seed=7)
    order = sorted(texts, reverse=True)
    for row in compare_edited(make_docs(texts), 512).collect():
        following = texts[order[(order.index(row.doc_id) + 1) % len(order)]]
        own, half = texts[row.doc_id], len(texts[row.doc_id]) // 2
        edited = own[:len(own) - half] + following[:half]
        for near, other in ((row.near_next, following), (row.near_edited, edited)):
            both = shingles(own) | shingles(other)
            # Sketches that hold every shingle are exact.
            assert near == (len(shingles(own) & shingles(other)) / len(both) if both else 1.0)
        assert row.distinct_shingles == len(shingles(own))


def test_merged_fingerprints_are_those_of_the_whole(spark):
    words = [f"w{k}" for k in range(3000)]
    parts = spark.createDataFrame([(" ".join(words), " ".join(words[:2000]), " ".join(words[1996:]))], "whole string, a string, b string")
    prints = parts.select(*(fingerprint(F.col(c)).alias(c) for c in parts.columns))
    row = prints.select((merged(F.col("a"), F.col("b")) == F.col("whole")).alias("same"),
                        distinct_shingles(F.col("whole")).alias("n"), containment(F.col("a"), F.col("whole")).alias("part")).first()
    assert row.same and abs(row.n - 2996) < 900 and row.part > 0.8


def test_fingerprints_of_odd_rows(odd_docs):
    rows = compare_edited(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.fingerprint == "" for r in rows if r.doc_id in (1, 2, 3))
    assert compare_edited(odd_docs.limit(0)).count() == 0
