import random
from collections import Counter

from pyspark.sql import functions as F

from creditpulse.llm.mixture import MixturePlan, leaf_budgets, mix_documents
from creditpulse.llm.sharding import assign_shards, sharded_documents


def test_shards_are_equal_and_hold_the_mixture(make_docs):
    rows = [(k, f"text {k}", "en", "big" if k % 3 else f"small{k % 2}") for k in range(1000)]
    docs = make_docs(rows)
    dealt = assign_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in dealt)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(n))
    source = {r[0]: r[3] for r in rows}
    per_source = Counter((r.shard, source[r.doc_id]) for r in dealt)
    for name, total in Counter(source.values()).items():
        assert all(abs(per_source[shard, name] - total / 7) <= 2 for shard in range(7))
    assert dealt == assign_shards(docs.repartition(5), 7).collect() or \
        {(r.doc_id, r.shard, r.slot) for r in dealt} == {(r.doc_id, r.shard, r.slot) for r in assign_shards(docs.repartition(5), 7).collect()}


def test_sources_of_one_document_spread_over_all_shards(make_docs):
    rows = [(k, f"text {k}", "en", f"site{k}" if k % 3 == 0 else "big") for k in range(1800)]
    alone = Counter(r.shard for r in assign_shards(make_docs(rows), 12).collect() if r.doc_id % 3 == 0)
    assert len(alone) == 12 and all(25 <= n <= 75 for n in alone.values())  # 50 on average


def test_sharding_odd_rows(odd_docs):
    clash = odd_docs.withColumns({"place": F.lit(1), "dealt_id": F.lit(2), "slot": F.lit("x")})
    out = sharded_documents(clash, 4)
    assert out.count() == odd_docs.count() and out.where("shard IS NULL").count() == 0
    assert set(clash.columns) <= set(out.columns)
    assert assign_shards(odd_docs).count() == odd_docs.count()
    assert assign_shards(odd_docs.limit(0)).count() == 0


def _budgets(spark, tokens, plan):
    schema = ", ".join(f"{c} string" for c in plan.levels) + ", tokens long"
    return {tuple(r[:-1]): r[-1] for r in leaf_budgets(spark.createDataFrame([(*k, n) for k, n in tokens.items()], schema), plan).collect()}


def test_shortages_go_to_siblings_before_ancestors(spark):
    plan = MixturePlan(levels=("domain", "lang"), budget_share=0.5, max_epochs=1)
    tokens = {("a", "en"): 10, ("a", "de"): 200, ("b", "en"): 200, ("b", "de"): 200}
    # 305 tokens, half for each domain; what a/en lacks goes to a/de and not to b.
    assert _budgets(spark, tokens, plan) == {("a", "en"): 10, ("a", "de"): 142, ("b", "en"): 76, ("b", "de"): 76}
    short = {("a", "en"): 10, ("a", "de"): 20, ("b", "en"): 300, ("b", "de"): 270}
    assert _budgets(spark, short, plan) == {("a", "en"): 10, ("a", "de"): 20, ("b", "en"): 135, ("b", "de"): 135}


def _poured(budget, shares):
    """Split a budget by weight among (weight, room), none above its room, one shortage after the other."""
    given, left = dict.fromkeys(shares, 0.0), {k for k, (weight, room) in shares.items() if weight > 0 and room > 0}
    while left:
        unit = budget / sum(shares[k][0] for k in left)
        full = {k for k in left if shares[k][1] <= unit * shares[k][0]}
        given |= {k: shares[k][1] if full else unit * shares[k][0] for k in full or left}
        budget -= sum(given[k] for k in full)
        left = left - full if full else set()
    return given


def test_budgets_are_those_of_the_definition(spark):
    rng = random.Random(3)
    tokens = {(a, b, c): rng.choice([0, 5, 90, 4000, rng.randint(1, 900)]) for a in ("x", None) for b in ("en", "de", None) for c in map(str, range(30))}
    plan = MixturePlan(level_weights={"lang": {"en": 3.0, None: 0.5}}, weights={("x",): 2.0, ("x", "en", "7"): 9.0, ("x", "de", "1"): 0.0}, budget_share=0.7)

    def weight(path):
        return plan.weights.get(path, plan.level_weights.get(plan.levels[len(path) - 1], {}).get(path[-1], 1.0))

    def room(path):
        return sum(plan.max_epochs * n for leaf, n in tokens.items() if leaf[:len(path)] == path)

    given = {(): min(0.7 * sum(tokens.values()), room(()))}
    for depth in (1, 2, 3):
        for parent in [p for p in given if len(p) == depth - 1]:
            given |= _poured(given[parent], {p: (weight(p), room(p)) for p in {leaf[:depth] for leaf in tokens if leaf[:depth - 1] == parent}})
    found = _budgets(spark, tokens, plan)
    assert all(abs(found.get(leaf, 0) - given[leaf]) <= 0.51 for leaf in tokens)


def test_any_number_of_sources(spark):
    leaves = spark.range(200_000).selectExpr("'d' domain", "'en' lang", "cast(id as string) source", "1 + id % 100 tokens")
    row = leaf_budgets(leaves, MixturePlan(max_epochs=1)).agg(F.count("*"), F.sum("budget"), F.max("budget")).first()
    # Half of the tokens: sources below 33 give all they have, the others as much as each other.
    assert row[0] == 200_000 and row[2] in (29, 30) and abs(row[1] - 5_050_000) < 100_000


def test_leaves_take_whole_epochs_and_a_prefix(make_docs):
    rows = [(k, "t", "en", "x") for k in range(100)] + [(k, "t", "de", "x") for k in range(100, 1000)]
    docs = make_docs(rows).withColumns({"domain": F.lit("d"), "n": F.lit(10)})
    plan = MixturePlan(budget_share=0.3, max_epochs=2)
    taken = mix_documents(docs, plan, "n").collect()
    total = Counter()
    for r in taken:
        total[r.lang] += r.epochs * r.tokens
    assert total == {"en": 1500, "de": 1500}
    assert Counter(r.epochs for r in taken if r.lang == "en") == {1: 50, 2: 50}


def test_mixing_odd_rows(odd_docs):
    docs = odd_docs.withColumns({"domain": F.lit(None).cast("string"), "n": F.length("text")})
    assert mix_documents(docs, MixturePlan(budget_share=1.0), "n").agg(F.sum("tokens")).first()[0] > 0
    assert mix_documents(docs.limit(0), MixturePlan(), "n").count() == 0
