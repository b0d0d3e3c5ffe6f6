import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from {doc_id: text} or (doc_id, text) rows; lang and source may follow."""

    def build(rows, partitions=3):
        rows = list(rows.items()) if isinstance(rows, dict) else rows
        full = [(*r, *("en", "s1")[len(r) - 2:], len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return build


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls, blanks, ties, repeated rows and a very long text."""
    line = "one two three four five six seven eight nine ten"
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, line), (4, line), (5, line + " " + line), (None, line), (6, "é"),
            (7, "word" * 50_000), (8, "a b " * 20_000), (9, line.upper()), (None, None)]
    return make_docs(rows)
