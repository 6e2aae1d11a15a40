"""Small corpora made up for the tests, odd rows included."""

from __future__ import annotations

import pytest

from corpus_text import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, n string, component string"


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """(doc_id, text, source): prose, copies, near copies, repeated and odd rows."""
    rows = [(i, prose(i, 20 + 13 * i % 200), f"s{i % 4}") for i in range(40)]
    long = prose(99, 300)
    rows += [(100 + i, long.replace(long.split()[20 * i + 3], "changed", 1), "s1") for i in range(6)]
    rows += [(200, rows[3][1], "s2"), (201, rows[3][1].upper(), None), (202, "one two", "s0"), (203, "One  TWO", "s1")]
    rows += [(300, None, "s1"), (301, "", None), (302, " \n\t ", "s2"), (303, "ba " * 400, "s3"),
             (304, prose(7, 6000), "s3"), (305, "é 中\U0001f600 x\x00y", "s0"), (5, rows[5][1], "s1")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with more columns, whose names operators might use themselves."""
    return spark.createDataFrame([(i, text, "en", source, 0, "x", "y", "z") for i, text, source in corpus],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
