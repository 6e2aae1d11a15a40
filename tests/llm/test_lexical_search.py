"""Ranked search against a plain Python statement of the same scores."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from viewtally.llm import lexical_search

from corpus_text import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        found = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in asked if c[t])
            if score:
                found.append((-score, i is None, i or 0, i))
        out += [(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def items(spark, corpus):
    rows = [(i, corpus[i][1][:300]) for i in range(12)]
    rows += [(20, None), (21, " ,; "), (22, "nowhere-else"), (23, "É 中 X"), (3, rows[3][1]), (3, "ba BA ba"), (24, prose(7, 6000))]
    return spark.createDataFrame([(i, text, "x") for i, text in rows], "item_id long, text string, score string"), rows


@pytest.mark.parametrize("block,share", [(4 << 20, 16), (3000, 2), (3000, 10**6)])
def test_search_equals_brute_force(spark, docs, corpus, items, monkeypatch, block, share):
    """Also when blocks are small, and when almost all lists, or none, count as long."""
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "LONG_SHARE", share)
    more = spark.createDataFrame([(None, corpus[4][1]), (None, None)], "doc_id long, text string")
    index = lexical_search.build_index(docs.unionByName(more, allowMissingColumns=True))
    want = ranked([(i, text) for i, text, _ in corpus] + [(None, corpus[4][1]), (None, None)], items[1], 10)
    got = lexical_search.search(index, items[0])
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert got.columns == ["item_id", "rank", "doc_id", "score"]


def test_passes_over_the_index_change_nothing(docs, corpus, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 500)
    got = lexical_search.search(lexical_search.build_index(docs), items[0], k=3).collect()
    assert sorted(map(tuple, got), key=str) == ranked([(i, text) for i, text, _ in corpus], items[1], 3)


def test_nothing_to_search(docs, no_docs, items):
    assert lexical_search.search(lexical_search.build_index(no_docs), items[0]).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items[0].where("false")).count() == 0
