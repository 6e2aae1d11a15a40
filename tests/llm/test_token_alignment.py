"""Token groups against brute force over the offsets of both tokenizers."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from viewtally.llm import token_alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["a  b\n\n\tc", "<|endoftext|> <s> </s>", "naïve 中文字 \U0001f600\U0001f600", "▁kept apart", "x" * 5000 + "=" * 3000,
       "0123456789 " * 30, "a\x00b\r\n"]


def tokenized(text: str) -> tuple[list, list] | None:
    """(id, end) of the tokens of both sides, or None where they don't cover the same bytes."""
    slow = Tokenizer.from_file(PATHS[0])
    slow.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    found = slow.encode(" " + text, add_special_tokens=False)
    raw = (" " + text).encode()
    side = token_alignment.byte_level(PATHS[0])
    a = list(zip(found.ids, accumulate(int(side.lengths[i]) for i in found.ids)))
    tokens = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in model.encode(text)]
    b = list(zip(model.encode(text), accumulate(map(len, tokens))))
    return (a, b) if text and b"".join(tokens) == raw and a[-1][1] == len(raw) else None


def test_alignment_equals_brute_force(spark, docs, corpus, no_docs):
    rows = [(i, text) for i, text, _ in corpus if len(text or "") < 20_000] + [(None, "no id")] + list(enumerate(ODD, 500))
    held, found = Counter(), []
    for i, text in rows:
        sides = tokenized(text or "")
        if not sides:
            found.append((i, 0, 0, Counter(), ""))
            continue
        cuts = sorted({end for _, end in sides[0]} & {end for _, end in sides[1]})
        groups = defaultdict(lambda: ([], []))
        for k, side in enumerate(sides):
            for token, end in side:
                groups[bisect_left(cuts, end)][k].append(token)
        links = Counter((x, y) for a, b in groups.values() for x in a for y in b)
        held.update(links.keys())
        found.append((i, len(sides[0]), len(sides[1]), links,
                      ";".join(",".join(map(str, groups[g][0])) + "|" + ",".join(map(str, groups[g][1])) for g in range(len(cuts)))))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = [(i, a, b, len(groups.split(";")) if groups else 0, links.total(), sum(n for p, n in links.items() if held[p] == most[p[0]]),
             sum(n * held[p] for p, n in links.items()), hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
            for i, a, b, links, groups in found]
    table = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, block int").repartition(3)
    got = token_alignment.align_documents(table, *PATHS, with_groups=True).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(1 for x in want if not x[1]) >= 3
    assert token_alignment.align_documents(no_docs, *PATHS).count() == 0


def test_overlaps_and_groups():
    # A: ab|c|def   B: a|bc|d|ef
    aligned = token_alignment.align(np.array([2, 1, 3]), np.zeros(3, int), np.array([1, 2, 1, 2]), np.zeros(4, int), 1)
    assert aligned.group_a.tolist() == [0, 0, 1] and aligned.group_b.tolist() == [0, 0, 1, 1]
    assert aligned.overlaps.tolist() == [5]


@pytest.mark.parametrize("wide", [10_000, 0])
def test_links_of_wide_groups(monkeypatch, wide):
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", wide)
    a, group_a, b, group_b = np.array([7, 7, 8, 9]), np.array([0, 0, 0, 1]), np.array([1, 2, 1, 3]), np.array([0, 0, 0, 1])
    total = Counter()
    for g, x, y, times in zip(*token_alignment.links(a, group_a, b, group_b)):
        total[int(g), int(x), int(y)] += int(times)
    assert total == {(0, 7, 1): 4, (0, 7, 2): 2, (0, 8, 1): 2, (0, 8, 2): 1, (1, 9, 3): 1}


def test_long_white_space_is_encoded_too():
    ids = token_alignment.byte_level(PATHS[0]).encode(" " * 1_500_000 + "x")
    assert int(token_alignment.byte_level(PATHS[0]).lengths[ids].sum()) == 1_500_002
