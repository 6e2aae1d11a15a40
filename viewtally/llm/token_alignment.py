"""Align the tokens that two tokenizers make of the same text.

A is a byte-level BPE tokenizer (a ``tokenizers`` JSON file), B a sentencepiece BPE model with byte
fallback. B puts a space before each text, so A reads the text with one too, and both sides cover the
same bytes. ``merge_asof`` finds for each token the other side's token that covers its first byte; both
directions together are all pairs of tokens that overlap. Where the two tokens of a pair end at the same
byte, a group of tokens ends: the shortest run of A tokens that covers the same text as a run of B tokens.

All A-B pairs within a group are linked. How many documents link a pair of ids is counted over the whole
corpus and tells usual partners from chance neighbours.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewtally.llm.packing import pack, unpack
from viewtally.llm.staging import staged

BLOCK_CHARS = 1 << 20
WIDE_GROUP = 10_000   # linked pairs from which a group's equal ids are counted before they are paired
# How byte-level BPE cuts text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCKS = ("block string, docs array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_overlaps: long, "
          "n_links: long, groups_sha256: string, groups: string>>, pairs array<long>, held array<int>, "
          "link_bounds binary, link_pairs binary, link_times binary")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string, groups string")


class Side(NamedTuple):
    """One tokenizer: how it encodes a text, and each id's length in bytes and decimal digits."""

    encode: callable
    lengths: np.ndarray
    within: np.ndarray   # b"17," for id 17
    closing: np.ndarray  # b"17|" or b"17;": the last one of a group


def _side(encode, tokens: list[bytes], end: str) -> Side:
    ids = range(len(tokens))
    return Side(encode, np.array([len(x) for x in tokens]), np.array([b"%d," % i for i in ids], object),
                np.array([b"%d%s" % (i, end.encode()) for i in ids], object))


@cache
def byte_level(path: str) -> Side:
    """The byte-level BPE tokenizer of a JSON file; its special tokens are plain text.

    The vocabulary runs in ``tiktoken``, which is much faster. White space of about a million characters
    in a row is too much for its pattern engine; ``tokenizers`` then encodes that text.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
    others = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"] for x in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in described["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(" " + text)
        except ValueError:
            slow = Tokenizer.from_file(path)
            slow.encode_special_tokens = True
            return np.array(slow.encode(" " + text, add_special_tokens=False).ids, np.uint32)

    tokens = [b""] * (max(ranks.values()) + 1)
    for word, i in ranks.items():
        tokens[i] = word
    return _side(encode, tokens, "|")


@cache
def pieces(path: str) -> tuple[Side, list[bytes]]:
    """The sentencepiece model of a file, and the bytes of each piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return _side(model.encode, tokens, ";"), tokens


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each of ``tokens`` the number of the other side's token that covers its first byte.

    Starts run on from text to text and both sides fill every text, so a start is a key of its text too.
    """
    return pd.merge_asof(tokens, others.assign(other=np.arange(len(others))), on="start")["other"].to_numpy()


class Aligned(NamedTuple):
    """Tokens of several texts and the groups that they fall into, numbered through."""

    docs_a: np.ndarray    # which text an A token belongs to
    group_a: np.ndarray   # its group
    docs_b: np.ndarray
    group_b: np.ndarray
    overlaps: np.ndarray  # number of overlapping pairs in each text


def align(lengths_a: np.ndarray, docs_a: np.ndarray, lengths_b: np.ndarray, docs_b: np.ndarray, n_docs: int) -> Aligned:
    """Group tokens, given their lengths in bytes and the number of their text."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    a, b = pd.DataFrame({"start": ends_a - lengths_a}), pd.DataFrame({"start": ends_b - lengths_b})
    over_a, over_b = _covering(a, b), _covering(b, a)
    # A pair that starts at one byte comes from both directions; take it from the first.
    new = np.flatnonzero(a["start"].to_numpy()[over_b] != b["start"].to_numpy())
    pair_a = np.concatenate([np.arange(len(a)), over_b[new]])
    pair_b = np.concatenate([over_a, new])
    closing = np.flatnonzero(ends_a[pair_a] == ends_b[pair_b])
    last_a, last_b = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64)
    last_a[pair_a[closing] + 1] = 1
    last_b[pair_b[closing] + 1] = 1
    return Aligned(docs_a, np.cumsum(last_a)[:-1], docs_b, np.cumsum(last_b)[:-1],
                   np.bincount(docs_a[pair_a], minlength=n_docs))


def links(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of ids within groups: group, A id, B id and how often the pair stands there.

    A pair may come in several rows; the total of their times counts. In groups with very many pairs equal
    ids are counted first, so memory follows the number of different ids.
    """
    first_a, first_b = np.flatnonzero(np.diff(group_a, prepend=-1)), np.flatnonzero(np.diff(group_b, prepend=-1))
    n_a, n_b = np.diff(first_a, append=len(ids_a)), np.diff(first_b, append=len(ids_b))
    wide = n_a * n_b > WIDE_GROUP
    repeats = np.where(wide, 0, n_b)[group_a]
    left = np.repeat(np.arange(len(ids_a)), repeats)
    step = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    group = group_a[left]
    found = [(group, ids_a[left], ids_b[first_b[group] + step], np.ones(len(left), np.int64))]
    for g in np.flatnonzero(wide):
        a, times_a = np.unique(ids_a[first_a[g]:first_a[g] + n_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[first_b[g]:first_b[g] + n_b[g]], return_counts=True)
        found.append((np.full(len(a) * len(b), g), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(x) for x in zip(*found))


def _group_texts(ids: tuple, aligned: Aligned, sides: tuple[Side, Side], n_docs: int) -> list[bytes]:
    """Each text's groups as a1,a2|b1;a3|b2,b3 with decimal ids."""
    (ids_a, ids_b), (side_a, side_b) = ids, sides
    written = np.empty(len(ids_a) + len(ids_b), object)
    first_a, first_b = (np.flatnonzero(np.diff(x, prepend=-1, append=-1)) for x in (aligned.group_a, aligned.group_b))
    for own, side, group, others_before in ((ids_a, side_a, aligned.group_a, first_b),
                                            (ids_b, side_b, aligned.group_b, first_a[1:])):
        # A token stands behind all tokens of earlier groups, and a B token behind the A tokens of its own.
        place = np.arange(len(own)) + others_before[group]
        closes = np.diff(group, append=-1) != 0
        written[place] = np.where(closes, side.closing[own], side.within[own])
    bounds = np.searchsorted(aligned.docs_a, np.arange(n_docs + 1)) + np.searchsorted(aligned.docs_b, np.arange(n_docs + 1))
    return [b"".join(written[i:j].tolist())[:-1] for i, j in zip(bounds, bounds[1:])]


def align_block(doc_ids: list, texts: list[str | None], a_path: str, b_path: str, with_groups: bool) -> dict:
    """One row of ``BLOCKS`` for some whole documents."""
    side_a, (side_b, bytes_b) = byte_level(a_path), pieces(b_path)
    encoded = []
    for text in texts:
        ids = np.array(side_b.encode(text), np.int64) if text else np.zeros(0, np.int64)
        same = text and b"".join(map(bytes_b.__getitem__, ids.tolist())) == b" " + text.encode()
        encoded.append((side_a.encode(text).astype(np.int64), ids) if same else (ids[:0], ids[:0]))
    n = len(texts)
    (n_a, n_b), ids = np.array([[len(x) for x in pair] for pair in encoded]).T, [np.concatenate(x) for x in zip(*encoded)]
    aligned = align(side_a.lengths[ids[0]], np.repeat(np.arange(n), n_a), side_b.lengths[ids[1]], np.repeat(np.arange(n), n_b), n)
    written = _group_texts(ids, aligned, (side_a, side_b), n)

    group, a, b, times = links(ids[0], aligned.group_a, ids[1], aligned.group_b)
    doc_of_group = aligned.docs_a[np.flatnonzero(np.diff(aligned.group_a, prepend=-1))]
    n_links = np.bincount(doc_of_group[group], times, n).astype(np.int64)
    # One row per document and pair; ids have less than 2**20 values.
    keys = doc_of_group[group] << 40 | a << 20 | b
    if times.max(initial=1) == 1:
        keys.sort()
    else:
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.add.reduceat(times, first) if len(first) else times
    pairs, place, held = np.unique(keys[first] & (1 << 40) - 1, return_inverse=True, return_counts=True)
    docs = [{"doc_id": i, "n_a": x, "n_b": y, "n_groups": g, "n_overlaps": o, "n_links": k,
             "groups_sha256": hashlib.sha256(w).hexdigest() if x else "", "groups": w.decode() if with_groups else None}
            for i, x, y, g, o, k, w in zip(doc_ids, n_a.tolist(), n_b.tolist(), np.bincount(doc_of_group, minlength=n).tolist(),
                                           aligned.overlaps.tolist(), n_links.tolist(), written)]
    return {"block": os.urandom(16).hex(), "docs": docs, "pairs": pairs, "held": held, "link_pairs": pack(place),
            "link_times": pack(times), "link_bounds": pack(np.searchsorted(keys[first] >> 40, np.arange(n + 1)))}


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
    """Whole documents in runs of about ``BLOCK_CHARS``; a longer one comes alone."""
    ids, texts, chars = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        text = text.as_py()
        if ids and chars + len(text or "") > BLOCK_CHARS:
            yield ids, texts
            ids, texts, chars = [], [], 0
        ids.append(doc_id)
        texts.append(text)
        chars += len(text or "")
    if ids:
        yield ids, texts


def _with_counts(block: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with the sums over their links, given the count of each of its pairs."""
    row = block.drop_columns("docs").to_pylist()[0]
    place = counts["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
    pairs, times, bounds = unpack(row["link_pairs"]), unpack(row["link_times"]), unpack(row["link_bounds"])
    docs = pa.Table.from_struct_array(block["docs"].combine_chunks().flatten())
    for name, value in (("n_best", best), ("count_sum", count)):
        sums = np.concatenate([[0], np.cumsum(value[pairs] * times)])
        docs = docs.append_column(name, pa.array(sums[bounds[1:]] - sums[bounds[:-1]]))
    return docs.select([name for name, _ in (x.split() for x in ALIGNED.split(", "))])


def align_documents(docs: DataFrame, a_path: str, b_path: str, with_groups: bool = False) -> DataFrame:
    """Alignment of every row of ``docs`` (doc_id, text) under the tokenizers at two local paths.

    n_a and n_b tokens fall into n_groups; n_overlaps A-B pairs share bytes and n_links share a group.
    n_best: links whose pair of ids is linked in most documents of all pairs with that A id, ties included;
    count_sum: that number of documents, summed over the links. groups_sha256 names the groups, which
    ``with_groups`` also returns, as a1,a2|b1;a3|b2,b3 with decimal ids.

    Null and empty texts, and texts that B doesn't keep byte for byte, have no tokens: zeros and ''. Each
    row is one document, also where ids are missing or repeat. The files must lie at these paths on all machines.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _blocks(batch):
                yield pa.RecordBatch.from_pylist([align_block(ids, texts, a_path, b_path, with_groups)], schema)

    doc = pa.struct([(x.split(": ")[0], pa.string() if x.endswith("string") else pa.int64())
                     for x in BLOCKS[BLOCKS.index("struct<") + 7:BLOCKS.index(">>")].split(", ")])
    schema = pa.schema([("block", pa.string()), ("docs", pa.list_(doc)), ("pairs", pa.list_(pa.int64())),
                        ("held", pa.list_(pa.int32())), ("link_bounds", pa.binary()), ("link_pairs", pa.binary()),
                        ("link_times", pa.binary())])
    blocks = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, BLOCKS), "aligned-blocks")
    counts = (blocks.select(F.inline(F.arrays_zip("pairs", "held"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("held").alias("count")))
    best = F.max("count").over(Window.partitionBy(F.shiftright("pair", 20)))
    counts = counts.withColumn("best", (F.col("count") == best).cast("long"))
    asked = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair"))
    replies = asked.join(counts, "pair").select("of", "place", "count", "best")
    return blocks.groupBy("block").cogroup(replies.groupBy("of")).applyInArrow(_with_counts, ALIGNED)
