"""Keep or reject documents by a cascade of quality rules, all in built-in Spark expressions.

Rules run one after another and the first failure ends a document's checks, so the order decides
the cost but never the verdict. ``order_rules`` times every rule on a small sample, counts what it
rejects there, and puts the rule with the most rejections per second first.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 20_000

RULES = {
    # Name: a condition that good text meets, over the columns of ``measures``.
    "few_symbols": "n_symbols <= 0.1 * n_words",
    "usual_word_length": "word_chars BETWEEN 3 * n_words AND 10 * n_words",
    "few_repeated_lines": "n_dup_lines <= 0.3 * n_lines",
    "mostly_letters": r"regexp_count(text, '[^\\x20\\x09-\\x0D]*\\p{L}[^\\x20\\x09-\\x0D]*') >= 0.7 * n_words",
    "few_capitals": r"length(regexp_replace(text, '[^\\p{Lu}]+', '')) <= 0.3 * word_chars",
}


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts the rules are about to ``docs`` (doc_id, text, ...); null text is empty.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word), n_dup_lines
    (of those, lines equal to an earlier one) and n_repeat_words (words in windows of three words
    that occur twice or more in the text). Returns doc_id, text and these.
    """
    text = F.coalesce("text", F.lit(""))
    body = F.btrim(text, F.lit(SPACES))
    docs = docs.select("doc_id", text.alias("text"), F.when(body == "", F.array().cast("array<string>"))
                       .otherwise(F.split(body, r"[\x20\x09-\x0D]+")).alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
                       .alias("lines"))
    # Each window's hash beside its place, sorted: equal windows become neighbours.
    docs = docs.withColumn("n_words", F.size("words").cast("long")).withColumn("windows", F.expr("""
        CASE WHEN n_words < 4 THEN array() ELSE sort_array(transform(sequence(0, int(n_words) - 3),
            i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place))) END"""))
    docs = docs.withColumn("repeated", F.expr("""
        sort_array(transform(filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash
            OR w.hash <=> get(windows, i + 1).hash), w -> w.place))"""))
    return docs.select(
        "doc_id", "text", "n_words",
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(repeated, (p, i) -> least(3, get(repeated, i + 1) - p)),
                  0L, (n, words) -> n + words)""").alias("n_repeat_words"))


def order_rules(docs: DataFrame, rules: dict[str, str], sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Names of the rules, the most rejections per second of work first.

    The estimates only steer the order, so the first ``sample_docs`` documents of usual length are
    sample enough. They are taken before anything is measured: Spark reads one partition, and more
    only if that has too few.
    """
    short = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    sample = measures(docs.sparkSession.createDataFrame(short.take(sample_docs), short.schema)).persist()

    def run(*rejected: Column) -> tuple[float, int]:
        started = time.perf_counter()
        n = sample.agg(F.count("*"), *(F.count_if(x) for x in rejected)).first()[-1]
        return time.perf_counter() - started, n

    try:
        idle = min(run()[0] for _ in range(3))
        gain = {}
        for name, rule in rules.items():
            took, n = min(run(~F.expr(rule)) for _ in range(2))
            gain[name] = n / max(took - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def judge(docs: DataFrame, rules: dict[str, str] = RULES, min_words: int = 50,
          max_repeat_share: float = 0.5) -> DataFrame:
    """``measures`` of every document with ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or over ``max_repeat_share`` of them in repeated
    windows. ``kept``: it passed that and all ``rules``. A row for each input row; null and empty
    texts fail; other columns are ignored.
    """
    measured = measures(docs)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    kept = F.when(failed, False)
    for name in order_rules(docs, rules):
        kept = kept.when(~F.expr(rules[name]), False)
    return measured.select("*", failed.alias("base_failed"), kept.otherwise(True).alias("kept"))
