"""Quality rules as weak supervision, in DataFrame operations only.

Simple rules look at a document and vote good (1) or bad (-1), or abstain (0).
Expectation-maximisation estimates from their agreement how often each rule is
right, and each document gets the probability that it is good.  The estimation runs
on counts of vote patterns, of which there are at most three to the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinfold.llm.common import stored

#: Patterns of one white-space character, and of one character that isn't.
SPACE, OTHER = "[ \t-\r]", "[^ \t-\r]"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5


def document_statistics(docs: DataFrame) -> DataFrame:
    """Counts over whole texts: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and more.

    Words are separated by ASCII white space.  A null text counts as empty.
    n_dup_lines has the lines with a word that equal an earlier line, n_repeat_words
    the words inside any five-word window that the text has at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    words = F.array_remove(F.split("text", SPACE + "+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(OTHER)))
    rows = rows.select("doc_id", "text", F.transform(words, lambda w: F.xxhash64(w)).alias("words"), lines.alias("lines"))

    def window(first: Column, i: Column) -> Column:
        return F.xxhash64(first, *[F.get("words", i + k) for k in range(1, WINDOW)])

    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.slice("words", 1, F.size("words") - (WINDOW - 1)), window)).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit(SYMBOL + "+")).alias("n_marks"),
        F.regexp_count("text", F.lit("!!")).alias("n_shouts"),
        windows.alias("windows"))
    # Only texts that repeat a window go on; for the others the arrays below are empty.
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                                             F.col("windows")).otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn("windows", F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))

    def again(own: Column, k: Column) -> Column:
        return F.coalesce(own.h == F.get("windows", k - 1).h, F.lit(False)) | \
            F.coalesce(own.h == F.get("windows", k + 1).h, F.lit(False))

    rows = rows.withColumn("windows", F.sort_array(F.transform(F.filter("windows", again), lambda w: w.at)))
    reach = F.transform("windows", lambda at, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("windows", k + 1) - at, F.lit(WINDOW))))
    return rows.withColumn("n_repeat_words", F.aggregate(reach, F.lit(0), lambda a, b: a + b).cast("long")) \
        .drop("windows")


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules: each is sure of a range of values and abstains between."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    symbols, shouts = F.col("n_symbols") / n, F.col("n_shouts") / n
    length, repeated = F.col("word_chars") / n, F.col("n_repeat_words") / n
    lines, distinct = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_distinct") / n
    marks, dense = F.col("n_marks") / n, F.col("n_symbols") / F.greatest("word_chars", F.lit(1))
    some = F.col("n_words") >= 30
    return {
        "few_symbols": vote(symbols < 0.05, symbols > 0.2),
        "few_marked_words": vote(marks < 0.05, marks > 0.2),
        "mostly_letters": vote(dense < 0.01, dense > 0.04),
        "no_shouting": vote(shouts < 0.02, shouts > 0.2),
        "word_length": vote((length >= 2.5) & (length <= 9), (length < 2) | (length > 15)),
        "little_repetition": vote(repeated < 0.05, repeated > 0.2),
        "new_lines": vote((F.col("n_lines") > 1) & (lines < 0.1), (lines > 0.3) & (F.col("n_dup_lines") > 2)),
        "varied_words": vote(some & (distinct > 0.35), some & (distinct < 0.1)),
    }


def log_odds(prior: float, wrong: dict[str, float], right: dict[str, float]) -> Column:
    """Log-odds that a document is good, from its votes.

    ``wrong`` and ``right`` have how often a rule that votes calls good documents bad,
    and bad documents bad.
    """
    total = F.lit(math.log(prior / (1 - prior)))
    for name, w in wrong.items():
        r = right[name]
        total = total + F.when(F.col(name) == -1, math.log(w / r)).when(
            F.col(name) == 1, math.log((1 - w) / (1 - r))).otherwise(0.0)
    return total


def estimate(rows: DataFrame, names: list[str], rounds: int = 20) -> tuple[float, dict[str, float], dict[str, float]]:
    """Share of good documents and how often each rule is wrong and right, by expectation-maximisation.

    Each rule knows some kinds of bad documents only, so a rule is taken to be wrong on
    at most one good document in a hundred and to notice at most six in ten bad ones.
    Silence of the other rules then doesn't outvote the one that knows.
    """
    patterns = stored(rows.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1))
    prior, wrong, right = 0.8, dict.fromkeys(names, 0.002), dict.fromkeys(names, 0.25)
    good = F.col("n") * F.col("good")
    sums = [F.sum(good), F.sum("n")]
    for name in names:
        bad_vote, voted = F.col(name) == -1, F.col(name) != 0
        sums += [F.sum(F.when(bad_vote, good)), F.sum(F.when(voted, good)),
                 F.sum(F.when(bad_vote, F.col("n"))), F.sum(F.when(voted, F.col("n")))]
    for _ in range(rounds):
        got = patterns.withColumn("good", 1 / (1 + F.exp(-log_odds(prior, wrong, right)))).agg(*sums).first()
        if not got[1]:
            break
        # A few made-up votes are added to each count, so that no rule is certain.
        prior = min(0.99, max(0.01, (got[0] + 1) / (got[1] + 2)))
        for k, name in enumerate(names):
            bad_good, all_good, bad, voted = (v or 0.0 for v in got[2 + 4 * k:6 + 4 * k])
            right[name] = min(0.6, max(0.02, (bad - bad_good + 0.5) / (voted - all_good + 2)))
            wrong[name] = min(0.01, max(0.0005, (bad_good + 0.01) / (all_good + 2)))
    return prior, wrong, right


def judge(docs: DataFrame, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Statistics, votes and verdict of every document.

    base_failed: fewer than ``least_words`` words, or more than ``most_repeated`` percent
    of them in repeated windows.  Other documents are kept if they are more likely
    good than bad; ``probability`` has how likely.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rules = votes()
    rows = stored(document_statistics(docs).withColumn("base_failed", failed).withColumns(rules))
    chances = estimate(rows, list(rules))
    return rows.withColumn("probability", 1 / (1 + F.exp(-log_odds(*chances)))) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= 0.5))
