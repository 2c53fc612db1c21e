"""Document quality rules: a threshold table compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import BLANKS

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from "
    "de la le et les des en un du une que pour est dans qui par au sur pas avec "
    "der die und den von zu das mit sich auf für ist im dem nicht eine ein als "
    "el y los se las del por con no una su para al es lo"
).split()
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low`` <= ``measure`` <= ``high``; a missing bound does not apply."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Measures are SQL expressions over the counted columns.
RULES = (
    Rule("word_length", "word_chars / n_words", 3.0, 12.0),
    Rule("symbols_per_word", "n_symbols / n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words / n_words", low=0.06),
    Rule("shouted_word_share", "n_shouted / n_words", high=0.3),
    Rule("repeated_line_share", "n_dup_lines / n_lines", high=0.5),
    Rule("words_per_line", "n_words / n_lines", low=2.0),
)


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that is true when every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        measure = F.expr(rule.measure)
        if rule.low is not None:
            verdict = verdict & (measure >= rule.low)
        if rule.high is not None:
            verdict = verdict & (measure <= rule.high)
    return verdict


def _repeated_words(windows: Column, ordered: Column) -> Column:
    """Words covered by windows that occur twice or more; ``ordered`` has (hash, position) sorted."""
    def same(k: Column, entry: Column) -> Column:
        return F.coalesce(F.get(ordered, k)["hash"] == entry["hash"], F.lit(False))

    repeated = F.filter(ordered, lambda entry, k: same(k - 1, entry) | same(k + 1, entry))
    starts = F.sort_array(F.transform(repeated, lambda entry: entry["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("total")),
        lambda state, at: F.struct(
            at.alias("last"), (state["total"] + F.least(F.lit(REPEAT_WINDOW), at - state["last"])).alias("total")),
        lambda state: state["total"])
    return F.when(ordered.isNull(), 0).otherwise(covered)


def measure_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The counts of every document row, ``base_failed`` and the verdict ``kept``.

    ``word_chars`` are the characters in words; ``n_dup_lines`` the lines with
    a word that equal an earlier line; ``n_repeat_words`` the words in 8-word
    windows found twice or more in the text. The base rules reject texts with
    fewer than 20 words or more than 30 % repeated words; ``kept`` also asks
    for every entry of ``rules``. Null and empty texts have no words and fail.
    Repeated rows give repeated results; other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    split = documents.select(
        F.col(id_column).alias("doc_id"), text.alias("text"),
        F.filter(F.split(text, BLANKS + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    last = F.size("words") - REPEAT_WINDOW
    windows = split.select("*", F.when(last >= 0, F.transform(
        F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW)))).alias("windows"))
    ordered = windows.select("*", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("ordered"))
    joined = F.array_join("words", "")
    counted = ordered.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows"), F.col("ordered")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter("words", lambda w: w.rlike("^[^\\p{Ll}]*\\p{Lu}[^\\p{Ll}]*\\p{Lu}[^\\p{Ll}]*$")))
        .cast("long").alias("n_shouted"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"),
                          F.when(failed, False).otherwise(passes(rules)).alias("kept"))
