"""Rule-based text quality: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
#: Windows of so many words count as repeated when the text holds them twice.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in a is that for it was on are as with at be this by from or an have not which
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus
le la les de des du et à en un une est que qui dans pour sur au par plus ne pas avec il elle ce
el los las y del se un por con no su para es al lo como más o pero sus una
""".split()


@dataclass(frozen=True)
class Rule:
    """Keeps texts whose ``measure``, a SQL expression over the counts, lies between ``least`` and ``most``."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


#: Counts: n_words, word_chars, n_symbols, n_marks, n_stop_words, n_lines, n_dup_lines.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", most=0.25),
    Rule("exclamations", "n_marks / n_words", most=0.5),
    Rule("stop_words", "n_stop_words / n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def _long(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)).cast("bigint")


def _repeat_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes in text order.

    Equal windows are neighbours once sorted. The repeated ones, back in text
    order, each add the words up to the next one, or the whole window.
    """
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _let(by_hash, lambda s: F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])))
    places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    steps = _let(places, lambda p: F.transform(p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def count_features(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Append the counts that the rules refer to; all are 0 for a null or empty text."""
    text = F.col(text_col)
    rows = texts.withColumn("_words", F.coalesce(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)), F.array().cast("array<string>")))
    rows = rows.withColumn("n_words", F.size("_words").cast("bigint"))
    rows = rows.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), (F.greatest(F.col("n_words"), F.lit(WINDOW)) - WINDOW + 1).cast("int")), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))))
    rows = rows.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    counts = {
        "word_chars": F.length(F.concat_ws("", "_words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_marks": F.regexp_count(text, F.lit("!")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeat_words(F.col("_windows"))),
    }
    # as a generated row, the counts are made once: a later filter on them is not moved below and computed anew
    made = F.inline(F.array(F.struct(*(_long(count).alias(name) for name, count in counts.items()))))
    return rows.select("*", made).drop("_words", "_windows", "_lines")


def judge_quality(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each text's counts, the base verdict, the rules it breaks and whether it is kept.

    ``base_failed``: under 20 words, or over 30 percent of the words in
    repeated windows. ``broken_rules`` names the thresholds missed and is empty
    for a text without words. Null and empty texts fail. Every row gives one
    row, repeated ids included; other columns are ignored.
    """
    counted = count_features(texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    broken = [_breaks(rule) for rule in rules]
    return counted.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          _base_failed().alias("base_failed"), _kept(rules).alias("kept"), F.array_compact(F.array(*broken)).alias("broken_rules"))


def keep_good(texts: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows, with all their columns, whose text passes ``judge_quality``."""
    counted = count_features(texts.select(F.struct(*texts.columns).alias("row"), F.col(text_col).alias("text")))
    return counted.filter(_kept(rules)).select("row.*")


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def _breaks(rule: Rule) -> Column:
    """The rule's name if the text misses its thresholds, else null."""
    measure = F.when(F.col("n_words") > 0, F.expr(rule.measure))
    return F.when((measure < rule.least) | (measure > rule.most), F.lit(rule.name))


def _kept(rules: tuple[Rule, ...]) -> Column:
    return reduce(lambda kept, rule: kept & _breaks(rule).isNull(), rules, ~_base_failed())
