"""Quality rules for documents: a table of thresholds compiled into one projection.

Everything is measured with Spark's own functions, so the rules run inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
BREAKS = r"[ \t\n\x0B\f\r]+"
REPEAT_WINDOW = 5

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as was are by this be "
    "de la le et les des en un une du que pour dans qui par sur au avec "
    "der die und das den von zu mit sich auf für ist im dem nicht ein eine als "
    "el los y las se del una con no su para es al lo"
).split()

#: What a kept document measures: (measure, least, most); None sets no bound. Shares are of words or
#: of lines.
RULES = [
    ("word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("capital_letters", None, 0.3),
    ("stop_words", 0.02, None),
    ("repeated_lines", None, 0.5),
]


def measures(n: dict[str, Column]) -> dict[str, Column]:
    """The ratios that RULES bound, from a document's counts."""
    words, lines, letters = (F.greatest(n[name], F.lit(1)) for name in ("n_words", "n_lines", "word_chars"))
    return {
        "word_length": n["word_chars"] / words,
        "symbols_per_word": n["n_symbols"] / words,
        "capital_letters": n["n_capitals"] / letters,
        # One is added, so that a short text may do without.
        "stop_words": (n["n_stop_words"] + 1) / words,
        "repeated_lines": n["n_dup_lines"] / lines,
    }


def verdict(rules: list[tuple[str, float | None, float | None]], measured: dict[str, Column]) -> Column:
    """Whether all rules hold, as one expression."""
    holds = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            holds = holds & (measured[name] >= least)
        if most is not None:
            holds = holds & (measured[name] <= most)
    return holds


def quality_rules(documents: DataFrame, rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """Counts and verdict of every document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, and the measures that the rules bound.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines with a word that equal an
    earlier one; ``n_repeat_words`` the words inside windows of five words that the text holds twice or
    more. ``base_failed`` marks documents of under ten words, or with over a fifth of them repeated.

    A null or empty text has no words and fails. Repeated rows and null ids give a row each, other
    columns are not read, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    cut = documents.select("doc_id", text.alias("text"), F.btrim(text, F.lit(WHITE)).alias("inner"))
    cut = cut.select(
        "doc_id", "text",
        F.when(F.col("inner") == "", F.array().cast("array<string>")).otherwise(F.split("inner", BREAKS)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("lines"),
    )
    # Always true. Spark never moves a later filter on the verdict below an expression of this kind;
    # moved there, the filter would split the text anew for every word.
    once = F.spark_partition_id() >= 0
    cut = cut.withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))
    n_windows = F.size("words") - REPEAT_WINDOW + 1
    shifted = F.arrays_zip(*[F.slice("codes", i + 1, n_windows) for i in range(REPEAT_WINDOW)])
    windows = F.transform(shifted, lambda codes: F.xxhash64(codes))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    counted = cut.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        without("[#*$%&|<>]+").cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        without("[A-Z]+").alias("n_capitals"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).alias("n_stop_words"),
        F.when(F.size("words") >= REPEAT_WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    numbered = F.sort_array(F.transform("windows", lambda value, i: F.struct(value.alias("value"), i.alias("i"))))
    counted = counted.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), numbered))
    near = lambda i, step: F.col("ordered")[i + step]["value"]
    again = lambda x, i: ((i > 0) & (near(F.greatest(i, F.lit(1)), -1) == x["value"])) | (
        (i < F.size("ordered") - 1) & (near(F.least(i, F.size("ordered") - 2), 1) == x["value"]))
    starts = F.sort_array(F.transform(F.filter("ordered", again), lambda x: x["i"]))
    state = lambda end, total: F.struct(end.alias("end"), total.alias("total"))
    covered = F.aggregate(
        starts, state(F.lit(0), F.lit(0)),
        lambda s, i: state(i + REPEAT_WINDOW, s["total"] + i + REPEAT_WINDOW - F.greatest(s["end"], i)), lambda s: s["total"])
    counted = counted.withColumn("n_repeat_words", F.when(once, F.coalesce(covered, F.lit(0))).cast("bigint"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measures({name: F.col(name) for name in counted.columns})
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & verdict(rules, measured)).alias("kept"), *[value.alias(name) for name, value in measured.items()])
