"""Rule-based quality filter, compiled into one Spark projection.

Every measure is a built-in SQL expression over the whole text, so the filter
is a plain scan: no shuffle and no user functions. The thresholds are a table
(:data:`RULES`) that :func:`verdict` compiles into one boolean expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cluster_anomaly.llm.tables import ID, TEXT, documents, keyed_text

SYMBOLS = r"[#*$%&|<>]"
SPACES = "\t\n\x0b\x0c\r"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or his from at which "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es "
    "le la les de des et en un une du que qui dans est pour pas sur au par plus ce "
    "el los las y del se por con una su para es lo como más o pero sus al ha"
).split()

STOP_FORMS = sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})

# (measure, least value, greatest value); None leaves that side open.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 50, 100_000),
    ("mean_word_chars", 2, 12),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.06, None),
    ("dup_line_ratio", None, 0.3),
    ("shouted_ratio", None, 0.3),
)


def measures(docs: DataFrame, id_col: str = ID, text_col: str = TEXT) -> DataFrame:
    """One row per document with its counts and ratios.

    Words are runs of characters other than space and ``\\t..\\r``. A NULL or
    empty text has zero counts and zero ratios. Repeated rows stay repeated.
    """
    spaced = F.col(TEXT)
    for space in SPACES:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    df = keyed_text(docs, id_col, text_col).withColumn("spaced", spaced)
    df = df.withColumn("words", F.array_remove(F.split("spaced", " "), ""))
    lines = F.filter(F.split(TEXT, "\n"), lambda line: F.btrim(line, F.lit(" " + SPACES)) != "")
    df = df.select(
        ID, "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count(TEXT, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(TEXT, F.lit(r"\p{Lu}")).alias("n_upper"),
        lines.alias("lines"),
        _windows(F.col("words")).alias("hashes"),
    )
    # Only texts that repeat a window need to know where.
    df = df.withColumn("windows", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    df = df.withColumn("n_lines", F.size("lines")).withColumn(
        "n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    # A window is repeated when a neighbour in hash order has the same hash.
    df = df.withColumn("starts", F.sort_array(F.transform(
        F.filter("windows", lambda w, i: F.coalesce(
            (w["h"] == F.get("windows", i - 1)["h"]) | (w["h"] == F.get("windows", i + 1)["h"]),
            w["h"] == F.get("windows", i - 1)["h"], w["h"] == F.get("windows", i + 1)["h"],
            F.lit(False))), lambda w: w["i"])))
    # Each repeated window adds its words up to the next repeated window's start.
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(3), F.get("starts", i + 1) - s)),
        F.lit(0), lambda a, b: a + b)
    stops = F.size(F.filter("words", lambda w: w.isin(STOP_FORMS)))
    ratio = lambda n, d: F.when(F.col(d) > 0, n / F.col(d)).otherwise(0.0)
    return df.select(
        ID, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        covered.cast("long").alias("n_repeat_words"),
        ratio(F.col("word_chars"), "n_words").alias("mean_word_chars"),
        ratio(F.col("n_symbols"), "word_chars").alias("symbol_ratio"),
        ratio(stops, "n_words").alias("stop_word_ratio"),
        ratio(F.col("n_dup_lines"), "n_lines").alias("dup_line_ratio"),
        ratio(F.col("n_upper"), "word_chars").alias("shouted_ratio"),
    )


def _windows(words: Column) -> Column:
    """Hash of every run of three words."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    return F.transform(F.slice(words, F.lit(1), count), lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2)))


def verdict(rules=RULES) -> Column:
    """Compile a threshold table into one boolean expression over the measures."""
    passed = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            passed = passed & (F.col(name) >= least)
        if most is not None:
            passed = passed & (F.col(name) <= most)
    return passed


def filter_quality(docs: DataFrame, id_col: str = ID, text_col: str = TEXT,
                   rules=RULES) -> DataFrame:
    """Measures of each document with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and texts with over half of
    their words in repeated three-word windows; ``kept`` also needs every rule.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures(docs, id_col, text_col).withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules))


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus by the quality rules."""
    return filter_quality(documents(spark, data_dir)).select(
        ID, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "mean_word_chars", "symbol_ratio", "stop_word_ratio", "dup_line_ratio",
        "shouted_ratio")
