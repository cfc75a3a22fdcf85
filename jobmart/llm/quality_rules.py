"""Quality rules for documents: a table of thresholds compiled into Spark expressions.

Each document is measured (length, symbols, stop words, repeated lines and
passages) and each rule of the table bounds one measure. Everything is built-in
Spark SQL over the row's own arrays: no user functions, no shuffle, and time in
proportion to a text's length, up to the sorting of repeated passages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.corpus import read_corpus

#: Frequent short words of English, French, German and Spanish prose.
STOP_WORDS = (
    "the of and to in is that for it was with as on be at by this are or an from not "
    "de la le les et des en un une du que est pour qui dans par sur au "
    "der die und das den von zu mit sich dem ist im nicht ein eine auf für "
    "el los las y con para se del es no su al lo como"
)


#: Tags of the languages that the stop words cover.
PROSE_LANGS = ("en", "fr", "de", "es")


@dataclass(frozen=True)
class Rule:
    """A measure with its bounds; texts of fewer than ``min_words`` words pass.

    A rule with ``langs`` judges only documents tagged with one of them: bounds
    on words that suit one language reject good prose in another.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0
    langs: tuple[str, ...] = ()


#: Documents that every threshold table rejects: too short, or a third of repeated passages.
BASE_RULES = (Rule("n_words", low=20), Rule("repeat_word_percent", high=30))
#: Bounds that prose keeps with room to spare.
RULES = (
    Rule("mean_word_chars", low=2.5, high=15.0, langs=PROSE_LANGS),
    Rule("symbol_ratio", high=0.05),
    Rule("stop_word_ratio", low=0.02, min_words=50, langs=PROSE_LANGS),
    Rule("dup_line_ratio", high=0.5),
)

_BLANKS = r"'\t\n\u000B\u000C\r'"
_WINDOW = 8


def failed(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured document breaks, in the order of the table."""
    broken = []
    for rule in rules:
        value, out = F.col(rule.measure), F.lit(False)
        if rule.low is not None:
            out = out | (value < rule.low)
        if rule.high is not None:
            out = out | (value > rule.high)
        out = out & (F.col("n_words") >= rule.min_words)
        if rule.langs:
            out = out & F.col("lang").isin(*rule.langs)
        broken.append(F.when(out, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str | None = None) -> DataFrame:
    """(doc_id, lang, counts and ratios) of every row; a null text has no words.

    ``n_repeat_words`` counts the words in passages of eight words that occur
    twice or more in the text, their first occurrence included. Passages are
    compared by 64-bit hashes. Ratios of a text without words are 0.
    """
    window = ", ".join(f"get(hashes, i + {k})" for k in range(_WINDOW))
    stop_words = ", ".join(f"'{x}'" for x in dict.fromkeys(STOP_WORDS.split()))
    blank = F.expr(f"translate(text, {_BLANKS}, '     ')")
    return (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
            (F.col(lang) if lang else F.lit(None)).cast("string").alias("lang"),
        )
        .withColumns(
            {
                "words": F.array_remove(F.split(blank, " "), ""),
                "lines": F.expr(rf"filter(split(text, '\n'), x -> trim(translate(x, {_BLANKS}, '     ')) != '')"),
                "n_symbols": F.expr("length(text) - length(translate(text, '#*$%&|<>', ''))").cast("bigint"),
            }
        )
        .select(
            "doc_id",
            "lang",
            "n_symbols",
            F.size("words").cast("bigint").alias("n_words"),
            F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.expr(f"size(filter(words, x -> x IN ({stop_words})))").alias("n_stop_words"),
            F.expr("transform(words, x -> xxhash64(x))").alias("hashes"),
        )
        # Each step is a column of its own: inside a lambda it would run again for every element.
        .withColumn(
            "windows",
            F.expr(
                f"""CASE WHEN size(hashes) < {_WINDOW} THEN array()
                ELSE transform(sequence(0, size(hashes) - {_WINDOW}), i -> xxhash64({window})) END"""
            ),
        )
        .withColumn(
            "ranked",
            F.expr(
                """CASE WHEN size(array_distinct(windows)) = size(windows) THEN array()
                ELSE sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i))) END"""
            ),
        )
        .withColumn(
            "places",
            F.expr(
                """sort_array(transform(
                  filter(ranked, (x, k) -> x.h = get(ranked, k - 1).h OR x.h = get(ranked, k + 1).h), x -> x.i))"""
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.expr(
                f"""aggregate(transform(places, (p, k) -> least({_WINDOW}, coalesce(get(places, k + 1) - p, {_WINDOW}))),
                0L, (total, x) -> total + x)"""
            ),
        )
        .drop("hashes", "windows", "ranked", "places")
        .withColumns(
            {
                "repeat_word_percent": _ratio(100 * F.col("n_repeat_words"), "n_words"),
                "mean_word_chars": _ratio(F.col("word_chars"), "n_words"),
                "symbol_ratio": _ratio(F.col("n_symbols"), "word_chars"),
                "stop_word_ratio": _ratio(F.col("n_stop_words"), "n_words"),
                "dup_line_ratio": _ratio(F.col("n_dup_lines"), "n_lines"),
            }
        )
    )


def _ratio(part: Column, whole: str) -> Column:
    return F.when(F.col(whole) > 0, part / F.col(whole)).otherwise(0.0)


def apply_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str | None = None,
) -> DataFrame:
    """Measures of every row with ``base_failed``, ``kept`` and the names of the broken rules.

    ``lang`` names the column with language tags. Where it is null, or no
    column is named, rules for some languages aren't applied.
    Repeated rows are judged alike, a null doc_id stays null, other columns
    are left out, and an empty table gives no rows.
    """
    # Always true, but no constant to the optimizer, which would else copy all measures into a filter on a verdict.
    measured = F.spark_partition_id() >= 0
    return (
        measure(docs, doc_id, text, lang)
        .withColumn("broken", failed(BASE_RULES + rules))
        .withColumn("base_failed", measured & (F.size(failed(BASE_RULES)) > 0))
        .withColumn("kept", measured & (F.size("broken") == 0))
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_rules(read_corpus(spark, root), lang="lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken",
    )
