"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs either spare junk in one source or punish the style of another. Here every
document gets a few ratios; mergeable quantile sketches of those ratios per (language, source)
give an upper fence for each; documents beyond any fence of their own group are rejected.
All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.storage import stored
from txnrisk.llm.text import SHINGLE_WORDS, bound, window_hashes, words
from txnrisk.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Ratio -> least distance of its fence from the group's median, for groups whose lower half hardly varies.
RATIOS = {
    "symbols_per_word": 0.25,
    "duplicate_line_share": 0.3,
    "punctuation_share": 0.05,
    "capital_share": 0.05,
    "word_length": 1.5,
}
#: Fence: median + SPREADS * (median - 10th percentile). The lower half alone sets the spread, so
#: junk in up to half of a group does not move it.
SPREADS = 18.0
#: At this many documents, a group's own fence and the mean of its language weigh the same; so do a language's mean and
#: that of all documents.
EVEN_WEIGHT = 10


def _repeated_words(tokens: Column) -> Column:
    """Words covered by windows that occur at least twice in the text."""
    size = SHINGLE_WORDS

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions,
            lambda x, k: F.least(F.lit(size), F.coalesce(F.get(positions, k + 1) - x, F.lit(size))),
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated_positions(ordered: Column) -> Column:
        same = lambda x, k: x["h"] == F.get(ordered, k)["h"]
        marked = F.transform(
            ordered, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])
        )
        return F.sort_array(F.array_compact(marked))

    def from_windows(hashes: Column) -> Column:
        ordered = F.sort_array(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bound(bound(ordered, repeated_positions), covered)
        )

    return bound(window_hashes(tokens), from_windows)


def text_measures(text: Column) -> Column:
    """Struct of whole-text counts: words, their characters, symbols, lines, repeats, letters."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long")
            .alias("n_dup_lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}\p{N}]+", ""))).alias(
                "n_alphanumeric"
            ),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        )

    return bound(words(text), measures)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.nullif(F.col(whole).cast("double"), F.lit(0.0))


def _fences(sketched: DataFrame) -> DataFrame:
    """Replace each ratio's sketch by its upper fence, or null if no document has the ratio."""
    at = lambda name, q: F.expr(f"kll_sketch_get_quantile_double({name}, {q}D)")
    return sketched.withColumns(
        {
            name: F.when(
                F.expr(f"kll_sketch_get_n_double({name})") > 0,
                at(name, 0.5) + F.greatest(SPREADS * (at(name, 0.5) - at(name, 0.1)), F.lit(least)),
            )
            for name, least in RATIOS.items()
        }
    )


def adaptive_fences(measured: DataFrame) -> DataFrame:
    """One row per (language, source): the upper fence of every ratio.

    Each task sketches its part of every group, and the partial sketches merge into one per group. The fewer documents
    a group has, the more its fence follows the mean fence of its language's documents, and a rare language's follows
    that of all documents.
    """
    own = stored(
        _fences(
            measured.where(F.col("n_words") >= MIN_WORDS)
            .groupBy("lang_key", "source_key")
            .agg(F.count("*").alias("n"), *(F.expr(f"kll_sketch_agg_double({r})").alias(r) for r in RATIOS))
        ),
        "quality-fences",
    )
    n = F.col("n")
    means = lambda name: [F.sum("n").alias(f"{name}_n"), *((F.sum(n * F.col(r)) / F.sum(F.when(F.col(r).isNotNull(), n))).alias(f"{name}_{r}") for r in RATIOS)]
    wider = own.groupBy("lang_key").agg(*means("lang")).join(F.broadcast(own.agg(*means("all"))))

    def blend(fence: Column, count: Column, other: Column) -> Column:
        return F.coalesce((count * fence + EVEN_WEIGHT * other) / (count + EVEN_WEIGHT), other)

    return own.join(wider, "lang_key").select(
        "lang_key",
        "source_key",
        *(blend(F.col(r), n, blend(F.col(f"lang_{r}"), F.col("lang_n"), F.col(f"all_{r}"))).alias(f"max_{r}") for r in RATIOS),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict per row of ``docs`` (doc_id, text, lang, source; others are ignored).

    ``base_failed``: fewer than ten words, or over a fifth of the words in repeated five-word
    windows. ``kept``: not ``base_failed`` and no ratio beyond its group's fence. Null and empty
    texts have zero counts and fail; null languages and sources form groups of their own; repeated
    rows are judged alike, one result row each.
    """
    measured = stored(
        docs.select("doc_id", "lang", "source", text_measures(F.col("text")).alias("m"))
        .select(
            "doc_id",
            F.to_json(F.struct("lang")).alias("lang_key"),
            F.to_json(F.struct("source")).alias("source_key"),
            "m.*",
        )
        .withColumns(
            {
                "symbols_per_word": _share("n_symbols", "n_words"),
                # Two lines more, so that one repeat in a text of a few lines weighs little.
                "duplicate_line_share": F.col("n_dup_lines") / (F.col("n_lines") + 2.0),
                "punctuation_share": 1.0 - _share("n_alphanumeric", "word_chars"),
                "capital_share": _share("n_capitals", "n_alphanumeric"),
                "word_length": _share("word_chars", "n_words"),
            }
        ),
        "quality-measures",
    )
    beyond = reduce(
        lambda a, b: a | b,
        (F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in RATIOS),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.join(adaptive_fences(measured), ["lang_key", "source_key"], "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~beyond).alias("kept"),
        *RATIOS,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
