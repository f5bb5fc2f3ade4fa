"""Document quality rules whose limits follow the data instead of fixed cutoffs.

Each measure of a text (share of symbols, of capitals, of repeated words, ...)
gets an upper limit per language and source, read from quantile sketches of
that group.  Sketches are small and mergeable: the quantiles of a source are
blended with those of its whole language, whose sketch is merged from those of
the sources.  The more documents a source has, the more its own count, but
they never lift its limit above that of the language: otherwise a source full
of bad documents would set the limit that lets them pass.  Everything is
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import SPACE_PATTERN, filter_documents, stored, table

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"

#: Measure and the least spread assumed for it, so that a uniform group tolerates small differences.
MEASURES = {
    "symbol_share": 0.05,
    "upper_share": 0.08,
    "shout_share": 0.05,
    "repeat_share": 0.08,
    "dup_line_share": 0.10,
    "mean_word": 1.5,
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Words of ``_words`` in windows of eight that the text holds at least twice.

    Window hashes are sorted with their positions only in texts where some
    hash repeats; each repeated window then adds the words that the next one
    does not cover.
    """
    size = F.size("_words")
    window = lambda i: F.xxhash64(F.slice("_words", i, WINDOW_WORDS))
    df = df.withColumn("_windows", F.when(
        size >= WINDOW_WORDS, F.transform(F.sequence(F.lit(1), size - (WINDOW_WORDS - 1)), window)))
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(pairs))).drop("_windows")
    near = lambda i: F.get("_sorted", i)["h"]
    again = lambda x, i: F.coalesce(near(i - 1) == x["h"], F.lit(False)) | F.coalesce(near(i + 1) == x["h"], F.lit(False))
    df = df.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", again), lambda x: x["i"]))).drop("_sorted")
    added = F.transform("_starts", lambda p, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("_starts", i + 1) - p, F.lit(WINDOW_WORDS))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_starts")


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts of the whole ``text`` and the shares built on them.

    A NULL, empty or blank text has zero everywhere.  Input columns with the
    added names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop(*_COUNTS, *MEASURES, "_words", "_lines")
    docs = docs.withColumns({
        "_words": F.array_remove(F.split(text, SPACE_PATTERN), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "_shout": F.regexp_count(text, F.lit("!")),
    })
    docs = _repeated_words(docs).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_n_lines": F.size("_lines"),
    }).drop("_words", "_lines")
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return docs.withColumns({
        "symbol_share": share("n_symbols", "n_words"),
        "upper_share": share("_upper", "word_chars"),
        "shout_share": share("_shout", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "_n_lines"),
        "mean_word": share("word_chars", "n_words"),
    }).drop("_upper", "_shout", "_n_lines")


def _group(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(f"_{name}")


def adaptive_limits(measured: DataFrame, spread: float = 4.0, even_rows: int = 200) -> DataFrame:
    """Per ``_lang`` and ``_source``: the upper limit of each measure, as ``max_<measure>``.

    The limit lies ``spread`` quartile distances above the upper quartile, and
    at most at the limit of the language.  The quartiles of a source with
    ``even_rows`` documents count as much as those of its language.
    """
    sketches = measured.groupBy(_group("lang"), _group("source")).agg(
        F.count(F.lit(1)).alias("_n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    by_lang = sketches.groupBy("_lang").agg(*(F.kll_merge_agg_double(m).alias(f"_all_{m}") for m in MEASURES))
    own = F.col("_n") / (F.col("_n") + even_rows)
    quantile = lambda m, at: F.kll_sketch_get_quantile_double(F.col(m), F.lit(at))
    blended = lambda m, at: own * quantile(m, at) + (1 - own) * quantile(f"_all_{m}", at)

    def limit(quartile, m: str, least: float) -> Column:
        return quartile(m, 0.75) + spread * F.greatest(quartile(m, 0.75) - quartile(m, 0.25), F.lit(least))

    return stored(sketches.join(by_lang, "_lang").select("_lang", "_source", *(
        F.least(limit(blended, m, least), limit(quantile, f"_all_{m}", least)).alias(f"max_{m}")
        for m, least in MEASURES.items())))


def judge_quality(measured: DataFrame, spread: float = 4.0, even_rows: int = 200) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document fails the base rules with under 20 words or over 30 percent
    repeated words; otherwise it is kept unless a measure exceeds its group's
    limit.  NULL and empty languages or sources form one group.  The measured
    rows are written once, so that limits and verdicts see the same values.
    """
    measured = stored(measured)
    limits = adaptive_limits(measured, spread, even_rows)
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"max_{m}"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.withColumns({"_lang": _group("lang"), "_source": _group("source")})
        .join(limits, ["_lang", "_source"])
        .withColumns({"base_failed": failed, "kept": ~failed & within})
        .select(*measured.columns, "base_failed", "kept")
    )


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep; their columns stay as they are."""
    return filter_documents(docs, ("lang", "source", "text"), lambda own: judge_quality(measure_quality(own)).where("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge_quality(measure_quality(docs).drop("text")).select(
        "doc_id", *_COUNTS, "base_failed", "kept", *MEASURES)
