"""Quality rules: repetition, and distance of a text's statistics from its language.

A text is described by two histograms: its characters by class, and its
function words. Each language's reference holds the median share of every bin
among its documents in the corpus, which a few bad documents don't move. The Jensen-Shannon distance to the nearest language
shows texts that are no prose: tables, shouting, strings of signs, word lists.
Short texts have unsteady histograms, so each comparison has a minimum length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import stored

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "with",
    "der", "die", "und", "zu", "den", "das", "von", "ist", "nicht", "ein", "eine", "auf",
    "le", "la", "de", "et", "les", "des", "un", "une", "du", "est", "dans", "que",
    "el", "los", "y", "en", "las", "por", "con", "para", "se", "no", "su", "al",
]
#: Character classes by regular expression; what is in none of them counts as small letters.
CHARACTER_CLASSES = {
    "capital": r"\p{Lu}",
    "digit": r"\p{N}",
    "mark": r"[.,;:!?'\"()\-]",
    "sign": r"[^\p{L}\p{N}\s.,;:!?'\"()\-]",
    "space": r"\s",
}
_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 8


def _base(docs: DataFrame) -> DataFrame:
    """Words and repetition counts of every text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.select("doc_id", text.alias("text"), lines.alias("lines"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    # each step refers to the one before several times, so Spark keeps them apart and works each out once
    out = out.withColumn("windows", F.when(F.size("words") > _WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - _WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, _WINDOW)))))
    out = out.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("sorted", k)["h"] == x["h"], F.lit(False))
    starts = F.array_sort(F.transform(F.filter("sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-_WINDOW).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(_WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return out.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _profiles(base: DataFrame) -> DataFrame:
    """Counts for both histograms of every text."""
    classes = [F.regexp_count("text", F.lit(c)) for c in CHARACTER_CLASSES.values()]
    # each function word becomes one letter, so that counting it is a text replacement
    letters = [chr(0x100 + i) for i in range(len(FUNCTION_WORDS))]
    code = F.create_map(*[F.lit(x) for pair in zip(FUNCTION_WORDS, letters) for x in pair])
    coded = F.array_join(F.transform(F.filter("words", lambda w: w.isin(FUNCTION_WORDS)), lambda w: code[w]), "")
    out = base.select("*", F.length("text").alias("n"), F.array(*classes).alias("c"), coded.alias("coded"))
    found = [F.length("coded") - F.length(F.replace("coded", F.lit(x), F.lit(""))) for x in letters]
    small = F.col("n") - F.aggregate("c", F.lit(0), lambda a, x: a + x)
    out = out.withColumns({"characters": F.concat("c", F.array(small)),
                           "function_words": F.array(*found, F.col("n_words").cast("int") - F.length("coded"))})
    return out.drop("text", "words", "n", "c", "coded")


def _shares(counts: Column) -> Column:
    """An array of counts as shares of their sum."""
    total = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    return F.transform(F.arrays_zip(counts.alias("x"), F.array_repeat(total, F.size(counts)).alias("total")),
                       lambda z: F.when(z["total"] > 0, z["x"] / z["total"]).otherwise(0.0))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of shares."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def quality_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                  max_characters: float = 0.15, character_words: int = 30,
                  max_function_words: float = 0.29, function_word_words: int = 100) -> DataFrame:
    """Judge every text by repetition and by its distance from known languages.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, which only names the
    references. Returns per row ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``character_distance``, ``function_word_distance`` (both to the nearest
    language, null without a reference) and ``kept``. Null and empty texts
    have no words and fail the base rules. The histograms count from
    ``character_words`` and ``function_word_words`` words on, and the limit for
    characters, ``max_characters``, is wider by 0.3 / sqrt(words), as the
    histograms of short texts scatter that much. Languages are a few rows, so their
    references come to the driver and back as constants.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = docs.select("doc_id", "text", "lang")
    own = _profiles(_base(rows.select(F.struct("doc_id", "lang").alias("doc_id"), "text")))
    rows = stored(own.withColumn("base_failed", failed), "rule-profiles").withColumns(
        {c: _shares(F.col(c)) for c in ("characters", "function_words")})
    middle = [F.array(*[F.percentile_approx(F.get(c, F.lit(i)), 0.5, 1000) for i in range(n)]).alias(c)
              for c, n in (("characters", len(CHARACTER_CLASSES) + 1), ("function_words", len(FUNCTION_WORDS) + 1))]
    references = (rows.filter((F.col("n_words") >= function_word_words) & ~F.col("base_failed") & F.col("doc_id.lang").isNotNull())
                  .groupBy("doc_id.lang").agg(*middle).orderBy("lang").collect())

    def nearest(column: str) -> Column:
        distances = [jensen_shannon(F.col(column), F.array(*[F.lit(x / (sum(r[column]) or 1)) for x in r[column]]))
                     for r in references]
        return F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")

    judged = rows.withColumns({"character_distance": nearest("characters"), "function_word_distance": nearest("function_words")})
    far = (((F.col("n_words") >= character_words) & (F.col("character_distance") > max_characters + 0.3 / F.sqrt("n_words")))
           | ((F.col("n_words") >= function_word_words) & (F.col("function_word_distance") > max_function_words)))
    return judged.select(
        F.col("doc_id.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "character_distance", "function_word_distance",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"))
