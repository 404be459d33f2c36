"""Removing lines that recur across documents, by log templates.

A long line found in two documents was copied; short ones must recur in many
documents to count as boilerplate. So must lines that differ
only in their values (numbers, addresses, links): with the values generalised
they have one template. Words that differ are text, not values, and a template
needs more words than values, so table rows, bare numbers and links only go
where the very same line stands elsewhere. A recurring line or template stays in
the document with the smallest ``doc_id`` that has it and goes from all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.shared import stored

#: A whole token that is one value: a link or address, a short code with a digit, or a number with its signs.
#: Several values joined by separators, and text written without spaces, are none.
_VALUE = (r"(?<!\S)(?:(?=\S*?(?:@|://))[!-~]++|(?=\S*?\d)[!-~&&[^,;|]]{1,40}+[,;|]?+|(?=\S*?\d)[^\s\p{L}]{1,40}+)(?!\S)")
_FIELD = "<*>"
#: The start of a word, as opposed to a value or a sign.
_WORD = r"(?<!\S)[^\s\p{L}]*+\p{L}"
#: Words that a template has at least.
_LEAST_WORDS = 3
#: Characters from which on an equal line is a copy, not a phrase that two authors may both write.
LONG = 100


def line_keys(text: Column) -> Column:
    """For each line of ``text`` a hash of the line and of its template.

    The line's hash is in ``long`` or ``same`` by its length. Blank lines have
    none, and ``like``, the template's, is null where no value can be generalised.
    """
    general = F.when(text.rlike(r"[\d@]|://"), F.regexp_replace(text, _VALUE, _FIELD)).otherwise(text)

    def keys(line: Column, template: Column) -> Column:
        fields = (F.length(template) - F.length(F.replace(template, F.lit(_FIELD), F.lit("")))) / len(_FIELD)
        words = F.regexp_count(template, F.lit(_WORD))
        own = F.trim(line)
        return F.struct(F.when(F.length(own) >= LONG, F.xxhash64(own)).alias("long"),
                        F.when(F.length(own).between(1, LONG - 1), F.xxhash64(own)).alias("same"),
                        F.when((line != template) & (words >= _LEAST_WORDS) & (words > fields),
                               F.xxhash64(F.trim(template), F.lit(_FIELD))).alias("like"))

    return F.zip_with(F.split(text, "\n"), F.split(general, "\n"), keys)


def _marked(docs: DataFrame, min_docs: int) -> tuple[DataFrame, str]:
    """``docs`` with one more column: the lines left, their number before, and how many were dropped."""
    keys = line_keys(F.col("text"))
    seen = stored(docs.select("doc_id", F.array_distinct(keys["long"]).alias("long"),
                              F.array_distinct(F.concat(keys["same"], keys["like"])).alias("short"))
                  .filter("doc_id is not null"), "line-templates")
    sides = F.explode(F.array(F.struct(F.lit(min(2, min_docs)).alias("least"), F.col("long").alias("keys")),
                              F.struct(F.lit(min_docs).alias("least"), F.col("short").alias("keys"))))
    lines = (seen.select("doc_id", sides.alias("side")).select("doc_id", "side.least", F.explode("side.keys").alias("key"))
             .filter("key is not null"))
    recurring = stored(lines.groupBy("key", "least").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
                       .filter("n >= least").select("key", "first_id"), "line-recurring")
    drops = stored(lines.join(recurring, "key").filter("doc_id <> first_id").groupBy("doc_id")
                   .agg(F.collect_set("key").alias("drops")), "line-drops")
    name = "lines"
    while name in docs.columns or name == "drops":
        name += "_"
    left, right = docs.alias("d"), drops.alias("r")
    both = left.join(right, F.col("d.doc_id") == F.col("r.doc_id"), "left")
    text, gone = F.col("d.text"), F.col("r.drops")
    pairs = F.arrays_zip(F.split(text, "\n").alias("line"), line_keys(text).alias("keys"))

    def stays(pair: Column) -> Column:
        own = F.coalesce(pair["keys"]["long"], pair["keys"]["same"])
        return ~(F.coalesce(F.array_contains(gone, own), F.lit(False))
                 | F.coalesce(F.array_contains(gone, pair["keys"]["like"]), F.lit(False)))

    kept = F.when(gone.isNotNull(), F.filter(pairs, stays))
    return both.select("d.*", F.struct(F.size(F.split(text, "\n")).alias("total"), kept["line"].alias("kept")).alias(name)), name


def recurring_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Clean every text and say what went.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row:
    ``doc_id``, ``text`` without the dropped lines, ``n_lines`` (before) and
    ``n_dropped``. Lines of ``LONG`` characters go from the second document on,
    shorter ones and templates if ``min_docs`` documents have them. A null text stays null with 0 lines. Blank lines are never
    dropped. Rows with a null ``doc_id`` are left as they are and don't count;
    other rows count one document each, also if they repeat an id.
    """
    marked, name = _marked(docs.select("doc_id", "text"), min_docs)
    total, kept = F.col(f"{name}.total"), F.col(f"{name}.kept")
    return marked.select(
        "doc_id", F.coalesce(F.array_join(kept, "\n"), "text").alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(total).cast("long").alias("n_lines"),
        F.coalesce(total - F.size(F.when(kept.isNotNull(), kept)), F.lit(0)).cast("long").alias("n_dropped"))


def without_recurring_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` with all its columns, without recurring lines.

    Documents of which nothing but white space is left are removed: all their
    lines, or lines of their templates, stand in other documents. ``n_chars``, if there, follows the text.
    """
    marked, name = _marked(docs, min_docs)
    kept = F.col(f"{name}.kept")
    text = F.coalesce(F.array_join(kept, "\n"), "text")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(kept.isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)
    return (marked.filter(kept.isNull() | F.array_join(kept, "").rlike(r"\S"))
            .select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns]))
