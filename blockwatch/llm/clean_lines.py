"""Line-first cleaning: drop bad lines, then reject documents that lose too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
# A line needs a sentence mark somewhere, in any of the usual scripts.
SENTENCE = r"[.!?:;…。！？؟।]"
# Decorated words: a word that carries two or more symbols or exclamation marks in a row.
DECORATED = r"[#*$%&|<>!?]{2,}"
# Menu separators standing between items.
SEPARATOR = r"(?<![^\x20\x09])[|»›>•·/](?![^\x20\x09])"
# Phrases of page furniture that is not part of a text.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept cookies"
               r"|enable javascript|sign up|log in|subscribe to|share on|skip to content|click here|lorem ipsum)\b")


def _words(text: Column) -> Column:
    """All words. A split at one plain character needs no regular expression."""
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _settled(verdict: Column) -> Column:
    """The same verdict, bound to the place where it is computed. Spark would otherwise copy all that
    it derives from into a filter on it, and evaluate that once more for every word."""
    return verdict & (F.spark_partition_id() >= 0)


def line_fails(line: Column) -> Column:
    """Whether a line with at least one word breaks the punctuation, navigation or boilerplate rule.

    Punctuation: no sentence mark at all, or more than one decorated word in ten. Navigation: more
    than one separator for every ten words. Boilerplate: a known phrase in a line of under 200
    characters. Words are only counted in lines that have such marks.
    """
    def frequent(pattern: str) -> Column:
        return line.rlike(pattern) & (F.regexp_count(line, F.lit(pattern)) * 10 > F.size(F.split(F.trim(line), SPACE)))

    return (~line.rlike(SENTENCE) | frequent(DECORATED) | frequent(SEPARATOR)
            | ((F.char_length(line) < 200) & line.rlike(BOILERPLATE)))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.3,
                min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Judge and clean every document in place, without a shuffle.

    Returns one row per input row: `document` (the input row as a struct, so that no column name
    can clash), `clean_text` (its text without the failing lines), the measures `n_words`,
    `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` and `n_lost_words`, `base_failed`
    and `kept`.

    A document fails at once if it has fewer than `min_words` words, or if more than
    `max_repeated` of its words lie in three-word windows that occur more than once in it. Else it
    is kept unless more than `max_lost` of its words stood in failing lines. A null text counts as
    empty: all measures 0, not kept. Lines without a word are neither judged nor counted.
    """
    step = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    step = step.withColumn("text", F.coalesce(F.col("document").getField(text), F.lit("")))
    step = step.withColumns({"words": _words(F.col("text")), "lines": F.split("text", "\n")})
    step = step.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"),
        "full": F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "windows": F.expr("""if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),
            i -> xxhash64(words[i], words[i + 1], words[i + 2])))"""),
    })
    # Most texts repeat no window; only the others need their windows sorted with positions.
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    step = step.withColumns({
        "sorted": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed)).otherwise(F.array()),
        "bad": F.filter("full", line_fails),
    })
    step = step.withColumn("repeats", F.expr("""sort_array(transform(
        filter(sorted, (w, k) -> w.h = get(sorted, k - 1).h or w.h = get(sorted, k + 1).h), w -> w.i))"""))
    step = step.withColumns({
        "n_dup_lines": (F.size("full") - F.size(F.array_distinct("full"))).cast("long"),
        # Each window start adds the words of its window that the one before it did not reach.
        "n_repeat_words": F.expr("""aggregate(repeats, named_struct('last', -3, 'n', 0L),
            (a, p) -> named_struct('last', p, 'n', a.n + least(3, p - a.last)), a -> a.n)"""),
        "n_lost_words": F.size(_words(F.array_join("bad", "\n"))).cast("long"),
        "clean_text": F.when(F.size("bad") == 0, F.col("text")).otherwise(
            F.array_join(F.filter("lines", lambda line: ~(line.rlike(r"[^\x20\x09-\x0D]") & line_fails(line))), "\n")),
    })
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return step.select("document", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "n_lost_words", _settled(failed).alias("base_failed"),
                       _settled(~failed & (F.col("n_lost_words") <= max_lost * F.col("n_words"))).alias("kept"))
