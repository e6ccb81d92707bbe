"""Line-first cleaning: drop bad lines, then reject documents that lost too much.

Every line is judged on its own by three kinds of rule.  *Punctuation*: prose
has sentence marks and is not littered with symbols; a long line that ends without
a mark goes on in the next one, as in text wrapped at a fixed width, and shares its marks.  *Navigation*: menu
lines are short items separated by bars or arrows; quotation marks of that
shape are none.  *Boilerplate*: phrases of cookie banners, sign-in prompts and
legal footers, in a short line or as much of a line.  Lines that fail go; a document
that loses more than ``max_loss`` of its characters is rejected.

Everything is a DataFrame expression on one row, so there is no shuffle and a
hot source costs no more than its bytes.  A null or empty text has no words
and is rejected.  Rows are judged alone: repeated rows give repeated results.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import let, words

# Sentence marks of scripts that put no space after them or have marks of their own.
OTHER_MARKS = "。！？｡।॥؟۔։።፧၊။។།"
SENTENCE_MARK = r"[.!?…:;][\p{Pe}\p{Pf}\"'*_]*(?:\s|$)"
# The break after a line of 40 or more characters that doesn't end a sentence.
WRAP = rf"\n(?<=[^\n]{{40}}\n)(?<![.!?…{OTHER_MARKS}][\p{{Pe}}\p{{Pf}}\"'*_]{{0,3}}\s{{0,2}}\n)(?=[^\n]*\S)"
WRAPPED, STAND_IN = "\x01", "\x02"
SYMBOLS = r"[#*$%&|<>]"
LITTER = r"[#*$%&|<>]|[!?]{2}"
SEPARATED = r"[|»›→•][^|»›→•]*[|»›→•]|[|»›→•]\s*$"
SEPARATORS = "|»›→•"
QUOTED = r"»[^»«]*«|«[^»«]*»|›[^›‹]*‹|‹[^›‹]*›"
# A short item before » that doesn't end like a sentence, as the end of a quotation does.
ITEM = r"[^|»›→•]{0,40}(?<![.!?…,\s\xA0])[\s\xA0]*[»›]"
NAVIGATION = (
    r"[|→•][^|»›→•]*[|»›→•]|[»›][^|»›→•]*[|→•]|[|→•]\s*$"
    rf"|[»›]{ITEM}|^{ITEM}\s*$"
)
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|all rights reserved"
    r"|enable javascript|sign in|log in|subscribe to|read more|share on|back to top|skip to content)\b"
)
# A line may hold one litter mark for each so many characters.
CHARS_PER_MARK = 20
# Boilerplate phrases condemn lines up to this length, and longer ones of which they are a tenth.
SHORT_LINE = 100


def _has_sentence_mark(paragraph: Column) -> Column:
    return paragraph.rlike(SENTENCE_MARK) | paragraph.rlike(f"[{OTHER_MARKS}]")


def _is_navigation(line: Column) -> Column:
    # Most lines hold no separator, which a plain search tells sooner than a pattern.
    separated = reduce(or_, [line.contains(c) for c in SEPARATORS])
    return separated & line.rlike(SEPARATED) & F.regexp_replace(line, QUOTED, "").rlike(NAVIGATION)


def _is_boilerplate(line: Column) -> Column:
    rest = F.length(F.regexp_replace(line, BOILERPLATE, ""))
    return line.rlike(BOILERPLATE) & ((F.length(line) <= SHORT_LINE) | (10 * rest <= 9 * F.length(line)))


def line_passes(line: Column) -> Column:
    """Whether one non-blank line of text with sentence marks reads like prose."""
    return (
        ~_is_navigation(line)
        & (F.regexp_count(line, F.lit(LITTER)) * CHARS_PER_MARK <= F.length(line))
        & ~_is_boilerplate(line)
    )


def prose_lines(text: Column) -> Column:
    """The non-blank lines that pass, in order."""
    def of_paragraph(p: Column) -> Column:
        lines = F.filter(F.split(p, WRAPPED), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.when(_has_sentence_mark(p), F.filter(lines, line_passes)).otherwise(F.array().cast("array<string>"))

    paragraphs = F.split(F.regexp_replace(F.replace(text, F.lit(WRAPPED), F.lit(STAND_IN)), WRAP, WRAPPED), "\n")
    return F.flatten(F.transform(paragraphs, of_paragraph))


def repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are told apart by a 64-bit hash first, so that most texts are done
    without sorting; where hashes repeat, the words are compared.
    """
    def covered(t: Column, by_hash: Column) -> Column:
        def same(w: Column, i: Column) -> Column:
            other = F.get(by_hash, i)
            equal = (other["hash"] == w["hash"]) & (F.slice(t, other["at"], 3) == F.slice(t, w["at"], 3))
            return F.coalesce(equal, F.lit(False))

        starts = F.sort_array(F.transform(
            F.filter(by_hash, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda a, at: F.struct(
                (at + 3).alias("end"), (a["total"] + at + 3 - F.greatest(at, a["end"])).alias("total")
            ),
        )["total"]

    def count(t: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(t) - 3), lambda i: F.xxhash64(F.get(t, i), F.get(t, i + 1), F.get(t, i + 2)))
        return let(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(
                F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), (i + 1).alias("at")))),
                lambda by_hash: covered(t, by_hash),
            )),
        )

    return F.when(F.size(tokens) < 3, 0).otherwise(let(tokens, count))


def clean_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """Add word and line statistics, ``clean_text`` and the verdict ``kept``.

    A document fails the base rules with under 50 words or with over half its
    words in repeated three-word windows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        "_clean": prose_lines(body),
        "_chars": F.length(F.array_join("_lines", "")),
    })
    judged = counted.withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "clean_text": F.array_join("_clean", "\n"),
        "n_lines_removed": (F.size("_lines") - F.size("_clean")).cast("long"),
        "_left": F.length(F.array_join("_clean", "")),
    })
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("_left") >= F.col("_chars") * (1 - max_loss))
    ).drop("_words", "_lines", "_clean", "_chars", "_left")
