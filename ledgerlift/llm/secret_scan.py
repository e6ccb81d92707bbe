r"""Secret scan: fixed patterns plus two character Markov models.

The patterns find assignments (``password = ...``), access keys and long
hexadecimal strings.  For secrets without such a shape, two first-order Markov
models of characters are trained from labelled strings: one on random
strings, one on ordinary words and names, also those with dates, counters and
UUIDs.  A string of 12 or more characters that isn't a plain word is reported when
its log-likelihood ratio, per character, says random.

All work is DataFrame expressions.  Match positions come from marking the
matches in the text and adding up the lengths of the pieces.  Time grows with the
length of a text and the number of its spans, not with their square.  Positions
count code points, the end is exclusive.  A null text is an empty text and has no
spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import let

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
# Pattern, its fixed start for a cheap first look, the group measured, and the least length.
PATTERNS = {
    "assign": (ASSIGN, r"(?i)passw|secret|token|api_?key", 1, 12),
    "access": (ACCESS, r"AKIA[A-Z0-9]", 0, 18),
    "hex": (HEX, r"[0-9a-f]{16}", 0, 16),
}
RANDOM = "random"
# A string of 12 or more characters, unless it is one word in lower case or capitalised.
TOKEN = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{12})(?![A-Za-z]?[a-z]{0,30}(?![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]+"
)
# Characters of the models; a character outside them counts as the last one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
MARK, STAND_IN = "\x01", "\x02"
BLOCK = 256
# Parts of names with digits, with most letters at their ends.
NAME_WORDS = (
    "archiv backup build club config copy data diff disk draft file graph index item menu model music photo quiz report "
    "server status version view wiki"
).split()
# Characters of a piece of text that is cut without looking at the text before it.
CHUNK = 4096


def _marked_pieces(text: Column, pattern: str) -> Column:
    """The text cut at the matches: pieces 1, 3, 5... (from 0) are the matches."""
    return F.split(F.regexp_replace(F.translate(text, MARK, STAND_IN), f"({pattern})", f"{MARK}$1{MARK}"), MARK)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, n: a + n)


def _largest(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(0))


def _with_running(values: Column, fold: Callable[[Column], Column], body: Callable) -> Column:
    """``body(before)``, where ``before(i)`` folds the values before place ``i``.

    Whole blocks are folded once, so that a place costs no more than a block.
    """
    def blocks(v: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / BLOCK).cast("int")),
                           lambda b: fold(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))

    def starts(folded: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(folded) - 1), lambda b: fold(F.slice(folded, F.lit(1), b)))

    def within(v: Column, start: Column, i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        return fold(F.array(F.get(start, block), fold(F.slice(v, block * BLOCK + 1, i % BLOCK))))

    return let(values, lambda v: let(let(blocks(v), starts), lambda start: body(lambda i: within(v, start, i))))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches, leftmost first and not overlapping, as (start, end, value)."""
    def spans(p: Column) -> Column:
        return _with_running(F.transform(p, lambda x: F.length(x)), _total, lambda before: F.transform(
            F.sequence(F.lit(1), F.size(p) - 2, F.lit(2)),
            lambda i: let(before(i), lambda start: F.struct(
                start.alias("start"), (start + F.length(F.get(p, i))).alias("end"),
                (F.regexp_extract(F.get(p, i), pattern, group) if group else F.get(p, i)).alias("value"),
            )),
        ))

    return let(_marked_pieces(text, pattern), lambda p: F.when(F.size(p) >= 3, spans(p)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>")))


def _found(text: Column, kind: str) -> Column:
    pattern, hint, group, least = PATTERNS[kind]
    return F.when(
        text.rlike(hint), F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    ).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def base_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one array of (start, end, value) for each fixed pattern."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({f"_{kind}": _found(body, kind) for kind in PATTERNS})


def ordinary_name(word: Column, seed: Column) -> Column:
    """A name with digits as people and programs give them, made of a word and a number."""
    n = F.pmod(seed, F.lit(10**9))
    at = F.timestamp_seconds(n)
    kinds = [
        F.concat(F.date_format(at, "yyyy-MM-dd_"), word, F.lit("_"), F.lpad(n.cast("string"), 8, "0")),
        F.concat(F.upper(F.left(word, F.lit(3))), F.date_format(at, "_yyyyMMdd_HHmmss_"), (n % 10000).cast("string")),
        F.regexp_replace(F.md5(seed.cast("string")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        F.concat(word, (n % 10000).cast("string")),
        F.concat(F.date_format(at, "/yyyy/MM/dd/"), word, F.lit("-"), (n % 100).cast("string")),
        F.concat(F.upper(word), F.lit("-"), (n % 10000).cast("string")),
        F.concat(F.lower(word), F.initcap(word), F.initcap(word), (n % 10).cast("string")),
        F.concat(F.upper(F.left(word, F.lit(4))), F.initcap(word), F.lit("/"), word),
    ]
    chosen = F.when(n % len(kinds) == 0, kinds[0])
    for i, kind in enumerate(kinds[1:], 1):
        chosen = chosen.when(n % len(kinds) == i, kind)
    return chosen


def labelled_strings(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", rows: int = 20000, made: int = 10000,
) -> DataFrame:
    """Training strings: words of about ``rows`` documents, and ``made`` random strings and as many names with digits.

    The words, and identifiers made of them, are ordinary like the names.
    """
    n = docs.count()
    unit = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / (1 << 30)
    plain = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(r"[A-Za-z]+(?:[_-][A-Za-z]+)*"), F.lit(0))
    ids = docs.sparkSession.range(made)
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    word = F.get(F.array(*map(F.lit, NAME_WORDS)), (F.col("id") % len(NAME_WORDS)).cast("int"))
    parts = (
        (docs.where(unit < min(1.0, rows / max(1, n))).select(F.explode(plain).alias("value")), False),
        (ids.select(ordinary_name(word, F.xxhash64("id")).alias("value")), False),
        (ids.select(F.translate(F.base64(digest), "=", "").alias("value")), True),
    )
    words, names, randoms = (values.withColumn("random", F.lit(label)) for values, label in parts)
    return words.unionByName(names).unionByName(randoms)


def _code(char: Column) -> Column:
    """Place of a character in the alphabet, from 0; unknown ones share the last."""
    return F.when(F.instr(F.lit(ALPHABET), char) > 0, F.instr(F.lit(ALPHABET), char) - 1).otherwise(len(ALPHABET) - 1)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios random : ordinary of every pair of characters.

    ``samples`` has ``value`` and ``random``.  Each different string is taken apart
    once; at most one row for each pair comes to the driver.  Counts start at one
    half, so a model without samples is even.
    """
    size = len(ALPHABET)
    different = samples.where(F.length("value") > 1).groupBy("random", "value").agg(F.count("*").alias("n"))
    pairs = different.select("random", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: _code(F.substring(F.col("value"), i, F.lit(1))) * size
        + _code(F.substring(F.col("value"), i + 1, F.lit(1))),
    )).alias("pair"))
    counts = {True: [0.5] * size * size, False: [0.5] * size * size}
    for row in pairs.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row["random"]][row["pair"]] += row["n"]

    def chance(of: list[float]) -> list[float]:
        return [n / sum(of[i - i % size:i - i % size + size]) for i, n in enumerate(of)]

    return [math.log(p / q) for p, q in zip(chance(counts[True]), chance(counts[False]), strict=True)]


def ratio(value: Column, model: Sequence[float]) -> Column:
    """Mean log-likelihood ratio over the character pairs of a string."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    size = len(ALPHABET)
    return F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
        lambda a, i: a + F.get(
            table, _code(F.substring(value, i, F.lit(1))) * size + _code(F.substring(value, i + 1, F.lit(1)))),
    ) / (F.length(value) - 1)


def _without_overlaps(spans: Column) -> Column:
    """Sorted spans less the random ones that share characters with a fixed one."""
    def stays(before: Callable[[Column], Column]) -> Callable[[Column, Column], Column]:
        def test(s: Column, i: Column) -> Column:
            after = F.get(spans, i + 1)
            reached = F.coalesce((after["kind"] != RANDOM) & (after["start"] < s["end"]), F.lit(False))
            return (s["kind"] != RANDOM) | ((before(i) <= s["start"]) & ~reached)
        return test

    ends = F.transform(spans, lambda s: F.when(s["kind"] == RANDOM, 0).otherwise(s["end"]))
    return _with_running(ends, _largest, lambda before: F.filter(spans, stays(before)))


def scan_secrets(docs: DataFrame, model: Sequence[float], text: str = "text", least_ratio: float = 1.0) -> DataFrame:
    """Add ``n_<kind>`` for each fixed pattern, ``base_spans`` and ``spans``.

    Both are arrays of (start, rank, end, kind) in order; ``spans`` also has
    the tokens that the models call random and that no fixed span overlaps.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    no_spans = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def ranked(found: Column, kind: str, rank: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    out = base_spans(docs, text)
    out = out.withColumn("base_spans", F.array_sort(F.concat(
        no_spans, *(ranked(F.col(f"_{kind}"), kind, i) for i, kind in enumerate(PATTERNS)))))
    likely = F.filter(matches(body, TOKEN), lambda m: ratio(m["value"], model) >= least_ratio)
    found = F.array_sort(F.concat("base_spans", ranked(likely, RANDOM, len(PATTERNS))))
    out = out.withColumn("_spans", F.when(body.rlike(TOKEN), let(found, _without_overlaps)).otherwise(F.col("base_spans")))
    return out.withColumns({
        **{f"n_{kind}": F.size(f"_{kind}").cast("long") for kind in PATTERNS},
        "spans": F.col("_spans"),
    }).drop("_spans", *(f"_{kind}" for kind in PATTERNS))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text", spans: str = "spans", instead: str = "[secret]") -> DataFrame:
    """Replace every span by ``instead``; overlapping spans count as one."""
    body = F.coalesce(F.col(text), F.lit(""))

    def between(chunks: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(x / CHUNK).cast("int") for x in (start, end))
        near = F.substring(F.get(chunks, first), start % CHUNK + 1, end - start)
        middle = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        rest = F.substring(F.coalesce(F.get(chunks, last), F.lit("")), F.lit(1), end % CHUNK)
        return F.when(start == end, "").when(first == last, near).otherwise(F.concat(near, middle, rest))

    def cut(chunks: Column) -> Column:
        def parts(before: Callable[[Column], Column]) -> Column:
            kept = F.transform(F.col(spans), lambda s, i: let(before(i), lambda end: F.when(s["start"] < end, "").otherwise(
                F.concat(between(chunks, end, s["start"]), F.lit(instead)))))
            return F.concat(F.array_join(kept, ""), let(
                before(F.size(spans)), lambda end: between(chunks, end, F.length(body))))

        return _with_running(F.transform(F.col(spans), lambda s: s["end"]), _largest, parts)

    chunks = F.regexp_extract_all(body, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return docs.withColumn(text, F.when(F.size(spans) > 0, let(chunks, cut)).otherwise(F.col(text)))
