"""Language identification by compression.

Each language has a raw-content dictionary for zstandard, made of text in that
language.  A text is compressed once with each dictionary; the language whose
dictionary makes it smallest is the answer.  When the runner-up is nearly as
good the answer is rejected.

The dictionaries come from a bounded sample of labelled rows.  Texts are
lower-cased and reduced to their letters, and long ones are compressed in
blocks, so that the dictionary and not the text's own start is what helps.
Repeated rows get equal answers.  A null text, or one without letters, is
``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.common import with_fields

UNKNOWN = "und"
LETTER, NOT_LETTERS = regex.compile(r"\p{L}"), regex.compile(r"[^\p{L}\p{M}]+")
LEVEL = 9


def letters(text: str | None) -> str:
    """Lower-case words of letters and their marks, one space between them; empty without any letter."""
    return NOT_LETTERS.sub(" ", text.lower()).strip() if text and LETTER.search(text) else ""


def _equal_parts(texts: list[bytes], room: int) -> list[bytes]:
    """The start of every text, so that all fit; what short texts leave free goes to longer ones."""
    parts = [b""] * len(texts)
    for left, i in zip(range(len(texts), 0, -1), sorted(range(len(texts)), key=lambda i: len(texts[i]))):
        parts[i] = texts[i][:max(0, room // left - 1)]
        room -= len(parts[i]) + 1
    return parts


def train(
    labelled: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
    rows_per_language: int = 300, dictionary_bytes: int = 1 << 16,
) -> dict[str, bytes]:
    """One dictionary per language from about ``rows_per_language`` rows of each.

    Rows are chosen by a hash of their id, so the choice doesn't depend on how
    the table is stored.  Each row gives an equal share of the bytes, from a
    place in its text that is chosen by a hash too.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[lang]: r["count"] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return {}
    unit = F.pmod(F.xxhash64(F.lit("language"), F.col(id_col)), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(lang) == name, min(1.0, rows_per_language / n)).otherwise(share)
    each = max(200, 4 * dictionary_bytes // rows_per_language)
    places = F.greatest(F.length(text) - each + 1, F.lit(1))
    start = (F.pmod(F.xxhash64(F.lit("place"), F.col(id_col)), places) + 1).cast("int")
    chosen = known.where(unit < share).select(id_col, lang, F.substring(F.col(text), start, F.lit(each)).alias("text"))
    parts: dict[str, list[bytes]] = {}
    for row in chosen.orderBy(id_col).collect():
        parts.setdefault(row[lang], []).append(letters(row["text"]).encode())
    return {name: b" ".join(_equal_parts(texts, dictionary_bytes)) for name, texts in sorted(parts.items())}


class Classifier:
    """Sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], block: int = 8192):
        self.names, self.block, self.compressors = list(dictionaries), block, []
        for content in dictionaries.values():
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The best language and its lead: how much larger the next best is, from 0 to 1."""
        data = letters(text).encode("utf-8", "replace")
        if not data or not self.names:
            return UNKNOWN, 0.0
        blocks = [data[i:i + self.block] for i in range(0, len(data), self.block)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), n) for c, n in zip(self.compressors, self.names))
        return sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", margin: float = 0.002) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the lead) and ``accepted`` to every row.

    ``accepted`` is false for unknown texts and for leads under ``margin``.
    Columns of these names that the table already has are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    at = docs.columns.index(text)
    added = [("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(dictionaries)
        for batch in batches:
            found = [classify(t) for t in batch.column(at).to_pylist()]
            columns = [[n for n, _ in found], [s for _, s in found], [n != UNKNOWN and s >= margin for n, s in found]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, (_, t) in zip(columns, added))],
                [*batch.schema.names, *(n for n, _ in added)])

    schema = with_fields(docs.schema, ("lang_pred", "string"), ("score", "double"), ("accepted", "boolean"))
    return docs.mapInArrow(run, schema)
