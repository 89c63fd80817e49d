"""Language identification by compression.

For each language a Zstandard dictionary is made of plain sample text.  A text
compresses best with the dictionary of its own language, since that one holds
most of its words.  Long texts are compressed in pieces, each with a fresh
start, so that the dictionary counts to the end and not only until the text
has become its own dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
PIECE_BYTES = 2048


def sample_texts(labelled: DataFrame, text_col: str, lang_col: str, texts_per_language: int,
                 max_languages: int, dictionary_bytes: int) -> dict[str, bytes]:
    """Draw sample text for each language: a bounded, repeatable sample of its distinct texts.

    Of a long text the first ``PIECE_BYTES`` characters are taken.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    found = known.groupBy(lang_col).agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(text_col)))
    rows = found.limit(max_languages + 1).collect()
    counts, texts = {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in texts.items()
                           for x in (k, min(1.0, texts_per_language / n))])
    drawn = F.pmod(F.xxhash64(text_col), F.lit(1 << 30)) / float(1 << 30)
    rows = (known.where(drawn < share[F.col(lang_col)])
            .select(F.col(lang_col).alias("lang"),
                    F.lower(F.substring(text_col, 1, PIECE_BYTES)).alias("text"))
            .distinct().orderBy(F.xxhash64("text"), "text", "lang")
            .limit(2 * texts_per_language * len(counts)).collect())
    # the most frequent language first: it wins ties
    out = dict.fromkeys(sorted(counts, key=lambda k: (-counts[k], k)), b"")
    for row in rows:
        out[row["lang"]] += row["text"].encode() + b"\n"
    return {k: v[:dictionary_bytes] for k, v in out.items()}


class Compressors:
    """Sizes of a text when compressed with each language's dictionary.

    Matches count from three bytes on, so that word endings tell languages
    apart in texts that share few whole words with a dictionary.
    """

    def __init__(self, samples: dict[str, bytes]):
        self.languages = list(samples)
        settings = zstandard.ZstdCompressionParameters(
            compression_level=3, min_match=3, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=False, write_checksum=False)
        self._compressors = []
        for sample in samples.values():
            raw = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(compression_params=settings)
            self._compressors.append(zstandard.ZstdCompressor(
                compression_params=settings, dict_data=raw))

    def sizes(self, text: bytes) -> np.ndarray:
        pieces = [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        return np.array([sum(len(c.compress(p)) for p in pieces) for c in self._compressors])

    def best(self, text: str | None) -> tuple[str, float]:
        """The language whose dictionary suits ``text`` best, and by what share it beats the second."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        sizes = self.sizes(text.lower().encode())
        best = int(np.argmin(sizes))
        second = np.delete(sizes, best).min(initial=np.iinfo(np.int64).max)
        return self.languages[best], float(1 - sizes[best] / second)


def identify_languages(docs: DataFrame, labelled: DataFrame,
                       text_col: str = "text", lang_col: str = "lang", min_margin: float = 0.002,
                       texts_per_language: int = 100, dictionary_bytes: int = 1 << 16,
                       max_languages: int = 500) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row of ``docs``.

    Dictionaries are made from a sample of the texts of ``labelled`` that have
    a language: about ``texts_per_language`` different texts each (the beginnings
    of long ones), at most ``dictionary_bytes`` in all.  ``score`` is the share by which the best
    dictionary beats the second best (1 if there is only one), and a text is
    accepted if that reaches ``min_margin``.  A text that is null or has no
    letter is ``und`` with score 0 and never accepted, and so is every text if
    no language was learned.  Of equally good languages the more frequent one
    is chosen, with score 0.  Case is ignored, and nothing but the text enters
    a prediction.  Columns of ``docs`` with the new names are replaced.
    """
    samples = sample_texts(labelled, text_col, lang_col, texts_per_language, max_languages,
                           dictionary_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    kept = docs.drop("lang_pred", "score", "accepted")
    place = kept.columns.index(text_col)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = Compressors(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                found = [models.best(text) for text in rows.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([x[0] for x in found], pa.string()),
                     pa.array([x[1] for x in found], pa.float64())], [*rows.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema.fields]).add("lang_pred", "string").add("score", "double")
    return kept.mapInArrow(classify, schema).withColumn(
        "accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_margin))
