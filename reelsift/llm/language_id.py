"""Language identification by compression with one zstandard dictionary for each language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsift.llm.common import map_batches, text_bytes

UNDETERMINED = "und"
# Bytes of sample text in each language's dictionary, and of the pieces that are compressed.
DICTIONARY_BYTES = 96 << 10
PIECE_BYTES = 4 << 10
# A column with more values than this has values that name no language.
LANGUAGES = 200
# Documents whose best and second-best sizes differ by less than this share are rejected.
MIN_MARGIN = 0.005


def language_samples(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES,
                     documents: int = 400) -> dict[str, bytes]:
    """Sample text for each value of ``lang``, from rows with ``text`` and ``lang``.

    The sample is bounded: of each language at most ``documents`` different texts, chosen by
    the hash of the text, and of each of them ``PIECE_BYTES`` characters in lower case from a place
    that the hash chooses, joined and cut at ``dictionary_bytes``. Rows without language or text are left out.
    Only the ``LANGUAGES`` values with most rows count as languages.
    A language with little text has a shorter sample and does not shorten the others'.
    """
    hashed = labelled.where("lang is not null and length(text) > 0").select(
        "lang", F.xxhash64("text").alias("hash"), "text")
    # Only texts with small hashes, about twice as many as wanted, need to be ranked.
    share = (hashed.groupBy("lang").agg((2.0 * documents / F.approx_count_distinct("hash")).alias("share"), F.count("*").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(LANGUAGES).select("lang", "share"))
    ranked = (hashed.select("lang", "hash").join(F.broadcast(share), "lang")
              .where(F.col("hash") / 2.0 ** 64 + 0.5 <= F.col("share")).select("lang", "hash").distinct()
              .selectExpr("lang", "hash", "row_number() over (partition by lang order by hash) as place")
              .where(F.col("place") <= documents))
    start = (1 + F.pmod("hash", F.greatest(F.length("text") - PIECE_BYTES + 1, F.lit(1)))).cast("int")
    chosen = (hashed.join(F.broadcast(ranked), ["lang", "hash"])
              .groupBy("lang", "place").agg(F.min(F.lower(F.substring(F.col("text"), start, F.lit(PIECE_BYTES)))).alias("text")))
    texts: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        texts.setdefault(row.lang, []).append((row.text or "").encode())
    return {lang: b"\n".join(parts)[:dictionary_bytes] for lang, parts in texts.items()}


def _coder(sample: bytes, level: int) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=level)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False)


def _corrections(samples: dict[str, bytes], level: int) -> dict[str, float]:
    """Factors for each language's sizes that make up for samples of unequal length.

    The longest samples, read backwards, are text in no language. How its size changes when a
    dictionary is cut to a shorter sample's length is due to the length alone.
    """
    order, factors = sorted(samples, key=lambda name: (-len(samples[name]), name)), {}
    for name in order:
        length, ratios = len(samples[name]), []
        for other in order[:4]:
            sample = samples[other]
            if len(sample) > length:
                pieces = [sample[a:a + 2048].decode(errors="ignore")[::-1].encode() for a in range(0, min(len(sample), 12 * 2048), 2048)]
                whole, cut = (sum(len(c.compress(p)) for p in pieces) for c in (_coder(sample, level), _coder(sample[:length], level)))
                ratios.append(factors[other] * whole / cut)
        factors[name] = float(np.median(ratios)) if ratios else 1.0
    return factors


def _classifier(samples: dict[str, bytes], level: int, min_margin: float):
    names, factors = sorted(samples), _corrections(samples, level)
    corrections = np.array([factors[name] for name in names])

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [_coder(samples[name], level) for name in names]
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            view, lettered = memoryview(data), batch.column(2).to_pylist()
            labels, scores, rejected = [], [], []
            for start, end, letters in zip(offsets[:-1].tolist(), offsets[1:].tolist(), lettered,
                                           strict=True):
                if not letters or not coders:
                    labels.append(UNDETERMINED)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                # Equal pieces, each compressed from the dictionary alone, let all of a long
                # text count: otherwise it would soon be compressed from itself.
                pieces = -(-(end - start) // PIECE_BYTES)
                cuts = [start + (end - start) * k // pieces for k in range(pieces + 1)]
                sizes = np.array([sum(len(c.compress(view[a:b])) for a, b in zip(cuts, cuts[1:]))
                                  for c in coders], float) * corrections
                order = np.argsort(sizes, kind="stable")
                best = sizes[order[0]]
                margin = (sizes[order[1]] - best) / sizes[order[1]] if len(sizes) > 1 else 1.0
                # Sizes as code lengths: the share of the best in 2 ** (-size / scale).
                weights = np.exp2(-(sizes - best) / max(1.0, 0.01 * best))
                labels.append(names[order[0]])
                scores.append(float(1 / weights.sum()))
                rejected.append(bool(margin < min_margin))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(rejected, pa.bool_())], ["key", "lang_pred", "score", "rejected"])

    return classify


def identify(docs: DataFrame, samples: dict[str, bytes], text: str = "text", level: int = 6,
             min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row of ``docs``.

    The whole text, in lower case, is compressed with each language's dictionary; the smallest result, corrected for
    dictionaries of unequal length, names the language. Texts without a letter (or null) get ``und`` and are rejected; so are texts
    whose two best sizes differ by less than ``min_margin``. Of equal sizes the first language
    in the alphabet wins. Columns of ``docs`` with these three names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    source = F.col(f"`{text}`")
    plain = docs.select(F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept))).alias("key"),
                        F.lower(source).alias("text"),
                        F.coalesce(source.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = f"key {plain.schema['key'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return map_batches(plain, _classifier(samples, level, min_margin), schema).select(
        *(F.col(f"key.c{i}").alias(c) for i, c in enumerate(kept)), "lang_pred", "score", "rejected")


def fold(key: str, folds: int) -> F.Column:
    """The fold of a row: the CRC-32 of its key, written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two of three folds.

    Columns: doc_id, held_out, lang_pred, score, rejected.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    samples = language_samples(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples).drop("text")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the documents whose language can be told."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = identify(rows, language_samples(docs.select("text", "lang")))
    return found.where(~F.col("rejected")).select("row.*")
