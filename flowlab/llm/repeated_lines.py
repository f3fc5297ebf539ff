"""Removal of lines that several documents share.

Most lines occur once, so two Bloom filters come first: one for lines seen
once, one for lines seen again.  Only lines that the second filter suspects
are shuffled, to confirm the repeat and to find the first document with it.
"""
from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.llm.stored import stored

LEAST_CHARACTERS = 10
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A filter has 16 to 32 bits for each line of the collection.  It stops growing at 64 MB: beyond
# some 30 million lines more of them are suspected and shuffled, and the result stays the same.
BITS_PER_LINE = 16
SMALLEST_FILTER = 1 << 20
LARGEST_FILTER = 1 << 29
PROBES = 4
SLICE_BYTES = 1 << 17


def line_key(line: str) -> str | None:
    """What makes two lines equal; None for lines too short to count."""
    # lower() of bytes changes A-Z only
    key = line.strip(WHITE_SPACE).encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return key if len(key) >= LEAST_CHARACTERS else None


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits that stand for each hash, one row per probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([hashes + np.uint64(k) * step for k in range(PROBES)]) & np.uint64(bits - 1)


def _mark(filter_: np.ndarray, hashes: np.ndarray) -> None:
    places = _places(hashes, len(filter_) * 8).ravel()
    np.bitwise_or.at(filter_, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _marked(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = _places(hashes, len(filter_) * 8)
    return (filter_[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def _document_keys(text: str | None) -> list[str]:
    return list({k for k in map(line_key, text.split("\n")) if k is not None}) if text else []


def _hashes(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys), np.uint64, len(keys))


def _seen_again(texts: DataFrame) -> np.ndarray:
    """A Bloom filter of all lines that occur in two rows or more, and of few others."""
    lines = texts.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0] or 0
    bits = min(max(1 << (int(lines) * BITS_PER_LINE).bit_length(), SMALLEST_FILTER), LARGEST_FILTER)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            found = [_hashes(_document_keys(t.as_py())) for t in batch.column(0)]
            hashes, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            _mark(again, hashes[(counts > 1) | _marked(once, hashes)])
            _mark(once, hashes)
        for start in range(0, len(once), SLICE_BYTES):
            part = slice(start, start + SLICE_BYTES)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({
                    "start": pa.array([start], pa.int32()), "once": [zlib.compress(once[part], 1)],
                    "again": [zlib.compress(again[part], 1)]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows arrive sorted by slice; bits set by two tasks stand for lines seen again
        current, once, again = None, None, None
        for batch in batches:
            for start, more, more_again in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                more, more_again = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (more, more_again))
                if start != current:
                    if current is not None:
                        yield pa.RecordBatch.from_pydict({"start": pa.array([current], pa.int32()), "again": [again.tobytes()]})
                    current, once, again = start, more.copy(), more_again.copy()
                else:
                    again |= more_again | (once & more)
                    once |= more
        if current is not None:
            yield pa.RecordBatch.from_pydict({"start": pa.array([current], pa.int32()), "again": [again.tobytes()]})

    slices = (texts.select("text").mapInArrow(fill, "start int, once binary, again binary")
              .repartition("start").sortWithinPartitions("start").mapInArrow(merge, "start int, again binary"))
    whole = np.zeros(bits // 8, np.uint8)
    for start, again in slices.collect():
        whole[start:start + SLICE_BYTES] = np.frombuffer(again, np.uint8)
    return whole


def drop_repeated_lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each document (document, text, n_lines, n_dropped) without lines that an earlier one holds.

    ``document`` is the whole input row, whatever its columns.  A line counts
    if it has ten characters or more between white space at its ends; letter
    case is ignored.  It stays in the document with the smallest id, with all
    its repeats there.  Null texts become one empty line.  Rows that share an
    id count as one document, and rows without an id keep all their lines.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    again = documents.sparkSession.sparkContext.broadcast(_seen_again(texts))
    id_type = texts.schema["id"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests = [], []
            for row, text in enumerate(batch.column(1)):
                keys = _document_keys(text.as_py())
                for k in np.flatnonzero(_marked(again.value, _hashes(keys))) if keys else ():
                    rows.append(row)
                    digests.append(_digest(keys[k]))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())),
                                              pa.array(digests, pa.binary())], ["id", "line"])

    suspected = stored(texts.mapInArrow(suspects, f"id {id_type}, line binary"), "suspected-lines")
    repeated = (suspected.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .where("first != last").select("line", "first"))
    dropped = (suspected.join(repeated, "line").where("id != first")
               .groupBy("id").agg(F.collect_set("line").alias("lines")))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(column: pa.Array, lines: pa.Array) -> pa.Array:
        texts, counts, drops = [], [], []
        for text, gone in zip(column, lines, strict=True):
            all_lines = (text.as_py() or "").split("\n")
            gone = set(gone.as_py() or ())
            kept = [x for x in all_lines if (k := line_key(x)) is None or _digest(k) not in gone] if gone else all_lines
            texts.append("\n".join(kept))
            counts.append(len(all_lines))
            drops.append(len(all_lines) - len(kept))
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                           pa.array(drops, pa.int64())], ["text", "n_lines", "n_dropped"])

    # a filter on the result would otherwise compute it a second time, in a Python worker of its own
    without = without.asNondeterministic()
    whole = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"),
                             F.col(id_column).alias("id"))
    return (whole.join(dropped, "id", "left")
            .select("document", without(F.col("document")[text_column], F.col("lines")).alias("kept"))
            .select("document", "kept.*"))


def _digest(key: str) -> bytes:
    return hashlib.blake2b(key.encode("utf-8", "surrogatepass"), digest_size=16).digest()
