"""Which shingles of each document occur in other documents too, rarest first.

A corpus has about as many shingles as words, and most occur once. Rather than one row
for each, documents travel in blocks: a block sends every bucket of the hash space one
row with its packed shingles, the bucket counts them, and only those that more than one
document has return to their block. Buckets grow in number with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from emporium.llm.wordhash import WordHasher, distinct, mix, shingles

#: A block holds about so much text, and documents that two bytes can number.
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 50_000
#: Shingles for each bucket.
BUCKET_SHINGLES = 2 << 20
#: Bits of a set's parity sketch.
SKETCH_BITS = 1024

_PACKED = pa.schema(
    [("bucket", pa.int64()), ("block", pa.int64())]
    + [(name, pa.binary()) for name in ("number", "low", "high", "ids", "sizes", "marks")]
)
_COUNTED = pa.schema(
    [("block", pa.int64())] + [(name, pa.binary()) for name in ("number", "shared", "holders", "ids", "sizes", "marks")]
)
_LONGS = pa.list_(pa.int64())
_SETS = pa.schema(
    [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("mark", pa.int64())]
    + [(name, _LONGS) for name in ("shared", "holders", "sketch")]
)
_MARKS = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_shingles", "mark")])

#: Ids, set sizes, set hashes, and the shingles of one set after the other.
Sets = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def set_marks(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, mark) of documents (doc_id, text); equal sets have equal marks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sizes, marks, _ in _sets(batch, width):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, sizes, marks.view(np.int64))], schema=_MARKS)

    return documents.select("doc_id", "text").mapInArrow(read, from_arrow_schema(_MARKS))


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[Sets]:
    """The shingle sets of (doc_id, text), block by block; a null text has no shingles."""
    hasher = WordHasher()
    texts = batch.column(1).cast(pa.large_string()).fill_null("")
    ids = batch.column(0).to_numpy()
    for first, last in _parts(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        found, bounds = shingles(*hasher.words(texts[first:last]), width)
        sets = [distinct(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        marks = np.array([np.bitwise_xor.reduce(mix(x)) for x in sets], dtype=np.uint64)
        yield ids[first:last], np.array([len(x) for x in sets], dtype=np.int64), marks, np.concatenate(sets)


def _parts(weights: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose weights add up to about `most`; a heavier row stands alone."""
    ends, first = np.cumsum(weights), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = min(max(first + 1, int(np.searchsorted(ends, before + most))), first + BLOCK_ROWS, len(ends))
        yield first, last
        first = last


def shared_shingles(documents: DataFrame, width: int, percent: int, n_shingles: int) -> DataFrame:
    """(doc_id, n_shingles, mark, shared, holders, sketch), one row per document (doc_id, text).

    The argument `n_shingles` is about how many shingles all documents have together. Rows must
    come in the same order when a task is repeated, as a block is known by its place.
    `shared` holds the shingles that other documents have too, those with the fewest
    holders first, and `holders` their numbers of documents. Both, and the sketch, are
    null where less than `percent` of the document's shingles are shared: no other set
    can then be that similar to it. `mark` is a hash of the whole set. A bit of the sketch
    says whether the shared shingles that fall on it are odd in number, so two sketches
    differ in at most as many bits as their sets differ in shared shingles.
    """
    n_buckets = n_shingles // BUCKET_SHINGLES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for ids, sizes, marks, found in _sets(batch, width):
                number = np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)
                bucket = (found >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
                order = np.argsort(bucket.astype(np.uint16) if n_buckets < 65536 else bucket, kind="stable")
                found, number, bucket = found[order], number[order], bucket[order]
                cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(found)]
                rows = [
                    {
                        "bucket": int(bucket[a]),
                        "block": block,
                        "number": number[a:b].tobytes(),
                        "low": found[a:b].astype(np.uint32).tobytes(),
                        "high": (found[a:b] >> np.uint64(32)).astype(np.uint16).tobytes(),
                    }
                    for a, b in zip(cuts[:-1], cuts[1:], strict=True)
                    if b > a
                ]
                about = {"ids": ids.tobytes(), "sizes": sizes.tobytes(), "marks": marks.tobytes()}
                rows.append({"bucket": block % n_buckets, "block": block} | about)
                yield pa.RecordBatch.from_pylist(rows, _PACKED)
                block += 1

    def count(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        column = rows.to_pydict()
        low = np.frombuffer(b"".join(x or b"" for x in column["low"]), np.uint32)
        high = np.frombuffer(b"".join(x or b"" for x in column["high"]), np.uint16)
        value = high.astype(np.uint64) << np.uint64(32) | low
        order = np.argsort(value)
        value = value[order]
        starts = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else order
        times = np.diff(np.append(starts, len(value)))
        holders = np.empty(len(value), np.uint32)
        holders[order] = np.repeat(times, times)
        value = mix((np.uint64(key[0].as_py() & 0xFFFF) << np.uint64(48)) | high.astype(np.uint64) << np.uint64(32) | low)
        out, first = [], 0
        for block, packed, *about in zip(*(column[c] for c in ("block", "number", "ids", "sizes", "marks")), strict=True):
            number = np.frombuffer(packed or b"", np.uint16)
            last = first + len(number)
            held = holders[first:last] > 1
            if held.any() or about[0] is not None:
                found = (number[held], value[first:last][held], holders[first:last][held])
                out.append(dict(zip(_COUNTED.names, (block, *(x.tobytes() for x in found), *about), strict=True)))
            first = last
        return pa.Table.from_pylist(out, _COUNTED)

    def gather(rows: pa.Table) -> pa.Table:
        column = {name: b"".join(x for x in rows[name].to_pylist() if x) for name in _COUNTED.names[1:]}
        ids, sizes, marks = (np.frombuffer(column[name], np.int64) for name in ("ids", "sizes", "marks"))
        number = np.frombuffer(column["number"], np.uint16)
        found, holders = np.frombuffer(column["shared"], np.uint64), np.frombuffer(column["holders"], np.uint32)
        counts = np.bincount(number, minlength=len(ids))
        able = (100 * counts >= percent * sizes) & (sizes > 0)
        keep = able[number]
        number, found, holders = number[keep], found[keep], holders[keep]
        order = np.lexsort((found, holders, number))
        odd = np.bincount(
            (np.cumsum(able) - 1)[number] * SKETCH_BITS + (found % np.uint64(SKETCH_BITS)).astype(np.int64),
            minlength=int(able.sum()) * SKETCH_BITS,
        )
        sketch = np.packbits((odd & 1).astype(np.uint8)).view(np.int64)
        lists = (found[order].view(np.int64), counts), (holders[order].astype(np.int64), counts)
        lists += ((sketch, np.full(len(ids), SKETCH_BITS // 64)),)
        arrays = [pa.array(x) for x in (ids, sizes, marks)]
        for values, lengths in lists:
            offsets = np.concatenate([[0], np.cumsum(np.where(able, lengths, 0))]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(offsets, values, mask=pa.array(~able)))
        return pa.Table.from_arrays(arrays, schema=_SETS)

    packed = documents.select("doc_id", "text").mapInArrow(pack, from_arrow_schema(_PACKED))
    counted = packed.groupBy("bucket").applyInArrow(count, from_arrow_schema(_COUNTED))
    return counted.groupBy("block").applyInArrow(gather, from_arrow_schema(_SETS))
