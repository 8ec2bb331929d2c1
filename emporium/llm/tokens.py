"""Encode texts as pieces of a vocabulary, and decode them again.

Unigram segmentation: of all ways to cut a text into pieces, the one with the highest sum
of log scores, found by the Viterbi search over a double-array trie in the `sentencepiece`
library. White space is a marker inside pieces, and what no piece covers is written as
bytes. A marker that stands in the text itself is escaped first, so that every text can be
restored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

ROWS_TOGETHER = 200
#: The library's sign for white space, and a character for private use that escapes it and itself.
MARKER, ESCAPE = "\u2581", "\ue000"


def _escaped(text: str) -> str:
    return text.replace(ESCAPE, ESCAPE + "0").replace(MARKER, ESCAPE + "1")


def _restored(text: str) -> str:
    return re.sub(ESCAPE + "([01])", lambda m: MARKER if m[1] == "1" else ESCAPE, text) if ESCAPE in text else text


@lru_cache(maxsize=2)
def unigram_processor(model_file: str) -> SentencePieceProcessor:
    """A unigram encoder over the pieces of a model file.

    Pieces of a merge model are scored by rank only; by Zipf's law their frequency is about
    one over the rank, so the log score is minus the log of the rank.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        total = math.log(math.log(len(model.pieces)) + 0.6)
        for piece in model.pieces:
            if piece.type == piece.NORMAL:
                piece.score = -math.log(1 - piece.score) - total
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Adds `pieces`, the piece ids of `text`; null for a null text, none for an empty one.

    Every executor reads the model file. Columns of that name are replaced.
    """
    return _with_column(documents, "text", "pieces", ArrayType(IntegerType()), model_file, lambda p: lambda texts: p.encode([_escaped(t) for t in texts]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds `decoded`, the text of the ids in `pieces`; null for null."""
    return _with_column(encoded, "pieces", "decoded", StringType(), model_file, lambda p: lambda ids: [_restored(t) for t in p.decode(ids)])


def _with_column(table: DataFrame, source: str, name: str, kind: DataType, model_file: str, method) -> DataFrame:
    table = table.drop(name)
    at = table.columns.index(source)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = method(unigram_processor(model_file))
        for batch in batches:
            for first in range(0, len(batch), ROWS_TOGETHER):
                part = batch.slice(first, ROWS_TOGETHER)
                values = part.column(at).to_pylist()
                found = iter(apply([v for v in values if v is not None]) if any(v is not None for v in values) else [])
                column = pa.array([None if v is None else next(found) for v in values], to_arrow_type(kind))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, name])

    schema = StructType([*table.schema.fields, StructField(name, kind)])
    return table.mapInArrow(convert, schema)

