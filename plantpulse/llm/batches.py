"""Arrow batches of documents, cut into slices of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def row_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in slices that begin a new one once ``text`` has filled ``most_bytes``."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 100)
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(size, (size[at - 1] if at else 0) + most_bytes)) + 1
            yield batch.slice(at, end - at)
            at = end


def text_slices(batches: Iterator[pa.RecordBatch], most_chars: int = 2_000_000) -> Iterator[tuple[list, ...]]:
    """The columns of a few rows at a time, as lists; the last column is the text, null as the empty one.

    A slice ends once it holds ``most_chars`` characters, so long texts come a few at a time.
    """
    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            *others, text = (value.as_py() for value in row)
            rows.append((*others, text or ""))
            size += len(rows[-1][-1]) + 100  # empty rows count too
            if size >= most_chars:
                yield tuple(map(list, zip(*rows)))
                rows, size = [], 0
    if rows:
        yield tuple(map(list, zip(*rows)))


def id_types(docs: DataFrame) -> tuple[str, pa.DataType]:
    """The SQL and Arrow type of ``doc_id``: text stays text, anything else is a long."""
    return ("string", pa.string()) if docs.schema["doc_id"].dataType.simpleString() == "string" else ("long", pa.int64())
