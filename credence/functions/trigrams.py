"""Three-byte pieces of UTF-8 texts, as numbers below 2^24.

A text that holds a term holds all of the term's trigrams, so trigrams narrow a search down before the
terms themselves are compared. Terms shorter than three bytes have none.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python workers get this module's functions with their tasks and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_TRIGRAMS = 1 << 24
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """A text column in runs of rows of about ``SLICE_BYTES``, each with its first row. The trigrams of a text
    take many times its size, so long columns are worked through in such runs. A text is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    borders = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for first, last in zip([0, *borders.tolist()], [*borders.tolist(), len(texts)]):
        yield first, texts[first:last]


def trigrams_by_row(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a text column and their trigrams, repeats included; ``wanted`` has True for each
    trigram to look for. NULL has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    places = np.arange(len(codes)) if wanted is None else np.flatnonzero(wanted[codes])
    ends = offsets - offsets[0]
    rows = np.searchsorted(ends, places, side="right") - 1
    within = places + 2 < ends[rows + 1]
    return rows[within], codes[places[within]]


def trigrams(text: Column, wanted: np.ndarray | None = None) -> Column:
    """The distinct trigrams of each text as an array, all or only the ``wanted`` numbers."""
    packed = None if wanted is None else np.packbits(np.isin(np.arange(N_TRIGRAMS), wanted))

    @F.arrow_udf("array<int>")
    def find(texts: pa.Array) -> pa.Array:
        flags = None if packed is None else np.unpackbits(packed).view(bool)
        pairs = []
        for first, part in text_slices(texts):
            rows, codes = trigrams_by_row(part, flags)
            pairs.append(np.unique((rows + first).astype(np.int64) << 24 | codes))
        pairs = np.concatenate(pairs)
        ends = np.searchsorted(pairs >> 24, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(ends.astype(np.int32), (pairs & (N_TRIGRAMS - 1)).astype(np.int32))

    return find(text)
