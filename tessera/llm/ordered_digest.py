"""SHA-256 of the joined texts of each group, read in order and never held whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from tessera.llm.words import in_slices


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256``: the hex checksum of a group's texts in ``order``, joined by ``separator``.

    Each group is streamed through one task, because the checksum is sequential by nature; the task keeps
    one running checksum, whatever the group's size. Null texts count as empty."""
    separator_bytes = separator.encode()
    kept = rows.select(*keys, *order, text)
    out = StructType([*rows.select(*keys).schema.fields]).add("sha256", StringType())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, running = None, None
        for batch in in_slices(batches, text):
            columns = [batch.column(name) for name in keys]
            done = []
            for *key, piece in zip(*(column.to_pylist() for column in columns), batch.column(text).to_pylist()):
                if key == group:
                    running.update(separator_bytes)
                else:
                    if running:
                        done.append((*group, running.hexdigest()))
                    group, running = key, hashlib.sha256()
                running.update((piece or "").encode())
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, column.type) for values, column in zip(zip(*done), [*columns, pa.array([], pa.string())])],
                    [*keys, "sha256"])
            types = [column.type for column in columns]
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in
                                              zip([*group, running.hexdigest()], [*types, pa.string()])], [*keys, "sha256"])

    return (kept.repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInArrow(digest, out))
