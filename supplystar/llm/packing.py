"""Documents packed into training sequences of several permitted lengths.

Best fit, longest piece first: each piece goes to the open sequence that it fills best. If none has
room, the sequence length that costs least per filled place is opened. In the end every sequence is
cut down to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (2048, 4096, 8192, 16384)
#: Places that a sequence costs besides its length.
OVERHEAD = 64


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES, overhead: int = OVERHEAD) -> list[tuple[int, list[int]]]:
    """Packs pieces, given longest first: (capacity, indices of its pieces) of each sequence."""
    free: dict[int, list[int]] = defaultdict(list)  # open sequences by free places
    sizes = 0  # as bits: the numbers of free places that some open sequence has
    bins: list[tuple[int, list[int]]] = []
    to_come = sum(lengths)
    for i, length in enumerate(lengths):
        to_come -= length
        if fitting := sizes >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                sizes &= ~(1 << room)
        else:
            cost = lambda c: ((c + overhead) / max(min(c, length + to_come), 1), c)
            room, at = min((c for c in capacities if c >= length), key=cost), len(bins)
            bins.append((room, []))
        bins[at][1].append(i)
        free[room - length].append(at)
        sizes |= 1 << (room - length)
    used = [sum(lengths[i] for i in pieces) for _, pieces in bins]
    return [(min(c for c in capacities if c >= n), pieces) for n, (_, pieces) in zip(used, bins)]


def packed(documents: DataFrame, length: Column | None = None, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Sequences: sequence_id, capacity, used, and pieces (doc_id, start, length) in them.

    ``length`` says how long a document is. By default that is its number of UTF-8 bytes, as byte-level
    models read it; for others pass a column with token counts. Documents over the largest capacity are
    cut into pieces of that size and a rest. Nothing is dropped: a null or empty text is a piece of no
    length, and repeated rows and null ids are packed like any other. An empty table gives no sequences.

    Documents are dealt out by doc_id, and each task packs its share; only ids and lengths move. A share
    leaves at most a few sequences unfilled.
    """
    largest = max(capacities)
    length = F.coalesce((F.octet_length("text") if length is None else length).cast("bigint"), F.lit(0))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(largest).cast("bigint")))
    pieces = (
        documents.select("doc_id", length.alias("size")).select("doc_id", "size", starts.alias("start"))
        .select("doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(largest)).alias("length"))
        .repartition("doc_id", "start").sortWithinPartitions(F.desc("length"), "doc_id", "start")
    )

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if share is None or not share.num_rows:
            return
        ids, at, sizes = (share.column(name).to_pylist() for name in ("doc_id", "start", "length"))
        first = TaskContext.get().partitionId() << 40
        bins = pack(sizes, capacities)
        for i in range(0, len(bins), 10_000):
            rows = [
                {"sequence_id": first + i + k, "capacity": capacity, "used": sum(sizes[j] for j in some), "pieces": [{"doc_id": ids[j], "start": at[j], "length": sizes[j]} for j in some]}
                for k, (capacity, some) in enumerate(bins[i : i + 10_000])
            ]
            piece = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("sequence_id", pa.int64()), ("capacity", pa.int64()), ("used", pa.int64()), ("pieces", pa.list_(piece))]))

    return pieces.mapInArrow(sequences, "sequence_id bigint, capacity bigint, used bigint, pieces array<struct<doc_id: bigint, start: bigint, length: bigint>>")
