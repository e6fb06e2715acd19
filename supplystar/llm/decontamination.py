"""Benchmark passages inside documents, found by Wu-Manber search over words.

The patterns are all windows of 13 consecutive words of the benchmark's items. For every pair of
neighbouring words a table says how far a window may move on before a pattern can end there, so most
of a document is skipped. Where the shift is zero, the patterns that end with that pair are looked up
by their first words, and comparing all their words, each by a 64-bit hash, confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.stored import Stored
from supplystar.llm.words import PUNCTUATION, Words, mix, slices, text_bytes, words_of

WINDOW = 13
#: Benchmark text searched for at a time; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 8 << 20
SHIFTS = 1 << 22


@dataclass
class Patterns:
    """All patterns of one length in words, with their tables."""

    length: int
    #: By hash of two neighbouring words: how many words the search may move on.
    shift: np.ndarray
    #: Ascending bucket of each pattern, from the hashes of its first and last two words.
    bucket: np.ndarray
    #: By pattern, in the same order: its words' hashes, and its item.
    words: np.ndarray
    item: np.ndarray


def _blocks(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each word with the one before it, or of the word alone if patterns have one word."""
    if length == 1 or not len(hashes):
        return mix(hashes)
    return mix(hashes + np.uint64(3) * np.concatenate((np.zeros(1, np.uint64), hashes[:-1])))


def build_patterns(items: list[tuple[int, str | None]]) -> list[Patterns]:
    """Tables for the windows of (item_id, text). An item of fewer words than a window is one pattern."""
    found = words_of(*text_bytes(pa.array([text for _, text in items], pa.string())), PUNCTUATION)
    ids, sizes = np.array([item for item, _ in items], np.int64), np.diff(found.bounds)
    tables = []
    for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
        rows = np.flatnonzero(np.minimum(sizes, WINDOW) == length)
        first = np.concatenate([np.arange(found.bounds[row], found.bounds[row + 1] - length + 1) for row in rows])
        blocks, width = _blocks(found.hash, length), min(length, 2)
        shift = np.full(SHIFTS, length - width + 1, np.int8)
        for i in range(width - 1, length):
            np.minimum.at(shift, blocks[first + i] % np.uint64(SHIFTS), np.int8(length - 1 - i))
        bucket = mix(blocks[first + width - 1]) + blocks[first + length - 1]
        order = np.argsort(bucket)
        words = found.hash[first[order][:, None] + np.arange(length)]
        tables.append(Patterns(length, shift, bucket[order], words, ids[found.row[first[order]]]))
    return tables


def find(table: Patterns, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the item of every occurrence. All rows of a slice are searched side by side."""
    blocks, width, firsts, items = _blocks(found.hash, table.length), min(table.length, 2), [], []
    at, end = found.bounds[:-1] + table.length - 1, found.bounds[1:]
    while len(at):
        at, end = at[at < end], end[at < end]
        move = table.shift[blocks[at] % np.uint64(SHIFTS)]
        first = at[move == 0] - table.length + 1
        wanted = mix(blocks[first + width - 1]) + blocks[first + table.length - 1]
        low, high = np.searchsorted(table.bucket, wanted), np.searchsorted(table.bucket, wanted, side="right")
        count = high - low
        first = np.repeat(first, count)
        pattern = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        same = (found.hash[first[:, None] + np.arange(table.length)] == table.words[pattern]).all(axis=1)
        firsts.append(first[same])
        items.append(table.item[pattern[same]])
        at = at + np.maximum(move, 1)
    return np.concatenate([np.zeros(0, np.int64), *firsts]), np.concatenate([np.zeros(0, np.int64), *items])


def _search(tables: list[Patterns], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        found = words_of(data, offsets, PUNCTUATION)
        change = np.zeros(len(found.hash) + 1, np.int64)
        items: list[set[int]] = [set() for _ in range(batch.num_rows)]
        for table in tables:
            first, owners = find(table, found)
            np.add.at(change, first, 1)
            np.add.at(change, first + table.length, -1)
            for row, item in zip(found.row[first].tolist(), owners.tolist()):
                items[row].add(item)
        hit = np.cumsum(change[:-1]) > 0
        spans: list[list[dict[str, int]]] = [[] for _ in items]
        for row in [row for row, some in enumerate(items) if some]:
            inside = np.flatnonzero(hit[found.bounds[row] : found.bounds[row + 1]])
            runs = np.split(inside, np.flatnonzero(np.diff(inside) > 1) + 1)
            spans[row] = [{"first": int(run[0]), "last": int(run[-1])} for run in runs]
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns("text").columns, pa.array(np.diff(found.bounds), pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
             pa.array([sorted(x) for x in items], pa.list_(pa.int64()))],
            names=[*batch.drop_columns("text").schema.names, "n_words", "spans", "items"],
        )


FOUND = "n_words bigint, spans array<struct<first: bigint, last: bigint>>, items array<bigint>"


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, spans (first and last word of each stretch found) and items of every document.

    Words are runs of letters, digits and non-ASCII characters, compared without regard to ASCII case.
    A null or empty text has no words, on either side. An item that repeats counts once; one without an
    item_id is left out. Repeated documents and null doc_ids give a row each. Other columns are not
    read. An empty benchmark gives no spans, and an empty documents table an empty result.

    The benchmark is read in blocks of BLOCK_BYTES, and each block searches all documents.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("item_id is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    if blocks == 1:
        return _found(documents, items)
    store = Stored(spark, "benchmark-passages")
    text_key = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    parts = store.keep(_found(text_key, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == 0)))
    for block in range(1, blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        parts = parts.union(store.keep(_found(text_key, part)))
    # Rows alike in doc_id and text have come out alike from every block; they stay as many as they were.
    positions = F.array_sort(F.array_distinct(F.flatten(F.collect_list(_positions()))))
    merged = parts.groupBy("doc_id", "text_key", "n_words").agg(
        F.count("*").alias("rows"), positions.alias("hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    spans = F.transform("hit", lambda i: F.struct(i.alias("first"), i.alias("last")))
    copies = F.explode(F.sequence(F.lit(1), (F.col("rows") / blocks).cast("int")))
    return merged.select("doc_id", "n_words", spans.alias("spans"), "items", copies.alias("copy")).drop("copy")


def _positions():
    return F.flatten(F.transform("spans", lambda span: F.sequence(span["first"], span["last"])))


def _found(documents: DataFrame, items: DataFrame) -> DataFrame:
    tables = documents.sparkSession.sparkContext.broadcast(build_patterns([(row[0], row[1]) for row in sorted(items.collect(), key=str)]))
    carried = "".join(f"{name} {kind}, " for name, kind in documents.drop("text").dtypes)
    return documents.mapInArrow(lambda batches: _search(tables.value, batches), carried + FOUND)


def contamination(documents: DataFrame, benchmark: DataFrame, least_percent: int = 5) -> DataFrame:
    """doc_id, n_words, n_hit (words inside found passages), n_items, items_sha256 and contaminated.

    A document is contaminated when ``least_percent`` hundredths of its words or more were found.
    ``items_sha256`` is the digest of the found item_ids, sorted as strings and joined by commas.
    Odd rows are treated as in ``benchmark_passages``.
    """
    found = benchmark_passages(documents, benchmark)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["last"] - span["first"] + 1)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return (
        found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))
    )
