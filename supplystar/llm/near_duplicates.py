"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles under one hash function, and its sketch the k smallest
values. Documents with equal sets are merged first. The others meet in inverted lists: one list for
each run of three neighbouring values in a sketch. Two sets with a similarity of 0.8 or more share
such runs (sets within one sketch always do), while texts that share only a passage seldom do.

A list may hold a third of the corpus, most of it copies of one text, so its members are not all
paired with each other. Each list names a few hubs, the members found in the most and longest lists,
and pairs every member with those. That joins nearly all of a group; members of a list that are still
in different groups are then paired with each other, so that no link is missed.

A list's members bring their set sizes and 1,024 bits each, where every shingle flips one bit. Two sets
differ in at least as many shingles as they differ in bits, so most pairs that are not similar enough are
never made. The union of two sketches estimates the similarity of the others and drops the hopeless ones;
exact similarity on the full sets, taken from the texts again, confirms the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplystar.llm.components import components
from supplystar.llm.stored import Stored
from supplystar.llm.words import mix, slices, text_bytes, words_of

SKETCH = 32
#: 64-bit words of the bits that a document's shingles flip.
FLIPS = 16
HUBS = 8
#: Members of a list that one join key holds; longer lists are spread over several.
SHARE = 2_000
#: Pairs that one task confirms. A table of pairs is small, but their texts and the work are not.
PAIRS_A_TASK = 20_000
#: Shingles that such a task remembers between batches.
KNOWN_SHINGLES = 4 << 20
#: Estimates below this are four standard errors under a similarity of 0.8.
LEAST_ESTIMATE = 0.5


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as ascending hashes. A text of fewer words is one shingle."""
    found = words_of(*text_bytes(texts))
    n = len(found.hash)
    joined = found.hash[: max(n - words + 1, 0)].copy()
    for i in range(1, words):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + found.hash[i : n - words + 1 + i]
    joined = mix(joined).view(np.int64)
    for first, last in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        if last - first >= words:
            ordered = np.sort(joined[first : last - words + 1])
            yield ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]
        elif last > first:
            short = np.uint64(last - first)
            for value in found.hash[first:last]:
                short = mix(short ^ value)
            yield np.array([short]).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _sketches(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, keys, sketches, flips = [], [], [], []
        for values in shingle_sets(batch.column("text"), words):
            sizes.append(len(values))
            scattered = mix(values.view(np.uint64))
            keys.append(np.array([scattered.sum(), np.bitwise_xor.reduce(mix(scattered))], np.uint64).tobytes())
            sketches.append(values[:SKETCH])
            flips.append(np.packbits(np.bincount(values & (64 * FLIPS - 1), minlength=64 * FLIPS) & 1).view(np.int64))
        ends = np.cumsum([0, *map(len, sketches)], dtype=np.int32)
        flat = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
        bits = np.concatenate(flips) if flips else np.zeros(0, np.int64)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(bits) + 1, FLIPS, dtype=np.int32)), pa.array(bits))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), *lists],
            names=["doc_id", "n_shingles", "set_key", "sketch", "bits"],
        )


def _confirmed(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sets: dict[int, np.ndarray] = {}  # a document is in many pairs, but its text is read once
    for whole in batches:
        for batch in slices(iter([whole]), "text_a"):
            a, b = batch.column("a"), batch.column("b")
            for ids, texts in ((a, batch.column("text_a")), (b, batch.column("text_b"))):
                new = {doc: row for row, doc in enumerate(ids.to_pylist()) if doc not in sets}
                sets.update(zip(new, shingle_sets(texts.take(pa.array(new.values(), pa.int64())), words)))
            linked = []
            for one, other in zip(a.to_pylist(), b.to_pylist()):
                both = np.concatenate((sets[one], sets[other]))
                both.sort()
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= percent * (len(both) - common))
            kept = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(kept), b.filter(kept)], names=["a", "b"])
            if sum(map(len, sets.values())) > KNOWN_SHINGLES:
                sets.clear()


def _list_entries(sets: DataFrame) -> DataFrame:
    """The inverted lists: a row (set, run) for every run of values in a document's sketch."""
    value = lambda i: F.col("sketch")[i]
    triples = F.transform(F.sequence(F.lit(2), F.size("sketch") - 1), lambda i: F.xxhash64(value(i - 2), value(i - 1), value(i)))
    pairs = F.transform(F.sequence(F.lit(1), F.size("sketch") - 1), lambda i: F.xxhash64(value(i - 1), value(i)))
    nothing = F.array().cast("array<bigint>")
    # Of sets of four and five shingles that differ in one, some share a run of two only.
    runs = F.concat(F.when(F.size("sketch") >= 3, triples).otherwise(nothing), F.when(F.size("sketch").between(2, 5), pairs).otherwise(nothing))
    return sets.select(F.xxhash64("set_key").alias("set"), F.explode(F.array_distinct(runs)).alias("run"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-copies: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of word shingles have a Jaccard similarity of
    ``percent`` hundredths or more. ``component_id`` is the smallest doc_id that links lead to, the
    document's own included, and ``kept`` marks that document.

    Only ``doc_id`` and ``text`` are read, whatever else the table holds. A null or empty text and
    one of white space have no shingles and are linked with nothing. Rows that repeat a doc_id give
    one row each, and are grouped as copies if their texts are. A null doc_id is its own component.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession
    store = Stored(spark, "near-duplicates")
    documents = documents.select("doc_id", "text")
    rows = store.keep(documents.mapInArrow(
        lambda batches: _sketches(shingle_words, batches),
        "doc_id bigint, n_shingles bigint, set_key binary, sketch array<bigint>, bits array<bigint>",
    ))
    known = rows.where("n_shingles > 0 and doc_id is not null")
    sets = store.keep(known.groupBy("set_key", "n_shingles").agg(F.min(F.struct("doc_id", "sketch", "bits")).alias("first"))
                      .select("set_key", "n_shingles", "first.*"))
    links = store.keep(_links(documents, sets, shingle_words, percent, store))
    groups = components(links, store)
    named = store.keep(sets.join(groups, sets.doc_id == groups.node, "left")
                       .select("set_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
    return (
        rows.join(named, ["set_key", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _side(x: str, of: str = "") -> list[Column]:
    return [F.col(f"{of}doc_id").alias(x), *[F.col(f"{of}{name}").alias(f"{name}_{x}") for name in ("n", "bits")]]


def _possible(percent: int) -> Column:
    """Whether two sets may be similar enough, by their sizes and flipped bits."""
    both = F.col("n_a") + F.col("n_b")
    overlap = F.ceil(both * percent / (100 + percent) - 1e-6)
    flipped = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(FLIPS)), F.lit(0))
    return (F.least("n_a", "n_b") >= overlap) & (flipped <= both - 2 * overlap)


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, estimate) of the pairs whose sketches allow the similarity asked for."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", (shared / F.size(union)).alias("estimate")).where(F.col("estimate") >= LEAST_ESTIMATE * percent / 80)


def _between_groups(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int, store: Stored) -> DataFrame:
    """Promising pairs (a, b) that share a list but not a group.

    The largest group of a list is not paired within itself, so a list costs as many comparisons as
    members outside that group times members.
    """
    placed = members.join(groups, members.doc_id == groups.node, "left").select("run", "doc_id", "n", "bits", F.coalesce("component", "doc_id").alias("group"))
    counts = placed.groupBy("run", "group").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("run").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    placed = store.keep(placed.join(mixed.select("run", "main", F.floor(F.col("n") / SHARE).alias("last")), "run"))
    side = lambda x: [*_side(x), F.col("group").alias(f"group_{x}")]
    outside = placed.where("group != main").select("run", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("part"), *side("a"))
    everyone = placed.select("run", F.pmod(F.xxhash64("doc_id"), F.col("last") + 1).alias("part"), "main", *side("b"))
    pairs = outside.join(everyone, ["run", "part"]).where("group_a != group_b and (group_b = main or a < b)").where(_possible(percent))
    pairs = store.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return _promising(pairs, sets, percent).select("a", "b")


def _links(documents: DataFrame, sets: DataFrame, shingle_words: int, percent: int, store: Stored) -> DataFrame:
    """Confirmed links (a, b) between documents with different sets, enough to connect each group.

    First every document is compared with its likeliest hub only. What these links join needs no more
    comparing. Then come the other pairs with hubs between two groups, and last all other pairs between
    two groups.
    """
    members = _list_entries(sets)
    lists = members.groupBy("run").agg(F.count("*").alias("members")).where("members > 1")
    # Most runs are in one text only, so the bits are fetched for the members that are left.
    owners = sets.select(F.xxhash64("set_key").alias("set"), "doc_id", F.col("n_shingles").alias("n"), "bits")
    members = store.keep(members.join(lists, "run").join(owners, "set").drop("set"))
    weights = members.groupBy("doc_id").agg(F.round(F.sum(F.log("members")), 6).alias("weight"))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))
    best = F.struct("weight", (-F.col("doc_id")).alias("last"), "doc_id", "n", "bits")
    hubs = members.join(weights, "doc_id").groupBy("run").agg(F.array(*[F.max(F.when(slot == i, best)) for i in range(HUBS)]).alias("hubs"))
    hubs = hubs.select("run", F.explode(F.filter("hubs", lambda h: h.isNotNull())).alias("hub")).select("run", *_side("b", "hub."))
    pairs = members.select("run", *_side("a")).join(hubs, "run").where("a != b").where(_possible(percent))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = store.keep(_promising(pairs, sets, percent))

    def confirmed(some: DataFrame) -> DataFrame:
        ends = some.select(F.col("a").alias("doc_id")).union(some.select("b")).distinct()
        texts = documents.join(ends, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
        spread = some.select("a", "b").repartition(some.count() // PAIRS_A_TASK + 1)
        return spread.join(text("a"), "a").join(text("b"), "b").mapInArrow(
            lambda batches: _confirmed(shingle_words, percent, batches), "a bigint, b bigint")

    likeliest = lambda x, y: pairs.groupBy(x).agg(F.max(F.struct("estimate", F.col(y).alias("other"))).alias("m")).select(F.least(x, "m.other").alias("a"), F.greatest(x, "m.other").alias("b"))
    first = store.keep(confirmed(store.keep(likeliest("a", "b").union(likeliest("b", "a")).distinct())))
    groups = components(first, store)
    group = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}"))
    apart = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    others = store.keep(pairs.join(group("a"), "a", "left").join(group("b"), "b", "left").where(apart).select("a", "b"))
    links = store.keep(first.union(confirmed(others)))
    missing = _between_groups(members, sets, components(links, store), percent, store)
    return links.union(confirmed(store.keep(missing.join(pairs, ["a", "b"], "left_anti"))))
