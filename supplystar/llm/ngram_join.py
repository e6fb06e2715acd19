"""Documents that share most of their word n-grams, found by vertical partitioning.

All n-grams of the corpus have one global order, that of their hashes, which is cut into fragments. Each
fragment is worked on by itself: it finds the n-grams that several texts share, marks on which of them
two texts differ, and counts their common ones. The sums over the fragments are a pair's overlap.

Most n-grams occur in one text only, and most texts have many of those. The first few fragments alone
show that such a text is like no other, so the rest is only looked at for the texts left. These three
exact bounds then leave few pairs to count:

* two similar sets share one of their rarest n-grams (prefix filter);
* an n-gram that no other text has can't be shared;
* each fragment's n-grams of a set flip bits of one word, and two sets differ in at least as many
  n-grams as they differ in bits.

A group of near-copies has a pair for every two members. To find the group, not all are needed: each
list of texts with a common n-gram is compared with its most typical members first. Then only those
pairs are left whose texts are still in different groups, and all of these are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplystar.llm.components import components
from supplystar.llm.near_duplicates import shingle_sets
from supplystar.llm.stored import Stored
from supplystar.llm.words import mix, slices

#: The highest bits of an n-gram's hash name its fragment.
FRAGMENT_BITS = 4
#: Fragments that every text is judged by. They hold more n-grams than two similar texts may differ in.
FIRST_FRAGMENTS = 5
#: Typical members that each list is compared with first.
HUBS = 4
#: Sets that a task remembers, so that copies near each other send their n-grams on once.
KNOWN_SETS = 1 << 20


def _set_id(values: np.ndarray) -> int:
    scattered = mix(values.view(np.uint64))
    return int(mix(np.array([scattered.sum() ^ np.bitwise_xor.reduce(mix(scattered))])).view(np.int64)[0])


def _in_first(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint64) >> np.uint64(64 - FRAGMENT_BITS) < FIRST_FRAGMENTS


def _sizes(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [(len(values), int(_in_first(values).sum()), _set_id(values) if len(values) else None) for values in shingle_sets(batch.column("text"), words)]
        columns = [pa.array(column, pa.int64()) for column in (zip(*sets) if sets else [()] * 3)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "n_first", "set"])


def _ngrams(words: int, only_first: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: set[int] = set()
    for batch in slices(batches):
        ids, grams = [], []
        for values in shingle_sets(batch.column("text"), words):
            if len(values) and (name := _set_id(values)) not in known:
                known.add(name)
                ids.append(name)
                grams.append(values[_in_first(values)] if only_first else values)
        if grams:
            owners = np.repeat(np.array(ids, np.int64), [len(values) for values in grams])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams)), pa.array(owners)], names=["ngram", "set"])
        if len(known) > KNOWN_SETS:
            known.clear()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (ngram, set) in order, those whose n-gram another set has too, each once.

    An n-gram at either end of the range may go on in the next one, so its rows always pass.
    """
    row = lambda grams, sets: pa.RecordBatch.from_arrays([pa.array(grams), pa.array(sets)], names=["ngram", "set"])
    last, passed, edge = None, False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        grams, sets = (batch.column(name).to_numpy() for name in ("ngram", "set"))
        if last is None:
            edge = grams[0]
        else:
            grams, sets = np.concatenate((last[0], grams)), np.concatenate((last[1], sets))
        new = np.concatenate(([True], (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])))
        grams, sets = grams[new], sets[new]
        same = grams[1:] == grams[:-1]
        common = np.concatenate((same, [False])) | np.concatenate(([False], same)) | (grams == edge)
        wanted = common.copy()
        if passed:
            wanted[0], common[0] = False, True
        last, passed = (grams[-1:], sets[-1:]), bool(common[-1])
        yield row(grams[wanted], sets[wanted])
    if last is not None and not passed:
        yield row(*last)


def ngram_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents by group of similar ones: doc_id, n_shingles, component_id.

    Two documents are linked when their sets of word n-grams have a Jaccard similarity of ``percent``
    hundredths or more. ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. No link between different texts is missed, apart from a clash of 64-bit hashes.

    Only ``doc_id`` and ``text`` are read. A text of fewer words than ``words`` is one n-gram. A null
    or empty text and one of white space have none and are linked with nothing. Rows that repeat a
    doc_id give one row each. A row without a doc_id is linked with nothing either. An empty table
    gives an empty result.
    """
    store = Stored(documents.sparkSession, "ngram-groups")
    texts = documents.select("doc_id", "text")
    rows = store.keep(texts.mapInArrow(lambda batches: _sizes(words, batches), "doc_id bigint, n_shingles bigint, n_first bigint, set bigint"))
    sets = store.keep(rows.where("set is not null and doc_id is not null").groupBy("set").agg(
        F.max("n_shingles").alias("n"), F.max("n_first").alias("n_first"), F.min("doc_id").alias("doc")))

    def shared(some: DataFrame, only_first: bool) -> DataFrame:
        entries = some.mapInArrow(lambda batches: _ngrams(words, only_first, batches), "ngram bigint, set bigint")
        # Ranges over both columns also cut up an n-gram that a third of all texts have.
        in_order = entries.repartitionByRange("ngram", "set").sortWithinPartitions("ngram", "set")
        return in_order.mapInArrow(_shared, "ngram bigint, set bigint")

    first = shared(texts.where("doc_id is not null"), True).groupBy("set").agg(F.count("*").alias("common"))
    # A similar text has all but this many of the n-grams.
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100)
    left = store.keep(sets.join(first, "set", "left").where(F.col("n_first") - F.coalesce("common", F.lit(0)) <= spare).select("set", "n", "doc"))
    some = texts.join(left.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")
    links = _links(store.keep(shared(some, False)), left, percent, store)
    groups = components(links, store)
    named = sets.join(groups, sets.set == groups.node, "left").select("set", "doc", F.coalesce("component", "set").alias("component"))
    least = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = store.keep(named.join(least, "component").select("set", "component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(named, "set", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def _links(shared: DataFrame, sets: DataFrame, percent: int, store: Stored) -> DataFrame:
    """Confirmed links (a, b) between sets, enough to connect each group."""
    frequency = shared.groupBy("ngram").agg(F.count("*").alias("frequency")).where("frequency > 1")
    ranked = store.keep(shared.join(frequency, "ngram"))
    store.drop(shared)
    owned = ranked.groupBy("set").agg(F.count("*").alias("common"), F.sort_array(F.collect_list(F.struct("frequency", "ngram"))).alias("order"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.col("common"))
    live = owned.join(sets, "set").where(first > 0).select(
        "set", "n", "common", F.transform(F.slice("order", 1, first.cast("int")), lambda x: x["ngram"]).alias("first"))
    live = store.keep(live)

    fragment = F.shiftrightunsigned("ngram", 64 - FRAGMENT_BITS).cast("int")
    pieces = store.keep(ranked.join(live.select("set"), "set").groupBy("set", fragment.alias("fragment")).agg(
        F.collect_list("ngram").alias("ngrams"), F.expr("bit_xor(shiftleft(1L, cast(ngram & 63 as int)))").alias("bits")))
    store.drop(ranked)
    bits = F.array(*[F.coalesce(F.max(F.when(F.col("fragment") == i, F.col("bits"))), F.lit(0)) for i in range(1 << FRAGMENT_BITS)])
    members = live.join(pieces.groupBy("set").agg(bits.alias("bits")), "set").select("set", "n", "common", "bits", F.explode("first").alias("ngram"))
    lists = members.groupBy("ngram").agg(F.count("*").alias("members")).where("members > 1").select("ngram")
    members = store.keep(members.join(lists, "ngram"))

    slot = F.pmod(F.xxhash64("set"), F.lit(HUBS))
    typical = F.struct((1 - F.col("common") / F.col("n")).alias("own"), "set", "n", "common", "bits")
    hubs = members.groupBy("ngram").agg(F.array(*[F.min(F.when(slot == i, typical)) for i in range(HUBS)]).alias("hubs"))
    hubs = hubs.select("ngram", F.explode(F.filter("hubs", lambda h: h.isNotNull())).alias("hub")).select("ngram", *_side("hub.", "b"))
    one = members.select("ngram", *_side("", "a"))
    pairs = one.join(hubs, "ngram").where("a != b").where(_possible(percent))
    links = store.keep(_confirmed(pairs, pieces, percent, store))

    groups = components(links, store)
    placed = members.join(groups, members.set == groups.node, "left").withColumn("group", F.coalesce("component", "set"))
    sizes = placed.groupBy("ngram", "group").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("ngram").agg(F.max(F.struct("size", "group"))["group"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    placed = store.keep(placed.join(mixed.select("ngram", "main"), "ngram"))
    store.drop(members)
    outside = placed.where("group != main").select("ngram", *_side("", "a"), F.col("group").alias("group_a"))
    everyone = placed.select("ngram", *_side("", "b"), F.col("group").alias("group_b"), "main")
    apart = outside.join(everyone, "ngram").where("group_a != group_b and (group_b = main or a < b)").where(_possible(percent))
    return links.union(_confirmed(apart, pieces, percent, store))


def _side(of: str, x: str) -> list[Column]:
    return [F.col(f"{of}set").alias(x), *[F.col(f"{of}{name}").alias(f"{name}_{x}") for name in ("n", "common", "bits")]]


def _possible(percent: int) -> Column:
    """Whether two sets may be similar enough, by their sizes, common n-grams and bits."""
    both = F.col("n_a") + F.col("n_b")
    overlap = F.ceil(both * percent / (100 + percent) - 1e-6)
    flipped = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(1 << FRAGMENT_BITS)), F.lit(0))
    differing = both - F.col("common_a") - F.col("common_b") + flipped
    return (F.least("common_a", "common_b") >= overlap) & (differing <= both - 2 * overlap)


def _confirmed(pairs: DataFrame, pieces: DataFrame, percent: int, store: Stored) -> DataFrame:
    """The pairs similar enough by their overlap, which is counted fragment by fragment."""
    pairs = store.keep(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n_a", "n_b")
                       .groupBy("a", "b").agg(F.max(F.col("n_a") + F.col("n_b")).alias("both")))
    piece = lambda x: pieces.select(F.col("set").alias(x), "fragment", F.col("ngrams").alias(f"ngrams_{x}"))
    partial = pairs.join(piece("a"), "a").join(piece("b"), ["b", "fragment"])
    partial = partial.select("a", "b", "both", F.size(F.array_intersect("ngrams_a", "ngrams_b")).alias("overlap"))
    counted = partial.groupBy("a", "b", "both").agg(F.sum("overlap").alias("overlap"))
    return counted.where(100 * F.col("overlap") >= percent * (F.col("both") - F.col("overlap"))).select("a", "b")
