"""Language-model scores from a Bloom filter that holds n-gram counts.

Counts of single words and of word pairs are rounded down to powers of two. For a count of 2^(j-1) or
more, the filter holds the n-gram together with j; probing for j = 1, 2, ... until one is missing gives
the count back. The filter grows with the corpus, so that it holds every n-gram. Workers get it by
broadcast, in blocks of bounded size, and look their n-grams up in one block after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.stored import Stored
from supplystar.llm.words import mix, slices, text_bytes, words_of

SLICES = 1 << 12
#: Bits of the filter for each entry of a word, and for each pair of words read. A pair met again adds few entries.
BITS_PER_WORD = 16
BITS_PER_PAIR = 8
#: Of the filter, this much is in a worker's memory at a time.
BLOCK_BYTES = 192 << 20
#: Text that is looked up together if there are several blocks, as each is loaded anew.
CHUNK_BYTES = 32 << 20
#: Words counted exactly on every worker; the others' counts are joined.
FREQUENT = 1 << 21
GATHER = 1 << 22
PAIR_SHARE = 0.2

END = mix(np.array([0x656E64]))[0]
FOUND = "part int, keys binary, counts binary"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text closed by an end token, and where each text begins."""
    found = words_of(*text_bytes(texts))
    return np.insert(found.hash, found.bounds[1:], END), found.bounds + np.arange(len(found.bounds))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it. A text begins after the end of the one before."""
    return mix(tokens * np.uint64(3) + np.concatenate(([END], tokens[:-1])))


def _part(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(52)).astype(np.int64)


def _tally(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first)


def _gathered(pairs: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's n-grams, packed by part, a few million n-grams at a time."""
    def packed(waiting: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
        at = np.searchsorted(_part(keys), np.arange(SLICES + 1))
        some = np.flatnonzero(np.diff(at))
        small = counts.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array([keys[at[i] : at[i + 1]].tobytes() for i in some], pa.binary()), pa.array([small[at[i] : at[i + 1]].tobytes() for i in some], pa.binary())],
            names=["part", "keys", "counts"])

    waiting: list[np.ndarray] = []
    for batch in slices(batches):
        tokens, _ = tokens_of(batch.column("text"))
        waiting.append(pairs_of(tokens) if pairs else tokens)
        if sum(map(len, waiting)) >= GATHER:
            yield packed(waiting)
            waiting = []
    if waiting:
        yield packed(waiting)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The counts of each part, from rows that come sorted by part."""
    part, keys, counts = None, [], []
    for batch in batches:
        for number, some, n in zip(*(column.to_pylist() for column in batch.columns)):
            if number != part and keys:
                yield part, *_tally(keys, counts)
                keys, counts = [], []
            part = number
            keys.append(np.frombuffer(some, np.uint64))
            counts.append(np.frombuffer(n, np.uint32).astype(np.int64))
    if keys:
        yield part, *_tally(keys, counts)


def _by_part(training: DataFrame, pairs: bool) -> DataFrame:
    return training.mapInArrow(lambda batches: _gathered(pairs, batches), FOUND).repartition("part").sortWithinPartitions("part")


def levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def _places(keys: np.ndarray, level: int, bits: int, first: int = 0) -> list[np.ndarray]:
    """Two places for an n-gram with a level, inside the slice of its part; slices begin with part ``first``."""
    code = mix(keys ^ mix(np.full(1, level)))
    base = (_part(keys) - first) * bits
    return [base + (half % np.uint64(bits)).astype(np.int64) for half in (code >> np.uint64(32), code & np.uint64(0xFFFFFFFF))]


def filter_slice(part: int, keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """One slice of the filter, with all n-grams of its part."""
    level = levels(counts)
    held = np.zeros(bits, np.uint8)
    for j in range(1, int(level.max(initial=0)) + 1):
        for place in _places(keys[level >= j], j, bits):
            held[place - part * bits] = 1
    return np.packbits(held).tobytes()


def counts_in(held: np.ndarray, bits: int, keys: np.ndarray, first: int = 0) -> np.ndarray:
    """Rounded counts of n-grams, by probing the filter level by level."""
    level, left, j = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
    while len(left):
        found = np.ones(len(left), bool)
        for place in _places(keys[left], j, bits, first):
            found &= (held[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
        left = left[found]
        level[left] = j
        j += 1
    # Of the counts 2^(j-1) to 2^j - 1, the middle one on a logarithmic scale.
    return np.where(level > 0, np.sqrt(2.0 ** (level - 1) * np.maximum(2.0**level - 1, 1)), 0.0)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small batches put together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(some.nbytes for some in waiting) >= CHUNK_BYTES:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _looked_up(blocks: list[tuple[int, Broadcast]], bits: list[int], *probes: np.ndarray) -> list[np.ndarray]:
    """Rounded counts of words and of pairs, from the blocks that hold their parts."""
    counts = [np.zeros(len(keys)) for keys in probes]
    for first, block in blocks:
        held = block.value
        for kind, keys in enumerate(probes):
            here = np.flatnonzero((_part(keys) >= first) & (_part(keys) < first + len(held[kind])))
            counts[kind][here] = counts_in(held[kind].reshape(-1), bits[kind], keys[here], first)
        if len(blocks) > 1:
            del held, block._value  # else the worker would keep every block
    return counts


def language_model_scores(documents: DataFrame, held_out_share: int = 7, held_out_rest: int = 2) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    Tokens are the words between ASCII white space, without regard to ASCII case, and one end token.
    Documents whose crc32(doc_id) leaves ``held_out_rest`` on division by ``held_out_share`` are scored,
    not learned from. ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, with exact counts
    c among all N training tokens, V of them distinct. ``score`` is the model's log10 probability: a mix
    of the word's own frequency and its frequency after the word before it.

    A null or empty text is an end token alone. A null doc_id counts as held out with the empty string's
    remainder. Repeated rows are learned from and scored each, other columns are not read, and an empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    store = Stored(spark, "language-model")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % held_out_share == held_out_rest
    documents = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = documents.where("not held_out").select("text")

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, counts in _merged(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    words = store.keep(_by_part(training, pairs=False).mapInArrow(word_counts, "word bigint, n bigint"))
    entries = F.sum(F.floor(F.log2("n") + 1e-9) + 1)
    total, distinct, entries = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(entries, F.lit(0))).first()
    # Fewer than FREQUENT words can be as frequent as this, whatever the corpus.
    least = total // FREQUENT + 1
    frequent = words.where(F.col("n") >= least).toArrow()
    known = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, known_counts = known[order], frequent.column("n").to_numpy()[order]

    bits = [max(size // SLICES // 8 * 8, 64) for size in (BITS_PER_WORD * entries, BITS_PER_PAIR * total)]
    step = min(max(BLOCK_BYTES // (sum(bits) // 8), 1), SLICES)

    def filled(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, counts in _merged(batches):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([filter_slice(part, keys, counts, size)], pa.binary())], names=["part", "held"])

    filters = [_by_part(training, pairs).mapInArrow(partial(filled, bits[pairs]), "part int, held binary") for pairs in (False, True)]
    if step < SLICES:
        filters = [store.keep(parts) for parts in filters]
    blocks = []
    for begin in range(0, SLICES, step):
        held = [np.zeros((min(step, SLICES - begin), size // 8), np.uint8) for size in bits]
        for kind, parts in enumerate(filters):
            parts = (parts.where(F.col("part").between(begin, begin + step - 1)) if step < SLICES else parts).toArrow()
            for part, some in zip(parts.column("part").to_pylist(), parts.column("held")):
                held[kind][part - begin] = np.frombuffer(some.as_buffer(), np.uint8)
        blocks.append((begin, spark.sparkContext.broadcast(held)))
    words_known = spark.sparkContext.broadcast((known, known_counts))
    log_base = float(np.log10(total + distinct + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts = words_known.value
        row = TaskContext.get().partitionId() << 40
        for batch in _chunks(slices(batches)) if len(blocks) > 1 else slices(batches):
            tokens, first = tokens_of(batch.column("text"))
            sizes, before = np.diff(first), np.concatenate(([0], np.arange(len(tokens) - 1)))
            text = np.repeat(np.arange(batch.num_rows), sizes)
            every, which = np.unique(tokens, return_inverse=True)
            at = np.minimum(np.searchsorted(known, every), max(len(known) - 1, 0))
            exact = np.where(known[at] == every, known_counts[at], 0) if len(known) else np.zeros(len(every), np.int64)
            base = np.add.reduceat(np.where(exact > 0, np.log10(exact + 1.0) - log_base, 0.0)[which], first[:-1])
            n_known = np.add.reduceat((exact > 0)[which].astype(np.int64), first[:-1])
            found, together = _looked_up(blocks, bits, every, pairs_of(tokens))
            count = found[which]
            previous = count[before]
            previous[0] = max(count[-1], 1.0)  # a text begins after an end token, and the last token is one
            together = np.minimum(together, previous)
            chance = (1 - PAIR_SHARE) * (count + 1) / (total + distinct + 1) + PAIR_SHARE * together / np.maximum(previous, 1)
            score = np.add.reduceat(np.log10(chance), first[:-1])
            rows = pa.array(row + np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column("doc_id"), batch.column("held_out"), pa.nulls(len(rows), pa.int64()), pa.array(sizes), pa.array(n_known), pa.array(base), pa.array(score)], names=columns)
            rare = exact[which] == 0
            text_word, n = np.unique(np.stack((text[rare].astype(np.uint64), every[which[rare]])), axis=1, return_counts=True)
            empty = lambda kind: pa.nulls(len(n), kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + text_word[0].astype(np.int64)), empty(pa.int64()), empty(pa.bool_()), pa.array(text_word[1].view(np.int64)), pa.array(n), empty(pa.int64()), empty(pa.float64()), empty(pa.float64())], names=columns)
            row += batch.num_rows

    columns = ["row", "doc_id", "held_out", "word", "n_tokens", "n_known", "base", "score"]
    passed = store.keep(documents.mapInArrow(scored, "row bigint, doc_id bigint, held_out boolean, word bigint, n_tokens bigint, n_known bigint, base double, score double"))
    looked_up = passed.where("word is not null").join(words.where(F.col("n") < least), "word", "left")
    rest = looked_up.groupBy("row").agg(
        F.sum(F.col("n_tokens") * (F.log10(F.coalesce("n", F.lit(0)) + 1.0) - log_base)).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("n_tokens"))).alias("also_known"))
    return passed.where("word is null").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("also_known", F.lit(0))).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
