"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are densities: words of an abuse lexicon, such words close to a second-person pronoun,
capital letters, punctuation, and letters swapped for digits or signs. The lexicon starts from common
English insults and takes up the words and word beginnings that set toxic training texts apart, so it
covers other languages and inflected forms. Isotonic regression turns the trees' output into chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.stored import Stored
from supplystar.llm.words import PUNCTUATION, Words, mix, slices, text_bytes, words_of

#: Labelled documents to learn from, at most; more are thinned out by a hash of their doc_id.
LABELLED = 200_000
LEXICON = 4096
#: A term joins the lexicon if it is in so many toxic texts, and so many times likelier there.
LEAST_TEXTS, LEAST_RATIO = 5, 8.0
BEGINNING = 5
NEAR = 5

INSULTS = "idiot idiots moron morons stupid loser losers scum trash clown pathetic worthless disgusting dumb fool imbecile jerk pig ugly vermin filth garbage".split()
PRONOUNS = "you your yours yourself u ur tu te toi vous votre du dich dir dein ihr euch usted tú ti vosotros".split()
FEATURES = ["lexicon", "lexicon_share", "near_pronoun", "capitals", "exclamations", "punctuation", "swapped_letters"]


def _codes(words: list[str]) -> np.ndarray:
    return words_of(*text_bytes(pa.array(words)), PUNCTUATION).hash


def terms_of(data: np.ndarray, found: Words) -> np.ndarray:
    """For every word two terms: the word, and its first letters as a beginning."""
    if not len(found.hash):
        return np.zeros((2, 0), np.uint64)
    first = words_of(*_clipped(data, found), PUNCTUATION).hash
    return np.stack((found.hash, mix(first + np.uint64(1))))


def _clipped(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray]:
    size = np.minimum(found.end - found.start, BEGINNING)
    ends = np.cumsum(size)
    return data[np.arange(ends[-1]) + np.repeat(found.start - ends + size, size)], np.concatenate(([0], ends))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = text_bytes(batch.column("text"))
        found = words_of(data, at, PUNCTUATION)
        terms, toxic = terms_of(data, found), batch.column("toxic").to_numpy(zero_copy_only=False)
        row, term = np.unique(np.stack((np.tile(found.row, 2).astype(np.uint64), terms.reshape(-1))), axis=1)
        term, which = np.unique(term, return_inverse=True)
        of_toxic = toxic[row.astype(np.int64)] == 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(term.view(np.int64)), pa.array(np.bincount(which[of_toxic], minlength=len(term))), pa.array(np.bincount(which[~of_toxic], minlength=len(term)))],
            names=["term", "toxic", "other"])


def _features(lexicon: np.ndarray, pronouns: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, at = text_bytes(batch.column("text"))
        found = words_of(data, at, PUNCTUATION)
        def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds]).astype(float)

        abusive = np.isin(terms_of(data, found), lexicon).any(axis=0)
        places = np.flatnonzero(np.isin(found.hash, pronouns))
        close = np.zeros(len(found.hash), bool)
        if len(places):
            of = np.flatnonzero(abusive)
            nearest = np.searchsorted(places, of)
            for other in (places[np.maximum(nearest - 1, 0)], places[np.minimum(nearest, len(places) - 1)]):
                close[of[(np.abs(other - of) <= NEAR) & (found.row[other] == found.row[of])]] = True
        upper, letter = (data >= 65) & (data <= 90), (data | 32 >= 97) & (data | 32 <= 122)
        sign = (data > 32) & (data < 128) & ~letter
        swapped = np.zeros(len(data), bool)
        if len(data) > 2:
            swapped[1:-1] = sign[1:-1] & letter[:-2] & letter[2:] & ~np.isin(data[1:-1], list(b"'-./_"))
        words, size = np.maximum(np.diff(found.bounds), 1), np.maximum(np.diff(at), 1)
        hits = per_row(abusive, found.bounds)
        values = [hits, hits / words, per_row(close, found.bounds), per_row(upper, at) / size, per_row(data == 33, at) / words, per_row(sign, at) / size, per_row(swapped, at) / words]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, values)], names=["doc_id", *FEATURES])


def toxicity(documents: DataFrame, labels: DataFrame, held_out_share: int = 5) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on) of every document.

    Learns from ``labels`` (doc_id, toxic), but for documents whose crc32(doc_id) is divisible by
    ``held_out_share``. One part of the others gives the lexicon, one the trees, one the calibration. If
    the labels hold no toxic or no other text, all documents get the share of toxic ones (0 if there are no
    labels). Labels that are null or name no document are passed over; of repeated ones the highest counts.

    A null or empty text has features of zero. Repeated documents and null ids get a row each, other
    columns are not read, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    store = Stored(spark, "toxicity")
    code = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    documents = documents.select("doc_id", "text")
    known = labels.where("toxic is not null and doc_id is not null").where(code % held_out_share != 0).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, 0.9 * LABELLED / max(known.count(), 1))
    use = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    known = store.keep(known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000).withColumn("use", use))
    texts = documents.join(F.broadcast(known.where("use < 4")), "doc_id")  # LABELLED bounds its size

    totals = known.where("use < 4").agg(F.sum("toxic"), F.count("*")).first()
    n_toxic, n_other = (totals[0] or 0) + 1, totals[1] - (totals[0] or 0) + 1
    ratio = (F.col("toxic") + 0.5) / n_toxic / ((F.col("other") + 0.5) / n_other)
    learned = (
        texts.select("text", "toxic").mapInArrow(_terms, "term bigint, toxic bigint, other bigint")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc("toxic"), "term").limit(LEXICON).select("term")
    )
    lexicon = np.concatenate((_codes(INSULTS), np.array([row[0] for row in learned.collect()], np.int64).view(np.uint64)))
    pronouns = _codes(PRONOUNS)
    schema = "doc_id bigint, " + ", ".join(f"{name} double" for name in FEATURES)
    measured = store.keep(documents.mapInArrow(lambda batches: _features(lexicon, pronouns, batches), schema))

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(measured)
    lessons = store.keep(measured.join(known.where("use >= 4"), "doc_id"))
    counts = lessons.groupBy((F.col("use") < 8).alias("trees")).agg(F.sum("toxic"), F.count("*")).collect()
    toxic, every = (sum(row[i] for row in counts) for i in (1, 2))
    if len(counts) < 2 or any(not 0 < row[1] < row[2] for row in counts):
        scored = vectors.withColumn("score", F.lit(toxic / max(every, 1)))
    else:
        lessons = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lessons).withColumn("label", F.col("toxic").cast("double"))
        trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(lessons.where("use < 8"))
        rated = lambda df: trees.transform(df).withColumn("rating", vector_to_array("probability")[1])
        steps = IsotonicRegression(featuresCol="rating", predictionCol="score").fit(rated(lessons.where("use >= 8")).select("rating", "label"))
        scored = steps.transform(rated(vectors))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return scored.select("doc_id", (code % held_out_share == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
