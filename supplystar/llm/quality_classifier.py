"""Document quality learned without labels, from heuristics that disagree.

Each heuristic votes good or bad on a document, or abstains. Expectation-maximisation finds how far each
can be trusted, from the number of documents with each pattern of votes, and so how likely a pattern is
to mean good text. Those chances train a linear scorer over hashed features, on every document, and it rates them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.stored import Stored
from supplystar.llm.words import SPACES, mix, slices, text_bytes, words_of

BUCKETS = 256
#: Keeps the scorer's weights small where documents say little about a feature.
PENALTY = 1e-4
WINDOW = 5

#: Heuristics: (measure, good up to, bad from); between the two they abstain.
HEURISTICS = [
    ("signs", 0.1, 0.5),
    ("capitals", 0.1, 0.3),
    ("repeats", 0.3, 0.5),
    ("doubled", 0.05, 0.3),
    ("lone_signs", 0.02, 0.2),
    ("shouts", 0.05, 0.3),
    ("odd_words", 0.1, 0.3),
]

_SHAPE = np.array([97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b for b in range(256)], np.uint8)
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_SIGN = np.array([chr(b) in "#*$%&|<>{}[]^~\\=" for b in range(256)])


def measures(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """For each text the measures that HEURISTICS judge, and its hashed features, as shares of words."""
    data, at = text_bytes(texts)
    found = words_of(data, at, SPACES)
    n, rows, words = len(found.hash), len(at) - 1, np.maximum(np.diff(found.bounds), 1).astype(float)
    features = np.zeros((rows, BUCKETS), np.float32)
    if not n:
        return {name: np.zeros(rows) for name, *_ in HEURISTICS}, features

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(found.row[flags], minlength=rows) / words

    def in_word(flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each word has."""
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[found.end] - total[found.start]

    # The shape of a word: kinds of characters in turn, each run as one.
    shape = _SHAPE[data]
    change = np.concatenate(([True], shape[1:] != shape[:-1]))
    change[found.start] = True
    turns = np.flatnonzero(change)
    first, last = np.searchsorted(turns, found.start), np.searchsorted(turns, found.end)
    kinds = shape[turns].astype(np.uint64)
    both = mix(kinds * np.uint64(257) + np.concatenate((np.zeros(1, np.uint64), kinds[:-1])))
    steps = np.concatenate((np.zeros(1, np.uint64), np.cumsum(both)))
    begins = shape[found.start].astype(np.uint64)
    shapes = mix(steps[last] - steps[np.minimum(first + 1, last)] + begins)

    same = np.concatenate(([False], (found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])))
    windows = found.hash[: max(n - WINDOW + 1, 0)].copy()
    for i in range(1, WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + found.hash[i : n - WINDOW + 1 + i]
    whole = found.row[: len(windows)] == found.row[n - len(windows) :] if len(windows) else np.zeros(0, bool)
    windows = mix(windows + found.row[: len(windows)].astype(np.uint64))
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.zeros(n, bool)
    starts = np.flatnonzero((count[which] > 1) & whole) if len(windows) else np.zeros(0, np.int64)
    for i in range(WINDOW):
        repeated[starts + i] = True
    upper, letters, signs = in_word((data >= 65) & (data <= 90)), in_word(_LETTER[data]), in_word(_SIGN[data])
    others = found.end - found.start - letters
    loud = (upper > 1) & (in_word(shape == 97) == 0)
    measured = {
        "signs": share(signs > 0), "capitals": np.bincount(found.row, upper, rows) / np.maximum(np.bincount(found.row, letters, rows), 1), "repeats": share(repeated),
        "doubled": share(same), "lone_signs": share((signs > 0) & (found.end - found.start == 1)), "shouts": share(loud),
        # Words with more to them than letters and one mark at the end.
        "odd_words": share((others > 1) | (letters == 0)),
    }
    for flags, bucket in ((np.ones(n, bool), shapes % np.uint64(BUCKETS - 2)), (same, np.full(n, BUCKETS - 2)), (repeated, np.full(n, BUCKETS - 1))):
        np.add.at(features, (found.row[flags], bucket[flags].astype(np.int64)), np.float32(1))
    return measured, features / words[:, None].astype(np.float32)


def votes(measured: dict[str, np.ndarray]) -> np.ndarray:
    """One digit for each heuristic: 1 good, 0 bad, 2 abstains."""
    return np.stack([np.where(measured[name] <= good, 1, np.where(measured[name] >= bad, 0, 2)) for name, good, bad in HEURISTICS], axis=1)


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each pattern of votes means good text, by expectation-maximisation.

    It starts from the vote: a pattern with any bad vote is probably bad.
    """
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.9)
    one = np.stack([patterns == vote for vote in range(3)]).astype(float)
    for _ in range(rounds):
        share = ((good * counts).sum() + 1) / (counts.sum() + 2)
        chance = []
        for weight in (good * counts, (1 - good) * counts):
            table = np.einsum("vpl,p->vl", one, weight) + 0.1
            chance.append(np.einsum("vpl,vl->p", one, np.log(table / table.sum(axis=0))))
        good = 1 / (1 + np.exp(np.clip(chance[1] - chance[0] + np.log((1 - share) / share), -50, 50)))
    return good


def _inputs(batch: pa.RecordBatch) -> np.ndarray:
    """The stored features, and a last column of ones for the constant."""
    features = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.float16).reshape(-1, BUCKETS)
    return np.concatenate((features.astype(float), np.ones((len(features), 1))), axis=1)


def fit(rated: DataFrame, good: dict[str, float], counts: dict[str, int], rounds: int = 8) -> np.ndarray:
    """Weights and, last, the constant of a logistic scorer, by Newton's method over all rated documents.

    Each round sums slopes and curvatures in the tasks, so what reaches the driver doesn't grow with the table.
    """
    total, size = max(sum(counts.values()), 1), BUCKETS + 1
    share = sum(n for pattern, n in counts.items() if good[pattern] >= 0.5) / total
    weight = {pattern: 0.5 / max(share if chance >= 0.5 else 1 - share, 1e-3) for pattern, chance in good.items()}
    weights, upper = np.zeros(size), np.triu_indices(size)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, curve = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            inputs, patterns = _inputs(batch), batch.column("pattern").to_pylist()
            balance, wanted = np.array([weight[p] for p in patterns]), np.array([good[p] for p in patterns])
            chance = 1 / (1 + np.exp(-inputs @ weights))
            slope += inputs.T @ (balance * (chance - wanted))
            curve += (inputs * (balance * chance * (1 - chance))[:, None]).T @ inputs
        sums = np.concatenate((slope, curve[upper]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["cell", "value"])

    for _ in range(rounds):
        cells = rated.mapInArrow(summed, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
        sums = cells.column("value").to_numpy() / total
        if not len(sums):
            break
        curve = np.zeros((size, size))
        curve[upper] = sums[size:]
        curve = curve + np.triu(curve, 1).T + PENALTY * np.eye(size)
        step = np.linalg.solve(curve, sums[:size] + PENALTY * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def quality_scores(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """doc_id, score (0 to 1, higher is better), pattern (the heuristics' votes) and kept of every document.

    A document is kept if it scores ``least`` or more. A null or empty text scores like one without any
    conspicuous word, and is kept. Repeated rows and null ids get a row each, and a null id is not learned
    from. Other columns are not read, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    store = Stored(spark, "quality-classifier")
    documents = documents.select("doc_id", "text")

    def polled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            measured, features = measures(batch.column("text"))
            pattern = ["".join(map(str, row)) for row in votes(measured).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pattern, pa.string()), pa.array([row.tobytes() for row in features.astype(np.float16)], pa.binary())], names=["doc_id", "pattern", "features"])

    rated = store.keep(documents.mapInArrow(polled, "doc_id bigint, pattern string, features binary"))
    # 3 ** len(HEURISTICS) patterns at most
    tally = sorted(tuple(row) for row in rated.groupBy("pattern").agg(F.count("*"), F.count("doc_id")).collect())
    if not tally:
        return rated.select("doc_id", F.lit(1.0).alias("score"), "pattern", F.lit(True).alias("kept"))
    chances = trust(np.array([list(map(int, p)) for p, *_ in tally]), np.array([n for _, n, _ in tally], float))
    good = {pattern: float(chance) for (pattern, *_), chance in zip(tally, chances)}
    weights = fit(rated.where("doc_id is not null"), good, {pattern: n for pattern, _, n in tally})

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(-_inputs(batch) @ weights))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), batch.column("pattern")], names=["doc_id", "score", "pattern"])

    return rated.mapInArrow(scored, "doc_id bigint, score double, pattern string").withColumn("kept", F.col("score") >= least)
