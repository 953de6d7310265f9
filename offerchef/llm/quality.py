"""Quality classifier for documents.

Logistic regression over hashed word n-grams, trained with follow-the-regularised-leader
updates. A score is the sparse dot product of a text's n-gram frequencies and the weights.
Words keep their case, and runs of punctuation count as words, since both tell prose from
tables, shouting and markup debris.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Weights: n-grams are hashed to as many places.
BUCKETS = 2**18
#: Bytes of text hashed at a time. Longer texts are read in windows cut at white space.
WINDOW = 2**20
#: Frequencies are multiplied by this, so that weights of usual size decide.
SCALE = 50.0
#: 0 white space, 1 letters, digits and all beyond ASCII, 2 punctuation.
KINDS = np.array([0 if b <= 32 else 1 if chr(b).isalnum() or b > 127 else 2 for b in range(256)], dtype=np.uint8)
FACTOR = 0x9E3779B97F4A7C15
#: Hashes of the pair "a a" and of the triple "a b a", whatever the words: they tell repetition.
SAME_AGAIN, BACK_AGAIN = np.uint64(1 << 46), np.uint64(2 << 46)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return steps.cumprod(dtype=np.uint64)


class NgramHasher:
    """Places of all words, word pairs and returning triples of many texts at once.

    A word's hash is a polynomial in its bytes, taken from running sums over the window.
    """

    def __init__(self) -> None:
        self.up, self.down = _powers(FACTOR, WINDOW + 2), _powers(pow(FACTOR, -1, 2**64), WINDOW + 2)

    def window(self, data: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets, and for each the number of its text; ``text_of`` has one number for each byte."""
        kinds = KINDS[data]
        edge = np.flatnonzero((kinds[1:] != kinds[:-1]) | (text_of[1:] != text_of[:-1])) + 1
        starts, ends = np.concatenate(([0], edge)), np.concatenate((edge, [len(data)]))
        word = kinds[starts] > 0
        starts, ends = starts[word], ends[word]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.up[: len(data)], dtype=np.uint64)))
        words = (sums[ends] - sums[starts]) * self.down[starts]
        words = (words ^ (words >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        owner = text_of[starts]
        pairs = (words[:-1] * np.uint64(3) + words[1:]) * np.uint64(0x94D049BB133111EB)
        pairs[words[1:] == words[:-1]] = SAME_AGAIN
        inside = owner[1:] == owner[:-1]
        back = owner[2:][(words[2:] == words[:-2]) & (owner[2:] == owner[:-2])]
        hashes = np.concatenate((words, pairs[inside], np.full(len(back), BACK_AGAIN)))
        return (hashes >> np.uint64(46)).astype(np.int64), np.concatenate((owner, owner[1:][inside], back))

    def __call__(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows of whole texts, each as :meth:`window` gives it."""
        held, numbers, size = [], [], 0
        for number, text in enumerate(texts):
            data = (text or "").encode("utf-8", "surrogatepass")
            while data:
                part, data = data, b""
                if len(part) > WINDOW:
                    cut = max(part.rfind(b" ", 0, WINDOW), part.rfind(b"\n", 0, WINDOW)) + 1 or WINDOW
                    part, data = part[:cut], part[cut:]
                if size + len(part) > WINDOW:
                    yield self._joined(held, numbers)
                    held, numbers, size = [], [], 0
                held.append(part)
                numbers.append(number)
                size += len(part)
        if held:
            yield self._joined(held, numbers)

    def _joined(self, held: list[bytes], numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
        return self.window(np.frombuffer(b"".join(held), np.uint8), np.repeat(numbers, [len(part) for part in held]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def follow_the_leader(
    examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 3, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01
) -> np.ndarray:
    """Weights after FTRL-proximal updates; the last one is the bias.

    An example has distinct buckets, their values and its label.
    """
    z, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def leader(at: np.ndarray | slice) -> np.ndarray:
        free = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -free / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for buckets, values, label in examples:
            weights = leader(buckets)
            slope = (_sigmoid(weights @ values) - label) * values
            after = squares[buckets] + slope**2
            z[buckets] += slope - (np.sqrt(after) - np.sqrt(squares[buckets])) / rate * weights
            squares[buckets] = after
    return leader(slice(None))


@dataclass
class QualityModel:
    """Weights of the n-gram buckets and a bias."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Chance (0 to 1) that a whole text is good; null counts as empty and gets the bias alone."""
        weights = self.weights.astype(np.float32)

        @pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hasher = NgramHasher()
            for texts in batches:
                sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
                for buckets, owners in hasher(texts):
                    sums += np.bincount(owners, weights[buckets], len(texts))
                    counts += np.bincount(owners, minlength=len(texts))
                yield pd.Series(_sigmoid(SCALE * sums / np.maximum(counts, 1) + float(weights[-1])))

        return scored(text)


def train_quality_model(examples: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit a model to labelled texts (1 good, 0 bad; other rows don't count).

    The updates run one after another in a single task, so ``examples`` must be a bounded
    sample; see :func:`labelled_sample`. Without examples every score is 0.5.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = NgramHasher()
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in range(len(batch))]
            for buckets, owners in hasher(batch["_text"]):
                order = np.argsort(owners, kind="stable")
                numbers, first = np.unique(owners[order], return_index=True)
                for number, part in zip(numbers, np.split(buckets[order], first[1:])):
                    found[number].append(part)
            pairs = [np.unique(np.concatenate(parts or [np.zeros(0, np.int64)]), return_counts=True) for parts in found]
            yield pd.DataFrame(
                {
                    "id": batch["_id"],
                    "label": batch["_label"],
                    "buckets": [b.astype(np.int32) for b, _ in pairs],
                    "values": [(SCALE * n / max(n.sum(), 1)).astype(np.float32) for _, n in pairs],
                }
            )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for buckets, values, label in zip(batch["buckets"], batch["values"], batch["label"]):
                rows.append((np.append(buckets, BUCKETS), np.append(values, np.float32(1)), label))
        weights = follow_the_leader(rows)
        at = np.flatnonzero(weights)
        yield pd.DataFrame({"bucket": at, "weight": weights[at]})

    labelled = examples.where(F.col(label_col).isin(0, 1)).select(
        F.xxhash64(key).alias("_id"), F.col(text_col).alias("_text"), F.col(label_col).cast("int").alias("_label")
    )
    fitted = (
        labelled.mapInPandas(features, "id long, label int, buckets array<int>, values array<float>")
        .repartition(1)
        .sortWithinPartitions("id", "label", "buckets")
        .mapInPandas(fit, "bucket long, weight double")
        .toPandas()
    )
    weights = np.zeros(BUCKETS + 1)
    weights[fitted["bucket"].to_numpy(np.int64)] = fitted["weight"].to_numpy(float)
    return QualityModel(weights)


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = 8192, key: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Texts of at most ``most`` labelled documents, chosen by a hash of their keys."""
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label_col).isin(0, 1))
        .select(F.col(key).alias("_key"), F.col(label_col).alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key", "_label")
        .limit(most)
    )
    return documents.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(key, "text", F.col("_label").alias(label_col))
