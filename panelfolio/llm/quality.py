"""Quality classifier taught by weak labels.

Several heuristic labellers vote junk, sound or nothing on each document.
Expectation-maximisation over the counts of vote patterns estimates how often
each labeller is right, without any true label, and gives every pattern its
probability of being sound.  These soft labels train a logistic regression on
hashed word shapes, which then scores all documents, including those on which
the labellers disagree or abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfolio.llm.text import portions, read_documents, split_words
from panelfolio.session import ship_package
from panelfolio.store import TableStore

HASH_SIZE = 1_024
# How strongly the scorer's weights are held near zero, and the most steps of its fit.
SHRINKAGE = 1e-3
STEPS = 50
KEEP_FROM = 0.1
FEW_WORDS = 8

#: What a labeller looks at, the share of words from which it votes junk, and the share below which it votes sound.
#: The first three know one fault each; a text without that fault may have another, so they never vote sound.
LABELLERS = (
    ("odd_characters", 0.25, 0.0),  # words holding characters that prose rarely has
    ("shouted_words", 0.3, 0.0),  # words of several capitals only
    ("repeated_words", 0.25, 0.0),  # words equal to the one before
    ("irregular_words", 0.35, 0.12),  # words that repeat the one before or are not letters with at most one mark after them
    ("missing_sentences", 0.985, 0.965),  # words that no full stop follows
)


def word_traits(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct word: what all labellers but that of repeats look at, and the hash of its shape."""
    has = lambda pattern: pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
    traits = np.stack([has(r"[#$%&*^~<>{}=\\_|]|[!?]{2}"), has(r"^\P{L}*\p{Lu}{2}[^\p{Ll}]*$"),
                       ~has(r"^[(\"']?\p{L}[\p{L}'-]*[)\"']?[.,;:!?]?$"), ~has(r"\p{L}\.$")])
    shapes = words
    for what, by in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"[0-9]+", "0"), (r"\p{Lo}+", "o")):
        shapes = pc.replace_substring_regex(shapes, what, by)
    hashes = pd.util.hash_array(shapes.to_numpy(zero_copy_only=False).astype(object), categorize=True)
    return traits, (hashes % np.uint64(HASH_SIZE - 1)).astype(np.int64) + 1


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text, the labellers' counts (one row each), and the counts of shape hashes as (text, hash) keys.

    Hash 0 stands for a word equal to the one before it.
    """
    flat, offsets = split_words(texts, lower=False)
    n_words = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), n_words)
    coded = flat.dictionary_encode()
    code = coded.indices.to_numpy()
    traits, shapes = word_traits(coded.dictionary.cast(pa.string()))
    again = np.zeros(len(code), dtype=bool)
    again[1:] = (code[1:] == code[:-1]) & (owner[1:] == owner[:-1])
    odd, shouted, irregular, unstopped = (t[code] for t in traits)
    found = [np.bincount(owner, t, len(texts)) for t in (odd, shouted, again, irregular | again, unstopped)]
    keys, counts = np.unique(owner * HASH_SIZE + np.where(again, 0, shapes[code]), return_counts=True)
    return n_words, np.stack(found), keys, counts


def vote(n_words: np.ndarray, found: np.ndarray) -> np.ndarray:
    """-1 for junk, 1 for sound, 0 for no opinion, as on texts of a few words; one column for each labeller."""
    share = found / np.maximum(n_words, 1)
    votes = [np.where(s >= junk, -1, np.where(s < sound, 1, 0)) for s, (_, junk, sound) in zip(share, LABELLERS, strict=True)]
    return np.where(n_words >= FEW_WORDS, np.stack(votes), 0).T.astype(np.int8)


def fit_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being sound for each distinct row of ``votes``.

    Votes are taken as independent given the truth.  Each labeller has its own
    chances of voting junk, nothing or sound on junk and on sound documents.
    """
    belief = np.where((votes < 0).any(axis=1), 0.1, np.where((votes > 0).any(axis=1), 0.9, 0.5))
    for _ in range(rounds):
        logs = []
        for share in (belief, 1 - belief):
            mass = counts * share
            log = np.full(len(votes), np.log((mass.sum() + 1) / (counts.sum() + 2)))
            for column in votes.T:
                chance = np.array([mass[column == v].sum() + 0.1 for v in (-1, 0, 1)])
                log += np.log(chance / chance.sum())[column.astype(int) + 1]
            logs.append(log)
        belief = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return belief


def lengths(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.sqrt(np.maximum(np.bincount(rows, values.astype(float) ** 2, n), 1e-12))


def fit_scorer(examples: DataFrame, patterns: pd.DataFrame) -> np.ndarray:
    """Weights of a logistic regression on soft labels, both classes weighing the same; then its constant, and the log odds before a text is read.

    ``examples`` holds every document's ``votes`` and ``shapes``.  Each is an
    example of both classes, as much as its votes speak for either.
    """
    sound = float((patterns["count"] * patterns["belief"]).sum())
    junk = float(patterns["count"].sum()) - sound
    known = examples.sparkSession.createDataFrame(
        [(list(map(int, v)), float(b)) for v, b in zip(patterns["votes"], patterns["belief"], strict=True)], "votes array<tinyint>, belief double")
    classes = F.array(*(F.struct(F.lit(label).alias("label"), (share / total).alias("weight")) for label, share, total in (
        (1.0, F.col("belief"), max(sound, 1e-9)), (0.0, 1 - F.col("belief"), max(junk, 1e-9)))))
    taught = Normalizer(inputCol="shapes", outputCol="features").transform(examples.join(F.broadcast(known), "votes")).select("features", F.inline(classes))
    model = LogisticRegression(weightCol="weight", regParam=SHRINKAGE, maxIter=STEPS).fit(taught)
    return np.concatenate([model.coefficients.toArray(), [model.intercept, np.log((sound + 1) / (junk + 1))]])


def train(docs: DataFrame) -> np.ndarray | None:
    """Weights of the scorer, or None where the labellers see only one kind of document.

    Both the labellers' accuracies and the scorer are learned from all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = TableStore.for_run(spark, "quality")

    def watch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            n_words, found, keys, counts = describe(batch["text"])
            cuts = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * HASH_SIZE), pa.int32())
            same = lambda value, kind: pa.array(np.full(len(batch), value), kind)
            shapes = pa.StructArray.from_arrays([
                same(0, pa.int8()), same(HASH_SIZE, pa.int32()), pa.ListArray.from_arrays(cuts, pa.array(keys % HASH_SIZE, pa.int32())),
                pa.ListArray.from_arrays(cuts, pa.array(counts, pa.float64()))], ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([pa.array(list(vote(n_words, found)), pa.list_(pa.int8())), shapes], ["votes", "shapes"])

    schema = T.StructType([T.StructField("votes", T.ArrayType(T.ByteType())), T.StructField("shapes", VectorUDT())])
    seen = store.write(docs.select("text").mapInArrow(watch, schema), "seen")
    # At most three to the power of the number of labellers.
    patterns = seen.groupBy("votes").count().toPandas().sort_values("votes", key=lambda v: v.map(tuple))
    if patterns.empty:
        return None
    patterns["belief"] = fit_labellers(np.stack(patterns["votes"].map(np.asarray)), patterns["count"].to_numpy(float))
    if patterns["belief"].max() < 0.5 or patterns["belief"].min() > 0.5:
        return None
    return fit_scorer(seen, patterns)


def scores(texts: pa.Array, weights: np.ndarray | None) -> np.ndarray:
    """Probability of being sound prose; 0 without words; 1 for all others where there are no weights."""
    n_words, _, keys, counts = describe(texts)
    if weights is None:
        return (n_words > 0).astype(float)
    rows = keys // HASH_SIZE
    sums = np.bincount(rows, counts * weights[keys % HASH_SIZE], len(texts)) / lengths(rows, counts, len(texts))
    trust = n_words / (n_words + 2.0 * FEW_WORDS)  # a few words say little
    logit = weights[-1] * (1 - trust) + (sums + weights[-2]) * trust
    return np.where(n_words > 0, 1 / (1 + np.exp(-np.clip(logit, -30, 30))), 0.0)


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``quality_score``, the probability of being sound prose, 0 for null and blank texts."""
    weights = train(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores(batch["text"], weights))], ["doc_id", "quality_score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, quality_score double")


def keep_sound(docs: DataFrame, threshold: float = KEEP_FROM) -> DataFrame:
    """The documents that the classifier accepts, unchanged."""
    weights = train(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield batch.filter(pa.array(scores(batch["text"], weights) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def run_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score and whether it is kept."""
    return score_quality(read_documents(spark, tables)).withColumn("keep", F.col("quality_score") >= KEEP_FROM)
