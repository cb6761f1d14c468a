"""N-gram Jaccard join with set-relation skipping: groups of documents with nearly the same word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches the threshold; the result is exact.  Equal sets count once.

* Sets that share too few shingles with anyone are put aside early: a partner
  lacks at most a fifth of a set, so a set with more shingles of its own than
  that has none.
* The others are indexed by their rarest shingles.  An index list is skipped
  from the position on at which what is left of two sets can't reach the
  threshold any more.
* Each list has a leader.  A set that links with the leader takes over the
  leader's answers: it is in the leader's group and need not meet its members.
  Only sets outside the leader's group go through the list, and only past those
  in groups other than their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio.llm.steps import ROW, connected, settle, with_row_keys
from panelfolio.llm.text import portions, read_documents, split_words
from panelfolio.session import ship_package
from panelfolio.store import TableStore

WIDTH = 5
PERCENT = 80
#: Share of all hashes that the early test looks at.
TESTED = 0.3
MIX = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts on end, and where each text's set starts and ends.

    A text of fewer words than ``width`` has one shingle, a text without words none.
    """
    flat, offsets = split_words(texts)
    n_words = np.diff(offsets)
    coded = flat.dictionary_encode()
    words = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    words = words[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), n_words)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    left = np.repeat(offsets[1:], n_words) - np.arange(len(words))  # words from here to the end of the text
    hashes = np.zeros(len(words), np.uint64)
    for i in range(width):
        hashes = scramble(hashes + np.where(left > i, padded[i : i + len(words)], np.uint64(i + 1)))
    first = np.zeros(len(words), bool)
    first[offsets[:-1][n_words > 0]] = True
    whole = (left >= width) | first
    hashes, owner = hashes[whole], owner[whole]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))]).astype(np.int64)


def digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(hashes + np.uint64(1)), dtype=np.uint64)])
    return scramble(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest, and the hashes below the tested share, for each document."""
    limit = np.uint64(TESTED * 2.0**64)
    for batch in portions(batches):
        hashes, bounds = shingle_sets(batch["text"])
        low = hashes < limit
        kept = np.concatenate([[0], np.cumsum(low)])[bounds]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(digests(hashes, bounds)),
             pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), pa.array(hashes[low].view(np.int64)))],
            ["doc_id", "n", "digest", "low"])


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        hashes, bounds = shingle_sets(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(digests(hashes, bounds)), pa.array(np.diff(bounds)),
             pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))],
            ["digest", "n", "hashes"])


def enough(shared: Column, n_a: Column, n_b: Column) -> Column:
    """Whether two sets of these sizes with so many shared elements reach the threshold."""
    return 100 * shared >= PERCENT * (n_a + n_b - shared)


def most_missing(n: Column) -> Column:
    """How many of a set's elements a partner can lack."""
    return F.floor(n * (100 - PERCENT) / 100)


def promising(sketches: DataFrame) -> DataFrame:
    """One document for each set that may have a partner."""
    seen = sketches.select("digest", F.explode("low").alias("hash")).groupBy("hash").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
    alone = seen.where(F.col("digest") == F.col("other")).groupBy("digest").agg(F.count("*").alias("own"))
    sets = sketches.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    return sets.join(alone, "digest", "left").where(F.coalesce("own", F.lit(0)) <= most_missing(F.col("n"))).select("doc_id")


def index_lists(sets: DataFrame) -> DataFrame:
    """The entries of the index: ``hash``, ``digest``, ``n``, and ``at``, the elements of the set that come before.

    Elements go from rare to common, those of one set only first.
    """
    elements = sets.select("digest", "n", F.explode("hashes").alias("hash"))
    common = elements.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    shared = elements.join(common, "hash").groupBy("digest").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("times", "hash"))).alias("ordered"))
    own = F.col("n") - F.size("ordered")
    room = (most_missing(F.col("n")) + 1 - own).cast("int")
    return shared.where(room > 0).select("digest", "n", own.alias("own"), F.posexplode(F.slice("ordered", 1, F.greatest(room, F.lit(0)))).alias("i", "x")).select(
        F.col("x.hash").alias("hash"), "digest", "n", (F.col("own") + F.col("i")).alias("at"))


def reachable(a: str, b: str) -> Column:
    """Whether what is left of both sets from a shared element on can reach the threshold."""
    left = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return enough(left, F.col(f"{a}.n"), F.col(f"{b}.n"))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs of digests ``a``, ``b`` whose whole sets reach the threshold."""
    one = sets.select(F.col("digest").alias("a"), F.col("n").alias("n_a"), F.col("hashes").alias("of_a"))
    two = sets.select(F.col("digest").alias("b"), F.col("n").alias("n_b"), F.col("hashes").alias("of_b"))
    return pairs.join(one, "a").join(two, "b").where(
        enough(F.size(F.array_intersect("of_a", "of_b")), F.col("n_a"), F.col("n_b"))).select("a", "b")


def link_sets(store: TableStore, sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every set that has a partner."""
    entries = settle(store, index_lists(sets), "index")
    leaders = settle(store, entries.groupBy("hash").agg(F.min(F.struct("at", "digest", "n")).alias("x"), F.count("*").alias("long")).where(
        "long > 1").select("hash", "x.*"), "leaders")
    ordered = [F.least("e.digest", "l.digest").alias("a"), F.greatest("e.digest", "l.digest").alias("b")]
    to_leaders = entries.alias("e").join(leaders.alias("l"), "hash").where(
        (F.col("e.digest") != F.col("l.digest")) & reachable("e", "l")).select(*ordered).distinct()
    links = settle(store, verified(to_leaders, sets), "leader_links")
    groups = connected(store, links, "led")
    placed = settle(store, entries.join(groups, F.col("digest") == F.col("node"), "left").select(
        "hash", "digest", "n", "at", F.coalesce("root", "digest").alias("root")), "placed")
    heads = leaders.select("hash", "digest").join(placed.select("hash", "digest", "root"), ["hash", "digest"]).select("hash", F.col("root").alias("head"))
    outside = placed.join(heads, "hash").where("root <> head")
    rest = outside.alias("e").join(placed.alias("l"), "hash").where(
        (F.col("e.root") != F.col("l.root")) & reachable("e", "l")).select(*ordered).distinct()
    tried = settle(store, rest.join(to_leaders, ["a", "b"], "left_anti"), "rest")
    return connected(store, links.union(verified(tried, sets)), "all")


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Documents without words link with nothing, null texts count as empty, and
    rows that repeat a ``doc_id`` each get a row.
    """
    ship_package(docs.sparkSession)
    store = TableStore.for_run(docs.sparkSession, "similar")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = settle(store, texts.mapInArrow(sketch, "doc_id long, n long, digest long, low array<long>"), "sketches")
    chosen = settle(store, promising(sketches), "promising")
    sets = settle(store, texts.join(chosen, "doc_id", "left_semi").select("text").mapInArrow(
        whole_sets, "digest long, n long, hashes array<long>").dropDuplicates(["digest"]), "sets")
    roots = link_sets(store, sets)
    copies = sketches.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    known = copies.join(roots, F.col("digest") == F.col("node"), "left").where("copies > 1 or root is not null").select(
        "digest", "first", F.coalesce("root", "digest").alias("root"))
    firsts = known.groupBy("root").agg(F.min("first").alias("component"))
    members = settle(store, known.join(firsts, "root").select("digest", "component"), "members")
    return sketches.join(members, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest ``doc_id``; null or repeated ones are no special case."""
    store = TableStore.for_run(docs.sparkSession, "distinct")
    keyed = with_row_keys(store, docs)
    groups = group_similar(keyed.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    placed = settle(store, keyed.select(ROW, "doc_id").join(groups, ROW), "placed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW]
    kept = settle(store, placed.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1"), "kept")
    repeated = placed.join(kept, "component_id").where(F.col(ROW) != F.col("kept")).select(ROW)
    return keyed.join(repeated, ROW, "left_anti").drop(ROW)


def run_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    return group_similar(read_documents(spark, tables))
