"""A two-word language model by deleted interpolation.

The chance of a word given the one before mixes three estimates: how often the
pair was seen, how often the word was seen, and an even share for every word.
How much each counts depends on how often the word before was seen; these
weights are learned by expectation-maximisation on documents held back from the
counts.  The final counts then cover all training documents.

Counting moves packed arrays instead of a row for each word.  Documents lie in
blocks; a block asks for the counts of its distinct words and pairs, the
questions are dealt out by hash, and the answers return to the block.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio.llm.steps import settle
from panelfolio.llm.text import portions, read_documents, split_words, whole_text
from panelfolio.session import ship_package
from panelfolio.store import TableStore

#: What a document is for: its counts, finding the mixing weights (and counts later), or none of these.
COUNTED, HELD_BACK, UNSEEN = 0, 1, 2
BLOCK_BYTES = 8_000_000
# Keys, of words and of pairs, whose counts one task adds up at a time.
KEYS_AT_ONCE = 500_000
END = np.uint64(0x5851F42D4C957F2D)
LEVELS = 32
GRID = 20.0
MIX = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def pack_totals(totals: np.ndarray) -> bytes:
    """Totals in as few bytes as they need, which the first byte tells."""
    size = 4 if totals.max(initial=0) < 2**32 else 8
    return bytes([size]) + pack(totals.astype(f"u{size}"))


def unpack_totals(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed[0]}", offset=1)


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of one purpose: ids, ends of texts, distinct word hashes, and words as numbers into these.

    Every text ends with an end word, which has number 0.
    """
    for batch in portions(batches, BLOCK_BYTES):
        role = batch["role"].to_numpy()
        for purpose in np.unique(role):
            part = batch.filter(pa.array(role == purpose))
            flat, offsets = split_words(part["text"])
            coded = flat.dictionary_encode()
            hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(flat) else np.zeros(0, np.uint64)
            words = np.insert(coded.indices.to_numpy().astype(np.int32) + 1, offsets[1:], 0)
            ends = offsets[1:] + np.arange(1, len(part) + 1)
            yield pa.RecordBatch.from_pylist([{
                "block": uuid.uuid4().int >> 65, "role": int(purpose), "docs": pack(part["doc_id"].to_numpy()), "ends": pack(ends.astype(np.int64)),
                "vocabulary": pack(np.concatenate([[END], hashes]).astype(np.uint64)), "words": pack(words)}],
                schema=pa.schema([("block", pa.int64()), ("role", pa.int32()), *((c, pa.binary()) for c in ("docs", "ends", "vocabulary", "words"))]))


BLOCKS = "block long, role int, docs binary, ends binary, vocabulary binary, words binary"


def keys_of(vocabulary: bytes, words: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, hashes of the distinct words, and the hash of each word together with the one before.

    The word before the first one of a text is the end word.
    """
    hashes, number = np.frombuffer(vocabulary, np.uint64), np.frombuffer(words, np.int32)
    own = hashes[number]
    before = np.concatenate([[END], own[:-1]]).astype(np.uint64)
    pairs = (own ^ (before * MIX)) * MIX
    return number, hashes, pairs ^ (pairs >> np.uint64(32))


def questions(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each block, part of the hash space and length (1 or 2 words): the keys' low 48 bits in order, and their counts in the block."""
    cuts = (np.arange(1, parts) * (2.0**64 / parts)).astype(np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            number, hashes, pairs = keys_of(row["vocabulary"], row["words"])
            order = np.argsort(hashes)
            rows = []
            for size, (keys, counts) in enumerate(((hashes[order], np.bincount(number, minlength=len(hashes))[order]), np.unique(pairs, return_counts=True)), 1):
                bounds = [0, *np.searchsorted(keys, cuts), len(keys)]
                low = keys.view(np.uint8).reshape(-1, 8)[:, :6]
                if row["role"] == UNSEEN:
                    counts = np.zeros_like(counts)
                rows += [{"part": i, "size": size, "block": row["block"], "role": row["role"], "keys": pack(low[a:b]), "counts": pack(counts[a:b].astype(np.uint32))}
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("part", pa.int32()), ("size", pa.int32()), ("block", pa.int64()), ("role", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))


def answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts for every question of one part of the hash space, and in a row of their own the words and distinct words in it.

    Blocks held back also get the counts without theirs, as ``rest``.
    """
    lengths = asked["counts"].map(len).to_numpy() // 4
    keys = np.zeros((lengths.sum(), 8), np.uint8)
    keys[:, :6] = np.frombuffer(b"".join(asked["keys"]), np.uint8).reshape(-1, 6)
    counts = np.frombuffer(b"".join(asked["counts"]), np.uint32).astype(float)
    _, which = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    held = np.repeat(asked["role"].to_numpy() == HELD_BACK, lengths)
    rest, everything = np.bincount(which, np.where(held, 0, counts)), np.bincount(which, counts)
    split = lambda totals: [pack_totals(x) for x in np.split(totals[which], np.cumsum(lengths)[:-1])]
    out = asked[["part", "size", "block", "role"]].assign(counts=split(everything), rest=split(rest), words=0, rest_words=0, distinct=0)
    out.loc[out["role"] != HELD_BACK, "rest"] = None
    summary = {"part": asked["part"].iloc[0], "size": asked["size"].iloc[0], "block": -1, "role": -1, "counts": None, "rest": None,
               "words": int(everything.sum()), "rest_words": int(rest.sum()), "distinct": int((everything > 0).sum())}
    return pd.concat([out, pd.DataFrame([summary])])


def counted(block: pd.Series, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of a block: the counts of the word before, of the word, and of the two together."""
    number, hashes, pairs = keys_of(block["vocabulary"], block["words"])
    told = {size: np.concatenate([unpack_totals(t) for t in x.sort_values("part")[column]]) for size, x in answers.groupby("size")}
    single = np.empty(len(hashes), np.uint64)
    single[np.argsort(hashes)] = told[1]
    own = single[number]
    return np.concatenate([single[:1], own[:-1]]), own, told[2][np.unique(pairs, return_inverse=True)[1]]


def level(before: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often share their weights."""
    return np.minimum(np.frexp(before.astype(float))[1], LEVELS - 1)


def estimates(before: np.ndarray, own: np.ndarray, both: np.ndarray, words: int, distinct: int) -> np.ndarray:
    """Chances of each word by the pair, by the word alone, and by an even share."""
    return np.stack([both / np.maximum(before, 1), own / max(words, 1), np.full(len(own), 1 / (distinct + 1))])


def fit_weights(cells: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Mixing weights for each level from held-back words: ``pair`` and ``single``, logarithms of how much likelier than
    the even share these estimates are, on a grid, and how many ``words`` have them."""
    weights = np.full((LEVELS, 3), 1 / 3)
    gains = lambda c: np.where(cells[c] > -1_000_000, np.exp(cells[c] / GRID), 0.0)
    odds = np.stack([gains("pair"), gains("single"), np.ones(len(cells))], axis=1)
    levels, words = cells["level"].to_numpy(), cells["words"].to_numpy(float)
    for _ in range(rounds):
        share = weights[levels] * odds
        share *= (words / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(levels, s, LEVELS) for s in share.T], axis=1) + 0.01
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, unseen: Column, held_back: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not ``unseen``.

    ``held_back`` picks the training documents from which the mixing weights are
    learned.  Returns ``doc_id``, ``unseen``, ``n_tokens`` (with the end word),
    ``n_known``, ``train_tokens``, ``base_score`` (single words with one added to
    each count) and ``score``.  Null texts are empty and consist of the end word.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = TableStore.for_run(spark, "language_model")
    role = F.when(unseen, UNSEEN).when(held_back, HELD_BACK).otherwise(COUNTED)
    blocks = settle(store, docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), whole_text().alias("text"), role.alias("role")).mapInArrow(encode, BLOCKS), "blocks")
    n_keys = blocks.agg(F.sum(F.octet_length("vocabulary") / 8 + F.octet_length("words") / 4)).first()[0] or 0
    parts = math.ceil(n_keys / KEYS_AT_ONCE) or 1
    asked = blocks.mapInArrow(lambda b: questions(b, parts), "part int, size int, block long, role int, keys binary, counts binary")
    answers = settle(store, asked.groupBy("part", "size").applyInPandas(
        answer, "part int, size int, block long, role int, counts binary, rest binary, words long, rest_words long, distinct long"), "answers")
    words, rest_words, distinct = answers.where("block = -1 and size = 1").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "rest_words", "distinct"))).first()
    told = answers.where("block <> -1")

    def gather(own: pd.DataFrame, answers_: pd.DataFrame) -> pd.DataFrame:
        """The held-back words of a block, counted by level and by how likely the estimates make them."""
        before, one, both = counted(own.iloc[0], answers_, "rest")
        pair, single, even = estimates(before, one, both, rest_words, distinct)
        on_grid = lambda p: np.where(p > 0, np.round(np.log(np.maximum(p, 1e-300) / even) * GRID), -1_000_000).astype(np.int64)
        cells, n = np.unique(np.stack([level(before), on_grid(pair), on_grid(single)]), axis=1, return_counts=True)
        return pd.DataFrame({"level": cells[0], "pair": cells[1], "single": cells[2], "words": n})

    def join(column: str, purpose: Column) -> object:
        return blocks.where(purpose).groupBy("block").cogroup(told.where(purpose).select("block", "part", "size", column).groupBy("block"))

    # The grid has a fixed number of cells, however many words there are.
    cells = settle(store, join("rest", F.col("role") == HELD_BACK).applyInPandas(gather, "level int, pair long, single long, words long").groupBy(
        "level", "pair", "single").agg(F.sum("words").alias("words")), "cells").toPandas()
    weights = fit_weights(cells)

    def score(own: pd.DataFrame, answers_: pd.DataFrame) -> pd.DataFrame:
        block = own.iloc[0]
        before, one, both = counted(block, answers_, "counts")
        mixed = (weights[level(before)].T * estimates(before, one, both, words, distinct)).sum(axis=0)
        starts = np.concatenate([[0], np.frombuffer(block["ends"], np.int64)])
        sums = lambda x: np.add.reduceat(x, starts[:-1])
        return pd.DataFrame({
            "doc_id": np.frombuffer(block["docs"], np.int64), "unseen": block["role"] == UNSEEN, "n_tokens": np.diff(starts), "n_known": sums((one > 0).astype(np.int64)),
            "train_tokens": words, "base_score": sums(np.log10((one + 1.0) / (words + distinct + 1))), "score": sums(np.log10(mixed))})

    return join("counts", F.lit(True)).applyInPandas(
        score, "doc_id long, unseen boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores all documents with a model that has not seen those whose checksum leaves 2 when divided by 7."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return score_documents(read_documents(spark, tables), fold == 2, fold == 3).withColumnRenamed("unseen", "held_out")
