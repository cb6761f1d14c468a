"""Repeated passages: remove every byte of a string of some length that stands more than once.

The strings are compared by prefix doubling over content-chosen positions.  In
any ``LENGTH`` bytes one position, the anchor, is picked by the bytes alone, so
two copies of a string have their anchors at the same place.  All strings with
one anchor share the bytes around it.  The position and the rank of those bytes,
a fingerprint, go to Spark, which brings equal ranks together: where a rank is
unique, no string of the anchor is repeated and the position is done.  Otherwise
the strings are taken apart into groups that start closer together, which share
more bytes, and ranked again, until what they share is as long as ``LENGTH``.
A group whose strings all lie in one longer repeated stretch is done at once.

Ranks are two 31-bit polynomial fingerprints in one number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio.llm.steps import settle
from panelfolio.llm.text import portions, read_documents, whole_text
from panelfolio.session import ship_package
from panelfolio.store import TableStore

LENGTH = 400
#: How far apart the strings of one group start, round by round.
SPREADS = (256, 64, 8, 1)
SEED_BYTES = 12
#: Longer texts are read in overlapping pieces.
PIECE = 1_000_000
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_597_334_677)


def powers(base: int, prime: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    filled, step = 1, base
    while filled < n:
        more = min(filled, n - filled)
        out[filled : filled + more] = out[:more] * np.uint64(step) % np.uint64(prime)
        filled, step = filled + more, step * step % prime
    return out


class Fingerprints:
    """Fingerprints of any stretches of one string of bytes."""

    def __init__(self, data: np.ndarray):
        values = data.astype(np.uint64) * np.uint64(2_654_435) + np.uint64(97)
        self.sums, self.inverse = [], []
        for base, prime in zip(BASES, PRIMES, strict=True):
            terms = values * powers(base, prime, len(data)) % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]) % np.uint64(prime))
            self.inverse.append(powers(pow(base, -1, prime), prime, len(data) + 1))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        parts = []
        for sums, inverse, prime in zip(self.sums, self.inverse, PRIMES, strict=True):
            parts.append((sums[stop] + np.uint64(prime) - sums[start]) % np.uint64(prime) * inverse[start] % np.uint64(prime))
        return ((parts[0] << np.uint64(31)) | parts[1]).astype(np.int64)


def anchor_of_window(data: np.ndarray, spread: int) -> np.ndarray:
    """For each place, the one of the ``spread`` places from it on whose next ``SEED_BYTES`` bytes scramble to the least, ties to the left."""
    n = len(data) - SEED_BYTES + 1
    value = np.zeros(n, np.uint64)
    for i in range(SEED_BYTES):
        value = (value * np.uint64(0x9E3779B97F4A7C15)) ^ (value >> np.uint64(29)) ^ data[i : i + n].astype(np.uint64)
    value = (value * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
    low = (value << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width < spread:  # spreads are powers of two
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def usable_anchors(data: np.ndarray, starts: np.ndarray, spread: int) -> np.ndarray:
    """Anchors of all pieces that lie on end in ``data``: those of windows that cross no border."""
    low = anchor_of_window(data, spread)
    piece = np.searchsorted(starts, np.arange(len(low)), side="right")
    ends = np.append(starts[1:], len(data))[piece - 1]
    return np.unique(low[np.arange(len(low)) + spread + SEED_BYTES - 1 <= ends])


def groups(anchor: np.ndarray, nearest: np.ndarray | int, spread: int, size: np.ndarray | int, length: int) -> tuple[np.ndarray, ...]:
    """Of the strings that start ``nearest`` to ``nearest + spread - 1`` before an anchor: whether one lies in the text of
    ``size`` bytes, whether all do, and where the first and the last of them start."""
    first, last = anchor - nearest - spread + 1, anchor - nearest
    return (last >= 0) & (first + length <= size), (first >= 0) & (last + length <= size), first, last


def rank(prints: Fingerprints, shift: np.ndarray | int, some: np.ndarray, whole: np.ndarray, first: np.ndarray, last: np.ndarray,
         length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of what the strings of each group share and of what they cover, the latter -1 where that leaves the text."""
    covered = np.full(len(some), -1, np.int64)
    moved = np.broadcast_to(shift, some.shape)
    covered[whole] = prints.of(first[whole] + moved[whole], last[whole] + length + moved[whole])
    return prints.of(last[some] + moved[some], first[some] + length + moved[some]), covered[some]


def pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Row, size, first byte, first own byte and content of each text, long ones in overlapping pieces."""
    margin = length + 2 * SPREADS[0]
    for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
        data = text.encode()
        for own in range(0, len(data) if len(data) >= length else 0, PIECE):
            yield row, len(data), max(0, own - margin), own, data[max(0, own - margin) : own + PIECE + margin]


def first_ranks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts, each with the ranks of the widest group of strings around it."""
    for batch in portions(batches, PIECE):
        cut = list(pieces(batch, length))
        for i in range(0, len(cut), 1 if len(cut) and cut[0][1] > PIECE else max(1, len(cut))):
            part = cut[i:] if cut[0][1] <= PIECE else cut[i : i + 1]
            row, size, begin, own = (np.array(x, np.int64) for x in list(zip(*part, strict=True))[:4])
            data = np.frombuffer(b"".join(x[4] for x in part), np.uint8)
            starts = np.concatenate([[0], np.cumsum([len(x[4]) for x in part])[:-1]]).astype(np.int64)
            places = usable_anchors(data, starts, SPREADS[0])
            piece = np.searchsorted(starts, places, side="right") - 1
            shift = starts[piece] - begin[piece]
            anchor = places - shift
            mine = (anchor >= own[piece]) & (anchor < own[piece] + PIECE)
            anchor, piece, shift = anchor[mine], piece[mine], shift[mine]
            some, whole, first, last = groups(anchor, 0, SPREADS[0], size[piece], length)
            shared, covered = rank(Fingerprints(data), shift, some, whole, first, last, length)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row[piece][some], anchor[some], shared, covered)], ["row", "anchor", "shared", "covered"])


def next_ranks(batches: Iterator[pa.RecordBatch], before: int, spread: int, length: int) -> Iterator[pa.RecordBatch]:
    """Take the open groups of each text apart into groups of a smaller spread and rank these."""
    margin = length + SPREADS[0]
    for batch in portions(batches, PIECE):
        found = []
        open_ = batch["open"]
        anchors, nearest = (pc.struct_field(open_.flatten(), i).to_numpy() for i in (0, 1))
        bounds = open_.offsets.to_numpy() - open_.offsets[0].as_py()
        for i, (row, text) in enumerate(zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True)):
            own, offset = anchors[bounds[i] : bounds[i + 1]], nearest[bounds[i] : bounds[i + 1]]
            data = np.frombuffer(text, np.uint8)
            for part in np.unique(own // PIECE):
                here = own // PIECE == part
                anchor = np.repeat(own[here], before // spread)
                near = (offset[here][:, None] + np.arange(0, before, spread)).ravel()
                begin = max(0, int(part) * PIECE - margin)
                some, whole, first, last = groups(anchor, near, spread, len(data), length)
                shared, covered = rank(Fingerprints(data[begin : (part + 1) * PIECE + margin]), -begin, some, whole, first, last, length)
                found.append((np.full(len(shared), row), anchor[some], shared, covered, near[some]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             ["row", "anchor", "shared", "covered", "nearest"])


def rerank(store: TableStore, ranks: DataFrame, name: str) -> DataFrame:
    """Drop the groups with a rank of their own.

    ``done`` says which of the others lie in one repeated stretch as a whole.
    ``open`` ones go on to the next round: those not done, and for each stretch
    done one that speaks for all its copies, if a group not done shares its rank.
    """
    me = F.struct("row", "anchor")
    several = lambda column, *more: ranks.where(F.col(column) >= 0).groupBy("nearest", column).agg(F.count("*").alias("times"), *more).where("times > 1").drop("times")
    left = ranks.join(several("shared"), ["nearest", "shared"], "left_semi")
    seen = settle(store, left.join(several("covered", F.min(me).alias("speaker")), ["nearest", "covered"], "left"), f"{name}_left")
    busy = seen.where("speaker is null").select("nearest", "shared").distinct().withColumn("busy", F.lit(True))
    done = F.col("speaker").isNotNull()
    return settle(store, seen.join(busy, ["nearest", "shared"], "left").select(
        "row", "anchor", "nearest", done.alias("done"),
        (~done | (F.coalesce("busy", F.lit(False)) & (F.col("speaker") == me))).alias("open")), name)


def merged(starts: list[int], stops: list[int]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(zip(starts, stops, strict=True)):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
        else:
            runs.append((start, stop))
    return runs


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents with what is repeated in them.

    ``doc_id``, ``n_bytes``; where something may be repeated, the text as
    ``data`` and the places of repeated stretches, which may overlap, as ``runs``
    of ``start`` and ``stop`` in bytes; elsewhere the SHA-256 of the text as
    ``digest``.  Strings never cross documents and are judged on the input, so
    that all copies count.  Null texts are empty; rows that repeat a ``doc_id``
    are documents of their own.  ``length`` must be over 267.
    """
    ship_package(docs.sparkSession)
    store = TableStore.for_run(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    ranks = settle(store, texts.select("row", "text").mapInArrow(
        lambda batches: first_ranks(batches, length), "row long, anchor long, shared long, covered long").withColumn("nearest", F.lit(0).cast("long")), "ranks_0")
    seen = rerank(store, ranks, "seen_0")
    rows = seen.select("row").distinct().withColumn("shares", F.lit(True))

    # Texts without a repeated rank are finished; later rounds only read the others.
    shares = F.col("shares").isNotNull()
    cases = settle(store, texts.join(rows, "row", "left").select(
        "doc_id", "row", F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(~shares, F.sha2("text", 256)).alias("digest"), F.when(shares, F.encode("text", "UTF-8")).alias("data")), "cases")

    def stretches(table: DataFrame, spread: int) -> DataFrame:
        start = F.col("anchor") - F.col("nearest")
        return table.where("done").select("row", F.struct((start - spread + 1).alias("start"), (start + length).alias("stop")).alias("run"))

    runs = stretches(seen, SPREADS[0])
    for turn, (before, spread) in enumerate(zip(SPREADS, SPREADS[1:]), 1):
        left = seen.where("open").groupBy("row").agg(F.collect_set(F.struct("anchor", "nearest")).alias("open"))
        ranks = settle(store, cases.select("row", F.col("data").alias("text")).join(left, "row").mapInArrow(
            lambda batches, b=before, s=spread: next_ranks(batches, b, s, length),
            "row long, anchor long, shared long, covered long, nearest long"), f"ranks_{turn}")
        seen = rerank(store, ranks, f"seen_{turn}")
        runs = runs.union(stretches(seen, spread))
    found = runs.groupBy("row").agg(F.collect_set("run").alias("runs"))
    return cases.where("data is not null").join(found, "row", "left").drop("row").unionByName(
        cases.where("data is null").select("doc_id", "n_bytes", "digest", "data"), allowMissingColumns=True)


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated stretches out of each text and sum up what is left."""
    for batch in batches:
        rows = []
        for doc, size, digest, data, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_bytes", "digest", "data", "runs")), strict=True):
            gone = merged([r["start"] for r in runs or []], [r["stop"] for r in runs or []])
            if data is not None:
                kept, at = hashlib.sha256(), 0
                for start, stop in [*gone, (size, size)]:
                    kept.update(data[at:start])
                    at = stop
                digest = kept.hexdigest()
            rows.append((doc, size, sum(b - a for a, b in gone), len(gone), digest))
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def run_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how much of it is repeated somewhere, and the hash of what is left without that."""
    found = find_repeats(read_documents(spark, tables)).select("doc_id", "n_bytes", "digest", "data", "runs")
    return found.mapInArrow(cut_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
