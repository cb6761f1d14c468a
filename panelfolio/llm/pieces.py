"""SentencePiece encoding and decoding by a streaming Viterbi search.

Of all ways to cut a text into vocabulary pieces, the search takes the one with
the highest total score.  It reads the text once and keeps only a window of open
positions: as soon as all paths that can still win run through one boundary, the
ids up to there are final and leave the window.  Characters outside the
vocabulary are written as bytes, so every text decodes to itself.
"""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelfolio.llm.text import portions, read_documents, whole_text
from panelfolio.session import ship_package

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
BYTE_SCORE = -25.0
MEMORY = 400_000
LETTERS, MARKS = "A-Za-zÀ-ɏ", ".,;:!?"


class Vocabulary:
    """Pieces with ids and scores, and ids for single bytes."""

    def __init__(self, path: str):
        """Read a SentencePiece model.

        A vocabulary made by merges has ranks for scores; they are turned into
        the log probabilities that pieces of these ranks have in natural text.
        """
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(s == round(s) for s in scores.values()):
            scores = {i: -math.log((2 - s) * math.log(size)) for i, s in scores.items()}
        self.pieces = {model.id_to_piece(i): (i, s) for i, s in scores.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no pieces for single bytes, so some texts could not be written")
        self.longest = max(map(len, self.pieces))
        #: Everything that a piece begins with; whole pieces have their ids and score, other beginnings have nothing.
        self.beginnings: dict[str, tuple] = {p[:n]: () for p in self.pieces for n in range(1, len(p))}
        self.beginnings |= {p: ((i,), s) for p, (i, s) in self.pieces.items()}
        #: Stretches that no piece crosses the end of, so that each can be searched by itself: where a space can only
        #: begin a piece, words; where no piece goes on from a letter to a mark either, the marks after a word too.
        self.stretch = re.compile("(?s).+")
        if not any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            before_mark = "" if any(re.search(f"[{LETTERS}][{MARKS}]", p) for p in self.pieces) else f"{SPACE}*+[{LETTERS}]++(?=[{MARKS}])|"
            self.stretch = re.compile(f"{before_mark}{SPACE}*[^{SPACE}]+|{SPACE}+")

    def as_bytes(self, character: str) -> tuple[tuple[int, ...], float]:
        coded = character.encode()
        return tuple(self.bytes[b] for b in coded), BYTE_SCORE * len(coded)


def common_boundary(back: list[tuple[int, tuple[int, ...]]], ends: list[int], done: int) -> int:
    """The last boundary that the best paths to all ``ends`` share; ``back`` begins at ``done``."""
    heads = set(ends)
    while len(heads) > 1:
        last = max(heads)
        heads.remove(last)
        heads.add(back[last - done][0])
    return heads.pop()


def search(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of the best path through ``text``, in which spaces are already marks, given out as soon as they are final.

    After every few pieces' length, the search looks for a boundary that all open paths share.
    """
    beginning, longest, size = vocabulary.beginnings.get, vocabulary.longest, len(text)
    done, score, back = 0, [0.0], [(0, ())]  # the window begins at ``done``
    for first in range(0, size, 4 * longest):
        last = min(first + 4 * longest, size)
        more = min(last + longest, size) + 1 - done - len(score)
        score += [-math.inf] * more
        back += [(0, ())] * more
        for at in range(first, last):
            here = score[at - done]
            for end in range(at + 1, size + 1):
                known = beginning(text[at:end])
                piece = known or (end == at + 1 and vocabulary.as_bytes(text[at]))
                if piece and here + piece[1] > score[end - done]:
                    score[end - done] = here + piece[1]
                    back[end - done] = (at, piece[0])
                if known is None:
                    break
        stop = common_boundary(back, [e for e in range(last, done + len(score)) if score[e - done] > -math.inf], done) if last < size else size
        steps, end = [], stop
        while end > done:
            end, ids = back[end - done]
            steps.append(ids)
        yield from itertools.chain.from_iterable(reversed(steps))
        del score[: stop - done], back[: stop - done]
        done = stop


class Encoder:
    """Encodes texts and remembers the ids of recent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, tuple[int, ...]] = {}
        self.mark_bytes = tuple(vocabulary.bytes[b] for b in SPACE.encode())

    def word(self, word: str) -> tuple[int, ...]:
        ids = tuple(search(word, self.vocabulary))
        if len(self.known) >= MEMORY:
            self.known.clear()
        if len(word) <= 64:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of ``text`` after one added space; the character that marks spaces is itself written as bytes."""
        ids: list[int] = []
        for i, part in enumerate((" " + text).split(SPACE)):
            if i:
                ids += self.mark_bytes
            words = self.vocabulary.stretch.findall(part.replace(" ", SPACE))
            known = self.known
            ids += itertools.chain.from_iterable([known.get(w) or self.word(w) for w in words])
        return ids


class Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self.content = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in vocabulary.pieces.items()}
        self.content |= {i: bytes([b]) for b, i in vocabulary.bytes.items()}

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.content.__getitem__, ids)).decode()[1:]


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_chars``, ``n_tokens``, ``ids``, and whether the ids decode to the text (``round_trip``).

    Null texts count as empty; an empty text has the one id of the added space.
    ``model`` is a SentencePiece model file that the Spark driver can read.
    """
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary(model or model_path())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for batch in portions(batches, 2_000_000):
            texts = batch["text"].to_pylist()
            ids = [encoder.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array(ids, pa.list_(pa.int32())), pa.array([decoder.decode(x) == t for x, t in zip(ids, texts, strict=True)])],
                ["doc_id", "n_chars", "n_tokens", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        encode, "doc_id long, n_chars long, n_tokens long, ids array<int>, round_trip boolean")


def run_piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    return encode_documents(read_documents(spark, tables))
