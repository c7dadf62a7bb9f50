"""SentencePiece encoding and decoding of whole texts.

The best segmentation of a text maximises the sum of its pieces' scores. An
Aho-Corasick automaton over all pieces reads the text once; at each character
its output links name every piece that ends there, and each relaxes the best
score of that position (Viterbi). Characters that no piece covers become byte
pieces, so decoding gives back every text exactly.

No piece continues past a word into the next space or across a line break, so
texts are segmented chunk by chunk, and a chunk seen before is looked up.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches, text_bytes, texts
from txweave.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
CHUNK = re.compile(r"\n| *[^ \n]+| +")
UNKNOWN_PENALTY = 10.0
# Characters of chunks that a worker remembers; beyond it, it starts afresh.
REMEMBERED_CHARACTERS = 6_000_000
# Chunks looked up at once; a long text is read in several goes.
CHUNKS_AT_ONCE = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``None`` scores are control pieces that no text produces."""

    pieces: tuple[str, ...]
    scores: tuple[float | None, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def from_model(cls, path: str, ranked: bool = True) -> "Vocabulary":
        """Read a SentencePiece model file that has byte pieces.

        A model made by merging stores ranks, not log-probabilities. With
        ``ranked``, Zipf's law turns the rank of a piece into one.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        score = (lambda i: -math.log(2 - model.get_score(i))) if ranked else model.get_score
        pieces = tuple(model.id_to_piece(i) for i in ids)
        byte_ids = tuple(pieces.index(f"<0x{b:02X}>") for b in range(256))
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p, s in zip(pieces, special) if not s):
            raise ValueError("a piece runs across a space or a line break")
        return cls(pieces, tuple(None if s else float(score(i)) for i, s in zip(ids, special)), byte_ids)


class Encoder:
    """Segments texts with one vocabulary and remembers where the ids of every chunk seen lie."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(zip(vocabulary.pieces, vocabulary.scores)):
            if score is not None:
                self._automaton.add_word(piece, i)
        self._automaton.make_automaton()
        self._steps = [(len(p) - 1, s) for p, s in zip(vocabulary.pieces, vocabulary.scores)]
        self._single = {p for p, s in zip(vocabulary.pieces, vocabulary.scores) if s is not None and len(p) == 1}
        self._unknown = min(s for s in vocabulary.scores if s is not None) - UNKNOWN_PENALTY
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._found, self._ends = array("i"), array("q", [0])
        self._characters = 0

    def chunk_ids(self, chunk: str, literal_space: bool = False) -> list[int]:
        """Ids of one chunk in which ``SPACE`` stands for a space, or for itself with ``literal_space``."""
        if literal_space:
            return [self.vocabulary.byte_ids[b] for b in chunk.encode()]
        n = len(chunk)
        # best[i]: score of the first i characters; last[i]: the piece that ends there, None for byte pieces.
        best, last, steps, at = [0.0] + [-math.inf] * n, [None] * (n + 1), self._steps, 0
        if self._single.issuperset(chunk):
            at = n  # every character is a piece, so every position gets a score
        for end, piece in chain(self._automaton.iter(chunk), [(n, None)]):
            while at < n and at <= end:
                # All pieces that end before this character have been relaxed.
                if chunk[at] not in self._single:
                    best[at + 1] = best[at] + self._unknown
                at += 1
            if piece is not None:
                back, score = steps[piece]
                total = best[end - back] + score
                if total > best[end + 1]:
                    best[end + 1] = total
                    last[end + 1] = piece
        ids: list[int] = []
        while n:
            if (piece := last[n]) is not None:
                ids.append(piece)
                n -= steps[piece][0] + 1
            else:
                n -= 1
                ids.extend(self.vocabulary.byte_ids[b] for b in reversed(chunk[n].encode()))
        return ids[::-1]

    def _learn(self, chunks: set[str]) -> None:
        for chunk in chunks:
            if SPACE in chunk:
                for part in re.split(f"({SPACE})", chunk):
                    self._found.extend(self.chunk_ids(part.replace(" ", SPACE), part == SPACE))
            else:
                self._found.extend(self.chunk_ids(chunk.replace(" ", SPACE)))
            self._places[chunk] = len(self._ends) - 1
            self._ends.append(len(self._found))
        self._characters += sum(map(len, chunks))

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of the texts, one after the other. An empty text has no ids."""
        cuts, ids, lengths = [0], [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        waiting: list[str] = []
        for text in batch:
            n = 0
            for chunk in CHUNK.finditer(" " + text) if text else ():
                waiting.append(chunk[0])
                n += 1
                if len(waiting) == CHUNKS_AT_ONCE:
                    self._look_up(waiting, ids, lengths)
                    waiting = []
            cuts.append(cuts[-1] + n)
        self._look_up(waiting, ids, lengths)
        return np.cumsum(np.concatenate(lengths))[cuts].astype(np.int32), np.concatenate(ids)

    def _look_up(self, chunks: list[str], ids: list[np.ndarray], lengths: list[np.ndarray]) -> None:
        """Append the ids of ``chunks`` and how many each has."""
        new = set(chunks).difference(self._places)
        if self._characters + sum(map(len, new)) > REMEMBERED_CHARACTERS:
            self._forget()
            new = set(chunks)
        self._learn(new)
        place = np.fromiter(map(self._places.__getitem__, chunks), np.int64, len(chunks))
        found, bounds = np.frombuffer(self._found, np.int32), np.frombuffer(self._ends, np.int64)
        starts = bounds[place]
        sizes = bounds[place + 1] - starts
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids.append(found[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])])
        lengths.append(sizes)


@lru_cache(maxsize=1)
def encoder_of(vocabulary: Vocabulary) -> Encoder:
    """One encoder a worker process, so that later tasks start with the chunks it has seen."""
    return Encoder(vocabulary)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, text, token_ids`` of every row. Null and empty texts have no ids; other columns are ignored."""

    def run(batches):
        encoder = encoder_of(vocabulary)
        for batch in small_batches(batches):
            offsets, ids = encoder.encode(texts(batch.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["doc_id", "text", "token_ids"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, text string, token_ids array<int>")


class Decoder:
    """Writes out the text of piece ids."""

    def __init__(self, vocabulary: Vocabulary):
        self._written = [p.replace(SPACE, " ").encode() for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.byte_ids):
            self._written[i] = bytes([value])

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of one list of ids, without the space that encoding puts first."""
        return b"".join(map(self._written.__getitem__, ids.tolist()))[1:]


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with the text of its ids as ``decoded``; null and empty lists give an empty text."""
    schema = encoded.drop("decoded").withColumn("decoded", F.lit("").cast("string")).schema

    def run(batches):
        decoder = Decoder(vocabulary)
        for batch in small_batches(batches):
            column = batch.column(ids)
            numbers = np.asarray(column.flatten())
            ends = np.cumsum(np.asarray(pa.compute.list_value_length(column).fill_null(0))).tolist()
            decoded = [decoder.decode(numbers[a:b]) for a, b in zip([0, *ends], ends)]
            kept = [batch.column(c) for c in schema.names[:-1]]
            strings = pa.array(decoded, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*kept, strings], schema.names)

    return encoded.drop("decoded").mapInArrow(run, schema)


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_verify(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids, lossless``: the ids of every text and whether they decode to it.

    One worker does both, so a task needs one vocabulary and no text leaves it.
    Null and empty texts have no ids and are lossless; repeated rows stay.
    """
    vocabulary = Vocabulary.from_model(model_file or default_model())

    def run(batches):
        encoder, decoder = encoder_of(vocabulary), Decoder(vocabulary)
        for batch in small_batches(batches, size=1_000_000):
            offsets, ids = encoder.encode(texts(batch.column("text")))
            same = [decoder.decode(ids[a:b]) == text
                    for a, b, text in zip(offsets, offsets[1:], text_bytes(batch.column("text")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(same, pa.bool_())],
                ["doc_id", "n_tokens", "token_ids", "lossless"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, n_tokens int, token_ids array<int>, lossless boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all whole documents, each decoded again and compared."""
    return encode_and_verify(read_table(spark, tables_dir, "documents"))
