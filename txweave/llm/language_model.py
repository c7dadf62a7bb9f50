"""Log-probabilities of texts under a hashed maximum-entropy language model.

The softmax is factored by word classes. The class of the next word is
predicted from hashed features of the words before it: the last word, the last
two together, and the second and third last with the words between skipped. The
word within its class follows its count. Frequent words are classes of their
own; the others share one by how they begin. Classes are chosen in two steps, first
a group and then one of its classes, so a word is weighed against few others.

All training texts are counted and learnt from. In each round every core learns
from its share of the texts, and the changes to the weights are averaged on
the cluster. Frequent words' counts travel with the model; a document's rarer
words are joined to the counts, so the vocabulary may outgrow any memory.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import nan
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches, text_bytes
from txweave.runtime import ensure_checkpoint_dir
from txweave.sources.tables import read_table

END = b""  # no word is empty
OWN_CLASSES, CLASSES, GROUPS = 48, 128, 16
# Words whose counts every task holds, and how many of them are told apart as context.
HEAD_WORDS, CONTEXT_WORDS = 131_072, 8_192
BUCKETS = 1 << 14
ROUNDS = 4
RATE = 0.5
STEP_TOKENS = 4_096
BLOCKS = 256  # pieces in which changed weights are averaged
REMEMBERED_WORDS = 300_000
WORDS_BACK = 3


def word_key(word: bytes) -> int:
    key = xxhash.xxh64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def shared_class(word: bytes) -> int:
    return OWN_CLASSES + crc32(word[:3]) % (CLASSES - OWN_CLASSES)


@dataclass(frozen=True)
class LanguageModel:
    """``head`` and ``head_counts`` go by falling count; the first ``OWN_CLASSES`` are classes of their own."""

    tokens: int
    words: int
    head: np.ndarray
    head_counts: np.ndarray
    class_sizes: np.ndarray  # sum of count + 1 over a shared class, and 1 for all unseen words
    weights: np.ndarray


class SeenWords(dict):
    """Word to a number, under which its class, context key, log count and own key are listed.

    The log count is NaN for words beyond the head.
    """

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.rank = dict(zip(model.head.tolist(), range(len(model.head))))
        self.log_counts = np.log10(model.head_counts + 1.0).tolist()
        self.forget()

    def forget(self) -> None:
        self.clear()
        # Number 0 stands before the first word of a text.
        self.classes, self.contexts, self.logs, self.keys = array("i", [-1]), array("q", [0]), array("d", [0]), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        key, shared = word_key(word), shared_class(word)
        rank = self.rank.get(key)
        if rank is None:
            self.classes.append(shared)
            self.contexts.append(shared)
            self.logs.append(nan)
        else:
            self.classes.append(rank if rank < OWN_CLASSES else shared)
            self.contexts.append(key if rank < CONTEXT_WORDS else shared)
            self.logs.append(self.log_counts[rank])
        self.keys.append(key)
        self[word] = number = len(self.keys) - 1
        return number


@dataclass(frozen=True)
class Tokens:
    """All tokens of some texts: ``ends`` of the texts, word numbers, classes and buckets of features."""

    ends: np.ndarray
    numbers: np.ndarray
    classes: np.ndarray
    features: np.ndarray


def read_tokens(batch: list[bytes], seen: SeenWords) -> Tokens:
    if len(seen) > REMEMBERED_WORDS:
        seen.forget()
    before = (0,) * WORDS_BACK
    numbers, ends = array("q"), [0]
    for text in batch:
        numbers.extend(before)
        numbers.extend(map(seen.__getitem__, text.lower().split()))
        numbers.append(seen[END])
        ends.append(len(numbers) - WORDS_BACK * len(ends))
    number = np.frombuffer(numbers, np.int64)
    at = np.flatnonzero(number)
    context = np.frombuffer(seen.contexts, np.int64).view(np.uint64)[number]
    last, second, third = (context[at - i] for i in (1, 2, 3))
    keys = np.stack([last, last * np.uint64(3) + second * np.uint64(7_919), second + np.uint64(1 << 40), third + np.uint64(1 << 41)])
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    buckets = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(50)
    # Bucket 0 belongs to every token; it learns how common the classes are.
    features = np.concatenate([np.maximum(buckets.astype(np.int32), 1), np.zeros((1, len(at)), np.int32)])
    return Tokens(np.array(ends), number[at], np.frombuffer(seen.classes, np.int32)[number[at]], features)


def steps(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> Iterator[tuple]:
    """The two steps to a class: the rows of weights a step owns, those weights, the rows tokens use, and what they chose."""
    group, member = np.divmod(classes, CLASSES // GROUPS)
    yield slice(BUCKETS), weights[:BUCKETS * GROUPS].reshape(BUCKETS, -1), features, group
    yield slice(BUCKETS, None), weights[BUCKETS * GROUPS:].reshape(BUCKETS * GROUPS, -1), features * GROUPS + group, member


def class_logs(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of all that a step can choose, a row a token."""
    logits = weights.take(rows[0], axis=0)
    for more in rows[1:]:
        logits += weights.take(more, axis=0)
    logits = np.ascontiguousarray(logits.T)  # Few choices and many tokens are summed faster this way round.
    logits -= logits.max(axis=0)
    logits -= np.log(np.exp(logits).sum(axis=0))
    return logits.T


def chosen_logs(weights: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each token's own class."""
    return sum(class_logs(own, rows)[np.arange(len(chosen)), chosen]
               for _, own, rows, chosen in steps(weights, features, classes))


def row_sums(slope: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of weights that ``features`` names, and the sum of their tokens' slopes."""
    rows = features.ravel()
    order = np.argsort(rows)
    rows, token = rows.take(order), np.tile(np.arange(len(slope)), len(features)).take(order)
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    return rows.take(starts), np.add.reduceat(slope.take(token, axis=0), starts, axis=0)


def learn(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step in place, each row of weights at its own pace."""
    for part, own, rows, chosen in steps(weights, features, classes):
        slope = np.ascontiguousarray(np.exp(class_logs(own, rows)))
        slope[np.arange(len(chosen)), chosen] -= 1
        # The last feature is the bucket that all tokens share, which leaves few rows to tell apart.
        whole = np.stack([np.bincount(rows[-1], column) for column in slope.T], axis=1)
        changed, total = row_sums(slope, rows[:-1])
        pace = squares[part]
        for at, change in ((np.arange(len(whole)), whole), (changed, total)):
            pace[at] += np.einsum("ij,ij->i", change, change)
            own[at] = own.take(at, axis=0) - change * (RATE / np.sqrt(pace.take(at) + 1))[:, None]


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(map(word_key, words), pa.int64()), pa.array(map(shared_class, words), pa.int32()),
             pa.array(words.values(), pa.int64())], ["word", "class", "n"])

    words: Counter = Counter()
    for batch in small_batches(batches):
        for text in text_bytes(batch.column("text")):
            words.update(text.lower().split())
        words[END] += batch.num_rows
        if len(words) > 2 * REMEMBERED_WORDS:
            yield counted(words)
            words.clear()
    yield counted(words)


def _changes(batches, model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """What one core learns from its texts, as changes to the weights."""
    seen, weights = SeenWords(model), model.weights.copy()
    squares, tokens = np.zeros(BUCKETS * (1 + GROUPS), np.float32), 0
    for batch in small_batches(batches):
        read = read_tokens(text_bytes(batch.column("text")), seen)
        for lo in range(0, len(read.classes), STEP_TOKENS):
            learn(weights, squares, read.features[:, lo:lo + STEP_TOKENS], read.classes[lo:lo + STEP_TOKENS])
        tokens += len(read.classes)
    if tokens:
        changes = [c.tobytes() for c in np.split(weights - model.weights, BLOCKS)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()), pa.array(changes, pa.binary()), pa.array([tokens] * BLOCKS)],
            ["block", "change", "tokens"])


def _average(changes: pa.Table) -> pa.Table:
    total, tokens = 0.0, 0
    for change, n in zip(changes["change"], changes["tokens"].to_pylist()):
        total, tokens = total + np.frombuffer(change.as_buffer(), np.float32) * float(n), tokens + n
    mean = (total / tokens).astype(np.float32).tobytes()
    return pa.table({"block": changes["block"][:1], "change": pa.array([mean], pa.binary())})


def count_words(docs: DataFrame) -> DataFrame:
    """``word, class, n`` for every word of ``docs`` (``text``), the end of a text being one."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("text").mapInArrow(_count_words, "word bigint, class int, n bigint").groupBy("word").agg(
        F.min("class").alias("class"), F.sum("n").alias("n")).checkpoint()


def train(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Learn from every row of ``docs`` (``doc_id, text``) once, a share of them each round."""
    spark = docs.sparkSession
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    head = counts.orderBy(F.col("n").desc(), "word").limit(HEAD_WORDS).toArrow()
    sizes, common = np.ones(CLASSES), np.ones(CLASSES)
    for row in counts.groupBy("class").agg((F.sum("n") + F.count(F.lit(1))).alias("size")).collect():
        sizes[row["class"]] += row["size"]
    for rank, (group, n) in enumerate(zip(head["class"][:OWN_CLASSES].to_pylist(), head["n"][:OWN_CLASSES].to_pylist())):
        sizes[group] -= n + 1
        common[rank] += n
    common[OWN_CLASSES:] = sizes[OWN_CLASSES:]
    weights = np.zeros(BUCKETS * (GROUPS + CLASSES), np.float32)
    grouped = common.reshape(GROUPS, -1).sum(axis=1)
    weights[:GROUPS] = np.log(grouped / grouped.sum())
    weights[BUCKETS * GROUPS:][:CLASSES] = np.log(common / np.repeat(grouped, CLASSES // GROUPS))
    model = LanguageModel(tokens, words, head["word"].to_numpy(), head["n"].to_numpy(), sizes, weights)
    cores = max(1, spark.sparkContext.defaultParallelism)
    for share in range(ROUNDS):
        part = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == share).select("text").coalesce(cores)
        learnt = part.mapInArrow(partial(_changes, model=model), "block int, change binary, tokens bigint")
        changes = learnt.groupBy("block").applyInArrow(_average, "block int, change binary").collect()
        if changes:
            change = b"".join(bytes(r["change"]) for r in sorted(changes, key=lambda r: r["block"]))
            model = replace(model, weights=model.weights + np.frombuffer(change, np.float32))
    return model


def _text_scores(batches, model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """A row a text with its sums over frequent words, and a row for each rarer word of it."""
    seen, size_logs = SeenWords(model), np.log10(model.class_sizes)
    size_logs[:OWN_CLASSES] = 0
    for batch in small_batches(batches, 128):
        read = read_tokens(text_bytes(batch.column("text")), seen)
        rows, ids = batch.column("row").to_numpy(), batch.column("doc_id")
        logs = np.frombuffer(seen.logs, np.float64)[read.numbers]
        by_class = np.concatenate([
            chosen_logs(model.weights, read.features[:, lo:lo + STEP_TOKENS], read.classes[lo:lo + STEP_TOKENS])
            for lo in range(0, len(read.classes), STEP_TOKENS)]).astype(np.float64) / np.log(10)
        head = ~np.isnan(logs)
        inside = np.where(head & (read.classes >= OWN_CLASSES), logs, 0) - size_logs[read.classes]
        starts = read.ends[:-1]
        text = np.repeat(np.arange(len(rows)), np.diff(read.ends))
        rare, times = np.unique(text[~head] << 40 | read.numbers[~head], return_counts=True)
        of, number = rare >> 40, rare & (1 << 40) - 1
        n, none = len(rows), np.zeros(len(times))
        sums = [np.diff(read.ends), np.add.reduceat(head.astype(np.int64), starts),
                np.add.reduceat(np.where(head, logs, 0), starts), np.add.reduceat(by_class + inside, starts)]
        # A text's own row matches no word: its key is only there to spread the rows.
        keys = np.concatenate([rows * np.int64(0x9E3779B97F4A7C1) + 1, np.frombuffer(seen.keys, np.int64)[number]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([rows, rows[of]])), pa.concat_arrays([ids, pa.nulls(len(times), ids.type)]),
             pa.array(keys), pa.array(np.concatenate([np.zeros(n, np.int64), times])),
             *[pa.array(np.concatenate([s, none.astype(s.dtype)])) for s in sums]],
            ["row", "doc_id", "word", "times", "n_tokens", "n_known", "base", "model"])


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs`` (``doc_id, text``).

    Scores are log10 probabilities: ``base_score`` with add-one word counts alone,
    ``score`` with the model. A null or blank text has one token, its end.
    Repeated rows are scored each; no rows give no rows.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = rows.mapInArrow(
        partial(_text_scores, model=model),
        "row bigint, doc_id bigint, word bigint, times bigint, n_tokens bigint, n_known bigint, base double, model double")
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0)
    joined = parts.join(counts.select("word", "n"), "word", "left")
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rare).alias("base"), F.sum(F.col("model") + rare).alias("score"))
    every = float(np.log10(model.tokens + model.words + 1))
    return summed.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * every).alias("base_score"), "score")


def train_and_score(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all; other columns are ignored."""
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("_held_out"))
    learnt = rows.filter(~F.col("_held_out"))
    counts = count_words(learnt)
    return score(rows, train(learnt, counts), counts)


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all whole documents; those with crc32(doc_id) mod 7 = 2 are not learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = train_and_score(read_table(spark, tables_dir, "documents"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
