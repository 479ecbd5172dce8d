"""Score texts with an interpolated bigram model trained on the corpus itself.

The probability of a word is a mixture of its relative frequency after the word before, its
relative frequency overall, and an even share for words never seen. The mixture depends on
how often the context was seen, and expectation-maximisation learns it from documents that
were held out of the counts (deleted interpolation).

Every word and every pair of words is counted, however rare. Texts are kept in blocks of about
half a million tokens. A block asks once for each different word and pair that it holds, and
gets back how often the whole corpus has them. Questions are dealt out by the hash of what they
ask for. As a block asks once however often it holds a pair, no pair is a hot key, and no
task or driver ever holds the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Texts, mix, slices
from tidemark.sources.state import materialise, new_state_root

FOLDS, TEST, HELD = 5, 1, 0
#: The token that ends each text, and is also the context of its first word
END = np.uint64(0x5851F42D4C957F2D)
#: Tokens in a block, those whose questions are answered at a time, and bytes of text that are cut into tokens at a time
BLOCK, SLOT, LEAST_SLOTS, CUT = 5 << 17, 1 << 20, 128, 1 << 19
BUCKETS, ROUNDS = 64, 50

BLOCKS = "held boolean, doc_id array<long>, tested array<boolean>, size array<long>, n_tokens long, n_trained long, words binary, tokens binary"
QUESTIONS = "slot long, block long, held boolean, n_words long, keys binary, n binary"
ANSWERS = "slot long, block long, n binary, rest binary, types long"
EVENTS = "bucket long, pair long, word long, n long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token of the texts, and the number of tokens of each text."""
    t = Texts.of(part.column("text"))
    starts, ends, rows = t.words()
    last = np.searchsorted(rows, np.arange(len(t)), "right")
    return np.insert(t.hashes(t.sums(lower=True), starts, ends), last, END), np.bincount(rows, minlength=len(t)) + 1


def _pack(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys with all first bytes together, then all second ones: the high ones repeat, and Spark's compression shortens them."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _unpack(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of many texts as numbers of the block's own words; held-out texts have blocks of their own."""

    def block(held: bool) -> pa.RecordBatch:
        ids, folds, tokens, sizes = zip(*waiting.pop(held))
        tested, size = np.concatenate(folds) == TEST, np.concatenate(sizes)
        words, at = np.unique(np.concatenate(tokens), return_inverse=True)
        row = {"held": held, "doc_id": [i for part in ids for i in part.to_pylist()], "tested": tested.tolist(), "size": size.tolist(), "n_tokens": len(at),
               "n_trained": int(size[~tested].sum()), "words": words.tobytes(), "tokens": pa.compress(at.astype(np.uint32).tobytes(), "zstd", asbytes=True)}
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("held", pa.bool_()), ("doc_id", pa.list_(pa.int64())), ("tested", pa.list_(pa.bool_())), ("size", pa.list_(pa.int64())),
                        ("n_tokens", pa.int64()), ("n_trained", pa.int64()), ("words", pa.binary()), ("tokens", pa.binary())])
    waiting: dict[bool, list] = {}
    for batch in batches:
        for texts in slices(batch, "text", CUT):
            is_held = pc.equal(texts.column("fold"), HELD)
            for held, chosen in ((True, is_held), (False, pc.invert(is_held))):
                part = texts.filter(chosen)
                if part.num_rows:
                    waiting.setdefault(held, []).append((part.column("doc_id"), part.column("fold").to_numpy(), *_tokens(part)))
                    if sum(len(w[2]) for w in waiting[held]) >= BLOCK:
                        yield block(held)
    for held in list(waiting):
        yield block(held)


class Block:
    """The tokens of a block, its different pairs, and the keys by which it asks for words and pairs."""

    def __init__(self, row: dict, slots: int):
        self.doc_id, self.tested, self.size = row["doc_id"], np.array(row["tested"]), np.array(row["size"])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = np.frombuffer(pa.decompress(row["tokens"], 4 * row["n_tokens"], "zstd"), np.uint32).astype(np.int64)
        before = np.append(np.searchsorted(self.words, END), self.tokens[:-1])  # a text's first word follows the end of another
        pairs, self.pairs = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(self.words))
        self.keys = np.concatenate([self.words, mix(mix(self.words[self.context], 1) ^ self.words[self.word], 2)])
        slot = ((self.keys >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.min_scalar_type(slots))
        self.order = np.append(np.arange(len(self.words)), len(self.words) + np.argsort(self.keys[len(self.words) :]))
        self.order = self.order[np.argsort(slot[self.order], kind="stable")]  # in each slot words, then pairs, both ascending
        self.bounds = np.searchsorted(slot[self.order], np.arange(slots + 1))

    def questions(self) -> Iterator[tuple[int, int, bytes, bytes]]:
        """By slot: how many keys are words, the keys, and how often training texts of the block have them."""
        trained = np.repeat(~self.tested, self.size)
        n = np.concatenate([np.bincount(self.tokens[trained], minlength=len(self.words)), np.bincount(self.pairs[trained], minlength=len(self.word))])
        for slot in np.flatnonzero(np.diff(self.bounds)):
            chosen = self.order[self.bounds[slot] : self.bounds[slot + 1]]
            yield int(slot), int((chosen < len(self.words)).sum()), _pack_keys(self.keys[chosen]), _pack(n[chosen])

    def counts(self, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Counts in the corpus of the block's words and of its pairs."""
        out = np.zeros(len(self.keys), np.int64)
        for slot, data in zip(answers.column("slot").to_pylist(), answers.column(column).to_pylist()):
            chosen = self.order[self.bounds[slot] : self.bounds[slot + 1]]
            out[chosen] = _unpack(data, len(chosen))
        return out[: len(self.words)], out[len(self.words) :]

    def frequencies(self, words: np.ndarray, pairs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair: the bucket of its context, and the frequency of its word after the context and overall.

        After a context never seen, words are as frequent as overall.
        """
        seen, overall = words[self.context], words[self.word] / max(1, total)
        bucket = np.where(seen > 0, 1 + np.log2(np.maximum(seen, 1)).astype(int), 0)
        return np.minimum(bucket, BUCKETS - 1), np.where(seen > 0, pairs / np.maximum(seen, 1), overall), overall


def _ask(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            slot, n_words, keys, n = zip(*Block(row, slots).questions())
            same = [pa.array([row[name]] * len(slot)) for name in ("block", "held")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot), *same, pa.array(n_words), pa.array(keys, pa.binary()), pa.array(n, pa.binary())], ["slot", "block", "held", "n_words", "keys", "n"])


def _answer(questions: pa.Table) -> pa.Table:
    """Add up what all blocks have of each key; held-out blocks also learn what the others have.

    The number of different words in training texts comes with the first answer.
    """
    keys = [_unpack_keys(k) for k in questions.column("keys").to_pylist()]
    sizes = np.array([len(k) for k in keys])
    own = np.concatenate([_unpack(n, size) for n, size in zip(questions.column("n").to_pylist(), sizes)])
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.bincount(at, own, len(found)).astype(np.int64)
    held = questions.column("held").to_numpy()
    rest = n - np.bincount(at, own * np.repeat(held, sizes), len(found)).astype(np.int64)
    ends = np.cumsum(sizes)
    is_word = np.zeros(len(found), bool)
    is_word[at[np.arange(len(at)) - np.repeat(ends - sizes, sizes) < np.repeat(questions.column("n_words").to_numpy(), sizes)]] = True
    parts = np.split(at, ends[:-1])
    types = np.zeros(len(parts), np.int64)
    types[0] = (is_word & (n > 0)).sum()
    return pa.table({
        "slot": questions.column("slot"), "block": questions.column("block"), "n": pa.array([_pack(n[p]) for p in parts], pa.binary()),
        "rest": pa.array([_pack(rest[p]) if h else None for p, h in zip(parts, held)], pa.binary()), "types": types})


def _grade(p: np.ndarray) -> np.ndarray:
    """Frequencies in quarter powers of two, so that events with about the same ones are counted together."""
    return np.where(p > 0, np.round(4 * np.log2(np.maximum(p, 1e-30))), -999).astype(np.int64)


def _events(block: pa.Table, answers: pa.Table, slots: int, total: int) -> pa.Table:
    """Held-out tokens by the bucket of their context and their frequencies in the other texts."""
    b = Block(block.to_pylist()[0], slots)
    bucket, after, overall = b.frequencies(*b.counts(answers, "rest"), total)
    events = pa.table({"bucket": bucket, "pair": _grade(after), "word": _grade(overall), "n": np.bincount(b.pairs)})
    return events.group_by(["bucket", "pair", "word"]).aggregate([("n", "sum")]).rename_columns(["bucket", "pair", "word", "n"])


def _mixture(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, n: np.ndarray, types: int) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation on graded held-out events."""
    parts = np.stack([np.where(pair == -999, 0, 2.0 ** (pair / 4)), np.where(word == -999, 0, 2.0 ** (word / 4)), np.full(len(n), 1 / (types + 1))], 1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        shares = weights[bucket] * parts
        shares *= (n / shares.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, i], BUCKETS) for i in range(3)], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _score(block: pa.Table, answers: pa.Table, slots: int, total: int, types: int, mixture: np.ndarray) -> pa.Table:
    b = Block(block.to_pylist()[0], slots)
    words, pairs = b.counts(answers, "n")
    bucket, after, overall = b.frequencies(words, pairs, total)
    weights = mixture[bucket]
    p = np.log10(weights[:, 0] * after + weights[:, 1] * overall + weights[:, 2] / (types + 1))
    base = np.log10((words + 0.5) / (total + 0.5 * (types + 1)))
    starts = np.cumsum(b.size) - b.size
    return pa.table({
        "doc_id": pa.array(b.doc_id, pa.int64()), "held_out": b.tested, "n_tokens": b.size, "n_known": np.add.reduceat((words > 0)[b.tokens].astype(np.int64), starts),
        "base_score": np.add.reduceat(base[b.tokens], starts), "score": np.add.reduceat(p[b.pairs], starts)})


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the model), both log10 of the text's
    probability.

    Documents whose crc32 of ``doc_id`` leaves remainder 1 modulo 5 are scored but not learned from.
    A null or empty text is its end token alone; a null ``doc_id`` counts as empty text there.
    """
    spark = docs.sparkSession
    root = new_state_root(spark, "lm")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", fold.cast("long").alias("fold"))
    blocks = materialise(spark, docs.mapInArrow(_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id()), f"{root}/blocks")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_trained", F.when(F.col("held"), F.col("n_trained")))]
    tokens, total, held = blocks.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()
    slots = max(LEAST_SLOTS, tokens // SLOT)

    questions = blocks.mapInArrow(partial(_ask, slots=slots), QUESTIONS)
    answers = materialise(spark, questions.groupBy("slot").applyInArrow(_answer, ANSWERS), f"{root}/answers")
    types = answers.agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]

    def answered(work, schema: str, of: DataFrame, by: DataFrame) -> DataFrame:
        return of.groupBy("block").cogroup(by.groupBy("block")).applyInArrow(work, schema)

    events = answered(lambda b, a: _events(b, a, slots, total - held), EVENTS, blocks.filter("held"), answers.filter("rest is not null").select("slot", "block", "rest"))
    events = events.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow()  # a few thousand grades, whatever the input
    mixture = _mixture(*(events.column(c).to_numpy() for c in ("bucket", "pair", "word", "n")), types)
    scored = answered(lambda b, a: _score(b, a, slots, total, types, mixture), SCORES, blocks, answers.select("slot", "block", "n"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
