import glob
import os

import numpy as np
import pytest
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tidemark.llm import pieces, shards
from tidemark.llm.jobs import documents

COLUMNS = "doc_id long, text string, length long"


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    own = spark.createDataFrame([(-1, None, 1), (-2, "", 2), (-3, " \n ", 3), (-4, "漢字 á \U0001f600 zz\x00", 4)], COLUMNS)
    return documents(spark, os.path.join(data_dir, "sf0.001")).select("doc_id", "text").union(own.select("doc_id", "text"))


def test_piece_counts_equal_a_full_tokenizer(texts):
    vocabulary = pieces.vocabulary(pieces.default_vocabulary())
    whole = [("<unk>", 0.0), *vocabulary.items(), *((f"<0x{i:02X}>", min(vocabulary.values())) for i in range(256))]
    tokenizer = Tokenizer(models.Unigram(whole, 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"), pre_tokenizers.Metaspace(prepend_scheme="always", split=False)])
    rows = {r.doc_id: r for r in pieces.count_pieces(texts, vocabulary).collect()}
    for r in texts.collect():
        assert rows[r.doc_id].n_pieces == len(tokenizer.encode(r.text or "").ids), r


def test_piece_counts_of_odd_tables(spark):
    vocabulary = pieces.vocabulary(pieces.default_vocabulary())
    rows = [(None, "some words", 1), (5, "some words", 2), (5, "some words", 2), (6, None, 3), (7, "some words " * 50_000, 4)]
    schema = "doc_id long, text string, n_words long"
    found = {(r.doc_id, r.n_words, r.n_pieces) for r in pieces.count_pieces(spark.createDataFrame(rows, schema), vocabulary).collect()}
    n = next(r[2] for r in found if r[0] == 5)
    assert found == {(None, 2, n), (5, 2, n), (6, 0, 0), (7, 100_000, 50_000 * n)}
    assert not pieces.count_pieces(spark.createDataFrame([], schema), vocabulary).collect()


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000])
def test_slots_are_a_permutation(n):
    slots = shards.permute(np.arange(n), n, 7)
    assert sorted(slots) == list(range(n))
    assert n < 64 or (slots != shards.permute(np.arange(n), n, 8)).any()


def test_shards_hold_every_text(spark, texts, tmp_path):
    texts = texts.union(texts.limit(1)).union(texts.selectExpr("cast(null as long)", "repeat('long text ', 30000)").limit(1))
    ordered = shards.training_order(texts, shards.default_ranks(), length=64)
    tokenizer = shards.encoding(shards.default_ranks())
    shards.write_shards(ordered, str(tmp_path / "out"), tokenizer.n_vocab, length=64)
    rows = sorted(ordered.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert sorted(shards.read_shards(spark, str(tmp_path / "out"), 64).collect(), key=lambda r: r.slot) == rows
    assert len(rows) > shards.PER_SHARD
    records = b"".join(open(f, "rb").read() for k in range(rows[-1].shard + 1) for f in glob.glob(str(tmp_path / f"out/shard={k}/part-*")))
    records = np.frombuffer(records, np.uint8).reshape(len(rows), 149)[:, 20:148].copy().view("<u2")
    found = {}
    for r, ids in zip(rows, records, strict=True):
        found.setdefault((r.doc_id, r.start), []).append(ids[: r.n_tokens].tolist())
    for doc_id, text in {(r.doc_id, r.text) for r in texts.collect()}:
        ids = [token for start in range(0, 10**6, 64) for token in found.get((doc_id, start), [[]])[0]]
        assert ids.pop() == tokenizer.n_vocab
        assert tokenizer.decode(ids) == (text or "")


def test_slots_follow_the_key_alone(texts):
    one, other, third = ({(r.doc_id, r.start): r.slot for r in shards.training_order(texts, shards.default_ranks(), key).collect()} for key in (1, 1, 2))
    assert one == other != third


def test_no_texts_no_shards(texts):
    assert shards.write_training_order(texts.limit(0), shards.default_ranks()).count() == 0
