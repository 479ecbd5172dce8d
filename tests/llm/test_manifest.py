"""The Merkle manifest against a tree built in memory, and proofs of rows that were changed."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, extra string, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def expected(rows):
    """Key, leaf, subroot, root and joined siblings of each row."""
    parts = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, row_digest(r)))
             for lang in {r[2] for r in rows}}
    names = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = {n: levels([row_digest(r) for r in parts[n]]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    out = []
    for i, name in enumerate(names):
        for j, row in enumerate(parts[name]):
            text = ""
            for tree, k in ((trees[name], j), (top, i)):
                for level in tree[:-1]:
                    text += "".join(level[k ^ 1 : (k ^ 1) + 1])
                    k //= 2
            out.append((row[0], trees[name][0][j], trees[name][-1][0], top[-1][0], text))
    return sorted(out, key=repr)


def documents(n):
    """Made up for the test: one large part, single rows, nulls in each column, and repeated rows."""
    rows = [(i, "s", "en", i, f"text {i}", "x", "y") for i in range(n)]
    rows += [(5, None, None, None, None, None, None), (None, "s", "dé", 1, "", "x", "y"), (None, "s", "en", 2, "ü" * 50_000, "x", "y")]
    return rows + [rows[0], rows[0], (7, "s", "~", 0, "one", "x", "y")]


@pytest.mark.parametrize("n", [0, 1, 255, 700])
def test_manifest_equals_a_tree_in_memory(spark, n):
    rows = documents(n) if n else []
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = merkle.manifest(docs, keep=("tree",))
    assert found.columns == ["doc_id", "tree", "leaf", "subroot", "root", "proof"]
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof"))).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_trees_of_several_blocks_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BITS", 2)
    rows = documents(150)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA))
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof"))).collect()
    assert sorted(map(tuple, got), key=repr) == expected(rows)


def test_only_the_row_itself_leads_to_the_root(spark):
    docs = spark.createDataFrame(documents(40), SCHEMA)
    changed = merkle.leaf_digest(*[F.concat("text", F.lit("!")) if c == "text" else F.col(c) for c in merkle.COLUMNS])
    same = merkle.leaf_digest(*map(F.col, merkle.COLUMNS))
    docs = docs.withColumn("copy", F.when(F.col("doc_id") % 3 == 0, changed).otherwise(same))
    found = merkle.manifest(docs, keep=("copy",)).withColumn("ok", merkle.fold(F.col("copy"), F.col("proof")) == F.col("root"))
    assert {(r.doc_id, r.ok) for r in found.collect()} == {(r[0], r[0] is None or r[0] % 3 != 0) for r in documents(40)}
