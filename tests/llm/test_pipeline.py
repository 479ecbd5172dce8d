"""The stages from raw documents to packed sequences, on made-up documents."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, cut string, copies long"


def prose(draw, n):
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))


def documents(draw):
    rows = [(i, prose(draw, 60), "en", "abc"[i % 3], 0, "x", 7) for i in range(150)]
    family = [prose(draw, 10) for _ in range(12)]
    rows += [(i, "\n".join([*family[:-1], prose(draw, 10)]), "en", "family", 0, "x", 7) for i in range(200, 240)]
    rows += [(i, rows[0][1], "en", "a", 0, "x", 7) for i in range(300, 310)]  # copies of the first
    rows += [(None, prose(draw, 50), None, None, None, None, None) for _ in range(10)]
    rows += [(400, prose(draw, 70), "en", "b", 0, "x", 7) for _ in range(3)]  # one id, three texts
    return rows + [(500, None, "en", "a", 0, "x", 7), (501, "", "en", "a", 0, "x", 7), (502, prose(draw, 5000), "en", "c", 0, "x", 7)]


def test_filters_keep_one_of_each_text_and_the_rest_reaches_the_sequences(spark, tmp_path):
    rows = documents(random.Random(3))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.exact_copies, corpus_pipeline.near_copies):
        docs = stage(spark, docs, "")
    left = Counter(r.doc_id for r in docs.collect())
    family = [i for i in left if i is not None and 200 <= i < 240]
    assert len(family) == 1 and left == Counter({**dict.fromkeys([*range(150), *family, 502], 1), None: 10, 400: 3})

    words = Counter()
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        words[r.doc_id] += r.size
    assert set(words) <= set(left) and words[family[0]] == 3 * 120
    assert words[None] and words[None] % 50 == 0 and words[400] and words[400] % 70 == 0


def test_repeated_ids_and_rows_without_one_meet_the_targets(spark):
    draw = random.Random(4)
    rows = [(1, prose(draw, 20), "en", "a", 0, "x", 7) for _ in range(50)] + [(None, prose(draw, 20), "en", None, 0, "x", 7) for _ in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = corpus_pipeline.source_mix(spark, docs, "")
    assert taken.columns == docs.columns
    n = Counter(r.source for r in taken.collect())
    assert 1900 <= 20 * sum(n.values()) <= 2100 and n["a"] > 1.8 * n[None] > 0
