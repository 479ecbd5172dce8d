"""Document operators against brute-force statements of the same results."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tidemark.llm import exact, lm, mixing, neardup, packing, quality, repeats
from tidemark.llm.components import components
from tidemark.llm.jobs import documents

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, key long, row long, fold long, norm string"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Documents with made-up odd rows: nulls, blanks, copies, a long text, and extra columns
    whose names the operators also use."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(400)]
    edited = [*base[:50], "new", *base[51:]]
    own = [(None, None), ("", "a"), (" \n\t ", "a"), ("one two", "a"), ("one  two", None), (" ".join(base), "b"), (" ".join(edited), "b"),
           ("\n".join(base), "b"), ("x" * 300_000, "c"), ("la " * 3000, "c"), ("É ß " * 90, "c")]
    rows = [(-1 - i, text, source, None, 0, 1, 1, 1, "") for i, (text, source) in enumerate(own)]
    shared = documents(spark, os.path.join(data_dir, "sf0.001"))
    return spark.createDataFrame(rows, SCHEMA).unionByName(shared, allowMissingColumns=True).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub("[\x20\x09-\x0D]+", " ", text)].append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact.copies(docs).collect()} == expected


def test_one_of_several_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")], "doc_id long, text string")
    kept = sorted((str(r.doc_id), r.group_size) for r in exact.copies(rows).collect() if r.kept)
    assert kept == [("1", 3), ("None", 1)]


def test_quality_counts(docs, texts):
    for r in quality.quality_verdicts(docs).collect():
        text = texts[r.doc_id]
        words, lines, seen = WORD.findall(text), 0, set()
        for line in text.split("\n"):
            lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        fives = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if fives[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert r[1:6] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), lines, len(twice))
        assert r.base_failed == (len(words) < 10 or 100 * len(twice) > 20 * len(words))


def test_shared_lines_are_cut_and_depleted_documents_go(spark):
    draw = random.Random(5)
    prose = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    notice = "all rights are reserved by the owner of this made up site and its partners"
    rows = [(i, f"{prose(40)}\n{notice.upper() if i % 2 else notice}", "s") for i in range(60)]
    rows += [(i, f"{notice}\n{prose(3)}", "s") for i in range(60, 70)] + [(i, rows[0][1], "s") for i in range(70, 200)]
    kept = {r.doc_id: r.text for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert set(kept) == {*range(60), *range(70, 200)}
    assert all(text == rows[i][1].split("\n")[0] for i, text in kept.items())


def test_lines_of_a_long_template_are_shared(spark):
    """Made-up pages of one host: a tenth of them are 80% template."""
    draw = random.Random(6)
    prose = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    template = "\n".join(prose(10) for _ in range(8))
    rows = [(i, f"{template}\n{prose(20)}" if i < 60 else prose(50), "s") for i in range(600)]
    found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: (r.shared_words, r.kept) for r in found} == {i: (80, False) if i < 60 else (0, True) for i in range(600)}


def test_near_copies(docs, texts):
    grams = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
        seen = Counter()
        grams[i] = set()
        for j in range(max(bool(words), len(words) - 4)):
            gram = tuple(words[j : j + 5])
            seen[gram] += 1
            grams[i].add((gram, seen[gram]))
    least = {i: i for i in texts}
    find = lambda i: i if least[i] == i else find(least[i])
    ids = sorted(i for i in texts if grams[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(grams[a] & grams[b])
            if common and common >= 0.8 * (len(grams[a]) + len(grams[b]) - common):
                least[max(find(a), find(b))] = min(find(a), find(b))
    assert {r.doc_id: r.class_id for r in neardup.near_copies(docs).collect()} == {i: find(i) for i in texts}


def test_near_copies_within_a_template_are_all_found(spark):
    """Made-up letters from one template, all 0.797 alike, and 0.806 alike in pairs."""
    draw = random.Random(7)
    prose = lambda n: [f"w{draw.randrange(10**9)}" for _ in range(n)]
    template, rows = prose(6000), []
    for i in range(0, 24, 2):
        both = prose(40)
        rows += [(j, " ".join(template + both + prose(725))) for j in (i, i + 1)]
    found = neardup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(24)}


def test_word_edits():
    for seed in range(200):
        draw = random.Random(seed)
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(9))] for _ in "ab")
        table = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = min(table[i][j] + (x != y), table[i][j + 1] + 1, table[i + 1][j] + 1)
        assert neardup.edits(np.array(a), np.array(b), 9) == table[-1][-1]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)]
    found = components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {*((i, 0) for i in range(1, 41)), (101, 100), (102, 100)}


def check_repeats(docs, texts, most=repeats.MOST):
    """Compare with a count of all 200-byte strings; ``texts`` holds the text of each doc_id."""
    data = {i: text.encode() for i, text in texts.items()}
    seen = Counter(hash(x[i : i + 200]) for x in data.values() for i in range(len(x) - 199))
    for r in repeats.remove_repeats(docs, most).collect():
        x = data[r.doc_id]
        spans = repeats.merge([(i, i + 200) for i in range(len(x) - 199) if seen[hash(x[i : i + 200])] > 1])
        assert [(s.low, s.high) for s in r.spans] == spans
        left = bytearray(x)
        for low, high in reversed(spans):
            del left[low:high]
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(x), len(x) - len(left), hashlib.sha256(left).hexdigest())


def test_repeated_passages(docs, texts):
    check_repeats(docs, texts)


def test_repeats_in_periodic_texts_and_crowded_passages(spark):
    draw = random.Random(11)
    passage = "".join(draw.choices("abcdefgh ", k=700))
    periods = ["<br>\n", "-", "ab", "=-=-=", "\u00e9", "a" * 150 + "b", "x" * 199 + "y"]
    own = [(period * 500)[: draw.randint(150, 620)] for period in periods for _ in range(4)]
    for _ in range(60):  # parts of one passage in different surroundings
        a, b = sorted(draw.sample(range(700), 2))
        own.append("".join(draw.choices("ijklm", k=draw.randint(0, 90))) + passage[a:b] + "".join(draw.choices("nopq", k=draw.randint(0, 90))))
    texts = dict(enumerate(own))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for most in (repeats.MOST, 5, 1):
        check_repeats(frame, texts, most)


def test_maximal_repeats_cover_all_repeated_strings():
    draw = random.Random(12)
    for _ in range(400):
        texts = ["".join(draw.choices("ab" if draw.random() < 0.5 else "a\0", k=draw.randint(0, 30))).encode() for _ in range(draw.randint(1, 5))]
        texts = [t + t[:1] * draw.randint(0, 20) for t in texts if t] or [b"a"]
        seen = Counter(t[i : i + 6] for t in texts for i in range(len(t) - 5))
        expected = {(n, i) for n, t in enumerate(texts) for i in range(len(t) - 5) if seen[t[i : i + 6]] > 1}
        found = list(repeats.maximal_repeats(texts, 6))
        assert {(n, start + i) for size, places in found for n, start in places for i in range(size - 5)} == expected
        for size, places in found:  # each with all its occurrences
            string = {texts[n][start : start + size] for n, start in places}
            assert len(string) == 1
            string = string.pop()
            assert sorted(places) == [(n, i) for n, t in enumerate(texts) for i in range(len(t) - size + 1) if t[i : i + size] == string]


def test_maximal_repeats_have_all_occurrences():
    found = {(size, tuple(sorted(places))) for size, places in repeats.maximal_repeats([b"xabcdy", b"zabcdw", b"abcq"], 3)}
    assert found == {(4, ((0, 1), (1, 1))), (3, ((0, 1), (1, 1), (2, 0)))}


def test_scores(docs, texts):
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t)] + [None] for i, t in texts.items()}
    fold = {i: zlib.crc32(str(i).encode()) % 5 for i in texts}
    n = Counter(w for i, ws in tokens.items() if fold[i] != 1 for w in ws)
    total, base, score = sum(n.values()), 0.0, 0.0
    for r in lm.score_texts(docs).collect():
        words = tokens[r.doc_id]
        expected = sum(math.log10((n[w] + 0.5) / (total + 0.5 * (len(n) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold[r.doc_id] == 1, len(words), sum(n[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(expected)
        if r.held_out:
            base, score = base + r.base_score, score + r.score
    assert score > base  # the mixture predicts unseen documents better than smoothed frequencies


def test_scores_equal_a_model_of_all_pairs(spark):
    """Dictionaries of all words and pairs give the same scores."""
    draw = random.Random(8)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(3000)]
    texts = {i: " ".join(draw.choice(common if draw.random() < 0.7 else rare) for _ in range(draw.randrange(60))) for i in range(400)}
    fold = {i: zlib.crc32(str(i).encode()) % 5 for i in texts}
    tokens = {i: [None, *t.split(), None] for i, t in texts.items()}

    def counts(folds):
        ids = [i for i in texts if fold[i] in folds]
        return Counter(w for i in ids for w in tokens[i][1:]), Counter(p for i in ids for p in pairwise(tokens[i]))

    def parts(pair, words, pairs):
        seen, overall = words[pair[0]], words[pair[1]] / sum(words.values())
        return seen.bit_length(), pairs[pair] / seen if seen else overall, overall

    rounded = lambda p: 2 ** (round(4 * math.log2(p)) / 4) if p else 0.0
    (words, pairs), rest = counts({0, 2, 3, 4}), counts({2, 3, 4})
    even, events, weights = 1 / (len(words) + 1), defaultdict(list), {}
    for i in texts:
        if fold[i] == 0:
            for pair in pairwise(tokens[i]):
                bucket, after, overall = parts(pair, *rest)
                events[bucket].append((rounded(after), rounded(overall), even))
    for bucket, seen in events.items():
        w = [1 / 3] * 3
        for _ in range(50):
            sums = [1e-3] * 3
            for e in seen:
                p = sum(a * b for a, b in zip(w, e))
                sums = [s + a * b / p for s, a, b in zip(sums, w, e)]
            w = [s / sum(sums) for s in sums]
        weights[bucket] = w

    def expected(i):
        found = [parts(pair, words, pairs) for pair in pairwise(tokens[i])]
        return sum(math.log10(sum(a * b for a, b in zip(weights.get(bucket, [1 / 3] * 3), (*p, even)))) for bucket, *p in found)

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for r in lm.score_texts(docs).collect():
        assert r.score == pytest.approx(expected(r.doc_id))


def test_scores_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, None), (None, "a b"), (None, None), (2, "")]
    found = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == {(1, 3): 2, (1, 1): 1, (None, 3): 1, (None, 1): 1, (2, 1): 1}


def test_mix_comes_near_its_targets(docs, texts):
    rows = mixing.mix_documents(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    assert sum({source[r.doc_id]: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    taken = Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.taken
    for r in rows:
        assert r.target <= 3 * r.source_size + 1e-6
        largest = max(x.size for x in rows if source[x.doc_id] == source[r.doc_id])
        assert abs(taken[source[r.doc_id]] - r.target) <= largest
    assert sorted(rows) == sorted(mixing.mix_documents(docs.repartition(5)).collect())


def test_packing_keeps_conflicts_apart(spark):
    draw = random.Random(1)
    rows = [(i, f"s{draw.randrange(30)}" if i % 3 else "hot", draw.choice([0, 5, 40, 90, 250]), i % 7 or None if i < 70 else i) for i in range(3000)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, size long, cluster long"), 100).collect()
    words, bins = Counter(), defaultdict(list)
    in_source, per_bin = Counter(r[1] for r in rows), len(rows) * 100 / sum(r[2] % 100 for r in rows)
    for r in found:
        words[r.doc_id] += r.size
        if r.sequence:
            bins[r.sequence].append(r)
    assert all(words[i] == size for i, _, size, _ in rows) and {r.doc_id for r in found} == set(range(3000))
    for held in bins.values():
        held.sort(key=lambda r: r.offset)
        assert all(a.offset + a.size == b.offset for a, b in zip(held, held[1:])) and held[-1].offset + held[-1].size <= 100
        clusters = [rows[r.doc_id][3] for r in held if rows[r.doc_id][3]]
        sources = Counter(rows[r.doc_id][1] for r in held)
        assert len(clusters) == len(set(clusters))
        assert all(n <= math.ceil(2 * per_bin * in_source[s] / len(rows)) for s, n in sources.items())


def test_rows_without_an_id_are_dealt_to_all_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 50)
    rows = spark.createDataFrame([(None, "s", 30, None)] * 1000, "doc_id long, source string, size long, cluster long")
    groups = Counter(r.sequence.split("-")[1] for r in packing.pack(rows, 100).collect())
    assert len(groups) == 20 and max(groups.values()) < 100


def test_longer_documents_have_better_odds_and_repeated_rows_are_taken_alike(spark):
    rows = [(i, i, "a", 10 if i % 2 else 40) for i in range(4000)] + [(i, i, "b", 25) for i in range(4000, 8000)]
    rows += [(None, i, "b", 25) for i in range(50)] + [(4000, 4000, "b", 25)] * 3
    found = mixing.sample(spark.createDataFrame(rows, "doc_id long, key long, source string, size long"), weights=(1, 5)).collect()
    assert len(found) == len(rows)
    taken = Counter(r.size for r in found if r.copies and r.size != 25)
    assert 1.5 < taken[40] / taken[10] < 4
    assert len({r.copies for r in found if r.doc_id == 4000}) == 1 and {r.copies for r in found if r.doc_id is None} == {1, 2}


def test_pages_of_reordered_blocks_are_seldom_compared(spark, monkeypatch):
    """Made-up pages that hold the same blocks, each in an order of its own."""
    draw = random.Random(8)
    blocks = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(60)) for _ in range(12)]
    rows = [(i, " ".join(draw.sample(blocks, 12))) for i in range(60)]
    pairs = []
    search = neardup._unsettled
    monkeypatch.setattr(neardup, "_unsettled", lambda *x: pairs.append(search(*x)) or pairs[-1])
    found = neardup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.kept for r in found) and pairs[0].count() < 0.1 * 60 * 59 / 2


def test_one_of_a_large_family_of_near_copies_stays(spark):
    """Made-up pages of one host, among them many that differ in one line."""
    draw = random.Random(9)
    prose = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    page = [prose(10) for _ in range(12)]
    rows = [(i, "\n".join([*page[:-1], prose(10)]), "s", "x") for i in range(25)] + [(i, prose(60), "s", "x") for i in range(25, 425)]
    found = {r.doc_id: r for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string, cut string")).collect()}
    family = [i for i in found if i < 25]
    assert len(family) == 1 and found[family[0]].text == rows[family[0]][1] and len(found) == 401


def test_copies_that_fill_several_partitions(spark):
    rows = [(None if i % 100 == 0 else i, f"{'same  text' if i % 3 else 'text'} {i % 2}") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    found = exact.copies(frame).collect()
    assert Counter((r.keep_id, r.group_size) for r in found) == Counter({(min(i for i in ids if i is not None), len(ids)): len(ids) for ids in groups.values()})
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_a_repeated_long_document_has_sequences_of_its_own(spark):
    rows = spark.createDataFrame([(1, "s", 250, 1)] * 3, "doc_id long, source string, size long, cluster long")
    found = Counter()
    for r in packing.pack(rows, 100).collect():
        found[r.sequence] += r.size
    assert sorted(found.values()) == [50] * 3 + [100] * 6


@pytest.mark.parametrize("operator", [
    exact.copies, quality.quality_verdicts, quality.keep_good, neardup.near_copies, repeats.remove_repeats, lm.score_texts, mixing.mix_documents])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
