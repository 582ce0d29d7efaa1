"""Periodic runs, repeated passages and hash-tree manifests against direct computations.

All texts are made up for the tests, missing, empty, long and repeated ones included.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import merkle, passages, periodic_runs, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs_of(words, min_length, min_periods):
    """All runs by comparing the words at every distance."""
    found = {}
    for p in range(1, len(words) // min_periods + 1):
        i = p
        while i < len(words):
            start = i - p
            while i < len(words) and words[i] == words[i - p]:
                i += 1
            if i - start >= max(min_length, min_periods * p):
                found[start, i] = min(p, found.get((start, i), p))
            i += 1
    return sorted((start, end - start, p) for (start, end), p in found.items())


def test_runs_don_t_depend_on_how_words_are_appended():
    rng = random.Random(7)
    for _ in range(400):
        length, periods = rng.choice([(24, 3), (2, 2), (10, 2), (30, 4)])
        words = []
        while len(words) < rng.choice([20, 60, 300]):
            unit = rng.choices("abcd", k=rng.randint(1, 40))
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 200)]
        finder, values, at = periodic_runs.RunFinder(length, periods), np.array([ord(w) for w in words], np.uint64), 0
        while at < len(words):
            step = rng.choice([1, 3, 50, 1000])
            finder.append(values[at : at + step])
            at += step
        assert finder.runs() == runs_of(words, length, periods)


def test_repetition_report(spark):
    long = " ".join(["x"] * 200_000)
    texts = {
        1: None, 2: "", 3: "a b\tc " * 8, 4: "one two three " * 20 + "end " + "no " * 30, 5: "a " * 23, 6: "p " * 24,
        7: "\x85 é\x0b" * 12 + " \n", 8: long,
    }
    rows = [(i, t) for i, t in texts.items()] + [(None, "a b " * 12), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as start")
    got = queries.repetition_report(docs).collect()
    assert len(got) == len(rows) and sum(r["doc_id"] == 3 for r in got) == 2
    found = {r["doc_id"]: r for r in got}
    for doc_id, text in rows:
        words = [w for w in (text or "").encode().split()]
        runs = [(0, 200_000, 1)] if text is long else runs_of(words, 24, 3)
        gone = {i for start, n, p in runs for i in range(start + p, start + n)}
        row = found[doc_id]
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == sha("".join("%d,%d,%d\n" % r for r in runs))
        assert row["collapsed_sha256"] == sha(" ".join(w.decode() for i, w in enumerate(words) if i not in gone))
    assert tuple(found[4])[2:6] == (61, 30, 1, 30000)
    assert tuple(found[1])[2:6] == (None,) * 4
    assert queries.repetition_report(docs.filter("false")).count() == 0


def passages_removed(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words, gone = [w.decode() for w in (text or "").encode().split()], set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("block_bytes", [2000, 4 << 20])
def test_repeated_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "\x85"]
    shared = [rng.choices(vocabulary, k=n) for n in (19, 20, 21, 60, 300)]
    rows = [(1, None), (2, ""), (3, " \n"), (None, " ".join(shared[3]))]
    for i in range(10, 90):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choice([rng.choice(shared), rng.choices(vocabulary, k=rng.choice([1, 15, 80])), ["w1"] * 25])
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("*", "1 as block", "2 as n_words")
    got = {r[0]: tuple(r)[1:] for r in passages.drop_repeated_passages(docs).collect()}
    assert got == passages_removed(rows)
    assert passages.drop_repeated_passages(docs.filter("false")).count() == 0


def test_rows_that_share_an_id_keep_one_copy(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(5, text), (5, text), (None, None)], "doc_id long, text string").repartition(2)
    got = sorted(r["n_removed"] for r in passages.drop_repeated_passages(docs).collect())
    assert got == [0, 0, 50]


def value(x):
    return "-" if x is None else f"{len(str(x).encode())}:{x}"


def tree_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def listed(spark):
    """Rows of sources of 1, 16, 17 and 300 documents and one without a name; one row is there twice."""
    sizes = {"a": 1, "": 16, "é": 17, None: 3, "hot": 300}
    rows = [(i * 1000 + k, source, None if k % 7 == 0 else f"Text {k}", k) for i, (source, n) in enumerate(sizes.items()) for k in range(n)]
    rows += [rows[-1], (None, "hot", "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long").selectExpr("*", "'en' as lang", "7 as tree")
    return rows, docs


def test_manifest(listed):
    rows, docs = listed
    got = merkle.manifest(docs, keep=["n_chars"]).select(
        "*", merkle.folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(got) == len(rows)
    sources = defaultdict(list)
    for doc_id, source, text, n in rows:
        sources[source].append((doc_id is not None, doc_id or 0, sha("".join(map(value, [doc_id, source, "en", n, text])))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: tree_of([leaf for *_, leaf in sorted(sources[s])]) for s in order}
    root = tree_of([subroots[s] for s in order])
    of_leaf = {leaf: subroots[s] for s in order for *_, leaf in sources[s]}
    for row in got:
        assert (row["subroot"], row["root"], row["folded"]) == (of_leaf[row["leaf"]], root, root)
    assert sum(len(r["proof"]) == 1 for r in got) == 1  # the lone document's only siblings are the other sources
    assert merkle.manifest(docs.filter("false")).count() == 0


def test_changed_rows_are_not_verified(listed):
    rows, docs = listed
    stored = merkle.manifest(docs)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 10 == 1, F.upper("text")).otherwise(F.col("text")))
    stranger = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long"))
    got = merkle.verify(changed.unionByName(stranger), stored).collect()
    assert len(got) == len(rows) + 1
    upper = {i for i, _, text, _ in rows if i is not None and i % 10 == 1 and text}
    assert {r["doc_id"] for r in got if not r["verified"]} == upper | {-1}


def test_automata_need_few_characters_for_many_words():
    words = passages.Block([" ".join(map(str, range(100_000)))], 20)
    assert len(set(words.characters())) < 1000
