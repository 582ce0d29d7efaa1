"""Quality, duplicates, similarity and language model against direct computations.

All texts are made up for the tests, repeats, null ids and missing texts included.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import exact_dedup, id_filter, jaccard_join, ngram_lm, quality
from orderflow.llm.words import CHUNK_BYTES, hash_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words_of(text, lower=True):
    return WORD.findall((text or "").translate(LOWER) if lower else text or "")


def made_up_rows(seed=3):
    """Texts with copies, near copies, junk, odd white space, missing and empty ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["The", "the", "é", "naïve", "\x85x"]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 5, 40, 120, 400]))
        rows.append((i, " ".join(words)))
        for k in range(rng.randint(0, 3)):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            rows.append((1000 + i * 10 + k, rng.choice([" ", "\n", "  "]).join(rng.choice([words, changed]))))
    rows += [(5000, None), (5001, ""), (5002, " \t\n"), (5003, "one"), (5004, "one"), (5005, "#*$ " * 80), (5006, "x" * 3000)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    return table.selectExpr("*", "'extra' as kept", "1 as n_words", "2 as component_id", "3 as score")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_word_hashes_tell_words_apart():
    texts = ["a b a", None, "", "A\tb\né", "x" * (CHUNK_BYTES + 5) + " b", " b" * CHUNK_BYTES]
    hashes, bounds = hash_words(texts)
    expected = [words_of(t) for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in expected]
    seen = dict(zip((w for ws in expected for w in ws), hashes.tolist()))
    assert [seen[w] for ws in expected for w in ws] == hashes.tolist()
    assert len(set(seen.values())) == len(seen)


def test_quality_measures(docs, empty):
    rows = {r["doc_id"]: r for r in quality.judge(quality.with_measures(docs, ["doc_id"])).collect()}
    for doc_id, text in made_up_rows():
        words, seen, dup_lines = words_of(text, lower=False), set(), 0
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
        for line in (text or "").split("\n"):
            if words_of(line):
                dup_lines += line in seen
                seen.add(line)
        row = rows[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup_lines, len(covered))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.judge(quality.with_measures(empty, ["doc_id"])).count() == 0


def test_word_variety_does_not_depend_on_length():
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(40_000)]
    frequency = [1 / (i + 20) for i in range(len(vocabulary))]
    clean = rng.choices(vocabulary, frequency, k=300_000)
    poor = rng.choices(vocabulary[:500], k=300_000)
    assert 1 - len(set(clean)) / len(clean) > 0.75
    votes = quality.measure([" ".join(x) for x in (clean[:3000], clean, poor[:3000], poor)])[-1]
    assert [int(v[3]) for v in votes] == [quality.SOUND, quality.SOUND, quality.JUNK, quality.JUNK]


def test_votes_are_weighed_by_estimated_reliability():
    """Made-up votes of six rules: two kinds of junk, each seen by three rules that err or abstain."""
    rng = np.random.default_rng(13)
    kind = rng.choice(3, 20_000, p=[0.8, 0.1, 0.1])
    error = np.array([0.02, 0.05, 0.1, 0.02, 0.05, 0.1])
    says_junk = (np.arange(6) // 3 + 1 == kind[:, None]) ^ (rng.random((len(kind), 6)) < error)
    votes = np.where(rng.random(says_junk.shape) < 0.1, quality.ABSTAIN, np.where(says_junk, quality.JUNK, quality.SOUND))
    patterns = ["".join(map(str, v)) for v in votes.tolist()]
    model = quality.fit_votes(Counter(patterns))
    kept = np.array([model.posterior[p] >= quality.KEEP_FROM for p in patterns])
    all_pass = ~(votes == quality.JUNK).any(1)
    assert model.tables[0, :, quality.JUNK] == pytest.approx(error, abs=0.03)
    assert (kept == (kind == 0)).mean() > 0.95 > (all_pass == (kind == 0)).mean()
    assert kept[kind == 0].mean() > 0.95 > 0.8 > all_pass[kind == 0].mean()


def test_one_vote_for_junk_can_be_overruled():
    patterns = {"11111111": 9000, "21111122": 600, "11222111": 600, "11111112": 20, "11111211": 3}
    posterior = quality.fit_votes(patterns).posterior
    assert min(posterior[p] for p in ("11111111", "11111112", "11111211")) >= quality.KEEP_FROM
    assert max(posterior["21111122"], posterior["11222111"]) < 0.1
    assert quality.fit_votes({}).posterior == {}


def test_exact_duplicates(spark, docs, empty):
    groups = {}
    for doc_id, text in made_up_rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    rows = {r["doc_id"]: tuple(r) for r in exact_dedup.duplicates(docs).collect()}
    expected = {
        i: (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    assert rows == expected
    assert exact_dedup.duplicates(empty).count() == 0
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in groups.values())


def test_ids_select_rows_without_a_join_of_all(spark):
    ids = spark.createDataFrame([(i,) for i in range(0, 20_000, 100)] + [(None,)], "id long")
    rows = spark.createDataFrame([(i, f"t{i}") for i in range(20_000)] + [(None, "none")], "doc_id long, text string")
    wanted = {*range(0, 20_000, 100), None}
    likely = {r["doc_id"] for r in id_filter.likely_in(rows, "doc_id", ids).collect()}
    assert wanted <= likely and len(likely) < 3000
    others = id_filter.not_in(rows, "doc_id", ids)
    assert others.columns == rows.columns
    assert Counter(r["doc_id"] for r in others.collect()) == Counter([*({*range(20_000)} - wanted), None])
    assert id_filter.not_in(rows, "doc_id", ids.limit(0)).count() == 20_001


def test_repeated_ids_keep_each_text_once(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (2, "a  b"), (3, "d"), (None, "e"), (None, "e"), (None, "d")]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, "a b"), (1, "c"), (3, "d"), (None, "e")])


def test_quotient_filters_merge_without_loss():
    rng = np.random.default_rng(5)
    parts = [rng.integers(0, 500, 1000, dtype=np.uint64) << np.uint64(50) for _ in range(3)]
    runs = {}
    for part in parts:
        for quotient, remainders, counts in exact_dedup.QuotientFilter(part).runs():
            runs.setdefault(quotient, ([], []))
            runs[quotient][0].append(remainders)
            runs[quotient][1].append(counts)
    merged = Counter()
    for quotient, run in runs.items():
        for remainder, count in zip(*exact_dedup.merge_runs(*run)):
            merged[quotient << (64 - exact_dedup.QUOTIENT_BITS) | int(remainder)] = int(count)
    assert merged == Counter(np.concatenate(parts).tolist())


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_components_match_all_pairs(docs, empty, n, percent):
    sets = {}
    for doc_id, text in made_up_rows():
        words = words_of(text)
        sets[doc_id] = set(zip(*(words[k:] for k in range(n)))) if len(words) >= n else {tuple(words)} - {()}
    component = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_components(docs, n, percent).collect()}
    assert rows == {i: (len(sets[i]), component[i]) for i in ids}
    assert len(set(component.values())) < len(ids)
    assert jaccard_join.link_components(empty, n, percent).count() == 0


@pytest.mark.parametrize("small_region", [1, 16, 1000])
def test_a_common_passage_ties_nobody(monkeypatch, small_region):
    """Sets that share a tenth of their n-grams, and near copies of some of them."""
    monkeypatch.setattr(jaccard_join, "SMALL_REGION", small_region)
    rng = np.random.default_rng(3)
    common, sets = rng.integers(0, 2**63, 30, dtype=np.uint64), []
    for i in range(400):
        own = np.concatenate([common, rng.integers(0, 2**63, 270, dtype=np.uint64)])
        sets += [own, np.concatenate([own[:-20], rng.integers(0, 2**63, 15, dtype=np.uint64)])] if i < 50 else [own]
    by_width = {}
    for key, own in enumerate(sets):
        for pivots, row in jaccard_join.pivots_by_class(np.sort(own), key, 80):
            by_width.setdefault(len(row), []).append((pivots, row))
    tied = set()
    for found in by_width.values():
        owners = np.repeat(np.arange(len(found)), [len(pivots) for pivots, _ in found])
        pairs = jaccard_join.ties(np.concatenate([p for p, _ in found]), owners, np.stack([row for _, row in found]), 80)
        tied |= {tuple(sorted(pair)) for pair in pairs.tolist()}
    near = {(2 * i, 2 * i + 1) for i in range(50)}
    assert near <= tied and len(tied - near) < 5  # a sketch may allow a pair that has no link


def test_large_neighbourhoods_are_joined_in_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, jaccard_join.link_components(docs, 3, 90).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", 100)
    assert sorted(map(tuple, jaccard_join.link_components(docs, 3, 90).collect())) == whole


def test_regions_find_every_linked_pair():
    """A family of sets around one centre, large enough to be split by pivots."""
    rng = np.random.default_rng(7)
    sets = []
    for centre in range(6):
        base = rng.integers(0, 2**63, 100, dtype=np.uint64)
        for _ in range(60):
            own = base.copy()
            own[rng.integers(0, 100, rng.integers(0, 25))] = rng.integers(0, 2**63, dtype=np.uint64)
            sets.append(np.unique(own))
    space, found, expected = jaccard_join.Sets(sets, 90), jaccard_join.Union(len(sets)), jaccard_join.Union(len(sets))
    everyone = np.arange(len(sets))
    jaccard_join.join_region(space, everyone, found)
    for i in everyone:
        for j in everyone[space.linked(i, everyone)]:
            expected.join(i, j)
    assert [found.find(i) for i in everyone] == [expected.find(i) for i in everyone]


@pytest.mark.parametrize("block_bytes,spread", [(1 << 24, 2000), (20_000, 5)])
def test_language_model(docs, empty, monkeypatch, block_bytes, spread):
    """All pairs of neighbouring tokens count, however rare the tokens are."""
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ngram_lm, "SPREAD", spread)
    rare = [(9000 + i, f"rare{i // 2} pair{i // 2}") for i in range(3000)]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(rare, "doc_id long, text string"))
    tokens = {i: words_of(t) + [None] for i, t in made_up_rows() + rare}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    pairs = Counter(p for i, ws in tokens.items() if not held_out[i] for p in zip([None, *ws], ws))
    followers = Counter(before for before, _ in pairs)
    total = sum(counts.values())

    def root(w):
        return (counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))

    def after(before, w):
        if not counts[before]:
            return root(w)
        return (max(pairs[before, w] - 0.5, 0) + 0.5 * followers[before] * root(w)) / counts[before]

    rows = ngram_lm.score(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(tokens)
    for row in rows:
        own = tokens[row["doc_id"]]
        assert row["held_out"] == held_out[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10(root(w)) for w in own))
        assert row["score"] == pytest.approx(sum(math.log10(after(*p)) for p in zip([None, *own], own)))
    assert ngram_lm.score(empty).count() == 0


def test_automaton_probabilities_sum_to_one():
    root = np.array([0.3, 0.2, 0.1, 0.4])  # the last stands for all other tokens
    for arcs in ([20, 10, 0, 0], [1, 0, 0, 0], [5, 5, 5, 5], [0, 0, 0, 0]):
        arc = np.array(arcs)
        assert ngram_lm.probability(arc, arc.sum(), (arc > 0).sum(), root).sum() == pytest.approx(1)


def test_short_texts_keep_their_partners(spark):
    """Sets of a few n-grams, many of which have none among the witnesses."""
    rng = random.Random(23)
    rows = []
    for i in range(300):
        words = [f"t{i}x{k}" for k in range(rng.randint(12, 16))]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words, "more"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_components(docs, n=3, percent=90).collect()}
    # With one shingle more, sets of k and k + 1 have a similarity of k / (k + 1).
    for i in range(300):
        k = len(rows[2 * i][1].split()) - 2
        assert got[2 * i + 1] == (2 * i if 100 * k >= 90 * (k + 1) else 2 * i + 1)
