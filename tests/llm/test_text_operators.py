"""Operators on texts against plain Python versions of their definitions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import fingerprints, lines, mixture, near_duplicates, pii
from ebbtide.llm.components import components
from ebbtide.llm.jobs import document_fingerprints, source_weights
from tests.llm.conftest import prose

SPACE = "\x20\t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def _groups(sets):
    group = {key: key for key in sets}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key
    keys = sorted(key for key in sets if sets[key])
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: root(key) for key in sets}


def test_near_duplicates_equal_all_pairs(documents, corpus):
    sets = {key: _shingles(text) for key, text in corpus}
    groups = _groups(sets)
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"])
             for row in near_duplicates.near_duplicates(documents).collect()}
    assert found == {key: (len(sets[key]), groups[key]) for key in sets}


def test_near_duplicates_of_odd_tables(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c D e  f"), (3, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("mine"))
    found = near_duplicates.near_duplicates(odd)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, 2, 1), (1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)], key=str)
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def _cluster(members, others):
    """(doc_id, text): changed copies of a text, the first of them changed less than the others. The words are made up for the test."""
    rng = random.Random(7)
    base = prose(rng, 400)

    def copy(changes):
        text = list(base)
        for place in rng.sample(range(0, 400, 5), changes):
            text[place] = f"new{rng.randrange(10 ** 9)}"
        return " ".join(text)
    return [(i, copy(rng.randint(0, 4) if i < members else rng.randint(7, 14))) for i in range(members + others)]


def test_near_duplicates_of_a_large_cluster_equal_all_pairs(spark):
    corpus = _cluster(60, 60)
    groups = _groups({key: _shingles(text) for key, text in corpus})
    assert 60 < sum(group == 0 for group in groups.values()) < 120
    found = near_duplicates.near_duplicates(spark.createDataFrame(corpus, "doc_id long, text string"))
    assert {row["doc_id"]: row["component_id"] for row in found.collect()} == groups


def test_documents_out_of_reach_are_not_compared_with_each_member_of_a_group(spark, scratch_dir):
    # Members hold all but one of the 60 shingles; other documents hold 40 of them, and 56 are needed at these sizes.
    rows = [(key, doc, 400, key, 0) for doc in range(100) for key in range(60) if key != doc % 60]
    rows += [(key, doc, 400, key, doc) for doc in range(100, 130) for key in range(40)]
    filed = spark.createDataFrame(rows, "key long, doc long, n int, spot int, group long")
    near = spark.createDataFrame([(0, doc) for doc in range(100, 130)], "g long, h long")
    assert near_duplicates._common_keys(filed, near, scratch_dir).count() == 0


def test_shingles_that_are_rare_in_a_group_count_too(spark, scratch_dir):
    # Document 50 shares all its 100 shingles with one member only, which has nothing in common with the others of its group.
    rows = [(key + 1000 * doc, doc, 400, key, 0) for doc in range(9) for key in range(100)]
    rows += [(key + 3000, 50, 400, key, 50) for key in range(100)]
    filed = spark.createDataFrame(rows, "key long, doc long, n int, spot int, group long")
    near = spark.createDataFrame([(0, 50)], "g long, h long")
    found = near_duplicates._common_keys(filed, near, scratch_dir).groupBy("one_a", "one_b").count()
    assert list(map(tuple, found.collect())) == [(3, 50, 100)]


def test_components_of_a_long_chain(spark, scratch_dir):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"), scratch_dir)
    assert dict(map(tuple, found.collect())) == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_repeated_lines_equal_plain_version(documents, corpus):
    split = {key: (text or "").split("\n") for key, text in corpus}
    holders = defaultdict(set)
    for key, parts in split.items():
        for line in parts:
            holders[line.strip(SPACE).translate(LOWER)].add(key)
    expected = {}
    for key, parts in split.items():
        kept = [line for line in parts if len(code := line.strip(SPACE).translate(LOWER)) < 20
                or len(holders[code]) < 3 or key == max(holders[code])]
        expected[key] = ("\n".join(kept), len(parts), len(parts) - len(kept))
    found = lines.drop_repeated_lines(documents).collect()
    assert {row["doc_id"]: (row["text"], row["n_lines"], row["n_dropped"]) for row in found} == expected
    assert any(row["n_dropped"] for row in found)


def test_repeated_lines_keep_other_columns_and_rows(spark):
    line = "a line that is long enough"
    rows = [(1, line), (1, line), (2, line + "\nx"), (3, " " + line.upper()), (None, line + "\ny"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n_lines": F.lit("old"), "gone": F.lit(1)})
    found = lines.drop_repeated_lines(docs)
    assert sorted((row["doc_id"], row["text"], row["n_dropped"], row["gone"]) for row in found.collect() if row["doc_id"]) == [
        (1, "", 1, 1), (1, "", 1, 1), (2, "x", 1, 1), (3, " " + line.upper(), 0, 1)]
    assert sorted(row["text"] for row in found.where("doc_id is null").collect()) == ["", "y"]
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_mixture_meets_targets(spark, corpus):
    rows = [(key, text, [None, "b", "a", "ä"][min(key % 7, 3)]) for key, text in corpus] + [(0, "same", "b")] * 9
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixture.mix(docs, source_weights).collect()
    again = mixture.mix(docs.repartition(3), source_weights).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in found:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    assert len(found) == len(rows)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    weights = {"a": 3, "b": 1, "ä": 2, None: 3}
    free = [s for s in target if target[s] < 2 * sizes[s] * (1 - 1e-9)]
    assert len({round(target[s] / weights[s], 6) for s in free}) <= 1
    assert all(target[s] <= 2 * sizes[s] * (1 + 1e-9) for s in target)
    assert all(target[s] / weights[s] <= target[f] / weights[f] * (1 + 1e-9) for s in target for f in free)
    assert all(abs(taken[s] - target[s]) <= 0.02 * sizes[s] + 3 for s in target), (taken, target)
    assert mixture.mix(docs.limit(0), source_weights).count() == 0


def test_knapsack_fills_every_reachable_budget():
    import numpy as np
    sizes, counts = np.array([0, 3, 5, 70_000]), np.array([4, 2, 3, 5])
    for budget in (8, 10, 11, 13, 70_008):
        assert int(sizes @ mixture.fit_counts(sizes, counts, budget)) == budget
    taken = mixture.fit_counts(sizes, counts, 210_011)
    assert int(sizes @ taken) == 210_011 and (taken <= counts).all()


def test_mixture_takes_every_document_before_a_second_copy(spark):
    docs = spark.createDataFrame([(n, "word " * n, "a") for n in (6, 3, 1)], "doc_id long, text string, source string")
    found = mixture.mix(docs, source_weights, share=1.2).collect()
    assert {row["doc_id"]: row["copies"] for row in found} == {6: 1, 3: 1, 1: 2}


@pytest.mark.parametrize("longest", [300, 3000])
def test_mixture_takes_an_even_share_of_all_lengths(longest):
    import numpy as np
    sizes = np.arange(1, longest + 1)
    counts = 1 + (sizes < 20) * 50
    for share in (0.3, 0.6, 0.95):
        budget = int(share * (sizes @ counts))
        taken = mixture.fit_counts(sizes, counts, budget)
        assert int(sizes @ taken) == budget and (taken <= counts).all()
        for part in np.array_split(np.arange(longest), 5):
            assert abs(taken[part].sum() / counts[part].sum() - share) < 0.1


# All identifiers below are made up for these tests.
PLAIN = [
    ("mail jo.b+x@mail.example.com now", ["email:5:28"]),
    ("a@b.cc@d.ee @x.yy", ["email:0:6"]),
    ("at 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5.6.7.8", ["ip:3:13", "ip:31:38", "ip:39:46"]),
    ("card 4111 1111 1111 1111.", ["card:5:24"]),
    ("card 4111 1111 1111 1112.", []),
    ("call +1 (456) 555-2186!", ["phone:5:22"]),
    ("call +1 456", []),
    ("9" * 50_000 + " " + "@" * 1000 + "a" * 1000, []),
]
DISGUISED = [
    ("write jo (at) mail [dot] example.com today", ["email:6:36"]),
    ("write jo at example dot com today", ["email:6:27"]),
    ("write jо@ехample.com today", ["email:6:20"]),  # with Cyrillic letters
    ("ring plus one four five six 555 two one eight six", ["phone:5:49"]),
    ("Server 10 dot 0 dot 0 dot 5", ["ip:7:27"]),
    ("10[.]0[.]0[.]5", ["ip:0:14"]),
    ("we met at noon and one two more came", []),
    ("available at www.example.com and at home", []),
]


@pytest.mark.parametrize(("text", "spans"), PLAIN)
def test_plain_identifiers(text, spans):
    assert pii.written(pii.find_plain(text)) == ",".join(spans)


@pytest.mark.parametrize(("text", "spans"), DISGUISED)
def test_disguised_identifiers(text, spans):
    plain = pii.find_plain(text)
    assert pii.written(plain + pii.find_disguised(text, plain)) == ",".join(spans)


def test_personal_data_equals_plain_patterns(spark, odd, corpus):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("text")
    for row in docs.select("text", pii.find_personal_data().alias("found")).collect():
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, row["text"] or "")
                        if kind == "email" or all(int(part) < 256 for part in m[0].split("."))]
            assert [(s["start"], s["end"]) for s in row["found"]["plain"] if s["kind"] == kind] == expected


def test_prefix_hashes_find_common_extensions():
    one, other = "abcabcabd" * 40, "xabcabcabd" * 40
    a, b = fingerprints.PrefixHashes(one), fingerprints.PrefixHashes(other)
    for i, j in ((0, 1), (3, 1), (5, 0), (9, 11), (360, 3)):
        length = 0
        while i + length < len(one) and j + length < len(other) and one[i + length] == other[j + length]:
            length += 1
        assert a.common_extension(i, b, j) == length


def test_fingerprints_show_likeness(corpus):
    texts = [text or "" for _, text in corpus]
    assert len({fingerprints.fingerprint(text) for text in texts}) == len(set(texts))
    long = next(text for text in texts if 1000 < len(text) < 5000)
    for share in (0.25, 0.5, 0.9):
        cut = int(len(long) * share)
        near = fingerprints.likeness(fingerprints.fingerprint(long), fingerprints.fingerprint(long[:cut] + "#" * (len(long) - cut)))
        assert share - 0.07 <= near <= share
        near = fingerprints.likeness(fingerprints.fingerprint(long), fingerprints.fingerprint("!" * 500 + long[cut:]))
        assert near <= 1 - share + 0.01
    assert fingerprints.likeness(fingerprints.fingerprint(""), fingerprints.fingerprint(None)) == 1.0


def test_likeness_sees_shared_text_anywhere():
    rng = random.Random(8)
    for words in (200, 2_000, 100_000):
        own, other, more = (" ".join(prose(rng, words)) for _ in range(3))
        like = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
        assert like("A" + own[1:-1] + "Z", "B" + own[1:-1] + "Y") > 0.8
        assert like("Some header\n" + own + "\nfooter", "Another, longer header\n" + own) > 0.8
        moved, shared = like(own + other, more + own), len(own) / max(len(own + other), len(more + own))
        assert shared - 0.15 < moved <= shared + 0.01
        assert like(own, other) < 0.02


def test_edited_texts_end_with_the_next_document(spark, data_root):
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    found = {row["doc_id"]: row for row in document_fingerprints(spark, f"{data_root}/sf0.001").collect()}
    assert found.keys() == texts.keys()
    for key, after in zip(order, order[1:] + order[:1], strict=True):
        text, third = texts[key], len(texts[key]) // 3
        edited = text[:len(text) - third] + texts[after][:third]
        row = found[key]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["fingerprint"] == fingerprints.fingerprint(text)
        assert row["near_edited"] >= 0.55 and 0 <= row["near_next"] <= 1


def test_next_text_runs_through_all_documents(documents, corpus):
    order = sorted(corpus, key=lambda row: -row[0])
    expected = {key: (text, order[(i + 1) % len(order)][1]) for i, (key, text) in enumerate(order)}
    for parts in (1, 7, 400):
        found = fingerprints.with_next_text(documents, parts).collect()
        assert len(found) == len(expected)
        assert {row["doc_id"]: (row["text"], row["next_text"]) for row in found} == expected
    assert fingerprints.with_next_text(documents.limit(0), 3).count() == 0
