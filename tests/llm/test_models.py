"""Classifiers on held-out texts, and jobs on small tables with odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import archive, decontamination, jobs, language, quality, toxicity
from tests.llm.conftest import odd_texts, prose


# Insults, languages and junk are invented for these tests.
def _toxic(rng, count):
    rows = []
    for i in range(count):
        words = prose(rng, rng.randint(5, 400))
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), "grobnak" + rng.choice(["", "s", "ish", "er", "ing", "o"]))
        rows.append({"text": " ".join(words), "label": int(i % 3 == 0)})
    return rows


def test_toxic_words_are_found_in_unseen_forms_and_long_texts():
    rng = random.Random(1)
    model = toxicity.fit(_toxic(rng, 600))
    held = _toxic(rng, 300) + [{"text": " ".join(prose(rng, 3000) + ["grobnakky"] + prose(rng, 3000)), "label": 1}]
    scores = model.score([row["text"] for row in held])
    assert sum((score >= 0.7) == row["label"] for score, row in zip(scores, held, strict=True)) >= 0.97 * len(held)
    assert ((model.score(odd_texts()) >= 0) & (model.score(odd_texts()) <= 1)).all()
    assert (toxicity.fit([]).score(["a", None]) == 0.5).all()


def test_languages_are_told_apart_and_doubt_is_marked():
    rng = random.Random(2)
    alphabets = {"xa": "abcdefg", "xb": "efghijkl", "xc": "kélmnop"}

    def text(name):
        return " ".join("".join(rng.choices(alphabets[name], k=rng.randint(2, 7))) for _ in range(rng.randint(4, 60)))
    model = language.fit([{"text": text(name), "label": name} for name in alphabets for _ in range(80)])
    names = [name for name in alphabets for _ in range(50)]
    found = model.predict([text(name) for name in names])
    assert (found["lang_pred"] == names).mean() >= 0.98
    assert list(model.predict([None, "", "12 -- 3", "é"])["lang_pred"]) == ["und", "und", "und", "xc"]
    assert list(language.fit([]).predict(["abc"])["lang_pred"]) == ["und"]


def test_quality_uses_words_structure_and_numbers():
    rng = random.Random(3)

    def row(good):
        words = prose(rng, rng.randint(20, 200))
        return {"text": " ".join(words if good else [word + "$$" for word in words]), "label": int(good), "size": None}
    model = quality.fit([row(i % 2) for i in range(300)], ["size"])
    import numpy as np
    held = [row(i % 2) for i in range(100)]
    scores = model.score([r["text"] for r in held], np.full((100, 1), np.nan))
    assert all((score >= 0.5) == r["label"] for score, r in zip(scores, held, strict=True))
    odd = model.score(odd_texts(), np.array([[np.nan], [np.inf]] * 6))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_sum_of_squares_identity_equals_all_pairs():
    import numpy as np
    rng = np.random.default_rng(0)
    size = (1 << quality.BITS) + quality.STRUCTURE
    model = quality.QualityModel(rng.normal(0, 1, (size, quality.FACTORS + 1)), 0.3, np.zeros(quality.STRUCTURE), np.ones(quality.STRUCTURE))
    texts, none = ["the cat saw the dog"], np.zeros((1, 0))
    _, _, buckets, _ = next(quality._occurrences(texts))
    structure = np.clip(quality._summaries(texts, model.weights)[3][0], -4, 4)
    features = [(b, 1 / len(buckets)) for b in buckets] + [((1 << quality.BITS) + i, v) for i, v in enumerate(structure)]
    logit = model.bias + sum(model.weights[i, 0] * x for i, x in features)
    for a, (i, x) in enumerate(features):
        logit += sum(model.weights[i, 1:] @ model.weights[j, 1:] * x * y for j, y in features[:a])
    assert model.score(texts, none)[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_leaks_are_found_with_other_values_but_not_in_clean_texts(spark):
    rng = random.Random(6)
    item = "When Anna buys 12 apples for 3 dollars each and Anna sells 5 apples, how much does she keep of it?"
    changed = "When Boris buys 40 apples for 7 dollars each and Boris sells 9 apples, how much does she keep of it?"
    mixed = "When Boris buys 40 apples for 7 dollars each and Clara sells 9 apples, how much does she keep of it?"
    other = " ".join(prose(rng, 30))
    wrap = lambda text: " ".join(prose(rng, 60)) + ".\n" + text + " " + " ".join(prose(rng, 60))
    docs = [(1, wrap(item)), (2, wrap(changed)), (3, wrap(mixed)), (4, wrap(other)), (5, wrap(" ".join(other.split()[:12]))),
            (6, item), (None, item), *((10 + i, text) for i, text in enumerate(odd_texts()))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short"), (None, item)], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row for row in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 2), (6, 1)}
    assert found[2, 1]["changed_slots"] > 0 and found[6, 1]["exact_coverage"] == 1.0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def _leaks(spark, docs, items):
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(row["doc_id"], row["item_id"]) for row in decontamination.find_leaks(docs, items).collect()}


def test_leaks_are_found_wherever_names_stand(spark):
    apples = "Anna has 12 apples. Anna buys 5 more. Anna gives 3 to her sister. How many apples does Anna have?"
    docs = [apples.replace("Anna", "Boris"), "1) What is the capital of France?", "Geography\nWhat is the capital of France?",
            "Paris is the capital of France."]
    assert _leaks(spark, docs, [apples, "What is the capital of France?"]) == {(0, 0), (1, 1), (2, 1)}


def test_short_items_and_lists_of_values_are_found_word_by_word(spark):
    items = ["Sort 17, 4, 23, 9, 12, 8", "Why is that?", "Name Anna, Boris, Clara, David and Emil"]
    docs = ["Task: sort 17, 4, 23, 9, 12, 8 now", "but why is that", "why is this", "Sort 1, 2, 3, 4, 5, 6", "Why", "So: " + items[2]]
    assert _leaks(spark, docs, items) == {(0, 0), (1, 1), (5, 2)}


def test_each_changed_copy_in_a_document_is_judged_alone(spark):
    item = "A farmer named Anna has 12 sheep and buys 5 more sheep. After that Anna sells 3 sheep. How many sheep are left? " \
           "Explain your answer in one short sentence."
    change = lambda *values: re.sub("Anna|[0-9]+", lambda m: dict(zip(("Anna", "12", "5", "3"), values))[m[0]], item)
    sheets = [change("Boris", "40", "9", "7"), change("Clara", "30", "8", "2"), change("Emil", "21", "6", "4")]
    longer = [sheet.replace("sells", "gladly sells") for sheet in sheets]
    mixed = change("Boris", "40", "9", "7").replace("that Boris", "that Clara")
    assert _leaks(spark, [" ".join(sheets), "\n".join(["Tasks:", *longer]), mixed], [item]) == {(0, 0), (1, 0)}


def test_numbers_with_commas_and_points_are_one_value(spark):
    item = "A shop sells 900 pens at 3 dollars and gives the money to a school. How much does the school get?"
    changed = item.replace("900", "1,200").replace("3 dollars", "2.5 dollars")
    assert _leaks(spark, [changed, changed.replace("school", "hospital")], [item]) == {(0, 0)}


def test_a_value_kept_in_one_place_and_changed_in_another_is_no_copy(spark):
    item = "On Monday morning Anna walks to the old market and buys bread. In the late evening Anna eats the bread with some friends."
    half = item.replace("evening Anna", "evening Boris")
    assert _leaks(spark, [half, item.replace("Anna", "Boris")], [item]) == {(1, 0)}


def test_the_end_of_a_question_alone_is_no_copy(spark):
    item = "Sort 17, 4, 23, 9, 12, 8, 31, 6, 40 and then give the answer"
    docs = ["Please add 3, 2 and then give the answer to your teacher", "So sort 5, 3, 8, 1 and then give the answer"]
    assert _leaks(spark, docs, [item]) == {(1, 0)}


def test_word_by_word_leaks_equal_a_search_of_all_pairs(spark, sf001):
    """Both ways to join give the same leaks, and those word by word are the ones that comparing all pairs finds."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted(found) == sorted(decontamination.find_leaks(docs, items, broadcast_windows=0).collect())

    def windows(text):
        text = re.sub(r"(?<=[0-9])(?:\.|, ?)(?=[0-9])", "_", text or "")
        words = re.sub(r"[\s.,;:!?\"'()\[\]{}<>|*#$%&]+", " ", text, flags=re.ASCII).strip().lower().split(" ")
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}

    texts = {row["doc_id"]: windows(row["text"]) for row in docs.collect()}
    questions = {row["item_id"]: windows(row["text"]) for row in items.collect()}
    assert all(len(window) == 5 for question in questions.values() for window in question)
    expected = {(doc, item) for item, question in questions.items() for doc, text in texts.items()
                if len(question & text) / len(question) >= 0.8}
    assert expected and {(row["doc_id"], row["item_id"]) for row in found if row["exact_coverage"] >= 0.8} == expected


def test_archive_returns_every_record(spark, scratch_dir):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (0, "u", None), (3, "u", ""), (4, "u", "x" * 500_000),
            (5, "u\r\nX: y", "a\r\n\r\nb"), (5, "u", "a\r\n\r\nb"), (None, "u", "x" * 500_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    archive.write_archive(pages, f"{scratch_dir}/archive")
    records = archive.read_archive(spark, f"{scratch_dir}/archive")
    found = sorted((row["page_id"] or -1, row["record_type"], row["refers_to"], bytes(row["payload"])) for row in records.collect())
    long = b"x" * 500_000
    assert found == [(-1, "response", None, b""), (-1, "revisit", 4, long), (1, "response", None, "<p>é</p>".encode()),
                     (2, "revisit", 1, "<p>é</p>".encode()), (3, "revisit", 0, b""), (4, "response", None, long),
                     (5, "response", None, b"a\r\n\r\nb"), (5, "response", None, b"a\r\n\r\nb")]
    assert spark.read.parquet(f"{scratch_dir}/archive/payloads").count() == 4
    archive.export_warc(records, f"{scratch_dir}/warc")
    files = spark.read.text(f"{scratch_dir}/warc", lineSep="WARC/1.1\r\n").where("value != ''").collect()
    assert len(files) == len(rows) and all("\r\nX: y" not in row["value"] for row in files)


def test_digests_are_written_as_in_warc_files(spark):
    import base64
    import hashlib
    texts = ["", "a", "é" * 100, "hello world"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(archive.sha1_base32(F.col("t").cast("binary")).alias("d"))
    assert [row["d"] for row in found.collect()] == [base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in texts]


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores, jobs.languages, jobs.repeated_lines, jobs.source_mixture,
                                 jobs.benchmark_leaks, jobs.page_archive, jobs.personal_data, jobs.document_fingerprints,
                                 jobs.near_duplicate_groups])
def test_jobs_run_on_odd_tables(spark, odd, job):
    table = {jobs.page_archive: "pages"}.get(job, "documents")
    rows = job(spark, odd).collect()
    assert rows if job is jobs.benchmark_leaks else len(rows) == spark.read.parquet(f"{odd}/{table}.parquet").count()
