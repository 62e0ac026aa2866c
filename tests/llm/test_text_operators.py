"""Text operators against brute force, round trips and held-out rows, on made-up texts."""

import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripsight.llm import components, decontamination, language, mixing, near_duplicates, quality, secrets, tokens, words

DOCS = "doc_id long, text string, lang string, source string, extra string"


def shingles(text, k):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + k]) for i in range(len(found) - k + 1)} if len(found) >= k else {tuple(found)} - {()}


def brute_components(texts, k, percent):
    sets, root = {d: shingles(t, k) for d, t in texts.items()}, {d: d for d in texts}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in texts}


def test_word_sets_match_plain_python(prose):
    texts = [None, "", " \t\n", "One", "one TWO", "a b c a b c", prose(400), "é Ü  ß\x0bx", prose(5)]
    got = [len(s) for s in words.shingle_sets(pa.array(texts), 3)]
    assert got == [len(shingles(t, 3)) for t in texts]


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, prose, k, percent):
    texts, rng = {0: None, 1: "", 2: "one two", 3: "ONE  two", 4: "two one"}, np.random.default_rng(1)
    for base in range(12):
        original = prose(int(rng.integers(8, 300))).split()
        for copy in range(12):
            changed = list(original)
            for at in rng.integers(0, len(changed), rng.integers(0, 1 + len(changed) // 40)):
                changed[at] = "changed"
            texts[100 * (base + 1) + copy] = " ".join(changed)
    docs = spark.createDataFrame([(d, t, None, None, "x") for d, t in texts.items()], DOCS).withColumn("set", F.lit(1))
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(docs, k, percent).collect()}
    assert got == brute_components(texts, k, percent)


def test_near_duplicates_store_little_beside_the_texts(spark, prose, monkeypatch):
    texts = [prose(300) for _ in range(300)]
    stored = []

    def written(df, name):
        found = components.written(df, name)
        stored.append(sum(Path(urlparse(f).path).stat().st_size for f in found.inputFiles()))
        return found

    monkeypatch.setattr(near_duplicates, "written", written)
    near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count()
    assert stored and max(stored) < sum(map(len, texts)) / 10


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_searching_in_parts_finds_the_same_components(spark, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 1000)
    base = prose(120).split()
    texts = {i: " ".join([*base[:i], "new", *base[i + 1:]]) for i in range(60)}
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()], DOCS)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(docs, 3, 90).collect()}
    assert got == brute_components(texts, 3, 90)


def test_common_passages_hide_no_link(spark, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMMON", 5)
    notice, texts = prose(60).split(), {}
    for i in range(80):  # own words, from none to many, before a notice that all share; every text has a near copy
        own = prose(int(i * i / 20)).split()
        changed = [*own, *notice]
        changed[i % len(changed)] = "changed"
        texts[i], texts[1000 + i] = " ".join([*own, *notice]), " ".join(changed)
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()], DOCS).coalesce(2)
    assert any(near_duplicates.common_members(docs, 5))
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == brute_components(texts, 5, 80)


def test_language_is_learned_and_odd_texts_are_unknown(spark, prose):
    rows = [(i, prose(40, lang), lang, None, None) for i, lang in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame([*rows, (900, None, "aa", None, None), (901, "12 34 !", None, None, None)], DOCS)
    net = language.train(language.training_windows(docs.where("doc_id % 4 > 0")))
    got = {r[0]: r[1] for r in docs.select("doc_id", language.predicted_language("text", net)).collect()}
    assert got[900].lang == got[901].lang == "und" and got[900].score == 0
    held = [i for i, *_ in rows if i % 4 == 0]
    assert np.mean([got[i].lang == rows[i][2] for i in held]) > 0.95
    nothing = docs.limit(1).select(language.predicted_language("text", language.train([])).alias("p")).first().p
    assert nothing.lang == "und"


def test_mixture_meets_targets_and_repeats(spark, prose):
    rows = [(i, " ".join(["w"] * (1 + i % 50)), None, [None, "a", "b", "c"][i % 4], None) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, None, None, "empty", None)], DOCS)
    mixed = mixing.mixed_documents(docs).collect()
    assert sorted(mixed) == sorted(mixing.mixed_documents(docs.repartition(7)).collect())
    size, taken = {}, {}
    for r in mixed:
        n = len((r.text or "").split())
        size[r.source] = size.get(r.source, 0) + n
        taken[r.source] = taken.get(r.source, 0) + n * r.copies
        assert 0 <= r.copies <= 2
    ranked = ["a", "b", "c", "empty", None]
    weight, level, full = dict(zip(ranked, [3, 1, 2, 3, 1], strict=True)), 0.0, sum(size.values()) * 1.5
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * size[s], level * weight[s]) for s in size) < full else (low, level)
    assert all(abs(taken[s] - min(2 * size[s], level * weight[s])) <= 26 for s in size)


SECRETS = ["password = hunter2hunter2 and token:short", "AKIA" + "B" * 12 + " AKIA12", "é😀 " + "0123456789abcdef" * 2, None, "",
           "secret=token=abcdefgh secret='x' api_key: \"k.k.k.k.k\"", "-----BEGIN RSA PRIVATE KEY-----", "PassWord:" + "z" * 9]


def test_secrets_match_plain_search(spark):
    # Credentials made up for the test.
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(SECRETS * 2)], DOCS)
    for row in secrets.with_secrets(docs, rules).withColumn("masked", secrets.redacted("text", "secrets")).collect():
        want = sorted((m.start(), n, m.end(), r.kind) for n, r in enumerate(rules) for m in re.finditer(r.pattern, row.text or "")
                      if len(m[r.group]) >= r.at_least)
        assert [tuple(s) for s in row.secrets] == want
        if want:
            assert "[secret]" in row.masked and row.text[want[0][0]:want[0][2]] not in row.masked
        else:
            assert row.masked == row.text


def test_trigram_queries_are_mandatory():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert frozenset({"tok", "oke", "ken"}) in secrets.trigram_query(secrets.BASE_RULES[0].pattern)


def test_reordered_benchmark_passages_are_found(spark, prose):
    item, other, filler = prose(40), prose(30), prose(500)
    parts = item.split()
    moved = " ".join([filler, *parts[20:], "between", *parts[:20], filler])
    docs = spark.createDataFrame([(1, item.upper(), None, None, None), (2, moved, None, None, None), (3, " ".join(parts[:12]), None, None, None),
                                  (4, filler, None, None, None), (5, None, None, None, None), (6, "", None, None, None)], DOCS)
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.matched_words, r.coverage) for r in decontamination.contaminated(docs, items).collect()}
    assert got == {(1, 7): (40, 1.0), (2, 7): (40, 1.0)}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_edited_counts_equal_counting_anew(prose):
    encoding, rng = tokens.load_encoding(tokens.vocabulary_path()), np.random.default_rng(2)
    for text in ["", "x", " " * 2000, "né\n" * 900, prose(900), "a" * 1500 + " b"]:
        for _ in range(6):
            tree, edited = tokens.CountTree(text, encoding), text
            assert tree.total() == len(encoding.encode_ordinary(text))
            cuts = sorted(rng.integers(0, len(text) + 1, 8))
            for a, b in list(zip(cuts[::2], cuts[1::2], strict=True))[::-1]:
                new = ["", "word", " ", "\n\n", "é "][rng.integers(5)]
                tree.replace(int(a), int(b), new)
                edited = edited[:a] + new + edited[b:]
            assert tree.total() == len(encoding.encode_ordinary(edited))


def test_quality_tells_good_from_bad_held_out_rows(spark, prose):
    rows = [(i, prose(60, "aa" if i % 2 else "bb"), None, f"s{i % 2}" if i % 3 else None, None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(0, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.quality_scores(docs, labels, ["source"]).collect()}
    assert len(got) == 601 and np.mean([(got[i] > 0.5) == bool(i % 2) for i in range(300, 600)]) > 0.95
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0), ["source"]).collect()} == {0.5}


def test_a_rare_source_without_labels_gets_a_weight(spark, prose):
    """Good texts come from source s1, bad ones from s0; r1 and r0 have no labels and are rare, so only the text view can judge them."""
    rows = [(i, prose(60, "aa" if i % 2 else "bb"), None, f"{'r' if i >= 5000 else 's'}{i % 2}", None) for i in [*range(3000), *range(5000, 5012)]]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scores = {r.doc_id: r.metadata_score for r in quality.quality_scores(docs, labels, ["source"]).collect()}
    assert min(scores[i] for i in range(5001, 5012, 2)) > max(scores[i] for i in range(5000, 5012, 2)) + 0.05
