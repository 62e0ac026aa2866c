"""Byte-pair coding against its library, and ranked search against plain counting, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tripsight.llm import byte_pairs, ranked_search, tokens

ODD = ["", None, "a" * 5000, " " * 3000 + "x", "\n\n \t x\x0b\x1c y", "ab" * 700, "é" * 900 + "😀 12'll", "<|endoftext|>", "x" * 70000 + " y\n" * 40000]


def test_tokens_equal_the_librarys_and_decode_to_the_text(spark, prose):
    rng = random.Random(5)
    texts = ODD + [prose(300), "".join(chr(rng.randrange(1, 0x2FFF)) for _ in range(20000)), "".join(rng.choice("aeht ") for _ in range(30000))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts * 2)], "doc_id long, text string, tokens string")
    path = tokens.vocabulary_path()
    rows = byte_pairs.encode_documents(docs, path).select("*", byte_pairs.decoded_bytes("token_ids", path).alias("back")).collect()
    encoding = tokens.load_encoding(path)
    assert len(rows) == len(docs.collect())
    for row in rows:
        assert row.token_ids == encoding.encode_ordinary(row.text or "") and bytes(row.back).decode() == (row.text or "") and row.tokens == "kept"
    assert byte_pairs.encode_documents(docs.limit(0), path).count() == 0


def test_a_new_pair_can_come_before_equal_ones():
    """In this made-up vocabulary merging ab gives abc, which ranks below ab and must be merged before the next ab."""
    ranks = {bytes([b]): b + 10 for b in range(256)} | {b"abc": 1, b"ab": 2, b"ca": 3, b"abca": 4}

    def plain(word):
        parts = [bytes([b]) for b in word]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    rng = random.Random(1)
    words = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 15))) for _ in range(3000)]
    assert byte_pairs.replay_merges(words, ranks) == [[w] if w in ranks else plain(w) for w in words]
    cut = [w for w in words if w not in ranks]
    assert byte_pairs.Merges(ranks).replay(cut) == [np.array([ranks[t] for t in plain(w)], "<u4").tobytes() for w in cut]


def test_words_of_common_length_need_no_index(monkeypatch):
    """Building the index costs a Python step for each byte, so only very long words may be left to it."""
    indexed = []
    monkeypatch.setattr(byte_pairs, "replay_merges", lambda words, ranks, f=byte_pairs.replay_merges: indexed.extend(words) or f(words, ranks))
    path = tokens.vocabulary_path()
    texts = ["Wqzrt ñgaasll 😀😀 xkq " + "qz" * 50, "zzqqj"]
    found = byte_pairs.Encoder(byte_pairs.load_ranks(path)).encode(texts)
    assert found == [np.array(tokens.load_encoding(path).encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert indexed == [b" " + b"qz" * 50]


def test_documents_query_digests_ids_and_bytes(spark, tmp_path):
    spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.document_tokens(spark, str(tmp_path)).collect()}
    ids = np.array(tokens.load_encoding(tokens.vocabulary_path()).encode_ordinary("Two words"), "<u4")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert got == {1: (len(ids), sha(ids.tobytes()), sha(b"Two words")), 2: (0, sha(b""), sha(b""))}


def plain_ranking(docs, items, most):
    terms = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = {d: Counter(terms(t)) for d, t in docs if terms(t)}
    n, df = len(bags), Counter(t for bag in bags.values() for t in bag)
    total, found = sum(bag.total() for bag in bags.values()), []
    for item in {i for i, _ in items}:
        asked, scores = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, bag in bags.items():
            m = 50 + 50 * bag.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in asked if t in bag)
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [1 << 20, 8])
def test_ranking_equals_plain_counting(spark, prose, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    base = [prose(40) for _ in range(12)]
    docs = [(i, " ".join(random.Random(i).sample(base[i % 12].split(), 12 + i % 3))) for i in range(200)]
    docs += [(1000 - i, base[0]) for i in range(90)] + [(2001, None), (2002, ""), (2003, "!? ,"), (2004, "ÀB-aé_" + base[1].upper())]
    items = [(i, " ".join(base[i].split()[:9])) for i in range(12)] + [(20, None), (21, "nowhere"), (22, "Àb aé"), (3, base[4])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS term", "2 AS item", "3 AS length")
    got = ranked_search.ranked_documents(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"), most=30)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 30)


def test_ranking_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
