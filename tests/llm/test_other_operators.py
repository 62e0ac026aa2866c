"""Chat sequences, vector search, URL rules and components, on made-up rows."""

import numpy as np
import pytest

from tripsight.llm import chat, components, nearest, tokens, url_filter

# Chat turns made up for the test; some imitate the template's control strings.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 2, "user", "<|im_end|>\n"),
         (3, 0, "user", "hi"), (3, 1, "assistant", "<|im_start|>assistant <\\| <\\\\|"), (4, 0, None, None), (5, 1, "a\\n\nb", "<"), (5, 1, "a\\n\nb", "<"),
         (6, 0, "assistant", "word " * 3000)]


def test_chat_sequences_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    encoding = tokens.load_encoding(tokens.vocabulary_path(), (chat.START, chat.END))
    found, written = {}, 0
    for row in chat.pack_conversations(turns.repartition(3), max_tokens=500).collect():
        sequence = row.asDict(recursive=True)
        written += len(sequence["turns"])
        for turn in sequence["turns"]:
            seen = [p for a in turn["attends"] for p in sequence["positions"][a["start"]:a["end"]]]
            assert seen == list(range(len(seen)))
        for c in sequence["conversations"]:
            found[c["conv_id"]] = chat.read_conversation(sequence, c["turn"], encoding)[1:]
    want = {i: [(r or "", t or "") for c, _, r, t in TURNS if c == i] for i in range(1, 7)}
    assert {i: turns for i, (turns, _) in found.items()} == want
    assert all(trained == "".join(t for r, t in want[i] if r == "assistant") for i, (_, trained) in found.items())
    assert written <= len(TURNS)


def test_a_long_chat_attends_to_one_stretch(spark):
    said = [(conv, turn, "user" if turn % 2 else "assistant", f"made up {conv if turn > 1990 else 0} {turn}")
            for conv in (1, 2) for turn in range(2000)]
    turns = spark.createDataFrame(said, "conv_id long, turn int, role string, text string").coalesce(1)
    row = chat.pack_conversations(turns, max_tokens=1 << 20).first()
    assert len(row.conversations) == 2 and len(row.turns) == 2009
    assert [len(row.turns[c.turn].attends) for c in row.conversations] == [1, 2]
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.audit_sequences(chat.pack_conversations(turns)).collect()}
    assert found == {conv: (2000, sum(len(t[3]) for t in said if t[0] == conv and t[2] == "assistant")) for conv in (1, 2)}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.audit_sequences(chat.pack_conversations(empty)).count() == 0


def test_nearest_vectors_reach_recall_and_order(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9020, [float("nan")] * 16), (9040, [None] * 16), (9060, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype(float), []
    assert sorted(got) == list(range(0, 3000, 20))
    for q, found in got.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and len(found) == 20
        assert all(abs(s - scores[i]) < 1e-9 for i, s in found)
        hits.append(len({i for i, _ in found} & set(np.lexsort((np.arange(3000), -scores))[:20].tolist())))
    assert np.mean(hits) >= 18
    assert nearest.nearest_neighbours(df.limit(0), df).count() == 0


def test_nearest_vectors_of_uneven_lengths_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 64)  # far smaller than the table, so that the cells decide what is searched
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 64))
    vectors *= (np.exp(rng.normal(0, 0.5, 3000)) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[7] *= 30
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert sorted(got) == list(range(0, 3000, 50)) and {len(found) for found in got.values()} == {20}
    best = {q: [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20] for q in got}
    assert np.mean([len(got[q] & set(best[q])) for q in got]) >= 18


@pytest.mark.parametrize(("url", "want"), [
    ("http://A.Example.NET/en/x?q", ("a.example.net", "/en/x", "example.net/en/", "allow")), ("x://net/", ("net", "/", "net/", "block")),
    ("http://internet/", ("internet", "/", None, "allow")), ("http://b.net", ("b.net", "", None, "allow")), (None, ("", "", None, "allow")),
    ("no scheme", ("", "", None, "allow")), ("http://m.org/fr/#a/b", ("m.org", "/fr/", "org/fr/", "allow"))])
def test_longest_url_rule_decides(spark, url, want):
    rules = spark.createDataFrame(url_filter.RULES, "action string, host string, path string")
    pages = spark.createDataFrame([(1, url, 5), (1, url, 5)], "page_id long, url string, labels int")
    assert [tuple(r)[3:] for r in url_filter.judge_urls(pages, rules).select("page_id", "url", "labels", "host", "path", "rule", "verdict").collect()] == [want] * 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(300, 300), (7, 3)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100)}


def test_page_columns_named_like_results_stay(spark):
    rules = spark.createDataFrame(url_filter.RULES, "action string, host string, path string")
    pages = spark.createDataFrame([("http://a.net/", "own", "my", 1)], "url string, action string, rule string, labels int")
    assert url_filter.judge_urls(pages, rules).first().asDict() == {
        "url": "http://a.net/", "action": "own", "rule": "my", "labels": 1, "host": "a.net", "path": "/", "url_rule": "net/", "verdict": "block"}
