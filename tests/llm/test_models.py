"""Near-duplicates, neighbours, quality and threads, against brute force or held-out labels. All texts written here are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pandas as pd

from tickframe.llm import near_duplicates, nearest_neighbours, quality_classifier, quality_rules, queries, quoted_threads


def bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_classes_equal_single_linkage_by_brute_force(spark):
    random = np.random.default_rng(5)
    texts = []
    for family in range(8):
        words = [f"w{x}" for x in random.integers(0, 500, 150)]
        for _ in range(6):
            copy = list(words)
            for at in random.integers(0, 150, random.integers(0, 8)):
                copy[at] = f"v{random.integers(0, 10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0], "", None, "one", "one two", "a b c d e " * 50, "a b c d e " * 51, " \n"]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0)], "doc_id long, text string, size int")
    bags = [bag(t or "") for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both, either = (bags[i] & bags[j]).total(), (bags[i] | bags[j]).total()
            if (texts[i] or "") == (texts[j] or "") or either and both >= 0.8 * either:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = near_duplicates.near_duplicate_classes(documents).collect()
    assert len(rows) == len(texts) + 1 and all(r.class_id == group[r.doc_id] for r in rows)
    kept = near_duplicates.keep_one_per_class(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.near_duplicate_classes(documents.limit(0)).count() == 0


def test_signatures_estimate_the_weighted_similarity():
    a, b = {k: 1 + k % 5 for k in range(60)}, {k: 1 + k % 7 for k in range(20, 80)}
    rows = [near_duplicates.bag_signatures(np.zeros(len(x), int), near_duplicates.mix(np.array(list(x), np.uint64)), np.array(list(x.values())), 1, 4096) for x in (a, b)]
    a, b = Counter(a), Counter(b)
    assert abs((rows[0] == rows[1]).mean() - (a & b).total() / (a | b).total()) < 0.03


def test_most_nearest_neighbours_are_found(spark, data_dir):
    table = pd.read_parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    vectors, ids = np.stack(table["embedding"]).astype(float), table["vec_id"].to_numpy()
    rows = queries.nearest_embeddings(spark, data_dir("sf0.01")).toPandas()
    found = 0
    for query, group in rows.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        found += len(set(best) & set(group["vec_id"]))
        assert np.allclose(group.sort_values("rank")["score"], np.sort(distance[np.isin(ids, group["vec_id"])]), atol=1e-9)
    assert found >= 0.9 * len(rows) and len(rows) == 10 * sum(ids % 100 == 0)


def test_neighbours_in_tight_groups_are_found(spark):
    random = np.random.default_rng(11)
    vectors = (np.repeat(random.normal(size=(60, 16)), 50, axis=0) + random.normal(scale=0.01, size=(3000, 16))).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(3000), "embedding": vectors.tolist()}), "vec_id long, embedding array<float>")
    rows = nearest_neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    best = {q: np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1), kind="stable")[1:11] for q in range(0, 3000, 50)}
    found = sum(v in best[q] for q, v in zip(rows["query_id"], rows["vec_id"]))
    assert found >= 0.95 * 600, found


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]), (1, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 0.0), (2, 2, 1.0)]


def test_quality_statistics_and_verdicts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    rows = quality_rules.judge_documents(documents).toPandas()
    texts = dict(documents.select("doc_id", "text").collect())
    for row in rows.itertuples():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {k + i for k, w in enumerate(windows) if counts[w] > 1 for i in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == wanted
    labels = pd.read_parquet(f"{data_dir('odd')}/labels.parquet").dropna().drop_duplicates("doc_id")
    judged = rows[~rows["base_failed"]].merge(labels, on="doc_id")
    assert judged[judged["quality"] == 1]["kept"].mean() > 0.98 and judged[judged["quality"] == 0]["kept"].mean() < 0.3
    kept = quality_rules.keep_usual_documents(documents)
    assert kept.columns == documents.columns and kept.count() == rows["kept"].sum()
    assert quality_rules.judge_documents(documents.limit(0)).count() == 0


def test_small_sources_are_judged_by_their_own_texts(spark):
    random = np.random.default_rng(2)
    sizes = [("plain", 150, 5), ("plain too", 120, 5), ("long words", 45, 12)]
    rows = [(source, " ".join("".join(map(chr, random.integers(97, 123, length))) for _ in range(80))) for source, n, length in sizes for _ in range(n)]
    rows.append(("plain", rows[-1][1]))
    documents = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    judged = quality_rules.judge_documents(documents).toPandas()
    assert set(judged[~judged["kept"]]["doc_id"]) == {len(rows) - 1}


def test_classifier_agrees_with_held_out_labels(spark, data_dir):
    labels = pd.read_parquet(f"{data_dir('sf0.1')}/labels.parquet")
    judged = queries.quality_scores(spark, data_dir("sf0.1")).toPandas().merge(labels, on="doc_id")
    assert judged[judged["quality"] == 1]["kept"].mean() > 0.98 and judged[judged["quality"] == 0]["kept"].mean() < 0.1
    none = spark.createDataFrame([], "doc_id long, text string")
    assert quality_classifier.keep_good_documents(none).count() == 0


def test_long_and_repeated_texts_train_as_single_rows(spark, monkeypatch):
    """Words of made-up prose and of junk; one text is very long, one has many copies."""
    draw = np.random.default_rng(7)
    prose = ["".join(draw.choice(list("aeioulnrst"), draw.integers(2, 9))) for _ in range(3000)]
    good = [" ".join(draw.choice(prose, 90)).replace(" a", ". A") + "." for _ in range(150)]
    bad = [" ".join(f"{a}#{b}|" for a, b in draw.integers(0, 9, (90, 2))) for _ in range(150)]
    texts = [*good, *bad, " ".join(draw.choice(prose, 200_000)), *["$$ ## @@ " * 30] * 2000, None, ""]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    sizes, train = [], quality_classifier.train_scorer
    monkeypatch.setattr(quality_classifier, "train_scorer", lambda *x: sizes.append((len(x[0]), x[1].max(), max(map(len, x[2])))) or train(*x))
    scores = quality_classifier.with_scores(documents, quality_classifier.fit_scorer(documents)).select("row.doc_id", "score").toPandas().set_index("doc_id")["score"]
    assert (scores[:150] > 0.5).all() and (scores[150:300] < 0.5).all() and scores[301] < 0.5 and scores[300] > 0.5
    ((n, copies, features),) = sizes
    assert n <= 302 and copies == 2000 and features < 2 * len(prose)


def test_replies_are_linked_through_nested_quotes(spark):
    first, second = "shall we meet on tuesday at noon", "noon is fine, where do we meet"
    rows = [
        ("list", 1, 1, "user", first), ("list", 2, 2, "assistant", f"On Monday, A wrote:\n> Shall we  meet on Tuesday at noon\n{second}"),
        ("list", 3, 3, "user", f">> {first}\n> {second}\nin front of the station"), ("other", 4, 4, "user", f"> {first}\nnot from this list"),
        ("list", 5, 5, None, None), ("list", 1, 9, "user", "a repeated id"), (None, None, 1, "user", "no id"),
    ]
    linked = quoted_threads.link_replies(spark.createDataFrame(rows, "mailbox string, message_id long, sent long, role string, text string"))
    got = {r.message_id: (r.conversation_id, r.parent_id, r.turn, r.text) for r in quoted_threads.chat_turns(linked).collect()}
    assert got == {
        1: (1, None, 0, first), 2: (1, 1, 1, second), 3: (1, 2, 2, "in front of the station"), 4: (4, None, 0, "not from this list"), 5: (5, None, 0, ""),
    }


def test_indentation_and_columns_of_other_names(spark):
    code = "def f():\n    return 1\n\n\tx"
    rows = [("list", 1, 1, "user", f"\n\n    indented\n{code}  \n", "a"), ("list", 2, 2, "user", ">     indented\n> def f():\n>     return 1\n  > and\n    mine", "b")]
    messages = spark.createDataFrame(rows, "mailbox string, message_id long, sent long, role string, text string, box string")
    got = {r.message_id: (r.parent_id, r.text) for r in quoted_threads.link_replies(messages).collect()}
    assert got == {1: (None, f"    indented\n{code}"), 2: (1, "    mine")}
    assert quoted_threads.link_replies(messages.limit(0)).count() == 0


def test_repeats_in_a_text_of_a_million_words(spark):
    draw = np.random.default_rng(9)
    words = [f"w{x}" for x in draw.integers(0, 20_000, 1_000_000)]
    words[500:520] = words[900_000:900_020]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {k + i for k, w in enumerate(windows) if counts[w] > 1 for i in range(3)}
    (row,) = quality_rules.with_statistics(spark.createDataFrame([(" ".join(words), "en", "s")], "text string, lang string, source string")).collect()
    assert row.n_repeat_words == len(covered) > 20


def test_short_repeated_and_deeper_quotes_are_linked(spark):
    rows = [
        (1, "Hi.\nLunch?"), (2, "> Hi.\n> Lunch?\nThanks, that works"), (3, "Dinner on friday?"), (4, "> Dinner on friday?\nThanks, that works"),
        (5, "> Thanks, that works\nSee you"), (6, ">> Dinner on friday?\n> a message that is lost\nMe too"), (7, "> Lunch?\nNo\n> Hi.\nHi."), (8, "> Hi.\n> Lunch?\nWhere?"),
    ]
    messages = spark.createDataFrame([("list", i, i, "user", t) for i, t in rows], "mailbox string, message_id long, sent long, role string, text string")
    got = {r.message_id: (r.conversation_id, r.parent_id, r.turn) for r in quoted_threads.link_replies(messages).collect()}
    assert got == {1: (1, None, 0), 2: (1, 1, 1), 3: (3, None, 0), 4: (3, 3, 1), 5: (3, 4, 2), 6: (3, 3, 1), 7: (1, 1, 1), 8: (1, 1, 1)}
