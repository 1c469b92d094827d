"""Known documents followed through all stages. All texts and the credential are made up for the test."""

import numpy as np

import corpus_pipeline


def test_known_documents_pass_or_stop_where_they_should(spark):
    draw = np.random.default_rng(11)
    words = ["".join(draw.choice(list("aeioulnrstmdp"), draw.integers(2, 9))) for _ in range(4000)]

    def prose():
        return " ".join(" ".join(draw.choice(words, 12)).capitalize() + "." for _ in range(15))

    good = [prose() for _ in range(300)]
    secret = "Zk3vQ9xLm2Rt8WbY"
    texts = dict(enumerate(good))
    texts |= {1000: good[5], 1001: good[5], 1002: good[6] + " One more word."}
    texts |= {1100: f"{prose()} password = {secret} {prose()}", 1200: "too short", 1201: "again and again " * 80, 1202: None, 1203: ""}
    texts |= {2000 + k: " ".join(f"{a}#{b}|$" for a, b in draw.integers(0, 99, (120, 2))) for k in range(30)}
    docs = spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars int")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, "").cache()
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        assert name == "packing" or docs.columns == columns
        if name == "secrets":
            assert secret not in docs.where("doc_id = 1100").first().text
    assert not kept["quality rules"] & {1200, 1201, 1202, 1203}
    assert not kept["quality classifier"] & set(range(2000, 2030))
    assert len(kept["quality classifier"] & set(range(300))) > 280
    assert {5, 1000, 1001} <= kept["quality classifier"] and len(kept["near-duplicates"] & {5, 1000, 1001}) == 1 and len(kept["near-duplicates"] & {6, 1002}) == 1
    assert kept["near-duplicates"] == kept["secrets"] == kept["packing"]
    assert docs.selectExpr("sum(length)").first()[0] == docs.select("doc_id", "doc_tokens").distinct().selectExpr("sum(doc_tokens)").first()[0]
