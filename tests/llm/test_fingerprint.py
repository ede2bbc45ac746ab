from pyspark.sql import functions as F

from iophase.llm.fingerprint import as_text, containment, merge, similarity, sketch


def test_likeness_follows_shared_text(spark):
    words = [f"word{i}" for i in range(4000)]
    rows = [(0, " ".join(words[:3000]), " ".join(words[1000:])), (1, " ".join(words), " ".join(words)),
            (2, " ".join(words[:500]), " ".join(words)), (3, "a b", "c d"), (4, None, ""), (5, "x", None)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    got = {r["id"]: r for r in df.select("id", similarity(a, b).alias("near"), containment(a, b).alias(
        "held"), as_text(a).alias("a"), as_text(b).alias("b")).collect()}
    assert abs(got[0]["near"] - 0.5) < 0.1
    assert got[1]["near"] == 1 and got[1]["a"] == got[1]["b"]
    assert got[2]["held"] == 1 and got[2]["near"] < 0.25
    assert got[3]["near"] == 0
    assert got[4]["near"] == 1 and got[4]["a"] == ""
    assert got[5]["near"] == 0


def test_sketches_merge(spark):
    parts = [" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 300), (296, 700))]
    df = spark.createDataFrame([(*parts, " ".join(f"w{i}" for i in range(700)))], "a string, b string, ab string")
    got = df.select(merge(sketch(F.col("a")), sketch(F.col("b"))), sketch(F.col("ab"))).first()
    assert got[0] == got[1]
