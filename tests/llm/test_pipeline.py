"""All pipeline stages on a small corpus. All texts are made up for the test, the abusive word too."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(800)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    leak = prose(40)
    rows = {i: prose(rng.choice([30, 60, 200])) for i in range(300)}
    for i in range(200, 260):
        rows[i] = " ".join(w if k % 6 else "zzgrubwixx" for k, w in enumerate(rows[i].split()))
    rows[150] = prose(50) + " " + leak + " " + prose(50)
    rows[151] = rows[20].upper()
    rows |= {400: None, 401: "", 402: " \n"}
    docs = [(i, t, "en" if i % 2 else None, ["x", "y", None][i % 3], None) for i, t in rows.items()]
    docs += [docs[7]] * 3
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 260)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows


def test_each_stage_on_what_the_one_before_kept(spark, folder, tmp_path):
    path, rows = folder
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, path).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        if name != "sharding":
            assert docs.dtypes == before.dtypes
        left[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert all(r["text"] == rows[r["doc_id"]] for r in docs.collect())
    toxic, clean = set(range(200, 260)), set(rows) - set(range(200, 260))
    assert len(toxic & set(left["toxicity"])) <= 6 and len(clean & set(left["toxicity"])) >= len(clean) - 6
    assert left["toxicity"].count(7) == 4
    groups = left["simhash_near_dedup"]
    assert sorted(set(left["toxicity"]) - set(groups)) == [151, 401, 402] and len(groups) == len(set(groups))
    assert set(groups) - set(left["benchmark_decontamination"]) == {150}
    assert set(left["source_mixing"]) <= set(left["benchmark_decontamination"]) - {400}
    assert sorted(left["sharding"]) == sorted(left["source_mixing"])
    places = [(r["shard"], r["slot"]) for r in docs.collect()]
    assert len(set(places)) == len(places)


def test_run_and_empty_table(spark, folder, tmp_path):
    path, _ = folder
    assert corpus_pipeline.run(spark, path).count() > 200
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
