"""All stages of the corpus pipeline in a row, on made-up documents and on none."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def _tables(spark, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.coalesce(1).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.when(F.expr("doc_id % 10 = 3"), 0).otherwise(1).alias("quality"), F.lit(0).alias("toxic")
                ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/labels.parquet")


def test_all_stages(spark, scratch, monkeypatch):
    r = np.random.default_rng(7)
    parts = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["tre", "lon", "san", "dur"]}

    def text(lang):
        return "\n".join(" ".join("".join(r.choice(parts[lang], 4)) for _ in range(12)) for _ in range(6))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    copy, line = rows[4][1], rows[6][1].split("\n")[2]
    rows += [(200, copy, "aa"), (201, text("aa") + "\n" + line, "aa"), (202, None, None), (203, "", "aa"), (204, "12 34 !!", "bb")]
    _tables(spark, f"{scratch}/corpus", [(*x, "made up", len(x[1] or "")) for x in rows])

    seen = {}

    def noted(name, stage):
        def run(spark, docs, data_dir):
            seen[name] = {d.doc_id: d for d in docs.collect()}
            return stage(spark, docs, data_dir)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, f"{scratch}/corpus").collect()
    assert set(seen["language"]) - set(seen["lines"]) == {202, 203, 204}            # no letters, no language
    assert line in seen["lines"][201].text and line not in seen["near_duplicates"][201].text
    assert 200 not in seen["mixing"] and set(range(120)) <= set(seen["mixing"])     # the later copy went
    assert {p.doc_id for p in packed} == set(seen["packing"]) <= set(seen["mixing"])
    assert len(seen["packing"]) >= 100 and max(p.offset + p.length for p in packed) <= 4096


def test_no_documents(spark, scratch):
    _tables(spark, f"{scratch}/no-corpus", [])
    assert corpus_pipeline.run(spark, f"{scratch}/no-corpus").count() == 0
