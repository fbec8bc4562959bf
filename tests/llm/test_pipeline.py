import random

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_others(spark, documents, scratch):
    rng = random.Random(6)
    words = ["".join(rng.choices(["ta", "ri", "mo", "len", "sku", "dor"], k=rng.randrange(1, 4))) for _ in range(3000)]
    clean = [(i, " ".join(rng.choices(words, k=80)) + ".") for i in range(300)]
    item = " ".join(rng.choices(words, k=30))
    token = "password=Zk3uQ9xT7bWv2LmP"  # made up
    rows = [
        *clean, (900, clean[5][1]), (901, clean[5][1].replace(".", " !")), (902, "too short"), (903, None), (904, ""),
        (905, f"{item} {clean[7][1][:200]}"), (906, f"{' '.join(rng.choices(words, k=70))} {token}"), (12, clean[12][1]),
    ]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch)
    ids = sorted(r.doc_id for r in result.collect())
    assert set(range(300)) <= set(ids) and len(ids) == len(set(ids))
    assert not {900, 902, 903, 904, 905} & set(ids) and 906 in ids


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_no_rows_and_odd_rows(spark, documents, odd_texts, scratch, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents([]).write.parquet(f"{scratch}/none")
    documents(odd_texts).write.parquet(f"{scratch}/odd")
    none, odd = (stage(spark, spark.read.parquet(f"{scratch}/{name}"), scratch) for name in ("none", "odd"))
    assert none.count() == 0 and odd.count() <= len(odd_texts)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert odd.columns == documents([]).columns
