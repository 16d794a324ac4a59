import random

import corpus_pipeline
from postlake.config import new_work_dir


def test_stages_on_made_up_documents(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(900)]
    prose = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    docs = [
        (1, prose[0]), (2, prose[0] + "\n"), (3, prose[1] + " ip 10.1.2.3"), (4, "spam " * 300), (5, prose[2] + " " + prose[3][:200]),
        (6, None), (None, prose[4]), (7, prose[5]),
    ]
    folder = new_work_dir(spark, "test-tables")
    spark.createDataFrame([(*d, "en", "s", 1) for d in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose[3][:200])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in result.collect()} == {1, 3, None, 7}
    assert result.where("n_tokens < 200 OR n_tokens <> size(token_ids)").count() == 0

    table = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, table, folder)
        assert out.columns == table.columns
        assert stage(spark, table.limit(0), folder).count() == 0
