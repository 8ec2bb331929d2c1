"""The corpus filters decide by row, also where ids are null or repeated. All texts are made up."""

import corpus_pipeline


def test_filters_decide_by_row(spark, tmp_path):
    quote = "one two three four five six seven eight nine ten"
    good = [f"Text {k} says that {' '.join(f'w{k}x{i}' for i in range(30))}." for k in range(40)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    spark.createDataFrame([(1, quote)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(100 + k, int(k < 20)) for k in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda found: sorted((r.doc_id or 0, r.text) for r in found.collect())

    labelled = [(100 + k, good[k] if k < 20 else bad[k]) for k in range(40)]
    rows = [(None, good[30]), (None, bad[1]), (7, good[31]), (7, bad[2])]
    found = texts(corpus_pipeline.keep_good_texts(spark, table(labelled + rows), str(tmp_path)))
    assert found == sorted([(0, good[30]), (7, good[31]), *labelled[:20]])

    rows = [(5, good[0]), (5, good[0]), (None, good[0]), (3, good[0]), (None, good[1]), (None, good[1]), (5, good[2]), (6, None), (6, None)]
    found = corpus_pipeline.keep_one_of_each_group(spark, table(rows), str(tmp_path))
    assert sorted((r.doc_id or 0, r.text or "") for r in found.collect()) == sorted([(3, good[0]), (0, good[1]), (5, good[2]), (6, "")])

    rows = [(None, quote), (None, good[0]), (5, f"so {quote}"), (5, good[1])]
    found = texts(corpus_pipeline.drop_benchmark_quotes(spark, table(rows), str(tmp_path)))
    assert found == [(0, good[0]), (5, good[1])]
