"""The whole pipeline on made-up documents: each stage's decisions take effect, and clean documents stay."""

from corpus_pipeline import STAGES, remove_benchmark_text, run

from evpulse.llm.secrets import REPLACEMENT
from tests.llm.conftest import prose


def test_each_stage_removes_what_it_should(spark, tmp_path):
    good = [(i, prose(i, 120)) for i in range(100, 160)]
    bad = [(i, prose(i, 120).replace(" ", "!! ")) for i in range(200, 240)]
    passage = prose(999, 30)
    # The token is made up for the test.
    special = [(300, good[0][1]), (301, f"{prose(301, 50)} {passage} {prose(302, 50)}"), (302, prose(303, 50) + " token = 04dbebab91ab85687d33eeaaf9ac699e1188f962")]
    rows = [(i, t, None, None, len(t)) for i, t in good + bad + special]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"), "labels": ([(i, int(i < 200)) for i, _ in good + bad], "doc_id long, quality int"), "benchmark": ([(1, passage)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for name, stage in STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {i for i, _ in good}
    assert left == [clean | {300, 301, 302}, clean | {301, 302}, clean | {302}, clean | {302}]
    assert docs.where("doc_id = 302").first().text.endswith(REPLACEMENT)
    assert {r.doc_id for r in run(spark, str(tmp_path)).where("n_tokens > 0").collect()} == clean | {302}


def test_short_benchmark_items_remove_only_documents_made_of_them(spark, tmp_path):
    passage = prose(999, 10)
    benchmark = [(1, "the"), (2, "Who wrote the first one?"), (3, passage)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, prose(1, 60) + " the " + prose(2, 60)), (2, "who wrote the first one"), (3, "Q: who wrote the first one? A: nobody"), (4, f"{prose(3, 60)} {passage} {prose(4, 60)}"), (5, ""), (6, None), (7, "nothing of it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in remove_benchmark_text(spark, docs, str(tmp_path)).collect()} == {1, 5, 6, 7}
