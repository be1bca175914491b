"""The whole pipeline, from documents to the tokeniser's own ids."""

import corpus_pipeline
from cvelake.llm.pieces import load_processor, read_model

PROSE = ("The river was low that summer and the boats lay on the sand. For weeks the people of the town had been waiting "
         "for rain, and in the evenings they sat on the steps of the old mill and talked about the harvest. It was the "
         "third dry year, and most of them had begun to think of the hills, where a brother or an aunt had a well. ")


def prose(subject):
    """Made-up prose about a subject, unlike that about others."""
    words = PROSE.split()
    return " ".join(f"{w} {subject}{i % 7}" if i % 3 == 0 else w for i, w in enumerate(words))


def test_documents_become_the_tokenisers_ids(spark, tmp_path):
    item = "Which metal melts in the hand of a warm person on a mild day? It is gallium, which melts at thirty degrees."
    texts = {i: prose(name) for i, name in enumerate(["ox", "fig", "rye", "elm", "bay", "yew", "oak", "ash"])}
    texts[20] = texts[0]                      # a copy
    texts[21] = prose("hop") + " " + item     # holds a benchmark item
    texts[22] = "buy now " * 200              # repeats itself
    texts |= {23: None, 24: "", 25: prose("ivy").replace("river", "fleuve é 𝄞")}
    docs = [(i, t, "en", "test", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Nothing is left of the copy but its row.
    assert set(rows) == {*range(8), 20, 25} and rows[20]["ids"] == []
    texts[20] = ""
    processor = load_processor(read_model())
    assert {i: r["ids"] for i, r in rows.items()} == {i: processor.encode(texts[i]) for i in rows}
    assert all(r["restored"] and r["n_ids"] == len(r["ids"]) for r in rows.values())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
