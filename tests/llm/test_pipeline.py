import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallyhouse.sources.files import materialize
from tests.compare import to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    query_documents,
    add_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "held_out",
    "spans",
    "row",
    "n_dropped",
    "digest",
    "ids",
)


def test_each_stage_removes_only_targeted_content(spark, sample_dir):
    def get_sample_texts(condition: str) -> list[str]:
        sql = f"""SELECT DISTINCT replace(text, chr(10), ' ') AS line
            FROM documents JOIN '{sample_dir}/labels.parquet' USING (doc_id)
            WHERE lang = 'en' AND n_chars > 2000 AND {condition} ORDER BY md5(line)"""
        return query_documents(sample_dir, sql)["line"].to_pylist()

    clean = get_sample_texts("quality = 1 AND toxic = 0")[:12]
    toxic, low_quality = (
        get_sample_texts("toxic = 1")[0],
        get_sample_texts("toxic = 0 AND text LIKE '%###%'")[0],
    )
    rows = [
        *((doc_id, f"A common line\n{text}") for doc_id, text in enumerate(clean)),
        *[
            (20, toxic),
            (21, low_quality),
            (22, clean[0]),
            (22, clean[0]),
            (None, f"{clean[1]} the end"),
        ],
    ]
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    documents_df = add_conflicting_columns(documents_df, *CONFLICTING_COLUMNS)

    filtered_df, ids_by_stage = documents_df, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, filtered_df, sample_dir), name)
        assert filtered_df.dtypes == documents_df.dtypes
        ids_by_stage[name] = [
            doc_id
            for (doc_id,) in to_tuples(filtered_df.select("doc_id").sort("doc_id"))
        ]
    assert ids_by_stage["toxicity"] == [None, *range(12), 21, 22, 22]
    assert (
        ids_by_stage["quality_classifier"]
        == ids_by_stage["line_dedup"]
        == [None, *range(12), 22, 22]
    )
    passthrough_values = ["mine"] * (len(CONFLICTING_COLUMNS) + 1)
    assert sorted(to_tuples(filtered_df)) == [
        (doc_id, text, len(text), *passthrough_values)
        for doc_id, text in enumerate(clean)
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, filtered_df, sample_dir)
    assert {doc_id for (doc_id,) in to_tuples(packed_df.select("doc_id"))} == set(
        range(12)
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_packs_all_documents_of_unlabelled_dataset(spark, sample_dir, tmp_path, texts):
    pq.write_table(
        create_documents_df(spark, enumerate(texts)).toArrow(),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {doc_id for (doc_id,) in to_tuples(packed_df.select("doc_id"))} == set(
        range(len(texts))
    )
