"""The corpus pipeline's output reflects every stage. All texts and toxic terms here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from billwright.llm import queries
from tests.llm.support import (
    create_corpus_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import group_by_key


def test_encodes_only_clean_deduplicated_documents(spark, tokenizer, tmp_path):
    rng = random.Random(12)
    clean_texts = [generate_text(rng, 100) for _ in range(90)]
    toxic_texts = [
        f"{generate_text(rng, 40)} grubnitz {generate_text(rng, 20)} snarfhog"
        for _ in range(30)
    ]
    duplicates = [
        clean_texts[0],
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 1),
    ]
    rows = make_edge_case_rows(
        *clean_texts, *toxic_texts, *duplicates, clean_texts[2].replace(" ", " # ")
    )
    create_corpus_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(110), "toxic": [0] * 90 + [1] * 20}),
        tmp_path / "labels.parquet",
    )

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {*rows[:90], *rows[-7:]} - {(None, None)}
    assert sort_rows(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in encoded_rows
    ) == sort_rows(expected)
    shards = group_by_key(encoded_rows, lambda row: row.shard).values()
    assert len(shards) > 1 and all(
        sorted(row.place for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )


def test_every_stage_handles_an_empty_table(spark, data_dir):
    empty_df = create_corpus_df(spark, [])
    input_dir = str(data_dir / "sf0.001")
    *filtered_dfs, mixed_df, encoded_df = (
        stage(spark, empty_df, input_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        dict(mixed_df.dtypes)
        == {**dict(empty_df.dtypes), "shard": "bigint", "place": "int"}
        and mixed_df.isEmpty()
    )
    assert (
        all(df.dtypes == empty_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and encoded_df.isEmpty()
    )


def test_toxicity_f1_on_held_out_sample_documents(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    labels_df = spark.read.parquet(str(input_dir / "labels.parquet"))
    scored_df = queries.toxicity_scores(spark, str(input_dir)).join(labels_df, "doc_id")
    (f1,) = (
        scored_df.where("held_out")
        .selectExpr("2 * sum(predicted * toxic) / sum(predicted + toxic)")
        .first()
    )
    assert f1 >= 0.95
