from __future__ import annotations

import os
import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fairstop.llm import plans
from fairstop.sources.scratch import materialize
from tests.llm.building import make_documents_df, random_text


def write_corpus(folder, docs_df, benchmark_df):
    docs_df.withColumn("n_chars", F.length("text")).write.parquet(
        f"{folder}/documents.parquet"
    )
    docs_df.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_df.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_filters_expected_rows_and_preserves_columns(
    spark, tmp_path, tokenizer_dir
):
    rng = random.Random(1)
    clean_texts = [
        *(random_text(rng, 150) for _ in range(39)),
        random_text(rng, 100_000),
    ]
    benchmark_text = random_text(rng, 15)
    edge_cases = {
        40: None,
        41: "",
        42: "123 456",
        43: clean_texts[0],
        44: f"{clean_texts[1]} more",
        45: f"{random_text(rng, 99)} {benchmark_text}",
    }
    ids = [*range(40), 2, None, *edge_cases]
    texts = [*clean_texts, clean_texts[2], "no id", *edge_cases.values()]
    docs_df = make_documents_df(
        spark,
        texts,
        ids,
        lang=["en", "en", None] * 16,
        source=["hot", "hot", "small", None] * 12,
    )
    folder = write_corpus(tmp_path, docs_df, make_documents_df(spark, [benchmark_text]))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, folder)
        )
        ids_by_stage.append(
            sorted(
                -1 if row.doc_id is None else row.doc_id
                for row in docs_df.select("doc_id").collect()
            )
        )
        assert (
            docs_df.columns == input_columns
            or stage is corpus_pipeline.write_token_store
        )
    assert ids_by_stage[:3] == [
        sorted([-1, 2, *range(40), 43, 44, 45]),
        [*range(40), 45],
        [*range(40)],
    ]
    assert (
        set() < set(ids_by_stage[3]) < set(range(40))
        and ids_by_stage[4] == ids_by_stage[3]
    )


def test_run_writes_tokens_for_retained_documents_and_resumes(
    spark, tmp_path, tiny_data_dir, tokenizer_dir
):
    actual = sorted(
        map(tuple, corpus_pipeline.run(spark, tiny_data_dir, str(tmp_path)).collect())
    )
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, plans.TOKENIZER))
    expected = []
    offset = 0
    for doc in pq.read_table(tmp_path / "mixing").sort_by("doc_id").to_pylist():
        token_ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
                ),
            )
        )
        offset += len(token_ids)
    assert actual == expected and len(actual) > 50
    assert (
        sorted(
            map(
                tuple,
                corpus_pipeline.run(spark, tiny_data_dir, str(tmp_path)).collect(),
            )
        )
        == actual
    )


def test_empty_corpus(spark, tmp_path, tokenizer_dir):
    empty_df = make_documents_df(spark, [], lang=[], source=[])
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, empty_df, empty_df)).collect()
        == []
    )
