from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fairstop.llm.token_store import read_tokens, write_tokens
from fairstop.llm.tokenizing import Encoder
from tests.llm.building import make_documents_df, random_text


def read(spark, path, where="true"):
    rows = read_tokens(spark, str(path), where).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(tokenizer_dir, name, by_word):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, name))
    encoder = Encoder(tokenizer.to_str(), 2)
    edge_cases = [
        *" \n\x0b\x1c\u00a0\u0301\u030cΣİJa.,!'",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments = st.sampled_from(edge_cases) | st.text(max_size=4)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    @example(
        [
            "İ. \u0958, J\u030c",
            *(
                f"Ab{chr(code_point)}., {chr(code_point)}!"
                for code_point in range(0x300)
            ),
        ]
    )
    def assert_matches_tokenizer(texts):
        actual = [
            np.frombuffer(token_ids, encoder.dtype).tolist()
            for token_ids in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]

    assert encoder.by_word == by_word
    assert_matches_tokenizer()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_in_id_order_across_multiple_files(
    spark, tmp_path, tokenizer_dir, end_id
):
    rng = random.Random(1)
    tokenizer_path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        (-3, "long " * 200_000),
        (-2, "twice"),
        (-2, "twice"),
    ]
    rows += [(3 * i, random_text(rng, rng.randint(1, 30))) for i in range(300)]
    doc_ids, texts = zip(*rng.sample(rows, len(rows)))
    write_tokens(
        make_documents_df(spark, texts, doc_ids),
        str(tmp_path / "a store"),
        tokenizer_path,
        end_id,
        file_text_bytes=200_000,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            np.cumsum([0, *map(len, expected)]).tolist(),
            expected,
        )
    )
    assert len(list((tmp_path / "a store" / "data").iterdir())) > 3
    (tmp_path / "a store" / "data" / "00000001-left-by-a-failed-task.zst").write_bytes(
        b"made-up remains"
    )
    assert read(spark, tmp_path / "a store") == expected
    assert read(spark, tmp_path / "a store", "doc_id IN (3, 9)") == [
        expected[7],
        expected[9],
    ]


def test_dictionary_improves_short_document_compression_and_is_verified_on_read(
    spark, tmp_path, tokenizer_dir
):
    rng = random.Random(2)
    store_dir = tmp_path / "store"
    sentences = [random_text(rng, 8) for _ in range(50)]
    docs_df = make_documents_df(
        spark, [" ".join(rng.sample(sentences, 3)) for _ in range(1000)]
    )
    write_tokens(
        docs_df, str(store_dir), os.path.join(tokenizer_dir, "word_bpe_49k.json"), 2
    )
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(token_ids, "<u2").tobytes()))
        for _, _, token_ids in read(spark, store_dir)
    )
    assert (
        sum(pq.read_table(store_dir / "index")["n_bytes"].to_pylist())
        < size_without_dictionary / 2
    )
    (store_dir / "dictionary.zstd").write_bytes(b"corrupted on purpose")
    with pytest.raises(ValueError, match="dictionary"):
        read(spark, store_dir)


def test_empty_table_writes_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer_dir
):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        os.path.join(tokenizer_dir, "word_bpe_49k.json"),
        2,
    )
    write_tokens(*write_args)
    assert read(spark, tmp_path / "store") == []
    with pytest.raises(FileExistsError):
        write_tokens(*write_args)
