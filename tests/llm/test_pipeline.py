"""All texts and email addresses in these tests are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm.jobs import resolve_vocabulary_file
from halfstar.llm.language import LanguageModel
from tests.llm.support import prose
from tests.support import to_multiset, frame

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
CONFLICTING_COLUMNS = (
    "row",
    "rejected",
    "kept",
    "n",
    "n_hit",
    "spans",
    "length",
    "_sought_doc_id",
    "_computed",
    "_masked",
)

TEXT = prose(60, 1)
LONG = f"{prose(60, 2)} " * 3000
EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, None, 0),
    (3, LONG, "en", None, len(LONG)),
    *[(4, TEXT, "en", "b", len(TEXT))] * 2,
    (5, TEXT, None, "c", len(TEXT)),
    (None, TEXT, None, None, len(TEXT)),
    (None, None, None, None, None),
]


def write_corpus(spark, data_dir, rows):
    corpus_df = frame(spark, rows, CORPUS_SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, [(1, prose(15, 9))], "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {
        1: prose(60, 1),
        2: prose(61, 1),
        3: f"{prose(40, 3)} {prose(12, 9)}",
        4: f"{prose(50, 4)}, jane [at] example.org",
        5: None,
        6: "",
        7: "12345",
        8: f"{prose(60, 8)} " * 2000,
        None: prose(60, 10),
    }
    rows = [(doc_id, text, "en", None, None) for doc_id, text in texts.items()]
    corpus_df = write_corpus(spark, tmp_path, [*rows, rows[0]])

    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    decode = Tokenizer.from_file(resolve_vocabulary_file()).decode
    packed = {
        doc_id: b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        for doc_id in texts
    }
    decoded = {
        doc_id: decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in packed.items()
        if ids
    }
    assert decoded == {
        1: texts[1],
        4: f"{prose(50, 4)}, [EMAIL]",
        8: texts[8],
        None: texts[None],
    }

    clean_df = corpus_df.filter("doc_id = 2").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, clean_df, str(tmp_path))
        assert (
            result_df.dtypes == clean_df.dtypes
            and result_df.collect() == clean_df.collect()
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {0, 1, 7}),
        ("near_dedup", {4, 5}),
        ("decontamination", ()),
        ("pii", ()),
    ],
)
def test_cleaning_stages_handle_edge_cases(spark, tmp_path, name, dropped):
    corpus_df = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, corpus_df, str(tmp_path))
    assert result_df.dtypes == corpus_df.dtypes
    assert to_multiset(result_df) == Counter(
        row + CONFLICTING_COLUMNS
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in dropped
    )


def test_packing_handles_edge_cases(spark, tmp_path):
    chunks_df = corpus_pipeline.pack(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS), str(tmp_path)
    )
    encode = Tokenizer.from_file(resolve_vocabulary_file()).encode
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(encode(text or "", add_special_tokens=False)) + 1
    assert dict(chunks_df.groupBy("doc_id").sum("length").collect()) == expected


def test_unlabelled_corpus_skips_language_filter_unless_model_is_provided(
    spark, tmp_path, caplog
):
    corpus_df = write_corpus(
        spark, tmp_path, [(1, TEXT, None, None, None), (2, "12345", None, None, None)]
    )
    for unlabelled_df in (corpus_df, corpus_df.drop("lang")):
        caplog.clear()
        assert (
            corpus_pipeline.keep_clear_languages(
                spark, unlabelled_df, str(tmp_path)
            ).count()
            == 2
        )
        assert "No language is known" in caplog.text
    chunks_df = corpus_pipeline.run(
        spark, str(tmp_path), LanguageModel({"en": TEXT.encode()})
    )
    assert {chunk.doc_id for chunk in chunks_df.collect()} == {1}
    ambiguous_model = LanguageModel({"en": TEXT.encode(), "de": TEXT.encode()})
    assert corpus_pipeline.keep_clear_languages(
        spark, corpus_df, str(tmp_path), ambiguous_model
    ).isEmpty()
