import re
import zlib

import pytest
import zstandard
from pyspark.sql import functions as F

from halfstar.llm.jobs import document_languages, read_corpus_table
from halfstar.llm.language import LanguageModel
from tests.llm.support import documents, prose, load_sample_table
from tests.support import frame, get_sample_dir

LABELLED_SCHEMA = "text STRING, lang STRING"


def test_held_out_accuracy(spark):
    result = (
        document_languages(spark, get_sample_dir("sf0.01"))
        .toPandas()
        .merge(load_sample_table("documents", "sf0.01"))
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all() and result.rejected.mean() < 0.02
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = read_corpus_table(spark, get_sample_dir("sf0.001"), "documents")
    model = LanguageModel.fit(df, passages=3)
    assert model == LanguageModel.fit(df.repartition(5), passages=3)
    assert len(model.dictionaries) == 4 and all(
        len(text.decode()) <= 3 * 514 for text in model.dictionaries.values()
    )


def test_fits_language_with_only_duplicate_documents(spark):
    df = frame(
        spark, [(prose(20, 1), "one")] * 3000 + [(prose(20, 2), "two")], LABELLED_SCHEMA
    )
    assert list(LanguageModel.fit(df, passages=2).dictionaries) == ["one", "two"]


def test_edge_case_rows(spark):
    text_one, text_two = prose(70, 1), prose(70, 2)
    labelled = [
        (text_one, "one"),
        (text_two, "two"),
        (text_two, "two"),
        (None, "x"),
        ("12", "y"),
        (prose(70, 3), None),
    ]
    model = LanguageModel.fit(frame(spark, labelled, LABELLED_SCHEMA))
    cases = [
        (None, "und", True),
        ("", "und", True),
        ("12 + 3 €", "und", True),
        ("文字", "two", True),
        (prose(2000, 4), None, True),
        *[(text_one.upper().replace(" ", " | "), "one", False)] * 2,
        (f"{text_one} " * 300 + f"{text_two} " * 900, "two", False),
    ]
    df = documents(spark, [text for text, _, _ in cases]).withColumn(
        "score", F.lit("x")
    )
    for row, (_, lang, rejected) in zip(
        model.predict(df).orderBy("doc_id").collect(), cases, strict=True
    ):
        assert (row.lang_pred, row.rejected, row.score == 0) == (
            lang or row.lang_pred,
            rejected,
            lang == "und",
        )
    assert model.predict(df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "labelled, expected",
    [([], ("und", True)), ([(prose(50, 1), "one")], ("one", False))],
)
def test_fewer_than_two_languages(spark, labelled, expected):
    predictions_df = LanguageModel.fit(frame(spark, labelled, LABELLED_SCHEMA)).predict(
        documents(spark, [prose(30, 1)])
    )
    assert tuple(predictions_df.select("lang_pred", "rejected").first()) == expected


def test_predictions_match_reference_compression(spark):
    df = read_corpus_table(spark, get_sample_dir("sf0.001"), "documents")
    model = LanguageModel.fit(df.where("doc_id % 2 = 0"), passages=20)

    def get_compressed_size(text, dictionary):
        normalized = f" {re.sub('[^a-z\x80-\U0010ffff]+', ' ', text.lower()).strip(' ')} ".encode()
        compressor = zstandard.ZstdCompressor(
            7, zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
        )
        return sum(
            len(compressor.compress(normalized[i : i + 2048]))
            for i in range(0, len(normalized), 2048)
        )

    for row in model.predict(df).where("lang_pred != 'und'").collect():
        sizes = {
            lang: get_compressed_size(row.text, dictionary)
            for lang, dictionary in model.dictionaries.items()
        }
        smallest, second_smallest = sorted(sizes.values())[:2]
        margin = (second_smallest - smallest) / second_smallest
        assert (row.lang_pred, row.margin, row.rejected) == (
            min(sizes, key=sizes.get),
            margin,
            margin < 0.01,
        )


def test_sample_budget_is_shared_across_many_labels(spark):
    majority_rows = [
        (prose(200, seed), lang) for seed, lang in enumerate(["one", "two"] * 20)
    ]
    df = frame(
        spark,
        majority_rows + [(prose(5, 100 + i), f"stray{i}") for i in range(300)],
        LABELLED_SCHEMA,
    )
    model = LanguageModel.fit(df)
    assert len(model.dictionaries) == 302
    assert model.predict(df).where("lang_pred != lang").isEmpty()
    capped_dictionaries = LanguageModel.fit(df, total_passages=320).dictionaries
    assert (
        len(capped_dictionaries) == 302
        and 2000 < len(capped_dictionaries["one"]) <= 10 * 514
    )
    assert list(LanguageModel.fit(df, total_passages=3).dictionaries) == [
        "one",
        "two",
        "stray0",
    ]


def test_save_and_load_round_trip(spark, tmp_path):
    model = LanguageModel({"b": b" one ", "a": b" two "})
    model.save(spark, str(tmp_path))
    assert list(LanguageModel.load(spark, str(tmp_path)).dictionaries.items()) == list(
        model.dictionaries.items()
    )
