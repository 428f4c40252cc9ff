"""A five-stage pipeline from raw documents to packed training sequences, built on ``halfstar.llm``.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus tables.
All stages except the last preserve their input columns, regardless of column names. No stage truncates long texts,
and empty input produces empty output.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.decontamination import remove_contaminated
from halfstar.llm.jobs import read_corpus_table, resolve_vocabulary_file
from halfstar.llm.language import LanguageModel
from halfstar.llm.minhash import MinHash
from halfstar.llm.near_duplicates import remove_near_duplicates
from halfstar.llm.packing import pack_documents
from halfstar.llm.personal_data import mask_pii
from halfstar.sources.scratch import discard, stage

logger = logging.getLogger(__name__)


def keep_clear_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents that the compression-based ``languages`` model cannot classify confidently.

    If no model is given, one is fitted on the ``lang`` column. If no languages are available, all documents are
    kept and a warning is logged. Otherwise a text is dropped if it is null, has no letters or ties between two
    languages. Documents without a label or id are still classified, and duplicate rows get the same result.
    """
    if languages is None and "lang" in docs.columns:
        languages = LanguageModel.fit(docs)
    if languages is None or not languages.dictionaries:
        logger.warning(
            "No language is known, so all documents pass. Label some of them, or pass a model."
        )
        return docs
    return (
        languages.predict(docs.select(F.struct("*").alias("row"), "text"))
        .filter("NOT rejected")
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    The 0.8 similarity threshold is inclusive. Rows with a null id, a null text or no words are never matched and
    are always kept. Rows with the same id and text are reduced to one.
    """
    return remove_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Matching uses only the text, so duplicate rows get the same result and ids may be null. Null or empty texts
    are kept, and null or empty benchmark items never match.
    """
    return remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are kept, including duplicates and rows without an id. A null text stays null and gets a null
    ``n_chars``; an empty text stays empty. Overlapping matches are replaced with the tag of the first match.
    """
    masked_df = mask_pii(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks into sequences of 1,024 tokens.

    All rows are packed, including duplicates and rows without an id. A null or empty text yields only the EOS token.
    Chunks of equal length are placed in input order. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack_documents(docs, resolve_vocabulary_file(), capacity=1024)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_identifiers),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, languages: LanguageModel | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table. Language filtering of an unlabeled corpus requires ``languages``.

    Each intermediate result is staged as Parquet in the shared directory and deleted once the next one is written.
    """
    *cleaning_steps, final_step = {
        **dict(STAGES),
        "language_id": partial(keep_clear_languages, languages=languages),
    }.values()
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dfs = []
    for step in cleaning_steps:
        docs = stage(step(spark, docs, sf_dir)).frame
        discard(*previous_dfs)
        previous_dfs = [docs]
    return final_step(spark, docs, sf_dir)
