"""Jobs over a directory of corpus tables, each a Parquet file or directory named ``<table>.parquet``.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``pages`` (``page_id``, ``url``, ``html``),
``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``). Each job applies one operator to a full table and returns row-level
results, with digests in place of large values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql
from halfstar.llm.archive_reader import read_index, read_records
from halfstar.llm.archive_writer import write_packages
from halfstar.llm.conversations import repair_conversations
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.fixed_point import scaled_squared_deviation, to_fixed_point
from halfstar.llm.jaccard_join import JaccardJoin
from halfstar.llm.language import LanguageModel
from halfstar.llm.main_text import extract_main_text
from halfstar.llm.minhash import MinHash
from halfstar.llm.near_duplicates import find_near_duplicates
from halfstar.llm.packing import pack_documents
from halfstar.llm.personal_data import DETECTORS, find_pii
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from halfstar.llm.vector_search import VectorIndex
from halfstar.llm.whitening import Whitening, is_valid_vector
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.scratch import resolve_output_dir, stage

VOCABULARY = "byte_bpe_50k.json"

CRAWL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classes = find_near_duplicates(
        documents, MinHash(shingle_words=3, threshold=0.85)
    ).classes
    return classes.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching crawl rule. Pages that match no rule are allowed."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), CRAWL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that repeat anywhere, returning removal counts, the remaining text and its digest.

    A passage of over 50 words is often shorter than 400 bytes. ``n_shared_words`` counts the words in such passages
    that also occur in another document, and a document is ``duplicated`` if it has either kind of repeat. In
    ``cleaned_text``, partial UTF-8 characters left by a removal become the Unicode replacement character.
    """
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400, shared_words=51
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(shared_spans, 0L, (total, span) -> total + span.end - span.start) AS n_shared_words",
        "size(removed_spans) + size(shared_spans) > 0 AS duplicated",
        "make_valid_utf8(string(kept)) AS cleaned_text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the packages back and return each page's record.

    Packages are written to ``web_archive`` under the output directory.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = write_packages(
        pages, f"{resolve_output_dir(spark, output_dir)}/web_archive"
    )
    raw_records = read_records(read_index(packages), payloads=False)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to",
    )
    records = stage(raw_records.select(*columns)).frame
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    referenced_originals = originals.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    resolved_revisits = lookup(
        revisits, LookupTable.stage(referenced_originals, "record_id")
    )
    return (
        responses.drop("refers_to")
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .drop("record_id")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbors by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return (
        VectorIndex.build(embeddings)
        .search(embeddings.filter("vec_id % 20 = 0"), count=20)
        .neighbors
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_file(tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of them and marking the rest ``held_out``."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = LanguageModel.fit(documents.filter("NOT held_out")).predict(documents)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's unobfuscated PII, plus all PII spans, obfuscated or not."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, DETECTORS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's violations and the minimum-cost edits that make its role sequence valid."""
    return repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    ).report()


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's top four whitened components and its exact squared distance from the mean.

    Vectors are first rounded down to multiples of 1/256, then deduplicated by length and values for fitting.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    quantized = embeddings.select("vec_id", to_fixed_point("embedding", 256).alias("x"))
    distinct_vectors, _ = stage(quantized.select("x").distinct())
    model = Whitening.fit(distinct_vectors, components=4, vector="x")
    with_deviation = quantized.withColumn(
        "deviation", scaled_squared_deviation(distinct_vectors, "x", model.count)
    )
    components = model.transform(with_deviation, "x").selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (no, value)"
    )
    return components.selectExpr(
        "vec_id",
        "no + 1 AS component",
        f"{model.count}L AS n",
        "deviation",
        "value AS whitened",
        f"double(array({', '.join(map(double_sql, model.explained))})[no]) AS explained",
        f"{double_sql(model.identity_error(distinct_vectors, 'x'))} AS identity_error",
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using an exact Jaccard join on three-word shingles and a similarity threshold of 0.9."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin.build(documents, shingle_words=3, threshold=0.9).classes()
