"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is assigned to the language whose
dictionary compresses it best, and the prediction is rejected if the runner-up is too close.
"""

import heapq
import logging
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    Columns,
    broadcast,
    map_batches,
    split_batches,
    with_computed_columns,
)
from halfstar.operators.rows import top_n_per_group
from halfstar.sources.store import read_table, write_table

logger = logging.getLogger(__name__)

UNDETERMINED = "und"

PASSAGE_CHARACTERS = 512
# Caps the sample collected to the driver, and therefore the size of the broadcast dictionaries.
MAX_TOTAL_PASSAGES = 128 * 1024
# Maximum number of compressed sizes (one per text and language) that a task holds in memory at once.
SIZES_PER_STEP = 1 << 20

# Compress in segments of this size; otherwise a long text's own history would outweigh the dictionary.
SEGMENT_BYTES = 2048
COMPRESSION_LEVEL = 7
# A compressed size smaller by this many bytes makes a language e times as likely as another.
BYTES_PER_NAT = 2.0

LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass
class LanguageModel:
    """Per-language compression dictionaries of sample text, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        passages: int = 512,
        total_passages: int = MAX_TOTAL_PASSAGES,
        text_col: str = "text",
        label_col: str = "lang",
    ) -> "LanguageModel":
        """Train on a sample of at most ``passages`` distinct 512-character passages per language.

        ``total_passages`` is a shared budget: languages with little text use all they have, and the others split the
        remainder equally. All texts are split into passages and those with the smallest hashes are sampled, so
        duplicates count once and the result is independent of partitioning. Unlabeled rows and passages with no
        letters are ignored. If there is no usable training data, ``dictionaries`` is empty.
        """
        if min(passages, total_passages) < 1:
            raise ValueError("A language is learned from at least one passage")
        rows = training_df.select(
            F.col(label_col).cast("string").alias("lang"),
            F.nvl(text_col, F.lit("")).alias("text"),
        )
        rows = rows.filter(F.col("lang") != UNDETERMINED)
        languages, quota = _allocate_passage_budget(rows, passages, total_passages)
        if len(languages) == total_passages:
            languages_df = training_df.sparkSession.createDataFrame(
                pa.table({"lang": languages})
            )
            rows = rows.join(F.broadcast(languages_df), "lang", "left_semi")

        candidates = map_batches(
            rows,
            partial(_sample_passages, quota),
            "lang STRING, hash BINARY, passage STRING",
        )
        sample = (
            top_n_per_group(candidates.distinct(), ["lang"], ["hash"], quota)
            .toArrow()
            .sort_by("nr")
        )
        samples_by_lang: dict[str, list[bytes]] = {lang: [] for lang in languages}
        for lang, normalized_text in zip(
            sample["lang"].to_pylist(), _normalize_texts(sample["passage"])
        ):
            samples_by_lang[lang].append(normalized_text)
        return cls(
            {lang: b"".join(texts) for lang, texts in samples_by_lang.items() if texts}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model most recently saved at ``path``."""
        return cls(
            {
                row.lang: bytes(row.dictionary)
                for row in sorted(read_table(spark, path).collect())
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for reuse on unlabeled corpora, overwriting any model at ``path``."""
        rows = [(rank, *entry) for rank, entry in enumerate(self.dictionaries.items())]
        write_table(
            spark.createDataFrame(rows, "nr INT, lang STRING, dictionary BINARY"), path
        )

    def predict(
        self, documents: DataFrame, min_margin: float = 0.01, text_col: str = "text"
    ) -> DataFrame:
        """Add the columns ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``rejected``.

        The margin is the best language's relative reduction in compressed size over the runner-up. Predictions
        below ``min_margin`` are rejected but still report the best language; ties go to the more frequent one.
        Text that is null or has no letters is labeled ``und``, scores 0 and is rejected, as is all text if the
        model is empty. Long texts are not truncated, duplicate rows get the same prediction, and empty input
        produces empty output. Existing columns are preserved unless they share a name with an output column.
        """
        model = broadcast(documents.sparkSession, LanguageModel(self.dictionaries))
        schema = "lang_pred STRING, score DOUBLE, margin DOUBLE, rejected BOOLEAN"
        return with_computed_columns(
            documents,
            text_col,
            lambda texts: model.value.classify(texts, min_margin),
            schema,
        )

    def classify(self, texts: pa.Array, min_margin: float) -> Columns:
        """Compute the output columns of :meth:`predict` for non-null texts."""
        batch_size = max(SIZES_PER_STEP // len(self._coders), 1)
        labels, *metrics = zip(
            *(
                self._classify(texts[start : start + batch_size], min_margin)
                for start in range(0, len(texts), batch_size)
            )
        )
        return pa.concat_arrays(labels), *map(np.concatenate, metrics)

    def _classify(self, texts: pa.Array, min_margin: float) -> Columns:
        sizes = self._compressed_sizes(_normalize_texts(texts))
        smallest, second_smallest = np.sort(sizes, axis=0)[:2]
        best_index = sizes[: max(len(self.dictionaries), 1)].argmin(axis=0)
        best_size = sizes[best_index, np.arange(len(texts))]
        is_classifiable = np.array(
            [
                bool(self.dictionaries) and _has_letter(text)
                for text in texts.to_pylist()
            ]
        )
        labels = pa.array([UNDETERMINED, *self.dictionaries]).take(
            np.where(is_classifiable, best_index + 1, 0)
        )
        likelihoods = np.exp((smallest - sizes) / BYTES_PER_NAT)
        score = (
            is_classifiable
            * likelihoods[best_index, np.arange(len(texts))]
            / likelihoods.sum(axis=0)
        )
        margin = is_classifiable * (second_smallest - best_size) / second_smallest
        return labels, score, margin, ~is_classifiable | (margin < min_margin)

    def _compressed_sizes(self, texts: list[bytes]) -> np.ndarray:
        segmented_texts = [
            [
                text[start : start + SEGMENT_BYTES]
                for start in range(0, len(text), SEGMENT_BYTES)
            ]
            for text in texts
        ]
        return np.array(
            [
                [
                    sum(map(len, map(compressor.compress, segments)))
                    for segments in segmented_texts
                ]
                for compressor in self._coders
            ]
        )

    @cached_property
    def _coders(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language. A single-language model is compared against a no-dictionary baseline."""
        samples = self.dictionaries.values()
        zstd_dicts = [
            zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
            for sample in samples
        ]
        padded_dicts = zstd_dicts + [None] * (2 - len(zstd_dicts))
        return [
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, dict_data=zstd_dict)
            for zstd_dict in padded_dicts
        ]


def _allocate_passage_budget(
    df: DataFrame, passages: int, budget: int
) -> tuple[list[str], int]:
    """Return the labels to train on, most frequent first, and the per-label passage quota."""
    available_passages = F.least(
        F.sum(F.ceil(F.octet_length("text") / PASSAGE_CHARACTERS)), F.lit(passages)
    ).alias("passages")
    label_stats = (
        df.groupBy("lang")
        .agg(F.count("*").alias("n"), available_passages)
        .orderBy(F.desc("n"), "lang")
        .take(budget + 1)
    )
    if len(label_stats) > budget:
        logger.warning(
            "There are more labels than passages to learn from. The %d most frequent are learned.",
            budget,
        )
    passage_counts = np.array([row.passages for row in label_stats[:budget]])
    quota = bisect_right(
        range(1, passages + 1),
        budget,
        key=lambda cap: np.minimum(passage_counts, cap).sum(),
    )
    return [row.lang for row in label_stats[:budget]], quota


def _sample_passages(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    candidates: dict[str, dict[bytes, str]] = defaultdict(dict)
    for rows in split_batches(batches, "text"):
        for lang, text in zip(
            rows["lang"].to_pylist(), rows["text"].fill_null("").to_pylist()
        ):
            passages = (
                text[start : start + PASSAGE_CHARACTERS]
                for start in range(0, len(text), PASSAGE_CHARACTERS)
            )
            candidates[lang].update(
                (xxhash.xxh3_128_digest(passage.encode()), passage)
                for passage in passages
                if _has_letter(passage)
            )
            if len(candidates[lang]) > 2 * count:
                candidates[lang] = dict(
                    heapq.nsmallest(count, candidates[lang].items())
                )
    for lang, passages in candidates.items():
        if sample := heapq.nsmallest(count, passages.items()):
            yield [lang] * len(sample), *zip(*sample)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Lowercase texts and delimit words with single spaces, so layout, digits and punctuation do not affect scores."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" %b " % b" ".join(text.translate(LETTERS_ONLY_TABLE).split())
        for text in lowercased
    ]
