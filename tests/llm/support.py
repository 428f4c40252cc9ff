"""Helpers shared by the corpus tests. All generated text is synthetic."""

import random
import string
from collections import Counter
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.support import frame, get_sample_dir

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"


def words(count: int, seed: int) -> list[str]:
    """Generate random words. In practice, different seeds share no word bigrams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    """Return the output of :func:`words` as a space-separated string."""
    return " ".join(words(count, seed))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return frame(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def load_sample_table(name: str, scale: str = "sf0.001") -> pd.DataFrame:
    """Load a table from the sample corpus into pandas."""
    return pd.read_parquet(f"{get_sample_dir(scale)}/{name}.parquet")


def mutate_words(base_words: list[str], num_changes: int, seed: int) -> list[str]:
    """Return a copy of ``base_words`` with ``num_changes`` words replaced at random."""
    mutated = list(base_words)
    for i, word in zip(
        random.Random(seed).sample(range(len(base_words)), num_changes),
        words(num_changes, 1000 + seed),
    ):
        mutated[i] = word
    return mutated


def generate_templated_texts(count: int, seed: int = 1) -> list[str]:
    """Generate texts from a 200-word template in which 40 positions each take one of two words."""
    rng = random.Random(seed)
    template = words(200, 7)
    alternatives = words(200, 8)
    choices = [
        (word, alternative) if i % 5 == 2 else (word,)
        for i, (word, alternative) in enumerate(zip(template, alternatives))
    ]
    return [" ".join(map(rng.choice, choices)) for _ in range(count)]


def shingles(text: str | None, width: int) -> set[tuple]:
    """Return the distinct word n-grams of a text. A non-blank text under ``width`` words gives one shingle."""
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_similar_pairs(
    texts: list[str], width: int, threshold_pct: int
) -> list[list[int]]:
    """Return the index pairs whose shingle Jaccard similarity is at least ``threshold_pct`` percent, by brute force."""
    shingle_sets = [shingles(text, width) for text in texts]
    shared_shingles = [
        shingle
        for shingle, count in Counter(chain.from_iterable(shingle_sets)).items()
        if count > 1
    ]
    incidence = np.array(
        [
            [shingle in shingle_set for shingle in shared_shingles]
            for shingle_set in shingle_sets
        ],
        np.float32,
    )
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.float32)
    return np.argwhere(
        np.triu(
            (100 + threshold_pct) * incidence @ incidence.T
            >= threshold_pct * (sizes[:, None] + sizes),
            1,
        )
    ).tolist()
