"""Synthetic test documents and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, data_dir, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ra".split(),
    "ro": "rö sch lem bro wes ölf chem dre zew por".split(),
}


def generate_words(seed: int, count: int, lang: str = "ka") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(seed: int, count: int = 80, lang: str = "ka") -> str:
    return " ".join(generate_words(seed, count, lang))


def junk(seed: int, count: int = 80) -> str:
    """Generate low-quality text by uppercasing words and appending symbols."""
    return " ".join(f"{word.upper()}!!###" for word in generate_words(seed, count))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def write_corpus(folder: Path, **tables: Sequence) -> str:
    """Write the corpus tables as Parquet and return the folder. Omitted tables are empty."""
    for name, schema_ddl in SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(schema_ddl))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_shared_table(name: str) -> list[dict]:
    return pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet").to_pylist()


def read_shared_texts() -> list[str]:
    """Return the texts of the shared documents as a list indexed by ``doc_id``."""
    return [
        row["text"]
        for row in sorted(read_shared_table("documents"), key=lambda row: row["doc_id"])
    ]


def collect_by_doc_id(df: DataFrame, *column_names: str) -> list:
    """Collect one column as values, or several as tuples, ordered by ``doc_id``."""
    table = df.select("doc_id", *column_names).toArrow().sort_by("doc_id")
    columns = [table[name].to_pylist() for name in column_names]
    return columns[0] if len(column_names) == 1 else list(zip(*columns))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def reference_connected_components(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def brute_force_duplicate_groups(
    texts: Sequence[str | None], shingle_size: int
) -> list[tuple[int, int]]:
    """Return each text's distinct shingle count and near-duplicate component id."""
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if not set_a.isdisjoint(set_b)
        and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    component_ids = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def reference_substring_dedup(
    texts: Sequence[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    window_starts = [range(len(data) - window_size + 1) for data in encoded]
    window_counts = Counter(
        hash(data[i : i + window_size])
        for data, starts in zip(encoded, window_starts)
        for i in starts
    )
    results = []
    for data, starts in zip(encoded, window_starts):
        mask = bytearray(len(data))
        for i in starts:
            if window_counts[hash(data[i : i + window_size])] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results
