"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_fixture_dir

type Doc = tuple[int | None, str | None]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row digest first more spans id node score lang_pred items n_words ids length start offset "
    "piece kept removed owner shard key count"
).split()

_SYLLABLES = "ka lo mi ne su ta ver ing ost é ür ñ dra pel".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{seed}x{index}"
    return " ".join(words)


def make_edge_case_docs(long_doc_words: int = 20_000) -> list[Doc]:
    """Build documents with nulls, empty and long texts, extreme IDs, and duplicates.

    The duplicates cover texts, IDs and entire rows.
    """
    duplicate_text = generate_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (6, generate_text(2, 30)),
        (6, generate_text(3, 30)),
        (None, duplicate_text),
        (None, generate_text(4, 30)),
        (None, None),
        (-(2**62), "Ünï\0code 😀 中文 ΣΑΣ\r\nx\xa0y"),
        (2**62, "one"),
        (7, generate_text(5, long_doc_words)),
    ]


def table(
    spark: SparkSession, docs: Sequence[tuple], schema: str = "doc_id text"
) -> DataFrame:
    """Create a three-partition DataFrame, adding ``CONFLICTING_COLUMN_NAMES`` as dummy columns."""
    column_names = schema.split()
    columns = {
        name: pa.array(
            [row[index] for row in docs], "int64" if name.endswith("_id") else "string"
        )
        for index, name in enumerate(column_names)
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("theirs")))


def read_fixture_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_fixture_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sorted as ``tests.support.rows`` sorts."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def min_component_ids(
    docs: Sequence[Doc], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the lowest non-null ID in each row's connected component, given row-index edges."""
    components = [{index} for index in range(len(docs))]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for index in merged:
                components[index] = merged
    return [
        min({docs[n][0] for n in members} - {None}, default=None)
        for members in components
    ]
