"""Synthetic corpus builders and assertion helpers for the tests."""

import random
import string

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import table

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "id",
        "key",
        "count",
        "line",
        "place",
        "digest",
        "block",
        "bucket",
        "root",
        "other",
        "others",
        "seed",
    ),
    *(
        "kind",
        "token",
        "hex",
        "random",
        "spans",
        "numbers",
        "target",
        "draw",
        "texts",
        "_salt",
        "a.b",
    ),
)


def make_corpus(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, adding extra columns with conflicting names."""
    extra_cols = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return (
        table(spark, "doc_id long, text string", rows)
        .repartition(3)
        .withColumns(extra_cols)
    )


def make_random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words that are very unlikely to occur elsewhere."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "äéñ", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def make_edge_case_rows(rng: random.Random, first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, multibyte and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_text = make_random_text(rng, 40)
    null_id_text = make_random_text(rng, 40)
    texts = [
        None,
        "",
        " \n\n ",
        "x",
        "数据 😀 " * 30,
        "\n".join(make_random_text(rng, 4000) for _ in range(8)),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 11, make_random_text(rng, 30)),
        (first_id + 11, make_random_text(rng, 30)),
        (None, null_id_text),
        (first_id + 12, null_id_text),
        (None, None),
    ]


def sort_distinct_documents(rows) -> list[tuple]:
    """Deduplicate documents, treating null text as empty, and sort by ID (nulls last), then Spark's text hash."""

    def sort_key(document):
        doc_id, text = document
        return (
            doc_id is None,
            doc_id or 0,
            int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), "big", signed=True),
        )

    return sorted({(doc_id, text or "") for doc_id, text in rows}, key=sort_key)


def assert_per_row(result: DataFrame, rows, expected: dict, *columns: str) -> None:
    """Assert that the input rows and extra columns are preserved and ``columns`` match ``expected`` per document."""
    result_rows = result.collect()
    assert all(
        row[name] == f"own {name}"
        for row in result_rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    expected_rows = [(doc_id, *expected[doc_id, text or ""]) for doc_id, text in rows]
    actual_rows = [
        (row.doc_id, *(row[name] for name in columns)) for row in result_rows
    ]
    assert sorted(actual_rows, key=repr) == sorted(expected_rows, key=repr)


def assert_jvm_only_plan(df: DataFrame, capsys) -> None:
    """Assert that the physical plan runs entirely in the JVM."""
    df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
