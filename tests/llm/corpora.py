"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"
SYLLABLES = "ba ké di fo gu ha ji ko lu me ni ör pa ri su ta vo wi xe zu".split()
# Names that the operators use for intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "block",
    "hash",
    "size",
    "start",
    "order",
    "shard",
    "score",
    "label",
    "n_words",
    "a.b",
)


def words(count: int, seed: object) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    tokens = text.split()
    for index, word in zip(
        Random(str(seed)).sample(range(len(tokens)), num_replacements),
        words(num_replacements, seed),
    ):
        tokens[index] = f"{word}q"
    return " ".join(tokens)


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (doc_id, text, "en", f"s{doc_id % 3}")
        for doc_id, text in enumerate(texts, first_id)
    ]


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate texts, rows and IDs."""
    duplicate_text = prose(60, "twin")
    long_text = prose(40_000, "long")
    return [
        (9001, None, None, None),
        (9002, "", "en", ""),
        (9003, " \t\r\n\x0b\x0c", None, "s0"),
        (9004, "One", "en", None),
        (9005, "É é \U0001f600 \x00 \x1c x y", "fr", "é"),
        (9006, duplicate_text, "en", "s1"),
        (9006, duplicate_text, "en", "s1"),
        (9007, duplicate_text, "de", "s2"),
        (9007, prose(70, "same id"), "de", "s2"),
        (None, duplicate_text, "en", "s1"),
        (None, prose(80, "no id"), None, None),
        (-5, long_text, "en", "s0"),
        (2**62, f"{long_text} {prose(30, 'tail')}", "en", "s0"),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition document DataFrame with extra columns that test for name collisions."""
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan that include the document text."""

    def count_in_subtree(node) -> int:
        is_text_shuffle = (
            node.nodeName() == "Exchange" and "text:" in node.schema().catalogString()
        )
        return is_text_shuffle + sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan().initialPlan())


def assert_no_python(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan
        for name in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
