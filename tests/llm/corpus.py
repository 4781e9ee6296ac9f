"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.frames import summary_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \x0b\x0c\r",
    "a",
    "12345 !!!",
    "  two  spaces   here ",
    "ÉCOLE Straße İstanbul ΣΊΣΥΦΟΣ",
    "日本語のテキストには空白がない",
    "emoji 🙂🙂 and \x00 a nul\xa0byte",
    "<s> </s> <unk> <0x41> ▁mark",
    "windows\r\nlines;\r\n",
]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row key id hash words start length bucket group rank number content payload leader masked spared _shard _slice"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ne ri to lu ka mi so de fa"
) -> str:
    """Generate synthetic words, each made of one to four of the given syllables."""
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return summary_table(spark, rows, schema)


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add a sentinel column ("mine") for each intermediate column name, and for a name that needs quoting."""
    names = [
        name
        for name in (*CONFLICTING_COLUMNS, "odd.name", *extra_columns)
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert set(df.select(*CONFLICTING_COLUMNS, "`odd.name`").first()) == {"mine"}


def collect_by_id(df: DataFrame, column: str, id_column: str = "doc_id") -> dict:
    return dict(df.select(id_column, column).collect())


def reference_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component, by brute force."""
    components = {vertex: {vertex} for vertex in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}
