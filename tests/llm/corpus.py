"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | dict.fromkeys(["text", "lang", "source"], pa.string())
)
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row row_key key kept copies size rate digest shard slot score n_words stratum point place "
    "mention kind names found path target length tokens toxic ids n_tokens task own block phrase "
    "width count term weight rank"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = "ka lo mi re su ta ne vo pi é ñu dra".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_rows(seed: object) -> list[tuple]:
    """Build enough near-duplicates to overflow a group, plus chained variants with one edge each."""
    base_text = generate_text(seed, 1000)
    near_duplicates = [
        apply_random_edits(base_text, (seed, "copy", n), 1) for n in range(160)
    ]
    bridges = [apply_random_edits(base_text, (seed, "bridge", n), 20) for n in range(6)]
    outliers = [
        apply_random_edits(text, (seed, "outlier", n), 20)
        for n, text in enumerate(bridges)
    ]
    return [*enumerate(near_duplicates + bridges + outliers)]


def make_edge_case_rows() -> list[tuple]:
    """Cover nulls, blanks, unusual whitespace, very long texts and words, and duplicate rows and ids."""
    duplicate_text = generate_text("twice", 70)
    long_text = generate_text("long", 60_000)
    return [
        (9001, None, None, None),
        (9002, "", "en", None),
        (9003, " \t\r\n\v\f ", None, "web"),
        (9004, duplicate_text, "en", "web"),
        (9004, duplicate_text, "en", "web"),
        (9004, generate_text("same id", 90), "en", "web"),
        (9005, duplicate_text.replace(" ", "\t\n ").upper(), "en", "web"),
        (None, duplicate_text, "en", "web"),
        (None, generate_text("no id", 60), None, None),
        (9006, long_text, "en", "web"),
        (9007, f"{long_text} {generate_text('tail', 20)}", "en", "web"),
        (9008, "x" * 100_000 + " no break wide  space \0 😀 　\n漢字", "en", "web"),
        (-(2**62), "one", "en", "web"),
        (2**62, "ONE", "en", "web"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, adding CONFLICTING_COLUMNS."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)
