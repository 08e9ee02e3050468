"""Small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ke lo mi nu pa re si to vu ga fe do ni zu ha".split()

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row row_key words windows score kept label piece length start offset sequence_id token_ids "
    "n_words bands sketch node first matches payload digest original draw similarity rank"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "TWO\n\twords  ",
    "it's they're we'll  '' 're 1984 3.14",
    "café café İstanbul ΣΟΦΟΣ straße",
    "no break  wide　\n  spaces\x85 \x1c here",
    "中文没有空格 \U0001f600\U0001f600 \x00 nul",
    "a<|endoftext|>b !<|endoftext|> <|startoftext|> <|endof",
    "x" * 3_000,
    "-" * 300 + "\n\n\n" + " " * 70 + "end",
]


def generate_words(n_words: int, seed: object) -> list[str]:
    """Generate words of one to three syllables. Short words repeat far more often."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: object) -> str:
    """Generate synthetic text with 10 words per sentence and 30 words per line."""
    separators = {9: ". ", 19: ". ", 29: ".\n"}
    words = generate_words(n_words, seed)
    return "".join(
        word + separators.get(i % 30, " ") for i, word in enumerate(words)
    ).strip()


def replace_random_words(text: str, n_replacements: int, seed: object) -> str:
    """Replace `n_replacements` randomly chosen words in `text` with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, duplicates, a reused ID and null IDs."""
    duplicate_row = (100, generate_text(40, "twice"))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, generate_text(60_000, "long")),
        duplicate_row,
        duplicate_row,
        (101, generate_text(30, "one id")),
        (101, generate_text(35, "two texts")),
        (None, generate_text(25, "no id")),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and every column in `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
        n_partitions
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
