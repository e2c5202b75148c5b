"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "it's they're we've I'm he'll she'd 'tis 'rl 'l ''s ' 's  's\n's !'s 'S'",
    "trailing   ",
    "   leading and wide　spaces\u0085\x1c\x1f here",
    "İstanbul ΟΔΟΣ Straße é ́e ǅ",
    "日本語のテキスト、句読点。１２３ ½ Ⅷ",
    "emoji 👩‍👩‍👧 🏳️‍🌈 \U0010ffff �",
    "nul\x00inside\x00 \x00",
    "a<|endoftext|>b <|endoftext|><|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "1234567890 3.14159 1,000,000",
    "a" * 700,
    "-" * 333 + "=" * 77 + " " * 130 + "x",
    "ab " * 300,
    "line\r\nline\r\nline\nline",
]


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate space-separated synthetic words, some with accented characters."""
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(number: int) -> str:
    """Map a number to a unique synthetic word."""
    return "".join(
        ["ka", "lo", "mi", "né", "pu", "ra", "so", "tü", "ve", "zi"][int(digit)]
        for digit in str(number)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_inserted = rng.choice(
            [(1, 1), (0, 1), (1, 0)] if len(words) > 1 else [(0, 1)]
        )
        words[position : position + n_removed] = [generate_text(rng, 1)] * n_inserted
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int, size: int = 120) -> list[Document]:
    """Generate edge-case texts, exact duplicates, near duplicates and shared passages with shuffled ids.

    The corpus ends with a duplicate row and rows with duplicate or null ids.
    """
    rng = random.Random(seed)
    passages = [generate_text(rng, n) for n in (5, 9, 20, 36, 50, 90)]
    texts = [generate_text(rng, 80)]
    while len(texts) < size:
        passage = rng.choice(passages).split(" ")
        excerpt = " ".join(passage[rng.randrange(3) : len(passage) - rng.randrange(3)])
        candidates = [
            generate_text(rng, rng.randrange(1, 200)),
            generate_text(rng, rng.randrange(1, 120), vocabulary=2),
            rng.choice(texts),
            apply_random_edits(rng, rng.choice(texts), rng.randrange(1, 6)),
            f"{generate_text(rng, rng.randrange(30))} {excerpt}\n{generate_text(rng, rng.randrange(30))}",
            f"{excerpt}\t{generate_text(rng, 3)}  {rng.choice(passages)}",
        ]
        texts.append(rng.choice(candidates))
    texts += EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-5, 10 * size), len(texts)), texts, strict=True))
    extra_text = generate_text(rng, 60)
    return [
        *rows,
        rows[3],
        (rows[4][0], extra_text),
        (rows[4][0], extra_text + " end"),
        (None, texts[0] + " end"),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def add_conflicting_columns(
    docs_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add literal columns with the given names, plus one whose name requires quoting."""
    return docs_df.select(
        "*", *(F.lit("clash").alias(name) for name in (*column_names, "odd.name"))
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def doc_id_sort_key(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def find_connected_components(size: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in each node's connected component, for nodes 0 to ``size - 1``."""
    component_ids = list(range(size))
    for a, b in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        if min_id != max_id:
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids
