"""Small synthetic test corpora with duplicates, near-duplicates and edge cases."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Edge cases covering whitespace, special tokens, combining marks and uncommon scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "two line breaks\n\n",
    "word",
    "It's  we'll   THEY'RE !'s ''ll don't\n\n  next ,. a.b,c",
    "end<|endoftext|> x  <|startoftext|>\n<|endoftext <|ENDOFTEXT|>",
    "é ́x İstanbul ΟΔΟΣ ǅ ß 각 ﬁ",
    "a   b  c　 \u0085d \x1c\x00\x7f\x0b\x0c",
    "日本語のテキスト 한국어 🙂🙂 \U0010fffd ▁ ▁▁x 12345 3.14",
    "a" * 3000 + " " * 100 + "!?" * 700 + "ab" * 900,
]


def generate_vocabulary(
    seed: int, size: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    """Generate ``size`` distinct random words."""
    rng, words = random.Random(seed), {}
    while len(words) < size:
        words["".join(rng.choices(alphabet, k=rng.randint(2, 9)))] = None
    return list(words)


def mutate_words(
    words: list[str], rng: random.Random, num_edits: int, vocab: list[str]
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            vocab, k=rng.randint(0, 1)
        )
    return words


def generate_near_duplicate_texts(
    seed: int, count: int, longest: int = 90
) -> list[str]:
    """Generate texts that are mostly duplicates, mutations or splices of one another."""
    rng = random.Random(seed)
    vocab = generate_vocabulary(seed, 60)
    texts = []
    while len(texts) < count:
        draw = rng.random()
        if draw < 0.25 or not texts:
            texts.append(
                rng.choices(
                    vocab, k=rng.choice([1, 4, 5, 6, 20, longest // 2, longest])
                )
            )
        elif draw < 0.85:
            texts.append(
                mutate_words(rng.choice(texts), rng, rng.choice([0, 1, 1, 2]), vocab)
            )
        else:
            texts.append(rng.choice(texts)[:30] + rng.choice(texts)[-30:])
    rng.shuffle(texts)
    return [rng.choice([" ", " ", " \t"]).join(words) for words in texts]


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple]:
    """Assign IDs and add edge-case texts, extreme, null and duplicate IDs, and duplicate rows."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS, 1))
    longest = sorted(texts, key=len)[-4:]
    id_edge_cases = [
        (-(2**62), longest[0].title()),
        (2**62, longest[1]),
        (None, longest[2]),
    ]
    return (
        rows
        + id_edge_cases
        + [(None, None), (3, longest[3]), rows[0], rows[0], rows[-1]]
    )


def frame(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Convert rows to a DataFrame with up to three partitions."""
    return spark.createDataFrame(table(rows, schema)).coalesce(3)


def table(rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA) -> pa.Table:
    """Convert rows to an Arrow table."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_input_tables(data_dir, **tables: pa.Table) -> str:
    """Write each table to ``<data_dir>/<name>.parquet`` and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)
