"""Small test corpora. All texts, including the garbled ones, are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Column names that the operators use internally, to test for name collisions.
CONFLICTING_COLUMNS = """doc row key score kept numbers place line words fingerprint length offset sequence_id label first
    original a.b""".split()

_SYLLABLES = "ka lo mi ren tu sha vor pel dri nu gé wüm ost bai cho fex".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 0) -> str:
    """Generate synthetic words mixed with stop words, on one line or on lines of ``words_per_line`` words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f\n"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, generate_text(1, 120, 12)),
    (6, generate_text(1, 120, 12)),
    (7, generate_text(1, 120, 12)),
    (8, generate_text(2, 70)),
    (8, generate_text(3, 70)),
    (None, generate_text(4, 60)),
    (None, None),
    (
        -9,
        "İstanbul  ÉTÉ é    x\u0085 😀 漢字 \x00 <|endoftext|> it's,  a\r\n\r\n b\x1c c <|startoftext|>x",
    ),
    (2**40, generate_text(5, 30_000, 3_000)),
    (11, "spam " * 3_000),
    (12, "x" * 5_000 + " " + "9" * 5_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (id, text) rows, with an extra column for each of ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def levenshtein(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Compute edit distance by dynamic programming; with ``anywhere``, to the best-matching substring of ``text``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_token in enumerate(pattern, start=1):
        previous_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (text_token != pattern_token),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(
    words: Sequence[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[index : index + num_removed] = [f"new{rng.randrange(10**6)}"] * num_added
    return words


def reference_token_ids(path: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Return the token ids from encoding each whole text directly with the tokenizer library."""
    texts = [text or "" for text in texts]
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
