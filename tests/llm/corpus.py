"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    *(
        "key",
        "row",
        "statistics",
        "kept",
        "spans",
        "fingerprint",
        "component_id",
        "copy",
        "piece",
        "length",
        "doc",
    ),
    *(
        "start",
        "id",
        "words",
        "label",
        "score",
        "evidence",
        "token",
        "count",
        "block",
        "bit",
        "candidates",
        "a.b",
    ),
)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random synthetic words. Texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    syllables = ["ba", "ké", "mu", "ri", "so", "ta", "vu", "ze", "ñi", "go", "pe", "fa"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_docs() -> list[Doc]:
    """Build docs with null, empty, very long or duplicate text, special characters, and duplicate, null or extreme ids."""
    shared_text = generate_text(1, 60)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\v\f\r "),
        (3, "Word"),
        (4, "Two  WORDS\n"),
        (
            5,
            "no\u00a0break \u2003wide \x1c \x85 İstanbul ÉCOLE 😀 #*$ <|endoftext|> it's  \x00 end ",
        ),
        (6, f"\n {shared_text}\r\n{shared_text}\r\n \n \n{generate_text(2, 30)}"),
        (7, shared_text),
        (7, shared_text),
        (8, shared_text.upper()),
        (9, "la " * 45),
        (10, "tick tock " * 11),
        (11, f"{generate_text(3, 30_000)} {shared_text} {generate_text(3, 1_500)}"),
        (12, "x" * 100_000),
        (-5, generate_text(4, 19)),
        (2**62, generate_text(4, 20)),
        (None, generate_text(4, 25)),
        (None, generate_text(5, 25)),
    ]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], clashing: bool = False
) -> DataFrame:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    for name in CLASHING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3, "text")


def read_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def stored_labels(data_dir: str, column: str) -> dict[int, int]:
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
