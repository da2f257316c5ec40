"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
_SYLLABLES = "ka ro mi tes lun vor ple sha dri on el bru naf qui zor té".split()

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row digest keep_id document kept spans rest start end length offset ids fingerprint score serial "
    "passages directory batch _place _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two  words ",
    "It's 12.5%, isn't it?\n\n\nWe'll  see:   x\t\ty \n z\r\n",
    "no  break  \nnext\u0085 line  sep 　\n wide\x1c \x1f\n    ᠎ x",
    "ÉCOLE École école ́ ΟΔΟΣ İstanbul ß 漢字かな 한글 🙂👩‍👩‍👧 \x00 nul",
    "before <|endoftext|> after<|startoftext|>x <|endoftext|>\n<|endoftext|>",
    "# a | b & <c> $5 * 10%\n# a | b & <c> $5 * 10%\n \n \nend",
    "a" * 3000,
    "ab" * 700 + " " * 1500 + "!" * 1100,
    "ha " * 400,
]


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of pseudo-words mixed with about 25% function words from ``lang``."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        if rng.random() < 0.25:
            word = rng.choices(FUNCTION_WORDS[lang], weights=range(8, 0, -1))[0]
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = word.capitalize() if i % 12 == 0 else word
        parts.append(word + (".\n" if i % 48 == 47 else ". " if i % 12 == 11 else " "))
    return "".join(parts).rstrip()


def build_edge_case_documents() -> list[Document]:
    """Build a corpus of prose, edge-case texts and one very long text, with duplicate texts, rows, ids and null ids."""
    texts = [
        *(generate_prose(seed, 120) for seed in range(8)),
        *EDGE_CASE_TEXTS,
        generate_prose(8, 30_000),
        generate_prose(0, 120),
    ]
    boundary_id_docs = [
        (-(2**63), generate_prose(9, 70)),
        (2**63 - 1, generate_prose(10, 70)),
    ]
    null_id_docs = [
        (None, generate_prose(11, 90)),
        (None, generate_prose(12, 90)),
        (None, texts[3]),
    ]
    return [
        *enumerate(texts),
        (1, texts[1]),
        (2, generate_prose(13, 100)),
        *boundary_id_docs,
        *null_id_docs,
    ]


def create_documents_df(
    spark: SparkSession, documents: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with a sometimes-null ``lang`` column and extra columns with conflicting names."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
            "text": pa.array([text for _, text in documents], pa.string()),
            "lang": pa.array(
                [None if doc_id in (None, 5) else "en" for doc_id, _ in documents],
                pa.string(),
            ),
            **{
                name: pa.array([name] * len(documents), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    assert result_df.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
    assert all(list(row[3:]) == CONFLICTING_COLUMNS for row in result_df.collect())


def sort_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_stored_documents(sf_dir: str) -> list[Document]:
    table = pq.read_table(Path(sf_dir) / "documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
