"""Small synthetic corpora and shared helpers for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  spaces   around \n and\twithin  ",
    "no\u00a0break \u00a0 and\u3000 wide \u2003\u2003 spaces\x85 \x1c ",
    "ÉCOLE école e\u0301cole İ ß \u212a",
    "日本語のテキスト 🙂🙃 \U0010ffff",
    "nul\x00inside it's they'll",
    "12345 67,8 !!! ---",
    "x" * 30_000,
    " ".join(f"w{i % 977}" for i in range(40_000)),
]

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "key size start slot lot node cell words document weight fold page link a.b".split()
)


def make_document_table(rows):
    """Build an Arrow table of documents from texts or tuples of leading column values."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows))


def write_documents(output_dir, rows):
    pq.write_table(make_document_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def read_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def generate_text(
    seed, num_words=60, syllables=("ta", "ren", "os", "mi", "kul", "e", "dor", "an")
):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def brute_force_components(nodes, edges):
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
