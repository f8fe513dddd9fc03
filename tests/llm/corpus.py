"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "score",
    "size",
    "word",
    "bits",
    "label",
    "digest",
    "document",
    "kept",
    "start",
    "shared",
    "a.b",
]


def generate_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Return a reproducible list of random words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_test_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from the rows, adding conflicting column names that must not affect results."""
    columns = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    )
    extra_columns = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in columns
    )
    return spark.createDataFrame(table, schema).selectExpr("*", *extra_columns)


def make_edge_case_documents():
    """Return rows with null, empty, blank and very long text, unusual characters, a null ID and a duplicate."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, " ".join(generate_words("long", 200_000))),
        (9005, "x" * 300_000),
        (9006, "\x00 Straße\xa0İ 漢字かな 🙂 <s> <|endoftext|>  ▁a   end "),
        (None, "a row without an id"),
        (9007, "a row that comes twice"),
        (9007, "a row that comes twice"),
    ]


def run_sql(statement, folder):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def label_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
