"""Synthetic test documents, including many edge cases and deliberately corrupted records."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

COLUMNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "sa", "ki", "no", "ta", "mi"],
    "or": ["orn", "thal", "eld", "wyn", "brö", "ach", "ulf", "gar", "sch", "ing"],
    "ду": ["ду", "жи", "ло", "пра", "вет", "ко", "ня", "ст", "ми", "зо"],
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row row_key key size count serial node copies times score kept length range place source_key
    n_tokens n_words lang_pred licenses shard slot draw prefix a.b _range""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, lang="ka"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  lead and trail  \n\n",
    "12 34 -- ?!",
    "no break  em 　wide \x85next \x1cfile \x00nul",
    "İstanbul ΟΔΟΣ Straße ÉCOLE é \U0001f33f\U0001f33f 日本語のテキスト",
    "it's <|endoftext|> <|startoftext|>x  <|endoftext|>\n</s> <s>",
    "same line\nsame line\n \n \nsame line\r\nother",
    "la la la la la " * 20,
    "x" * 30_000,
    generate_text("long", 60_000),
]


def edge_case_rows():
    """Return a row per edge-case text, plus null and duplicate IDs, duplicate rows, and nulls in other columns."""
    rows = [
        (doc_id, text, "ka", f"s{doc_id % 3}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, generate_text(1, 70), "ka", "s0"),
        (None, generate_text(2, 60), None, None),
        (None, None, None, None),
    ]
    rows += [(50, generate_text(3, 80, "or"), "or", "s1")] * 3 + [
        (50, generate_text(4, 55, "or"), "or", None)
    ]
    return rows + [(-7, generate_text(3, 80, "or"), None, "")]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text, lang, source) tuples. The last two fields are optional."""
    return spark.createDataFrame(arrow_documents(rows)).repartition(num_partitions)


def arrow_documents(rows):
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS.names, row)) for row in rows], COLUMNS
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
        "map('k', 1) AS tags",
    )


def read_sample_table(sample_dir, table="documents"):
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pandas()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)
