"""Synthetic text and small DataFrames for the corpus tests."""

import random

import pyarrow as pa

STOP_WORDS = "the of and to in is it that as with for on".split()
SYLLABLES = "ba ko ri tel mun sa vor li en dra pi os".split()

# Edge-case inputs that the operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "x",
    "it's we'll I'M  two  spaces   three \n\n end  ",
    "naïve café ß Ünï 日本語のテキスト 😀😀 é   no break  wide\x85 next\x1c sep",
    "nul\x00byte <|endoftext|> 12345678901234567890 ٣٤٥ ²³",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        is_stop_word = rng.random() < 0.4
        word = (
            rng.choice(STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.08)
        )
    return " ".join(words)


def table(spark, rows, **types):
    """Create a three-partition DataFrame, with extra columns whose names collide with the operators' internal ones."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    internal_names = "row ids score label size count key start spans shard dim component_id masked".split()
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in internal_names
        if name not in types
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def make_edge_case_documents(*texts: str) -> list[tuple]:
    """Return rows for the edge cases, a very long text and `texts`, plus a duplicate row, duplicate id and null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000), *texts]))
    return [*rows, rows[5], (5, "another text"), (None, "no id")]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
