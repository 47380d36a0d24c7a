"""Small test corpora. All texts, words and insults here are synthetic."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two words",
    "It's a dog's life,  isn't it?  \n Yes!! 1,234.50 ...and\tso on. ",
    "a  b  c　\n d\u0085 e\x1c f\x00 g\x0b\x0ch",
    "ÀÉ Straße İ ΟΔΟΣ é J̌ 日本語の文。 🛫🛬 €5 ﻿",
    "before<|endoftext|> after <|ENDOFTEXT|>, <|startoftext|>x",
    "a b c a b c a b c\nline\n\nline\n \n \nline\r\n#1 <b> 50% | $&*",
    "=" * 700 + " " + "ab" * 3000 + " " * 500 + "x",
]


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta re vi do pa"
) -> str:
    """Generate random sentences from words built out of the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", ".", ".\n"]) for word in words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering unusual and very long texts, duplicate texts, rows and ids, and nulls."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        *[prose(seed, 60 + seed) for seed in range(20)] * 2,
    ]
    rows = [(7 * index - 30, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (rows[4][0], "another"),
        (None, "no id"),
        (None, None),
        (2**62, "far"),
    ]


# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "shard",
        "slot",
        "group",
        "salt",
        "row",
        "content",
        "score",
        "fingerprint",
        "ids",
    ),
    *(
        "length",
        "piece",
        "packer",
        "part",
        "digest",
        "n_tokens",
        "language",
        "kept",
        "count",
    ),
    *(
        "payload",
        "original",
        "segment",
        "block",
        "task",
        "dimensions",
        "toxic",
        "learner",
        "node",
    ),
)


def make_df(spark, rows, **column_types):
    """Create a three-partition DataFrame of the rows, with a dummy column per conflicting name."""
    columns = {
        name: pa.array([row[index] for row in rows], data_type)
        for index, (name, data_type) in enumerate(column_types.items())
    }
    dummy_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table(columns | dummy_columns | columns)
    ).repartition(3)


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    rows = [(*row, None)[:3] for row in rows]
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
