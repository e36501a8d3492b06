"""Small synthetic corpora covering edge cases for the corpus operators."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es".split(),
    "de": "sch ung keit ei ü ver ge zu ch ß".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "n_words",
        "N_HIT",
        "ids",
        "score",
        "kept",
        "findings",
        "failures",
        "held_out",
        "label",
    ),
    *(
        "owner",
        "blob",
        "rules",
        "count",
        "start",
        "offset",
        "cell",
        "content",
        "payload",
        "a.b",
    ),
)

# None of these is a real credential.
FAKE_SECRETS = [
    "password=" + "made-up-1",
    "AKIA" + "MADEUP" * 3,
    'Token = "' + "0123456789abcdef" * 2 + '"',
]


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def replace_words(text, *positions):
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split())
    )


BENCHMARK_ITEMS = [
    (10, generate_text("item", 25)),
    (9, generate_text("item", 12).upper()),
    (9, generate_text("item", 12).upper()),
    (2, "Größe, zwei!"),
    (3, "lonelyword"),
    (4, "... ---"),
    (5, None),
    (None, "a nameless item of seven words here"),
]


def make_edge_case_texts():
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    return [
        *(None, "", " \t\n", "x", "12 34 !!", "\0", "▁ ▁▁a  b   ", "😀 汉字    İß�"),
        *(
            "one two three four",
            "ONE  two\nthree four",
            "one two three four five",
            "É a",
            "é a",
        ),
        *(
            base,
            base,
            base.upper(),
            replace_words(base, 60),
            replace_words(base, 20, 60),
        ),
        *(
            replace_words(base, 5, 25, 45),
            replace_words(base, 20, 40, 60, 80),
            replace_words(base, *range(0, 120, 9)),
        ),
        *(
            f"{generate_text(n, 90)} {passage} {generate_text(-n - 1000, 80)}"
            for n in range(4)
        ),
        *(
            "a" * 199,
            "b" * 200,
            "c" * 201,
            "é" * 150,
            "be " * 400,
            "ab" * 20_000,
            " " * 70 + "x",
        ),
        f"{generate_text('leak', 40)} {generate_text('item', 25).title().replace(' ', ', ')}. {generate_text('end', 9)}",
        *(
            generate_text("item", 9),
            "GRößE zwei",
            "GRÖßE zwei",
            "lonelyword lonelywords lonelyword",
        ),
        "A nameless item of seven words here.",
        "same line\n\n \nsame line\nsame line \n \nsame line\r\nso on...\nand on…",
        *(
            f"é😀 {generate_text(secret, 60)} {secret} {secret}"
            for secret in FAKE_SECRETS
        ),
        *(
            "token=secret = madeup123",
            "passwd: short apikey':'made.up/1+2",
            "AKIA" + "X" * 11,
        ),
        f"{'f' * 31} {'e' * 32}g{'d' * 40} ſecret=madeup123",
        *(generate_text(n, 70, lang) for lang in SYLLABLES for n in range(100, 115)),
        generate_text("long", 60_000),
    ]


def detect_language(text):
    matches = (
        lang
        for lang, syllables in SYLLABLES.items()
        if (text or "").startswith(tuple(syllables))
    )
    return next(matches, None)


def make_edge_case_tables():
    texts = dict(enumerate(make_edge_case_texts(), -3))
    urls = [
        None,
        "",
        "https://www.example.org/a b?ü",
        "http://example.org/\r\nWARC-Type: revisit",
    ]
    return {
        "documents": [
            (n, text, detect_language(text), None, None) for n, text in texts.items()
        ],
        "benchmark": BENCHMARK_ITEMS,
        "labels": [
            (n, int(bool(detect_language(t))) if n % 7 else None)
            for n, t in texts.items()
        ],
        "pages": [(n, urls[n % 4], text) for n, text in texts.items()],
    }


def write_tables(folder, tables, extra_columns=()):
    """Write each table to `folder` as two Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(schema.items()))
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        (path := Path(folder, f"{name}.parquet")).mkdir()
        pq.write_table(table[: len(rows) // 2], path / "first.parquet")
        pq.write_table(table[len(rows) // 2 :], path / "second.parquet")
    return str(folder)


def read_rows(folder, table_name, *columns):
    table = pq.read_table(Path(folder, f"{table_name}.parquet"), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def create_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")
