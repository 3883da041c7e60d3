"""Small synthetic corpora. The languages, toxic terms and malformed texts are all artificial test data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import make_arrow_table, table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Output and intermediate column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "score held_out row fingerprint member content rank ids length offset sequence_id shard word count host wrapper "
    "draw of prediction query copy kept start text_hash _salt size key band target links groups term prefix level"
).split()

SYLLABLES = {
    "aa": "ka ro mi tu le no sa".split(),
    "bb": "sch ung ber ät ein zi pf".split(),
    "cc": "жи ва по ту".split(),
}
COMMON_WORDS = {
    "aa": "o ka ni mu".split(),
    "bb": "der und im zu".split(),
    "cc": "и в на не".split(),
}
TOXIC_TERMS = ["blargh", "snorfle", "grumbix", "snorflish"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "a a a a a a a a",
    "12345 ... ###",
    "  leading,\n\n\ttrailing   and\r\ninner \n space  \n",
    "same line\nsame line\n \n \nsame line \nsame line",
    "it's I'LL we'Re don't 'sup 1984 3.14",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE} \N{IDEOGRAPHIC SPACE} x\x1f \x85 y\0z \N{LINE SEPARATOR}\n",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ Ǆ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} 日本語のテキスト \U0001f375\U0001f375",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "x" * 5000 + " " + "ab" * 700 + "!" * 300,
]


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    sentences = [
        " ".join(generate_word() for _ in range(min(10, num_words - offset)))
        for offset in range(0, num_words, 10)
    ]
    return "".join(
        f"{sentence.capitalize()}.{rng.choice([' ', ' ', chr(10)])}"
        for sentence in sentences
    ).strip()


def inject_toxic_terms(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    for term in rng.choices(TOXIC_TERMS, k=2):
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def documents(texts, lang: str | None = "aa") -> DataFrame:
    return table(
        "doc_id long, text string, lang string",
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls in every column, duplicate rows and ids, ties, and empty and very long texts."""
    rng = random.Random(5)
    docs = []
    labels = [(None, 1, 1), (1, None, None), (999, 1, 1)]
    for doc_id in range(150):
        lang = rng.choice(list(SYLLABLES))
        text = generate_text(rng, lang, rng.randint(55, 120))
        docs.append(
            (
                doc_id,
                inject_toxic_terms(rng, text) if doc_id % 5 == 0 else text,
                lang,
                "s",
                None,
            )
        )
        labels += [(doc_id, 1, int(doc_id % 5 == 0))] * rng.choice([0, 1, 1, 2])
    docs += [
        (200 + i, text, rng.choice(["aa", None]), None, 0)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [
        docs[1],
        docs[1],
        (301, *docs[2][1:]),
        (3, *docs[4][1:]),
        (None, *docs[6][1:]),
        (None, None),
    ]
    docs += [
        (-7, generate_text(rng, "bb", 30_000), "bb"),
        (2**62, generate_text(rng, "aa", 60)),
        (None, generate_text(rng, "cc", 60)),
    ]

    page_template = "<nav><a href=/>Home</a></nav><article><h1>Title {0}</h1><p>Body &amp; {0}</article><footer>c</footer>"
    pages = [
        (i, f"https://site{i % 2}.example.com/{i}", page_template.format(i))
        for i in range(10)
    ]
    pages += [
        pages[0],
        (None, None, page_template.format("x")),
        (11, "no url", None),
        (12, "http://site0.example.com", ""),
    ]

    vectors = [
        (i, [rng.gauss(0, 1 + i % 3) for _ in range(8)], None) for i in range(130)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [float("nan")] * 8,
        [float("inf")] * 8,
    ]
    vectors += [(200 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    vectors += [(401, vectors[0][1]), (402, vectors[0][1]), (None, vectors[0][1])]
    return {"documents": docs, "labels": labels, "pages": pages, "embeddings": vectors}


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all four tables with `CONFLICTING_COLUMNS` appended. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        arrow_table = make_arrow_table(ddl, tables.get(name, []))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array(["extra"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
