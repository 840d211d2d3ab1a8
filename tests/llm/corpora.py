"""Small test corpora. All texts, addresses and insults are synthetic."""

import random
from pathlib import Path

from tests.support import write_parquet_file

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that could collide with an operator's internal columns.
CLASHING_COLUMNS = (
    "key string, count bigint, score string, kept string, doc string, `a.b` string"
)
SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, n_chars bigint, words string, lines string, {CLASHING_COLUMNS}",
    "labels": "doc_id bigint, quality int, toxic int, label string",
    "benchmark": f"item_id bigint, text string, {CLASHING_COLUMNS}",
    "pages": f"page_id bigint, url string, html string, host string, payload string, {CLASHING_COLUMNS}",
}
INSULTS = ("dolt", "oaf", "lout")
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def words(count: int, seed: object) -> list[str]:
    """Generate ``count`` synthetic words. Shorter words repeat more often."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(word_count: int, seed: object, line: int = 12) -> str:
    """Generate ``word_count`` synthetic words, with one sentence of up to ``line`` words per line."""
    tokens = words(word_count, seed)
    lines = (
        " ".join(tokens[start : start + line]) for start in range(0, word_count, line)
    )
    return "\n".join(f"{text.capitalize()}." for text in lines)


BENCHMARK_ITEM = generate_prose(30, "item", line=30)
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n",
    "one",
    "a b",
    "a b a b a b a",
    "A\u00a0b\0c 😀 İß",
    "x\nx\n \n \nx\r\nx",
    "#*$%&|<> <|endoftext|>",
    "w" * 70_000,
    "again and " * 4000,
    generate_prose(30_000, "long"),
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(60 + n, n) for n in range(60))]
    rows = [
        *enumerate(texts),
        (None, generate_prose(80, "no id")),
        (None, None),
        (20, generate_prose(70, "same id")),
    ]
    rows += [
        (21, texts[21]),
        (-1, texts[22]),
        (2**63 - 1, f"{generate_prose(90, 'leak')} {BENCHMARK_ITEM}"),
    ]
    rows += [
        (100 + n, f"{generate_prose(60, n + 0.5)} {' '.join(INSULTS)}.")
        for n in range(20)
    ]
    rows += [(200 + n, "### ".join(words(60, n + 0.25))) for n in range(20)]
    labels = [(n, int(n < 200), int(100 <= n < 200)) for n in range(14, 220)]
    labels += [(None, 1, 1), (3, None, None), (14, 0, 1), (15, 1, 0), (4, 7, -1)]
    urls = [
        None,
        "",
        "no scheme.org/",
        "://",
        "HTTP://WWW.Example.ORG/es/1",
        "a://example.org",
        "a://example.org/en/12?x=1#y",
        "a://notexample.org/es/",
        "a://org/",
        "a://É.com/de/\r\nx",
        "a://x.com?/fr/",
        "a://x.com/fr/://y.org/",
        "a://x.org:80/",
        "a://x.net/" + "long/" * 9000,
    ]
    pages = [
        (n, url, [None, "", "é", f"<p>{n}</p>\r\n\r\n"][n % 4])
        for n, url in enumerate(urls)
    ]
    pages += [
        pages[2],
        pages[3],
        (None, None, "é"),
        (None, "a://b", "alone"),
        (3, "a://c", texts[13]),
    ]
    return {
        "documents": [
            {"doc_id": n, "text": text, "key": "k", "count": 1, "a.b": "c"}
            for n, text in rows
        ],
        "labels": [dict(zip(("doc_id", "quality", "toxic"), row)) for row in labels],
        "benchmark": [
            {"item_id": n, "text": text}
            for n, text in [
                (1, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (2, None),
                (None, ""),
            ]
        ],
        "pages": [dict(zip(("page_id", "url", "html"), row)) for row in pages],
    }


def write_corpus(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)
