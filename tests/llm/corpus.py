"""Synthetic text data for the corpus tests."""

import random
import re

from pyspark.sql.functions import lit

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
PAGES = "page_id long, url string, html string"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"
BENCHMARK = "item_id long, text string"

_SYLLABLES = (
    "an ba ce do el fi ga he in jo ku la me no or pa qui ra se tu ve wo".split()
)


def generate_words(seed, count):
    """Generate synthetic words, about a third of which are English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_text(seed, count=60):
    return " ".join(generate_words(seed, count))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df, *names):
    """Add string columns with the given names, plus two whose names need quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "a.b", "odd name")})


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n", "de", "web"),
    (None, generate_text(1), "en", None),
    (5, generate_text(2), "en", "web"),
    (5, generate_text(2), "en", "web"),
    (5, generate_text(3), "fr", "books"),
    (8, LONG_TEXT, "en", "books"),
    (9, "x" * 20_000, "en", "web"),
    (10, "Ünï\u00a0cödé 😀 漢字 \x00 İ", "xx", "web"),
]
