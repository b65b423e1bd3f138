"""Small synthetic test corpora. All texts, languages and addresses are fictional."""

import random

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "st", "ble", "wh", "ed"],
    "bb": ["sch", "ung", "keit", "zä", "pf", "öß", "ei", "tz"],
    "cc": ["eau", "ré", "oi", "ç", "que", "è", "ment", "vi"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "bytes",
    "variant",
    "row",
    "name",
    "level",
    "key",
    "node",
    "fingerprint",
    "score",
    "rate",
    "turn",
    "piece",
    "length",
    "offset",
    "kept",
    "host",
    "path",
    "label",
    "block",
    "count",
    "word",
    "found",
)


def generate_text(rng, n_words, language="aa"):
    """Generate ``n_words`` random words in one of the synthetic languages."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return (id, text) rows with nulls, blanks, exact and near duplicates, shared passages and very long texts."""
    rng = random.Random(5)
    regular_texts = [
        generate_text(rng, rng.randint(1, 400), rng.choice(list(SYLLABLES)))
        for _ in range(40)
    ]
    shared_passage = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    texts = [
        *regular_texts,
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "12 34 !?",
        "Word",
        "WORD",
        "two  Words",
        "Ünï cödé\u00a0 spaced\u2003 out\u3000 😀 中文 e\u0301, it's <|endoftext|>  <|endoftext|> done.\n\n\nNext. ",
        regular_texts[0],
        regular_texts[0],
        regular_texts[1].upper(),
        long_text,
        long_text + " more",
        *(
            f"{generate_text(rng, 40)} {shared_passage} {generate_text(rng, 40)}"
            for _ in range(12)
        ),
        "a" * 700,
        "ab " * 150,
    ]
    rows = [(3 * i - 7, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[5],
        (None, generate_text(rng, 60)),
        (2**63 - 1, regular_texts[2]),
    ]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*",
        *(
            f"'other' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_docs_by_source(spark, sizes, n_words=40):
    """Create a DataFrame with ``sizes[i]`` documents for source ``s<i>``, each ``n_words`` words long."""
    rng = random.Random(2)
    sources = [f"s{i}" for i, size in enumerate(sizes) for _ in range(size)]
    rows = [
        (doc_id, generate_text(rng, n_words), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def make_text_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
