"""Small input tables that cover many edge cases. All data is synthetic, including the malformed text."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from termweave.sources.tables import SCHEMAS

# Just before daylight saving time starts in the Americas; naive timestamps must be unaffected.
START_TIME = datetime(2025, 3, 9, 1, 58)
NAN, INFINITY = float("nan"), float("inf")

# Keep the vocabulary small so that queries often match. It includes shared prefixes and spelling edge cases.
WORDS = """red red red Réd Réd redder reddish fox fox foxes foxglove a an or OR old lane lanes street
    Straße strasse cæsar caesar œuvre Łódź đan smørrebrød İstanbul ΟΔΟΣ οδος ёлка 한글 한 漢字 𐐀𐐨𐐨 42 4² x_y it's
    well-known philosophy philosophical philosopher 📘 ﬁn""".split()
SEPARATORS = [" "] * 8 + [", ", "  ", "\t", "\n", " ", "-", "! "]
QUERY_TEXTS = [
    None,
    "",
    " \t\n",
    "&|!",
    " ",
    "́",
    '"',
    '""',
    "-",
    "or",
    "or or",
    "or or or",
    "red or",
    "or red",
    "red or or fox",
    "red or or or fox",
    "red or - or fox",
    'red "or" fox',
    "red ór fox",
    "red -or fox",
    '"red fox',
    'red-"fox old"',
    '--"red fox"',
    '-"red fox"',
    '"red red"',
    '"red red" -"red red red"',
    "́-red fox",
    "-red",
    "-reddish",
    "-red -fox",
    "-red or -fox",
    "red -red",
    "red -fox",
    "red -fo",
    "red red",
    "red re",
    "re red",
    "r",
    "re",
    "ß",
    "100%",
    "x_y",
    "red\\fox ${x}",
    "a-a",
    "a-r",
    "r-a",
    "red*",
    "red &",
    "red -",
    "a r",
    "it's",
    "it'",
    "&&",
    "ΟΔΟΣ",
    "İ",
    "하",
    "𐐀",
    "a or an or old or lane or fox or red or street or caesar",
    "red fox old lane street a an -philosophy",
    "-red -fox -old -lane -street -a -an",
    "red -fox or old -lane or street -a",
    "philosphy",
    "old lanes",
    "Straße",
    "omega finis",
    '"filler omega"',
    '"omega finis"',
    "omega or finis",
    "filler red",
    '"filler filler"',
]


def _text(rng, max_words):
    return "".join(
        rng.choice(WORDS) + rng.choice(SEPARATORS)
        for _ in range(rng.randint(1, max_words))
    ).rstrip(" ")


def _make_query(rng):
    if rng.random() < 0.3:
        return rng.choice(QUERY_TEXTS)
    templates = ["{}"] * 6 + ["-{}", '"{} {}"', '-"{} {}"', "or {}", "{}-{}", "({})"]
    query = " ".join(
        rng.choice(templates).format(*rng.choices(WORDS, k=2))
        for _ in range(rng.choice([1, 1, 2, 2, 3, 5]))
    )
    pos = rng.randrange(len(query))
    return rng.choice([query, query, query[: pos + 1], query[:pos] + query[pos + 1 :]])


def _make_book(rng, book_id):
    return {
        "book_id": book_id,
        "shop_id": rng.choice([1, 1, 1, 2, 3]),
        "title": rng.choice(
            [_text(rng, 3)] * 8 + ["", "Red Fox", "Old Lanes", "50% a\\b\n_"]
        ),
        "subtitle": rng.choice([None, None, _text(rng, 2)]),
        "author": rng.choice([None, "", "Fox", "fox", "𐐀", "Ａ", _text(rng, 2)]),
        "summary": rng.choice([None, None, "?!", _text(rng, 25)]),
        "status": rng.choice([None, "active", "Active", "draft"]),
        "genre": rng.choice([None, "", "crime", "poetry"]),
        "price": rng.choice(
            [None, Decimal("0.00"), Decimal("9.99"), Decimal("20.00"), Decimal("-0.10")]
        ),
        "pub_year": rng.choice([None, -5, 0, 1999, 2000, 2009]),
        "deleted_at": rng.choice([None] * 5 + [START_TIME]),
    }


def _make_books(rng):
    books = [_make_book(rng, book_id) for book_id in range(-7, 400, 3)]
    long_texts = [
        "red " * 300 + "fox",
        "filler " * 16380 + "omega finis red omega",
        "📘 " * 495 + "philosophy lanes",
    ]
    for book, summary in zip(books, long_texts):
        book.update(
            title="Red", subtitle=None, author=None, summary=summary, deleted_at=None
        )
    return [*books, {"book_id": 1000, "shop_id": 4, "title": "..."}]


def _make_tracks(rng):
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789абвгдежзиклмнопрстуф"
    names = [_text(rng, 3) for _ in range(90)] + [
        "Old Lane",
        "lane OLD",
        "Old Lane!",
        "",
        "?",
        "a",
        "A",
    ]
    names += [alphabet[start : start + 30] for start in range(25)]
    names += [" ".join(WORDS[start:]) for start in (0, 9, 17, 24)]
    return [
        {
            "track_id": rng.choice(["t", "T", "é", "𐐀", "Ａ"])
            + str(rng.randrange(100))
            + f"-{i}",
            "name": name,
            "city": rng.choice([None, "Łódź", "Red"]) if i < 90 else None,
            "country": (
                rng.choice([None, "de", "de", "DE", "nl", "fr"]) if i < 90 else None
            ),
            "active": rng.choice([None, False, True, True, True]),
            "length_km": rng.choice([None, NAN, INFINITY, 3.5, 3.5, 7.0]),
        }
        for i, name in enumerate(names)
    ]


def _make_changes(rng):
    changes = []
    for change_id in range(120):
        op = rng.choice(["insert", "update", "update", "delete", "DELETE", None])
        book_id = rng.randrange(0, 45)
        row = {"book_id": book_id} if op == "delete" else _make_book(rng, book_id)
        row |= {"title": None} if rng.random() < 0.1 else {}
        received_at = START_TIME + timedelta(minutes=rng.randrange(5000))
        changed_at = START_TIME + timedelta(
            seconds=50 * change_id + 1500 * (change_id % 4 == 0)
        )
        changes.append(
            row
            | {
                "change_id": change_id,
                "op": op,
                "changed_at": changed_at,
                "received_at": received_at,
            }
        )
    return changes + rng.sample(changes, 15)


def _make_feed(rng):
    payloads = [
        None,
        "",
        " ",
        "null",
        "3",
        '"title"',
        "[]",
        '[{"title": "a"}]',
        "{}",
        '{"title": "a"',
        '{"title": "a"} x',
        '{"title": "a"}{"title": "b"}',
        '{"title": "a"},{"title": "b"}',
        '{"title": "a"}]',
        '{"title": "a"},{}]}',
        ' \n{"title": " a "}\t',
        "{'title': 'a'}",
        '{title: "a"}',
        '{"title": "a",}',
        '{"title": "a", "x": NaN}',
        '{"title": "a", "x": 01}',
        '{"title": "a\tb"}',
        '{"title": "a", "summary": "b\\q", "x": 1}',
        '{"title": null}',
        '{"title": 7}',
        '{"title": true}',
        '{"title": ["a"]}',
        '{"title": "7"}',
        '{"title": ""}',
        '{"Title": "a"}',
        '{"x": {"title": "a"}}',
        '{"title": 1, "title": "last"}',
        '{"title": "first", "title": null}',
        '{"title": "a", "author": 1.5}',
        '{"title": "a", "summary": {}}',
        '{"title": "a", "subtitle": false}',
        '{"title": "a", "x": {"y": 1, "y": 2}, "_digest": 3}',
        '{"\\u0074itle": "\\u00e9\\n"}',
        '{"title": "a"} // b',
        '{"title":"x","summary":{"a":1,"a":2}}',
        '{"title":{"a":1,"a":2}}',
        '{"title":{"a":1,"a":2},"title":"ok"}',
        '{"title": "null", "author": "say \\"null\\" \\\\"}',
        '{"title": "a", null: 1}',
        '{"title": "a null}',
        '{"title": "a", "x": nullnull}',
        '{"title": "nulls", "author": null}',
        '{"title": "{}", "x": 1e999}',
    ]
    for field in ("title", "author", "summary"):
        payloads += [
            json.dumps({"title": "a", field: "📘" * length}) for length in (255, 256)
        ]
    payloads += [
        json.dumps({"title": _text(rng, 3), "author": rng.choice([None, "Fox"])})
        for _ in range(50)
    ]
    return [
        {
            "line_id": n,
            "book_id": None if n == 60 else rng.randrange(60),
            "shop_id": rng.randint(1, 5),
            "payload": p,
        }
        for n, p in enumerate(payloads)
    ]


def _requests(rng):
    paging_options = [
        (None, None),
        (None, 3),
        (0, 1),
        (3, None),
        (3, -1),
        (3, 2),
        (5, 1),
        (9, 2**31 - 1),
    ]
    requests, requested_at = [], START_TIME
    for request_id in rng.sample(range(1000), 500):
        requested_at += timedelta(seconds=rng.choice([0, 0, 10, 15, 15, 30, 30.000001]))
        per_page, page = rng.choice(paging_options)
        requests.append(
            {
                "request_id": request_id,
                "shop_id": rng.choice([1] * 9 + [2, 4, 5]),
                "visitor_id": rng.choice([1] * 8 + [2, None]),
                "query_text": _make_query(rng),
                "per_page": per_page,
                "page": page,
                "driver": rng.choice([None, "ranked", "ranked", "Ranked", "substring"]),
                "latency_ms": rng.choice(
                    [
                        None,
                        NAN,
                        INFINITY,
                        -INFINITY,
                        0.0,
                        0.0,
                        rng.random(),
                        rng.random() * 90,
                    ]
                ),
                "requested_at": requested_at,
                "received_at": requested_at
                + timedelta(seconds=rng.choice([0, 1, 3600, 3600.000001, 300000])),
            }
        )
    return requests + rng.sample(requests, 40)


def _make_saved_search(rng, search_id):
    comparisons = [
        None,
        (None, "?", "x"),
        ("", None, None),
        ("status", None, "active"),
        ("status", "<>", "draft"),
        ("genre", "!=", None),
        ("author", ">", "Ａ"),
        ("author", "<=", "fox"),
        ("title", "like", "%e_%"),
        ("title", "like", "50\\% \\a\\\\b_\\_"),
        ("title", "like", "%\\"),
        ("price", "=", "020.000"),
        ("price", ">=", "-0"),
        ("price", "<", "9.99000000000000000000000000000000000000001"),
        ("pub_year", "<", "1" + "0" * 45),
        ("pub_year", ">", "1999.5"),
    ]
    value_lists = [
        None,
        (None, ["x"]),
        ("status", None),
        ("status", []),
        ("status", ["active", "draft", "draft"]),
        ("genre", ["", None]),
        ("price", ["9.990", "-0"]),
        ("pub_year", ["2000", None]),
        ("pub_year", ["1999.0", "-5"]),
    ]
    sorts = [
        None,
        ("price", "desc"),
        ("price", None),
        ("author", "asc"),
        ("author", "desc"),
        ("pub_year", "asc"),
    ]
    invalid_overrides = [
        {"wheres": [("summary", "=", "a")]},
        {"sorts": [("Price", None)]},
        {"where_ins": [("isbn", None)]},
        {"wheres": [("price", "like", "1")]},
        {"wheres": [("title", "= '' OR 1 =", "1")]},
        {"sorts": [("", "asc")]},
        {"wheres": [("price", "<", "1\n")]},
        {"where_not_ins": [("pub_year", ["1", "1e3"])]},
        {"per_page": 0},
        {"wheres": [("price", "<", "٣")]},
        {"sorts": [("title", "DESC")]},
        {"take": -1},
    ]

    def sample_or_none(choices, *counts):
        count = rng.choice([None, 0, *counts])
        return count if count is None else rng.choices(choices, k=count)

    search = {
        "search_id": search_id,
        "shop_id": rng.choice([1, 1, 1, 1, 2, 5]),
        "query_text": rng.choice(
            ["red", "r", "-foxglove", "red fox", _make_query(rng), _make_query(rng)]
        ),
        "wheres": sample_or_none(comparisons, 1, 1, 2),
        "where_ins": sample_or_none(value_lists, 0, 0, 1, 2),
        "where_not_ins": sample_or_none(value_lists, 0, 0, 1),
        "sorts": sample_or_none(sorts, 1, 3),
        "trashed": rng.choice([None, None, "with", "only", "ONLY"]),
        "take": rng.choice([None, None, 0, 3]),
        "per_page": rng.choice([None, None, 2, 5]),
        "page": rng.choice([None, 0, 1, 2]),
        "total_count": rng.choice([None, False, True]),
    }
    return (
        search | invalid_overrides[search_id]
        if search_id < len(invalid_overrides)
        else search
    )


def _make_judgments(rng, books):
    queries = [
        "red",
        "red",
        "red fox",
        "old lanes",
        "philosphy",
        "",
        "-red",
        '"red red"',
        "omega finis",
        "fox or a",
    ]
    judgments = []
    for judgment_id in range(500):
        query = rng.choice(queries)
        book = rng.choice([*books, {"book_id": 9999, "title": ""}])
        grade = rng.choice(
            [2, 3, 3, 1]
            if query[:3] in book["title"].lower()
            else [0, 0, 1, 2, None, 4, -1]
        )
        judgments.append(
            {
                "judgment_id": judgment_id,
                "query_text": query,
                "book_id": book["book_id"],
                "grade": grade,
            }
        )
    return [
        *judgments,
        {"judgment_id": 500, "query_text": "nothing good", "book_id": 1000, "grade": 0},
    ]


def _make_index_specs():
    specs = [
        ("books", [("summary", "D"), ("genre", "A")], "simple", -1),
        ("tracks", [("track_id", "B")], None, 2),
        (None, None, None, None),
        ("Books", [("title", "A")], None, None),
        ("books", [], "runic", None),
        ("books", [None], None, None),
        ("books", [("blurb", "AB")], None, None),
        ("books", [("title", "A"), ("title", "B")], None, None),
        ("books", [(None, "A")], None, None),
        ("tracks", [("active", "A")], None, None),
        ("tracks", [("name", "A")], "", None),
    ]
    columns = ("spec_id", "table_name", "weights", "analyzer", "max_length")
    return [dict(zip(columns, (spec_id, *spec))) for spec_id, spec in enumerate(specs)]


def _make_profiles():
    profiles = {
        "global": '{"rank_weights": [1, 0.9, 0.3, 0.5], "trigram_weight": 5e-1, "rank_normalization": 32.0}',
        "broken": '{"fts_weight": 9',
        "listed": '[{"fts_weight": 9}]',
        "nulled": '{"rank_weights": null, "rank_normalization": 1e1, "fts_weight": 7, "fts_weight": -1}',
        "dense": '{"rank_function": "cover_density", "rank_normalization": 63, "prefix_fast_path_max_length": 12}',
        "plain": '{"text_search_config": "simple", "rank_normalization": 0, "query_strategy": "fts_only"}',
        "words": '{"trigram_function": "word_similarity", "query_strategy": "hybrid", "rank_normalization": 27}',
        "strict": '{"trigram_function": "strict_word_similarity", "trigram_threshold": 1, "prefix_fast_path": false}',
        "zero": '{"trigram_threshold": 0, "prefix_fast_path": 1}',
        "heavy": '{"rank_weights": [1, 1, 1, 2, true, "3"]}',
        "nested": '{"fts_weight":5,"trigram_weight":{"a":1,"a":2},"rank_function":"x","prefix_fast_path":"false"}',
        "masked": '{"rank_normalization": 64, "rank_weights": []}',
    }
    return [
        {"profile": name, "settings": settings} for name, settings in profiles.items()
    ]


def _make_dictionary_words():
    entries = [
        *(
            ("en", "stop", word, None)
            for word in ("The", "the", "of", "or", "it", "it's", " red", None, "")
        ),
        *(("de", "stop", word, None) for word in ("der", "fu\u0308r", "UND")),
        ("de", "synonym", "haus", "rot"),
        ("EN", "stop", "fox", None),
        (None, "stop", "fox", None),
        ("books", "stop", "A", None),
        ("books", "stop", "or!", "unread"),
        ("books", "synonym", "a", "red"),
        ("books", "synonym", "Foxes", "FÓX"),
        ("books", "synonym", "lane", "street"),
        ("books", "synonym", "an", "a"),
        ("books", "synonym", "street", "lane"),
        ("books", "stop", "s", None),
        ("books", "Stop", "red", None),
        ("books", "stop", "old lane", None),
        ("books", "synonym", "old", "red fox"),
        ("books", "synonym", "42", None),
        ("books", None, "fox", None),
        ("books", "stop", None, None),
    ]
    columns = ("entry_id", "dictionary", "kind", "word", "replacement")
    return [
        dict(zip(columns, (entry_id, *entry))) for entry_id, entry in enumerate(entries)
    ]


def _make_sentence(rng, max_words, *prefixes):
    words = """pony ponies hop hops hopping fence fences fenced skies generously the The of or it's red Häuser
        Ha\u0308usern Haus Ergebnisse Ergebnis Straße strassen der für fur und 42 façades""".split()
    return " ".join(
        rng.choice(["", "", *prefixes]) + word
        for word in rng.choices(words, k=rng.randint(0, max_words))
    )


def _make_articles(rng):
    languages = ["en", "en", "de", "de", "EN", None]
    texts = [
        (_make_sentence(rng, 3) or None, _make_sentence(rng, 15) or None)
        for _ in range(120)
    ]
    articles = [
        {"lang": rng.choice(languages), "title": title, "body": body}
        for title, body in texts
    ]
    articles += [
        {
            "lang": "en",
            "title": "hop the",
            "body": "fence " + "the " * 16380 + "ponies hop",
        }
    ]
    queries = [
        '"hop of fences"',
        '"the hop"',
        "der und",
        None,
        *(_make_sentence(rng, 4, "", "-", '"') for _ in range(90)),
    ]
    return {
        "articles": [row | {"article_id": n} for n, row in enumerate(articles)],
        "article_queries": [
            {"query_id": n, "lang": languages[n % 6], "query_text": q}
            for n, q in enumerate(queries)
        ],
    }


def generate_tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    books = _make_books(rng)
    queries = [
        {"query_id": n, "query_text": q}
        for n, q in enumerate(QUERY_TEXTS + [_make_query(rng) for _ in range(90)])
    ]
    return {
        "books": books,
        "book_changes": _make_changes(rng),
        "book_feed": _make_feed(rng),
        "book_queries": queries,
        "tracks": _make_tracks(rng),
        "track_queries": queries[:110],
        "documents": [
            {
                "doc_id": book["book_id"],
                "text": book.get("summary"),
                "lang": ["fr", "en", "es", "FR", None][n % 5],
            }
            for n, book in enumerate(books)
        ],
        "benchmark": [
            {"item_id": n, "text": rng.choice([_make_query(rng), _text(rng, 20)])}
            for n in range(40)
        ],
        "search_log": _requests(rng),
        "saved_searches": [
            _make_saved_search(rng, search_id) for search_id in range(400)
        ],
        "judgments": _make_judgments(rng, books),
        "index_specs": _make_index_specs(),
        "search_profiles": _make_profiles(),
        "dictionary_words": _make_dictionary_words(),
        **_make_articles(rng),
    }


def write_rows(spark, path, table_name, rows):
    """Write rows to a single Parquet file using the declared schema of ``table_name``."""
    schema = to_arrow_schema(spark.createDataFrame([], SCHEMAS[table_name]).schema)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write(spark, data_dir, tables):
    """Write every input table to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            spark,
            data_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)
