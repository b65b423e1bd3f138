"""Expected output rows for the jobs that analyze, index and update tables."""

from tests.brute_force import engine, records, text
from tests.brute_force.tables import BOOK_WEIGHTS, build_book_docs, group_by


def _entries(corpus):
    for doc in corpus:
        for term, occurrences in doc.vector.items():
            yield doc.key, term, [position for position, _ in occurrences], "".join(
                label for _, label in occurrences
            )


def _search_column_rows(corpus):
    return [
        (
            doc.key,
            text.format_vector(doc.vector),
            doc.text,
            len(text.trigrams(doc.text)),
        )
        for doc in corpus
    ]


def tokenize_documents(tables):
    for row in tables.rows("documents"):
        for term, occurrences in group_by(
            enumerate(text.terms(row["text"]), 1), lambda pair: pair[1]
        ).items():
            yield row["doc_id"], term, len(occurrences), occurrences[0][0]


def book_search_vectors(tables):
    return _entries(tables.books)


def book_search_texts(tables):
    for doc in tables.books:
        full_length = len(text.search_text(doc.row, BOOK_WEIGHTS, 0))
        yield doc.key, doc.text, full_length, full_length > 1000


def accent_variants(tables):
    spelling_book_pairs = {
        (s, row["book_id"])
        for row in tables.rows("books")
        for c in BOOK_WEIGHTS
        for s in text.terms(row[c], "simple")
    }
    for folded_term, pairs in group_by(
        spelling_book_pairs, lambda pair: text.fold(pair[0])
    ).items():
        spellings = sorted({spelling for spelling, _ in pairs})
        if len(spellings) > 1:
            yield folded_term, spellings, len({key for _, key in pairs})


def make_books_searchable(tables):
    return _search_column_rows(tables.books)


def make_tracks_searchable(tables):
    return _search_column_rows(tables.tracks)


def book_term_index(tables):
    for term, postings in group_by(
        _entries(tables.books), lambda posting: posting[1]
    ).items():
        keys, _, positions, labels = zip(*postings)
        yield term, len(keys), sum(map(len, positions)), sum(
            "A" in doc_labels for doc_labels in labels
        ), min(keys), max(keys)


def book_trigram_index(tables):
    all_postings = [
        (trigram, doc.key, len(text.trigrams(doc.text)))
        for doc in tables.books
        for trigram in text.trigrams(doc.text)
    ]
    for trigram, postings in group_by(all_postings, lambda posting: posting[0]).items():
        yield trigram, len(postings), min(key for _, key, _ in postings), min(
            n_trigrams for _, _, n_trigrams in postings
        )


def backfill_index_resumable(tables):
    for shop_id, corpus in group_by(
        tables.books, lambda doc: doc.row["shop_id"]
    ).items():
        term_freqs = [
            len(occurrences) for doc in corpus for occurrences in doc.vector.values()
        ]
        yield shop_id, len(corpus), len(term_freqs), sum(term_freqs), sum(
            len(text.trigrams(doc.text)) for doc in corpus
        )


def reindex_books(tables):
    reindexed_docs = engine.build_docs(
        tables.rows("books"),
        "book_id",
        {"title": "A", "author": "B", "summary": "C"},
        "simple",
        0,
    )
    for old_doc, new_doc in zip(tables.books, reindexed_docs):
        old_terms = set(old_doc.vector)
        new_terms = set(new_doc.vector)
        yield old_doc.key, len(new_terms), len(new_terms - old_terms), len(
            old_terms - new_terms
        ), len(new_doc.text)


def drop_searchable(tables):
    return [tuple(row.values()) for row in tables.rows("tracks")]


def _validate_spec(spec):
    allowed_columns = {
        "books": {*BOOK_WEIGHTS, "status", "genre"},
        "tracks": {"track_id", "name", "city", "country"},
    }
    if spec["table_name"] not in allowed_columns:
        return "bad_table"
    if not spec["weights"]:
        return "no_columns"
    if any(
        entry is None or entry["weight"] not in ("A", "B", "C", "D")
        for entry in spec["weights"]
    ):
        return "bad_weight"
    fields = [entry["field"] for entry in spec["weights"]]
    if (
        len(set(fields)) < len(fields)
        or not set(fields) <= allowed_columns[spec["table_name"]]
    ):
        return "bad_column"
    return (
        "ok"
        if spec["analyzer"] in (None, "simple", "simple_unaccent")
        else "bad_analyzer"
    )


def migrate_index_specs(tables):
    for spec in tables.rows("index_specs"):
        if _validate_spec(spec) != "ok":
            yield spec["spec_id"], _validate_spec(spec), None, None, None
            continue
        rows, weights = tables.rows(spec["table_name"]), {
            entry["field"]: entry["weight"] for entry in spec["weights"]
        }
        postings = [
            term for row in rows for term in text.vector(row, weights, spec["analyzer"])
        ]
        max_length = 1000 if spec["max_length"] is None else spec["max_length"]
        n_characters = sum(
            len(text.search_text(row, weights, max_length)) for row in rows
        )
        yield spec["spec_id"], "ok", len(postings), len(set(postings)), n_characters


def apply_book_changes(tables):
    for doc in tables.current_books:
        yield doc.key, doc.row.get("change_id"), doc.row[
            "deleted_at"
        ] is None, text.format_vector(doc.vector), doc.text


def stream_index_upkeep(tables):
    return _entries(tables.current_books)


def index_change_delta(tables):
    old_index, new_index = (
        {
            (d.key, term): occurrences
            for d in c
            for term, occurrences in d.vector.items()
        }
        for c in (tables.books, tables.current_books)
    )
    for key in old_index.keys() | new_index.keys():
        if old_index.get(key) != new_index.get(key):
            change_type = (
                "added"
                if key not in old_index
                else "removed" if key not in new_index else "changed"
            )
            yield *key, change_type, len(old_index.get(key, ())), len(
                new_index.get(key, ())
            )


def _valid_feed_lines(tables):
    valid_lines = [
        line
        for line in tables.rows("book_feed")
        if records.validate_feed_line(line) == "ok"
    ]
    return sorted(valid_lines, key=lambda line: line["line_id"])


def validate_book_feed(tables):
    for line in tables.rows("book_feed"):
        status = records.validate_feed_line(line)
        yield line["line_id"], status, (
            records.extract_feed_texts(line)["title"] if status == "ok" else None
        )


def load_book_feed(tables):
    existing_books = {row["book_id"]: row for row in tables.rows("books")}
    merged_books = {
        key: row | {"action": "kept"} for key, row in existing_books.items()
    }
    for line in _valid_feed_lines(tables):
        action = "updated" if line["book_id"] in existing_books else "inserted"
        merged_books[line["book_id"]] = (
            existing_books.get(line["book_id"], line)
            | records.extract_feed_texts(line)
            | {"action": action}
        )
    for doc in build_book_docs(merged_books.values()):
        yield doc.key, doc.row["action"], doc.row["shop_id"], doc.row[
            "title"
        ], doc.text, len(doc.vector)


def link_feed_to_catalog(tables):
    def extract_trigrams(row):
        return text.trigrams(text.search_text(row, ["title", "author"], 0))

    catalog_ids = {doc.key for doc in tables.books}
    for line in _valid_feed_lines(tables):
        if line["book_id"] not in catalog_ids:
            feed_trigrams = extract_trigrams(records.extract_feed_texts(line))
            candidates = [
                (text.jaccard(feed_trigrams, extract_trigrams(doc.row)), -doc.key)
                for doc in tables.shops[line["shop_id"]]
            ]
            matches = [pair for pair in candidates if pair[0] * 10 >= 3]
            yield line["line_id"], *(
                (-max(matches)[1], float(max(matches)[0])) if matches else (None, None)
            ), len(matches)


def similar_track_pairs(tables):
    for a in tables.tracks:
        for b in tables.tracks:
            if (
                a.key < b.key
                and (
                    similarity := text.jaccard(
                        text.trigrams(a.text), text.trigrams(b.text)
                    )
                )
                * 10
                >= 7
            ):
                yield a.key, b.key, float(similarity)


def cluster_similar_tracks(tables):
    clusters = {doc.key: {doc.key} for doc in tables.tracks}
    for a, b, _ in similar_track_pairs(tables):
        merged_cluster = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return [(key, min(cluster), len(cluster)) for key, cluster in clusters.items()]
