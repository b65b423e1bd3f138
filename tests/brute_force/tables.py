"""Input tables loaded as lists of dicts, plus cached derived collections shared by the reference jobs."""

from collections import defaultdict
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force import engine, records

BOOK_WEIGHTS = {"title": "A", "subtitle": "B", "author": "B", "summary": "C"}
TRACK_WEIGHTS = {"name": "A", "city": "B", "country": "C"}


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def build_book_docs(rows, analyzer="simple_unaccent"):
    return engine.build_docs(rows, "book_id", BOOK_WEIGHTS, analyzer)


def exclude_deleted(corpus):
    return [doc for doc in corpus if doc.row["deleted_at"] is None]


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)
        self.rows = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )
        self.default_answer = cache(lambda query: engine.run_search(query, self.live))
        self.live_pass = cache(
            lambda query, mode: engine.run_search_pass(query, self.live, mode)
        )
        self.shop_answer = cache(
            lambda shop, query, needed: engine.run_search(
                query, self.shops[shop], needed=needed
            )
        )

    @cached_property
    def books(self):
        return build_book_docs(self.rows("books"))

    @cached_property
    def live(self):
        return exclude_deleted(self.books)

    @cached_property
    def shops(self):
        return group_by(self.live, lambda doc: doc.row["shop_id"])

    @cached_property
    def tracks(self):
        return engine.build_docs(self.rows("tracks"), "track_id", TRACK_WEIGHTS)

    @cached_property
    def book_queries(self):
        return [
            (row["query_id"], row["query_text"]) for row in self.rows("book_queries")
        ]

    @cached_property
    def track_queries(self):
        return [
            (row["query_id"], row["query_text"]) for row in self.rows("track_queries")
        ]

    @cached_property
    def requests(self):
        return list(
            {row["request_id"]: row for row in self.rows("search_log")}.values()
        )

    @cached_property
    def logged_texts(self):
        return {row["query_text"] for row in self.requests} - {None}

    @cached_property
    def valid_searches(self):
        return [
            search
            for search in self.rows("saved_searches")
            if records.validate_search(search) == "ok"
        ]

    @cached_property
    def changes(self):
        changes_by_id = {
            row["change_id"]: row
            for row in self.rows("book_changes")
            if records.is_valid_change(row)
        }
        return [changes_by_id[change_id] for change_id in sorted(changes_by_id)]

    @cached_property
    def current_books(self):
        latest_rows = {row["book_id"]: row for row in self.rows("books") + self.changes}
        return build_book_docs(
            [row for row in latest_rows.values() if row.get("op") != "delete"]
        )

    @cached_property
    def judged(self):
        """Return (query, doc, mean grade, is hybrid hit, hybrid scoring) for each judged query-book pair."""
        books = {doc.key: doc for doc in self.books}
        valid_judgments = [
            row
            for row in self.rows("judgments")
            if row["grade"] in range(4) and row["book_id"] in books
        ]
        return [
            (
                query,
                books[key],
                sum(r["grade"] for r in rows) / len(rows),
                *engine.score_document(query, books[key], "hybrid"),
            )
            for (query, key), rows in group_by(
                valid_judgments, lambda row: (row["query_text"], row["book_id"])
            ).items()
        ]
