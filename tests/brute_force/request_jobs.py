"""Expected output rows for the jobs that process request logs, saved searches and relevance judgments."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction

from tests.brute_force import engine, records, text
from tests.brute_force.engine import round_half_up
from tests.brute_force.tables import build_book_docs, group_by


def _run_requests(tables):
    for request in tables.requests:
        offset, end, min_hits = engine.window(20, request["per_page"], request["page"])
        mode, hits = tables.shop_answer(
            request["shop_id"], request["query_text"], min_hits
        )
        yield request["request_id"], mode, list(enumerate(hits, 1))[offset:end]


def _sorted_latencies(requests):
    return sorted(
        r["latency_ms"]
        for r in requests
        if r["latency_ms"] is not None and math.isfinite(r["latency_ms"])
    )


def replay_search_log(tables):
    return [
        (request_id, mode, [hit.key for _, hit in page_hits])
        for request_id, mode, page_hits in _run_requests(tables)
    ]


def search_as_of_request_time(tables):
    docs_by_change_id = {
        row["change_id"]: build_book_docs([row])[0] for row in tables.changes
    }
    for request in tables.requests:
        snapshot = {doc.key: doc for doc in tables.books}
        snapshot |= {
            doc.key: doc
            for doc in docs_by_change_id.values()
            if doc.row["changed_at"] <= request["requested_at"]
        }
        active_docs = [
            doc
            for doc in snapshot.values()
            if doc.row.get("op") != "delete" and not doc.row["deleted_at"]
        ]
        shop_docs = [
            doc for doc in active_docs if doc.row["shop_id"] == request["shop_id"]
        ]
        offset, end, min_hits = engine.window(20, request["per_page"], request["page"])
        mode, hits = engine.run_search(
            request["query_text"], shop_docs, needed=min_hits
        )
        page_hits = hits[offset:end]
        yield request["request_id"], mode, [hit.key for hit in page_hits], sum(
            "op" in hit.row for hit in page_hits
        )


def stream_search_requests(tables):
    return [
        (request_id, position, hit.key, hit.score)
        for request_id, _, page_hits in _run_requests(tables)
        for position, hit in page_hits
    ]


def zero_result_queries(tables):
    for (shop_id, query), rows in group_by(
        tables.requests, lambda row: (row["shop_id"], row["query_text"])
    ).items():
        if (
            text.route(query) != "blank"
            and not tables.shop_answer(shop_id, query, 1)[1]
        ):
            visitor_ids = {row["visitor_id"] for row in rows} - {None}
            yield shop_id, query, text.route(query), len(rows), len(visitor_ids), max(
                row["requested_at"] for row in rows
            )


def spelling_suggestions(tables):
    for shop_id, requests in group_by(
        tables.requests, lambda row: row["shop_id"]
    ).items():
        doc_freqs = Counter(
            term for doc in tables.shops[shop_id] for term in doc.vector
        )
        for term, n_requests in Counter(
            w for row in requests for w in set(text.terms(row["query_text"]))
        ).items():
            if doc_freqs and term not in doc_freqs:
                term_trigrams = text.trigrams(term)
                neg_similarity, _, suggestion = min(
                    (-text.jaccard(term_trigrams, text.trigrams(w)), -n, w)
                    for w, n in doc_freqs.items()
                )
                if -neg_similarity * 10 >= 3:
                    yield shop_id, term, suggestion, float(-neg_similarity), n_requests


def complete_words(tables):
    for shop_id, requests in group_by(
        tables.requests, lambda row: row["shop_id"]
    ).items():
        doc_freqs = Counter(
            term for doc in tables.shops[shop_id] for term in doc.vector
        )
        terms_by_frequency = sorted(
            doc_freqs, key=lambda term: (-doc_freqs[term], term)
        )
        for request in requests:
            last_token = text.cleaned(request["query_text"] or "").split(" ")[-1]
            for prefix in text.terms(last_token)[-1:]:
                completions = [
                    term for term in terms_by_frequency if term.startswith(prefix)
                ]
                for position, term in enumerate(completions[:5], 1):
                    yield request["request_id"], prefix, position, term, doc_freqs[term]


def latency_report(tables):
    groups = group_by(
        tables.requests, lambda row: (row["driver"], text.route(row["query_text"]))
    )
    latencies_by_group = {
        key: latencies
        for key, rows in groups.items()
        if key[0] is not None and (latencies := _sorted_latencies(rows))
    }
    for (driver, route), latencies in latencies_by_group.items():
        median = latencies[len(latencies) // 2]
        baseline = latencies_by_group.get(("substring", route))
        speedup = (
            baseline[len(baseline) // 2] / median if baseline and median > 0 else None
        )
        yield driver, route, len(latencies), median, latencies[
            len(latencies) * 95 // 100
        ], sum(latencies) / len(latencies), speedup


def stream_query_traffic(tables):
    def get_hour_and_route(row):
        return row["requested_at"].replace(
            minute=0, second=0, microsecond=0
        ), text.route(row["query_text"])

    for key, rows in group_by(tables.requests, get_hour_and_route).items():
        n_late = sum(
            row["received_at"] - row["requested_at"] > timedelta(hours=1)
            for row in rows
        )
        yield *key, len(rows), sum((row["page"] or 0) > 1 for row in rows), n_late, max(
            _sorted_latencies(rows), default=None
        )


def stream_typing_sessions(tables):
    identified_requests = [
        row for row in tables.requests if row["visitor_id"] is not None
    ]
    for key, rows in group_by(
        identified_requests, lambda row: (row["shop_id"], row["visitor_id"])
    ).items():
        sessions = []
        for row in sorted(
            rows, key=lambda row: (row["requested_at"], row["request_id"])
        ):
            if not sessions or row["requested_at"] - sessions[-1][-1][
                "requested_at"
            ] > timedelta(seconds=30):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            n_short = sum(text.route(row["query_text"]) == "short" for row in session)
            first, last = session[0], session[-1]
            yield *key, first["requested_at"], last["requested_at"], len(
                session
            ), n_short, last["query_text"]


def validate_saved_searches(tables):
    return [
        (search["search_id"], records.validate_search(search))
        for search in tables.rows("saved_searches")
    ]


def _compute_selectivity(tables, predicate):
    books_by_shop = group_by(tables.rows("books"), lambda row: row["shop_id"])
    for search in tables.valid_searches:
        matching_ids = [
            row["book_id"]
            for row in books_by_shop[search["shop_id"]]
            if predicate(search, row)
        ]
        yield search["search_id"], len(books_by_shop[search["shop_id"]]), len(
            matching_ids
        ), min(matching_ids, default=None)


def filter_by_comparisons(tables):
    return _compute_selectivity(tables, records.passes_comparisons)


def filter_by_value_lists(tables):
    return _compute_selectivity(tables, records.passes_lists)


def run_saved_searches(tables):
    def nulls_last_key(field):
        return lambda hit: (hit.row[field] is None, hit.row[field])

    docs_by_shop = group_by(tables.books, lambda doc: doc.row["shop_id"])
    for search in tables.valid_searches:
        corpus = [
            doc
            for doc in docs_by_shop[search["shop_id"]]
            if records.passes(search, doc.row)
        ]
        offset, end, min_hits = engine.window(
            search["take"], search["per_page"], search["page"]
        )
        hits = engine.run_search(search["query_text"], corpus, needed=min_hits)[1]
        if sorts := records.entries(search, "sorts"):
            hits.sort(key=lambda hit: hit.key)
            for entry in reversed(sorts):
                hits.sort(
                    key=nulls_last_key(entry["field"]),
                    reverse=entry["direction"] == "desc",
                )
        page_hits = list(enumerate(hits, 1))[offset:end]
        total = len(hits if search["total_count"] else page_hits)
        yield from (
            (search["search_id"], position, hit.key, hit.score, total)
            for position, hit in page_hits
        )


def stream_saved_search_matches(tables):
    docs_by_shop = group_by(
        build_book_docs([row for row in tables.changes if row["op"] != "delete"]),
        lambda doc: doc.row["shop_id"],
    )
    for search in tables.valid_searches:
        filtered_docs = [
            doc
            for doc in docs_by_shop[search["shop_id"]]
            if records.passes(search, doc.row)
        ]
        matching_docs = [
            doc
            for doc in filtered_docs
            if engine.is_text_match(search["query_text"], doc.vector)
        ]
        for key, versions in group_by(matching_docs, lambda doc: doc.key).items():
            yield search["search_id"], key, versions[0].row["change_id"], len(versions)


def score_judged_pairs(tables):
    for query, doc, grade, is_hit, hit in tables.judged:
        yield query, doc.key, grade, hit.by_text, is_hit, round_half_up(
            hit.text_rank
        ), round_half_up(hit.similarity), hit.score


def evaluate_ranking(tables):
    def compute_dcg(grades):
        return sum(
            grade / math.log2(position + 1)
            for position, grade in enumerate(grades[:20], 1)
        )

    for query, pairs in group_by(tables.judged, lambda pair: pair[0]).items():
        grades = {doc.key: grade for _, doc, grade, _, _ in pairs}
        ideal_dcg = compute_dcg(sorted(grades.values(), reverse=True))
        n_relevant = sum(g >= 2 for g in grades.values())
        for mode in ("fts_only", "hybrid"):
            retrieved_grades = [
                grades[hit.key]
                for hit in engine.run_search_pass(
                    query, [pair[1] for pair in pairs], mode
                )
            ]
            recall = (
                sum(grade >= 2 for grade in retrieved_grades) / n_relevant
                if n_relevant
                else None
            )
            yield query, mode, len(retrieved_grades), (
                compute_dcg(retrieved_grades) / ideal_dcg if ideal_dcg else None
            ), recall


def learn_trigram_threshold(tables):
    def compute_f1(samples, threshold_pct):
        retrieved_labels = [
            is_relevant
            for _, similarity_pct, is_relevant in samples
            if similarity_pct >= threshold_pct
        ]
        return Fraction(
            2 * sum(retrieved_labels),
            len(retrieved_labels) + sum(is_relevant for _, _, is_relevant in samples)
            or 1,
        )

    samples = [
        (
            doc.key % 5,
            100 if hit.by_text else 100 * text.similarity(doc.text, query),
            grade >= 2,
        )
        for query, doc, grade, _, hit in tables.judged
    ]
    for fold in range(5):
        train, test = [s for s in samples if s[0] != fold], [
            s for s in samples if s[0] == fold
        ]
        best_f1, threshold_pct = max(
            (compute_f1(train, threshold_pct), threshold_pct)
            for threshold_pct in range(1, 101)
        )
        yield fold, threshold_pct, float(best_f1), float(
            compute_f1(test, threshold_pct)
        ), float(compute_f1(test, 30)), len(test)
