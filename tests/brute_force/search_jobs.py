"""Reference implementations of the jobs that run end-to-end searches and report on their hits."""

import math
import re
import unicodedata
from collections import Counter
from itertools import groupby

from tests.brute_force import engine, match_jobs, records, text
from tests.brute_force.engine import Config, run_search, round_half_up
from tests.brute_force.tables import (
    BOOK_WEIGHTS,
    TRACK_WEIGHTS,
    build_book_docs,
    group_by,
    exclude_deleted,
)

TRACK_CONFIG = Config(fts_weight=3.0, trigram_weight=0.5, trigram_threshold=0.25)


def _places(hits, start=0, stop=None):
    return list(enumerate(hits, 1))[start:stop]


def _default_hits(tables):
    return [
        (query_id, tables.default_answer(query)[1])
        for query_id, query in tables.book_queries
    ]


def search_books(tables):
    for query_id, query in tables.book_queries:
        mode, hits = tables.default_answer(query)
        yield from (
            (query_id, rank, h.key, h.score, mode, h.row["title"], h.row["author"])
            for rank, h in _places(hits[:20])
        )


def search_with_pattern_filters(tables):
    filters = [
        ("author", lambda value: value[-2:-1] != "a"),
        ("title", lambda value: "é" in value.lower()),
        ("status", lambda value: not value.lower().startswith("act")),
        ("title", lambda value: re.search("[0-9][0-9]", value)),
        ("author", lambda value: re.match(r"[a-hA-H]\.", value)),
        ("summary", lambda value: "?" not in value and "!" not in value),
        ("subtitle", lambda value: not value.startswith(tuple("aeoAEO"))),
    ]
    corpora = [
        [
            doc
            for doc in tables.live
            if doc.row[field] is not None and predicate(doc.row[field])
        ]
        for field, predicate in filters
    ]
    corpora += [
        [d for d in tables.live if d.row["status"] != "active"],
        [d for d in tables.live if d.row["genre"] is None],
    ]
    for filter_id, corpus in enumerate(corpora, 1):
        for query_id, query in tables.book_queries:
            hits = run_search(query, corpus)[1]
            yield from (
                (filter_id, query_id, rank, h.key, h.score, len(hits))
                for rank, h in _places(hits[:20])
            )


def search_with_stored_settings(tables):
    configs = {
        (1, "books"): Config(rank_function="cover_density"),
        (1, "tracks"): TRACK_CONFIG,
        (2, "books"): Config(
            rank_function="cover_density", fts_weight=1.5, trigram_threshold=0.45
        ),
        (2, "tracks"): Config(
            query_strategy="hybrid", fts_weight=1.5, trigram_threshold=0.2
        ),
    }
    for (run, name), config in configs.items():
        queries, corpus = (
            (tables.book_queries, tables.live)
            if name == "books"
            else (tables.track_queries, tables.tracks)
        )
        for query_id, query in queries:
            top_hits = _places(run_search(query, corpus, config)[1][:20])
            yield from (
                (run, name, query_id, rank, str(hit.key), hit.score)
                for rank, hit in top_hits
            )


def _highlight_segments(stored, query):
    """Yield (rendered text, is_word, is_highlighted) for each word or separator in the stored text."""
    prefix_query = text.prefix_form(query)
    prefix = text.get_prefix_term(prefix_query) or " "
    query_terms = text.get_query_terms(
        [[c for c in group if not c.negated] for group in text.web_form(query)]
        + prefix_query
    )
    for is_word, characters in groupby(
        stored or "", lambda c: unicodedata.category(c).startswith(("L", "N", "Mn"))
    ):
        segment = "".join(characters)
        is_highlighted = is_word and any(
            term in query_terms or term.startswith(prefix)
            for term in text.terms(segment)
        )
        yield (
            f"<b>{segment}</b>" if is_highlighted else segment
        ), is_word, is_highlighted


def highlight_hits(tables):
    for query_id, query in tables.book_queries:
        for rank, hit in _places(tables.default_answer(query)[1][:20]):
            segments = list(_highlight_segments(hit.row["summary"], query))
            word_indices = [i for i, segment in enumerate(segments) if segment[1]]
            highlight_flags = [segments[i][2] for i in word_indices]
            start = max(
                range(max(len(word_indices) - 34, 1)),
                key=lambda offset: sum(highlight_flags[offset : offset + 35]),
            )
            best_window = word_indices[start : start + 35]
            snippet = (
                "".join(
                    segment[0]
                    for segment in segments[best_window[0] : best_window[-1] + 1]
                )
                if word_indices
                else None
            )
            title = "".join(
                segment[0] for segment in _highlight_segments(hit.row["title"], query)
            )
            yield query_id, rank, hit.key, title, snippet, sum(highlight_flags)


def _fetch_page(tables, query, page):
    if text.route(query) != "full":
        mode, hits = tables.default_answer(query)
    else:
        mode = (
            "fts_only"
            if len(tables.live_pass(query, "fts_only")) >= 20 * page
            else "hybrid"
        )
        hits = tables.live_pass(query, mode)
    return mode, _places(hits, 20 * (page - 1), 20 * page), len(hits)


def paginate_books(tables):
    for query_id, query in tables.book_queries:
        for page in (1, 2, 3):
            mode, page_hits, total = _fetch_page(tables, query, page)
            yield from (
                (query_id, page, rank, hit.key, hit.score, mode, len(page_hits), total)
                for rank, hit in page_hits
            )


def adaptive_paging_audit(tables):
    for query_id, query in tables.book_queries:
        if text.route(query) == "full":
            pages = [_fetch_page(tables, query, 1)]
            while len(pages[-1][1]) == 20:
                pages.append(_fetch_page(tables, query, len(pages) + 1))
            modes = [mode for mode, page_hits, _ in pages if page_hits]
            key_counts = Counter(
                hit.key for _, page_hits, _ in pages for _, hit in page_hits
            )
            n_missed = sum(
                hit.key not in key_counts for hit in tables.live_pass(query, "hybrid")
            )
            yield query_id, len(modes), modes.count("hybrid"), key_counts.total(), sum(
                n > 1 for n in key_counts.values()
            ), n_missed


def search_fts_only(tables):
    return [
        (qid, rank, h.key, h.score)
        for qid, q in tables.book_queries
        for rank, h in _places(tables.live_pass(q, "fts_only")[:20])
    ]


def search_hybrid(tables):
    for query_id, query in tables.book_queries:
        for rank, hit in _places(tables.live_pass(query, "hybrid")[:20]):
            yield query_id, rank, hit.key, hit.by_text, round_half_up(
                hit.text_rank
            ), round_half_up(hit.similarity), hit.score


def search_short_prefix(tables):
    return [row[:4] for row in search_books(tables) if row[4] == "prefix"]


def search_accent_sensitive(tables):
    corpus = exclude_deleted(build_book_docs(tables.rows("books"), "simple"))
    for query_id, query in tables.book_queries:
        hits = engine.run_search_pass(
            query, corpus, "fts_only", Config(text_search_config="simple")
        )
        yield from (
            (query_id, rank, hit.key, hit.score) for rank, hit in _places(hits[:20])
        )


def soft_delete_modes(tables):
    for mode in ("without", "with", "only"):
        corpus = [
            doc
            for doc in tables.books
            if records.passes_soft_delete_filter(mode, doc.row)
        ]
        for query_id, query in tables.book_queries:
            hits = run_search(query, corpus)[1]
            yield query_id, mode, len(hits), *(hits[0][:2] if hits else (None, None))


def export_search_results(tables):
    for query_id, hits in _default_hits(tables):
        for rank, hit in _places(hits):
            yield query_id, rank, hit.key, hit.score, hit.row["shop_id"], hit.row[
                "title"
            ], hit.row["author"]


def ranking_shift_after_changes(tables):
    for query_id, query in tables.book_queries:
        old_ranks = {
            hit.key: rank for rank, hit in _places(tables.default_answer(query)[1][:20])
        }
        new_ranks = {
            hit.key: rank
            for rank, hit in _places(
                run_search(query, exclude_deleted(tables.current_books))[1][:20]
            )
        }
        for key in old_ranks.keys() | new_ranks.keys():
            old_rank = old_ranks.get(key)
            new_rank = new_ranks.get(key)
            if old_rank and new_rank:
                yield query_id, key, old_rank, new_rank, (
                    "same"
                    if new_rank == old_rank
                    else "up" if new_rank < old_rank else "down"
                )
            else:
                yield query_id, key, old_rank, new_rank, (
                    "left" if old_rank else "entered"
                )


def typeahead_table(tables):
    text_ranks = Counter()
    for doc in tables.live:
        for term, occurrences in doc.vector.items():
            for prefix in {term[:length] for length in range(1, 6)}:
                text_ranks[prefix, doc.key] += engine.term_value(occurrences)
    for prefix, matches in group_by(
        text_ranks.items(), lambda item: item[0][0]
    ).items():
        ordered = sorted(
            (-round_half_up(2 * text_rank / (text_rank + 1)), key)
            for (_, key), text_rank in matches
        )
        yield from (
            (prefix, rank, key, -neg_score, len(matches))
            for rank, (neg_score, key) in _places(ordered[:5])
        )


def search_tracks(tables):
    for query_id, query in tables.track_queries:
        mode, hits = run_search(query, tables.tracks, TRACK_CONFIG)
        yield from (
            (query_id, rank, h.key, h.score, mode, h.row["name"], h.row["city"])
            for rank, h in _places(hits[:5])
        )


def paginate_active_tracks(tables):
    for query_id, query in tables.track_queries:
        mode, hits = run_search(
            query,
            [doc for doc in tables.tracks if doc.row["active"]],
            TRACK_CONFIG,
            needed=20,
        )
        yield from (
            (query_id, rank, hit.key, hit.score, mode, len(hits))
            for rank, hit in _places(hits[:20])
        )


def search_tracks_ordered(tables):
    def length_desc_key(hit):
        length = hit.row["length_km"]
        return (
            (0, 0, hit.key)
            if length is None
            else (1, 0, hit.key) if math.isnan(length) else (2, -length, hit.key)
        )

    corpus = [doc for doc in tables.tracks if doc.row["country"] in ("de", "be", "nl")]
    for query_id, query in tables.track_queries:
        for rank, hit in _places(
            sorted(run_search(query, corpus, TRACK_CONFIG)[1], key=length_desc_key)
        ):
            yield query_id, rank, hit.key, hit.row["length_km"], hit.score


def _resolve_profiles(tables):
    settings = {
        row["profile"]: row["settings"] for row in tables.rows("search_profiles")
    }
    return {
        name: records.resolve_profile(overrides, settings.get("global"))
        for name, overrides in settings.items()
    }


def resolve_search_profiles(tables):
    return [
        (name, *settings.values(), records.is_valid_profile(settings))
        for name, settings in _resolve_profiles(tables).items()
    ]


def search_by_profile(tables):
    for name, settings in _resolve_profiles(tables).items():
        if records.is_valid_profile(settings):
            corpus = engine.build_docs(
                tables.rows("tracks"),
                "track_id",
                TRACK_WEIGHTS,
                settings["text_search_config"],
            )
            for query_id, query in tables.track_queries:
                hits = run_search(query, corpus, Config(**settings))[1]
                yield from (
                    (name, query_id, rank, hit.key, hit.score)
                    for rank, hit in _places(hits[:5])
                )


def search_long_documents(tables):
    corpus = engine.build_docs(tables.rows("documents"), "doc_id", {"text": "A"})
    for passage in tables.rows("benchmark"):
        mode, hits = run_search(passage["text"], corpus, Config(trigram_threshold=0.45))
        yield from (
            (passage["item_id"], rank, hit.key, hit.score, mode)
            for rank, hit in _places(hits[:20])
        )


def facet_hits(tables):
    for query_id, hits in _default_hits(tables):
        counts = Counter()
        for row in (hit.row for hit in hits):
            decade = (
                None if row["pub_year"] is None else str(row["pub_year"] // 10 * 10)
            )
            counts.update(
                [("genre", row["genre"]), ("status", row["status"]), ("decade", decade)]
            )
        yield from ((query_id, *facet, count) for facet, count in counts.items())


def hit_price_rollup(tables):
    for query_id, hits in _default_hits(tables):
        keyed_prices = [
            ((h.row["genre"], h.row["status"])[:depth], h.row["price"])
            for h in hits
            for depth in range(3)
        ]
        for group_key, group in group_by(keyed_prices, lambda pair: pair[0]).items():
            prices = [price for _, price in group if price is not None]
            price_stats = (
                map(float, (min(prices), max(prices), sum(prices) / len(prices)))
                if prices
                else [None] * 3
            )
            yield query_id, len(group_key), *(*group_key, None, None)[:2], len(
                group
            ), len(prices), *price_stats


def top_authors_per_query(tables):
    for query_id, hits in _default_hits(tables):
        hits_by_author = group_by(
            [hit for hit in hits if hit.row["author"]], lambda hit: hit.row["author"]
        )
        for rank, (author, author_hits) in _places(list(hits_by_author.items())[:20]):
            yield query_id, rank, author, author_hits[0].key, author_hits[0].score, len(
                author_hits
            )


def _substring_hits(tables):
    live_keys = {doc.key for doc in tables.live}
    return group_by(
        (row for row in match_jobs.match_substring(tables) if row[1] in live_keys),
        lambda row: row[0],
    )


def recall_vs_substring(tables):
    substring_hits = _substring_hits(tables)
    for query_id, hits in _default_hits(tables):
        search_keys = {hit.key for hit in hits}
        substring_keys = {row[1] for row in substring_hits[query_id]}
        n_shared = len(search_keys & substring_keys)
        yield query_id, n_shared, len(search_keys - substring_keys), len(
            substring_keys - search_keys
        ), (n_shared / len(search_keys) if search_keys else None)


def query_set_report(tables):
    substring_hits = _substring_hits(tables)
    for row in tables.rows("book_queries"):
        counts = len(tables.default_answer(row["query_text"])[1][:20]), len(
            substring_hits[row["query_id"]][:20]
        )
        yield row["query_id"], row["label"], text.route(
            row["query_text"]
        ), *counts, len(tables.live)


def compare_strategies(tables):
    for query_id, query in tables.book_queries:
        hit_lists = (
            tables.live_pass(query, "fts_only"),
            tables.live_pass(query, "hybrid"),
            tables.default_answer(query)[1],
        )
        fts_keys, hybrid_keys, default_keys = (
            {hit.key for hit in hits[:20]} for hits in hit_lists
        )
        yield query_id, *map(len, hit_lists), len(fts_keys & hybrid_keys), len(
            default_keys & hybrid_keys
        )


def trigram_threshold_sweep(tables):
    for query_id, query in tables.book_queries:
        scored_docs = [(text.similarity(doc.text, query), doc) for doc in tables.live]
        for percent in (15, 25, 30, 45, 60, 90):
            similar_docs = [
                doc for similarity, doc in scored_docs if similarity * 100 >= percent
            ]
            yield query_id, percent, len(similar_docs), sum(
                not engine.is_text_match(query, d.vector) for d in similar_docs
            )


def text_cap_sweep(tables):
    full_texts = [text.search_text(doc.row, BOOK_WEIGHTS, 0) for doc in tables.live]
    for cap in (50, 200, 1000, 0):
        capped_texts = [full[: cap or None] for full in full_texts]
        matched_ids = [
            qid
            for qid, query in tables.book_queries
            for capped in capped_texts
            if text.similarity(capped, query) * 10 >= 3
        ]
        n_truncated = sum(
            capped != full for capped, full in zip(capped_texts, full_texts)
        )
        yield cap, n_truncated, sum(
            len(text.trigrams(capped)) for capped in capped_texts
        ), len(matched_ids), len(set(matched_ids))


def typo_recovery(tables):
    for doc in tables.live:
        title = doc.row["title"]
        middle = len(doc.row["title"]) // 2
        if len(title) >= 7:
            query = title[:middle] + title[middle + 1 :]
            hits = tables.shop_answer(doc.row["shop_id"], query, 1)[1]
            yield doc.key, query, len(hits), next(
                (rank for rank, hit in _places(hits[:20]) if hit.key == doc.key), None
            )


def fetch_rows_by_key(tables):
    books_by_id = {doc.key: doc.row for doc in tables.current_books}
    sorted_judgments = sorted(
        tables.rows("judgments"), key=lambda row: row["judgment_id"]
    )
    for query, judgments in group_by(
        sorted_judgments, lambda row: row["query_text"]
    ).items():
        ids_latest_first = dict.fromkeys(
            row["book_id"]
            for row in reversed(judgments)
            if row["book_id"] in books_by_id
        )
        for rank, book in enumerate(
            map(books_by_id.get, reversed(ids_latest_first)), 1
        ):
            display_values = (
                book[name] for name in ("shop_id", "title", "author", "summary")
            )
            yield query, rank, book["book_id"], book[
                "deleted_at"
            ] is None, *display_values


def related_books(tables):
    for (_, genre), group in group_by(
        tables.live, lambda doc: (doc.row["shop_id"], doc.row["genre"])
    ).items():
        for book in group if genre is not None else ():
            title_terms, scores = set(text.terms(book.row["title"])), []
            for candidate in group:
                if candidate is not book and (
                    shared_terms := title_terms.intersection(candidate.vector)
                ):
                    text_rank = sum(
                        engine.term_value(candidate.vector[term])
                        for term in shared_terms
                    ) / len(title_terms)
                    scores.append(
                        (-round_half_up(2 * text_rank / (text_rank + 1)), candidate.key)
                    )
            yield from (
                (book.key, rank, key, -neg_score)
                for rank, (neg_score, key) in _places(sorted(scores)[:5])
            )
