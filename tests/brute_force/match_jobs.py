"""Expected output rows for the jobs that parse queries and list or rank their matches."""

from tests.brute_force import engine, text
from tests.brute_force.engine import Config, round_half_up, count_matching_groups
from tests.brute_force.tables import BOOK_WEIGHTS


def _enumerate_clauses(tsquery):
    return [
        (group_no, clause_no, clause)
        for group_no, group in enumerate(tsquery, 1)
        for clause_no, clause in enumerate(group, 1)
    ]


def _query_doc_pairs(tables):
    return [
        (query_id, query, doc)
        for query_id, query in tables.book_queries
        for doc in tables.books
    ]


def _full_text_matches(tables):
    return [
        (query_id, text.web_form(query), doc)
        for query_id, query, doc in _query_doc_pairs(tables)
        if engine.is_text_match(query, doc.vector)
    ]


def clean_query_strings(tables):
    for query in tables.logged_texts:
        cleaned = text.cleaned(query)
        yield query, cleaned, cleaned and " & ".join(
            cleaned.split(" ")
        ) + ":*", text.trigram_text(query)


def parse_web_queries(tables):
    for query in tables.logged_texts:
        for group_no, clause_no, clause in _enumerate_clauses(text.web_form(query)):
            yield from (
                (query, group_no, clause_no, term_no, term, clause.negated)
                for term_no, term in enumerate(clause.terms, 1)
            )


def parse_prefix_queries(tables):
    for query in tables.logged_texts:
        for _, clause_no, clause in _enumerate_clauses(text.prefix_form(query)):
            for term_no, term in enumerate(clause.terms, 1):
                yield query, clause_no, term_no, term, clause.ends_in_prefix and term_no == len(
                    clause.terms
                )


def route_queries(tables):
    for row in tables.requests:
        yield row["request_id"], text.route(row["query_text"]), len(
            (row["query_text"] or "").strip(text.WHITESPACE)
        )


def match_web_queries(tables):
    return [
        (query_id, doc.key, n_groups)
        for query_id, query, doc in _query_doc_pairs(tables)
        if (n_groups := count_matching_groups(text.web_form(query), doc.vector))
    ]


def match_prefix_queries(tables):
    for query_id, query, doc in _query_doc_pairs(tables):
        if count_matching_groups(text.prefix_form(query), doc.vector):
            prefix = text.get_prefix_term(text.prefix_form(query))
            yield query_id, doc.key, (
                sum(term.startswith(prefix) for term in doc.vector) if prefix else 0
            )


def match_full_text(tables):
    for query_id, query, doc in _query_doc_pairs(tables):
        match_flags = [
            count_matching_groups(parse(query), doc.vector) > 0
            for parse in (text.web_form, text.prefix_form)
        ]
        if any(match_flags):
            yield query_id, doc.key, *match_flags


def match_phrases(tables):
    for query_id, query, doc in _query_doc_pairs(tables):
        for group_no, clause_no, clause in _enumerate_clauses(text.web_form(query)):
            if len(clause.terms) > 1 and (
                starts := engine.find_clause_starts(clause, doc.vector)
            ):
                yield query_id, group_no, clause_no, doc.key, len(starts), starts[0]


def match_exclusions(tables):
    for query_id, query in tables.book_queries:
        tsquery = text.web_form(query)
        positive_tsquery = [
            [clause for clause in group if not clause.negated] for group in tsquery
        ]
        if positive_tsquery != tsquery:
            candidates = [
                doc
                for doc in tables.books
                if count_matching_groups(positive_tsquery, doc.vector)
            ]
            excluded = [
                doc
                for doc in candidates
                if not count_matching_groups(tsquery, doc.vector)
            ]
            excluded_prefix_matches = [
                doc
                for doc in excluded
                if count_matching_groups(text.prefix_form(query), doc.vector)
            ]
            yield query_id, len(candidates), len(excluded), len(excluded_prefix_matches)


def match_substring(tables):
    for query_id, query, doc in _query_doc_pairs(tables):
        substring = (query or "").strip(text.WHITESPACE).lower()
        if substring and (
            matched_columns := [
                c for c in BOOK_WEIGHTS if substring in (doc.row[c] or "").lower()
            ]
        ):
            yield query_id, doc.key, matched_columns[0]


def _similar_tracks(tables, trigram_function):
    for query_id, query in tables.track_queries:
        for doc in tables.tracks:
            if (
                similarity := text.similarity(doc.text, query, trigram_function)
            ) * 10 >= 3:
                yield query_id, doc.key, float(similarity)


def match_trigram_similarity(tables):
    return _similar_tracks(tables, "similarity")


def match_word_similarity(tables):
    return _similar_tracks(tables, "word_similarity")


def match_strict_word_similarity(tables):
    return _similar_tracks(tables, "strict_word_similarity")


def rank_term_frequency(tables):
    return [
        (query_id, doc.key, engine.frequency_rank(tsquery, doc.vector))
        for query_id, tsquery, doc in _full_text_matches(tables)
    ]


def rank_term_proximity(tables):
    for query_id, tsquery, doc in _full_text_matches(tables):
        if engine.is_conjunctive(tsquery):
            n_pairs, rank = engine.proximity(tsquery, doc.vector)
            yield query_id, doc.key, n_pairs, round_half_up(rank)


def rank_cover_density(tables):
    for query_id, tsquery, doc in _full_text_matches(tables):
        covers, rank = engine.cover_density(tsquery, doc.vector)
        yield query_id, doc.key, len(covers), rank


def rank_length_normalizations(tables):
    for query_id, query in tables.book_queries:
        matches = [
            doc for doc in tables.live if engine.is_text_match(query, doc.vector)
        ]
        for rank_function in ("frequency", "cover_density"):
            config = Config(rank_function=rank_function)
            raw_ranks = [
                (
                    doc,
                    *engine.compute_raw_rank(text.web_form(query), doc.vector, config),
                )
                for doc in matches
            ]
            for mask in (0, 1, 2, 4, 8, 16, 32, 63):
                sort_keys = [
                    (
                        -round_half_up(
                            engine.normalize_rank(r, mask, d.vector, covers), 9
                        ),
                        d.key,
                    )
                    for d, covers, r in raw_ranks
                ]
                for position, (neg_rank, key) in enumerate(sorted(sort_keys)[:20], 1):
                    yield query_id, rank_function, mask, position, key, -neg_rank
