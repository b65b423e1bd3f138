"""Expected output rows for the jobs that use stemming, stop words and synonyms."""

import unicodedata
from collections import Counter

from tests.brute_force import engine, stemmers, text
from tests.brute_force.tables import build_book_docs, exclude_deleted

STEMMERS = {"en": stemmers.english, "de": stemmers.german}
EXTRA_LANGUAGES = {
    "fr": (
        stemmers.french,
        "au dans de des du en est et la le les par pour que qui un une".split(),
    ),
    "es": (
        stemmers.spanish,
        "con de del el en es la las los no por que se su un una y".split(),
    ),
}


def _normalize_text(raw_text):
    return unicodedata.normalize("NFC", raw_text or "").lower()


def _build_analyzer(tables, lang):
    stop_words = {
        _normalize_text(r["word"])
        for r in tables.rows("dictionary_words")
        if (r["dictionary"], r["kind"]) == (lang, "stop")
    }
    stemmer, stop_words = EXTRA_LANGUAGES.get(lang) or (STEMMERS[lang], stop_words)
    return lambda raw_text: [
        None if word in stop_words else stemmer(word)
        for word in text.words(_normalize_text(raw_text))
    ]


def _rows_for_language(tables, name, lang):
    return [row for row in tables.rows(name) if row["lang"] == lang]


def _build_article_docs(tables, lang, analyzer):
    return engine.build_docs(
        _rows_for_language(tables, "articles", lang),
        "article_id",
        {"title": "A", "body": "B"},
        analyzer,
    )


def stem_vocabulary(tables):
    for lang in STEMMERS:
        analyzer = _build_analyzer(tables, lang)
        texts = [
            row[column]
            for row in _rows_for_language(tables, "articles", lang)
            for column in ("title", "body")
        ]
        word_counts = Counter(
            word for raw_text in texts for word in text.words(_normalize_text(raw_text))
        )
        stems = {word: analyzer(word)[0] for word in word_counts}
        forms_per_stem = Counter(stems.values())
        yield from (
            (lang, word, stem, word_counts[word], stem and forms_per_stem[stem])
            for word, stem in stems.items()
        )


def stemming_gain(tables):
    for lang in STEMMERS:
        corpora = {
            analyzer: _build_article_docs(tables, lang, analyzer)
            for analyzer in (_build_analyzer(tables, lang), "simple_unaccent")
        }
        for query in _rows_for_language(tables, "article_queries", lang):
            stemmed_hits, unstemmed_hits = (
                {
                    doc.key
                    for doc in corpus
                    if engine.is_text_match(query["query_text"], doc.vector, analyzer)
                }
                for analyzer, corpus in corpora.items()
            )
            yield query["query_id"], lang, len(stemmed_hits & unstemmed_hits), len(
                stemmed_hits - unstemmed_hits
            ), len(unstemmed_hits - stemmed_hits)


def search_articles_by_language(tables):
    for lang in STEMMERS:
        config = engine.Config(_build_analyzer(tables, lang))
        corpus = _build_article_docs(tables, lang, config.text_search_config)
        for query in _rows_for_language(tables, "article_queries", lang):
            mode, hits = engine.run_search(query["query_text"], corpus, config)
            yield from (
                (query["query_id"], lang, position, hit.key, hit.score, mode)
                for position, hit in enumerate(hits[:20], 1)
            )


def search_custom_dictionary(tables):
    replacements = {}
    for entry in sorted(
        tables.rows("dictionary_words"), key=lambda row: row["entry_id"]
    ):
        source_terms = text.terms(entry["word"])
        target_terms = {
            "stop": [None],
            "synonym": text.terms(entry["replacement"]),
        }.get(entry["kind"], [])
        if (
            entry["dictionary"] == "books"
            and len(source_terms) == len(target_terms) == 1
        ):
            replacements.setdefault(source_terms[0], target_terms[0])
    config = engine.Config(
        lambda raw_text: [replacements.get(term, term) for term in text.terms(raw_text)]
    )
    corpus = exclude_deleted(
        build_book_docs(tables.rows("books"), config.text_search_config)
    )
    for query_id, query in tables.book_queries:
        mode, hits = engine.run_search(query, corpus, config)
        yield from (
            (query_id, position, hit.key, hit.score, mode, len(hits))
            for position, hit in enumerate(hits[:20], 1)
        )


def index_multilingual_corpus(tables):
    analyzers = {
        lang: _build_analyzer(tables, lang) for lang in (*STEMMERS, *EXTRA_LANGUAGES)
    }
    for row in tables.rows("documents"):
        analyzer_name = row["lang"] if row["lang"] in analyzers else "simple_unaccent"
        yield row["doc_id"], analyzer_name, text.format_vector(
            text.vector(row, {"text": "A"}, analyzers.get(analyzer_name, analyzer_name))
        )
