"""Tests for stemmers, stop words, the token-class tokenizer and basic text functions."""

import random

import pytest

from termweave.functions import analyzers, query_forms, stemming, trigrams
from termweave.jobs.document_search import search_stemmed_language
from tests import odd_tables
from tests.brute_force import engine, stemmers
from tests.brute_force import text as plain
from tests.comparing import assert_same_rows

# Alternating words and expected stems, derived by hand from the stemming rules.
ENGLISH_STEMS = """caresses caress ponies poni ties tie caress caress cats cat feed feed agreed agre plastered plaster bled bled
    motoring motor sing sing conflated conflat troubled troubl sized size hopping hop tanned tan falling fall
    hissing hiss fizzed fizz failing fail filing file happy happi sky sky relational relat conditional condit
    rational ration valenci valenc hesitanci hesit digitizer digit conformabli conform radicalli radic
    differentli differ vileli vile analogousli analog vietnamization vietnam predication predic operator oper
    feudalism feudal decisiveness decis hopefulness hope callousness callous formaliti formal sensitiviti sensit
    sensibiliti sensibl triplicate triplic formative format formalize formal electriciti electr electrical electr
    hopeful hope goodness good revival reviv allowance allow inference infer airliner airlin gyroscopic gyroscop
    adjustable adjust defensible defens irritant irrit replacement replac adjustment adjust dependent depend
    adoption adopt communism communism activate activ angulariti angular homologous homolog
    effective effect bowdlerize bowdler probate probat rate rate cease ceas controll control roll roll
    generalizations general oscillators oscil element element agreement agreement opinion opinion syzygy syzygi
    generously generous skies sky façades façad dying die news news outings outing gas gas gaps gap say say
    ahhhing ahhh ahhhhhhhhhhhhing ahhhhhhhhhhhh""".split()
GERMAN_STEMS = """häusern haus ergebnisse ergebnis beobachtet beobachtet straße strass bauer bau treue treu
    aufeinanderfolgenden aufeinanderfolg kategorie kategori kategorischen kategor katers kat kätzchen katzch
    freundlichkeit freundlich schönheit schonheit kleinsten klein erledigung erled ist ist""".split()
FRENCH_STEMS = """continuait continu continuation continu continué continu continuellement continuel continuité continu
    continuons continuon contorsions contors contradictoirement contradictoir contraindre contraindr contraria contrari
    maintenaient mainten maintenir mainten maintenue maintenu mairie mair mais mais maïs maï maîtresse maîtress
    majestueusement majestu majestueux majestu majorités major maladive malad chevaux cheval""".split()
SPANISH_STEMS = """checar chec checoslovaquia checoslovaqui cheque chequ chequeo cheque chester chest chía chi
    chicharrones chicharron torá tor tórax torax toreándolo tor torearlo tor toreó tore torpedearon torped
    torrenciales torrencial torreón torreon rápidamente rapid""".split()


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.selectExpr("text", expression).collect())

    return evaluate_expression


@pytest.mark.parametrize(
    ("stemmer", "words"),
    [
        (stemming.english, ENGLISH_STEMS),
        (stemming.german, GERMAN_STEMS),
        (stemming.french, FRENCH_STEMS),
        (stemming.spanish, SPANISH_STEMS),
    ],
)
def test_stemmer_returns_expected_stems(evaluate, stemmer, words):
    expected = dict(zip(words[::2], words[1::2]))
    assert evaluate(stemmer("text"), expected) == expected


@pytest.mark.parametrize("language", ["english", "german", "french", "spanish"])
def test_stemmer_matches_reference_on_random_words(evaluate, language):
    rng = random.Random(8)
    suffixes = stemmers.SUFFIXES[language]
    roots = [
        "".join(rng.choices("aeiouuyybdlnstwxäßç𐐨7", k=rng.randint(0, 7)))
        for _ in range(20_000)
    ]
    words = {
        root + "".join(rng.choices(suffixes, k=rng.randint(0, 3))) for root in roots
    }
    expected = {word: getattr(stemmers, language)(word) for word in words}
    assert evaluate(getattr(stemming, language)("text"), words) == expected


def test_german_search_preserves_positions_of_custom_stop_words(spark, tmp_path):
    documents = ["Häuser am Fluss", "Haus Fluss", "Häusern über Flüssen"]
    passages = ['"haus am fluss" -nie -nirgends', '"haus fluss" -nie -nirgends']
    tables = {
        "documents": [{"doc_id": n, "text": text} for n, text in enumerate(documents)],
        "benchmark": [{"item_id": n, "text": text} for n, text in enumerate(passages)],
    }
    stop_words_df = spark.createDataFrame([("AM",)], "word string")
    hits = search_stemmed_language(
        spark, odd_tables.write(spark, tmp_path, tables), "german", stop_words_df
    ).collect()
    assert sorted((hit.item_id, hit.doc_id) for hit in hits) == [(0, 0), (0, 2), (1, 1)]


def test_english_search_ignores_stop_words_and_inflection(spark, tmp_path):
    documents = [
        "The ponies were hopping over fences.",
        "A pony hops.",
        "Fencing is a sport.",
        "Of the and",
        None,
    ]
    passages = [
        "pony that hopped",
        "fenced -ponies -unicorns",
        '"hop the fence"',
        "was it of the or and",
    ]
    tables = {
        "documents": [{"doc_id": n, "text": text} for n, text in enumerate(documents)],
        "benchmark": [{"item_id": n, "text": text} for n, text in enumerate(passages)],
    }
    data_dir = odd_tables.write(spark, tmp_path, tables)
    hits = search_stemmed_language(spark, data_dir).where("mode = 'fts_only'").collect()
    assert sorted((hit.item_id, hit.doc_id) for hit in hits) == [
        (0, 0),
        (0, 1),
        (1, 2),
        (2, 0),
    ]


def test_english_search_matches_brute_force_on_known_stems(spark, tmp_path):
    stems = dict(zip(ENGLISH_STEMS[:30:2], ENGLISH_STEMS[1:30:2]))
    rng = random.Random(4)

    def analyze(text):
        return [
            None if word in ("the", "of", "or") else stems[word]
            for word in plain.terms(text)
        ]

    def make_sentence(max_words, *prefixes):
        words = rng.choices([*stems, "The", "of", "or"], k=rng.randint(0, max_words))
        return " ".join(rng.choice(["", "", *prefixes]) + word for word in words)

    documents = [{"doc_id": n, "text": make_sentence(12) or None} for n in range(60)]
    passages = [
        {"item_id": n, "text": make_sentence(4, "", "-", '"')} for n in range(60)
    ]
    corpus = engine.build_docs(documents, "doc_id", {"text": "A"}, analyze)
    expected = []
    for passage in passages:
        mode, hits = engine.run_search(
            passage["text"], corpus, engine.Config(analyze, trigram_threshold=0.45)
        )
        expected += [
            (passage["item_id"], rank, hit.key, hit.score, mode)
            for rank, hit in enumerate(hits[:20], 1)
        ]
    data_dir = odd_tables.write(
        spark, tmp_path, {"documents": documents, "benchmark": passages}
    )
    assert_same_rows(search_stemmed_language(spark, data_dir).collect(), expected)


def test_tokenizer_keeps_long_addresses_intact_and_handles_long_near_misses(evaluate):
    # The addresses are made up for the test.
    addresses = [
        "a." * 20_000 + "example",
        "x" * 80 + "@example." + "y" * 30,
        "s" * 20 + "://example.com/a",
    ]
    near_misses = ["a." * 50_000, "a--" * 50_000, "a_" * 50_000]
    first_terms = evaluate(
        f"{analyzers.terms('text', 'token_classes')}[0]", addresses + near_misses
    )
    assert first_terms == dict(zip(addresses, addresses)) | dict.fromkeys(
        near_misses, "a"
    )


def test_terms_match_reference_across_unicode_blocks(evaluate):
    blocks = [
        (0x20, 0x52F),
        (0x900, 0x97F),
        (0x1E00, 0x1FFF),
        (0x3040, 0x30FF),
        (0xAC00, 0xAD00),
        (0xFB00, 0xFB4F),
    ]
    texts = [
        " ".join(f"a{chr(code_point)}b" for code_point in range(first, last + 1))
        for first, last in blocks
    ]
    assert evaluate(analyzers.terms("text"), texts) == {
        text: list(plain.terms(text)) for text in texts
    }


def test_prefix_queries(evaluate):
    expected = {
        "don't & go": "dont & go:*",
        "x|y": "xy:*",
        "(x) & !y:*": "x & y:*",
        "an  ox": "an & ox:*",
        " ": "",
    }
    assert (
        evaluate(query_forms.prefix_query(query_forms.cleaned("text")), expected)
        == expected
    )


def test_trigram_similarity_measures(evaluate):
    row = trigrams.hash_trigrams(trigrams.trigram_list("'lane'"))
    query = trigrams.trigram_list("text")
    set_similarity = trigrams.set_similarity(row, trigrams.hash_trigrams(query))
    measures = f"array({set_similarity}, {trigrams.best_extent_similarity(row, query, True)}, {trigrams.best_extent_similarity(row, query, False)})"
    assert evaluate(measures, ["old lanes", "?"]) == {
        "old lanes": [4 / 11, 4 / 7, 0.8],
        "?": [0, 0, 0],
    }
