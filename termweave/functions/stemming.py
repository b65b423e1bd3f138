"""Snowball 2.2 stemmers for English (Porter2), German, French and Spanish, as SQL expressions on a lowercase word.

A stemmer is a sequence of steps. Each step finds the longest matching suffix and replaces it if a
condition on the preceding ``stem`` holds. Most conditions require the suffix to lie within a region:
R1 starts after the first consonant that follows a vowel, and R2 is defined the same way within R1. French
and Spanish verb suffixes must lie within RV, which starts after the first few letters of the word.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from termweave.functions.sql import Sql, let, string_literals

_IN_R1 = "length(stem) >= r1"
_IN_R2 = "length(stem) >= r2"
_IN_RV = "length(stem) >= rv"
_LETTER_BEFORE_IN_RV = "length(stem) > rv"


class _SuffixRule(NamedTuple):
    """A rule that replaces any of the space-separated ``suffixes`` with ``ending`` when ``condition`` holds."""

    suffixes: str
    ending: str = ""
    condition: Sql = "true"


class _RvRestrictedStep(list[_SuffixRule]):
    """A step that ignores suffixes extending outside RV, so that a shorter suffix can match instead."""


def _stem_ends_with(pattern: str) -> Sql:
    return f"stem RLIKE '(?:{pattern})$'"


_ENGLISH_VOWELS = "aeiouy"
_SHORT_SYLLABLE = _stem_ends_with("[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy]")
# The algorithm's exception lists: irregular forms, invariant words, and words that are invariant after step 1a.
_ENGLISH_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_ENGLISH_INVARIANTS = "sky news howe atlas cosmos bias andes".split()
_ENGLISH_INVARIANT_SINGULARS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)

_ENGLISH_PLURALS = [
    _SuffixRule("sses", "ss"),
    _SuffixRule("ied ies", "i", "length(stem) > 1"),
    _SuffixRule("ied ies", "ie"),
    _SuffixRule("s", "", "stem RLIKE '[aeiouy].'"),
    _SuffixRule("us ss", "", "false"),
]
# Steps 1b to 5. Y marks a y that acts as a consonant, and E marks where 'ed' or 'ing' was just removed.
_ENGLISH_STEPS = [
    [
        _SuffixRule("eed eedly", "ee", _IN_R1),
        _SuffixRule("ed edly ing ingly", "E", "stem RLIKE '[aeiouy]'"),
    ],
    [
        *(_SuffixRule(f"{letter}{letter}E", letter) for letter in "bdfgmnprt"),
        _SuffixRule(
            "E",
            "e",
            f"{_stem_ends_with('at|bl|iz')} OR (length(stem) = r1 AND {_SHORT_SYLLABLE})",
        ),
        _SuffixRule("E"),
    ],
    [_SuffixRule("y Y", "i", _stem_ends_with(".[^aeiouy]"))],
    [
        *(
            _SuffixRule(suffixes, ending, _IN_R1)
            for suffixes, ending in {
                "tional": "tion",
                "enci": "ence",
                "anci": "ance",
                "abli": "able",
                "entli": "ent",
                "izer ization": "ize",
                "ational ation ator": "ate",
                "alism aliti alli": "al",
                "fulness fulli": "ful",
                "ousli ousness": "ous",
                "iveness iviti": "ive",
                "biliti bli": "ble",
                "lessli": "less",
            }.items()
        ),
        _SuffixRule("ogi", "og", f"{_IN_R1} AND {_stem_ends_with('l')}"),
        _SuffixRule("li", "", f"{_IN_R1} AND {_stem_ends_with('[cdeghkmnrt]')}"),
    ],
    [
        _SuffixRule("tional", "tion", _IN_R1),
        _SuffixRule("ational", "ate", _IN_R1),
        _SuffixRule("alize", "al", _IN_R1),
        _SuffixRule("icate iciti ical", "ic", _IN_R1),
        _SuffixRule("ful ness", "", _IN_R1),
        _SuffixRule("ative", "", _IN_R2),
    ],
    [
        _SuffixRule(
            "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize",
            "",
            _IN_R2,
        ),
        _SuffixRule("ion", "", f"{_IN_R2} AND {_stem_ends_with('[st]')}"),
    ],
    [
        _SuffixRule("e", "", f"{_IN_R2} OR ({_IN_R1} AND NOT {_SHORT_SYLLABLE})"),
        _SuffixRule("l", "", f"{_IN_R2} AND {_stem_ends_with('l')}"),
    ],
]

_GERMAN_VOWELS = "aeiouyäöü"
# Steps 1 to 3. A, B and C mark a removed suffix whose preceding suffix may also need to be removed.
_GERMAN_STEPS = [
    [
        _SuffixRule("nisse nissen nisses", "nis", "length(stem) + 4 >= r1"),
        _SuffixRule("em ern er e en es", "", _IN_R1),
        _SuffixRule("s", "", f"{_IN_R1} AND {_stem_ends_with('[bdfghklmnrt]')}"),
    ],
    [
        _SuffixRule("en er est", "", _IN_R1),
        _SuffixRule("st", "", f"{_IN_R1} AND {_stem_ends_with('...[bdfghklmnt]')}"),
    ],
    [
        _SuffixRule("end ung", "A", _IN_R2),
        _SuffixRule("ig ik isch", "", f"{_IN_R2} AND NOT {_stem_ends_with('e')}"),
        _SuffixRule("lich heit", "B", _IN_R2),
        _SuffixRule("keit", "C", _IN_R2),
    ],
    [
        _SuffixRule("igA", "", f"{_IN_R2} AND NOT {_stem_ends_with('e')}"),
        _SuffixRule("erB enB", "", _IN_R1),
        _SuffixRule("lichC igC", "", _IN_R2),
    ],
]

_FRENCH_VOWELS = "aeiouyâàëéêèïîôûù"
# Steps 1 and 2. U, I and Y act as consonants, and H encodes a diaeresis on the next letter. Any other capital marks
# a removed suffix and blocks verb suffix removal; all markers except D may trigger removal of one more suffix.
_FRENCH_MARKERS = "ACDEFMT"
_FRENCH_STEPS = [
    [
        _SuffixRule(
            "ance iqUe isme able iste eux ances iqUes ismes ables istes euse euses",
            "D",
            _IN_R2,
        ),
        _SuffixRule("atrice ateur ation atrices ateurs ations", "C", _IN_R2),
        _SuffixRule("logie logies", "logD", _IN_R2),
        _SuffixRule("usion ution usions utions", "uD", _IN_R2),
        _SuffixRule("ence ences", "entD", _IN_R2),
        _SuffixRule("ement ements", "M", _IN_RV),
        _SuffixRule("ité ités", "T", _IN_R2),
        _SuffixRule("if ive ifs ives", "F", _IN_R2),
        _SuffixRule("eaux", "eauD"),
        _SuffixRule("aux", "alD", _IN_R1),
        _SuffixRule("euse euses", "euxD", _IN_R1),
        _SuffixRule(
            "issement issements",
            "D",
            f"{_IN_R1} AND {_stem_ends_with(f'[^{_FRENCH_VOWELS}]')}",
        ),
        _SuffixRule("amment", "ant", _IN_RV),
        _SuffixRule("emment", "ent", _IN_RV),
        _SuffixRule(
            "ment ments",
            "",
            f"{_LETTER_BEFORE_IN_RV} AND {_stem_ends_with(f'[{_FRENCH_VOWELS}]')}",
        ),
    ],
    [
        _SuffixRule("ivM", "A", _IN_R2),
        _SuffixRule("atF", "C", _IN_R2),
        _SuffixRule("eusM ablM iqUM abilT ivT", "D", _IN_R2),
        _SuffixRule("eusM", "euxD", _IN_R1),
        _SuffixRule("ièrM IèrM", "iD", _IN_RV),
        _SuffixRule("abilT", "ablD"),
    ],
    [_SuffixRule("atA icC icT", "D", _IN_R2), _SuffixRule("icC icT", "iqUD")],
    _RvRestrictedStep(
        [
            _SuffixRule(
                """îmes ît îtes i ie ies ir ira irai iraIent irais irait iras irent irez iriez irions irons iront is
            issaIent issais issait issant issante issantes issants isse issent isses issez issiez issions issons it""",
                "D",
                f"{_LETTER_BEFORE_IN_RV} AND {_stem_ends_with(f'[^{_FRENCH_VOWELS}H]')}",
            ),
        ]
    ),
    _RvRestrictedStep(
        [
            _SuffixRule("ions", "D", _IN_R2),
            _SuffixRule(
                "é ée ées és èrent er era erai eraIent erais erait eras erez eriez erions erons eront ez iez",
                "D",
            ),
            _SuffixRule(
                "âmes ât âtes a ai aIent ais ait ant ante antes ants as asse assent asses assiez assions",
                "E",
            ),
        ]
    ),
]
# Step 4, applied after a final s is removed. Also removes the e before a verb suffix that starts with a.
_FRENCH_RESIDUAL_STEP = _RvRestrictedStep(
    [
        _SuffixRule(
            "ion",
            "",
            f"{_IN_R2} AND {_LETTER_BEFORE_IN_RV} AND {_stem_ends_with('[st]')}",
        ),
        _SuffixRule("ier ière Ier Ière", "i"),
        _SuffixRule("e"),
        _SuffixRule("eE", "D"),
    ]
)

_SPANISH_VOWELS = "aeiouáéíóúü"
_SPANISH_PRONOUNS = "me se sela selo selas selos la le lo las les los nos".split()
# Patterns for the verb suffixes that can precede an attached pronoun, mapped to their unaccented replacements.
_SPANISH_PRE_PRONOUN_SUFFIXES = {
    "i[ée]ndo": "iendo",
    "[áa]ndo": "ando",
    "[áa]r": "ar",
    "[ée]r": "er",
    "[íi]r": "ir",
}
_SPANISH_FUTURE_SUFFIXES = " ".join(
    infinitive + ending
    for infinitive in ("ar", "er", "ir")
    for ending in "ían ías án ás íais ía éis íamos emos á é".split()
)
# Steps 1 and 2. As in French, a trailing capital marks a removed suffix.
_SPANISH_MARKERS = "ACDGMNT"
_SPANISH_STEPS = [
    [
        _SuffixRule(
            """anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas oso osa osos osas
            amiento amientos imiento imientos""",
            "D",
            _IN_R2,
        ),
        _SuffixRule(
            "adora ador ación adoras adores aciones ante antes ancia ancias",
            "C",
            _IN_R2,
        ),
        _SuffixRule("logía logías", "logD", _IN_R2),
        _SuffixRule("ución uciones", "uD", _IN_R2),
        _SuffixRule("encia encias", "enteD", _IN_R2),
        _SuffixRule("amente", "M", _IN_R1),
        _SuffixRule("mente", "N", _IN_R2),
        _SuffixRule("idad idades", "T", _IN_R2),
        _SuffixRule("iva ivo ivas ivos", "A", _IN_R2),
    ],
    [
        _SuffixRule("ivM", "A", _IN_R2),
        _SuffixRule("icC osM icM adM anteN ableN ibleN abilT icT ivT", "D", _IN_R2),
    ],
    _RvRestrictedStep(
        [
            _SuffixRule("atA", "D", _IN_R2),
            _SuffixRule(
                "ya ye yan yen yeron yendo yo yó yas yes yais yamos",
                "D",
                _stem_ends_with("u"),
            ),
        ]
    ),
    _RvRestrictedStep(
        [
            _SuffixRule("en es éis emos", "G"),
            _SuffixRule(_SPANISH_FUTURE_SUFFIXES, "D"),
            _SuffixRule(
                """aba ada ida ía ara iera ad ed id ase iese aste iste an aban ían aran ieran asen iesen aron ieron ado ido
            ando iendo ió ar er ir as abas adas idas ías aras ieras ases ieses ís áis abais íais arais ierais aseis
            ieseis asteis isteis ados idos amos ábamos íamos imos áramos iéramos iésemos ásemos""",
                "D",
            ),
        ]
    ),
]
_SPANISH_RESIDUAL_STEP = _RvRestrictedStep(
    [
        _SuffixRule("os a o á í ó e é"),
        _SuffixRule("ue ué", "", _stem_ends_with("g")),
        _SuffixRule("ue ué", "u"),
    ]
)


def english(word: Sql) -> Sql:
    """Return the English stem of a word."""
    r1 = f"length(regexp_extract(word, '^(gener|commun|arsen|{_region_prefix_pattern(_ENGLISH_VOWELS)})'))"
    singular = _apply_steps("word", [_ENGLISH_PLURALS])
    remaining_steps = f"if(word IN ({string_literals(_ENGLISH_INVARIANT_SINGULARS)}), word, {_apply_steps('word', _ENGLISH_STEPS)})"
    regular_stem = let(
        {
            "word": "regexp_replace(given, '(^|[aeiouy])y', '$1Y')",
            "r1": r1,
            "r2": _next_region_offset("r1", _ENGLISH_VOWELS),
        },
        let({"word": singular}, remaining_steps),
    )
    irregular_cases = " ".join(
        f"WHEN given = '{form}' THEN '{stem}'"
        for form, stem in _ENGLISH_IRREGULAR_STEMS.items()
    )
    return let(
        {"given": word},
        f"""CASE WHEN length(given) < 3 OR given IN ({string_literals(_ENGLISH_INVARIANTS)}) THEN given {irregular_cases}
            ELSE replace({regular_stem}, 'Y', 'y') END""",
    )


def german(word: Sql) -> Sql:
    """Return the German stem of a word. U and Y mark a u or y between vowels, which acts as a consonant."""
    vowel = f"[{_GERMAN_VOWELS}]"
    flagged = (
        f"regexp_replace(replace({word}, 'ß', 'ss'), '({vowel}[uy])(?={vowel})', '$1!')"
    )
    bindings = {
        "word": f"replace(replace({flagged}, 'u!', 'U'), 'y!', 'Y')",
        "unadjusted": _next_region_offset("0", _GERMAN_VOWELS),
        "r1": "greatest(unadjusted, 3)",
        "r2": _next_region_offset("unadjusted", _GERMAN_VOWELS),
    }
    return f"translate({let(bindings, _apply_steps('word', _GERMAN_STEPS))}, 'UYäöüABC', 'uyaou')"


def french(word: Sql) -> Sql:
    """Return the French stem of a word."""
    vowel = f"[{_FRENCH_VOWELS}]"
    non_vowel = f"[^{_FRENCH_VOWELS}]"
    flagged = (
        f"regexp_replace({word}, '{vowel}(?:[ui](?={vowel})|y)|y(?={vowel})|qu', '$0!')"
    )
    marked = _apply_replacements(
        flagged, {"u!": "U", "i!": "I", "y!": "Y", "ë": "He", "ï": "Hi"}
    )
    singular = _apply_replacements(
        _apply_steps("word", _FRENCH_STEPS), {"(Hi|[^aiouès])s$": "$1"}
    )
    final_replacements = {
        f"Y[{_FRENCH_MARKERS}]": "i",
        f"ç[{_FRENCH_MARKERS}]": "c",
        f"[{_FRENCH_MARKERS}]": "",
        "(?<=[eo]n)n$|(?<=et)t$|(?<=el|eil)l$": "",
        f"[éè]({non_vowel}+)$": "e$1",
        "He": "ë",
        "Hi": "ï",
    }
    regions = _region_offsets(
        _FRENCH_VOWELS, f"{vowel}{vowel}.|par|col|tap|.{non_vowel}*{vowel}"
    )
    stem = let(
        {"word": marked} | regions, _apply_steps(singular, [_FRENCH_RESIDUAL_STEP])
    )
    return f"translate({_apply_replacements(stem, final_replacements)}, 'IUYH', 'iuy')"


def spanish(word: Sql) -> Sql:
    """Return the Spanish stem of a word. First strips any pronoun after a verb suffix in RV; ! marks the start of RV."""
    vowel = f"[{_SPANISH_VOWELS}]"
    non_vowel = f"[^{_SPANISH_VOWELS}]"
    pronoun = f"(?:{'|'.join(_SPANISH_PRONOUNS)})$"
    verb_suffixes = _SPANISH_PRE_PRONOUN_SUFFIXES | {"(?<=u!?)yendo": "yendo"}
    pronoun_replacements = {
        f"(!.*){suffix}{pronoun}": f"$1{unaccented}"
        for suffix, unaccented in verb_suffixes.items()
    }
    without_pronoun = _apply_replacements(
        "concat(left(word, rv), '!', substring(word, rv + 1))",
        pronoun_replacements | {"!": ""},
    )
    without_suffix = _apply_replacements(
        _apply_steps(without_pronoun, _SPANISH_STEPS),
        {f"(?<=g)uG|[{_SPANISH_MARKERS}]": ""},
    )
    regions = _region_offsets(
        _SPANISH_VOWELS,
        f".{non_vowel}+{vowel}|{vowel}{vowel}+{non_vowel}|{non_vowel}{vowel}.",
    )
    return f"translate({let({'word': word} | regions, _apply_steps(without_suffix, [_SPANISH_RESIDUAL_STEP]))}, 'áéíóú', 'aeiou')"


def _apply_replacements(word: Sql, replacements: Mapping[str, str]) -> Sql:
    for pattern, replacement in replacements.items():
        word = f"regexp_replace({word}, '{pattern}', '{replacement}')"
    return word


def _region_offsets(vowels: str, rv_prefix_pattern: str) -> dict[str, Sql]:
    rv = f"length(regexp_extract(word, '^({rv_prefix_pattern}|.*)'))"
    return {
        "rv": rv,
        "r1": _next_region_offset("0", vowels),
        "r2": _next_region_offset("r1", vowels),
    }


def _region_prefix_pattern(vowels: str) -> str:
    return f"[^{vowels}]*+[{vowels}]++[^{vowels}]|.*"


def _next_region_offset(start: Sql, vowels: str) -> Sql:
    return f"{start} + length(regexp_extract(substring(word, {start} + 1), '^({_region_prefix_pattern(vowels)})'))"


def _apply_steps(word: Sql, steps: Sequence[Sequence[_SuffixRule]]) -> Sql:
    for rules in steps:
        suffix_pattern = "|".join(
            suffix for rule in rules for suffix in rule.suffixes.split()
        )
        cases = " ".join(
            f"WHEN suffix IN ({string_literals(suffixes.split())}) AND ({condition}) THEN concat(stem, '{ending}')"
            for suffixes, ending, condition in rules
        )
        search_region = (
            "substring(word, rv + 1)"
            if isinstance(rules, _RvRestrictedStep)
            else "word"
        )
        bindings = {
            "word": word,
            "suffix": f"regexp_extract({search_region}, '({suffix_pattern})$')",
            "stem": "substring(word, 1, length(word) - length(suffix))",
        }
        word = let(bindings, f"CASE {cases} ELSE word END")
    return word
