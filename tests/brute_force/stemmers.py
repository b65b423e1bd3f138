"""Reference implementations of the English, German, French and Spanish Snowball stemmers."""

ENGLISH_STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
ENGLISH_STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
ENGLISH_STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()
ENGLISH_EXCEPTIONS = {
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
    **{
        word: word
        for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
    },
}
FRENCH_STANDARD_SUFFIXES = {
    **dict.fromkeys("ance iqUe isme able iste".split(), ""),
    "logie": "log",
    "usion": "u",
    "ution": "u",
    "ence": "ent",
    **dict.fromkeys("atrice ateur ation ité if ive euse ement issement ment".split()),
}
FRENCH_I_VERB_SUFFIXES = """îmes ît îtes i ie ies ir ira irai iraIent irais irait iras irent irez iriez irions irons iront is
    issaIent issais issait issant issante issantes issants isse issent isses issez issiez issions issons it""".split()
FRENCH_VERB_SUFFIXES = """ions é ée ées és èrent er era erai eraIent erais erait eras erez eriez erions erons eront ez iez
    âmes ât âtes a ai aIent ais ait ant ante antes ants as asse assent asses assiez assions""".split()
SPANISH_PRONOUNS = "me se sela selo selas selos la le lo las les los nos".split()
# Maps each suffix to (replacement, preceding suffixes that may be removed along with it).
SPANISH_STANDARD_SUFFIXES = {
    **dict.fromkeys(
        "anza ico ica ismo able ible ista oso osa amiento imiento".split(), ("", [])
    ),
    **dict.fromkeys(
        "anzas icos icas ismos ables ibles istas osos osas amientos imientos".split(),
        ("", []),
    ),
    **dict.fromkeys(
        "adora ador ación adoras adores aciones ante antes ancia ancias".split(),
        ("", ["ic"]),
    ),
    **dict.fromkeys(["logía", "logías"], ("log", [])),
    **dict.fromkeys(["ución", "uciones"], ("u", [])),
    **dict.fromkeys(["encia", "encias"], ("ente", [])),
    **dict.fromkeys(["idad", "idades"], ("", ["abil", "ic", "iv"])),
    **dict.fromkeys(["iva", "ivo", "ivas", "ivos"], ("", ["at"])),
    "amente": ("", ["iv", "os", "ic", "ad"]),
    "mente": ("", ["ante", "able", "ible"]),
}
SPANISH_Y_VERB_SUFFIXES = "ya ye yan yen yeron yendo yo yó yas yes yais yamos".split()
SPANISH_VERB_SUFFIXES = """en es éis emos arían arías arán arás aríais aría aréis aríamos aremos ará aré erían erías erán erás
    eríais ería eréis eríamos eremos erá eré irían irías irán irás iríais iría iréis iríamos iremos irá iré aba ada ida
    ía ara iera ad ed id ase iese aste iste an aban ían aran ieran asen iesen aron ieron ado ido ando iendo ió ar er ir
    as abas adas idas ías aras ieras ases ieses ís áis abais íais arais ierais aseis ieseis asteis isteis ados idos amos
    ábamos íamos imos áramos iéramos iésemos ásemos""".split()
SUFFIXES = {
    "french": [
        suffix.lower()
        for suffix in (
            *FRENCH_STANDARD_SUFFIXES,
            *FRENCH_STANDARD_SUFFIXES,
            *FRENCH_I_VERB_SUFFIXES,
            *FRENCH_VERB_SUFFIXES,
        )
    ]
    + """eux eaux aux amment emment s s s ic at iv ativement icatif eusement ièrement abilité ablement ion ier ière e
        ë ï gu qu ç y enn onn ett ell eill èr par col""".split(),
    "spanish": [
        *SPANISH_STANDARD_SUFFIXES,
        *SPANISH_PRONOUNS,
        *SPANISH_Y_VERB_SUFFIXES,
        *SPANISH_VERB_SUFFIXES,
    ]
    + "iéndo ándo ár ér ír uyendo ativamente ic at iv os abil a o á í ó e é gu u ü".split()
    * 2,
    "english": [
        *ENGLISH_STEP_2_SUFFIXES,
        *ENGLISH_STEP_3_SUFFIXES,
        *ENGLISH_STEP_4_SUFFIXES,
        *"sses ied ies s s us eed eedly ed ed edly ing y e l at tt gener".split(),
    ],
    "german": "em ern er e en es s est st end ung ig ik isch lich heit keit nis niss".split(),
}


def _find_region_start(word, start, vowels):
    candidates = (
        i + 1
        for i in range(start + 1, len(word))
        if word[i - 1] in vowels and word[i] not in vowels
    )
    return next(candidates, len(word))


def _split_suffix(word, suffixes):
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def _has_vowel(part):
    return any(letter in "aeiouy" for letter in part)


def _ends_in_short_syllable(part):
    cv_pattern = "".join("v" if _has_vowel(letter) else "c" for letter in part)
    return cv_pattern == "vc" or (cv_pattern.endswith("cvc") and part[-1] not in "wxY")


def english(given):
    if given in ENGLISH_EXCEPTIONS or len(given) < 3:
        return ENGLISH_EXCEPTIONS.get(given, given)
    word = ""
    for letter in given:
        word += "Y" if letter == "y" and (not word or _has_vowel(word[-1])) else letter
    prefix_lengths = [
        len(prefix)
        for prefix in ("gener", "commun", "arsen")
        if word.startswith(prefix)
    ]
    r1 = prefix_lengths[0] if prefix_lengths else _find_region_start(word, 0, "aeiouy")
    r2 = _find_region_start(word, r1, "aeiouy")

    stem, suffix = _split_suffix(word, ["sses", "ied", "ies", "s", "us", "ss"])
    if suffix == "sses":
        word = stem + "ss"
    elif suffix in ("ied", "ies"):
        word = stem + ("i" if len(stem) > 1 else "ie")
    elif suffix == "s" and _has_vowel(stem[:-1]):
        word = stem
    if word in (
        "inning",
        "outing",
        "canning",
        "herring",
        "earring",
        "proceed",
        "exceed",
        "succeed",
    ):
        return word

    stem, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("ee"):
        word = stem + "ee" if len(stem) >= r1 else word
    elif suffix and _has_vowel(stem):
        if stem[-2:] in ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt"):
            word = stem[:-1]
        else:
            word = stem + "e" * (
                stem[-2:] in ("at", "bl", "iz")
                or (len(stem) == r1 and _ends_in_short_syllable(stem))
            )
    if len(word) > 2 and word[-1] in "yY" and not _has_vowel(word[-2]):
        word = word[:-1] + "i"

    required_preceding = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
    for replacements, region in (
        (ENGLISH_STEP_2_SUFFIXES, r1),
        (ENGLISH_STEP_3_SUFFIXES, r1),
        (dict.fromkeys(ENGLISH_STEP_4_SUFFIXES, ""), r2),
    ):
        stem, suffix = _split_suffix(word, replacements)
        if (
            suffix
            and len(stem) >= (r2 if suffix == "ative" else region)
            and stem[-1] in required_preceding.get(suffix, stem)
        ):
            word = stem + replacements[suffix]

    stem = word[:-1]
    should_drop_e = word[-1] == "e" and (
        len(stem) >= r2 or (len(stem) >= r1 and not _ends_in_short_syllable(stem))
    )
    return (
        stem if should_drop_e or (word.endswith("ll") and len(stem) >= r2) else word
    ).replace("Y", "y")


def german(given):
    vowels = "aeiouyäöü"
    letters = list(given.replace("ß", "ss"))
    for i in range(1, len(letters) - 1):
        if letters[i] in "uy" and letters[i - 1] in vowels and letters[i + 1] in vowels:
            letters[i] = letters[i].upper()
    word = "".join(letters)
    r1 = max(_find_region_start(word, 0, vowels), 3)
    r2 = _find_region_start(word, _find_region_start(word, 0, vowels), vowels)

    stem, suffix = _split_suffix(word, ["em", "ern", "er", "e", "en", "es", "s"])
    if suffix and len(stem) >= r1 and (suffix != "s" or stem[-1] in "bdfghklmnrt"):
        word = (
            stem[:-1] if suffix in ("e", "en", "es") and stem.endswith("niss") else stem
        )
    stem, suffix = _split_suffix(word, ["en", "er", "est", "st"])
    if (
        suffix
        and len(stem) >= r1
        and (suffix != "st" or (len(stem) > 3 and stem[-1] in "bdfghklmnt"))
    ):
        word = stem
    stem, suffix = _split_suffix(
        word, ["end", "ung", "ig", "ik", "isch", "lich", "heit", "keit"]
    )
    if suffix and len(stem) >= r2 and not (suffix[0] == "i" and stem[-1] == "e"):
        word = stem
        if suffix in ("end", "ung") and not word.endswith("eig"):
            stem, region = _split_suffix(word, ["ig"])[0], r2
        elif suffix in ("lich", "heit"):
            stem = _split_suffix(word, ["er", "en"])[0]
            region = r1
        else:
            stem = _split_suffix(word, ["lich", "ig"] if suffix == "keit" else [])[0]
            region = r2
        word = stem if len(stem) >= region else word
    return word.translate(str.maketrans("UYäöü", "uyaou"))


def _split_suffix_in_region(word, suffixes, start):
    return _split_suffix(
        word, [suffix for suffix in suffixes if len(word) - len(suffix) >= start]
    )


def _remove_suffix(word, suffixes, region):
    """Return (stem, suffix) if the longest matching suffix lies in the region, otherwise (word, "")."""
    stem, suffix = _split_suffix(word, suffixes)
    return (stem, suffix) if len(stem) >= region else (word, "")


def _remove_french_standard_suffix(word, vowels, rv, r1, r2):
    """Apply step 1 and return (word, is_done), where is_done means the verb suffix steps are skipped."""

    def remove_or_replace(word, suffix, replacement, region=0):
        stem = word.removesuffix(suffix)
        return (
            word
            if stem == word or len(stem) < region
            else stem if len(stem) >= r2 else stem + replacement
        )

    plurals = [suffix + "s" for suffix in FRENCH_STANDARD_SUFFIXES]
    stem, suffix = _split_suffix(
        word,
        [*FRENCH_STANDARD_SUFFIXES, *plurals, "eux", "eaux", "aux", "amment", "emment"],
    )
    suffix = suffix.removesuffix("s")
    if suffix in ("amment", "emment"):
        return (stem + suffix[0] + "nt" if len(stem) >= rv else word), False
    if suffix == "ment":
        return (stem if len(stem) > rv and stem[-1] in vowels else word), False
    region = {"ement": rv, "eaux": 0, "aux": r1, "euse": r1, "issement": r1}.get(
        suffix, r2
    )
    if (
        not suffix
        or len(stem) < region
        or (suffix == "issement" and stem[-1] in vowels)
    ):
        return word, False
    if suffix in ("atrice", "ateur", "ation"):
        return remove_or_replace(stem, "ic", "iqU"), True
    if suffix in ("if", "ive"):
        stem, removed_suffix = _remove_suffix(stem, ["at"], r2)
        return (remove_or_replace(stem, "ic", "iqU") if removed_suffix else stem), True
    if suffix == "ité":
        preceding = _split_suffix(stem, ["abil", "ic", "iv"])[1]
        return (
            remove_or_replace(
                stem, preceding, {"abil": "abl", "ic": "iqU"}.get(preceding, preceding)
            ),
            True,
        )
    if suffix == "euse" or (suffix == "ement" and stem.endswith("eus")):
        return (
            remove_or_replace(stem + "eus" * (suffix == "euse"), "eus", "eux", r1),
            True,
        )
    if suffix == "ement" and stem.endswith(("ièr", "Ièr")):
        return (stem[:-3] + "i" if len(stem) - 3 >= rv else stem), True
    if suffix == "ement":
        stem, removed_suffix = _remove_suffix(stem, ["iv", "abl", "iqU"], r2)
        return (
            _remove_suffix(stem, ["at"], r2)[0] if removed_suffix == "iv" else stem
        ), True
    return (
        stem
        + (
            FRENCH_STANDARD_SUFFIXES
            | {"eux": "", "issement": "", "eaux": "eau", "aux": "al"}
        )[suffix],
        True,
    )


def french(word):
    vowels, i = set("aeiouyâàëéêèïîôûù"), 0
    while i < len(word):
        char = word[i]
        next_char = word[i + 1 : i + 2]
        after_next = word[i + 2 : i + 3]
        next_is_semivowel = next_char == "y" or (
            next_char in ("u", "i") and after_next in vowels
        )
        if (char in vowels and next_is_semivowel) or char + next_char == "qu":
            word = word[: i + 1] + next_char.upper() + word[i + 2 :]
        elif char in "ëï" or (char == "y" and next_char in vowels):
            word = word[:i] + {"ë": "He", "ï": "Hi", "y": "Y"}[char] + word[i + 1 :]
        else:
            i += 1
    rv = next((i + 1 for i in range(1, len(word)) if word[i] in vowels), len(word))
    if word[:3] in ("par", "col", "tap") or (
        len(word) > 2 and {word[0], word[1]} <= vowels
    ):
        rv = 3
    r1 = _find_region_start(word, 0, vowels)
    r2 = _find_region_start(word, r1, vowels)

    word, is_done = _remove_french_standard_suffix(word, vowels, rv, r1, r2)
    stem, suffix = _split_suffix_in_region(word, FRENCH_I_VERB_SUFFIXES, rv)
    if not is_done and suffix and len(stem) > rv and stem[-1] not in vowels | {"H"}:
        word, is_done = stem, True
    stem, suffix = _split_suffix_in_region(word, FRENCH_VERB_SUFFIXES, rv)
    if not is_done and suffix and (suffix != "ions" or len(stem) >= r2):
        word, is_done = _remove_suffix(stem, ["e"] * (suffix[0] in "aâ"), rv)[0], True
    if is_done:
        word = word[:-1] + {"Y": "i", "ç": "c"}.get(word[-1], word[-1])
    else:
        if word.endswith("His") or (
            len(word) > 1 and word[-1] == "s" and word[-2] not in "aiouès"
        ):
            word = word[:-1]
        stem, suffix = _split_suffix_in_region(
            word, ["ion", "ier", "ière", "Ier", "Ière", "e"], rv
        )
        if suffix != "ion" or (len(stem) >= r2 and len(stem) > rv and stem[-1] in "st"):
            word = stem + "i" * ("r" in suffix)
    if word.endswith(("enn", "onn", "ett", "ell", "eill")):
        word = word[:-1]
    last_vowel = max(
        (i for i, letter in enumerate(word) if letter in vowels), default=len(word)
    )
    if last_vowel < len(word) - 1 and word[last_vowel] in "éè":
        word = word[:last_vowel] + "e" + word[last_vowel + 1 :]
    return (
        word.replace("He", "ë")
        .replace("Hi", "ï")
        .translate(str.maketrans("IUY", "iuy", "H"))
    )


def spanish(word):
    vowels = "aeiouáéíóúü"
    cv_pattern = "".join("v" if letter in vowels else "c" for letter in word)
    rv = (
        3
        if cv_pattern[:2] == "cv"
        else cv_pattern.find("c" if cv_pattern[:2] == "vv" else "v", 2) + 1 or len(word)
    )
    r1 = _find_region_start(word, 0, vowels)
    r2 = _find_region_start(word, r1, vowels)

    verb, pronoun = _split_suffix(word, SPANISH_PRONOUNS)
    stem, ending = _split_suffix(
        verb, "iéndo ándo ár ér ír ando iendo ar er ir yendo".split()
    )
    if (
        pronoun
        and ending
        and len(stem) >= rv
        and (ending != "yendo" or stem.endswith("u"))
    ):
        word = stem + ending.translate(str.maketrans("áéí", "aei"))

    stem, suffix = _split_suffix(word, SPANISH_STANDARD_SUFFIXES)
    y_stem, y_suffix = _split_suffix_in_region(word, SPANISH_Y_VERB_SUFFIXES, rv)
    if suffix and len(stem) >= (r1 if suffix == "amente" else r2):
        ending, preceding_suffixes = SPANISH_STANDARD_SUFFIXES[suffix]
        word, removed_suffix = _remove_suffix(stem + ending, preceding_suffixes, r2)
        word = _remove_suffix(
            word, ["at"] * (suffix == "amente" and removed_suffix == "iv"), r2
        )[0]
    elif y_suffix and y_stem.endswith("u"):
        word = y_stem
    else:
        word, suffix = _split_suffix_in_region(word, SPANISH_VERB_SUFFIXES, rv)
        word = (
            word[:-1]
            if suffix in ("en", "es", "éis", "emos") and word.endswith("gu")
            else word
        )
    word, suffix = _remove_suffix(word, "os a o á í ó e é".split(), rv)
    if suffix in ("e", "é") and word.endswith("gu"):
        word = _remove_suffix(word, ["u"], rv)[0]
    return word.translate(str.maketrans("áéíóú", "aeiou"))
