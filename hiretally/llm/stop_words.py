"""Stop words by language: common function words expected in any natural-language prose."""

STOP_WORDS_BY_LANGUAGE = {
    "en": "the of and to a in is that it for was on are as with be by at this from have not or",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec ne se",
    "es": "de la que el en y a los del se las por un para con no una su al lo es como",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
