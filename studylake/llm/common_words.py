"""Stop words for each supported language."""

COMMON_WORDS_BY_LANGUAGE = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a an and are as at be by for from has have in is it of on that the this to was were will with",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}
COMMON_WORDS = tuple(
    sorted(
        {word for words in COMMON_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
