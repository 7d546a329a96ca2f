"""The dense features of a text that toxicity is judged by."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.llm.words import WordCache, Words, split_words

FEATURES = (
    "insult_density",
    "word_density",
    "stem_density",
    "lexicon_density",
    "lexicon_weight",
    "strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "log_words",
)

# Common English insults and profanity. They count whatever the labels have taught.
INSULTS = (
    "asshole bastard bitch clown crap cretin disgusting dumb fool fuck fucking garbage hate idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum shit stupid trash ugly useless worthless"
).split()

# Ways to address the reader in English, German, French and Spanish.
SECOND_PERSON = (
    "you you're your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()

# Signs that are written for letters to get a word past filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_OBFUSCATED_PATTERN = (
    r"(?i)^[a-z]+(?:[013457@$!*#]{1,2}[a-z]+){1,2}[[:punct:]]*$|^(?:[a-z][._*-]){3,}"
)
_ENCLOSING_PUNCTUATION = "!\"'(),.:;?[]{}<>|*_-«»¡¿“”‘’„…"

_STEM_LENGTHS = (4, 5, 6, 7)
_PROXIMITY_WORDS = 5
# Traits are cheap to work out again, so only the common words are worth keeping.
_CACHE_BYTES = 8 << 20


def normalise_words(words: pa.StringArray) -> pa.StringArray:
    """Words in lower case, without the punctuation around them, and with letters for their look-alikes."""
    plain = pc.utf8_trim(pc.utf8_lower(words), _ENCLOSING_PUNCTUATION)
    for sign, letter in _LEETSPEAK_MAP.items():
        plain = pc.replace_substring(plain, sign, letter)
    return plain


def lexicon_terms(plain: pa.StringArray) -> list[pa.StringArray]:
    """The terms under which a lexicon can list each word: the word itself, and then its stems, which end in `~`."""
    stems = (pc.utf8_slice_codeunits(plain, 0, letters) for letters in _STEM_LENGTHS)
    return [plain, *(pc.binary_join_element_wise(stem, "~", "") for stem in stems)]


def distinct_terms(texts: pa.StringArray) -> Words:
    """All terms under which a lexicon can list a text's words, once each."""
    words = split_words(texts)
    terms = pa.concat_arrays(
        lexicon_terms(normalise_words(words.distinct))
    ).dictionary_encode()
    owners = np.arange(len(texts)).repeat(np.diff(words.bounds))
    by_word = terms.indices.to_numpy().reshape(
        1 + len(_STEM_LENGTHS), len(words.distinct)
    )
    uses = np.sort(owners << 32 | by_word[:, words.codes], axis=None)
    uses = uses[np.diff(uses, prepend=-1) > 0]
    return Words(
        terms.dictionary,
        uses & 0xFFFFFFFF,
        np.searchsorted(uses >> 32, np.arange(len(texts) + 1)),
    )


class FeatureExtractor:
    """Computes `FEATURES` for batches of texts inside a task. `lexicon` weighs terms from 0 to 1."""

    def __init__(self, lexicon: Mapping[str, float]):
        self._terms = pa.array(list(lexicon), pa.string())
        self._weights = np.array([*lexicon.values(), 0], np.float32)
        self._traits = WordCache(self._word_traits, _CACHE_BYTES)

    def extract(self, texts: pa.StringArray) -> np.ndarray:
        """One row of features per text; all 0 for a text without words."""
        words = split_words(texts)
        found = self._traits(words.distinct)
        traits = {
            field.name: found.field(field.name).to_numpy(zero_copy_only=False)
            for field in found.type
        }
        traits["lexicon"] = np.maximum.reduce(
            [traits["word"], traits["stem"], traits["insult"]], dtype=np.float32
        )
        codes = words.codes.astype(np.intp)
        totals = {
            name: words.per_text(values.astype(np.float32).take(codes))
            for name, values in traits.items()
        }
        offence = traits["lexicon"].take(codes)
        aimed = _mask_by_proximity(words, offence, traits["second_person"].take(codes))
        n_words = np.maximum(np.diff(words.bounds), 1)
        n_chars = np.maximum(totals["chars"], 1)
        features = {
            **{
                f"{name}_density": totals[name] / n_words
                for name in ("insult", "word", "stem", "lexicon")
            },
            "lexicon_weight": totals["lexicon"],
            "strongest_term": words.per_text(offence, np.maximum),
            "second_person_density": totals["second_person"] / n_words,
            "second_person_proximity": words.per_text(aimed) / n_words,
            **{
                f"{name}_rate": totals[name] / n_chars
                for name in ("capital", "punctuation")
            },
            **{
                f"{name}_rate": totals[name] / n_words
                for name in ("exclamation", "obfuscation")
            },
            "log_words": np.log(n_words),
        }
        return np.column_stack([features[name] for name in FEATURES])

    def _word_traits(self, words: pa.StringArray) -> pa.StructArray:
        plain = normalise_words(words)
        places = pc.index_in(
            pa.concat_arrays(lexicon_terms(plain)), value_set=self._terms
        ).fill_null(-1)
        weights = self._weights[places.to_numpy()].reshape(
            1 + len(_STEM_LENGTHS), len(words)
        )
        traits = {
            "word": pa.array(weights[0].astype(np.float16)),
            "stem": pa.array(weights[1:].max(axis=0).astype(np.float16)),
            "insult": pc.is_in(plain, pa.array(INSULTS)),
            "second_person": pc.is_in(plain, pa.array(SECOND_PERSON)),
            "chars": pc.utf8_length(words),
            "capital": pc.count_substring_regex(words, "[A-ZÀ-ÖØ-ÞΑ-ΩА-Я]"),
            "punctuation": pc.count_substring_regex(words, "[[:punct:]]"),
            "exclamation": pc.match_substring(words, "!"),
            "obfuscation": pc.match_substring_regex(words, _OBFUSCATED_PATTERN),
        }
        return pa.StructArray.from_arrays(list(traits.values()), list(traits))


def _mask_by_proximity(
    words: Words, values: np.ndarray, is_marked: np.ndarray
) -> np.ndarray:
    """`values` of the words within a few words of a marked one in the same text, and 0 for the others."""
    places = np.flatnonzero(values > 0)
    marks = np.flatnonzero(is_marked)
    texts = np.searchsorted(words.bounds, places, "right")
    begin = np.maximum(places - _PROXIMITY_WORDS, words.bounds[texts - 1])
    end = np.minimum(places + _PROXIMITY_WORDS + 1, words.bounds[texts])
    near = places[np.searchsorted(marks, begin) < np.searchsorted(marks, end)]
    result = np.zeros_like(values)
    result[near] = values[near]
    return result
