"""The Porter stemmer, from M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

import re

from carelake.runtime import register_pickle_by_value

# The paper's suffix rules: step 1a, step 2, step 3 and step 4.
_PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEMMABLE = re.compile("[a-z]{3,}")
_CONSONANT_VOWEL_TABLE = str.maketrans("aeioubcdfghjklmnpqrstvwxz", "v" * 5 + "c" * 20)
_MAX_SUFFIX_LENGTH = 7


def _consonant_vowel_pattern(word: str) -> str:
    """Map each letter to 'c' (consonant) or 'v' (vowel). A y is a vowel only after a consonant."""
    pattern = word.translate(_CONSONANT_VOWEL_TABLE)
    while (index := pattern.find("y")) >= 0:
        pattern = pattern.replace(
            "y", "v" if index and pattern[index - 1] == "c" else "c", 1
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _ends_in_short_syllable(word: str) -> bool:
    return _consonant_vowel_pattern(word).endswith("cvc") and word[-1] not in "wxy"


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix if the root meets `min_measure`. No shorter rule is tried."""
    for suffix_start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        if (suffix := word[suffix_start:]) in rules:
            root = word[:suffix_start]
            rule_applies = _measure(root) >= min_measure and (
                suffix != "ion" or root.endswith(("s", "t"))
            )
            return root + rules[suffix] if rule_applies else word
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    root = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if root == word or "v" not in _consonant_vowel_pattern(root):
        return word
    if root.endswith(("at", "bl", "iz")):
        return root + "e"
    if root[-2:] == 2 * root[-1] and _consonant_vowel_pattern(root).endswith("c"):
        return root if root[-1] in "lsz" else root[:-1]
    return root + "e" if _measure(root) == 1 and _ends_in_short_syllable(root) else root


def _normalize_ending(word: str) -> str:
    if word.endswith("e"):
        measure = _measure(word[:-1])
        if measure > 1 or (measure == 1 and not _ends_in_short_syllable(word[:-1])):
            word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem(word: str) -> str:
    """Return the stem of a lower-case word. Words under three letters, or with characters outside a-z, are unchanged."""
    if not _STEMMABLE.fullmatch(word):
        return word
    word = _strip_participle(_replace_suffix(word, _PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(
        _replace_suffix(word, _DOUBLE_SUFFIXES, 1), _DERIVATIONAL_SUFFIXES, 1
    )
    return _normalize_ending(_replace_suffix(word, _RESIDUAL_SUFFIXES, 2))


register_pickle_by_value(__name__)
