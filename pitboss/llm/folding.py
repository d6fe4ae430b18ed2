"""Text normalization for word list matching: folds case, homoglyphs and leetspeak."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator

# Cyrillic and Greek homoglyphs, plus a few Latin variants, keyed by the ASCII letter they resemble.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВΒвь",
    "c": "Ссϲ",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НΗнһ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "Ӏӏ",
    "m": "МΜм",
    "n": "Νηп",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "ԛ",
    "r": "г",
    "s": "Ѕѕ",
    "t": "ТΤтτ",
    "u": "υ",
    "v": "νѵ",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}

# Leetspeak digits and symbols, mapped to the letters they replace.
DIGIT_LETTERS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_LETTERS = {"!": "i", "$": "s", "@": "a"}

_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_SPECIAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_LEET_SYMBOLS = "".join(SYMBOL_LETTERS)
_LEET_PATTERN = re.compile(f"[0-9{_LEET_SYMBOLS}]+")
_DIGIT_TRANSLATION = str.maketrans(DIGIT_LETTERS)
_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def fold_text(text: str) -> str:
    """Normalize text to lowercase words joined by single spaces, mapping homoglyphs and leetspeak to Latin letters.

    Invisible characters and leftover combining marks are removed. Accented letters are preserved because they
    distinguish words. Numbers that are not adjacent to a letter are also preserved.
    """
    return next(iter_folded_variants(text))


def iter_folded_variants(text: str) -> Iterator[str]:
    """Yield the ``fold_text`` result, followed by any alternative normalizations.

    Each leetspeak symbol may also be punctuation between two words, and the uppercase and lowercase forms of a
    character may resemble different Latin letters.
    """
    if _SPECIAL_CHAR_PATTERN.search(text):
        text = unicodedata.normalize("NFKC", text)
        spellings = dict.fromkeys(
            [
                _SPECIAL_CHAR_PATTERN.sub(_normalize_char, text.lower()),
                _SPECIAL_CHAR_PATTERN.sub(_normalize_char, text).lower(),
            ]
        )
    else:
        spellings = [text.lower()]
    for spelling in spellings:
        variants = [_LEET_PATTERN.sub(_normalize_leet_run, spelling)]
        for symbol in filter(variants[0].__contains__, _LEET_SYMBOLS):
            variants = [
                variant.replace(symbol, SYMBOL_LETTERS[symbol]) for variant in variants
            ] + variants
        for variant in variants:
            yield b" ".join(variant.encode().translate(_TO_SPACES).split()).decode()


def _normalize_char(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category == "Cf" or unicodedata.combining(character):
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character) if category[0] in "LMN" else " "
    )


def _normalize_leet_run(run: re.Match) -> str:
    """Map a run's digits to letters if it is adjacent to a letter. Keep symbols only where they could be leetspeak."""
    prev_char = run.string[run.start() - 1 : run.start()]
    next_char = run.string[run.end() : run.end() + 1]
    if next_char.isalpha():
        return run[0].translate(_DIGIT_TRANSLATION)
    if prev_char.isalpha():
        return run[0].rstrip(_LEET_SYMBOLS).translate(_DIGIT_TRANSLATION)
    return " ".join(re.findall("[0-9]+", run[0]))
