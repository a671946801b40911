"""Text quality features that need no word list, so they work for any whitespace-delimited language."""

import operator
import string

import numpy as np

# Added to each denominator so that one capital or repetition in a very short text is not a strong signal.
SMOOTHING = 5
# ASCII character classes: uppercase letters, digits, sentence punctuation and other symbols.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
CLASS_MEMBERSHIP = np.array(
    [[chr(byte) in members for byte in range(256)] for members in CHARACTER_CLASSES],
    float,
)
SHORT_WORD, LONG_WORD = 3, 20
FEATURE_COUNT = 2 * (len(CHARACTER_CLASSES) + 7)


def text_features(text: str) -> np.ndarray | None:
    """Return character, word and line ratios for the full text followed by their square roots, or None if blank.

    The square roots let a linear model distinguish a small ratio from zero without overweighting large ratios.
    """
    words = text.split()
    if not words:
        return None
    char_counts = CLASS_MEMBERSHIP @ np.bincount(
        np.frombuffer(text.encode(), np.uint8), minlength=256
    )
    length_counts = np.bincount(
        np.fromiter(map(len, words), np.int64).clip(max=LONG_WORD),
        minlength=LONG_WORD + 1,
    )
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    lines = [line for line in text.split("\n") if line]
    word_counts = (
        length_counts[1],
        length_counts[2 : SHORT_WORD + 1].sum(),
        length_counts[LONG_WORD],
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(set(words)),
        len(trigrams) - len(set(trigrams)),
    )
    ratios = np.concatenate(
        [
            char_counts / (len(text) + SMOOTHING),
            np.array(word_counts) / (len(words) + SMOOTHING),
            [(len(lines) - len(set(lines))) / (len(lines) + SMOOTHING)],
        ]
    )
    return np.concatenate([ratios, np.sqrt(ratios)])
