"""Synthetic texts for tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12345 !!!",
    "Ünïcödé ΣΊΣΥΦΟΣ İ 漢字 😀 é",
    "a\x00b\x1c\r\nc d",
]


def generate_prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sa ve or pli dan e nu"
) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )
