"""Made-up prose for the corpus tests."""

from __future__ import annotations

import random

SYLLABLES = {"en": "the and ing ion ent her ver all ate ous".split(),
             "fr": "eau oux tre que ais leur ment aux oir ité".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def changed(text: str, every: int) -> str:
    words = text.split()
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(words))
