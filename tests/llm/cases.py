"""Small invented documents with copies, edits, shared passages and odd texts."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edited(rng: random.Random, text: list[str], n: int) -> list[str]:
    text = list(text)
    for _ in range(n):
        at = rng.randrange(len(text) + 1)
        text[at:at + rng.randrange(2)] = [rng.choice(["neu", "old", "Ünit", "x"])] * rng.randrange(2)
    return text


def documents(seed: int = 1, families: int = 40) -> list[tuple]:
    """Rows of ``SCHEMA``: texts of 1 to 400 words, edited copies, a shared passage, nulls."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "the", "THE", "of"]
    passage = [rng.choice(vocabulary) for _ in range(70)]
    texts: list[str | None] = [None, None, "", "", "  \n ", "one", "one", "one two", "One two three",
                               "one two three four", "a b a b a b a b a b a b", " a  b\ta b a b a b a b a b "]
    for _ in range(families):
        n = rng.choice([3, 6, 9, 14, 20, 40, 80, 200, 400])
        base = [rng.choice(vocabulary) for _ in range(n)]
        for _ in range(rng.randrange(1, 7)):
            copy = edited(rng, base, rng.choice([0, 0, 1, 1, 2, 4, 9]))
            if rng.random() < 0.3:
                at = rng.randrange(len(copy) + 1)
                copy[at:at] = passage[rng.choice([0, 0, 5]):rng.choice([70, 70, 60, 52])]
            texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in copy))
    ids = rng.sample(range(10 * len(texts)), len(texts))
    return [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", len(t or ""))
            for i, t in zip(ids, texts)]
