"""Made-up prose for the tests."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    vowels, others = "aeiou", "bdfgklmnprst"
    word = lambda: "".join(rng.choice(others) + rng.choice(vowels) for _ in range(rng.randint(1, 4)))
    return " ".join(word() for _ in range(n))
