"""Made-up rows for the tests of the text operators."""

import random


def prose(seed, n=120):
    """Made-up words, the same for the same seed."""
    own = random.Random(seed)
    return " ".join("".join(own.choice(["an", "the", "re", "on", "ti", "é", "ou"]) for _ in range(own.randint(1, 4))) for _ in range(n))
