"""Made-up texts for the corpus operators' tests."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to") for b in ("der", "fin", "gol", "hus", "jan", "kel", "lam", "nor")]


def prose(seed, n_words):
    """Random words in sentences, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n_words))


def edited(text, seed, changes):
    """``text`` with ``changes`` words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)
