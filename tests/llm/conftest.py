"""Small tables made up for the tests; odd rows are among them."""

import random

import pytest

WORDS = {"aa": "anu belo cari dosu emka", "bb": "wrxt zrkk qvvp mrrz xkkt"}


@pytest.fixture(scope="session")
def prose():
    """A function that makes up so many words in one of two invented languages."""
    rng = random.Random(3)

    def make(n: int, lang: str = "aa") -> str:
        return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(WORDS[lang].split()) + str(rng.randrange(99)) for _ in range(n))
    return make
