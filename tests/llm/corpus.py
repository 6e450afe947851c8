"""Test corpus generators. All words, languages and personal data are synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": "sk vor tha ing el und rik ma ost jen by hal".split(),
    "south": "la mi ño co ra te quí sol da es ri pa".split(),
    "east": "да ко ри ум ле на сто вы же по ти гра".split(),
}


def words(seed, n_words: int, language: str = "north") -> list[str]:
    """Generate random words, where short words repeat often and long ones rarely."""
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words: int, language: str = "north") -> str:
    return " ".join(words(seed, n_words, language))


def replace_random_words(text: str, seed, edits: int) -> str:
    """Return `text` with `edits` randomly chosen words replaced by new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), edits):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate IDs, duplicate rows and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, " one\n"),
        (6, "12345 +++"),
        (7, generate_text("twice", 40)),
        (7, generate_text("twice", 40)),
        (7, generate_text("same id", 40)),
        (None, generate_text("twice", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
        (-8, "É é\x00 \xa0   é \U0001f600\U00013000 日本語 <|endoftext|>"),
        (2**62, generate_text("long", 20_000)),
        (10, "x" * 3_000 + "1" * 20_000),
    ]
