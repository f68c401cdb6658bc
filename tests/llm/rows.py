"""Small corpora the tests build: invented prose, copies of it, and odd rows."""

import random

SYLLABLES = {"en": ["th", "er", "ing", "an", "ou"], "de": ["sch", "ei", "ung", "ver", "ü"], "es": ["ción", "os", "ado", "ll", "ñ"]}


def prose(rng, words, lang="en"):
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if rng.random() < 0.08 else " ") for w in made)


def corpus(seed=1, n=60):
    """(doc_id, text, lang, source, extra): prose with copies, near copies and odd rows."""
    rng = random.Random(seed)
    texts = [(prose(rng, rng.choice([3, 60, 120, 400]), lang), lang) for lang in rng.choices(list(SYLLABLES), k=n)]
    for text, lang in texts[:10]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts += [(text, lang), (" ".join(words), lang), (text.upper(), lang)]
    texts += [(None, "en"), ("", None), (" \t\r\n\x0b\x0c ", "en"), ("one", "en"), ("two words", None), ("… — !?", "en"),
              ("a\u00a0b c\u2028d \U0001f600", "en"), ("x" * 200_000, "en"), ("again and again " * 20_000, "en"),
              ("<|endoftext|> # * $ | text\n\n# * $ | text\n# * $ | text", "en")]
    return [(i * 3, t, lang, rng.choice(["b", "a", "é", "a", None]), i) for i, (t, lang) in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, _extra long"
EXTRA = {"size": 1, "length": 2, "n_words": 3, "kept": 4, "word": 5, "id": 6, "rule": 7, "score": 8, "target": 9, "batch": 10}


def with_clashing_columns(df):
    """The same rows with extra columns named like the operators' own results and helpers."""
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(v) for name, v in EXTRA.items()})
