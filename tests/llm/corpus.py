"""Made-up documents with what corpora are full of, and plain ways to judge them."""

import random
import re

WHITE = r"[^\x20\x09-\x0D]+"
PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents():
    """Texts with copies, near copies, shared passages, and odd rows."""
    chosen = random.Random(11)
    vocabulary = ["".join(chosen.choices("abcdeéß漢", k=chosen.randint(1, 7))) for _ in range(900)]

    def words(n):
        return [chosen.choice(vocabulary) for _ in range(n)]

    passage, base = words(70), words(180)
    texts = [" ".join(words(chosen.choice([3, 12, 40, 150, 400]))) for _ in range(40)]
    for _ in range(25):
        copy = list(base)
        for _ in range(chosen.randint(0, 6)):
            copy[chosen.randrange(len(copy))] = "edited" + str(chosen.randrange(99))
        texts.append(" ".join(copy))
        texts.append(" ".join(words(30) + passage[: chosen.randint(45, 70)] + words(20)))
    texts += [None, "", "  \n\t ", "one", "One two", "one two", " ".join(words(1)) * 3000, "x\x1cy \x85 z", texts[0], texts[0]]
    texts += [" ".join(words(12) * 20), "line a b\nline a b\nline a b\n#$% <x>", " ".join(words(6000))]
    return [(3 * i - 20, text) for i, text in enumerate(texts)]


def frame(spark, rows):
    """Documents with other columns, whose names the operators use themselves."""
    schema = "doc_id long, text string, key string, size int, start long, component string"
    return spark.createDataFrame([(*row, None, 1, 2, "x") for row in rows], schema)
