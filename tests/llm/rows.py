"""Small documents made up for these tests: copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, n_words string"


def documents() -> list[tuple]:
    rng = random.Random(5)

    def word() -> str:
        return "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5)))

    passage = [word() for _ in range(70)]
    rows = []
    for i in range(40):
        words = [word() for _ in range(rng.randint(60, 140))]
        if i % 4 == 0:
            words[10:10] = passage[: rng.randint(48, 70)]
        if i % 5 == 0 and rows:  # a near copy of an earlier one
            words = rows[i // 2][1].split()
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), "x"))
    rows += [(i, rows[3][1], "copy") for i in (100, 101, 102)]
    rows += [(103, None, None), (104, "", "x"), (105, " \n\t ", "x"), (106, "One", "x"), (107, "one", "x"), (108, "a b c d", "x")]
    rows += [(109, "ab " * 30_000, "long"), (2, rows[2][1], "repeated row"), (3, rows[7][1], "repeated id"), (None, rows[4][1], "no id")]
    return rows
