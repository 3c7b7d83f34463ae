"""Made-up documents for the tests: random words, copies, shared passages, and odd rows."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "té", "vi", "zu"]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def text(rng: random.Random, n: int) -> str:
    return "".join(w + rng.choice(["", "", "", ".", ","]) + rng.choice([" ", " ", " ", " ", "\n"]) for w in words(rng, n)).strip()


def documents() -> list[tuple]:
    """Clean texts, exact and near copies, a shared passage, and rows with NULLs, repeats and long words."""
    rng = random.Random(5)
    out = [text(rng, rng.choice([3, 40, 120, 300])) for _ in range(40)]
    base = text(rng, 200)
    out += [base] * 3
    for _ in range(4):
        near = base.split(" ")
        near[rng.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    passage = text(rng, 50)
    out += [f"{text(rng, 60)} {passage} {text(rng, 30)}" for _ in range(3)]
    out += ["", None, "  \n ", "one", "same " * 200, "x" * 5000, "a  b  c\t\td", text(rng, 5000)]
    rows = [(i, t, "en", f"host{i % 3}", len(t or "")) for i, t in enumerate(out)]
    return [*rows, rows[0], (None, base, None, None, None), (None, None, None, None, None)]
