"""Made-up texts for tests: random words in lines, copies, near copies and odd rows."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, ROW string"


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def rows(seed: int = 3, count: int = 60) -> list[tuple]:
    """Documents with two columns whose names clash with results and working columns."""
    draw = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "Lo", "mi", "é", "the", "of") for b in ("", "ra", "to,", "nu.", "x9")]

    def text(n: int) -> str:
        return " ".join(draw.choice(vocabulary) + draw.choice(["", "", "", "\n", "\n\n"]) for _ in range(n))

    texts: list[str | None] = [text(draw.choice([1, 4, 5, 13, 90, 400])) for _ in range(count)]
    for i in range(0, count, 6):
        texts.append(texts[i])
        edited = texts[i].split(" ")
        edited[len(edited) // 2] = "edited"
        texts.append(" ".join(edited))
    texts += [None, "", " \n\t ", "one " * 300, text(6000), "the of " * 70 + "\nthe of\nthe of\nthe of\nthe of"]
    found = [(i, t, "en" if i % 3 else None, f"src{i % 4}", "clash", None) for i, t in enumerate(texts)]
    return [*found, found[0], found[-1]]
