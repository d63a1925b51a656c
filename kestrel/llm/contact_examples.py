"""Invented sentences with marked personal data, to teach forms that fixed patterns miss.

Nothing here is real: names, hosts and numbers are random letters and digits.  Each sentence also holds numbers that look alike
but are harmless, as dates, amounts and book numbers.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

#: A sentence and its marked places: (kind, start, end) in code points.
Example = tuple[str, list[tuple[str, int, int]]]


def _digits(draw: random.Random, count: int) -> str:
    return "".join(draw.choice("0123456789") for _ in range(count))


def _word(draw: random.Random, letters: str = "aeioudlmnrstk") -> str:
    return "".join(draw.choice(letters) for _ in range(draw.randrange(2, 10)))


def _address(draw: random.Random) -> str:
    name = draw.choice([".", "_", ""]).join(_word(draw) for _ in range(draw.randrange(1, 3)))
    host = _word(draw, "aeioäöüéñßlmnrst") if draw.random() < 0.5 else _word(draw)
    if host.isascii() or draw.random() < 0.3:
        return name + draw.choice(["(at)", " (at) ", "[at]", " [at] "]) + f"{host}.{draw.choice(['com', 'de', 'org', 'example'])}"
    return f"{name}@{host}.{draw.choice(['com', 'de', 'org', 'example'])}"


#: How telephone numbers are written without a plus sign; # is any digit.
PHONE_FORMS = ("1 (###) ###-####", "(###) ###-####", "###-###-####", "0### #######", "0###/#######", "00## ### #######", "0## #### ####", "### ### ####")
#: Harmless numbers.
OTHER_FORMS = ("20##-0#-1# 1#:2#:3#", "1#.0#.20##", "978-#-##-######-#", "##.### EUR", "20##-20##", "v#.##.#", "No. ########", "##:## - ##:##",
               "###,###,###", "19## 20## 20##", "#.#### #.####", "# ## ## ###")


def _formed(draw: random.Random, forms: tuple[str, ...]) -> str:
    return "".join(draw.choice("0123456789") if c == "#" else c for c in draw.choice(forms))


_MAKERS: dict[str, Callable[[random.Random], str]] = {
    "email": _address,
    "phone": lambda draw: _formed(draw, PHONE_FORMS),
    "": lambda draw: _formed(draw, OTHER_FORMS),
}


def contact_examples(count: int, seed: int = 1) -> Iterator[Example]:
    """``count`` sentences with up to three marked or harmless items each."""
    draw = random.Random(seed)
    for _ in range(count):
        text, marks = "", []
        for _ in range(draw.randrange(1, 4)):
            words = [_word(draw) for _ in range(draw.randrange(1, 7))]
            words[0] = words[0].capitalize() if draw.random() < 0.4 else words[0]
            text += " ".join(words) + draw.choice([" ", ": ", ", "])
            kind = draw.choice(list(_MAKERS))
            item = _MAKERS[kind](draw)
            if kind:
                marks.append((kind, len(text), len(text) + len(item)))
            text += item + draw.choice([" ", ", ", ". ", "\n"])
        yield text + _word(draw), marks
