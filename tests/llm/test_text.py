import numpy as np
import pyarrow as pa

from kestrel.llm.text import hash_words, split_words, text_slices


def hashes(texts):
    (part,) = text_slices(pa.array(texts, pa.string()), limit=1 << 40)
    words = split_words(part)
    return hash_words(part.data, words), words


def test_regular_patterns_do_not_collide():
    """Sequences in which two letters alternate by the parity of the place's bits cancel out in sums modulo 2^64."""
    parity = np.array([bin(i).count("1") & 1 for i in range(4096)])
    texts = ["".join("ab"[bit ^ flip] for bit in parity[:size]) for size in (1024, 2048, 4096) for flip in (0, 1)]
    found, _ = hashes(texts + ["a" * 63, "a" * 64, "a" * 65, "b" + "a" * 64, "a" * 64 + "b"])
    assert len(set(found.tolist())) == len(found)


def test_equal_words_have_equal_hashes_wherever_they_stand():
    draw = np.random.default_rng(1)
    stock = ["".join(draw.choice(list("abé0"), size)) for size in draw.integers(1, 200, 300)]
    texts = [" ".join(draw.choice(stock, 40)) for _ in range(60)] + ["", " "]
    found, words = hashes(texts)
    names = [word for text in texts for word in text.split()]
    assert len(names) == len(found) and len(dict(zip(names, found.tolist()))) == len(set(found.tolist())) == len(set(names))
    assert all(a == b for a, b in zip(found.tolist(), map(dict(zip(names, found.tolist())).get, names)))
