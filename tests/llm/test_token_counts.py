import os
import random
import unicodedata

from tokenizers import Tokenizer

from kestrel.llm.token_counts import count_tokens


def test_equals_the_library(documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(4)
    # libraries differ in the newest characters, so only ones that Python knows are drawn

    def character():
        while unicodedata.category(c := chr(draw.randrange(*draw.choice(ranges)))) == "Cn":
            pass
        return c

    # invented strings over many scripts, controls and separators
    ranges = [(32, 127), (0x80, 0x600), (0x600, 0xD7FF), (0xE000, 0x1FBFF), (9, 14), (28, 33), (97, 123), (97, 123)]
    texts = ["".join(character() for _ in range(draw.randrange(60))) for _ in range(3000)]
    texts += ["", " \n", "a<|endoftext|> b<|startoftext|>", "It's DON'T 12345", "ab" * 5000, "ΑΣ ΣΑΣ İ é", "the the the"]
    rows = [*enumerate(texts), (len(texts), None)]
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(rows)).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                     for i, t in rows}


def test_odd_tables(documents):
    assert count_tokens(documents([])).count() == 0
    frame = documents([(None, "a"), (1, "a b"), (1, "a b")]).selectExpr("*", "1 as n_tokens", "2 as n_bytes")
    assert sorted(r.n_tokens for r in count_tokens(frame).collect()) == [1, 2, 2]
