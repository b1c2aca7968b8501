import os

import pytest
from tokenizers import Tokenizer

from fundcast.llm.tokens import WordTokenizer


@pytest.mark.parametrize("text", [
    None, "", " \n\t ", "The photographer met a photographer's photographer, once.",
    "photographer", "photographer photographer-photographer PHOTOGRAPHER!", "a.b c,,d été  x　y 12,5% \U0001f600",
    "İSTANBUL ΟΔΟΣ e\u0301t\u00e9 ÀB's it'S <|endoftext|>a \x1c1\x00", " ".join(f"w{i}x photographer{i}" for i in range(500))])
def test_ids_equal_those_of_the_whole_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    assert WordTokenizer(path).encode(text).tolist() == expected
    assert WordTokenizer(path, cached_words=2, cached_pieces=2).encode(text).tolist() == expected
