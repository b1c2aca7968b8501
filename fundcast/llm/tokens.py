"""Token ids of whole texts from a public tokenizer file, with caches of encoded words and pieces."""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS, CACHED_PIECES = 300_000, 400_000
# Words of letters before this one are cut here; others, whose characters a tokenizer may
# join or replace first, are left to it whole.
_FIRST_OTHER = "ɐ"


@cache
def _loaded(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space.

    The tokenizer drops white space, puts each word in lower case, cuts it into pieces by a
    pattern and encodes each piece alone, so a text's ids are its pieces' ids in order. Words
    and pieces are remembered within a task; a cache is emptied when it is full, which
    bounds memory and changes no id.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS, cached_pieces: int = CACHED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = _loaded(path)
        self.model = self.tokenizer.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.cached_words, self.cached_pieces = cached_words, cached_pieces
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        steps = json.loads(self.tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers", [])
        patterns = [s["pattern"]["Regex"] for s in steps if "Regex" in s.get("pattern", {})]
        self.cut = regex.compile(patterns[0] if patterns else r"\S+").findall
        probe = [f"Ab{chr(c)}{chr(c)}a12{chr(c)}" for c in range(ord(_FIRST_OTHER))]
        if self.encode(" ".join(probe)).tolist() != self._whole(" ".join(probe)).tolist():
            raise ValueError(f"{path} does not encode each word piece by piece")

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text as unsigned 32-bit integers; none for null or empty."""
        words = (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        if missing := set(words).difference(self.words):
            if len(self.words) + len(missing) > self.cached_words:
                self.words = {"": b""}
                missing = set(words)
            for word in missing:
                self.words[word] = self._word(word)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")

    def _word(self, word: str) -> bytes:
        if (not word.isascii() and max(word) >= _FIRST_OTHER) or any(s in word for s in self.special):
            return self._whole(word).tobytes()
        ids = []
        for piece in self.cut(word.lower()):
            found = self.pieces.get(piece)
            if found is None:
                if len(self.pieces) >= self.cached_pieces:
                    self.pieces.clear()
                found = self.pieces[piece] = self._piece(piece)
            ids.append(found)
        return b"".join(ids)

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = self.bytes.pre_tokenize_str(piece)[0][0]
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
