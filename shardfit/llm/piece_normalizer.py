"""SentencePiece text normalization, applied before tokenization."""

from __future__ import annotations

import re

import ahocorasick

from shardfit.llm.piece_model import SPACE, USER_DEFINED, PieceModel


class Normalizer:
    """Applies a model's character map and whitespace rules, leaving spaces unescaped in the output."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._rules = ahocorasick.Automaton()
        for source, replacement in model.character_map.items():
            self._rules.add_word(source, (1, -len(source), replacement))
        # Rule tuples sort by priority: at each position, user-defined pieces are preserved, else the longest match applies.
        for piece in model.ids_of(USER_DEFINED):
            self._rules.add_word(piece, (0, -len(piece), piece))
        self._rules.make_automaton()

    def normalize(self, text: bytes) -> bytes:
        """Normalize ``text``, which must be valid UTF-8."""
        model = self._model
        prefix = b" " if text and model.adds_prefix else b""
        if model.character_map:
            text = self._mapped(text.decode()).encode()
        if model.squeezes_spaces:
            text = re.sub(b"  +", b" ", text).lstrip(b" ")
        text = (prefix + text).replace(SPACE.encode(), b" ")
        return text.rstrip(b" ") if model.squeezes_spaces else text

    def _mapped(self, text: str) -> str:
        matches = sorted(
            (last_index + 1 + rule[1], rule, last_index + 1)
            for last_index, rule in self._rules.iter(text)
        )
        parts, cursor = [], 0
        for start, (*_, replacement), end in matches:
            if start >= cursor:
                parts += text[cursor:start], replacement
                cursor = end
        return "".join(parts) + text[cursor:]
