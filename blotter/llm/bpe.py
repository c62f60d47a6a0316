"""Byte-pair encoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one token that can end its
encoding: the token that ends there and stands next to the last token of the
prefix before it without the merge rules joining anything across the two.  A
suffix automaton of the vocabulary names the tokens ending at each place, a
pair test finds the one that fits, and following the tokens back from the end
gives the ids that applying all merges in order would give.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blotter.llm.text import split_words, with_text_columns

WORD_END = "</w>"
#: Encoded pieces and pair tests that a worker keeps; both are cleared when full.
CACHE_SIZE = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class Vocabulary:
    """Tokens, merge rules and the automaton of a byte-level BPE file with word-end marks."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != WORD_END or model.get("ignore_merges"):
            raise ValueError("expected a BPE vocabulary with word-end marks")
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        self.tokens = {i: t for t, i in (ids | self.special).items()}
        self.pair_rank: dict[tuple[int, int], int] = {}
        #: Of each merged token: its two parts and the rank of the merge.
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.symbols = {}
        for byte, char in enumerate(byte_characters()):
            self.symbols[ids[char]] = (byte,)
            self.symbols[ids[char + WORD_END]] = (byte + 256,)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        for rank, (left, right) in enumerate(merges):
            self.pair_rank.setdefault((ids[left], ids[right]), rank)
        for rank, (left, right) in enumerate(merges):
            a, b, whole = ids[left], ids[right], ids[left + right]
            # A token that its own text does not merge into never occurs.
            if a in self.symbols and b in self.symbols and whole not in self.symbols and self.joins(a, b, rank):
                self.parts[whole] = (a, b, rank)
                self.symbols[whole] = self.symbols[a] + self.symbols[b]
        self._build_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` while it is built, each with the rank that ends it."""
        spine, until = [(token, math.inf)], self.parts.get(token)
        while until:
            token = until[side]
            spine.append((token, until[2]))
            until = self.parts.get(token)
        return spine

    def joins(self, left: int, right: int, below: float = math.inf) -> bool:
        """Whether two neighbours merge as wholes at rank ``below``, and nothing crosses between them earlier.

        With the default: whether nothing ever crosses, so that both can stand
        side by side in an encoding.  At equal rank the merge further left goes
        first.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.pair_rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and rank < below:
                    return False
        return True

    def _build_automaton(self) -> None:
        """The suffix automaton of all tokens, with the tokens that end in each state, longest first."""
        moves: dict[int, int] = {}  # state * 512 + symbol -> state
        own: list[set[int]] = [set()]
        link, length = [-1], [0]

        def copy(state: int, symbol: int, target: int) -> int:
            twin = len(link)
            link.append(link[target])
            length.append(length[state] + 1)
            own.append({s for s in own[target]})
            for s in own[target]:
                moves[twin * 512 + s] = moves[target * 512 + s]
            while state >= 0 and moves.get(state * 512 + symbol) == target:
                moves[state * 512 + symbol] = twin
                state = link[state]
            link[target] = twin
            return twin

        def extend(last: int, symbol: int) -> int:
            target = moves.get(last * 512 + symbol)
            if target is not None:
                return target if length[target] == length[last] + 1 else copy(last, symbol, target)
            new, state = len(link), last
            link.append(0)
            length.append(length[last] + 1)
            own.append(set())
            while state >= 0 and state * 512 + symbol not in moves:
                moves[state * 512 + symbol] = new
                own[state].add(symbol)
                state = link[state]
            if state >= 0:
                target = moves[state * 512 + symbol]
                link[new] = target if length[target] == length[state] + 1 else copy(state, symbol, target)
            return new

        ends: dict[int, list[tuple[int, int]]] = {}
        for symbols in self.symbols.values():
            state = 0
            for symbol in symbols:
                state = extend(state, symbol)
        for token, symbols in self.symbols.items():
            state = 0
            for symbol in symbols:
                state = moves[state * 512 + symbol]
            ends.setdefault(state, []).append((len(symbols), token))
        self.moves, self.link, self.length = moves, link, length
        self.ends: list[tuple] = [()] * len(link)
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            mine = tuple(sorted(ends.get(state, ()), reverse=True))
            self.ends[state] = mine + self.ends[link[state]] if mine else self.ends[link[state]]


class Encoder:
    """Encodes words with a vocabulary; lives in a worker process and remembers what it has encoded."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[int, bool] = {}
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")

    @cached_property
    def library(self):
        """The public library's normaliser and splitter, for words beyond ASCII."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.vocabulary.definition)

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        """Ids of one piece: the last token of every prefix, then back from the end."""
        v = self.vocabulary
        moves, link, length, ends, pairs = v.moves, v.link, v.length, v.ends, self.pairs
        last, before = [0] * (len(data) + 1), [0] * (len(data) + 1)
        state = matched = 0
        for at, symbol in enumerate(data, 1):
            if at == len(data):
                symbol += 256
            while (move := moves.get(state * 512 + symbol)) is None:
                state = link[state]
                matched = length[state]
            state, matched = move, matched + 1
            for size, token in ends[state]:
                if size > matched:
                    continue
                start = at - size
                if start:
                    key = last[start] << 32 | token
                    fits = pairs.get(key)
                    if fits is None:
                        fits = pairs[key] = v.joins(last[start], token)
                    if not fits:
                        continue
                last[at], before[at] = token, start
                break
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at = before[at]
        return tuple(reversed(ids))

    def split(self, word: str) -> list[str]:
        """The pieces of a word that are encoded on their own, in normal form."""
        if word.isascii():
            return re.findall(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^\x20\x09-\x0Da-z0-9]+", word.lower())
        library = self.library
        # The splitter's pieces are written in byte characters; offsets give the text.
        text = library.normalizer.normalize_str(word)
        return [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of a run of text without ASCII white space."""
        if "<|" in word and (found := self.special.search(word)):
            return (*self.encode_word(word[:found.start()]), self.vocabulary.special[found[0]],
                    *self.encode_word(word[found.end():]))
        ids: tuple[int, ...] = ()
        for piece in self.split(word):
            known = self.pieces.get(piece)
            if known is None:
                if len(self.pieces) >= CACHE_SIZE:
                    self.pieces.clear()
                if len(self.pairs) >= 4 * CACHE_SIZE:
                    self.pairs.clear()
                known = self.pieces[piece] = self.encode_piece(piece.encode())
            ids += known
        return ids


_encoders: dict[int, Encoder] = {}


def with_tokens(documents: DataFrame, tokenizer_file: str, carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (packed little-endian 32-bit integers) and ``decoded`` of every whole text.

    Ids and decoded text are those that the tokenizers library gives for the
    same file, special tokens in the text included but none added.  Decoding
    joins the tokens with spaces, as the file names no decoder.  Null and empty
    texts have no ids and decode to an empty text.  The file is read where the
    job is started and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: pa.Array) -> list:
        known = shared.value
        encoder = _encoders.get(id(known))
        if encoder is None:
            _encoders.clear()
            encoder = _encoders[id(known)] = Encoder(known)
        words = split_words(texts)
        ids, spelled, tokens = [], [], known.tokens
        for word in words.vocabulary.to_pylist():
            found = encoder.encode_word(word)
            ids.append(np.array(found, "<u4").tobytes())
            spelled.append("".join([tokens[i] + " " for i in found]))
        joined = [pc.binary_join(pa.ListArray.from_arrays(words.starts.astype(np.int32), pa.array(parts, kind).take(words.codes)),
                                 pa.scalar("", kind)) for parts, kind in ((ids, pa.binary()), (spelled, pa.string()))]
        return [joined[0], pc.utf8_slice_codeunits(joined[1], 0, -1)]  # no space after the last token

    return with_text_columns(documents, "token_ids binary, decoded string", compute, carry)
