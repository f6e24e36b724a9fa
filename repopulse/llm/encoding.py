"""Subword encoding of whole texts, with each distinct word encoded once.

The vocabularies used here never merge across the start of a run of white space,
so a text splits there into pieces that encode independently. Words repeat, hence
a bounded table of encoded pieces replaces most of the encoding work.
"""

import json
import re
from functools import lru_cache, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: Pieces a worker keeps before it starts the table afresh; about 40 MB.
MAX_PIECES = 180_000
#: Longer pieces are encoded but not kept, so odd texts can't fill the memory.
MAX_KEPT_CHARS = 40

_PIECES = re.compile(r"\s*\S+|\s+").findall
#: White space on whose extent regex engines disagree: texts that hold any are encoded in one piece.
_UNUSUAL_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0 ᠎ -​    　﻿]").search
#: One word of Latin letters: always a single unit for the merges, and already in composed form.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_PROBES = ["Hello", " hello", "naïve", " ÉTUDE", "straße", "x", " interwovenly"]
#: Letters, digits and punctuation that are in composed form and keep their kind in lower case.
_PLAIN_PIECE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+").fullmatch
#: The same after common white space, and how byte-level vocabularies split such pieces into words.
_SPACED_PIECE = re.compile(r"[ \t\r\n]*[!-~À-ÖØ-öø-ÿ]+").fullmatch
_SPACED_WORDS = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-zÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+"
).findall
_SPACED_PROBES = [" it's,", "\nThe", "\n\n \t12ab", "  ($$$)'LL", " don't've!?", " é'", "x''s"]
_PIECE_PROBES = ["it's", "'LL", "(naïve),", "ÉTUDE-12.5!?", "a1b22", "don't've", "__x__"]


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes texts exactly as the vocabulary file's own tokenizer does.

    Special strings inside a text count as special tokens unless ``plain`` is set.
    No tokens are added, and nothing is truncated or padded.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain
        self._known: dict[str, list[int]] = {}
        self._letters = _byte_letters()
        self._model = self.tokenizer.model
        self._ids = list(range(self.tokenizer.get_vocab_size()))  # one object per id, shared by all pieces
        whole = lambda text: self._whole([text])[0]
        self._drops_space = whole(" a\n b ") == whole("a b") == whole("a") + whole("b")
        self._lowers = whole("AB") == whole("ab")
        self._direct = all(self._word(w) == whole(w) for w in _PROBES)
        self._words = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self._written = pa.array(self._words, pa.string())
        self._encoded: dict[str, bytes] = {"": b""}  # token ids of pieces and words, as the bytes of 32-bit numbers
        self._parts = self._word_pattern()
        if self._parts and not all(self._by_words(p) == np.array(whole(p), np.int32).tobytes() for p in _PIECE_PROBES):
            self._parts = None
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts that hold any of these are encoded in one piece.
        self._unsplittable = ["\x0b", "\x0c", *(t.lower() if self._lowers else t for t in specials)]
        self._special = re.compile("|".join(map(re.escape, specials)) or "(?!)").search
        self._byte_words = self._splits_like_bytes() and all(self._of_words(p) == whole(p) for p in _SPACED_PROBES)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> list[int]:
        """Merge one plain word directly, without the general preparation of a text."""
        if self._drops_space:
            word = word.strip()
        if self._lowers:
            word = word.lower()
        return [self._ids[t.id] for t in self._model.tokenize(word.encode().decode("latin-1").translate(self._letters))]

    def _split(self, text: str) -> list[str]:
        if _UNUSUAL_SPACE(text):
            return [text]
        return text.split() if self._drops_space else _PIECES(text)

    def encode_batch(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; a null text has none."""
        return [list(chain.from_iterable(map(self._known.__getitem__, p))) for p in self._pieces(texts)]

    def count_batch(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        return [sum(map(len, map(self._known.__getitem__, p))) for p in self._pieces(texts)]

    def _pieces(self, texts: list[str | None]):
        """The pieces of each text in turn, all of them in the table while they are used."""
        known = self._known
        for text in texts:
            pieces = self._split(text or "")
            missing = [p for p in pieces if p not in known]
            odd, split = [], []
            for p in missing:
                if self._direct and _PLAIN_WORD(p):
                    known[p] = self._word(p)
                elif self._byte_words and _SPACED_PIECE(p) and not self._special(p):
                    known[p] = self._of_words(p)
                    split.append(p)
                else:
                    odd.append(p)
            if odd:
                known.update(zip(odd, self._whole(odd)))
            yield pieces
            for p in chain(odd, split):
                if len(p) > MAX_KEPT_CHARS:
                    known.pop(p, None)
            if len(known) > MAX_PIECES:
                known.clear()

    def _splits_like_bytes(self) -> bool:
        """Does the vocabulary split unchanged texts by the usual rule of byte-level vocabularies?"""
        parts = json.loads(self.tokenizer.to_str())
        rule = parts["pre_tokenizer"] or {}
        usual = rule.get("type") == "ByteLevel" and rule.get("use_regex") and not rule.get("add_prefix_space")
        return bool(self._direct and not self._drops_space and parts["normalizer"] is None and usual)

    def _of_words(self, piece: str) -> list[int]:
        """Token ids of a plain piece with its white space, each of its words looked up or merged directly."""
        known, out = self._known, []
        for word in _SPACED_WORDS(piece):
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= MAX_KEPT_CHARS:
                    known[word] = ids
            out += ids
        return out

    def _word_pattern(self):
        """The vocabulary's own rule for splitting a text into words, if it is a pattern."""
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}
        patterns = [s["pattern"].get("Regex") for s in steps.get("pretokenizers", [steps]) if s.get("type") == "Split"]
        return regex.compile(patterns[0]).findall if self._direct and self._drops_space and len(patterns) == 1 and patterns[0] else None

    def _by_words(self, piece: str) -> bytes:
        """Token ids of a plain piece, each of its words looked up or merged directly."""
        known, out = self._encoded, []
        for word in self._parts(piece.lower() if self._lowers else piece):
            ids = known.get(word)
            if ids is None:
                ids = known[word] = np.array(self._word(word), np.int32).tobytes()
            out.append(ids)
        return b"".join(out)

    def _of_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of pieces without white space."""
        known = self._encoded
        if len(known) > MAX_PIECES:  # the oldest half goes
            for key in list(islice(known, len(known) // 2)):
                del known[key]
            known[""] = b""
        found = list(map(known.get, pieces))
        odd = []
        for i, ids in enumerate(found):
            if ids is None:
                piece = pieces[i]
                if self._parts and _PLAIN_PIECE(piece):
                    ids = found[i] = self._by_words(piece)
                    if len(piece) <= MAX_KEPT_CHARS:
                        known[piece] = ids
                else:
                    odd.append(i)
        for i, ids in zip(odd, self._whole([pieces[i] for i in odd])):
            found[i] = np.array(ids, np.int32).tobytes()
        return found

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text of a string column; a null text has none.

        Where white space doesn't matter to the vocabulary, each distinct piece of the column is looked up once.
        """
        if not self._drops_space:
            return pa.array(self.encode_batch(texts.to_pylist()), pa.list_(pa.int32()))
        texts = pc.fill_null(texts, "")
        lowered = pc.ascii_lower(texts) if self._lowers else texts
        whole = reduce(pc.or_, [pc.match_substring(lowered, x) for x in self._unsplittable])
        pieces = pc.ascii_split_whitespace(pc.if_else(whole, "", lowered))
        coded = pieces.flatten().dictionary_encode()
        found = self._of_pieces(coded.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
        sizes = np.diff(ends)[coded.indices.to_numpy()]
        ends = np.append(0, np.cumsum(sizes))[pieces.offsets.to_numpy()]
        out = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(coded.indices).flatten())
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if len(at):
            rows = np.arange(len(out))
            rows[at] = len(out) + np.arange(len(at))
            out = pa.concat_arrays([out, pa.array(self._whole(texts.take(pa.array(at)).to_pylist()), out.type)]).take(pa.array(rows))
        return out

    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        """The texts that the tokenizer gives back for a column of token ids."""
        if self.tokenizer.decoder is None:
            written = pa.ListArray.from_arrays(ids.offsets, self._written.take(ids.values))
            return pc.binary_join(written, " ")
        return pa.array(self.decode_batch(ids.to_pylist()), pa.string())

    def encode(self, text: str | None) -> list[int]:
        return self.encode_batch([text])[0]

    def decode_batch(self, ids: list[list[int]]) -> list[str]:
        """The texts that the tokenizer gives back, special tokens included."""
        if self.tokenizer.decoder is None:  # then it joins the tokens as they are written
            return [" ".join(map(self._words.__getitem__, x)) for x in ids]
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=4)
def encoder(path: str, plain: bool = False) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return PieceEncoder(path, plain)
