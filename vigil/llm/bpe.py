"""Byte-level BPE encoding by a prefix-sharing trie, and decoding.

The BPE encoding of a prefix is that of a shorter prefix plus one last token.  So every
node of a trie of words needs to keep only its last token, and words that share a prefix
share its states.  The distinct words of a batch are sorted, which lays their trie out in
depth-first order: the states of the current path are a stack, cut back to the part that
the next word shares and extended by what is new.

A last token fits behind a shorter prefix when BPE would not merge across the border
between it and that prefix's own last token.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.text import map_arrow, slices

#: How byte-level BPE splits a text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space between white space on both sides, where a text can't be cut at its spaces.
UNSAFE_SPACE = re.compile(r"\s (?:\s|$)")
#: Distinct pieces of text whose tokens a task keeps; beyond that it goes on with those of its latest texts.
KEPT_PIECES = 200_000
#: Pairs of tokens of which a task remembers whether they fit together; texts share most of them.
KEPT_PAIRS = 500_000
#: Bytes of text split into pieces at a time; the pieces take many times the memory of the text.
ENCODED_BYTES = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files of byte-level BPE."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merge ranks of a ``tokenizers`` JSON file of a byte-level BPE model."""

    def __init__(self, definition: str):
        data, letters = json.loads(definition), byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {to_bytes(token): i for token, i in data["model"]["vocab"].items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.ids = {token: i for token, i in ids.items() if i not in self.special.values()}
        self.packed = {i: (array("i", [i]).tobytes(), len(token)) for token, i in self.ids.items()}
        self.starts = {token[:k] for token in self.ids for k in range(len(token) + 1)}
        self.suffixes: list[bytes] = [b""]
        self.numbers: dict[bytes, int] = {b"": 0}
        self.steps: dict[int, int] = {}
        self.endings: list[tuple[tuple[int, int], ...]] = [()]
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = (self.ids[to_bytes(p)] for p in (pair if isinstance(pair, list) else pair.split(" ")))
            self.rank[left, right] = rank
            self.parts.setdefault(self.ids[self.tokens[left] + self.tokens[right]], (left, right, rank))
        self.fits: dict[int, bool] = {}
        self.edges: tuple[dict[int, list[tuple[int, float]]], ...] = ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one end while ``token`` is built, and the rank that absorbs each."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge = self.edges[side][token] = [(token, float("inf"))]
            while token in self.parts:
                rank = self.parts[token][2]
                token = self.parts[token][side]
                edge.append((token, rank))
        return edge

    def border_holds(self, left: int, right: int) -> bool:
        """True when BPE keeps the two tokens apart: no merge across the border comes first."""
        ranks, edge = self.rank, self._edge(right, 0)
        for x, until_x in self._edge(left, 1):
            for y, until_y in edge:
                rank = ranks.get((x, y))
                if rank is not None and rank < until_x and rank <= until_y:
                    return False
        return True

    def _step(self, state: int, byte: int) -> int:
        """The state after one more byte: the longest end of the text that starts a token."""
        suffix = self.suffixes[state] + bytes([byte])
        while suffix not in self.starts:
            suffix = suffix[1:]
        if suffix not in self.numbers:
            self.numbers[suffix] = len(self.suffixes)
            self.suffixes.append(suffix)
            ends = (suffix[k:] for k in range(len(suffix)))
            self.endings.append(tuple((self.ids[end], len(end)) for end in ends if end in self.ids))
        self.steps[state << 8 | byte] = self.numbers[suffix]
        return self.numbers[suffix]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Token ids (as 32-bit numbers) of distinct words, each shared prefix worked out once."""
        steps, endings, fits, tokens = self.steps, self.endings, self.fits, self.packed
        encoded: dict[bytes, bytes] = {}
        path, last, states = b"", [], [0]
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared:], states[shared + 1:]
            state = states[-1]
            for end, byte in enumerate(word[shared:], shared):
                try:
                    state = steps[state << 8 | byte]
                except KeyError:
                    state = self._step(state, byte)
                states.append(state)
                for token, size in endings[state]:
                    if size > end:
                        break
                    pair = last[end - size] << 20 | token
                    held = fits.get(pair)
                    if held is None:
                        held = fits[pair] = self.border_holds(pair >> 20, token)
                    if held:
                        break
                last.append(token)
            path, end, found = word, len(word), []
            while end:
                packed, size = tokens[last[end - 1]]
                found.append(packed)
                end -= size
            found.reverse()
            encoded[word] = b"".join(found)
        return encoded


class Encoder:
    """Encodes texts in batches, keeping the tokens of pieces already seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(SPLIT).findall
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")") if vocabulary.special else None
        self._start_over()

    def _start_over(self) -> None:
        self.kept: dict[str, bytes] = {" " + token: array("i", [i]).tobytes() for token, i in self.vocabulary.special.items()}
        self.known: dict[bytes, bytes] = {}
        if len(self.vocabulary.fits) > KEPT_PAIRS:
            self.vocabulary.fits.clear()

    def _pieces(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own.

        A part without a leading space stands for a space and that part, so that splitting
        at spaces gives the parts as they are; all others are written behind a space.
        """
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [p for k, part in enumerate(parts) for p in ([" " + part] if k % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if UNSAFE_SPACE.search(text):
            return [" " + word for word in self.words(text)]
        parts = text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    def _words(self, piece: str) -> list[bytes]:
        """The words of a piece from ``_pieces``."""
        return [word.encode() for word in self.words(piece[1:] if piece[:1] == " " else " " + piece)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        pieces = [self._pieces(text) for text in texts]
        distinct = set(chain.from_iterable(pieces))
        if len(self.kept) > KEPT_PIECES:
            common = {piece: self.kept[piece] for piece in distinct if piece in self.kept}
            self._start_over()
            self.kept.update(common)
        kept, known = self.kept, self.known
        new = distinct - kept.keys()
        # Most pieces are made of letters only, and each of these is a word itself.
        single = {p: b" " + p.encode() for p in new if p.isalpha()}
        several = {p: self._words(p) for p in new if p not in single}
        known.update(self.vocabulary.encode_words({*single.values(), *chain.from_iterable(several.values())} - known.keys()))
        kept.update(zip(single, map(known.__getitem__, single.values())))
        for piece, words in several.items():
            kept[piece] = b"".join(map(known.__getitem__, words))
        return [np.frombuffer(b"".join(map(kept.__getitem__, p)), np.int32) for p in pieces]


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read on the driver; tasks get its content, not its path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values) if values else np.empty(0, np.int32), pa.int32()))


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of every whole text.

    The result equals the tokenizer's own encoding without special tokens around the text;
    a special token's string inside a text becomes that token.  Null and empty texts give no
    ids; repeated rows are encoded alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches, 1, ENCODED_BYTES):
            encoder = encoder or Encoder(Vocabulary(shared.value))
            ids = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(ids)], [id_col, "ids"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    return map_arrow(rows, run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` with ``text``, the text that the token ids stand for.

    Bytes that are not valid UTF-8 become replacement characters; null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = None
        for whole in batches:
            if tokens is None:
                known = Vocabulary(shared.value).tokens
                tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.large_binary())
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                flat = tokens.take(batch.column(1).flatten())
                if flat.null_count:
                    raise KeyError("a token id is not in the vocabulary")
                # The bytes of the tokens lie one after the other, so a text is a stretch of them.
                borders = np.concatenate([[0], np.cumsum(pc.binary_length(flat).to_numpy())])
                ends = borders[np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy())].tolist()
                joined = (flat.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
                texts = [joined[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [id_col, "ids", "text"])

    rows = encoded.select(id_col, "ids")
    return map_arrow(rows, run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids array<int>, text string")
