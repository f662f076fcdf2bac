"""Encode and decode text with a word-level BPE vocabulary, computing shared word prefixes once.

The distinct words of a slice of documents form a trie. A depth-first walk gives
each prefix its last token. That is enough: a sequence of tokens is the encoding of
its text exactly if each pair of neighbours is the encoding of theirs. So the last
token of a prefix is the one that fits after the last token of the shorter prefix
before it, and the encoding of a word is read back from its end.
"""

from __future__ import annotations

import json
import os
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailflow.llm import texts

#: What a worker may keep for later slices and tasks: bytes of encoded pieces, in each of two generations, and
#: numbers of states, fitting pairs and merges.
KEPT_BYTES, KEPT_STEPS = 60 << 20, 200_000
#: What Python needs for an entry besides its text and ids.
ENTRY_BYTES = 140

#: Texts of only these characters are lower-cased and split here, with the tokenizer's own pattern.
#: Unicode versions agree on them, and they don't change in normalisation. Others go through the library.
_PLAIN = regex.compile(r"[\t\n\r -~¡-¬®-ȳ‐-―‘-‟…€]*+")
_END = "\n"  # stands for the end-of-word mark; byte symbols never include it


def _byte_symbols() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary of byte-level BPE."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(rest)}


class WordBpe:
    """Encoder for a tokenizer definition whose words end with a mark and whose merges stay within words."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        mark = spec["model"]["end_of_word_suffix"]
        ended = lambda token: token[: -len(mark)] + _END if token.endswith(mark) else token
        vocabulary = spec["model"]["vocab"]
        self.library = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (vocabulary | self.special).items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.names}
        self.tokens = {ended(t): i for t, i in vocabulary.items() if t not in self.special}
        self.starts = {t[:k] for t in self.tokens for k in range(1, len(t) + 1)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(ended(a), ended(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.to_symbols = _byte_symbols()
        self.to_bytes = {s: b for b, s in self.to_symbols.items()}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0
        self._forget_steps()

    def _forget_steps(self) -> None:
        self.made: dict[str, tuple[int, str, str]] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.states: dict[str, tuple[str, list[str]]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the symbols of a short piece pair by pair, lowest rank and leftmost first."""
        parts = list(text)
        if text[-1] == _END and len(text) > 1:
            parts[-2:] = [text[-2:]]
        self.made.setdefault(text, (-1, "", ""))
        while len(parts) > 1:
            rank, k = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            if len(parts) == 2:
                self.made[text] = (rank, *parts)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _making(self, token: str) -> tuple[int, str, str]:
        """The rank of the merge that makes a token, and its two halves; -1 for a single symbol."""
        if token not in self.made:
            self.merged(token)
        return self.made[token]

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens are the encoding of their joint text.

        Their halves are taken apart again, last merge first. The tokens don't fit if
        the pieces that touch at some time would have merged with each other before
        either merged with its own half.
        """
        left_until = right_until = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_made, right_made = self._making(left), self._making(right)
            if left_made[0] < 0 and right_made[0] < 0:
                return True
            if left_made[0] > right_made[0]:
                left_until, left = left_made[0], left_made[2]
            else:
                right_until, right = right_made[0], right_made[1]

    def _state(self, text: str) -> tuple[str, list[str]]:
        """The longest end of `text` that starts a token, and the tokens that `text` ends with, longest first."""
        state = next((text[k:] for k in range(len(text)) if text[k:] in self.starts), "")
        ends = (state[k:] for k in range(len(state)))
        found = self.states[text] = state, [t for t in ends if t in self.tokens and self.merged(t) == [t]]
        return found

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """The token ids of each word, by a walk through the trie of all of them in sorted order."""
        spelled = sorted(
            (w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.to_symbols), w) for w in words
        )
        tokens, fitting, states = self.tokens, self.fitting, self.states
        # For the prefix of each length on the way down: its last token, and the state that finds the next ones.
        last, state = [""], [""]
        before, out = "", {}
        for symbols, word in spelled:
            if len(states) + len(fitting) + len(self.made) > KEPT_STEPS:
                self._forget_steps()
                fitting, states = self.fitting, self.states
            size = len(symbols)
            shared, most = 0, min(len(last), size) - 1
            while shared < most and symbols[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], state[shared + 1 :]
            for end in range(shared + 1, size + 1):
                text = state[-1] + symbols[end - 1] + _END * (end == size)
                now, candidates = states.get(text) or self._state(text)
                for token in candidates:
                    start = end - len(token) + (end == size)
                    if start == 0:
                        break
                    pair = last[start], token
                    fit = fitting.get(pair)
                    if fit is None:
                        fit = fitting[pair] = self.fits(*pair)
                    if fit:
                        break
                last.append(token)
                state.append(now)
            ids, end = [tokens[last[size]]], size + 1 - len(last[size])
            while end:
                ids.append(tokens[last[end]])
                end -= len(last[end])
            ids.reverse()
            out[word] = ids
            del last[size:], state[size:]  # the last symbol carries the end mark, so no other word shares it
            before = symbols
        return out

    def split(self, text: str) -> list[str]:
        """The text in pieces that are encoded alone: between blanks if it is plain, else words and special tokens."""
        if _PLAIN.fullmatch(text) and "<|" not in text:
            return text.lower().split()
        parts = self.specials.split(text) if self.specials else [text]
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._split_by_library(part))]

    def _split_by_library(self, text: str) -> list[str]:
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [piece.translate(self.to_bytes).encode("latin-1").decode() for piece, _ in pieces]

    def _learn(self, pieces: set[str]) -> None:
        """Have the encodings of all these pieces in `known`.

        Once `known` is full it becomes the older generation, and the one before is
        dropped. Pieces still in use move on from there, so frequent ones are never lost.
        """
        if self.known_bytes > KEPT_BYTES:
            self.known, self.older, self.known_bytes = {}, self.known, 0
        new = pieces.difference(self.known)
        learnt = {p: self.older[p] for p in new.intersection(self.older)}
        words = {p: [p] if p in self.special else self.pattern.findall(p) for p in new.difference(learnt)}
        ids = self.encode_words(set().union(*words.values()).difference(self.special))
        ids.update((t, [i]) for t, i in self.special.items())
        packed = {w: b"".join([self.packed[i] for i in own]) for w, own in ids.items()}
        learnt.update((p, b"".join([packed[w] for w in own])) for p, own in words.items())
        self.known.update(learnt)
        self.known_bytes += ENTRY_BYTES * len(learnt) + sum(map(len, learnt)) + sum(map(len, learnt.values()))

    def encode(self, rows: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian 32-bit integers."""
        split = [self.split(text) for text in rows]
        self._learn(set().union(*split))
        known = self.known
        return [b"".join([known[p] for p in own]) for own in split]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for: the tokens as the vocabulary spells them, special ones too."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()])


@cache
def _encoder(definition: str) -> WordBpe:
    return WordBpe(definition)


def _encode(definition: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    encoder = _encoder(definition)
    ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
    columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with its token ids and the text they decode to.

    `ids` holds little-endian unsigned 32-bit integers. Special strings inside a text
    are special tokens; none are added. A null or empty text has no ids and decodes to
    an empty text. Repeated rows are encoded one by one; other columns are ignored.
    """
    work = partial(_encode, Path(tokenizer_file).read_text(encoding="utf-8"))
    return texts.map_texts(docs, work, "doc_id long, ids binary, decoded string", doc_id=docs["doc_id"].cast("long"), text=docs["text"])


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return encode(texts.documents(spark, folder), tokenizer_path(tokenizers)).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
