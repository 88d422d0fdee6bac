"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Whether two neighbouring symbols merge depends only on what follows within a
bounded distance: a merge can be prevented by an earlier one to its right,
that one by a still earlier one, and so on, and ranks only fall along such a
chain.  `sufficient_lookahead` follows these chains over the merge list once.
A token that ends at least so far before the end of what has been read is
final, so a word of any length is encoded in a window of fixed size.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.shared import PieceEncoder

ROUND_TRIP = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """Symbols after the end of any token that can still change it."""
    def length(token: str) -> int:
        return len(token) - len(suffix) * bool(suffix and token.endswith(suffix))

    forms: dict[str, int] = defaultdict(int)    # symbols after a token that decide whether it comes about
    extends: dict[str, int] = defaultdict(int)  # symbols after it that decide whether an earlier merge takes it
    for left, right in merges:
        after = max(forms[right], extends[right])
        made = left + right
        forms[made] = max(forms[made], forms[left] - length(right), after)
        extends[left] = max(extends[left], length(right) + after)
    return max([*forms.values(), *extends.values()], default=0)


class StreamingBpe:
    """Encodes text with a tokenizer definition's own normalizer, splitting
    rule and merge list."""

    def __init__(self, definition: str, room: int = 150_000):
        from tokenizers import Tokenizer
        parsed = json.loads(definition)
        model = parsed["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.window = 2 * self.lookahead + max(map(len, self.vocabulary), default=1)
        library = Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.known: dict[str, bytes] = {}
        self.room = room

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        rank, never = self.rank.get, len(self.rank)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (low := min(ranks)) < never:
            i = ranks.index(low)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), never)
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), never)
        return symbols

    def tokens(self, word: str) -> Iterator[str]:
        """Tokens of one word, each as soon as nothing that follows can change it."""
        at, n = 0, len(word)
        while n - at > self.window:
            final, end = at + self.window - self.lookahead, at
            for token in self.merged(list(word[at:at + self.window])):
                if end + len(token) > final:
                    break
                yield token
                end += len(token)
            at = end
        last = list(word[at:])
        last[-1] += self.suffix
        yield from self.merged(last)

    def word_ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = np.array([self.vocabulary[t] for t in self.tokens(word)], dtype="<u4").tobytes()
            if len(self.known) >= self.room:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.  Special tokens that
        are spelled out in the text count as such."""
        for content, number in self.special.items():
            if content in text:
                parts = text.split(content)
                return np.array([number], "<u4").tobytes().join(map(self.encode, parts))
        return b"".join([self.word_ids(word) for word, _ in self.split(self.normalize(text))]) if text else b""


class TextDecoder:
    """Turns ids into text as they come.  A byte-level definition gives the
    text of the bytes, holding back an unfinished character; one that names no
    decoder gives its tokens' spellings with a space between them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers
        parsed = json.loads(definition)
        library = Tokenizer.from_str(definition)
        n = 1 + max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])])
        names = [library.id_to_token(i) for i in range(n)]
        kind = (parsed.get("decoder") or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no decoding rule for {kind}")
        self.bytewise = kind == "ByteLevel"
        if self.bytewise:
            shown = {pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(b))[0][0]: b
                     for b in range(128)}
            # Characters 128 to 2047 show all bytes that are left but a few that UTF-8 never uses.
            for c in range(128, 2048):
                for symbol, b in zip(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
                                     .pre_tokenize_str(chr(c))[0][0], chr(c).encode()):
                    shown[symbol] = b
            for b in range(0xE0, 0xF5):
                shown.setdefault(chr(b), b)
            self.table = [bytes(shown[s] for s in name) if name is not None and all(s in shown for s in name)
                          else (name or "").encode() for name in names]
        else:
            self.table = names
        self.reset()

    def reset(self) -> None:
        self.begun = False
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        if self.bytewise:
            return self.state.decode(b"".join(map(self.table.__getitem__, ids)))
        text = " ".join(map(self.table.__getitem__, ids))
        if ids and self.begun:
            text = " " + text
        self.begun = self.begun or bool(ids)
        return text

    def finish(self) -> str:
        rest = self.state.decode(b"", final=True) if self.bytewise else ""
        self.reset()
        return rest

    def decode(self, ids: np.ndarray, step: int = 65_536) -> Iterator[str]:
        for at in range(0, len(ids), step):
            yield self.feed(ids[at:at + step].tolist())
        yield self.finish()


def encode_and_decode(documents: DataFrame, definition: str) -> DataFrame:
    """Encode each whole text (null: empty) and decode its ids again; returns
    the number of ids and digests of the ids and of the decoded text.

    One result row per input row, repeated rows and rows without an id
    included; an empty table gives an empty result; columns other than
    `doc_id` and `text` are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def transduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, decoder = StreamingBpe(shared.value), TextDecoder(shared.value)
        encoder = PieceEncoder(lambda pieces: (np.frombuffer(bpe.encode(p), "<u4") for p in pieces))
        for batch in batches:
            counts, ids_sums, text_sums = [], [], []
            for ids in encoder(batch.column("text")):
                text_sum = hashlib.sha256()
                for part in decoder.decode(np.frombuffer(ids, "<u4")):
                    text_sum.update(part.encode())
                counts.append(len(ids) // 4)
                ids_sums.append(hashlib.sha256(ids).hexdigest())
                text_sums.append(text_sum.hexdigest())
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()),
                                   pa.array(text_sums, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(transduce, ROUND_TRIP))
