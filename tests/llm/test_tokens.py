"""Token files, streaming encoding and packing against the tokenizers library."""

from __future__ import annotations

import functools
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
from samples import ODD_TEXTS, prose, table, with_clashing_names
from tokenizers import Tokenizer

from roadpulse.llm.bpe import StreamingBpe, TextDecoder, encode_and_decode
from roadpulse.llm.packing import PackingPlan, pack
from roadpulse.llm.shared import PieceEncoder, library_encoder
from roadpulse.llm.token_store import SEQUENCE_LENGTH, open_store, read_documents, write_sequences

TEXTS = [*ODD_TEXTS, *(prose(k, 40 * k) for k in range(1, 40)), "It's  the year's end,   isn't it? 12345 <|endoftext|> after",
         "<|startoftext|>", " leading and trailing ", "ab" * 4000 + "c", "\x00\x7f� ok", "İstanbul ǅ ﬁ ½",
         "it's, we'll. I'VE! a\n\nb\n c \n\td.\n e", "x<|endoftext|>. y<|startoftext|>,z <|endoftext|", "á. b.\u0301 c,\u0338 !\u0338 a-b/c:d;e?f)*"]
ROWS = [(3 * k + 1, text) for k, text in enumerate(TEXTS)]


@functools.cache
def library_of(definition: str) -> Tokenizer:
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    return library


def ids_of(definition: str, text: str | None, *end: int) -> np.ndarray:
    library = library_of(definition)
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, *end], "<u4")


def test_files_hold_every_document_in_order(spark, word_definition, tmp_path):
    documents = with_clashing_names(table(spark, ROWS)).repartition(4)
    manifest = write_sequences(documents, word_definition, str(tmp_path))
    got = {r.doc_id: r for r in read_documents(manifest, str(tmp_path)).collect()}
    start = 0
    for doc_id, text in ROWS:
        ids = ids_of(word_definition, text, 1)
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_sequences_are_read_without_a_copy(spark, word_definition, tmp_path):
    manifest = write_sequences(table(spark, ROWS), word_definition, str(tmp_path)).collect()
    store, root = open_store(str(tmp_path))
    with pa.memory_map(f"{root}/{manifest[0].path}.arrows") as source:
        before = pa.total_allocated_bytes()
        batch = next(iter(pa.ipc.open_stream(source)))
        assert batch.schema.field("ids").type == pa.list_(pa.uint16(), SEQUENCE_LENGTH)
        assert len(batch.column("mask")[0]) == SEQUENCE_LENGTH
        assert pa.total_allocated_bytes() - before < SEQUENCE_LENGTH


def test_streaming_encoding_is_the_library_s(spark, word_definition):
    library = Tokenizer.from_str(word_definition)
    got = {r.doc_id: r for r in encode_and_decode(with_clashing_names(table(spark, ROWS)), word_definition).collect()}
    for doc_id, text in ROWS:
        ids = ids_of(word_definition, text)
        decoded = library.decode(ids.tolist(), skip_special_tokens=False)
        assert got[doc_id].n_tokens == len(ids), text
        assert got[doc_id].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_bytes_decode_to_the_text_in_any_steps(byte_definition):
    library, decoder = Tokenizer.from_str(byte_definition), TextDecoder(byte_definition)
    for text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids[:20_000]
        want = library.decode(ids, skip_special_tokens=False)
        for step in (1, 3, 1000):
            assert "".join(decoder.decode(np.array(ids, "<u4"), step)) == want


def test_a_long_word_needs_no_more_than_the_lookahead(word_definition):
    bpe = StreamingBpe(word_definition)
    letters = random.Random(5)
    for _ in range(20):
        word = "".join(letters.choice("abcdehinorst") for _ in range(5 * bpe.window))
        whole = bpe.merged([*word[:-1], word[-1] + bpe.suffix])
        assert list(bpe.tokens(word)) == whole


def test_packed_pieces_fill_their_sequences_without_gaps(spark, byte_definition):
    capacity = 256
    got = pack(with_clashing_names(table(spark, [*ROWS, ROWS[20]])), byte_definition, capacity=capacity).collect()
    sequences: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    for doc_id, text in ROWS:
        ids = ids_of(byte_definition, text, 2)
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        if doc_id == ROWS[20][0]:
            assert own[0::2] and [r.start for r in own[0::2]] == [r.start for r in own[1::2]]  # the row came twice
            own = own[0::2]
        assert [r.piece for r in own] == list(range(-(-len(ids) // capacity)))
        assert all(r.length == capacity for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)


def test_plans_come_near_instances_that_fit_exactly():
    pick = random.Random(1)
    for _ in range(20):
        counts: dict[int, int] = {}
        n = pick.randrange(1, 300)
        for _ in range(n):
            room = 1024
            while room:
                size = pick.randrange(1, room + 1) if pick.random() < 0.8 else room
                counts[size] = counts.get(size, 0) + 1
                room -= size
        plan = PackingPlan(dict(counts), 1024)
        assert n <= plan.n_sequences <= 1.02 * n + 1
        assert {k: v for k, v in plan.taken.items() if v} == counts
    assert PackingPlan({}, 1024).n_sequences == 0
    assert PackingPlan({600: 50, 424: 50, 1024: 3}, 1024).n_sequences == 53


def test_pieces_join_to_the_encoding_of_the_whole_text(word_definition, byte_definition):
    spaces = ["a  b", "a  b c", "x 　 y", "a  b", " lead", "trail ", "end　", " ", "café au lait", "…  … a", "tab\t x", "a\x1f b"]
    texts = [None, "", *spaces, prose(1, 500), " ".join(spaces), prose(1, 500)]
    for definition in (word_definition, byte_definition):
        library = library_of(definition)
        encoder = library_encoder(definition)
        for _ in range(2):  # the second time from memory
            for text, ids in zip(texts, encoder(pa.array(texts)), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_a_word_is_encoded_once_whatever_follows_it(word_definition):
    asked = []

    def encode(pieces):
        asked.extend(pieces)
        return [[1]] * len(pieces)

    encoder = PieceEncoder(encode)
    for _ in range(2):
        list(encoder(pa.array(["A word, a word. A word\nand a word!"])))
    assert asked.count(" word") == 1 and len(asked) == len(set(asked)) and not any("word" in p for p in asked if p != " word")
    assert library_encoder(word_definition) is library_encoder(word_definition)  # later tasks of a worker know its words
