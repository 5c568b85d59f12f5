"""Stored token planes and packed sequences against plain encoding of whole texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesrecon.llm.bitplanes import (
    from_planes, pack_chunks, read_chunk, read_token_planes, to_planes, write_token_planes)
from salesrecon.llm.packing import best_fit, least_sequences, pack_documents, token_pieces
from salesrecon.plans.publish import new_run
from salesrecon.session import shared_folder
from tests.llm.conftest import DOCS

# Made-up texts that are hard to encode piece by piece.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a  b\n c\t\td ", "it's  they'll 'S", "x<|endoftext|> y <|startoftext|>",
    "tab\x1cgroup\x1funit !\x1c?", "café CAFÉ ΣΑΣ", "no break　wide   em",
    "́ starts with an accent", "word " * 5000, "\U0001f600 emoji‍", "a\r\nb\rc", "\x85next",
    "BELED\u0130YES\u0130. \u0130!", "D\u0130YARBAKIR'DA (\u0130L)",
]


def plain_ids(path, texts, end_id):
    encode = Tokenizer.from_file(path).encode
    return [[*encode(t or "", add_special_tokens=False).ids, end_id] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def stored(spark, docs, path, bits=False):
    folder = new_run(f"{shared_folder(spark)}/tests")
    write_token_planes(docs, folder, path, 2, bits)
    return read_token_planes(spark, folder)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_give_back_the_ids(bits):
    ids = np.array([0, 1, 2**32 - 1, 49407, 256, 65536] * 7 + [5], "<u4")
    assert from_planes(to_planes(ids, bits), len(ids)).tolist() == ids.tolist()


def test_any_chunk_is_read_by_the_index():
    ids = np.arange(150_000, dtype="<u4")
    index, body = pack_chunks(ids, bits=False)
    assert [c["n_ids"] for c in index] == [65536, 65536, 18928]
    assert read_chunk(index, body, 1).tolist() == list(range(65536, 131072))
    assert len(body) < ids.nbytes / 3


@pytest.mark.parametrize("bits", [False, True])
def test_odd_texts_round_trip(spark, tokenizers_dir, bits):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = [(k * 3, t) for k, t in enumerate(ODD_TEXTS)]
    got = stored(spark, spark.createDataFrame(rows[::-1], DOCS), path, bits).orderBy("doc_id").collect()
    wanted = plain_ids(path, ODD_TEXTS, 2)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == wanted
    assert [r.start for r in got] == np.cumsum([0, *map(len, wanted)])[:-1].tolist()


def test_stored_documents_match_plain_encoding(spark, documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = sorted(documents.select("doc_id", "text").collect(), key=lambda r: r.doc_id)
    ids = plain_ids(path, [r.text for r in rows], 2)
    starts = np.cumsum([0, *map(len, ids)])
    got = sorted(stored(spark, documents, path).drop("ids").collect())
    assert got == [(r.doc_id, int(s), len(x), crc(x)) for r, s, x in zip(rows, starts, ids)]


def test_no_documents(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    none = spark.createDataFrame([], DOCS)
    assert stored(spark, none, path).count() == 0
    assert pack_documents(none, path, 0).count() == 0


def check_packing(rows, docs, path, size):
    ids = {r.doc_id: x for r, x in zip(docs, plain_ids(path, [r.text for r in docs], 0))}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert np.frombuffer(r.ids, "<u4").tolist() == own
        assert r.ids_crc32 == crc(own)
    assert by_doc.keys() == ids.keys()
    for doc_id, own in by_doc.items():
        own.sort(key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert sum(r.length for r in own) == len(ids[doc_id])
        assert len(own) == -(-len(ids[doc_id]) // size)
        assert all(r.length == size for r in own[1:])
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert sum(r.length for r in own) <= size
    return len(by_sequence), least_sequences(np.array([r.length for r in rows]), size)


@pytest.mark.parametrize("group_pieces", [200_000, 60])
def test_every_piece_is_packed_once(documents, tokenizers_dir, group_pieces):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = pack_documents(documents, path, 0, group_pieces=group_pieces).collect()
    used, bound = check_packing(rows, documents.select("doc_id", "text").collect(), path, 2048)
    # A certified group may leave part of one sequence empty.
    groups = -(-len(rows) // group_pieces)
    assert bound <= used <= bound + groups


def test_odd_texts_are_packed(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOCS)
    used, bound = check_packing(pack_documents(docs, path, 0, 64).collect(), docs.collect(), path, 64)
    assert used == bound


def test_repeated_rows_are_packed_each(spark, tokenizers_dir):
    docs = spark.createDataFrame([(None, "same")] * 5, DOCS)
    rows = pack_documents(docs, os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 0).collect()
    assert sorted(r.offset for r in rows) == [0, 2, 4, 6, 8]


def test_exact_multiples_are_cut_into_full_pieces(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "a" + " a" * 62), (2, "a" + " a" * 63)], DOCS)
    rows = sorted(token_pieces(docs, path, 0, 32).select("doc_id", "length").collect())
    assert rows == [(1, 32), (1, 32), (2, 1), (2, 32), (2, 32)]


def test_bound_and_best_fit_on_known_cases():
    assert least_sequences(np.array([6, 6, 6]), 10) == 3       # no two fit together
    assert least_sequences(np.array([5, 5, 5, 5]), 10) == 2
    assert least_sequences(np.array([9, 1, 8, 2]), 10) == 2
    assert least_sequences(np.array([], int), 10) == 0
    where, offset, free = best_fit(np.array([2, 8, 1, 9]), 10)
    assert free.tolist() == [0, 0] and where[0] == where[1] and where[2] == where[3]
    assert offset.tolist() == [8, 0, 9, 0]
