import base64
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from spindle.llm.byte_pairs import RANK_FILE, BytePairCodec, PerfectHash, encode_and_decode
from spindle.llm.piece_store import MERGED_AT_ONCE, PieceStore
from spindle.llm.pieces import classes
from spindle.llm.text_arrays import chunks, mix
from spindle.llm.token_files import TOKENIZER_FILE, read_token_files, seek_table, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["'", "s", "ll", "re", " ", "  ", "\n", "\t", "a", "é", "1", "²", "!", "😀", "　", "\x85",
         " ", "漢", "the", " of", "<|endoftext|>", "x" * 40]


def odd_texts(n=400):
    pick = random.Random(5)
    return [None, "", " ", "word " * 20_000, "same text", "same text",
            *("".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(n))]


def test_perfect_hash_fills_every_slot_and_rejects_other_keys():
    keys = mix(np.arange(5000, dtype=np.uint64))
    index = PerfectHash(keys)
    assert index.find(keys).tolist() == list(range(5000))
    assert (index.find(mix(np.arange(5000, 9000, dtype=np.uint64))) == -1).all()


def test_encoding_equals_tiktoken_and_decodes_to_the_text(texts):
    path = os.path.join(FOLDER, RANK_FILE)
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(path, "rb"))}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = list(enumerate(odd_texts()))
    got = {r.doc_id: r for r in encode_and_decode(texts(rows), BytePairCodec.from_rank_file(path)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = np.array(expected.encode_ordinary(text or ""), "<u4")
        assert got[i].n_tokens == len(ids)
        assert bytes(got[i].ids) == ids.tobytes()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.fixture
def tokenizer():
    with open(os.path.join(FOLDER, TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_all_documents_in_order(spark, texts, tokenizer, tmp_path):
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    rows = list(zip(random.Random(1).sample(range(-500, 5000), 406), odd_texts()))
    rows += [(rows[8][0], rows[8][1]), (None, "no id")]
    write_token_files(texts(rows), str(tmp_path / "ids"), tokenizer, file_text_bytes=20_000)
    got = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    some = read_token_files(spark, str(tmp_path / "ids"), [rows[0][0], rows[9][0]]).collect()
    assert {r.doc_id: r.start for r in some} == {r.doc_id: r.start for r in got
                                                 if r.doc_id in (rows[0][0], rows[9][0])}


def test_token_files_are_plain_zstandard_and_checked(spark, texts, tokenizer, tmp_path):
    write_token_files(texts([(1, "one two"), (2, "three")]), str(tmp_path / "ids"), tokenizer)
    file = next((tmp_path / "ids").glob("part-*"))
    content = file.read_bytes()
    table, starts, width = seek_table(content)
    whole = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert len(whole) == width * table["n_tokens"].sum()
    table = bytearray(content)
    table[starts[1] + 8] ^= 255
    for crc in file.parent.glob(".part-*.crc"):
        crc.unlink()
    file.write_bytes(table)
    with pytest.raises(Exception, match="damaged|corrupt|checksum|decompress"):
        read_token_files(spark, str(tmp_path / "ids")).collect()


def test_empty_table(spark, texts, tokenizer, tmp_path):
    write_token_files(texts([]), str(tmp_path / "ids"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0
    codec = BytePairCodec([bytes([i]) for i in range(256)])
    assert encode_and_decode(texts([]), codec).count() == 0


def test_files_past_part_99999_stay_in_order(spark, texts, tokenizer, tmp_path):
    write_token_files(texts([(i, "some words " * i) for i in range(40)]), str(tmp_path / "few"), tokenizer, file_text_bytes=2000)
    files = sorted((tmp_path / "few").glob("part-*"))
    assert len(files) > 3
    (tmp_path / "many").mkdir()
    for number, file in enumerate(files, 99_998):
        (tmp_path / "many" / f"part-{number:05}-x.txt").write_bytes(file.read_bytes())
    few, many = (sorted(map(tuple, read_token_files(spark, str(tmp_path / name)).collect())) for name in ("few", "many"))
    assert few == many


def test_workers_merge_new_pieces_a_few_at_a_time():
    sizes = []

    def merge(found, _):
        sizes.append(len(found))
        return [list(piece) for piece in found]

    store = PieceStore(merge)
    texts = [" ".join(f"w{i}" for i in range(k, k + 5000)) for k in (0, 2500, 0)]
    for chunk in chunks(pa.array(texts), max_bytes=1):
        ids, offsets = store.encode(chunk)
        assert bytes(ids.tolist()).decode() == texts[chunk.row] and offsets.tolist() == [0, len(ids)]
    assert max(sizes) <= MERGED_AT_ONCE and sum(sizes) == len(store.keys)


def test_character_classes_need_little_memory():
    tracemalloc.start()
    table = classes.__wrapped__()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [table[ord(c)] for c in "!\u3000\u00e4\u0663"] == [0, 1, 2, 3]
    assert peak < 30 << 20
