import struct
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oplens.llm import token_files as tf

WORDS = st.sampled_from(["a", "the", " ", "  ", "\n", " \n", "it's", "né", "<|endoftext|>", "123", "!!", " ", "　x",
                         "𝒳", "\t", "re.\nTo", "\x1c", "\x85", ""])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(WORDS, st.text(max_size=6)), max_size=12), st.sampled_from([" ", "", "  "]))
def test_encoder_gives_the_tokenizers_ids(parts, joiner):
    text = joiner.join(parts).encode("utf-8", "ignore").decode()
    path = tf.tokenizer_path()
    want = plain(path).encode(text, add_special_tokens=False).ids
    got = tf.encoder(path)(text)
    assert list(struct.unpack(f"<{len(got) // 4}I", got)) == want


def test_tokenizers_that_split_otherwise_encode_texts_whole():
    path = tf.tokenizer_path("word_bpe_49k.json")
    for text in ("Hello,  World 123's", "a\n\nB", ""):
        want = plain(path).encode(text, add_special_tokens=False).ids
        assert tf.encoder(path)(text) == struct.pack(f"<{len(want)}I", *want)


def plain(path, known={}):
    if path not in known:
        known[path] = Tokenizer.from_file(path)
    return known[path]


TEXTS = [(5, "hello  world", 1), (2, None, 2), (9, "a b c " * 90000, 3), (-4, "", 4), (7, "twice", 5), (7, "twice", 6), (None, "no id", 7),
         (11, "last one", 8)]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string, start int")


def test_round_trip_in_ascending_order(spark, docs, work_dir):
    path = tf.tokenizer_path()
    got = sorted(tf.token_table(spark, docs, f"{work_dir}/t", path).collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text, _) in zip(got, sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = plain(path).encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        at += len(ids)


def test_single_documents_frames_and_damage(spark, docs, work_dir, tmp_path):
    files = tf.write(docs, f"{work_dir}/t", tf.tokenizer_path())
    assert {r.doc_id for r in tf.read(files, [7, 11, 1000]).collect()} == {7, 11}
    path = files.first().path
    store, name = tf.located(path)
    raw = store.open_input_file(name).read()
    everything = b"".join(t for *_, t in tf.read_documents(path))
    # Any zstandard program reads the frames one after the other and skips the tables.
    assert zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read() == everything
    broken = tmp_path / "broken"
    broken.write_bytes(raw[:20] + bytes([raw[20] ^ 1]) + raw[21:])  # damaged for the test
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(tf.read_documents(str(broken)))


def test_empty_table(spark, work_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert tf.token_table(spark, none, f"{work_dir}/t", tf.tokenizer_path()).count() == 0
