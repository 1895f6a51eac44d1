"""Check tokenization, sequence packing and token shards against full-text encoding by the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from lossbook.llm import queries, tokenizing
from lossbook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    pack_in_order,
    place,
)
from lossbook.llm.token_shards import Shard, TokenShards
from lossbook.llm.tokenizing import encode, tokenizer_file
from lossbook.llm.wavelet import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("tokenizers_at_hand")

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,!'$*<|aZé×İΣßǅ7漢😀́ \u0085 \x00\x1c",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def encode_whole_texts(path: str, texts, end_id: int) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def encode_by_fragment(path: str, texts) -> list[list[int]]:
    ids, bounds = encode(pa.array(texts), path, 0)
    return [text_tokens.tolist() for text_tokens in np.split(ids, bounds[1:-1])]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_gapless(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_fragment_encoding_matches_full_text_encoding_under_cache_eviction(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5000)
    rng, path = random.Random(0), tokenizer_file(name)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    actual = [
        ids
        for start in range(0, len(texts), 500)
        for ids in encode_by_fragment(path, texts[start : start + 500])
    ]
    assert actual == encode_whole_texts(path, texts, 0)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    path = str(tmp_path / "prefixing.json")
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path)
    assert encode_by_fragment(path, ["one, two three"]) == encode_whole_texts(
        path, ["one, two three"], 0
    )


def test_placement_uses_best_fit_decreasing():
    sequence_ids, offsets = place(np.array([70, 60, 55, 40, 35, 30, 10]), 100)
    assert list(zip(sequence_ids, offsets)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 60),
        (2, 55),
        (0, 70),
        (2, 90),
    ]
    with pytest.raises(ValueError, match="between 1 and 100"):
        place(np.array([101]), 100)


@given(st.lists(st.integers(1, 60), max_size=60))
def test_placement_matches_brute_force_best_fit(lengths):
    sequence_lengths, expected = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        candidates = [
            seq_id
            for seq_id, used in enumerate(sequence_lengths)
            if used + lengths[piece] <= 60
        ]
        seq_id = max(
            candidates,
            key=lambda seq_id: (sequence_lengths[seq_id], -seq_id),
            default=len(sequence_lengths),
        )
        sequence_lengths += [0] * (seq_id == len(sequence_lengths))
        expected[piece] = seq_id, sequence_lengths[seq_id]
        sequence_lengths[seq_id] += lengths[piece]
    assert dict(enumerate(zip(*place(np.array(lengths, int), 60)))) == expected


def test_sequences_follow_storage_order_without_shuffle(spark, tmp_path):
    # Later files are larger, so Spark reads them first.
    rng = random.Random(0)
    path = str(tmp_path / "ordered")
    texts = [random_text(rng, i // 10) for i in range(400)]
    docs = make_corpus(spark, [(-i, text) for i, text in enumerate(texts)]).withColumn(
        "_metadata", F.lit(0)
    )
    sorted_df = docs.repartitionByRange(4, F.desc("doc_id")).sortWithinPartitions(
        F.desc("doc_id")
    )
    sorted_df.write.parquet(path)
    ids = encode_whole_texts(tokenizer_file(WORDS), texts, 1)
    doc_offsets = np.cumsum([0, *map(len, ids)])

    for input_df in (spark.read.parquet(path), sorted_df):
        packed_df = pack_in_order(
            input_df, tokenizer_file(WORDS), end_id=1, capacity=64, pool_tokens=500
        )
        assert "partitioning" not in physical_plan(packed_df)
        layout = sorted(
            packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
        )
        token_count = 0
        for piece in layout:
            assert piece.ids == as_bytes(ids[-piece.doc_id][piece.start :][:64])
            assert abs(
                doc_offsets[-piece.doc_id] + piece.start - token_count
            ) < 500 + max(map(len, ids))
            token_count += piece.length
        assert (
            token_count == doc_offsets[-1]
            and assert_gapless(layout, 64) < 1.2 * token_count / 64
        )


def test_packed_sequences_preserve_all_tokens_of_every_row(spark):
    rng = random.Random(1)
    path = tokenizer_file(WORDS)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng, rng.randrange(60)) for _ in range(600)),
            ]
        ),
        (None, "a"),
        (3, "x"),
    ]
    pieces_df = tokenize_and_split(
        make_corpus(spark, rows).withColumn("length", F.lit("clash")),
        path,
        end_id=1,
        capacity=128,
    )
    packed_df = pack(
        pieces_df.withColumn("offset", F.lit("clash")), 128, pieces_per_pool=400
    )
    layout = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    actual = [
        (
            p.doc_id,
            p.start,
            sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)],
        )
        for p in layout
    ]
    expected = [
        (doc_id, start, as_bytes(ids[start : start + 128]))
        for (doc_id, _), ids in zip(
            rows, encode_whole_texts(path, [text for _, text in rows], 1)
        )
        for start in range(0, len(ids), 128)
    ]
    assert Counter(actual) == Counter(expected)
    assert (
        assert_gapless(layout, 128)
        <= 1.02 * sum(piece.length for piece in layout) / 128
    )


@given(
    st.lists(st.integers(0, 12) | st.integers(0, 70_000), min_size=1, max_size=700),
    st.data(),
)
@settings(max_examples=60, deadline=None)
def test_wavelet_matrix_queries_match_list_operations(ids, data):
    original = WaveletMatrix.build(np.array(ids))
    matrix = WaveletMatrix.from_bytes(original.alphabet, original.to_bytes(), len(ids))
    assert (
        matrix.decode().tolist() == matrix.access(np.arange(len(ids))).tolist() == ids
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    for token in (ids[0], ids[-1], 5, 80_000):
        assert matrix.count(token, start, stop) == ids[start:stop].count(token)
        assert matrix.find(token).tolist() == [
            pos for pos, value in enumerate(ids) if value == token
        ]


@pytest.mark.parametrize("length", [256, 65_536, 200_001])
def test_wavelet_matrix_handles_block_boundaries_and_large_alphabets(length):
    ids = np.random.default_rng(2).integers(0, 100_000, length)
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.decode(), ids) and np.array_equal(
        matrix.access(np.arange(length)), ids
    )
    assert np.array_equal(matrix.find(ids[-1]), np.flatnonzero(ids == ids[-1]))


def test_shards_return_documents_tokens_counts_and_occurrences(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    path = tokenizer_file(BYTES)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 50) for _ in range(200))]
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    docs = make_corpus(spark, rows).withColumn("part", F.lit("clash"))
    shards = TokenShards.write(
        docs, str(tmp_path / "shards"), path, end_id=0, shard_tokens=2000
    )

    expected = encode_whole_texts(path, [text for _, text in rows], 0)
    stream = sum(expected, [])
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    expected_docs = [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    assert (
        list(map(tuple, shards.documents().orderBy("start").collect())) == expected_docs
    )
    assert dict(shards.tokens(60_000, 66_000).collect()) == dict(
        enumerate(stream[60_000:66_000], 60_000)
    )
    token = expected[-1][3]
    assert dict(shards.counts([token, 50_000]).collect()) == {
        token: stream.count(token),
        50_000: 0,
    }
    expected_occurrences = [
        (s + pos, row[0], pos)
        for row, s, ids in zip(rows, starts, expected)
        for pos, t in enumerate(ids)
        if t == token
    ]
    assert (
        sorted(map(tuple, shards.occurrences(token).collect())) == expected_occurrences
    )

    files = sorted((tmp_path / "shards").glob("*.parquet"))
    assert len(files) > 8
    assert (
        np.concatenate(
            [Shard.of(pq.read_table(file)).tokens.decode() for file in files]
        ).tolist()
        == stream
    )


def test_empty_corpus_produces_no_pieces_or_documents(spark, tmp_path):
    docs = make_corpus(spark, [])
    path = tokenizer_file(BYTES)
    assert pack(tokenize_and_split(docs, path, end_id=1)).isEmpty()
    assert (
        TokenShards.write(docs, str(tmp_path / "shards"), path, end_id=0)
        .documents()
        .isEmpty()
    )


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    stored = queries.write_token_shards(spark, sample_dir).orderBy("start").collect()
    encoded = zip(
        docs["doc_id"], encode_whole_texts(tokenizer_file(BYTES), docs["text"], 0)
    )
    assert [(row.doc_id, row.ids_crc32) for row in stored] == [
        (doc_id, zlib.crc32(as_bytes(ids))) for doc_id, ids in encoded
    ]

    layout = queries.pack_documents(spark, sample_dir).collect()
    assert {(piece.doc_id, piece.piece): piece.ids_crc32 for piece in layout} == {
        (doc_id, start // 4096): zlib.crc32(as_bytes(ids[start : start + 4096]))
        for doc_id, ids in zip(
            docs["doc_id"], encode_whole_texts(tokenizer_file(WORDS), docs["text"], 1)
        )
        for start in range(0, len(ids), 4096)
    }
    assert (
        assert_gapless(layout, 4096) <= sum(piece.length for piece in layout) / 4096 + 2
    )


def test_writing_shards_to_same_directory_is_idempotent(spark, tmp_path):
    make_corpus(spark, [(1, "kaki"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_df, second_df = (
        queries.write_token_shards(spark, str(tmp_path), output_dir=str(tmp_path))
        for _ in range(2)
    )
    assert (
        sorted(first_df.collect()) == sorted(second_df.collect())
        and first_df.count() == 2
    )
