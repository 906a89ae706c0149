"""Tests for token counts and token files, using the tokenizer library's output on full texts as the reference."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hiretally.llm import plans, tokenizer
from hiretally.llm.token_counts import count_tokens
from hiretally.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    get_executed_plan,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'.,!?#*<|>=aAsté7Σİ̸́😀",
    "<|endoftext|>",
    "'ll",
    "  ",
]


def load_encoder(path):
    return tokenizer.encoder_for(tokenizer.read_tokenizer_file(path))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_ENTRIES", 50)
    path = tokenizer.tokenizer_path(name)
    encoder = load_encoder(path)
    reference = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
            | st.text(max_size=20),
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_full_cache_is_retained_until_miss_rate_is_high(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_ENTRIES", 200)
    encoder = tokenizer.JsonEncoder(tokenizer.read_tokenizer_file(byte_tokenizer))
    cache_misses = []
    original_encode = encoder._library_ids
    monkeypatch.setattr(
        encoder,
        "_library_ids",
        lambda texts: cache_misses.extend(texts) or original_encode(texts),
    )

    def count_cache_misses(word_ids):
        cache_misses.clear()
        encoder.encode_parts(pa.array([f" w{n}".encode() for n in word_ids]))
        return len(cache_misses)

    assert count_cache_misses(range(200)) == 200
    assert count_cache_misses([*range(60), *range(500, 540)]) == 40
    assert count_cache_misses(range(60, 150)) == 0
    assert [
        count_cache_misses(range(1000, 1100)),
        count_cache_misses(range(1000, 1100)),
    ] == [100, 0]


def test_cached_encoder_matches_sentencepiece(piece_tokenizer):
    encoder = load_encoder(piece_tokenizer)
    reference = SentencePieceProcessor(model_file=piece_tokenizer)
    text_strategy = st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, *"   ▁▁ā", "<s>", " the"]), max_size=25
    ).map("".join)

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            text_strategy | st.text(" ▁a", max_size=6) | st.text(max_size=20),
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference.encode, texts))

    assert_ids_match()


def test_sentencepiece_counts_and_token_files_handle_edge_case_rows(
    spark, odd_docs, piece_tokenizer, tmp_path
):
    expected = list(
        zip(
            EDGE_CASE_ROWS,
            reference_token_ids(piece_tokenizer, [text for _, text in EDGE_CASE_ROWS]),
        )
    )
    counts_df = count_tokens(odd_docs, piece_tokenizer).select("doc_id", "n_tokens")
    assert_rows_equal(counts_df, [(doc_id, len(ids)) for (doc_id, _), ids in expected])
    write_token_files(odd_docs, str(tmp_path), piece_tokenizer, end_id=2)
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert_rows_equal(
        [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in actual],
        [(doc_id, (*ids, 2)) for (doc_id, _), ids in expected],
    )


def test_rejects_tokenizer_incompatible_with_whitespace_splitting(byte_tokenizer):
    with open(byte_tokenizer, encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="not supported"):
        tokenizer.JsonEncoder(json.dumps(config))


@pytest.mark.parametrize("options", [{}, {"slot_bits": 2}, {"sample_docs": 0}])
def test_counts_are_independent_of_lookup_table_options(
    odd_docs, byte_tokenizer, options
):
    reference_ids = reference_token_ids(
        byte_tokenizer, [text for _, text in EDGE_CASE_ROWS]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(EDGE_CASE_ROWS, reference_ids)
    ]
    assert_rows_equal(count_tokens(odd_docs, byte_tokenizer, **options), expected)


def test_plan_counts_sample_tokens_without_shuffle(spark, sample_dir, byte_tokenizer):
    docs = plans.read_table(spark, sample_dir, "documents").collect()
    counts_df = plans.document_lengths(spark, sample_dir)
    lengths = map(len, reference_token_ids(byte_tokenizer, [doc.text for doc in docs]))
    assert_rows_equal(
        counts_df,
        [
            (doc.doc_id, len(doc.text.encode()), n, n > 1024)
            for doc, n in zip(docs, lengths)
        ],
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_handles_empty_inputs(spark, no_docs, byte_tokenizer, tmp_path):
    assert count_tokens(no_docs, byte_tokenizer).count() == 0
    write_token_files(no_docs, str(tmp_path), byte_tokenizer, end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_token_files_round_trip_in_doc_id_order(spark, byte_tokenizer, tmp_path):
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, 40)) for n in range(150)]
    output_dir = str(tmp_path / "with space")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            create_documents_df(spark, rows), output_dir, byte_tokenizer, end_id=0
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, (*ids, 0))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(byte_tokenizer, [text for _, text in rows])
        )
    ]
    assert_rows_equal(
        [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in actual],
        expected,
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(list((tmp_path / "with space").glob("*.ids"))) > 1


@pytest.fixture
def token_folder(spark, byte_tokenizer, tmp_path):
    write_token_files(
        create_documents_df(spark, [(n, generate_text(n, 30)) for n in range(300)]),
        str(tmp_path),
        byte_tokenizer,
        end_id=7,
    )
    return tmp_path


def test_document_is_stored_as_one_dictionary_compressed_frame(
    spark, token_folder, byte_tokenizer
):
    expected = np.array(
        [*reference_token_ids(byte_tokenizer, [generate_text(42, 30)])[0], 7]
    )
    (row,) = read_token_files(spark, str(token_folder), "doc_id = 42").collect()
    assert row.ids == expected.astype("<u4").tobytes()

    entry = spark.read.parquet(f"{token_folder}/index").filter("doc_id = 42").first()
    frame = (token_folder / f"part-{entry.shard:05d}.ids").read_bytes()[entry.offset :][
        : entry.size
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (token_folder / "dictionary.zstd").read_bytes()
    )
    assert (
        zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame)
        == expected.astype("<u2").tobytes()
    )
    assert len(frame) < len(zstandard.compress(expected.astype("<u2").tobytes()))


def test_rejects_existing_output_and_mismatched_files(
    spark, token_folder, odd_docs, byte_tokenizer
):
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(token_folder), byte_tokenizer, end_id=0)
    # Deliberately corrupt a shard, then the dictionary.
    shard = next(token_folder.glob("*.ids"))
    shard.write_bytes(bytes(40) + shard.read_bytes()[40:])
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_files(spark, str(token_folder)).collect()
    (token_folder / "dictionary.zstd").write_bytes(b"other")
    with pytest.raises(ValueError, match="manifest"):
        read_token_files(spark, str(token_folder))


def test_stored_sample_checksums_match_reference(spark, sample_dir, byte_tokenizer):
    docs = plans.read_table(spark, sample_dir, "documents").collect()
    encoded_docs = zip(
        docs, reference_token_ids(byte_tokenizer, [doc.text for doc in docs])
    )
    expected = [
        (doc.doc_id, zlib.crc32(np.array([*ids, 0], "<u4")))
        for doc, ids in encoded_docs
    ]
    assert_rows_equal(
        plans.stored_token_ids(spark, sample_dir).select("doc_id", "ids_crc32"),
        expected,
    )
