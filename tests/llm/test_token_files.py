"""Round-trip tests for Stream VByte encoding and token files."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallyhouse.llm import queries, stream_vbyte
from tallyhouse.llm.pieces import tokenizer_path
from tallyhouse.llm.token_files import read_blocks, read_token_files, write_token_files
from tests import support
from tests.llm import made_up

TOKENIZER = "byte_bpe_50k.json"


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 256, 65536, 2**32 - 1, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "01 00 01 00 00 01 ff ff ff ff ff"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_stored_ids_match_reference_tokenizer_in_document_order(spark, tmp_path, name):
    rows = made_up.build_rows_with_edge_cases(
        made_up.generate_near_duplicate_texts(1, 80) + ["Long text, again.\n" * 20_000]
    )
    docs = made_up.frame(spark, rows).withColumn("ids", lit(0))
    output_dir = str(tmp_path / "a b")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            write_token_files(
                docs, output_dir, tokenizer_path(name), end_id=70_000
            ).count()
            > 4
        )
    (tmp_path / "a b/shards/000001-left-by-a-lost-executor.svb").write_bytes(b"SVB1")
    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    start = 0
    rows.sort(key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode()))
    for (doc_id, text), actual in zip(rows, stored_rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        assert tuple(actual) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_frequent_tokens_use_one_byte_and_corruption_is_detected(spark, tmp_path):
    documents = made_up.table([(2, " informants gazed" * 2000), (1, None)])
    data_dir = made_up.write_input_tables(tmp_path, documents=documents)
    ids = np.array([50254, 50255] * 2000 + [2], "<u4")
    expected = [(1, 0, 1, zlib.crc32(ids[-1:])), (2, 1, 4001, zlib.crc32(ids))]
    support.assert_same_rows(
        queries.stored_tokens(spark, data_dir, f"{tmp_path}/out"), expected
    )

    shard = max(
        (tmp_path / "out/shards").iterdir(), key=lambda path: path.stat().st_size
    )
    assert shard.stat().st_size < 1.3 * len(ids)
    # Write a copy of the shard with its last byte corrupted.
    (tmp_path / "damaged.svb").write_bytes(shard.read_bytes()[:-1] + b"\x01")
    with pytest.raises(ValueError, match="damaged"):
        list(read_blocks(f"file:{tmp_path}/damaged.svb"))


def test_empty_input_round_trip_returns_no_rows(spark, tmp_path):
    write_token_files(
        made_up.frame(spark, []), f"{tmp_path}/out", tokenizer_path(TOKENIZER), 2
    )
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
