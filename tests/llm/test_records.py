import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_encode,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, configured, get_data_dir
from tillhouse.llm import queries, records, tokenizer
from tillhouse.llm.records import read_index, read_records, read_shuffled, write_records
from tillhouse.llm.settings import get_training_vocabulary
from tillhouse.llm.tokenizer import Vocabulary, encode_documents, resolve_tokenizer_path

ROWS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)]


def expected_records(rows, vocabulary):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1] or ""))
    encoded = reference_encode(vocabulary, (text for _, text in rows))
    starts = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    return [
        (row[0], ids, len(ids) // 4, start)
        for row, ids, start in zip(rows, encoded, starts)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_with_small_word_cache(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 3_000)
    monkeypatch.setattr(tokenizer, "_BATCH_BYTES", 300)
    vocabulary = Vocabulary(resolve_tokenizer_path(name), 7)
    rows = EDGE_CASE_ROWS + ROWS
    expected = [record[:2] for record in expected_records(rows, vocabulary)]
    assert to_multiset(
        encode_documents(documents(spark, rows), vocabulary)
    ) == to_multiset(expected)


def test_per_word_encoding_matches_reference_on_random_edge_case_strings():
    rng = random.Random(0)
    vocabulary = get_training_vocabulary()
    fragments = [
        *"aSsé1.,.,'!  \n\x85\xa0\u0301Σİ",
        "'s",
        "'re",
        "<|endoftext|>",
        "e.g.",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    encoder = tokenizer._Encoder(Path(vocabulary.path).read_text(encoding="utf-8"))
    assert encoder._is_wordwise
    for batch in (pa.array(texts)[:2_000], pa.array(texts)[2_000:], pa.array([""])):
        actual = tokenizer._append_end_id(encoder.encode(batch), vocabulary.end_id)
        assert actual.to_pylist() == reference_encode(vocabulary, batch.to_pylist())


# U+0130 lowercases to a letter plus a combining mark, so one word can yield several end-of-word tokens.
@pytest.mark.parametrize("letters", ["abeSTßéΣ日ᄀ", "abeSTßéΣ日ᄀİ"])
def test_alphabetic_words_are_split_at_correct_boundaries(letters):
    rng = random.Random(1)
    vocabulary = get_training_vocabulary()
    words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(3_000)]
    encoder = tokenizer._Encoder(Path(vocabulary.path).read_text(encoding="utf-8"))
    assert encoder._is_word_end is not None
    actual = tokenizer._append_end_id(
        encoder.encode(pa.array(words)), vocabulary.end_id
    )
    assert actual.to_pylist() == reference_encode(vocabulary, words)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, end_id):
    vocabulary = Vocabulary(get_training_vocabulary().path, end_id)
    path = tmp_path / "with space"
    write_records(
        documents(spark, EDGE_CASE_ROWS), str(path), vocabulary, file_bytes=500
    )
    assert len(list(path.glob("*.rec"))) > 3
    assert to_multiset(read_records(spark, str(path))) == to_multiset(
        expected_records(EDGE_CASE_ROWS, vocabulary)
    )


@pytest.mark.parametrize("hot_id", [None, 30])
def test_skewed_id_is_written_in_order_by_multiple_tasks(spark, tmp_path, hot_id):
    rows = ROWS + [(hot_id, generate_text(seed, 40)) for seed in range(100, 340)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_records(documents(spark, rows), str(tmp_path), get_training_vocabulary())
    assert (
        max(pq.read_table(tmp_path / "manifest")["n_records"].to_pylist())
        < len(rows) / 4
    )
    expected = expected_records(rows, get_training_vocabulary())
    assert to_multiset(read_records(spark, str(tmp_path))) == to_multiset(expected)


@pytest.mark.parametrize("endings", [1, 480], ids=["equal texts", "equal openings"])
def test_skewed_id_with_shared_text_prefix_is_written_by_multiple_tasks(
    spark, tmp_path, endings
):
    rows = ROWS + [(30, f"{generate_text(0, 40)} {n % endings}") for n in range(480)]
    docs = documents(spark, rows)
    vocabulary = get_training_vocabulary()
    repartitioned_path = tmp_path / "spread"
    coalesced_path = tmp_path / "gathered"
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_records(docs.repartition(12), str(repartitioned_path), vocabulary)
    write_records(docs.coalesce(1), str(coalesced_path), vocabulary)
    assert (
        max(pq.read_table(repartitioned_path / "manifest")["n_records"].to_pylist())
        < len(rows) / 3
    )

    actual = read_records(spark, str(repartitioned_path)).orderBy("start").collect()
    expected = expected_records(rows, vocabulary)
    assert [record.doc_id for record in actual] == [record[0] for record in expected]
    assert to_multiset(record[:3] for record in actual) == to_multiset(
        record[:3] for record in expected
    )
    assert to_multiset(read_records(spark, str(coalesced_path))) == to_multiset(actual)


def test_empty_input_writes_empty_dataset_that_is_not_overwritten(spark, tmp_path):
    write_records(documents(spark, []), str(tmp_path), get_training_vocabulary())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_records(documents(spark, ROWS), str(tmp_path), get_training_vocabulary())
    assert read_records(spark, str(tmp_path)).isEmpty()


def test_record_framing_matches_spec_and_corruption_is_detected(spark, tmp_path):
    def compute_masked_crc(data):
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack("<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32)

    write_records(documents(spark, [(5, "")]), str(tmp_path), get_training_vocabulary())
    (record_file,) = tmp_path.glob("*.rec")
    length = struct.pack("<Q", 12)
    payload = struct.pack("<qBBH", 5, 1, 2, 2)
    record = length + compute_masked_crc(length) + payload + compute_masked_crc(payload)
    assert record_file.read_bytes() == record
    assert to_multiset(read_index(spark, str(tmp_path))) == to_multiset(
        [(0, record_file.stem, 0, len(record))]
    )

    for offset in range(len(record)):
        bit_flipped = (
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        )
        for corrupted in (bit_flipped, record[:offset]):
            with pytest.raises(records.CorruptRecordError):
                records._decode_record(corrupted, "test")
    record_file.write_bytes(record[:-1])
    with pytest.raises(Exception, match="damaged record"):
        read_records(spark, str(tmp_path)).collect()


def test_shuffled_reads_are_permutations_determined_only_by_seed(spark, tmp_path):
    large_files_path = str(tmp_path / "one")
    small_files_path = str(tmp_path / "many")
    write_records(documents(spark, ROWS), large_files_path, get_training_vocabulary())
    write_records(
        documents(spark, ROWS),
        small_files_path,
        get_training_vocabulary(),
        file_bytes=900,
    )
    seed_1_rows = read_shuffled(spark, small_files_path, 1).collect()
    seed_2_rows = read_shuffled(spark, small_files_path, 2).collect()
    assert (
        read_shuffled(spark, large_files_path, 1).collect()
        == seed_1_rows
        != seed_2_rows
    )
    expected = [
        record[:2] for record in expected_records(ROWS, get_training_vocabulary())
    ]
    assert to_multiset(seed_1_rows) == to_multiset(seed_2_rows) == to_multiset(expected)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    original_write_file = records._write_file

    def fail_first_attempt(*args):
        result = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return result

    monkeypatch.setattr(records, "_write_file", fail_first_attempt)
    write_records(documents(spark, ROWS), str(tmp_path), get_training_vocabulary())
    manifest_file_count = spark.read.parquet(str(tmp_path / "manifest")).count()
    assert len(list(tmp_path.glob("*.rec"))) == 2 * manifest_file_count
    expected = expected_records(ROWS, get_training_vocabulary())
    assert to_multiset(read_records(spark, str(tmp_path))) == to_multiset(expected)


def test_query_returns_one_record_per_document(spark):
    data_dir = get_data_dir("sf0.01")
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.token_records(spark, data_dir)) == to_multiset(
        (doc_id, start, n_tokens, zlib.crc32(ids))
        for doc_id, ids, n_tokens, start in expected_records(
            rows, get_training_vocabulary()
        )
    )
