"""Test token records against the reference tokenizer and an independent reader of the format."""

import itertools
import random
import struct
import zlib
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deedflow.llm import framing, queries, records
from deedflow.llm.records import TokenRecords
from deedflow.llm.tokens import Encoder
from tests.llm.support import documents


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def scan_frames(data: bytes):
    """Yield the token IDs of each frame by scanning sequentially, without the index."""

    def masked_crc32(chunk: bytes) -> int:
        crc = zlib.crc32(chunk)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    while data:
        length, checksum = struct.unpack_from("<QI", data)
        payload, payload_checksum = struct.unpack_from(f"<{length}sI", data, 12)
        assert (checksum, payload_checksum) == (
            masked_crc32(data[:8]),
            masked_crc32(payload),
        )
        yield [token for (token,) in struct.iter_unpack("<H", payload[10:])]
        data = data[16 + length :]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    rng = random.Random(11)
    tokenizer_file = f"{tokenizer_dir}/{name}"
    fragments = [*" \n\t\x0b\x1c\x85\xa0\x00.,!'<Σİ\u0301J\u030c7😀"]
    fragments += ["'s", "Thé", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)]
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"))
    batches = [[""], [" "], texts[:2000], texts[2000:]]
    actual = [
        ids.tolist() for batch in batches for ids in encoder.encode(pa.array(batch))
    ]
    assert actual == reference_token_ids(tokenizer_file, ["", " ", *texts])


def test_unpack_rejects_corrupted_and_truncated_records():
    record = framing.pack(-5, np.array([1, 70_000]))
    doc_id, ids = framing.unpack(record)
    assert (doc_id, ids.tolist()) == (-5, [1, 70_000])
    for offset in range(len(record)):
        # Flip one bit to simulate corruption.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(ValueError):
                framing.unpack(corrupted)


def test_records_round_trip_in_file_order_and_shuffled_order(
    spark, tokenizer_dir, tmp_path
):
    tokenizer_file = f"{tokenizer_dir}/word_bpe_49k.json"
    path = tmp_path / "token set"
    rows = [(-3, None), (-2, ""), (-1, "long text " * 100_000), *[(0, "again")] * 30]
    rows += [(n, f"Text number {n}.") for n in range(1, 60)] + [(None, "no id")]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(session, random.Random(12).sample(rows, len(rows)))
    dataset = TokenRecords.write(docs, str(path), tokenizer_file, end_id=1)

    sequences = [
        [*ids, 1]
        for ids in reference_token_ids(tokenizer_file, [text for _, text in rows])
    ]
    files = sorted((path / "data").iterdir())
    assert len(files) > 1
    assert [
        ids for part in files for ids in scan_frames(part.read_bytes())
    ] == sequences

    offsets = [0, *itertools.accumulate(map(len, sequences))]
    expected = [(n, offsets[n], rows[n][0], ids) for n, ids in enumerate(sequences)]
    shuffled = dataset.read(dataset.shuffled(seed=1)).collect()
    assert sorted(shuffled) == expected != shuffled
    assert [row.record for row in shuffled] == [
        r.record for r in dataset.shuffled(1).collect()
    ]

    with pytest.raises(FileExistsError):
        TokenRecords.write(docs, str(path), tokenizer_file, end_id=1)
    # Drop the last byte to simulate a truncated file.
    files[0].write_bytes(files[0].read_bytes()[:-1])
    with pytest.raises(Exception, match="does not have the length"):
        dataset.read().collect()


def test_aborted_task_attempt_leaves_no_partial_file(
    tokenizer_dir, tmp_path, monkeypatch
):
    tokenizer_file = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = SimpleNamespace(
        value={"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    task_context = SimpleNamespace(
        partitionId=lambda: 3, taskAttemptId=itertools.count().__next__
    )
    monkeypatch.setattr(
        records, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    batches = [pa.record_batch({"doc_id": [n], "text": ["text"]}) for n in range(2)]

    aborted_attempt = records._write_shard(
        batches, tmp_path.as_uri(), tokenizer, end_id=1
    )
    next(aborted_attempt)
    assert [path.name for path in tmp_path.iterdir()] == [".attempt-0"]
    aborted_attempt.close()
    assert not list(tmp_path.iterdir())

    list(records._write_shard(batches, tmp_path.as_uri(), tokenizer, end_id=1))
    (shard,) = tmp_path.glob("part-*")
    assert list(scan_frames(shard.read_bytes())) == [
        [*ids, 1] for ids in reference_token_ids(tokenizer_file, ["text"] * 2)
    ]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    assert (
        queries.write_and_audit(documents(spark, []), str(tmp_path / "set")).collect()
        == []
    )


def test_query_round_trips_every_document(
    spark, given_dir, given_documents, tokenizer_dir
):
    docs = sorted(given_documents, key=lambda doc: doc["doc_id"])
    sequences = reference_token_ids(
        f"{tokenizer_dir}/word_bpe_49k.json", [doc["text"] for doc in docs]
    )
    expected, offset = [], 0
    for doc, ids in zip(docs, sequences, strict=True):
        checksum = zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 1))
        expected.append((doc["doc_id"], offset, len(ids) + 1, checksum))
        offset += len(ids) + 1
    assert sorted(queries.token_records(spark, given_dir).collect()) == expected
