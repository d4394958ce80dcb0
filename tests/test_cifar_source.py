"""The binary image scan on small made-up files: layout, splitting, partial records and empty files."""

from __future__ import annotations

import pytest

from tessella.sources.cifar import read_cifar


def test_one_record_by_hand(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(bytes([0x07, 0x00, 0xFF, 0x80, 0x7F, 0x01, 0x02]))
    row = read_cifar(spark, str(tmp_path), height=1, width=2, channels=3).first()
    assert row["label"] == 7
    assert row["image"]["data"] == [0, 128, 1, 255, 127, 2]


def test_split_across_partitions_and_files(spark, tmp_path):
    def rec(lab, v):
        return bytes([lab] + [v] * 12)  # made-up 2x2x3 record

    (tmp_path / "x.bin").write_bytes(b"".join(rec(i % 10, 200 + i) for i in range(7)))
    (tmp_path / "y.bin").write_bytes(b"".join(rec(9, i) for i in range(3)))
    (tmp_path / "empty.bin").write_bytes(b"")
    df = read_cifar(spark, str(tmp_path), height=2, width=2, channels=3, records_per_partition=3)
    rows = sorted(df.collect(), key=lambda r: r["id"])
    assert df.rdd.getNumPartitions() == 4
    assert [r["id"] for r in rows] == list(range(10))
    assert [(r["file_name"], r["record_no"]) for r in rows][:8] == [("x.bin", i) for i in range(7)] + [("y.bin", 0)]
    assert rows[6]["image"]["data"] == [206.0] * 12


def test_partial_record(spark, tmp_path):
    (tmp_path / "p.bin").write_bytes(bytes([1] * 13) + bytes([2] * 5))
    with pytest.raises(Exception):
        read_cifar(spark, str(tmp_path), height=2, width=2, channels=3).collect()
    got = read_cifar(spark, str(tmp_path), height=2, width=2, channels=3, allow_partial="true").collect()
    assert len(got) == 1
