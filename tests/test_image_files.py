"""Binary image files: what is written, scanned, trained on and taken in equals the record table."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from tests.helpers import valid_records
from tessella.plans import image_files
from tessella.plans.pixels import linear_pixels
from tessella.plans.records import decode_image_records
from tessella.session import new_work_dir
from tessella.sources.cifar import CifarWriter, read_cifar, write_cifar


def plain_files(folder: str, per_file: int) -> list[tuple]:
    t = valid_records(folder)
    out = []
    for split, rows in t.groupby("split"):
        rows = sorted(rows.itertuples(), key=lambda r: hashlib.md5(f"42:{r.record_id}".encode()).hexdigest())
        for k in range(0, len(rows), per_file):
            data = b"".join(r.payload for r in rows[k : k + per_file])
            out.append((split, k // per_file, len(data) // 3073, len(data), hashlib.md5(data).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("which,per_file", [("small", 1000), ("small", 17), ("odd", 3)])
def test_shuffled_files(spark, which, per_file, request):
    folder = request.getfixturevalue(which)
    assert sorted(map(tuple, image_files.shuffled_image_files(spark, folder, per_file).collect())) == plain_files(folder, per_file)


def test_an_existing_folder_is_left_unchanged(spark):
    path = new_work_dir(spark, "images")
    rows = spark.createDataFrame([("a/1.bin", b"xy"), ("a/1.bin", b"z"), ("b/2.bin", b"w")], "file_name string, payload binary").coalesce(1)
    write_cifar(rows, path)
    with pytest.raises(FileExistsError):
        write_cifar(rows, path)
    root = path.removeprefix("file:")
    found = {os.path.relpath(os.path.join(d, f), root): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(root) for f in names}
    assert found == {"a/1.bin": b"xyz", "b/2.bin": b"w"}


def test_repeated_and_failed_attempts_leave_no_file(tmp_path):
    import pyarrow as pa

    def batches(fail: bool = False):
        yield pa.RecordBatch.from_pydict({"file_name": ["a.bin", "a.bin"], "payload": [bytes([1] * 13), bytes([2] * 13)]})
        if fail:
            raise RuntimeError("lost")

    writer = CifarWriter(str(tmp_path / "images"))
    writer.write(batches())  # an attempt whose result never counts
    with pytest.raises(RuntimeError):
        writer.write(batches(fail=True))
    counted = writer.write(batches())
    writer.commit([counted, None])
    assert [p.name for p in (tmp_path / "images").rglob("*")] == ["a.bin"]
    assert len((tmp_path / "images" / "a.bin").read_bytes()) == 26
    twice = CifarWriter(str(tmp_path / "others"))
    with pytest.raises(ValueError):
        twice.commit([twice.write(batches()), twice.write(batches())])
    assert not list((tmp_path / "others").rglob("*"))


@pytest.mark.parametrize("per_file", [65_536, 20])
def test_scan_equals_the_decoded_records(spark, small, per_file):
    scanned = image_files.cifar_scan(spark, small, per_file).collect()
    decoded = decode_image_records(spark, small).collect()
    assert len(scanned) == len(decoded) and sorted(r["id"] for r in scanned) == list(range(len(scanned)))
    for name in {r["file_name"] for r in decoded}:
        a = sorted((r for r in scanned if r["file_name"] == name), key=lambda r: r["record_no"])
        b = sorted((r for r in decoded if r["file_name"] == name), key=lambda r: r["record_no"])
        assert [r["record_no"] for r in a] == list(range(len(b)))
        assert [(r["label"], r["image"]["data"]) for r in a] == [(r["label"], r["image"]["data"]) for r in b]


def test_training_from_files_equals_training_from_the_table(spark, small):
    assert sorted(image_files.train_from_image_files(spark, small).collect()) == sorted(linear_pixels(spark, small).collect())


@pytest.mark.parametrize("arrivals", [1, 3])
def test_arriving_files_are_taken_in_once(spark, small, arrivals):
    got = image_files.stream_image_files(spark, small, arrivals).collect()
    want = decode_image_records(spark, small).collect()

    def rows(found):
        return Counter((r["split"], r["label"], tuple(r["image"]["data"])) for r in found)

    assert rows(got) == rows(want)


def test_a_restart_reads_only_new_files(spark, tmp_path):
    def add(name: str, *labels: int):
        (tmp_path / "files/train").mkdir(parents=True, exist_ok=True)
        (tmp_path / "files/train" / name).write_bytes(b"".join(bytes([label]) + bytes(3072) for label in labels))

    paths = [str(tmp_path / p) for p in ("files", "table", "checkpoint")]
    add("a.bin", 1, 2)
    add("empty.bin")
    for _ in range(2):
        image_files.take_in_images(spark, *paths)
    add("b.bin", 3)
    image_files.take_in_images(spark, *paths)
    assert sorted(r["label"] for r in spark.read.parquet(paths[1]).collect()) == [1, 2, 3]
    assert read_cifar(spark, paths[0]).count() == 3


def test_more_records_arrive_in_more_files(spark, small, monkeypatch):
    monkeypatch.setattr(image_files, "ARRIVING_RECORDS", 10)
    take_in, found = image_files.take_in_images, []

    def counted(session, files, *rest):
        found.append(session.read.format("binaryFile").option("recursiveFileLookup", "true").load(files).count())
        take_in(session, files, *rest)

    monkeypatch.setattr(image_files, "take_in_images", counted)
    assert image_files.stream_image_files(spark, small, 1).count() == decode_image_records(spark, small).count()
    assert found[0] > 2 * 4
