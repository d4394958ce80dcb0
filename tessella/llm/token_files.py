"""Documents as token ids in binary files, with compact document boundaries.

A file holds the ids of its documents one after another as little-endian unsigned integers, of 16
bits if the vocabulary allows and else of 32, then the documents' ids and ends as Elias-Fano codes,
then the sizes of both codes and of an id.
Files follow each other in document order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.elias_fano import EliasFano
from tessella.llm.files import file_system
from tessella.llm.text import stored
from tessella.session import new_work_dir

END_ID = 1
FILE_BYTES = 1 << 28
CACHED_WORDS = 1_000_000  # words whose ids a worker process remembers
TEXTS_AT_ONCE = 100
_FOOT = "<qqq8s"  # sizes of both codes and of an id, and _MAGIC
_MAGIC = b"TOKENS01"


class TokenFile:
    """Reads one file; documents are found by number without reading those before them."""

    def __init__(self, path: str):
        where, name = file_system(path)
        self._file = where.open_input_file(name)
        size = self._file.size()
        owners, ends, self._width, magic = struct.unpack(_FOOT, self._file.read_at(struct.calcsize(_FOOT), size - struct.calcsize(_FOOT)))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        start = size - struct.calcsize(_FOOT) - ends - owners
        self.doc_ids = EliasFano.from_bytes(self._file.read_at(owners, start))
        self.ends = EliasFano.from_bytes(self._file.read_at(ends, start + owners))

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document."""
        start = self.ends.select(i - 1) if i else 0
        data = self._file.read_at(self._width * (self.ends.select(i) - start), self._width * start)
        return np.frombuffer(data, f"<u{self._width}")

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start, ids) of every document, read one after another."""
        self._file.seek(0)
        start = 0
        for doc_id, end in zip(self.doc_ids.values().tolist(), self.ends.values().tolist()):
            yield doc_id, start, np.frombuffer(self._file.read(self._width * (end - start)), f"<u{self._width}")
            start = end

    def close(self) -> None:
        self._file.close()


class WordEncoder:
    """Encodes texts with a tokenizer file, remembering words if they encode independently."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 2**16 else 4
        one, other, both = self._encode(["one", "other", "one other"])
        self._by_word = one + other == both
        mark, joined = self._encode(["|", "one | other"])
        self._mark = int.from_bytes(mark, "little") if len(mark) == self.width and joined == one + mark + other else None
        self._lowers = '"type":"Lowercase"' in self._tokenizer.to_str()  # then case needs no entries of its own
        self._known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, f"<u{self.width}").tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids.

        Most words are encoded together, a thousand in a text, which takes half the time. Bars stand
        between them; no word that holds a bar itself is among them, so the bars' ids part their ids.
        """
        together = [w for w in words if b"|" not in w] if self._mark is not None else []
        apart = [w for w in words if b"|" in w] if self._mark is not None else words
        yield from zip(apart, self._encode([w.decode("utf-8", "replace") for w in apart]))
        groups = [together[i : i + 1000] for i in range(0, len(together), 1000)]
        for group, data in zip(groups, self._encode([b" | ".join(g).decode("utf-8", "replace") for g in groups])):
            bars = self.width * np.flatnonzero(np.frombuffer(data, f"<u{self.width}") == self._mark)
            yield from zip(group, map(data.__getitem__, map(slice, [0, *(bars + self.width).tolist()], [*bars.tolist(), len(data)])))

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned integers of ``width`` bytes."""
        if not self._by_word:
            yield from self._encode([(text or b"").decode("utf-8", "replace") for text in texts])
            return
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = [text or b"" for text in texts[start : start + TEXTS_AT_ONCE]]
            words = [(text.lower() if self._lowers else text).split() for text in part]
            every = set().union(*words)
            if len(self._known) + len(every) > CACHED_WORDS:
                self._known.clear()
            self._known.update(self._encode_words(list(every.difference(self._known))))
            for found in words:
                yield b"".join(map(self._known.__getitem__, found))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; the tasks of a worker process share it and its words."""
    return WordEncoder(path)


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode texts and write them below ``folder``; one row per file: path, first_doc_id, n_documents, n_tokens.

    Each document is followed by END_ID; a null or empty text is that id alone. Documents lie in
    ascending order of their integer id, rows of one id next to each other; rows without an id
    have no place in that order and are left out. Texts are encoded where they are read, and only
    their token ids move. ``tokenizer`` is a file that the driver and each executor can read.
    A task that is run again writes a new file, and only files of the rows returned count.
    A file holds about FILE_BYTES of text, or less where that leaves fewer files than shuffle partitions.
    """
    width = word_encoder(tokenizer).width
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).where("doc_id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES))
    bounds = np.unique(np.array(rows.approxQuantile("doc_id", [i / parts for i in range(parts)], 0.2 / parts)[1:], np.float64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            file = np.searchsorted(bounds, batch.column(0).to_numpy().astype(np.float64)).astype(np.int32)
            ids = pa.array(encoder.encode(batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(file), batch.column(0), ids], ["file", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, owners, ends, total = None, [], [], 0
        where, target = file_system(folder)
        path = f"tokens-{uuid.uuid4().hex}.bin"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                where.create_dir(target, recursive=True)
                out = where.open_output_stream(f"{target}/{path}")
            owners.append(batch.column("doc_id").to_numpy())
            for ids in batch.column("ids"):
                out.write(ids.as_buffer())
                out.write(END_ID.to_bytes(width, "little"))
                total += len(ids.as_buffer()) // width + 1
                ends.append(total)
        if out is None:
            return
        owners = np.concatenate(owners)
        codes = [EliasFano.encode(owners).to_bytes(), EliasFano.encode(ends).to_bytes()]
        out.write(b"".join(codes) + struct.pack(_FOOT, *map(len, codes), width, _MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "path": [f"{folder}/{path}"], "first_doc_id": [int(owners[0])], "n_documents": [len(ends)], "n_tokens": [total]
        })

    encoded = rows.mapInArrow(encode, "file int, doc_id bigint, ids binary")
    ordered = encoded.repartitionById(parts, "file").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, first_doc_id bigint, n_documents bigint, n_tokens bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of ``write_token_files``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    spark = files.sparkSession
    starts, before = [], 0
    for row in files.orderBy("first_doc_id").select("path", "n_tokens").toLocalIterator():
        starts.append((row["path"], before))
        before += row["n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, offset in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = TokenFile(path)
                rows = [(doc, offset + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, start, ids in tokens.documents()]
                tokens.close()
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    paths = spark.createDataFrame(starts, "path string, start bigint").repartition(max(1, len(starts)))
    return paths.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list them from these files.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(documents, tokenizer, new_work_dir(spark, "tokens")))
