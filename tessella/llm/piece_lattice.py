"""Encode texts with the pieces of a SentencePiece model, as a relational lattice, and decode them.

A text is segmented so that the scores of its pieces add up to the most, as unigram models do.
Texts are cut into units wherever no piece holds the two characters side by side, so no piece
reaches across. Every distinct unit that a task meets is encoded once: its substrings are joined to
the piece table, and the pieces found are the edges of a lattice, grouped by where they end, whose
best path Spark folds from left to right. Texts are then put together from the encoded units in the
same task, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
BLOCK = 2_000_000  # characters of texts that a task cuts at once
KNOWN = 1_000_000  # distinct units after which a task forgets those it has encoded
CHUNK = 256  # positions of a unit folded into one array, so that long units aren't copied at every step
ROWS = 2_000  # units sent to Spark at once
_PAIRS, _MAYBE = 20, 22  # bits of the tables of neighbouring characters and of piece hashes
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_LATTICE = "array<array<array<struct<score:double,length:int,id:int>>>>"
_WAY = pa.struct([("score", pa.float64()), ("length", pa.int32()), ("id", pa.int32())])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _neighbours(points: np.ndarray) -> np.ndarray:
    """A place in the table of neighbouring characters for each two of them."""
    return (points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _PAIRS)


class Substrings:
    """64-bit hashes of any substrings of a text, from running sums."""

    def __init__(self, points: np.ndarray):
        values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xFF51AFD7ED558CCD)
        values ^= values >> np.uint64(32)
        powers = np.full(len(points) + 1, _STEP, np.uint64)
        powers[0] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers)[:-1], dtype=np.uint64)])
        powers[1:] = _BACK
        self.back = np.cumprod(powers)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        found = (self.sums[stops] - self.sums[starts]) * self.back[starts]
        return found ^ (found >> np.uint64(31))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class PieceTable:
    """Pieces of a model with their ids and scores, found by hash."""

    def __init__(self, model: bytes):
        self.model = model
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        special = lambda i: reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i) or reader.is_byte(i)
        self.unknown = reader.unk_id()
        self.byte_ids = np.array([i for i in ids if reader.is_byte(i)], np.int32)
        self.pieces = {reader.id_to_piece(i): (i, reader.get_score(i)) for i in ids if not special(i)}
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        self.surface = [self._surface(reader, i) for i in ids]

        useful = [piece for piece in self.pieces if self._useful(piece)]
        points = [_code_points(piece) for piece in useful]
        sizes = np.array([len(p) for p in points])
        self.longest = int(sizes.max())
        if self.longest > CHUNK:
            raise ValueError(f"pieces of more than {CHUNK} characters are not supported")
        self.together = np.zeros(1 << _PAIRS, bool)  # a false hit only makes a unit longer
        for piece in points:
            self.together[_neighbours(piece)] = True
        stops = np.cumsum(sizes)
        hashes = Substrings(np.concatenate(points)).hashes(stops - sizes, stops)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids, self.scores = (np.array(values)[order] for values in zip(*map(self.pieces.get, useful)))
        self.maybe = np.zeros(1 << _MAYBE, bool)
        self.maybe[hashes >> np.uint64(64 - _MAYBE)] = True

    def _useful(self, piece: str) -> bool:
        """Whether a best path may hold the piece: none does if other pieces spell it with a higher score."""
        best = [0.0] + [-np.inf] * len(piece)
        for end in range(1, len(piece) + 1):
            for start in range(end):
                if end - start < len(piece):
                    other = self.unknown_score if end == start + 1 else -np.inf
                    best[end] = max(best[end], best[start] + self.pieces.get(piece[start:end], (0, other))[1])
        return best[-1] <= self.pieces[piece][1] + 1e-6

    @staticmethod
    def _surface(reader, i: int) -> bytes:
        """UTF-8 bytes of a piece; none for control pieces."""
        piece = reader.id_to_piece(i)
        if reader.is_byte(i):
            return bytes.fromhex(piece[3:5])
        return b"" if reader.is_control(i) else piece.replace(SPACE, " ").encode()

    def join(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and their rows in the table."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _MAYBE)])
        rows = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        found = self.hashes[rows] == hashes[at]
        return at[found], rows[found]

    def lattices(self, points: np.ndarray, text: Substrings, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """One lattice for each unit: for every end position, the pieces that end there.

        A character that is no piece is an edge of its own, whose id is -1 less its code point.
        """
        at, left = _ranges(starts, sizes), _ranges(np.zeros(len(sizes), np.int64), sizes)
        left = np.repeat(sizes, sizes) - left  # characters from here to the unit's end
        edges, counts = [], np.zeros(len(at), np.int64)
        for length in range(1, self.longest + 1):
            begins = np.flatnonzero(left >= length)
            if not len(begins):
                break
            found, rows = self.join(text.hashes(at[begins], at[begins] + length))
            ends, ids, scores = begins[found] + length - 1, self.ids[rows], self.scores[rows]
            if length == 1:
                other = np.setdiff1d(begins, ends, assume_unique=True)
                ends = np.concatenate([ends, other])
                ids = np.concatenate([ids, -1 - points[at[other]].astype(np.int64)])
                scores = np.concatenate([scores, np.full(len(other), self.unknown_score)])
            edges.append((ends, length, ids, scores))
            counts[ends] += 1
        offsets = np.concatenate([[0], np.cumsum(counts)])
        free = offsets[:-1].copy()  # a length has at most one piece for each end
        columns = np.empty(offsets[-1]), np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.int32)
        for ends, length, ids, scores in edges:
            for column, values in zip(columns, (scores, length, ids)):
                column[free[ends]] = values
            free[ends] += 1
        ways = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_WAY))
        positions = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ways)
        chunks = -(-sizes // CHUNK)
        first = np.concatenate([[0], np.cumsum(sizes)])
        cuts = np.repeat(first[:-1], chunks) + CHUNK * _ranges(np.zeros(len(sizes), np.int64), chunks)
        chunked = pa.ListArray.from_arrays(pa.array(np.append(cuts, first[-1]), pa.int32()), positions)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(chunks)]), pa.int32()), chunked)


_CUT = pa.schema([
    ("lattice", pa.list_(pa.list_(pa.list_(_WAY)))), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("units", pa.binary()), ("forget", pa.bool_()),
])


def _cut(table: PieceTable):
    """Lattices of units not met before, then a row with a block's texts as numbers of units."""
    def block(docs: list, texts: list[str], known: dict) -> Iterator[pa.RecordBatch]:
        points = _code_points("".join(texts))
        ends = np.cumsum([len(t) for t in texts])
        cut = np.ones(len(points) + 1, bool)
        cut[1:-1] = ~table.together[_neighbours(points)] if len(points) else True
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        starts, sizes = bounds[:-1], np.diff(bounds)
        text = Substrings(points)
        hashes, first, numbers = np.unique(text.hashes(starts, bounds[1:]), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(known["hashes"], hashes), max(len(known["hashes"]) - 1, 0))
        new = known["hashes"][place] != hashes if len(known["hashes"]) else np.ones(len(hashes), bool)
        number = np.empty(len(hashes), np.int64)
        number[~new] = known["numbers"][place[~new]]
        number[new] = len(known["hashes"]) + np.arange(new.sum())
        for i in range(0, int(new.sum()), 20 * ROWS):
            some = first[new][i : i + 20 * ROWS]
            lattices = table.lattices(points, text, starts[some], sizes[some])
            for j in range(0, len(lattices), ROWS):
                part = lattices.slice(j, ROWS)
                yield pa.RecordBatch.from_arrays([part, *(pa.nulls(len(part), f.type) for f in list(_CUT)[1:])], schema=_CUT)
        every = np.concatenate([known["hashes"], hashes[new]])
        order = np.argsort(every, kind="stable")
        known["numbers"] = np.concatenate([known["numbers"], number[new]])[order]
        known["hashes"] = every[order]
        forget = len(every) > KNOWN
        if forget:
            known.update(_nothing_known())
        lengths = np.diff(np.searchsorted(bounds[:-1], np.concatenate([[0], ends])))
        row = [None], [docs], [lengths], [number[numbers].astype(np.uint32).tobytes()], [forget]
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, _CUT)], schema=_CUT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = sentencepiece.SentencePieceProcessor(model_proto=table.model)
        docs, texts, size, known = [], [], 0, _nothing_known()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc)
                texts.append(reader.normalize((text or b"").decode("utf-8", "replace")))
                size += len(texts[-1])
                if size >= BLOCK:
                    yield from block(docs, texts, known)
                    docs, texts, size = [], [], 0
        if docs:
            yield from block(docs, texts, known)

    return cut


def _nothing_known() -> dict:
    return {"hashes": np.zeros(0, np.uint64), "numbers": np.zeros(0, np.int64)}


def fold_best_path(lattice: Column) -> Column:
    """The best last piece (score, length, id) for every end position of a lattice, from left to right.

    Only the ends that a piece can reach back to are looked at again. Among equal scores the longest
    piece wins, then the one of larger id.
    """
    def step(ways: Column, pieces: Column) -> Column:
        def arrive(piece: Column) -> Column:
            before = F.element_at(ways, -piece["length"])["score"]
            return F.struct((before + piece["score"]).alias("score"), piece["length"].alias("length"), piece["id"].alias("id"))

        return F.concat(ways, F.array(F.array_max(F.transform(pieces, arrive))))

    def chunk(state: Column, positions: Column) -> Column:
        def split(ways: Column) -> Column:
            old = F.size(state["recent"])
            return F.struct(
                F.slice(ways, F.greatest(F.size(ways) - (CHUNK - 1), F.lit(1)), F.lit(CHUNK)).alias("recent"),
                F.concat(state["done"], F.array(F.slice(ways, old + 1, F.size(ways) - old))).alias("done"),
            )

        return F.transform(F.array(F.aggregate(positions, state["recent"], step)), split)[0]

    ways = "array<struct<score:double,length:int,id:int>>"
    begin = F.struct(
        F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("length"), F.lit(0).alias("id"))).cast(ways).alias("recent"),
        F.array().cast(f"array<{ways}>").alias("done"),
    )
    return F.aggregate(lattice, begin, chunk, lambda state: F.flatten(state["done"]))


def _read_back(paths: pa.ListArray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the units' best paths, one unit after the other, and how many each has."""
    sizes = paths.value_lengths().to_numpy().astype(np.int64)
    ways = paths.flatten()
    lengths, ids = ways.field("length").to_numpy(), ways.field("id").to_numpy()
    stops = np.cumsum(sizes)
    taken, at, first = np.zeros(len(ids), bool), stops - 1, stops - sizes
    while len(at):
        taken[at] = True
        at = at - lengths[at]
        more = at >= first
        at, first = at[more], first[more]
    unit, ids = np.repeat(np.arange(len(sizes)), sizes)[taken], ids[taken]
    other = np.flatnonzero(ids < 0)
    if len(other) and len(table.byte_ids):  # characters without a piece become their bytes
        coded = [np.frombuffer(chr(-1 - i).encode("utf-8", "replace"), np.uint8) for i in ids[other].tolist()]
        times = np.ones(len(ids), np.int64)
        times[other] = [len(c) for c in coded]
        unit, spelled = np.repeat(unit, times), np.repeat(ids < 0, times)
        ids = np.repeat(ids, times)
        ids[spelled] = table.byte_ids[np.concatenate(coded)]
    elif len(other):
        ids = np.where(ids < 0, table.unknown, ids)
    return ids, np.bincount(unit, minlength=len(sizes))


def _assemble(table: PieceTable):
    """Rows (doc_id, ids) from the encoded units and the texts that follow them."""
    def texts(row: dict, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        units, lengths = np.frombuffer(row["units"], np.uint32), np.array(row["lengths"], np.int64)
        flat = ids[_ranges((np.cumsum(sizes) - sizes)[units], sizes[units])]
        offsets = np.concatenate([[0], np.cumsum(sizes[units])])[np.concatenate([[0], np.cumsum(lengths)])]
        if not len(table.byte_ids) and len(flat):  # neighbouring unknown characters are one piece
            again = np.concatenate([[False], (flat[1:] == table.unknown) & (flat[:-1] == table.unknown)])
            again[offsets[offsets < len(flat)]] = False
            flat, offsets = flat[~again], offsets - np.concatenate([[0], np.cumsum(again)])[offsets]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], ["doc_id", "ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int32), np.zeros(0, np.int64)
        known = [none]
        for batch in batches:
            begin = 0
            for end in [*np.flatnonzero(batch.column("units").is_valid().to_numpy(zero_copy_only=False)).tolist(), batch.num_rows]:
                if end > begin:
                    known.append(_read_back(batch.column("path").slice(begin, end - begin), table))
                if end < batch.num_rows:
                    known = [tuple(map(np.concatenate, zip(*known)))]
                    row = batch.slice(end, 1).select(["doc_ids", "lengths", "units", "forget"]).to_pylist()[0]
                    yield texts(row, *known[0])
                    known = [none] if row["forget"] else known
                begin = end + 1

    return assemble


def _spell(table: PieceTable):
    """Rows (doc_id, ids) with the text of the ids, in UTF-8."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(table.surface, pa.large_binary())
        for batch in batches:
            ids = batch.column(1)
            letters = pieces.take(ids.flatten())
            bounds = np.frombuffer(letters.buffers()[1], np.int64, len(letters) + 1, letters.offset * 8)
            bounds = bounds[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])]
            data, valid = memoryview(letters.buffers()[2] or b""), ids.is_valid().to_pylist()
            texts = [bytes(data[i:j]).removeprefix(b" ") if v else None for i, j, v in zip(bounds, bounds[1:], valid)]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])

    return spell


_IDS = "doc_id bigint, ids array<int>"


def _piece_table(model_file: str) -> PieceTable:
    with open(model_file, "rb") as file:
        return PieceTable(file.read())


def _encoded_units(documents: DataFrame, table: PieceTable, doc_id: str, text: str) -> DataFrame:
    """Best paths of units, each followed by the texts that they are for; a task's rows keep their order."""
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    cut = texts.mapInArrow(_cut(table), f"lattice {_LATTICE}, doc_ids array<bigint>, lengths array<bigint>, units binary, forget boolean")
    return cut.select(fold_best_path(F.col("lattice")).alias("path"), "doc_ids", "lengths", "units", "forget")


def encode(documents: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids) for every row of ``documents``.

    ``model_file`` is read here and travels with the tasks. Texts are normalised as the model
    asks. A null or empty text has no ids; repeated rows and rows without an id are encoded like
    any other. Units are told apart by 64-bit hashes.
    """
    table = _piece_table(model_file)
    return _encoded_units(documents, table, doc_id, text).mapInArrow(_assemble(table), _IDS)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) with the ``text`` of the ids, without the space that encoding puts first; null for null."""
    spelled = encoded.select("doc_id", "ids").mapInArrow(_spell(_piece_table(model_file)), f"{_IDS}, text binary")
    return spelled.withColumn("text", F.decode("text", "UTF-8"))


def document_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to, by ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    return encoded_and_decoded(spark.read.parquet(f"{folder}/documents.parquet"))


def encoded_and_decoded(documents: DataFrame) -> DataFrame:
    """(doc_id, n_pieces, ids, text) with the model ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    table = _piece_table(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assemble, spell = _assemble(table), _spell(table)
    units = _encoded_units(documents, table, "doc_id", "text")
    both = units.mapInArrow(lambda batches: spell(assemble(batches)), f"{_IDS}, text binary")
    return both.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.decode("text", "UTF-8").alias("text"))
