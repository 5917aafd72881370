"""Fingerprints that tell how much two versions of a text share, and which passages differ.

A text is cut into passages: at line ends, and within a paragraph at places that its own characters
choose, so an edit moves only the cuts next to it. The digests of the passages go into an
invertible Bloom lookup table. Each digest is added to three of its cells, and a cell holds the number
of its digests, their sum and the sum of their check values. Subtracting one table from another leaves
only the digests that differ. A cell that holds a single one gives it away; taking it out of its other
cells uncovers more, until the table is empty. If it doesn't get empty, too many passages differ for its
size, and both texts get a table twice as large.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.texts import whole_text

CELLS = 8        # cells in each of the three parts of the smallest table, which is the fingerprint
REACH = 8        # a cut has the highest hash among so many bytes on either side: passages have about 17 bytes
PIECE = 1 << 20  # bytes hashed at once; longer texts are cut here too

_random = np.random.default_rng(20)
_ROLL = np.concatenate([[0], _random.integers(1, 1 << 32, 256, np.uint64)]).astype(np.uint32)
_WIDE = np.concatenate([[0], _random.integers(1, 1 << 63, 256, np.uint64)]).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_CELL = np.dtype([("n", "<i4"), ("sum", "<u8"), ("check", "<u8")])


def _mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit values spread evenly over all others."""
    x = x + np.uint64((seed * _BASE + _BASE) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _later(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([np.zeros(by, values.dtype), values[:-by]])


def _hash_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the passages of all pieces, and the number of the piece that each is from."""
    gap = 3 * REACH  # so that no cut depends on a neighbouring piece
    starts = np.cumsum([gap] + [len(p) + gap for p in pieces[:-1]])
    sizes = np.array([len(p) for p in pieces])
    codes = np.zeros(starts[-1] + sizes[-1] + gap, np.uint16)
    for start, piece in zip(starts, pieces):
        codes[start:start + len(piece)] = np.frombuffer(piece, np.uint8)
        codes[start:start + len(piece)] += 1
    rolled, factor = _ROLL[codes], 0x2C1B3C6D
    for by in (1, 2, 4):
        rolled = rolled + _later(rolled, by) * np.uint32(factor)
        factor = factor * factor % (1 << 32)
    highest = rolled
    for by in (1, 2, 4):
        highest = np.maximum(highest, _later(highest, by))  # over this byte and the 7 before it
    ends = np.zeros(len(codes), bool)
    ends[REACH:-REACH] = (rolled[REACH:-REACH] > highest[REACH - 1:-REACH - 1]) & (rolled[REACH:-REACH] >= highest[2 * REACH:])
    ends |= codes == ord("\n") + 1
    ends &= codes > 0
    filled = sizes > 0
    ends[(starts + sizes - 1)[filled]] = False
    begins = np.sort(np.concatenate([starts[filled], np.flatnonzero(ends) + 1]))
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.diff(np.append(begins, len(codes)))
    powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
    values = _WIDE[codes[begins[0]:]]
    values *= powers[np.arange(len(values)) - np.repeat(begins - begins[0], lengths)]
    return _mix(np.add.reduceat(values, begins - begins[0])), np.searchsorted(starts, begins, "right") - 1


def passages(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(digests, owners): the passages of all texts, and the position of the text of each.

    The second copy of a passage within a text has another digest than the first, and so on.
    """
    digests, owners, held, whose, size = [], [], [], [], 0

    def flush() -> None:
        found, piece = _hash_pieces(held)
        digests.append(found)
        owners.append(np.array(whose, np.int64)[piece])

    for at, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        for start in range(0, len(data), PIECE):
            if held and size + len(data) - start > PIECE:
                flush()
                held, whose, size = [], [], 0
            held.append(data[start:start + PIECE])
            whose.append(at)
            size += len(held[-1])
    if held:
        flush()
    if not digests:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    digest, owner = np.concatenate(digests), np.concatenate(owners)
    order = np.lexsort((digest, owner))
    digest, owner = digest[order], owner[order]
    first = np.append(True, (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1]))
    copies = np.arange(len(digest)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return _mix(digest + copies.astype(np.uint64)), owner


def _cells_of(digests: np.ndarray, owners: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    for part in range(3):
        yield (owners * 3 + part) * cells + (_mix(digests, 3 * cells + part) % np.uint64(cells)).astype(np.int64)


def tables(digests: np.ndarray, owners: np.ndarray, texts: int, cells: int = CELLS) -> np.ndarray:
    """The lookup tables of ``texts`` texts, one row each."""
    size = texts * 3 * cells
    at = np.concatenate(list(_cells_of(digests, owners, cells)))
    out = np.zeros(size, _CELL)
    out["n"] = np.bincount(at, minlength=size)
    for field, values in (("sum", digests), ("check", _mix(digests, 1))):
        total = np.zeros(size, np.uint64)
        np.add.at(total, at, np.tile(values, 3))
        out[field] = total
    return out.reshape(texts, 3 * cells)


def subtract(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    out = np.zeros_like(first)
    for field in _CELL.names:
        out[field] = first[field] - second[field]
    return out


def peel(left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digests, owners, emptied): what can be recovered from subtracted tables, and which got empty."""
    texts, cells = left.shape[0], left.shape[1] // 3
    flat = left.reshape(-1).copy()
    n, total, check = (flat[f].copy() for f in _CELL.names)
    digests, owners = [], []
    look = np.flatnonzero(np.abs(n) == 1)
    while len(look):
        sign = n[look].astype(np.int64).astype(np.uint64)  # -1 wraps, as all sums do
        one = total[look] * sign
        single = _mix(one, 1) * sign == check[look]
        look, one, sign = look[single], one[single], sign[single]
        owner = look // (3 * cells)
        order = np.lexsort((one, owner))
        one, owner, sign = one[order], owner[order], sign[order]
        new = np.append(True, (one[1:] != one[:-1]) | (owner[1:] != owner[:-1]))[:len(one)]
        one, owner, sign = one[new], owner[new], sign[new]
        if not len(one):
            break
        digests.append(one)
        owners.append(owner)
        touched = []
        for at in _cells_of(one, owner, cells):
            np.subtract.at(n, at, sign.astype(np.int64).astype(np.int32))
            np.subtract.at(total, at, one * sign)
            np.subtract.at(check, at, _mix(one, 1) * sign)
            touched.append(at)
        look = np.unique(np.concatenate(touched))
        look = look[np.abs(n[look]) == 1]
    rest = ((n != 0) | (total != 0) | (check != 0)).reshape(texts, -1).any(axis=1)
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return (np.concatenate(digests) if digests else none[0], np.concatenate(owners) if owners else none[1], ~rest)


def differing(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """How many passages each pair of texts doesn't share, with larger tables for pairs that need them.

    The squared counts of a table that can't be emptied suggest how many passages differ, and so
    how much larger the next one should be.
    """
    found, pending = np.zeros(texts, np.int64), {CELLS: np.arange(texts)}
    while pending:
        cells = min(pending)
        pairs = pending.pop(cells)
        place = np.full(texts, -1)
        place[pairs] = np.arange(len(pairs))
        sides = []
        for digests, owners in (first, second):
            here = place[owners] >= 0
            sides.append(tables(digests[here], place[owners[here]], len(pairs), cells))
        left = subtract(*sides)
        _, owners, emptied = peel(left)
        found[pairs[emptied]] = np.bincount(owners, minlength=len(pairs))[emptied]
        n = left["n"].astype(np.float64)
        guess = ((n * n).sum(axis=1) - n.sum(axis=1) ** 2 / n.shape[1]) / 3
        larger = np.maximum(1, np.ceil(np.log2(np.maximum(guess, 1) / (2 * cells)))).astype(int)
        for step in np.unique(larger[~emptied]):
            more = pairs[~emptied & (larger == step)]
            size = cells << int(step)
            pending[size] = np.concatenate([pending[size], more]) if size in pending else more
    return found


def recover(first: str, second: str) -> np.ndarray | None:
    """The digests of the passages in which two fingerprints differ, or None if there are too many."""
    rows = [np.frombuffer(b64decode(f), _CELL).reshape(1, -1) for f in (first, second)]
    digests, _, emptied = peel(subtract(*rows))
    return digests if emptied[0] else None


def compare_versions(rows: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """``rows`` with the fingerprint of ``text`` and of each column in ``others``, and their likeness.

    Adds ``fingerprint``, and for each other text ``<name>_fingerprint`` and ``near_<name>``: twice the
    number of passages that both texts hold, over the number of passages of both (0 to 1). The
    texts themselves are left out of the result, other columns stay. Null is read as the empty
    text; two empty texts have likeness 1, an empty and a filled one 0. Equal texts have equal fingerprints.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    names = [text, *others]
    added = {"fingerprint": "string"} | {f"{o}_fingerprint": "string" for o in others} | {f"near_{o}": "double" for o in others}
    kept = [c for c in rows.columns if c not in names and c not in added]
    plain = rows.select(*kept, *[whole_text(n).alias(n) for n in names])
    schema = plain.select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in added.items()]).schema
    out = to_arrow_schema(schema)

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        n = batch.num_rows
        held = [passages(batch.column(len(kept) + i).to_pylist()) for i in range(len(names))]
        prints = [[b64encode(t.tobytes()).decode() for t in tables(*h, n)] for h in held]
        sizes = [np.bincount(owners, minlength=n) for _, owners in held]
        near = []
        for other, size in zip(held[1:], sizes[1:]):
            both = sizes[0] + size
            near.append(np.where(both > 0, 1 - differing(held[0], other, n) / np.maximum(both, 1), 1.0))
        return pa.RecordBatch.from_arrays(
            [*(c.cast(f.type) for c, f in zip(batch.columns[:len(kept)], out)), *(pa.array(p, pa.string()) for p in prints),
             *(pa.array(v, pa.float64()) for v in near)], schema=out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield compare(batch.slice(at, 256))

    return plain.mapInArrow(run, schema)
