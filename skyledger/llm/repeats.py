"""Find repeated windows of a corpus without sorting all of it.

A window is a run of ``length`` items (words or bytes). Among the short grams
inside a window the one with the smallest hash is its anchor, so equal windows
have equal anchors wherever they stand. Neighbouring windows with one anchor form
a segment. Segments are settled in two exchanges with shards, dealt by anchor:

1. Blocks of documents send a digest per distinct segment. A segment that occurs
   as a whole elsewhere is settled at once, however many copies there are.
2. Only where one anchor has several different segments, their contents are sent,
   once each, and a matcher compares their windows exactly. An anchor with too many
   of them for one task sends a digest per distinct window instead, dealt by that
   digest: equal windows still meet, but the anchor is spread over all shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import RangeHash, pieces, sliding_minimum, text_bytes
from skyledger.llm.blocks import in_blocks

_REPEATED, _SENT, _SPREAD = 1, 2, 4
_COMPARED_BYTES = 4 << 20  # about what a shard compares at once, and the most that one anchor may send it


@dataclass(frozen=True)
class Windows:
    """What a window is and how segments that share an anchor are compared.

    ``items`` turns (bytes, offsets) into (a number per item, offsets into the
    items). With ``by_owner`` a window is repeated if a document with a smaller id
    has it too, else if it occurs anywhere else. ``matcher`` gets the items of all
    segments of a shard end to end, each segment's offsets, its number of windows
    and its owner, and returns a flag per window."""

    length: int
    gram: int
    items: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    dtype: type
    by_owner: bool
    matcher: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass
class Segments:
    """Segments of a block of texts, and which distinct segment each of them is."""

    values: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    count: np.ndarray
    owner: np.ndarray
    key: np.ndarray  # of each segment: its place among the distinct ones below
    anchor: np.ndarray
    content: np.ndarray
    value: np.ndarray
    sample: np.ndarray


def segments(table: pa.Table, how: Windows) -> Segments:
    raw, text_offsets = text_bytes(table.column("text"))
    ids = np.asarray(table.column("id").fill_null(np.iinfo(np.int64).max).to_numpy(), np.int64)
    found, values, bounds, base = [], [], [np.zeros(1, np.int64)], 0
    for low, high in pieces(text_offsets):
        part, offsets = how.items(raw[text_offsets[low]:text_offsets[high]], text_offsets[low:high + 1] - text_offsets[low])
        values.append(part.astype(how.dtype))
        bounds.append(offsets[1:] + base)
        if len(part) >= how.length:
            start, count, anchor, content = _cut(part.astype(np.uint64), offsets, how)
            owner = ids[low:high][np.searchsorted(offsets, start, side="right") - 1]
            found.append((start + base, count, owner, anchor, content))
        base += len(part)
    start, count, owner, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.uint64))
    order = np.lexsort((owner, content, anchor))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (content[order][1:] != content[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    key = np.empty(len(order), np.int64)
    key[order] = np.cumsum(fresh) - 1
    sample = order[fresh]
    value = owner[sample] if how.by_owner else np.minimum(np.bincount(key, minlength=len(sample)), 2)
    return Segments(np.concatenate(values) if values else np.zeros(0, how.dtype), np.concatenate(bounds), start, count, owner, key,
                    anchor[sample], content[sample], value.astype(np.int64), sample)


def _cut(values: np.ndarray, offsets: np.ndarray, how: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    hashes = RangeHash(values)
    grams = hashes.windows(how.gram)
    places = np.uint64((1 << len(values).bit_length()) - 1)
    lowest = sliding_minimum((grams & ~places) | np.arange(len(grams), dtype=np.uint64), how.length - how.gram + 1)
    sizes = np.maximum(np.diff(offsets) - how.length + 1, 0)  # windows per text
    at = np.arange(sizes.sum()) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    place = (lowest[at] & places).astype(np.int64)
    cuts = np.ones(len(at) + 1, bool)
    cuts[1:-1] = (at[1:] != at[:-1] + 1) | (place[1:] != place[:-1])
    cuts = np.flatnonzero(cuts) if len(at) else np.zeros(1, np.int64)
    start, count = at[cuts[:-1]], np.diff(cuts)
    return start, count, (grams[place[cuts[:-1]]] >> np.uint64(32)).astype(np.uint32), hashes.of(start, start + count - 1 + how.length)


def _rows(block: int, columns: dict[str, list]) -> pa.Table:
    return pa.table({"block": pa.array([block] * len(columns["shard"]), pa.int32()), **{
        name: pa.array(v, pa.int32() if name == "shard" else pa.binary()) for name, v in columns.items()}})


def _gathered(sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Places of the elements of ``chosen`` runs, where runs of ``sizes`` stand end to end."""
    firsts, own = np.cumsum(sizes) - sizes, sizes[chosen]
    return np.arange(own.sum()) + np.repeat(firsts[chosen] - np.cumsum(own) + own, own)


def _single_windows(own: Segments, chosen: np.ndarray, how: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and owner of each window of the ``chosen`` segments, in order, and its place among the
    distinct windows; the digests of these, and their first owner or number (2 for more)."""
    count = own.count[chosen]
    start = np.arange(count.sum()) + np.repeat(own.start[chosen] - np.cumsum(count) + count, count)
    owner, digest = np.repeat(own.owner[chosen], count), np.empty(len(start), np.uint64)
    for low, high in pieces(own.offsets) if len(start) else ():
        base, end = own.offsets[low], own.offsets[high]
        a, b = np.searchsorted(start, [base, end])
        if a < b:
            digest[a:b] = RangeHash(own.values[base:end].astype(np.uint64)).of(start[a:b] - base, start[a:b] - base + how.length)
    distinct, key = np.unique(digest, return_inverse=True)
    if how.by_owner:
        value = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(value, key, owner)
    else:
        value = np.minimum(np.bincount(key, minlength=len(distinct)), 2).astype(np.uint8)
    return start, owner, key, distinct, value


def remove_repeats(docs: DataFrame, how: Windows, finish: Callable[[pa.Table, Segments, np.ndarray], pa.Table], schema: str,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Mark all items that repeated windows cover and let ``finish`` report on each block.

    ``finish`` gets the block's rows (id, text), its segments, and a flag per item."""
    dealt, blocks = in_blocks(docs, id_column, text_column)
    shards = max(1, blocks // 4)
    most = _COMPARED_BYTES // ((2 * how.length - how.gram) * np.dtype(how.dtype).itemsize)  # segments of one anchor
    number = np.int64 if how.by_owner else np.uint8

    def ask(table: pa.Table) -> pa.Table:
        own, out = segments(table, how), {"shard": [], "packed": []}
        shard = own.anchor % shards
        for s in range(shards):
            mine = np.flatnonzero(shard == s)
            if len(mine):
                out["shard"].append(s)
                out["packed"].append(own.anchor[mine].tobytes() + own.content[mine].tobytes() + own.value[mine].astype(number).tobytes())
        return _rows(table.column("block")[0].as_py(), out)

    width = 12 + (8 if how.by_owner else 1)

    def settle(table: pa.Table) -> pa.Table:
        packed = [x.as_buffer() for x in table.column("packed")]
        sizes = [b.size // width for b in packed]
        anchor = np.concatenate([np.frombuffer(b, np.uint32, n) for b, n in zip(packed, sizes, strict=True)])
        content = np.concatenate([np.frombuffer(b, np.uint64, n, 4 * n) for b, n in zip(packed, sizes, strict=True)])
        value = np.concatenate([np.frombuffer(b, number, n, 12 * n) for b, n in zip(packed, sizes, strict=True)])
        order = np.lexsort((value, content, anchor))
        new_anchor, new_key = np.ones(len(order), bool), np.ones(len(order), bool)
        new_anchor[1:] = anchor[order][1:] != anchor[order][:-1]
        new_key[1:] = new_anchor[1:] | (content[order][1:] != content[order][:-1])
        firsts, key = np.flatnonzero(new_key), np.cumsum(new_key) - 1
        if how.by_owner:
            repeated = value[order] > value[order][firsts][key]
        else:
            repeated = (np.add.reduceat(value[order].astype(np.int64), firsts) >= 2)[key]
        group = np.cumsum(new_anchor) - 1
        different = np.bincount(group[firsts])[group]
        status = np.empty(len(order), np.uint8)
        status[order] = repeated * _REPEATED + ((different > 1) & new_key) * np.where(different > most, _SPREAD, _SENT)
        parts = np.split(status, np.cumsum(sizes)[:-1])
        return pa.table({"block": table.column("block"), "shard": table.column("shard"), "status": pa.array([p.tobytes() for p in parts], pa.binary())})

    def statuses(own: Segments, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        status, shard = np.zeros(len(own.anchor), np.uint8), own.anchor % shards
        for s, packed in zip(table.column("shard").to_pylist(), table.column("status").to_pylist(), strict=True):
            status[shard == s] = np.frombuffer(packed, np.uint8)
        return status, shard

    def send(texts: pa.Table, settled: pa.Table) -> pa.Table:
        own, out = segments(texts, how), {"shard": [], "status": [], "anchors": [], "sizes": [], "owners": [], "items": [], "windows": [], "values": []}
        status, shard = statuses(own, settled)
        *_, windows, values = _single_windows(own, np.flatnonzero(status[own.key] & _SPREAD), how)
        window_shard = windows % np.uint64(shards)
        for s in range(shards) if len(windows) else settled.column("shard").to_pylist():
            sent = np.flatnonzero((shard == s) & (status & _SENT > 0))
            mine = own.sample[sent]
            sizes = own.count[mine] + how.length - 1
            spread = np.arange(sizes.sum()) + np.repeat(own.start[mine] - np.concatenate([[0], np.cumsum(sizes)])[:-1], sizes)
            out["shard"].append(s)
            out["status"].append(status[shard == s].tobytes())
            out["anchors"].append(own.anchor[sent].tobytes())
            out["sizes"].append(sizes.astype(np.int32).tobytes())
            out["owners"].append(own.owner[mine].tobytes())
            out["items"].append(own.values[spread].tobytes())
            out["windows"].append(windows[window_shard == s].tobytes())
            out["values"].append(values[window_shard == s].tobytes())
        return _rows(texts.column("block")[0].as_py() if texts.num_rows else 0, out)

    def match(table: pa.Table) -> pa.Table:
        joined = lambda name, dtype: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype)
        size = joined("sizes", np.int32).astype(np.int64)
        counts, anchors, owners, items = size - how.length + 1, joined("anchors", np.uint32), joined("owners", np.int64), joined("items", how.dtype)
        flags = np.zeros(counts.sum(), bool)
        parts = items.nbytes // _COMPARED_BYTES + 1
        part = anchors // shards % parts
        for mine in (np.flatnonzero(part == p) for p in range(parts)):  # equal anchors stay together
            if len(mine):
                found = how.matcher(items[_gathered(size, mine)], np.concatenate([[0], np.cumsum(size[mine])]), counts[mine], owners[mine])
                flags[_gathered(counts, mine)] = found
        groups = [int((np.frombuffer(x, np.int32).astype(np.int64) - how.length + 1).sum()) for x in table.column("sizes").to_pylist()]
        packed = lambda flags, sizes: pa.array([np.packbits(p).tobytes() for p in np.split(flags, np.cumsum(sizes)[:-1])], pa.binary())
        windows, values = joined("windows", np.uint64), joined("values", number)
        distinct, key = np.unique(windows, return_inverse=True)
        if how.by_owner:
            first = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(first, key, values)
            shared = first[key] < values
        else:
            shared = np.bincount(key, values, len(distinct))[key] >= 2
        asked = [len(x) // 8 for x in table.column("windows").to_pylist()]
        return table.select(["block", "shard", "status"]).append_column("flags", packed(flags, groups)).append_column("shared", packed(shared, asked))

    def report(texts: pa.Table, matched: pa.Table) -> pa.Table:
        own = segments(texts, how)
        status, shard = statuses(own, matched)
        covered = np.zeros(len(own.values) + 1, np.int64)
        whole = status[own.key] & _REPEATED > 0
        if how.by_owner:
            whole |= own.owner > own.value[own.key]
        np.add.at(covered, own.start[whole], 1)
        np.add.at(covered, own.start[whole] + own.count[whole] - 1 + how.length, -1)
        # For segments that only this block has, the shard told which windows others have.
        told, place, size = [], np.full(len(own.anchor), -1), 0
        for s, packed in zip(matched.column("shard").to_pylist(), matched.column("flags").to_pylist(), strict=True):
            mine = np.flatnonzero((shard == s) & (status & _SENT > 0))
            counts = own.count[own.sample[mine]]
            place[mine] = size + np.cumsum(counts) - counts
            told.append(np.unpackbits(np.frombuffer(packed, np.uint8))[:counts.sum()])
            size += len(told[-1])
        part = np.flatnonzero(~whole & (place[own.key] >= 0))  # a text may hold the same segment several times
        counts = own.count[part]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        if len(step):
            start = (np.repeat(own.start[part], counts) + step)[np.concatenate(told)[np.repeat(place[own.key[part]], counts) + step] > 0]
            np.add.at(covered, start, 1)
            np.add.at(covered, start + how.length, -1)
        start, owner, key, windows, values = _single_windows(own, np.flatnonzero(status[own.key] & _SPREAD), how)
        if len(start):
            shared, window_shard = np.zeros(len(windows), bool), windows % np.uint64(shards)
            for s, packed in zip(matched.column("shard").to_pylist(), matched.column("shared").to_pylist(), strict=True):
                mine = np.flatnonzero(window_shard == s)
                shared[mine] = np.unpackbits(np.frombuffer(packed, np.uint8))[:len(mine)]
            start = start[shared[key] | (owner > values[key])] if how.by_owner else start[shared[key]]
            np.add.at(covered, start, 1)
            np.add.at(covered, start + how.length, -1)
        return finish(texts, own, np.cumsum(covered[:-1]) > 0)

    by_block = dealt.groupBy("block")
    asked = by_block.applyInArrow(ask, "block int, shard int, packed binary")
    settled = asked.groupBy("shard").applyInArrow(settle, "block int, shard int, status binary")
    sent = by_block.cogroup(settled.groupBy("block")).applyInArrow(send, "block int, shard int, status binary, anchors binary, sizes binary, owners binary, items binary, windows binary, values binary")
    matched = sent.groupBy("shard").applyInArrow(match, "block int, shard int, status binary, flags binary, shared binary")
    return by_block.cogroup(matched.groupBy("block")).applyInArrow(report, schema)
