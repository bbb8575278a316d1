"""Score texts with a language model of the words, pairs and triples of the whole corpus.

The model is never in one place. Blocks of documents send every shard their
distinct words, word pairs and triples with training counts. A shard sums the counts
of one kind, keeps pairs and triples in a compact trie (see ``ngram_trie``) and answers each
block in the order of its question. Blocks then score their documents.

The probability of a word is ``mixture`` parts its share among the successors of
the two words before, and the rest its probability after the last of them alone:
``mixture`` parts its share among the successors of that word, and the rest its
share among all words. A context that training never saw is left out. Words never seen in
training share the mass that Good and Turing give them: that of words seen once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from skyledger.llm.arrays import NOT_SPACE, mix, pieces, row_of, unmix, word_hashes
from skyledger.llm.blocks import in_blocks, unpacked_texts
from skyledger.llm.ngram_trie import COUNT_LEVELS, WORD_BITS, PairTrie

_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word
_WORDS, _PAIRS, _TRIPLES = range(3)
_ZSTD = pa.Codec("zstd", compression_level=1)


def _tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and ends of all texts, and row offsets."""
    raw, offsets = unpacked_texts(texts.column("text"))
    words, bounds, base = [], [np.zeros(1, np.int64)], 0
    for low, high in pieces(offsets):
        found, rows = word_hashes(raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], NOT_SPACE, fold_case=True)
        words.append(np.insert(found, rows[1:], _END))
        bounds.append(rows[1:] + np.arange(1, high - low + 1) + base)
        base += len(words[-1])
    return np.concatenate(words), np.concatenate(bounds)


def _keys(tokens: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Per token the key of the word, of the pair and of the triple that it ends, one kind at a time.

    A key is scrambled, so that keys of a frequent context spread over all shards."""
    yield tokens
    context = np.zeros(len(tokens), np.uint64)
    for back in (1, 2):
        before = np.roll(tokens, back)
        for k in range(back):
            before[np.minimum(rows[:-1] + k, rows[1:] - 1)] = _END
        context = mix(context + before)
        yield mix((context >> WORD_BITS << WORD_BITS) | (tokens >> np.uint64(64 - int(WORD_BITS))))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, highest bytes first, without leading zeros, and compressed."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].T.tobytes()
    return np.array([width, len(numbers)], np.int64).tobytes() + _ZSTD.compress(planes, asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    width, count = np.frombuffer(packed, np.int64, 2)
    planes = np.frombuffer(_ZSTD.decompress(packed[16:], int(width * count), asbytes=True), np.uint8) if count else np.zeros(0, np.uint8)
    cells = np.zeros((count, 8), np.uint8)
    cells[:, 8 - width:] = planes.reshape(width, count).T
    return cells.view(">u8").ravel().astype(np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", mixture: float = 0.25) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows where ``learn`` holds. Tokens are the words of the
    lower-cased text (A-Z only) and one end per text; a null or empty text is an end
    alone. ``score`` is the model's log10 probability of the text, ``base_score`` that
    of single words with 0.1 added to every count. With nothing to learn from, every
    token is certain and scores are 0."""
    dealt, blocks = in_blocks(docs, id_column, text_column, 12 << 20, packed=True, learn=learn)
    shards = blocks
    # A shard has a range of keys, so a block's sorted keys need no shard numbers, only short gaps.
    starts = np.array([(s << 64) // shards for s in range(shards)], np.uint64)

    def ask(texts: pa.Table) -> pa.Table:
        tokens, rows = _tokens(texts)
        taught = np.repeat(np.asarray(texts.column("learn").fill_null(False).to_numpy(), bool), np.diff(rows))
        out = {"kind": [], "shard": [], "keys": [], "counts": []}
        for kind, gram in enumerate(_keys(tokens, rows)):
            keys, inverse = np.unique(gram, return_inverse=True)
            counts = np.bincount(inverse[taught], minlength=len(keys)).astype(np.uint64)
            bounds = np.append(np.searchsorted(keys, starts), len(keys))
            for shard, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                gaps = np.diff(keys[low:high], prepend=starts[shard])
                for name, value in zip(out, (kind, shard, _packed(gaps), _packed(counts[low:high])), strict=True):
                    out[name].append(value)
        return pa.table({"block": pa.array([texts.column("block")[0].as_py()] * len(out["kind"]), pa.int32()), "kind": pa.array(out["kind"], pa.int32()),
                         "shard": pa.array(out["shard"], pa.int32()), "keys": pa.array(out["keys"], pa.binary()), "counts": pa.array(out["counts"], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        kind, shard = table.column("kind")[0].as_py(), table.column("shard")[0].as_py()
        own = lambda gaps: np.cumsum(_unpacked(gaps), dtype=np.uint64) + starts[shard]
        keys, counts = [], []
        for gaps, times in zip(table.column("keys"), table.column("counts"), strict=True):
            times = _unpacked(times.as_py()).astype(np.int64)
            keys.append(own(gaps.as_py())[times > 0])
            counts.append(times[times > 0])
        known, counts = _summed(np.concatenate(keys) if kind == _WORDS else unmix(np.concatenate(keys)), np.concatenate(counts))
        del keys
        totals, replies = None, []
        if kind == _WORDS:
            totals = np.array([counts.sum(), len(counts), (counts == 1).sum()], np.int64).tobytes()
            known, counts = np.append(known, 0), np.append(counts, 0)  # an absent last word may point past the end
            for gaps in table.column("keys"):
                asked = own(gaps.as_py())
                at = np.searchsorted(known[:-1], asked)
                replies.append(_packed(np.where(known[at] == asked, counts[at], 0).astype(np.uint64)))
        else:
            trie = PairTrie(known, counts)
            replies = [_packed(trie.look_up(unmix(own(gaps.as_py()))).astype(np.uint64)) for gaps in table.column("keys")]
            trie.close()
        return pa.table({"block": table.column("block"), "kind": table.column("kind"), "shard": table.column("shard"),
                         "totals": pa.array([totals] * len(replies), pa.binary()), "counts": pa.array(replies, pa.binary())})

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, rows = _tokens(texts)
        replies = replies.sort_by([("kind", "ascending"), ("shard", "ascending")])
        kinds, packed = replies.column("kind").to_numpy(), replies.column("counts")
        all_tokens, distinct, once = np.frombuffer(b"".join(t for t in replies.column("totals").to_pylist() if t), np.int64).reshape(-1, 3).sum(axis=0)
        unseen = min(max(once, 1) / (all_tokens + 1), 0.5) if all_tokens else 1.0
        for kind, gram in enumerate(_keys(tokens, rows)):
            keys, inverse = np.unique(gram, return_inverse=True)
            told = np.concatenate([_unpacked(packed[int(i)].as_py()) for i in np.flatnonzero(kinds == kind)]).astype(np.int64)
            if kind == _WORDS:
                seen = c = told[inverse]
                ends = told[np.searchsorted(keys, _END)]
                base = np.log10((c + 0.1) / (all_tokens + 0.1 * (distinct + 1)))
                chance = np.where(c > 0, (1 - unseen) * c / max(all_tokens, 1), unseen)
            else:
                before, seen = np.roll(seen, 1), COUNT_LEVELS[told][inverse]
                before[rows[:-1]] = ends
                share = np.minimum(seen / np.maximum(before, 1), 1)
                chance = np.where(before > 0, mixture * share + (1 - mixture) * chance, chance)
        row, n = row_of(rows), len(rows) - 1
        total = lambda values: np.bincount(row, values, n)
        return pa.table({id_column: texts.column("id"), "n_tokens": np.diff(rows), "n_known": total(c > 0).astype(np.int64),
                         "train_tokens": np.full(n, all_tokens), "base_score": total(base), "score": total(np.log10(chance))})

    by_block = dealt.groupBy("block")
    asked = by_block.applyInArrow(ask, "block int, kind int, shard int, keys binary, counts binary")
    answered = asked.groupBy("kind", "shard").applyInArrow(answer, "block int, kind int, shard int, totals binary, counts binary")
    return by_block.cogroup(answered.groupBy("block")).applyInArrow(
        score, f"`{id_column}` long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
