"""Language identification with a small convolutional network over bytes.

Bytes are folded to 64 symbols (letters without case, bytes of accented letters,
everything else). Filters of several widths slide over fixed-length windows, each
filter keeps its strongest response, and a softmax turns these into language
probabilities. The network is trained in numpy on a bounded sample of labelled
windows; a text is judged by all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import LOWER, pieces, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # per width
UNKNOWN = "und"

_SYMBOLS = 64
_FOLD = np.ones(256, np.int16)  # 0 pads short windows, 1 stands for anything but letters
_FOLD[97:123] = np.arange(2, 28)
_FOLD[128:] = 28 + np.arange(128) % 36
_FOLD = _FOLD[LOWER]


@dataclass
class LanguageModel:
    """Filter weights by width (position, symbol, filter), and the output layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """Responses to two neighbouring symbols at once: half the lookups per window."""
        tables = []
        for w in self.filters:
            pairs = [(w[j][:, None] + w[j + 1][None]).reshape(-1, w.shape[2]) for j in range(0, len(w) - 1, 2)]
            tables.append(pairs + ([w[-1]] if len(w) % 2 else []))
        return tables

    def log_probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        single, pair = windows.astype(np.intp), windows[:, :-1].astype(np.intp) * _SYMBOLS + windows[:, 1:]
        strongest = []
        for width, parts in zip(WIDTHS, tables, strict=True):
            n = WINDOW - width + 1
            response = parts[0][pair[:, :n]]
            for j, part in enumerate(parts[1:], 1):
                response += part[(pair if len(part) > _SYMBOLS else single)[:, 2 * j:2 * j + n]]
            strongest.append(response.max(axis=1))
        hidden = np.maximum(np.concatenate(strongest, axis=1) + self.bias, 0)
        return _log_softmax(hidden @ self.output + self.output_bias)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def windows_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded windows of all texts, the last of each padded, and each text's offsets into them."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    cells = np.zeros(firsts[-1] * WINDOW, np.int16)
    cells[np.arange(len(raw)) + np.repeat(firsts[:-1] * WINDOW - offsets[:-1], sizes)] = _FOLD[raw]
    return cells.reshape(-1, WINDOW), firsts


def train(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01,
          seed: int = 5) -> LanguageModel:
    """Fit the network to one window per text with Adam; needs at least one labelled text."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    x = np.concatenate([windows_of(*text_bytes(pa.array([t])))[0][:1] for t in texts])
    # A quarter of the windows is cut short, as short texts are.
    for i in np.flatnonzero(rng.random(len(x)) < 0.25):
        x[i, rng.integers(12, WINDOW):] = 0
    hidden = FILTERS * len(WIDTHS)
    weights = [rng.normal(0, 0.1, (w, _SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [np.zeros(hidden, np.float32), rng.normal(0, 0.1, (hidden, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for low in range(0, len(x), batch):
            rows = order[low:low + batch]
            codes, gradients, strongest, places = x[rows], [np.zeros_like(w) for w in weights], [], []
            for k, width in enumerate(WIDTHS):
                n = WINDOW - width + 1
                response = sum(weights[k][j][codes[:, j:j + n]] for j in range(width))
                places.append(response.argmax(axis=1))
                strongest.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
            active = np.concatenate(strongest, axis=1) + weights[-3]
            layer = np.maximum(active, 0)
            error = np.exp(_log_softmax(layer @ weights[-2] + weights[-1]))
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ weights[-2].T) * (active > 0)
            gradients[-3:] = back.sum(axis=0), layer.T @ error, error.sum(axis=0)
            for k, width in enumerate(WIDTHS):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    symbol = np.take_along_axis(codes, places[k] + j, axis=1)
                    np.add.at(gradients[k][j], (symbol, np.arange(FILTERS)[None]), part)
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, weights[:-3], *weights[-3:])


def has_letters(text_column: str) -> Column:
    """Whether a text has any letter, and so a language; false for null."""
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", id_column: str = "doc_id",
        sample_rows: int = 6000) -> LanguageModel | None:
    """Train on at most ``sample_rows`` labelled rows, one random window of each; None without any.

    Which rows and windows are taken depends on the ids alone. Rows without a
    label or a letter teach nothing. Tasks return only about as many rows as are needed
    in all: labels are counted first, and texts are read up to a limit of their chance.
    Where most labelled texts have no letter, the sample is smaller."""
    chance = F.xxhash64(F.col(id_column), F.lit("sample"))
    labelled = labelled.where(F.col(label_column).isNotNull())
    known = labelled.count()
    if known > 2 * sample_rows:  # twice the share that is needed
        labelled = labelled.where(chance <= F.lit(int((2 * sample_rows / known - 0.5) * 2**64)))
    start = F.pmod(F.xxhash64(id_column), F.greatest(F.length(text_column) - WINDOW // 2, F.lit(1))) + 1
    rows = (
        labelled.where(has_letters(text_column)).select(F.substring(text_column, start, F.lit(WINDOW)).alias("piece"), F.col(label_column).alias("label"), chance.alias("chance"))
        .orderBy("chance", "label", "piece").limit(sample_rows).collect()
    )
    return train([r["piece"] for r in rows], [r["label"] for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A null text, or one without a letter, is ``und`` with score 0, as is every text
    when there is no model. Columns of these two names are replaced."""
    kept = docs.drop("lang_pred", "score")
    fields = ", lang_pred string, score double"
    marked = kept.withColumn("_letters", has_letters(text_column))
    place = kept.columns.index(text_column)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.pair_tables() if model else []
        for batch in batches:
            raw, offsets = text_bytes(batch.column(place))
            has_letters = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            for low, high in pieces(offsets, 1 << 20) if model else ():
                windows, firsts = windows_of(raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                each = np.concatenate([model.log_probabilities(windows[i:i + 256], tables) for i in range(0, len(windows), 256)])
                whole = np.exp(_log_softmax(np.add.reduceat(each, firsts[:-1], axis=0)))
                best, known = whole.argmax(axis=1), has_letters[low:high]
                names[low:high][known] = np.array(model.languages, object)[best[known]]
                scores[low:high][known] = whole.max(axis=1)[known]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[:-1], "lang_pred", "score"],
            )

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema.fields) + fields
    return marked.mapInArrow(predict, schema)
