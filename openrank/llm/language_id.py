"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to ``ORDER`` bytes. A byte seen
in the longest context costs the code length of its share there; an unseen
one costs the context's escape and is looked up in the next shorter context,
down to a uniform choice among 256 bytes. The language that would store the
text in the fewest bits wins. Statistics are frozen after fitting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openrank.llm.batches import SLICE_BYTES, flat_bytes, segment_sums, text_slices
from openrank.llm.samples import labelled_sample

ORDER = 3
# Documents read for each language when fitting.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte after the first ``ORDER``, itself below the ``order`` bytes before it."""
    codes = np.zeros(len(data) - ORDER, np.uint32)
    for k in range(order, -1, -1):
        codes = (codes << np.uint32(8)) | data[ORDER - k : len(data) - k].astype(np.uint32)
    return codes


class ContextTrees:
    """Exact code lengths of every known byte in every known context, for all languages at once."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        start = b"\n" * ORDER
        data = [np.frombuffer(start + start.join(t.lower().encode() for t in texts[x]), np.uint8) for x in self.languages]
        n = len(data)
        self._levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order in range(ORDER + 1):
            counted = [np.unique(_grams(d, order), return_counts=True) for d in data]
            keys = np.unique(np.concatenate([c[0] for c in counted]))
            counts = np.zeros((len(keys), n))
            for k, (found, times) in enumerate(counted):
                counts[np.searchsorted(keys, found), k] = times
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, distinct = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, of, counts)
            np.add.at(distinct, of, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
                seen = -np.log2(counts / (total + distinct)[of])
            # A key's suffix is a key of the level before, as both come from the same bytes.
            shorter = self.bits(keys & np.uint32(2 ** (8 * order) - 1), order - 1)
            lengths = np.where(counts > 0, seen, escape[of] + shorter)
            self._levels.append((keys, lengths.astype(np.float32), contexts, escape.astype(np.float32)))

    def bits(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code length of each byte, given with its ``order`` preceding bytes, in each language."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        rest = np.arange(len(codes))
        while order >= 0 and len(rest):
            keys, lengths, contexts, escape = self._levels[order]
            at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
            known = keys[at] == codes
            out[rest[known]] += lengths[at[known]]
            rest, codes = rest[~known], codes[~known]
            context = codes >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            met = contexts[at] == context
            out[rest[met]] += escape[at[met]]
            codes = codes & np.uint32(2 ** (8 * order) - 1)
            order -= 1
        out[rest] += 8.0
        return out

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """Code length of each whole text in each language; the first bytes are seen after line ends."""
        data, offsets = flat_bytes(texts)
        padded = np.full(len(data) + ORDER * len(texts), 10, np.uint8)
        at = np.arange(len(data)) + ORDER * (1 + np.repeat(np.arange(len(texts)), np.diff(offsets)))
        padded[at] = data
        return segment_sums(self.bits(_grams(padded, ORDER)[at - ORDER]), offsets) if len(data) else np.zeros((len(texts), len(self.languages)))


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from up to ``per_language`` documents of each ``lang``; None if no row has text and language."""
    texts: dict[str, list[str]] = {}
    for text, language in labelled_sample(docs, docs.where("text is not null"), "lang", per_value=per_language):
        texts.setdefault(language, []).append(text)
    return ContextTrees(texts) if texts else None


def identify(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred``, ``score``, the language's share of probability among all, and ``bits_per_byte``, from the text alone.

    ``bits_per_byte`` is what the text costs in that language: 2 or 3 for ordinary text, about 20
    in a script that the model never met. A null text and one without a letter give ``und`` and 0, as do all
    texts without a model. Repeated rows are kept; columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array(trees.languages if trees else [UNKNOWN], object)
        for batch in text_slices(batches, "_lower", SLICE_BYTES * 8 // (4 + len(names))):
            bits = trees.text_bits(batch.column("_lower")) if trees else np.zeros((batch.num_rows, 1))
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            known = batch.column("_letters").to_numpy(zero_copy_only=False) & (trees is not None)
            columns = [c for c in batch.schema.names if c not in ("_lower", "_letters")]
            length = np.maximum(1, np.diff(flat_bytes(batch.column("_lower"))[1]))
            found = {"lang_pred": pa.array(np.where(known, names[best], UNKNOWN), pa.string()), "score": pa.array(np.where(known, share, 0.0)), "bits_per_byte": pa.array(np.where(known, bits.min(axis=1) / length, 0.0))}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | found)

    plain = docs.drop("lang_pred", "score", "bits_per_byte", "_lower", "_letters")
    schema = plain.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "bits_per_byte": F.lit(0.0)}).schema
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return plain.withColumns({"_lower": F.lower(F.coalesce("text", F.lit(""))), "_letters": letters}).mapInArrow(rows, schema)
