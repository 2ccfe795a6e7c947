"""Shared Arrow batch utilities: flat text buffers, word tokenization and size-bounded chunking."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 1 << 20

# Translation tables that flag word bytes. Non-ASCII bytes always count as part of a word.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit counters with SplitMix64. Distinct inputs never collide."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def make_list_array(
    offsets: np.ndarray,
    values: np.ndarray | pa.Array,
    null_mask: pa.Array | None = None,
):
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts: their bytes, byte ranges, and per-text word offsets."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Packed:
    """A batch of texts stored as one UTF-8 buffer with offsets. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Packed":
        if not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> "Packed":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Packed(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def indented(self) -> "Packed":
        """Prepend a space to every non-empty text."""
        is_non_empty = np.diff(self.offsets) > 0
        data = np.insert(self.data, self.offsets[:-1][is_non_empty], ord(" "))
        return Packed(data, self.offsets + lengths_to_offsets(is_non_empty))

    def words(self, word_byte_mask: bytes = NON_WHITESPACE_MASK) -> TokenizedTexts:
        in_word = np.frombuffer(self.data.tobytes().translate(word_byte_mask), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        values = Packed(
            self.data[in_word], lengths_to_offsets(ends - starts)
        ).to_arrow()
        return TokenizedTexts(
            values, starts, ends, np.searchsorted(starts, self.offsets)
        )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in Packed.of(texts).to_arrow().to_pylist()
    ]


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 32, dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, start_offset + chunk_bytes, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded ``text`` size. An oversized text gets its own chunk."""
    for batch in batches:
        for chunk in _iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on size-bounded chunks."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = _iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield batch[:last_key_start]
        pending = batch[last_key_start:]
    if pending is not None:
        yield pending
