"""Token ids of whole texts, with one call to the tokenizer per distinct word instead of per word.

A byte-level tokenizer never merges across the start of a run of white space, nor from a letter or
digit to the marks after it, so a text can be cut there and its pieces encoded apart. Pieces repeat,
so their ids are remembered. Texts are cut and put together as whole Arrow columns, and the remembered
pieces are columns too: as Python objects they would take five times the memory, which a worker holds
for as long as it lives.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of pieces and ids that a worker remembers; beyond it, only those of its last texts are kept.
REMEMBERED = 40_000_000
#: Bytes of text that are cut into pieces at a time, and new pieces given to the tokenizer at a time.
AT_A_TIME = 4_000_000
PIECES_AT_A_TIME = 10_000

WHITE = b" \t\n\x0b\x0c\r"
#: White space of other kinds makes one run with the plain one after it, which must not be cut.
JOINED_WHITE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t\n\x0b\x0c\r]"
#: For each byte, bits of the cuts that may follow it and of those that may precede it:
#: 1 from anything else to white space, 2 from a letter or digit to a mark.
CUT_AFTER = bytes((b not in WHITE) | (chr(b) in string.ascii_letters + string.digits) << 1 for b in range(256))
CUT_BEFORE = bytes((b in WHITE) | (chr(b) in string.punctuation) << 1 for b in range(256))

_ENCODERS: dict[tuple[str, bool], "Encoder"] = {}


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a byte-level tokenizer file of the tokenizers library.

    No special tokens are added. Their strings inside a text become their ids, as the library has it,
    or are ordinary text with ``plain``. Pieces and their ids are kept up
    to ``remembered`` bytes; beyond it, only those of the last texts.
    """

    def __init__(self, path: str, plain: bool = False, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the task's cores belong to Spark
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        added = self.tokenizer.get_added_tokens_decoder().values()
        special = [] if plain else [re.escape(token.content) for token in added]
        self.uncut = "|".join([JOINED_WHITE, *special])
        self.remembered = remembered
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())

    @classmethod
    def of(cls, path: str, plain: bool = False) -> "Encoder":
        """This worker's encoder for a file."""
        if (path, plain) not in _ENCODERS:
            _ENCODERS[path, plain] = cls(path, plain)
        return _ENCODERS[path, plain]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of pieces, each encoded on its own."""
        coded = self.tokenizer.encode(pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False)
        ids = np.array(coded.ids, dtype="<u4")
        at = 4 * np.searchsorted(np.array(coded.word_ids, dtype=np.int64), np.arange(len(pieces) + 1))
        return pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(at), pa.py_buffer(ids)])

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where distinct pieces are among the known ones; new ones are encoded and added."""
        places = pc.fill_null(pc.index_in(pieces, self.known), -1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            places[missing] = len(self.known) + np.arange(len(missing))
            new = pieces.take(pa.array(missing))
            parts = [new[k : k + PIECES_AT_A_TIME] for k in range(0, len(new), PIECES_AT_A_TIME)]
            self.known_ids = pa.concat_arrays([self.known_ids, *map(self._encode_pieces, parts)])
            self.known = pa.concat_arrays([self.known, new])
        return places

    def encode(self, texts: pa.Array | Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null or empty."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        column = pc.fill_null(column.cast(pa.large_string()), "")
        bounds = _bounds(column)
        begin = 0
        while begin < len(column):
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + AT_A_TIME, side="right")) - 1)
            yield from self._encode_group(column[begin:end])
            # Arrow would keep what the group took, and the worker stays while other work needs the memory.
            pa.default_memory_pool().release_unused()
            begin = end

    def _encode_group(self, texts: pa.Array) -> list[bytes]:
        bounds = _bounds(texts)
        data = texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0])
        bounds = bounds - bounds[0]
        chars = data.to_pybytes()
        after, before = (np.frombuffer(chars.translate(table), dtype=np.uint8) for table in (CUT_AFTER, CUT_BEFORE))
        cut = np.zeros(len(chars) + 1, dtype=bool)
        cut[1:-1] = after[:-1] & before[1:]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()

        places = self._places(pieces.dictionary)
        own_ids = self.known_ids.take(pa.array(places))
        if self.known.nbytes + self.known_ids.nbytes > self.remembered:
            self.known, self.known_ids = pieces.dictionary, own_ids
        ids = own_ids.take(pieces.indices)
        raw = ids.buffers()[2].to_pybytes()
        at = _bounds(ids)[np.searchsorted(cuts, bounds)].tolist()
        coded = [raw[begin:end] for begin, end in zip(at, at[1:], strict=False)]
        for k in np.flatnonzero(pc.match_substring_regex(texts, self.uncut)).tolist():
            coded[k] = self._whole(texts[k].as_py())
        return coded


def _bounds(column: pa.Array) -> np.ndarray:
    """Where each value of a large string or binary column begins in its data, and where the last ends."""
    if not len(column):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
