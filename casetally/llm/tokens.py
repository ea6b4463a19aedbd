"""Exact token ids of whole texts, encoding each distinct piece of text only once.

The tokenizers handled here drop white space and never form a token across it, so a text's ids are
those of its pieces between white space in order. A batch's pieces are dictionary-encoded, the words and
symbols of the distinct ones go through the tokenizer (the outcome is remembered by the worker), and numpy
puts the ids of whole documents together.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casetally.llm.batches import bounded_slices, ragged_positions

#: Memory that a worker spends on pieces whose ids it remembers, and what each takes beside its letters and ids.
REMEMBERED_BYTES, ENTRY_BYTES = 96 << 20, 180
#: A Latin-1 word, then symbols other than the apostrophe, which starts contractions; either may be missing.
WORD_AND_SYMBOLS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, read on the driver: it travels with the tasks, so executors need no copy.

    ``path`` defaults to the word-ending BPE vocabulary in the folder named by ``TOKENIZER_DIR``. Raises
    ``ValueError`` for a tokenizer that keeps white space, whose ids depend on what surrounds a word.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    if json.loads(content)["model"].get("end_of_word_suffix") is None:
        raise ValueError("the tokenizer must mark word ends and drop white space")
    return content


class PieceEncoder:
    """Token ids of many texts at once, remembering those of the pieces it has met."""

    def __init__(self, content: str, most_bytes: int = REMEMBERED_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        # How the model writes each letter's bytes, as the tokenizer itself states it.
        self.spelling = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                         for c in range(0xDF, 0x100) if chr(c).isalpha()}
        self.most_bytes, self.held = most_bytes, 0
        # Pieces met again move from the older half to the newer one; the others are forgotten with their half.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, piece: str, plain: bool) -> bytes:
        """The piece's ids as 32-bit numbers; ``plain`` is one lower-case word or one run of symbols."""
        if plain:
            # The model alone splits these as the whole tokenizer does, much sooner.
            ids = [t.id for t in self.model.tokenize(piece if piece.isascii() else piece.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _ids(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            ids = self.older.get(piece)
            if ids is None:
                parts = WORD_AND_SYMBOLS.fullmatch(piece)
                if parts and (word := parts[1].lower()) != piece and parts[2] != piece:
                    # Not remembered itself: words in all their capitals and punctuation would push out other words.
                    return self._ids(word) + self._ids(parts[2])
                ids = self._encode(piece, parts is not None)
            self.held += ENTRY_BYTES + len(piece) + len(ids)
            if self.held > self.most_bytes / 2:
                self.older, self.known, self.held = self.known, {}, 0
            self.known[piece] = ids
        return ids

    def lengths_and_ids(self, texts: pa.Array, with_ids: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
        """Tokens per text, and all ids one text after another; a null text has none."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = pc.dictionary_encode(pieces.values)
        # Through numpy, Arrow makes the strings much sooner than to_pylist does.
        distinct = [*map(self._ids, coded.dictionary.to_numpy(zero_copy_only=False))]
        codes = coded.indices.to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, distinct), np.int32, len(distinct)) // 4
        of_piece = sizes[codes]
        lengths = np.diff(np.concatenate([[0], np.cumsum(of_piece, dtype=np.int64)])[pieces.offsets.to_numpy()])
        if not with_ids:
            return lengths, None
        starts = (np.cumsum(sizes) - sizes).astype(np.int32)
        return lengths, np.frombuffer(b"".join(distinct), np.uint32)[ragged_positions(starts[codes], of_piece)]


@lru_cache(maxsize=1)
def encoder_for(content: str) -> PieceEncoder:
    """The worker process's encoder: later tasks profit from what earlier ones have met."""
    return PieceEncoder(content)


def token_counts(docs: DataFrame, keep: list[str], text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Columns ``keep`` and ``n_tokens`` (long), the ids of the whole text without special tokens; null text: 0."""
    content = tokenizer_json(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(content)
        for batch in batches:
            for part in bounded_slices(batch, "_text"):
                lengths, _ = encoder.lengths_and_ids(part.column("_text"), with_ids=False)
                yield pa.RecordBatch.from_arrays([*map(part.column, range(len(keep))), pa.array(lengths)],
                                                 [*keep, "n_tokens"])

    source = docs.select(*keep, docs[text].alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(count, ", ".join(filter(None, [schema, "n_tokens long"])))
