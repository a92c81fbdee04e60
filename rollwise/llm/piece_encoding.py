"""SentencePiece encoding and decoding through a table of distinct chunks.

No piece of the model continues past the end of a marked word, so a text's ids
are the ids of its words one after another. Each distinct word is segmented once
by the library, kept in a table with its ids and its decoded text, and both are
joined back by position.
"""

from __future__ import annotations

import os
import re
import struct

from pyspark.sql import DataFrame

from rollwise.llm.common import map_texts

MARK = "▁"
CHUNK = re.compile(" +[^ \n]*|\n|[^ \n]+")  # spaces with the word they mark, a line break, or a line's first word
TABLE_SIZE = 500_000  # distinct chunks held at a time; a full table is started anew


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class ChunkTable:
    """Ids (little-endian unsigned 32-bit) and decoded text of each distinct chunk that a task has met."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in pieces):
            raise ValueError("pieces of this model cross word marks or line breaks")
        self.lead = self.model.encode("\n")  # the mark that starts every text, and the line break
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def chunks(self, texts: list[str]) -> list[list[str]]:
        """The chunks of each text, in order; all of them are in the table afterwards."""
        cut = [CHUNK.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.ids) > TABLE_SIZE:
            self.ids, self.texts = {}, {}
        new = set().union(*cut) - self.ids.keys()
        if " " in new:  # a mark without a word
            self._add([" "], [self.lead[:-1]])
            new.remove(" ")
        # The library puts a mark before every text. A chunk with a mark leaves it to the library;
        # one without is encoded behind a line break, which never joins with what follows.
        marked = [c for c in new if c[0] == " "]
        self._add(marked, self.model.encode([c[1:] for c in marked], num_threads=1))
        bare = [c for c in new if c[0] != " "]
        self._add(bare, [ids[len(self.lead):] for ids in self.model.encode(["\n" + c for c in bare], num_threads=1)])
        return cut

    def _add(self, chunks: list[str], encoded: list[list[int]]) -> None:
        decoded = self.model.decode([self.lead + ids for ids in encoded]) if chunks else []
        for chunk, ids, text in zip(chunks, encoded, decoded):
            self.ids[chunk] = struct.pack(f"<{len(ids)}I", *ids)
            self.texts[chunk] = text[1:]  # without the line break before it


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  model_path: str | None = None) -> DataFrame:
    """``(id, ids BINARY, decoded STRING)`` of every document.

    ``ids`` holds the model's ids with begin and end ids as little-endian unsigned
    32-bit integers; ``decoded`` is the text that they decode to. A null text is
    encoded like an empty one, to the begin and end ids. Repeated rows stay
    repeated; other columns are not carried.
    """
    path = model_path or default_model()

    def make():
        table = ChunkTable(path)
        begin, end = (struct.pack("<I", i) for i in (table.model.bos_id(), table.model.eos_id()))

        def encode(texts: list[bytes]) -> dict[str, list]:
            cut = table.chunks([t.decode() for t in texts])
            return {"ids": [begin + b"".join(map(table.ids.__getitem__, c)) + end for c in cut],
                    "decoded": ["".join(map(table.texts.__getitem__, c))[1:] for c in cut]}

        return encode

    return map_texts(docs, text_col, [id_col], "ids BINARY, decoded STRING", make)
