"""Token counts that follow edits.

A text is cut into pieces where pre-tokens end anyway, and a tree of sums
stands over the pieces' counts.  An edit encodes only the pieces that it
touches, and neighbours whose shared edge it makes unsafe.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# Pre-tokens of the byte-level vocabularies: contractions, letters, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 512
# A pre-token ends before a space that follows something else than white space, whatever stands around them.
EDGE = re.compile(r"(?<=\S)(?= )")


def pieces_of(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Pieces of at least ``size`` characters that begin at safe edges."""
    out, start = [], 0
    while edge := EDGE.search(text, start + size):
        out.append(text[start:edge.start()])
        start = edge.start()
    return [*out, text[start:]]


class CountedText:
    """A text in pieces, with a segment tree over their token counts."""

    def __init__(self, text: str, count):
        self.count, self.pieces, self.encoded = count, pieces_of(text), 0
        self.leaves = 1 << (len(self.pieces) - 1).bit_length()
        self.sums = [0] * (2 * self.leaves)
        self.sums[self.leaves:self.leaves + len(self.pieces)] = map(count, self.pieces)
        self.chars = [0] * (2 * self.leaves)
        self.chars[self.leaves:self.leaves + len(self.pieces)] = map(len, self.pieces)
        for node in range(self.leaves - 1, 0, -1):
            self._add(node)

    @property
    def tokens(self) -> int:
        return self.sums[1]

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def _add(self, node: int) -> None:
        self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]

    def _put(self, leaf: int, piece: str) -> None:
        self.pieces[leaf] = piece
        node = leaf + self.leaves
        self.sums[node], self.chars[node] = self.count(piece) if piece else 0, len(piece)
        while node := node // 2:
            self._add(node)

    def _find(self, at: int) -> tuple[int, int]:
        """The piece that holds character ``at`` (the last one at the end of the text), and the place in it."""
        node, at = 1, min(at, self.chars[1])
        while node < self.leaves:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.leaves, at

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop``."""
        (low, begin), (high, end) = self._find(start), self._find(max(start, stop))
        changed = self.pieces[low][:begin] + new + self.pieces[high][end:]
        while low and not changed.startswith(" "):
            low -= 1
            changed = self.pieces[low] + changed
        while high + 1 < len(self.pieces) and (not changed or changed[-1].isspace()):
            high += 1
            changed += self.pieces[high]
        for leaf in range(low + 1, high + 1):
            if self.pieces[leaf]:
                self._put(leaf, "")
        self._put(low, changed)
        self.encoded += len(changed)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Tokens of each text before and after its edits.

    ``docs`` has doc_id, text and edits: array<struct<start,stop,new>>,
    places in code points of the text as it is before any edit, in
    ascending order without overlaps (null: none).  A null text is empty.  Returns
    per row: doc_id, n_tokens, edited_tokens, encoded_chars (what the
    edits made necessary to encode), edited_text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoding = tiktoken.Encoding("counts", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        count = lambda piece: len(encoding.encode_ordinary(piece))
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch, rows = whole.slice(low, 500), []
                for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                    tree = CountedText(text or "", count)
                    before = tree.tokens
                    for edit in reversed(edits or []):  # from the end, so that earlier places stay right
                        tree.replace(edit["start"], edit["stop"], edit["new"] or "")
                    rows.append((before, tree.tokens, tree.encoded, tree.text))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_tokens", "edited_tokens", "encoded_chars", "edited_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "edits").mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, edited_tokens bigint, encoded_chars bigint, edited_text string")
