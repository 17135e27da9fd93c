"""Encodes many texts by encoding every different part of them once.

Byte-level vocabularies never join a space and the sign after it to what stands
before them, so a text can be cut there and its parts encoded on their own. Parts
repeat much more often than texts do. Arrow cuts the texts and numbers the
different parts, and lays their ids end to end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc

#: What byte-level vocabularies encode each on its own: contractions, words, numbers and other signs, each with the space before it, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space, and signs that some libraries take for it.
_BLANK = "\\x00-\\x20\\x{7f}-\\x{a0}\\x{1680}\\x{180e}\\x{2000}-\\x{200f}\\x{2028}-\\x{202f}\\x{205f}\\x{2060}\\x{3000}\\x{feff}"
#: Stands at the cuts. A text that holds it is not cut.
_MARK = "\x00"


def _marked(texts: pa.Array) -> pa.Array:
    """The texts with a mark before every space that a sign other than white space follows."""
    if pc.any(pc.match_substring_regex(texts, f" [{_BLANK}]|[{_BLANK}] | $")).as_py():
        return pc.replace_substring_regex(texts, f" ([^{_BLANK}])", _MARK + " \\1")
    return pc.replace_substring(texts, " ", _MARK + " ")


class PartEncoder:
    """Calls `encode_parts` for parts that it does not know yet; it remembers about `remembered` bytes of them.

    Texts that hold one of the `uncut` strings are encoded whole by `encode_whole`.
    """

    def __init__(
        self,
        encode_parts: Callable[[list[str]], list[bytes]],
        encode_whole: Callable[[str], bytes],
        uncut: Sequence[str] = (),
        remembered: int = 96 << 20,
    ) -> None:
        self._encode_parts = encode_parts
        self._encode_whole = encode_whole
        self._uncut = [_MARK, *uncut]
        self._remembered = remembered
        self._held = 0
        self._known: dict[str, bytes] = {}

    def _ids(self, parts: list[str]) -> list[bytes]:
        ids = list(map(self._known.get, parts))
        places = [place for place, found in enumerate(ids) if found is None]
        if places:
            new = [parts[place] for place in places]
            encoded = self._encode_parts(new)
            for place, found in zip(places, encoded, strict=True):
                ids[place] = found
            self._held += sum(map(len, new)) + sum(map(len, encoded)) + 150 * len(new)
            if self._held > self._remembered:
                self._known, self._held = {}, 0
            self._known.update(zip(new, encoded, strict=True))
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, end to end; NULL counts as the empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = reduce(pc.or_, (pc.match_substring(texts, string) for string in self._uncut))
        cut = pc.if_else(whole, "", texts) if pc.any(whole).as_py() else texts
        lists = pc.split_pattern(_marked(cut), _MARK)
        parts = lists.flatten().dictionary_encode()
        ids = pa.array(self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
        _, offsets, data = ids.buffers()
        bounds = memoryview(offsets).cast("q")
        held = memoryview(data or b"")
        ends = [bounds[end] for end in lists.offsets.to_pylist()]
        found = [bytes(held[start:end]) for start, end in zip(ends, ends[1:])]
        for row in pc.indices_nonzero(whole).to_pylist():
            found[row] = self._encode_whole(texts[row].as_py())
        return found
