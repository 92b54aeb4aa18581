"""Exact and fast token ids from tokenizers that drop white space.

Such a tokenizer never looks across white space, and it cuts words into runs of
like characters, so a text's ids are the ids of its runs in order. Natural text
repeats its runs, hence each different run of many texts is encoded only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are encoded together; they take about eight times as much memory.
TOGETHER = 16 * 1024 * 1024
#: Runs that one call encodes; with many more, each takes longer.
RUNS = 100
#: Characters that Arrow takes for white space and Unicode does not.
_SEPARATORS = "\x1c-\x1f"
#: Characters below U+0130 are composed already and have one lower-case form.
_NOT_PLAIN = "[\\x{130}-\\x{10ffff}]"
#: The lower-case letters, digits and white space among them, and the runs of these.
_LETTERS, _DIGITS, _SPACE = "a-zªµºß-öø-\u012f", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_RUN = f"[{_LETTERS}]+|[{_DIGITS}]|'(?:[stmd]|re|ve|ll)|[^{_SPACE}{_LETTERS}{_DIGITS}]+"


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, without added
    special tokens.

    ``path`` names a tokenizers file of the word-end BPE kind: it lower-cases,
    drops white space, cuts words into runs of letters, single digits, English
    endings such as ``'s`` and runs of other characters, and works on bytes.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # For runs that need no further cuts.
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, suffix = self._model.get_vocab(), self._tokenizer.model.end_of_word_suffix
        self._ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_run[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_different(self, parts: pa.Array) -> pa.Array:
        """The ids of different runs and words. Runs go to the BPE model, many in one
        text; the last token of each tells where it ends. Words take the whole way."""
        lower = pc.equal(parts, pc.utf8_lower(parts))
        plain = pc.and_(lower, pc.invert(pc.match_substring_regex(parts, _NOT_PLAIN)))
        is_run = pc.and_(plain, pc.match_substring_regex(parts, f"^(?:{_RUN})$")).to_numpy(zero_copy_only=False)
        found = np.full(len(parts), b"", object)
        runs, at = parts.filter(pa.array(is_run)).to_pylist(), np.flatnonzero(is_run)
        for first in range(0, len(runs), RUNS):
            some = runs[first : first + RUNS]
            ids = np.array(self._model.encode_batch_fast([" ".join(some)])[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends_run[ids]) + 4).tolist()
            ids = ids.tobytes()
            found[at[first : first + RUNS]] = [ids[start:end] for start, end in zip([0, *ends], ends)]
        for n in np.flatnonzero(~is_run):
            found[n] = self._encode_whole(parts[n].as_py())
        return pa.array(found, pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text."""
        texts = texts.cast(pa.large_string())
        group = np.cumsum(pc.binary_length(texts).to_numpy()) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield from self._encode_together(texts[start:end])

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, f"[{_SEPARATORS}]")
        for token in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        rest = pc.if_else(whole, "", texts)
        # Texts with other characters are cut at white space only.
        plain = pc.invert(pc.match_substring_regex(rest, _NOT_PLAIN))
        cut = pc.replace_substring_regex(pc.utf8_lower(pc.if_else(plain, rest, "")), f"(?:{_RUN})", r"\0 ")
        parts = pc.utf8_split_whitespace(pc.if_else(plain, cut, rest))
        coded = parts.flatten().dictionary_encode()
        ids = self._encode_different(coded.dictionary).take(coded.indices)
        # All ids lie one after the other; texts end where their last parts end.
        ends = np.frombuffer(ids.buffers()[1], np.int64)[parts.offsets.to_numpy() - parts.offsets[0].as_py()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        for n, (start, end) in enumerate(zip(ends, ends[1:])):
            yield self._encode_whole(texts[n].as_py()) if whole[n].as_py() else data[start:end].tobytes()


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by each Python worker."""
    return WordEncoder(path)
