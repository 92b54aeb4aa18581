"""Fill-in-the-middle training texts by in-place block rotation.

A text is cut at two places into prefix, middle and suffix. A model that reads
prefix and suffix before the middle learns to fill gaps. The three parts stand
in one buffer, each behind its sentinel; two neighbouring blocks then swap places
by three reversals:

    <P>prefix <M>middle <S>suffix      as cut
    <P>prefix <S>suffix <M>middle      psm: the last two blocks swapped
    <S>suffix <P>prefix <M>middle      spm: the first two swapped with the last

The same rotation the other way round restores the text exactly.

Cuts fall between units: a run of ASCII letters, or any other single character.
They depend on the id of a document and a seed alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import unused, without

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"


@dataclass(frozen=True)
class Recipe:
    """How texts are transformed."""

    seed: int = 1
    #: Of 100 texts, so many are transformed; the others stay plain.
    transformed: int = 90
    #: Of 100 transformed texts, so many have the suffix first.
    suffix_first: int = 20


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four random numbers of 32 bits that belong to a document."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def unit_starts(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text begins."""
    codes = np.frombuffer(text, np.uint8)
    letter = ((codes | 32) - np.uint8(97)) < 26
    begins = (codes & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks start:middle and middle:end."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:middle], view[middle:end], view[start:end]):
        block[:] = block[::-1].copy()


def transform(text: bytes, doc_id: int | None, recipe: Recipe = Recipe()) -> tuple[bytes, str, int, int | None, int | None]:
    """The training text, its form, its units, and the characters of prefix and middle."""
    starts = unit_starts(text)
    n = len(starts)
    one, two, plain, order = draws(recipe.seed, doc_id)
    if not text or plain % 100 >= recipe.transformed or any(mark in text for mark in SENTINELS):
        return text, "plain", n, None, None
    first, last = (int(starts[cut]) if cut < n else len(text) for cut in sorted((one % (n + 1), two % (n + 1))))
    buffer = bytearray(text)
    buffer[last:last] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = first + len(PREFIX), last + len(PREFIX) + len(MIDDLE)
    form = "spm" if order % 100 < recipe.suffix_first else "psm"
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return bytes(buffer), form, n, len(text[:first].decode()), len(text[first:last].decode())


def restore(output: bytes, form: str) -> bytes:
    """The text that ``transform`` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, turned = (0, PREFIX) if form == "spm" else (buffer.index(SUFFIX), MIDDLE)
    rotate(buffer, start, buffer.index(turned), len(buffer))
    # The blocks stand as they were cut; no sentinel occurs inside a part.
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def with_infilling(documents: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Add a struct ``infilling`` to all documents (``doc_id``, ``text``):
    ``output`` (the training text), ``form`` (plain, psm or spm), ``n`` units, and
    ``prefix_chars`` and ``middle_chars``, NULL where the form is plain.

    Texts that are NULL count as empty. Empty texts and those that hold a
    sentinel stay plain. Rows that repeat an id are cut by the same numbers. A
    very long text takes a few times its own size in memory.
    """

    @F.pandas_udf("output binary, form string, n long, prefix_chars long, middle_chars long")
    def cut(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ids in rows:
            found = [transform(text, None if i is None else int(i), recipe) for text, i in zip(texts, ids)]
            frame = pd.DataFrame(found, columns=["output", "form", "n", "prefix_chars", "middle_chars"])
            yield frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    kept, made = without(documents, "infilling"), unused(documents, "_made")
    output = F.col(f"{made}.output").cast("string").alias("output")
    rest = [F.col(f"{made}.{c}") for c in ("form", "n", "prefix_chars", "middle_chars")]
    return documents.select(*kept, cut(text, F.col("doc_id").cast("string")).alias(made)).select(
        *kept, F.struct(output, *rest).alias("infilling")
    )


def restored(output: str, form: str) -> Column:
    """The original text, from the training text and its form."""

    @F.pandas_udf("binary")
    def undo(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(text, kind) for text, kind in zip(outputs, forms)], dtype=object)

    return undo(F.col(output).cast("binary"), F.col(form)).cast("string")
