"""Split texts into dictionary-encoded words so tasks avoid reprocessing repeated words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Text `i` consists of the words `distinct[j]` for `j` in `indices[bounds[i] : bounds[i + 1]]`."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Split texts on ASCII whitespace in slices of a few megabytes. Texts must be non-null; words may be empty."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    slice_offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in pairwise(slice_offsets):
        word_lists = pc.ascii_split_whitespace(texts[start:end])
        encoded = word_lists.flatten().dictionary_encode()
        yield TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
