"""Operators that prepare a text corpus for training language models. The rest of the library does not use them."""

import sys

from pyspark import cloudpickle

from tickloom.llm.fingerprints import (
    containment,
    containment_in_corpus,
    downscaled,
    merged,
    scaled_sketch,
    sketch_documents,
)
from tickloom.llm.languages import (
    fit_language_profiles,
    identify_languages,
    keep_known_languages,
)
from tickloom.llm.mixing import (
    fixed_weights,
    mix_sources,
    repetition_rates,
    tempered_weights,
)
from tickloom.llm.packing.pieces import tokenise_into_pieces
from tickloom.llm.packing.sequences import assemble_sequences, pack_pieces
from tickloom.llm.pii.examples import example_sentences
from tickloom.llm.pii.model import fit_span_model
from tickloom.llm.pii.redaction import find_personal_data, redact_personal_data
from tickloom.llm.search.top_k import quantised, top_inner_products
from tickloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tickloom.llm.suffixes.repeats import remove_repeats
from tickloom.llm.token_counts import count_tokens, read_piece_scores
from tickloom.llm.warc.reading import read_archives
from tickloom.llm.warc.writing import write_archives

__all__ = [
    "assemble_sequences",
    "containment",
    "containment_in_corpus",
    "count_tokens",
    "downscaled",
    "drop_near_duplicates",
    "example_sentences",
    "find_personal_data",
    "fit_language_profiles",
    "fit_span_model",
    "fixed_weights",
    "identify_languages",
    "keep_known_languages",
    "merged",
    "mix_sources",
    "near_duplicate_groups",
    "pack_pieces",
    "quantised",
    "read_archives",
    "read_piece_scores",
    "redact_personal_data",
    "remove_repeats",
    "repetition_rates",
    "scaled_sketch",
    "sketch_documents",
    "tempered_weights",
    "tokenise_into_pieces",
    "top_inner_products",
    "write_archives",
]

# Pickle task code by value, so executors need only the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
